"""Length of stay: known parameters are found again from made-up stays, most of them unfinished."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab import jobs
from churnlab.operators.survival import days_stayed, fit_stays, predict_stays

SHAPE = 0.5
TYPICAL = {"Monthly": 200.0, "Yearly": 800.0}


@pytest.fixture(scope="module")
def stays(spark):
    """Made-up customers: Weibull stays by contract, seen for at most 300 days."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(4000):
        contract = ("Monthly", "Yearly")[i % 2]
        stay = TYPICAL[contract] * rng.exponential() ** SHAPE
        seen = rng.uniform(1, 300)
        rows.append((i, contract, None if i % 10 == 0 else 5, float(min(stay, seen)), int(stay <= seen)))
    return spark.createDataFrame(rows, "id long, contract string, age int, stay_days double, left int")


def _typical(spark, model):
    """Days after which a share of 1/e is left, from the model's probability of a stay that long."""
    asked = spark.createDataFrame([(" monthly ", 5), ("Yearly", None)], "contract string, age int")
    return [r._typical for r in model.transform(asked.selectExpr("double(age) AS _age",
                                                                "lower(trim(contract)) AS _contract")).collect()]


def test_known_parameters_are_found_only_with_unfinished_stays(spark, stays):
    model = fit_stays(stays, ["age"], ["contract"])
    assert model.stages[-1].scale == pytest.approx(SHAPE, rel=0.1)
    assert _typical(spark, model) == pytest.approx(list(TYPICAL.values()), rel=0.15)
    for wrong in (stays.where("left = 1"), stays.withColumn("left", F.lit(1))):
        assert _typical(spark, fit_stays(wrong, ["age"], ["contract"]))[1] < TYPICAL["Yearly"] / 2


def test_further_days_halve_the_chance_to_be_there(spark, stays):
    model = fit_stays(stays, ["age"], ["contract"])
    rows = spark.createDataFrame([("Monthly", 5, 0), ("Monthly", 5, 100), ("unseen", None, 5000), (None, 1, 1)],
                                 "contract string, age int, so_far int")
    for r in predict_stays(model, rows, ["age"], ["contract"], F.col("so_far")).collect():
        assert r.days_left > 0

        def chance(days):
            asked = rows.where(F.col("contract").eqNullSafe(r.contract) & (F.col("so_far") == r.so_far))
            return predict_stays(model, asked, ["age"], ["contract"], F.col("so_far"), days).first().stay_probability
        if r.so_far < 1000:  # beyond that both chances are too small to divide
            assert chance(r.so_far + r.days_left) / chance(r.so_far) == pytest.approx(0.5)


def test_days_stayed(spark):
    day = dt.date
    rows = [(0, day(2024, 12, 1), None, 31), (1, day(2024, 1, 1), day(2024, 1, 11), 10),
            (1, day(2024, 1, 11), day(2024, 1, 1), 0), (1, day(2024, 1, 1), None, None),
            (0, day(2025, 3, 1), None, 0), (None, day(2024, 12, 31), day(2024, 12, 31), 1)]
    got = spark.createDataFrame(rows, "churn_flag int, created_date date, last_update_date date, want int")
    assert got.where(~days_stayed().eqNullSafe(F.col("want"))).count() == 0


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_job_covers_every_customer(spark, data, request):
    folder = request.getfixturevalue(data)
    flags = spark.read.parquet(f"{folder}/customers.parquet").select("customer_id", "churn_flag")
    got = jobs.time_until_churn(spark, folder).join(flags, "customer_id").collect()
    assert len(got) == flags.count()
    for r in got:
        assert 0 <= r.stay_year_probability <= 1
        assert (r.days_left is None) == (r.churn_flag == 1)
        assert r.days_left is None or (r.days_left > 0 and math.isfinite(r.days_left))
        assert (r.split is None) == (r.churn_flag is None)
