"""Forecast of the next quarter: who counts, what the labels say, and that no later fact matters."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from churnlab.operators.evaluate import roc_auc
from churnlab.plans.forecast import customers_at
from churnlab.sources.tables import load_tables


def test_customers_and_labels(spark, odd):
    tables = load_tables(spark, odd)
    day = dt.date
    rows = [(1, 0, None), (2, 1, day(2024, 6, 30)), (3, 1, day(2024, 7, 1)), (4, 1, day(2024, 9, 30)),
            (5, 1, day(2024, 10, 1)), (6, 1, None), (7, None, day(2024, 8, 1)), (8, 0, day(2024, 8, 1))]
    one = tables["customers"].limit(1).withColumn("created_date", F.lit(day(2024, 1, 1)))
    few = one.drop("customer_id", "churn_flag", "last_update_date").crossJoin(
        spark.createDataFrame(rows, "customer_id long, churn_flag int, last_update_date date"))
    got = customers_at(tables | {"customers": few.select(tables["customers"].columns)}, "2024-07-01")
    assert {r.customer_id: r.churn for r in got.collect()} == {1: 0, 3: 1, 4: 1, 5: 0, 7: None, 8: 0}
    assert not {"tenure_months", "total_charges", "churn_flag", "created_date"} & set(got.columns)
