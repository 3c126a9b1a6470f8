"""The table kept current from monthly sums equals a full build after every refresh."""

import pytest
from pyspark.sql import functions as F

from churnlab import jobs
from churnlab.plans.features import point_in_time_features
from churnlab.plans.refresh import refresh_features
from churnlab.sources.tables import load_tables


def _same(a, b):
    assert a.columns == b.columns
    key = lambda row: str(tuple(row))
    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_every_refresh_equals_a_full_build(spark, data, request, tmp_path):
    tables = load_tables(spark, request.getfixturevalue(data))
    for at in ("2024-09-01", "2024-10-01", "2024-12-01", "2025-01-01"):  # November was left out
        _same(refresh_features(tables, at, str(tmp_path)), point_in_time_features(tables, at))


def test_late_future_and_repeated_rows(spark, odd, tmp_path):
    tables = load_tables(spark, odd)
    customer = tables["customers"].limit(1).withColumn("created_date", F.lit("2024-01-05").cast("date"))
    one = customer.first().customer_id
    rows = [("2024-03-10", "2024-06-15 00:00:00", 10),  # arrives three months late
            ("2024-05-31", "2024-06-01 00:00:00", 20), ("2024-05-31", "2024-06-01 00:00:00", 20),
            ("2024-06-20", "2024-05-20 00:00:00", 60)]  # delivered before its date
    template = tables["usage_data"].limit(1).drop("usage_date", "loaded_at", "monthly_minutes", "customer_id")
    usage = template.crossJoin(spark.createDataFrame(rows, "d string, l string, monthly_minutes int")).select(
        "*", F.lit(one).alias("customer_id"), F.col("d").cast("date").alias("usage_date"),
        F.col("l").cast("timestamp_ntz").alias("loaded_at"))
    tables |= {"customers": customer, "usage_data": usage}
    means = {}
    for at in ("2024-05-01", "2024-06-01", "2024-07-01", "2025-04-01"):
        table = refresh_features(tables, at, str(tmp_path))
        _same(table, point_in_time_features(tables, at))
        means[at] = table.first().avg_monthly_minutes
    assert means == {"2024-05-01": 0, "2024-06-01": 20, "2024-07-01": 27.5, "2025-04-01": 100 / 3}


def test_rerun_changes_nothing_and_an_interrupted_refresh_is_repeated(spark, odd, tmp_path):
    tables = load_tables(spark, odd)
    first = refresh_features(tables, "2024-11-01", str(tmp_path)).collect()
    refresh_features(tables, "2024-12-01", str(tmp_path))
    assert refresh_features(tables, "2024-11-01", str(tmp_path)).collect() == first
    (tmp_path / "features" / "refresh=2024-12-01" / "_SUCCESS").unlink()  # as if it had stopped there
    _same(refresh_features(tables, "2025-01-01", str(tmp_path)), point_in_time_features(tables, "2025-01-01"))
    with pytest.raises(ValueError, match="later"):
        refresh_features(tables, "2024-10-01", str(tmp_path))
    with pytest.raises(ValueError, match="start of a month"):
        refresh_features(tables, "2025-02-02", str(tmp_path))


def test_job_goes_on_in_its_folder(spark, sf001, tmp_path):
    jobs.incremental_feature_refresh(spark, sf001, "2024-10-01", "2024-11-01", str(tmp_path))
    table = jobs.incremental_feature_refresh(spark, sf001, "2024-10-01", "2025-01-01", str(tmp_path))
    _same(table, jobs.point_in_time_features(spark, sf001, "2025-01-01"))
