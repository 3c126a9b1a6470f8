"""Jobs that keep something: saved models, restarted streams, snapshots, typed CSV columns."""

import time

import pytest
from pyspark.sql import functions as F

from churnlab import jobs
from churnlab.plans import training as T


@pytest.mark.parametrize(("job", "table"), [
    ("streaming_payment_risk", "payments"), ("streaming_support_load", "support_tickets"),
    ("streaming_engagement_metrics", "engagement_analytics"),
    ("streaming_competitor_alerts", "customer_interactions")])
def test_streams_go_on_where_they_stopped(spark, sf001, tmp_path, job, table):
    rows = spark.read.parquet(f"{sf001}/{table}.parquet")
    half = F.pmod(F.xxhash64("customer_id"), F.lit(2)) == 0
    run, target = getattr(jobs, job), f"{tmp_path}/{table}.parquet"
    rows.where(half).write.parquet(target)
    run(spark, str(tmp_path), folder=f"{tmp_path}/state").count()
    time.sleep(1)
    rows.where(~half).write.mode("append").parquet(target)
    got = run(spark, str(tmp_path), folder=f"{tmp_path}/state")
    keys = [c for c in got.columns if c != "alert_time"]
    want = run(spark, sf001).select(*keys).collect()
    assert sorted(map(str, got.select(*keys).collect())) == sorted(map(str, want))


def test_snapshots_equal_point_in_time_features(spark, sf001):
    snapshots = jobs.monthly_signal_snapshots(spark, sf001, first="2024-07-01", months=1)
    columns = ["customer_id", "late_payments_count", "total_support_tickets", "competitor_offers_received"]
    features = jobs.point_in_time_features(spark, sf001, "2024-07-01 00:00:00")
    both = snapshots.select(*columns).join(features.select("customer_id"), "customer_id", "left_semi")
    assert sorted(both.collect()) == sorted(features.select(*columns).collect())
