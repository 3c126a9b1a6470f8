"""Streaming jobs agree with their batch definitions whatever the arrival order and batch
size, and a restart from the checkpoint neither loses nor recounts rows."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import Window

from churnlab.functions import bands
from churnlab.operators import summaries as S
from churnlab.operators.windows import lookback
from churnlab.sources.tables import read_table
from churnlab.streaming import measures as SM
from churnlab.streaming.alerts import run_competitor_alerts
from churnlab.streaming.sinks import stream_table


def _shuffled_files(df, folder, parts):
    """Write the rows in random order across several files, one file per part."""
    rows = df.withColumn("_part", (F.rand(7) * parts).cast("int"))
    for p in range(parts):
        rows.where(F.col("_part") == p).drop("_part").orderBy(F.rand(p)).coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(parts)]


def _stage(spark, files, upto, target):
    """Make the first ``upto`` part folders visible in ``target`` as plain files."""
    for i, f in enumerate(files[:upto]):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                dst = os.path.join(target, f"p{i}-{name}")
                if not os.path.exists(dst):
                    os.link(os.path.join(f, name), dst)


def test_payment_risk_stream_restarts_without_recount(spark, odd):
    payments = read_table(spark, odd, "payments")
    work = tempfile.mkdtemp(prefix="stream-pay-")
    files = _shuffled_files(payments, os.path.join(work, "parts"), 4)
    src = os.path.join(work, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _stage(spark, files, 2, src)
    source = stream_table(spark, src, payments.schema, max_files_per_trigger=1)
    SM.run_payment_risk(spark, source, out, ckpt)
    _stage(spark, files, 4, src)
    source = stream_table(spark, src, payments.schema, max_files_per_trigger=1)
    _, sink = SM.run_payment_risk(spark, source, out, ckpt)
    got = SM.payment_risk_view(sink.read(spark))
    want = S.payment_summary(payments).select(
        "customer_id", "late_payments_count", "payment_failures",
        bands.payment_risk_category("late_payments_count").alias("payment_risk_category"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_engagement_stream_matches_batch(spark, odd):
    activity = read_table(spark, odd, "engagement_analytics")
    work = tempfile.mkdtemp(prefix="stream-eng-")
    files = _shuffled_files(activity, os.path.join(work, "parts"), 3)
    src = os.path.join(work, "src")
    os.makedirs(src)
    _stage(spark, files, 3, src)
    source = stream_table(spark, src, activity.schema, max_files_per_trigger=1)
    _, sink = SM.run_engagement_metrics(spark, source, os.path.join(work, "out"),
                                        os.path.join(work, "ckpt"))
    got = SM.engagement_view(sink.read(spark))
    days = F.datediff(F.lit("2025-01-01").cast("date"), "last_login_date")
    want = S.engagement_summary(activity).withColumn("engagement_level",
                                                     bands.engagement_level(days))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_support_load_stream_counts_every_version(spark, odd):
    tickets = read_table(spark, odd, "support_tickets")
    work = tempfile.mkdtemp(prefix="stream-sup-")
    files = _shuffled_files(tickets, os.path.join(work, "parts"), 3)
    src = os.path.join(work, "src")
    os.makedirs(src)
    _stage(spark, files, 3, src)
    source = stream_table(spark, src, tickets.schema, max_files_per_trigger=1)
    _, sink = SM.run_support_load(spark, source, os.path.join(work, "out"),
                                  os.path.join(work, "ckpt"))
    got = sink.read(spark).select("customer_id", "created_date", "tickets", "escalated",
                                  "open_tickets")
    want = SM.support_load_stream(tickets)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_competitor_alerts_once_per_customer(spark, odd):
    contacts = read_table(spark, odd, "customer_interactions")
    work = tempfile.mkdtemp(prefix="stream-alert-")
    files = _shuffled_files(contacts, os.path.join(work, "parts"), 4)
    src = os.path.join(work, "src")
    os.makedirs(src)
    out, alerts, ckpt = (os.path.join(work, x) for x in ("out", "alerts", "ckpt"))
    _stage(spark, files, 2, src)
    run_competitor_alerts(spark, stream_table(spark, src, contacts.schema, 1), out, alerts, ckpt)
    _stage(spark, files, 4, src)
    _, sink = run_competitor_alerts(spark, stream_table(spark, src, contacts.schema, 1),
                                    out, alerts, ckpt)
    got = sink.table.read(spark)
    offers = lookback(contacts, "interaction_date", 12, is_date=False).where(
        F.col("interaction_type") == "Competitor Offer")
    order = Window.partitionBy("customer_id").orderBy("interaction_date", "interaction_id")
    ranked = offers.withColumn("_k", F.row_number().over(order)).withColumn(
        "offers", F.count(F.lit(1)).over(Window.partitionBy("customer_id")))
    want = ranked.where((F.col("_k") == 3) & (F.col("offers") > 2)).select(
        "customer_id", "offers", F.col("interaction_date").alias("alert_time"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    sent = spark.read.parquet(alerts)
    assert sent.count() == want.count()
    assert sent.select("customer_id").distinct().count() == want.count()
