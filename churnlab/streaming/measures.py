"""Streaming versions of the per-customer measures.

Each job reads its fact table as a stream, keeps the running aggregate per key in Spark's
state store (checkpointed with the stream), and upserts the changed keys of every
micro-batch into an output table. Rows may arrive in any order and in any batch size; after
all rows have arrived the output equals the batch computation over the same rows. Filters
on the look-back window are stateless and run before the state store. The state holds one
small row per key (sums and counts, never the raw rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions import bands
from churnlab.functions.clock import date_literal, resolve_as_of
from churnlab.operators import windows as W
from churnlab.streaming.sinks import UpsertSink


def _run(agg: DataFrame, sink: UpsertSink, checkpoint: str, once: bool = True):
    writer = (agg.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def engagement_stream(rows: DataFrame, as_of=None) -> DataFrame:
    """Running six-month engagement aggregate per customer (sums and counts)."""
    recent = W.lookback(rows, "activity_date", W.ENGAGEMENT_MONTHS, as_of)
    return recent.groupBy("customer_id").agg(
        F.max("login_date").alias("last_login_date"),
        F.sum("monthly_sessions").alias("_sessions"), F.count("monthly_sessions").alias("_ns"),
        F.sum("features_used_count").alias("_features"),
        F.count("features_used_count").alias("_nf"))


def engagement_view(table: DataFrame, as_of=None) -> DataFrame:
    today = date_literal(resolve_as_of(as_of).date())
    days = F.datediff(today, F.col("last_login_date"))
    return table.select(
        "customer_id", "last_login_date",
        F.try_divide(F.col("_sessions").cast("double"), F.col("_ns").cast("double"))
        .alias("avg_monthly_sessions"),
        F.try_divide(F.col("_features").cast("double"), F.col("_nf").cast("double"))
        .alias("avg_features_used"),
        bands.engagement_level(days).alias("engagement_level"))


def run_engagement_metrics(spark: SparkSession, source: DataFrame, output: str,
                           checkpoint: str, as_of=None, once: bool = True):
    """Keep per-customer six-month engagement measures current in ``output``."""
    sink = UpsertSink(output, ["customer_id"])
    return _run(engagement_stream(source, as_of), sink, checkpoint, once), sink


def payment_risk_stream(rows: DataFrame, as_of=None) -> DataFrame:
    recent = W.lookback(rows, "payment_date", W.PAYMENT_MONTHS, as_of)
    return recent.groupBy("customer_id").agg(
        F.count_if(F.col("payment_status") == "Late").alias("late_payments_count"),
        F.count_if(F.col("payment_status") == "Failed").alias("payment_failures"))


def payment_risk_view(table: DataFrame) -> DataFrame:
    return table.select("customer_id", "late_payments_count", "payment_failures",
                        bands.payment_risk_category("late_payments_count")
                        .alias("payment_risk_category"))


def run_payment_risk(spark: SparkSession, source: DataFrame, output: str, checkpoint: str,
                     as_of=None, once: bool = True):
    """Keep each customer's two-year late and failed counts and risk band current."""
    sink = UpsertSink(output, ["customer_id"])
    return _run(payment_risk_stream(source, as_of), sink, checkpoint, once), sink


def support_load_stream(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id", "created_date").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("escalated") == 1).alias("escalated"),
        F.count_if(F.col("resolved_date").isNull()).alias("open_tickets"))


def run_support_load(spark: SparkSession, source: DataFrame, output: str, checkpoint: str,
                     once: bool = True):
    """Running daily ticket, escalation and open-ticket counts per customer."""
    sink = UpsertSink(output, ["customer_id", "created_date"])
    return _run(support_load_stream(source), sink, checkpoint, once), sink
