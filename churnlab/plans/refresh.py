"""Keep the feature table current month by month, reading only newly delivered fact rows.

Every refresh reduces the fact rows delivered since the one before to sums per customer and
calendar month, and keeps them in a folder of their own. The feature table then comes from the
kept sums of the months in each look-back window. A row that arrives late adds to the month of its
date, so it counts from the first refresh after its delivery for as long as the window covers it.
Distinct care calls can't be summed; they are kept as the set of calls per customer and month.

A refresh counts as done once its feature table is fully written. One that was interrupted is
simply run again: it replaces its own sums, and no other refresh reads them before it is done.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.clock import date_literal, minus_months, resolve_as_of, ts_literal
from churnlab.operators import windows as W
from churnlab.plans.features import behaviour_columns
from churnlab.sources.storage import finished_folders
from churnlab.sources.tables import SOURCE_TABLES, check_columns


@dataclass(frozen=True)
class MonthlySums:
    """What is kept of a fact table per customer and month, and the features made of it."""
    table: str
    date: str
    months: int
    kept: tuple[str, ...]
    features: tuple[str, ...]
    loaded: bool = False  # delivered at loaded_at; otherwise on the row's own date
    each: str | None = None  # keep every distinct value of this column instead of sums


def _mean(total: str, count: str) -> str:
    return f"try_divide(double(sum({total})), double(sum({count})))"


SUMS = {
    "usage": MonthlySums(
        "usage_data", "usage_date", W.USAGE_MONTHS,
        ("sum(monthly_minutes) AS minutes", "count(monthly_minutes) AS minutes_n",
         "sum(monthly_data_usage_gb) AS gb", "count(monthly_data_usage_gb) AS gb_n",
         "sum(monthly_sms_count) AS sms", "count(monthly_sms_count) AS sms_n"),
        (f"{_mean('minutes', 'minutes_n')} AS avg_monthly_minutes",
         f"{_mean('gb', 'gb_n')} AS avg_monthly_data_gb",
         f"{_mean('sms', 'sms_n')} AS avg_monthly_sms"), loaded=True),
    "service_calls": MonthlySums(
        "usage_data", "usage_date", W.USAGE_MONTHS, (),
        ("count(DISTINCT service_call_id) AS total_service_calls",),
        loaded=True, each="service_call_id"),
    "payments": MonthlySums(
        "payments", "payment_date", W.PAYMENT_MONTHS,
        ("count_if(payment_status = 'Late') AS late", "count_if(payment_status = 'Failed') AS failed",
         "sum(CASE WHEN payment_status = 'Late' THEN days_late ELSE 0 END) AS days",
         "count(CASE WHEN payment_status = 'Late' THEN days_late ELSE 0 END) AS days_n"),
        ("sum(late) AS late_payments_count", f"{_mean('days', 'days_n')} AS avg_days_late",
         "sum(failed) AS payment_failures"), loaded=True),
    "tickets": MonthlySums(
        "support_tickets", "created_date", W.SUPPORT_MONTHS,
        ("count(ticket_id) AS tickets", "count_if(escalated = 1) AS escalated",
         "sum(bigint(datediff(resolved_date, created_date))) AS days", "count(resolved_date) AS days_n",
         "sum(satisfaction_rating) AS rating", "count(satisfaction_rating) AS rating_n"),
        ("sum(tickets) AS total_support_tickets",
         "CASE WHEN sum(days_n) > 0 THEN sum(days) div sum(days_n) END AS avg_resolution_days",
         "sum(escalated) AS escalated_tickets", f"{_mean('rating', 'rating_n')} AS avg_satisfaction_score")),
    "contacts": MonthlySums(
        "customer_interactions", "interaction_date", W.INTERACTION_MONTHS,
        ("count_if(interaction_type = 'Competitor Offer') AS offers",
         "count_if(interaction_type = 'Price Inquiry') AS inquiries",
         "count_if(interaction_type = 'Plan Change') AS changes"),
        ("sum(offers) AS competitor_offers_received", "sum(inquiries) AS price_inquiries",
         "sum(changes) AS plan_changes_last_year")),
    "activity": MonthlySums(
        "engagement_analytics", "activity_date", W.ENGAGEMENT_MONTHS,
        ("max(login_date) AS login", "sum(monthly_sessions) AS sessions",
         "count(monthly_sessions) AS sessions_n", "sum(features_used_count) AS used",
         "count(features_used_count) AS used_n"),
        ("max(login) AS last_login_date", f"{_mean('sessions', 'sessions_n')} AS avg_monthly_sessions",
         f"{_mean('used', 'used_n')} AS avg_features_used")),
}


def delivered_sums(facts: DataFrame, spec: MonthlySums, at: dt.datetime,
                   since: dt.datetime | None) -> DataFrame:
    """Sums per customer and month of the rows delivered after the refresh ``since`` and up to ``at``.

    Rows older than the window of ``at`` are left out, since no later window covers them either.
    """
    rows = W.lookback(facts, spec.date, spec.months, at, is_date=False, until=not spec.loaded)
    if spec.loaded:
        rows = rows.where(F.col("loaded_at") <= ts_literal(at))
    if since is not None:
        rows = rows.where(F.col("loaded_at") > ts_literal(since) if spec.loaded
                          else F.col(spec.date) >= ts_literal(since))
    month = F.trunc(F.col(spec.date).cast("date"), "month").alias("month")
    if spec.each:
        return rows.where(F.col(spec.each).isNotNull()).select("customer_id", month, spec.each).distinct()
    return rows.groupBy("customer_id", month).agg(*map(F.expr, spec.kept))


def _name(at: dt.datetime) -> str:
    return f"refresh={at.date().isoformat()}"


def refresh_features(tables: Mapping[str, DataFrame], at, folder: str) -> DataFrame:
    """Bring the feature table in ``folder`` up to the month start ``at`` and return it.

    Equals ``point_in_time_features`` at that clock. The first refresh of a folder reads the whole
    windows, every later one only what was delivered since the one before. A refresh that is done
    already is returned as it was stored; one before the latest that was never run gives an error.
    """
    at = resolve_as_of(at)
    if at != at.replace(day=1, hour=0, minute=0, second=0, microsecond=0):
        raise ValueError(f"a refresh takes the start of a month, not {at}")
    for name in SOURCE_TABLES:
        check_columns(name, tables[name])
    spark = tables["customers"].sparkSession
    done = finished_folders(spark, f"{folder}/features")
    target = f"{folder}/features/{_name(at)}"
    if _name(at) in done:
        return spark.read.parquet(target)
    if done and done[-1] > _name(at):
        raise ValueError(f"{folder} is at {done[-1]} already, later than {at}")
    since = resolve_as_of(done[-1].split("=")[1]) if done else None

    out = W.customer_base(tables["customers"], at, until=True).select("customer_id")
    for name, spec in SUMS.items():
        delivered_sums(tables[spec.table], spec, at, since).write.mode("overwrite").parquet(
            f"{folder}/{name}/{_name(at)}")
        out = out.join(_window_features(spark, f"{folder}/{name}", spec, at, [*done, _name(at)]),
                       "customer_id", "left")
    out.select("customer_id", *behaviour_columns(at)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _window_features(spark: SparkSession, path: str, spec: MonthlySums, at: dt.datetime,
                     refreshes: list[str]) -> DataFrame:
    """Features of each customer from the kept sums of the months in the window of ``at``."""
    kept = spark.read.parquet(*[f"{path}/{name}" for name in refreshes])
    months = kept.where((F.col("month") >= date_literal(minus_months(at, spec.months).date()))
                        & (F.col("month") < date_literal(at.date())))
    return months.groupBy("customer_id").agg(*map(F.expr, spec.features))
