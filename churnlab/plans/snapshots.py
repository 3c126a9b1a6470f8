"""Month-by-month back-test history of churn signals.

Each snapshot date S is a point-in-time run: customers created in [S - 3 years, S), facts
dated in [S - N months, S), and payments only if they had arrived (loaded_at <= S). Rather than
running one job per snapshot (one scan of every table per month), each fact row is exploded
into exactly the snapshots whose window contains it (at most one per month in the range) and
all snapshots are aggregated together, grouped by (snapshot_date, customer_id). Every table is
read once whatever the number of snapshots, and the work per row is bounded by the number of
snapshot dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions import bands
from churnlab.functions.clock import date_literal, minus_months, resolve_as_of, ts_literal
from churnlab.operators import windows as W

SNAPSHOT_COLUMNS = ["snapshot_date", "customer_id", "late_payments_count",
                    "total_support_tickets", "competitor_offers_received",
                    "days_since_last_login", "engagement_level", "churn"]


def snapshot_dates(first, months: int) -> list[dt.date]:
    start = resolve_as_of(first)
    return [minus_months(start, -k).date() for k in range(months)]


def _windows(col: Column, dates: list[dt.date], months: int, is_date: bool = True,
             loaded: Column | None = None) -> Column:
    """Snapshot dates whose window [S - months, S) contains ``col`` (and, with ``loaded``,
    whose clock is not before the row's arrival)."""
    arr = F.array(*[date_literal(d) for d in dates])

    def keep(s):
        start = F.add_months(s, -months)
        if is_date:
            cond = (col < s) & (col >= start)
        else:
            cond = (col < s.cast("timestamp_ntz")) & (col >= start.cast("timestamp_ntz"))
        if loaded is not None:
            cond = cond & (loaded <= s.cast("timestamp_ntz"))
        return cond
    return F.filter(arr, keep)


def _exploded(df: DataFrame, col: str, dates: list[dt.date], months: int, *,
              is_date: bool = True, loaded: str | None = None) -> DataFrame:
    lo = minus_months(dt.datetime.combine(dates[0], dt.time()), months)
    hi = dt.datetime.combine(dates[-1], dt.time())
    c = F.col(col)
    if is_date:
        bounded = df.where((c >= date_literal(lo.date())) & (c < date_literal(hi.date())))
    else:
        bounded = df.where((c >= ts_literal(lo))
                           & (c < ts_literal(hi)))
    snaps = _windows(c, dates, months, is_date, F.col(loaded) if loaded else None)
    return bounded.withColumn("snapshot_date", F.explode(snaps))


def signal_snapshots(tables: Mapping[str, DataFrame], first="2024-01-01", months: int = 12
                     ) -> DataFrame:
    """One row per (snapshot date, customer created in the three years before it)."""
    dates = snapshot_dates(first, months)
    keys = ["snapshot_date", "customer_id"]
    base = _exploded(tables["customers"], "created_date", dates, W.BASE_MONTHS).select(
        *keys, F.col("churn_flag").alias("churn"))
    pay = _exploded(tables["payments"], "payment_date", dates, W.PAYMENT_MONTHS,
                    loaded="loaded_at").groupBy(*keys).agg(
        F.count_if(F.col("payment_status") == "Late").alias("late_payments_count"))
    tickets = _exploded(tables["support_tickets"], "created_date", dates,
                        W.SUPPORT_MONTHS).groupBy(*keys).agg(
        F.count("ticket_id").alias("total_support_tickets"))
    offers = _exploded(tables["customer_interactions"], "interaction_date", dates,
                       W.INTERACTION_MONTHS, is_date=False).groupBy(*keys).agg(
        F.count_if(F.col("interaction_type") == "Competitor Offer")
        .alias("competitor_offers_received"))
    logins = _exploded(tables["engagement_analytics"], "activity_date", dates,
                       W.ENGAGEMENT_MONTHS).groupBy(*keys).agg(
        F.max("login_date").alias("last_login_date"))
    joined = (base.join(pay, keys, "left").join(tickets, keys, "left")
              .join(offers, keys, "left").join(logins, keys, "left"))
    days = F.datediff(F.col("snapshot_date"), F.col("last_login_date"))
    return joined.select(
        "snapshot_date", "customer_id",
        F.coalesce("late_payments_count", F.lit(0)).cast("bigint").alias("late_payments_count"),
        F.coalesce("total_support_tickets", F.lit(0)).cast("bigint").alias("total_support_tickets"),
        F.coalesce("competitor_offers_received", F.lit(0)).cast("bigint")
        .alias("competitor_offers_received"),
        days.cast("int").alias("days_since_last_login"),
        bands.engagement_level(days).alias("engagement_level"),
        F.col("churn").cast("int").alias("churn"))


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write one partition per snapshot date; a rerun replaces only the dates it writes."""
    (snapshots.repartition("snapshot_date", "customer_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(path))
