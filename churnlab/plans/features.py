"""The per-customer churn feature table and its back-test variants.

``churn_features`` is the main extract: the recent customer base joined to five fact
summaries, one row per customer, 50 columns. The summaries are reduced to one row per
customer *before* the joins, so facts never fan out against each other, and all five joins
hang off a single read of the customer base. Every join is an equi-join on ``customer_id``;
the aggregates come out hash-partitioned on that key, so Spark can line the sort-merge joins
up without re-shuffling them. No side is broadcast by hint: both sides grow with the customer
count, and adaptive execution switches a join to broadcast only when its measured size is
under the configured threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions import bands
from churnlab.functions.clock import resolve_as_of, ts_literal
from churnlab.operators import metrics as M
from churnlab.operators import summaries as S
from churnlab.operators.windows import complete_rows, customer_base
from churnlab.sources.tables import SOURCE_TABLES, check_columns

# Output columns of the feature table, in order.
FEATURE_COLUMNS = [
    "customer_id", "gender", "age", "senior_citizen", "partner", "dependents",
    "tenure_months", "phone_service", "multiple_lines", "internet_service", "online_security",
    "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies",
    "contract_type", "paperless_billing", "payment_method", "monthly_charges", "total_charges",
    "avg_monthly_minutes", "avg_monthly_data_gb", "avg_monthly_sms", "total_service_calls",
    "data_usage_category", "late_payments_count", "avg_days_late", "payment_failures",
    "payment_risk_category", "total_support_tickets", "avg_resolution_days",
    "escalated_tickets", "avg_satisfaction_score", "service_usage_category",
    "competitor_offers_received", "price_inquiries", "plan_changes_last_year",
    "competition_exposure", "days_since_last_login", "avg_monthly_app_sessions",
    "feature_usage_score", "engagement_level", "customer_lifetime_category",
    "customer_value_segment", "lifetime_value", "churn", "created_date", "last_update_date",
    "extraction_date",
]

# Behaviour columns shared by the extract and its back-test variant.
BEHAVIOUR_COLUMNS = FEATURE_COLUMNS[21:43]

# Band columns of the feature table.
BAND_COLUMNS = ["data_usage_category", "payment_risk_category", "service_usage_category",
                "competition_exposure", "engagement_level", "customer_lifetime_category",
                "customer_value_segment"]


def _joined(base: DataFrame, tables: Mapping[str, DataFrame], as_of: dt.datetime, *,
            until: bool = False, loaded_by=None) -> DataFrame:
    out = base
    for summary in (
        S.usage_summary(tables["usage_data"], as_of, until=until, loaded_by=loaded_by),
        S.payment_summary(tables["payments"], as_of, until=until, loaded_by=loaded_by),
        S.support_summary(tables["support_tickets"], as_of, until=until),
        S.market_summary(tables["customer_interactions"], as_of, until=until),
        S.engagement_summary(tables["engagement_analytics"], as_of, until=until),
    ):
        out = out.join(summary, "customer_id", "left")
    return out


def behaviour_columns(as_of) -> list[Column]:
    """``BEHAVIOUR_COLUMNS`` from the joined summaries, with their defaults and bands."""
    return [*M.usage_columns(), *M.payment_columns(include_total=False), *M.service_columns(),
            *M.market_columns(), *M.engagement_columns(as_of)]


def churn_features(tables: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    """The 50-column churn feature table as of ``as_of``, ordered by customer_id."""
    return unordered_churn_features(tables, as_of).orderBy("customer_id")


def unordered_churn_features(tables: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    """The churn feature table in any order. Sorting computes all its rows once more, to find the
    ranges, so jobs that don't need the order take this one."""
    as_of = resolve_as_of(as_of)
    for name in SOURCE_TABLES:
        check_columns(name, tables[name])
    base = complete_rows(customer_base(tables["customers"], as_of))
    joined = _joined(base, tables, as_of)
    stored = [F.col(c) for c in FEATURE_COLUMNS[:21]]
    return joined.select(
        *stored,
        *behaviour_columns(as_of),
        bands.customer_lifetime_category("tenure_months").alias("customer_lifetime_category"),
        bands.customer_value_segment("monthly_charges").alias("customer_value_segment"),
        (F.col("monthly_charges") * F.col("tenure_months")).cast("decimal(18,2)")
        .alias("lifetime_value"),
        F.col("churn_flag").alias("churn"),
        "created_date", "last_update_date",
        ts_literal(as_of).alias("extraction_date"),
    )


def write_churn_features(features: DataFrame, path: str) -> None:
    """Write the feature table as Parquet, replacing earlier output.

    The frame is range-partitioned on customer_id by its sort, so the files come out in key
    order and each holds a contiguous key range.
    """
    features.write.mode("overwrite").parquet(path)


def point_in_time_features(tables: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    """Back-test behaviour columns: windows closed at ``as_of`` and late arrivals excluded.

    The base is customers created in [as_of - 3 years, as_of); usage and payment rows that
    were loaded after the clock are left out, so the result is what a run on that day could
    have seen. No completeness filter is applied.
    """
    as_of = resolve_as_of(as_of)
    for name in SOURCE_TABLES:
        check_columns(name, tables[name])
    base = customer_base(tables["customers"], as_of, until=True).select("customer_id")
    joined = _joined(base, tables, as_of, until=True, loaded_by=ts_literal(as_of))
    return joined.select("customer_id", *behaviour_columns(as_of))
