"""Per-customer metric sets: every base customer, its fact summary, defaults and a band.

A metric set left-joins one summary onto the customer base on ``customer_id``; customers
without fact rows keep their row and take the defaults (0, or 5 for satisfaction). Bands are
computed from the un-defaulted summary values, so a missing summary falls to each rule's last
label. The ``*_columns`` helpers hold the projections, which the feature extract reuses after
joining all five summaries onto one base.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions import bands
from churnlab.functions.clock import date_literal, resolve_as_of
from churnlab.operators import summaries as S
from churnlab.operators.windows import customer_base


def _zero(col: str, value=0) -> Column:
    return F.coalesce(F.col(col), F.lit(value))


def usage_columns() -> list[Column]:
    return [
        _zero("avg_monthly_minutes", 0.0).alias("avg_monthly_minutes"),
        _zero("avg_monthly_data_gb", 0.0).alias("avg_monthly_data_gb"),
        _zero("avg_monthly_sms", 0.0).alias("avg_monthly_sms"),
        _zero("total_service_calls").cast("bigint").alias("total_service_calls"),
        bands.data_usage_category("avg_monthly_data_gb").alias("data_usage_category"),
    ]


def payment_columns(include_total: bool = True) -> list[Column]:
    cols = [
        _zero("late_payments_count").cast("bigint").alias("late_payments_count"),
        _zero("avg_days_late", 0.0).alias("avg_days_late"),
        _zero("payment_failures").cast("bigint").alias("payment_failures"),
    ]
    if include_total:
        cols.append(_zero("total_payments").cast("bigint").alias("total_payments"))
    cols.append(bands.payment_risk_category("late_payments_count").alias("payment_risk_category"))
    return cols


def service_columns() -> list[Column]:
    return [
        _zero("total_support_tickets").cast("bigint").alias("total_support_tickets"),
        _zero("avg_resolution_days").cast("bigint").alias("avg_resolution_days"),
        _zero("escalated_tickets").cast("bigint").alias("escalated_tickets"),
        _zero("avg_satisfaction_score", 5.0).alias("avg_satisfaction_score"),
        bands.service_usage_category("escalated_tickets", "total_support_tickets")
        .alias("service_usage_category"),
    ]


def market_columns() -> list[Column]:
    return [
        _zero("competitor_offers_received").cast("bigint").alias("competitor_offers_received"),
        _zero("price_inquiries").cast("bigint").alias("price_inquiries"),
        _zero("plan_changes_last_year").cast("bigint").alias("plan_changes_last_year"),
        bands.competition_exposure("competitor_offers_received").alias("competition_exposure"),
    ]


def engagement_columns(as_of) -> list[Column]:
    """Days since the last login count calendar days up to the clock's date; no login gives
    NULL days and, by the band's ELSE branch, 'Active'."""
    today = date_literal(resolve_as_of(as_of).date())
    days = F.datediff(today, F.col("last_login_date"))
    return [
        days.cast("int").alias("days_since_last_login"),
        _zero("avg_monthly_sessions", 0.0).alias("avg_monthly_app_sessions"),
        _zero("avg_features_used", 0.0).alias("feature_usage_score"),
        bands.engagement_level(days).alias("engagement_level"),
    ]


def _with_base(customers: DataFrame, summary: DataFrame, as_of) -> DataFrame:
    base = customer_base(customers, as_of).select("customer_id")
    return base.join(summary, "customer_id", "left")


def usage_metrics(customers: DataFrame, usage: DataFrame, as_of=None) -> DataFrame:
    joined = _with_base(customers, S.usage_summary(usage, as_of), as_of)
    return joined.select("customer_id", *usage_columns())


def payment_metrics(customers: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    joined = _with_base(customers, S.payment_summary(payments, as_of), as_of)
    return joined.select("customer_id", *payment_columns())


def service_metrics(customers: DataFrame, tickets: DataFrame, as_of=None) -> DataFrame:
    joined = _with_base(customers, S.support_summary(tickets, as_of), as_of)
    return joined.select("customer_id", *service_columns())


def market_metrics(customers: DataFrame, interactions: DataFrame, as_of=None) -> DataFrame:
    joined = _with_base(customers, S.market_summary(interactions, as_of), as_of)
    return joined.select("customer_id", *market_columns())


def engagement_metrics(customers: DataFrame, activity: DataFrame, as_of=None) -> DataFrame:
    joined = _with_base(customers, S.engagement_summary(activity, as_of), as_of)
    return joined.select("customer_id", *engagement_columns(as_of))
