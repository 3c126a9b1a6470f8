"""Per-customer summaries of the five dated fact tables.

Each summary filters one fact table to its look-back window and groups by ``customer_id``.
Spark plans these as a partial (map-side) aggregate, one shuffle on the key and a final
aggregate, so a customer holding a large share of the rows (a corporate account) is reduced
inside every map task before the shuffle and never lands whole on one task. The distinct
count of care calls is planned with an extra shuffle on (customer, call) pairs, which spreads
a hot customer's calls over all tasks before they are counted.

Repeated rows count each time they are stored; text matches are exact and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators import windows as W


def _mean(col: str):
    """Mean over non-NULL values as a double; NULL when there are none.

    The sum is taken exactly (integer or decimal) and divided once, so the result does not
    depend on the order in which partial sums are combined.
    """
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def usage_summary(usage: DataFrame, as_of=None, *, until: bool = False,
                  loaded_by=None) -> DataFrame:
    """Twelve-month mean minutes, data volume and messages, and distinct care calls."""
    rows = W.lookback(usage, "usage_date", W.USAGE_MONTHS, as_of, until=until)
    if loaded_by is not None:
        rows = rows.where(F.col("loaded_at") <= loaded_by)
    return rows.groupBy("customer_id").agg(
        _mean("monthly_minutes").alias("avg_monthly_minutes"),
        _mean("monthly_data_usage_gb").alias("avg_monthly_data_gb"),
        _mean("monthly_sms_count").alias("avg_monthly_sms"),
        F.count_distinct("service_call_id").alias("total_service_calls"),
    )


def payment_summary(payments: DataFrame, as_of=None, *, until: bool = False,
                    loaded_by=None) -> DataFrame:
    """Two-year late and failed counts, payment count, and mean days late.

    The mean runs over all payments with non-Late rows counting 0 days; a Late row without
    a days_late value is left out of the mean.
    """
    rows = W.lookback(payments, "payment_date", W.PAYMENT_MONTHS, as_of, until=until)
    if loaded_by is not None:
        rows = rows.where(F.col("loaded_at") <= loaded_by)
    is_late = F.coalesce(F.col("payment_status") == "Late", F.lit(False))
    is_failed = F.coalesce(F.col("payment_status") == "Failed", F.lit(False))
    return rows.groupBy("customer_id").agg(
        F.count_if(is_late).alias("late_payments_count"),
        F.avg(F.when(is_late, F.col("days_late")).otherwise(F.lit(0)).cast("double"))
        .alias("avg_days_late"),
        F.count_if(is_failed).alias("payment_failures"),
        F.count("payment_id").alias("total_payments"),
    )


def support_summary(tickets: DataFrame, as_of=None, *, until: bool = False) -> DataFrame:
    """One-year ticket count, truncated mean resolution days, escalations and satisfaction.

    Every stored ticket version counts. Resolution days are whole days between the dates
    (negative allowed); their mean is truncated toward zero, as integer AVG does in SQL.
    """
    rows = W.lookback(tickets, "created_date", W.SUPPORT_MONTHS, as_of, until=until)
    days = F.datediff("resolved_date", "created_date")
    return (rows.groupBy("customer_id").agg(
        F.count("ticket_id").alias("total_support_tickets"),
        F.sum(days.cast("bigint")).alias("_days_sum"),
        F.count(days).alias("_days_n"),
        F.count_if(F.col("escalated") == 1).alias("escalated_tickets"),
        _mean("satisfaction_rating").alias("avg_satisfaction_score"),
    ).select(
        "customer_id", "total_support_tickets",
        F.expr("CASE WHEN _days_n > 0 THEN _days_sum div _days_n END")
        .alias("avg_resolution_days"),
        "escalated_tickets", "avg_satisfaction_score",
    ))


def market_summary(interactions: DataFrame, as_of=None, *, until: bool = False) -> DataFrame:
    """One-year counts of competitor offers, price inquiries and plan changes."""
    rows = W.lookback(interactions, "interaction_date", W.INTERACTION_MONTHS, as_of,
                      is_date=False, until=until)
    t = F.col("interaction_type")
    return rows.groupBy("customer_id").agg(
        F.count_if(t == "Competitor Offer").alias("competitor_offers_received"),
        F.count_if(t == "Price Inquiry").alias("price_inquiries"),
        F.count_if(t == "Plan Change").alias("plan_changes_last_year"),
    )


def engagement_summary(activity: DataFrame, as_of=None, *, until: bool = False) -> DataFrame:
    """Six-month latest login and mean sessions and features used (window on activity_date)."""
    rows = W.lookback(activity, "activity_date", W.ENGAGEMENT_MONTHS, as_of, until=until)
    return rows.groupBy("customer_id").agg(
        F.max("login_date").alias("last_login_date"),
        _mean("monthly_sessions").alias("avg_monthly_sessions"),
        _mean("features_used_count").alias("avg_features_used"),
    )
