"""Band rules of the churn feature table.

Each rule is a searched CASE whose branches are tested in order; the first match wins and a
NULL input falls through to the last label, exactly like SQL ``CASE WHEN ... ELSE``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def data_usage_category(avg_gb: str | Column) -> Column:
    c = _col(avg_gb)
    return F.when(c > 10, "Heavy").when(c > 2, "Medium").otherwise("Light")


def payment_risk_category(late: str | Column) -> Column:
    c = _col(late)
    return F.when(c > 3, "High Risk").when(c > 1, "Medium Risk").otherwise("Low Risk")


def service_usage_category(escalated: str | Column, total: str | Column) -> Column:
    e, t = _col(escalated), _col(total)
    return (F.when(e > 2, "High Maintenance")
            .when(t > 5, "Medium Maintenance")
            .otherwise("Low Maintenance"))


def competition_exposure(offers: str | Column) -> Column:
    c = _col(offers)
    return (F.when(c > 2, "High Competition Exposure")
            .when(c > 0, "Medium Competition Exposure")
            .otherwise("Low Competition Exposure"))


def engagement_level(days: str | Column, missing_label: str = "Active") -> Column:
    """Days since the last login. A customer without any login falls to ``missing_label``,
    which by default is 'Active', as in the original rule's ELSE branch."""
    c = _col(days)
    rule = F.when(c > 30, "Inactive").when(c > 7, "Low Activity")
    if missing_label != "Active":
        rule = rule.when(c.isNull(), missing_label)
    return rule.otherwise("Active")


def customer_lifetime_category(tenure: str | Column) -> Column:
    c = _col(tenure)
    return (F.when(c <= 12, "New Customer")
            .when(c <= 36, "Established Customer")
            .otherwise("Long-term Customer"))


def customer_value_segment(monthly: str | Column) -> Column:
    c = _col(monthly)
    return F.when(c < 50, "Low Value").when(c < 100, "Medium Value").otherwise("High Value")


# Right-closed tenure bins (lower exclusive, upper inclusive) and their labels.
TENURE_BINS = [(0, 12, "0-1 year"), (12, 24, "1-2 years"), (24, 48, "2-4 years"),
               (48, 72, "4-6 years"), (72, None, "6+ years")]


def tenure_group(tenure: str | Column) -> Column:
    """Right-closed bins; tenure 0, negative or NULL has no bin and gives NULL."""
    c = _col(tenure)
    rule = None
    for low, high, label in TENURE_BINS:
        cond = (c > low) if high is None else ((c > low) & (c <= high))
        rule = F.when(cond, label) if rule is None else rule.when(cond, label)
    return rule


# Probability bands of scored rows, right-closed: (0, 0.3] Low, (0.3, 0.7] Medium, (0.7, 1] High.
RISK_CATEGORY_BINS = [(0.0, 0.3, "Low"), (0.3, 0.7, "Medium"), (0.7, 1.0, "High")]


def risk_category(prob: str | Column) -> Column:
    """Right-closed probability bins; exactly 0 (and NULL) has no bin and gives NULL."""
    c = _col(prob)
    rule = None
    for low, high, label in RISK_CATEGORY_BINS:
        cond = (c > low) & (c <= high)
        rule = F.when(cond, label) if rule is None else rule.when(cond, label)
    return rule


# Left-closed risk segments used for counting: >= 0.7 high, [0.3, 0.7) medium, < 0.3 low.
RISK_SEGMENTS = ["High Risk", "Medium Risk", "Low Risk"]


def risk_segment(prob: str | Column, high: float = 0.7, medium: float = 0.3) -> Column:
    c = _col(prob)
    return (F.when(c >= high, "High Risk")
            .when(c >= medium, "Medium Risk")
            .when(c.isNotNull(), "Low Risk"))
