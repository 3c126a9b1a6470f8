"""Population and look-back filters.

Windows start at ``as_of`` minus whole calendar months and are inclusive with no upper bound:
rows dated after the clock still count, as in the original extract. The back-test form
(``until=True``) closes the window at the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from churnlab.functions.clock import resolve_as_of, since
from churnlab.sources.tables import CUSTOMER_COLUMNS

# Look-back lengths, in months, of the population and of each fact table.
BASE_MONTHS = 36
USAGE_MONTHS = 12
PAYMENT_MONTHS = 24
SUPPORT_MONTHS = 12
INTERACTION_MONTHS = 12
ENGAGEMENT_MONTHS = 6
TREND_MONTHS = 24


def lookback(df: DataFrame, col: str, months: int, as_of=None, *, is_date: bool = True,
             until: bool = False) -> DataFrame:
    """Rows with ``col >= as_of - months`` (time of day kept, month ends clamped).

    NULL dates drop out. The bound is a literal on the bare column, so it is pushed into the
    Parquet scan and, on date-partitioned storage, prunes partitions.
    """
    return df.where(since(col, resolve_as_of(as_of), months, is_date=is_date, until=until))


def usage_lookback_rows(usage: DataFrame, as_of=None, months: int = USAGE_MONTHS) -> DataFrame:
    """Usage rows inside the look-back window, future-dated rows included."""
    return lookback(usage, "usage_date", months, as_of)


def customer_base(customers: DataFrame, as_of=None, *, until: bool = False) -> DataFrame:
    """Customers created in the last three years, with their 24 stored columns."""
    return lookback(customers, "created_date", BASE_MONTHS, as_of, until=until).select(
        *CUSTOMER_COLUMNS)


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows complete enough to model: both charges present and at least one month of tenure.
    Rows with a NULL label stay."""
    return df.where(df.monthly_charges.isNotNull() & df.total_charges.isNotNull()
                    & (df.tenure_months >= 1))


def complete_records(customers: DataFrame, as_of=None) -> DataFrame:
    """Recent complete customers with their tenure, charges and label."""
    return complete_rows(customer_base(customers, as_of)).select(
        "customer_id", "tenure_months", "monthly_charges", "total_charges", "churn_flag")


def as_of_or_default(as_of) -> dt.datetime:
    return resolve_as_of(as_of)
