"""Forecast who leaves within the next months, from what was known at the start of them.

A model is trained at one clock, on customers whose next months are over by now, and scores the
customers of a later clock. At both, a customer's behaviour is what could be seen on that day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.clock import date_literal, first_date_on_or_after, minus_months, resolve_as_of
from churnlab.plans.features import point_in_time_features
from churnlab.sources.tables import CUSTOMER_COLUMNS

#: Customer columns that are ids or dates, or that give away when somebody left.
_NOT_FEATURES = {"customer_id", "created_date", "last_update_date", "tenure_months", "total_charges",
                 "churn_flag"}
ATTRIBUTES = [c for c in CUSTOMER_COLUMNS if c not in _NOT_FEATURES]


def customers_at(tables: Mapping[str, DataFrame], at, months: int = 3) -> DataFrame:
    """Customers still there at the clock ``at``: customer_id, attributes, behaviour, churn.

    ``churn`` is 1 for those who left within ``months`` of the clock, 0 for those who stayed longer,
    and NULL where no label is stored. Customers who left without a known date are left out, since
    nobody can tell whether they were still there.
    """
    at = resolve_as_of(at)
    begin, end = (date_literal(first_date_on_or_after(t)) for t in (at, minus_months(at, -months)))
    stayed, left = F.coalesce(F.col("churn_flag") != 1, F.lit(True)), F.col("last_update_date")
    churn = F.when(F.col("churn_flag").isNotNull(), (~stayed & (left < end)).cast("int"))
    there = (tables["customers"].where(stayed | (left >= begin))
             .select("customer_id", *ATTRIBUTES, churn.alias("churn")))
    return there.join(point_in_time_features(tables, at), "customer_id")
