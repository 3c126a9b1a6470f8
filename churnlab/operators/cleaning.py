"""Clean the churn inputs: repeated deliveries, ticket versions, stray spellings, unknown customers.

Each table is brought into canonical form and reduced to distinct rows before anything is joined,
so repeats collapse inside the tasks that read them, and a customer who holds a tenth of all rows is
spread by the other columns. Cleaned rows and rows of unknown customers are written in one pass, as
two parts of the same folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.operators.integrity import CANONICAL_VALUES, normalise_text
from churnlab.sources.tables import SOURCE_TABLES

_KNOWN = "known_customer"


def canonical(table: str, column: str) -> Column:
    """The canonical spelling of a category the churn rules match on; other values stay."""
    value = normalise_text(F.col(column))
    found = F.coalesce(*[F.when(value == known.lower(), known)
                         for known in CANONICAL_VALUES[table, column]])
    return F.coalesce(found, F.col(column)).alias(column)


def merge_ticket_versions(tickets: DataFrame) -> DataFrame:
    """One row per customer and ticket: its latest version (the one resolved last), counted as
    escalated if any version was. Versions without a resolution date are the earliest."""
    rest = [c for c in tickets.columns if c not in ("customer_id", "ticket_id", "resolved_date", "escalated")]
    latest = F.max(F.struct("resolved_date", *rest, "escalated")).alias("latest")
    merged = tickets.groupBy("customer_id", "ticket_id").agg(latest, F.max("escalated").alias("escalated"))
    return merged.select(*[c if c in ("customer_id", "ticket_id", "escalated") else F.col(f"latest.{c}")
                           for c in tickets.columns])


def cleaned(name: str, rows: DataFrame) -> DataFrame:
    """The distinct rows of one input, categories in canonical spelling, ticket versions merged."""
    columns = [canonical(name, c) if (name, c) in CANONICAL_VALUES else F.col(c) for c in rows.columns]
    rows = rows.select(*columns)
    return merge_ticket_versions(rows) if name == "support_tickets" else rows.distinct()


def write_cleaned(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Clean the six inputs and write each below ``folder``, replacing earlier output. Fact rows
    whose customer_id is NULL or unknown go to a part of their own: see ``quarantined_rows``."""
    ids = (tables["customers"].select("customer_id").where("customer_id is not null").distinct()
           .withColumn(_KNOWN, F.lit(True)))
    for name in SOURCE_TABLES:
        rows = cleaned(name, tables[name])
        rows = (rows.withColumn(_KNOWN, F.lit(True)) if name == "customers" else
                rows.join(ids, "customer_id", "left").withColumn(_KNOWN, F.coalesce(_KNOWN, F.lit(False))))
        rows.write.mode("overwrite").partitionBy(_KNOWN).parquet(f"{folder}/{name}")


def _part(spark: SparkSession, folder: str, known: bool, like: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    def read(name: str) -> DataFrame:
        schema = T.StructType([*like[name].schema.fields, T.StructField(_KNOWN, T.BooleanType())])
        return spark.read.schema(schema).parquet(f"{folder}/{name}").where(F.col(_KNOWN) == known).drop(_KNOWN)

    return {name: read(name) for name in SOURCE_TABLES}


def cleaned_tables(spark: SparkSession, folder: str, like: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables that ``write_cleaned`` wrote, for any job that takes the inputs; ``like`` gives
    their columns."""
    return _part(spark, folder, True, like)


def quarantined_rows(spark: SparkSession, folder: str, like: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The cleaned fact rows that belong to no customer, by table."""
    return _part(spark, folder, False, like)


#: What is counted per customer in each cleaned table, in the order of the totals.
_TOTALS = {
    "usage_data": {"usage_records": None},
    "payments": {"payments": None, "late_payments": "payment_status = 'Late'",
                 "payment_failures": "payment_status = 'Failed'"},
    "support_tickets": {"support_tickets": None, "escalated_tickets": "escalated = 1"},
    "customer_interactions": {"competitor_offers": "interaction_type = 'Competitor Offer'",
                              "price_inquiries": "interaction_type = 'Price Inquiry'",
                              "plan_changes": "interaction_type = 'Plan Change'"},
    "engagement_analytics": {"activity_records": None},
}


def activity_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per customer of each cleaned fact table, and of those that matter for churn; 0 where a
    customer has none."""
    totals = tables["customers"].where("customer_id is not null").select("customer_id").distinct()
    for name, counts in _TOTALS.items():
        per_customer = tables[name].groupBy("customer_id").agg(*[
            (F.count("*") if condition is None else F.count_if(F.expr(condition))).alias(column)
            for column, condition in counts.items()])
        totals = totals.join(per_customer, "customer_id", "left")
    return totals.na.fill(0, [column for counts in _TOTALS.values() for column in counts])
