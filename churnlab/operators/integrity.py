"""Integrity checks of the churn inputs: missing keys, repeats, unknown customers, future
dates, duplicate ids and the spellings of matched categories.

The churn rules match category text exactly, and the feature joins assume one customer row
per id; these checks measure how far the stored data departs from both, so a run can be
stopped or its results qualified before they are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions.clock import resolve_as_of, ts_literal
from churnlab.sources.storage import stored
from churnlab.sources.tables import SOURCE_TABLES

# The date column checked for future dates in each input.
DATE_COLUMNS = {
    "customers": "created_date", "usage_data": "usage_date", "payments": "payment_date",
    "support_tickets": "created_date", "customer_interactions": "interaction_date",
    "engagement_analytics": "activity_date",
}

# Canonical values of the categories the churn rules match on, per (table, column).
CANONICAL_VALUES = {
    ("customers", "contract_type"): ["Month-to-month", "One year", "Two year"],
    ("customers", "payment_method"): ["Bank transfer", "Credit card", "Electronic check",
                                      "Mailed check"],
    ("customers", "internet_service"): ["DSL", "Fiber optic", "No"],
    ("payments", "payment_status"): ["Paid", "Late", "Failed"],
    ("customer_interactions", "interaction_type"): ["Competitor Offer", "Price Inquiry",
                                                    "Plan Change"],
}


class IntegrityError(ValueError):
    """The customer table breaks the one-row-per-id precondition of the feature joins."""


def _rows_with(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key is among ``keys``, a table of one column.

    The keys are stored first, so that Spark knows their size when it plans: few keys are sent to
    the rows, and only many make it shuffle the rows themselves.
    """
    return df.join(stored(keys, "failing_keys"), keys.columns, "left_semi")


def repeated_groups(df: DataFrame) -> DataFrame:
    """Distinct rows stored more than once, with their count ``_k`` (NULLs compare equal).

    Rows are first grouped by a 64-bit hash of all columns, which shuffles 16 bytes per row
    instead of whole rows (free-text columns can be long); only rows whose hash occurs
    twice or more are then grouped exactly on all columns, so a hash collision can never
    count as a repeat. Copies collapse map-side in the partial aggregates, so even a row
    stored millions of times stays cheap.
    """
    cols = df.columns
    hashed = df.withColumn("_h", F.xxhash64(*[F.col(c) for c in cols]))
    candidates = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).where("_c > 1") \
        .select("_h")
    rows = _rows_with(hashed, candidates).drop("_h")
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k")).where("_k > 1")


def _checks(name: str, as_of) -> dict[str, Column]:
    """Row-level predicates of the checks that can be decided row by row."""
    date_col = F.col(DATE_COLUMNS[name])
    return {
        "null_key": F.col("customer_id").isNull(),
        "future_dated": F.coalesce(date_col > ts_literal(as_of), F.lit(False)),
    }


def source_integrity_report(tables: Mapping[str, DataFrame], as_of=None,
                            quarantined: DataFrame | None = None) -> DataFrame:
    """Four integrity counts per input table: null_key, repeated_row, future_dated, and
    duplicate_key (customers) or unknown_customer (fact tables). They are counted on
    ``quarantined``, the stored rows of ``quarantine_rows``, if these exist already."""
    failing = quarantine_rows(tables, as_of) if quarantined is None else quarantined
    counts = failing.where("check_name != 'duplicate_key'").groupBy("table_name", "check_name").agg(
        F.count(F.lit(1)).alias("failing_rows"))
    # Of a repeated id, all rows are quarantined, but all except one count as failing.
    keys = tables["customers"].agg(
        F.lit("customers").alias("table_name"), F.lit("duplicate_key").alias("check_name"),
        (F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("failing_rows"))
    checks = failing.sparkSession.createDataFrame(
        [(name, check) for name in SOURCE_TABLES for check in
         ("null_key", "repeated_row", "future_dated",
          "duplicate_key" if name == "customers" else "unknown_customer")],
        "table_name string, check_name string")
    return checks.join(F.broadcast(counts.unionByName(keys)), ["table_name", "check_name"], "left").select(
        "table_name", "check_name", F.coalesce("failing_rows", F.lit(0)).cast("bigint").alias("failing_rows"))


def quarantine_rows(tables: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    """Failing rows tagged with table and check; the row itself is kept as JSON text.

    Repeated rows contribute every copy beyond the first; unknown customers and missing
    keys contribute each failing row.
    """
    as_of = resolve_as_of(as_of)
    ids = tables["customers"].where(F.col("customer_id").isNotNull()).select("customer_id")
    parts = []
    for name in SOURCE_TABLES:
        df = tables[name]
        row_json = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        # Row-level checks in one scan: each row lists the checks it fails.
        failed = F.filter(F.array(*[F.when(cond, F.lit(check))
                                    for check, cond in _checks(name, as_of).items()]),
                          lambda c: c.isNotNull())
        parts.append(df.select(F.explode(failed).alias("check_name"), row_json.alias("row_json"))
                     .select(F.lit(name).alias("table_name"), "check_name", "row_json"))
        copies = repeated_groups(df)
        parts.append(copies.select(
            F.lit(name).alias("table_name"), F.lit("repeated_row").alias("check_name"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
            (F.col("_k") - 1).alias("_extra"))
            .select("table_name", "check_name", "row_json",
                    F.explode(F.array_repeat(F.lit(0), F.col("_extra").cast("int"))))
            .drop("col"))
        if name == "customers":
            dup = df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_k")).where(
                "_k > 1 AND customer_id IS NOT NULL")
            parts.append(_rows_with(df, dup.select("customer_id")).select(
                F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                row_json.alias("row_json")))
        else:
            unknown = (df.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
                       .join(ids, "customer_id", "left_anti"))
            parts.append(_rows_with(df, unknown).select(
                F.lit(name).alias("table_name"), F.lit("unknown_customer").alias("check_name"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_customer_keys(report: DataFrame) -> None:
    """Fail when the customer table has NULL or duplicate ids (the report is 24 rows)."""
    bad = (report.where((F.col("table_name") == "customers")
                        & F.col("check_name").isin("null_key", "duplicate_key")
                        & (F.col("failing_rows") > 0))
           .select("check_name", "failing_rows").collect())
    if bad:
        detail = ", ".join(f"{r.check_name}={r.failing_rows}" for r in bad)
        raise IntegrityError(f"customers breaks the unique-id precondition: {detail}")


def customer_id_uniqueness_check(customers: DataFrame) -> DataFrame:
    """Customer ids stored on two or more rows, with their row count."""
    return (customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") >= 2))


def normalise_text(col: Column) -> Column:
    """Trim white space (tabs too), collapse inner runs to one space and lower the case."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def category_value_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stored spellings of each matched category with their canonical meaning.

    One row per (column, stored value), NULL included, with its row count, the canonical
    value it equals after normalising white space and case (NULL if none), and whether it is
    stored exactly in canonical form.
    """
    by_table: dict[str, list[str]] = {}
    for (table, column) in CANONICAL_VALUES:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, columns in by_table.items():
        df = tables[table]
        pairs = F.explode(F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("column_name"), F.col(c).alias("value"))
            for c in columns])).alias("_p")
        parts.append(df.select(pairs).select("_p.*").groupBy("column_name", "value")
                     .agg(F.count(F.lit(1)).alias("rows")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    canon = F.create_map(*[x for (table, column), values in CANONICAL_VALUES.items()
                           for v in values
                           for x in (F.lit(f"{table}.{column}|{v.lower()}"), F.lit(v))])
    key = F.concat(F.col("column_name"), F.lit("|"), normalise_text(F.col("value")))
    out = counts.withColumn("canonical", F.try_element_at(canon, key))
    return out.select("column_name", "value", "rows", "canonical",
                      F.coalesce(F.col("value") == F.col("canonical"), F.lit(False))
                      .alias("exact"))
