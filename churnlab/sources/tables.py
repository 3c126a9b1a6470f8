"""The seven churn input tables: required columns, loading and validation.

Tables are read lazily with ``spark.read.parquet``; nothing is scanned until a job runs, so
column pruning and the look-back predicates reach the Parquet readers. ``load_tables`` checks
that each table carries the columns the jobs rely on and fails naming the table otherwise.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns each input must carry, with their expected Spark SQL types.
REQUIRED_COLUMNS: dict[str, dict[str, str]] = {
    "customers": {
        "customer_id": "bigint", "gender": "string", "age": "int", "senior_citizen": "int",
        "partner": "string", "dependents": "string", "tenure_months": "int",
        "phone_service": "string", "multiple_lines": "string", "internet_service": "string",
        "online_security": "string", "online_backup": "string", "device_protection": "string",
        "tech_support": "string", "streaming_tv": "string", "streaming_movies": "string",
        "contract_type": "string", "paperless_billing": "string", "payment_method": "string",
        "monthly_charges": "decimal(10,2)", "total_charges": "decimal(12,2)",
        "churn_flag": "int", "created_date": "date", "last_update_date": "date",
    },
    "usage_data": {
        "customer_id": "bigint", "usage_date": "date", "monthly_minutes": "int",
        "monthly_data_usage_gb": "decimal(10,2)", "monthly_sms_count": "int",
        "service_call_id": "bigint",
    },
    "payments": {
        "payment_id": "bigint", "customer_id": "bigint", "payment_date": "date",
        "payment_status": "string", "days_late": "int",
    },
    "support_tickets": {
        "ticket_id": "bigint", "customer_id": "bigint", "created_date": "date",
        "resolved_date": "date", "escalated": "int", "satisfaction_rating": "int",
    },
    "customer_interactions": {
        "customer_id": "bigint", "interaction_date": "timestamp_ntz",
        "interaction_type": "string",
    },
    "engagement_analytics": {
        "customer_id": "bigint", "activity_date": "date", "login_date": "date",
        "monthly_sessions": "int", "features_used_count": "int",
    },
    "churn_scores": {
        "customer_id": "bigint", "model_name": "string", "scored_at": "timestamp_ntz",
        "churn_probability": "double", "predicted_churn": "int",
    },
    "retention_contacts": {"customer_id": "bigint", "contact_date": "date"},
}

# The six inputs of the feature extract, in the order reports list them.
SOURCE_TABLES = ["customers", "usage_data", "payments", "support_tickets",
                 "customer_interactions", "engagement_analytics"]

# The 24 stored customer columns, in table order.
CUSTOMER_COLUMNS = list(REQUIRED_COLUMNS["customers"])


class MissingColumnError(ValueError):
    """An input table lacks a column the jobs need."""


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def check_columns(name: str, df: DataFrame, required: Iterable[str] | None = None) -> DataFrame:
    """Fail naming the table when a required column is missing."""
    needed = list(required if required is not None else REQUIRED_COLUMNS.get(name, {}))
    present = set(df.columns)
    missing = [c for c in needed if c not in present]
    if missing:
        raise MissingColumnError(f"table '{name}' lacks required column(s): {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, base: str, name: str, check: bool = True) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return check_columns(name, df) if check else df


def load_tables(spark: SparkSession, base: str,
                names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Lazily read and validate the named tables stored as ``<base>/<name>.parquet``."""
    return {n: read_table(spark, base, n) for n in names}


def source_table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per input table with its stored row count, repeated rows included.

    Each count is a separate global aggregate (Parquet can answer it from footers), and the
    six one-row results are unioned; the table list is fixed, so there are always six rows.
    """
    parts = []
    for name in SOURCE_TABLES:
        df = check_columns(name, tables[name])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
