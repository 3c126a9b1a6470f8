"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["customers", "usage_data", "payments", "support_tickets", "customer_interactions",
          "engagement_analytics", "churn_scores", "retention_contacts"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _value(v, digits):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float, decimal.Decimal)) or type(v).__module__ == "numpy":
        x = float(v)
        if math.isnan(x):
            return None
        # relative rounding: floating sums may differ in the last digits
        return float(f"{x:.{digits}g}")
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    return str(v)


def rows(df: pd.DataFrame, digits: int = 12) -> list[tuple]:
    out = [tuple(_value(x, digits) for x in r) for r in df.astype(object).values.tolist()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 12) -> None:
    got = spark_df.toPandas()
    want = duck(tables_dir, sql)
    assert list(got.columns) == list(want.columns)
    a, b = rows(got, digits), rows(want, digits)
    assert len(a) == len(b)
    assert a == b
