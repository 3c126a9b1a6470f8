"""Rebuild the tables a retention dashboard reads.

The feature table is computed once and checkpointed, then the KPI row, the sign-up cohorts
and the segment-by-product cube are derived from it; the monthly trend comes from the
customer table and the high-risk cohorts from the stored scores. Each table is written to
its own folder under one output root, replacing the previous refresh.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators import evaluate as E
from churnlab.operators import reports as R
from churnlab.plans.features import churn_features
from churnlab.sources.storage import checkpoint_root

DASHBOARD_TABLES = ["churn_kpis", "cohort_churn", "segment_product_churn",
                    "monthly_churn_trend", "high_risk_cohorts"]


def dashboard_tables(tables: Mapping[str, DataFrame], scores: DataFrame, as_of=None
                     ) -> dict[str, DataFrame]:
    features = churn_features(tables, as_of)
    checkpoint_root(features.sparkSession)
    features = features.checkpoint(eager=True)
    return {
        "churn_kpis": R.churn_kpis(features),
        "cohort_churn": R.cohort_churn(features),
        "segment_product_churn": R.segment_product_churn(features),
        "monthly_churn_trend": R.monthly_churn_trend(tables["customers"], as_of),
        "high_risk_cohorts": E.high_risk_cohorts(scores, tables["customers"]),
    }


def refresh_dashboard(tables: Mapping[str, DataFrame], scores: DataFrame, root: str,
                      as_of=None) -> DataFrame:
    """Write every dashboard table below ``root`` and return (table_name, row_count)."""
    spark = scores.sparkSession
    out = None
    for name, df in dashboard_tables(tables, scores, as_of).items():
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        count = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"), "row_count")
        out = count if out is None else out.unionByName(count)
    return out
