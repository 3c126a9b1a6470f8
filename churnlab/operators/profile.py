"""Profiling of any table: shape, column roles, missing values, numeric summaries, labels.

Profiles are driven by ``df.schema`` so they work on any input. Per-column counts are taken
in one wide aggregate (one scan for all columns) and then turned into rows. Exact quartiles
use the distributed ranking helper, which never gathers a column's values on one task; the
approximate variant uses Spark's bounded-memory quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions.ranking import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
EXACT_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)

QUARTILES = [0.25, 0.5, 0.75]


def column_role(dtype: T.DataType) -> str:
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "categorical"
    return "other"


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def profile_shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))


def _explode_rows(agg: DataFrame, structs: list) -> DataFrame:
    return agg.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark SQL type, modelling role and non-NULL count."""
    fields = df.schema.fields
    agg = df.agg(*[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(i + 1).cast("int").alias("position"),
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.lit(column_role(f.dataType)).alias("role"),
                        F.col(f"_c{i}").alias("non_null_count"))
               for i, f in enumerate(fields)]
    return _explode_rows(agg, structs)


def profile_missing(df: DataFrame) -> DataFrame:
    """Missing-value count per column that has any; empty strings are values."""
    cols = df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count"))
               for i, c in enumerate(cols)]
    return _explode_rows(agg, structs).where(F.col("missing_count") > 0)


def _moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, max per column, as rows (one wide scan)."""
    exprs = []
    for i, c in enumerate(cols):
        col = F.col(c)
        dtype = df.schema[c].dataType
        if isinstance(dtype, EXACT_TYPES):
            mean = F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))
        else:
            mean = F.avg(col.cast("double"))
        exprs += [F.count(col).alias(f"_n{i}"), mean.alias(f"_a{i}"),
                  F.stddev_samp(col.cast("double")).alias(f"_s{i}"),
                  F.min(col).cast("double").alias(f"_lo{i}"),
                  F.max(col).cast("double").alias(f"_hi{i}")]
    agg = df.agg(*exprs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("count"),
                        F.col(f"_a{i}").alias("mean"), F.col(f"_s{i}").alias("std"),
                        F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
               for i, c in enumerate(cols)]
    return _explode_rows(agg, structs)


def _long_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols])).alias("_p")
    return df.select(pairs).select("_p.column_name", "_p.value")


def _order_like(df: DataFrame, cols: list[str]) -> DataFrame:
    pos = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return df.orderBy(pos)


def profile_describe(df: DataFrame) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, exact interpolated quartiles, max."""
    cols = numeric_columns(df)
    moments = _moments(df, cols)
    q = exact_quantiles(_long_numeric(df, cols), ["column_name"], "value", QUARTILES)
    wide = q.groupBy("column_name").agg(*[
        F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(name)
        for p, name in zip(QUARTILES, ["p25", "p50", "p75"])])
    out = moments.join(wide, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")
    return _order_like(out, cols)


def approx_profile_describe(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``profile_describe`` with quartiles from Spark's quantile sketch.

    The sketch has bounded memory per column and a rank error of at most ``1 / accuracy``
    of the count, so it suits tables too large for exact quartiles.
    """
    cols = numeric_columns(df)
    moments = _moments(df, cols)
    agg = df.agg(*[F.percentile_approx(F.col(c).cast("double"), QUARTILES, accuracy)
                   .alias(f"_q{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_q{i}").alias("_q"))
               for i, c in enumerate(cols)]
    q = _explode_rows(agg, structs).select(
        "column_name", *[F.col("_q")[k].alias(n) for k, n in enumerate(["p25", "p50", "p75"])])
    out = moments.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")
    return _order_like(out, cols)


def churn_distribution(df: DataFrame, target: str = "churn_flag") -> DataFrame:
    """Rows per non-NULL label value, most frequent first (ties by label)."""
    return (df.where(F.col(target).isNotNull()).groupBy(F.col(target).alias("label"))
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.col("customer_count").desc(), F.col("label").asc()))


def churn_rate(df: DataFrame, target: str = "churn_flag", positive=1) -> DataFrame:
    """100 x rows labelled positive / all rows (NULL labels in the denominator)."""
    agg = df.agg(F.count_if(F.col(target) == F.lit(positive)).alias("_p"),
                 F.count(F.lit(1)).alias("_n"))
    return agg.select(F.when(F.col("_n") > 0, F.col("_p").cast("double") * 100
                             / F.col("_n").cast("double")).alias("churn_rate_percent"))


def exploration_report(df: DataFrame, target: str = "churn_flag") -> DataFrame:
    """One long table holding every exploration result: shape, columns, missing values,
    numeric summary, label distribution and churn rate, as (section, item, measure, value,
    detail) rows."""
    def rows(frame, section, item_col, measures, detail=None):
        parts = []
        for m in measures:
            parts.append(frame.select(
                F.lit(section).alias("section"), F.col(item_col).cast("string").alias("item"),
                F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"),
                (F.col(detail).cast("string") if detail else F.lit(None).cast("string"))
                .alias("detail")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    shape = profile_shape(df).withColumn("_item", F.lit("table"))
    columns = profile_columns(df).withColumn(
        "_detail", F.concat_ws(" ", "data_type", "role"))
    sections = [
        rows(shape, "shape", "_item", ["row_count", "column_count"]),
        rows(columns, "columns", "column_name", ["non_null_count"], "_detail"),
        rows(profile_missing(df), "missing", "column_name", ["missing_count"]),
        rows(profile_describe(df), "describe", "column_name",
             ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
    ]
    if target in df.columns:
        sections.append(rows(churn_distribution(df, target), "label_distribution", "label",
                             ["customer_count"]))
        sections.append(rows(churn_rate(df, target).withColumn("_item", F.lit(target)),
                             "churn_rate", "_item", ["churn_rate_percent"]))
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
