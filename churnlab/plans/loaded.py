"""Prepare a table whose columns are not known in advance for training.

Every column is treated by its type alone: numbers take the median where they are missing, text
takes its most frequent value and becomes a code. Charge and tenure features are added where their
inputs exist. What was learned can be kept and applied to later rows of the same table.

Codes are a table of their own and are joined to the rows: a text column may have as many different
values as the table has rows. Small code tables are broadcast by Spark from their measured size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions.bands import tenure_group
from churnlab.functions.ranking import numbered
from churnlab.operators import prepare as P
from churnlab.plans.saved import load_state, save_state
from churnlab.sources.storage import stored

_CHARGES = ["total_charges_estimated", "charges_per_tenure", "charges_ratio"]


@dataclass
class TablePreparation:
    """What was learned from a table: its target, the columns that have values (in table order),
    and their fills. ``sizes`` has the number of codes of each text column, ``tenure_groups`` the
    tenure bands present, in order."""
    target: str
    columns: list[str]
    medians: dict[str, float]
    modes: dict[str, str]
    sizes: dict[str, int]
    tenure: str | None
    tenure_groups: list[str]

    @property
    def names(self) -> list[str]:
        """Names of the positions of the feature vector."""
        numbers = {c for c in self.columns if c in self.medians}
        monthly, total = "monthly_charges" in numbers, "total_charges" in numbers
        have = [monthly and self.tenure is not None, monthly and self.tenure is not None, monthly and total]
        return [*self.columns, *[name for name, there in zip(_CHARGES, have) if there],
                *(["tenure_group_code"] if self.tenure else [])]


def code_table(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, value, code: each distinct value's rank among those of its column, by code
    point. Ranks are taken over all tasks, however many values a column has."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in columns])).alias("pair")
    values = rows.select(pairs).select("pair.*").where("value is not null").distinct()
    return numbered(values, "column_name", ["value"]).select(
        "column_name", "value", F.col("place").cast("int").alias("code"))


def _filled(rows: DataFrame, prep: TablePreparation, keep: Sequence[str]) -> DataFrame:
    """The prepared columns without gaps, numbers as doubles and text as text."""
    return rows.select(*keep, *[
        F.coalesce(F.col(c).cast("double"), F.lit(prep.medians[c])).alias(c) if c in prep.medians
        else F.coalesce(F.col(c).cast("string"), F.lit(prep.modes[c])).alias(c) for c in prep.columns])


def fit_table(rows: DataFrame, target: str, ignore: Sequence[str] = ()) -> tuple[TablePreparation, DataFrame]:
    """Learn fills and codes from all rows: the preparation and its code table.

    ``ignore`` names columns that are no features (ids, dates); names that the table lacks do no
    harm. Columns without any value are dropped. A missing target is an error that names it.
    """
    if target not in rows.columns:
        raise P.PreparationError(f"target column '{target}' is missing; the table has: {', '.join(rows.columns)}")
    features = [f for f in rows.schema.fields if f.name not in {target, *ignore}]
    numeric = [f.name for f in features if isinstance(f.dataType, (T.NumericType, T.BooleanType))]
    text = [f.name for f in features if f.name not in numeric]
    medians = {c: m for c, m in P.fit_medians(rows, numeric).items() if m is not None}
    modes = {c: m for c, m in P.fit_modes(rows, text).items() if m is not None}
    tenure = "tenure" if "tenure" in rows.columns else "tenure_months"
    prep = TablePreparation(target, [f.name for f in features if f.name in medians or f.name in modes],
                            medians, modes, {}, tenure if tenure in medians else None, [])
    filled = _filled(rows, prep, [])
    if prep.tenure:
        band = tenure_group(prep.tenure).alias("band")
        prep.tenure_groups = sorted(r.band for r in filled.select(band).distinct().collect() if r.band)
    schema = "column_name string, value string, code int"
    if not modes:
        return prep, rows.sparkSession.createDataFrame([], schema)
    codes = stored(code_table(filled, list(modes)), "loaded_table_codes")
    prep.sizes = {r.column_name: r.n for r in codes.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    return prep, codes


def apply_table(rows: DataFrame, prep: TablePreparation, codes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep``, features (the prepared columns in table order, then the added ones) and label.

    A text value that was not seen in fitting takes the next free code of its column. The label
    stays NULL where it is missing, and is NULL throughout if the rows have no target column.
    """
    label = F.col(prep.target) if prep.target in rows.columns else F.lit(None)
    filled = _filled(rows.withColumn("_label", label.cast("int")), prep,
                     [*[F.col(c).alias(f"_keep_{c}") for c in keep], "_label"])
    for c in prep.modes:
        own = codes.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        filled = (filled.join(own, F.col(c) == F.col("_value"), "left")
                  .withColumn(c, F.coalesce("_code", F.lit(prep.sizes[c]))).drop("_value", "_code"))
    made = P.charge_features(filled, tenure=prep.tenure or "tenure")
    if prep.tenure:
        ranks = {band: i for i, band in enumerate(prep.tenure_groups)}
        made = made.withColumn("_band", tenure_group(prep.tenure)).withColumn(
            "tenure_group_code", F.coalesce(P.code_column("_band", ranks), F.lit(len(ranks))))
    vector = F.array(*[F.col(c).cast("double") for c in prep.names])
    return made.select(*[F.col(f"_keep_{c}").alias(c) for c in keep], vector.alias("features"),
                       F.col("_label").alias("label"))


def save_table_preparation(spark: SparkSession, prep: TablePreparation, codes: DataFrame, folder: str) -> None:
    """Keep the preparation in ``folder``, replacing an earlier one."""
    save_state(spark, asdict(prep), f"{folder}/fills")
    codes.write.mode("overwrite").parquet(f"{folder}/codes")


def load_table_preparation(spark: SparkSession, folder: str) -> tuple[TablePreparation, DataFrame]:
    return TablePreparation(**load_state(spark, f"{folder}/fills")), spark.read.parquet(f"{folder}/codes")
