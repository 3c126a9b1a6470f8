"""Preparation of tabular rows for modelling: fills, codes, split, folds and scaling.

Operators that learn from data have a ``fit_*`` step that returns small fitted state (one
value per column, or one code per distinct category) and an ``apply_*`` step that is a plain
projection, so the same state can prepare later data for scoring. Fitting runs as Spark
aggregates; only the fitted values, whose size is bounded by the number of columns or by the
category domain (checked before collecting), reach the driver.

The split and the folds are reproducible from the data alone: rows are ordered within each
class by a seeded hash of their id, and exact ranks come from the distributed ranking
helper, so the same rows, seed and parameters give the same split however the input is
ordered or partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions import bands
from churnlab.functions.ranking import exact_quantiles, prefix_sums

# Most distinct category values the library collects to the driver as a code dictionary.
DICTIONARY_LIMIT = 1_000_000

# Numeric customer attributes that are filled with medians.
NUMERIC_ATTRIBUTES = ["age", "senior_citizen", "tenure_months", "monthly_charges",
                      "total_charges"]


class PreparationError(ValueError):
    """The input cannot be prepared as asked (missing label, wrong number of classes)."""


# ---------------------------------------------------------------- fills

def fit_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column's non-NULL values (mean of the two middle values)."""
    cols = list(cols)
    if not cols:
        return {}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols])).alias("_p")
    long = df.select(pairs).select("_p.*")
    rows = exact_quantiles(long, ["column_name"], "value", [0.5]).collect()
    found = {r.column_name: r.quantile for r in rows}
    return {c: found.get(c) for c in cols}


def fit_approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10000
                       ) -> dict[str, float | None]:
    """Approximate medians from Spark's quantile sketch (rank error <= count / accuracy)."""
    cols = list(cols)
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"_{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: row[f"_{i}"] for i, c in enumerate(cols)}


def apply_fills(df: DataFrame, fills: Mapping[str, object], cast: str | None = None
                ) -> DataFrame:
    """Replace NULLs of each column by its fill value; a ``None`` fill leaves the column."""
    out = []
    for c in df.columns:
        if c in fills:
            col = F.col(c).cast(cast) if cast else F.col(c)
            value = fills[c]
            out.append((F.coalesce(col, F.lit(value)) if value is not None else col).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def fit_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value per column; ties go to the smallest in code-point order.

    Counts per (column, value) come from one grouped aggregate; the winner per column is the
    maximum of (count, reversed order) found by a second, tiny aggregate.
    """
    cols = list(cols)
    if not cols:
        return {}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("_p")
    counts = (df.select(pairs).select("_p.*").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    top = counts.groupBy("column_name").agg(F.max("n").alias("n"))
    winners = (counts.join(top, ["column_name", "n"], "inner").groupBy("column_name")
               .agg(F.min("value").alias("mode")).collect())
    found = {r.column_name: r.mode for r in winners}
    return {c: found.get(c) for c in cols}


# ---------------------------------------------------------------- category codes

def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, code): each distinct non-NULL value's 0-based rank in code-point
    order within its column. Ranking runs over distinct values only, per column."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("_p")
    distinct = (df.select(pairs).select("_p.*").where(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")))
    order = Window.partitionBy("column_name").orderBy("value")
    return distinct.select("column_name", "value",
                           (F.row_number().over(order) - 1).cast("int").alias("code"))


def fit_codes(df: DataFrame, cols: Sequence[str]) -> dict[str, dict[str, int]]:
    """Code dictionaries per column, collected after checking their total size."""
    cols = list(cols)
    if not cols:
        return {}
    dictionary = category_dictionary(df, cols)
    size = dictionary.count()
    if size > DICTIONARY_LIMIT:
        raise PreparationError(
            f"{size} distinct category values exceed the dictionary limit {DICTIONARY_LIMIT}; "
            "these columns are not categorical")
    codes: dict[str, dict[str, int]] = {c: {} for c in cols}
    for r in dictionary.collect():
        codes[r.column_name][r.value] = r.code
    return codes


def code_column(col: str, codes: Mapping[str, int]) -> Column:
    """Replace text by its code; an unseen value takes the next free code, NULL stays NULL."""
    if not codes:
        return F.when(F.col(col).isNotNull(), F.lit(0)).cast("int")
    mapping = F.create_map(*[x for v, k in sorted(codes.items(), key=lambda kv: kv[1])
                             for x in (F.lit(v), F.lit(k))])
    found = F.try_element_at(mapping, F.col(col).cast("string"))
    return F.when(F.col(col).isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(found, F.lit(len(codes)))).cast("int")


def apply_codes(df: DataFrame, codes: Mapping[str, Mapping[str, int]]) -> DataFrame:
    return df.select(*[code_column(c, codes[c]).alias(c) if c in codes else F.col(c)
                       for c in df.columns])


def encode_target(df: DataFrame, target: str = "churn_flag", id_col: str = "customer_id"
                  ) -> DataFrame:
    """0/1 codes of the label by sorted value; fails unless exactly two classes exist.
    NULL labels stay NULL (labels are never filled)."""
    if target not in df.columns:
        raise PreparationError(f"label column '{target}' is missing")
    classes = [r[0] for r in df.where(F.col(target).isNotNull()).select(target).distinct()
               .limit(3).collect()]
    if len(classes) != 2:
        raise PreparationError(f"label '{target}' needs exactly two classes, found {len(classes)}")
    low, high = sorted(classes)
    code = F.when(F.col(target) == F.lit(low), 0).when(F.col(target) == F.lit(high), 1)
    return df.select(id_col, code.cast("int").alias("label"))


# ---------------------------------------------------------------- derived features

def charge_features(df: DataFrame, monthly: str = "monthly_charges",
                    total: str = "total_charges", tenure: str | None = None) -> DataFrame:
    """Estimated total, charge per tenure month and total-to-monthly ratio, as doubles. A feature
    of which an input column is absent is left out.

    The tenure column is ``tenure`` when present, else ``tenure_months``. A NULL input gives
    NULL, and so does a zero divisor (never infinity or NaN). Products of exact decimals are
    taken exactly and converted once.
    """
    if tenure is None:
        tenure = "tenure" if "tenure" in df.columns else "tenure_months"
    m, t, tc = F.col(monthly), F.col(tenure), F.col(total)
    made = {
        "total_charges_estimated": ({monthly, tenure}, (m * t).cast("double")),
        "charges_per_tenure": ({monthly, tenure}, F.try_divide(m.cast("double"), (t + 1).cast("double"))),
        "charges_ratio": ({monthly, total}, F.try_divide(tc.cast("double"), (m + 1).cast("double"))),
    }
    return df.withColumns({name: value for name, (inputs, value) in made.items()
                           if inputs <= set(df.columns)})


def tenure_groups(df: DataFrame, tenure: str = "tenure_months") -> DataFrame:
    """Adds ``tenure_group`` (right-closed bins, NULL for 0 or less) and its code: the rank
    of the label among the labels present, in code-point order; rows without a bin take the
    number of labels present."""
    labelled = df.withColumn("tenure_group", bands.tenure_group(tenure))
    present = sorted(r[0] for r in labelled.where(F.col("tenure_group").isNotNull())
                     .select("tenure_group").distinct().collect())
    codes = {label: i for i, label in enumerate(present)}
    return labelled.withColumn("tenure_group_code", code_column("tenure_group", codes))\
        .withColumn("tenure_group_code",
                    F.coalesce(F.col("tenure_group_code"), F.lit(len(present))).cast("int"))


# ---------------------------------------------------------------- split and folds

def _largest_remainder(counts: Mapping[object, int], test_size: float) -> dict[object, int]:
    n = sum(counts.values())
    t = math.ceil(Fraction(str(test_size)) * n)
    shares = {c: Fraction(t * k, n) for c, k in counts.items()}
    alloc = {c: math.floor(s) for c, s in shares.items()}
    left = t - sum(alloc.values())
    order = sorted(counts, key=lambda c: (-(shares[c] - alloc[c]), -counts[c], str(c)))
    for c in order[:left]:
        alloc[c] += 1
    return alloc


def stratified_split(df: DataFrame, id_col: str = "customer_id", label: str = "churn_flag",
                     test_size: float = 0.2, seed: int = 42, folds: int = 5) -> DataFrame:
    """Reproducible stratified split of labelled rows, with stratified folds for training.

    The test set holds ``ceil(test_size * n)`` rows, shared among classes by largest
    remainder. Within each class, rows are ordered by a seeded hash of the id (then the id);
    the first ``t_c`` are test rows. Training rows get ``fold = (rank - t_c) mod folds``, so
    fold sizes within a class differ by at most one. Returns the input columns plus
    ``split`` and ``fold`` (NULL for test rows).
    """
    rows = df.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.withColumn("split", F.lit(None).cast("string")).withColumn(
            "fold", F.lit(None).cast("int"))
    alloc = _largest_remainder(counts, test_size)
    test_n = F.create_map(*[x for c, k in alloc.items() for x in (F.lit(c), F.lit(k))])
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col(id_col))).withColumn(
        "_one", F.lit(1))
    ranked = prefix_sums(keyed, [label], "_h", ["_one"], tiebreak=[id_col])
    t_c = F.element_at(test_n, F.col(label))
    rank = F.col("_one_before")
    return ranked.withColumn("split", F.when(rank < t_c, "test").otherwise("train")).withColumn(
        "fold", F.when(rank >= t_c, F.pmod(rank - t_c, F.lit(folds))).cast("int")
    ).drop("_h", "_one", "_one_before")


# ---------------------------------------------------------------- scaling

@dataclass
class Scaler:
    """Per-column mean and population deviation learned on training rows (0 becomes 1)."""
    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)

    def columns(self, cols: Sequence[str] | None = None) -> list[Column]:
        cols = list(cols or self.means)
        return [((F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(self.stds[c])).alias(c)
                for c in cols]


def fit_scaler(train: DataFrame, cols: Sequence[str]) -> Scaler:
    cols = list(cols)
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s{i}")
                      for i, c in enumerate(cols)]).first()
    means = {c: row[f"_m{i}"] for i, c in enumerate(cols)}
    stds = {c: (row[f"_s{i}"] if row[f"_s{i}"] else 1.0) for i, c in enumerate(cols)}
    return Scaler(means, stds)


def fit_array_scaler(train: DataFrame, col: str, size: int) -> tuple[list, list]:
    """Means and population deviations of each position of an array column."""
    row = train.agg(*[F.avg(F.col(col)[i]).alias(f"_m{i}") for i in range(size)],
                    *[F.stddev_pop(F.col(col)[i]).alias(f"_s{i}") for i in range(size)]).first()
    means = [row[f"_m{i}"] for i in range(size)]
    stds = [row[f"_s{i}"] if row[f"_s{i}"] else 1.0 for i in range(size)]
    return means, stds


def scale_array(col: str, means: Sequence[float], stds: Sequence[float]) -> Column:
    return F.array(*[((F.col(col)[i] - F.lit(m)) / F.lit(s))
                     for i, (m, s) in enumerate(zip(means, stds))])
