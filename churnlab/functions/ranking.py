"""Exact ranks and running sums without a single-task bottleneck.

A window ordered over a whole group runs on one task per group: for a two-class label, or a
single score column, that is one task for all the data. ``prefix_sums`` keeps the answer exact
but spreads the work: approximate quantiles of the order column cut every group into buckets
of similar size, each bucket's total is computed in parallel, the small table of bucket totals
is turned into offsets, and the final running sum is a window within (group, bucket) plus the
bucket's offset. Equal order values always share a bucket, so the result is exact however the
cut points fall; the cut points only affect balance.

Callers aggregate repeated values first (one row per distinct value with its weight), so even
a value that holds a third of all rows becomes a single row here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.sources.storage import stored


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    """Buckets per group: as many as the session shuffles into, which follows the data."""
    return max(2, int(buckets or df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _count_below(value, bounds, size: int):
    """Number of the ``size`` sorted ``bounds`` below ``value``, by binary search."""
    steps = [1 << bit for bit in reversed(range(size.bit_length()))]

    def step(found, width):
        there = F.try_element_at(bounds, (found + width).cast("int"))
        return F.when(there < value, found + width).otherwise(found)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def _same(left: DataFrame, right: DataFrame, names: Sequence[str]):
    """Join condition on equal names, in which NULL equals NULL."""
    condition = F.lit(True)
    for name in names:
        condition = condition & left[name].eqNullSafe(right[f"_k_{name}"])
    return condition


def _add(left: DataFrame, right: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the columns of ``right``, which has one row per key, to the rows of ``left``."""
    keyed = right.withColumnsRenamed({name: f"_k_{name}" for name in names})
    return left.join(keyed, _same(left, keyed, names), "left").drop(*[f"_k_{n}" for n in names])


def prefix_sums(df: DataFrame, by: Sequence[str], order: str, weights: Sequence[str],
                tiebreak: Sequence[str] = (), buckets: int | None = None,
                suffix: str = "_before") -> DataFrame:
    """Add ``<w><suffix>``: the sum of ``w`` over rows of the same ``by`` group that come
    strictly before the row in ``(order, *tiebreak)`` order.

    ``order`` must be numeric and not NULL, and ``(by, order, *tiebreak)`` must identify a
    row. The result is exact and independent of partitioning.
    """
    by = list(by)
    if not by:
        return prefix_sums(df.withColumn("_all", F.lit(0)), ["_all"], order, weights,
                           tiebreak, buckets, suffix).drop("_all")
    nb = _bucket_count(df, buckets)
    probs = [i / nb for i in range(1, nb)]
    bounds = df.groupBy(*by).agg(
        F.percentile_approx(F.col(order).cast("double"), probs, 10000).alias("_bounds"))
    rows = _add(df, bounds, by)
    rows = rows.withColumn("_bucket", _count_below(
        F.col(order).cast("double"), F.col("_bounds"), len(probs))).drop("_bounds")
    totals = rows.groupBy(*by, "_bucket").agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"_t_{w}").over(earlier), F.lit(0)).alias(f"_o_{w}")
          for w in weights])
    rows = _add(rows, offsets, by + ["_bucket"])
    inside = Window.partitionBy(*by, "_bucket").orderBy(order, *tiebreak).rowsBetween(
        Window.unboundedPreceding, -1)
    for w in weights:
        rows = rows.withColumn(
            f"{w}{suffix}", F.col(f"_o_{w}") + F.coalesce(F.sum(w).over(inside), F.lit(0)))
    return rows.drop("_bucket", *[f"_o_{w}" for w in weights])


def numbered(rows: DataFrame, by: str, order: Sequence[str | Column]) -> DataFrame:
    """Number the rows of each group in the given order, which may mix columns and directions.

    Adds ``place`` (0, 1, ... in the group), ``group_size`` and ``group_number`` (the same for all
    rows of a group, ascending with ``by``; NULL is a group of its own and comes first). Rows are
    range-sorted over all tasks and numbered there, so a group may fill many tasks; only the number
    of rows that each task has of each group is added up across them.
    """
    keys = [F.asc_nulls_first(by), *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    group = Window.partitionBy("_by")
    before = group.orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (placed.groupBy(F.col("_part").alias("_in"), F.col(by).alias("_by"))
              .agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
              .select("_in", "_by", F.min("_first").over(group).alias("group_number"),
                      F.sum("_n").over(group).alias("group_size"),
                      (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (placed.join(pieces, (F.col("_part") == F.col("_in")) & F.col(by).eqNullSafe(F.col("_by")))
            .withColumn("place", F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_in", "_by", "_shift"))


def exact_quantiles(long: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                    buckets: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation, one row per (group, prob).

    ``long`` holds one value per row; NULL values are ignored, and NULL is a group like others.
    The quantile at ``p`` over ``n`` sorted values sits at position ``(n - 1) * p`` between the
    two nearest values, the definition NumPy and pandas use by default. Returns ``by``, ``prob``,
    ``n`` and ``quantile`` (a double, NULL for an empty group).

    Values are counted first and then ranked in buckets, so no task holds a whole group.
    """
    by = list(by)
    if not by:
        return exact_quantiles(long.withColumn("_all", F.lit(0)), ["_all"], value, probs,
                               buckets).drop("_all")
    counts = long.groupBy(*by, value).agg(F.count(value).alias("_n"))
    sizes = counts.groupBy(*by).agg(F.sum("_n").alias("n"))
    ranked = _add(prefix_sums(counts.where("_n > 0"), by, value, ["_n"], buckets=buckets), sizes, by)
    prob = F.explode(F.array(*[F.lit(float(p)) for p in probs]))
    place = (F.col("n") - 1) * F.col("prob")
    first, last = F.col("_n_before"), F.col("_n_before") + F.col("_n") - 1
    low, high = F.floor(place).between(first, last), F.ceil(place).between(first, last)
    number = F.col(value).cast("double")
    found = (ranked.withColumn("prob", prob).where(low | high).groupBy(*by, "prob", "n")
             .agg(F.max(F.when(low, number)).alias("_low"), F.max(F.when(high, number)).alias("_high")))
    found = found.withColumn("quantile", F.col("_low") + (F.col("_high") - F.col("_low"))
                             * (place - F.floor(place)))
    return _add(sizes.withColumn("prob", prob), found.select(*by, "prob", "quantile"), [*by, "prob"]) \
        .select(*by, "prob", "n", "quantile")
