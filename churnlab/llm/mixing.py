"""Mix sources of documents to target weights by weighted fair queueing.

Every source gets a target number of words. Its documents stand in a shuffled queue; the
virtual finish time of a document is the number of the source's words up to and including it,
divided by the source's target. Read in order of finish time, all sources progress in
proportion to their targets, and the order is cut where the total budget is used up. A source
whose target exceeds its size queues its documents a second time.

Only ids, sources and sizes are shuffled, never texts. Running totals are taken over short
slices of the queues, whose sums give each slice its offset, so a source that holds most
documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.llm.stored import stored
from churnlab.llm.words import word_count

#: Documents in a slice of a queue, about.
SLICE_ROWS = 5_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words per source: columns source, source_size, target.

    ``sizes`` has a source and size per document. Sources in code-point order, NULL last, take
    the weights in turn and divide ``share`` times all words by weight. No target exceeds
    ``most`` times its source's size; what is above goes to the others by weight. The windows
    run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (place % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding,
                                                 Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(every)
    level = ((budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    filled = (ranked.withColumn("budget", budget)
              .withColumn("full", F.col("cap") <= F.col("weight") * level))
    rest = (F.col("budget") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(every))
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * rest / open_weight)
    return filled.select("source", "source_size", target.alias("target"))


def running_total(rows: DataFrame, queue: list[str], slice_: str, order: list[str],
                  value: str) -> DataFrame:
    """Add ``total``, the sum of ``value`` up to each row of its queue. ``slice_`` cuts a queue
    into numbered runs of rows that follow each other."""
    sums = rows.groupBy(*queue, slice_).agg(F.sum(value).alias("slice_sum"))
    earlier = (Window.partitionBy(*queue).orderBy(slice_)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select(*[F.col(c).alias(f"_{c}") for c in [*queue, slice_]],
                          F.coalesce(F.sum("slice_sum").over(earlier), F.lit(0)).alias("_before"))
    same = F.lit(True)
    for c in [*queue, slice_]:
        same = same & rows[c].eqNullSafe(offsets[f"_{c}"])
    inside = Window.partitionBy(*queue, slice_).orderBy(*order)
    return (rows.withColumn("_inside", F.sum(value).over(inside)).join(offsets, same)
            .withColumn("total", F.col("_inside") + F.col("_before"))
            .drop("_inside", "_before", *[f"_{c}" for c in [*queue, slice_]]))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: int = 2, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per doc_id: doc_id, source, size, source_size, target, taken (words,
    repeats counted: 0 up to ``most`` times the size). Rows that repeat a doc_id count as one
    document, the longest of them. NULL texts have size 0 and are never taken; NULL is a source
    of its own. An empty table gives an empty result. The same rows and seed give the same mix.
    """
    sizes = stored(
        docs.select("doc_id", "source", word_count().alias("size")).groupBy("doc_id")
        .agg(F.max(F.struct("size", "source")).alias("d")).select("doc_id", "d.source", "d.size"),
        "mixing_sizes")
    targets = stored(source_targets(sizes, weights, share, most), "mixing_targets")
    slices = max(1, sizes.count() // SLICE_ROWS)
    budget = targets.agg(F.sum("target")).first()[0] or 0.0

    shuffled = (F.xxhash64(F.lit(seed), "doc_id") / F.lit(2.0 ** 64) + 0.5).alias("place")
    queue = (sizes.select("*", shuffled)
             .withColumn("slice", F.floor(F.col("place") * slices)))
    queued = running_total(queue, ["source"], "slice", ["place", "doc_id"], "size")
    queued = (queued.join(targets.withColumnRenamed("source", "_source"),
                          F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    turns = queued.withColumn("turn", F.explode(F.array(*[F.lit(i) for i in range(most)])))
    finish = F.when(F.col("target") > 0,
                    (F.col("turn") * F.col("source_size") + F.col("total")) / F.col("target"))
    turns = (turns.withColumn("finish", F.coalesce(finish, F.lit(float(most)))).drop("total")
             .withColumn("slice", F.floor(F.col("finish") * slices)).withColumn("mix", F.lit(0)))
    done = running_total(turns, ["mix"], "slice", ["finish", "doc_id", "turn"], "size")
    taken = F.sum(F.when(F.col("total") <= budget, F.col("size")).otherwise(0))
    return (done.groupBy("doc_id", "source", "size", "source_size", "target")
            .agg(taken.alias("taken")))
