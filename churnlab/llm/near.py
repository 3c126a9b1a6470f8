"""Near duplicates by n-gram Jaccard similarity, as a blocked sparse matrix product.

Documents are rows and n-grams are columns of an incidence matrix; the product of the matrix
with its transpose counts the n-grams that two documents share. Only the columns that can decide
are multiplied: n-grams are put in one order, rare ones first, and two sets can only reach the
similarity if they share enough of their first ones. Partial products are summed per pair, and
pairs below the bound that their sizes give are discarded before any text is compared.

Equal sets are one row of the matrix. Each set is first compared with the central set of its
n-grams, which connects most of a large group at one comparison per member. Of what remains, columns
that few sets have are multiplied as they are. Columns that many sets have are multiplied in another
basis: their sets are written as their differences from the column's central set. Two near sets that
both differ much from it must share most of these differences, and those are rare, so members that
just miss the similarity are not paired with their whole group. No link between components is lost.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm import words as W
from churnlab.llm.components import components
from churnlab.llm.stored import settled, stored

#: Counters of the sketch that tells frequent n-grams from rare ones. It only orders n-grams:
#: any order gives the same result.
SLOTS_LOG2 = 20
_SHIFT = np.uint64(64 - SLOTS_LOG2)
_PARTS = 64
#: Blocks of columns in which shared n-grams are looked for, one block at a time: only one block's
#: rows are on their way between tasks at once.
BLOCKS = 4
#: Sets that have an n-gram, from which on it is multiplied by differences. Both ways find the same.
CROWD = 32


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each row, sorted, and the row of each. A row with fewer words
    than ``size`` has its whole sequence as one n-gram; one without words has none."""
    words, rows = W.text_words(W.lower(data), bounds)
    first, count = W.within(rows, size)
    hashes = [W.windows(words, range(size))[W.ranges(first, count)]]
    owner = [np.repeat(np.arange(len(count)), count)]
    for short in range(1, size):
        at = np.flatnonzero(np.diff(rows) == short)
        hashes.append(W.windows(words, range(short))[rows[at]])
        owner.append(at)
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def _sizes_and_sketch(texts: DataFrame, size: int) -> DataFrame:
    """A row per document (doc_id, version: which text it is if the id repeats, node: a hash of its
    set, n: its size), and rows with parts of the task's sketch (n: number of the part, counts)."""

    def run(batches):
        counts = np.zeros(1 << SLOTS_LOG2, np.uint32)
        for batch in batches:
            n = np.zeros(len(batch), np.int64)
            node = np.zeros(len(batch), np.uint64)
            for first, data, bounds in W.slices(batch.column(1)):
                hashes, owner = shingle_sets(data, bounds, size)
                counts += np.bincount((hashes >> _SHIFT).astype(np.int64),
                                      minlength=len(counts)).astype(np.uint32)
                np.add.at(node, owner + first, W.mix(hashes))
                n += np.bincount(owner + first, minlength=len(n))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(node.view(np.int64)), pa.array(n),
                 pa.nulls(len(batch), pa.binary())], names=["doc_id", "version", "node", "n", "counts"])
        yield pa.RecordBatch.from_arrays(
            [*[pa.nulls(_PARTS, pa.int64())] * 3, pa.array(np.arange(_PARTS)),
             pa.array([part.tobytes() for part in np.split(counts, _PARTS)], pa.binary())],
            names=["doc_id", "version", "node", "n", "counts"])

    return texts.mapInArrow(run, "doc_id long, version long, node long, n long, counts binary")


def _added(parts: DataFrame, by: list[str]) -> DataFrame:
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.uint32).astype(np.uint64)
                    for x in table.column("counts"))
        total = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
        return pa.table({"n": table.column("n")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    return parts.groupBy(*by).applyInArrow(add, "n long, counts binary")


def _firsts(texts: DataFrame, sketch, size: int, percent: int) -> DataFrame:
    """The first n-grams of each set in the common order: shingle, node, n."""

    def run(batches):
        often = np.frombuffer(sketch.value, np.uint32)
        for batch in batches:
            for _, data, bounds in W.slices(batch.column(1)):
                hashes, owner = shingle_sets(data, bounds, size)
                n = np.bincount(owner, minlength=len(bounds) - 1)
                node = np.zeros(len(n), np.uint64)
                np.add.at(node, owner, W.mix(hashes))
                order = np.lexsort((hashes, often[hashes >> _SHIFT], owner))
                place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
                keep = place < n[owner] + (-percent * n[owner]) // 100 + 1
                owner = owner[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[order][keep].view(np.int64)),
                     pa.array(node[owner].view(np.int64)), pa.array(n[owner])],
                    names=["shingle", "node", "n"])

    return texts.mapInArrow(run, "shingle long, node long, n long")


def _product(left: DataFrame, right: DataFrame, percent: int, where: str, spare: str = "0") -> DataFrame:
    """Pairs of sets that share enough of their first n-grams: a, b, shared. ``spare`` says how many
    more they may share at most among n-grams that are not in the two tables."""
    left = left.select("shingle", *[F.col(c).alias(f"{c}_a") for c in left.columns if c != "shingle"])
    right = right.select("shingle", *[F.col(c).alias(f"{c}_b") for c in right.columns if c != "shingle"])
    near = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    counts = (left.join(right, "shingle").where(near).where(where)
              .groupBy("node_a", "node_b", "n_a", "n_b")
              .agg(F.count("*").alias("shared"), F.max(F.expr(spare)).alias("spare")))
    needed = f"ceil({percent} * (n_a + n_b) / {100 + percent})"
    beyond = f"(greatest(n_a, n_b) - (greatest(n_a, n_b) + floor(-{percent} * greatest(n_a, n_b) / 100) + 1))"
    return (counts.where(f"shared + spare + {beyond} >= {needed}")
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "shared"))


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough: a, b."""
    sides = (pairs.select("a", "b")
             .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))

    def run(batches):
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                texts = [np.frombuffer(batch.column(c)[i].as_buffer(), np.uint8) for c in (2, 3)]
                a, b = (shingle_sets(t, np.array([0, len(t)]), size)[0] for t in texts)
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked[i] = 100 * both >= percent * (len(a) + len(b) - both)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(linked)), batch.column(1).filter(pa.array(linked))],
                names=["a", "b"])

    return sides.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _hubs(postings: DataFrame) -> DataFrame:
    """For each n-gram, the most central of the sets that have it."""
    fields = F.struct(*[c for c in postings.columns if c != "shingle"])
    hub = F.max_by(fields, F.struct("central", "node"))
    return postings.groupBy("shingle").agg(hub.alias("hub")).select("shingle", "hub.*")


def _around(postings: DataFrame, percent: int) -> DataFrame:
    """Each set with central sets of its n-grams: node, hub. Two sets of different components that
    share an n-gram and are near in size have a hub in common, or one is the other's hub."""
    # Sizes of near sets differ by less than the width of a class, so they fall in the same or in
    # adjacent classes; each set is entered in its own class and in the next.
    width = math.log(100 / percent) + 1e-6
    sized = postings.withColumn("class", F.explode(F.sequence(
        F.floor(F.log("n") / width), F.floor(F.log("n") / width) + 1)))
    hubs = (sized.groupBy("shingle", "class")
            .agg(F.max_by("node", F.struct("central", "node")).alias("hub"),
                 F.min("component").alias("least"), F.max("component").alias("most"))
            .where("least != most").select("shingle", "class", "hub"))
    return (sized.select("shingle", "class", "node").join(hubs, ["shingle", "class"])
            .where("node != hub").select("node", "hub").distinct())


def _differences(pairs: DataFrame, texts: DataFrame, sketch, size: int, percent: int) -> DataFrame:
    """The first differences of each ``node`` from its ``hub``, in an order that is the same for
    all nodes of a hub: hub, gram, node, n (size of the set), apart (number of all differences),
    place (from 1) and linked (whether node and hub are similar enough)."""
    sides = (pairs.join(texts.select("node", "text"), "node")
             .join(texts.select(F.col("node").alias("hub"), F.col("text").alias("hub_text")), "hub"))

    def grams(text):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        return shingle_sets(data, np.array([0, len(data)]), size)[0]

    def run(batches):
        often = np.frombuffer(sketch.value, np.uint32).astype(np.int64)
        hub, central = None, None
        for batch in batches:
            for i in range(len(batch)):
                if hub != batch.column(0)[i].as_py():
                    hub, central = batch.column(0)[i].as_py(), grams(batch.column(3)[i])
                    most = often[central >> _SHIFT].max()
                own = grams(batch.column(2)[i])
                added = np.setdiff1d(own, central, assume_unique=True)
                missing = np.setdiff1d(central, own, assume_unique=True)
                rank = np.r_[often[added >> _SHIFT], most - often[missing >> _SHIFT]]
                both = np.r_[added, missing]
                linked = (100 + percent) * len(both) <= (100 - percent) * (len(own) + len(central))
                first = both[np.lexsort((both, rank))][:len(own) * (100 - percent) // percent + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), hub)), pa.array(first.view(np.int64)),
                     pa.array(np.full(len(first), batch.column(1)[i].as_py())),
                     pa.array(np.full(len(first), len(own))), pa.array(np.full(len(first), len(both))),
                     pa.array(np.arange(1, len(first) + 1)), pa.array(np.full(len(first), linked))],
                    names=["hub", "gram", "node", "n", "apart", "place", "linked"])

    return sides.select("hub", "node", "text", "hub_text").mapInArrow(
        run, "hub long, gram long, node long, n long, apart long, place long, linked boolean")


def _meeting(differences: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different components that may share enough of their differences from one
    hub: a, b. Sets connected with the hub are only paired with sets that are not."""
    placed = (differences.join(joined, "node", "left")
              .join(joined.select(F.col("node").alias("hub"), F.col("component").alias("home")), "hub", "left")
              .withColumn("component", F.coalesce("component", "node"))
              .withColumn("home", F.coalesce("home", "hub")))
    keys = ["hub", "gram"]
    sides = [placed.select(*keys, *[F.col(c).alias(f"{c}_{side}")
                                    for c in ("node", "n", "apart", "place", "component", "home")])
             for side in "ab"]
    # Of two near sets, the first difference they share leaves room for all that they must share.
    room = "1 + least(apart_a - place_a, apart_b - place_b)"
    needed = f"{100 + percent} * (apart_a + apart_b) - {100 - percent} * (n_a + n_b)"
    return (sides[0].where("component_a != home_a").join(sides[1], keys)
            .where("component_a != component_b and (component_b = home_b or node_a < node_b)")
            .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
            .where(f"{2 * (100 + percent)} * ({room}) >= {needed}")
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
            .distinct())


def _apart(postings: DataFrame, joined: DataFrame) -> DataFrame:
    """The postings of n-grams that occur in more than one component, with the components and with
    whether the n-gram is crowded."""
    placed = (postings.join(joined, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = (placed.groupBy("shingle").agg(F.min("component").alias("least"),
                                           F.max("component").alias("most"),
                                           (F.count("*") > CROWD).alias("crowded"))
             .where("least != most").select("shingle", "crowded"))
    return stored(placed.join(mixed, "shingle"), "near_apart")


def _uncrowded(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different components that share an n-gram few sets have, and may share
    enough in all: a, b."""
    crowded = apart.where("crowded").groupBy("node").agg(F.count("*").alias("crowded_ones"))
    few = (apart.where("not crowded").select("shingle", "node", "n", "component")
           .join(crowded, "node", "left").na.fill(0, ["crowded_ones"]))
    return _product(few, few, percent, "component_a != component_b and node_a < node_b",
                    "least(crowded_ones_a, crowded_ones_b)")


def _shared(texts: DataFrame, counts, size: int, percent: int) -> DataFrame:
    """The first n-grams of each set that are also among those of another: shingle, node, n, central
    (how much of what the set lists is shared). A set that shares much is close to the middle of its
    group, and many others are near it."""
    postings = stored(_firsts(texts, counts, size, percent), "near_firsts")
    blocks = []
    for number in range(BLOCKS):
        block = postings.where(F.pmod("shingle", F.lit(BLOCKS)) == number)
        met = (block.groupBy("shingle").agg(F.min("node").alias("least"), F.max("node").alias("most"))
               .where("least != most").select("shingle"))
        blocks.append(stored(block.join(met, "shingle").distinct(), "near_shared"))
    shared = reduce(DataFrame.unionByName, blocks)
    central = shared.groupBy("node").agg((F.count("*") / F.first("n")).alias("central"))
    return shared.join(central, "node")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by near-equal sets of n-grams of words.

    Two documents are linked when the n-grams they share are at least ``percent`` of all n-grams
    of both. Returns a row per row of ``docs``: doc_id, n_shingles, component_id (the smallest
    doc_id reachable by links). Words are compared with A-Z in lower case. A text of fewer than
    ``size`` words counts as one n-gram; NULL, empty and blank texts have none and stay alone.
    Rows that repeat a doc_id are compared as documents of their own.
    """
    return settled(docs.sparkSession, lambda: _grouped(docs, size, percent), "near_duplicates")


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select("doc_id", W.utf8().alias("text"), F.xxhash64("text").alias("version"))
    first = stored(_sizes_and_sketch(texts, size), "near_sets")
    sets = first.where("counts is null").select("doc_id", "version", "node", "n")
    parts = first.where("counts is not null").select(
        "n", "counts", (F.xxhash64("counts") % 64).alias("salt"))
    sketch = b"".join(bytes(r.counts) for r in
                      _added(_added(parts, ["n", "salt"]), ["n"]).orderBy("n").collect())
    alone = sets.select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    if not sketch:
        return alone
    counts = spark.sparkContext.broadcast(sketch)
    shared = settled(spark, lambda: _shared(texts, counts, size, percent), "near_central")

    owners = sets.groupBy("node").agg(F.min("doc_id").alias("doc_id"),
                                      F.min_by("version", "doc_id").alias("version"))
    held = owners.join(shared.select("node").distinct(), "node")
    held = stored(texts.join(held, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"])
                  .select("node", "text"), "near_texts")

    # First every set is compared with one central set.
    best = (_product(shared, _hubs(shared), percent, "node_a != node_b").groupBy("a")
            .agg(F.max_by("b", F.struct("shared", "b")).alias("b")))
    links = stored(_linked(best, held, size, percent), "near_links")

    # Then the sets of n-grams that still occur in several components: in pairs where few have them,
    # else by their differences from a central set. Two sets that are too close to it to share a
    # difference are linked with it.
    apart = _apart(shared, components(links))
    links = stored(links.unionByName(_linked(_uncrowded(apart, percent), held, size, percent)), "near_links")
    crowded = apart.where("crowded").drop("component", "crowded")
    around = _around(_apart(crowded, components(links)), percent)
    differences = stored(_differences(around, held, counts, size, percent), "near_differences")
    links = stored(links.unionByName(differences.where("linked and place = 1").select(
        F.col("node").alias("a"), F.col("hub").alias("b"))), "near_links")
    rest = _meeting(differences.drop("linked"), components(links), percent)
    joined = components(links.unionByName(_linked(rest, held, size, percent)))

    ids = owners.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = ids.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = ids.join(least, "component").select("node", "component_id")
    return (sets.where("n > 0").join(ids, "node")
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .unionByName(alone.where("n_shingles = 0")))
