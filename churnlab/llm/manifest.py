"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each.

The documents of a source are the leaves of a tree, and the sources' roots those of another. Trees
are cut into blocks of consecutive nodes, seven levels high. Going up, each block is reduced to one
node by one task; the blocks' nodes form a tree again, until each source has one node left. Going
down, each block is cogrouped with the siblings that its node needs outside of it: the task
rebuilds the block, joins the inner and outer parts of each proof, and folds each leaf up to the
root with it. A block holds at most 2187 digests, so no source is too large for a task.

Digests travel as text; documents are read once and never leave the task that reads them.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.llm.stored import stored

#: Children of a node.
ARITY = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    """SHA-256 of the parts, one after the other, in lower-case hexadecimal digits."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(columns: list[Column]) -> Column:
    """Digest of a row: each value with its length in bytes before it, or ``-`` for NULL."""
    def framed(column: Column) -> Column:
        value = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[framed(c) for c in columns]).cast("binary"), 256)


def _levels(block: pd.DataFrame, height: int) -> list[list[str]]:
    """The levels of a block, from its nodes in order to the one at its top. A block of a larger
    tree always has its full height; one that is a whole tree ends where a single node is left."""
    levels = [block["node"].tolist()]
    whole = block["size"].iloc[0] <= ARITY ** height
    while len(levels[-1]) > 1 or not whole and len(levels) <= height:
        last = levels[-1]
        levels.append([digest(*last[i:i + ARITY]) for i in range(0, len(last), ARITY)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """For each level, the digests to the left and to the right of the node above ``place``."""
    left, right = [], []
    for nodes in levels[:-1]:
        begin = place - place % ARITY
        left.append("".join(nodes[begin:place]))
        right.append("".join(nodes[place + 1:begin + ARITY]))
        place //= ARITY
    return left, right


def _numbered(rows: DataFrame, by: str, order: list[str]) -> DataFrame:
    """Add tree (a number that orders like ``by``), place (0, 1, ... in the tree) and size (rows of
    the tree). Rows are sorted over all tasks, so that one tree may fill many of them."""
    keys = [F.asc_nulls_first(c) for c in [by, *order]]
    sorted_ = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("at", F.monotonically_increasing_id()), "manifest_sorted")
    sorted_ = sorted_.withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("_by")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (sorted_.groupBy(F.col("part").alias("_part"), F.col(by).alias("_by"))
              .agg(F.count("*").alias("n"), F.min("at").alias("first"))
              .select("_part", "_by", F.min("first").over(tree).alias("tree"),
                      F.sum("n").over(tree).alias("size"),
                      (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (sorted_.join(pieces, (F.col("part") == F.col("_part")) & F.col(by).eqNullSafe(F.col("_by")))
            .withColumn("place", F.col("at") + F.col("shift"))
            .drop("at", "part", "_part", "_by", "shift"))


def _tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes (tree, place, size, node), the tops of their blocks, of blocks of those, and so on
    until every tree has one node."""
    width = ARITY ** height

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        top = block.iloc[:1].assign(node=_levels(block, height)[-1][0])
        return top.assign(place=top["place"] // width, size=-(-top["size"] // width))[["tree", "place", "size", "node"]]

    tiers = [nodes.select("tree", "place", "size", "node")]
    most = tiers[0].agg(F.max("size")).first()[0]
    while most > 1:
        tiers.append(stored(
            tiers[-1].groupBy("tree", F.floor(F.col("place") / width).alias("block"))
            .applyInPandas(reduce, "tree long, place long, size long, node string"), "manifest_tier"))
        most = -(-most // width)
    return tiers


_OUTER = "tree long, place long, top string, left array<string>, right array<string>"


def _with_outer(nodes: DataFrame, outer: DataFrame, height: int, finish, schema: str) -> DataFrame:
    """Cogroup each block of the nodes with its outer siblings and give each node's row, top, and
    siblings up to the root (left and right, by level) to ``finish``, which makes the result's row."""
    def run(block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = _levels(block, height)
        top, left, right = outside[["top", "left", "right"]].iloc[0]
        rows = []
        for at, row in enumerate(block.itertuples(index=False)):
            inner = _siblings(levels, at)
            rows.append(finish(row, top, [*inner[0], *left], [*inner[1], *right]))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in schema.split(", ")])

    blocks = nodes.withColumn("block", F.floor(F.col("place") / ARITY ** height)).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "place")).applyInPandas(run, schema)


def _down(tiers: list[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """Outer siblings of the blocks of the lowest tier, from those of the trees."""
    def keep(row, top, left, right):
        return row.tree, row.place, top, left, right

    for tier in tiers[:0:-1]:
        outer = stored(_with_outer(tier, outer, height, keep, _OUTER), "manifest_outer")
    return outer


def dataset_manifest(docs: DataFrame, received: dict[str, Column] | None = None,
                     height: int = 7) -> DataFrame:
    """The dataset's root, each document's digest and proof, and whether a copy agrees with them.

    ``received`` names columns of which a copy is to be verified, with the copy's values. Blocks
    are ``height`` levels high, which changes no digest. Returns a row per row of ``docs``: doc_id, leaf, subroot (of its source), root, proof (the digests beside
    its way to the root, level by level, left to right, without a separator), folded_root (what the
    received row gives with this proof) and verified (whether that is the root).

    Leaves stand by doc_id, sources by the bytes of their names; NULL comes first in both. NULL and
    empty values have different digests. Repeated rows are leaves of their own; rows that only share
    a doc_id stand by their digests. Further columns are ignored. An empty table gives no rows.
    """
    copy = [(received or {}).get(name, F.col(name)) for name in FIELDS]
    leaves = stored(docs.select("doc_id", "source", leaf_digest([F.col(f) for f in FIELDS]).alias("node"),
                                leaf_digest(copy).alias("given")), "manifest_leaves")
    schema = "doc_id long, leaf string, subroot string, proof string, folded_root string"
    if not leaves.take(1):
        return docs.sparkSession.createDataFrame([], schema.replace("proof", "root string, proof")
                                                 + ", verified boolean")
    leaves = stored(_numbered(leaves, "source", ["doc_id", "node"]).drop("source"), "manifest_numbered")
    tiers = _tiers(leaves, height)
    subroots = tiers[-1].select(F.lit(0).alias("all"), F.col("tree").alias("source_tree"), "node")
    sources = stored(_numbered(subroots, "all", ["source_tree"]), "manifest_sources")
    source_tiers = _tiers(sources, height)
    top = source_tiers[-1].select("tree", "place", F.col("node").alias("top"),
                                  F.expr("cast(array() as array<string>)").alias("left"),
                                  F.expr("cast(array() as array<string>)").alias("right"))
    root = top.first().top

    def of_source(row, _, left, right):
        return row.source_tree, 0, row.node, left, right

    def prove(row, subroot, left, right):
        node = row.given
        for before, after in zip(left, right, strict=True):
            node = digest(before, node, after)
        return row.doc_id, row.node, subroot, "".join(b + a for b, a in zip(left, right, strict=True)), node

    around = stored(_with_outer(sources, _down(source_tiers, top, height), height, of_source, _OUTER),
                    "manifest_outer")
    proved = _with_outer(leaves, _down(tiers, around, height), height, prove, schema)
    return proved.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof", "folded_root",
                         (F.col("folded_root") == root).alias("verified"))
