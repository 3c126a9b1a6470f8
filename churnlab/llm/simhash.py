"""Near duplicates by SimHash fingerprints, searched in vantage-point trees.

A tree cuts the fingerprints at each node by their Hamming distance from a vantage point: those up
to a radius go inside, the others outside. By the triangle inequality, a fingerprint's neighbours
within reach r lie on the other side only if it is itself less than r beyond the radius. Only such
fingerprints are also sent across the boundary, as guests; each leaf, a shard of its own, compares
its members with each other and with its guests.

Distances of unrelated fingerprints are nearly all alike, so that a tree over all 64 bits would
prune little. Two fingerprints that differ in 3 bits differ in at most one bit of one of their
halves. There is a tree per half, with reach 1, and the distance over all bits decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm import words as W
from churnlab.llm.components import components
from churnlab.llm.stored import stored

#: Fingerprints from which the trees are fitted (about; the trees then index all of them).
SAMPLE = 1 << 16
#: Fingerprints in a leaf, about, as far as the sample tells.
LEAF = 2048
#: Fingerprints of a leaf that one task compares; larger leaves are compared in blocks.
BLOCK = 1 << 17
_CHUNK = 1 << 16
_SEED = 42


def fingerprint(text: bytes, size: int = 3) -> int:
    """The majority, bit by bit, of the XXH64 values of the text's n-grams, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(len(words) - size + 1, 1)
    total = np.zeros(64, np.int64)
    for begin in range(0, count, _CHUNK):
        grams = [b" ".join(words[i:i + size]) for i in range(begin, min(begin + _CHUNK, count))]
        hashes = np.array([xxhash.xxh64_intdigest(gram, _SEED) for gram in grams], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """The fingerprint of each row: doc_id, code (the 64 bits as a signed number)."""

    def run(batches):
        for batch in batches:
            codes = np.array([fingerprint(text.as_py(), size) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))],
                                             names=["doc_id", "code"])

    return docs.select("doc_id", W.utf8().alias("text")).mapInArrow(run, "doc_id long, code long")


class VantageTree:
    """A tree over the bits of ``part``, whose nodes are numbered 1, then 2 k inside and 2 k + 1
    outside of node k. Leaves are the numbers without a vantage point."""

    def __init__(self, sample: np.ndarray, part: int, leaf: int):
        self.part, self.points = np.uint64(part), {}
        todo = [(1, sample)]
        while todo:
            node, codes = todo.pop()
            if len(codes) <= leaf or node >> 50:
                continue
            point = codes[len(codes) // 2]
            away = self._away(codes, point)
            radius = int(np.median(away))
            if radius == away.max():
                radius -= 1
            if radius < away.min():  # all alike in this part
                continue
            self.points[node] = point, radius
            todo += [(2 * node, codes[away <= radius]), (2 * node + 1, codes[away > radius])]

    def _away(self, codes: np.ndarray, point: np.uint64) -> np.ndarray:
        return np.bitwise_count((codes ^ point) & self.part).astype(np.int64)

    def leaves(self, codes: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, bool]]:
        """Leaves with the rows of ``codes`` that belong there (True) or are guests (False). Of two
        codes within reach of each other, one is a member of a leaf where the other is too."""
        todo = [(1, np.arange(len(codes)), True)]
        while todo:
            node, rows, member = todo.pop()
            if not len(rows):
                continue
            if node not in self.points:
                yield node, rows, member
                continue
            point, radius = self.points[node]
            away = self._away(codes[rows], point)
            if member:
                todo += [(2 * node, rows[away <= radius], True), (2 * node + 1, rows[away > radius], True),
                         (2 * node, rows[(away > radius) & (away <= radius + reach)], False)]
            else:
                todo += [(2 * node, rows[away <= radius + reach], False),
                         (2 * node + 1, rows[away > radius - reach], False)]


def _shards(codes: DataFrame, trees: list[VantageTree], reach: int) -> DataFrame:
    """Where each code is compared: tree, leaf, code, member."""

    def run(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for number, tree in enumerate(trees):
                for leaf, rows, member in tree.leaves(values, reach):
                    n = len(rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, number, np.int32)), pa.array(np.full(n, leaf, np.int64)),
                         pa.array(values[rows].view(np.int64)), pa.array(np.full(n, member))],
                        names=["tree", "leaf", "code", "member"])

    return codes.select("code").mapInArrow(run, "tree int, leaf long, code long, member boolean")


def _in_blocks(shards: DataFrame, block: int) -> DataFrame:
    """Add row and col: the block of members and the block of others that a leaf's codes are
    compared in. Leaves up to the size of a block have one. There are never more leaves than codes
    in the sample, so the table of leaves is small enough to broadcast."""
    leaves = shards.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    cells = F.expr("""
        concat(transform(filter(sequence(0, blocks - 1), k -> not (member and k = own)),
                         k -> struct(k as row, own as col, false as member)),
               if(member, transform(sequence(0, blocks - 1), k -> struct(own as row, k as col, true as member)),
                  array()))""")
    return (shards.join(F.broadcast(leaves), ["tree", "leaf"])
            .withColumn("own", F.expr("cast(pmod(xxhash64(code), blocks) as int)"))
            .select("tree", "leaf", "code", F.explode(cells).alias("cell"))
            .select("tree", "leaf", "code", "cell.*"))


def near_links(codes: np.ndarray, member: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all codes that a chain of near ones connects, each at most ``most`` bits
    apart and one of them a member. There are fewer pairs than codes."""
    group = np.arange(len(codes))
    pairs = []
    members = np.flatnonzero(member)
    step = max(1, (1 << 21) // max(len(codes), 1))
    for begin in range(0, len(members), step):
        rows = members[begin:begin + step]
        near = np.bitwise_count(codes[rows][:, None] ^ codes) <= most
        for row in np.flatnonzero(np.count_nonzero(near, axis=1) > 1):
            around = np.flatnonzero(near[row])
            labels, first = np.unique(group[around], return_index=True)
            if len(labels) > 1:
                own = group[rows[row]]
                pairs += [(rows[row], around[k]) for label, k in zip(labels, first, strict=True) if label != own]
                group[np.isin(group, labels)] = own
    pairs = np.array(pairs, np.int64).reshape(-1, 2)
    return codes[pairs[:, 0]], codes[pairs[:, 1]]


def simhash_duplicates(docs: DataFrame, size: int = 3, most: int = 3, sample: int = SAMPLE,
                       leaf: int = LEAF, block: int = BLOCK) -> DataFrame:
    """Groups of documents connected by fingerprints that differ in at most ``most`` bits.

    Returns a row per row of ``docs``: doc_id, code (the fingerprint as a signed number),
    component_id (the smallest doc_id reachable by links). Words are compared with A-Z in lower
    case; a text of fewer than ``size`` words is one n-gram. NULL, empty and blank texts have
    fingerprint zero, which is linked like any other. Equal fingerprints are one entry in the
    search. Rows that repeat a doc_id are fingerprinted on their own. Further columns are ignored.
    """
    prints = stored(fingerprints(docs, size), "simhash_prints")
    codes = stored(prints.groupBy("code").agg(F.min("doc_id").alias("doc_id")), "simhash_codes")
    count = codes.count()
    share = min(1.0, sample / max(count, 1))
    drawn = codes.where(F.xxhash64("code") / F.lit(2.0 ** 64) + 0.5 < share).select("code").toArrow()
    drawn = np.sort(drawn.column("code").to_numpy().view(np.uint64))
    halves = [(1 << 32) - 1, ((1 << 32) - 1) << 32]
    trees = [VantageTree(drawn, half, max(8, int(leaf * share))) for half in halves]
    shards = stored(_shards(codes, trees, most // 2), "simhash_shards")

    def compare(table: pa.Table) -> pa.Table:
        found = near_links(table.column("code").to_numpy().view(np.uint64),
                           table.column("member").to_numpy(), most)
        return pa.table({name: side.view(np.int64) for name, side in zip("ab", found, strict=True)})

    links = (_in_blocks(shards, block).groupBy("tree", "leaf", "row", "col")
             .applyInArrow(compare, "a long, b long"))
    joined = components(links).withColumnRenamed("node", "code")
    placed = codes.join(joined, "code", "left").withColumn("component", F.coalesce("component", "code"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = placed.join(least, "component").select("code", "component_id")
    return prints.join(ids, "code").select("doc_id", "code", "component_id")
