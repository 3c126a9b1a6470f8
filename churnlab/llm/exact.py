"""Exact deduplication with keyed streaming state that is never dropped.

Documents arrive as a stream. The state, kept on disk in RocksDB and checkpointed to the shared
folder, has one entry per digest of a text without its white space: how many documents had it,
and for the one to keep its length, its stable identifier and the file that holds its content.
State never expires, so a copy is found however late it comes. Where a digest was seen before,
the full bytes of the texts are compared, not only their digests.

The per-digest entry is an aggregate: tasks reduce their own rows first, so a text that a third
of all documents repeat moves one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.stored import settled, stored, working_folder
from churnlab.llm.words import SPACES, whole_text

_STORE = "spark.sql.streaming.stateStore"
#: State on disk; changes are checkpointed rather than whole stores, and no space is set aside
#: for files that stay small in each of many stores.
_SETTINGS = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.allowFAllocate": "false",
}


def packed(text: str | Column = "text") -> Column:
    """The text without white space, by which documents are compared."""
    return F.translate(whole_text(text), SPACES, "")


def text_digest(text: Column) -> Column:
    """SHA-256 in lower-case hexadecimal digits."""
    return F.sha2(text.cast("binary"), 256)


def _update_groups(arrivals: DataFrame, folder: str) -> None:
    """Take the arrivals not seen yet into the state, and write the entries that changed."""
    spark = arrivals.sparkSession
    best = F.struct("points", (-F.col("doc_id")).alias("order"), "located_in")
    groups = (spark.readStream.schema(arrivals.schema).parquet(f"{folder}/arrivals")
              .groupBy("digest").agg(F.count("*").alias("group_size"), F.max(best).alias("best")))

    def write(batch: DataFrame, number: int) -> None:
        (batch.withColumn("batch", F.lit(number)).write.mode("overwrite")
         .parquet(f"{folder}/groups/batch_{number}"))

    before = {key: spark.conf.get(key, None) for key in _SETTINGS}
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    try:
        (groups.writeStream.outputMode("update").trigger(availableNow=True)
         .option("checkpointLocation", f"{folder}/state").foreachBatch(write)
         .start().awaitTermination())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def exact_duplicates(docs: DataFrame, folder: str | None = None, content: DataFrame | None = None,
                     digest=text_digest) -> DataFrame:
    """Groups of documents whose texts are equal but for white space.

    Returns a row per document: doc_id, keep_id, group_size, kept, digest, located_in (the file
    that holds the kept one). Of a group, the document with the most code points stays, then
    the smallest doc_id. NULL texts count as empty, and empty texts are equal to each other.
    Rows that repeat a doc_id and text are members of the group like others.

    With a ``folder`` of an earlier call, its state goes on: the new documents are compared
    with all earlier ones, and the result covers both. ``content`` must then hold the texts of
    all of them; it is ``docs`` otherwise. Without a folder, the state is removed once the result
    is stored.
    """
    if folder:
        return _groups(docs, folder, content, digest)
    spark = docs.sparkSession
    return settled(spark, lambda: _groups(docs, working_folder(spark, "exact_duplicates"), content, digest),
                   "exact_groups")


def _groups(docs: DataFrame, folder: str, content: DataFrame | None, digest) -> DataFrame:
    spark = docs.sparkSession
    arrivals = docs.select("doc_id", digest(packed()).alias("digest"),
                           F.char_length(whole_text()).cast("long").alias("points"),
                           F.input_file_name().alias("located_in"))
    arrivals.write.mode("append").parquet(f"{folder}/arrivals")
    _update_groups(arrivals, folder)
    seen = spark.read.schema(arrivals.schema).parquet(f"{folder}/arrivals")
    if not seen.take(1):
        return seen.select("doc_id", F.col("doc_id").alias("keep_id"),
                           F.lit(0).cast("long").alias("group_size"),
                           F.lit(True).alias("kept"), "digest", "located_in")
    groups = (spark.read.parquet(f"{folder}/groups/*").groupBy("digest")
              .agg(F.max_by(F.struct("group_size", "best"), "batch").alias("g"))
              .select("digest", "g.group_size", (-F.col("g.best.order")).alias("keep_id"),
                      F.col("g.best.located_in").alias("located_in")))
    members = seen.drop("located_in").join(groups, "digest")

    # Full bytes of every text whose digest was hit: the least and greatest are equal unless
    # different texts share the digest.
    texts = (docs if content is None else content).select("doc_id", packed().alias("bytes"))
    hits = members.where("group_size > 1").select("doc_id", "digest").distinct()
    differ = (texts.join(hits, "doc_id").groupBy("digest")
              .agg(F.min("bytes").alias("least"), F.max("bytes").alias("greatest"))
              .where("least != greatest").select("digest"))
    differ = stored(differ, "exact_differ")
    columns = ["doc_id", "keep_id", "group_size", F.expr("doc_id = keep_id").alias("kept"),
               "digest", "located_in"]
    if not differ.take(1):
        return members.select(*columns)
    return (members.join(differ, "digest", "left_anti").select(*columns)
            .unionByName(_by_bytes(seen.join(differ, "digest"), texts).select(*columns)))


def _by_bytes(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Groups of the documents of colliding digests, by their full bytes."""
    full = members.join(texts, "doc_id")
    best = F.max(F.struct("points", (-F.col("doc_id")).alias("order"), "located_in"))
    groups = full.groupBy("digest", "bytes").agg(F.count("*").alias("group_size"), best.alias("b"))
    return (full.drop("located_in").join(groups, ["digest", "bytes"])
            .select("doc_id", "digest", "group_size", (-F.col("b.order")).alias("keep_id"),
                    F.col("b.located_in").alias("located_in")))
