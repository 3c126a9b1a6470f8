"""Streaming sources and an idempotent upsert sink on plain Parquet.

``stream_table`` reads a Parquet table as a file stream (a single file is read through its
folder with a name filter). ``UpsertSink`` is a ``foreachBatch`` target that keeps an output
table keyed by some columns: each micro-batch writes a new version made of the previous
version minus the batch's keys, plus the batch's rows. A version is named after its batch
id and only becomes visible once fully written, so a batch replayed after a failure
rewrites the same version from the same predecessor: nothing is lost or counted twice.
Where a table format with MERGE is available, the same batches can be merged in place.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def stream_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table (a folder of files, or one file) as a stream."""
    fs, p, _ = _fs(spark, path)
    reader = spark.readStream
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


class UpsertSink:
    """``foreachBatch`` target keeping the latest row per key in versioned Parquet folders."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys

    def _versions(self, spark: SparkSession) -> list[int]:
        fs, p, jvm = _fs(spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            m = _VERSION.match(status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def _version_path(self, v: int) -> str:
        return os.path.join(self.path, f"v={v:020d}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [v for v in self._versions(spark) if v < batch_id]
        if earlier:
            current = spark.read.parquet(self._version_path(earlier[-1]))
            merged = current.join(batch.select(*self.keys).distinct(), self.keys,
                                  "left_anti").unionByName(batch)
        else:
            merged = batch
        merged.write.mode("overwrite").parquet(self._version_path(batch_id))

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """The latest complete version (empty with ``schema`` when nothing was written)."""
        versions = self._versions(spark)
        if not versions:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.path}")
            return spark.createDataFrame([], schema)
        return spark.read.parquet(self._version_path(versions[-1]))
