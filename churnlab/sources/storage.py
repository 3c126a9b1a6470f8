"""Where jobs write: output folders under the cluster's shared checkpoint folder.

Jobs that persist results (feature tables, exports, snapshots, streaming state) write below
the folder the session names in ``spark.checkpoint.dir``, which on a cluster is shared storage
every executor can reach. Only when no such folder is configured (a laptop or a test) does the
library pick a fresh local one and register it with the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    ``spark.checkpoint.dir`` is read from the session; when it is unset and no checkpoint
    folder was registered either, a fresh local folder is registered with a local master, and
    a cluster, whose executors couldn't read each other's files there, gives an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    root = tempfile.mkdtemp(prefix="churnlab-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "churnlab", job, uuid.uuid4().hex)


def stored(table: DataFrame, job: str) -> DataFrame:
    """Write the table as Parquet below the shared checkpoint folder and read it back, so that
    it is computed once and a lost executor costs no earlier step."""
    spark = table.sparkSession
    path = job_folder(spark, job)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the folders in ``path`` that Spark has written to the end; none if there is
    no such path."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    parent = hadoop.Path(path)
    files = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(parent):
        return []
    found = [status.getPath() for status in files.listStatus(parent)]
    return sorted(p.getName() for p in found if files.exists(hadoop.Path(p, "_SUCCESS")))
