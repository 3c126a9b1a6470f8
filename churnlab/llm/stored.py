"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from churnlab.sources.storage import job_folder

#: Folders made since the innermost ``settled`` began, which removes them.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def working_folder(spark: SparkSession, job: str) -> str:
    """A new folder, removed when the ``settled`` step around it has its result."""
    path = job_folder(spark, job)
    made = _made.get()
    if made is not None:
        made.append(path)
    return path


def stored(table: DataFrame, job: str) -> DataFrame:
    """Write the table as Parquet below the shared checkpoint folder and read it back, so that
    it is computed once and a lost executor costs no earlier step."""
    spark = table.sparkSession
    path = working_folder(spark, job)
    table.write.parquet(path)
    # Executors keep the shuffle files of a finished step until the JVM here has collected its plan,
    # which without memory pressure can take half an hour.
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(table.schema).parquet(path)


def settled(spark: SparkSession, make: Callable[[], DataFrame], job: str) -> DataFrame:
    """Store the table that ``make`` returns, and remove what was stored on the way to it."""
    made: list[str] = []
    token = _made.set(made)
    try:
        table = make()
    finally:
        _made.reset(token)
    result = stored(table, job)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for path in made:
        folder = hadoop.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result
