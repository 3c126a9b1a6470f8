"""From raw documents to a training mix: five stages over the ``documents`` table.

Each stage takes (spark, docs, folder of tables) and returns what it keeps of its input; all but
the last return the columns they got, whatever these are named. ``run`` writes every stage's result
below the shared checkpoint folder and reads it back for the next.

Documents whose text is NULL, empty or without a letter go in the first stage. Of a row stored
twice, one copy stays from exact deduplication on. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.decontaminate import contaminated_documents
from churnlab.llm.exact import exact_duplicates
from churnlab.llm.language import UNKNOWN, predict_language, train_languages
from churnlab.llm.lattice import read_vocabulary
from churnlab.llm.mixing import mix_sources
from churnlab.llm.near import near_duplicates
from churnlab.llm.stored import stored


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those of which no language is at least half sure."""
    model = train_languages(docs, read_vocabulary())
    rows = docs.select("text", F.struct("*").alias("row"))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)
    return predict_language(rows, model).where(known).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of those whose text is the same but for white space, and one copy of a
    row that is stored more than once."""
    found = exact_duplicates(docs)
    rest = docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = found.where("kept").groupBy("doc_id").count().where("count > 1")
    return rest.dropDuplicates(["doc_id", "text"]) if repeated.take(1) else rest


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word n-grams."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = contaminated_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the mix takes, with their ``size`` in words and how many of these are
    ``taken``. Columns of the input that have these names are kept as ``input_size`` and
    ``input_taken``."""
    taken = mix_sources(docs).where("taken > 0").select("doc_id", "size", "taken")
    return docs.withColumnsRenamed({"size": "input_size", "taken": "input_taken"}).join(taken, "doc_id")


STAGES = [
    ("language identification", keep_known_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``<tables_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline {name}".replace(" ", "_"))
    return docs
