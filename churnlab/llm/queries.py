"""Runnable jobs over a folder of tables: ``documents``, ``benchmark`` and ``pages``.

Each takes a Spark session and the folder (``<folder>/<table>.parquet``) and returns a DataFrame
with a row per document or page, reduced to ids, counts, spans and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(parts: int):
    """The part of the documents that a document belongs to, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one kept of those that have the same text but for white space."""
    from churnlab.llm.exact import exact_duplicates as find

    return find(_read(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items and where."""
    from churnlab.llm.decontaminate import contaminated_documents

    return contaminated_documents(_read(spark, tables_dir, "documents"),
                                  _read(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str,
                       vocabulary: str | None = None) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    from churnlab.llm.language import predict_language, train_languages
    from churnlab.llm.lattice import read_vocabulary

    docs = _read(spark, tables_dir, "documents")
    model = train_languages(docs.where(_fold(5) != 0), read_vocabulary(vocabulary))
    return predict_language(docs.select("doc_id", (_fold(5) == 0).alias("held_out"), "text"), model)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    from churnlab.llm.mixing import mix_sources

    return mix_sources(_read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the smallest id of those that share 85 % of their 4-word n-grams."""
    from churnlab.llm.near import near_duplicates as find

    return find(_read(spark, tables_dir, "documents"), size=4, percent=85)


def fingerprint_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the smallest id of those whose SimHash fingerprints differ in 3 bits or fewer."""
    from churnlab.llm.simhash import simhash_duplicates

    return simhash_duplicates(_read(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    from churnlab.llm.repeats import remove_repeats

    return remove_repeats(_read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def text_likelihood(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    from churnlab.llm.lattice import read_vocabulary
    from churnlab.llm.likelihood import text_likelihood as score

    return score(_read(spark, tables_dir, "documents"), _fold(7) == 2, read_vocabulary(vocabulary))


def _span_columns(base: list[str]):
    """Counts per base kind, a digest of the base spans, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return [*counts, F.sha2(joined(of(*base)).cast("binary"), 256).alias("base_sha256"),
            joined(F.col("spans")).alias("spans")]


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of what fixed formats find, and all spans."""
    from churnlab.llm.secrets import find_secrets

    return find_secrets(_read(spark, tables_dir, "documents")).select(
        "doc_id", *_span_columns(["assign", "access", "hex"]))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of what fixed formats find, all spans."""
    from churnlab.llm.personal import find_personal_data

    return find_personal_data(_read(spark, tables_dir, "documents")).select(
        "doc_id", *_span_columns(["email", "ip", "card", "phone"]))


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    from churnlab.llm.pages import extract_main_text

    return extract_main_text(_read(spark, tables_dir, "pages"))
