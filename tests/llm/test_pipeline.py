"""Each stage of the pipeline on made-up documents with awkward columns and repeated rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P

WORDS = {"en": "the of and was river house with people said would there which".split(),
         "de": "der die und war fluss haus mit leute sagte würde dort welche".split()}


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    rows = []
    for i in range(60):
        lang = "en" if i % 2 else "de"
        rows.append((i, " ".join(draw.choice(WORDS[lang]) for _ in range(60)), lang, "ab"[i % 3 == 0]))
    first, passage = rows[1][1], " ".join(f"q{k}" for k in range(30))
    rows += [(60, first + " \n", "en", "a"), (61, first + " end", "en", "a"), rows[5], rows[5],
             (62, rows[7][1] + " " + passage, "en", "a"), (70, None, "en", "a"), (71, "", None, None), (72, "123", "en", "b")]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return made.selectExpr("*", "'x' as score", "'y' as lang_pred", "0 as size", "1 as taken", "array(1) as `row`")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    (spark.createDataFrame([(1, " ".join(f"q{k}" for k in range(30)))], "item_id long, text string")
     .write.parquet(f"{folder}/benchmark.parquet"))
    return folder


def test_stages(spark, docs, tables):
    gone = {"language identification": {70, 71, 72}, "exact deduplication": {1}, "near deduplication": {61},
            "benchmark decontamination": {62}}
    rows = docs
    for name, stage in P.STAGES[:-1]:
        kept = stage(spark, rows, tables)
        assert kept.columns == docs.columns
        before, after = ([r.doc_id for r in t.select("doc_id").collect()] for t in (rows, kept))
        assert set(before) - set(after) <= gone[name] | ({60} if name == "near deduplication" else set()), name
        if name != "near deduplication":
            assert set(before) - set(after) == gone[name], name
        assert after.count(5) == (3 if name == "language identification" else 1)
        assert kept.where("score = 'x' and lang_pred = 'y' and size = 0 and taken = 1").count() == len(after)
        rows = kept
    mixed = P.mix(spark, rows, tables)
    assert {"size", "taken", "input_size", "input_taken"} < set(mixed.columns)
    assert mixed.where(F.col("taken") > 2 * F.col("size")).count() == 0 and mixed.count() > 0


def test_stages_take_an_empty_table(spark, docs, tables):
    for name, stage in P.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0, name
