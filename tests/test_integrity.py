"""Integrity checks on the copy of the tables with NULLs, repeated rows and repeated keys."""

import pandas as pd
from pyspark.sql import functions as F

from churnlab.operators import integrity as I
from churnlab.sources.tables import SOURCE_TABLES, load_tables


def test_repeated_groups_match_pandas_on_small_rows(spark):
    rows = [(1, "a", None), (1, "a", None), (1, "a", None), (2, None, 3.5), (2, None, 3.5),
            (3, "b", 1.0), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "k int, s string, x double")
    got = {(r.k, r.s, r.x): r._k for r in I.repeated_groups(df).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "s", "x"]).astype(object)
    sizes = pdf.fillna("<null>").groupby(["k", "s", "x"]).size()
    want = {tuple(None if v == "<null>" else v for v in key): n
            for key, n in sizes.items() if n > 1}
    assert got == want


def test_quarantine_rows_agree_with_report_counts(spark, odd):
    tables = load_tables(spark, odd)
    report = {(r.table_name, r.check_name): r.failing_rows
              for r in I.source_integrity_report(tables).collect()}
    assert len(report) == 4 * len(SOURCE_TABLES)
    quarantined = {(r.table_name, r.check_name): r["count"]
                   for r in I.quarantine_rows(tables).groupBy("table_name", "check_name")
                   .count().collect()}
    for key, n in report.items():
        if key[1] == "duplicate_key":
            continue
        assert quarantined.get(key, 0) == n, key
    # Every copy beyond the first of a repeated customer row is quarantined once.
    pdf = tables["customers"].toPandas().astype(str)
    extra = int(pdf.duplicated(keep="first").sum())
    assert report[("customers", "repeated_row")] == extra
    # Rows of a duplicated id are all quarantined, NULL ids excluded.
    counts = tables["customers"].where(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").count().where("count > 1")
    dup_rows = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    assert quarantined.get(("customers", "duplicate_key"), 0) == dup_rows


def test_few_failing_rows_do_not_shuffle_the_others(spark):
    rows = spark.range(5000).select((F.col("id") % 4999).alias("k"), F.lit("text").alias("s"))
    groups = I.repeated_groups(rows)
    assert [tuple(r) for r in groups.collect()] == [(0, "text", 2)]
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_report_of_tables_without_failures(spark, tmp_path):
    from churnlab import jobs
    from churnlab.sources.tables import REQUIRED_COLUMNS
    for name in SOURCE_TABLES:
        schema = ", ".join(f"{c} {t}" for c, t in REQUIRED_COLUMNS[name].items())
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    report = jobs.source_integrity_report(spark, str(tmp_path)).collect()
    assert len(report) == 24 and all(r.failing_rows == 0 for r in report)
