"""Preparation of tables with columns not known in advance, against a direct computation."""

import statistics

import pytest

from churnlab import jobs
from churnlab.operators.prepare import PreparationError
from churnlab.plans import loaded as L

# Made-up rows: a table of another kind, with a tie of modes, an empty column and odd spellings.
ROWS = [("a", 5.0, "x", None, 3, 1), ("b", None, "X", None, 20, 0), ("c", 1.0, None, None, None, None),
        ("d", 2.0, "x", None, 0, 1), ("e", 9.0, "X", None, 80, 0), ("f", 9.0, "é", None, 20, 0)]
SCHEMA = "id string, monthly_charges double, plan string, nothing string, tenure int, gone int"


def test_other_columns(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    prep, codes = L.fit_table(rows, "gone", ["id", "not there"])
    assert prep.names == ["monthly_charges", "plan", "tenure", "total_charges_estimated",
                          "charges_per_tenure", "tenure_group_code"]
    charge, tenure = statistics.median([5, 1, 2, 9, 9]), statistics.median([3, 20, 0, 80, 20])
    rank = {"X": 0, "x": 1, "é": 2}
    band = {3: 0, 20: 1, 80: 2, 0: 3}  # 0-1 year, 1-2 years, 6+ years, none
    want = {}
    for key, c, plan, _, t, gone in ROWS:
        c, t = charge if c is None else c, tenure if t is None else t
        want[key] = ([c, rank[plan or "X"], t, c * t, c / (t + 1), band[t]], gone)
    got = {r.id: (r.features, r.label) for r in L.apply_table(rows, prep, codes, ["id"]).collect()}
    assert got == want


def test_kept_preparation_serves_later_rows(spark, tmp_path):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    L.save_table_preparation(spark, *L.fit_table(rows, "gone", ["id"]), str(tmp_path))
    later = spark.createDataFrame([("n", None, "new", 20), ("m", 4.0, None, None)],
                                  "id string, monthly_charges double, plan string, tenure int")
    prep, codes = L.load_table_preparation(spark, str(tmp_path))
    got = {r.id: (r.features[:3], r.label) for r in L.apply_table(later, prep, codes, ["id"]).collect()}
    assert got == {"n": ([5.0, 3.0, 20.0], None), "m": ([4.0, 0.0, 20.0], None)}


def test_missing_target_and_plain_tables(spark):
    rows = spark.createDataFrame([(1, 2.0), (2, None)], "id long, size double")
    with pytest.raises(PreparationError, match="'churn'"):
        L.fit_table(rows, "churn")
    prep, codes = L.fit_table(rows.selectExpr("*", "1 as churn"), "churn", ["id"])
    assert prep.names == ["size"]
    got = L.apply_table(rows, prep, codes, ["id"]).collect()
    assert sorted((r.id, r.features[0]) for r in got) == [(1, 2.0), (2, 2.0)]


def test_csv_table(spark, tmp_path):
    (tmp_path / "t.csv").write_text('id,plan,fee,churn_flag\n1,"a,b",2,1\n2,NA,,0\n3,"a,b",4.5,\n')
    got = jobs.prepared_csv_table(spark, str(tmp_path / "t.csv"), ignore=["id"], keep=["id"],
                                  output=str(tmp_path / "out")).collect()
    assert sorted((r.id, r.features, r.label) for r in got) == [
        (1, [0.0, 2.0], 1), (2, [0.0, 3.25], 0), (3, [0.0, 4.5], None)]
    assert (tmp_path / "out/preparation/codes").exists()
