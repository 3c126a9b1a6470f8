"""Edge cases of the building blocks, on small rows built here."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.functions.clock import minus_months
from churnlab.functions.ranking import exact_quantiles, prefix_sums
from churnlab.operators import evaluate as E
from churnlab.operators import prepare as P
from churnlab.sources.tables import MissingColumnError, source_table_counts


def test_minus_months_clamps_month_ends():
    assert minus_months(dt.datetime(2024, 3, 31, 10, 30), 1) == dt.datetime(2024, 2, 29, 10, 30)
    assert minus_months(dt.datetime(2025, 1, 1), 12) == dt.datetime(2024, 1, 1)
    assert minus_months(dt.datetime(2023, 3, 31), 13) == dt.datetime(2022, 2, 28)


def test_prefix_sums_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", rng.randint(0, 50), i, rng.randint(1, 5)) for i in range(300)]
    rows += [("cold", rng.randint(0, 50), 1000 + i, rng.randint(1, 5)) for i in range(20)]
    rows += [("single", 7, 5000, 2)]
    df = spark.createDataFrame(rows, "g string, v int, id int, w int")
    got = prefix_sums(df, ["g"], "v", ["w"], tiebreak=["id"], buckets=4).collect()
    for r in got:
        want = sum(w for g, v, i, w in rows if g == r.g and (v, i) < (r.v, r.id))
        assert r.w_before == want


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("a", None),
                                ("b", 5.0), ("c", None)], "k string, x double")
    got = {(r.k, r.prob): r.quantile for r in
           exact_quantiles(df, ["k"], "x", [0.25, 0.5, 0.75], buckets=3).collect()}
    assert got[("a", 0.25)] == pytest.approx(1.75)
    assert got[("a", 0.5)] == pytest.approx(2.5)
    assert got[("a", 0.75)] == pytest.approx(4.75)
    assert got[("b", 0.5)] == 5.0
    assert got.get(("c", 0.5)) is None


def test_quantiles_and_ranks_keep_a_null_group(spark):
    df = spark.createDataFrame([(None, 1.0, 1), (None, 3.0, 1), ("a", 5.0, 1)],
                               "k string, x double, w int")
    got = {r.k: r.quantile for r in exact_quantiles(df, ["k"], "x", [0.5]).collect()}
    assert got == {None: 2.0, "a": 5.0}
    ranks = prefix_sums(df, ["k"], "x", ["w"]).collect()
    assert {(r.k, r.x): r.w_before for r in ranks} == {(None, 1.0): 0, (None, 3.0): 1, ("a", 5.0): 0}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.integers(0, 40, 500), np.full(400, 17)]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = {r.prob: r.quantile for r in exact_quantiles(
        df, [], "x", [0.1, 0.5, 0.9], buckets=5).collect()}
    for p in (0.1, 0.5, 0.9):
        assert got[p] == pytest.approx(np.quantile(values, p))


def _scored(spark, labels, scores, preds=None, model="m"):
    preds = preds or [None] * len(labels)
    rows = [(i, model, a, p, s) for i, (a, s, p) in enumerate(zip(labels, scores, preds))]
    return spark.createDataFrame(
        rows, "customer_id long, model_name string, actual int, predicted_churn int, "
              "churn_probability double")


def test_auc_counts_ties_half_and_needs_both_classes(spark):
    s = _scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8])
    assert E.roc_auc(s).first().auc == pytest.approx(0.875)
    one = _scored(spark, [1, 1], [0.2, 0.3])
    assert E.roc_auc(one).first().auc is None


def test_auc_matches_pairwise_count(spark):
    rng = random.Random(11)
    labels = [rng.randint(0, 1) for _ in range(400)]
    scores = [round(rng.random(), 2) for _ in range(400)]
    pos = [s for s, a in zip(scores, labels) if a == 1]
    neg = [s for s, a in zip(scores, labels) if a == 0]
    want = sum((p > n) + 0.5 * (p == n) for p, n in itertools.product(pos, neg)) / (
        len(pos) * len(neg))
    assert E.roc_auc(_scored(spark, labels, scores)).first().auc == pytest.approx(want)


def test_confusion_matrix_keeps_zero_cells(spark):
    s = _scored(spark, [0, 0, 1, 1], [0.1, 0.2, 0.3, 0.9], [0, 0, 0, 1])
    got = {(r.actual, r.predicted): r["count"] for r in E.confusion_matrix(s).collect()}
    assert got == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}
    report = {r.row: r for r in E.classification_report(s).collect()}
    assert report["1"].precision == 1.0 and report["1"].recall == 0.5
    assert report["accuracy"].f1 == 0.75 and report["accuracy"].precision is None


def test_risk_bands_disagree_at_edges(spark):
    s = _scored(spark, [0] * 6, [0.0, 0.3, 0.5, 0.7, 1.0, None], [0] * 6)
    bands = [r.risk_category for r in E.scored_results(s).orderBy("customer_id").collect()]
    assert bands == [None, "Low", "Medium", "Medium", "High", None]
    counts = {r.segment: r.customers for r in E.risk_segment_counts(s).collect()}
    assert counts == {"High Risk": 2, "Medium Risk": 2, "Low Risk": 1}


def test_tenure_groups_code_among_present_labels(spark):
    df = spark.createDataFrame([(1, 0), (2, 12), (3, 13), (4, 73), (5, None)],
                               "customer_id long, tenure_months int")
    got = {r.customer_id: (r.tenure_group, r.tenure_group_code)
           for r in P.tenure_groups(df).collect()}
    assert got == {1: (None, 3), 2: ("0-1 year", 0), 3: ("1-2 years", 1),
                   4: ("6+ years", 2), 5: (None, 3)}


def test_charge_features_zero_divisor_is_null(spark):
    df = spark.createDataFrame([(1, -1, 10.0, 5.0), (2, 3, -1.0, 4.0)],
                               "customer_id long, tenure_months int, monthly_charges double, "
                               "total_charges double")
    got = {r.customer_id: r for r in P.charge_features(df).collect()}
    assert got[1].charges_per_tenure is None and got[1].total_charges_estimated == -10.0
    assert got[2].charges_ratio is None


def test_mode_ties_go_to_smallest_code_point(spark):
    df = spark.createDataFrame([("a",), ("Z",), ("a",), ("Z",), (None,), ("b",)], "c string")
    assert P.fit_modes(df, ["c"]) == {"c": "Z"}
    codes = P.fit_codes(df, ["c"])["c"]
    assert codes == {"Z": 0, "a": 1, "b": 2}


def test_encode_target_needs_two_classes(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "customer_id long, churn_flag int")
    with pytest.raises(P.PreparationError):
        P.encode_target(df)


def test_stratified_split_sizes_and_reproducibility(spark):
    rows = [(i, 1 if i % 10 < 3 else 0) for i in range(1, 1002)]
    df = spark.createDataFrame(rows, "customer_id long, label int")
    a = P.stratified_split(df, "customer_id", "label")
    b = P.stratified_split(df.repartition(7).orderBy(F.rand(1)), "customer_id", "label")
    n = len(rows)
    t = math.ceil(0.2 * n)
    test = a.where("split = 'test'")
    assert test.count() == t
    per_class = {r.label: r["count"] for r in test.groupBy("label").count().collect()}
    assert sum(per_class.values()) == t
    assert abs(per_class[1] - t * 300 / n) < 1
    assert a.exceptAll(b).count() == 0
    folds = a.where("split = 'train'").groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        sizes = [r["count"] for r in folds if r.label == lab]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_scaler_centres_training_rows(spark):
    df = spark.createDataFrame([(1.0, "train"), (3.0, "train"), (5.0, "test"), (7.0, "train")],
                               "x double, split string")
    s = P.fit_scaler(df.where("split = 'train'"), ["x"])
    vals = [r.x for r in df.select(*s.columns(["x"])).collect()]
    train = [vals[0], vals[1], vals[3]]
    assert np.mean(train) == pytest.approx(0) and np.std(train) == pytest.approx(1)


def test_missing_column_names_the_table(spark):
    empty = spark.createDataFrame([], "customer_id long")
    tables = {n: empty for n in ["customers", "usage_data", "payments", "support_tickets",
                                 "customer_interactions", "engagement_analytics"]}
    with pytest.raises(MissingColumnError, match="customers"):
        source_table_counts(tables).collect()
