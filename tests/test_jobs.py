"""Jobs whose results follow from other tables or from laws rather than from one SQL statement."""

import math

import pytest
from pyspark.sql import functions as F

from churnlab import jobs
from churnlab.operators import evaluate as E
from churnlab.plans.training import CUSTOMER_FEATURE_NAMES, STRING_ATTRIBUTES


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


def rows_of(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


@pytest.fixture(scope="module")
def customers(spark, small):
    return jobs.read_table(spark, small, "customers")


def test_profile_columns(spark, small, customers):
    got = rows_of(jobs.profile_columns(spark, small), "column_name")
    present = customers.agg(*[F.count(c).alias(c) for c in customers.columns]).first()
    assert len(got) == len(customers.columns)
    for i, c in enumerate(customers.columns):
        row = got[c,]
        assert row.position in (i, i + 1) and row.non_null_count == present[c]


def test_approximate_profile_and_fills_stay_close_to_the_exact_ones(spark, small):
    exact, near = (rows_of(job(spark, small), "column_name")
                   for job in (jobs.profile_describe, jobs.approx_profile_describe))
    assert exact.keys() == near.keys()
    for key, row in exact.items():
        assert near[key]["count"] == row["count"] and near[key]["min"] == row["min"]
        assert near[key]["min"] <= near[key]["p50"] <= near[key]["max"]
    exact, near = (rows_of(job(spark, small), "customer_id") for job in (jobs.impute_median, jobs.approx_impute_median))
    for key, row in exact.items():
        assert near[key].age is not None and abs(near[key].age - row.age) <= 2


def test_distinct_calls_estimate(spark, small):
    exact = {r.customer_id: r.total_service_calls for r in jobs.usage_summary(spark, small).collect()}
    got = {r.customer_id: r.service_calls_estimate for r in jobs.approx_distinct_service_calls(spark, small).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[c] - n) <= max(1, 0.05 * n) for c, n in exact.items())


def test_exploration_and_insights(spark, small, customers):
    assert jobs.data_exploration(spark, small).count() > len(customers.columns)
    got = jobs.insights_report(spark, small)
    per_column = got.where("section = 'segment_churn'").groupBy("group").agg(F.sum("rows").alias("n")).collect()
    assert {r.group for r in per_column} == set(STRING_ATTRIBUTES)
    assert all(r.n <= customers.count() for r in per_column)
    assert got.where("section = 'risk_segments'").count() == 9


def test_folds(spark, small):
    split = rows_of(jobs.stratified_split(spark, small), "customer_id")
    folds = jobs.cv_fold_assignment(spark, small).collect()
    assert {r.customer_id for r in folds} == {k for k, in split if split[k,].split == "train"}
    for label in (0, 1):
        sizes = [sum(r.fold == k and r.label == label for r in folds) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_feature_matrix(spark, small):
    prepared = rows_of(jobs.churn_preprocessing(spark, small), "customer_id")
    for r in jobs.feature_matrix(spark, small).collect():
        row = prepared[r.customer_id,]
        assert r.label == row.churn_flag
        assert r.features == [row[c] for c in CUSTOMER_FEATURE_NAMES[:len(r.features)]]


def test_model_fits(spark, small):
    terms = jobs.logistic_regression_fit(spark, small).collect()
    assert [r.term for r in terms] == ["intercept", *CUSTOMER_FEATURE_NAMES]
    assert all(math.isfinite(r.coefficient) for r in terms)
    for job, size in ((jobs.random_forest_fit, "trees"), (jobs.gradient_boosting_fit, "stages")):
        row = job(spark, small).first()
        assert row[size] == 100 and 0 <= row.test_auc <= 1 and row.train_auc > 0.9


def test_cross_validation_and_importance(spark, small):
    got = jobs.cross_validation_auc(spark, small).collect()
    assert sorted(r.model_name for r in got) == sorted(E.MODEL_ORDER)
    assert all(r.folds == 5 and 0 <= r.cv_mean <= 1 for r in got)
    top = jobs.feature_importance(spark, small).collect()
    values = [r.importance for r in top]
    assert len(top) in (0, 10) and values == sorted(values, reverse=True) and sum(values) <= 1 + 1e-9


def test_training_scores_unlabelled_customers_from_its_saved_run(spark, small, tmp_path):
    scored = jobs.churn_model_training(spark, small, output=str(tmp_path)).collect()
    labelled = jobs.churn_features(spark, small).where("churn is not null").count()
    assert len(scored) == math.ceil(labelled / 5)
    assert all(r.predicted_churn == (r.churn_probability > 0.5) for r in scored)
    assert (tmp_path / "leaderboard").exists() and (tmp_path / "scored_test_rows").exists()
    got = jobs.unlabelled_customer_scoring(spark, small, saved_run=str(tmp_path / "run")).collect()
    unlabelled = jobs.churn_features(spark, small).where("churn is null").select("customer_id").collect()
    assert {r.customer_id for r in got} == {r.customer_id for r in unlabelled}


def test_best_model_evaluation(spark, small, tmp_path):
    got = rows_of(jobs.best_model_evaluation(spark, small, output=str(tmp_path)), "row")
    assert len({r.model_name for r in got.values()}) == 1
    a, b = got["0",], got["1",]
    labelled = jobs.churn_features(spark, small).where("churn is not null").count()
    assert a.support + b.support == math.ceil(labelled / 5) == got["accuracy",].support
    assert (a.predicted_0 + a.predicted_1, b.predicted_0 + b.predicted_1) == (a.support, b.support)
    assert got["accuracy",].f1 == pytest.approx((a.predicted_0 + b.predicted_1) / (a.support + b.support))
    assert b.recall == pytest.approx(b.predicted_1 / b.support) and got["macro avg",].predicted_0 is None
    important = spark.read.parquet(str(tmp_path / "important_features")).count()
    assert important == (0 if a.model_name == "logistic_regression" else 10)


def test_model_evaluation_counts(spark):
    rows = [("m", 0, 0)] * 5 + [("m", 0, 1)] * 2 + [("m", 1, 1)] * 3 + [("n", 1, 0)]
    scored = spark.createDataFrame(rows, "model_name string, actual int, predicted_churn int")
    got = rows_of(E.model_evaluation(scored), "model_name", "row")
    assert got["m", "0"][2:] == (1.0, 5 / 7, pytest.approx(10 / 12), 7, 5, 2)
    assert got["m", "1"][2:] == (0.6, 1.0, pytest.approx(0.75), 3, 0, 3)
    assert got["n", "0"][2:] == (0.0, 0.0, 0.0, 0, 0, 0) and got["n", "1"][5:] == (1, 1, 0)


def test_results_export_and_dashboard(spark, small, tmp_path):
    best = jobs.stored_score_leaderboard(spark, small).where("is_best").first().model_name
    want = jobs.stored_scored_results(spark, small).where(F.col("model_name") == best)
    got = jobs.churn_results_export(spark, small, str(tmp_path / "export"))
    columns = ["actual_churn", "predicted_churn", "churn_probability", "risk_category"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))
    tables = jobs.dashboard_tables_refresh(spark, small, output=str(tmp_path / "dashboard")).collect()
    assert len(tables) == 5
    assert sum(1 for _ in (tmp_path / "dashboard").iterdir()) >= 5
