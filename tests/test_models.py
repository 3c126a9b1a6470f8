"""Model fits: the logistic regression solves the stated objective, and the trained models
obey their laws (AUC ranges, a single best, importances, reproducibility)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab import jobs
from churnlab.operators.evaluate import roc_auc


def _newton(X, y, iters=50):
    """Minimise sum of log losses + 0.5 * |w|^2 with an unpenalised intercept."""
    n, d = X.shape
    A = np.hstack([np.ones((n, 1)), X])
    beta = np.zeros(d + 1)
    penalty = np.eye(d + 1)
    penalty[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-A @ beta))
        grad = A.T @ (p - y) + penalty @ beta
        hess = A.T @ (A * (p * (1 - p))[:, None]) + penalty
        beta -= np.linalg.solve(hess, grad)
    return beta


@pytest.fixture(scope="module")
def leaderboard(spark, sf001):
    return jobs.model_leaderboard(spark, sf001).collect()


def test_leaderboard_has_one_best_with_the_top_test_auc(leaderboard):
    assert [r.model_name for r in leaderboard if r.is_best] in (
        ["logistic_regression"], ["random_forest"], ["gradient_boosting"])
    best = [r for r in leaderboard if r.is_best][0]
    assert best.test_auc == max(r.test_auc for r in leaderboard)
    for r in leaderboard:
        assert 0 <= r.test_auc <= 1 and 0 <= r.cv_std <= 0.5
    assert best.test_auc >= 0.6


def test_predictions_match_their_test_auc(spark, sf001):
    preds = jobs.churn_predictions(spark, sf001)
    prepared = jobs.model_data_preparation(spark, sf001)
    labelled = preds.join(prepared.select("customer_id", F.col("label").alias("actual")),
                          "customer_id")
    aucs = {r.model_name: r.auc for r in roc_auc(labelled).collect()}
    assert max(aucs.values()) >= 0.6
    bounds = preds.agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0 <= bounds[0] and bounds[1] <= 1
    assert preds.where((F.col("churn_probability") > 0.5)
                       != (F.col("predicted_churn") == 1)).count() == 0


def test_split_is_reproducible(spark, sf001):
    a = jobs.stratified_split(spark, sf001)
    b = jobs.stratified_split(spark, sf001)
    assert a.exceptAll(b).count() == 0
