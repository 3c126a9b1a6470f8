"""Runnable jobs: each takes a Spark session and the folder holding the churn tables
(``<folder>/<table>.parquet``) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls; they read the inputs, run the
operators of the library and, where the job's purpose is to store something, write it
below the session's checkpoint folder. Parameters default to the analysis clock
2025-01-01 00:00:00 and the settings of the original analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import evaluate as E
from churnlab.operators import integrity as I
from churnlab.operators import metrics as M
from churnlab.operators import profile as PR
from churnlab.operators import reports as R
from churnlab.operators import retention as RT
from churnlab.operators import summaries as S
from churnlab.operators import windows as W
from churnlab.plans import features as FT
from churnlab.sources.storage import stored
from churnlab.sources.tables import load_tables, read_table, source_table_counts


def _customers(spark, d):
    return read_table(spark, d, "customers")


# ---------------------------------------------------------------- sources and windows

def source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored in each of the six churn inputs."""
    return source_table_counts(load_tables(spark, tables_dir))


def usage_rows_in_window(spark: SparkSession, tables_dir: str, as_of=None,
                         months: int = W.USAGE_MONTHS) -> DataFrame:
    return W.usage_lookback_rows(read_table(spark, tables_dir, "usage_data"), as_of, months)


def recent_customers(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return W.customer_base(_customers(spark, tables_dir), as_of)


def complete_customers(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return W.complete_records(_customers(spark, tables_dir), as_of)


# ---------------------------------------------------------------- summaries and metrics

def usage_summary(spark, tables_dir, as_of=None):
    return S.usage_summary(read_table(spark, tables_dir, "usage_data"), as_of)


def payment_summary(spark, tables_dir, as_of=None):
    return S.payment_summary(read_table(spark, tables_dir, "payments"), as_of)


def support_summary(spark, tables_dir, as_of=None):
    return S.support_summary(read_table(spark, tables_dir, "support_tickets"), as_of)


def market_summary(spark, tables_dir, as_of=None):
    return S.market_summary(read_table(spark, tables_dir, "customer_interactions"), as_of)


def engagement_summary(spark, tables_dir, as_of=None):
    return S.engagement_summary(read_table(spark, tables_dir, "engagement_analytics"), as_of)


def usage_metrics(spark, tables_dir, as_of=None):
    return M.usage_metrics(_customers(spark, tables_dir),
                           read_table(spark, tables_dir, "usage_data"), as_of)


def payment_metrics(spark, tables_dir, as_of=None):
    return M.payment_metrics(_customers(spark, tables_dir),
                             read_table(spark, tables_dir, "payments"), as_of)


def service_metrics(spark, tables_dir, as_of=None):
    return M.service_metrics(_customers(spark, tables_dir),
                             read_table(spark, tables_dir, "support_tickets"), as_of)


def market_metrics(spark, tables_dir, as_of=None):
    return M.market_metrics(_customers(spark, tables_dir),
                            read_table(spark, tables_dir, "customer_interactions"), as_of)


def engagement_metrics(spark, tables_dir, as_of=None):
    return M.engagement_metrics(_customers(spark, tables_dir),
                                read_table(spark, tables_dir, "engagement_analytics"), as_of)


# ---------------------------------------------------------------- feature table

def churn_features(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The 50-column feature table, computed lazily (not written)."""
    return FT.churn_features(load_tables(spark, tables_dir), as_of)


def churn_feature_extract(spark: SparkSession, tables_dir: str, as_of=None,
                          output: str | None = None) -> DataFrame:
    """Build the feature table, write it sorted by customer_id, and return the stored rows."""
    from churnlab.sources.storage import job_folder
    path = output or job_folder(spark, "churn_features")
    FT.write_churn_features(FT.churn_features(load_tables(spark, tables_dir), as_of), path)
    return spark.read.parquet(path).orderBy("customer_id")


def point_in_time_features(spark, tables_dir, as_of="2024-07-01 00:00:00"):
    return FT.point_in_time_features(load_tables(spark, tables_dir), as_of)


def incremental_feature_refresh(spark, tables_dir, first="2024-01-01", last="2025-01-01",
                                folder: str | None = None):
    """The back-test feature table at ``last``, kept current by a refresh at every month start since
    ``first``. With the ``folder`` of an earlier call, only refreshes not yet done there are run."""
    from churnlab.functions.clock import minus_months, resolve_as_of
    from churnlab.plans.refresh import refresh_features
    from churnlab.sources.storage import job_folder
    tables = load_tables(spark, tables_dir)
    folder = folder or job_folder(spark, "incremental_feature_refresh")
    at, last = resolve_as_of(first), resolve_as_of(last)
    while at < last:
        refresh_features(tables, at, folder)
        at = minus_months(at, -1)
    return refresh_features(tables, last, folder)


# ---------------------------------------------------------------- reports

def data_quality_report(spark, tables_dir, as_of=None):
    return R.data_quality_report(_customers(spark, tables_dir), as_of)


def monthly_churn_trend(spark, tables_dir, as_of=None):
    return R.monthly_churn_trend(_customers(spark, tables_dir), as_of)


def feature_distribution(spark, tables_dir, as_of=None):
    return R.feature_distribution(_customers(spark, tables_dir), as_of)


def segment_churn(spark, tables_dir):
    return R.segment_churn(_customers(spark, tables_dir), "churn_flag")


def behaviour_band_mix(spark, tables_dir, as_of=None):
    return R.behaviour_band_mix(churn_features(spark, tables_dir, as_of), FT.BAND_COLUMNS)


def churn_kpis(spark, tables_dir, as_of=None):
    return R.churn_kpis(churn_features(spark, tables_dir, as_of))


def cohort_churn(spark, tables_dir, as_of=None):
    return R.cohort_churn(churn_features(spark, tables_dir, as_of))


def segment_product_churn(spark, tables_dir, as_of=None):
    return R.segment_product_churn(churn_features(spark, tables_dir, as_of))


def churn_cohort_search(spark, tables_dir, as_of=None, min_share: float = 1, min_churn_rate: float = 70):
    """All combinations of up to three attributes whose customers churn at the given rate."""
    from churnlab.operators.cohorts import churn_cohorts
    return churn_cohorts(_customers(spark, tables_dir), as_of, min_share, min_churn_rate)


def cohort_retention_curve(spark, tables_dir, as_of=None):
    return RT.cohort_retention_curve(_customers(spark, tables_dir), as_of)


def retention_uplift_by_segment(spark, tables_dir, as_of=None):
    contacts = read_table(spark, tables_dir, "retention_contacts")
    return RT.retention_uplift_by_segment(_customers(spark, tables_dir), contacts, as_of)


def retention_campaign_list(spark, tables_dir, as_of=None, least: float = 0.7):
    """Customers to call by value segment, from the stored scores of the best stored model."""
    scores = read_table(spark, tables_dir, "churn_scores")
    best = E.best_model_name(_scored(spark, tables_dir))
    return RT.campaign_list(churn_features(spark, tables_dir, as_of),
                            scores.join(best, "model_name", "left_semi"),
                            read_table(spark, tables_dir, "retention_contacts"), as_of, least)


# ---------------------------------------------------------------- profiling

def profile_shape(spark, tables_dir):
    return PR.profile_shape(_customers(spark, tables_dir))


def profile_columns(spark, tables_dir):
    return PR.profile_columns(_customers(spark, tables_dir))


def profile_missing(spark, tables_dir):
    return PR.profile_missing(_customers(spark, tables_dir))


def profile_describe(spark, tables_dir):
    return PR.profile_describe(_customers(spark, tables_dir))


def approx_profile_describe(spark, tables_dir):
    return PR.approx_profile_describe(_customers(spark, tables_dir))


def churn_distribution(spark, tables_dir):
    return PR.churn_distribution(_customers(spark, tables_dir), "churn_flag")


def churn_rate(spark, tables_dir):
    return PR.churn_rate(_customers(spark, tables_dir), "churn_flag")


def data_exploration(spark, tables_dir):
    return PR.exploration_report(_customers(spark, tables_dir), "churn_flag")


# ---------------------------------------------------------------- stored scores

def _scored(spark, tables_dir):
    return E.labelled_scores(read_table(spark, tables_dir, "churn_scores"),
                             _customers(spark, tables_dir))


def stored_score_auc(spark, tables_dir):
    return E.roc_auc(_scored(spark, tables_dir))


def stored_scored_results(spark, tables_dir):
    return E.scored_results(_scored(spark, tables_dir))


def stored_risk_segments(spark, tables_dir):
    return E.risk_segment_counts(read_table(spark, tables_dir, "churn_scores"))


def stored_confusion_matrix(spark, tables_dir):
    return E.confusion_matrix(_scored(spark, tables_dir))


def stored_classification_report(spark, tables_dir):
    return E.classification_report(_scored(spark, tables_dir))


def stored_score_leaderboard(spark, tables_dir):
    return E.stored_score_leaderboard(_scored(spark, tables_dir))


def high_risk_cohorts(spark, tables_dir, model_name="gradient_boosting", min_size=1):
    return E.high_risk_cohorts(read_table(spark, tables_dir, "churn_scores"),
                               _customers(spark, tables_dir), model_name, min_size)


def insights_report(spark, tables_dir):
    """Churn by every text segment of the raw customers, and risk-segment counts of the
    stored scores, as one long table."""
    seg = R.segment_churn(_customers(spark, tables_dir), "churn_flag").select(
        F.lit("segment_churn").alias("section"), F.col("column_name").alias("group"),
        F.col("value").alias("item"), F.col("count").alias("rows"),
        F.col("sum").alias("churned"), F.col("churn_rate").alias("rate"))
    risk = E.risk_segment_counts(read_table(spark, tables_dir, "churn_scores")).select(
        F.lit("risk_segments").alias("section"), F.col("model_name").alias("group"),
        F.col("segment").alias("item"), F.col("customers").alias("rows"),
        F.lit(None).cast("bigint").alias("churned"), F.lit(None).cast("double").alias("rate"))
    return seg.unionByName(risk)


# ---------------------------------------------------------------- integrity

def source_integrity_report(spark, tables_dir, as_of=None, quarantine: str | None = None,
                            strict: bool = True):
    """Integrity counts per input; failing rows go to a quarantine table, and the job fails
    when the customer table has NULL or repeated ids."""
    from churnlab.sources.storage import job_folder
    tables = load_tables(spark, tables_dir)
    path = quarantine or job_folder(spark, "quarantine")
    I.quarantine_rows(tables, as_of).write.mode("overwrite").partitionBy(
        "table_name", "check_name").parquet(path)
    failing = spark.read.schema("row_json string, table_name string, check_name string").parquet(path)
    report = stored(I.source_integrity_report(tables, as_of, failing), "integrity_report")
    if strict:
        I.assert_customer_keys(report)
    return report


def source_tables_cleaning(spark, tables_dir, output: str | None = None):
    """Write the six inputs without repeats, ticket versions, stray spellings and unknown customers
    below ``output``, and return each customer's cleaned activity. The written tables, and the rows
    of unknown customers, are read with ``cleaned_tables`` and ``quarantined_rows``."""
    from churnlab.operators import cleaning as C
    from churnlab.sources.storage import job_folder
    tables = load_tables(spark, tables_dir)
    folder = output or job_folder(spark, "source_tables_cleaning")
    C.write_cleaned(tables, folder)
    return C.activity_totals(C.cleaned_tables(spark, folder, tables))


def customer_id_uniqueness(spark, tables_dir):
    return I.customer_id_uniqueness_check(_customers(spark, tables_dir))


def category_value_audit(spark, tables_dir):
    return I.category_value_audit(load_tables(
        spark, tables_dir, ["customers", "payments", "customer_interactions"]))


def approx_distinct_service_calls(spark, tables_dir, as_of=None, rsd: float = 0.01):
    """Per customer, a sketch estimate of distinct care calls in the usage window.

    HyperLogLog++ keeps a fixed-size sketch per customer, so a customer with very many
    calls costs no more memory than one with few.
    """
    rows = W.usage_lookback_rows(read_table(spark, tables_dir, "usage_data"), as_of)
    return rows.groupBy("customer_id").agg(
        F.approx_count_distinct("service_call_id", rsd).alias("service_calls_estimate"))


# ---------------------------------------------------------------- preparation

def charge_features(spark, tables_dir):
    """Derived charge features of every customer, from exact decimals to doubles."""
    from churnlab.operators.prepare import charge_features as charges
    return charges(_customers(spark, tables_dir), tenure="tenure_months").select(
        "customer_id", "total_charges_estimated", "charges_per_tenure", "charges_ratio")


def tenure_groups(spark, tables_dir):
    from churnlab.operators.prepare import tenure_groups as groups
    return groups(_customers(spark, tables_dir), "tenure_months").select(
        "customer_id", "tenure_group", "tenure_group_code")


def impute_median(spark, tables_dir):
    from churnlab.plans.training import impute_median as fill
    return fill(_customers(spark, tables_dir))


def approx_impute_median(spark, tables_dir):
    from churnlab.plans.training import impute_median as fill
    return fill(_customers(spark, tables_dir), approx=True)


def impute_mode(spark, tables_dir):
    from churnlab.plans.training import impute_mode as fill
    return fill(_customers(spark, tables_dir))


def encode_categories(spark, tables_dir, output: str | None = None):
    """Codes of every text value, kept in ``<output>/codes`` to encode later rows the same way."""
    from churnlab.plans.training import encode_categories as encode
    from churnlab.sources.storage import job_folder
    path = f"{output or job_folder(spark, 'encode_categories')}/codes"
    encode(_customers(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def encode_target(spark, tables_dir):
    from churnlab.operators.prepare import encode_target as encode
    return encode(_customers(spark, tables_dir), "churn_flag")


def stratified_split(spark, tables_dir, test_size: float = 0.2, seed: int = 42):
    from churnlab.operators.prepare import stratified_split as split
    rows = _customers(spark, tables_dir).select(
        "customer_id", F.col("churn_flag").cast("int").alias("label"))
    return split(rows, "customer_id", "label", test_size, seed).select(
        "customer_id", "label", "split")


def cv_fold_assignment(spark, tables_dir, seed: int = 42, folds: int = 5):
    from churnlab.operators.prepare import stratified_split as split
    rows = _customers(spark, tables_dir).select(
        "customer_id", F.col("churn_flag").cast("int").alias("label"))
    return split(rows, "customer_id", "label", 0.2, seed, folds).where(
        F.col("split") == "train").select("customer_id", "label", "fold")


def standard_scale(spark, tables_dir, seed: int = 42, output: str | None = None):
    """Imputed age, tenure and charges of labelled customers, standardised with the mean and
    population deviation of the training rows, which are kept in ``<output>/scaler``."""
    from dataclasses import asdict

    from churnlab.plans.saved import save_state
    from churnlab.sources.storage import job_folder
    from churnlab.operators.prepare import fit_scaler, stratified_split as split
    from churnlab.plans.training import impute_median as fill
    customers = _customers(spark, tables_dir)
    cols = ["age", "tenure_months", "monthly_charges", "total_charges"]
    labelled = customers.select("customer_id", F.col("churn_flag").cast("int").alias("label"))
    parts = split(labelled, "customer_id", "label", 0.2, seed).select("customer_id", "split")
    rows = fill(customers).join(parts, "customer_id", "inner")
    scaler = fit_scaler(rows.where(F.col("split") == "train"), cols)
    save_state(spark, asdict(scaler), f"{output or job_folder(spark, 'standard_scale')}/scaler")
    return rows.select("customer_id", "split", *scaler.columns(cols))


def churn_preprocessing(spark, tables_dir, output: str | None = None):
    """Filled and coded customers; medians, modes and codes are kept in ``<output>/preparation``."""
    from dataclasses import asdict

    from churnlab.plans import training as T
    from churnlab.plans.saved import save_state
    from churnlab.sources.storage import job_folder
    customers = _customers(spark, tables_dir)
    fitted = T.fit_customer_preparation(customers)
    folder = output or job_folder(spark, "churn_preprocessing")
    save_state(spark, asdict(fitted), f"{folder}/preparation")
    return T.churn_preprocessing(customers, fitted)


def feature_creation(spark, tables_dir):
    from churnlab.plans.training import churn_preprocessing as prep, feature_creation as make
    return make(prep(_customers(spark, tables_dir)))


def feature_matrix(spark, tables_dir):
    from churnlab.plans.training import churn_preprocessing as prep, feature_matrix as matrix
    return matrix(prep(_customers(spark, tables_dir)))


def model_data_preparation(spark, tables_dir, seed: int = 42):
    from churnlab.plans.training import model_data_preparation as prepare
    return prepare(_customers(spark, tables_dir), seed)


# ---------------------------------------------------------------- models on the customer table

def _customer_training(spark, tables_dir, seed=42, with_cv=True):
    from churnlab.plans import training as T
    prepared = T.model_data_preparation(_customers(spark, tables_dir), seed)
    return prepared, T


def logistic_regression_fit(spark, tables_dir, seed: int = 42):
    """Coefficients of the L2 logistic regression on the scaled training features."""
    from churnlab.operators import models as ML
    prepared, T = _customer_training(spark, tables_dir, seed)
    spec = ML.DEFAULT_SPECS[0]
    model = ML.fit(spec, prepared.where(F.col("split") == "train"))
    rows = ML.logistic_coefficients(model, T.CUSTOMER_FEATURE_NAMES)
    return spark.createDataFrame(rows, "term string, coefficient double")


def _tree_fit(spark, tables_dir, index: int, size_col: str, seed: int = 42):
    from churnlab.operators import models as ML
    prepared, _ = _customer_training(spark, tables_dir, seed)
    spec = ML.DEFAULT_SPECS[index]
    model = ML.fit(spec, prepared.where(F.col("split") == "train"))
    scored = ML.predict(model, spec, prepared, keep=("label", "split"))
    aucs = E.roc_auc(scored.withColumnRenamed("label", "actual"), by="split")
    wide = aucs.groupBy().agg(
        F.max(F.when(F.col("split") == "test", F.col("auc"))).alias("test_auc"),
        F.max(F.when(F.col("split") == "train", F.col("auc"))).alias("train_auc"))
    return wide.select(F.lit(spec.name).alias("model_name"),
                       F.lit(spec.trees).cast("int").alias(size_col), "test_auc", "train_auc")


def random_forest_fit(spark, tables_dir, seed: int = 42):
    """A 100-tree forest on the unscaled features, with exact train and test AUC."""
    return _tree_fit(spark, tables_dir, 1, "trees", seed)


def gradient_boosting_fit(spark, tables_dir, seed: int = 42):
    """100 boosting stages of depth-3 trees, with exact train and test AUC."""
    return _tree_fit(spark, tables_dir, 2, "stages", seed)


def cross_validation_auc(spark, tables_dir, seed: int = 42):
    from churnlab.operators import models as ML
    prepared, _ = _customer_training(spark, tables_dir, seed)
    return ML.cross_validate(ML.DEFAULT_SPECS, prepared.where(F.col("split") == "train"))


def churn_predictions(spark, tables_dir, seed: int = 42):
    prepared, T = _customer_training(spark, tables_dir, seed)
    models = T.fit_models(prepared)
    return T.test_predictions(models, prepared).select(
        "customer_id", "model_name", "predicted_churn", "churn_probability")


def _customer_run(spark, tables_dir, seed=42, with_cv=True):
    prepared, T = _customer_training(spark, tables_dir, seed)
    return T.train_models(prepared, T.CUSTOMER_FEATURE_NAMES, with_cv=with_cv)


def model_leaderboard(spark, tables_dir, seed: int = 42):
    return _customer_run(spark, tables_dir, seed).leaderboard


def feature_importance(spark, tables_dir, seed: int = 42, k: int = 10):
    """Top features of the chosen model by impurity importance; none for a linear winner."""
    return _top_features(spark, _customer_run(spark, tables_dir, seed, with_cv=False), k)


def _top_features(spark, run, k: int = 10):
    from churnlab.operators import models as ML
    schema = "rank int, feature string, importance double"
    if run.best == "logistic_regression":
        return spark.createDataFrame([], schema)
    pairs = ML.impurity_importances(run.models[run.best], run.feature_names)
    top = sorted(pairs, key=lambda p: (-p[1], p[0]))[:k]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(top)], schema)


# ---------------------------------------------------------------- feature-table training

def _feature_run(spark, tables_dir, as_of=None, seed: int = 42, with_cv: bool = True,
                 saved: str | None = None):
    """The feature table with a training run on it, or with the run stored in ``saved``."""
    from churnlab.plans import training as T
    features = FT.unordered_churn_features(load_tables(spark, tables_dir), as_of)
    if saved:
        from churnlab.plans.saved import load_run
        run, prep = load_run(spark, saved)
        return features, None, prep, run, T
    prepared, prep = T.prepare_feature_rows(features, seed)
    run = T.train_models(prepared, prep.names, with_cv=with_cv)
    return features, prepared, prep, run, T


def churn_model_training(spark, tables_dir, as_of=None, seed: int = 42,
                         output: str | None = None):
    """End to end: feature table, training-fitted preparation, three models with
    cross-validation, the best by test AUC, and its scored test rows written as CSV. Models
    and fitted preparation are kept in ``<output>/run``, from which the scoring jobs can load."""
    from churnlab.plans.saved import save_run
    from churnlab.sources.csv import csv_save
    from churnlab.sources.storage import job_folder
    _, _, prep, run, T = _feature_run(spark, tables_dir, as_of, seed)
    scored = T.scored_test_rows(run)
    folder = output or job_folder(spark, "churn_model_training")
    save_run(spark, run, prep, f"{folder}/run")
    csv_save(scored.drop("customer_id"), f"{folder}/scored_test_rows")
    run.leaderboard.write.mode("overwrite").parquet(f"{folder}/leaderboard")
    return scored


def churn_risk_scoring(spark, tables_dir, as_of=None, seed: int = 42,
                       scores_table: str | None = None, saved_run: str | None = None):
    """Score every feature-table customer with the chosen model and append the scores, with
    a scoring time, to ``scores_table`` (a new table if none is named). With ``saved_run``,
    the folder ``run`` of an earlier training, nothing is trained."""
    from churnlab.functions.clock import resolve_as_of, ts_literal
    from churnlab.sources.storage import job_folder
    features, _, prep, run, T = _feature_run(spark, tables_dir, as_of, seed, False, saved_run)
    scored = stored(T.score_rows(run, T.prepare_for_scoring(features, prep)), "risk_scores")
    table = scores_table or job_folder(spark, "churn_scores")
    (scored.select("customer_id", "model_name",
                   F.current_timestamp().cast("timestamp_ntz").alias("scored_at"),
                   "churn_probability", "predicted_churn")
     .write.mode("append").parquet(table))
    return scored.select("customer_id", "model_name", "churn_probability", "predicted_churn",
                         "risk_category")


def unlabelled_customer_scoring(spark, tables_dir, as_of=None, seed: int = 42,
                                saved_run: str | None = None):
    """Probabilities for customers without a label, from models trained on labelled ones, or
    from those in ``saved_run``."""
    features, _, prep, run, T = _feature_run(spark, tables_dir, as_of, seed, False, saved_run)
    unlabelled = features.where(F.col("churn").isNull())
    scored = T.score_rows(run, T.prepare_for_scoring(unlabelled, prep))
    return scored.select("customer_id", "churn_probability", "predicted_churn")


def calibrated_churn_probabilities(spark, tables_dir, as_of=None, seed: int = 42,
                                   output: str | None = None, specs=None):
    """Train on the feature table and correct the best model's probabilities to the churn observed,
    for all its customers. Models, preparation and correction are kept in ``<output>/run``, from
    which ``calibrated_risk_scoring`` scores later customers."""
    from churnlab.operators import models as ML
    from churnlab.plans import calibration as C
    from churnlab.plans import training as T
    from churnlab.plans.saved import save_run
    from churnlab.sources.storage import job_folder
    features = FT.unordered_churn_features(load_tables(spark, tables_dir), as_of)
    prepared, prep = T.prepare_feature_rows(features, seed)
    run = T.train_models(prepared, prep.names, specs or ML.DEFAULT_SPECS, with_cv=False)
    train = C.held_out_predictions(prepared.where(F.col("split") == "train"), run.specs[run.best])
    model = C.fit_calibration(train)
    folder = f"{output or job_folder(spark, 'calibrated_churn_probabilities')}/run"
    save_run(spark, run, prep, folder)
    model.write().overwrite().save(f"{folder}/calibration")

    test = run.predictions.where(F.col("model_name") == run.best)
    unlabelled = T.score_rows(run, T.prepare_for_scoring(features.where(F.col("churn").isNull()), prep))
    parts = [rows.select("customer_id", F.lit(split).cast("string").alias("split"),
                         label.cast("int").alias("actual_churn"), "churn_probability")
             for rows, split, label in ((train, "train", F.col("label")), (test, "test", F.col("label")),
                                        (unlabelled, None, F.lit(None)))]
    return C.calibrated(parts[0].unionByName(parts[1]).unionByName(parts[2]), model)


def calibrated_risk_scoring(spark, tables_dir, saved_run: str, as_of=None):
    """Corrected churn probability and risk band of every feature-table customer, from the folder
    ``run`` of ``calibrated_churn_probabilities``; nothing is trained."""
    from pyspark.ml.regression import IsotonicRegressionModel

    from churnlab.plans import calibration as C
    features, _, prep, run, T = _feature_run(spark, tables_dir, as_of, saved=saved_run)
    scored = T.score_rows(run, T.prepare_for_scoring(features, prep)).select("customer_id", "churn_probability")
    return C.calibrated(scored, IsotonicRegressionModel.load(f"{saved_run}/calibration"))


def best_model_evaluation(spark, tables_dir, as_of=None, seed: int = 42, output: str | None = None):
    """Train on the feature table and evaluate the best model on its test customers: the report
    with its counts, also written to ``<output>/evaluation``. ``<output>/important_features`` gets
    the ten features that matter most to a tree model, and no rows for logistic regression."""
    from churnlab.sources.storage import job_folder
    run = _feature_run(spark, tables_dir, as_of, seed, with_cv=False)[3]
    folder = output or job_folder(spark, "best_model_evaluation")
    scored = run.predictions.where(F.col("model_name") == run.best).withColumnRenamed("label", "actual")
    E.model_evaluation(scored).write.mode("overwrite").parquet(f"{folder}/evaluation")
    _top_features(spark, run).write.mode("overwrite").parquet(f"{folder}/important_features")
    return spark.read.parquet(f"{folder}/evaluation")


def train_next_quarter_model(spark, tables_dir, folder: str, train_at="2024-07-01 00:00:00",
                             seed: int = 42, specs=None) -> None:
    """Learn from the customers of ``train_at`` who left within three months, choose the best model
    by test AUC and keep the run, with its preparation, in ``folder``."""
    from churnlab.operators.models import DEFAULT_SPECS
    from churnlab.plans import training as T
    from churnlab.plans.forecast import customers_at
    from churnlab.plans.saved import save_run
    prepared, prep = T.prepare_feature_rows(customers_at(load_tables(spark, tables_dir), train_at), seed)
    run = T.train_models(prepared, prep.names, specs or DEFAULT_SPECS, with_cv=False)
    save_run(spark, run, prep, folder)


def next_quarter_churn_forecast(spark, tables_dir, score_at="2024-10-01 00:00:00",
                                saved_run: str | None = None):
    """Probability that each customer of ``score_at`` leaves within three months, and whether they
    did. The model comes from ``saved_run``, a folder of ``train_next_quarter_model``; without one
    it is trained first, a quarter back by default."""
    from churnlab.plans import training as T
    from churnlab.plans.forecast import customers_at
    from churnlab.plans.saved import load_run
    from churnlab.sources.storage import job_folder
    if saved_run is None:
        saved_run = f"{job_folder(spark, 'next_quarter_churn')}/run"
        train_next_quarter_model(spark, tables_dir, saved_run)
    run, prep = load_run(spark, saved_run)
    rows = customers_at(load_tables(spark, tables_dir), score_at).withColumnRenamed("churn", "label")
    return T.score_rows(run, T.prepare_for_scoring(rows, prep), ("customer_id", "label")).select(
        "customer_id", "churn_probability", F.col("label").alias("actual_churn"))


def time_until_churn(spark, tables_dir, as_of=None, seed: int = 42, output: str | None = None):
    """How likely each customer's stay exceeds a year, and how many more days those still there will
    stay. Learns from the training customers, those still there included, and keeps the model in
    ``<output>/model``. A customer without a label counts as still there."""
    from churnlab.operators import survival as SV
    from churnlab.operators.prepare import stratified_split as split
    from churnlab.plans.forecast import ATTRIBUTES
    from churnlab.sources.storage import job_folder
    from churnlab.sources.tables import REQUIRED_COLUMNS
    customers = _customers(spark, tables_dir)
    text = [c for c in ATTRIBUTES if REQUIRED_COLUMNS["customers"][c] == "string"]
    numeric = [c for c in ATTRIBUTES if c not in text]
    left = F.col("churn_flag")
    parts = split(customers.select("customer_id", left.cast("int").alias("label")), "customer_id",
                  "label", 0.2, seed).select("customer_id", "split")
    rows = stored(customers.select(
        "customer_id", *ATTRIBUTES, left.alias("left"), SV.days_stayed(as_of).alias("stayed"))
        .join(parts, "customer_id", "left")
        .withColumn("stay_days", F.when(F.col("left").isNotNull(), F.col("stayed"))), "customer_stays")
    model = SV.fit_stays(rows.where(F.col("split") == "train"), numeric, text)
    model.write().overwrite().save(f"{output or job_folder(spark, 'time_until_churn')}/model")
    there = F.coalesce(F.col("left") != 1, F.lit(True))
    return SV.predict_stays(model, rows, numeric, text, F.col("stayed")).select(
        "customer_id", "split", "stay_days", F.col("stay_probability").alias("stay_year_probability"),
        F.when(there, F.col("days_left")).alias("days_left"))


def churn_results_export(spark, tables_dir, output: str | None = None):
    """Best stored model's labelled scores with risk bands, written as one headed CSV folder;
    returns the rows read back from the written files."""
    from churnlab.sources.csv import csv_save
    from churnlab.sources.storage import job_folder
    scored = _scored(spark, tables_dir)
    best = E.best_model_name(scored)
    rows = E.results_rows(scored.join(best, "model_name", "left_semi"))
    path = csv_save(rows, output or job_folder(spark, "churn_results_export"))
    return (spark.read.option("header", True).schema(
        "actual_churn int, predicted_churn int, churn_probability double, risk_category string")
        .csv(path))


# ---------------------------------------------------------------- back-test snapshots

def monthly_signal_snapshots(spark, tables_dir, first: str = "2024-01-01",
                             months: int = 12, output: str | None = None):
    """Monthly point-in-time signal history, written with one partition per snapshot date
    (a rerun replaces only the dates it computes); returns the stored rows."""
    from churnlab.plans.snapshots import signal_snapshots, write_snapshots
    from churnlab.sources.storage import job_folder
    snaps = signal_snapshots(load_tables(spark, tables_dir), first, months)
    path = output or job_folder(spark, "monthly_signal_snapshots")
    write_snapshots(snaps, path)
    return spark.read.parquet(path).select(
        F.col("snapshot_date").cast("date"), "customer_id", "late_payments_count",
        "total_support_tickets", "competitor_offers_received", "days_since_last_login",
        "engagement_level", "churn")


def dashboard_tables_refresh(spark, tables_dir, as_of=None, output: str | None = None):
    """Rebuild the dashboard tables and report what was written."""
    from churnlab.plans.dashboard import refresh_dashboard
    from churnlab.sources.storage import job_folder
    tables = load_tables(spark, tables_dir)
    scores = read_table(spark, tables_dir, "churn_scores")
    return refresh_dashboard(tables, scores, output or job_folder(spark, "dashboard"), as_of)


def csv_customers(spark, csv_path: str):
    """Customers read back from a headed CSV export; the label column must be present."""
    from churnlab.sources.csv import csv_load
    return csv_load(spark, csv_path, required=["customer_id", "churn_flag"])


def prepared_csv_table(spark, csv_path: str, target: str = "churn_flag", ignore=("customer_id",),
                       keep=("customer_id",), output: str | None = None):
    """Rows of any headed CSV table ready for training: ``keep``, features and label. Fills and codes
    are kept in ``<output>/preparation`` for ``load_table_preparation``."""
    from churnlab.plans import loaded as L
    from churnlab.sources.csv import csv_load
    from churnlab.sources.storage import job_folder
    rows = csv_load(spark, csv_path)
    prep, codes = L.fit_table(rows, target, ignore)
    folder = output or job_folder(spark, "prepared_csv_table")
    L.save_table_preparation(spark, prep, codes, f"{folder}/preparation")
    return L.apply_table(rows, prep, codes, keep)


# ---------------------------------------------------------------- streaming

def _stream_folders(spark, job, folder):
    """Output and checkpoint of a streaming job: below ``folder``, where a later call goes on
    with the rows that are new since, or in a new folder."""
    from churnlab.sources.storage import job_folder
    root = folder or job_folder(spark, job)
    return f"{root}/output", f"{root}/checkpoint", root


def streaming_engagement_metrics(spark, tables_dir, as_of=None, folder: str | None = None):
    """Stream app activity into per-customer engagement measures; returns the output table."""
    from churnlab.streaming import measures as SM
    from churnlab.streaming.sinks import stream_table
    out, ckpt, _ = _stream_folders(spark, "streaming_engagement_metrics", folder)
    source = stream_table(spark, f"{tables_dir}/engagement_analytics.parquet")
    _, sink = SM.run_engagement_metrics(spark, source, out, ckpt, as_of)
    schema = SM.engagement_stream(spark.read.parquet(
        f"{tables_dir}/engagement_analytics.parquet"), as_of).schema
    return SM.engagement_view(sink.read(spark, schema), as_of)


def streaming_payment_risk(spark, tables_dir, as_of=None, folder: str | None = None):
    from churnlab.streaming import measures as SM
    from churnlab.streaming.sinks import stream_table
    out, ckpt, _ = _stream_folders(spark, "streaming_payment_risk", folder)
    source = stream_table(spark, f"{tables_dir}/payments.parquet")
    _, sink = SM.run_payment_risk(spark, source, out, ckpt, as_of)
    schema = "customer_id bigint, late_payments_count bigint, payment_failures bigint"
    return SM.payment_risk_view(sink.read(spark, schema))


def streaming_support_load(spark, tables_dir, folder: str | None = None):
    from churnlab.streaming import measures as SM
    from churnlab.streaming.sinks import stream_table
    out, ckpt, _ = _stream_folders(spark, "streaming_support_load", folder)
    source = stream_table(spark, f"{tables_dir}/support_tickets.parquet")
    _, sink = SM.run_support_load(spark, source, out, ckpt)
    schema = ("customer_id bigint, created_date date, tickets bigint, escalated bigint, "
              "open_tickets bigint")
    return sink.read(spark, schema).select("customer_id", "created_date", "tickets",
                                           "escalated", "open_tickets")


def streaming_competitor_alerts(spark, tables_dir, as_of=None, folder: str | None = None):
    from churnlab.streaming.alerts import run_competitor_alerts
    from churnlab.streaming.sinks import stream_table
    out, ckpt, root = _stream_folders(spark, "streaming_competitor_alerts", folder)
    source = stream_table(spark, f"{tables_dir}/customer_interactions.parquet")
    _, sink = run_competitor_alerts(spark, source, out, f"{root}/alerts", ckpt, as_of)
    schema = "customer_id bigint, offers bigint, alert_time timestamp_ntz"
    return sink.table.read(spark, schema).select("customer_id", "offers", "alert_time")
