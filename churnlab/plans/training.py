"""Model preparation, training, comparison and scoring jobs.

Two preparations feed the same training code:

* ``model_data_preparation`` prepares the customer table itself: fills and codes learned from
  the whole table, charge features and a tenure band added, a stratified split and folds;
* ``prepare_feature_rows`` prepares the 50-column feature table: fills and codes learned on
  training rows only, so test rows and later scoring see the same treatment.

Both produce one row per customer with ``features`` and ``scaled_features`` arrays, a label,
the split and the fold. The prepared rows are checkpointed to the shared checkpoint folder
before training: MLlib makes many passes over them, and a lost executor then recomputes
from the checkpoint instead of from the raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions.bands import risk_category
from churnlab.operators import models as ML
from churnlab.operators import prepare as P
from churnlab.operators.evaluate import pick_best, roc_auc
from churnlab.sources.storage import checkpoint_root, stored
from churnlab.sources.tables import CUSTOMER_COLUMNS, REQUIRED_COLUMNS

# The 15 text attributes of the customer table, in table order.
STRING_ATTRIBUTES = [c for c in CUSTOMER_COLUMNS if REQUIRED_COLUMNS["customers"][c] == "string"]
DERIVED_FEATURES = ["total_charges_estimated", "charges_per_tenure", "charges_ratio",
                    "tenure_group_code"]
# Names of the positions of the customer feature vector.
CUSTOMER_FEATURE_NAMES = P.NUMERIC_ATTRIBUTES + STRING_ATTRIBUTES + DERIVED_FEATURES

# Feature-table columns that never enter a model.
NON_FEATURE_COLUMNS = ["customer_id", "churn", "created_date", "last_update_date",
                       "extraction_date"]


def _persist(df: DataFrame) -> DataFrame:
    """Spread the rows by customer, in a fixed order within each partition (so seeded
    sampling in the tree learners is reproducible), and cut lineage with a reliable
    checkpoint in the session's shared checkpoint folder.

    The repartition names no partition count, so adaptive execution sizes the partitions to
    its advisory size: a few megabytes of training rows stay in one partition (every MLlib
    pass is then one task, not one per shuffle partition), while a large table is spread
    over as many partitions as its size needs.
    """
    checkpoint_root(df.sparkSession)
    spread = df.repartition("customer_id").sortWithinPartitions("customer_id")
    return spread.checkpoint(eager=True)


# ---------------------------------------------------------------- customer table

@dataclass
class CustomerPreparation:
    """Fitted state of the customer preparation: medians, modes and code dictionaries."""
    medians: dict
    modes: dict
    codes: dict


def fit_customer_preparation(customers: DataFrame) -> CustomerPreparation:
    medians = P.fit_medians(customers, P.NUMERIC_ATTRIBUTES)
    modes = P.fit_modes(customers, STRING_ATTRIBUTES)
    filled = P.apply_fills(customers.select(*STRING_ATTRIBUTES), modes)
    codes = P.fit_codes(filled, STRING_ATTRIBUTES)
    return CustomerPreparation(medians, modes, codes)


def impute_median(customers: DataFrame, approx: bool = False) -> DataFrame:
    """Numeric attributes as doubles with NULLs replaced by each column's median."""
    fit = P.fit_approx_medians if approx else P.fit_medians
    medians = fit(customers, P.NUMERIC_ATTRIBUTES)
    return P.apply_fills(customers.select("customer_id", *P.NUMERIC_ATTRIBUTES), medians,
                         cast="double")


def impute_mode(customers: DataFrame) -> DataFrame:
    """Text attributes with NULLs replaced by each column's most frequent value."""
    modes = P.fit_modes(customers, STRING_ATTRIBUTES)
    return P.apply_fills(customers.select("customer_id", *STRING_ATTRIBUTES), modes)


def encode_categories(customers: DataFrame) -> DataFrame:
    """Code dictionary of the mode-filled text attributes."""
    return P.category_dictionary(impute_mode(customers), STRING_ATTRIBUTES)


def churn_preprocessing(customers: DataFrame, prep: CustomerPreparation | None = None
                        ) -> DataFrame:
    """Numeric gaps filled with medians (as doubles), text gaps with modes, text replaced by
    codes; label and dates unchanged. Fills and codes are learned from the whole table."""
    prep = prep or fit_customer_preparation(customers)
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(prep.medians[c])).alias(c)
               if prep.medians[c] is not None else F.col(c).cast("double").alias(c)
               for c in P.NUMERIC_ATTRIBUTES]
    text = [P.code_column(c, prep.codes[c]).alias(c) for c in STRING_ATTRIBUTES]
    filled = P.apply_fills(customers, prep.modes)
    return filled.select("customer_id", *numeric, *text, "churn_flag", "created_date",
                         "last_update_date")


def feature_creation(prepared: DataFrame) -> DataFrame:
    """Charge features and the coded tenure band over the imputed columns."""
    with_charges = P.charge_features(prepared, tenure="tenure_months")
    return P.tenure_groups(with_charges, "tenure_months").select(
        "customer_id", *DERIVED_FEATURES)


def feature_matrix(prepared: DataFrame, target: str = "churn_flag") -> DataFrame:
    """One numeric vector per row (numeric attributes, then text codes) and the label."""
    if target not in prepared.columns:
        raise P.PreparationError(f"label column '{target}' is missing")
    cols = P.NUMERIC_ATTRIBUTES + STRING_ATTRIBUTES
    return prepared.select("customer_id",
                           F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
                           F.col(target).cast("int").alias("label"))


def _vector(cols: Sequence[str]):
    """Feature vector; a value still missing after the fills (a column with no values at
    all) enters as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])


def model_data_preparation(customers: DataFrame, seed: int = 42, persist: bool = True
                           ) -> DataFrame:
    """Labelled customers ready for training: features, label, split, fold and a copy of
    the features standardised with training means and population deviations."""
    prepared = churn_preprocessing(customers)
    derived = P.tenure_groups(P.charge_features(prepared, tenure="tenure_months"),
                              "tenure_months")
    rows = derived.select("customer_id", F.col("churn_flag").cast("int").alias("label"),
                          _vector(CUSTOMER_FEATURE_NAMES).alias("features"))
    split = P.stratified_split(rows, "customer_id", "label", 0.2, seed)
    if persist:
        split = _persist(split)
    size = len(CUSTOMER_FEATURE_NAMES)
    means, stds = P.fit_array_scaler(split.where(F.col("split") == "train"), "features", size)
    return split.select("customer_id", "label", "split", "fold", "features",
                        P.scale_array("features", means, stds).alias("scaled_features"))


# ---------------------------------------------------------------- feature table

@dataclass
class FeaturePreparation:
    """Fitted state for feature-table rows, learned on training rows only."""
    numeric: list
    text: list
    medians: dict
    modes: dict
    codes: dict
    means: list = field(default_factory=list)
    stds: list = field(default_factory=list)

    @property
    def names(self) -> list[str]:
        return self.numeric + self.text


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType, T.BooleanType)


def _feature_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    numeric, text = [], []
    for f in df.schema.fields:
        if f.name in NON_FEATURE_COLUMNS:
            continue
        if isinstance(f.dataType, T.StringType):
            text.append(f.name)
        elif isinstance(f.dataType, _NUMERIC):
            numeric.append(f.name)
    return numeric, text


def _apply_feature_prep(df: DataFrame, prep: FeaturePreparation) -> DataFrame:
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(prep.medians[c])).alias(c)
               if prep.medians[c] is not None else F.col(c).cast("double").alias(c)
               for c in prep.numeric]
    filled = P.apply_fills(df, prep.modes)
    coded = [P.code_column(c, prep.codes[c]).alias(c) for c in prep.text]
    keep = [c for c in ("customer_id", "label", "split", "fold") if c in df.columns]
    flat = filled.select(*keep, *numeric, *coded)
    return flat.select(*keep, _vector(prep.names).alias("features"))


def prepare_feature_rows(features: DataFrame, seed: int = 42, persist: bool = True
                         ) -> tuple[DataFrame, FeaturePreparation]:
    """Labelled feature-table rows split 80/20 and prepared with training-fitted state."""
    labelled = features.where(F.col("churn").isNotNull()).withColumn(
        "label", F.col("churn").cast("int"))
    split = P.stratified_split(labelled, "customer_id", "label", 0.2, seed)
    if persist:
        split = _persist(split)
    train = split.where(F.col("split") == "train")
    numeric, text = _feature_columns(features)
    medians = P.fit_medians(train, numeric)
    modes = P.fit_modes(train, text)
    codes = P.fit_codes(P.apply_fills(train.select(*text), modes), text) if text else {}
    prep = FeaturePreparation(numeric, text, medians, modes, codes)
    rows = _apply_feature_prep(split, prep)
    if persist:
        rows = _persist(rows)
    prep.means, prep.stds = P.fit_array_scaler(rows.where(F.col("split") == "train"),
                                               "features", len(prep.names))
    out = rows.withColumn("scaled_features",
                          P.scale_array("features", prep.means, prep.stds))
    return out, prep


def prepare_for_scoring(features: DataFrame, prep: FeaturePreparation) -> DataFrame:
    """Any feature-table rows (labelled or not) prepared with already fitted state."""
    rows = _apply_feature_prep(features.select(*features.columns), prep)
    return rows.withColumn("scaled_features", P.scale_array("features", prep.means, prep.stds))


# ---------------------------------------------------------------- training

@dataclass
class TrainingRun:
    """Fitted models, their comparison and the held-out predictions."""
    models: dict
    specs: dict
    leaderboard: DataFrame
    predictions: DataFrame
    best: str
    feature_names: list


def fit_models(prepared: DataFrame, specs: Sequence[ML.ModelSpec] = ML.DEFAULT_SPECS,
               parallelism: int = 3) -> dict:
    train = prepared.where(F.col("split") == "train")
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = list(pool.map(lambda s: ML.fit(s, train), specs))
    return {s.name: m for s, m in zip(specs, fitted)}


def test_predictions(models: dict, prepared: DataFrame,
                     specs: Sequence[ML.ModelSpec] = ML.DEFAULT_SPECS) -> DataFrame:
    test = prepared.where(F.col("split") == "test")
    out = None
    for s in specs:
        p = ML.predict(models[s.name], s, test, keep=("customer_id", "label"))
        out = p if out is None else out.unionByName(p)
    return out


def train_models(prepared: DataFrame, feature_names: Sequence[str],
                 specs: Sequence[ML.ModelSpec] = ML.DEFAULT_SPECS, with_cv: bool = True,
                 select_by: str = "test_auc", parallelism: int = 8) -> TrainingRun:
    """Fit every model on the training rows, cross-validate, score the test rows and pick
    the best by test AUC (ties go to the earlier model).

    The full fits and the fold fits are independent, so they are submitted together from a
    thread pool and Spark runs their jobs side by side.
    """
    train = prepared.where(F.col("split") == "train")
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = [pool.submit(ML.fit, s, train) for s in specs]
        cv_future = pool.submit(ML.cross_validate, specs, train, parallelism=parallelism) \
            if with_cv else None
        models = {s.name: f.result() for s, f in zip(specs, fitted)}
        cv = cv_future.result() if cv_future is not None else None
    preds = stored(test_predictions(models, prepared, specs), "test_predictions")
    aucs = roc_auc(preds.withColumnRenamed("label", "actual")).select(
        "model_name", F.col("auc").alias("test_auc"))
    if cv is None:
        cv = prepared.sparkSession.createDataFrame(
            [(s.name, 0, None, None) for s in specs],
            "model_name string, folds int, cv_mean double, cv_std double")
    board = cv.join(aucs, "model_name", "left").select("model_name", "cv_mean", "cv_std",
                                                       "test_auc")
    board = pick_best(board, metric=select_by).orderBy("_rank").select(
        "model_name", "cv_mean", "cv_std", "test_auc", "is_best")
    ranked = board.collect()  # a row per model
    board = prepared.sparkSession.createDataFrame(ranked, board.schema)
    best = next((row.model_name for row in ranked if row.is_best), specs[0].name)
    return TrainingRun(models, {s.name: s for s in specs}, board, preds, best,
                       list(feature_names))


def scored_test_rows(run: TrainingRun) -> DataFrame:
    """The best model's test rows: actual, predicted, probability and risk band."""
    p = run.predictions.where(F.col("model_name") == run.best)
    return p.select("customer_id", F.col("label").alias("actual_churn"), "predicted_churn",
                    "churn_probability", risk_category("churn_probability").alias("risk_category"))


def score_rows(run: TrainingRun, rows: DataFrame, keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Score prepared rows with the best model: probability, class and risk band."""
    spec = run.specs[run.best]
    p = ML.predict(run.models[run.best], spec, rows, keep=keep)
    return p.select(*keep, "model_name", "churn_probability", "predicted_churn",
                    risk_category("churn_probability").alias("risk_category"))
