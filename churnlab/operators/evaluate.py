"""Evaluation of churn scores: exact AUC, bands, confusion matrices and reports.

Everything here works on a *scored* frame with one row per (customer, model): the model
name, the actual label, the predicted class and the probability of churn. Stored scores
(a table of past model runs) and freshly trained models use the same operators.

The AUC is exact: scores are grouped into distinct values with their positive and negative
counts, and the negatives below each value come from the distributed running-sum helper, so
no task ever holds all scores of a model. Ties count one half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.bands import RISK_SEGMENTS, risk_category, risk_segment
from churnlab.functions.ranking import prefix_sums

# Model names in their order of preference when AUCs tie.
MODEL_ORDER = ["logistic_regression", "random_forest", "gradient_boosting"]


def labelled_scores(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored scores with a probability, joined to customers that carry a label."""
    labels = customers.where(F.col("churn_flag").isNotNull()).select(
        "customer_id", F.col("churn_flag").alias("actual"))
    return (scores.where(F.col("churn_probability").isNotNull())
            .join(labels, "customer_id", "inner")
            .select("customer_id", "model_name", "actual", "predicted_churn",
                    "churn_probability"))


def roc_auc(scored: DataFrame, by: str = "model_name", label: str = "actual",
            score: str = "churn_probability") -> DataFrame:
    """Exact area under the ROC curve per ``by`` group: (by, positives, negatives, auc).

    AUC = sum over score values of pos * (negatives below + negatives at / 2) / (P * N),
    computed in integers and divided once; NULL when a class is absent.
    """
    groups = scored.groupBy(by, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"))
    ranked = prefix_sums(groups, [by], "_s", ["_neg"])
    agg = ranked.groupBy(by).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos").cast("decimal(38,0)")
              * (F.col("_neg_before") * 2 + F.col("_neg")).cast("decimal(38,0)"))
        .alias("_num"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_num").cast("double")
                 / (F.col("positives").cast("double") * F.col("negatives").cast("double") * 2))
    return agg.select(by, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                      auc.alias("auc"))


def scored_results(scored: DataFrame) -> DataFrame:
    """Per scored row: actual and predicted class, probability and right-closed risk band."""
    return scored.select(
        "customer_id", "model_name", F.col("actual").cast("int").alias("actual_churn"),
        F.col("predicted_churn").cast("int"), "churn_probability",
        risk_category("churn_probability").alias("risk_category"))


def risk_segment_counts(scores: DataFrame, high: float = 0.7, medium: float = 0.3
                        ) -> DataFrame:
    """Rows per model in the left-closed High / Medium / Low risk segments; empty ones give 0."""
    seg = risk_segment("churn_probability", high, medium)
    agg = (scores.where(F.col("churn_probability").isNotNull()).groupBy("model_name")
           .agg(*[F.count_if(seg == s).alias(f"_{i}") for i, s in enumerate(RISK_SEGMENTS)]))
    rows = F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.col(f"_{i}").alias("customers"))
        for i, s in enumerate(RISK_SEGMENTS)])).alias("_r")
    return agg.select("model_name", rows).select("model_name", "_r.segment", "_r.customers")


_CELLS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def _cell_counts(scored: DataFrame, by: str) -> DataFrame:
    a, p = F.col("actual"), F.col("predicted_churn")
    return (scored.where(p.isNotNull()).groupBy(by)
            .agg(*[F.count_if((a == x) & (p == y)).alias(f"_c{x}{y}") for x, y in _CELLS]))


def confusion_matrix(scored: DataFrame, by: str = "model_name") -> DataFrame:
    """Counts by actual (row) and predicted (column) class per model, zero cells included."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(x).alias("actual"), F.lit(y).alias("predicted"),
                 F.col(f"_c{x}{y}").alias("count")) for x, y in _CELLS])).alias("_r")
    return _cell_counts(scored, by).select(by, rows).select(
        by, "_r.actual", "_r.predicted", "_r.count")


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, by: str = "model_name") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    Any 0/0 gives 0; the accuracy row carries the accuracy in ``f1`` and no precision or
    recall, as in the usual text report.
    """
    c = _cell_counts(scored, by)
    tn, fp, fn, tp = F.col("_c00"), F.col("_c01"), F.col("_c10"), F.col("_c11")
    s0, s1 = tn + fp, tp + fn
    total = s0 + s1
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, s0)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, s1)

    def f1(p, r):
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    m = c.select(by, p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                 s0.alias("s0"), s1.alias("s1"), total.alias("n"),
                 _ratio(tn + tp, total).alias("acc"))
    m = m.withColumn("f0", f1(F.col("p0"), F.col("r0"))).withColumn(
        "f1_", f1(F.col("p1"), F.col("r1")))
    wavg = (lambda a, b: _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n")))
    none = F.lit(None).cast("double")
    def row(name, p, r, f, n):
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), n.cast("bigint").alias("support"))

    rows = F.explode(F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1_")) / 2, F.col("n")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1_"), F.col("n")),
    )).alias("_r")
    return m.select(by, rows).select(by, "_r.row", "_r.precision", "_r.recall", "_r.f1",
                                     F.col("_r.support").cast("bigint").alias("support"))


def model_evaluation(scored: DataFrame, by: str = "model_name") -> DataFrame:
    """The classification report with the counts behind it: on the rows of the two classes,
    ``predicted_0`` and ``predicted_1`` say how the customers of that class were predicted."""
    counts = _cell_counts(scored, by).select(F.col(by).alias("_by"), F.explode(F.array(*[
        F.struct(F.lit(str(x)).alias("_row"), F.col(f"_c{x}0").alias("predicted_0"),
                 F.col(f"_c{x}1").alias("predicted_1")) for x in (0, 1)])).alias("_c")).select("_by", "_c.*")
    report = classification_report(scored, by)
    return (report.join(counts, (F.col(by) == F.col("_by")) & (F.col("row") == F.col("_row")), "left")
            .select(*report.columns, "predicted_0", "predicted_1"))


def _preference(name_col: str) -> F.Column:
    pos = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col(name_col))
    return F.when(pos > 0, pos).otherwise(F.lit(len(MODEL_ORDER) + 1))


def pick_best(aucs: DataFrame, metric: str = "auc", name_col: str = "model_name") -> DataFrame:
    """Flag the single best model: highest ``metric``, ties by the preferred model order and
    then by name; a NULL metric is never best. One row per model, so the window is small."""
    order = Window.orderBy(F.col(metric).desc_nulls_last(), _preference(name_col),
                           F.col(name_col))
    ranked = aucs.withColumn("_rank", F.row_number().over(order))
    return ranked.withColumn("is_best", (F.col("_rank") == 1) & F.col(metric).isNotNull())


def stored_score_leaderboard(scored: DataFrame) -> DataFrame:
    """Models ranked by exact AUC, best first, with the single best flagged."""
    best = pick_best(roc_auc(scored).select("model_name", "auc"))
    return best.orderBy(F.col("is_best").desc(), F.col("auc").desc_nulls_last(),
                        "_rank").select("model_name", "auc", "is_best")


def best_model_name(scored: DataFrame) -> DataFrame:
    """One-row frame holding the name of the best stored model."""
    return pick_best(roc_auc(scored).select("model_name", "auc")).where("is_best").select(
        "model_name")


def results_rows(scored: DataFrame) -> DataFrame:
    """Scored rows in export form: actual, predicted, probability and risk band, no id."""
    return scored.select(
        F.col("actual").cast("int").alias("actual_churn"),
        F.col("predicted_churn").cast("int").alias("predicted_churn"),
        "churn_probability", risk_category("churn_probability").alias("risk_category"))


def high_risk_cohorts(scores: DataFrame, customers: DataFrame,
                      model_name: str = "gradient_boosting", min_size: int = 1,
                      threshold: float = 0.7) -> DataFrame:
    """Cohorts by contract type and short tenure (<= 12 months) whose mean score is at
    least ``threshold``, with their size and observed churn rate."""
    rows = (scores.where((F.col("model_name") == model_name)
                         & F.col("churn_probability").isNotNull())
            .join(customers.select("customer_id", "contract_type", "tenure_months",
                                   "churn_flag"), "customer_id", "inner"))
    agg = rows.groupBy("contract_type",
                       (F.col("tenure_months") <= 12).alias("short_tenure")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("churn_probability").alias("mean_probability"),
        F.avg(F.col("churn_flag").cast("double")).alias("observed_churn_rate"))
    return (agg.where((F.col("customers") >= min_size)
                      & (F.col("mean_probability") >= threshold))
            .orderBy(F.col("mean_probability").desc(), "contract_type", "short_tenure"))
