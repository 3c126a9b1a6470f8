"""How long customers stay, learned from those who left and from those still there.

A customer who is still there has stayed at least until the clock; when the stay ends isn't known.
Leaving such customers out, or taking their stay so far for the whole, would make stays look too
short. Here each adds the probability of a stay at least that long to the likelihood of a Weibull
regression, which Spark MLlib fits over all rows at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.clock import date_literal, resolve_as_of

#: A stay of 0 days is learned as half a day, since the logarithm of the stay is modelled.
SHORTEST_STAY = 0.5


def days_stayed(as_of=None) -> Column:
    """Days from ``created_date`` to the churn date, or to the clock for those who haven't left.

    NULL if the churn date of a customer who left is missing; a negative stay counts as 0.
    """
    today = date_literal(resolve_as_of(as_of).date())
    end = F.when(F.col("churn_flag") == 1, F.col("last_update_date")).otherwise(today)
    days = F.datediff(end, "created_date")
    return F.when(days.isNotNull(), F.greatest(days, F.lit(0)))


def fit_stays(rows: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> PipelineModel:
    """Fit on rows with ``stay_days`` and ``left`` (1 if the stay has ended, 0 if it goes on).

    Missing numbers take the median. Every value of a text column has a weight of its own; values
    not seen here, and missing ones, share one.
    """
    usable = _inputs(rows, numeric, text).where("stay_days IS NOT NULL AND left IS NOT NULL")
    known = usable.agg(*[F.count(F.nanvl(f"_{c}", F.lit(None))).alias(c) for c in numeric]).first()
    numbers = [f"_{c}" for c in numeric if known[c]]
    names = [f"_{c}" for c in text]
    stages = []
    if numbers:
        stages.append(Imputer(strategy="median", inputCols=numbers, outputCols=[f"{c}_n" for c in numbers]))
    if names:
        stages += [StringIndexer(inputCols=names, outputCols=[f"{c}_i" for c in names], handleInvalid="keep"),
                   OneHotEncoder(inputCols=[f"{c}_i" for c in names], outputCols=[f"{c}_v" for c in names])]
    stages += [VectorAssembler(inputCols=[f"{c}_n" for c in numbers] + [f"{c}_v" for c in names],
                               outputCol="_features"),
               AFTSurvivalRegression(featuresCol="_features", labelCol="_stay", censorCol="_left",
                                     predictionCol="_typical", maxIter=200)]
    stay = F.greatest(F.col("stay_days").cast("double"), F.lit(SHORTEST_STAY))
    return Pipeline(stages=stages).fit(
        usable.withColumn("_stay", stay).withColumn("_left", F.col("left").cast("double")))


def _inputs(rows: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Numbers as doubles and texts without stray spaces and capitals, under names of their own."""
    return rows.select("*", *[F.col(c).cast("double").alias(f"_{c}") for c in numeric],
                       *[F.lower(F.trim(c)).alias(f"_{c}") for c in text])


def predict_stays(model: PipelineModel, rows: DataFrame, numeric: Sequence[str], text: Sequence[str],
                  stayed: Column, horizon: float = 365) -> DataFrame:
    """Add ``stay_probability``, that a whole stay exceeds ``horizon`` days, and ``days_left``, the
    median of the further days of a customer who has stayed for ``stayed`` days."""
    shape = F.lit(float(model.stages[-1].scale))  # P(stay > t) = exp(-(t / typical) ^ (1 / shape))
    scored = model.transform(_inputs(rows, numeric, text)).withColumn("_so_far", stayed.cast("double"))
    typical, so_far = F.col("_typical"), F.col("_so_far")
    half = F.log(F.lit(2.0))
    # The same as typical * ((so_far / typical) ^ (1 / shape) + ln 2) ^ shape - so_far, which would
    # lose its digits for long stays.
    further = so_far * F.expm1(shape * F.log1p(half / F.pow(so_far / typical, 1 / shape)))
    return scored.select(
        *rows.columns,
        F.exp(-F.pow(F.lit(float(horizon)) / typical, 1 / shape)).alias("stay_probability"),
        F.when(so_far > 0, further).when(so_far == 0, typical * F.pow(half, shape)).alias("days_left"))
