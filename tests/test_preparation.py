"""Prepared feature rows: fills, codes and scaling, from features in any order."""

from pyspark.sql import functions as F

from churnlab.plans import features as FT
from churnlab.plans import training as T
from churnlab.sources.tables import REQUIRED_COLUMNS, SOURCE_TABLES

PREP = T.FeaturePreparation(["a", "b"], ["t"], {"a": 2.0, "b": None}, {"t": "x"}, {"t": {"x": 0, "y": 1}},
                            means=[1.0, 0.0, 0.5], stds=[2.0, 1.0, 0.5])


def test_gaps_are_filled_and_values_scaled(spark):
    rows = [(1, 5, None, "y"), (2, None, 4, None), (3, 3, 1, "new")]
    scored = T.prepare_for_scoring(spark.createDataFrame(rows, "customer_id long, a int, b int, t string"), PREP)
    got = {r.customer_id: (r.features, r.scaled_features) for r in scored.collect()}
    assert got == {1: ([5, 0, 1], [2, 0, 1]), 2: ([2, 4, 0], [0.5, 4, -1]), 3: ([3, 1, 2], [1, 1, 3])}


def test_features_for_models_are_not_sorted(spark, capsys):
    tables = {name: spark.range(3).select(*[F.col("id").cast("string").try_cast(kind).alias(column)
                                            for column, kind in REQUIRED_COLUMNS[name].items()])
              for name in SOURCE_TABLES}
    FT.unordered_churn_features(tables).explain()
    assert "rangepartitioning" not in capsys.readouterr().out
    FT.churn_features(tables).explain()
    assert "rangepartitioning" in capsys.readouterr().out
