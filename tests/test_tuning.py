"""The restartable random search on made-up rows whose best setting is known."""

import random

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from mailsift.operators import search as S
from mailsift.plans import tuning

# Setting 3 alone can tell three features apart: the others stop at depth 1 or at leaves of 60 rows.
GRID = [(1, 4, "all", 1, 2, 1, True), (2, 4, "all", 5, 2, 60, True), (3, 4, "all", 5, 2, 1, False), (4, 4, "sqrt", 1, 8, 1, False)]
GRID_SCHEMA = ("setting_id bigint, num_trees int, feature_subset string, max_depth int, min_split int, min_leaf int, "
               "bootstrap boolean")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    made = []
    for i in range(150):
        x = [float(rng.randrange(2)) for _ in range(3)]
        made.append((i, Vectors.dense(x), 1.0 + x[0] + 2 * (x[1] != x[2]), i % 3))
    frame = spark.createDataFrame(made, ["msg_id", "features", "label", "fold"]).withColumn("fold", F.col("fold").cast("int"))
    return frame.checkpoint()


def test_search_finds_the_best_setting_and_its_gain(spark, rows, scratch):
    search = tuning.ForestSearch(rows, spark.createDataFrame(GRID, GRID_SCHEMA), scratch)
    scores = {r.setting_id: r for r in search.scores.collect()}
    assert set(scores) == {1, 2, 3, 4} and [i for i, r in scores.items() if r.best] == [3]

    estimator = RandomForestRegressor(seed=42)
    options = [{estimator.numTrees: 4, estimator.maxDepth: d, estimator.minInstancesPerNode: m, estimator.bootstrap: b,
                estimator.featureSubsetStrategy: f} for _, _, f, d, _, m, b in GRID]
    library = CrossValidator(estimator=estimator, estimatorParamMaps=options, evaluator=RegressionEvaluator(metricName="r2"),
                             numFolds=3, foldCol="fold").fit(rows)
    assert [scores[i].cv_r2 for i in (1, 2, 3, 4)] == pytest.approx(library.avgMetrics)

    errors = {r.model: r for r in search.errors(rows).collect()}
    accuracy = {}
    for name, model in (("baseline", search.baseline()), ("tuned", search.tuned())):
        pairs = model.transform(rows).select("label", "prediction").collect()
        accuracy[name] = 100 - 100 * sum(abs(p.prediction - p.label) / p.label for p in pairs) / len(pairs)
        assert errors[name].accuracy == pytest.approx(accuracy[name])
    gain = 100 * (accuracy["tuned"] - accuracy["baseline"]) / accuracy["baseline"]
    assert gain > 0 and [r.improvement_percent for r in errors.values()] == pytest.approx([gain, gain])


def test_stopped_search_goes_on_without_refitting(spark, rows, scratch):
    settings = spark.createDataFrame(GRID, GRID_SCHEMA).orderBy("setting_id").collect()
    evaluator, fitted = RegressionEvaluator(metricName="r2"), []

    def estimator(stop_after):
        def make(setting):
            if len(fitted) == stop_after:
                raise InterruptedError("the session went away")
            fitted.append(setting.setting_id)
            return tuning.forest_of(setting)
        return make

    with pytest.raises(InterruptedError):
        S.cross_validate(rows, settings, estimator(5), evaluator, scratch, parallelism=1)
    assert S.fold_scores(spark, scratch).count() == 5
    scores = S.cross_validate(rows, settings, estimator(None), evaluator, scratch, parallelism=2)
    assert sorted(fitted) == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4] and scores.count() == 12
    S.cross_validate(rows, settings, estimator(12), evaluator, scratch)

    path = f"{scratch}/model"
    first = S.fit_once(rows, tuning.forest_of(settings[2]), tuning.RandomForestRegressionModel, path)
    again = S.fit_once(rows.limit(0), tuning.forest_of(settings[2]), tuning.RandomForestRegressionModel, path)
    assert first.toDebugString == again.toDebugString
