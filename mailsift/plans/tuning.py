"""Forest regression and random-search tuning on the archive's count vectors.

The regression target is the numeric label index (most frequent label 0).
Candidate settings are drawn from the ``forest_grid`` table by a seeded hash
of their id, which is uniform, without replacement and independent of
partitioning; each is scored by 3-fold cross-validated R-squared with folds
fixed by a hash of the message id, so a search is repeatable end to end.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.functions.hashing import md5_bucket
from mailsift.operators import metrics as M
from mailsift.operators import models as ML
from mailsift.operators import search as S
from mailsift.operators.forest import CountForestRegressor
from mailsift.plans.models import ModelInputs, default_model_path
from mailsift.sources.tables import forest_grid

# MLlib trees cannot grow deeper than this; deeper or unlimited grid
# settings are clamped to it.
MAX_TREE_DEPTH = 30


def sample_settings(grid: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """``n`` distinct settings drawn uniformly without replacement.

    Each setting gets a seeded 64-bit hash of its id as a random key and the
    ``n`` smallest keys win: the same seed and grid always give the same
    rows, on any partitioning.
    """
    key = F.xxhash64(F.col("setting_id"), F.lit(seed))
    return grid.withColumn("_key", key).orderBy("_key", "setting_id").limit(n).drop("_key")


def sample_grid_settings(spark: SparkSession, folder: str) -> DataFrame:
    """100 forest settings drawn from the grid with seed 42."""
    return sample_settings(forest_grid(spark, folder))


def _features(inputs: ModelInputs, rows: DataFrame) -> DataFrame:
    """Count vectors and numeric label of ``rows``, through the fitted feature stages."""
    from pyspark.ml import PipelineModel
    stages = ML.feature_stages(inputs.vocabulary, inputs.english, inputs.labels)
    return PipelineModel(stages).transform(rows).select("msg_id", "string_label", "features", "label")


def forest_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of a 10-tree forest regressor (seed 42) of the label index."""
    inputs = ModelInputs(spark, folder)
    train = _features(inputs, inputs.train)
    model = CountForestRegressor(labelCol="label", featuresCol="features", numTrees=10, seed=ML.SEED).fit(train)
    return model.transform(_features(inputs, inputs.test)).select("msg_id", "string_label", "label", "prediction")


def forest_of(setting: Row) -> RandomForestRegressor:
    """The forest regressor that a row of the grid describes.

    ``min_split`` has no MLlib counterpart (MLlib bounds leaves, not splits)
    and doesn't change the fit; depths beyond MLlib's limit become that limit.
    """
    depth = MAX_TREE_DEPTH if setting.max_depth is None else min(setting.max_depth, MAX_TREE_DEPTH)
    return ML.forest_regressor(setting.num_trees, featureSubsetStrategy=setting.feature_subset, maxDepth=depth,
                               minInstancesPerNode=setting.min_leaf, bootstrap=setting.bootstrap)


class ForestSearch:
    """Random search for a forest regressor of the label index, kept in one folder.

    ``train`` and ``test`` have ``features`` and ``label``, ``train`` also the
    ``fold`` of each row.  All scores and both models are read from the folder
    if they are there, so use a new folder for other rows or another grid.
    """

    def __init__(self, train: DataFrame, grid: DataFrame, folder: str, n_settings: int = 100, folds: int = 3,
                 parallelism: int = 4):
        self.train, self.folder, self.folds, self.parallelism = train, folder, folds, parallelism
        self.settings = sample_settings(grid, n_settings)

    @cached_property
    def scores(self) -> DataFrame:
        """The sampled settings with their cross-validated R-squared, the best one marked."""
        scores = S.cross_validate(self.train, self.settings.collect(), forest_of,
                                  RegressionEvaluator(labelCol="label", metricName="r2"),
                                  self.folder, self.folds, self.parallelism)
        return self.settings.join(S.setting_scores(scores).withColumnRenamed("cv_score", "cv_r2"), "setting_id")

    def baseline(self) -> RandomForestRegressionModel:
        """The forest of ten trees with default settings."""
        return S.fit_once(self.train, ML.forest_regressor(), RandomForestRegressionModel, f"{self.folder}/baseline")

    def tuned(self) -> RandomForestRegressionModel:
        """The best setting's forest, fitted on all training rows."""
        best = self.scores.where("best").first()
        return S.fit_once(self.train, forest_of(best), RandomForestRegressionModel, f"{self.folder}/tuned")

    def errors(self, test: DataFrame) -> DataFrame:
        """Errors of both models on ``test``, with the tuned one's relative gain in accuracy."""
        return improvement(reduce(DataFrame.unionByName, [
            M.regression_errors(model.transform(test), "label", "prediction").select(F.lit(name).alias("model"), "*")
            for name, model in (("baseline", self.baseline()), ("tuned", self.tuned()))]))


def _archive_search(spark: SparkSession, folder: str) -> tuple[ForestSearch, DataFrame]:
    """The search over the archive's training rows, and its test rows.

    Its folder is named for the tables and their training rows, so a stopped
    search is found again and one over changed rows starts anew.
    """
    inputs = ModelInputs(spark, folder)
    rows = inputs.train.agg(F.count("*"), F.sum(F.xxhash64("msg_id", "message", "string_label").cast("decimal(38)"))).first()
    path = default_model_path(spark, f"{folder.rstrip('/')}?{rows[0]},{rows[1]}", "forest-search")
    train = _features(inputs, inputs.train).withColumn("fold", md5_bucket(F.col("msg_id"), 42, 3).cast("int"))
    return (ForestSearch(train.checkpoint(eager=True), forest_grid(spark, folder), path),
            _features(inputs, inputs.test))


def random_search_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated R-squared of 100 sampled settings; ``best`` marks the one whose model is kept."""
    search, _ = _archive_search(spark, folder)
    search.tuned()
    return search.scores


def tune_forest_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the baseline and the tuned forest regressors on the test rows,
    with the tuned model's relative gain in 100-minus-MAPE accuracy."""
    search, test = _archive_search(spark, folder)
    return search.errors(test)


def improvement(errors: DataFrame) -> DataFrame:
    """Add ``improvement_percent`` = 100 (tuned - baseline) / baseline accuracy.

    ``errors`` has one row per model; the window spans those few rows.
    """
    both = Window.partitionBy(F.lit(1))
    base = F.max(F.when(F.col("model") == "baseline", F.col("accuracy"))).over(both)
    tuned = F.max(F.when(F.col("model") == "tuned", F.col("accuracy"))).over(both)
    return errors.withColumn("improvement_percent", 100 * F.try_divide(tuned - base, base))


def tuning_improvement(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned forest regressor's relative gain over the baseline, in percent."""
    return tune_forest_regressor(spark, folder).where(F.col("model") == "tuned") \
        .select("improvement_percent")
