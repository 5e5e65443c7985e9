"""A search over model settings by cross-validation that can stop and go on.

Every finished (setting, fold) leaves its score in the search's folder, and
the fitted models are saved there too.  A search that starts again on the same
folder only fits what is missing, so losing the session costs at most the fits
that were running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SCORES_SCHEMA = "score double, setting_id bigint, fold int"


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``setting_id, fold, score`` of every fit that the search in ``folder`` has finished."""
    path = f"{folder}/scores"
    if not _exists(spark, path):
        return spark.createDataFrame([], SCORES_SCHEMA)
    return spark.read.schema(SCORES_SCHEMA).parquet(path)


def cross_validate(train: DataFrame, settings: Sequence[Row], estimator: Callable[[Row], Estimator],
                   evaluator: Evaluator, folder: str, folds: int = 3, parallelism: int = 4) -> DataFrame:
    """Score each setting on each fold of ``train`` (column ``fold``, from 0) by a model of the other folds.

    ``estimator`` makes the estimator of a setting, a row with a
    ``setting_id``.  ``parallelism`` fits run side by side.  Returns
    :func:`fold_scores` of ``settings``.
    """
    spark = train.sparkSession
    finished = {(row.setting_id, row.fold) for row in fold_scores(spark, folder).collect()}

    def fit(job: tuple[Row, int]) -> None:
        setting, fold = job
        model = estimator(setting).fit(train.where(F.col("fold") != fold))
        score = evaluator.evaluate(model.transform(train.where(F.col("fold") == fold)))
        (spark.createDataFrame([(score,)], "score double").coalesce(1).write.mode("overwrite")
         .parquet(f"{folder}/scores/setting_id={setting.setting_id}/fold={fold}"))

    missing = [(setting, fold) for setting in settings for fold in range(folds)
               if (setting.setting_id, fold) not in finished]
    with ThreadPool(parallelism) as pool:
        for _ in pool.imap(fit, missing):
            pass
    return fold_scores(spark, folder).where(F.col("setting_id").isin([setting.setting_id for setting in settings]))


def setting_scores(scores: DataFrame) -> DataFrame:
    """Mean score of each setting over its folds; ``best`` marks the highest, the smallest id of equal ones."""
    mean = scores.groupBy("setting_id").agg(F.avg("score").alias("cv_score"))
    first = mean.agg(F.max_by("setting_id", F.struct("cv_score", -F.col("setting_id"))).alias("best_id"))
    return mean.crossJoin(F.broadcast(first)).select("setting_id", "cv_score", (F.col("setting_id") == F.col("best_id")).alias("best"))


def fit_once(train: DataFrame, estimator: Estimator, reader, path: str) -> Model:
    """The model saved at ``path``, fitted on ``train`` and saved first if there is none.

    MLlib saves a model's data last, so a save that was cut off is done again.
    """
    if not _exists(train.sparkSession, f"{path}/data/_SUCCESS"):
        estimator.fit(train).write().overwrite().save(path)
    return reader.load(path)
