"""Jobs that train and score the linear spam model on the archive.

Rows are training (or test) archive messages with a non-empty message whose
cleaned label is exactly 'spam' (y = +1) or 'ham' (y = -1).  Features are
counts of stop-word-free regex tokens, every term kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.config import new_run_dir
from mailsift.operators import metrics as M
from mailsift.operators import sgd as S
from mailsift.operators.vocab import term_counts
from mailsift.plans.archive import labelled_tokens

KEY = "msg_id"


def _rows(spark: SparkSession, folder: str, split: str):
    """Rows ``(msg_id, y, string_label)`` and their term counts, both
    hash-partitioned by ``msg_id`` and written to the checkpoint folder, so
    every step joins them without a shuffle and reads no text again."""
    tokens = (labelled_tokens(spark, folder)
              .where((F.col("split") == split) & F.col("string_label").isin("spam", "ham"))
              .select(KEY, "string_label", "filtered",
                      F.when(F.col("string_label") == "spam", 1).otherwise(-1).alias("y")))
    tokens = S.keyed_checkpoint(S.co_partition(tokens, KEY).sortWithinPartitions(KEY))
    rows = tokens.select(KEY, "y", "string_label")
    counts = S.keyed_checkpoint(term_counts(tokens, KEY).sortWithinPartitions(KEY))
    return rows, counts


def sgd_partial_fit(spark: SparkSession, folder: str) -> DataFrame:
    """One proximal step from zero weights over the training rows."""
    rows, counts = _rows(spark, folder, "train")
    return S.proximal_step(rows, counts, S.zero_model(spark), KEY).as_rows()


def train_epochs(spark: SparkSession, folder: str, steps: int = 20) -> S.LinearModel:
    rows, counts = _rows(spark, folder, "train")
    return S.train(rows, counts, steps, KEY)


def sgd_train_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Weights after twenty full-batch proximal steps over the training rows."""
    return train_epochs(spark, folder).as_rows()


def sgd_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and predicted class of each test row under the trained model."""
    model = train_epochs(spark, folder)
    rows, counts = _rows(spark, folder, "test")
    scored = S.predict(rows, counts, model, KEY)
    return rows.join(scored, KEY).select(KEY, "string_label", "margin", "prediction")


def spam_roc_curve(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Spam caught and ham wrongly flagged at every threshold of the model's margin on the test rows.

    Also writes ``summary`` under ``out_dir`` (a fresh run folder by default):
    the areas under the curve and the correlation of labels and predictions.
    """
    out = out_dir or new_run_dir(spark, "spam_roc_curve")
    scored = sgd_holdout_scores(spark, folder).checkpoint(eager=True)
    curve = M.threshold_curve(scored)
    M.curve_areas(curve).crossJoin(M.matthews_correlation(scored)).write.mode("overwrite").parquet(f"{out}/summary")
    return curve.select("threshold", "true_positives", "false_positives", "true_positive_rate",
                        "false_positive_rate", "precision")
