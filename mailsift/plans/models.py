"""Jobs that train, compare, save and reuse MLlib classifiers on the archive.

All of them use the holdout split and feature space of the naive Bayes job:
eligible archive rows, the vocabulary of the training rows and the label
index of all eligible rows.
"""

from __future__ import annotations

import hashlib

from functools import cached_property, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.config import checkpoint_root, new_run_dir
from mailsift.functions import text as T
from mailsift.operators import archive as A
from mailsift.operators import bayes as B
from mailsift.operators import metrics as M
from mailsift.operators import models as ML
from mailsift.operators import vocab as V
from mailsift.sources.tables import mail_archive, stop_word_list


class HoldoutRows:
    """Labelled rows with a split, and the feature space fitted on their training part.

    ``rows`` has ``key``, ``message``, ``string_label`` and ``split``, plus
    any columns named in ``by`` that reports are grouped by.  The vocabulary
    comes from the training rows, the label index from all rows.
    """

    def __init__(self, rows: DataFrame, stop_words, key: str = "msg_id", by: tuple[str, ...] = ()):
        self.rows = rows
        self.key = key
        self.by = list(by)
        self.english = list(stop_words)
        train_tokens = self._tokenize(rows.where(F.col("split") == "train"))
        self.vocabulary_df = V.fit_vocabulary(train_tokens, key).checkpoint(eager=True)
        self.labels_df = V.index_labels(rows)
        self.vocabulary = ML.collect_vocabulary(self.vocabulary_df)
        self.labels = ML.collect_labels(self.labels_df)

    def _tokenize(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.key, *self.by, "string_label", "split",
                           T.remove_words(T.tokenize_regex(F.col("message")), self.english).alias("filtered"))

    @cached_property
    def tokens(self) -> DataFrame:
        """Token arrays of every row, written once to the checkpoint folder.

        Only the closed-form naive Bayes reads them (several times); the
        MLlib pipelines tokenize inside their own stages, so the forest and
        SVM jobs never write this table.
        """
        return self._tokenize(self.rows).checkpoint(eager=True)

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")

    def fit(self, estimator, rows: DataFrame | None = None, labels=None) -> PipelineModel:
        return ML.fit_pipeline(self.train if rows is None else rows, self.vocabulary, self.english,
                               self.labels if labels is None else labels, estimator)

    def bayes_predictions(self) -> DataFrame:
        key = self.key
        train = self.tokens.where(F.col("split") == "train")
        model = B.fit_naive_bayes(train, self.vocabulary_df, self.labels_df)
        test = self.tokens.where(F.col("split") == "test")
        return B.score(model, test.select(key, *self.by, "string_label", "filtered"), key) \
            .select(key, *self.by, "string_label", "prediction")


class ModelInputs(HoldoutRows):
    """The archive's eligible rows with the 70/30 split."""

    def __init__(self, spark: SparkSession, folder: str, by: tuple[str, ...] = ()):
        self.spark = spark
        self.folder = folder
        english = stop_word_list(spark, folder, "english")
        eligible = A.with_split(A.labelled_messages(mail_archive(spark, folder))) \
            .select("msg_id", *by, "message", "string_label", "split")
        super().__init__(eligible, english, "msg_id", by)


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of a 30-tree, depth-20 forest fitted on the training rows."""
    inputs = ModelInputs(spark, folder)
    model = inputs.fit(ML.forest_classifier())
    return ML.predicted_class(model, inputs.test, ["msg_id", "string_label"])


SPAM_HAM = ["ham", "spam"]


def linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of a binary linear SVM (hinge loss, L2, 10 iterations, 0.1).

    A binary SVM needs two classes: it learns 'spam' against 'ham' from the
    training rows labelled exactly so, and predicts one of the two for every
    test row.
    """
    inputs = ModelInputs(spark, folder)
    train = inputs.train.where(F.col("string_label").isin(*SPAM_HAM))
    model = inputs.fit(ML.linear_svm(), train, SPAM_HAM)
    return ML.predicted_class(model, inputs.test, ["msg_id", "string_label"])


REPORT_SCHEMA = ("model string, row string, precision double, recall double, f1 double, support bigint, "
                 "status string")


def evaluate_models(inputs: HoldoutRows) -> DataFrame:
    """Forest, linear SVM and naive Bayes fitted on the training rows and
    scored on the same test rows, one report per model.

    A model that cannot be fitted (no training or test rows, an empty
    vocabulary, or fewer than two of spam and ham for the SVM) gets one row
    with its reason in ``status`` instead of failing the job.  With grouping
    columns (``inputs.by``) each model's report is given per group, and a
    skipped model's row has them null.
    """
    spark = inputs.rows.sparkSession
    key = inputs.key
    by = inputs.by
    counts = inputs.rows.groupBy("split").count().collect()
    n = {r.split: r["count"] for r in counts}
    svm_counts = {r.string_label: r["count"] for r in inputs.train.where(F.col("string_label").isin(*SPAM_HAM))
                  .groupBy("string_label").count().collect()}

    def skipped(name: str, reason: str) -> DataFrame:
        row = spark.createDataFrame([(name, None, None, None, None, None, reason)], REPORT_SCHEMA)
        return row.select("model", *[F.lit(None).cast("string").alias(b) for b in by],
                          "row", "precision", "recall", "f1", "support", "status")

    def report(name: str, preds: DataFrame) -> DataFrame:
        # Every score reads the counts several times, so they are stored rather than predicted anew.
        pairs = (preds.groupBy(*by, "string_label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
                 .checkpoint(eager=True))
        stats = M.class_stats(M.confusion_matrix(pairs, by=by, weight="rows").checkpoint(eager=True), by=by)
        table = M.report_table(stats.drop("correct"), M.report_summary(stats, by=by), by=by)
        return table.select(F.lit(name).alias("model"), "*", F.lit("ok").alias("status"))

    common = None
    if not n.get("train"):
        common = "empty_train"
    elif not n.get("test"):
        common = "empty_test"
    elif not inputs.vocabulary:
        common = "empty_vocabulary"
    out = []
    for name in ("random_forest", "linear_svm", "naive_bayes"):
        if common:
            out.append(skipped(name, common))
            continue
        if name == "random_forest":
            preds = ML.predicted_class(inputs.fit(ML.forest_classifier()), inputs.test, [key, *by, "string_label"])
        elif name == "linear_svm":
            if len(svm_counts) < 2:
                out.append(skipped(name, "not_binary"))
                continue
            svm_train = inputs.train.where(F.col("string_label").isin(*SPAM_HAM))
            preds = ML.predicted_class(inputs.fit(ML.linear_svm(), svm_train, SPAM_HAM), inputs.test,
                                       [key, *by, "string_label"])
        else:
            preds = inputs.bayes_predictions()
        out.append(report(name, preds))
    return reduce(DataFrame.unionByName, out)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Forest, linear SVM and naive Bayes scored on the same archive test rows.

    One report per model (per-class rows, macro and weighted averages and
    accuracy), stacked with a ``model`` column; the weighted F1 row is the
    score the models are usually ranked by.
    """
    return evaluate_models(ModelInputs(spark, folder))


def compare_models_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The model comparison of :func:`compare_models`, reported per feed.

    The models are fitted once on all training rows; each model's test
    predictions are scored separately for every feed that delivered test
    messages, since feeds differ in their spam share.
    """
    return evaluate_models(ModelInputs(spark, folder, by=("feed",)))


def _spam_or_ham(spark: SparkSession, folder: str) -> DataFrame:
    return (A.with_split(A.labelled_messages(mail_archive(spark, folder)))
            .where(F.col("string_label").isin(*SPAM_HAM)).select("msg_id", "message", "string_label", "split"))


def _has_both_classes(rows: DataFrame) -> bool:
    return rows.agg(F.count_distinct("string_label")).first()[0] == len(SPAM_HAM)


def model_confusion_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix of the forest, the linear SVM and naive Bayes on the same spam and ham test rows.

    Zero counts are included.  Without spam or without ham to learn from there are no rows.
    """
    rows = _spam_or_ham(spark, folder)
    if not _has_both_classes(rows.where("split = 'train'")):
        return spark.createDataFrame([], "model string, label string, prediction string, count bigint")
    inputs = HoldoutRows(rows, stop_word_list(spark, folder, "english"))
    predictions = {
        "rf": ML.predicted_class(inputs.fit(ML.forest_classifier()), inputs.test, ["string_label"]),
        "svm": ML.predicted_class(inputs.fit(ML.linear_svm(), labels=SPAM_HAM), inputs.test, ["string_label"]),
        "nb": inputs.bayes_predictions(),
    }
    cells = reduce(DataFrame.unionByName, [
        found.groupBy(F.lit(name).alias("model"), F.col("string_label").alias("label"), "prediction").count()
        for name, found in predictions.items()])
    grid = spark.createDataFrame([(m, a, b, 0) for m in predictions for a in SPAM_HAM for b in SPAM_HAM],
                                 "model string, label string, prediction string, count bigint")
    return cells.unionByName(grid).groupBy("model", "label", "prediction").agg(F.sum("count").alias("count"))


def train_save_svm(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit a linear SVM on all spam and ham, save it with its vocabulary, reload it and score the archive.

    ``margin`` above 0 means spam.  Without spam or without ham to learn from there are no rows.
    """
    path = path or f"{new_run_dir(spark, 'train_save_svm')}/svm"
    rows = _spam_or_ham(spark, folder).withColumn("split", F.lit("train"))
    if not _has_both_classes(rows):
        return spark.createDataFrame([], "msg_id bigint, string_label string, margin double, prediction string")
    inputs = HoldoutRows(rows, stop_word_list(spark, folder, "english"))
    ML.save(inputs.fit(ML.linear_svm(), labels=SPAM_HAM), path)
    archive = A.drop_empty_messages(mail_archive(spark, folder)).select(
        "msg_id", "message", T.clean_label(F.col("class")).alias("string_label"))
    scored = PipelineModel.load(path).transform(archive)
    return scored.select("msg_id", "string_label",
                         vector_to_array("rawPrediction")[SPAM_HAM.index("spam")].alias("margin"),
                         F.col("predicted_label").alias("prediction"))


def _labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    return A.labelled_messages(mail_archive(spark, folder)).select("msg_id", "message", "string_label")


def _full_batch_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Feature stages and a 30-tree forest fitted on every labelled message."""
    english = stop_word_list(spark, folder, "english")
    rows = _labelled_rows(spark, folder)
    tokens = rows.select("msg_id", T.remove_words(T.tokenize_regex(F.col("message")), english).alias("filtered"))
    vocabulary = ML.collect_vocabulary(V.fit_vocabulary(tokens))
    labels = ML.collect_labels(V.index_labels(rows))
    return ML.fit_pipeline(rows, vocabulary, english, labels, ML.forest_classifier())


def fit_full_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the full-batch forest on the rows it was fitted on."""
    model = _full_batch_model(spark, folder)
    return ML.predicted_class(model, _labelled_rows(spark, folder), ["msg_id", "string_label"])


def describe(model: PipelineModel) -> DataFrame:
    """One row per stage of a pipeline: its class and what it holds."""
    spark = SparkSession.getActiveSession()
    rows = []
    for i, stage in enumerate(model.stages):
        kind = type(stage).__name__
        detail = ""
        if hasattr(stage, "vocabulary"):
            detail = f"{len(stage.vocabulary)} terms"
        elif kind == "IndexToString":
            detail = ",".join(stage.getLabels())
        elif hasattr(stage, "getNumTrees"):
            detail = f"{stage.getNumTrees} trees"
        rows.append((i, kind, detail))
    return spark.createDataFrame(rows, "stage int, kind string, detail string")


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the full-batch forest, save it, reload it and describe the reloaded stages."""
    path = f"{new_run_dir(spark, 'save_model')}/forest"
    ML.save(_full_batch_model(spark, folder), path)
    return describe(PipelineModel.load(path))


def default_model_path(spark: SparkSession, folder: str, name: str = "forest") -> str:
    """Where the model fitted on the tables of ``folder`` is saved: a path of its own for each folder."""
    return f"{checkpoint_root(spark)}/models/{name}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def load_or_fit(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load the saved forest (fitting and saving it first if there is none) and
    predict every non-empty archive message."""
    path = path or default_model_path(spark, folder)
    model, _ = ML.load_or_fit(path, lambda: _full_batch_model(spark, folder))
    rows = A.drop_empty_messages(mail_archive(spark, folder)).select(
        "msg_id", "message", T.clean_label(F.col("class")).alias("string_label"))
    return ML.predicted_class(model, rows, ["msg_id", "string_label"])


def train_save_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the full-batch forest, save it with vocabulary and labels, reload, predict."""
    path = f"{new_run_dir(spark, 'train_save_forest')}/forest"
    return load_or_fit(spark, folder, path)
