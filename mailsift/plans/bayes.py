"""The naive Bayes holdout job and the reports built from its predictions.

Eligible archive rows are split 70/30 by a seeded hash of the message id;
the vocabulary, the label index and the model are fitted on the training
rows (the label index on all eligible rows), and the test rows are scored.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.config import new_run_dir
from mailsift.functions import text as T
from mailsift.operators import archive as A
from mailsift.operators import bayes as B
from mailsift.operators import metrics as M
from mailsift.operators import vocab as V
from mailsift.operators.label_audit import doubtful_labels, text_fold
from mailsift.plans.archive import STOP_LIST_CTE, VOCABULARY_CTE, labelled_tokens
from mailsift.sources.tables import mail_archive, stop_word_list


class BayesHoldout:
    """Shared pieces of the holdout evaluation, built lazily once each."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def english(self) -> list[str]:
        return stop_word_list(self.spark, self.folder, "english")

    @cached_property
    def tokens(self) -> DataFrame:
        """Eligible rows with tokens, materialized once in the checkpoint folder.

        The fit reads them several times (vocabulary, label index, class and
        term counts, scoring); a reliable checkpoint tokenizes once and
        survives the loss of an executor.
        """
        return labelled_tokens(self.spark, self.folder, ("feed",)).checkpoint(eager=True)

    @cached_property
    def labels(self) -> DataFrame:
        return V.index_labels(self.tokens)

    @cached_property
    def train(self) -> DataFrame:
        return self.tokens.where(F.col("split") == "train")

    @cached_property
    def vocabulary(self) -> DataFrame:
        return V.fit_vocabulary(self.train).checkpoint(eager=True)

    @cached_property
    def model(self) -> B.NaiveBayesModel:
        return B.fit_naive_bayes(self.train, self.vocabulary, self.labels)

    def score(self, rows: DataFrame) -> DataFrame:
        """Score rows that carry ``msg_id`` and ``filtered`` tokens."""
        return B.score(self.model, rows)

    @cached_property
    def test_predictions(self) -> DataFrame:
        test = self.tokens.where(F.col("split") == "test")
        return self.score(test).select("msg_id", "string_label", "prediction", "probability")

    @cached_property
    def confusion(self) -> DataFrame:
        return M.confusion_matrix(self.test_predictions)

    @cached_property
    def stats(self) -> DataFrame:
        return M.class_stats(self.confusion)

    def all_predictions(self) -> DataFrame:
        """Every archive row with a non-empty message, labelled or not."""
        rows = A.drop_empty_messages(mail_archive(self.spark, self.folder)).select(
            "msg_id", T.clean_label(F.col("class")).alias("string_label"),
            T.remove_words(T.tokenize_regex(F.col("message")), self.english).alias("filtered"))
        return self.score(rows).select("msg_id", "string_label", "prediction", "probability")


def bayes_report_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The holdout report of :func:`bayes_holdout_report`, per delivering feed.

    One model is fitted on all training rows; its test predictions are
    grouped by the feed that delivered each message.  Feeds differ in their
    spam share (a bulk relay carries far more), so a model that looks good
    overall can still fail one feed.  Classes per feed are those that occur
    in it as a true or a predicted label.
    """
    job = BayesHoldout(spark, folder)
    test = job.tokens.where(F.col("split") == "test")
    predictions = job.score(test).select("feed", "string_label", "prediction")
    by = ["feed"]
    stats = M.class_stats(M.confusion_matrix(predictions, by=by), by=by)
    return M.report_table(stats.drop("correct"), M.report_summary(stats, by=by), by=by)


def audit_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Archive messages whose label a model that never saw them disagrees with, or that have no usable one."""
    english = stop_word_list(spark, folder, "english")
    rows = A.drop_empty_messages(mail_archive(spark, folder)).select(
        "msg_id", T.clean_label(F.col("class")).alias("string_label"), text_fold(F.col("message")).alias("fold"),
        T.remove_words(T.tokenize_regex(F.col("message")), english).alias("filtered"))
    return doubtful_labels(rows)


def naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Log priors and log term likelihoods of the fitted model."""
    return BayesHoldout(spark, folder).model.log_probabilities()


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class and probability for every non-empty archive message."""
    return BayesHoldout(spark, folder).all_predictions()


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows counted by true and predicted class, zero cells included."""
    return BayesHoldout(spark, folder).confusion


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per class on the test rows."""
    return BayesHoldout(spark, folder).stats.drop("correct")


def report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, error, macro and weighted scores on the test rows."""
    return M.report_summary(BayesHoldout(spark, folder).stats)


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted F1 on the test rows."""
    return M.weighted_f1(BayesHoldout(spark, folder).stats)


def regression_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the predictions read as label indices (true index as target)."""
    job = BayesHoldout(spark, folder)
    idx = job.labels.select("string_label", "label")
    pairs = (job.test_predictions
             .join(idx.withColumnRenamed("label", "y"), "string_label")
             .join(idx.select(F.col("string_label").alias("prediction"), F.col("label").alias("p")), "prediction"))
    return M.regression_errors(pairs)


def bayes_holdout_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The entry job: fit on the training rows and report on the test rows.

    Writes the test predictions and the report as Parquet tables under
    ``out_dir`` (a fresh folder under the checkpoint root by default) and
    returns the report read back from its table.
    """
    job = BayesHoldout(spark, folder)
    out = out_dir or new_run_dir(spark, "bayes_holdout_report")
    job.test_predictions.write.mode("overwrite").parquet(f"{out}/test_predictions")
    predictions = spark.read.parquet(f"{out}/test_predictions")
    # The per-class table (one row per class) feeds all four parts of the
    # report; cached, the confusion counts are aggregated once.
    stats = M.class_stats(M.confusion_matrix(predictions)).persist()
    try:
        report = M.report_table(stats.drop("correct"), M.report_summary(stats))
        report.coalesce(1).write.mode("overwrite").parquet(f"{out}/report")
    finally:
        stats.unpersist()
    return spark.read.parquet(f"{out}/report")


# Reference SQL (DuckDB) for the holdout evaluation, used by the tests.

MODEL_CTE = VOCABULARY_CTE + """,
label_index AS (
  SELECT string_label, row_number() OVER (ORDER BY count(*) DESC, string_label) - 1 AS label
  FROM labelled GROUP BY string_label),
train_docs AS (SELECT string_label, count(*) AS docs FROM labelled WHERE split = 'train' GROUP BY string_label),
totals AS (SELECT sum(docs) AS n, count(*) AS k FROM train_docs),
vsize AS (SELECT count(*) AS v FROM vocab),
class_terms AS (
  SELECT string_label, term, count(*) AS nct
  FROM (SELECT string_label, unnest(filtered) AS term FROM labelled WHERE split = 'train')
  JOIN vocab USING (term) GROUP BY string_label, term),
class_tokens AS (SELECT string_label, sum(nct) AS nc FROM class_terms GROUP BY string_label),
priors AS (
  SELECT d.string_label, ln((d.docs + 1.0) / (t.n + t.k)) AS log_prior
  FROM train_docs d, totals t),
likelihoods AS (
  SELECT d.string_label, v.term,
         ln((coalesce(ct.nct, 0) + 1.0) / (coalesce(tk.nc, 0) + s.v)) AS log_prob
  FROM train_docs d CROSS JOIN vocab v CROSS JOIN vsize s
  LEFT JOIN class_terms ct ON ct.string_label = d.string_label AND ct.term = v.term
  LEFT JOIN class_tokens tk ON tk.string_label = d.string_label)"""

SCORES_CTE = MODEL_CTE + """,
scored_rows AS (
  SELECT msg_id, regexp_replace(class, '[^A-Za-z0-9_]', '', 'g') AS string_label,
         CASE WHEN ('0x' || substr(md5('100:' || msg_id), 1, 8))::UBIGINT % 100 < 70
              THEN 'train' ELSE 'test' END AS split,
         list_filter(regexp_extract_all(lower(message), '[A-Za-z0-9_]+'),
                     lambda t: NOT list_contains(stop.words, t)) AS filtered
  FROM mail_archive, stop WHERE message IS NOT NULL AND message <> ''),
row_counts AS (
  SELECT msg_id, term, count(*) AS x
  FROM (SELECT msg_id, unnest(filtered) AS term FROM scored_rows) JOIN vocab USING (term)
  GROUP BY msg_id, term),
dots AS (
  SELECT r.msg_id, l.string_label, sum(r.x * l.log_prob) AS dot
  FROM row_counts r JOIN likelihoods l USING (term) GROUP BY r.msg_id, l.string_label),
scores AS (
  SELECT s.msg_id, p.string_label AS cls, li.label, p.log_prior + coalesce(d.dot, 0) AS score
  FROM scored_rows s CROSS JOIN priors p
  JOIN label_index li ON li.string_label = p.string_label
  LEFT JOIN dots d ON d.msg_id = s.msg_id AND d.string_label = p.string_label),
top_scores AS (SELECT msg_id, max(score) AS top FROM scores GROUP BY msg_id),
best AS (
  SELECT s.msg_id, s.cls AS prediction, s.score, s.label,
         1.0 / sum(exp(s.score - t.top)) OVER (PARTITION BY s.msg_id) AS probability,
         row_number() OVER (PARTITION BY s.msg_id ORDER BY s.score DESC, s.label) AS rn
  FROM scores s JOIN top_scores t USING (msg_id)),
predictions AS (
  SELECT s.msg_id, s.string_label, s.split, b.prediction, b.probability
  FROM scored_rows s JOIN best b ON b.msg_id = s.msg_id AND b.rn = 1),
evaluation AS (
  SELECT * FROM predictions WHERE split = 'test' AND string_label IS NOT NULL),
classes AS (SELECT string_label AS c FROM evaluation UNION SELECT prediction FROM evaluation),
cells AS (
  SELECT a.c AS label, b.c AS prediction,
         (SELECT count(*) FROM evaluation e WHERE e.string_label = a.c AND e.prediction = b.c)::BIGINT AS count
  FROM classes a CROSS JOIN classes b),
per_class AS (
  SELECT c AS class,
         (SELECT count(*) FROM evaluation WHERE string_label = c AND prediction = c) AS correct,
         (SELECT count(*) FROM evaluation WHERE prediction = c) AS predicted,
         (SELECT count(*) FROM evaluation WHERE string_label = c)::BIGINT AS support
  FROM classes),
report AS (
  SELECT class,
         CASE WHEN predicted = 0 THEN 0.0 ELSE correct / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS recall,
         support, correct
  FROM per_class),
report_f1 AS (
  SELECT class, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
         support, correct
  FROM report),
summary AS (
  SELECT sum(correct) / sum(support) AS accuracy,
         avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
         sum(precision * support) / sum(support) AS weighted_precision,
         sum(recall * support) / sum(support) AS weighted_recall,
         sum(f1 * support) / sum(support) AS weighted_f1,
         sum(support)::BIGINT AS support
  FROM report_f1)"""

NAIVE_BAYES_SQL = "WITH" + MODEL_CTE + """
SELECT string_label, NULL::VARCHAR AS term, log_prior AS log_prob FROM priors
UNION ALL
SELECT string_label, term, log_prob FROM likelihoods"""

PREDICT_SQL = "WITH" + SCORES_CTE + """
SELECT msg_id, string_label, prediction, probability FROM predictions"""

CONFUSION_MATRIX_SQL = "WITH" + SCORES_CTE + """
SELECT label, prediction, count FROM cells"""

CLASS_REPORT_SQL = "WITH" + SCORES_CTE + """
SELECT class, precision, recall, f1, support FROM report_f1"""

REPORT_SUMMARY_SQL = "WITH" + SCORES_CTE + """
SELECT accuracy, 1 - accuracy AS error, macro_precision, macro_recall, macro_f1,
       weighted_precision, weighted_recall, weighted_f1, support
FROM summary"""

WEIGHTED_F1_SQL = "WITH" + SCORES_CTE + """
SELECT weighted_f1, support AS rows FROM summary"""

REGRESSION_ERRORS_SQL = "WITH" + SCORES_CTE + """,
pairs AS (
  SELECT t.label::DOUBLE AS y, p.label::DOUBLE AS p
  FROM evaluation e JOIN label_index t ON t.string_label = e.string_label
  JOIN label_index p ON p.string_label = e.prediction)
SELECT avg(abs(p - y)) AS mae,
       100 * avg(CASE WHEN y <> 0 THEN abs(p - y) / y END) AS mape,
       100 - 100 * avg(CASE WHEN y <> 0 THEN abs(p - y) / y END) AS accuracy,
       count(*) FILTER (WHERE y = 0)::BIGINT AS zero_targets,
       count(*)::BIGINT AS rows
FROM pairs"""

BAYES_REPORT_BY_FEED_SQL = "WITH" + SCORES_CTE + """,
by_feed AS (SELECT e.*, a.feed FROM evaluation e JOIN mail_archive a USING (msg_id)),
feed_classes AS (SELECT feed, string_label AS class FROM by_feed UNION SELECT feed, prediction FROM by_feed),
feed_counts AS (
  SELECT c.feed, c.class,
         count(*) FILTER (WHERE f.string_label = c.class AND f.prediction = c.class) AS correct,
         count(*) FILTER (WHERE f.prediction = c.class) AS predicted,
         count(*) FILTER (WHERE f.string_label = c.class)::BIGINT AS support
  FROM feed_classes c JOIN by_feed f ON f.feed = c.feed
  GROUP BY c.feed, c.class),
feed_report AS (
  SELECT feed, class,
         CASE WHEN predicted = 0 THEN 0.0 ELSE correct / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS recall,
         support, correct
  FROM feed_counts),
feed_f1 AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM feed_report),
feed_summary AS (
  SELECT feed, sum(correct) / sum(support) AS accuracy,
         avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
         sum(precision * support) / sum(support) AS weighted_precision,
         sum(recall * support) / sum(support) AS weighted_recall,
         sum(f1 * support) / sum(support) AS weighted_f1,
         sum(support)::BIGINT AS support
  FROM feed_f1 GROUP BY feed)
SELECT feed, class AS row, precision, recall, f1, support FROM feed_f1
UNION ALL SELECT feed, 'macro avg', macro_precision, macro_recall, macro_f1, support FROM feed_summary
UNION ALL SELECT feed, 'weighted avg', weighted_precision, weighted_recall, weighted_f1, support FROM feed_summary
UNION ALL SELECT feed, 'accuracy', NULL, NULL, accuracy, support FROM feed_summary"""

BAYES_HOLDOUT_REPORT_SQL = "WITH" + SCORES_CTE + """
SELECT class AS row, precision, recall, f1, support FROM report_f1
UNION ALL SELECT 'macro avg', macro_precision, macro_recall, macro_f1, support FROM summary
UNION ALL SELECT 'weighted avg', weighted_precision, weighted_recall, weighted_f1, support FROM summary
UNION ALL SELECT 'accuracy', NULL, NULL, accuracy, support FROM summary"""

AUDIT_LABELS_SQL = "WITH" + STOP_LIST_CTE + """,
audited AS (
  SELECT msg_id, regexp_replace(class, '[^A-Za-z0-9_]', '', 'g') AS string_label,
         (('0x' || substr(md5(message), 1, 8))::UBIGINT % 3)::INTEGER AS fold,
         list_filter(regexp_extract_all(lower(message), '[A-Za-z0-9_]+'),
                     lambda t: NOT list_contains(stop.words, t)) AS filtered
  FROM mail_archive, stop WHERE message IS NOT NULL AND message <> ''),
folds AS (SELECT unnest([0, 1, 2]) AS model),
priors AS (
  SELECT model, ln((count(*) FILTER (string_label = 'spam') + 1.0) / (count(*) FILTER (string_label = 'ham') + 1.0)) AS prior
  FROM folds LEFT JOIN audited ON fold <> model GROUP BY model),
row_terms AS (
  SELECT msg_id, string_label, fold, term, count(*) AS x
  FROM (SELECT msg_id, string_label, fold, unnest(filtered) AS term FROM audited) GROUP BY ALL),
learned AS (
  SELECT model, term, coalesce(sum(x) FILTER (string_label = 'spam'), 0) AS s,
         coalesce(sum(x) FILTER (string_label = 'ham'), 0) AS h
  FROM folds JOIN row_terms ON fold <> model WHERE string_label IN ('spam', 'ham') GROUP BY model, term),
sizes AS (SELECT model, sum(s) AS ns, sum(h) AS nh, count(*) AS v FROM learned GROUP BY model),
gains AS (
  SELECT msg_id, sum(x * (ln((s + 1.0) / (ns + v)) - ln((h + 1.0) / (nh + v)))) AS gain
  FROM row_terms r JOIN learned l ON l.model = r.fold AND l.term = r.term JOIN sizes z ON z.model = r.fold
  GROUP BY msg_id),
odds AS (
  SELECT a.msg_id, string_label, round(prior + coalesce(gain, 0), 9) AS log_odds
  FROM audited a JOIN priors p ON p.model = a.fold LEFT JOIN gains g ON g.msg_id = a.msg_id)
SELECT msg_id, string_label, CASE WHEN log_odds > 0 THEN 'spam' ELSE 'ham' END AS suggested, log_odds
FROM odds WHERE string_label IS DISTINCT FROM (CASE WHEN log_odds > 0 THEN 'spam' ELSE 'ham' END)"""
