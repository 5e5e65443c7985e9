"""Model jobs on made-up mail that words alone tell apart, and on the small tables against plain Python."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from mailsift.functions import text as T
from mailsift.plans import archive, models, sgd, streams, tuning
from mailsift.sources.tables import MAIL_ARCHIVE_SCHEMA, STOP_WORDS_SCHEMA, table_path


@pytest.fixture(scope="module")
def clear(spark, tmp_path_factory):
    """A folder with 120 made-up messages: spam and ham share only stop words."""
    folder = str(tmp_path_factory.mktemp("clear"))
    words = {"spam": ["prize", "winner", "cash", "claim"], "ham": ["meeting", "agenda", "minutes", "lunch"]}
    rows = []
    for i in range(120):
        label = "spam" if i % 3 == 0 else "ham"
        text = " ".join(["the", *[words[label][(i // 3 + j) % 4] for j in range(3)]])
        rows.append((i, "feed", dt.datetime(2026, 10, 5), None, text, label))
    spark.createDataFrame(rows, MAIL_ARCHIVE_SCHEMA).write.parquet(table_path(folder, "mail_archive"))
    spark.createDataFrame([("english", "the")], STOP_WORDS_SCHEMA).write.parquet(table_path(folder, "stop_words"))
    return folder


@pytest.mark.parametrize("job,rows", [
    (models.random_forest, "test"), (models.linear_svm, "test"), (models.fit_full_batch, "all"),
    (models.train_save_forest, "all"), (models.load_or_fit, "all"), (models.train_save_svm, "all")])
def test_classifiers_tell_clear_messages_apart(spark, clear, job, rows):
    found = job(spark, clear).select("msg_id", "string_label", "prediction").collect()
    assert {r.msg_id for r in found} == {i for i in range(120) if rows == "all" or brute.split_of(i) == "test"}
    assert all(r.prediction == r.string_label for r in found)


def test_saved_model_has_all_stages(spark, clear):
    kinds = [r.kind for r in models.save_model(spark, clear).orderBy("stage").collect()]
    assert "CountVectorizerModel" in kinds and "RandomForestClassificationModel" in kinds


def test_forest_regression_finds_the_label_index(spark, clear):
    found = tuning.forest_regression(spark, clear).collect()
    assert len(found) == sum(brute.split_of(i) == "test" for i in range(120))
    assert all(abs(r.prediction - r.label) < 0.2 for r in found)


def test_clusters_follow_the_words(spark, clear):
    found = archive.cluster_messages(spark, clear).collect()
    assert len(found) == 120 and len({(r.string_label, r.cluster) for r in found}) == 2


def test_setting_sample_does_not_depend_on_partitions(spark, small):
    want = {r.setting_id for r in tuning.sample_grid_settings(spark, small).collect()}
    grid = spark.read.parquet(table_path(small, "forest_grid"))
    assert len(want) == 100
    assert {r.setting_id for r in tuning.sample_settings(grid.repartition(7, "num_trees")).collect()} == want


def _usable_archive(folder):
    english = _english(folder)
    for r in pq.read_table(table_path(folder, "mail_archive")).to_pylist():
        if r["message"] and r["class"] is not None and brute.clean_label(r["class"]) in ("spam", "ham"):
            tokens = brute.remove_words(brute.tokenize_regex(r["message"]), english)
            yield r["msg_id"], brute.clean_label(r["class"]), tokens


def _english(folder):
    return {r["word"] for r in pq.read_table(table_path(folder, "stop_words")).to_pylist()
            if r["list_name"] == "english"}


class _Bayes:
    """Two-class naive Bayes that learns message by message."""

    def __init__(self):
        self.rows, self.terms = {"spam": 0, "ham": 0}, {}

    def learn(self, label, tokens):
        self.rows[label] += 1
        for t in tokens:
            self.terms.setdefault(t, {"spam": 0, "ham": 0})[label] += 1

    def totals(self):
        return {c: sum(n[c] for n in self.terms.values()) for c in self.rows}

    def flags(self, tokens, totals):
        score = {c: math.log(self.rows[c] + 1) + sum(
            math.log((self.terms[t][c] + 1) / (totals[c] + len(self.terms))) for t in tokens if t in self.terms)
            for c in self.rows}
        return round(score["spam"] - score["ham"], 9) > 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matrices_cover_the_same_test_rows(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = list(_usable_archive(folder))
    model = _Bayes()
    for i, label, tokens in rows:
        if brute.split_of(i) == "train":
            model.learn(label, tokens)
    want, support = {(a, b): 0 for a in ("spam", "ham") for b in ("spam", "ham")}, {"spam": 0, "ham": 0}
    totals = model.totals()
    for i, label, tokens in rows:
        if brute.split_of(i) == "test":
            want[label, "spam" if model.flags(tokens, totals) else "ham"] += 1
            support[label] += 1
    found = models.model_confusion_matrices(spark, folder).collect()
    assert len(found) == 12
    assert {(r.label, r.prediction): r["count"] for r in found if r.model == "nb"} == want
    for name in ("rf", "svm"):
        for label in support:
            assert sum(r["count"] for r in found if (r.model, r.label) == (name, label)) == support[label]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_model_scores_each_day_before_learning_it(spark, request, which):
    folder = request.getfixturevalue(which)
    english, model, days = _english(folder), _Bayes(), {}
    for _, label, tokens in _usable_archive(folder):
        model.learn(label, tokens)
    for r in brute.decoded_records(pq.read_table(table_path(folder, "mail_lines")).to_pylist()):
        if r[6] and r[7] is not None and brute.clean_label(r[7]) in ("spam", "ham"):
            tokens = brute.remove_words(brute.tokenize_regex(r[6]), english)
            days.setdefault(r[3].date(), []).append((brute.clean_label(r[7]), tokens))
    want = {}
    for day in sorted(days):
        totals = model.totals()
        hits = [(label, model.flags(tokens, totals)) for label, tokens in days[day]]
        want[day] = (len(model.terms), *[hits.count(kind) for kind in (
            ("spam", True), ("spam", False), ("ham", True), ("ham", False))])
        for label, tokens in days[day]:
            model.learn(label, tokens)
    assert {r.day: tuple(r)[1:] for r in streams.stream_bayes_daily_update(spark, folder).collect()} == want


def test_spam_curve_ends_with_every_row_flagged(spark, tiny, scratch):
    curve = sgd.spam_roc_curve(spark, tiny, scratch)
    last = curve.orderBy("threshold").first()
    assert (last.true_positive_rate, last.false_positive_rate) == (1.0, 1.0)
    summary = spark.read.parquet(f"{scratch}/summary").first()
    assert 0 <= summary.auc <= 1 and -1 <= summary.mcc <= 1 and 0 <= summary.average_precision <= 1
    assert curve.where(F.col("precision").isNull()).isEmpty()


def _stream_messages(spark, folder):
    """Decoded stream records with a message, under an id of their own, as an archive would hold them."""
    return (streams.stream_decode_messages(spark, folder).where("message != ''")
            .select(F.concat_ws(":", "line_id", "pos").alias("rid"), "message",
                    T.clean_label(F.col("class")).alias("string_label")))


def _by_id(rows):
    return {r.rid: (r.prediction, round(r.probability, 9)) for r in rows.collect()}
