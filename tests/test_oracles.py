"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import pytest

from oracle import assert_same
from mailsift.plans import archive, bayes, lines

CASES = [
    ("clean_labels", archive.clean_labels, archive.CLEAN_LABELS_SQL),
    ("drop_empty_messages", archive.drop_empty_messages, archive.DROP_EMPTY_MESSAGES_SQL),
    ("preview_rows", archive.preview_rows, archive.PREVIEW_ROWS_SQL),
    ("split_train_test", archive.split_train_test, archive.SPLIT_TRAIN_TEST_SQL),
    ("tokenize_regex", archive.tokenize_regex, archive.TOKENIZE_REGEX_SQL),
    ("remove_stop_words", archive.remove_stop_words, archive.REMOVE_STOP_WORDS_SQL),
    ("remove_custom_stop_words", archive.remove_custom_stop_words, archive.REMOVE_CUSTOM_STOP_WORDS_SQL),
    ("index_labels", archive.index_labels, archive.INDEX_LABELS_SQL),
    ("fit_vocabulary", archive.fit_vocabulary, archive.FIT_VOCABULARY_SQL),
    ("count_vectors", archive.count_vectors, archive.COUNT_VECTORS_SQL),
    ("top_terms_by_class", archive.top_terms_by_class, archive.TOP_TERMS_BY_CLASS_SQL),
    ("naive_bayes", bayes.naive_bayes, bayes.NAIVE_BAYES_SQL),
    ("predict", bayes.predict, bayes.PREDICT_SQL),
    ("confusion_matrix", bayes.confusion_matrix, bayes.CONFUSION_MATRIX_SQL),
    ("class_report", bayes.class_report, bayes.CLASS_REPORT_SQL),
    ("report_summary", bayes.report_summary, bayes.REPORT_SUMMARY_SQL),
    ("weighted_f1", bayes.weighted_f1, bayes.WEIGHTED_F1_SQL),
    ("regression_errors", bayes.regression_errors, bayes.REGRESSION_ERRORS_SQL),
    ("bayes_holdout_report", bayes.bayes_holdout_report, bayes.BAYES_HOLDOUT_REPORT_SQL),
    ("bayes_report_by_feed", bayes.bayes_report_by_feed, bayes.BAYES_REPORT_BY_FEED_SQL),
    ("audit_labels", bayes.audit_labels, bayes.AUDIT_LABELS_SQL),
    ("dedupe_replayed_lines", lines.dedupe_replayed_lines, lines.DEDUPE_REPLAYED_LINES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_model_comparison_by_feed_bayes_rows_match_sql(spark, small):
    from pyspark.sql import functions as F

    from mailsift.plans import models

    report = models.compare_models_by_feed(spark, small)
    bayes_rows = report.where(F.col("model") == "naive_bayes").drop("model", "status")
    assert_same(bayes_rows, small, bayes.BAYES_REPORT_BY_FEED_SQL)
    per_model = {(r.model, r.feed) for r in report.where(F.col("row") == "accuracy").collect()}
    assert {m for m, _ in per_model} == {"random_forest", "linear_svm", "naive_bayes"}
