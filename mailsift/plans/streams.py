"""Stream jobs over the stored line table, each run until the input is drained.

The line table is read as a file stream (schema declared), so the same code
that serves a live landing folder replays stored lines; each job lands its
tables in a fresh folder under the checkpoint root and returns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.config import new_run_dir
from mailsift.sources.tables import mail_archive, stop_word_list, table_path
from mailsift.streaming import decode as SD
from mailsift.streaming import jobs as SJ
from mailsift.streaming import reports as SR
from mailsift.streaming.daily_bayes import DailyBayes
from mailsift.streaming.online_svm import OnlineSvm
from mailsift.streaming.source import line_files
from mailsift.streaming.surges import count_flagged, read_surges

DRAIN = {"availableNow": True}


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    # The pattern takes a table stored as one file as well as a folder of part files.
    return line_files(spark, table_path(folder, "mail_lines") + "*")


def run_decode(spark: SparkSession, folder: str, job: str, after=()) -> SD.LandingTables:
    run = new_run_dir(spark, job)
    tables = SD.LandingTables(f"{run}/tables")
    query = SD.start_decode_stream(_lines(spark, folder), tables, f"{run}/checkpoint", DRAIN, after)
    SD.run_until_drained(query)
    return tables


def stream_decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records of each distinct line, landed per micro-batch."""
    return SD.landed_records(spark, run_decode(spark, folder, "stream_decode_messages"))


def stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine the decoding job writes: bad lines and unbindable records."""
    tables = run_decode(spark, folder, "stream_rejects")
    return tables.read_rejects(spark).drop("epoch")


def stream_normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized text of every decoded record with a message."""
    english = stop_word_list(spark, folder, "english")
    tables = run_decode(spark, folder, "stream_normalize_text", [SJ.normalize_step(english)])
    return SJ.read_normalized(spark, tables)


def stream_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of normalized words over the decoded stream."""
    english = stop_word_list(spark, folder, "english")
    tables = run_decode(spark, folder, "stream_word_counts", [SJ.word_count_step(english)])
    return SJ.running_word_counts(spark, tables)


def stream_index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label index of each 2-second interval."""
    tables = run_decode(spark, folder, "stream_index_labels", [SR.index_labels_step()])
    return SR.read_report(spark, tables, "index_labels", SR.INDEX_SCHEMA)


def stream_batch_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Records, tokens and distinct terms of each 2-second interval."""
    english = stop_word_list(spark, folder, "english")
    tables = run_decode(spark, folder, "stream_batch_vocabulary", [SR.vocabulary_step(english)])
    return SR.read_report(spark, tables, "vocabulary", SR.VOCAB_SCHEMA)


def stream_bayes_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes trained and evaluated inside each 2-second interval."""
    english = stop_word_list(spark, folder, "english")
    tables = run_decode(spark, folder, "stream_bayes_batch_report", [SR.bayes_report_step(english)])
    return SR.read_report(spark, tables, "bayes_report", SR.BAYES_SCHEMA)


def stream_incremental_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Final weights of the linear spam model stepped once per interval."""
    english = stop_word_list(spark, folder, "english")
    run = new_run_dir(spark, "stream_incremental_svm")
    svm = OnlineSvm(f"{run}/model", english)
    tables = SD.LandingTables(f"{run}/tables")
    query = SD.start_decode_stream(_lines(spark, folder), tables, f"{run}/checkpoint", DRAIN, [svm.follow_up()])
    SD.run_until_drained(query)
    return svm.final_model(spark).as_rows()


def stream_bayes_daily_update(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and misses per day of a naive Bayes model that learns each day after scoring it."""
    model = DailyBayes(f"{new_run_dir(spark, 'stream_bayes_daily_update')}/model",
                       stop_word_list(spark, folder, "english"))
    model.learn_archive(mail_archive(spark, folder))
    run_decode(spark, folder, "stream_bayes_daily_update", [model.follow_up()])
    return model.report(spark)


def micro_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, bad lines, accepted and rejected records per 2-second interval."""
    run = new_run_dir(spark, "micro_batch_summary")
    query = SJ.start_summary_stream(_lines(spark, folder), f"{run}/summary", f"{run}/checkpoint", DRAIN)
    SD.run_until_drained(query)
    return SJ.read_summary(spark, f"{run}/summary")


def land_messages_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed message table after merging every delivery of the stream."""
    run = new_run_dir(spark, "land_messages_upsert")
    query = SJ.start_delivery_stream(_lines(spark, folder), f"{run}/messages", f"{run}/checkpoint", DRAIN)
    SD.run_until_drained(query)
    SJ.compact_messages_table(spark, f"{run}/messages")
    return SJ.read_messages_table(spark, f"{run}/messages")


def _score_with_bayes(spark: SparkSession, folder: str, job: str, after=()) -> SD.LandingTables:
    from mailsift.operators import bayes as B
    from mailsift.plans.bayes import BayesHoldout

    english = stop_word_list(spark, folder, "english")
    model = f"{new_run_dir(spark, job)}/model"
    B.save_model(BayesHoldout(spark, folder).model, model)
    return run_decode(spark, folder, job, [SJ.bayes_score_step(spark, model, english), *after])


def bayes_score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Fit naive Bayes on the archive, save it, and score every decoded stream record."""
    tables = _score_with_bayes(spark, folder, "bayes_score_stream")
    return read_epochs(spark, f"{tables.root}/bayes_scores",
                       "line_id bigint, pos int, batch_start timestamp, prediction string, probability double")


def stream_spam_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's share of flagged messages by hour against its day before, by the reloaded naive Bayes model."""
    return read_surges(spark, _score_with_bayes(spark, folder, "stream_spam_surges", [count_flagged]))


def stream_score_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every decoded stream record with the saved forest (fitted first if missing)."""
    from mailsift.operators import models as ML
    from mailsift.plans.models import _full_batch_model, default_model_path

    model, _ = ML.load_or_fit(default_model_path(spark, folder), lambda: _full_batch_model(spark, folder))
    run = new_run_dir(spark, "stream_score_saved_model")
    tables = SD.LandingTables(f"{run}/tables")
    query = SD.start_decode_stream(_lines(spark, folder), tables, f"{run}/checkpoint", DRAIN,
                                   [SJ.forest_score_step(model)])
    SD.run_until_drained(query)
    return read_epochs(spark, f"{tables.root}/forest_scores",
                       "line_id bigint, pos int, batch_start timestamp, prediction string, probability double")


def stream_train_evaluate(spark: SparkSession, folder: str, lines: DataFrame | None = None) -> DataFrame:
    """Per micro-batch: featurize, split, train three classifiers and report them.

    ``lines`` is the stream to learn from; by default each file of the line
    table is a micro-batch.
    """
    from mailsift.plans.models import REPORT_SCHEMA

    run = new_run_dir(spark, "stream_train_evaluate")
    tables = SD.LandingTables(f"{run}/tables")
    if lines is None:
        lines = line_files(spark, table_path(folder, "mail_lines") + "*", max_files_per_trigger=1)
    step = SJ.train_evaluate_step(stop_word_list(spark, folder, "english"))
    SD.run_until_drained(SD.start_decode_stream(lines, tables, f"{run}/checkpoint", DRAIN, [step]))
    return read_epochs(spark, f"{tables.root}/model_reports", REPORT_SCHEMA, keep_epoch=True)


def read_epochs(spark: SparkSession, path: str, schema: str, keep_epoch: bool = False) -> DataFrame:
    from mailsift.streaming.sinks import read_table

    df = read_table(spark, path, schema + ", epoch bigint")
    return df if keep_epoch else df.drop("epoch")
