"""Stream jobs over the line table against plain Python over the same rows."""

import datetime as dt
import math
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from mailsift.functions.porter import stem
from mailsift.plans import streams
from mailsift.sources.tables import MAIL_LINES_SCHEMA, table_path
from mailsift.streaming.decode import LandingTables, landed_records, run_until_drained, start_decode_stream
from mailsift.streaming.source import line_files


def _lines(folder):
    return pq.read_table(table_path(folder, "mail_lines")).to_pylist()


def _english(folder):
    return {r["word"] for r in pq.read_table(table_path(folder, "stop_words")).to_pylist()
            if r["list_name"] == "english"}


def _naive(ts):
    return ts.replace(tzinfo=None)


def _records(folder):
    return brute.decoded_records(_lines(folder))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_decode_messages(spark, which, request):
    folder = request.getfixturevalue(which)
    want = [(a, b, c, _naive(d), _naive(e), f, g, h) for a, b, c, d, e, f, g, h in _records(folder)]
    got = [tuple(r) for r in streams.stream_decode_messages(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_small_micro_batch_takes_few_tasks(spark, tiny, scratch):
    tasks = []
    lines = line_files(spark, table_path(tiny, "mail_lines") + "*")
    run_until_drained(start_decode_stream(lines, LandingTables(f"{scratch}/tables"), f"{scratch}/checkpoint", {"availableNow": True},
                                          [lambda spark, tables, epoch, records: tasks.append(records.rdd.getNumPartitions())]))
    assert tasks and max(tasks) < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_stream_normalize_and_word_counts(spark, small):
    english = _english(small)

    def norm(text):
        return " ".join(stem(t) for t in brute.tokenize_whitespace(text)
                        if t.isalpha() and len(t) > 2 and t not in english)

    recs = [r for r in _records(small) if r[6] is not None]
    want = {(r[0], r[1]): (_naive(r[4]), norm(r[6])) for r in recs}
    got = {(r.line_id, r.pos): (r.batch_start, r.normalized) for r in streams.stream_normalize_text(spark, small).collect()}
    assert got == want
    counts = {}
    for _, text in want.values():
        for w in text.split():
            counts[w] = counts.get(w, 0) + 1
    got_counts = {r.word: r["count"] for r in streams.stream_word_counts(spark, small).collect()}
    assert got_counts == counts


def _labelled(folder):
    out = []
    for r in _records(folder):
        if r[6] in (None, "") or r[7] is None:
            continue
        out.append((r, brute.clean_label(r[7])))
    return out


def test_stream_index_labels_and_vocabulary(spark, small):
    english = _english(small)
    per = {}
    for r, lab in _labelled(small):
        key = _naive(r[4])
        per.setdefault(key, {}).setdefault(lab, 0)
        per[key][lab] += 1
    want = set()
    for key, counts in per.items():
        for i, (lab, n) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))):
            want.add((key, lab, n, float(i)))
    got = {tuple(r) for r in streams.stream_index_labels(spark, small).collect()}
    assert got == want
    vocab = {}
    for r in _records(small):
        if r[6] in (None, ""):
            continue
        toks = brute.remove_words(brute.tokenize_regex(r[6]), english)
        v = vocab.setdefault(_naive(r[4]), [0, 0, set()])
        v[0] += 1
        v[1] += len(toks)
        v[2].update(toks)
    want_v = {(k, a, b, len(c)) for k, (a, b, c) in vocab.items()}
    assert {tuple(r) for r in streams.stream_batch_vocabulary(spark, small).collect()} == want_v


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_bayes_batch_report(spark, which, request):
    folder = request.getfixturevalue(which)
    english = _english(folder)
    per = {}
    for r, lab in _labelled(folder):
        per.setdefault(_naive(r[4]), []).append((r, lab))
    want = {}
    for key, rows in per.items():
        counts = {}
        for _, lab in rows:
            counts[lab] = counts.get(lab, 0) + 1
        tie = [lab for lab, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))]
        train, test = [], []
        for r, lab in rows:
            toks = brute.remove_words(brute.tokenize_regex(r[6]), english)
            (train if brute.split_of(f"{r[0]}:{r[1]}") == "train" else test).append((lab, toks))
        if not train:
            want[(key, None)] = "empty_train"
        elif not test:
            want[(key, None)] = "empty_test"
        else:
            rep = brute.naive_bayes_report(train, test, tie)
            if isinstance(rep, str):
                want[(key, None)] = rep
            else:
                for c, vals in rep.items():
                    want[(key, c)] = vals
    got = {}
    for r in streams.stream_bayes_batch_report(spark, folder).collect():
        if r.status == "ok":
            got[(r.batch_start, r["class"])] = (r.precision, r.recall, r.f1, r.support)
        else:
            got[(r.batch_start, None)] = r.status
    assert set(got) == set(want)
    for k, v in want.items():
        if isinstance(v, str):
            assert got[k] == v
        else:
            assert got[k] == pytest.approx(v, abs=1e-9)


def test_stream_incremental_svm(spark, tiny):
    folder = tiny
    english = _english(folder)
    per = {}
    for r, lab in _labelled(folder):
        if lab not in ("spam", "ham"):
            continue
        x = {}
        for t in brute.remove_words(brute.tokenize_regex(r[6]), english):
            x[t] = x.get(t, 0) + 1
        per.setdefault(r[4], []).append((1 if lab == "spam" else -1, x))
    w, b, eta, alpha = {}, 0.0, 0.5, 0.0001
    for key in sorted(per):
        rows = per[key]
        n = len(rows)
        grad, sum_y = {}, 0
        for y, x in rows:
            m = b + sum(w.get(t, 0.0) * c for t, c in x.items())
            if round(y * m, 9) < 1:
                sum_y += y
                for t, c in x.items():
                    grad[t] = grad.get(t, 0) + y * c
        new = {}
        for t in set(w) | set(grad):
            u = w.get(t, 0.0) + (eta / n) * grad.get(t, 0)
            v = max(abs(u) - eta * alpha, 0.0)
            if v:
                new[t] = math.copysign(v, u)
        w, b = new, b + (eta / n) * sum_y
    rows = streams.stream_incremental_svm(spark, folder).collect()
    got_b = [r.weight for r in rows if r.term is None]
    got = {r.term: r.weight for r in rows if r.term is not None}
    assert got_b[0] == pytest.approx(b, abs=1e-9)
    assert set(got) == set(w)
    for t in w:
        assert got[t] == pytest.approx(w[t], abs=1e-9)


def _deliver(spark, landing, batches):
    """One file per micro-batch, oldest first."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, MAIL_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"b{i}"))
        time.sleep(1.1)
    return line_files(spark, os.path.join(landing, "*"), max_files_per_trigger=1)


# A made-up envelope line for the tests.
VALUE = '{"0": {"feature0": "s", "feature1": "m", "feature2": "ham"}}'
START = dt.datetime(2026, 10, 5, 8, 0, 0)


def test_late_lines_land_and_replays_never_do(spark, scratch):
    """Lines out of order in five micro-batches, then a replay a day later."""
    minutes = [0, 60, 5, 120, 30]
    batches = [[(i, "feed-a", None, START + dt.timedelta(minutes=m), VALUE)] for i, m in enumerate(minutes)]
    batches.append([(i, "feed-a", None, START + dt.timedelta(days=1), VALUE) for i in range(3)])
    tables = LandingTables(f"{scratch}/tables")
    run_until_drained(start_decode_stream(_deliver(spark, f"{scratch}/in", batches), tables, f"{scratch}/ckpt",
                                          {"availableNow": True}))
    got = sorted((r.line_id, r.arrived_at) for r in landed_records(spark, tables).collect())
    assert got == [(i, START + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]


def test_intervals_of_an_hour_share_a_folder(spark, scratch):
    lines = [(i, "feed-a", None, START + dt.timedelta(seconds=2 * i), VALUE) for i in range(100)]
    tables = LandingTables(f"{scratch}/tables")
    run_until_drained(start_decode_stream(_deliver(spark, f"{scratch}/in", [lines]), tables, f"{scratch}/ckpt",
                                          {"availableNow": True}))
    files = [r.file for r in landed_records(spark, tables).select(F.input_file_name().alias("file")).collect()]
    assert len(files) == 100 and len({os.path.dirname(f) for f in files}) == 1 and len(set(files)) <= 8


def test_stream_reads_a_table_of_part_files(spark, tiny, scratch):
    spark.read.parquet(table_path(tiny, "mail_lines")).repartition(3).write.parquet(table_path(scratch, "mail_lines"))
    want = streams.stream_decode_messages(spark, tiny)
    got = streams.stream_decode_messages(spark, scratch)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_an_interval_lands_in_one_file(spark, small):
    files = streams.stream_decode_messages(spark, small).select("batch_start", F.input_file_name().alias("file"))
    assert files.groupBy("batch_start").agg(F.count_distinct("file").alias("n")).where("n > 1").isEmpty()


def test_models_are_trained_on_each_file(spark, tiny, scratch):
    spark.read.parquet(table_path(tiny, "mail_lines")).repartition(2).write.parquet(table_path(scratch, "mail_lines"))
    spark.read.parquet(table_path(tiny, "stop_words")).write.parquet(table_path(scratch, "stop_words"))
    reports = streams.stream_train_evaluate(spark, scratch).select("epoch", "model").distinct().collect()
    assert sorted(map(tuple, reports)) == [
        (e, m) for e in (0, 1) for m in ("linear_svm", "naive_bayes", "random_forest")]


def test_spam_surges_compare_with_the_day_before(spark):
    from mailsift.streaming.surges import spam_surges

    # Made-up counts: (feed, hour, messages, flagged); one hour came in two micro-batches.
    rows = [("a", 0, 10, 1), ("a", 23, 6, 1), ("a", 23, 4, 1), ("a", 24, 10, 8), ("a", 25, 10, 2), ("a", 80, 5, 5), ("b", 24, 3, 0),
            ("b", 25, 3, 0)]
    hours = spark.createDataFrame(rows, "feed string, h long, messages long, flagged long") \
        .withColumn("hour", F.timestamp_seconds(F.col("h") * 3600))
    got = {(r.feed, int(r.h)): (r.messages, r.flagged, r.earlier_messages, r.earlier_flagged, r.surge)
           for r in spam_surges(hours).withColumn("h", F.expr("unix_seconds(hour) div 3600")).collect()}

    def surge(f, m, ef, em):
        q = (f + ef) / (m + em)
        return round((f / m - ef / em) / math.sqrt(q * (1 - q) * (1 / m + 1 / em)), 6)

    assert got == {("a", 0): (10, 1, 0, 0, None), ("a", 23): (10, 2, 10, 1, surge(2, 10, 1, 10)),
                   ("a", 24): (10, 8, 20, 3, surge(8, 10, 3, 20)), ("a", 25): (10, 2, 20, 10, surge(2, 10, 10, 20)),
                   ("a", 80): (5, 5, 0, 0, None), ("b", 24): (3, 0, 0, 0, None), ("b", 25): (3, 0, 3, 0, None)}


def test_every_scored_record_counts_towards_an_hour(spark, small):
    surges = streams.stream_spam_surges(spark, small)
    scores = streams.bayes_score_stream(spark, small)
    got = surges.agg(F.sum("messages"), F.sum("flagged")).first()
    assert tuple(got) == (scores.count(), scores.where("prediction = 'spam'").count())
    assert surges.groupBy("feed", "hour").count().where("count > 1").isEmpty()
