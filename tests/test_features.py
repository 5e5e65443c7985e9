"""Vocabulary, count features and naive Bayes scoring on small hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from mailsift.operators import bayes as B
from mailsift.operators import vocab as V

# Small rows built for the test: repeated terms, ties in frequency, a row
# without tokens and a row whose tokens are null.
ROWS = [
    (1, "spam", ["win", "cash", "win", "now", "b"]),
    (2, "ham", ["meet", "now", "lunch", "a"]),
    (3, "spam", ["cash", "cash", "offer", "win"]),
    (4, "ham", ["lunch", "meet", "meet", "c"]),
    (5, "ham", []),
    (6, "spam", None),
    (7, "ham", ["now", "z", "y", "x", "w"]),
]
SCHEMA = "msg_id bigint, string_label string, filtered array<string>"


def _brute_stats(rows):
    tf, df = {}, {}
    for _, _, toks in rows:
        for t in toks or []:
            tf[t] = tf.get(t, 0) + 1
        for t in set(toks or []):
            df[t] = df.get(t, 0) + 1
    return tf, df


@pytest.mark.parametrize("size,edge,more", [(3, 1, 0), (5, 1, 0), (7, 2, 0), (100, 4, 0), (40, 1, 200), (41, 2, 200), (1, 4, 200)])
def test_vocabulary_top_k_is_exact(spark, size, edge, more):
    # Made-up rows; the added ones hold many terms of equal frequency.
    rows = ROWS + [(1000 + i, "ham", [f"é{i % 90}", f"a{i % 90:03d}", "日本語"]) for i in range(more)]
    df = spark.createDataFrame(rows, SCHEMA)
    tf, dfreq = _brute_stats(rows)
    ranked = sorted(tf, key=lambda t: (-tf[t], t))[:size]
    want = [(t, i, tf[t], dfreq[t]) for i, t in enumerate(ranked)]
    got = [tuple(r) for r in V.fit_vocabulary(df, size=size, edge_characters=edge).orderBy("idx").collect()]
    assert got == want


def test_count_vectors_keep_only_vocabulary_terms(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    vocab = V.fit_vocabulary(df, size=4)
    idx = {r.term: r.idx for r in vocab.collect()}
    want = set()
    for key, _, toks in ROWS:
        counts = {}
        for t in toks or []:
            if t in idx:
                counts[t] = counts.get(t, 0) + 1
        want |= {(key, t, idx[t], c) for t, c in counts.items()}
    got = {tuple(r) for r in V.count_vectors(df, vocab).collect()}
    assert got == want


def _brute_scores(rows, vocab_terms, classes, a=1.0):
    """Per-row (prediction, probability) by the closed form, ties to the first class."""
    vset = set(vocab_terms)
    docs = {c: 0 for c in classes}
    nct, nc = {}, {c: 0 for c in classes}
    for _, lab, toks in rows:
        docs[lab] += 1
        for t in toks or []:
            if t in vset:
                nct[(lab, t)] = nct.get((lab, t), 0) + 1
                nc[lab] += 1
    n, k, v = len(rows), len(classes), len(vset)
    out = {}
    for key, _, toks in rows:
        scores = []
        for c in classes:
            s = math.log((docs[c] + a) / (n + k * a))
            s += sum(math.log((nct.get((c, t), 0) + a) / (nc[c] + v * a)) for t in toks or [] if t in vset)
            scores.append(s)
        best = max(range(k), key=lambda i: (scores[i], -i))
        prob = 1.0 / sum(math.exp(s - scores[best]) for s in scores)
        out[key] = (classes[best], round(prob, 9))
    return out


@pytest.mark.parametrize("broadcast_limit", [B.BROADCAST_BYTES, 0])
def test_scoring_matches_closed_form(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(B, "BROADCAST_BYTES", broadcast_limit)
    df = spark.createDataFrame(ROWS, SCHEMA)
    vocab = V.fit_vocabulary(df, size=6)
    labels = V.index_labels(df)
    model = B.fit_naive_bayes(df, vocab, labels)
    classes = [c[0] for c in model.class_rows]
    want = _brute_scores(ROWS, [r.term for r in vocab.collect()], classes)
    got = {r.msg_id: (r.prediction, round(r.probability, 9)) for r in B.score(model, df).collect()}
    assert got == want


def test_any_number_of_classes_is_scored(spark, monkeypatch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    vocab, labels = V.fit_vocabulary(df, size=6), V.index_labels(df)
    few = B.fit_naive_bayes(df, vocab, labels)
    monkeypatch.setattr(B, "WIDE_CLASSES", 1)
    many = B.fit_naive_bayes(df, vocab, labels)
    assert many.class_rows is None
    want, got = ({r.msg_id: (r.prediction, r.prediction_label, round(r.probability, 9), r.string_label)
                  for r in B.score(model, df).collect()} for model in (few, many))
    assert got == want and len(got) == len(ROWS)


def test_more_than_ten_thousand_classes(spark):
    # Made-up messages: each class has a word of its own next to one that all share.
    n = 10_050
    rows = [(i, f"c{i:05d}", ["all", f"w{i}", f"w{i}"]) for i in range(n)] + [(n, "c00007", ["all"]), (n + 1, "c00007", [])]
    df = spark.createDataFrame(rows, SCHEMA)
    vocab = V.fit_vocabulary(df)
    model = B.fit_naive_bayes(df, vocab, V.index_labels(df))
    asked = [row for row in rows if row[0] % 2000 == 3 or row[0] >= n]
    got = {r.msg_id: (r.prediction, round(r.probability, 9))
           for r in B.score(model, spark.createDataFrame(asked, SCHEMA)).collect()}
    v, total = vocab.count(), len(rows)
    docs = {i: 3 if i == 7 else 1 for i in range(n)}
    for key, label, tokens in asked:
        scores = []
        for i in range(n):
            size = (4 if i == 7 else 3) + v
            own = {"all": 2 if i == 7 else 1, f"w{i}": 2}
            scores.append(math.log((docs[i] + 1) / (total + n)) + sum(math.log((own.get(t, 0) + 1) / size) for t in tokens))
        best = max(range(n), key=scores.__getitem__)
        assert got[key] == (f"c{best:05d}", round(1 / sum(math.exp(s - scores[best]) for s in scores), 9))


def test_scoring_with_struct_key_keeps_carried_columns(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    model = B.fit_naive_bayes(df, V.fit_vocabulary(df, size=6), V.index_labels(df))
    plain = {r.msg_id: (r.prediction, r.probability) for r in B.score(model, df).collect()}
    keyed = df.selectExpr("named_struct('id', msg_id, 'part', 0) AS rid", "'interval-1' AS batch", "filtered")
    got = B.score(model, keyed, key="rid").collect()
    assert {r.rid.id: (r.prediction, r.probability) for r in got} == plain
    assert {r.batch for r in got} == {"interval-1"}


def test_frequent_terms_are_estimated_closely(spark):
    # Made-up terms: t0 is the most frequent, then t1 and so on, after 200,000 terms that occur once.
    rare = spark.range(200_000).select(F.array(F.concat(F.lit("r"), "id")).alias("filtered"))
    common = spark.range(300).select(F.array_repeat(F.concat(F.lit("t"), "id"), (1000 - 2 * F.col("id")).cast("int")))
    found = {r.term: r["count"] for r in V.approx_top_terms(rare.unionAll(common)).collect()}
    total = 200_000 + sum(1000 - 2 * i for i in range(300))
    assert len(found) == 100
    assert all(abs(n - (1000 - 2 * int(t[1:]))) <= 0.001 * total for t, n in found.items())
    assert V.approx_top_terms(rare.limit(3)).count() == 3
    assert V.approx_top_terms(rare.limit(0)).count() == 0
