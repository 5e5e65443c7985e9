"""Token paths, stemming and normalization against plain Python."""

import pyarrow.parquet as pq
import pytest

import brute
from mailsift.functions.porter import stem
from mailsift.operators import tokens as TK
from mailsift.plans import archive
from mailsift.sources.tables import table_path


def _archive(folder):
    return pq.read_table(table_path(folder, "mail_archive")).to_pylist()


def _stop(folder, name="english"):
    rows = pq.read_table(table_path(folder, "stop_words")).to_pylist()
    return {r["word"] for r in rows if r["list_name"] == name}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tokenize_whitespace_matches_python_split(spark, which, request):
    folder = request.getfixturevalue(which)
    got = {r.msg_id: list(r.tokens) for r in archive.tokenize_whitespace(spark, folder).collect()}
    want = {r["msg_id"]: brute.tokenize_whitespace(r["message"]) for r in _archive(folder) if r["message"] is not None}
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_filter_tokens_and_normalize(spark, which, request):
    folder = request.getfixturevalue(which)
    english = _stop(folder)
    want_kept = {}
    for r in _archive(folder):
        if r["message"] is None:
            continue
        want_kept[r["msg_id"]] = [t for t in brute.tokenize_whitespace(r["message"])
                                  if t.isalpha() and len(t) > 2 and t not in english]
    got_kept = {r.msg_id: list(r.kept) for r in archive.filter_tokens(spark, folder).collect()}
    assert got_kept == want_kept
    got_norm = {r.msg_id: r.normalized for r in archive.normalize_text(spark, folder).collect()}
    assert got_norm == {k: " ".join(stem(t) for t in v) for k, v in want_kept.items()}


def test_stem_corpus_counts(spark, small):
    english = _stop(small)
    counts = {}
    for r in _archive(small):
        if r["message"] is None:
            continue
        for t in brute.tokenize_whitespace(r["message"]):
            if t.isalpha() and len(t) > 2 and t not in english:
                counts[t] = counts.get(t, 0) + 1
    got = {r.term: (r.stem, r["count"]) for r in archive.stem_corpus(spark, small).collect()}
    assert got == {t: (stem(t), c) for t, c in counts.items()}


def test_long_stop_lists_are_joined(spark, odd):
    for name in ("english", "short", "mail"):
        want = {r.msg_id: r.filtered for r in archive.remove_custom_stop_words(spark, odd, name).collect()}
        assert {r.msg_id: r.filtered for r in archive.remove_custom_stop_words(spark, odd, name, limit=1).collect()} == want
    # A made-up list beyond the size that plans can hold.
    words = spark.range(150_000).selectExpr("concat('W', id) AS word")
    messages = spark.createDataFrame([(1, "w7 stays w149999 here W150000 w7 stays"), (2, "w1 w2"), (3, None), (4, "")], "msg_id long, message string")
    assert {r.msg_id: r.filtered for r in TK.remove_listed_words(messages, words).collect()} == {
        1: ["stays", "here", "w150000", "stays"], 2: [], 4: []}


def test_word_counts_add_up(spark, small):
    norm = {r.msg_id: r.normalized for r in archive.normalize_text(spark, small).collect()}
    got = {}
    for r in archive.word_counts(spark, small).collect():
        got.setdefault(r.msg_id, {})[r.word] = r["count"]
    for msg_id, text in norm.items():
        words = text.split()
        want = {}
        for w in words:
            want[w] = want.get(w, 0) + 1
        assert got.get(msg_id, {}) == want


def test_text_fixtures(spark):
    # Made-up messages covering the documented token rules.
    rows = [(1, "Don't MISS the $100 offer_now!!"), (2, "We'll meet at noon"), (3, "café über"),
            (4, "the and of"), (5, "   "), (6, "The CATS are hopping now! cats"), (7, "go 42 $$$"),
            (8, "a hello how what 1 2 33 arcgyt"), (9, "caresses ponies motoring relational generalizations")]
    df = spark.createDataFrame(rows, "msg_id long, message string")
    english = ["the", "and", "of", "are", "how", "what", "a", "don", "t", "we", "ll", "at", "s"]
    toks = {r.msg_id: list(r.tokens) for r in TK.tokenize_regex(df).collect()}
    assert toks[1] == ["don", "t", "miss", "the", "100", "offer_now"]
    assert toks[3] == ["caf", "ber"] and toks[5] == []
    filt = {r.msg_id: list(r.filtered) for r in TK.remove_stop_words(df, english).collect()}
    assert filt[1] == ["miss", "100", "offer_now"] and filt[4] == []
    norm = {r.msg_id: r.normalized for r in TK.normalize_text(df, english, keep=("msg_id",)).collect()}
    assert norm[6] == "cat hop cat"
    assert norm[7] == ""
    assert norm[8] == "hello arcgyt"
    assert norm[9] == "caress poni motor relat gener"


def test_custom_stop_list_ignores_case(spark):
    df = spark.createDataFrame([(1, "The the THE cat is a an")], "msg_id long, message string")
    out = TK.remove_stop_words(df, ["a", "an", "The", "is", "", "Regards "]).first().filtered
    assert list(out) == ["cat"]


def test_approx_terms_within_bounds(spark, small):
    english = _stop(small)
    exact = {}
    for r in _archive(small):
        if r["message"] is None:
            continue
        for t in brute.remove_words(brute.tokenize_regex(r["message"]), english):
            exact[t] = exact.get(t, 0) + 1
    top = {r.term: r["count"] for r in archive.approx_top_terms(spark, small).collect()}
    assert len(top) == 100
    for t, c in top.items():
        assert c == exact[t]
    hundredth = sorted(exact.values(), reverse=True)[99]
    assert min(top.values()) >= hundredth
    distinct = {r.string_label: r.terms for r in archive.approx_distinct_terms(spark, small).collect()}
    per_label = {}
    for r in _archive(small):
        if r["message"] in (None, "") or r["class"] is None:
            continue
        lab = brute.clean_label(r["class"])
        per_label.setdefault(lab, set()).update(brute.remove_words(brute.tokenize_regex(r["message"]), english))
    assert set(distinct) == set(per_label)
    for lab, terms in per_label.items():
        assert abs(distinct[lab] - len(terms)) <= 0.05 * len(terms)


def test_stemming_functions_in_sql(spark, small):
    from mailsift.functions.stemming import register_sql_functions
    from mailsift.functions.text import WHITE_SPACE_RUN
    from mailsift.sources.tables import mail_archive

    assert register_sql_functions(spark) == ["porter_stem", "stem_join"]
    mail_archive(spark, small).createOrReplaceTempView("archive_for_sql")
    rows = spark.sql("""
        SELECT msg_id, message,
               stem_join(filter(split(lower(message), :ws), t -> t RLIKE '^[a-z]+$')) AS stems
        FROM archive_for_sql WHERE message IS NOT NULL""", args={"ws": WHITE_SPACE_RUN}).collect()
    assert rows
    for r in rows:
        words = [w for w in brute.tokenize_whitespace(r.message) if w.isascii() and w.isalpha()]
        assert r.stems == " ".join(stem(w) for w in words)
    got = spark.sql("SELECT porter_stem(w) AS s FROM VALUES ('caresses'), ('ponies'), (NULL) AS t(w)").collect()
    assert [r.s for r in got] == ["caress", "poni", None]
