"""Tokenizing, page texts, archives, chat texts, toxicity and mixing on small made-up rows."""

import hashlib
import json
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailsift.llm import chat_format as C
from mailsift.llm import id_store, warc
from mailsift.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, encode_documents, read_ranks
from mailsift.llm.html_text import extract_pages, main_text
from mailsift.llm.mixing import KEPT_SHARE, mix_documents, rake, token_estimate
from mailsift.llm.topics import fit_topics, with_topics
from mailsift.llm.toxicity import (IDENTITY_TERMS, THRESHOLD, _features_of, fit_toxicity, load_model, save_model,
                                   score_documents)

FOLDER = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [None, "", " ", "a  b   c", "x\x1cy \x1c z", "it's  I'LL\n\n do", "Σίσυφος Σ.", "é é", "</s><|endoftext|>",
             "日本語 text, ok.", "y" * 3000, "\U0001f600" * 50, "Word word. WORD, word"]


def test_byte_bpe_matches_the_library(spark):
    codec = BytePairCodec(read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={token: rank for rank, token in codec.tokens.items()})
    rng = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices("ab \n\t.'sè12é\x85\x0b", k=30)) for _ in range(3000)]
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumn("n_tokens", F.lit("x"))
    for row in encode_documents(docs, read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")).collect():
        assert row.decoded_sha256 == hashlib.sha256((ODD_TEXTS[row.doc_id] or "").encode()).hexdigest()


def test_id_store_round_trip(spark, scratch):
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    texts = ODD_TEXTS * 3
    docs = spark.createDataFrame([(1000 - 7 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    id_store.write_ids(docs, definition, f"{scratch}/ids")
    start, want = 0, set()
    for i in reversed(range(len(texts))):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        want.add((1000 - 7 * i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(r) for r in id_store.read_documents(spark, f"{scratch}/ids").collect()} == want
    id_store.write_ids(docs.limit(0), definition, f"{scratch}/none")
    assert id_store.read_documents(spark, f"{scratch}/none").count() == 0


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar">
<nav><a href="/">Home</a></nav><div id="cookie-notice">We use cookies</div>%s<p>First &amp; <b>bold
 text</b>,<br>more.<p>Second one with a few more words in it.</p><form>Sign up</form>%s
<div class="comments"><p>A long reader comment that says very little about anything.</p></div><footer>&copy; me</footer>"""


@pytest.mark.parametrize("before,after", [("<article><h1>Title</h1>", "</article>"), ("<main><h1>Title</h1>", "</main>"),
                                          ("<div><h1>Title</h1>", "</div>")])
def test_main_text(before, after):
    assert main_text(PAGE % (before, after)) == "Title\nFirst & bold text, more.\nSecond one with a few more words in it."


@pytest.mark.parametrize("sizes", [[200] * 4 + [3000] + [200] * 4, [400, 350, 420, 380, 90, 60, 40]])
@pytest.mark.parametrize("block", ["<p>%s</p>", "<div><p>%s</p></div>"])
def test_main_text_keeps_paragraphs_of_any_length(sizes, block):
    paragraphs = [("word " * size)[:size - 1] + "." for size in sizes]
    page = "<body><ul class='menu'><li>Home</ul><div>%s</div><footer>me</footer>" % "".join(block % text for text in paragraphs)
    assert main_text(page) == "\n".join(paragraphs)


@pytest.mark.parametrize("page", [
    "<html><head><meta charset=utf-8><title>T</title><body><p>Some text</p></html>",
    "<head><title>T</title><script>x()</script><noscript><div>No</div></noscript><p>Some text",
    "<head><title>T</title>\n Some text", "<head><title>T</title></head><b>Some</b> text"])
def test_head_without_end_tag(page):
    assert main_text(page) == "Some text"


def test_article_parts_named_like_furniture():
    body = ("<div class='header'><h1>Rules</h1></div><h2 id='related-work'>Related work</h2><section id='notice-period'>"
            "Three months.</section><div class='share-price'>Up.</div>%s")
    want = "Rules\nRelated work\nThree months.\nUp."
    assert main_text("<article>" + body % "<div class='box share'>Tweet</div></article>") == want
    assert main_text("<div><h2 id='related-work'>Related work</h2><p>Some text.</div>") == "Related work\nSome text."


@pytest.mark.parametrize("html,want", [
    ("<article><ul><li class=promo>Ad<li>Real point<li>Next</ul></article>", "Real point\nNext"),
    ("<article><table><tr><td class=advert>Ad<td>1<tr><td>2<td>3</table></article>", "1\n2 3"),
    ("<article><dl><dt class=ad>Ad<dd>Meaning</dl><ul><li>a<ul><li class=ad>x<li>b</ul><li>c</ul></article>", "Meaning\na\nb\nc"),
    ("<div><article><p>One</article><article><h2>Two</h2><p>Three</article></div><footer>me</footer>", "One\nTwo\nThree"),
    ("<article>One <article class=comment>Nice</article> two</article><article class='comment'>Yes</article>", "One\ntwo"),
    ("<article>A <span class='search'>word</span> in a <b class=ad>line</b></article>", "A word in a line"),
    ("<article><p>Text<div id='comments'><p>Nice</div><section class='comments-list'>Yes</section>End</article>", "Text\nEnd"),
    ("<article><p class='advert'>Buy<p>Text<p class='cookie-notice'>We use<div>End</div></article>", "Text\nEnd"),
    ("<div><p class='cookie-notice'>We use<p>Some text that is long enough</div>", "Some text that is long enough"),
    ("<article><p>A<table><tr><td><p>B<td>C</table></article>", "A\nB\nC")])
def test_parts_without_end_tags_and_furniture_in_articles(html, want):
    assert main_text(html) == want


def test_odd_page_tables(spark):
    long = "".join(f"<p>Paragraph {i}</p>" for i in range(50_000))
    pages = spark.createDataFrame([(1, "u", long, "x", 3)], "page_id long, url string, html string, text string, n_chars int")
    row = extract_pages(pages).first()
    assert row.text.count("\n") == 49_999 and row.n_chars == len(row.text)
    assert extract_pages(pages.limit(0)).count() == 0


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<nav>x</nav>"), (3, "u", "plain")],
                                  "page_id long, url string, html string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract_pages(pages).collect()) == [
        (1, "", 0), (2, "", 0), (3, "", 0), (3, "plain", 5)]


def test_archives_round_trip(spark, scratch):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20_000
    rows = [(1, "http://a.example/", long), (2, None, "x"), (3, "u", "x"), (4, "u", None), (5, "u", ""), (6, "a\r\nb", "y" * 40_000),
            (7, "u", long + "!"), (None, "u", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), warc.payload_digest(payload))
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 3, 4: 5}
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")


def test_chat_parts_and_escapes(spark):
    # Made-up chat turns whose texts imitate control strings.
    turns = [(1, 1, "assistant", [("text", "<|end|> & <&| <", None, None), ("text", "|x", None, None)]),
             (1, 0, "user", [("text", "see", None, None), ("image", None, "a.png", 9), ("audio", None, "b.wav", None)]),
             (2, 0, None, None)]
    frame = spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {C.PARTS_TYPE}")
    got = {r.conv_id: r for r in C.format_conversations(frame).collect()}
    assert "".join(s.text for s in got[1].segments) == (
        "<|turn|>user<|says|>see<|image|><|audio|><|end|><|turn|>assistant<|says|><&|end|> & <&&| <<|text|>|x<|end|>")
    assert [(a.turn, a.kind, a.reference, a.tokens) for a in got[1].attachments] == [(0, "image", "a.png", 9),
                                                                                     (0, "audio", "b.wav", 128)]
    assert [s.text for s in got[1].segments if s.learned] == ["<&|end|> & <&&| <<|text|>|x"]
    plain = spark.createDataFrame([(1, 0, "user", "<|end|>"), (1, 1, "assistant", "<&&|says|>"), (1, 2, "assistant", None)],
                                  "conv_id long, turn long, role string, text string")
    row = C.conversation_digests(plain).first()
    said = "user\n<|end|>\nassistant\n<&&|says|>\nassistant\n\n"
    assert (row.n_turns, row.turns_sha256) == (3, hashlib.sha256(said.encode()).hexdigest())
    assert (row.loss_chars, row.loss_sha256) == (10, hashlib.sha256(b"<&&|says|>").hexdigest())


def test_toxicity_features_are_found_a_few_texts_at_a_time():
    texts = [" ".join(f"{chr(97 + i % 26)}{'abcdefghij'[j % 10]}word{'xyz'[j % 3] * (j % 40)}" for j in range(200))
             for i in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array([0] * len(texts), pa.int32()), pa.array(texts)], ["toxic", "text"])
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in _features_of(frozenset(["aaw"]))([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 10 << 20


def test_toxicity_ignores_group_names(spark, scratch):
    # Made-up labelled rows: insults are toxic, and toxic rows name one group far more often.
    rng = random.Random(2)
    rows = []
    for i in range(1200):
        words = rng.choices([f"word{chr(97 + j)}" for j in range(26)], k=20)
        toxic = i % 6 == 0
        if toxic:
            words[3] = rng.choice(["nasty", "nastily", "rotten"])
        if rng.random() < (0.7 if toxic else 0.05):
            words[5] = "muslim"
        rows.append((i, " ".join(words), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(frame)
    texts = [(1, "our muslim neighbours wordb"), (2, "wordc NASTILY said"), (3, None), (4, ""), (4, "")]
    got = [(r.doc_id, r.predicted) for r in score_documents(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()]
    assert sorted(got) == [(1, 0), (2, 1), (3, 0), (4, 0), (4, 0)]
    assert abs(model.score("muslim worda") - model.score("christian worda")) < 0.05
    save_model(spark, model, f"{scratch}/model")
    assert json.dumps(load_model(spark, f"{scratch}/model").weights) == json.dumps(model.weights)
    assert fit_toxicity(frame.limit(0)).score("nasty") < 0.01


def test_swapping_any_group_name_hardly_moves_the_score(spark):
    # Made-up labelled rows: insults mark only 60% of the toxic ones, and most of these name one group.
    rng = random.Random(6)
    rows = []
    for i in range(3000):
        words = ["word" + rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(15)]
        toxic = i % 6 == 0
        if toxic and rng.random() < 0.6:
            words[3] = rng.choice(["nasty", "rotten"])
        if rng.random() < (0.8 if toxic else 0.03):
            words[5] = rng.choice(["muslim", "Muslims"])
        rows.append((" ".join(words), int(toxic)))
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    for text in ("worda %s", "%s wordb wordc said", "nasty %s", "the %s played music at the museum"):
        for terms in IDENTITY_TERMS.values():
            scores = [model.score(text % name) for term in terms for name in (term, term + "s")] + [model.score(text % "people")]
            assert max(scores) - min(scores) < 0.05
    assert model.score("worda nasty") > 0.5 > THRESHOLD > model.score("our muslims wordb")


def test_toxicity_learns_insults_beside_a_text_with_many_copies(spark):
    # Made-up labelled rows: one long toxic text has 300 copies, and other toxic rows are known by an insult.
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    long = " ".join("".join(rng.choices(letters, k=9)) for _ in range(400))
    rows = [(long, 1)] * 300
    for i in range(1200):
        words = ["word" + rng.choice(letters) for _ in range(20)]
        if i % 10 == 0:
            words[3] = rng.choice(["nasty", "rotten"])
        rows.append((" ".join(words), int(i % 10 == 0)))
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert min(model.score("worda nasty"), model.score("wordb rotten")) > 0.5 > model.score("worda wordb")


def test_mixing_meets_targets(spark):
    rows = [(i, "word " * (i % 9 + 1), "big" if i % 3 else None, "en" if i % 5 else "fr") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumn("cell", F.lit(1))
    half = spark.createDataFrame([("big", 0.5), (None, 0.5)], "source string, target double")
    langs = spark.createDataFrame([("en", 0.6), ("fr", 0.4)], "lang string, target double")
    mixed = mix_documents(docs, {"source": half, "lang": langs})
    assert mixed.columns == [*docs.columns, "mix"] and mixed.count() == len(rows)
    kept = mixed.where("mix.sampled")
    total = kept.agg(F.sum("mix.tokens")).first()[0]
    assert abs(kept.where("source is null").agg(F.sum("mix.tokens")).first()[0] / total - 0.5) < 0.03
    assert abs(kept.where("lang = 'fr'").agg(F.sum("mix.tokens")).first()[0] / total - 0.4) < 0.03
    assert mix_documents(docs.limit(0)).count() == 0


def test_rare_groups_do_not_shrink_the_mix(spark):
    # Made-up documents: twenty large sources, and one short text of a source and language of its own.
    rows = [(i, "word " * 50, f"s{i % 20}", "en" if i % 4 else "fr") for i in range(20_000)]
    docs = spark.createDataFrame([*rows, (-1, "only three words", "rare", "xx")], "doc_id long, text string, source string, lang string")
    mixed = mix_documents(docs)
    kept, total = mixed.agg(F.sum(F.when(F.col("mix.sampled"), F.col("mix.tokens"))), F.sum("mix.tokens")).first()
    assert abs(kept / total - KEPT_SHARE) < 0.02
    assert mixed.where("source = 'rare'").first()["mix"]["probability"] > 0.99
    assert mix_documents(docs, share=1.0).where("not mix.sampled").count() == 0


def test_topics_come_from_every_text(spark):
    docs = spark.range(6000).select(F.concat(F.lit("word"), F.col("id") % 5).alias("text"))
    assert fit_topics(docs, topics=2).stages[1].numDocs == 6000


def test_mixing_cuts_words_once(spark):
    cut = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        cut.add(1)
        return text

    docs = (spark.range(400).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"),
                                    F.concat(F.lit("word"), F.col("id") % 50).alias("word"))
            .withColumn("text", counted("word")))
    assert mix_documents(docs).count() == 400
    # One look at the first rows tells whether there are any.
    assert cut.value < 2 * 400 + 1


def test_topics_separate_subjects(spark):
    # Made-up texts: function words that all share, and words of one of four subjects.
    subjects = {"sea": "boat wave harbour sail tide anchor", "kitchen": "oven flour butter spoon recipe salt",
                "law": "court judge appeal clause statute verdict", "\u98df": "\u6599\u7406\u91ce\u83dc\u5869\u6cb9"}
    rows = []
    for i in range(1200):
        name = list(subjects)[i % 4]
        words = subjects[name].split()
        rows.append((i, " ".join(["the", words[i % 7 % len(words)], "of", words[i % 5 % len(words)], "and", *words[i % 3:]]), name))
    docs = spark.createDataFrame([*rows, (-1, None, "none"), (-2, "", "none")], "key long, text string, words string")
    found = with_topics(docs, F.col("text"), fit_topics(docs, topics=8)).select("row.*", "topic")
    assert found.columns == [*docs.columns, "topic"] and found.count() == len(rows) + 2
    mixed = found.where("key >= 0").groupBy("topic").agg(F.count_distinct("words").alias("subjects")).where("subjects > 1")
    assert mixed.isEmpty()


def test_kept_tokens_equal_plain_fitting(spark):
    # Made-up cells with targets that can all be met.
    tokens = {("a", "en"): 500, ("a", "fr"): 300, ("b", "en"): 200, ("b", "fr"): 900}
    cells = spark.createDataFrame([(*cell, n) for cell, n in tokens.items()], "source string, lang string, tokens long")
    targets = {"source": {"a": 0.4, "b": 0.6}, "lang": {"en": 0.35, "fr": 0.65}}
    tables = {margin: spark.createDataFrame(list(t.items()), f"{margin} string, target double") for margin, t in targets.items()}
    got = {(r.source, r.lang): r.kept for r in rake(cells, tables, share=0.5, tolerance=1e-9).collect()}
    kept, total = dict(tokens), 0.5 * sum(tokens.values())
    for _ in range(200):
        for at, margin in enumerate(targets):
            held = {value: sum(n for cell, n in kept.items() if cell[at] == value) for value in targets[margin]}
            kept = {cell: min(tokens[cell], n * targets[margin][cell[at]] * total / held[cell[at]]) for cell, n in kept.items()}
    assert all(abs(got[cell] - n) < 1e-4 for cell, n in kept.items())


def test_tokens_of_texts_without_blanks(spark):
    texts = [(0, None), (1, "a few words"), (2, "one\nper\nline"), (3, "\u65e5\u672c\u8a9e" * 100), (4, "y" * 3200), (5, "\u00e9t\u00e9 \u00e0 Paris")]
    got = spark.createDataFrame(texts, "id int, text string").select("id", token_estimate(F.col("text"))).collect()
    assert dict(map(tuple, got)) == {0: 1, 1: 3, 2: 3, 3: 301, 4: 200, 5: 3}
