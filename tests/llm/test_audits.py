"""Benchmark leaks, source divergence and filter interaction against brute force on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from mailsift.llm.decontamination import find_leaks, leak_summary, remove_leaks
from mailsift.llm.divergence import scaled_share, source_divergence
from mailsift.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _leaks(text, items, length, coverage):
    """Leaked word positions and item ids, by comparing every window with every position."""
    words, hit, found = WORD.findall(_lower(text)), set(), set()
    for item, body in items:
        own = WORD.findall(_lower(body))
        window = min(length, max(1, math.ceil(coverage * len(own))))
        for i in range(len(own) - window + 1) if own else []:
            for j in range(len(words) - window + 1):
                if words[j:j + window] == own[i:i + window]:
                    hit |= set(range(j, j + window))
                    found.add("" if item is None else str(item))
    return words, hit, sorted(found)


def _benchmark():
    """Made-up texts over few words, so that windows overlap, nest and repeat."""
    rng = random.Random(5)
    words = ["a", "B", "c1", "é", "É", "dd", "ß"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 4, 9, 30])))) for i in range(3, 12)]
    items += [(3, "x y z x y z"), (None, "q r s t"), (20, None), (21, " .,"), (5, items[0][1])]
    texts = [" , ".join(rng.choices([*words, "zz"], k=k)) for k in (0, 1, 5, 40, 200, 200)]
    texts += [None, "", "...", "x-y-z x", "Q r S\tt!", items[4][1], items[4][1], "no match " * 2000 + items[4][1]]
    return items, list(enumerate(texts))


@pytest.mark.parametrize("length,coverage,block_words", [(10, 1.0, 200_000), (4, 1.0, 7), (6, 0.5, 200_000), (3, 0.3, 20)])
def test_leaks_match_every_window(spark, length, coverage, block_words):
    items, texts = _benchmark()
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts], "doc_id long, text string, items string, leaks int")
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = find_leaks(docs, table, length=length, coverage=coverage, block_words=block_words).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, hit, found = _leaks(texts[row.doc_id][1], items, length, coverage)
        assert (row.leaks.n_words, row.leaks.n_hit, row.leaks["items"]) == (len(words), len(hit), found)
        assert {i for span in row.leaks.spans for i in range(span.start, span.end)} == hit


def test_leaks_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before, {item.title()}. After {item[:-7]}!"), (2, "Clean text."), (3, None), (4, "one two")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert dict(remove_leaks(docs, items).collect()) == {1: "Before, . After !", 2: "Clean text.", 3: None, 4: "one two"}
    summary = {row.doc_id: row for row in leak_summary(docs, items).collect()}
    assert (summary[1].n_hit, summary[1].n_items, summary[1].contaminated) == (21, 1, True)
    assert summary[1].items_sha256 == hashlib.sha256(b"1").hexdigest()
    assert leak_summary(docs.limit(0), items).count() == 0
    assert leak_summary(docs, items.limit(0)).where("contaminated or n_items > 0 or n_hit > 0").count() == 0


def _divergence(docs, least_docs, top):
    found = set()
    groups, spread = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))
        groups[lang or "", source or ""].update(words)
        spread[lang or ""].update(set(words))
    for lang in spread:
        kept = sorted(t for t, n in spread[lang].items() if n >= least_docs)
        own = {s: c for (l, s), c in groups.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        every = shares(sum(own.values(), Counter()))
        for source, counts in own.items():
            p = shares(counts)
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), other) for other, q in ((o, shares(own[o])) for o in own) if other != source]
            terms = [(p[t] - every[t], t) for t in kept if counts[t] and p[t] > every[t]]
            for part, ranked in (("pair", sorted(pairs, key=lambda x: (-x[0], x[1]))),
                                 ("term", sorted(terms, key=lambda x: (-x[0], x[1]))[:top])):
                found |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("range_cells", [1 << 18, 40])
def test_divergence_of_sources(spark, range_cells):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdefgé" for b in "xyzÄä"]
    docs = [(" ".join(rng.choices(words[i % 3:], weights=range(len(words) - i % 3, 0, -1), k=rng.choice([0, 3, 30]))) + " A1b,c",
             rng.choice(["en", "en", "de", None]), rng.choice(["web", "books", "", None, "é", "news"])) for i in range(300)]
    docs += [docs[0]] * 5 + [(None, "fr", "web"), ("rare words", "fr", "books"), ("alone", "it", "web"), ("w " * 50_000, "en", "long")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, source string, n int, term string")
    rows = [tuple(r) for r in source_divergence(table, least_docs=20, top_terms=7, range_cells=range_cells).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _divergence(docs, 20, 7)
    assert source_divergence(table.limit(0)).count() == 0


def test_shares_of_huge_counts_are_exact():
    import numpy as np
    counts = [0, 7, 10**13 + 1]
    assert scaled_share(np.array(counts), 3 * 10**13).tolist() == [1 + 10**9 * (n + 5) // (3 * 10**13) for n in counts]


def _audit(docs, labels):
    """Run the filters one after another in every order."""
    smallest = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))

    def fails(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {name for name, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and doc_id > smallest[text]}.items() if failed}

    parts = defaultdict(list)
    for doc_id, text, source in docs:
        parts[source or ""].append((doc_id, fails(doc_id, text or "")))
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, toxic in labels if toxic == 1}
    found = {}
    for part, rows in parts.items():
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [i for i, failed in left if name in failed]
                left = [row for row in left if name not in row[1]]
                failing = [failed for _, failed in rows if name in failed]
                total[name] += len(gone)
                found[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(f == {name} for f in failing),
                                            sum(i in good for i in gone), sum(i in toxic for i in gone)]
        for (own, order, step), figures in found.items():
            if own == part:
                figures.append(total[order[step - 1]])
    return {(*key, *figures) for key, figures in found.items()}


def test_filter_audit_runs_every_order(spark):
    rng = random.Random(2)
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, long.upper(), long + " #", "a b " * 300, "A b c\x1cd $ " * 200, "short", "", None, "Ünï CODE", "x " * 60_000]
    docs = [(i, rng.choice(texts), rng.choice(["web", None, "", "é"])) for i in range(120)]
    docs += [(None, long, "web"), (None, "only without id", "web"), (3, docs[3][1], "web"), (119, docs[119][1], "é")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 200, 2)] + [(4, 1, 1)]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, part string, docs int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").withColumn("text", F.lit("y"))
    rows = [tuple(r) for r in audit_filters(table, marks).collect()]
    assert len(rows) == 3 * 600 and set(rows) == _audit(docs, labels)
    assert audit_filters(table.limit(0), marks).count() == 0
