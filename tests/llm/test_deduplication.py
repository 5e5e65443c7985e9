"""Exact, near and vector deduplication against brute force on small tables with odd rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from mailsift.llm.components import connected_components
from mailsift.llm.exact_dedup import build_directory, exact_duplicates
from mailsift.llm.near_dedup import near_duplicates, similarity_sketch
from mailsift.llm.shingles import shingle_hashes
from mailsift.llm.vector_dedup import near_duplicate_vectors

# Extra columns carry names that the operators use themselves.
DOCS = "doc_id long, text string, kept string, component_id string, key string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in texts], DOCS)


def _texts():
    """Made-up word salad: near copies with growing edits, repeated texts, short and odd ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", "A b c d  e", "É é", "é É"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([8, 60, 300]))
        for edits in (0, 0, 1, 2, 4, 8, 16):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts.append(" ".join(rng.choices(words, k=50_000)))
    return list(enumerate(texts))


def _components(ids, links):
    label = {i: i for i in ids}
    while True:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not changed:
            return label


@pytest.mark.parametrize("bucket_keys", [1, 2048])
def test_exact_duplicates(spark, bucket_keys):
    texts = _texts()
    groups = {}
    for i, text in texts:
        groups.setdefault((text or "").encode().lower(), []).append(i)
    want = {(i, max(own), len(own), i == max(own), hashlib.sha256(body).hexdigest())
            for body, own in groups.items() for i in own}
    assert {tuple(r) for r in exact_duplicates(_docs(spark, texts), bucket_keys=bucket_keys).collect()} == want


def test_exact_duplicates_of_odd_tables(spark):
    assert exact_duplicates(_docs(spark, [])).count() == 0
    rows = exact_duplicates(_docs(spark, [(None, "a"), (5, "a"), (5, "a"), (None, "b")])).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows), key=str) == sorted(
        [(None, 5, 3, False), (5, 5, 3, True), (5, 5, 3, True), (None, None, 1, False)], key=str)


def test_directory_doubles_until_no_bucket_is_overfull():
    cells = {0b0000: 3, 0b0001: 3, 0b0111: 1, 0b1000: 2}
    directory = build_directory(cells, capacity=3, max_depth=4)
    assert len(directory) == 16
    assert directory[0] != directory[1] and len(set(directory[8:])) == 1 and directory[2] == directory[3]
    assert build_directory({}, 3, 4).tolist() == [0]


def test_near_duplicates_match_brute_force(spark):
    texts = _texts()
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = _components(sets, links)
    got = {tuple(r) for r in near_duplicates(_docs(spark, texts)).collect()}
    assert got == {(i, len(sets[i]), label[i], label[i] == i) for i in sets}
    assert near_duplicates(_docs(spark, [])).count() == 0


def test_sketches_fill_and_estimate_similarity():
    a = shingle_hashes(" ".join(f"a{i}" for i in range(1000)).encode())
    both = [np.concatenate([a[:600], a[700:]]), a[:800]]
    share = len(np.intersect1d(*both)) / len(np.union1d(*both))
    same = np.mean(similarity_sketch(both[0]) == similarity_sketch(both[1]))
    assert abs(same - share) < 0.12
    assert (similarity_sketch(a[:1]) != np.uint64(0xFFFFFFFFFFFFFFFF)).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}}


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 32))
    vectors = [list(map(float, v + rng.normal(size=32) * s)) for v in base for s in (0, 0.05, 0.1, 0.2, 0.3)]
    vectors += [vectors[0]] * 5 + [[2 * x for x in vectors[0]]]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None, 1.0], [float("inf"), 1.0], [1.0, 0.0], [1.0, 0.1]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    n = len(vectors)
    links = {(a, b) for a, b in zip(*np.nonzero(x @ x.T >= 0.95), strict=True) if a < b} | {(n + 6, n + 7)}
    got = {r.vec_id: r for r in near_duplicate_vectors(table.withColumn("list", F.lit("x"))).collect()}
    assert len(got) == n + len(odd)
    assert 0.98 * 2 * len(links) <= sum(r.n_links for r in got.values()) <= 2 * len(links)
    label = _components(range(n + len(odd)), links)
    assert np.mean([got[i].component_id == label[i] for i in got]) >= 0.98
    assert all(got[n + i].n_links == 0 and got[n + i].kept for i in range(6))
    assert near_duplicate_vectors(table.limit(0)).count() == 0
