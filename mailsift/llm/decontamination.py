"""Benchmark passages in training documents, found with a generalised suffix automaton.

The automaton holds every run of consecutive words of the test items.  A
document's words stream through it once; after each word it knows the longest
run ending there that some item contains, so an item's window is recognised as
soon as its last word arrives.  Words that no item uses restart the match, and
stretches of known words shorter than the shortest window are skipped.

An item's window is ``length`` consecutive words, or fewer if these already
cover the share ``coverage`` of the item.  Document words inside any occurrence
of a window are leaked.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.config import new_run_dir

LENGTH, COVERAGE = 10, 1.0
# Item words in one automaton (about 100 MB), and automata that a Python worker holds at a time.
BLOCK_WORDS, BLOCKS_AT_ONCE = 200_000, 4

LEAKS = "struct<n_words:bigint,n_hit:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"
_LEAKS_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])

# Digits, a-z and everything beyond ASCII make words.
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def split_words(text: bytes | None) -> list[bytes]:
    """The words of UTF-8 ``text`` with A-Z lower-cased."""
    return (text or b"").translate(_SPACED).split()


class PassageAutomaton:
    """Suffix automaton of passages ``(item, window, words)`` that knows where each item's windows end."""

    def __init__(self, passages: Iterable[tuple[str, int, list[bytes]]]):
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        numbered = []
        for item, window, words in passages:
            ids = [self.vocabulary.setdefault(word, len(self.vocabulary)) for word in words]
            numbered.append((item, window, ids))
            last = 0
            for word in ids:
                last = self._extend(last, word)
        self.shortest = min((window for _, window, _ in numbered), default=0)
        self._mark_windows(numbered)

    def _extend(self, last: int, word: int) -> int:
        """The state of the passage so far plus ``word``, which every suffix now leads to."""
        known = self.next[last].get(word)
        if known is not None:
            return self._exactly(last, word, known)
        new, at = self._state(self.size[last] + 1, {}, 0), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._exactly(at, word, self.next[at][word])
        return new

    def _exactly(self, at: int, word: int, state: int) -> int:
        """``state``, split off from its longer runs if ``at`` plus ``word`` isn't its longest."""
        if self.size[state] == self.size[at] + 1:
            return state
        part = self._state(self.size[at] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = part
        while at >= 0 and self.next[at].get(word) == state:
            self.next[at][word] = part
            at = self.link[at]
        return part

    def _state(self, size: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """The longest known run that ends with ``word``, as state and length."""
        while word not in self.next[state]:
            if not state:
                return 0, 0
            state = self.link[state]
            matched = self.size[state]
        return self.next[state][word], matched + 1

    def _mark_windows(self, passages: list[tuple[str, int, list[int]]]) -> None:
        """Note for each state the windows that it ends, and the next shorter state that ends any."""
        found: dict[int, dict[int, set[str]]] = {}
        for item, window, words in passages:
            state = matched = 0
            for word in words:
                state, matched = self._step(state, matched, word)
                if matched >= window:
                    matched = window
                    while self.size[self.link[state]] >= window:
                        state = self.link[state]
                    found.setdefault(state, {}).setdefault(window, set()).add(item)
        self.windows = {state: sorted(ends.items()) for state, ends in found.items()}
        self.shorter = [0] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            link = self.link[state]
            self.shorter[state] = link if link in self.windows else self.shorter[link]

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges inside windows, overlapping and in order of their ends, and the items they come from."""
        ids = np.fromiter((self.vocabulary.get(word, -1) for word in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]])))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        ranges, found = [], set()
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            state = matched = 0
            for at, word in enumerate(ids[start:end].tolist(), start + 1):
                state, matched = self._step(state, matched, word)
                ending = state if state in self.windows else self.shorter[state]
                widest = 0
                while ending:
                    for window, _ in self.windows[ending]:
                        if window <= matched:
                            widest = max(widest, window)
                            found.add((ending, window))
                    ending = self.shorter[ending]
                if widest:
                    ranges.append((at - widest, at))
        return ranges, {item for state, window in found for item in dict(self.windows[state])[window]}


def _merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _automata(items: DataFrame, length: int, coverage: float, block_words: int) -> Iterator[PassageAutomaton]:
    """One automaton for every ``block_words`` item words; longer items are cut into overlapping passages."""
    held: list[tuple[str, int, list[bytes]]] = []
    size = 0
    for row in items.toLocalIterator():
        words = split_words(row["text"])
        if not words:
            continue
        window = min(length, max(1, math.ceil(coverage * len(words))))
        for first in range(0, len(words) - window + 1, block_words):
            passage = words[first:first + block_words + window - 1]
            if held and size + len(passage) > block_words:
                yield PassageAutomaton(held)
                held, size = [], 0
            held.append((row["item"], window, passage))
            size += len(passage)
    if held:
        yield PassageAutomaton(held)


def _search_column(automaton, text: Column, before: Column) -> Column:
    """What ``text`` leaks from one broadcast automaton, added to what was found before."""
    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for body, known in zip(texts.cast(pa.binary()).to_pylist(), earlier.to_pylist(), strict=True):
            words = split_words(body)
            ranges, found = automaton.value.search(words) if automaton else ([], set())
            if known:
                ranges += [(span["start"], span["end"]) for span in known["spans"]]
                found |= set(known["items"])
            spans = _merged(ranges)
            rows.append({"n_words": len(words), "n_hit": sum(end - start for start, end in spans),
                         "spans": [{"start": start, "end": end} for start, end in spans], "items": sorted(found)})
        return pa.array(rows, _LEAKS_ARROW)

    return leaks(text, before)


def find_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text", result: str = "leaks",
               length: int = LENGTH, coverage: float = COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with a column of what each text shares with the test ``items`` (``item_id, text``).

    The column holds ``n_words``, ``n_hit`` (leaked words), ``spans`` (leaked
    ranges of word positions, end exclusive) and ``items`` (sorted ids as text).
    Null and empty texts have no words; items without words match nothing; an
    item without an id is called ''; rows that repeat an item id are one item.
    A column of ``docs`` called like ``result`` is replaced.

    Items are searched in blocks of bounded size.  With more blocks than a
    worker can hold, results so far are written and read again in between.
    """
    spark = docs.sparkSession
    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                         F.col("text").cast("binary").alias("text"))
    text, found = F.col(text_column), F.lit(None).cast(LEAKS)
    blocks = 0
    for automaton in _automata(texts, length, coverage, block_words):
        if blocks and blocks % BLOCKS_AT_ONCE == 0:
            path = f"{new_run_dir(spark, 'leaks')}/docs"
            docs.withColumn(result, found).write.parquet(path)
            docs, found = spark.read.parquet(path), F.col(result)
        found = _search_column(spark.sparkContext.broadcast(automaton), text, found)
        blocks += 1
    return docs.withColumn(result, found if blocks else _search_column(None, text, found))


def remove_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text",
                 length: int = LENGTH, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` with every leaked range cut out of its text, from its first to its last word."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_without(text, own) if own else text
                         for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True)], pa.string())

    marked = find_leaks(docs, items, text_column, "_leaks", length, coverage)
    return marked.withColumn(text_column, cut(F.col(text_column), F.col("_leaks.spans"))).drop("_leaks")


def _without(text: str, spans: list[dict[str, int]]) -> str:
    words = [word.span() for word in _WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:words[span["start"]][0]])
        at = words[span["end"] - 1][1]
    return "".join(kept) + text[at:]


def leak_summary(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, how many are leaked, and a digest of the items they come from."""
    leaks = F.col("leaks")
    return (find_leaks(docs.select("doc_id", "text"), items)
            .select("doc_id", leaks.n_words.alias("n_words"), leaks.n_hit.alias("n_hit"),
                    F.size(leaks["items"]).cast("long").alias("n_items"),
                    F.sha2(F.array_join(leaks["items"], ","), 256).alias("items_sha256"),
                    (leaks.n_hit > 0).alias("contaminated")))
