"""How far the sources of a language differ in their words, and which words set a source apart.

Term counts of a language lie in segment trees: one per source over the same
term ids, cut into ranges that tasks own.  Trees are hash-consed: subtrees with
equal counts are one node, whichever source or position they belong to.  Two
trees are compared by walking them together, level by level; a pair of nodes
that comes up again only adds to its weight, so each is priced once.

A term's share is smoothed and scaled to whole numbers, so sums are exact and
don't depend on the order of the work.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.config import new_run_dir

LEAST_DOCS, TOP_TERMS = 30, 50
SCALE, SMOOTHING = 1_000_000_000, 5
# Counts (terms x sources) in one range of term ids, and different terms that a scan task counts before it hands them on.
RANGE_CELLS, HELD_TERMS = 1 << 15, 1 << 18

COUNTS_SCHEMA = "lang string, source string, term string, n long, docs long"
RESULT_SCHEMA = "lang string, source string, part string, item string, value long"

_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower()


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; one row without a term for each group."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, docs) in counts.items():
            terms = [None, *occurrences]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array([0, *occurrences.values()], pa.int64()), pa.array([0, *map(docs.get, occurrences)], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        counts.clear()

    for batch in batches:
        for text, lang, source in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(),
                                      batch.column(2).to_pylist(), strict=True):
            words = text.translate(_LETTERS).split()
            occurrences, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            occurrences.update(words)
            docs.update(set(words))
        if sum(len(occurrences) for occurrences, _ in counts.values()) >= HELD_TERMS:
            yield from flush()
    yield from flush()


def scaled_share(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """Smoothed share of each count in its total, in billionths; whole-number arithmetic of any size."""
    if counts.max(initial=0) >= (1 << 63) // SCALE - SMOOTHING:
        counts = counts.astype(object)
    return (1 + SCALE * (counts + SMOOTHING) // np.maximum(totals, 1)).astype(np.int64)


class CountTrees:
    """Segment trees over the columns of a count matrix, one per row, that share all equal subtrees."""

    def __init__(self, counts: np.ndarray):
        rows, width = counts.shape
        # A leaf beyond the last term gets a count whose share is the same in all sources, so it costs nothing.
        padded = np.full((rows, 1 << max(0, width - 1).bit_length()), -SMOOTHING, np.int64)
        padded[:, :width] = counts
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        known = len(self.leaves)
        while nodes.shape[1] > 1:
            pairs, parents = np.unique(nodes[:, ::2] * known + nodes[:, 1::2], return_inverse=True)
            self.levels.append((pairs // known, pairs % known))
            nodes, known = parents.reshape(rows, -1), len(pairs)
        self.roots = nodes[:, 0]

    def distances(self, row: int, others: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Sum over all terms of the difference in share between ``row`` and each of ``others``."""
        other, own, theirs = np.arange(len(others)), np.full(len(others), self.roots[row]), self.roots[others]
        weight = np.ones(len(others), np.int64)
        for left, right in reversed(self.levels):
            size = max(int(left.max()), int(right.max())) + 1
            other, weight = np.tile(other, 2), np.tile(weight, 2)
            own, theirs = np.concatenate([left[own], right[own]]), np.concatenate([left[theirs], right[theirs]])
            pairs, place = np.unique((other * size + own) * size + theirs, return_inverse=True)
            merged = np.zeros(len(pairs), np.int64)
            np.add.at(merged, place, weight)
            other, own, theirs, weight = pairs // size // size, pairs // size % size, pairs % size, merged
        cost = np.abs(scaled_share(self.leaves[own], totals[row])
                      - scaled_share(self.leaves[theirs], totals[others][other])) * weight
        found = np.zeros(len(others), np.int64)
        np.add.at(found, other, cost)
        return found

    def used_leaves(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Term positions that ``row`` counts at all, and their counts; subtrees without any are skipped."""
        empty = self.leaves <= 0
        skipped = [empty]
        for left, right in self.levels:
            skipped.append(skipped[-1][left] & skipped[-1][right])
        at, nodes = np.zeros(1, np.int64), self.roots[row:row + 1]
        for (left, right), blank in zip(reversed(self.levels), reversed(skipped[:-1]), strict=True):
            at, nodes = np.concatenate([2 * at, 2 * at + 1]), np.concatenate([left[nodes], right[nodes]])
            at, nodes = at[~blank[nodes]], nodes[~blank[nodes]]
        counts = self.leaves[nodes]
        return at[counts > 0], counts[counts > 0]


def _compare_range(top_terms: int):
    def compare(rows: pa.Table) -> pa.Table:
        """All pairs of sources, and each source against its language, over one range of terms."""
        sources = rows.filter(pa.compute.is_null(rows["term"])).sort_by("source")
        names, totals = sources["source"].to_pylist(), sources["total"].to_numpy()
        used = rows.filter(pa.compute.is_valid(rows["term"]))
        terms, column = np.unique(used["term"].cast(pa.binary()).to_numpy(zero_copy_only=False), return_inverse=True)
        place = {name: i for i, name in enumerate(names)}
        counts = np.zeros((len(names) + 1, len(terms)), np.int64)
        counts[[place[name] for name in used["source"].to_pylist()], column] = used["n"].to_numpy()
        counts[-1] = counts.sum(axis=0)
        lang, lang_total = rows["lang"][0].as_py(), sources["lang_total"][0].as_py()

        trees = CountTrees(counts)
        found: list[tuple[str, str, str, int]] = []
        for row, name in enumerate(names):
            others = np.arange(row + 1, len(names))
            for other, value in zip(others.tolist(), trees.distances(row, others, totals).tolist(), strict=True):
                found += [(name, "pair", names[other], value), (names[other], "pair", name, value)]
            at, own = trees.used_leaves(row)
            lead = scaled_share(own, totals[row]) - scaled_share(counts[-1][at], lang_total)
            order = np.lexsort([at, -lead])[:top_terms]
            found += [(name, "term", terms[at[i]].decode(), int(lead[i])) for i in order if lead[i] > 0]
        columns = list(zip(*found, strict=True)) or [[], [], [], []]
        return pa.table([pa.array([lang] * len(found), pa.string()), *(pa.array(values, pa.string()) for values in columns[:3]),
                         pa.array(columns[3], pa.int64())], ["lang", "source", "part", "item", "value"])

    return compare


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS,
                      range_cells: int = RANGE_CELLS) -> DataFrame:
    """Distances between the sources of each language, and the terms each source overuses.

    Terms are runs of letters (a-z and everything beyond ASCII, A-Z
    lower-cased) that at least ``least_docs`` documents of their language
    contain.  Returns ``lang, source, part, item, value, rank``: for part
    ``pair`` every other source of the language with the summed difference in
    term shares, for part ``term`` the ``top_terms`` terms whose share exceeds
    the language's most.  Null texts, languages and sources count as empty
    strings.  Repeated rows count each; ties go by the bytes of ``item``; a
    language with one source and no leading term has no rows.

    A range of terms has at least as many terms as its language has sources,
    so it never returns more pairs than it has counts.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "divergence")
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    (texts.mapInArrow(_count_terms, COUNTS_SCHEMA).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
     .write.parquet(f"{run}/counts"))
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{run}/counts")
    kept = (counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("lang_docs"))
            .where(F.col("lang_docs") >= least_docs).select("lang", "term"))
    counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n").write.parquet(f"{run}/kept")
    used = spark.read.schema("lang string, source string, term string, n long").parquet(f"{run}/kept")

    sizes = used.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_n"))
    groups = (counts.where("term is null").select("lang", "source")
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
              .join(sizes, "lang", "left").na.fill(0)
              .withColumn("sources", F.count("*").over(Window.partitionBy("lang")))
              .withColumn("ranges", F.ceil(F.col("terms") * F.col("sources") / F.greatest(F.lit(range_cells), F.col("sources") ** 2))))
    smoothed = SMOOTHING * F.col("terms")
    heads = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"),
                          (F.col("n") + smoothed).alias("total"), (F.col("lang_n") + smoothed).alias("lang_total"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("ranges", F.lit(1)) - 1)).alias("range"))
    ranges = groups.groupBy("lang").agg(F.first("ranges").alias("ranges"))
    cells = (used.join(F.broadcast(ranges), "lang")
             .select("lang", "source", "term", "n", F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("lang_total"),
                     F.pmod(F.xxhash64("term"), F.col("ranges")).alias("range")))
    found = heads.unionByName(cells).groupBy("lang", "range").applyInArrow(_compare_range(top_terms), RESULT_SCHEMA)
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top_terms)))
