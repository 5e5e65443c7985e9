"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest pivots, a few reference points taken
from the data.  Similar vectors have most of these in common, so the index
keeps a list for every combination of three pivots and files each vector
under all combinations of its own nearest ones: whoever shares three pivots
meets in a list.  Every list is compared there with exact cosines in double
precision.  A long list is cut into blocks whose pairs go to different tasks.
Equal vectors are indexed once, with the number of their copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.config import new_run_dir
from mailsift.llm.components import connected_components

COSINE = 0.95
# At a cosine of 0.95 the seven nearest of 128 pivots have three in common in over 99 of 100 pairs.
PIVOTS, NEAREST, SHARED = 128, 7, 3
# Vectors looked at to choose pivots, and how alike two pivots may be.
SAMPLE, PIVOT_COSINE = 2048, 0.7
# Vectors of a list that are compared with each other at once.
BLOCK = 1024

POSTING_SCHEMA = "list long, class_id long, copies long, vector array<float>, nearest array<short>"
FOUND_SCHEMA = "class_id long, other long, links long"

_COMBINATIONS = np.array(list(combinations(range(NEAREST), SHARED)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    scale = np.abs(vectors).max(1, keepdims=True)
    vectors = vectors / scale
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(sample: list[list[float]], width: int) -> np.ndarray:
    """Pivots for vectors of ``width``: sampled ones that are not alike, then random directions."""
    pivots = np.zeros((0, width))
    own = [v for v in sample if len(v) == width]
    for vector in _unit(np.array(own)) if own else []:
        if len(pivots) < PIVOTS and (pivots @ vector < PIVOT_COSINE).all():
            pivots = np.vstack([pivots, vector])
    missing = PIVOTS - len(pivots)
    return np.vstack([pivots, _unit(np.random.Generator(np.random.PCG64(width)).normal(size=(missing, width)))
                      if missing else np.zeros((0, width))])


def _file_under_pivots(sample: list[list[float]]):
    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots: dict[int, np.ndarray] = {}
        for batch in batches:
            ids, copies = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            rows = batch.column(2).to_pylist()
            widths = np.array([len(row) for row in rows])
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                if width not in pivots:
                    pivots[width] = choose_pivots(sample, int(width))
                vectors = np.array([rows[i] for i in at], np.float32)
                nearest = np.sort(np.argsort(-(_unit(vectors) @ pivots[width].T), axis=1, kind="stable")[:, :NEAREST], 1)
                lists = int(width) * np.ones((len(at), len(_COMBINATIONS)), np.int64)
                for place in range(SHARED):
                    lists = lists * PIVOTS + nearest[:, _COMBINATIONS[:, place]]
                order = np.repeat(np.arange(len(at)), len(_COMBINATIONS))
                for part in np.array_split(np.arange(len(order)), max(1, len(order) // 20_000)):
                    own = order[part]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lists.ravel()[part]), pa.array(ids[at][own]), pa.array(copies[at][own]),
                         _arrays(vectors[own]), _arrays(nearest[own].astype(np.int16))],
                        ["list", "class_id", "copies", "vector", "nearest"])

    return file


def _arrays(matrix: np.ndarray) -> pa.ListArray:
    ends = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def _compare_lists(cosine: float):
    """Counts of links and a few connecting links from runs of rows with the same list and blocks."""

    def linked(run: pa.Table) -> tuple[np.ndarray, ...]:
        ids, copies, blocks = (run[c].to_numpy() for c in ("class_id", "copies", "block"))
        vectors = _unit(np.array(run["vector"].to_pylist(), np.float32))
        nearest = np.array(run["nearest"].to_pylist())
        left, right = run["left"][0].as_py(), run["right"][0].as_py()
        rows, columns = np.flatnonzero(blocks == left), np.flatnonzero(blocks == right)
        a, b = np.nonzero(vectors[rows] @ vectors[columns].T >= cosine)
        a, b = rows[a], columns[b]
        once = a < b if left == right else a != b
        a, b = a[once], b[once]
        # Two vectors may meet in several lists; the one of their first shared pivots counts.
        pivots = [run["list"][0].as_py() // PIVOTS ** p % PIVOTS for p in range(SHARED)]
        first = np.zeros(len(a), bool)
        for part in np.array_split(np.arange(len(a)), len(a) // 50_000 + 1):
            common = (nearest[a[part]][:, :, None] == nearest[b[part]][:, None, :]).any(2)
            earlier = (common & (nearest[a[part]] <= max(pivots))).sum(1)
            first[part] = earlier == SHARED
        a, b = a[first], b[first]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        labels = np.arange(len(ids))
        while len(a) and (labels[a] != labels[b]).any():
            low = np.minimum(labels[a], labels[b])
            np.minimum.at(labels, a, low)
            np.minimum.at(labels, b, low)
        found = np.flatnonzero(links)
        return ids[found], ids[labels[found]], links[found].astype(np.int64)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*held, batch])
            keys = np.stack([table[c].to_numpy() for c in ("list", "left", "right")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1)]
            yield from pack(table, cuts)
            held = table.slice(cuts[-1]).combine_chunks().to_batches()
        if held:
            table = pa.Table.from_batches(held)
            yield from pack(table, [0, len(table)])

    def pack(table: pa.Table, cuts: list[int]) -> Iterator[pa.RecordBatch]:
        found = [linked(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1]
        found = [f for f in found if len(f[0])]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                             ["class_id", "other", "links"])

    return compare


def near_duplicate_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           cosine: float = COSINE) -> DataFrame:
    """Links and groups of every vector of ``table``.

    Vectors are linked when their cosine is at least ``cosine``.  Returns
    ``vec_id, n_links, component_id, kept``; a group is everything reachable by
    links, and its smallest id stays.  Vectors that are null, empty or zero or
    hold null or non-finite components link with nothing, nor do vectors of
    different length.  Repeated rows count as vectors of their own; a row
    without an id has links but never stays.  Other columns are ignored.
    """
    spark = table.sparkSession
    run = new_run_dir(spark, "vector-dedup")
    vector = F.col(vector_column).cast("array<float>")
    usable = F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                                                        & (F.abs(x) < float("inf")))
                        & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"), F.when(usable, vector).alias("vector"))
    (rows.where("vector is not null").groupBy("vector")
     .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")).where("class_id is not null")
     .write.parquet(f"{run}/classes"))
    classes = (spark.read.schema("vector array<float>, class_id long, copies long").parquet(f"{run}/classes")
               .select("class_id", "copies", "vector"))

    sample = [row["vector"] for row in classes.orderBy(F.xxhash64("class_id")).limit(SAMPLE).collect()]
    classes.mapInArrow(_file_under_pivots(sample), POSTING_SCHEMA).write.parquet(f"{run}/postings")
    postings = spark.read.schema(POSTING_SCHEMA).parquet(f"{run}/postings")
    lengths = (postings.groupBy("list").count().where("count > 1")
               .select("list", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    placed = (postings.join(lengths, "list")
              .withColumn("block", F.pmod(F.xxhash64("class_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("list", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                      "block", "class_id", "copies", "vector", "nearest"))
    (placed.repartition("list", "left", "right").sortWithinPartitions("list", "left", "right")
     .mapInArrow(_compare_lists(cosine), FOUND_SCHEMA).write.parquet(f"{run}/links"))
    found = spark.read.schema(FOUND_SCHEMA).parquet(f"{run}/links")

    named = (classes.join(found.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left")
             .join(connected_components(found, "class_id", "other").withColumnRenamed("id", "class_id"),
                   "class_id", "left")
             .select(F.col("vector").alias("same"), F.coalesce("component", "class_id").alias("group"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (rows.join(named, rows["vector"] == named["same"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("group", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
