"""Near-duplicate documents by word shingles.

1. Every document's shingle set is sketched.  A round throws all shingles at
   random into the sketch's bins and keeps the smallest value in each; rounds
   go on until every bin is filled, and in the last ones each bin gets every
   shingle, so all coordinates fill however small the set is.  Equal sets form
   one class and go on as one document.
2. Bands of coordinates become bucket keys.  Classes that share a bucket are
   joined into candidate clusters, star by star, without listing their pairs.
3. Each cluster is compared exactly, on the full shingle sets, through an
   inverted index.  A large cluster is cut into blocks, and pairs of blocks go
   to different tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.config import new_run_dir
from mailsift.llm.components import connected_components
from mailsift.llm.shingles import WORDS, mix, shingle_hashes

PERCENT = 75
# Two sets of similarity 0.75 miss each other in all 48 bands of 6 with a chance below 0.0001.
BANDS, BAND_ROWS = 48, 6
# Shingles that one task holds of each of the two blocks it compares.
BLOCK_SHINGLES = 1_000_000

SIGNATURE_SCHEMA = "doc_id long, set_key binary, n_shingles long, buckets array<long>"

_ROUND_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 2 * BANDS * BAND_ROWS, dtype=np.uint64)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def similarity_sketch(hashes: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """``size`` coordinates, each equal for two sets with a chance of their Jaccard similarity.

    A coordinate holds the round that filled its bin and the smallest value
    of that round.  Small sets take several rounds at once.
    """
    sketch = np.full(size, _EMPTY)
    done = 0
    while done < 2 * size and (sketch == _EMPTY).any():
        rounds = np.arange(done, min(2 * size, done + 1 + 2 * size // len(hashes)), dtype=np.uint64)
        mixed = mix(hashes[None, :] ^ _ROUND_SEEDS[rounds.astype(np.int64), None])
        bins = ((mixed >> _HALF) * np.uint64(size)) >> _HALF
        own = rounds >= size
        bins[own] = (rounds[own] - np.uint64(size))[:, None]
        np.minimum.at(sketch, bins.astype(np.int64).ravel(), ((rounds[:, None] << _HALF) | (mixed & _LOW)).ravel())
        done += len(rounds)
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One bucket key for each band of coordinates."""
    rows = sketch.reshape(BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return keys.view(np.int64)


def _signatures(words: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, buckets = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                hashes = shingle_hashes(text or b"", words)
                keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                sizes.append(len(hashes))
                buckets.append(band_keys(similarity_sketch(hashes)) if len(hashes) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(buckets, pa.list_(pa.int64()))], ["doc_id", "set_key", "n_shingles", "buckets"])

    return sign


def _linked_in_blocks(percent: int, words: int):
    """Links between the left and right block of a cluster, as a few that connect the same documents."""

    def compare(table: pa.Table) -> pa.Table:
        ids = table["class_id"].to_numpy()
        blocks = table["block"].to_numpy()
        sets = [shingle_hashes(text, words) for text in table["text"].cast(pa.binary()).to_pylist()]
        sizes = np.array([len(s) for s in sets])
        left, right = table["left"][0].as_py(), table["right"][0].as_py()
        members = np.flatnonzero(blocks == right)
        shingles = np.concatenate([sets[i] for i in members] or [np.zeros(0, np.uint64)])
        holders = np.repeat(members, sizes[members])
        order = np.argsort(shingles, kind="stable")
        shingles, holders = shingles[order], holders[order]
        labels = np.arange(len(ids))
        for i in np.flatnonzero(blocks == left):
            first = np.searchsorted(shingles, sets[i], "left")
            counts = np.searchsorted(shingles, sets[i], "right") - first
            at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(holders[at], minlength=len(ids))
            linked = np.flatnonzero((shared > 0) & (100 * shared >= percent * (sizes[i] + sizes - shared)))
            found = np.unique(labels[np.append(linked, i)])
            if len(found) > 1:
                labels[np.isin(labels, found)] = found[0]
        other = labels != np.arange(len(ids))
        return pa.table({"a": ids[other], "b": ids[labels[other]]})

    return compare


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Two documents are linked when their shingle sets share at least
    ``percent`` in a hundred of their union; the bands are made for 75 or
    more.  A group is everything reachable by links, named by its smallest id,
    and that document stays.  Returns ``doc_id, n_shingles, component_id,
    kept``.  Null, empty and blank texts have no shingles and link with
    nothing.  Rows that repeat an id share its group; a row without an id
    takes the group of its text and never stays.  Other columns are ignored.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near-dedup")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    texts.mapInArrow(_signatures(words), SIGNATURE_SCHEMA).write.parquet(f"{run}/signatures")
    signatures = spark.read.schema(SIGNATURE_SCHEMA).parquet(f"{run}/signatures")

    known = signatures.where("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("set_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    firsts = known.join(classes, [known["doc_id"] == classes["class_id"],
                                  known["set_key"] == classes["set_key"]], "left_semi").dropDuplicates(["doc_id"])
    rows = firsts.select(F.col("doc_id").alias("class_id"), "n_shingles", F.explode("buckets").alias("bucket"))
    shared = (rows.groupBy("bucket").agg(F.min("class_id").alias("hub"), F.max("class_id").alias("top"))
              .where("hub != top").select("bucket", "hub"))
    clusters = connected_components(rows.join(shared, "bucket").select("class_id", "hub"), "class_id", "hub")

    members = (clusters.unionByName(clusters.select(F.col("component").alias("id"), "component").distinct())
               .withColumnsRenamed({"id": "class_id", "component": "cluster"})
               .join(known.select(F.col("doc_id").alias("class_id"), "n_shingles").dropDuplicates(["class_id"]),
                     "class_id"))
    widths = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = (members.join(widths, "cluster")
              .select("class_id", "cluster", "blocks", F.pmod(F.xxhash64("class_id"), "blocks").cast("int").alias("block")))
    compared = (texts.join(placed, texts["doc_id"] == placed["class_id"]).dropDuplicates(["class_id"])
                .select("class_id", "text", "cluster", "block",
                        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
                .select("class_id", "text", "cluster", "block", F.least("block", "other").alias("left"),
                        F.greatest("block", "other").alias("right")))
    links = compared.groupBy("cluster", "left", "right").applyInArrow(
        _linked_in_blocks(percent, words), "a long, b long")
    groups = connected_components(links)

    named = (classes.join(groups, classes["class_id"] == groups["id"], "left")
             .select("set_key", F.coalesce("component", "class_id").alias("component_id"), "copies", "component")
             .where("copies > 1 or component is not null").select("set_key", "component_id"))
    return (signatures.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
