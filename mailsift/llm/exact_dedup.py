"""Exact deduplication through an extendible-hash index on shared files.

Every text gets a 64-bit key.  A directory maps the leading key bits to
buckets: it starts with one bucket, splits each overfull one by its next bit,
and doubles when a bucket already uses all of the directory's bits.  A bucket
is a range of keys with a bounded number of different ones, owned by one task.

Texts travel once.  Each scan task first folds its own copies into one entry
per text, so a text that fills a third of the corpus costs an owner one entry
per scan task.  The owner reads its entries in key order, chains different
texts that share a key, compares their bytes, and writes the index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.config import new_run_dir

# A directory has at most this many bits, so it stays a few hundred kilobytes.
MAX_DEPTH = 16
# Different keys in a bucket before it splits.
BUCKET_KEYS = 2048
# Bytes of distinct text that a scan task folds before it hands entries on.
FOLD_BYTES = 32 << 20

SIGNATURE_SCHEMA = "doc_id long, key long, text_sha256 string"
ENTRY_SCHEMA = "bucket int, key long, text_sha256 string, body binary, keep_id long, group_size long"
INDEX_SCHEMA = "bucket int, key long, slot int, text_sha256 string, keep_id long, group_size long"


def _normalized(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes with A-Z lower-cased; null as empty."""
    return [(body or b"").lower() for body in column.cast(pa.binary()).to_pylist()]


def _signed_key(body: bytes) -> int:
    key = xxhash.xxh3_64_intdigest(body)
    return key - (1 << 64) if key >> 63 else key


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = _normalized(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(_signed_key, bodies), pa.int64()),
             pa.array([hashlib.sha256(body).hexdigest() for body in bodies], pa.string())],
            ["doc_id", "key", "text_sha256"])


def build_directory(cells: dict[int, int], capacity: int = BUCKET_KEYS, max_depth: int = MAX_DEPTH) -> np.ndarray:
    """Bucket number for each value of the leading key bits.

    ``cells`` counts different keys by their first ``max_depth`` bits.  The
    result has ``2 ** depth`` slots.  A bucket splits while it is overfull and
    bits are left; if it already tells all of the directory's bits apart, the
    directory doubles first.
    """
    counts = np.zeros(1 << max_depth, np.int64)
    for cell, n in cells.items():
        counts[cell] = n
    before = np.concatenate([[0], np.cumsum(counts)])
    directory, depth = np.zeros(1, np.int32), 0
    buckets = 1
    waiting = [(0, 0, 0)]
    while waiting:
        bucket, prefix, bits = waiting.pop()
        width = max_depth - bits
        held = before[(prefix + 1) << width] - before[prefix << width]
        if held <= capacity or bits == max_depth:
            continue
        if bits == depth:
            directory, depth = np.repeat(directory, 2), depth + 1
        upper = (2 * prefix + 1) << (depth - bits - 1)
        directory[upper:upper + (1 << (depth - bits - 1))] = buckets
        waiting += [(bucket, 2 * prefix, bits + 1), (buckets, 2 * prefix + 1, bits + 1)]
        buckets += 1
    return directory


def _fold_copies(directory: np.ndarray):
    """One entry per text and scan task: its bucket, bytes, largest id and number of copies."""
    shift = 64 - int(len(directory)).bit_length() + 1

    def flush(held: dict[bytes, list]) -> pa.RecordBatch:
        keys = [_signed_key(body) for body in held]
        buckets = [int(directory[(key & (1 << 64) - 1) >> shift]) for key in keys]
        return pa.RecordBatch.from_arrays(
            [pa.array(buckets, pa.int32()), pa.array(keys, pa.int64()),
             pa.array([hashlib.sha256(body).hexdigest() for body in held], pa.string()),
             pa.array(held, pa.binary()), pa.array([top for top, _ in held.values()], pa.int64()),
             pa.array([copies for _, copies in held.values()], pa.int64())],
            ["bucket", "key", "text_sha256", "body", "keep_id", "group_size"])

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, list] = {}
        size = 0
        for batch in batches:
            for doc_id, body in zip(batch.column(0).to_pylist(), _normalized(batch.column(1)), strict=True):
                entry = held.get(body)
                if entry is None:
                    held[body] = [doc_id, 1]
                    size += len(body)
                else:
                    entry[0] = _larger(entry[0], doc_id)
                    entry[1] += 1
                if size >= FOLD_BYTES:
                    yield flush(held)
                    held, size = {}, 0
        if held:
            yield flush(held)

    return fold


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None or (b is not None and b > a) else a


def _resolve_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge equal texts among entries in key order; different texts of a key get slots of their own."""
    key, chain = None, []

    def rows() -> list[tuple]:
        return [(bucket, key, slot, digest, keep, size) for slot, (bucket, digest, _, keep, size) in enumerate(chain)]

    def pack(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), kinds, strict=True)],
            ["bucket", "key", "slot", "text_sha256", "keep_id", "group_size"])

    for batch in batches:
        found: list[tuple] = []
        for bucket, own, digest, body, keep, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != key:
                found += rows()
                key, chain = own, []
            for entry in chain:
                if entry[2] == body:
                    entry[3:] = [_larger(entry[3], keep), entry[4] + size]
                    break
            else:
                chain.append([bucket, digest, body, keep, size])
        if found:
            yield pack(found)
    if chain:
        yield pack(rows())


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """The document that stays for each text, for every row of ``docs``.

    Texts are equal when their UTF-8 bytes are, after lower-casing A-Z; null
    counts as empty, and all empty texts are equal.  Of equal texts the row
    with the largest id stays.  Returns ``doc_id, keep_id, group_size, kept,
    text_sha256``.  Rows that repeat an id and its text count as copies and
    share its decision; a row without an id never stays (``kept`` is false).
    An empty table gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "exact-dedup")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    texts.mapInArrow(_signatures, SIGNATURE_SCHEMA).write.parquet(f"{run}/signatures")
    signatures = spark.read.schema(SIGNATURE_SCHEMA).parquet(f"{run}/signatures")
    cells = (signatures.groupBy("key").agg(F.count("*"))
             .groupBy(F.shiftrightunsigned("key", 64 - MAX_DEPTH).alias("cell")).count())
    directory = build_directory({row["cell"]: row["count"] for row in cells.collect()}, bucket_keys)

    (texts.mapInArrow(_fold_copies(directory), ENTRY_SCHEMA)
     .repartition("bucket").sortWithinPartitions("bucket", "key")
     .mapInArrow(_resolve_chains, INDEX_SCHEMA)
     .write.parquet(f"{run}/index"))
    copied = (spark.read.schema(INDEX_SCHEMA).parquet(f"{run}/index").where("group_size > 1")
              .select("key", "text_sha256", "keep_id", "group_size"))
    return (signatures.join(copied, ["key", "text_sha256"], "left")
            .select("doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.coalesce(F.col("group_size").isNull() & F.col("doc_id").isNotNull()
                               | (F.col("doc_id") == F.col("keep_id")), F.lit(False)).alias("kept"),
                    "text_sha256"))
