"""Binary files of token ids with short-document access.

Ids of neighbouring documents repeat patterns that a single short document is
too small to teach a compressor.  So one zstandard dictionary is trained on
sampled id arrays, and every document is compressed on its own with it.  A
shard holds consecutive documents in id order::

    magic, header length, header (JSON), index, frames

The header has the dictionary's hash, the shard's place in the corpus and the
number of documents; the index has id, offset, compressed length, number of
tokens and whether the id is null, for each.  One document is read by its
index entry alone.  The dictionary lies beside the shards.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailsift.llm.binary_files import read_binary, write_binary

END_ID = 2
MAGIC = b"IDSTORE1"
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("length", "<u4"), ("tokens", "<u4"), ("null", "<u4")])
SHARD_BYTES = 2 << 20
SHARDS_PER_FILE = 4
# Documents that the dictionary is trained on, ids taken from each, and its size.
SAMPLE_DOCUMENTS, SAMPLE_IDS, DICTIONARY_BYTES = 2000, 2048, 64 << 10
ROWS_PER_RANGE = 8192
# Words that a worker process remembers.
MAX_WORDS = 400_000

FRAME_SCHEMA = "part int, doc_id long, tokens long, frame binary"
READ_SCHEMA = "part int, doc_id long, start long, n_tokens long, ids_crc32 long"


class WordIds(dict):
    """Ids by word, as little-endian unsigned 32-bit integers, found out when first asked for.

    Words of letters alone go straight to the tokenizer's BPE model, in the
    model's alphabet of one character for each byte.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.normalize = tokenizer, tokenizer.model, tokenizer.normalizer.normalize_str
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.older.get(word) or self._encode(word)
        return found

    def _encode(self, word: str) -> bytes:
        if word.isalpha():
            # Python lowers Latin letters as the tokenizer does; others it may know by another Unicode version.
            letters = word.lower() if word.isascii() or max(word) < "\u0250" else self.normalize(word)
            if letters.isalpha():
                if not letters.isascii():
                    letters = letters.encode().decode("latin-1").translate(_BYTE_LETTERS)
                return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        return array("I", self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids).tobytes()

    def forget(self, limit: int) -> None:
        """Above half of ``limit`` words, drop those not asked for since the last time this happened."""
        if len(self) > limit // 2:
            self.older = dict(self)
            self.clear()


class WordEncoder:
    """Encodes texts with a tokenizer that treats white-space separated words apart.

    A word's ids don't depend on its neighbours, nor on the case of ASCII
    letters, and a full stop or comma that ends a word is a token of its own.
    So words are looked up and the tokenizer sees only new ones.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        self.words = WordIds(tokenizer)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        self.words.forget(MAX_WORDS)
        return b"".join(map(self.words.__getitem__, _split(text)))


# Byte-level vocabularies write bytes without a visible Latin-1 character as the characters from U+0100 on.
_HIDDEN = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 255 and byte != 173)]
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}

# A full stop or comma between a letter or digit and white space; small U+0130 ends in an accent, which takes the mark along.
_FINAL_MARK = re.compile(r"[.,](?<=[^\W_\u0130][.,])(?=\s|\Z)")
# With these, some small letters join to one character where the capital doesn't.
_ACCENTS = re.compile("[\u0300-\u036f]")


def _split(text: str) -> list[str]:
    if _SEPARATORS.search(text):
        return [text]
    if text.isascii():
        text = text.lower()
    elif not _ACCENTS.search(text):
        text = text.encode().lower().decode()
    return _FINAL_MARK.sub(r" \g<0>", text).split()


# Python counts these as white space, the tokenizer doesn't; texts with them are encoded whole.
_SEPARATORS = re.compile("[\x1c-\x1f]")

_encoders: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    # Spark runs a worker per core; threads of the tokenizer's own would only add memory and waiting.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from sampled id arrays; too few samples give an empty one, which compresses without."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _ids(definition: str, end_id: int):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = _encoder(definition), struct.pack("<I", end_id)
        for batch in batches:
            ids = [own.encode(text or "") + end for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([i[:4 * SAMPLE_IDS] for i in ids], pa.binary())], ["ids"])

    return encode


def _compress(definition: str, end_id: int, dictionary: bytes, bounds: list[int]):
    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = _encoder(definition), struct.pack("<I", end_id)
        shared = zstandard.ZstdCompressionDict(dictionary)
        if dictionary:
            shared.precompute_compress(level=1)
        pack = zstandard.ZstdCompressor(level=1, dict_data=shared).compress
        for whole in batches:
            for at in range(0, len(whole), 250):
                batch = whole.slice(at, 250)
                ids = [own.encode(text or "") + end for text in batch.column(1).to_pylist()]
                part = np.searchsorted(bounds, batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy(), "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.astype(np.int32)), batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(map(pack, ids), pa.binary())], ["part", "doc_id", "tokens", "frame"])

    return compress


def pack_shard(part: int, start: int, rows: list[tuple], dictionary_hash: str) -> bytes:
    """A shard from ``(doc_id, tokens, frame)`` rows; ``start`` counts the part's ids before it."""
    index = np.zeros(len(rows), INDEX)
    lengths = [len(frame) for _, _, frame in rows]
    index["doc_id"] = [doc_id or 0 for doc_id, _, _ in rows]
    index["null"] = [doc_id is None for doc_id, _, _ in rows]
    index["tokens"] = [tokens for _, tokens, _ in rows]
    index["length"] = lengths
    index["offset"] = np.cumsum([0, *lengths[:-1]])
    head = json.dumps({"part": part, "start": start, "documents": len(rows), "dictionary": dictionary_hash,
                       "bytes": sum(lengths)}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(head)), head, index.tobytes(), *(frame for _, _, frame in rows)])


def open_shards(file: bytes) -> Iterator[tuple[dict, np.ndarray, memoryview]]:
    """Header, index and frames of each shard in a file."""
    at, view = 0, memoryview(file)
    while at < len(file):
        if view[at:at + 8] != MAGIC:
            raise ValueError(f"no shard at byte {at}")
        size = struct.unpack_from("<I", file, at + 8)[0]
        head = json.loads(bytes(view[at + 12:at + 12 + size]))
        at += 12 + size
        index = np.frombuffer(file, INDEX, head["documents"], at)
        at += index.nbytes
        yield head, index, view[at:at + head["bytes"]]
        at += head["bytes"] + 1


def read_ids(index: np.ndarray, frames: memoryview, row: int, dictionary: bytes) -> bytes:
    """One document's ids, from its index entry alone."""
    entry = index[row]
    frame = frames[int(entry["offset"]):int(entry["offset"]) + int(entry["length"])]
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress(frame)


def _shards(dictionary_hash: str):
    def shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, size, start = None, [], 0, 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pack_shard(part, start, rows, dictionary_hash)], pa.binary())],
                                              ["shard"])

        for batch in batches:
            for own, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if rows and (own != part or size >= SHARD_BYTES):
                    yield flush()
                    start += sum(tokens for _, tokens, _ in rows)
                    rows, size = [], 0
                if own != part:
                    part, start = own, 0
                rows.append(tuple(row))
                size += len(row[2])
        if rows:
            yield flush()

    return shard


def _read(dictionary: bytes):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = hashlib.sha256(dictionary).hexdigest()
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            for file in batch.column(0):
                for head, index, frames in open_shards(file.as_py()):
                    if head["dictionary"] != known:
                        raise ValueError("the shard was written with another dictionary")
                    ends = index["offset"] + index["length"]
                    ids = (unpack(frames[a:b]) for a, b in zip(index["offset"].tolist(), ends.tolist(), strict=True))
                    sums = [(len(i) // 4, zlib.crc32(i)) for i in ids]
                    tokens = np.array([n for n, _ in sums], np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(index), head["part"], np.int32)),
                         pa.array(index["doc_id"], mask=index["null"] > 0),
                         pa.array(head["start"] + np.cumsum(tokens) - tokens), pa.array(tokens),
                         pa.array([crc for _, crc in sums], pa.int64())],
                        ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    return read


def write_ids(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of every row, append ``end_id``, and write shards and dictionary under ``path``.

    Rows are in ascending ``doc_id`` order, rows without an id first.  A null
    text is empty and has the end id alone.  Repeated rows are stored each.
    """
    spark = docs.sparkSession
    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    chosen = own.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS).distinct()
    sample = own.join(F.broadcast(chosen), "doc_id").select(F.substring("text", 1, 4 * SAMPLE_IDS))
    dictionary = train_dictionary([row["ids"] for row in sample.mapInArrow(_ids(definition, end_id), "ids binary").collect()])
    known = hashlib.sha256(dictionary).hexdigest()
    ranges = min(10_000, own.count() // ROWS_PER_RANGE)
    bounds = own.approxQuantile("doc_id", [i / (ranges + 1) for i in range(1, ranges + 1)], 0.0005) if ranges else []

    frames = own.mapInArrow(_compress(definition, end_id, dictionary, sorted({int(b) for b in bounds})), FRAME_SCHEMA)
    shards = (frames.repartition("part").sortWithinPartitions("part", "doc_id", "tokens", "frame")
              .mapInArrow(_shards(known), "shard binary"))
    write_binary(shards, "shard", f"{path}/shards", "\n", SHARDS_PER_FILE)
    spark.createDataFrame([(bytearray(dictionary),)], "dictionary binary").write.parquet(f"{path}/dictionary")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document; ``start`` counts all ids before it."""
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])
    stored = read_binary(spark, f"{path}/shards").mapInArrow(_read(dictionary), READ_SCHEMA)
    headers = read_binary(spark, f"{path}/shards").mapInArrow(_part_sizes, "part int, tokens long")
    sizes = headers.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = sizes.select(F.col("part").alias("own"), (F.sum("tokens").over(Window.orderBy("part"))
                                                       - F.col("tokens")).alias("before"))
    return (stored.join(F.broadcast(before), stored["part"] == before["own"])
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))


def _part_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.column(0):
            found = [(head["part"], int(index["tokens"].sum())) for head, index, _ in open_shards(file.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.int32()),
                                              pa.array([n for _, n in found], pa.int64())], ["part", "tokens"])
