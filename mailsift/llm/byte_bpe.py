"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a rank file: one base64 token and its rank per line.  A
text is cut into pieces by the split pattern, and every piece becomes the
tokens that repeatedly merging its best-ranked adjacent pair would leave.

The merges are not replayed.  A piece's bytes, mapped to Latin-1 characters,
are matched against the automaton of all tokens.  The encoder walks from the
left, takes the longest token that may follow the one before it, and steps
back when a position has no way on.  Two tokens may be neighbours exactly when merging their joined bytes
gives those same two tokens; that answer is remembered per pair.  The valid
tokens for a prefix are unique, so no position is tried twice and the time is
linear in the piece.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Entries that a worker process remembers; they bound its memory and change no
# result.
MAX_WORDS = 350_000
MAX_PIECES = 450_000
MAX_PAIRS = 400_000

ENCODED_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> bytes:
    """The rank file as bytes; vocabularies are parameters of about a megabyte."""
    with open(path, "rb") as file:
        return file.read()


class _Memo(dict):
    """A dictionary that computes missing values and keeps as many as its limit."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < self.limit:
            self[key] = value
        return value


class BytePairCodec:
    """Encodes texts to token ids and ids back to bytes."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
        self.ranks = {token.decode("latin-1"): rank for rank, token in self.tokens.items()}
        tokens = [self.tokens.get(rank, b"") for rank in range(max(self.tokens) + 1)]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.array([len(token) for token in tokens])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self.pieces = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, rank)
        self._neighbours = _Memo(self._may_follow, MAX_PAIRS)
        self._pieces = _Memo(lambda piece: np.array(self.encode_piece(piece), "<u4").tobytes(), MAX_PIECES)
        self._words = _Memo(lambda word: self._chunk(" " + word), MAX_WORDS)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers.

        Pieces never run across a single space that has a word before it, so
        the text is cut there and repeated words are looked up.  Longer runs
        of white space go through the pattern as a whole.
        """
        if _WIDE_SPACE.search(text):
            return self._chunk(text)
        first, *rest = text.split(" ")
        return self._chunk(first) + b"".join(map(self._words.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        """The bytes of all tokens in a row, gathered from one array that holds every token's."""
        ranks = np.frombuffer(ids, "<u4")
        sizes = self._sizes[ranks]
        before = np.cumsum(sizes) - sizes
        return self._bytes[np.repeat(self._starts[ranks] - before, sizes) + np.arange(sizes.sum())].tobytes()

    def _chunk(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self.pieces(text)))

    def encode_piece(self, piece: str) -> list[int]:
        """Token ranks of one piece: longest match first, stepping back where none may follow."""
        text, ranks, neighbours = piece.encode().decode("latin-1"), self.ranks, self._neighbours
        if text in ranks:
            return [ranks[text]]
        path: list[int] = []
        ends = [0]
        dead = set()
        length = self.automaton.longest_prefix(text)
        while ends[-1] < len(text):
            at = ends[-1]
            while length:
                rank = ranks.get(text[at:at + length])
                if rank is not None and at + length not in dead and (not path or neighbours[path[-1] << 32 | rank]):
                    path.append(rank)
                    ends.append(at + length)
                    length = self.automaton.longest_prefix(text[at + length:])
                    break
                length -= 1
            else:
                dead.add(ends.pop())
                path.pop()
                length = at - ends[-1] - 1
        return path

    def _may_follow(self, pair: int) -> bool:
        left, right = (self.tokens[rank].decode("latin-1") for rank in (pair >> 32, pair & 0xFFFFFFFF))
        return self.merge(left + right) == [left, right]

    def merge(self, text: str) -> list[str]:
        """Merge the best-ranked adjacent pair until no pair is in the vocabulary."""
        parts = list(text)
        while True:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                      if a + b in self.ranks]
            if not ranked:
                return parts
            at = min(ranked)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]


# A space with white space on both sides: only there may a piece span it.
_WIDE_SPACE = re.compile(r"(?:^|\s) (?:\s|$)")

_codecs: dict[bytes, BytePairCodec] = {}


def codec(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    """The worker process's codec for a vocabulary, built once."""
    key = hashlib.sha256(rank_file + pattern.encode()).digest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(rank_file, pattern)
    return _codecs[key]


def encode_documents(docs: DataFrame, rank_file: bytes, id_column: str = "doc_id",
                     text_column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids
    as little-endian unsigned 32-bit integers) and ``decoded_sha256`` (equal to
    the text's own digest, as decoding is lossless).  A null text counts as
    empty: no tokens, digests of nothing.  Repeated rows are encoded each; a
    null id stays null.  Other columns of ``docs`` are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary.value, pattern)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column(1):
                ids = own.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(own.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(encode, ENCODED_SCHEMA))
