"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a list of byte strings with ranks. It is written as a
SentencePiece model: every byte becomes a character of its own, every piece
is scored by its negative rank, and nothing is normalized. The library then
merges pairs in the order of the ranks. Texts are cut into words, numbers,
punctuation and white space first, and each cut is encoded by itself.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodlens.llm.text_arrays import ragged, slices
from foodlens.llm.token_cache import TokenCache

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space with white space before it, and white space or the end of the text after it.
_WIDE_GAP = r"[\t-\r\x{85}\p{Z}] (?:[\t-\r\x{85}\p{Z}]|\z)"
_AS_CHARACTERS = {b: 256 + b for b in range(256)}


def read_ranks(lines: bytes) -> list[bytes]:
    """The byte strings of a rank file (base64, rank), by rank."""
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return [base64.b64decode(piece) for piece, _ in sorted(pairs, key=lambda p: int(p[1]))]


def _number(value: int) -> bytes:
    value &= (1 << 64) - 1
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: a varint, a 32-bit float or a length-prefixed string."""
    if isinstance(value, float):
        return _number(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _number(number << 3) + _number(value)
    return _number(number << 3 | 2) + _number(len(value)) + value


def characters(piece: bytes) -> str:
    """One character for each byte."""
    return piece.decode("latin-1").translate(_AS_CHARACTERS)


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialized SentencePiece BPE model whose ids are the ranks; the unknown piece comes after them."""
    normal, unknown, bpe, none = 1, 2, 2, -1
    pieces = [_field(1, characters(p).encode()) + _field(2, float(-rank)) + _field(3, normal) for rank, p in enumerate(vocabulary)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(vocabulary)) + b"".join(_field(k, none) for k in (41, 42, 43))
    normalizer = _field(1, b"identity") + b"".join(_field(k, 0) for k in (3, 4, 5))
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class BytePairs:
    """Encode and decode by one vocabulary."""

    def __init__(self, ranks: bytes):
        self.vocabulary = read_ranks(ranks)
        self.split = regex.compile(SPLIT)
        self.bytes = np.frombuffer(b"".join(self.vocabulary), np.uint8)
        self.ends = np.append(0, np.cumsum([len(p) for p in self.vocabulary]))

    # Workers that only decode never make these.
    @cached_property
    def model(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=sentencepiece_model(self.vocabulary))

    @cached_property
    def whole(self) -> dict[bytes, int]:
        return {p: rank for rank, p in enumerate(self.vocabulary)}

    @cached_property
    def cache(self) -> TokenCache:
        return TokenCache(self.encode_many, most=400_000)

    def encode_many(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text. A cut that is in the vocabulary as a whole is one id, reachable by merges or not."""
        cuts = [[c.encode() for c in self.split.findall(t)] for t in texts]
        unknown = list({c for t in cuts for c in t if c not in self.whole})
        found = dict(zip(unknown, self.model.encode([characters(c) for c in unknown], num_threads=1))) if unknown else {}
        return [[i for c in t for i in ((self.whole[c],) if c in self.whole else found[c])] for t in cuts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has.

        A text may be cut before any single space, so what lies between spaces
        is looked up; texts with wider gaps are cut by the pattern.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        wide = pc.match_substring_regex(texts, _WIDE_GAP).to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(texts.filter(pa.array(~wide)), " ")
        flat = parts.flatten()
        first = np.zeros(len(flat), bool)
        bounds = parts.offsets.to_numpy() - parts.offsets[0].as_py() if len(parts) else np.zeros(1, np.int64)
        first[bounds[:-1]] = True
        spaced = pc.if_else(pa.array(first), flat, pc.binary_join_element_wise(pa.scalar("", pa.large_string()), flat, pa.scalar(" ", pa.large_string())))
        cuts = [self.split.findall(t) for t in texts.filter(pa.array(wide)).to_pylist()]
        sizes = np.zeros(len(texts), np.int64)
        sizes[~wide], sizes[wide] = np.diff(bounds), [len(c) for c in cuts]
        if wide.any():
            starts = np.zeros(len(texts), np.int64)
            starts[~wide], starts[wide] = bounds[:-1], len(flat) + np.cumsum([0, *(len(c) for c in cuts)])[:-1]
            spaced = pa.concat_arrays([spaced, pa.array([c for t in cuts for c in t], pa.large_string())]).take(pa.array(ragged(starts, sizes)))
        ids, lengths = self.cache(spaced)
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(sizes))]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and how many each has."""
        lengths = self.ends[ids + 1] - self.ends[ids]
        return self.bytes[ragged(self.ends[ids], lengths)], lengths


@lru_cache(maxsize=1)
def _byte_pairs(ranks: bytes) -> BytePairs:
    return BytePairs(ranks)


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.py_buffer(data)])


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` in place of the text: little-endian unsigned 32-bit numbers, as one binary value.

    A null or empty text has no ids. An existing column ``ids`` is replaced.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("ids")
    kept = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                ids, counts = _byte_pairs(ranks.value).encode(part[text_col])
                yield part.select(kept).append_column("ids", _binary(ids.astype("<u4"), 4 * counts))

    return docs.mapInArrow(run, docs.select(*(F.col(f"`{c}`") for c in kept), F.lit(b"").alias("ids")).schema)


def decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``decoded``, the bytes that ``ids`` stand for; no ids or null give no bytes."""
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids"):
                packed = pc.fill_null(part["ids"], b"")
                counts = pc.binary_length(packed).to_numpy() // 4
                ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4").astype(np.int64)
                data, lengths = _byte_pairs(ranks.value).decode(ids)
                ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
                yield part.append_column("decoded", _binary(data, np.diff(ends)))

    return docs.mapInArrow(run, docs.withColumn("decoded", F.lit(b"")).schema)
