"""Pack tokenized documents into training sequences of a fixed length.

Documents longer than a sequence fill whole sequences first; what is left of
each document stays in one piece. Pieces are counted by length class, and
the plan is made from that histogram alone, whatever the number of documents:

1. list the combinations of up to three classes that fill a sequence;
2. find how often to repeat each by non-negative least squares against the
   histogram, and round down;
3. pack the classes left over greedily, longest first, each time repeating
   the combination found as often as the counts allow.

A piece then finds its place from its rank within its class.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foodlens.functions.ranking import ordered_index
from foodlens.llm.text_arrays import ASCII_LOWER, BLOCK_BYTES, slices, string_array, text_bytes
from foodlens.llm.token_cache import TokenCache
from foodlens.session import checkpoint_root

# Words encoded as one text.
_JOINED = 256
# Every white-space byte as a space.
_SPACES = np.arange(256, dtype=np.uint8)
_SPACES[9:14] = 32


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> TokenCache:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    special = next(iter(tokenizer.get_added_tokens_decoder().items()), None)

    def ids_of(text: str) -> list[int]:
        # A batch of one text keeps to one thread: Spark already runs a task on each core.
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Many words as one text, with a special token between them to tell their ids apart."""
        if special is None or any("<|" in word for word in words):
            found = [ids_of(word) for word in words]
            return np.array([i for ids in found for i in ids], np.int64), np.array([len(ids) for ids in found])
        between, token = special
        ids = np.array(ids_of(f" {token.content} ".join(words)), np.int64)
        cuts = np.flatnonzero(ids == between)
        return np.delete(ids, cuts), np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1

    def encode_all(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = zip(*[encode(words[k:k + _JOINED]) for k in range(0, len(words), _JOINED)])
        return np.concatenate(ids), np.concatenate(lengths)

    return TokenCache(encode_all)


def token_ids(texts: pa.Array, definition: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each followed by ``end_id``, and the number of ids of each text.

    For tokenizers that drop white space and ignore the case of A-Z, so that
    a text's ids are those of its words.
    """
    data, offsets = text_bytes(texts)
    # Special tokens such as <|endoftext|> are known in lower case only.
    data = (_SPACES if b"<|" in data.tobytes() else _SPACES[ASCII_LOWER])[data]
    # Between two spaces lies an empty word, which has no ids.
    words = pc.split_pattern(string_array(data, offsets), " ")
    flat = words.flatten()
    ids, lengths = _word_ids(definition)(flat)
    word_ends = np.append(0, np.cumsum(lengths))
    bounds = words.offsets.to_numpy().astype(np.int64)
    ends = word_ends[bounds - bounds[0]]
    counts = np.diff(ends) + 1
    out = np.full(int(counts.sum()), end_id, np.uint32)
    inner = np.ones(len(out), bool)
    inner[np.cumsum(counts) - 1] = False
    out[inner] = ids
    return out, counts


def combinations(units: int) -> list[tuple[int, ...]]:
    """Up to three length classes that together fill ``units``."""
    two = [(units - a, a) for a in range(1, units // 2 + 1)]
    three = [(units - a - b, a, b) for b in range(1, units // 3 + 1) for a in range(b, (units - b) // 2 + 1)]
    return [(units,), *two, *three]


def nonnegative_least_squares(columns: np.ndarray, target: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``x >= 0`` with ``x @ columns`` close to ``target``, by coordinate descent."""
    x, rest, norms = np.zeros(len(columns)), target.astype(float), (columns ** 2).sum(1)
    where = [np.flatnonzero(c) for c in columns]
    weights = [c[w] for c, w in zip(columns, where)]
    for _ in range(sweeps):
        moved = 0.0
        for k, (w, c) in enumerate(zip(where, weights)):
            step = max(-x[k], float(rest[w] @ c) / norms[k])
            if step:
                x[k] += step
                rest[w] -= step * c
                moved = max(moved, abs(step))
        if moved < 0.5:
            break
    return x


def plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """``(length classes, repeats)`` that use up the histogram; item ``c`` counts the pieces of class ``c``."""
    units, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    options = [c for c in combinations(units) if all(left[i] for i in c)]
    recipes = []
    if options:
        columns = np.zeros((len(options), units + 1))
        for k, parts in enumerate(options):
            np.add.at(columns[k], list(parts), 1)
        repeats = nonnegative_least_squares(columns, left)
        for k in np.argsort(-repeats, kind="stable"):
            need = Counter(options[k])
            if times := min(int(repeats[k]), *(int(left[c]) // n for c, n in need.items())):
                recipes.append((options[k], times))
                for c, n in need.items():
                    left[c] -= n * times
    while left.any():
        room, need = units, {}
        for c in np.flatnonzero(left)[::-1].tolist():
            if number := min(int(left[c]), room // c):
                need[c] = number
                room -= c * number
        times = min(int(left[c]) // n for c, n in need.items())
        recipes.append((tuple(c for c, n in need.items() for _ in range(n)), times))
        for c, n in need.items():
            left[c] -= n * times
    return recipes


class Places:
    """Which sequence each piece of a length class goes to, by its rank in the class."""

    def __init__(self, recipes: list[tuple[tuple[int, ...], int]], classes: int):
        first = 0
        steps: list[list[tuple[int, int, int]]] = [[] for _ in range(classes)]
        for parts, times in recipes:
            for c, number in Counter(parts).items():
                steps[c].append((first, number, number * times))
            first += times
        self.steps = [np.array(x, np.int64).reshape(-1, 3) for x in steps]

    def __call__(self, classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        out = np.zeros(len(classes), np.int64)
        for c in np.unique(classes):
            here = classes == c
            first, number, size = self.steps[c].T
            ends = np.cumsum(size)
            k = np.searchsorted(ends, ranks[here], "right")
            out[here] = first[k] + (ranks[here] - ends[k] + size[k]) // number[k]
        return out


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096, unit: int = 16, id_col: str = "doc_id",
         text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row for each piece of a document and the place it takes in a sequence.

    Columns: the id, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset``; with ``keep_ids`` also
    ``ids``. Pieces of up to ``unit`` lengths share a class, which bounds the
    padding to less than ``unit`` a piece besides what no combination fills.

    Every document ends with ``end_id``; a null or empty text is that id
    alone. Repeated ids are documents of their own. An empty table gives an
    empty table.
    """
    checkpoint_root(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, 2 * BLOCK_BYTES):
                ids, counts = token_ids(part[text_col], definition.value, end_id)
                pieces = -(-counts // length)
                doc = np.repeat(np.arange(len(counts)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                size = np.minimum(counts[doc] - start, length)
                ends = np.cumsum(size)
                raw = memoryview(ids.astype("<u4")).cast("B")
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip((ends - size).tolist(), ends.tolist())]
                columns = [part[id_col].take(pa.array(doc)), pa.array(start), pa.array(size), pa.array(crc, pa.int64()), pa.array(counts[doc])]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    pieces = (docs.select(id_col, text_col).mapInArrow(cut, schema)
              .withColumn("_class", F.ceil(F.col("length") / unit)).checkpoint())
    histogram = np.zeros(length // unit + 1, np.int64)
    for row in pieces.groupBy("_class").count().collect():
        histogram[row["_class"]] = row["count"]
    before = np.cumsum(histogram) - histogram
    places = Places(plan(histogram), len(histogram))
    ranked, _ = ordered_index(pieces, [F.col(c) for c in ("_class", id_col, "start", "ids_crc32")], "_position")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = batch["_class"].to_numpy()
            found = places(classes, batch["_position"].to_numpy() - 1 - before[classes])
            yield batch.select([*names, "_position"]).append_column("sequence_id", pa.array(found))

    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("_position")).rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.mapInArrow(place, schema + ", _position long, sequence_id long")
            .withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop("_position"))
