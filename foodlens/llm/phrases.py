"""Document fingerprints from locally consistent parsing.

A text is parsed into phrases, phrases into longer phrases, and so on. Where
a phrase begins depends only on a few symbols around it (deterministic coin
tossing), so equal passages are cut alike wherever they stand, but for their
ends. A phrase is named by its content. The fingerprint holds the smallest
names of one level: about one phrase in four to six words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodlens.llm.text_arrays import mix, slices, text_bytes

LEVELS = 3
NAMES = 64
_FACTOR = np.uint64(0x9FB21C651E98DF25)


def _toss(symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a symbol differs from the one before, plus that bit."""
    one = symbols.dtype.type(1)
    change = symbols ^ before
    place = np.bitwise_count((change & (~change + one)) - one)
    return (2 * place + ((symbols >> place.astype(symbols.dtype)) & one).astype(np.uint8)).astype(np.uint8)


def _begins(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where phrases begin. Neighbours in a text must differ; ``first`` marks the start of each text."""
    labels = symbols
    for _ in range(4 if symbols.dtype == np.uint64 else 3):
        before = np.empty_like(labels)
        before[1:] = labels[:-1]
        before[first] = ~labels[first]
        labels = _toss(labels, before)
    low = np.ones(len(labels), bool)
    low[1:] = labels[1:] < labels[:-1]
    # The last symbol of a text never stands alone.
    low[:-1] &= (labels[:-1] < labels[1:]) & ~first[1:]
    low[-1:] = False
    return low | first


def _join(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The name of each run of names: a sum in which each name is weighted by its place."""
    place = np.arange(len(names)) - np.repeat(starts, np.diff(np.append(starts, len(names))))
    weights = np.full(int(place.max()) + 1, _FACTOR)
    np.multiply.accumulate(weights, out=weights)
    return mix(np.add.reduceat(names * weights[place], starts))


def phrases(texts: pa.Array, levels: int = LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """The names of all phrases of the highest level, and how many each text has."""
    symbols, offsets = text_bytes(texts)
    counts = np.diff(offsets)
    if not len(symbols):
        return np.zeros(0, np.uint64), counts
    names = None
    for _ in range(levels):
        first = np.zeros(len(symbols), bool)
        first[(np.cumsum(counts) - counts)[counts > 0]] = True
        fresh = first.copy()
        fresh[1:] |= symbols[1:] != symbols[:-1]
        runs = np.flatnonzero(fresh)
        times = np.diff(np.append(runs, len(symbols))).astype(np.uint64)
        single = symbols[runs]
        names = mix(single.astype(np.uint64) + (times << np.uint64(40)))
        starts = np.flatnonzero(_begins(single, first[runs]))
        ends = np.cumsum(counts)
        symbols = _join(names, starts)
        found = np.searchsorted(runs[starts], ends)
        counts = np.diff(found, prepend=0)
    return symbols, counts


def fingerprints(texts: Iterable[str], levels: int = LEVELS, most: int = NAMES) -> list[np.ndarray]:
    """The ``most`` smallest different names of each text, as sorted 32-bit numbers."""
    names, counts = phrases(pa.array(texts, pa.large_string()), levels)
    short = (names >> np.uint64(32)).astype(np.uint32)
    return [np.unique(x)[:most] for x in np.split(short, np.cumsum(counts)[:-1])]


def likeness(a: np.ndarray, b: np.ndarray, most: int = NAMES) -> float:
    """The share of phrases that two texts have in common, estimated from the smallest names of both together."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both, times = np.unique(np.concatenate([a, b]), return_counts=True)
    return float((times[:most] == 2).mean())


def written(fingerprint: np.ndarray) -> str:
    """Eight hexadecimal digits for each name."""
    return fingerprint.astype(">u4").tobytes().hex()


def edited(text: str, after: str) -> str:
    """The text with its last quarter replaced by as much of the beginning of ``after``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + after[:quarter]


def _sort_keys(ids: pa.Array, hashes: pa.Array) -> np.ndarray:
    """17 bytes for each row that sort like the id, nulls last, and then the hash."""
    keys = np.zeros((len(ids), 17), np.uint8)
    keys[:, 0] = ids.is_null().to_numpy(zero_copy_only=False)
    for place, column in ((1, pc.fill_null(ids, 0)), (9, hashes)):
        unsigned = column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
        keys[:, place:place + 8] = unsigned.astype(">u8").view(np.uint8).reshape(-1, 8)
    return keys.view("S17").ravel()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it. Rows marked ``guest`` come last and are only compared with."""
    names = ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[3]]
        if pairs:
            changed = [edited(a[1], b[1]) for a, b in pairs]
            new = fingerprints(changed)
            yield pa.RecordBatch.from_arrays([
                pa.array([a[0] for a, _ in pairs], pa.int64()), pa.array([len(a[1]) for a, _ in pairs], pa.int64()), pa.array(changed, pa.string()),
                pa.array([written(a[2]) for a, _ in pairs], pa.string()), pa.array(map(written, new), pa.string()),
                pa.array([likeness(a[2], x) for (a, _), x in zip(pairs, new)], pa.float64()),
                pa.array([likeness(a[2], b[2]) for a, b in pairs], pa.float64())], names)

    first, rows = None, []
    for batch in batches:
        for part in slices(batch, "text"):
            texts = part["text"].to_pylist()
            rows = rows[-1:] + list(zip(part["id"].to_pylist(), texts, fingerprints(texts), part["guest"].to_pylist()))
            first = first or rows[0]
            yield from compared(rows)
    if rows:
        yield from compared([rows[-1], first])


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranges: int | None = None) -> DataFrame:
    """Fingerprint every text and its edited version, and compare both and the next document.

    The next document is that of the next larger id, and the first one after
    the last. Null ids come last, equal ids are ordered by a hash of the text;
    a null text is empty. Returns the id, ``n_chars``, ``edited`` (the edited
    text), ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``.

    The texts are shuffled once, into ``ranges`` sorted ranges (by default as
    many as the session has shuffle partitions). Tasks read them row by row, so
    a range may be larger than memory. The first document of each range is
    also sent to the range before; its id and hash are all that the driver
    sees.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    firsts = (docs.select("id", "hash").repartitionByRange(ranges, F.asc_nulls_last("id"), "hash").groupBy(F.spark_partition_id())
              .agg(F.min(F.struct(F.col("id").isNull(), "id", "hash")).alias("first")).select("first.id", "first.hash").collect())
    starts = np.sort(_sort_keys(pa.array([r["id"] for r in firsts], pa.int64()), pa.array([r["hash"] for r in firsts], pa.int64())))

    @F.arrow_udf("array<int>")
    def places(ids: pa.Array, hashes: pa.Array) -> pa.Array:
        keys = _sort_keys(ids, hashes)
        own = np.searchsorted(starts, keys, "right") - 1
        shared = (starts[own] == keys) & (len(starts) > 1)
        ends = np.cumsum(1 + shared)
        every = np.repeat(own, 1 + shared)
        every[ends[shared] - 1] = (own[shared] - 1) % len(starts)
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(every, pa.int32()))

    dealt = (docs.withColumn("places", places("id", "hash")).select("id", "text", "hash", F.posexplode("places").alias("guest", "place"))
             .withColumn("guest", F.col("guest") > 0).repartitionById(max(len(starts), 1), "place")
             .sortWithinPartitions("guest", F.asc_nulls_last("id"), "hash", "text"))
    return dealt.select("id", "text", "guest").mapInArrow(
        _compare, "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    ).withColumnRenamed("id", id_col)
