"""Remove passages that an earlier document already holds.

Windows of ``window`` consecutive words are compared over the whole corpus.
A word goes if a window covering it also starts in a document with a smaller
id. Most windows are unique, so they are found in two steps:

1. Anchors. Only short runs of words at the positions of a difference cover
   are hashed: for any two positions some common shift, smaller than the
   period, puts both on the cover. Two equal windows therefore share an
   anchor, wherever each lies in its document. With period 7 the cover has
   three positions, so three in seven runs are sent.
2. Extension. Only windows around an anchor that occurs in several documents
   are hashed in full and compared.

The texts are shuffled once, into blocks of a few megabytes, and every later
step reads that same shuffle. Blocks send each hash once however often they
hold it, as packed arrays, so a passage found in a third of all documents
costs one entry a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodlens.llm.text_arrays import (BLOCK_BYTES, Words, find_words, join_words, release_memory, string_array,
                                      window_codes, window_inside, word_codes)

# For every difference d modulo the period, the cover holds two positions that lie d apart.
PERIOD = 7
COVER = (0, 1, 3)
_NO_ID = np.iinfo(np.int64).max


def _split(codes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut an array sorted by bucket: which buckets occur, and where each begins."""
    return np.unique((codes >> np.uint64(32)) % np.uint64(buckets), return_index=True)


def _send(codes: np.ndarray, block: int, buckets: int, ids: np.ndarray | None = None) -> list[dict]:
    """One row for each bucket, with its codes (and ids) as packed arrays."""
    order = np.argsort((codes >> np.uint64(32)) % np.uint64(buckets), kind="stable")
    codes = codes[order]
    found, starts = _split(codes, buckets)
    rows = []
    for bucket, start, stop in zip(found.tolist(), starts, np.append(starts[1:], len(codes))):
        part = codes[start:stop]
        row = {"bucket": bucket, "block": block, "codes": part.tobytes() if ids is not None else part.astype(np.uint32).tobytes()}
        rows.append(row | ({"ids": ids[order][start:stop].tobytes()} if ids is not None else {}))
    return rows


def _ids(table: pa.Table, id_col: str) -> np.ndarray:
    return pc.fill_null(table[id_col], _NO_ID).to_numpy().astype(np.int64)


def _anchors(words: Words, codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and codes of the runs that begin on the difference cover."""
    length = window - PERIOD + 1
    inside = window_inside(words, length)
    place = (np.arange(len(inside)) - words.first[words.text[:len(inside)]]) % PERIOD
    at = np.flatnonzero(inside & np.isin(place, COVER))
    return at, window_codes(codes, length)[at]


def _lowest(codes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes, the smallest id of each, and which code each item has."""
    found, code_of = np.unique(codes, return_inverse=True)
    low = np.full(len(found), _NO_ID)
    np.minimum.at(low, code_of, ids)
    return found, low, code_of


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                             keep_layout: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages taken out of the text.

    Adds ``n_words`` (before) and ``n_removed``. The kept words are joined by
    one space; with ``keep_layout`` a text that loses nothing stays as it is.

    A null text has no words and becomes empty (null with ``keep_layout``).
    Rows with equal ids never remove each other's text, and a null id counts
    as larger than any other. Existing columns named ``n_words`` or
    ``n_removed`` are replaced. An empty table gives an empty table.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = total // block_bytes + 1
    buckets = blocks // 4 + 1
    docs = docs.drop("n_words", "n_removed")
    kept_columns = docs.columns
    block = "_passage_block"
    texts = docs.withColumn(block, F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)))
    sent = "bucket long, block long, codes binary"

    def table(rows: list[dict], **kinds: pa.DataType) -> pa.Table:
        return pa.Table.from_pylist(rows, pa.schema({"block": pa.int64(), "codes": pa.binary()} | kinds))

    def send_anchors(part: pa.Table) -> pa.Table:
        words = find_words(part[text_col])
        _, codes = _anchors(words, word_codes(words), window)
        return table(_send(np.unique(codes), part[block][0].as_py(), buckets), bucket=pa.int64()).select(["bucket", "block", "codes"])

    def shared_anchors(part: pa.Table) -> pa.Table:
        """Answer each block with those of its anchors that another block holds too."""
        own = [np.frombuffer(x, np.uint32) for x in part["codes"].to_pylist()]
        _, code_of, times = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        bucket = part["bucket"][0].as_py()
        shared = np.split(times[code_of] > 1, np.cumsum([len(x) for x in own])[:-1])
        return table([{"bucket": bucket, "block": b, "codes": x[hit].tobytes()}
                      for b, x, hit in zip(part["block"].to_pylist(), own, shared) if hit.any()],
                     bucket=pa.int64()).select(["bucket", "block", "codes"])

    def send_windows(part: pa.Table, shared: pa.Table) -> pa.Table:
        kinds = {"bucket": pa.int64(), "ids": pa.binary()}
        order = ["bucket", "block", "codes", "ids"]
        if not part.num_rows:
            return table([], **kinds).select(order)
        release_memory()
        words = find_words(part[text_col])
        codes, ids = word_codes(words), _ids(part, id_col)
        at, anchors = _anchors(words, codes, window)
        _, low, code_of = _lowest(anchors, ids[words.text[at]])
        high = np.full(len(low), -_NO_ID)
        np.maximum.at(high, code_of, ids[words.text[at]])
        repeated = (low < high)[code_of]
        if shared.num_rows:
            asked = np.concatenate([np.frombuffer(x, np.uint32).astype(np.uint64) + np.uint64(b << 32)
                                    for b, x in zip(shared["bucket"].to_pylist(), shared["codes"].to_pylist())])
            bucket = (anchors >> np.uint64(32)) % np.uint64(buckets)
            repeated |= np.isin((bucket << np.uint64(32)) + (anchors & np.uint64(0xFFFFFFFF)), asked)
        before = np.zeros(len(codes) + window, np.int32)
        before[at[repeated] + 1] = 1
        before = np.cumsum(before)
        n = max(len(codes) - window + 1, 0)
        near = window_inside(words, window) & (before[PERIOD:PERIOD + n] > before[:n])
        found, low, _ = _lowest(window_codes(codes, window)[near], ids[words.text[:n][near]])
        return table(_send(found, part[block][0].as_py(), buckets, low), **kinds).select(order)

    def earlier_windows(part: pa.Table) -> pa.Table:
        """Answer each block with those of its windows that a document of a smaller id in another block holds."""
        own = [np.frombuffer(x, np.uint64) for x in part["codes"].to_pylist()]
        ids = np.concatenate([np.frombuffer(x, np.int64) for x in part["ids"].to_pylist()])
        _, low, code_of = _lowest(np.concatenate(own), ids)
        later = np.split(low[code_of] < ids, np.cumsum([len(x) for x in own])[:-1])
        return table([{"block": b, "codes": x[hit].tobytes()} for b, x, hit in zip(part["block"].to_pylist(), own, later) if hit.any()])

    def counted(part: pa.Table, n_words: np.ndarray, n_removed: np.ndarray) -> pa.Table:
        return (part.select(kept_columns).append_column("n_words", pa.array(n_words, pa.int64()))
                .append_column("n_removed", pa.array(n_removed, pa.int64())))

    def remove(part: pa.Table, earlier: pa.Table) -> pa.Table:
        if not part.num_rows:
            return counted(part, [], [])
        release_memory()
        words = find_words(part[text_col])
        ids = _ids(part, id_col)
        inside = np.flatnonzero(window_inside(words, window))
        codes = window_codes(word_codes(words), window)[inside]
        own = ids[words.text[inside]]
        found, low, code_of = _lowest(codes, own)
        gone = low[code_of] < own
        if earlier.num_rows:
            gone |= np.isin(found, np.concatenate([np.frombuffer(x, np.uint64) for x in earlier["codes"].to_pylist()]))[code_of]
        change = np.zeros(len(words.starts) + 1, np.int32)
        change[inside[gone]] += 1
        change[inside[gone] + window] -= 1
        keep = np.cumsum(change)[:-1] == 0
        data, offsets, _ = join_words(words, keep)
        removed = words.counts - np.diff(np.searchsorted(words.text[keep], np.arange(len(words.first))))
        text = string_array(data, offsets)
        if keep_layout:
            text = pc.if_else(pa.array(removed > 0), text, part[text_col].combine_chunks().cast(pa.string()))
        part = part.set_column(part.schema.get_field_index(text_col), text_col, text)
        return counted(part, words.counts, removed)

    shared = (texts.groupBy(block).applyInArrow(send_anchors, sent)
              .groupBy("bucket").applyInArrow(shared_anchors, sent))
    earlier = (texts.groupBy(block).cogroup(shared.groupBy("block")).applyInArrow(send_windows, sent + ", ids binary")
               .groupBy("bucket").applyInArrow(earlier_windows, "block long, codes binary"))
    result = docs.withColumn("n_words", F.lit(0).cast("long")).withColumn("n_removed", F.lit(0).cast("long")).schema
    return texts.groupBy(block).cogroup(earlier.groupBy("block")).applyInArrow(remove, result)
