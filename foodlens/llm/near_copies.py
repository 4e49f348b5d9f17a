"""Near-duplicate documents by SimHash, linked through vantage-point trees.

Every text gets a 64-bit fingerprint: bit by bit, the majority of the hashes
of its word shingles. Texts whose fingerprints differ in few bits belong
together, and so do texts linked through others.

Distinct fingerprints are dealt to shards by a vantage-point tree: each node
has a vantage point and a radius, and sends what lies within the radius one
way and the rest the other way. By the triangle inequality two fingerprints
at most ``max_bits`` apart differ by no more than that in their distance to
any vantage point, so one that lies that close to a boundary also visits the
shard beyond it. Shards search with trees of their own and report a star for
each group they see, never all pairs; the stars are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodlens.llm.components import connected_components, local_components
from foodlens.llm.text_arrays import find_words, join_words, slices
from foodlens.session import checkpoint_root

LEAF = 128
_MOST_PAIRS = 2_000_000


def simhash(texts: pa.Array, shingle: int = 3, seed: int = 42) -> np.ndarray:
    """The fingerprint of every text, as signed 64-bit numbers.

    A-Z are lower-cased; repeated shingles count each time. A text of fewer
    words than a shingle is one shingle, one without words has fingerprint 0.
    """
    words = find_words(texts, lower=True)
    data, _, starts = join_words(words)
    counts = words.counts
    ends = starts + (words.ends - words.starts)
    number = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    has = np.flatnonzero(number)
    if not len(has):
        return np.zeros(len(counts), np.int64)
    after = np.cumsum(number[has])
    at = np.arange(after[-1]) + np.repeat(words.first[has] - (after - number[has]), number[has])
    stop = ends[np.minimum(at + shingle, np.repeat(words.first[has + 1], number[has])) - 1]
    raw, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], seed) for a, b in zip(starts[at].tolist(), stop.tolist())), np.uint64, len(at))
    out = np.zeros(len(counts), np.uint64)
    first = after - number[has]
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), first)
        out[has] |= (2 * ones > number[has].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out.view(np.int64)


def distance(prints: np.ndarray, point: np.ndarray | np.int64) -> np.ndarray:
    """The number of differing bits."""
    return np.bitwise_count((prints ^ point).view(np.uint64)).astype(np.int16)


def _vantage(prints: np.ndarray) -> tuple[np.int64, int, np.ndarray] | None:
    """A vantage point, its radius and the distances to it; of a few candidates the one that splits most evenly."""
    best = None
    for k in np.linspace(0, len(prints) - 1, 5).astype(int):
        far = distance(prints, prints[k])
        radius = int(np.median(far))
        for r in (radius - 1, radius):
            inner = int((far <= r).sum())
            if 0 < inner < len(prints) and (best is None or abs(2 * inner - len(prints)) < best[0]):
                best = (abs(2 * inner - len(prints)), prints[k], r, far)
    return best and best[1:]


def routing_tree(sample: np.ndarray, shards: int) -> tuple | None:
    """Nested ``(point, radius, within, beyond)`` with about ``shards`` leaves (None)."""
    split = _vantage(sample) if shards > 1 and len(sample) > 1 else None
    if split is None:
        return None
    point, radius, far = split
    return point, radius, routing_tree(sample[far <= radius], shards // 2), routing_tree(sample[far > radius], shards - shards // 2)


def route(prints: np.ndarray, tree: tuple | None, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(which fingerprint, shard, whether it lives there)``.

    Of two neighbouring shards only the later one is visited, since one visit shows a pair.
    """
    found, leaves = [], iter(range(1 << 62))

    def walk(node: tuple | None, at: np.ndarray, home: np.ndarray) -> None:
        if node is None:
            found.append((at, np.full(len(at), next(leaves)), home))
            return
        point, radius, within, beyond = node
        far = distance(prints[at], point)
        for child, near, inside in ((within, far - max_bits <= radius, far <= radius), (beyond, far + max_bits > radius, far > radius)):
            walk(child, at[near], (home & inside)[near])

    walk(tree, np.arange(len(prints)), np.ones(len(prints), bool))
    at, shard, home = map(np.concatenate, zip(*found))
    own = np.zeros(len(prints), np.int64)
    own[at[home]] = shard[home]
    kept = shard >= own[at]
    return at[kept], shard[kept], home[kept]


def link(prints: np.ndarray, members: int, max_bits: int) -> np.ndarray:
    """The smallest index linked to each fingerprint, by pairs with one of the first ``members``."""
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0

    def merge() -> np.ndarray:
        root = local_components(len(prints), *map(np.concatenate, zip(*pairs))) if pairs else np.arange(len(prints))
        pairs[:] = [(np.arange(len(prints)), root)]
        return root

    def search(inside: np.ndarray, asking: np.ndarray) -> None:
        nonlocal waiting
        if not len(inside) or not len(asking):
            return
        split = _vantage(prints[inside]) if len(inside) > LEAF else None
        if split is None:
            step = max(1, _MOST_PAIRS // len(inside))
            for k in range(0, len(asking), step):
                part = asking[k:k + step]
                a, b = np.nonzero(distance(prints[part][:, None], prints[inside][None, :]) <= max_bits)
                pairs.append((part[a], inside[b]))
                waiting += len(a)
                if waiting > _MOST_PAIRS:
                    merge()
                    waiting = 0
            return
        point, radius, far = split
        ask = distance(prints[asking], point)
        search(inside[far <= radius], asking[ask - max_bits <= radius])
        search(inside[far > radius], asking[ask + max_bits > radius])

    search(np.arange(members), np.arange(len(prints)))
    return merge()


def link_fingerprints(prints: DataFrame, max_bits: int = 2, shard_size: int = 200_000, sample: int = 8192) -> DataFrame:
    """``node, root`` for the distinct values of ``fingerprint`` that are linked to a smaller one.

    ``sample`` fingerprints at most (those of the smallest hash) are read on
    the driver to place the vantage points; they decide how evenly the
    shards are filled, never which links are found.
    """
    total = prints.count()
    some = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample).collect()
    tree = routing_tree(np.array([r["fingerprint"] for r in some], np.int64), -(-total // shard_size))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            at, shard, home = route(own, tree, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(own[at]), pa.array(home)], ["shard", "fingerprint", "home"])

    def stars(part: pa.Table) -> pa.Table:
        home = part["home"].to_numpy()
        own = part["fingerprint"].to_numpy()
        own = np.concatenate([own[home], own[~home]])
        root = link(own, int(home.sum()), max_bits)
        linked = np.flatnonzero(root != np.arange(len(own)))
        return pa.table({"a": own[linked], "b": own[root[linked]]})

    return connected_components(prints.mapInArrow(deal, "shard long, fingerprint long, home boolean")
                                .groupBy("shard").applyInArrow(stars, "a long, b long"))


def near_copy_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                     text_col: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """One row for each row of ``docs``: its id, the ``carried`` columns, ``fingerprint`` and ``component_id``.

    The component is the smallest id among all documents that can be reached
    over links, the document itself included. Null ids are never the
    smallest; a component of nothing but null ids is null. A null text counts
    as empty. An empty table gives an empty table.
    """
    checkpoint_root(docs.sparkSession)

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield part.select(kept).append_column("fingerprint", pa.array(simhash(part[text_col], shingle)))

    kept = [id_col, *carried]
    schema = docs.select(*kept, F.lit(0).cast("long").alias("fingerprint")).schema
    marked = docs.select(*kept, text_col).mapInArrow(fingerprints, schema).checkpoint()
    texts = marked.groupBy("fingerprint").agg(F.min(id_col).alias("_lowest")).checkpoint()
    roots = link_fingerprints(texts.select("fingerprint"), max_bits)
    member = texts.join(roots, texts["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "_lowest", F.coalesce("root", "fingerprint").alias("_root"))
    lowest = member.groupBy("_root").agg(F.min("_lowest").alias("component_id"))
    return marked.join(member.join(lowest, "_root").select("fingerprint", "component_id", "_root"), "fingerprint").select(
        *kept, "fingerprint", "component_id", *(["_root"] if carried else []))


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Keep one row of each group: of the smallest id, nulls last; of rows that share it, that of the smallest text hash.

    Repeated rows count once. All columns stay as they are.
    """
    key = ["_row", "_row_too"]  # 128 bits that stand for the id and the text
    rows = docs.withColumns({"_row": F.xxhash64(id_col, text_col), "_row_too": F.xxhash64(F.lit(1), text_col, id_col)})
    groups = near_copy_groups(rows, shingle, max_bits, id_col, text_col, tuple(key))
    kept = groups.groupBy("_root").agg(F.min(F.struct(F.col(id_col).isNull(), id_col, *key)).alias("first")).select("first._row", "first._row_too")
    return rows.join(kept, key, "left_semi").dropDuplicates(key).drop(*key)
