"""Whiten embedding vectors: project them on their main directions, scaled to unit variance.

Vectors are scaled and rounded down to integers, so that everything up to the
covariance matrix is exact and doesn't depend on how rows are partitioned.
Cross-products are taken from bit planes: the entries of a dimension, less
their smallest, are cut into their bits, and the k-th bits of 64 rows make
one word. Two words ANDed and counted tell in how many rows both bits are
set; weighted by the bits' places and summed, that is the product of two
dimensions. A dimension of ones stands in front, whose products are the
number of rows and the sums of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodlens.session import checkpoint_root

_LIMB = 40  # bits of a product's parts, which are summed one by one
_LIMBS = 4
_LONG = 2.0 ** 63


@dataclass
class Whitening:
    """``n`` vectors with ``sums`` (exact integers); ``directions`` (dimensions, components) and their ``variances``.

    A component without variance has direction 0. ``explained`` is each
    component's share of the total variance; ``identity_error`` is how far the
    whitened vectors' covariance is from the identity, at its worst entry.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    scale: int
    identity_error: float | None = None

    def project(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For integer vectors: their centred entries times ``n`` (exact), and the whitened coordinates."""
        reach = int(np.abs(x).max(initial=0)) * self.n + max(map(abs, self.sums.tolist()), default=0)
        exact = np.int64 if reach < 2 ** 62 else object
        off = x.astype(exact) * self.n - self.sums.astype(exact)
        with np.errstate(divide="ignore", invalid="ignore"):
            return off, (off / self.n).astype(float) @ (self.directions / np.sqrt(self.variances))


def integers(vectors: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole (not null, all entries finite), and those as integers, filled up with zeros to ``size``.

    Integers are held within 64 bits.
    """
    vectors = vectors.cast(pa.large_list(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    whole = vectors.is_valid().to_numpy(zero_copy_only=False)
    finite = np.isfinite(values)
    whole[row[~finite]] = False
    out = np.zeros((len(vectors), size), np.int64)
    scaled = np.floor(values[finite] * scale)
    out[row[finite], place[finite]] = np.clip(scaled, -_LONG, np.nextafter(_LONG, 0)).astype(np.int64)
    return whole, out[whole]


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of ``(1, x)`` times ``(1, x)`` transposed, as Python integers."""
    rows, size = len(x), x.shape[1] + 1
    low = np.zeros(size, np.int64)
    low[1:] = x.min(0)
    above = np.zeros((size, -(-rows // 64) * 64), np.uint64)
    above[0, :rows] = 1
    above[1:, :rows] = (x.view(np.uint64) - low[1:].view(np.uint64)).T
    bits = max(1, int(above.max()).bit_length())
    planes = np.stack([np.packbits((above >> np.uint64(k) & np.uint64(1)).astype(np.uint8), axis=1) for k in range(bits)], 1)
    planes = planes.reshape(size * bits, -1).view(np.uint64)
    both = np.zeros((len(planes), len(planes)), np.int64)
    for k, plane in enumerate(planes):
        both[k, k:] = both[k:, k] = np.bitwise_count(planes[k:] & plane).sum(1, dtype=np.int64)
    weight = np.array([1 << k for k in range(bits)], object)
    product = both.astype(object).reshape(size, bits, size, bits).dot(weight)
    product = product.transpose(0, 2, 1).dot(weight)
    low = low.astype(object)
    return product + np.outer(low, product[0]) + np.outer(product[0], low) + rows * np.outer(low, low)


def _summed(parts: DataFrame, size: int, kind: type) -> np.ndarray:
    """Sum matrices given as ``i, j`` and the entry's parts, each 2**40 times the one before."""
    names = [c for c in parts.columns if c not in ("i", "j")]
    total = np.zeros((size, size), kind)
    for r in parts.groupBy("i", "j").agg(*(F.sum(c).alias(c) for c in names)).collect():
        total[r["i"], r["j"]] = sum(r[c] * (1 << _LIMB * k) for k, c in enumerate(names))
    return total


def fit(rows: DataFrame, components: int = 4, vector_col: str = "embedding", scale: int = 256) -> Whitening | None:
    """Fit on the distinct integer vectors ``floor(scale * entry)``; None if there are none.

    Null vectors and those with null or non-finite entries are left out, and
    shorter vectors are filled up with zeros. What reaches the driver is one
    number for each pair of dimensions.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    vectors = rows.select(F.col(vector_col).alias("v")).filter("v is not null")
    size = vectors.agg(F.max(F.size("v"))).first()[0]
    if not size:
        return None

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = integers(batch["v"], size, scale)
            narrow = np.abs(x).max(1, initial=0) < 1 << 15  # equal vectors are written alike in any batch
            for part, kind in ((x[narrow], "<i2"), (x[~narrow], "<i8")):
                if len(part):
                    yield pa.RecordBatch.from_arrays([pa.array(map(bytes, part.astype(kind)), pa.binary())], ["x"])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            wide = pc.equal(pc.binary_length(batch["x"]), 8 * size)
            for part, kind in ((batch["x"].filter(pc.invert(wide)), "<i2"), (batch["x"].filter(wide), "<i8")):
                if len(part):
                    yield np.frombuffer(b"".join(part.to_pylist()), kind).reshape(-1, size).astype(np.int64)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(cross_products, unpacked(batches)))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(size + 1)
            flat = total[i, j]
            parts = [(flat >> _LIMB * k) & ((1 << _LIMB) - 1) for k in range(_LIMBS - 1)] + [flat >> _LIMB * (_LIMBS - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *(pa.array(p.astype(np.int64)) for p in parts)],
                                             ["i", "j", "p0", "p1", "p2", "p3"])

    distinct = vectors.mapInArrow(pack, "x binary").distinct().checkpoint()
    total = _summed(distinct.mapInArrow(scatter, "i int, j int, p0 long, p1 long, p2 long, p3 long"), size + 1, object)
    n, sums = total[0, 0], total[0, 1:]
    if not n:
        return None
    centred = n * total[1:, 1:] - np.outer(sums, sums)
    variance = np.array([[centred[min(i, j), max(i, j)] / (n * n) for j in range(size)] for i in range(size)])
    values, directions = np.linalg.eigh(variance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    spread = float(np.trace(variance))
    flat = values <= np.finfo(float).eps * size * spread
    found = Whitening(n, sums, np.where(flat, 0, directions), np.where(flat, 0, values),
                      np.where(flat, 0, values) / spread if spread else np.full(len(values), np.nan), scale)
    kept = np.flatnonzero(~flat)
    if len(kept):
        def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(kept) + 1,) * 2)
            for x in unpacked(batches):
                white = np.column_stack([np.ones(len(x)), found.project(x)[1][:, kept]])
                total += white.T @ white
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())], ["i", "j", "p0"])

        white = _summed(distinct.mapInArrow(covariance, "i int, j int, p0 double"), len(kept) + 1, float) / n
        found.identity_error = float(np.abs(white[1:, 1:] - np.outer(white[0, 1:], white[0, 1:]) - np.eye(len(kept))).max())
    return found


def whiten(rows: DataFrame, whitening: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The id of every row with a whole vector, its ``deviation`` and the ``whitened`` coordinates.

    The deviation is the squared distance from the mean times n squared, an
    exact integer; null if it has over 38 digits. The coordinate of a
    component without variance is null. Repeated rows each count; without a
    fit there are no rows.
    """
    kind = rows.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, deviation decimal(38, 0), whitened array<double>"
    if whitening is None:
        return rows.sparkSession.createDataFrame([], schema)
    size = len(whitening.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, x = integers(batch[vector_col], size, whitening.scale)
            off, white = whitening.project(x)
            if off.dtype != object and size * int(np.abs(off).max(initial=0)) ** 2 >= 2 ** 63:
                off = off.astype(object)
            square = (off * off).sum(1)
            if square.dtype == object:
                square = pa.array([Decimal(int(s)) if s < 10 ** 38 else None for s in square], pa.decimal128(38, 0))
            else:
                square = pa.array(square).cast(pa.decimal128(38, 0))
            ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            white = pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch[id_col].filter(pa.array(whole)), square, white], [id_col, "deviation", "whitened"])

    return rows.select(id_col, vector_col).mapInArrow(run, schema)
