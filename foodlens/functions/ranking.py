"""Exact global ranks, positions and tiles without a single-task window.

A window with no ``PARTITION BY`` moves every row into one task. These
helpers give the same answers with the work spread over many tasks:

* the rows are range-partitioned on the sort order and checkpointed, so every
  later step sees the same ranges even after a lost executor;
* the size of each range (one number per partition, a bounded list) is
  collected and turned into running offsets;
* a row's global position is its range's offset plus its place inside the
  range; a rank is that of the first row with the same value, which may lie in
  an earlier range.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foodlens.session import checkpoint_root

_PART = "_range_part"
_LOCAL = "_range_local"


def _by_range(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition on ``order``. Without an explicit count, adaptive
    execution sizes the ranges from the data (adjacent ranges are merged,
    so range order is kept)."""
    if partitions:
        return df.repartitionByRange(int(partitions), *order)
    return df.repartitionByRange(*order)


def _offsets(sizes: dict[int, int]) -> list[int]:
    n_parts = max(sizes, default=-1) + 1
    counts = [int(sizes.get(p, 0)) for p in range(n_parts)]
    return [0] + list(accumulate(counts))[:-1]


def _offset_of(offsets: list[int]) -> Column:
    return F.element_at(F.array(*[F.lit(int(o)) for o in offsets]), F.col(_PART) + F.lit(1))


def ordered_index(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> tuple[DataFrame, int]:
    """1-based position of every row in ``order``, plus the row count.

    ``order`` must be a total order (end it with a unique key), otherwise
    positions among equal rows are arbitrary.
    """
    checkpoint_root(df.sparkSession)
    part_id = F.spark_partition_id()
    frozen = (_by_range(df, order, partitions)
                .sortWithinPartitions(*order)
                .withColumn(_PART, part_id)
                .withColumn(_LOCAL, F.monotonically_increasing_id()
                            - F.shiftleft(part_id.cast("long"), 33))
                .checkpoint(eager=True))
    sizes = {r[_PART]: r["count"] for r in frozen.groupBy(_PART).count().collect()}
    offsets = _offsets(sizes)
    total = sum(sizes.values())
    out = frozen.withColumn(name, _offset_of(offsets) + F.col(_LOCAL) + F.lit(1))
    return out.drop(_PART, _LOCAL), total


def running_total(df: DataFrame, order: list[Column], value: str, name: str = "total", position: str = "position",
                  partitions: int | None = None) -> tuple[DataFrame, int]:
    """The sum of the integers ``value`` up to and with each row in ``order``, its 1-based position, and the whole sum.

    ``order`` must be a total order.
    """
    indexed, _ = ordered_index(df, order, position, partitions)
    frozen = _by_range(indexed, [F.col(position)], partitions).withColumn(_PART, F.spark_partition_id()).checkpoint()
    sums = {r[_PART]: int(r["total"] or 0) for r in frozen.groupBy(_PART).agg(F.sum(value).alias("total")).collect()}
    until = F.sum(value).over(Window.partitionBy(_PART).orderBy(position).rowsBetween(Window.unboundedPreceding, 0))
    before = F.get(F.array(*[F.lit(o).cast("long") for o in _offsets(sums)]), F.col(_PART))
    return frozen.withColumn(name, (before + F.coalesce(until, F.lit(0))).cast("long")).drop(_PART), sum(sums.values())


def ntile(df: DataFrame, buckets: int, order: list[Column], name: str = "tile",
          partitions: int | None = None) -> DataFrame:
    """SQL ``NTILE(buckets)`` over a total order: the first ``n mod buckets``
    tiles hold one row more than the rest."""
    indexed, n = ordered_index(df, order, "_tile_pos", partitions)
    q, r = divmod(n, buckets)
    i = F.col("_tile_pos")
    big = F.lit(q + 1)
    head = F.ceil(i / big)
    if q == 0:
        tile = head
    else:
        tail = F.lit(r) + F.ceil((i - F.lit(r * (q + 1))) / F.lit(q))
        tile = F.when(i <= F.lit(r * (q + 1)), head).otherwise(tail)
    return indexed.withColumn(name, tile.cast("int")).drop("_tile_pos")


def competition_rank(df: DataFrame, value: str, name: str = "rank",
                     descending: bool = True, partitions: int | None = None) -> DataFrame:
    """SQL ``RANK()`` over one column: 1 + rows with a strictly better value.

    NULL values rank after all others, at 1 + the number of non-NULL rows.
    Rows are ranked within sorted ranges. Rows of one value may fill several
    ranges, so that a frequent value (or NULL) never lands in one task; the
    rank it has in the first of them is carried on to the others. Four
    numbers for each range reach the driver.
    """
    checkpoint_root(df.sparkSession)
    key = F.col(value)
    order = key.desc_nulls_last() if descending else key.asc_nulls_last()
    frozen = (_by_range(df, [order, F.xxhash64(*df.columns)], partitions)
              .withColumn(_PART, F.spark_partition_id()).checkpoint())
    best, worst = (F.max, F.min) if descending else (F.min, F.max)
    ends = frozen.groupBy(_PART).agg(
        best(value).alias("first"), F.when(F.count(value) == F.count(F.lit(1)), worst(value)).alias("last"))
    last = {r[_PART]: r for r in ends.collect()}
    parts = range(max(last, default=-1) + 1)
    lasts = F.array(*[F.lit(last[p]["last"] if p in last else None).cast(df.schema[value].dataType) for p in parts])
    sizes = {r[_PART]: r for r in frozen.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~key.eqNullSafe(F.get(lasts, F.col(_PART)))).alias("before_last")).collect()} if last else {}

    offsets, carried, seen, rank, previous = [], [], 0, None, None
    for p in parts:
        offsets.append(seen)
        goes_on = p in last and rank is not None and last[p]["first"] == previous
        carried.append(rank if goes_on else None)
        if p in last:
            before = sizes[p]["before_last"]
            rank = rank if goes_on and not before else seen + before + 1
            previous = last[p]["last"]
            seen += sizes[p]["rows"]
    local = F.rank().over(Window.partitionBy(_PART).orderBy(order))
    found = F.get(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PART)) + F.col(_LOCAL)
    going_on = F.get(F.array(*[F.lit(c).cast("long") for c in carried]), F.col(_PART))
    ranked = frozen.withColumn(_LOCAL, local)
    return ranked.withColumn(name, F.when(F.col(_LOCAL) == 1, F.coalesce(going_on, found)).otherwise(found)
                             .cast("long")).drop(_PART, _LOCAL)
