"""A keyed table kept current by upserts, stored as Parquet in buckets of keys.

Each merge writes a new version of the buckets that its batch touches,
``<store>/version=<n>/bucket=<b>-of-<all>``, with the newest row per key of
what they held and the batch. Other buckets stay as they are. Spark marks a
finished write with ``_SUCCESS``; readers take each bucket from its highest
finished version, so a merge stopped midway is never visible. A version is
never written twice. Merging the same rows again, or older ones, changes
nothing, because the newest row per key wins.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foodlens.functions.current import latest_per_key

_VERSION = re.compile(r"^version=(\d+)$")
_BUCKET = re.compile(r"^bucket=(\d+-of-(\d+))$")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as that knows it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, in any file system that Spark reads."""
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = file_system(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def version_path(store: str, version: int) -> str:
    return f"{store.rstrip('/')}/version={version:010d}"


def _versions(spark: SparkSession, store: str) -> dict[int, set[str] | None]:
    """The buckets in every version, ascending; None where the write didn't finish."""
    found: dict[int, set[str] | None] = {}
    for number in sorted(int(m[1]) for m in map(_VERSION.match, _names(spark, store)) if m):
        names = _names(spark, version_path(store, number))
        found[number] = {m[1] for m in map(_BUCKET.match, names) if m} if "_SUCCESS" in names else None
    return found


def finished_versions(spark: SparkSession, store: str) -> list[int]:
    """Numbers of the versions whose write finished, ascending."""
    return [number for number, buckets in _versions(spark, store).items() if buckets is not None]


def _places(versions: dict[int, set[str] | None], until: int | None = None) -> dict[str, int]:
    """The version that each bucket is read from, as things stood after version ``until``."""
    return {bucket: number for number, buckets in versions.items() if until is None or number <= until for bucket in buckets or ()}


def _read(spark: SparkSession, store: str, places: dict[str, int], schema: StructType) -> DataFrame:
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{version_path(store, number)}/bucket={bucket}" for bucket, number in places.items()))


def read_current(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The rows after the latest finished merge; none, with ``schema``, before the first."""
    return _read(spark, store, _places(_versions(spark, store)), schema)


def merge_batch(spark: SparkSession, store: str, batch: DataFrame, keys: list[str], order: str,
                made: list[int] | None = None, buckets: int = 16) -> int:
    """Upsert ``batch`` into the store as a new version and return its number; an empty batch makes none.

    Per key the row with the greatest ``order`` value wins; rows that tie on
    keys and order must be copies. ``buckets`` is how many the store is cut
    into by its first merge; later ones keep that. Choose it so that a bucket
    is worth rewriting for one changed row. The batch is read twice, so store
    or checkpoint one that is costly to compute.

    ``made`` lists the versions that one run has written so far. The new one
    is added to it, and those listed that neither the current rows nor the
    ones before this merge need are removed. Versions of other runs are never
    touched.
    """
    versions = _versions(spark, store)
    places = _places(versions)
    total = int(_BUCKET.match(f"bucket={next(iter(places))}")[2]) if places else buckets
    bucket = F.concat(F.pmod(F.xxhash64(*keys), F.lit(total)), F.lit(f"-of-{total}"))
    touched = {r[0] for r in batch.select(bucket).distinct().collect()}
    version = max(versions, default=0) + bool(touched)
    if touched:
        old = _read(spark, store, {b: n for b, n in places.items() if b in touched}, batch.schema)
        (latest_per_key(old.select(*batch.columns).unionByName(batch), keys, order).withColumn("bucket", bucket)
         .hint("rebalance", "bucket").write.partitionBy("bucket").parquet(version_path(store, version)))
    if made is not None and touched:
        needed = set(places.values())
        for old_version in [n for n in made if n not in needed]:
            fs, path = file_system(spark, version_path(store, old_version))
            fs.delete(path, True)
            made.remove(old_version)
        made.append(version)
    return version
