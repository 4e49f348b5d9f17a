"""The streaming jobs: current unemployment series, daily release volume,
unemployment alerts, and per-county partner capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from foodlens.functions.current import MONTH_KEY
from foodlens.functions.sql import CURRENT_PARTNERS_SQL
from foodlens.operators.unemployment import spike_alerts
from foodlens.plans.merges import UNEMPLOYMENT_RELEASE_MERGE_SQL
from foodlens.session import checkpoint_root
from foodlens.sources.schemas import PARTNER_ORGS, UNEMPLOYMENT_MONTHLY
from foodlens.sources.upsert import is_folder, merge_batch, read_current

RELEASE_COUNT_SCHEMA = StructType([
    StructField("county_name", StringType()), StructField("year", LongType()),
    StructField("month", LongType()), StructField("released_at", TimestampType()),
    StructField("rows", LongType())])

PARTNER_PLACE_SCHEMA = StructType([
    StructField("partner_id", LongType()), StructField("county", StringType()),
    StructField("annual_meals_delivered", LongType()), StructField("submitted_at", TimestampType())])

# DuckDB statements of each stream's result once the whole feed is processed.
UNEMPLOYMENT_STREAM_CURRENT_SQL = UNEMPLOYMENT_RELEASE_MERGE_SQL

RELEASE_VOLUME_STREAM_SQL = """
SELECT CAST(timezone('UTC', released_at) AS DATE) AS release_date,
       count(*) AS rows,
       count(DISTINCT county_name) AS counties,
       count(*) FILTER (WHERE released_at > first_release) AS revisions
FROM (SELECT *, min(released_at) OVER (PARTITION BY county_name, year, month) AS first_release
      FROM unemployment_monthly)
GROUP BY 1
"""

PARTNER_SUBMISSION_STREAM_SQL = f"""
SELECT county, count(*) AS partners, sum(annual_meals_delivered) AS total_meals
FROM ({CURRENT_PARTNERS_SQL})
GROUP BY county
"""


# Files taken per micro-batch. Each batch rewrites the buckets of the current
# table that it touches, so batches should be large enough that this is rare.
FILES_PER_BATCH = 100


def feed_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read the Parquet files of one feed in ``folder`` as a stream, oldest files first.

    ``file_glob`` names the feed's files, or the folder of part files that
    holds the feed.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    path = f"{folder.rstrip('/')}/{file_glob}"
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", file_glob).parquet(folder)


def _latest_struct(stream: DataFrame, keys: list[str], order: str) -> DataFrame:
    others = [c for c in stream.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")
    return (stream.groupBy(*keys).agg(picked)
                  .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]))


def _run(changes: DataFrame, store: str, keys: list[str], order: str, checkpoint: str,
         columns: list[str]) -> None:
    spark = changes.sparkSession
    checkpoint_root(spark)
    made: list[int] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, store, batch.select(*columns).checkpoint(), keys, order, made)

    query = (changes.writeStream.outputMode("update")
                    .foreachBatch(upsert)
                    .option("checkpointLocation", checkpoint)
                    .trigger(availableNow=True)
                    .start())
    query.awaitTermination()


def unemployment_stream_current(spark: SparkSession, folder: str, store: str, checkpoint: str,
                                file_glob: str = "unemployment_monthly*.parquet",
                                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream unemployment releases and keep the newest release per county-month.

    Returns the stored current series once everything available is processed.
    """
    stream = feed_stream(spark, folder, UNEMPLOYMENT_MONTHLY, file_glob, files_per_batch)
    latest = _latest_struct(stream, MONTH_KEY, "released_at")
    _run(latest, store, MONTH_KEY, "released_at", checkpoint, UNEMPLOYMENT_MONTHLY.fieldNames())
    return read_current(spark, store, UNEMPLOYMENT_MONTHLY)


def release_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86400 * 1000000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def release_volume(release_counts: DataFrame) -> DataFrame:
    """Rows, counties and revisions per release day from per-release row counts.

    A row is a revision when its release is later than the first release of
    its county-month.
    """
    first = F.min("released_at").over(Window.partitionBy(*MONTH_KEY))
    tagged = release_counts.withColumn("_first", first)
    revision_rows = F.when(F.col("released_at") > F.col("_first"), F.col("rows")).otherwise(F.lit(0))
    return (tagged.groupBy(release_day(F.col("released_at")).alias("release_date"))
                  .agg(F.sum("rows").cast("long").alias("rows"),
                       F.countDistinct("county_name").alias("counties"),
                       F.sum(revision_rows).cast("long").alias("revisions")))


def release_volume_stream(spark: SparkSession, folder: str, store: str, checkpoint: str,
                          file_glob: str = "unemployment_monthly*.parquet",
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream unemployment releases, counting rows per release; return daily volume.

    The state holds one running count per release (county-month and release
    time); counts only grow, so the upsert keeps the largest.
    """
    stream = feed_stream(spark, folder, UNEMPLOYMENT_MONTHLY, file_glob, files_per_batch)
    counts = (stream.groupBy(*MONTH_KEY, "released_at")
                    .agg(F.count(F.lit(1)).alias("rows")))
    keys = MONTH_KEY + ["released_at"]
    _run(counts, store, keys, "rows", checkpoint, RELEASE_COUNT_SCHEMA.fieldNames())
    return release_volume(read_current(spark, store, RELEASE_COUNT_SCHEMA))


def unemployment_spike_alerts(spark: SparkSession, folder: str, store: str, checkpoint: str,
                              file_glob: str = "unemployment_monthly*.parquet",
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream unemployment releases into a store of all of them; return the alerts they give.

    Every release is kept once, whenever it arrives, so a stop and a new start
    neither lose nor double an alert.
    """
    stream = feed_stream(spark, folder, UNEMPLOYMENT_MONTHLY, file_glob, files_per_batch)
    _run(stream, store, [*MONTH_KEY, "released_at"], "released_at", checkpoint, UNEMPLOYMENT_MONTHLY.fieldNames())
    return spike_alerts(read_current(spark, store, UNEMPLOYMENT_MONTHLY))


def partner_capacity(current: DataFrame) -> DataFrame:
    """Partner count and meals per county value of the current partners."""
    return (current.groupBy("county")
                   .agg(F.count(F.lit(1)).alias("partners"),
                        F.sum("annual_meals_delivered").alias("total_meals")))


def partner_submission_stream(spark: SparkSession, folder: str, store: str, checkpoint: str,
                              file_glob: str = "partner_orgs*.parquet",
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream partner submissions, keep each partner's latest county and meals,
    and return partner count and meals per county (a moved partner moves)."""
    stream = feed_stream(spark, folder, PARTNER_ORGS, file_glob, files_per_batch).select(
        *PARTNER_PLACE_SCHEMA.fieldNames())
    latest = _latest_struct(stream, ["partner_id"], "submitted_at")
    _run(latest, store, ["partner_id"], "submitted_at", checkpoint, PARTNER_PLACE_SCHEMA.fieldNames())
    return partner_capacity(read_current(spark, store, PARTNER_PLACE_SCHEMA))
