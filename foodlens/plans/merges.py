"""Batch upserts of the release feeds into current tables.

The unemployment feed delivers revised figures for months already
published, and partners resubmit their figures; both are merged into a
stored table that keeps the newest row per key.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodlens.functions.current import MONTH_KEY
from foodlens.functions.sql import CURRENT_MONTHS_SQL, CURRENT_PARTNERS_SQL
from foodlens.sources.schemas import PARTNER_ORGS, UNEMPLOYMENT_MONTHLY
from foodlens.sources.upsert import merge_batch, read_current

# DuckDB statements of what the merged tables hold once every batch is in:
# the newest row per key over the whole feed, repeats collapsed.
UNEMPLOYMENT_RELEASE_MERGE_SQL = f"""
SELECT county_name, year, month, unemployment_rate, labor_force, employed, unemployed, released_at
FROM ({CURRENT_MONTHS_SQL})
"""

PARTNER_CURRENT_SQL = f"""
SELECT partner_id, partner_name, county, org_type, annual_budget_usd, annual_meals_delivered,
       population_served, geographic_reach_score, year_established, volunteers, submitted_at
FROM ({CURRENT_PARTNERS_SQL})
"""


def release_batches(df: DataFrame, ts: str) -> list[tuple[int, DataFrame]]:
    """Split a feed into batches by calendar year (UTC) of ``ts``, oldest first.

    Only the list of years (a handful of values) is collected; each batch
    stays a distributed DataFrame. A batch is a plain range on ``ts``, so
    Parquet skips row groups outside it (the feeds arrive in time order).
    """
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    year = F.year(F.to_utc_timestamp(F.col(ts), tz))
    years = sorted(r[0] for r in df.select(year.alias("y")).distinct().collect() if r[0] is not None)

    def start(y: int) -> F.Column:
        return F.lit(datetime(y, 1, 1, tzinfo=timezone.utc))

    return [(y, df.where((F.col(ts) >= start(y)) & (F.col(ts) < start(y + 1)))) for y in years]


def merge_unemployment_releases(spark: SparkSession, store: str, batch: DataFrame,
                                made: list[int] | None = None) -> int:
    """Upsert one batch of unemployment releases (newest release per county-month wins)."""
    return merge_batch(spark, store, batch.select(*UNEMPLOYMENT_MONTHLY.fieldNames()),
                       MONTH_KEY, "released_at", made)


def merge_partner_submissions(spark: SparkSession, store: str, batch: DataFrame,
                              made: list[int] | None = None) -> int:
    """Upsert one batch of partner submissions (latest submission per partner wins)."""
    return merge_batch(spark, store, batch.select(*PARTNER_ORGS.fieldNames()),
                       ["partner_id"], "submitted_at", made)


def current_unemployment(spark: SparkSession, store: str) -> DataFrame:
    return read_current(spark, store, UNEMPLOYMENT_MONTHLY)


def current_partner_table(spark: SparkSession, store: str) -> DataFrame:
    return read_current(spark, store, PARTNER_ORGS)


def unemployment_release_merge(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Merge the feed into ``store`` one release year at a time; return the stored series.

    The store may hold earlier feeds: rows are added to it, and a row that is
    older than the stored one changes nothing. The run leaves its latest two
    snapshots.
    """
    made: list[int] = []
    for _, batch in release_batches(feed, "released_at"):
        merge_unemployment_releases(spark, store, batch, made)
    return current_unemployment(spark, store)


def partner_current(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Merge partner submissions into ``store`` one submission year at a time."""
    made: list[int] = []
    for _, batch in release_batches(feed, "submitted_at"):
        merge_partner_submissions(spark, store, batch, made)
    return current_partner_table(spark, store)
