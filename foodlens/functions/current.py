"""The "current row per key" and de-duplication of the feeds.

Each is one shuffle on the key. Repeated rows (and hot keys) are collapsed
inside each task before the shuffle, and only the columns a report uses are
read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTH_KEY = ["county_name", "year", "month"]


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Per key, the whole row with the greatest ``order`` value.

    Rows that tie on ``keys`` and ``order`` must be copies of each other,
    which the feeds guarantee, so the pick is deterministic. Written as a
    ``row_number() = 1`` filter, which Spark runs as a per-task top-1 before
    the shuffle (so a key repeated in a third of all rows sends one row per
    task) and through which unused columns are pruned down to the scan.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (df.withColumn("_newest", F.row_number().over(newest))
              .where(F.col("_newest") == F.lit(1))
              .drop("_newest"))


def distinct_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse exact repeats of rows that are identical whenever ``keys`` agree."""
    return df.dropDuplicates(keys)


def current_months(unemployment: DataFrame) -> DataFrame:
    """Per county, year and month the row of the latest release."""
    return latest_per_key(unemployment, MONTH_KEY, "released_at")


def current_partners(partners: DataFrame) -> DataFrame:
    """Per partner the latest submission; repeats collapse."""
    return latest_per_key(partners, ["partner_id"], "submitted_at")


def distinct_insecurity(insecurity: DataFrame) -> DataFrame:
    """Insecurity rows with exact repeats collapsed (one per county spelling and year)."""
    return distinct_by_key(insecurity, ["county_name", "year"])


def distinct_zips(zips: DataFrame) -> DataFrame:
    """ZIP rows with exact repeats collapsed (one per ZIP code)."""
    return distinct_by_key(zips, ["zip_code"])
