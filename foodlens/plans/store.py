"""The nightly store refresh.

Reads the six feeds with fixed schemas, derives the stored tables, writes
five CSV extracts for reporting tools, and publishes all of it at once, with
six views. Until then readers see the store as the refresh before left it,
so a stop midway is never visible, and a rerun leaves the same outputs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from foodlens.functions.current import current_months, distinct_insecurity
from foodlens.operators import REPORT_YEAR
from foodlens.operators import unemployment as un
from foodlens.operators import partners as pa
from foodlens.operators import zips as zi
from foodlens.plans.views import register_views, view_frame, view_frames
from foodlens.sources.schemas import INPUT_SCHEMAS
from foodlens.sources.tables import Inputs, export_csv, read_inputs, table_path, write_table
from foodlens.sources.upsert import file_system

STORED_TABLES = ("census", "food_access", "unemployment", "insecurity", "zips", "partners")
_FOLDERS = ("a", "b")
_PUBLISHED = re.compile(r"_published-(\d+)-([ab])$")
EXTRACTS = ("county_profile", "partner_efficiency", "zip_risk", "insecurity_trends")


def derive_tables(inputs: Inputs) -> dict[str, DataFrame]:
    """The six stored tables derived from the feeds."""
    return {
        "census": inputs.census,
        "food_access": inputs.food_access,
        "unemployment": current_months(inputs.unemployment),
        "insecurity": distinct_insecurity(inputs.insecurity),
        "zips": zi.scored_zips(inputs.zips),
        "partners": pa.scored_partners(inputs.partners),
    }


def _published(spark: SparkSession, store_root: str) -> tuple[int, str]:
    """The number of the latest refresh that finished and the folder it wrote, or 0 and the one that isn't next."""
    fs, root = file_system(spark, store_root)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    marks = [_PUBLISHED.match(name) for name in names]
    return max(((int(m[1]), m[2]) for m in marks if m), default=(0, _FOLDERS[1]))


def current_root(spark: SparkSession, store_root: str) -> str | None:
    """The folder with the tables and extracts of the latest refresh that finished; None before the first."""
    number, folder = _published(spark, store_root)
    return f"{store_root.rstrip('/')}/{folder}" if number else None


def _read_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(table_path(f"{root}/tables", name)) for name in STORED_TABLES}


def read_store(spark: SparkSession, store_root: str) -> dict[str, DataFrame]:
    """The stored tables of the latest finished refresh; before the first they are empty."""
    root = current_root(spark, store_root)
    return _read_tables(spark, root) if root else derive_tables(_empty_inputs(spark))


def extract_path(spark: SparkSession, store_root: str, name: str) -> str:
    """Where the latest finished refresh wrote an extract."""
    return f"{current_root(spark, store_root)}/extracts/{name}"


def _empty_inputs(spark: SparkSession) -> Inputs:
    empty = {name: spark.createDataFrame([], schema) for name, schema in INPUT_SCHEMAS.items()}
    return Inputs(census=empty["county_census"], food_access=empty["food_access"],
                  unemployment=empty["unemployment_monthly"], insecurity=empty["insecurity_yearly"],
                  zips=empty["zip_indicators"], partners=empty["partner_orgs"])


def load_view(spark: SparkSession, store_root: str, name: str, year: int = REPORT_YEAR) -> DataFrame:
    """One published view over the stored tables, kept in memory for repeated use.

    Until a first refresh has finished the view is empty, with the columns it
    would have. A later one that stops midway changes nothing.
    """
    return view_frame(read_store(spark, store_root), name, year).persist()


def export_unemployment_year(unemployment: DataFrame, path: str, year: int = REPORT_YEAR) -> str:
    """CSV extract of one year of month-over-month unemployment change.

    The change is taken over the whole series first, so January compares
    with the December before it.
    """
    return export_csv(un.unemployment_year_extract(unemployment, year), path)


def _write_counted(df: DataFrame, write) -> int:
    """Run ``write`` on ``df`` and return the number of rows it wrote.

    The count is gathered by the write itself (an observed metric), so
    outputs are not scanned a second time.
    """
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return int(seen.get["rows"])


def refresh(spark: SparkSession, inputs_root: str, store_root: str,
            year: int = REPORT_YEAR) -> DataFrame:
    """Run the whole refresh and return one row per written output:
    ``output``, ``kind`` ('table' or 'extract') and ``rows`` written.

    Two folders take turns. Readers see the other one until everything is
    written and an empty file names the new one. Replacing the tables of the
    refresh before last ends what still reads them.
    """
    inputs = read_inputs(spark, inputs_root)
    number, folder = _published(spark, store_root)
    folder = _FOLDERS[1 - _FOLDERS.index(folder)]
    root = f"{store_root.rstrip('/')}/{folder}"
    tables_root = f"{root}/tables"
    counts = []
    for name, df in derive_tables(inputs).items():
        rows = _write_counted(df, lambda d, n=name: write_table(d, tables_root, n))
        counts.append((name, "table", rows))
    stored = _read_tables(spark, root)
    views = view_frames(stored, year)
    extracts = {
        "county_profile": views["v_county_profile"],
        "partner_efficiency": views["v_partner_efficiency"],
        "zip_risk": views["v_zip_risk"],
        "insecurity_trends": views["v_insecurity_trends"],
        f"unemployment_{year}": views["v_unemployment_trends"].where(F.col("year") == F.lit(year)),
    }
    for name, df in extracts.items():
        rows = _write_counted(df, lambda d, n=name: export_csv(d, f"{root}/extracts/{n}"))
        counts.append((name, "extract", rows))
    fs, mark = file_system(spark, f"{store_root.rstrip('/')}/_published-{number + 1:010d}-{folder}")
    fs.create(mark).close()
    register_views(spark, stored, year)
    return spark.createDataFrame(counts, "output string, kind string, rows bigint")
