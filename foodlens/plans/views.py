"""The six published views, defined over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foodlens.operators import REPORT_YEAR
from foodlens.operators import counties as co
from foodlens.operators import insecurity as ins
from foodlens.operators import partners as pa
from foodlens.operators import unemployment as un
from foodlens.operators import zips as zi

VIEW_NAMES = ("v_insecurity_trends", "v_partner_efficiency", "v_zip_risk", "v_county_profile",
              "v_unemployment_trends", "v_insecurity_ranking")


_BUILDERS = {
    "v_insecurity_trends": lambda t, year: ins.yearly_changes(t["insecurity"]),
    "v_partner_efficiency": lambda t, year: t["partners"].select(*pa.EFFICIENCY_VIEW_COLUMNS),
    "v_zip_risk": lambda t, year: zi.with_risk_quartile(t["zips"]),
    "v_county_profile": lambda t, year: co.profile_of_current(t["census"], t["food_access"],
                                                              t["unemployment"], t["insecurity"], year),
    "v_unemployment_trends": lambda t, year: un.monthly_changes(t["unemployment"]),
    "v_insecurity_ranking": lambda t, year: ins.rates_ranked(t["insecurity"], year),
}


def view_frame(tables: dict[str, DataFrame], name: str, year: int = REPORT_YEAR) -> DataFrame:
    """One view as a DataFrame over the stored tables."""
    return _BUILDERS[name](tables, year)


def view_frames(tables: dict[str, DataFrame], year: int = REPORT_YEAR) -> dict[str, DataFrame]:
    """The six views as DataFrames over the stored tables.

    ``tables`` maps census, food_access, unemployment, insecurity, zips and
    partners to the stored tables. These hold current rows without repeats,
    and partners and ZIPs are scored, so the views take the rows as they are.
    """
    return {name: view_frame(tables, name, year) for name in VIEW_NAMES}


def register_views(spark: SparkSession, tables: dict[str, DataFrame],
                   year: int = REPORT_YEAR) -> dict[str, DataFrame]:
    """Publish the six views by name so they can be queried with ``spark.sql``."""
    frames = view_frames(tables, year)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return frames
