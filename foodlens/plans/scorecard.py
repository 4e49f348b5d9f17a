"""The county scorecard: one row per county gathering the verdicts of the
other county reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodlens.operators import REPORT_YEAR
from foodlens.operators import counties as co
from foodlens.operators import insecurity as ins


def county_scorecard(census: DataFrame, food_access: DataFrame, unemployment: DataFrame,
                     insecurity: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Insecurity rank, risk index and rank, SNAP status, desert and grocery
    tiers, mean unemployment and forecast trajectory of every census county
    of ``year``; NULL where a county is absent from a report.

    Every part is a county-grain table keyed by county name, so the joins
    are between small, equally partitioned inputs.
    """
    parts = [
        ins.insecurity_ranking(insecurity, year).select("county_name", "insecurity_rank"),
        co.county_risk_index(census, food_access, insecurity, year)
          .select("county_name", "weighted_risk_index", "risk_rank"),
        co.snap_coverage_gap(census, insecurity, year).select("county_name", "snap_coverage_status"),
        co.food_desert_tiers(food_access, insecurity, year).select("county_name", "access_label"),
        co.grocery_access_tiers(food_access, insecurity, year)
          .select("county_name", "grocery_access_tier"),
        co.county_profile(census, food_access, unemployment, insecurity, year)
          .select("county_name", "latest_unemployment"),
        ins.insecurity_forecast(insecurity).select("county_name", "trajectory"),
    ]
    out = census.where(F.col("year") == F.lit(year)).select("county_name")
    for part in parts:
        out = out.join(part, "county_name", "left")
    return out.select("county_name", "insecurity_rank", "weighted_risk_index", "risk_rank",
                      "snap_coverage_status", "access_label", "grocery_access_tier",
                      "latest_unemployment", "trajectory")
