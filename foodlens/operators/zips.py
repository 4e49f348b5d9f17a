"""ZIP-level risk: scores, quartiles, bands, county comparisons and nearby partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foodlens.functions.current import current_partners, distinct_by_key, distinct_zips
from foodlens.functions.numeric import round_half_up
from foodlens.functions.sql import CURRENT_PARTNERS_SQL, SCORED_PARTNERS_SQL, SCORED_ZIPS_SQL, ZIP_RISK_SQL
from foodlens.functions.ranking import ntile
from foodlens.functions.scoring import (RISK_WEIGHTS, quartile_label, risk_band, risk_terms,
                                        with_partner_scores, with_risk_score)

ZIP_COLUMNS = ["zip_code", "county", "latitude", "longitude", "poverty_rate",
               "unemployment_rate", "food_desert_score", "snap_participation_rate",
               "median_income", "total_pop"]

# Names of the four weighted terms of the risk score, in formula order.
RISK_FACTORS = ("Poverty Rate", "Unemployment Rate", "Food Desert Score", "SNAP Gap")

def _riskiest_first():
    return [F.col("raw_risk_score").desc_nulls_last(), F.col("zip_code").asc()]


def scored_zips(zips: DataFrame, weights=RISK_WEIGHTS) -> DataFrame:
    """Distinct ZIP rows with ``raw_risk_score`` added (the stored ZIP table)."""
    return with_risk_score(distinct_zips(zips).select(*ZIP_COLUMNS), weights)


def zip_risk(zips: DataFrame, buckets: int = 4) -> DataFrame:
    """The ZIP risk view: every ZIP with its score and quartile over all ZIPs (1 riskiest)."""
    return with_risk_quartile(scored_zips(zips), buckets)


def with_risk_quartile(scored: DataFrame, buckets: int = 4) -> DataFrame:
    """Scored ZIPs with their quartile over all of them (1 riskiest)."""
    return ntile(scored, buckets, _riskiest_first(), "risk_quartile")


def zip_risk_quartiles(zips: DataFrame) -> DataFrame:
    """All ZIPs in four risk quartiles labelled Critical, High, Moderate and Low."""
    return (zip_risk(zips)
            .select("zip_code", "county", "raw_risk_score", "poverty_rate",
                    "unemployment_rate", "food_desert_score", "risk_quartile",
                    quartile_label("risk_quartile").alias("risk_label"))
            .orderBy(*_riskiest_first()))


def yearly_scores(yearly: DataFrame) -> DataFrame:
    """Distinct ZIP-year rows with ``risk_score`` in full (4 decimals)."""
    return with_risk_score(distinct_by_key(yearly, ["zip_code", "year"]), name="risk_score", digits=4)


def zip_risk_trend(yearly: DataFrame) -> DataFrame:
    """Each ZIP's score by year, its change from the previous existing year and its
    rank among the ZIPs of the year.

    Ranks count rows per different score first: a year has few of those,
    however many ZIPs it holds.
    """
    scored = yearly_scores(yearly).select("zip_code", "year", "risk_score")
    score = F.col("risk_score")
    before = (Window.partitionBy("year").orderBy(score.desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (scored.groupBy("year", "risk_score").agg(F.count(F.lit(1)).alias("_rows"))
             .select(F.col("year").alias("_year"), score.alias("_score"),
                     (F.coalesce(F.sum("_rows").over(before), F.lit(0)) + 1).alias("risk_rank")))
    change = round_half_up(score - F.lag(score).over(Window.partitionBy("zip_code").orderBy("year")), 4)
    return (scored.withColumn("risk_change", change)
            .join(ranks, (F.col("year") == F.col("_year")) & score.eqNullSafe(F.col("_score")))
            .select("zip_code", "year", "risk_score", "risk_change", "risk_rank"))


def county_zip_risk(zips: DataFrame, county: str = "Veltmoor") -> DataFrame:
    """Every ZIP of one county with its score and indicators, riskiest first."""
    return (scored_zips(zips)
            .where(F.col("county") == F.lit(county))
            .select("zip_code", "county", "raw_risk_score", "poverty_rate",
                    "unemployment_rate", "food_desert_score", "snap_participation_rate",
                    "median_income")
            .orderBy(*_riskiest_first()))


def zip_directory(zips: DataFrame) -> DataFrame:
    """Every distinct ZIP code, sorted as text."""
    return zips.select("zip_code").distinct().orderBy("zip_code")


def county_mean_scores(scored: DataFrame) -> DataFrame:
    """Unweighted mean ZIP score per county (aggregated before joining back)."""
    return (scored.where(F.col("county").isNotNull())
                  .groupBy("county").agg(F.avg("raw_risk_score").alias("county_avg")))


def zip_vs_county(zips: DataFrame) -> DataFrame:
    """Every ZIP's score against the mean score of its county."""
    scored = scored_zips(zips)
    return (scored.join(county_mean_scores(scored), "county", "left")
                  .select("zip_code", "county", "raw_risk_score", "county_avg",
                          (F.col("raw_risk_score") - F.col("county_avg")).alias("delta")))


def zip_lookup(zips: DataFrame, zip_codes) -> DataFrame:
    """Indicator card per requested ZIP: score, band, county mean and difference.

    ``zip_codes`` is a list of codes or a DataFrame with a ``zip_code``
    column; codes are matched exactly as text, unknown codes give no row and
    a code requested twice gives one row. County means cover all ZIPs.
    """
    scored = scored_zips(zips)
    if isinstance(zip_codes, DataFrame):
        wanted = scored.join(zip_codes.select("zip_code"), "zip_code", "left_semi")
    else:
        wanted = scored.where(F.col("zip_code").isin([str(z) for z in zip_codes]))
    return (wanted.join(county_mean_scores(scored), "county", "left")
                  .select("zip_code", "county", "raw_risk_score", "poverty_rate",
                          "unemployment_rate", "food_desert_score", "snap_participation_rate",
                          risk_band("raw_risk_score").alias("risk_band"), "county_avg",
                          (F.col("raw_risk_score") - F.col("county_avg")).alias("delta")))


def zip_risk_band(zips: DataFrame) -> DataFrame:
    """Left-closed risk band of every ZIP's score."""
    return scored_zips(zips).select("zip_code", "raw_risk_score",
                                    risk_band("raw_risk_score").alias("risk_band"))


def risk_factor_breakdown(zips: DataFrame, weights=RISK_WEIGHTS) -> DataFrame:
    """The four weighted terms of each ZIP's risk score, one row per term, unrounded."""
    terms = risk_terms(weights=weights)
    wide = distinct_zips(zips).select(
        "zip_code", *[t.alias(f"_t{i}") for i, t in enumerate(terms)])
    pairs = ", ".join(f"'{name}', _t{i}" for i, name in enumerate(RISK_FACTORS))
    return wide.selectExpr("zip_code", f"stack({len(RISK_FACTORS)}, {pairs}) as (factor, contribution)")


def zip_county_risk_summary(zips: DataFrame) -> DataFrame:
    """Per county value: ZIP count, mean and highest score, and ZIPs in quartile 1."""
    return (zip_risk(zips)
            .groupBy("county")
            .agg(F.count(F.lit(1)).alias("zips"),
                 F.avg("raw_risk_score").alias("mean_score"),
                 F.max("raw_risk_score").alias("max_score"),
                 F.sum(F.when(F.col("risk_quartile") == F.lit(1), 1).otherwise(0))
                 .cast("long").alias("critical_zips")))


def underserved_high_risk_zips(zips: DataFrame, partners: DataFrame) -> DataFrame:
    """Riskiest-quartile ZIPs whose county has no current partner organization."""
    served = (current_partners(partners).select("county")
              .where(F.col("county").isNotNull()).distinct())
    return (zip_risk(zips)
            .where((F.col("risk_quartile") == F.lit(1)) & F.col("county").isNotNull())
            .join(served, "county", "left_anti")
            .select("zip_code", "county", "raw_risk_score"))


def top_partners_per_county(partners: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-scoring current partners of every county, with their position.

    The filter on the row number lets Spark keep only the top ``k`` per
    county inside each task before the shuffle, so a county holding a large
    share of all partners costs no more than the others.
    """
    scored = with_partner_scores(current_partners(partners)).where(F.col("county").isNotNull())
    best = Window.partitionBy("county").orderBy(
        F.col("composite_efficiency_score").desc_nulls_last(), F.col("partner_id").asc())
    return (scored.withColumn("position", F.row_number().over(best))
                  .where(F.col("position") <= F.lit(k))
                  .withColumn("position", F.col("position").cast("int")))


def top_partners_for_zip(zips: DataFrame, partners: DataFrame, k: int = 3) -> DataFrame:
    """For every ZIP the ``k`` best partners of its county (same county; no distance)."""
    places = distinct_zips(zips).select("zip_code", "county").where(F.col("county").isNotNull())
    return (places.join(top_partners_per_county(partners, k), "county", "inner")
                  .select("zip_code", "county", "position", "partner_id", "partner_name",
                          "efficiency_tier", "annual_meals_delivered",
                          "composite_efficiency_score"))


# DuckDB statements of what the reports above return, used by the tests.

_Z = f"({SCORED_ZIPS_SQL})"
_ZR = f"({ZIP_RISK_SQL})"
_COUNTY_AVG = f"(SELECT county, avg(raw_risk_score) AS county_avg FROM {_Z} WHERE county IS NOT NULL GROUP BY county)"

SCORED_ZIPS_QUERY_SQL = f"SELECT * FROM {_Z}"

ZIP_RISK_QUERY_SQL = f"SELECT * FROM {_ZR}"

ZIP_RISK_QUARTILES_SQL = f"""
SELECT zip_code, county, raw_risk_score, poverty_rate, unemployment_rate, food_desert_score,
       risk_quartile,
       CASE risk_quartile WHEN 1 THEN 'Critical' WHEN 2 THEN 'High' WHEN 3 THEN 'Moderate'
            WHEN 4 THEN 'Low' END AS risk_label
FROM {_ZR}
"""

COUNTY_ZIP_RISK_SQL = f"""
SELECT zip_code, county, raw_risk_score, poverty_rate, unemployment_rate, food_desert_score,
       snap_participation_rate, median_income
FROM {_Z} WHERE county = 'Veltmoor'
"""

ZIP_DIRECTORY_SQL = "SELECT DISTINCT zip_code FROM zip_indicators"

ZIP_VS_COUNTY_SQL = f"""
SELECT z.zip_code, z.county, z.raw_risk_score, a.county_avg, z.raw_risk_score - a.county_avg AS delta
FROM {_Z} z LEFT JOIN {_COUNTY_AVG} a ON a.county = z.county
"""

_BAND = """CASE WHEN raw_risk_score >= 70 THEN 'Critical' WHEN raw_risk_score >= 50 THEN 'High'
            WHEN raw_risk_score >= 30 THEN 'Moderate' ELSE 'Low' END"""

ZIP_LOOKUP_ALL_CODES_SQL = f"""
SELECT z.zip_code, z.county, z.raw_risk_score, z.poverty_rate, z.unemployment_rate, z.food_desert_score,
       z.snap_participation_rate, {_BAND} AS risk_band, a.county_avg,
       z.raw_risk_score - a.county_avg AS delta
FROM {_Z} z LEFT JOIN {_COUNTY_AVG} a ON a.county = z.county
WHERE z.zip_code IN (SELECT zip_code FROM zip_indicators)
"""

ZIP_RISK_BAND_SQL = f"SELECT zip_code, raw_risk_score, {_BAND} AS risk_band FROM {_Z}"

RISK_FACTOR_BREAKDOWN_SQL = """
WITH z AS (SELECT DISTINCT * FROM zip_indicators)
SELECT zip_code, 'Poverty Rate' AS factor, 0.35e0 * poverty_rate AS contribution FROM z
UNION ALL SELECT zip_code, 'Unemployment Rate', 0.25e0 * unemployment_rate FROM z
UNION ALL SELECT zip_code, 'Food Desert Score', 0.25e0 * food_desert_score FROM z
UNION ALL SELECT zip_code, 'SNAP Gap', 0.15e0 * (100e0 - snap_participation_rate) FROM z
"""

ZIP_COUNTY_RISK_SUMMARY_SQL = f"""
SELECT county, count(*)::BIGINT AS zips, avg(raw_risk_score) AS mean_score, max(raw_risk_score) AS max_score,
       count(*) FILTER (WHERE risk_quartile = 1)::BIGINT AS critical_zips
FROM {_ZR} GROUP BY county
"""

UNDERSERVED_HIGH_RISK_ZIPS_SQL = f"""
SELECT zip_code, county, raw_risk_score FROM {_ZR}
WHERE risk_quartile = 1 AND county IS NOT NULL
  AND county NOT IN (SELECT county FROM ({CURRENT_PARTNERS_SQL}) WHERE county IS NOT NULL)
"""

TOP_PARTNERS_FOR_ZIP_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY county ORDER BY composite_efficiency_score DESC NULLS LAST,
                                                                 partner_id ASC)::INTEGER AS position
           FROM ({SCORED_PARTNERS_SQL}) WHERE county IS NOT NULL)
SELECT z.zip_code, z.county, p.position, p.partner_id, p.partner_name, p.efficiency_tier,
       p.annual_meals_delivered, p.composite_efficiency_score
FROM (SELECT DISTINCT zip_code, county FROM zip_indicators WHERE county IS NOT NULL) z
JOIN p ON p.county = z.county AND p.position <= 3
"""
