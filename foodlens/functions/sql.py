"""Shared pieces of the DuckDB SQL that states, independently of the Spark
code, what several reports return. The tests run both and compare them.

The SQL reads the six feeds as views named after them.
"""


def sql_round(expr: str, digits: int) -> str:
    """Half-up rounding of a double on its shortest decimal form, as Spark rounds."""
    return f"round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), {digits})::DOUBLE"


CURRENT_MONTHS_SQL = """
SELECT * FROM unemployment_monthly
QUALIFY row_number() OVER (PARTITION BY county_name, year, month ORDER BY released_at DESC) = 1
"""

CURRENT_PARTNERS_SQL = """
SELECT * FROM partner_orgs
QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY submitted_at DESC) = 1
"""

DISTINCT_INSECURITY_SQL = "SELECT DISTINCT * FROM insecurity_yearly"

RISK_SCORE_SQL = ("0.35e0 * poverty_rate + 0.25e0 * unemployment_rate + 0.25e0 * food_desert_score"
                  " + 0.15e0 * (100e0 - snap_participation_rate)")

SCORED_ZIPS_SQL = f"""
SELECT zip_code, county, latitude, longitude, poverty_rate, unemployment_rate, food_desert_score,
       snap_participation_rate, median_income, total_pop,
       {sql_round(RISK_SCORE_SQL, 2)} AS raw_risk_score
FROM (SELECT DISTINCT * FROM zip_indicators)
"""

ZIP_RISK_SQL = f"""
SELECT *, ntile(4) OVER (ORDER BY raw_risk_score DESC NULLS LAST, zip_code ASC)::INTEGER AS risk_quartile
FROM ({SCORED_ZIPS_SQL})
"""

_MPD = "annual_meals_delivered::DOUBLE / NULLIF(annual_budget_usd, 0)::DOUBLE"
_SCORE = (f"0.40e0 * ({_MPD}) / 6.5e0 + 0.30e0 * population_served::DOUBLE / 15000e0"
          " + 0.30e0 * geographic_reach_score")

SCORED_PARTNERS_SQL = f"""
SELECT partner_id, partner_name, county, org_type, annual_budget_usd, annual_meals_delivered,
       meals_per_dollar, population_served, geographic_reach_score, composite_efficiency_score,
       CASE WHEN composite_efficiency_score > 0.7 THEN 'Platinum'
            WHEN composite_efficiency_score > 0.5 THEN 'Gold'
            WHEN composite_efficiency_score > 0.3 THEN 'Silver'
            ELSE 'Bronze' END AS efficiency_tier,
       year_established, volunteers, submitted_at
FROM (
  SELECT *, {sql_round(_MPD, 3)} AS meals_per_dollar,
         {sql_round(_SCORE, 4)} AS composite_efficiency_score
  FROM ({CURRENT_PARTNERS_SQL})
)
"""
