"""County-level reports that combine census, food access, insecurity,
unemployment and partner figures.

County names are join keys compared exactly: case, spaces and accents count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodlens.functions.current import current_months, current_partners, distinct_insecurity
from foodlens.functions.numeric import ratio, round_half_up
from foodlens.functions.ranking import competition_rank, ntile
from foodlens.functions.sql import (CURRENT_MONTHS_SQL, CURRENT_PARTNERS_SQL, DISTINCT_INSECURITY_SQL,
                                   sql_round)
from foodlens.functions.scoring import RISK_WEIGHTS, risk_score
from foodlens.operators import FOCUS_COUNTIES, REPORT_YEAR

# Labels of the food-desert terciles, 1 being the worst access.
DESERT_TIER_LABELS = ("Severe Desert", "Moderate", "Good Access")

# Grocery-store access tiers: stores per 10k residents strictly below the cut.
GROCERY_TIERS = (("Critically Underserved", 1.5), ("Underserved", 2.5))
GROCERY_FALLBACK = "Adequately Served"

# SNAP coverage status from poverty minus SNAP participation: strictly above the cut.
SNAP_GAP_STATUS = (("Critical Gap", 10.0), ("Moderate Gap", 5.0))
SNAP_GAP_FALLBACK = "Adequate Coverage"

# Median-income brackets: strictly below the upper bound.
INCOME_BRACKETS = (("Low Income (<$40K)", 40000), ("Lower-Middle ($40K-$55K)", 55000),
                   ("Middle ($55K-$70K)", 70000))
INCOME_FALLBACK = "Upper-Middle ($70K+)"

# Severity bands of the top-counties chart: strictly above the cut.
SEVERITY_BANDS = (("severe", 20.0), ("elevated", 16.0))
SEVERITY_FALLBACK = "lower"


def _of_year(df: DataFrame, year: int) -> DataFrame:
    return df.where(F.col("year") == F.lit(year))


def _insecurity_of_year(insecurity: DataFrame, year: int) -> DataFrame:
    return _of_year(distinct_insecurity(insecurity), year)


def _cases(value, cuts, fallback, above: bool):
    out = None
    for label, cut in cuts:
        cond = (value > F.lit(cut)) if above else (value < F.lit(cut))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(fallback))


def county_profile(census: DataFrame, food_access: DataFrame, unemployment: DataFrame,
                   insecurity: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """The profile view: every census county with food access, the year's mean
    monthly unemployment and the year's insecurity estimate."""
    return profile_of_current(census, food_access, current_months(unemployment), distinct_insecurity(insecurity), year)


def profile_of_current(census: DataFrame, food_access: DataFrame, months: DataFrame,
                       estimates: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """The profile view over months that hold their latest release only and estimates without repeats."""
    access = food_access.select("county_name", "food_desert_score")
    unemp = (_of_year(months, year)
             .groupBy("county_name")
             .agg(F.avg("unemployment_rate").alias("latest_unemployment")))
    insec = _of_year(estimates, year).select(
        "county_name", F.col("insecurity_rate").alias("latest_insecurity_rate"),
        "child_insecurity_rate", "meal_gap_millions")
    return (census.select("county_name", "total_pop", "poverty_rate", "median_income",
                          "snap_participation_rate")
                  .join(access, "county_name", "left")
                  .join(unemp, "county_name", "left")
                  .join(insec, "county_name", "left")
                  .select("county_name", "total_pop", "poverty_rate", "median_income",
                          "snap_participation_rate", "food_desert_score",
                          "latest_unemployment", "latest_insecurity_rate",
                          "child_insecurity_rate", "meal_gap_millions"))


def county_snapshot(census: DataFrame, food_access: DataFrame, insecurity: DataFrame,
                    year: int = REPORT_YEAR) -> DataFrame:
    """One year's demographics, food access and insecurity side by side."""
    access = _of_year(food_access, year).select(
        "county_name", "food_desert_score", "grocery_stores_per_10k")
    insec = _insecurity_of_year(insecurity, year).select(
        "county_name", "insecurity_rate", "child_insecurity_rate", "meal_gap_millions")
    return (_of_year(census, year)
            .select("county_name", "total_pop", "poverty_rate", "median_income",
                    "snap_participation_rate")
            .join(access, "county_name", "left")
            .join(insec, "county_name", "left")
            .orderBy(F.col("insecurity_rate").desc_nulls_last(), "county_name"))


def snap_coverage_gap(census: DataFrame, insecurity: DataFrame,
                      year: int = REPORT_YEAR) -> DataFrame:
    """Poverty minus SNAP participation, with a status from the unrounded gap."""
    insec = _insecurity_of_year(insecurity, year).select("county_name", "insecurity_rate")
    gap = F.col("poverty_rate") - F.col("snap_participation_rate")
    return (_of_year(census, year)
            .select("county_name", "poverty_rate", "snap_participation_rate")
            .join(insec, "county_name", "inner")
            .select("county_name", "poverty_rate", "snap_participation_rate",
                    round_half_up(gap, 2).alias("snap_gap"), "insecurity_rate",
                    _cases(gap, SNAP_GAP_STATUS, SNAP_GAP_FALLBACK, above=True)
                    .alias("snap_coverage_status"))
            .orderBy(F.col("snap_gap").desc_nulls_last(), "county_name"))


def food_desert_tiers(food_access: DataFrame, insecurity: DataFrame,
                      year: int = REPORT_YEAR) -> DataFrame:
    """Food-desert terciles cut over all counties of the year, then joined to insecurity."""
    access = _of_year(food_access, year).select("county_name", "food_desert_score")
    tiered = ntile(access, len(DESERT_TIER_LABELS),
                   [F.col("food_desert_score").desc_nulls_last(), F.col("county_name").asc()],
                   "desert_tier")
    label = None
    for i, name in enumerate(DESERT_TIER_LABELS, start=1):
        cond = F.col("desert_tier") == F.lit(i)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    insec = _insecurity_of_year(insecurity, year).select(
        "county_name", "insecurity_rate", "meal_gap_millions")
    return (tiered.join(insec, "county_name", "inner")
                  .select("county_name", "food_desert_score", "desert_tier",
                          label.alias("access_label"), "insecurity_rate", "meal_gap_millions")
                  .orderBy(F.col("food_desert_score").desc_nulls_last(), "county_name"))


def unemployment_insecurity_ratio(census: DataFrame, insecurity: DataFrame,
                                  year: int = REPORT_YEAR) -> DataFrame:
    """Annual unemployment rate divided by the insecurity rate (a ratio, not a correlation)."""
    insec = _insecurity_of_year(insecurity, year).select("county_name", "insecurity_rate")
    value = round_half_up(ratio("unemployment_rate_annual", "insecurity_rate"), 3)
    return (_of_year(census, year).select("county_name", "unemployment_rate_annual")
            .join(insec, "county_name", "inner")
            .select("county_name", "unemployment_rate_annual", "insecurity_rate",
                    value.alias("ue_to_insecurity_ratio"))
            .orderBy(F.col("ue_to_insecurity_ratio").desc_nulls_last(), "county_name"))


def county_risk_index(census: DataFrame, food_access: DataFrame, insecurity: DataFrame,
                      year: int = REPORT_YEAR, weights=RISK_WEIGHTS) -> DataFrame:
    """Weighted risk index per county, ranked on the unrounded index after both joins."""
    access = _of_year(food_access, year).select("county_name", "food_desert_score")
    insec = _insecurity_of_year(insecurity, year).select("county_name", "insecurity_rate")
    joined = (_of_year(census, year)
              .select("county_name", "poverty_rate", "unemployment_rate_annual",
                      "snap_participation_rate")
              .join(access, "county_name", "inner")
              .join(insec, "county_name", "inner")
              .withColumn("_index", risk_score(unemployment="unemployment_rate_annual",
                                               weights=weights)))
    ranked = competition_rank(joined, "_index", "risk_rank")
    return (ranked.select("county_name", round_half_up("_index", 2).alias("weighted_risk_index"),
                          "insecurity_rate", "risk_rank", "_index")
                  .orderBy(F.col("_index").desc_nulls_last(), "county_name")
                  .drop("_index"))


def grocery_access_tiers(food_access: DataFrame, insecurity: DataFrame,
                         year: int = REPORT_YEAR) -> DataFrame:
    """Grocery-store access tier of each county beside its insecurity rate."""
    insec = _insecurity_of_year(insecurity, year).select("county_name", "insecurity_rate")
    stores = F.col("grocery_stores_per_10k")
    return (_of_year(food_access, year)
            .select("county_name", "grocery_stores_per_10k", "low_income_low_access_pct")
            .join(insec, "county_name", "inner")
            .select("county_name", "grocery_stores_per_10k", "low_income_low_access_pct",
                    "insecurity_rate",
                    _cases(stores, GROCERY_TIERS, GROCERY_FALLBACK, above=False)
                    .alias("grocery_access_tier"))
            .orderBy(F.col("grocery_stores_per_10k").asc_nulls_first(), "county_name"))


def partner_capacity_by_county(partners: DataFrame) -> DataFrame:
    """Current partners per county: count and meals (partners aggregated before any join)."""
    return (current_partners(partners)
            .groupBy("county")
            .agg(F.count(F.lit(1)).alias("active_partners"),
                 F.sum("annual_meals_delivered").alias("total_partner_meals")))


def regional_summary(insecurity: DataFrame, census: DataFrame, food_access: DataFrame,
                     partners: DataFrame, counties=FOCUS_COUNTIES,
                     year: int = REPORT_YEAR) -> DataFrame:
    """Focus counties with insecurity, demographics, food access and partner capacity."""
    chosen = list(counties)
    insec = (_insecurity_of_year(insecurity, year)
             .where(F.col("county_name").isin(chosen))
             .select("county_name", "insecurity_rate", "meal_gap_millions"))
    demo = _of_year(census, year).select("county_name", "poverty_rate", "median_income")
    access = _of_year(food_access, year).select("county_name", "food_desert_score")
    capacity = (partner_capacity_by_county(partners)
                .where(F.col("county").isin(chosen))
                .withColumnRenamed("county", "county_name"))
    return (insec.join(demo, "county_name", "inner")
                 .join(access, "county_name", "inner")
                 .join(capacity, "county_name", "left")
                 .select("county_name", "insecurity_rate", "meal_gap_millions", "poverty_rate",
                         "median_income", "food_desert_score",
                         F.coalesce(F.col("active_partners"), F.lit(0)).cast("long")
                         .alias("active_partners"),
                         "total_partner_meals")
                 .orderBy(F.col("insecurity_rate").desc_nulls_last(), "county_name"))


def income_bracket_summary(census: DataFrame, insecurity: DataFrame,
                           year: int = REPORT_YEAR) -> DataFrame:
    """Insecurity, poverty and meal gap per median-income bracket."""
    bracket = _cases(F.col("median_income"), INCOME_BRACKETS, INCOME_FALLBACK, above=False)
    insec = _insecurity_of_year(insecurity, year).select(
        "county_name", "insecurity_rate", "meal_gap_millions")
    return (_of_year(census, year)
            .select("county_name", "poverty_rate", bracket.alias("income_bracket"))
            .join(insec, "county_name", "inner")
            .groupBy("income_bracket")
            .agg(F.count(F.lit(1)).alias("county_count"),
                 round_half_up(F.avg("insecurity_rate"), 2).alias("avg_insecurity_rate"),
                 round_half_up(F.avg("poverty_rate"), 2).alias("avg_poverty_rate"),
                 F.sum("meal_gap_millions").alias("total_meal_gap"))
            .orderBy(F.col("avg_insecurity_rate").desc_nulls_last(), "income_bracket"))


def county_kpis(profile: DataFrame) -> DataFrame:
    """Headline figures over the county profile."""
    rate = F.col("latest_insecurity_rate")
    return profile.agg(
        F.count(F.lit(1)).alias("counties_tracked"),
        F.avg(rate).alias("avg_insecurity_rate"),
        F.max(rate).alias("worst_insecurity_rate"),
        F.coalesce(F.sum("meal_gap_millions"), F.lit(0.0)).alias("total_meal_gap"))


def top_counties(profile: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` counties with the highest insecurity rate, with a severity band."""
    rate = F.col("latest_insecurity_rate")
    return (profile.where(rate.isNotNull())
                   .orderBy(rate.desc(), F.col("county_name").asc())
                   .limit(n)
                   .select("county_name", "latest_insecurity_rate",
                           _cases(rate, SEVERITY_BANDS, SEVERITY_FALLBACK, above=True)
                           .alias("severity")))


def poverty_vs_insecurity(profile: DataFrame) -> DataFrame:
    """The data behind the poverty-versus-insecurity chart."""
    return profile.select("county_name", "poverty_rate", "latest_insecurity_rate",
                          "meal_gap_millions")


def meal_gap_coverage(insecurity: DataFrame, partners: DataFrame,
                      year: int = REPORT_YEAR) -> DataFrame:
    """Share of each county's meal gap that its current partners' meals cover."""
    meals = (current_partners(partners)
             .groupBy("county")
             .agg(F.sum("annual_meals_delivered").alias("_meals"))
             .withColumnRenamed("county", "county_name"))
    rows = _insecurity_of_year(insecurity, year).select("county_name", "meal_gap_millions")
    partner_meals = F.coalesce(F.col("_meals"), F.lit(0)).cast("long")
    return (rows.join(meals, "county_name", "left")
                .select("county_name", "meal_gap_millions", partner_meals.alias("partner_meals"))
                .withColumn("coverage", F.try_divide(
                    F.col("partner_meals").cast("double"),
                    F.col("meal_gap_millions") * F.lit(1e6))))


# DuckDB statements of what the reports above return, used by the tests.

_I23 = f"(SELECT * FROM ({DISTINCT_INSECURITY_SQL}) WHERE year = 2023)"
_C23 = "(SELECT * FROM county_census WHERE year = 2023)"
_F23 = "(SELECT * FROM food_access WHERE year = 2023)"

COUNTY_PROFILE_SQL = f"""
WITH u AS (SELECT county_name, avg(unemployment_rate) AS latest_unemployment
           FROM ({CURRENT_MONTHS_SQL}) WHERE year = 2023 GROUP BY county_name)
SELECT c.county_name, c.total_pop, c.poverty_rate, c.median_income, c.snap_participation_rate,
       f.food_desert_score, u.latest_unemployment, i.insecurity_rate AS latest_insecurity_rate,
       i.child_insecurity_rate, i.meal_gap_millions
FROM county_census c
LEFT JOIN food_access f ON f.county_name = c.county_name
LEFT JOIN u ON u.county_name = c.county_name
LEFT JOIN {_I23} i ON i.county_name = c.county_name
"""

COUNTY_SNAPSHOT_SQL = f"""
SELECT c.county_name, c.total_pop, c.poverty_rate, c.median_income, c.snap_participation_rate,
       f.food_desert_score, f.grocery_stores_per_10k, i.insecurity_rate, i.child_insecurity_rate,
       i.meal_gap_millions
FROM {_C23} c LEFT JOIN {_F23} f ON f.county_name = c.county_name
LEFT JOIN {_I23} i ON i.county_name = c.county_name
"""

_INDEX = ("0.35e0 * c.poverty_rate + 0.25e0 * c.unemployment_rate_annual + 0.25e0 * f.food_desert_score"
          " + 0.15e0 * (100e0 - c.snap_participation_rate)")

COUNTY_RISK_INDEX_SQL = f"""
SELECT c.county_name, {sql_round(_INDEX, 2)} AS weighted_risk_index, i.insecurity_rate,
       rank() OVER (ORDER BY {_INDEX} DESC NULLS LAST)::BIGINT AS risk_rank
FROM {_C23} c JOIN {_F23} f ON f.county_name = c.county_name
JOIN {_I23} i ON i.county_name = c.county_name
"""

REGIONAL_SUMMARY_SQL = f"""
WITH p AS (SELECT county, count(*) AS n, sum(annual_meals_delivered) AS meals
           FROM ({CURRENT_PARTNERS_SQL}) GROUP BY county)
SELECT i.county_name, i.insecurity_rate, i.meal_gap_millions, c.poverty_rate, c.median_income,
       f.food_desert_score, coalesce(p.n, 0)::BIGINT AS active_partners,
       p.meals::BIGINT AS total_partner_meals
FROM {_I23} i JOIN {_C23} c ON c.county_name = i.county_name
JOIN {_F23} f ON f.county_name = i.county_name
LEFT JOIN p ON p.county = i.county_name
WHERE i.county_name IN ('Veltmoor', 'Quellbrook', 'Carrowind', 'Delmerin', 'Ashvane')
"""

COUNTY_KPIS_SQL = f"""
SELECT count(*)::BIGINT AS counties_tracked, avg(latest_insecurity_rate) AS avg_insecurity_rate,
       max(latest_insecurity_rate) AS worst_insecurity_rate,
       coalesce(sum(meal_gap_millions), 0e0) AS total_meal_gap
FROM ({COUNTY_PROFILE_SQL})
"""

TOP_COUNTIES_SQL = f"""
SELECT county_name, latest_insecurity_rate,
       CASE WHEN latest_insecurity_rate > 20 THEN 'severe'
            WHEN latest_insecurity_rate > 16 THEN 'elevated' ELSE 'lower' END AS severity
FROM ({COUNTY_PROFILE_SQL}) WHERE latest_insecurity_rate IS NOT NULL
ORDER BY latest_insecurity_rate DESC, county_name ASC LIMIT 20
"""

POVERTY_VS_INSECURITY_SQL = f"""
SELECT county_name, poverty_rate, latest_insecurity_rate, meal_gap_millions FROM ({COUNTY_PROFILE_SQL})
"""

MEAL_GAP_COVERAGE_SQL = f"""
WITH p AS (SELECT county, sum(annual_meals_delivered) AS meals FROM ({CURRENT_PARTNERS_SQL}) GROUP BY county)
SELECT i.county_name, i.meal_gap_millions, coalesce(p.meals, 0)::BIGINT AS partner_meals,
       coalesce(p.meals, 0)::DOUBLE / NULLIF(i.meal_gap_millions * 1e6, 0) AS coverage
FROM {_I23} i LEFT JOIN p ON p.county = i.county_name
"""
