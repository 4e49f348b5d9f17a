"""Yearly food-insecurity rankings, trends, rolling figures and forecasts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foodlens.functions.current import distinct_by_key, distinct_insecurity
from foodlens.functions.numeric import round_half_up
from foodlens.functions.ranking import competition_rank
from foodlens.functions.sql import DISTINCT_INSECURITY_SQL, sql_round
from foodlens.functions.scoring import insecure_population, meal_gap_millions
from foodlens.operators import BASE_YEAR, FOCUS_COUNTIES, REPORT_YEAR



# What may drive food insecurity in a county.
DRIVERS = ("poverty_rate", "median_income", "snap_participation_rate", "unemployment_rate")


def _by_county_year():
    return Window.partitionBy("county_name").orderBy("year")


def insecurity_ranking(insecurity: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Counties of one year ranked by insecurity rate, highest first, gaps after ties."""
    rows = (distinct_insecurity(insecurity).where(F.col("year") == F.lit(year))
            .select("county_name", "insecurity_rate", "insecurity_count", "meal_gap_millions"))
    return competition_rank(rows, "insecurity_rate", "insecurity_rank").orderBy("insecurity_rank", "county_name")


def insecurity_rank_view(insecurity: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """The ranking view: county, rate and rank for one year (unsorted)."""
    return rates_ranked(distinct_insecurity(insecurity), year)


def rates_ranked(rows: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """The ranking view over rows without repeats."""
    rates = rows.where(F.col("year") == F.lit(year)).select("county_name", "insecurity_rate")
    return competition_rank(rates, "insecurity_rate", "insecurity_rank")


def insecurity_trends(insecurity: DataFrame) -> DataFrame:
    """The trends view: each county's previous existing year's rate and the change."""
    return yearly_changes(distinct_insecurity(insecurity))


def yearly_changes(rows: DataFrame) -> DataFrame:
    """The trends view over rows without repeats."""
    prev = F.lag("insecurity_rate", 1).over(_by_county_year())
    return (rows.select("county_name", "year", "insecurity_rate")
                .withColumn("prev_year_rate", prev)
                .withColumn("yoy_change",
                            round_half_up(F.col("insecurity_rate") - F.col("prev_year_rate"), 2)))


def insecurity_yoy(insecurity: DataFrame) -> DataFrame:
    """Year-over-year change of every county's rate, sorted by county and year."""
    return insecurity_trends(insecurity).orderBy("county_name", "year")


def insecurity_rolling(insecurity: DataFrame, periods: int = 5) -> DataFrame:
    """Trailing mean over ``periods`` rows and the whole-history minimum and maximum."""
    rows = distinct_insecurity(insecurity)
    trailing = _by_county_year().rowsBetween(-(periods - 1), 0)
    history = Window.partitionBy("county_name")
    rate = F.col("insecurity_rate")
    return (rows.select(
                "county_name", "year", "insecurity_rate",
                round_half_up(F.avg(rate).over(trailing), 3).alias(f"rolling_{periods}yr_avg"),
                F.min(rate).over(history).alias("historical_min"),
                F.max(rate).over(history).alias("historical_max"))
            .orderBy("county_name", "year"))


def recovery_tracking(insecurity: DataFrame, base_year: int = BASE_YEAR,
                      year: int = REPORT_YEAR) -> DataFrame:
    """Change of each county's rate between two years, with a recovery status."""
    rows = distinct_insecurity(insecurity)
    base = rows.where(F.col("year") == F.lit(base_year)).select(
        "county_name", F.col("insecurity_rate").alias(f"rate_{base_year}"))
    late = rows.where(F.col("year") == F.lit(year)).select(
        "county_name", F.col("insecurity_rate").alias(f"rate_{year}"))
    change = F.col(f"rate_{year}") - F.col(f"rate_{base_year}")
    status = (F.when(change > F.lit(2.0), "Not Recovered")
                .when(change > F.lit(0.0), "Partial Recovery")
                .otherwise("Full Recovery"))
    return (base.join(late, "county_name", "inner")
                .select("county_name", f"rate_{base_year}", f"rate_{year}",
                        round_half_up(change, 2).alias("net_change"),
                        status.alias("recovery_status"))
                .orderBy(F.col("net_change").desc(), "county_name"))


def child_adult_gap(insecurity: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Child minus overall insecurity rate in one year, ranked by the unrounded gap."""
    rows = (distinct_insecurity(insecurity).where(F.col("year") == F.lit(year))
            .select("county_name", "year",
                    F.col("insecurity_rate").alias("adult_insecurity_rate"),
                    "child_insecurity_rate")
            .withColumn("_gap", F.col("child_insecurity_rate") - F.col("adult_insecurity_rate")))
    ranked = competition_rank(rows, "_gap", "gap_rank")
    return (ranked.select("county_name", "year", "adult_insecurity_rate",
                          "child_insecurity_rate",
                          round_half_up("_gap", 2).alias("child_adult_gap"), "gap_rank")
                  .orderBy(F.col("child_adult_gap").desc(), "county_name"))


def county_meal_gap_trend(insecurity: DataFrame) -> DataFrame:
    """Each county-year's stored meal gap and insecure population with the change
    from the county's previous existing year."""
    count, gap = F.col("insecurity_count"), F.col("meal_gap_millions")
    return distinct_insecurity(insecurity).select(
        "county_name", "year", count, (count - F.lag(count).over(_by_county_year())).alias("insecurity_count_change"),
        gap, round_half_up(gap - F.lag(gap).over(_by_county_year()), 3).alias("meal_gap_change"))


def insecurity_drivers(insecurity: DataFrame, census_by_year: DataFrame, unemployment_means: DataFrame) -> DataFrame:
    """How far food insecurity goes with each driver, the others held, over all years.

    Least squares with an intercept for each year, which equals a fit on the
    differences from the year's means: only the covariances within the years,
    a few numbers, leave the cluster. Coefficients are NULL where the drivers
    don't determine them.
    """
    names = ["insecurity_rate", *DRIVERS]
    rows = (distinct_insecurity(insecurity).select("county_name", "year", "insecurity_rate")
            .join(distinct_by_key(census_by_year, ["county_name", "year"]), ["county_name", "year"])
            .join(unemployment_means.select("county_name", "year", F.col("mean_rate").alias("unemployment_rate")), ["county_name", "year"])
            .select("year", *[F.col(c).cast("double").alias(c) for c in names]).dropna())
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    by_year = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), *[F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in pairs])
    within = by_year.agg(*[F.sum(F.col("n") * F.col(f"`{a}*{b}`")).alias(f"{a}*{b}") for a, b in pairs]).first()
    total = rows.agg(F.count(F.lit(1)).alias("n"), *[F.stddev_pop(c).alias(c) for c in names]).first()
    products = np.zeros((len(names), len(names)))
    for a, b in pairs:
        i, j = names.index(a), names.index(b)
        products[i, j] = products[j, i] = within[f"{a}*{b}"] or 0.0
    coefficients = [None] * len(DRIVERS)
    scale = np.sqrt(np.diag(products)[1:])
    if (scale > 0).all():
        # In units of their own spread, so that the drivers' units don't matter.
        alike = products[1:, 1:] / np.outer(scale, scale)
        if np.linalg.matrix_rank(alike, tol=1e-10, hermitian=True) == len(DRIVERS):
            coefficients = (np.linalg.solve(alike, products[1:, 0] / scale) / scale).tolist()
    spread = total["insecurity_rate"]
    found = [(name, c, c * total[name] / spread if c is not None and spread else None, total["n"]) for name, c in zip(DRIVERS, coefficients)]
    return insecurity.sparkSession.createDataFrame(found, "driver string, coefficient double, standardized double, county_years bigint")


def trend_series(insecurity: DataFrame, counties=FOCUS_COUNTIES) -> DataFrame:
    """Yearly series of the chosen counties, every year kept."""
    return (distinct_insecurity(insecurity)
            .where(F.col("county_name").isin(list(counties)))
            .select("county_name", "year", "insecurity_rate")
            .orderBy("county_name", "year"))


def insecurity_forecast(insecurity: DataFrame, horizon: int = 2, min_points: int = 3,
                        threshold: float = 0.3, drop_first: bool = True) -> DataFrame:
    """Least-squares trend of every county's rate, projected ``horizon`` years ahead.

    Rows with a missing rate, previous rate or change are dropped (so the
    first year goes unless ``drop_first`` is False); counties with fewer
    than ``min_points`` rows are left out. Forecasts extend the latest
    observed rate by the slope and are floored at zero.
    """
    series = insecurity_trends(insecurity)
    needed = ["insecurity_rate", "prev_year_rate", "yoy_change"] if drop_first else ["insecurity_rate"]
    series = series.dropna(subset=needed)
    fitted = (series.groupBy("county_name")
                    .agg(F.count(F.lit(1)).alias("_points"),
                         F.regr_slope("insecurity_rate", F.col("year").cast("double")).alias("slope"),
                         F.max("year").alias("latest_year"),
                         F.max_by("insecurity_rate", "year").alias("latest_rate"))
                    .where(F.col("_points") >= F.lit(min_points)))
    rounded = round_half_up("slope", 6)
    trajectory = (F.when(rounded > F.lit(threshold), "Worsening")
                   .when(rounded < F.lit(-threshold), "Improving")
                   .otherwise("Stable"))
    forecasts = [F.greatest(F.lit(0.0), F.col("latest_rate") + F.lit(float(h)) * F.col("slope"))
                 .alias(f"forecast_{h}") for h in range(1, horizon + 1)]
    return fitted.select("county_name", "latest_year", "latest_rate", "slope", *forecasts,
                         trajectory.alias("trajectory"))


def insecurity_measures(insecurity: DataFrame, census: DataFrame) -> DataFrame:
    """Insecure population and yearly meal gap recomputed from the census population."""
    pop = census.select("county_name", "total_pop")
    rows = distinct_insecurity(insecurity).select("county_name", "year", "insecurity_rate")
    count = insecure_population("total_pop", "insecurity_rate")
    return (rows.join(pop, "county_name", "left")
                .withColumn("insecurity_count_est", count)
                .withColumn("meal_gap_millions_est", meal_gap_millions("insecurity_count_est"))
                .select("county_name", "year", "insecurity_rate", "total_pop",
                        "insecurity_count_est", "meal_gap_millions_est"))


# DuckDB statements of what the reports above return, used by the tests.

_I = f"({DISTINCT_INSECURITY_SQL})"

INSECURITY_RANKING_SQL = f"""
SELECT county_name, insecurity_rate, insecurity_count, meal_gap_millions,
       rank() OVER (ORDER BY insecurity_rate DESC NULLS LAST)::BIGINT AS insecurity_rank
FROM {_I} WHERE year = 2023
"""

INSECURITY_RANK_VIEW_SQL = f"""
SELECT county_name, insecurity_rate,
       rank() OVER (ORDER BY insecurity_rate DESC NULLS LAST)::BIGINT AS insecurity_rank
FROM {_I} WHERE year = 2023
"""

INSECURITY_YOY_SQL = f"""
SELECT county_name, year, insecurity_rate, prev_year_rate,
       {sql_round("insecurity_rate - prev_year_rate", 2)} AS yoy_change
FROM (SELECT county_name, year, insecurity_rate,
             lag(insecurity_rate) OVER (PARTITION BY county_name ORDER BY year) AS prev_year_rate
      FROM {_I})
"""

TREND_SERIES_SQL = f"""
SELECT county_name, year, insecurity_rate FROM {_I}
WHERE county_name IN ('Veltmoor', 'Quellbrook', 'Carrowind', 'Delmerin', 'Ashvane')
"""

INSECURITY_FORECAST_SQL = f"""
WITH s AS (SELECT * FROM ({INSECURITY_YOY_SQL})
           WHERE insecurity_rate IS NOT NULL AND prev_year_rate IS NOT NULL AND yoy_change IS NOT NULL),
f AS (SELECT county_name, regr_slope(insecurity_rate, year::DOUBLE) AS slope, max(year) AS latest_year,
             arg_max(insecurity_rate, year) AS latest_rate
      FROM s GROUP BY county_name HAVING count(*) >= 3)
SELECT county_name, latest_year, latest_rate, slope,
       greatest(0e0, latest_rate + 1 * slope) AS forecast_1,
       greatest(0e0, latest_rate + 2 * slope) AS forecast_2,
       CASE WHEN {sql_round("slope", 6)} > 0.3 THEN 'Worsening'
            WHEN {sql_round("slope", 6)} < -0.3 THEN 'Improving' ELSE 'Stable' END AS trajectory
FROM f
"""

INSECURITY_MEASURES_SQL = f"""
SELECT i.county_name, i.year, i.insecurity_rate, c.total_pop,
       trunc(c.total_pop * i.insecurity_rate / 100e0)::BIGINT AS insecurity_count_est,
       {sql_round("trunc(c.total_pop * i.insecurity_rate / 100e0)::BIGINT * 365e0 * 3e0 / 1e6", 3)}
           AS meal_gap_millions_est
FROM {_I} i LEFT JOIN county_census c ON i.county_name = c.county_name
"""
