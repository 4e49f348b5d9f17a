"""Reports over several years: trends, drivers and forecasts."""

import random

import pytest
from pyspark.sql import functions as F

from foodlens.operators.insecurity import county_meal_gap_trend, insecurity_drivers
from foodlens.operators.zips import zip_risk_trend
from foodlens.plans.forecast import training_pairs, zip_risk_backtest, zip_risk_outlook
from foodlens.sources.schemas import COUNTY_CENSUS_YEARLY, ZIP_INDICATORS_YEARLY


def test_meal_gap_skips_missing_years(spark):
    df = spark.createDataFrame([("A", 2019, 10, 5.2), ("A", 2021, 14, 6.0), ("A", 2021, 14, 6.0), ("A", 2022, None, 6.5), ("A", 2023, 3, None), ("a", 2022, 1, 1.0)],
                               "county_name string, year long, insecurity_count long, meal_gap_millions double")
    got = {(r.county_name, r.year): (r.insecurity_count_change, r.meal_gap_change) for r in county_meal_gap_trend(df).collect()}
    assert got == {("A", 2019): (None, None), ("A", 2021): (4, 0.8), ("A", 2022): (None, 0.5), ("A", 2023): (None, None), ("a", 2022): (None, None)}


def test_drivers_are_found_and_units_dont_matter(spark):
    rng = random.Random(4)
    places = [(f"c{i}", y, rng.uniform(5, 30), rng.randrange(30_000, 90_000), rng.uniform(3, 20), rng.uniform(2, 9)) for i in range(30) for y in (2020, 2021)]
    rates = [(c, y, 0.5 * p - 0.0001 * m + 0.2 * s + 1.5 * u + 3 * (y - 2015)) for c, y, p, m, s, u in places]
    insecurity = spark.createDataFrame(rates, "county_name string, year long, insecurity_rate double")
    means = spark.createDataFrame([(c, y, u) for c, y, _, _, _, u in places], "county_name string, year long, mean_rate double")
    census = spark.createDataFrame([(c, y, 1, p, m, s) for c, y, p, m, s, _ in places], COUNTY_CENSUS_YEARLY)
    got = {r.driver: r for r in insecurity_drivers(insecurity, census, means).collect()}
    assert {d: r.coefficient for d, r in got.items()} == pytest.approx(
        {"poverty_rate": 0.5, "median_income": -0.0001, "snap_participation_rate": 0.2, "unemployment_rate": 1.5})
    thousands = insecurity_drivers(insecurity, census.withColumn("median_income", F.col("median_income") / 1000), means).collect()
    for r in thousands:
        assert r.standardized == pytest.approx(got[r.driver].standardized)
    # Two drivers that move together, and too few rows, give no unique solution.
    same = census.withColumn("snap_participation_rate", 2 * F.col("poverty_rate") + 1)
    for found in (insecurity_drivers(insecurity, same, means), insecurity_drivers(insecurity.limit(0), census, means)):
        assert [(r.coefficient, r.standardized) for r in found.collect()] == [(None, None)] * 4


def yearly(spark, zips, years, seed=1):
    rng = random.Random(seed)
    level = {z: rng.uniform(5, 60) for z in range(zips)}
    rows = [(f"{z:05}", y, level[z] + (y - 2015), level[z] / 5, 5.0, 10.0, 50_000 - int(100 * level[z]), 1000 + z) for y in years for z in range(zips)]
    return spark.createDataFrame(rows, ZIP_INDICATORS_YEARLY)


def test_risk_trend_ranks_within_the_year(spark):
    def row(code, year, poverty):
        return code, year, poverty, 0.0, 0.0, 100.0, 1, 1

    df = spark.createDataFrame([row("1", 2020, 10.0), row("2", 2020, 20.0), row("3", 2020, 20.0), row("4", 2020, None), row("1", 2022, 12.0), row("1", 2022, 12.0)],
                               ZIP_INDICATORS_YEARLY)
    got = {(r.zip_code, r.year): (r.risk_score, r.risk_change, r.risk_rank) for r in zip_risk_trend(df).collect()}
    assert got == {("1", 2020): (3.5, None, 3), ("2", 2020): (7.0, None, 1), ("3", 2020): (7.0, None, 1), ("4", 2020): (None, None, 4), ("1", 2022): (4.2, 0.7, 1)}


def test_pairs_join_only_following_years(spark):
    pairs = training_pairs(yearly(spark, 3, [2018, 2019, 2021]))
    assert [(r.year, r["count"]) for r in pairs.groupBy("year").count().collect()] == [(2019, 3)]


def test_backtest_knows_only_the_past(spark):
    few = {r.year: r for r in zip_risk_backtest(yearly(spark, 60, range(2017, 2021)), trees=10).collect()}
    more = {r.year: r for r in zip_risk_backtest(yearly(spark, 60, range(2017, 2022)), trees=10).collect()}
    assert set(few) == {2019, 2020} and set(more) == {2019, 2020, 2021}
    assert all(more[y] == few[y] for y in few)
    assert more[2021].training_pairs == 180 and more[2021].test_pairs == 60 and more[2021].r2 > 0.5
    assert more[2021].naive_mae == pytest.approx(0.35 * 1, abs=1e-3)


def test_outlook_stays_within_the_labels(spark, scratch_dir):
    feed = yearly(spark, 20, range(2018, 2021))
    got = zip_risk_outlook(feed, f"{scratch_dir}/a", trees=10).collect()
    labels = [r.risk_score for r in training_pairs(feed).collect()]
    assert len(got) == 20 and {r.forecast_year for r in got} == {2021}
    assert all(round(min(labels), 2) <= r.predicted_score <= round(max(labels), 2) for r in got)
    assert {r.predicted_score for r in zip_risk_outlook(yearly(spark, 2, [2020]), f"{scratch_dir}/b").collect()} == {None}
