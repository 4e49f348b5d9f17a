"""Reports over a few literal rows: cut points, ties, missing values, repeated rows and row order."""

from datetime import datetime

import pytest

from foodlens.operators import counties as co
from foodlens.operators import insecurity as ins
from foodlens.operators import zips as zi
from foodlens.plans.scorecard import county_scorecard
from foodlens.sources import schemas


def feed(spark, schema, names, rows):
    """Rows with the named columns set and all others null."""
    given = [dict(zip(names.split(), row)) for row in rows]
    return spark.createDataFrame([[row.get(f.name) for f in schema] for row in given], schema)


def census(spark, names, rows):
    return feed(spark, schemas.COUNTY_CENSUS, "year county_name " + names, [(2023, *r) for r in rows])


def access(spark, names, rows):
    return feed(spark, schemas.FOOD_ACCESS, "year county_name " + names, [(2023, *r) for r in rows])


def insecurity(spark, rows, names="insecurity_rate"):
    """The first row is given twice, as feeds repeat rows."""
    return feed(spark, schemas.INSECURITY_YEARLY, "county_name year " + names, [rows[0], *rows])


def rates(spark, counties, rate=15.0):
    return insecurity(spark, [(c, 2023, rate) for c in counties])


def months(spark, rows):
    return feed(spark, schemas.UNEMPLOYMENT_MONTHLY, "county_name year month unemployment_rate released_at",
                [(*r[:4], datetime(2024, 1, r[4] if len(r) > 4 else 1)) for r in rows])


def picked(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_snap_gap_status_follows_the_unrounded_gap(spark):
    rows = [("A", 8.05, 3.05), ("B", 20.0, 9.9), ("C", 15.0, 5.0), ("D", 10.0, 5.0), ("E", 10.0, None), ("F", 30.0, 1.0)]
    out = co.snap_coverage_gap(census(spark, "poverty_rate snap_participation_rate", rows), rates(spark, "ABCDE"))
    assert picked(out, "county_name", "snap_gap", "snap_coverage_status") == [
        ("B", 10.1, "Critical Gap"), ("C", 10.0, "Moderate Gap"), ("A", 5.0, "Moderate Gap"),
        ("D", 5.0, "Adequate Coverage"), ("E", None, "Adequate Coverage")]


def test_desert_terciles_are_cut_before_the_join(spark):
    rows = [("G", None), ("A", 9.0), ("C", 8.0), ("B", 8.0), ("D", 7.0), ("E", 5.0), ("F", 4.0)]
    out = co.food_desert_tiers(access(spark, "food_desert_score", rows), rates(spark, "ACDEFG"))
    assert picked(out, "county_name", "desert_tier", "access_label") == [
        ("A", 1, "Severe Desert"), ("C", 1, "Severe Desert"), ("D", 2, "Moderate"), ("E", 2, "Moderate"),
        ("F", 3, "Good Access"), ("G", 3, "Good Access")]


def test_grocery_tiers_at_their_cuts(spark):
    rows = [("W", None), ("X", 2.5), ("Y", 1.5), ("Z", 1.49)]
    out = co.grocery_access_tiers(access(spark, "grocery_stores_per_10k", rows), rates(spark, "WXYZ"))
    assert picked(out, "county_name", "grocery_access_tier") == [
        ("W", "Adequately Served"), ("Z", "Critically Underserved"), ("Y", "Underserved"), ("X", "Adequately Served")]


def test_income_brackets_at_their_cuts(spark):
    rows = [("A", 39999, 30.0), ("B", 40000, 20.0), ("C", 55000, 9.0), ("D", 70000, 5.0), ("E", None, 6.0), ("F", 1, 99.0)]
    estimates = [("A", 2023, 20.0, 1.0), ("B", 2023, 18.0, 2.0), ("C", 2023, 10.0, 3.0), ("D", 2023, 12.0, 4.0), ("E", 2023, 13.0, 5.5)]
    out = co.income_bracket_summary(census(spark, "median_income poverty_rate", rows),
                                    insecurity(spark, estimates, "insecurity_rate meal_gap_millions"))
    assert picked(out, "*") == [
        ("Low Income (<$40K)", 1, 20.0, 30.0, 1.0), ("Lower-Middle ($40K-$55K)", 1, 18.0, 20.0, 2.0),
        ("Upper-Middle ($70K+)", 2, 12.5, 5.5, 9.5), ("Middle ($55K-$70K)", 1, 10.0, 9.0, 3.0)]


def test_unemployment_to_insecurity_ratio(spark):
    out = co.unemployment_insecurity_ratio(
        census(spark, "unemployment_rate_annual", [("A", None), ("B", 4.0), ("C", 5.0), ("D", 8.0)]),
        insecurity(spark, [("A", 2023, 9.0), ("B", 2023, 0.0), ("C", 2023, 15.0), ("D", 2023, 12.0), ("D", 2022, 1.0)]))
    assert picked(out, "county_name", "ue_to_insecurity_ratio") == [("D", 0.667), ("C", 0.333), ("A", None), ("B", None)]


def test_rolling_insecurity_counts_rows_not_years(spark):
    rows = [("A", y, r) for y, r in zip((2016, 2017, 2019, 2020, 2021, 2022), (3.0, 6.0, 9.0, 12.0, 15.0, 18.0))]
    out = picked(ins.insecurity_rolling(insecurity(spark, rows)), "rolling_5yr_avg", "historical_min", "historical_max")
    assert out == [(mean, 3.0, 18.0) for mean in (3.0, 4.5, 6.0, 7.5, 9.0, 12.0)]


def test_recovery_status_at_its_cuts(spark):
    late = {"A": 9.0, "B": 10.0, "C": 12.0, "D": 12.1}
    rows = [(c, 2019, 10.0) for c in late] + [(c, 2023, r) for c, r in late.items()] + [("E", 2023, 30.0)]
    out = ins.recovery_tracking(insecurity(spark, rows))
    assert picked(out, "county_name", "net_change", "recovery_status") == [
        ("D", 2.1, "Not Recovered"), ("C", 2.0, "Partial Recovery"), ("B", 0.0, "Full Recovery"), ("A", -1.0, "Full Recovery")]


def test_child_gap_ranks_skip_after_ties(spark):
    rows = [("A", 2023, 10.0, None), ("B", 2023, 12.0, 17.0), ("C", 2023, 10.0, 12.0), ("D", 2023, 10.0, 15.0), ("D", 2022, 1.0, 50.0)]
    out = ins.child_adult_gap(insecurity(spark, rows, "insecurity_rate child_insecurity_rate"))
    assert picked(out, "county_name", "child_adult_gap", "gap_rank") == [("B", 5.0, 1), ("D", 5.0, 1), ("C", 2.0, 3), ("A", None, 4)]


def test_ten_zips_fall_into_quartiles_of_3_3_2_2(spark):
    names = "zip_code poverty_rate unemployment_rate food_desert_score snap_participation_rate"
    zips = feed(spark, schemas.ZIP_INDICATORS, names, [(f"0000{k}", float(k // 2), 0.0, 0.0, 100.0) for k in range(10)] * 2)
    assert picked(zi.zip_risk_quartiles(zips), "zip_code", "risk_quartile", "risk_label") == [
        (f"0000{k}", n, label) for label, n, members in (("Critical", 1, (8, 9, 6)), ("High", 2, (7, 4, 5)), ("Moderate", 3, (2, 3)), ("Low", 4, (0, 1)))
        for k in members]


def test_scorecard_gathers_the_reports_of_each_county(spark):
    figures = census(spark, "poverty_rate snap_participation_rate unemployment_rate_annual", [("A", 20.0, 9.0, 5.0), ("B", 10.0, 8.0, 4.0)])
    stores = access(spark, "food_desert_score grocery_stores_per_10k", [("A", 8.0, 1.0)])
    history = insecurity(spark, [("A", 2019 + k, 10.0 + 2 * k) for k in range(5)] + [("B", 2023, 12.0)])
    out = county_scorecard(figures, stores, months(spark, [("A", 2023, 1, 5.0), ("A", 2023, 2, 7.0)]), history)
    assert sorted(picked(out, "*")) == [
        ("A", 1, 23.9, 1, "Critical Gap", "Severe Desert", "Critically Underserved", 6.0, "Worsening"),
        ("B", 2, None, None, "Adequate Coverage", None, None, None, None)]
