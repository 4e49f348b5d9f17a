import pytest

from foodlens.operators import insecurity as ins
from foodlens.sources.tables import read_inputs
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    ("insecurity_ranking", lambda t: ins.insecurity_ranking(t.insecurity), ins.INSECURITY_RANKING_SQL),
    ("insecurity_rank_view", lambda t: ins.insecurity_rank_view(t.insecurity), ins.INSECURITY_RANK_VIEW_SQL),
    ("insecurity_yoy", lambda t: ins.insecurity_yoy(t.insecurity), ins.INSECURITY_YOY_SQL),
    ("trend_series", lambda t: ins.trend_series(t.insecurity), ins.TREND_SERIES_SQL),
    ("insecurity_forecast", lambda t: ins.insecurity_forecast(t.insecurity), ins.INSECURITY_FORECAST_SQL),
    ("insecurity_measures", lambda t: ins.insecurity_measures(t.insecurity, t.census),
     ins.INSECURITY_MEASURES_SQL),
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, copy, name, build, sql):
    root = f"{data_root()}/{copy}"
    assert_same_rows(build(read_inputs(spark, root)), sql, root)


def test_forecast_example(spark):
    rows = [("A", y, r) for y, r in zip(range(2019, 2024), [10.0, 14.0, 13.0, 12.0, 11.0])]
    df = spark.createDataFrame(rows, "county_name string, year long, insecurity_rate double")
    df = df.selectExpr("*", "cast(null as long) insecurity_count", "cast(null as double) child_insecurity_rate",
                       "cast(null as double) meal_gap_millions", "cast(null as double) cost_per_meal",
                       "cast(null as double) snap_coverage_gap_pct")
    out = ins.insecurity_forecast(df).collect()[0]
    assert out.slope == pytest.approx(-1.0)
    assert out.forecast_1 == pytest.approx(10.0) and out.forecast_2 == pytest.approx(9.0)
    assert out.trajectory == "Improving" and out.latest_year == 2023


def test_ranking_ties_and_nulls(spark):
    rows = [("A", 2023, 20.0), ("B", 2023, 20.0), ("C", 2023, 15.0), ("D", 2023, None),
            ("A", 2023, 20.0)]
    df = spark.createDataFrame(rows, "county_name string, year long, insecurity_rate double")
    df = df.selectExpr("*", "cast(null as long) insecurity_count", "cast(null as double) meal_gap_millions")
    got = {r.county_name: r.insecurity_rank for r in ins.insecurity_ranking(df).collect()}
    assert got == {"A": 1, "B": 1, "C": 3, "D": 4}
