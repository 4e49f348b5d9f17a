"""Scores and tiers at their edges, and the approximate quantiles."""

import pytest
from pyspark.sql import functions as F

from foodlens.functions.scoring import efficiency_score, efficiency_tier, risk_score
from foodlens.operators import partners as pa
from foodlens.operators import zips as zi
from foodlens.sources.tables import read_inputs
from tests.conftest import data_root


def test_risk_terms_sum_to_score(spark):
    df = spark.createDataFrame([("00001", 20.0, 8.0, 4.0, 14.0)],
                               "zip_code string, poverty_rate double, unemployment_rate double, "
                               "food_desert_score double, snap_participation_rate double")
    parts = {r.factor: r.contribution for r in zi.risk_factor_breakdown(df).collect()}
    assert parts == pytest.approx({"Poverty Rate": 7.0, "Unemployment Rate": 2.0,
                                   "Food Desert Score": 1.0, "SNAP Gap": 12.9})
    assert df.select(risk_score()).collect()[0][0] == pytest.approx(22.9)


def test_efficiency_tiers_at_cuts(spark):
    df = spark.createDataFrame([(s,) for s in [0.7, 0.70001, 0.5, 0.5001, 0.3, 0.3001, None]], "s double")
    got = [r.t for r in df.select(efficiency_tier("s").alias("t")).collect()]
    assert got == ["Gold", "Platinum", "Silver", "Gold", "Bronze", "Silver", "Bronze"]


def test_efficiency_score_null_and_zero_budget(spark):
    df = spark.createDataFrame([(6500, 1000, 15000, 1.0), (100, 0, 15000, 1.0), (100, None, 15000, 1.0)],
                               "annual_meals_delivered long, annual_budget_usd long, population_served long, "
                               "geographic_reach_score double")
    mpd = F.try_divide(F.col("annual_meals_delivered").cast("double"), F.col("annual_budget_usd").cast("double"))
    got = [r.s for r in df.select(efficiency_score(mpd).alias("s")).collect()]
    assert got[0] == pytest.approx(0.4 + 0.3 + 0.3) and got[1] is None and got[2] is None


def test_mpd_quantiles_within_rank_error(spark):
    t = read_inputs(spark, f"{data_root()}/odd")
    got = {r.org_type: r for r in pa.mpd_quantiles_by_org_type(t.partners).collect()}
    ratios = (pa.scored_partners(t.partners).where(F.col("meals_per_dollar").isNotNull())
              .select("org_type", "meals_per_dollar").toPandas())
    assert set(got) == set(ratios["org_type"].unique()) | ({None} if ratios["org_type"].isna().any() else set())
    for org, g in ratios.groupby("org_type", dropna=False):
        key = None if org != org else org
        row = got[key]
        values = sorted(g["meals_per_dollar"])
        n = len(values)
        assert row.partners == n
        slack = max(1, 0.01 * n)
        last = None
        for q, v in zip([0.25, 0.5, 0.75, 0.9], [row.p25, row.p50, row.p75, row.p90]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= slack
            assert last is None or v >= last
            last = v
