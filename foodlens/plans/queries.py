"""Path-level entry points: each reads the feeds under ``root`` and returns
one report as a lazy DataFrame.

``root`` is a folder holding ``<feed>.parquet`` for the six feeds
(county_census, food_access, unemployment_monthly, insecurity_yearly,
zip_indicators, partner_orgs) and, for the reports that need them,
partner_locations, census_blocks, zip_indicators_yearly and county_census_yearly. Jobs that write outputs (the store refresh,
upserts, streams, the model run, quarantine) put them in a new folder under
the session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foodlens.operators import REPORT_YEAR, counties, coverage, distances, insecurity, partners, quality, repairs, zips
from foodlens.plans import forecast, merges, model, scorecard, store
from foodlens.session import scratch_path
from foodlens.sources.tables import read_csv, read_inputs, read_table
from foodlens.streaming import jobs


def _inputs(spark: SparkSession, root: str):
    return read_inputs(spark, root)


def _profile(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return counties.county_profile(t.census, t.food_access, t.unemployment, t.insecurity)


# Insecurity -----------------------------------------------------------------

def insecurity_ranking(spark: SparkSession, root: str) -> DataFrame:
    return insecurity.insecurity_ranking(_inputs(spark, root).insecurity)


def insecurity_rank_view(spark: SparkSession, root: str) -> DataFrame:
    return insecurity.insecurity_rank_view(_inputs(spark, root).insecurity)


def insecurity_yoy(spark: SparkSession, root: str) -> DataFrame:
    return insecurity.insecurity_yoy(_inputs(spark, root).insecurity)


def insecurity_rolling(spark: SparkSession, root: str) -> DataFrame:
    return insecurity.insecurity_rolling(_inputs(spark, root).insecurity)


def recovery_tracking(spark: SparkSession, root: str) -> DataFrame:
    return insecurity.recovery_tracking(_inputs(spark, root).insecurity)


def child_adult_gap(spark: SparkSession, root: str) -> DataFrame:
    return insecurity.child_adult_gap(_inputs(spark, root).insecurity)


def trend_series(spark: SparkSession, root: str) -> DataFrame:
    return insecurity.trend_series(_inputs(spark, root).insecurity)


def insecurity_forecast(spark: SparkSession, root: str) -> DataFrame:
    return insecurity.insecurity_forecast(_inputs(spark, root).insecurity)


def insecurity_measures(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return insecurity.insecurity_measures(t.insecurity, t.census)


# Unemployment ---------------------------------------------------------------


# Counties -------------------------------------------------------------------

def county_profile(spark: SparkSession, root: str) -> DataFrame:
    return _profile(spark, root)


def county_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return counties.county_snapshot(t.census, t.food_access, t.insecurity)


def snap_coverage_gap(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return counties.snap_coverage_gap(t.census, t.insecurity)


def food_desert_tiers(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return counties.food_desert_tiers(t.food_access, t.insecurity)


def unemployment_insecurity_ratio(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return counties.unemployment_insecurity_ratio(t.census, t.insecurity)


def county_risk_index(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return counties.county_risk_index(t.census, t.food_access, t.insecurity)


def grocery_access_tiers(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return counties.grocery_access_tiers(t.food_access, t.insecurity)


def regional_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return counties.regional_summary(t.insecurity, t.census, t.food_access, t.partners)


def income_bracket_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return counties.income_bracket_summary(t.census, t.insecurity)


def county_kpis(spark: SparkSession, root: str) -> DataFrame:
    return counties.county_kpis(_profile(spark, root))


def top_counties(spark: SparkSession, root: str) -> DataFrame:
    return counties.top_counties(_profile(spark, root))


def poverty_vs_insecurity(spark: SparkSession, root: str) -> DataFrame:
    return counties.poverty_vs_insecurity(_profile(spark, root))


def meal_gap_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return counties.meal_gap_coverage(t.insecurity, t.partners)


# ZIPs -----------------------------------------------------------------------

def scored_zips(spark: SparkSession, root: str) -> DataFrame:
    return zips.scored_zips(_inputs(spark, root).zips)


def zip_risk(spark: SparkSession, root: str) -> DataFrame:
    return zips.zip_risk(_inputs(spark, root).zips)


def zip_risk_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return zips.zip_risk_quartiles(_inputs(spark, root).zips)


def county_zip_risk(spark: SparkSession, root: str) -> DataFrame:
    return zips.county_zip_risk(_inputs(spark, root).zips)


def zip_directory(spark: SparkSession, root: str) -> DataFrame:
    return zips.zip_directory(_inputs(spark, root).zips)


def zip_vs_county(spark: SparkSession, root: str) -> DataFrame:
    return zips.zip_vs_county(_inputs(spark, root).zips)


def zip_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Cards for every code the ZIP feed itself lists (repeats included)."""
    z = _inputs(spark, root).zips
    return zips.zip_lookup(z, z.select("zip_code"))


def zip_risk_band(spark: SparkSession, root: str) -> DataFrame:
    return zips.zip_risk_band(_inputs(spark, root).zips)


def risk_factor_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return zips.risk_factor_breakdown(_inputs(spark, root).zips)


def zip_county_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    return zips.zip_county_risk_summary(_inputs(spark, root).zips)


def underserved_high_risk_zips(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return zips.underserved_high_risk_zips(t.zips, t.partners)


def top_partners_for_zip(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return zips.top_partners_for_zip(t.zips, t.partners)


# Partners -------------------------------------------------------------------

def scored_partners(spark: SparkSession, root: str) -> DataFrame:
    return partners.scored_partners(_inputs(spark, root).partners)


def partner_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return partners.partner_efficiency(_inputs(spark, root).partners)


def county_partner_ranking(spark: SparkSession, root: str) -> DataFrame:
    return partners.county_partner_ranking(_inputs(spark, root).partners)


def partner_meals_ranking(spark: SparkSession, root: str) -> DataFrame:
    return partners.partner_meals_ranking(_inputs(spark, root).partners)


def org_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return partners.org_type_summary(_inputs(spark, root).partners)


def partner_cost_per_person(spark: SparkSession, root: str) -> DataFrame:
    return partners.partner_cost_per_person(_inputs(spark, root).partners)


def volunteer_capacity(spark: SparkSession, root: str) -> DataFrame:
    return partners.volunteer_capacity(_inputs(spark, root).partners)


def partner_kpis(spark: SparkSession, root: str) -> DataFrame:
    return partners.partner_kpis(_inputs(spark, root).partners)


def partners_by_tier(spark: SparkSession, root: str) -> DataFrame:
    return partners.partners_by_tier(_inputs(spark, root).partners)


def partner_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return partners.partner_leaderboard(_inputs(spark, root).partners)


def county_partner_rollup(spark: SparkSession, root: str) -> DataFrame:
    return partners.county_partner_rollup(_inputs(spark, root).partners)


def partner_score_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return partners.partner_score_percentiles(_inputs(spark, root).partners)


def mpd_quantiles_by_org_type(spark: SparkSession, root: str) -> DataFrame:
    return partners.mpd_quantiles_by_org_type(_inputs(spark, root).partners)


# Data quality ---------------------------------------------------------------

def input_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.input_profile(read_inputs(spark, root, keep_nan=True).by_table())


def orphan_county_references(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return quality.orphan_county_references(t.census, t.by_table())


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Validate every feed row; clean and quarantined rows go to a new scratch folder."""
    out = scratch_path(spark, "quarantine")
    return quality.quarantine_invalid_rows(read_inputs(spark, root, keep_nan=True).by_table(), out, spark)


# Scorecard ------------------------------------------------------------------

def county_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return scorecard.county_scorecard(t.census, t.food_access, t.unemployment, t.insecurity)


# Store refresh --------------------------------------------------------------

def build_store(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a new store folder from the feeds; one row per written output."""
    return store.refresh(spark, root, scratch_path(spark, "store"))


# Risk model -----------------------------------------------------------------

def _scored(spark: SparkSession, root: str) -> DataFrame:
    return zips.scored_zips(_inputs(spark, root).zips)


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    return model.training_frame(_scored(spark, root))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    rows = model.model_rows(model.training_frame(_scored(spark, root)))
    return model.holdout_split(rows).select("zip_code", "split")


def train_risk_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the training split; one row describing the fitted forest."""
    split, fitted = model.fit_holdout(_scored(spark, root))
    rf = fitted.stages[-1]
    n_train = split.where("split = 'train'").count()
    split.unpersist()
    return spark.createDataFrame(
        [("RandomForestRegressor", rf.getNumTrees, rf.totalNumNodes, n_train)],
        "model string, n_estimators int, total_nodes int, training_samples long")


def cross_validate_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return model.cross_validate(model.model_rows(model.training_frame(_scored(spark, root))))


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    split, fitted = model.fit_holdout(_scored(spark, root))
    out = model.feature_importances(fitted, spark)
    split.unpersist()
    return out


def zip_predictions(spark: SparkSession, root: str) -> DataFrame:
    scored = _scored(spark, root)
    split, fitted = model.fit_holdout(scored)
    out = model.score_zips(fitted, scored)
    split.unpersist()
    return out


def holdout_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the training split; each test ZIP with its prediction and absolute error."""
    split, fitted = model.fit_holdout(_scored(spark, root))
    return model.holdout_residuals(split, fitted)


def risk_model_run(spark: SparkSession, root: str) -> DataFrame:
    """Store the scored ZIPs in a new folder, then train, evaluate, score and persist."""
    folder = scratch_path(spark, "risk-model")
    zips_path = f"{folder}/zips.parquet"
    _scored(spark, root).write.mode("overwrite").parquet(zips_path)
    return model.risk_model_run(spark, zips_path, folder)


# Upserts and streams ---------------------------------------------------------

def unemployment_release_merge(spark: SparkSession, root: str) -> DataFrame:
    feed = _inputs(spark, root).unemployment
    return merges.unemployment_release_merge(spark, feed, scratch_path(spark, "unemployment-current"))


def partner_current(spark: SparkSession, root: str) -> DataFrame:
    feed = _inputs(spark, root).partners
    return merges.partner_current(spark, feed, scratch_path(spark, "partner-current"))


def unemployment_stream_current(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "unemployment-stream")
    return jobs.unemployment_stream_current(spark, root, f"{run}/store", f"{run}/checkpoint",
                                            "unemployment_monthly.parquet")


def release_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "release-volume")
    return jobs.release_volume_stream(spark, root, f"{run}/store", f"{run}/checkpoint",
                                      "unemployment_monthly.parquet")


def partner_submission_stream(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "partner-stream")
    return jobs.partner_submission_stream(spark, root, f"{run}/store", f"{run}/checkpoint",
                                          "partner_orgs.parquet")


def unemployment_spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "spike-alerts")
    return jobs.unemployment_spike_alerts(spark, root, f"{run}/store", f"{run}/checkpoint", "unemployment_monthly.parquet")


# Years, distances and repairs --------------------------------------------------

def county_meal_gap_trend(spark: SparkSession, root: str) -> DataFrame:
    return insecurity.county_meal_gap_trend(_inputs(spark, root).insecurity)


def zip_risk_trend(spark: SparkSession, root: str) -> DataFrame:
    return zips.zip_risk_trend(read_table(spark, root, "zip_indicators_yearly"))


def zip_risk_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Predict the coming year; model, table and CSV extract go to a new scratch folder."""
    return forecast.zip_risk_outlook(read_table(spark, root, "zip_indicators_yearly"), scratch_path(spark, "risk-outlook"))


def zip_risk_backtest(spark: SparkSession, root: str) -> DataFrame:
    return forecast.zip_risk_backtest(read_table(spark, root, "zip_indicators_yearly"))


def nearest_partners(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return distances.nearest_partners(t.zips, t.partners, read_table(spark, root, "partner_locations"))


def zip_partner_access(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return distances.zip_partner_access(t.zips, t.partners, read_table(spark, root, "partner_locations"))


def partner_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return coverage.partner_coverage_gaps(_inputs(spark, root).zips, read_table(spark, root, "partner_locations"),
                                          read_table(spark, root, "census_blocks"))


def partner_resubmission_changes(spark: SparkSession, root: str) -> DataFrame:
    return partners.partner_resubmission_changes(_inputs(spark, root).partners)


def org_type_spellings(spark: SparkSession, root: str) -> DataFrame:
    return repairs.org_type_spellings(_inputs(spark, root).partners)


def zip_code_repair(spark: SparkSession, root: str) -> DataFrame:
    return repairs.zip_code_repair(_inputs(spark, root).zips, read_table(spark, root, "zip_indicators_yearly"))


def standardize_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Write all feeds with repaired keys to a new scratch folder; count the repairs."""
    tables = read_inputs(spark, root, keep_nan=True).by_table()
    for name in ("zip_indicators_yearly", "county_census_yearly"):
        tables[name] = read_table(spark, root, name, keep_nan=True)
    return repairs.standardize_inputs(tables, scratch_path(spark, "standardized"))
