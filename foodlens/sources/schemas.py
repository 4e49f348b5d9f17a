"""Fixed schemas of the six input feeds.

Inputs are always read with these schemas, never inferred, so a feed that
changes type fails loudly instead of silently changing results.
"""

from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampType()

COUNTY_CENSUS = _schema(
    ("county_name", S), ("total_pop", L), ("poverty_rate", D),
    ("child_poverty_rate", D), ("median_income", L),
    ("snap_participation_rate", D), ("households_with_children", L),
    ("single_parent_households_pct", D), ("unemployment_rate_annual", D),
    ("year", L))

FOOD_ACCESS = _schema(
    ("county_name", S), ("food_desert_score", D), ("grocery_stores_per_10k", D),
    ("fast_food_ratio", D), ("vehicle_access_pct", D),
    ("low_income_low_access_pct", D), ("snap_authorized_stores_per_10k", D),
    ("year", L))

UNEMPLOYMENT_MONTHLY = _schema(
    ("county_name", S), ("year", L), ("month", L), ("unemployment_rate", D),
    ("labor_force", L), ("employed", L), ("unemployed", L), ("released_at", T))

INSECURITY_YEARLY = _schema(
    ("county_name", S), ("year", L), ("insecurity_rate", D),
    ("insecurity_count", L), ("child_insecurity_rate", D),
    ("meal_gap_millions", D), ("cost_per_meal", D), ("snap_coverage_gap_pct", D))

ZIP_INDICATORS = _schema(
    ("zip_code", S), ("county", S), ("latitude", D), ("longitude", D),
    ("poverty_rate", D), ("unemployment_rate", D), ("food_desert_score", D),
    ("snap_participation_rate", D), ("median_income", L), ("total_pop", L))

PARTNER_ORGS = _schema(
    ("partner_id", L), ("partner_name", S), ("county", S), ("org_type", S),
    ("annual_budget_usd", L), ("annual_meals_delivered", L),
    ("population_served", L), ("geographic_reach_score", D),
    ("year_established", L), ("volunteers", L), ("submitted_at", T))

# Feeds that only some reports read: where partners and people are, and earlier years of ZIP and census figures.
PARTNER_LOCATIONS = _schema(("partner_id", L), ("latitude", D), ("longitude", D))

ZIP_INDICATORS_YEARLY = _schema(
    ("zip_code", S), ("year", L), ("poverty_rate", D), ("unemployment_rate", D),
    ("food_desert_score", D), ("snap_participation_rate", D), ("median_income", L),
    ("total_pop", L))

COUNTY_CENSUS_YEARLY = _schema(
    ("county_name", S), ("year", L), ("total_pop", L), ("poverty_rate", D),
    ("median_income", L), ("snap_participation_rate", D))

CENSUS_BLOCKS = _schema(("block_id", L), ("zip_code", S), ("latitude", D), ("longitude", D), ("population", L))

EXTRA_SCHEMAS = {
    "census_blocks": CENSUS_BLOCKS,
    "partner_locations": PARTNER_LOCATIONS,
    "zip_indicators_yearly": ZIP_INDICATORS_YEARLY,
    "county_census_yearly": COUNTY_CENSUS_YEARLY,
}

INPUT_SCHEMAS = {
    "county_census": COUNTY_CENSUS,
    "food_access": FOOD_ACCESS,
    "unemployment_monthly": UNEMPLOYMENT_MONTHLY,
    "insecurity_yearly": INSECURITY_YEARLY,
    "zip_indicators": ZIP_INDICATORS,
    "partner_orgs": PARTNER_ORGS,
}
