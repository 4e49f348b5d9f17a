"""Scores, tiers and bands derived from the feeds.

Weights and cut points are parameters; the defaults are the published ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodlens.functions.numeric import col, ratio, round_half_up

# Weights of the composite risk score: poverty, unemployment, food desert,
# and the SNAP shortfall (100 minus participation).
RISK_WEIGHTS = (0.35, 0.25, 0.25, 0.15)

# Weights and scales of the partner efficiency score: meals per dollar over
# 6.5, people served over 15000, and geographic reach.
EFFICIENCY_WEIGHTS = (0.40, 0.30, 0.30)
MPD_SCALE = 6.5
POPULATION_SCALE = 15000.0

# Efficiency tiers on the rounded score; strictly greater than the cut.
EFFICIENCY_TIERS = (("Platinum", 0.7), ("Gold", 0.5), ("Silver", 0.3))
EFFICIENCY_FALLBACK = "Bronze"
TIER_ORDER = ("Platinum", "Gold", "Silver", "Bronze")

# Left-closed risk bands of a ZIP score: at least the cut.
RISK_BANDS = (("Critical", 70.0), ("High", 50.0), ("Moderate", 30.0))
RISK_BAND_FALLBACK = "Low"

# Right-closed labels of a predicted score: (low, high] intervals.
PREDICTED_LABELS = (("Low", 0.0, 30.0), ("Moderate", 30.0, 50.0),
                    ("High", 50.0, 70.0), ("Critical", 70.0, 100.0))

# Labels of risk quartiles 1 (riskiest) to 4.
QUARTILE_LABELS = ("Critical", "High", "Moderate", "Low")


def risk_terms(poverty="poverty_rate", unemployment="unemployment_rate",
               desert="food_desert_score", snap="snap_participation_rate",
               weights=RISK_WEIGHTS) -> list[Column]:
    """The four weighted terms of the risk score, unrounded."""
    wp, wu, wd, ws = (F.lit(float(w)) for w in weights)
    return [wp * col(poverty), wu * col(unemployment), wd * col(desert),
            ws * (F.lit(100.0) - col(snap))]


def risk_score(poverty="poverty_rate", unemployment="unemployment_rate",
               desert="food_desert_score", snap="snap_participation_rate",
               weights=RISK_WEIGHTS) -> Column:
    """Unrounded risk score; terms added left to right, no clamping."""
    a, b, c, d = risk_terms(poverty, unemployment, desert, snap, weights)
    return ((a + b) + c) + d


def with_risk_score(zips: DataFrame, weights=RISK_WEIGHTS, name="raw_risk_score", digits: int = 2) -> DataFrame:
    """Add the risk score rounded to ``digits`` decimals as column ``name``."""
    return zips.withColumn(name, round_half_up(risk_score(weights=weights), digits))


def meals_per_dollar(meals="annual_meals_delivered", budget="annual_budget_usd") -> Column:
    """Meals per budget dollar, unrounded; NULL for a zero or missing budget."""
    return ratio(meals, budget)


def efficiency_score(mpd: Column, served="population_served", reach="geographic_reach_score",
                     weights=EFFICIENCY_WEIGHTS, mpd_scale=MPD_SCALE,
                     population_scale=POPULATION_SCALE) -> Column:
    """Composite efficiency score from the unrounded ratio, rounded to 4 decimals."""
    wm, wp, wr = (F.lit(float(w)) for w in weights)
    score = ((wm * mpd) / F.lit(float(mpd_scale))
             + (wp * col(served)) / F.lit(float(population_scale))
             + wr * col(reach))
    return round_half_up(score, 4)


def efficiency_tier(score, tiers=EFFICIENCY_TIERS, fallback=EFFICIENCY_FALLBACK) -> Column:
    """Tier of a rounded score: the first cut it strictly exceeds; NULL gets the fallback."""
    out = None
    for label, cut in tiers:
        cond = col(score) > F.lit(float(cut))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(fallback))


def with_partner_scores(partners: DataFrame, weights=EFFICIENCY_WEIGHTS) -> DataFrame:
    """Add meals_per_dollar (3 decimals), composite_efficiency_score and efficiency_tier."""
    mpd = meals_per_dollar()
    return (partners
            .withColumn("meals_per_dollar", round_half_up(mpd, 3))
            .withColumn("composite_efficiency_score", efficiency_score(mpd, weights=weights))
            .withColumn("efficiency_tier", efficiency_tier("composite_efficiency_score")))


def risk_band(score, bands=RISK_BANDS, fallback=RISK_BAND_FALLBACK) -> Column:
    """Left-closed band of a score: the first cut it reaches; NULL gets the fallback."""
    out = None
    for label, cut in bands:
        cond = col(score) >= F.lit(float(cut))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(fallback))


def predicted_risk_label(score, labels=PREDICTED_LABELS) -> Column:
    """Right-closed label of a (rounded) prediction; outside every interval gives NULL."""
    out = None
    for label, low, high in labels:
        cond = (col(score) > F.lit(float(low))) & (col(score) <= F.lit(float(high)))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def quartile_label(quartile, labels=QUARTILE_LABELS) -> Column:
    """Label of a quartile number, 1 being the riskiest."""
    out = None
    for i, label in enumerate(labels, start=1):
        cond = col(quartile) == F.lit(i)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def insecure_population(pop, rate) -> Column:
    """People in food insecurity: population times rate percent, truncated toward zero."""
    return (col(pop).cast("double") * col(rate) / F.lit(100.0)).cast("long")


def meal_gap_millions(count, days: int = 365, meals_per_day: int = 3) -> Column:
    """Yearly meal gap in millions of meals, rounded to 3 decimals."""
    return round_half_up(col(count).cast("double") * F.lit(float(days))
                         * F.lit(float(meals_per_day)) / F.lit(1e6), 3)
