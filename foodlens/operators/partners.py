"""Partner-organization efficiency: scores, tiers, rankings and roll-ups.

Every report works on current partners: per partner the latest submission.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodlens.functions.current import current_partners
from foodlens.functions.numeric import ratio, round_half_up
from foodlens.functions.ranking import competition_rank
from foodlens.functions.sql import SCORED_PARTNERS_SQL, sql_round
from foodlens.functions.scoring import (EFFICIENCY_WEIGHTS, TIER_ORDER, meals_per_dollar,
                                        with_partner_scores)

SCORED_PARTNER_COLUMNS = [
    "partner_id", "partner_name", "county", "org_type", "annual_budget_usd",
    "annual_meals_delivered", "meals_per_dollar", "population_served",
    "geographic_reach_score", "composite_efficiency_score", "efficiency_tier",
    "year_established", "volunteers", "submitted_at"]

EFFICIENCY_VIEW_COLUMNS = [
    "partner_id", "partner_name", "county", "org_type", "annual_meals_delivered",
    "annual_budget_usd", "meals_per_dollar", "population_served",
    "geographic_reach_score", "composite_efficiency_score", "efficiency_tier"]


def _best_first():
    return [F.col("composite_efficiency_score").desc_nulls_last(), F.col("partner_id").asc()]


def scored_partners(partners: DataFrame, weights=EFFICIENCY_WEIGHTS) -> DataFrame:
    """The stored partner table: current submission per partner with derived scores."""
    return with_partner_scores(current_partners(partners), weights).select(*SCORED_PARTNER_COLUMNS)


def partner_efficiency(partners: DataFrame) -> DataFrame:
    """The partner efficiency view (meals listed before budget)."""
    return scored_partners(partners).select(*EFFICIENCY_VIEW_COLUMNS)


def partner_resubmission_changes(partners: DataFrame) -> DataFrame:
    """Partners whose last submission differs from the first in budget, meals, people
    served or volunteers, with both values; submissions between them only count."""
    names = {"annual_budget_usd": "budget_usd", "annual_meals_delivered": "meals_delivered",
             "population_served": "population_served", "volunteers": "volunteers"}
    row = F.struct("submitted_at", "partner_name", *names)
    both = partners.groupBy("partner_id").agg(F.min_by(row, "submitted_at").alias("first"), F.max_by(row, "submitted_at").alias("last"),
                                              F.count_distinct("submitted_at").alias("submissions"))
    changed = reduce(lambda a, b: a | b, [~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}")) for c in names])
    return both.where(changed).select(
        "partner_id", "last.partner_name", "submissions", F.col("first.submitted_at").alias("first_submitted_at"),
        F.col("last.submitted_at").alias("last_submitted_at"),
        *[F.col(f"{end}.{c}").alias(f"{end}_{name}") for c, name in names.items() for end in ("first", "last")])


def county_partner_ranking(partners: DataFrame, county: str = "Veltmoor") -> DataFrame:
    """One county's current partners ranked by composite score (gaps after ties)."""
    rows = (scored_partners(partners).where(F.col("county") == F.lit(county))
            .select("partner_id", "partner_name", "county", "org_type",
                    "annual_meals_delivered", "annual_budget_usd", "meals_per_dollar",
                    "population_served", "composite_efficiency_score", "efficiency_tier"))
    return competition_rank(rows, "composite_efficiency_score", "efficiency_rank").orderBy(*_best_first())


def partner_meals_ranking(partners: DataFrame) -> DataFrame:
    """All current partners ranked by the unrounded meals per budget dollar."""
    rows = (with_partner_scores(current_partners(partners))
            .select("partner_id", "partner_name", "county", "org_type", "annual_meals_delivered",
                    "annual_budget_usd", "meals_per_dollar", "efficiency_tier", meals_per_dollar().alias("_ratio")))
    ranked = competition_rank(rows, "_ratio", "mpd_rank")
    return (ranked.select("partner_id", "partner_name", "county", "org_type",
                          "annual_meals_delivered", "annual_budget_usd", "meals_per_dollar",
                          "mpd_rank", "efficiency_tier")
                  .orderBy(F.col("meals_per_dollar").desc_nulls_last(), F.col("partner_id")))


def org_type_summary(partners: DataFrame) -> DataFrame:
    """Per organization type: count, meals, people served and mean ratio and score."""
    return (scored_partners(partners)
            .groupBy("org_type")
            .agg(F.count(F.lit(1)).alias("num_organizations"),
                 F.sum("annual_meals_delivered").alias("total_meals"),
                 round_half_up(F.avg("meals_per_dollar"), 3).alias("avg_meals_per_dollar"),
                 round_half_up(F.avg("composite_efficiency_score"), 4).alias("avg_efficiency_score"),
                 F.sum("population_served").alias("total_population_served"))
            .orderBy(F.col("avg_efficiency_score").desc_nulls_last(), F.col("org_type")))


def partner_cost_per_person(partners: DataFrame) -> DataFrame:
    """Budget and meals per person served; NULL when nobody is served."""
    return (scored_partners(partners)
            .select("partner_id", "partner_name", "county", "annual_budget_usd",
                    "population_served",
                    round_half_up(ratio("annual_budget_usd", "population_served"), 2)
                    .alias("cost_per_person"),
                    round_half_up(ratio("annual_meals_delivered", "population_served"), 1)
                    .alias("meals_per_person"),
                    "efficiency_tier")
            .orderBy(F.col("cost_per_person").asc_nulls_first(), F.col("partner_id")))


def volunteer_capacity(partners: DataFrame) -> DataFrame:
    """People served and meals delivered per volunteer; NULL without volunteers."""
    return (scored_partners(partners)
            .select("partner_id", "partner_name", "volunteers", "population_served",
                    round_half_up(ratio("population_served", "volunteers"), 1)
                    .alias("people_per_volunteer"),
                    "annual_meals_delivered",
                    round_half_up(ratio("annual_meals_delivered", "volunteers"), 0)
                    .alias("meals_per_volunteer"),
                    "efficiency_tier")
            .orderBy(F.col("meals_per_volunteer").desc_nulls_last(), F.col("partner_id")))


def partner_kpis(partners: DataFrame) -> DataFrame:
    """Headline partner figures; the ratio mean is a mean of ratios."""
    return scored_partners(partners).agg(
        F.count(F.lit(1)).alias("total_partners"),
        F.coalesce(F.sum("annual_meals_delivered"), F.lit(0)).cast("long").alias("total_meals"),
        F.avg("meals_per_dollar").alias("avg_meals_per_dollar"))


def partners_by_tier(partners: DataFrame, tiers=TIER_ORDER) -> DataFrame:
    """Scores arranged by tier, Platinum first; tiers outside ``tiers`` are left out."""
    order = F.array_position(F.array(*[F.lit(t) for t in tiers]), F.col("efficiency_tier"))
    return (scored_partners(partners)
            .where(F.col("efficiency_tier").isin(list(tiers)))
            .select(order.cast("int").alias("tier_order"), "efficiency_tier", "partner_id",
                    "partner_name", "composite_efficiency_score")
            .orderBy("tier_order", *_best_first()))


def partner_leaderboard(partners: DataFrame) -> DataFrame:
    """All current partners, best composite score first."""
    return (scored_partners(partners)
            .select("partner_id", "partner_name", "county", "efficiency_tier",
                    "annual_meals_delivered", "meals_per_dollar", "population_served",
                    "composite_efficiency_score")
            .orderBy(*_best_first()))


def county_partner_rollup(partners: DataFrame) -> DataFrame:
    """Per county value: partner count, totals, mean score and partners per tier."""
    tier = F.col("efficiency_tier")
    per_tier = [F.sum(F.when(tier == F.lit(t), 1).otherwise(0)).cast("long").alias(t.lower())
                for t in TIER_ORDER]
    return (scored_partners(partners)
            .groupBy("county")
            .agg(F.count(F.lit(1)).alias("partners"),
                 F.sum("annual_meals_delivered").alias("total_meals"),
                 F.sum("annual_budget_usd").alias("total_budget"),
                 F.sum("population_served").alias("total_served"),
                 F.avg("composite_efficiency_score").alias("avg_efficiency_score"),
                 *per_tier))


def partner_score_percentiles(partners: DataFrame) -> DataFrame:
    """Percentile of every partner's score: the share of scored partners at or below it.

    Computed exactly from distributed ranks: partners at or below a score
    are the scored partners minus those strictly above it.
    """
    rows = scored_partners(partners).select("partner_id", "composite_efficiency_score")
    ranked = competition_rank(rows, "composite_efficiency_score", "_rank")
    scored = ranked.where(F.col("composite_efficiency_score").isNotNull()).count()
    at_or_below = F.lit(scored) - (F.col("_rank") - F.lit(1))
    share = F.when(F.col("composite_efficiency_score").isNotNull() & (F.lit(scored) > 0),
                   F.lit(100.0) * at_or_below / F.lit(max(scored, 1)))
    return ranked.select("partner_id", "composite_efficiency_score",
                         share.cast("double").alias("score_percentile"))


def mpd_quantiles_by_org_type(partners: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of meals per dollar per organization type.

    ``percentile_approx`` merges per-task sketches, so a large type is
    summarised without gathering its rows; with the default accuracy the
    rank error is at most 1/10000 of the group size.
    """
    rows = (current_partners(partners)
            .select("org_type", round_half_up(meals_per_dollar(), 3).alias("_ratio"))
            .where(F.col("_ratio").isNotNull()))
    qs = F.percentile_approx("_ratio", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (rows.groupBy("org_type")
                .agg(F.count(F.lit(1)).alias("partners"), qs.alias("_q"))
                .select("org_type", "partners",
                        *[F.col("_q")[i].alias(name)
                          for i, name in enumerate(["p25", "p50", "p75", "p90"])]))


# DuckDB statements of what the reports above return, used by the tests.

_P = f"({SCORED_PARTNERS_SQL})"
_RATIO = "annual_meals_delivered::DOUBLE / NULLIF(annual_budget_usd, 0)::DOUBLE"

SCORED_PARTNERS_QUERY_SQL = f"SELECT * FROM {_P}"

PARTNER_EFFICIENCY_SQL = f"""
SELECT partner_id, partner_name, county, org_type, annual_meals_delivered, annual_budget_usd,
       meals_per_dollar, population_served, geographic_reach_score, composite_efficiency_score,
       efficiency_tier
FROM {_P}
"""

COUNTY_PARTNER_RANKING_SQL = f"""
SELECT partner_id, partner_name, county, org_type, annual_meals_delivered, annual_budget_usd,
       meals_per_dollar, population_served, composite_efficiency_score, efficiency_tier,
       rank() OVER (ORDER BY composite_efficiency_score DESC NULLS LAST)::BIGINT AS efficiency_rank
FROM {_P} WHERE county = 'Veltmoor'
"""

PARTNER_MEALS_RANKING_SQL = f"""
SELECT partner_id, partner_name, county, org_type, annual_meals_delivered, annual_budget_usd,
       meals_per_dollar, rank() OVER (ORDER BY {_RATIO} DESC NULLS LAST)::BIGINT AS mpd_rank,
       efficiency_tier
FROM {_P}
"""

ORG_TYPE_SUMMARY_SQL = f"""
SELECT org_type, count(*)::BIGINT AS num_organizations, sum(annual_meals_delivered)::BIGINT AS total_meals,
       {sql_round("avg(meals_per_dollar)", 3)} AS avg_meals_per_dollar,
       {sql_round("avg(composite_efficiency_score)", 4)} AS avg_efficiency_score,
       sum(population_served)::BIGINT AS total_population_served
FROM {_P} GROUP BY org_type
"""

PARTNER_COST_PER_PERSON_SQL = f"""
SELECT partner_id, partner_name, county, annual_budget_usd, population_served,
       {sql_round("annual_budget_usd::DOUBLE / NULLIF(population_served, 0)", 2)} AS cost_per_person,
       {sql_round("annual_meals_delivered::DOUBLE / NULLIF(population_served, 0)", 1)} AS meals_per_person,
       efficiency_tier
FROM {_P}
"""

VOLUNTEER_CAPACITY_SQL = f"""
SELECT partner_id, partner_name, volunteers, population_served,
       {sql_round("population_served::DOUBLE / NULLIF(volunteers, 0)", 1)} AS people_per_volunteer,
       annual_meals_delivered,
       {sql_round("annual_meals_delivered::DOUBLE / NULLIF(volunteers, 0)", 0)} AS meals_per_volunteer,
       efficiency_tier
FROM {_P}
"""

PARTNER_KPIS_SQL = f"""
SELECT count(*)::BIGINT AS total_partners, coalesce(sum(annual_meals_delivered), 0)::BIGINT AS total_meals,
       avg(meals_per_dollar) AS avg_meals_per_dollar
FROM {_P}
"""

PARTNERS_BY_TIER_SQL = f"""
SELECT CASE efficiency_tier WHEN 'Platinum' THEN 1 WHEN 'Gold' THEN 2 WHEN 'Silver' THEN 3
            WHEN 'Bronze' THEN 4 END::INTEGER AS tier_order,
       efficiency_tier, partner_id, partner_name, composite_efficiency_score
FROM {_P}
"""

PARTNER_LEADERBOARD_SQL = f"""
SELECT partner_id, partner_name, county, efficiency_tier, annual_meals_delivered, meals_per_dollar,
       population_served, composite_efficiency_score
FROM {_P}
"""

COUNTY_PARTNER_ROLLUP_SQL = f"""
SELECT county, count(*)::BIGINT AS partners, sum(annual_meals_delivered)::BIGINT AS total_meals,
       sum(annual_budget_usd)::BIGINT AS total_budget, sum(population_served)::BIGINT AS total_served,
       avg(composite_efficiency_score) AS avg_efficiency_score,
       count(*) FILTER (WHERE efficiency_tier = 'Platinum')::BIGINT AS platinum,
       count(*) FILTER (WHERE efficiency_tier = 'Gold')::BIGINT AS gold,
       count(*) FILTER (WHERE efficiency_tier = 'Silver')::BIGINT AS silver,
       count(*) FILTER (WHERE efficiency_tier = 'Bronze')::BIGINT AS bronze
FROM {_P} GROUP BY county
"""

PARTNER_SCORE_PERCENTILES_SQL = f"""
SELECT partner_id, composite_efficiency_score,
       CASE WHEN composite_efficiency_score IS NOT NULL THEN
            100e0 * count(composite_efficiency_score) OVER (ORDER BY composite_efficiency_score ASC NULLS LAST
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            / count(composite_efficiency_score) OVER () END AS score_percentile
FROM {_P}
"""
