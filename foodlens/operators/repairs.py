"""Repairs of values that keep rows from joining: county spellings,
organization types and ZIP codes that lost their leading zeros."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from foodlens.functions.current import distinct_by_key, distinct_zips
from foodlens.operators.quality import COUNTY_COLUMNS, normalized_name

KNOWN_ORG_TYPES = ("food_bank", "nonprofit", "faith_based", "shelter", "senior_services",
                   "food_pantry", "health", "child_services")

# Rows of a feed that agree in these columns are copies of each other.
ROW_KEYS = {
    "county_census": ["county_name"],
    "food_access": ["county_name"],
    "unemployment_monthly": ["county_name", "year", "month", "released_at"],
    "insecurity_yearly": ["county_name", "year"],
    "zip_indicators": ["zip_code"],
    "partner_orgs": ["partner_id", "submitted_at"],
    "zip_indicators_yearly": ["zip_code", "year"],
    "county_census_yearly": ["county_name", "year"],
}


def matching_org_type(value: Column) -> Column:
    """The known type a value equals after trimming, ASCII lower-casing and
    joining its words by underscores; NULL if there is none."""
    plain = F.translate(F.trim(value), string.ascii_uppercase, string.ascii_lowercase)
    plain = F.regexp_replace(plain, "[ _-]+", "_")
    return F.when(plain.isin(*KNOWN_ORG_TYPES), plain)


def is_cut_zip(code: Column) -> Column:
    """Whether a code has one to four ASCII digits and nothing else."""
    return code.rlike("\\A[0-9]{1,4}\\z")


def org_type_spellings(partners: DataFrame) -> DataFrame:
    """Organization types that are no known type, their rows and the type they mean."""
    return (partners.where(~F.col("org_type").isin(*KNOWN_ORG_TYPES))
                    .groupBy("org_type").agg(F.count(F.lit(1)).alias("rows"))
                    .select("org_type", "rows", matching_org_type(F.col("org_type")).alias("normalized_match")))


def zip_code_repair(zips: DataFrame, yearly: DataFrame) -> DataFrame:
    """ZIP codes that lost leading zeros, padded to five digits, with the rows of
    both feeds that carry the repaired code."""
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("zip_code").agg(F.count(F.lit(1)).alias(name))

    now = counted(distinct_zips(zips), "indicator_matches")
    years = counted(distinct_by_key(yearly, ROW_KEYS["zip_indicators_yearly"]), "yearly_matches")

    def cut(rows: DataFrame, name: str, count: str) -> DataFrame:
        return rows.where(is_cut_zip(F.col("zip_code"))).select(
            F.lit(name).alias("table_name"), "zip_code", F.lpad("zip_code", 5, "0").alias("repaired_zip_code"),
            F.col(count).alias("rows"))

    damaged = (cut(now, "zip_indicators", "indicator_matches")
               .unionByName(cut(years, "zip_indicators_yearly", "yearly_matches")))
    for matches in (now, years):
        damaged = damaged.join(matches.withColumnRenamed("zip_code", "repaired_zip_code"), "repaired_zip_code", "left")
    return damaged.fillna(0, ["indicator_matches", "yearly_matches"]).select(
        "table_name", "zip_code", "repaired_zip_code", "rows", "indicator_matches", "yearly_matches")


def _repaired_counties(values: DataFrame, census: DataFrame) -> DataFrame:
    """``was, now, known`` for every different county value: exact census names
    stay, others become the census name they equal without case and outer spaces."""
    names = census.select("county_name").distinct()
    matches = names.groupBy(normalized_name(F.col("county_name")).alias("plain")).agg(F.min("county_name").alias("match"))
    exact = names.select(F.col("county_name").alias("was"), F.lit(True).alias("exact"))
    return (values.where("was is not null").distinct().join(exact, "was", "left")
                  .withColumn("plain", normalized_name(F.col("was"))).join(matches, "plain", "left")
                  .select("was", F.when(F.col("exact"), F.col("was")).otherwise(F.coalesce("match", "was")).alias("now"),
                          F.col("match").isNotNull().alias("known")))


def standardize_table(name: str, rows: DataFrame, census: DataFrame) -> tuple[DataFrame, dict[str, tuple[Column, Column]]]:
    """One feed's distinct rows with repaired values, and per repaired column the
    conditions "changed" and "still unknown" over the columns that start with ``_``."""
    rows = distinct_by_key(rows, ROW_KEYS[name])
    checks = {}
    county = COUNTY_COLUMNS.get(name) or ("county_name" if name == "county_census_yearly" else None)
    if county:
        fixes = _repaired_counties(rows.select(F.col(county).alias("was")), census)
        fixes = fixes.select(F.col("was").alias(county), F.col("now").alias("_county"), F.col("known").alias("_known"))
        rows = rows.join(fixes, county, "left")
        checks[county] = (F.col("_county") != F.col(county), ~F.col("_known"), F.col("_county"))
    if "zip_code" in rows.columns:
        code = F.col("zip_code")
        checks["zip_code"] = (is_cut_zip(code), ~code.rlike("\\A[0-9]{1,5}\\z"), F.when(is_cut_zip(code), F.lpad(code, 5, "0")).otherwise(code))
    if "org_type" in rows.columns:
        kind = F.col("org_type")
        match = matching_org_type(kind)
        checks["org_type"] = (match != kind, kind.isNotNull() & match.isNull(), F.coalesce(match, kind))
    for column, (changed, unknown, _) in checks.items():
        rows = rows.withColumn(f"_changed_{column}", changed).withColumn(f"_unknown_{column}", unknown)
    rows = rows.withColumns({column: value for column, (_, _, value) in checks.items()})
    return rows, {c: (F.col(f"_changed_{c}"), F.col(f"_unknown_{c}")) for c in checks}


def standardize_inputs(tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write every feed with repaired values to ``<out_root>/<feed>.parquet``; return, per
    repaired column, the rows, the changed ones and those that still match nothing.

    ``tables`` includes county_census, whose names are the right ones.
    """
    census, counts = tables["county_census"], []
    for name, feed in tables.items():
        path = f"{out_root.rstrip('/')}/{name}.parquet"
        if name == "county_census":
            distinct_by_key(feed, ROW_KEYS[name]).write.parquet(path)
            continue
        rows, checks = standardize_table(name, feed, census)
        seen = Observation()
        sums = [F.count(F.when(c, 1)).alias(f"{kind}_{column}") for column, pair in checks.items()
                for kind, c in zip(("repaired", "unmatched"), pair)]
        rows.observe(seen, F.count(F.lit(1)).alias("rows"), *sums).select(feed.columns).write.parquet(path)
        counts += [(name, c, seen.get["rows"], seen.get[f"repaired_{c}"], seen.get[f"unmatched_{c}"]) for c in checks]
    return census.sparkSession.createDataFrame(
        counts, "table_name string, column_name string, rows bigint, repaired bigint, unmatched bigint")
