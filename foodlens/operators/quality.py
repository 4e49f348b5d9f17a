"""Data-quality jobs over the raw feeds: profiling, validation and orphan keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, TimestampType

from foodlens.sources.schemas import INPUT_SCHEMAS

# Columns that identify a row; NULL in any of them fails validation first.
KEY_COLUMNS = ("county_name", "year", "month", "released_at", "zip_code", "partner_id",
               "partner_name", "submitted_at")

# Count and money columns that may not be negative.
NON_NEGATIVE_COLUMNS = ("total_pop", "households_with_children", "labor_force", "employed",
                        "unemployed", "insecurity_count", "median_income", "annual_budget_usd",
                        "annual_meals_delivered", "population_served", "volunteers")

# Bounded scores: column, lowest and highest valid value.
BOUNDED_COLUMNS = (("geographic_reach_score", 0.0, 1.0), ("food_desert_score", 1.0, 10.0))

# Validation reasons in the order they are tried; the first failing one is kept.
REASONS = ("null_key", "bad_zip", "bad_month", "rate_out_of_range", "bad_value", "valid")

# Rows whose values one task counts when a table is profiled.
_ROWS_A_TASK = 100_000

# Which column of each table names a county.
COUNTY_COLUMNS = {
    "food_access": "county_name",
    "unemployment_monthly": "county_name",
    "insecurity_yearly": "county_name",
    "zip_indicators": "county",
    "partner_orgs": "county",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _comparable(df: DataFrame) -> list[Column]:
    """Every column as text or a whole number that is equal where the values are."""
    def column(name: str, kind: DataType) -> Column:
        c = F.col(f"`{name}`")
        if isinstance(kind, (StringType, LongType)):
            return c
        if isinstance(kind, TimestampType):
            return F.unix_micros(c)
        # Adding zero makes -0.0 and 0.0 the same text.
        return (c + F.lit(0.0) if isinstance(kind, DoubleType) else c).cast("string")
    return [column(f.name, f.dataType).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct values of every column, plus distinct whole rows.

    Values and whole rows are spread over as many tasks as the number of rows
    asks for, so that what one task holds stays the same when tables grow.
    """
    def values_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each column's different values in a batch of rows, and how often they occur."""
        for batch in batches:
            for i, column in enumerate(batch.columns):
                values, n = column.value_counts().flatten()
                nothing = pa.nulls(len(values))
                number, text = (values, nothing) if pa.types.is_integer(values.type) else (nothing, values)
                yield pa.RecordBatch.from_arrays([pa.array([i] * len(values), pa.int32()), number.cast(pa.int64()), text.cast(pa.string()), n],
                                                 ["column", "number", "text", "n"])

    cols = df.columns
    rows = df.count()
    parts = rows // _ROWS_A_TASK + 1
    plain = df.select(*_comparable(df))
    value = ["column", "number", "text"]
    values = (plain.mapInArrow(values_of_batches, "column int, number long, text string, n long")
              .repartition(parts * (len(cols) // 4 + 1), *value).groupBy(*value).agg(F.sum("n").alias("n")))
    missing = F.col("number").isNull() & F.col("text").isNull()
    found = values.groupBy("column").agg(F.sum(F.when(missing, F.col("n"))).alias("nulls"), F.count_if(~missing).alias("distinct_values"))
    names = df.sparkSession.range(len(cols), numPartitions=1).select(F.col("id").cast("int").alias("column"))
    per_column = names.join(found, "column", "left").select(
        F.get(F.array(*[F.lit(c) for c in cols]), F.col("column")).alias("column_name"), "nulls", "distinct_values")
    whole = (plain.repartition(parts, *plain.columns).groupBy(*plain.columns).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.count(F.lit(1)).alias("distinct_values"))
             .select(F.lit("*").alias("column_name"), F.lit(0).cast("long").alias("nulls"), "distinct_values"))
    return (per_column.unionByName(whole)
            .select(F.lit(name).alias("table_name"), "column_name", F.lit(rows).cast("long").alias("rows"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("nulls", "distinct_values")]))


def input_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile every column of every table, exact counts, repeats included."""
    return _union([profile_table(name, df) for name, df in tables.items()])


def validation_reason(df: DataFrame) -> Column:
    """The first failing validation reason of each row, or 'valid'."""
    cols = set(df.columns)
    keys = [c for c in KEY_COLUMNS if c in cols]
    checks: list[tuple[str, Column]] = []
    if keys:
        checks.append(("null_key", reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])))
    if "zip_code" in cols:
        checks.append(("bad_zip", ~F.col("zip_code").rlike("\\A[0-9]{5}\\z")))
    if "month" in cols:
        checks.append(("bad_month", (F.col("month") < 1) | (F.col("month") > 12)))
    rates = [c for c in df.columns if c.endswith("_rate") or c.endswith("_pct")]
    if rates:
        checks.append(("rate_out_of_range", reduce(lambda a, b: a | b, [
            (F.col(c) < 0) | (F.col(c) > 100) for c in rates])))
    bad = [F.col(c) < 0 for c in NON_NEGATIVE_COLUMNS if c in cols]
    bad += [(F.col(c) < lo) | (F.col(c) > hi) for c, lo, hi in BOUNDED_COLUMNS if c in cols]
    if bad:
        checks.append(("bad_value", reduce(lambda a, b: a | b, bad)))
    out = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return F.lit("valid") if out is None else out.otherwise(F.lit("valid"))


def tag_invalid_rows(name: str, df: DataFrame) -> DataFrame:
    """The table's rows with ``table_name`` and the validation ``reason`` added."""
    return df.withColumn("table_name", F.lit(name)).withColumn("reason", validation_reason(df))


def quarantine_invalid_rows(tables: dict[str, DataFrame], out_root: str | None = None,
                            spark: SparkSession | None = None) -> DataFrame:
    """Validate every row; count rows per table and reason.

    With ``out_root`` the valid rows of each table are written to
    ``<out_root>/clean/<table>`` and the failing rows, with table and
    reason, to ``<out_root>/quarantine/<table>``. The counts are taken by
    the writes themselves (observed metrics), so nothing is read twice.
    """
    if out_root is None:
        return _union([tag_invalid_rows(n, df).groupBy("table_name", "reason")
                       .agg(F.count(F.lit(1)).alias("rows")) for n, df in tables.items()])
    root = out_root.rstrip("/")
    spark = spark or next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        tagged = tag_invalid_rows(name, df)
        clean_seen, failed_seen = Observation(), Observation()
        (tagged.where(F.col("reason") == "valid").drop("table_name", "reason")
               .observe(clean_seen, F.count(F.lit(1)).alias("valid"))
               .write.mode("overwrite").parquet(f"{root}/clean/{name}"))
        failing = [r for r in REASONS if r != "valid"]
        (tagged.where(F.col("reason") != "valid")
               .observe(failed_seen, *[F.count(F.when(F.col("reason") == F.lit(r), 1)).alias(r)
                                       for r in failing])
               .write.mode("overwrite").parquet(f"{root}/quarantine/{name}"))
        seen = {**clean_seen.get, **failed_seen.get}
        counts += [(name, reason, int(seen[reason])) for reason in REASONS if seen[reason]]
    return spark.createDataFrame(counts, "table_name string, reason string, rows bigint")


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows,"
             f" count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {table}"
             for c in columns]
    parts.append(f"SELECT '{table}', '*', count(*), 0, (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
                 f" FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _reason_sql(columns: list[str]) -> str:
    def any_of(conds):
        return " OR ".join(f"coalesce({c}, false)" for c in conds)
    checks = []
    keys = [c for c in KEY_COLUMNS if c in columns]
    if keys:
        checks.append(("null_key", [f"{k} IS NULL" for k in keys]))
    if "zip_code" in columns:
        checks.append(("bad_zip", ["NOT regexp_full_match(zip_code, '[0-9]{5}')"]))
    if "month" in columns:
        checks.append(("bad_month", ["month NOT BETWEEN 1 AND 12"]))
    rates = [c for c in columns if c.endswith("_rate") or c.endswith("_pct")]
    if rates:
        checks.append(("rate_out_of_range", [f"({c} < 0 OR {c} > 100)" for c in rates]))
    bad = [f"{c} < 0" for c in NON_NEGATIVE_COLUMNS if c in columns]
    bad += [f"({c} < {lo} OR {c} > {hi})" for c, lo, hi in BOUNDED_COLUMNS if c in columns]
    if bad:
        checks.append(("bad_value", bad))
    whens = " ".join(f"WHEN {any_of(conds)} THEN '{reason}'" for reason, conds in checks)
    return f"CASE {whens} ELSE 'valid' END"


# DuckDB statements of the column profile and of the validation counts over the six feeds.
INPUT_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(name, schema.fieldNames()) for name, schema in INPUT_SCHEMAS.items())

QUARANTINE_INVALID_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, reason, count(*) AS rows FROM"
    f" (SELECT {_reason_sql(schema.fieldNames())} AS reason FROM {name}) GROUP BY reason"
    for name, schema in INPUT_SCHEMAS.items())


@F.pandas_udf(StringType())
def casefold(values: pd.Series) -> pd.Series:
    """Unicode case folding (a vectorized helper applied to distinct names only)."""
    return values.str.casefold()


def normalized_name(c: Column) -> Column:
    """A name without outer spaces and case."""
    return casefold(F.trim(c))


def orphan_county_references(census: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """County names in other tables that match no census name exactly, with the
    census name they match after trimming spaces and case folding."""
    names = census.select("county_name").where(F.col("county_name").isNotNull()).distinct()
    by_norm = (names.select(normalized_name(F.col("county_name")).alias("_norm"), "county_name")
                    .groupBy("_norm").agg(F.min("county_name").alias("normalized_match")))
    found = []
    for name, column in COUNTY_COLUMNS.items():
        if name not in tables:
            continue
        values = (tables[name].where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("county_value"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        orphans = values.join(names, values["county_value"] == names["county_name"], "left_anti")
        found.append(orphans.select(F.lit(name).alias("table_name"), "county_value", "rows"))
    orphans = _union(found).withColumn("_norm", normalized_name(F.col("county_value")))
    return (orphans.join(by_norm, "_norm", "left")
                   .select("table_name", "county_value", F.col("rows").cast("long").alias("rows"),
                           "normalized_match"))
