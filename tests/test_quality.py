"""Data-quality jobs against brute-force pandas versions over the odd copy of the feeds."""

import re

import pandas as pd
import pytest

from foodlens.operators import quality
from foodlens.sources.tables import read_inputs
from tests.conftest import data_root
from tests.oracle import FEEDS


def _pandas(copy):
    return {name: pd.read_parquet(f"{data_root()}/{copy}/{name}.parquet") for name in FEEDS}


@pytest.mark.parametrize("copy", ["odd", "sf0.001"])
def test_input_profile(spark, copy):
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values)
           for r in quality.input_profile(read_inputs(spark, f"{data_root()}/{copy}").by_table()).collect()}
    want = {}
    for name, df in _pandas(copy).items():
        for c in df.columns:
            want[(name, c)] = (len(df), int(df[c].isna().sum()), int(df[c].nunique(dropna=True)))
        want[(name, "*")] = (len(df), 0, len(df.drop_duplicates()))
    assert got == want


def test_profile_takes_more_tasks_for_more_rows(spark, monkeypatch):
    """No task counts more than its share of the rows, whatever the number of shuffle partitions."""
    monkeypatch.setattr(quality, "_ROWS_A_TASK", 100)
    rows = [(k, k % 7 / 2 if k % 5 else None, f"name {k % 900}") for k in range(2000)] + [(0, -0.0, None), (0, 0.0, None), (0, float("nan"), None)]
    profile = quality.profile_table("t", spark.createDataFrame(rows, "a long, b double, c string"))
    assert {(r.column_name, r.rows, r.nulls, r.distinct_values) for r in profile.collect()} == {
        ("a", 2003, 0, 2000), ("b", 2003, 400, 8), ("c", 2003, 3, 900), ("*", 2003, 0, 2002)}
    plan = profile._jdf.queryExecution().executedPlan().toString()
    sizes = [int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert sizes and min(sizes) == 21
    # Nothing but counts is shuffled otherwise.
    assert not re.search(r"hashpartitioning\([^)]*(text|c0)#[^)]*\), ENSURE_REQUIREMENTS", plan)


def _reason(table, row):
    keys = ["county_name", "year", "month", "released_at", "zip_code", "partner_id", "partner_name",
            "submitted_at"]
    if any(k in row and pd.isna(row[k]) for k in keys):
        return "null_key"
    if "zip_code" in row and not re.fullmatch(r"[0-9]{5}", row["zip_code"]):
        return "bad_zip"
    if "month" in row and not 1 <= row["month"] <= 12:
        return "bad_month"
    for c, v in row.items():
        if (c.endswith("_rate") or c.endswith("_pct")) and pd.notna(v) and not 0 <= v <= 100:
            return "rate_out_of_range"
    for c in quality.NON_NEGATIVE_COLUMNS:
        if c in row and pd.notna(row[c]) and row[c] < 0:
            return "bad_value"
    for c, lo, hi in quality.BOUNDED_COLUMNS:
        if c in row and pd.notna(row[c]) and not lo <= row[c] <= hi:
            return "bad_value"
    return "valid"


def test_quarantine_counts_and_outputs(spark, scratch_dir):
    copy = "odd"
    tables = read_inputs(spark, f"{data_root()}/{copy}").by_table()
    got = {(r.table_name, r.reason): r.rows
           for r in quality.quarantine_invalid_rows(tables, scratch_dir, spark).collect()}
    want = {}
    for name, df in _pandas(copy).items():
        for row in df.to_dict("records"):
            key = (name, _reason(name, row))
            want[key] = want.get(key, 0) + 1
    assert got == want
    lazy = {(r.table_name, r.reason): r.rows for r in quality.quarantine_invalid_rows(tables).collect()}
    assert lazy == want
    failed = spark.read.parquet(f"{scratch_dir}/quarantine/partner_orgs")
    assert {"table_name", "reason"} <= set(failed.columns)
    assert failed.where("reason = 'valid'").count() == 0
    for name in tables:
        clean = spark.read.parquet(f"{scratch_dir}/clean/{name}")
        assert clean.count() == got.get((name, "valid"), 0)
        assert sorted(clean.columns) == sorted(tables[name].columns)


def test_orphan_county_references(spark):
    copy = "odd"
    t = read_inputs(spark, f"{data_root()}/{copy}")
    got = {(r.table_name, r.county_value): (r.rows, r.normalized_match)
           for r in quality.orphan_county_references(t.census, t.by_table()).collect()}
    frames = _pandas(copy)
    census = set(frames["county_census"]["county_name"].dropna())
    norm = {}
    for name in sorted(census):
        norm.setdefault(name.strip(" ").casefold(), name)
    want = {}
    for table, col in quality.COUNTY_COLUMNS.items():
        counts = frames[table][col].dropna().value_counts()
        for value, n in counts.items():
            if value not in census:
                want[(table, value)] = (int(n), norm.get(value.strip(" ").casefold()))
    assert got == want
    assert any(match is not None for _, match in got.values())


def test_zip_code_must_be_exactly_five_ascii_digits(spark):
    codes = ["02134", "2134", "021345", "02134\n", " 2134", "٠١٢٣٤", "0213a"]
    df = spark.createDataFrame([(c,) for c in codes], "zip_code string")
    got = [r.reason for r in df.select(quality.validation_reason(df).alias("reason")).collect()]
    assert got == ["valid"] + ["bad_zip"] * (len(codes) - 1)


def test_profile_of_built_rows_with_nulls_repeats_and_an_empty_table(spark):
    rows = [("a", 1.0), ("a", 1.0), (None, -0.0), ("A", 0.0), (" a", None)]
    df = spark.createDataFrame(rows, "name string, value double")
    got = {r.column_name: (r.rows, r.nulls, r.distinct_values)
           for r in quality.profile_table("t", df).collect()}
    assert got == {"name": (5, 1, 3), "value": (5, 1, 2), "*": (5, 0, 4)}
    empty = spark.createDataFrame([], "name string, value double")
    got = {r.column_name: (r.rows, r.nulls, r.distinct_values)
           for r in quality.profile_table("t", empty).collect()}
    assert got == {"name": (0, 0, 0), "value": (0, 0, 0), "*": (0, 0, 0)}
