"""The distributed rank, position and tile helpers equal the single-task window functions."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from foodlens.functions.ranking import competition_rank, ntile, ordered_index

values = st.lists(st.one_of(st.none(), st.sampled_from([0.0, 1.5, 2.0, 2.0, 7.25, -3.0, 100.0])),
                  min_size=0, max_size=40)


def _frame(spark, vals):
    rows = [(f"k{i:03d}", v) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "key string, v double").repartition(3)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, desc=st.booleans())
def test_rank_equals_window_rank(spark, vals, desc):
    df = _frame(spark, vals)
    order = F.col("v").desc_nulls_last() if desc else F.col("v").asc_nulls_last()
    want = {r.key: r.rk for r in df.select("key", F.rank().over(Window.orderBy(order)).alias("rk")).collect()}
    got = {r.key: r.rk for r in competition_rank(df, "v", "rk", descending=desc, partitions=4).collect()}
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, buckets=st.integers(min_value=1, max_value=6))
def test_ntile_equals_window_ntile(spark, vals, buckets):
    df = _frame(spark, vals)
    order = [F.col("v").desc_nulls_last(), F.col("key").asc()]
    want = {r.key: r.t for r in df.select("key", F.ntile(buckets).over(Window.orderBy(*order)).alias("t")).collect()}
    got = {r.key: r.t for r in ntile(df, buckets, order, "t", partitions=4).collect()}
    assert got == want
    sizes = {}
    for t in got.values():
        sizes[t] = sizes.get(t, 0) + 1
    if sizes:
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_position_is_a_permutation_and_survives_repartition(spark):
    vals = [float(i % 7) for i in range(200)]
    df = _frame(spark, vals)
    order = [F.col("v").asc(), F.col("key").asc()]
    one, n = ordered_index(df, order, "pos", partitions=5)
    two, _ = ordered_index(df.repartition(7), order, "pos", partitions=3)
    a = {r.key: r.pos for r in one.collect()}
    b = {r.key: r.pos for r in two.collect()}
    assert n == 200 and sorted(a.values()) == list(range(1, 201)) and a == b


def test_hot_value_rank(spark):
    vals = [5.0] * 300 + [9.0, 1.0, None]
    got = {r.key: r.rk for r in competition_rank(_frame(spark, vals), "v", "rk", partitions=4).collect()}
    assert got["k300"] == 1 and got["k000"] == 2 and got["k301"] == 302 and got["k302"] == 303


@pytest.mark.parametrize("desc", [True, False])
def test_frequent_values_fill_many_ranges(spark, desc):
    """A value and NULL that hold a third of the rows each; ranks go on across the borders of the ranges."""
    rng = random.Random(3)
    rows = [(k, rng.choice([None, 7, rng.randrange(15)])) for k in range(600)]
    df = spark.createDataFrame(rows, "key int, v int")
    ranked = competition_rank(df, "v", "rk", descending=desc, partitions=16)
    order = F.col("v").desc_nulls_last() if desc else F.col("v").asc_nulls_last()
    plain = df.withColumn("rk", F.rank().over(Window.orderBy(order)))
    assert {r["key"]: r["rk"] for r in ranked.collect()} == {r["key"]: r["rk"] for r in plain.collect()}
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(v" not in plan and "Join" not in plan
