"""Batch upserts and streaming jobs: same result as the batch definitions,
idempotent reruns, and restarts that lose or double nothing."""

import os
import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from foodlens.functions.current import current_months, current_partners
from foodlens.plans import merges, queries
from foodlens.sources.schemas import PARTNER_ORGS, UNEMPLOYMENT_MONTHLY
from foodlens.sources.tables import read_inputs
from foodlens.sources.upsert import finished_versions, merge_batch, read_current, version_path
from foodlens.streaming import jobs
from tests.conftest import data_root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_release_merge_equals_current_months_and_reruns(spark, scratch_dir):
    feed = read_inputs(spark, f"{data_root()}/odd").unemployment
    store = f"{scratch_dir}/store"
    first = _rows(merges.unemployment_release_merge(spark, feed, store))
    assert first == _rows(current_months(feed))
    assert len(finished_versions(spark, store)) == 2
    assert _rows(merges.unemployment_release_merge(spark, feed, store)) == first
    # Merging the newest batch once more as a new snapshot changes nothing.
    last_year = merges.release_batches(feed, "released_at")[-1][1]
    merges.merge_unemployment_releases(spark, store, last_year)
    assert _rows(merges.current_unemployment(spark, store)) == first


def test_stopped_merge_is_invisible_and_redone(spark, scratch_dir):
    feed = read_inputs(spark, f"{data_root()}/odd").unemployment
    store = f"{scratch_dir}/store"
    batches = merges.release_batches(feed, "released_at")
    for _, batch in batches[:2]:
        merges.merge_unemployment_releases(spark, store, batch)
    before = _rows(merges.current_unemployment(spark, store))
    # A stopped third merge: files written, no _SUCCESS marker (made up by this test).
    batches[2][1].withColumn("bucket", F.lit("0-of-16")).write.partitionBy("bucket").parquet(version_path(store, 3))
    os.remove(os.path.join(version_path(store, 3), "_SUCCESS"))
    assert _rows(merges.current_unemployment(spark, store)) == before
    for _, batch in batches:
        merges.merge_unemployment_releases(spark, store, batch)
    assert _rows(merges.current_unemployment(spark, store)) == _rows(current_months(feed))


def test_a_later_feed_joins_an_existing_store(spark, scratch_dir):
    """A second feed that holds only newer releases, then the first one again."""
    feed = read_inputs(spark, f"{data_root()}/odd").unemployment
    early, late = feed.where("released_at < '2022-01-01'"), feed.where("released_at >= '2022-01-01'")
    store = f"{scratch_dir}/store"
    merges.unemployment_release_merge(spark, early, store)
    both = _rows(merges.unemployment_release_merge(spark, late, store))
    assert both == _rows(current_months(feed))
    assert _rows(merges.unemployment_release_merge(spark, early, store)) == both


@pytest.mark.parametrize("job, feed", [("unemployment_stream_current", "unemployment_monthly"),
                                       ("release_volume_stream", "unemployment_monthly"),
                                       ("partner_submission_stream", "partner_orgs")])
def test_streams_read_a_feed_stored_as_file_or_folder(spark, scratch_dir, job, feed):
    source = f"{data_root()}/sf0.001"
    spark.read.parquet(f"{source}/{feed}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{feed}.parquet")
    from_file = sorted(map(str, getattr(queries, job)(spark, source).collect()))
    assert from_file and sorted(map(str, getattr(queries, job)(spark, scratch_dir).collect())) == from_file


def test_partner_current_keeps_latest_submission(spark, scratch_dir):
    feed = read_inputs(spark, f"{data_root()}/odd").partners
    got = merges.partner_current(spark, feed, f"{scratch_dir}/store")
    assert _rows(got) == _rows(current_partners(feed))


def _split_feed(name, folder, parts, ts):
    """Write the odd copy of a feed as ``parts`` files in time order; return it as pandas."""
    table = pq.read_table(f"{data_root()}/odd/{name}.parquet").sort_by(ts)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{folder}/{name}_{i:03d}.parquet")
    return table.to_pandas()


def test_unemployment_stream_restart(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    _split_feed("unemployment_monthly", source, 4, "released_at")
    early = f"{scratch_dir}/early"
    os.makedirs(early)
    for i in range(2):
        os.link(f"{source}/unemployment_monthly_{i:03d}.parquet", f"{early}/unemployment_monthly_{i:03d}.parquet")
    store, ckpt = f"{scratch_dir}/store", f"{scratch_dir}/ckpt"
    partial = jobs.unemployment_stream_current(spark, early, store, ckpt, files_per_batch=1)
    assert partial.count() > 0
    for i in range(2, 4):
        os.link(f"{source}/unemployment_monthly_{i:03d}.parquet", f"{early}/unemployment_monthly_{i:03d}.parquet")
    final = jobs.unemployment_stream_current(spark, early, store, ckpt, files_per_batch=1)
    feed = spark.read.schema(UNEMPLOYMENT_MONTHLY).parquet(f"{data_root()}/odd/unemployment_monthly.parquet")
    assert _rows(final) == _rows(current_months(feed))
    batch_result = merges.unemployment_release_merge(spark, feed, f"{scratch_dir}/merged")
    assert _rows(final) == _rows(batch_result)


def test_release_volume_stream(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    df = _split_feed("unemployment_monthly", source, 3, "released_at")
    got = {r.release_date: (r.rows, r.counties, r.revisions) for r in
           jobs.release_volume_stream(spark, source, f"{scratch_dir}/store", f"{scratch_dir}/ckpt",
                                      files_per_batch=1).collect()}
    df["day"] = df["released_at"].dt.tz_convert("UTC").dt.date
    key = ["county_name", "year", "month"]
    df["first"] = df.groupby(key)["released_at"].transform("min")
    df["rev"] = (df["released_at"] > df["first"]).astype(int)
    want = {d: (len(g), g["county_name"].nunique(), int(g["rev"].sum())) for d, g in df.groupby("day")}
    assert got == want


def test_partner_submission_stream(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    _split_feed("partner_orgs", source, 3, "submitted_at")
    got = {r.county: (r.partners, r.total_meals) for r in
           jobs.partner_submission_stream(spark, source, f"{scratch_dir}/store", f"{scratch_dir}/ckpt",
                                          files_per_batch=1).collect()}
    feed = read_inputs(spark, f"{data_root()}/odd").partners
    want = {r.county: (r.n, r.m) for r in current_partners(feed).groupBy("county").agg(
        F.count(F.lit(1)).alias("n"), F.sum("annual_meals_delivered").alias("m")).collect()}
    assert got == want


def test_empty_store_reads_empty(spark, scratch_dir):
    assert read_current(spark, f"{scratch_dir}/none", UNEMPLOYMENT_MONTHLY).count() == 0


def test_older_row_in_a_later_batch_does_not_win(spark, scratch_dir):
    def row(pid, meals, day, name="Pantry"):
        return (pid, name, "Veltmoor", "food_bank", 1000, meals, 10, 0.5, 2000, 3,
                datetime(2024, 1, day, tzinfo=timezone.utc))

    store = f"{scratch_dir}/partners"
    newer = spark.createDataFrame([row(1, 500, 20), row(2, 70, 5), row(2, 70, 5)], PARTNER_ORGS)
    older = spark.createDataFrame([row(1, 100, 10), row(3, 9, 1, name=" Café ")], PARTNER_ORGS)
    merge_batch(spark, store, newer, ["partner_id"], "submitted_at")
    merge_batch(spark, store, older, ["partner_id"], "submitted_at")
    merge_batch(spark, store, older, ["partner_id"], "submitted_at")
    got = {r.partner_id: (r.annual_meals_delivered, r.partner_name)
           for r in read_current(spark, store, PARTNER_ORGS).collect()}
    assert got == {1: (500, "Pantry"), 2: (70, "Pantry"), 3: (9, " Café ")}


def test_a_small_batch_leaves_other_buckets_alone(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    schema = "id long, at int, what string"

    def files():
        return set(read_current(spark, store, spark.createDataFrame([], schema).schema).inputFiles())

    merge_batch(spark, store, spark.range(1000).selectExpr("id", "1 as at", "'old' as what"), ["id"], "at", buckets=20)
    before = files()
    assert len(before) == 20
    made = []
    for at in (2, 3, 4):
        merge_batch(spark, store, spark.createDataFrame([(7, at, "new"), (2000, at, "new")], schema), ["id"], "at", made)
    assert len(files() & before) >= 18
    assert made == [3, 4] and finished_versions(spark, store) == [1, 3, 4]
    assert merge_batch(spark, store, spark.createDataFrame([], schema), ["id"], "at", made) == 4
    got = {r["id"]: (r["at"], r["what"]) for r in read_current(spark, store, spark.createDataFrame([], schema).schema).collect()}
    assert got == {k: (1, "old") for k in range(1000)} | {7: (4, "new"), 2000: (4, "new")}


def plain_alerts(rows):
    """Alerts by going through all releases for each of them."""
    rows, found = {r for r in rows if 1 <= r[2] <= 12}, {}
    for county, year, month, rate, at in sorted(rows, key=lambda r: r[4]):
        known = []
        for back in range(1, 13):
            y, m = divmod(year * 12 + month - 1 - back, 12)
            earlier = [r for r in rows if r[:3] == (county, y, m + 1) and r[4] <= at]
            if earlier and (last := max(earlier, key=lambda r: r[4])[3]) is not None:
                known.append(last)
        if rate is not None and known and round(rate - sum(known) / len(known), 4) > 2:
            found.setdefault((county, year, month), (at, rate, pytest.approx(sum(known) / len(known))))
    return found


def test_spike_alerts_in_any_order_of_arrival(spark, scratch_dir):
    """Made-up releases: revisions, gaps, repeats, a month that isn't one."""
    rng = random.Random(8)
    start = datetime(2020, 1, 1, tzinfo=timezone.utc)
    rows = []
    for county in "AB":
        for k in range(40):
            for _ in range(rng.choice((0, 1, 1, 2, 3))):
                rate = rng.choice((None, 3.0, 4.0, 4.5, 8.0, 9.1))
                rows.append((county, 2020 + k // 12, k % 12 + 1, rate, start + timedelta(days=30 * k + rng.randrange(400), seconds=len(rows))))
    rows += rows[:9] + [("A", 2021, 13, 50.0, start)]
    want = plain_alerts(rows)
    assert want
    for run in range(2):
        rng.shuffle(rows)
        for k in range(3):
            part = [(c, y, m, rate, 1, 1, 1, at) for c, y, m, rate, at in rows[k::3]]
            spark.createDataFrame(part, UNEMPLOYMENT_MONTHLY).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{run}/feed")
            if k:  # the first time with two files, then once more with the third
                got = jobs.unemployment_spike_alerts(spark, f"{scratch_dir}/{run}", f"{scratch_dir}/{run}/store", f"{scratch_dir}/{run}/ckpt", "feed", 1)
        assert {(r["county_name"], r["year"], r["month"]): (r["released_at"].astimezone(timezone.utc), r["unemployment_rate"], r["baseline"])
                for r in got.collect()} == want
