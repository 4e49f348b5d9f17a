"""The store refresh: six tables, six views, five extracts, same outputs on a rerun."""

import pytest
from pyspark.sql import functions as F

from foodlens.functions.current import current_months
from foodlens.operators import partners
from foodlens.operators import zips as zi
from foodlens.plans import queries, store
from foodlens.plans.views import VIEW_NAMES, view_frame
from foodlens.sources.tables import export_csv, read_csv, read_inputs
from tests.conftest import data_root

ZIP_RISK_CSV = ("zip_code string, county string, latitude double, longitude double, poverty_rate double, "
                "unemployment_rate double, food_desert_score double, snap_participation_rate double, "
                "median_income long, total_pop long, raw_risk_score double, risk_quartile int")


def test_refresh_outputs_and_rerun(spark, scratch_dir):
    root = f"{data_root()}/odd"
    target = f"{scratch_dir}/store"
    first = {r.output: (r.kind, r.rows) for r in store.refresh(spark, root, target).collect()}
    t = read_inputs(spark, root)
    assert first["census"] == ("table", t.census.count())
    assert first["unemployment"] == ("table", current_months(t.unemployment).count())
    assert first["zips"] == ("table", t.zips.dropDuplicates().count())
    assert first["unemployment_2023"][0] == "extract"
    assert set(first) == {"census", "food_access", "unemployment", "insecurity", "zips", "partners",
                          "county_profile", "partner_efficiency", "zip_risk", "insecurity_trends",
                          "unemployment_2023"}
    assert {v.name for v in spark.catalog.listTables() if v.isTemporary} >= set(VIEW_NAMES)
    assert spark.sql("select count(*) from v_county_profile").collect()[0][0] == t.census.count()
    again = {r.output: (r.kind, r.rows) for r in store.refresh(spark, root, target).collect()}
    assert again == first
    for name, (kind, rows) in first.items():
        if kind == "extract":
            written = spark.read.option("header", True).option("multiLine", True).csv(
                store.extract_path(spark, target, name))
        else:
            written = spark.read.parquet(f"{store.current_root(spark, target)}/tables/{name}.parquet")
        assert written.count() == rows, name
    csv = read_csv(spark, store.extract_path(spark, target, "zip_risk"), spark.createDataFrame([], ZIP_RISK_CSV).schema)
    want = zi.zip_risk(t.zips).select("zip_code", "risk_quartile")
    assert sorted(map(tuple, csv.select("zip_code", "risk_quartile").collect())) == sorted(
        map(tuple, want.collect()))
    assert csv.where(F.length("zip_code") < 5).count() == t.zips.where(F.length("zip_code") < 5).select(
        "zip_code").distinct().count()


def test_load_view_before_and_after_refresh(spark, scratch_dir):
    from foodlens.plans.store import load_view, refresh
    store_root = f"{scratch_dir}/store"
    empty = load_view(spark, store_root, "v_county_profile")
    assert empty.count() == 0 and "latest_unemployment" in empty.columns
    refresh(spark, f"{data_root()}/sf0.001", store_root)
    full = load_view(spark, store_root, "v_county_profile")
    assert full.columns == empty.columns
    assert full.count() == store.read_store(spark, store_root)["census"].count()


def test_year_extract_keeps_the_change_from_the_prior_december(spark, scratch_dir):
    from datetime import datetime, timezone

    from foodlens.sources.schemas import UNEMPLOYMENT_MONTHLY

    released = datetime(2024, 2, 1, tzinfo=timezone.utc)
    rows = [("Veltmoor", 2022, 12, 4.0, 100, 96, 4, released),
            ("Veltmoor", 2023, 1, 4.5, 100, 95, 5, released),
            ("Veltmoor", 2023, 2, None, 100, None, None, released)]
    feed = spark.createDataFrame(rows, UNEMPLOYMENT_MONTHLY)
    path = store.export_unemployment_year(feed, f"{scratch_dir}/u2023", 2023)
    back = spark.read.option("header", True).csv(path)
    got = {int(r.month): r.mom_change for r in back.collect()}
    assert set(got) == {1, 2}
    assert float(got[1]) == 0.5 and got[2] is None


def test_extracts_keep_the_text(spark, scratch_dir):
    """Invented names with spaces, quotes, commas, line breaks and backslashes."""
    rows = [(1, "  Pantry "), (2, 'The "Good" one, Inc.'), (3, "two\nlines"), (4, "a\\b\\"), (5, None), (6, 'ends with "')]
    df = spark.createDataFrame(rows, "id int, name string")
    assert sorted(map(tuple, read_csv(spark, export_csv(df, f"{scratch_dir}/x"), df.schema).collect())) == rows


def test_partner_extract_equals_its_view(spark, scratch_dir):
    store.refresh(spark, f"{data_root()}/odd", f"{scratch_dir}/s")
    view = spark.table("v_partner_efficiency")
    written = read_csv(spark, store.extract_path(spark, f"{scratch_dir}/s", "partner_efficiency"), view.schema)
    assert written.exceptAll(view).count() == view.exceptAll(written).count() == 0


@pytest.mark.parametrize("stop", ["write_table", "export_csv"])
def test_refresh_that_stops_midway_changes_nothing(spark, scratch_dir, monkeypatch, stop):
    """Readers see no store before the first refresh ends, and the old one until a later refresh ends."""
    root = f"{scratch_dir}/store"
    calls = []

    def failing(*args, **kwargs):
        calls.append(args)
        if len(calls) > 2:
            raise OSError("stopped for the test")
        return original(*args, **kwargs)

    original = getattr(store, stop)

    def refresh_and_stop(feeds):
        calls.clear()
        with monkeypatch.context() as patched:
            patched.setattr(store, stop, failing)
            with pytest.raises(OSError):
                store.refresh(spark, f"{data_root()}/{feeds}", root)

    refresh_and_stop("sf0.001")
    assert store.current_root(spark, root) is None
    assert store.load_view(spark, root, "v_partner_efficiency").count() == 0
    for feeds, other in (("sf0.001", "odd"), ("odd", "sf0.001")):
        store.refresh(spark, f"{data_root()}/{feeds}", root)
        before = {name: table.count() for name, table in store.read_store(spark, root).items()}
        extract = spark.read.option("header", True).csv(store.extract_path(spark, root, "zip_risk")).count()
        refresh_and_stop(other)
        assert {name: table.count() for name, table in store.read_store(spark, root).items()} == before
        assert spark.read.option("header", True).csv(store.extract_path(spark, root, "zip_risk")).count() == extract
        assert spark.table("v_partner_efficiency").count() == before["partners"]


def test_partner_view_takes_stored_rows_without_a_shuffle(spark):
    stored = spark.createDataFrame([], "partner_id long").selectExpr(
        "partner_id", *[f"cast(null as string) {c}" for c in partners.EFFICIENCY_VIEW_COLUMNS[1:]])
    view = view_frame({"partners": stored}, "v_partner_efficiency")
    assert view.columns == partners.EFFICIENCY_VIEW_COLUMNS
    assert "Exchange" not in view._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,feed", [("v_insecurity_trends", "insecurity"), ("v_unemployment_trends", "unemployment")])
def test_trend_views_shuffle_stored_rows_once(spark, name, feed):
    stored = store.derive_tables(read_inputs(spark, f"{data_root()}/sf0.001"))[feed].checkpoint()
    plan = view_frame({feed: stored}, name)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
