"""Risk model: split, folds, fit quality, importances, scoring and persistence."""

import json
import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from foodlens.operators import zips
from foodlens.plans import model
from foodlens.sources.tables import read_inputs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def scored(spark):
    return zips.scored_zips(read_inputs(spark, f"{data_root()}/sf0.1").zips).cache()


def test_training_frame_columns(scored):
    frame = model.training_frame(scored)
    assert frame.columns == ["zip_code", "county", *model.FEATURES, "risk_score"]
    assert frame.count() == scored.count()


def test_holdout_split_is_exact_and_order_free(spark, scored):
    rows = model.model_rows(model.training_frame(scored))
    n = rows.count()
    a = {r.zip_code: r.split for r in model.holdout_split(rows).collect()}
    b = {r.zip_code: r.split for r in model.holdout_split(rows.orderBy(F.rand(7)).repartition(5)).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(0.2 * n)
    assert len(a) == n


def test_holdout_sizes_small(spark):
    for n, want in [(40, 8), (41, 9), (1, 1)]:
        df = spark.createDataFrame([(f"{i:05d}",) for i in range(n)], "zip_code string")
        got = model.holdout_split(df).where("split = 'test'").count()
        assert got == want


def test_fit_predictions_and_importances(spark, scored):
    split, fitted = model.fit_holdout(scored)
    train = split.where("split = 'train'")
    lo, hi = train.agg(F.min("risk_score"), F.max("risk_score")).collect()[0]
    stats = model.regression_stats(model.predict(fitted, split.where("split = 'test'"))).collect()[0]
    assert stats["mae"] >= 0 and stats["r2"] > 0.0
    imp = {r.feature: r.importance for r in model.feature_importances(fitted, spark).collect()}
    assert list(imp) == list(model.FEATURES)
    assert all(v >= 0 for v in imp.values()) and abs(sum(imp.values()) - 1) <= 0.001
    assert imp["poverty_rate"] + imp["snap_participation_rate"] > 0.5
    preds = model.score_zips(fitted, scored).collect()
    assert len(preds) == scored.count()
    labels = {"Low": (0, 30), "Moderate": (30, 50), "High": (50, 70), "Critical": (70, 100)}
    for r in preds:
        if r.predicted_risk_score is None:
            assert r.risk_label is None
            continue
        assert lo - 0.005 <= r.predicted_risk_score <= hi + 0.005
        if r.risk_label is None:
            assert r.predicted_risk_score <= 0 or r.predicted_risk_score > 100
        else:
            low, high = labels[r.risk_label]
            assert low < r.predicted_risk_score <= high
    split.unpersist()


def test_label_edges(spark):
    from foodlens.functions.scoring import predicted_risk_label, risk_band
    df = spark.createDataFrame([(v,) for v in [0.0, 30.0, 30.01, 50.0, 70.0, 100.0, 100.01, None, -1.0]],
                               "s double")
    got = [(r.s, r.lab, r.band) for r in df.select("s", predicted_risk_label("s").alias("lab"),
                                                    risk_band("s").alias("band")).collect()]
    assert got == [(0.0, None, "Low"), (30.0, "Low", "Moderate"), (30.01, "Moderate", "Moderate"),
                   (50.0, "Moderate", "High"), (70.0, "High", "Critical"), (100.0, "Critical", "Critical"),
                   (100.01, None, "Critical"), (None, None, "Low"), (-1.0, None, "Low")]


def test_cross_validation_folds(spark, scored):
    rows = model.model_rows(model.training_frame(scored))
    n = rows.count()
    folds = model.cross_validate(rows).collect()
    sizes = [r.fold_rows for r in sorted(folds, key=lambda r: r.fold)]
    q, r = divmod(n, 5)
    assert sizes == [q + 1] * r + [q] * (5 - r)
    assert all(f.r2 is None or f.r2 <= 1 for f in folds)


def test_risk_model_run_persists(spark, scored, scratch_dir):
    assert model.risk_model_run(spark, f"{scratch_dir}/missing.parquet", f"{scratch_dir}/none") is None
    assert not os.path.exists(f"{scratch_dir}/none")
    zips_path = f"{scratch_dir}/zips.parquet"
    scored.write.parquet(zips_path)
    out = model.risk_model_run(spark, zips_path, f"{scratch_dir}/run").collect()
    assert len(out) == 1
    rec = out[0]
    assert rec.model == "RandomForestRegressor" and rec.n_estimators == 200
    assert rec.test_mae >= 0 and rec.training_samples + rec.test_samples == model.model_rows(
        model.training_frame(scored)).count()
    assert abs(sum(rec.feature_importances.values()) - 1) <= 0.001
    lines = [line for f in os.listdir(f"{scratch_dir}/run/metrics") if f.endswith(".json")
             for line in open(f"{scratch_dir}/run/metrics/{f}")]
    assert len(lines) == 1 and json.loads(lines[0])["n_estimators"] == 200
    reloaded = PipelineModel.load(f"{scratch_dir}/run/model")
    assert reloaded.stages[-1].getNumTrees == 200
    preds = spark.read.parquet(f"{scratch_dir}/run/zip_predictions.parquet")
    assert preds.count() == scored.count()
    csv = spark.read.option("header", True).csv(f"{scratch_dir}/run/extracts/zip_predictions")
    assert csv.count() == scored.count()


def test_load_model_missing_and_saved(spark, scored, scratch_dir):
    assert model.load_model(spark, f"{scratch_dir}/no-model") is None
    _, fitted = model.fit_holdout(scored, trees=5)
    model.save_model(fitted, f"{scratch_dir}/m")
    again = model.load_model(spark, f"{scratch_dir}/m")
    a = model.score_zips(fitted, scored).select("zip_code", "predicted_risk_score")
    b = model.score_zips(again, scored).select("zip_code", "predicted_risk_score")
    assert sorted(a.collect()) == sorted(b.collect())


def test_holdout_residuals_average_to_the_holdout_error(spark, scored):
    split, fitted = model.fit_holdout(scored, trees=10)
    res = model.holdout_residuals(split, fitted)
    n_test = split.where("split = 'test'").count()
    assert res.count() == n_test
    mae = res.agg({"abs_error": "avg"}).collect()[0][0]
    stats = model.regression_stats(model.predict(fitted, split.where("split = 'test'"))).collect()[0]
    assert abs(mae - stats["mae"]) < 1e-9
    assert res.where("abs_error < 0").count() == 0


def test_equal_rows_give_equal_forests(spark, scored):
    """However the rows are partitioned and ordered."""
    found = []
    for layout in (scored.coalesce(1), scored.repartition(6), scored.orderBy("poverty_rate")):
        forest = model.train_risk_forest(model.model_rows(model.training_frame(layout)), trees=20)
        found.append({r["zip_code"]: r["predicted_risk_score"] for r in model.score_zips(forest, scored).collect()})
    assert found[0] == found[1] == found[2]
