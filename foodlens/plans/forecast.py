"""Next year's ZIP risk, learned from how indicators led the score in past years."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foodlens.functions.numeric import round_half_up
from foodlens.functions.scoring import predicted_risk_label
from foodlens.operators.zips import yearly_scores
from foodlens.plans.model import CONCURRENT_FITS, FEATURES, LABEL, model_rows, predict, regression_stats, save_model, train_risk_forest
from foodlens.sources.tables import export_csv


def training_pairs(yearly: DataFrame) -> DataFrame:
    """A ZIP's indicators and ``current_score`` of one year with its score of the next as
    label; ``year`` is the label's. Pairs with a missing value are left out."""
    by_year = Window.partitionBy("zip_code").orderBy("year")
    pairs = (yearly_scores(yearly).withColumnRenamed("risk_score", "current_score")
             .withColumn(LABEL, F.lead("current_score").over(by_year)).withColumn("_next", F.lead("year").over(by_year))
             .where(F.col("_next") == F.col("year") + 1).withColumn("year", F.col("_next")))
    return model_rows(pairs.select("zip_code", "year", "current_score", *FEATURES, LABEL))


def zip_risk_outlook(yearly: DataFrame, out_root: str, **settings) -> DataFrame:
    """The coming year's predicted score of every ZIP of the latest year.

    Saves the forest to ``<out_root>/model`` and the predictions as a table and
    a headered CSV extract. Without a single pair of years there is no model,
    and no prediction.
    """
    root = out_root.rstrip("/")
    pairs = training_pairs(yearly).persist()
    latest = yearly.agg(F.max("year")).first()[0]
    rows = yearly_scores(yearly).where(F.col("year") == F.lit(latest)).withColumnRenamed("risk_score", "current_score")
    if pairs.isEmpty():
        scored = rows.withColumn("prediction", F.lit(None).cast("double"))
    else:
        model = train_risk_forest(pairs, **settings)
        save_model(model, f"{root}/model")
        scored = predict(model, rows)
    predicted = round_half_up("prediction", 2)
    outlook = scored.select("zip_code", (F.col("year") + 1).alias("forecast_year"), "current_score", predicted.alias("predicted_score"),
                            (predicted - F.col("current_score")).alias("expected_change"), predicted_risk_label(predicted).alias("risk_label"))
    outlook.write.parquet(f"{root}/zip_risk_outlook.parquet")
    pairs.unpersist()
    written = yearly.sparkSession.read.parquet(f"{root}/zip_risk_outlook.parquet")
    export_csv(written, f"{root}/extracts/zip_risk_outlook")
    return written


def zip_risk_backtest(yearly: DataFrame, parallelism: int = CONCURRENT_FITS, **settings) -> DataFrame:
    """For each year, the error of a forest that knows only earlier years, beside the
    error of assuming that no score changes."""
    pairs = training_pairs(yearly).persist()
    sizes = {r["year"]: r["count"] for r in pairs.groupBy("year").count().collect()}

    def judge(year: int) -> tuple:
        test = predict(train_risk_forest(pairs.where(F.col("year") < year), **settings), pairs.where(F.col("year") == year))
        stats = regression_stats(test).first()
        naive = test.agg(F.avg(F.abs(F.col(LABEL) - F.col("current_score")))).first()[0]
        return year, sum(n for y, n in sizes.items() if y < year), sizes[year], stats["mae"], stats["r2"], naive

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        judged = list(pool.map(judge, sorted(sizes)[1:]))
    pairs.unpersist()
    rows = yearly.sparkSession.createDataFrame(
        judged, "year bigint, training_pairs bigint, test_pairs bigint, mae double, r2 double, naive_mae double")
    return rows.withColumns({"mae": round_half_up("mae", 3), "r2": round_half_up("r2", 4)})
