"""The ZIP risk model: a random-forest regression of the composite risk
score on six ZIP indicators, with a seeded holdout, five-fold
cross-validation, impurity importances, scoring of every ZIP and
persistence of model, metrics and predictions.

Training, prediction and evaluation run on Spark ML and Spark SQL; only
the fitted model's importances and a handful of metric values reach the
driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, MapType, StringType, StructField,
                               StructType)

from foodlens.functions.numeric import round_half_up
from foodlens.functions.ranking import ntile, ordered_index
from foodlens.functions.scoring import predicted_risk_label
from foodlens.functions.sql import SCORED_ZIPS_SQL
from foodlens.sources.tables import export_csv

# Model inputs, in the order the forest sees them.
FEATURES = ("poverty_rate", "unemployment_rate", "food_desert_score", "snap_participation_rate",
            "median_income", "total_pop")
LABEL = "risk_score"

# Forest settings: trees, depth, rows per leaf, seed.
TREES, MAX_DEPTH, MIN_LEAF, SEED = 200, 8, 2, 42
# Forests fitted at the same time, which a driver of 1 GB can hold.
CONCURRENT_FITS = 2
# A forest's samples depend on how its rows are laid out. There are at most 100,000 ZIP codes, so a fixed number of
# partitions holds them, and equal rows give equal forests.
_PARTITIONS = 8

METRICS_SCHEMA = StructType([
    StructField("model", StringType()), StructField("n_estimators", LongType()),
    StructField("test_mae", DoubleType()), StructField("test_r2", DoubleType()),
    StructField("cv_r2_mean", DoubleType()), StructField("cv_r2_std", DoubleType()),
    StructField("feature_importances", MapType(StringType(), DoubleType())),
    StructField("training_samples", LongType()), StructField("test_samples", LongType())])

# DuckDB statement of the feature and label frame.
TRAINING_FRAME_SQL = f"""
SELECT zip_code, county, poverty_rate, unemployment_rate, food_desert_score, snap_participation_rate,
       median_income, total_pop, raw_risk_score AS risk_score
FROM ({SCORED_ZIPS_SQL})
"""

FOLD_SCHEMA = StructType([StructField("fold", IntegerType()), StructField("fold_rows", LongType()),
                          StructField("r2", DoubleType())])


def training_frame(scored_zips: DataFrame) -> DataFrame:
    """ZIP code, county, the six features and the stored score as ``risk_score``."""
    return scored_zips.select("zip_code", "county", *FEATURES,
                              F.col("raw_risk_score").alias(LABEL))


def model_rows(frame: DataFrame) -> DataFrame:
    """Rows usable for training: no missing feature or label."""
    return frame.dropna(subset=[*FEATURES, LABEL])


def holdout_split(rows: DataFrame, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Assign 'test' to exactly ceil(test_fraction * n) rows, 'train' to the rest.

    Rows are ordered by a seeded hash of the ZIP code (ties by the code), so
    the split depends only on the seed and the rows, not on their order or
    partitioning.
    """
    order = [F.xxhash64(F.lit(seed), F.col("zip_code")).asc(), F.col("zip_code").asc()]
    indexed, n = ordered_index(rows, order, "_draw")
    n_test = math.ceil(test_fraction * n - 1e-9)
    split = F.when(F.col("_draw") <= F.lit(n_test), "test").otherwise("train")
    return indexed.withColumn("split", split).drop("_draw")


def forest(trees: int = TREES, max_depth: int = MAX_DEPTH, min_leaf: int = MIN_LEAF,
           seed: int = SEED, max_bins: int = 128) -> Pipeline:
    """Feature assembly and the forest regressor; every feature is tried at each split."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    rf = RandomForestRegressor(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                               numTrees=trees, maxDepth=max_depth, minInstancesPerNode=min_leaf,
                               featureSubsetStrategy="all", seed=seed, maxBins=max_bins)
    return Pipeline(stages=[assembler, rf])


def train_risk_forest(train: DataFrame, **settings) -> PipelineModel:
    """Fit the forest on the training rows only. The same rows give the same forest, however they are partitioned."""
    keys = [c for c in ("zip_code", "year") if c in train.columns]
    fixed = train.repartition(_PARTITIONS, *keys[:1]).sortWithinPartitions(*keys, *FEATURES, LABEL)
    return forest(**settings).fit(fixed.select(*FEATURES, LABEL))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the unrounded ``prediction``; NULL where a feature is missing."""
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    out = model.transform(df)
    return (out.withColumn("prediction", F.when(complete, F.col("prediction")))
               .drop("features"))


def regression_stats(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: rows, mean absolute error and R-squared (NULL when labels do not vary)."""
    err = F.col(label) - F.col(prediction)
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                       F.sum(err * err).alias("ss_res"), F.var_pop(label).alias("var"))
    r2 = F.when(F.col("var") > 0, F.lit(1.0) - F.col("ss_res") / (F.col("var") * F.col("n")))
    return stats.select("n", "mae", r2.alias("r2"))


def cross_validate(rows: DataFrame, folds: int = 5, parallelism: int = CONCURRENT_FITS,
                   **settings) -> DataFrame:
    """R-squared of each of ``folds`` contiguous folds in ZIP-code order, one refit each.

    The refits are independent Spark jobs; up to ``parallelism`` of them are
    submitted at once, so small fits share the cluster instead of queueing.
    Each running fit takes memory on the driver.
    """
    assigned = ntile(rows, folds, [F.col("zip_code").asc()], "fold").persist()

    def one(fold: int) -> tuple[int, int, float | None]:
        held = assigned.where(F.col("fold") == F.lit(fold))
        model = train_risk_forest(assigned.where(F.col("fold") != F.lit(fold)), **settings)
        stats = regression_stats(predict(model, held)).collect()[0]
        return fold, int(stats["n"]), stats["r2"]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, range(1, folds + 1)))
    assigned.unpersist()
    return rows.sparkSession.createDataFrame(results, FOLD_SCHEMA)


def feature_importances(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """Impurity importance of each feature, rounded to 4 decimals."""
    weights = model.stages[-1].featureImportances.toArray()
    rows = [(name, float(w)) for name, w in zip(FEATURES, weights)]
    return (spark.createDataFrame(rows, "feature string, importance double")
                 .withColumn("importance", round_half_up("importance", 4)))


def score_zips(model: PipelineModel, scored_zips: DataFrame) -> DataFrame:
    """Every stored ZIP with its rounded prediction and right-closed risk label."""
    frame = scored_zips.withColumn(LABEL, F.col("raw_risk_score"))
    out = predict(model, frame).drop(LABEL)
    return (out.withColumn("predicted_risk_score", round_half_up("prediction", 2))
               .withColumn("risk_label", predicted_risk_label("predicted_risk_score"))
               .drop("prediction"))


def fit_holdout(scored_zips: DataFrame, **settings):
    """Split the usable rows and fit on the training part: (split rows, model)."""
    rows = model_rows(training_frame(scored_zips))
    split = holdout_split(rows).persist()
    model = train_risk_forest(split.where(F.col("split") == "train"), **settings)
    return split, model


def holdout_metrics(scored_test: DataFrame) -> DataFrame:
    """One row: ``test_mae`` (3 decimals), ``test_r2`` (4 decimals) and
    ``test_samples`` of the unrounded predictions on the test rows."""
    stats = regression_stats(scored_test)
    return stats.select(round_half_up("mae", 3).alias("test_mae"), round_half_up("r2", 4).alias("test_r2"),
                        F.col("n").alias("test_samples"))


def holdout_residuals(split: DataFrame, model: PipelineModel) -> DataFrame:
    """Every test row with its label, unrounded prediction and absolute error:
    the rows behind the holdout MAE, for inspecting where the forest misses."""
    test = split.where(F.col("split") == "test")
    scored = predict(model, test)
    return scored.select("zip_code", "county", LABEL, "prediction",
                         F.abs(F.col(LABEL) - F.col("prediction")).alias("abs_error"))


def save_model(model: PipelineModel, path: str) -> str:
    """Persist the fitted pipeline with Spark ML's own writer, replacing any earlier one."""
    model.write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """The saved pipeline at ``path``, or None when no model was saved there."""
    if not _exists(spark, f"{path.rstrip('/')}/metadata"):
        return None
    return PipelineModel.load(path)


def write_metrics(metrics: DataFrame, path: str) -> str:
    """Write the one-row metrics record as a single JSON line."""
    metrics.coalesce(1).write.mode("overwrite").json(path)
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def model_report(scored_zips: DataFrame, parallelism: int = CONCURRENT_FITS, **settings) -> tuple[DataFrame, PipelineModel]:
    """Split, fit, evaluate on the holdout, cross-validate and read the importances.

    At most ``parallelism`` forests are fitted at once. Returns the one-row
    metrics record (``METRICS_SCHEMA``) and the fitted model; nothing is written.
    """
    spark = scored_zips.sparkSession
    split, model = fit_holdout(scored_zips, **settings)
    folds = cross_validate(model_rows(training_frame(scored_zips)), parallelism=parallelism, **settings)
    holdout = holdout_metrics(predict(model, split.where(F.col("split") == "test"))).collect()[0]
    n_train = split.where(F.col("split") == "train").count()
    cv = folds.agg(round_half_up(F.avg("r2"), 4).alias("m"),
                   round_half_up(F.stddev_pop("r2"), 4).alias("s")).collect()[0]
    importances = {r.feature: r.importance for r in feature_importances(model, spark).collect()}
    split.unpersist()
    trees = model.stages[-1].getNumTrees
    record = [("RandomForestRegressor", int(trees), holdout["test_mae"], holdout["test_r2"],
               cv["m"], cv["s"], importances, int(n_train), int(holdout["test_samples"]))]
    return spark.createDataFrame(record, METRICS_SCHEMA), model


def risk_model_run(spark: SparkSession, zips_path: str, out_root: str, parallelism: int = CONCURRENT_FITS,
                   **settings) -> DataFrame | None:
    """Train, evaluate, score and persist; return the one-row metrics record.

    Returns None without writing anything when the stored ZIP table at
    ``zips_path`` is missing. Writes ``<out_root>/model``, the metrics as
    JSON in ``<out_root>/metrics``, and the predictions as a table
    (``zip_predictions.parquet``) and a headered CSV extract.
    """
    if not _exists(spark, zips_path):
        return None
    root = out_root.rstrip("/")
    stored = spark.read.parquet(zips_path)
    metrics, model = model_report(stored, parallelism, **settings)

    save_model(model, f"{root}/model")
    score_zips(model, stored).write.mode("overwrite").parquet(f"{root}/zip_predictions.parquet")
    written = spark.read.parquet(f"{root}/zip_predictions.parquet")
    export_csv(written, f"{root}/extracts/zip_predictions")
    write_metrics(metrics, f"{root}/metrics")
    return spark.read.schema(METRICS_SCHEMA).json(f"{root}/metrics")
