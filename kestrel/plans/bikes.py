"""Hourly bike rentals: feature vectors, summaries, splits and regression models."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.features import keyed_split, level_index, one_hot
from kestrel.operators.metrics import regression_errors
from kestrel.sources.tables import table

CATEGORICAL = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
NUMERIC = ["temp", "atemp", "hum", "windspeed"]
FIELDS = CATEGORICAL + NUMERIC


def bike_features(hours: DataFrame) -> DataFrame:
    """(record_id, station_id, label, onehot, plain) for rows with every field present.

    Each categorical field becomes a block with one slot per distinct value, ascending;
    the levels are model-sized and embedded as literals, so encoding is per row.
    """
    kept = hours.dropna(subset=FIELDS)
    levels = kept.agg(*(F.sort_array(F.collect_set(field)).alias(field) for field in CATEGORICAL)).first()
    blocks = [one_hot(level_index(F.col(field), levels[field]), len(levels[field])) for field in CATEGORICAL]
    numeric = F.array(*[F.col(c).cast("double") for c in NUMERIC])
    plain = F.array(*[F.col(c).cast("double") for c in FIELDS])
    return kept.select("record_id", "station_id", F.col("cnt").cast("double").alias("label"),
                       F.concat(*blocks, numeric).alias("onehot"), plain.alias("plain"))


def bike_feature_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bike_features(table(spark, data_dir, "bike_hours")).select("record_id", "label", "onehot", "plain")


def bike_count_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = table(spark, data_dir, "bike_hours")
    return hours.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("cnt").cast("long").alias("total"),
        F.avg("cnt").alias("mean"),
        F.min("cnt").alias("min"),
        F.max("cnt").alias("max"),
        F.stddev_samp("cnt").alias("stddev"),
        F.count_distinct("station_id").alias("stations"),
    )


BIKE_COUNT_SUMMARY_SQL = """
SELECT count(*) AS rows, CAST(sum(cnt) AS BIGINT) AS total, avg(cnt) AS mean, min(cnt) AS min, max(cnt) AS max,
       stddev_samp(cnt) AS stddev, count(DISTINCT station_id) AS stations
FROM bike_hours
"""


def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the stand-in prediction: mean cnt of rows with the same (hr, workingday)."""
    hours = table(spark, data_dir, "bike_hours").select("hr", "workingday", "cnt")
    means = hours.groupBy("hr", "workingday").agg(F.avg("cnt").alias("prediction"))
    predicted = hours.join(means, ["hr", "workingday"]).select("prediction", F.col("cnt").cast("double").alias("label"))
    return regression_errors(predicted)


REGRESSION_METRICS_SQL = """
WITH p AS (SELECT h.cnt AS a, avg(h.cnt) OVER (PARTITION BY hr, workingday) AS p FROM bike_hours h)
SELECT count(*) AS rows, avg((p - a) * (p - a)) AS mse, sqrt(avg((p - a) * (p - a))) AS rmse, avg(abs(p - a)) AS mae,
       avg(CASE WHEN p > -1 AND a > -1 THEN (ln(p + 1) - ln(a + 1)) ^ 2 END) AS msle,
       sqrt(avg(CASE WHEN p > -1 AND a > -1 THEN (ln(p + 1) - ln(a + 1)) ^ 2 END)) AS rmsle,
       count(*) FILTER (WHERE NOT (p > -1 AND a > -1)) AS below_minus_one
FROM p
"""


def holdout_split(df: DataFrame, key: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """(key, side): 'train' or 'test' decided by a hash of the key and the seed alone."""
    is_train = keyed_split(F.col(key), 1.0 - test_fraction, seed)
    return df.select(key, F.when(is_train, "train").otherwise("test").alias("side"))


def holdout_split_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return holdout_split(table(spark, data_dir, "bike_hours"), "record_id", 0.3, seed)


def _vectors(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn("vec", array_to_vector(F.col(col)))


def bike_demand_linear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on one-hot features with raw and log targets, scored on the cnt scale."""
    data = _vectors(bike_features(table(spark, data_dir, "bike_hours")), "onehot").persist()
    raw = LinearRegression(featuresCol="vec", labelCol="label").fit(data)
    logged = data.filter(F.col("label") > 0).withColumn("log_label", F.log("label"))
    log_model = LinearRegression(featuresCol="vec", labelCol="log_label").fit(logged)
    scored_raw = raw.transform(data).select(F.lit("raw").alias("variant"), "label", "prediction")
    scored_log = log_model.transform(data).select(F.lit("log").alias("variant"), "label",
                                                  F.exp("prediction").alias("prediction"))
    out = []
    for variant, scored in (("raw", scored_raw), ("log", scored_log)):
        out.append(regression_errors(scored).select(F.lit(variant).alias("variant"), "mse", "rmse", "mae", "rmsle"))
    result = out[0].unionByName(out[1])
    result = spark.createDataFrame(result.collect(), result.schema)
    data.unpersist()
    return result


def bike_demand_tree_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Variance tree (depth 5, 32 bins) on the 12 raw fields; train and test errors."""
    data = _vectors(bike_features(table(spark, data_dir, "bike_hours")), "plain")
    is_train = keyed_split(F.col("record_id"), 0.7, seed)
    train, test = data.filter(is_train), data.filter(~is_train)
    model = DecisionTreeRegressor(featuresCol="vec", labelCol="label", maxDepth=5, maxBins=32).fit(train)
    parts = []
    for side, part in (("train", train), ("test", test)):
        errors = regression_errors(model.transform(part).select("label", "prediction"))
        parts.append(errors.select(F.lit(side).alias("side"), "rows", "mse", "rmse", "mae", "rmsle"))
    return parts[0].unionByName(parts[1])


def bike_linear_sweep_job(spark: SparkSession, data_dir: str, seed: int = 11,
                          iterations=(1, 5, 10, 20, 50, 100)) -> DataFrame:
    """Held-out RMSLE of the log-target linear model (L-BFGS) as iterations grow."""
    data = _vectors(bike_features(table(spark, data_dir, "bike_hours")), "onehot")
    data = data.withColumn("log_label", F.log("label")).persist()
    is_train = keyed_split(F.col("record_id"), 0.7, seed)
    train, test = data.filter(is_train & (F.col("label") > 0)), data.filter(~is_train)

    def run(it):
        model = LinearRegression(featuresCol="vec", labelCol="log_label", maxIter=it, solver="l-bfgs").fit(train)
        scored = model.transform(test).select("label", F.exp("prediction").alias("prediction"))
        return (it, regression_errors(scored).collect()[0]["rmsle"])

    # Small fits are bound by per-job latency, so several run side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        rows = list(pool.map(run, iterations))
    data.unpersist()
    return spark.createDataFrame(rows, "iterations int, rmsle double")


def bike_tree_sweep_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Held-out RMSLE of the regression tree over depth (32 bins) and bins (depth 5)."""
    data = _vectors(bike_features(table(spark, data_dir, "bike_hours")), "plain").persist()
    is_train = keyed_split(F.col("record_id"), 0.7, seed)
    train, test = data.filter(is_train), data.filter(~is_train)
    grid = sorted({(d, 32) for d in (1, 2, 3, 4, 5, 10, 20)} | {(5, b) for b in (2, 4, 8, 16, 32, 64, 100)})

    def run(point):
        depth, bins = point
        model = DecisionTreeRegressor(featuresCol="vec", labelCol="label", maxDepth=depth, maxBins=bins).fit(train)
        return (depth, bins, regression_errors(model.transform(test).select("label", "prediction")).collect()[0]["rmsle"])

    # Small fits are bound by per-job latency, so several run side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        rows = list(pool.map(run, grid))
    data.unpersist()
    return spark.createDataFrame(rows, "depth int, bins int, rmsle double")
