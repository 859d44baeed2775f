import numpy as np
from pyspark.sql import functions as F

from kestrel.plans import bikes as B

from conftest import assert_same_rows


def test_feature_vectors(spark, sf001):
    rows = B.bike_feature_vectors_job(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/bike_hours.parquet").dropna(subset=B.FIELDS).toPandas()
    assert len(rows) == len(raw)
    levels = {c: sorted(raw[c].unique()) for c in B.CATEGORICAL}
    by_id = raw.set_index("record_id")
    for r in rows[:200]:
        src = by_id.loc[r.record_id]
        want = []
        for c in B.CATEGORICAL:
            want += [1.0 if v == src[c] else 0.0 for v in levels[c]]
        want += [float(src[c]) for c in B.NUMERIC]
        assert r.onehot == want
        assert r.plain == [float(src[c]) for c in B.FIELDS]
        assert r.label == float(src["cnt"])


def test_summaries_match_sql(spark, sf001):
    assert_same_rows(B.bike_count_summary_job(spark, sf001), B.BIKE_COUNT_SUMMARY_SQL, sf001, ["bike_hours"])
    assert_same_rows(B.regression_metrics_job(spark, sf001), B.REGRESSION_METRICS_SQL, sf001, ["bike_hours"])


def test_holdout_split_stable(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.1/bike_hours.parquet")
    a = {r.record_id: r.side for r in B.holdout_split(df, "record_id").collect()}
    b = {r.record_id: r.side for r in B.holdout_split(df.repartition(7).orderBy(F.rand()), "record_id").collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert abs(share - 0.3) <= 0.01


def test_linear_models(spark, sf001):
    rows = {r.variant: r for r in B.bike_demand_linear_job(spark, sf001).collect()}
    cnt = spark.read.parquet(f"{sf001}/bike_hours.parquet").dropna(subset=B.FIELDS).toPandas()["cnt"]
    assert np.isclose(rows["raw"].rmse, np.sqrt(rows["raw"].mse))
    assert rows["raw"].rmse < np.sqrt(((cnt - cnt.mean()) ** 2).mean())


def test_tree_and_sweeps(spark, sf001):
    rows = {r.side: r for r in B.bike_demand_tree_job(spark, sf001).collect()}
    assert set(rows) == {"train", "test"}
    data = B.bike_features(spark.read.parquet(f"{sf001}/bike_hours.parquet"))
    is_train = B.keyed_split(F.col("record_id"), 0.7, 42)
    mean = data.filter(is_train).agg(F.avg("label")).first()[0]
    test = np.array([r.label for r in data.filter(~is_train).collect()])
    assert rows["test"].rmse < np.sqrt(((test - mean) ** 2).mean())
    sweep = B.bike_linear_sweep_job(spark, sf001).collect()
    assert len(sweep) == 6 and all(np.isfinite(r.rmsle) and r.rmsle >= 0 for r in sweep)
    trees = {(r.depth, r.bins): r.rmsle for r in B.bike_tree_sweep_job(spark, sf001).collect()}
    assert len(trees) == 13 and trees[(5, 32)] < trees[(1, 32)]
