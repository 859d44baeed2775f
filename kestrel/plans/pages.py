"""Labelled web pages: cleaning, feature preparation, classifiers and their evaluation.

Raw pages carry 22 feature strings. Cleaning turns them into doubles once; every model
job starts from the cleaned table. Models are ``pyspark.ml`` estimators (distributed
fitting); their scores are evaluated with the exact metrics of
:mod:`kestrel.operators.metrics`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.features import all_present, clamp_non_negative, clean_array
from kestrel.operators.features import (column_summary, fit_standardizer, keyed_split, level_index, one_hot,
                                        sorted_levels, standardize)
from kestrel.operators.metrics import accuracy, binary_curve_areas, weighted_f1
from kestrel.session import run_folder
from kestrel.sources.tables import table

N_FEATURES = 22


def split_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readable pages with cleaned features, pages with an unreadable value)."""
    cleaned = pages.withColumn("clean", clean_array(F.col("features")))
    ok = all_present(F.col("clean"))
    readable = cleaned.filter(ok).select(
        "page_id", "url", "category", F.col("label").cast("double").alias("label"), F.col("clean").alias("features"))
    rejected = cleaned.filter(~ok | F.col("clean").isNull()).select("page_id", "url", "features")
    return readable, rejected


def clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    readable, _ = split_pages(table(spark, data_dir, "labeled_pages"))
    return readable


def _vec(df: DataFrame, col: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col)))


# ---------------------------------------------------------------- cleaning and preparation


def clean_labeled_pages(spark: SparkSession, pages_path: str, out_dir: str) -> DataFrame:
    """Clean pages, write readable rows and the quarantine; return the readable rows."""
    readable, rejected = split_pages(spark.read.parquet(pages_path))
    result = readable.select("page_id", "label", "features", clamp_non_negative(F.col("features")).alias("nonneg"))
    result.write.mode("overwrite").parquet(f"{out_dir}/pages")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/pages")


def clean_labeled_pages_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "clean_labeled_pages")
    return clean_labeled_pages(spark, f"{data_dir.rstrip('/')}/labeled_pages.parquet", out)


CLEAN_SQL = """
WITH raw AS (SELECT page_id, url, category, CAST(label AS DOUBLE) AS label,
               list_transform(features, lambda x: CASE WHEN replace(x, '"', '') = '?' THEN 0.0
                 WHEN regexp_full_match(replace(x, '"', ''), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN CAST(replace(x, '"', '') AS DOUBLE) END) AS features FROM labeled_pages),
pages AS (SELECT * FROM raw WHERE features IS NOT NULL AND list_count(features) = len(features))
"""

CLEAN_LABELED_PAGES_SQL = CLEAN_SQL + """
SELECT page_id, label, features, list_transform(features, lambda x: greatest(x, 0.0)) AS nonneg FROM pages
"""


def page_feature_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_summary(clean_pages(spark, data_dir))


PAGE_FEATURE_SUMMARY_SQL = CLEAN_SQL + """
, e AS (SELECT CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS dim, unnest(features) AS x FROM pages)
SELECT dim, count(x) AS n, avg(x) AS mean, min(x) AS min, max(x) AS max, var_samp(x) AS variance,
       count(*) FILTER (WHERE x <> 0.0) AS nonzeros
FROM e GROUP BY dim
"""


def standardize_page_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = clean_pages(spark, data_dir)
    means, stds = fit_standardizer(pages)
    return pages.select("page_id", "label", standardize(F.col("features"), means, stds).alias("scaled"))


def page_category_features(pages: DataFrame) -> DataFrame:
    """One-hot category block (categories in ascending order) before the 22 numbers."""
    levels = sorted_levels(pages, "category")
    idx = level_index(F.col("category"), levels)
    return pages.select("page_id", "label", idx.alias("category_index"),
                        F.concat(one_hot(idx, len(levels)), F.col("features")).alias("features"))


def page_category_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_category_features(clean_pages(spark, data_dir))


PAGE_CATEGORY_FEATURES_SQL = CLEAN_SQL + """
, c AS (SELECT category, CAST(row_number() OVER (ORDER BY category COLLATE "C") - 1 AS INTEGER) AS idx,
               count(*) OVER () AS k FROM (SELECT DISTINCT category FROM pages))
SELECT p.page_id, p.label, c.idx AS category_index,
       list_concat(list_transform(range(c.k), lambda i: CASE WHEN i = c.idx THEN 1.0 ELSE 0.0 END), p.features) AS features
FROM pages p JOIN c USING (category)
"""


def index_page_features_job(spark: SparkSession, data_dir: str, max_categories: int = 4) -> DataFrame:
    """Labels indexed by descending frequency; low-cardinality dimensions re-coded."""
    pages = _vec(clean_pages(spark, data_dir)).withColumn("label_text", F.col("label").cast("int").cast("string"))
    labels = StringIndexer(inputCol="label_text", outputCol="label_index").fit(pages)
    indexer = VectorIndexer(inputCol="vec", outputCol="indexed_vec", maxCategories=max_categories).fit(pages)
    categorical = sorted(int(k) for k in indexer.categoryMaps.keys())
    out = indexer.transform(labels.transform(pages))
    return out.select("page_id", "label_index", vector_to_array("indexed_vec").alias("indexed"),
                      F.array(*[F.lit(c) for c in categorical]).cast("array<int>").alias("categorical"))


# ---------------------------------------------------------------- single models


def page_naive_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1.0) on non-negative features: parameters and accuracy."""
    pages = clean_pages(spark, data_dir).withColumn("features", clamp_non_negative(F.col("features")))
    data = _vec(pages).select("label", "vec").persist()
    model = NaiveBayes(featuresCol="vec", labelCol="label", smoothing=1.0, modelType="multinomial").fit(data)
    acc = accuracy(model.transform(data)).collect()[0]["accuracy"]
    data.unpersist()
    theta = model.theta.toArray()
    rows = [(float(i), float(model.pi[i]), [float(v) for v in theta[i]], float(acc)) for i in range(len(model.pi))]
    return spark.createDataFrame(rows, "label double, log_prior double, log_theta array<double>, train_accuracy double")


def page_logistic_in_sample_job(spark: SparkSession, data_dir: str, max_iter: int = 10) -> DataFrame:
    data = _vec(clean_pages(spark, data_dir))
    model = LogisticRegression(featuresCol="vec", labelCol="label", maxIter=max_iter, fitIntercept=True).fit(data)
    return model.transform(data).select("page_id", "label", vector_to_array("probability")[1].alias("probability"),
                                        "prediction")


def page_linear_svm_job(spark: SparkSession, data_dir: str, max_iter: int = 10) -> DataFrame:
    data = _vec(clean_pages(spark, data_dir))
    model = LinearSVC(featuresCol="vec", labelCol="label", maxIter=max_iter).fit(data)
    return model.transform(data).select("page_id", "label", vector_to_array("rawPrediction")[1].alias("margin"),
                                        "prediction")


def page_entropy_tree_job(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    data = _vec(clean_pages(spark, data_dir))
    model = DecisionTreeClassifier(featuresCol="vec", labelCol="label", impurity="entropy", maxDepth=max_depth).fit(data)
    return model.transform(data).select("page_id", "label", "prediction")


def page_category_multinomial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = clean_pages(spark, data_dir)
    levels = sorted_levels(pages, "category")
    data = _vec(pages).withColumn("category_index", level_index(F.col("category"), levels))
    data = data.withColumn("y", F.col("category_index").cast("double"))
    model = LogisticRegression(featuresCol="vec", labelCol="y", family="multinomial").fit(data)
    return model.transform(data).select("page_id", "category_index", F.col("prediction").cast("int").alias("prediction"))


def logistic_param_override_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model A, then the same estimator with an override map (model B); score with B."""
    data = _vec(clean_pages(spark, data_dir)).persist()
    lr = LogisticRegression(featuresCol="vec", labelCol="label", maxIter=10, regParam=0.01)
    lr.fit(data)
    overrides = {lr.maxIter: 30, lr.regParam: 0.1, lr.threshold: 0.55}
    model_b = lr.fit(data, overrides)
    return model_b.transform(data).select("page_id", "label", vector_to_array("probability")[1].alias("probability"),
                                          "prediction")


# ---------------------------------------------------------------- comparisons and sweeps


def _score_runs(runs: list[tuple[str, str, DataFrame, object, str]]) -> DataFrame:
    """Fit each (model, variant, data, estimator, score column) and stack the scored rows."""
    def fit_one(run):
        model_name, variant, data, estimator, score = run
        scored = estimator.fit(data).transform(data)
        return scored.select(F.lit(model_name).alias("model"), F.lit(variant).alias("variant"), "label",
                             "prediction", vector_to_array(score)[1].alias("score"))

    # Small fits are bound by per-job latency, so several run side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        parts = list(pool.map(fit_one, runs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _evaluate(scored: DataFrame, keys: list[str]) -> DataFrame:
    acc = scored.groupBy(*keys).agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    return acc.join(binary_curve_areas(scored, "score", "label", by=keys), keys)


def page_model_comparison(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    """Six runs: logistic on raw, scaled and scaled-plus-category features; SVM, naive Bayes
    and an entropy tree on raw features. Also writes the feature summary and category list."""
    pages = pages.persist()
    column_summary(pages).write.mode("overwrite").parquet(f"{out_dir}/feature_summary")
    levels = sorted_levels(pages, "category")
    spark.createDataFrame([(i, c) for i, c in enumerate(levels)], "category_index int, category string").write.mode(
        "overwrite").parquet(f"{out_dir}/categories")
    means, stds = fit_standardizer(pages)
    scaled = standardize(F.col("features"), means, stds)
    idx = level_index(F.col("category"), levels)
    raw = _vec(pages)
    scaled_df = _vec(pages.withColumn("scaled", scaled), "scaled")
    scaled_cat = _vec(pages.withColumn("sc", F.concat(one_hot(idx, len(levels)), scaled)), "sc")
    nonneg = _vec(pages.withColumn("nn", clamp_non_negative(F.col("features"))), "nn")

    def lr():
        return LogisticRegression(featuresCol="vec", labelCol="label", maxIter=10)

    runs = [
        ("logistic", "raw", raw, lr(), "probability"),
        ("logistic", "scaled", scaled_df, lr(), "probability"),
        ("logistic", "scaled_category", scaled_cat, lr(), "probability"),
        ("svm", "raw", raw, LinearSVC(featuresCol="vec", labelCol="label", maxIter=10), "rawPrediction"),
        ("naive_bayes", "raw", nonneg, NaiveBayes(featuresCol="vec", labelCol="label", smoothing=1.0), "probability"),
        ("tree", "raw", raw, DecisionTreeClassifier(featuresCol="vec", labelCol="label", impurity="entropy",
                                                    maxDepth=5), "probability"),
    ]
    scored = _score_runs(runs)
    scored.write.mode("overwrite").parquet(f"{out_dir}/scored")
    pages.unpersist()
    result = _evaluate(spark.read.parquet(f"{out_dir}/scored"), ["model", "variant"])
    return result.select("model", "variant", "accuracy", "roc_auc", "pr_auc")


def page_model_comparison_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "page_model_comparison")
    return page_model_comparison(spark, clean_pages(spark, data_dir), out)


def page_logistic_sweep(spark: SparkSession, pages: DataFrame, out_dir: str,
                        regs=(0.0, 0.001, 0.01, 0.1, 1.0), mixes=(0.0, 1.0), iterations=(1, 5, 10, 50)) -> DataFrame:
    """Training roc_auc and accuracy of logistic regression over a parameter grid."""
    data = _vec(pages).select("label", "vec").persist()
    runs = []
    for reg in regs:
        for mix in mixes:
            for it in iterations:
                est = LogisticRegression(featuresCol="vec", labelCol="label", regParam=reg, elasticNetParam=mix,
                                         maxIter=it)
                runs.append((f"{reg}|{mix}|{it}", "train", data, est, "probability"))
    scored = _score_runs(runs)
    scored.write.mode("overwrite").parquet(f"{out_dir}/scored")
    data.unpersist()
    evaluated = _evaluate(spark.read.parquet(f"{out_dir}/scored"), ["model"])
    parts = F.split("model", r"\|")
    return evaluated.select(parts[0].cast("double").alias("reg"), parts[1].cast("double").alias("mix"),
                            parts[2].cast("int").alias("iterations"), "roc_auc", "accuracy")


def page_logistic_sweep_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "page_logistic_sweep")
    return page_logistic_sweep(spark, clean_pages(spark, data_dir), out)


# ---------------------------------------------------------------- hold-out pipelines


def fit_indexed_pipeline(classifier, max_categories: int, train: DataFrame, labelled: DataFrame) -> PipelineModel:
    """Label indexing by frequency, feature indexing and the classifier, fitted on ``train``,
    followed by a stage restoring predicted indexes to the original labels.

    Labels are indexed over all ``labelled`` rows, so the model has their classes and no
    other. Values of a categorical dimension unseen in training get an extra index instead
    of failing the scoring of new rows."""
    labels = StringIndexer(inputCol="label_text", outputCol="label_index").fit(labelled)
    fitted = Pipeline(stages=[
        labels,
        VectorIndexer(inputCol="vec", outputCol="indexed", maxCategories=max_categories, handleInvalid="keep"),
        classifier.setFeaturesCol("indexed").setLabelCol("label_index"),
    ]).fit(train)
    restore = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=fitted.stages[0].labels)
    return PipelineModel(stages=[*fitted.stages, restore])


def _holdout(pages: DataFrame, seed: int, fraction: float = 0.7) -> tuple[DataFrame, DataFrame]:
    data = _vec(pages).withColumn("label_text", F.col("label").cast("int").cast("string"))
    is_train = keyed_split(F.col("page_id"), fraction, seed)
    return data.filter(is_train), data.filter(~is_train)


def page_logistic_holdout(spark: SparkSession, pages: DataFrame, model_dir: str, seed: int = 7) -> DataFrame:
    """Index, train logistic regression (reg 0.5, elastic net 0.8) on 70%, evaluate 30%."""
    train, test = _holdout(pages, seed)
    lr = LogisticRegression(maxIter=10, regParam=0.5, elasticNetParam=0.8)
    model = fit_indexed_pipeline(lr, 20, train, train.unionByName(test))
    model.write().overwrite().save(model_dir)
    predicted = model.transform(test).withColumn("restored", F.col("predicted_label").cast("double"))
    scored = predicted.select("label", F.col("restored").alias("prediction"))
    acc = accuracy(scored).select("accuracy")
    f1 = weighted_f1(scored)
    n = test.agg(F.count(F.lit(1)).alias("test_rows"))
    return n.unionByName(acc, allowMissingColumns=True).unionByName(f1, allowMissingColumns=True).agg(
        F.max("test_rows").alias("test_rows"), F.max("accuracy").alias("accuracy"),
        F.max("weighted_f1").alias("weighted_f1"))


def page_logistic_holdout_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "page_logistic_holdout")
    return page_logistic_holdout(spark, clean_pages(spark, data_dir), f"{out}/pipeline")


def page_tree_holdout(spark: SparkSession, pages: DataFrame, out_dir: str, seed: int = 11) -> DataFrame:
    """Index, train a Gini tree (depth 5, 32 bins) on 70%, report test error; write the tree."""
    train, test = _holdout(pages, seed)
    tree = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32)
    model = fit_indexed_pipeline(tree, 4, train, train.unionByName(test))
    description = model.stages[2].toDebugString
    print(description)
    spark.createDataFrame([(description,)], "value string").write.mode("overwrite").text(f"{out_dir}/tree")
    predicted = model.transform(test).select("label", F.col("predicted_label").cast("double").alias("prediction"))
    return predicted.agg(F.count(F.lit(1)).alias("test_rows"),
                         F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("test_error"))


def page_tree_holdout_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "page_tree_holdout")
    return page_tree_holdout(spark, clean_pages(spark, data_dir), out)


# ---------------------------------------------------------------- metrics of a stand-in scorer


def classification_metrics(pages: DataFrame) -> DataFrame:
    """Metrics of the stand-in classifier score = feature 0, prediction = score > 0.5."""
    scored = pages.select("label", F.col("features")[0].alias("score")).withColumn(
        "prediction", (F.col("score") > 0.5).cast("double"))
    acc = accuracy(scored)
    f1 = weighted_f1(scored)
    areas = binary_curve_areas(scored, "score", "label")
    merged = acc.unionByName(f1, allowMissingColumns=True).unionByName(areas, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in ["accuracy", "error", "weighted_f1", "roc_auc", "pr_auc"]])


def classification_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_metrics(clean_pages(spark, data_dir))
