"""Labelled sentences: tokens, hashed and exact TF-IDF, dictionary segmentation and a
sentence classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.metrics import binary_curve_areas
from kestrel.operators.text import load_dictionary, segment, segment_likeliest, term_weights, tokenize
from kestrel.session import run_folder
from kestrel.sources.sinks import save_table
from kestrel.sources.tables import table


def _sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sentences").filter(F.col("sentence").isNotNull())


def tokenize_sentences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize(_sentences(spark, data_dir), "sentence").select("sentence_id", "label", "tokens")


def hashed_tf_idf(df: DataFrame, text: str, num_features: int = 20, binary: bool = False) -> Pipeline:
    """Tokenizer, hashed term counts (MurmurHash3, seed 42) and IDF as one pipeline."""
    return Pipeline(stages=[
        Tokenizer(inputCol=text, outputCol="tokens"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features, binary=binary),
        IDF(inputCol="tf", outputCol="features"),
    ])


def sentence_tfidf_hashed_job(spark: SparkSession, data_dir: str, num_features: int = 20) -> DataFrame:
    sentences = _sentences(spark, data_dir)
    model = hashed_tf_idf(sentences, "sentence", num_features).fit(sentences)
    return model.transform(sentences).select("sentence_id", "label", vector_to_array("features").alias("features"))


def term_tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = tokenize(_sentences(spark, data_dir), "sentence").select("sentence_id", "tokens")
    return term_weights(tokens, doc="sentence_id")


def segment_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dictionary = load_dictionary(table(spark, data_dir, "lexicon"))
    return segment(_sentences(spark, data_dir), dictionary, "sentence_id", "sentence", keep=["label"])


def segment_and_store(spark: SparkSession, sentences_path: str, lexicon_path: str, table_name: str,
                      location: str) -> DataFrame:
    """Segment sentences into '/'-joined dictionary words and save them as a catalogue table."""
    sentences = spark.read.parquet(sentences_path).filter(F.col("sentence").isNotNull())
    dictionary = load_dictionary(spark.read.parquet(lexicon_path))
    segmented = segment(sentences, dictionary, "sentence_id", "sentence", keep=["label"], sep="/", out="segmented")
    save_table(segmented, table_name, location)
    return spark.read.parquet(location)


def segment_and_store_job(spark: SparkSession, data_dir: str, table_name: str = "segmented_sentences",
                          location: str | None = None) -> DataFrame:
    base = data_dir.rstrip("/")
    where = location or run_folder(spark, "segment_and_store")
    return segment_and_store(spark, f"{base}/sentences.parquet", f"{base}/lexicon.parquet", table_name, where)


def segment_likeliest_words(sentences: DataFrame, lexicon: DataFrame, table_name: str, location: str) -> DataFrame:
    """Split sentences into their likeliest words and save them as a catalogue table."""
    segmented = segment_likeliest(sentences, lexicon, "sentence_id", "sentence", keep=["label"])
    save_table(segmented, table_name, location)
    return sentences.sparkSession.read.parquet(location)


def segment_likeliest_words_job(spark: SparkSession, data_dir: str, table_name: str = "likeliest_words",
                                location: str | None = None) -> DataFrame:
    where = location or run_folder(spark, "segment_likeliest_words")
    return segment_likeliest_words(table(spark, data_dir, "sentences"), table(spark, data_dir, "lexicon"), table_name, where)


def text_logistic_holdout_job(spark: SparkSession, data_dir: str, num_features: int = 4096,
                              reg: float = 0.01) -> DataFrame:
    """Hashed-presence TF-IDF and logistic regression; train on sentence_id % 10 < 7."""
    sentences = _sentences(spark, data_dir).select("sentence_id", "label", "sentence")
    train = sentences.filter(F.col("sentence_id") % 10 < 7)
    test = sentences.filter(F.col("sentence_id") % 10 >= 7)
    pipeline = Pipeline(stages=hashed_tf_idf(sentences, "sentence", num_features, binary=True).getStages()
                        + [LogisticRegression(regParam=reg, featuresCol="features", labelCol="label",
                                             standardization=False)])
    model = pipeline.fit(train)
    scored = model.transform(test).select("label", vector_to_array("probability")[1].alias("score"))
    areas = binary_curve_areas(scored, "score", "label")
    counts = sentences.agg(F.count_if(F.col("sentence_id") % 10 < 7).alias("train_rows"),
                           F.count_if(F.col("sentence_id") % 10 >= 7).alias("test_rows"))
    return counts.unionByName(areas.select(F.col("roc_auc").alias("auc")), allowMissingColumns=True).agg(
        F.max("train_rows").alias("train_rows"), F.max("test_rows").alias("test_rows"), F.max("auc").alias("auc"))


TERM_TFIDF_SQL = """
WITH s AS (SELECT sentence_id, lower(sentence) AS t FROM sentences WHERE sentence IS NOT NULL),
n AS (SELECT count(*) AS n FROM s),
tok AS (SELECT sentence_id, unnest(regexp_split_to_array(t, '[ \\t\\n\\x0B\\f\\r]')) AS term FROM s),
p AS (SELECT sentence_id, term, count(*) AS tf FROM tok WHERE term <> '' GROUP BY 1, 2),
d AS (SELECT term, count(*) AS df FROM p GROUP BY 1)
SELECT p.sentence_id, p.term, p.tf, d.df, p.tf * ln((n.n + 1.0) / (d.df + 1.0)) AS weight
FROM p JOIN d USING (term) CROSS JOIN n
"""


def segmented_tfidf_job(spark: SparkSession, data_dir: str, num_features: int = 20) -> DataFrame:
    """Hashed TF-IDF over dictionary-segmented sentences: segmentation tokens feed
    HashingTF (MurmurHash3, seed 42) and IDF, as the whitespace pipeline does."""
    tokens = segment_tokens_job(spark, data_dir)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features).transform(tokens)
    weighted = IDF(inputCol="tf", outputCol="features").fit(tf).transform(tf)
    return weighted.select("sentence_id", "label", "tokens", vector_to_array("features").alias("features"))
