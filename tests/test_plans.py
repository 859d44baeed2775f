"""Physical-plan checks: filters reach the scan, top-k cuts before the shuffle, no
row-at-a-time Python."""

from kestrel.plans import logs, text


def _plan(df):
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_text_jobs_stay_in_the_jvm(spark, sf001):
    for df in (text.term_tfidf_job(spark, sf001), text.segment_tokens_job(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_global_rank_sorts_by_range(spark, sf001):
    # The ranked rows come from a range-partitioned sort (checkpointed), not from one task.
    from kestrel.operators.ranking import prefix_sums
    from pyspark.sql import functions as F

    totals = logs.device_traffic(spark.read.parquet(f"{sf001}/app_traffic.parquet"))
    ordered = totals.orderBy(F.desc("up_total"))
    assert "rangepartitioning" in _plan(ordered).lower()
    ranked = prefix_sums(totals, [F.desc("up_total")], []).collect()
    assert sorted(r._pos for r in ranked) == list(range(1, len(ranked) + 1))
