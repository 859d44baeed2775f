from kestrel.streaming import clicks as C

from conftest import assert_same_rows

TABLES = ["topic_records"]


def test_decode_cases(spark):
    # Made-up payloads covering each validity rule.
    values = [
        '{"uid":"u1","event_time":"1477958419418","os_type":"IOS","click_count":1.0}',
        '{"uid":"u1","event_time":"1477958419418","os_type":"android ","click_count":3}',
        '{"uid":"u1","event_time":"1477958419418","os_type":"IOS","click_count":"3"}',
        '{"uid":"","event_time":"1477958419418","os_type":"IOS","click_count":3}',
        '{"uid":"u1","event_time":"14x","os_type":"IOS","click_count":3}',
        '{"uid":"u1","event_time":"1477958419418","os_type":null,"click_count":3}',
        '{"uid":"u1","event_time":"1477958419418","os_type":"IOS","click_count":3.5}',
        '{"uid":"u1","event_time":"1477958419418","os_type":"IOS","click_count":10}',
        '{"uid":"u1","event_time":"1477958419418","os_type":"IOS"}',
        '{"uid":"u1","event_ti',
        '{"uid":"u1","event_time":"1477958419418\\n","os_type":"IOS","click_count":3}',
        "",
        None,
    ]
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                               "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    got = [r.ok for r in C.decode_clicks(df).orderBy("kafka_offset").collect()]
    assert got == [True, True] + [False] * 11


def test_events_beyond_all_timestamps_count_but_have_no_time(spark):
    # A made-up event in a far year.
    value = '{"uid":"u1","event_time":"99999999999999999999999","os_type":"IOS","click_count":3}'
    df = spark.createDataFrame([(0, 1, None, value)], "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    assert not C.decode_clicks(df).first().ok
    row = C.decode_clicks(df, timed=False).first()
    assert row.ok and row.event_time is None and row.click_count == 3


def test_payloads_are_parsed_once(spark):
    df = spark.createDataFrame([(0, 1, None, "{}")], "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    key = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(key)
    spark.conf.set(key, "1000")
    plan = C.decode_clicks(df).filter("ok").drop("ok", "value")._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.set(key, before)
    assert plan.lower().count("parsejson") == 1


def test_stream_jobs_match_sql(spark, sf001):
    assert_same_rows(C.click_batch_totals_job(spark, sf001), C.CLICK_BATCH_TOTALS_SQL, sf001, TABLES)
    assert_same_rows(C.user_click_totals_stream_job(spark, sf001), C.USER_CLICK_TOTALS_SQL, sf001, TABLES)
    assert_same_rows(C.clicks_per_minute_job(spark, sf001), C.CLICKS_PER_MINUTE_SQL, sf001, TABLES)
    assert_same_rows(C.click_counters_stream_job(spark, sf001), C.CLICK_COUNTERS_SQL, sf001, TABLES)


def test_decode_job_partitions_input(spark, sf001, tmp_path):
    out = str(tmp_path / "dec")
    events = C.decode_click_events_job(spark, sf001, out_dir=out)
    bad = spark.read.parquet(f"{out}/quarantine")
    clicks = spark.read.parquet(f"{sf001}/topic_records.parquet").filter("topic = 'user_events'").count()
    assert events.count() + bad.count() == clicks
    assert events.select("kafka_partition", "kafka_offset").distinct().count() == events.count()
