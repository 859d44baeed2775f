import glob
import os

import pytest

from kestrel.streaming import clicks as C
from kestrel.streaming import words as W

from conftest import assert_same_rows, duckdb_rows, rows_of

TABLES = ["topic_records"]


def test_word_counts_match_sql(spark, sf001):
    assert_same_rows(W.batch_word_count_stream_job(spark, sf001), W.BATCH_WORD_COUNT_SQL, sf001, TABLES)
    assert_same_rows(W.running_word_count_stream_job(spark, sf001), W.RUNNING_WORD_COUNT_SQL, sf001, TABLES)


def _split_topic(spark, src, folder, parts):
    """Write the topic as ``parts`` files in broker-time order, returning their paths."""
    df = spark.read.parquet(src).orderBy("kafka_ts", "kafka_partition", "kafka_offset")
    pdf = df.toPandas()
    size = (len(pdf) + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        spark.createDataFrame(pdf.iloc[i * size:(i + 1) * size], df.schema).coalesce(1).write.parquet(p + ".dir")
        paths.append(glob.glob(p + ".dir/*.parquet")[0])
    return paths


def test_replayed_batch_is_harmless(spark, sf001, tmp_path):
    out = str(tmp_path / "c")
    first = rows_of(C.click_counters_stream_job(spark, sf001, out_dir=out))
    # Forget the commit of the last batch so it is replayed on the next run.
    commits = sorted(glob.glob(f"{out}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    second = rows_of(C.click_counters(spark, f"{sf001}/topic_records.parquet", out))
    assert first == second


def test_keyed_store_snapshots(spark, tmp_path):
    from pyspark.sql import types as T

    from kestrel.streaming.store import KeyedStore

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    store = KeyedStore(str(tmp_path / "s"), ["k"], schema, snapshot_every=3)
    want = {}
    for version in range(8):
        rows = [(f"k{(version * 2 + j) % 5}", version * 10 + j) for j in range(2)]
        store.write(spark.createDataFrame(rows, schema), version)
        want.update(dict(rows))
        assert dict(map(tuple, store.read(spark).collect())) == want
    # Snapshot versions 3 and 6 hold every key known by then.
    assert spark.read.parquet(str(tmp_path / "s" / "version=6")).count() == 5
    # Reading as of an earlier version ignores later snapshots.
    early = dict(map(tuple, store.read(spark, before=2).collect()))
    assert early == {"k0": 0, "k1": 1, "k2": 10, "k3": 11}


def test_no_record_is_lost_in_any_order(spark, sf001, tmp_path):
    """Newest file first, one file per micro-batch, with one event dated far ahead."""
    staged, source = tmp_path / "staged", tmp_path / "source"
    staged.mkdir()
    source.mkdir()
    files = _split_topic(spark, f"{sf001}/topic_records.parquet", str(staged), 4)
    # Made-up record: a valid click whose clock is decades ahead.
    ahead = '{"uid": "ahead", "event_time": "4102444800000", "os_type": "x", "click_count": 1}'
    first = spark.read.parquet(files[0]).limit(1)
    made = first.selectExpr("'user_events' topic", "99 kafka_partition", "0L kafka_offset", "kafka_ts", "'k' record_key",
                            f"'{ahead}' value")
    made.coalesce(1).write.parquet(str(staged / "ahead.dir"))
    order = [glob.glob(str(staged / "ahead.dir" / "*.parquet"))[0], *reversed(files)]
    for step, f in enumerate(order):
        os.link(f, source / f"topic-{step}.parquet")
        os.utime(source / f"topic-{step}.parquet", (1_600_000_000 + step, 1_600_000_000 + step))
    folder = f"file://{source}"
    minutes = C.clicks_per_minute(spark, folder, str(tmp_path / "m"), max_files_per_trigger=1).filter("os_type != 'x'")
    assert rows_of(minutes) == duckdb_rows(C.CLICKS_PER_MINUTE_SQL, sf001, TABLES)
    batches = C.click_batch_totals(spark, folder, str(tmp_path / "b"), max_files_per_trigger=1).filter("os_type != 'x'")
    assert rows_of(batches) == duckdb_rows(C.CLICK_BATCH_TOTALS_SQL, sf001, TABLES)
    counts = W.batch_word_count(spark, folder, str(tmp_path / "w"), max_files_per_trigger=1)
    assert rows_of(counts) == duckdb_rows(W.BATCH_WORD_COUNT_SQL, sf001, TABLES)


def test_missing_topic_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)does not exist|no such file"):
        C.click_batch_totals(spark, f"file://{tmp_path}/none", str(tmp_path / "out"))


def test_click_payload_is_one_object(spark):
    # Made-up payloads: one valid click, then the same with more text or an impossible time.
    good = '{"uid": "u", "event_time": "1477958437000", "os_type": "x", "click_count": 3.0}'
    values = [good, f" {good} ", good + " x", good + good, f"{good}, 1", f"{good}], [1", "[]", "", None,
              good.replace("1477958437000", "9" * 18)]
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                               "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    assert [r.ok for r in C.decode_clicks(df).orderBy("kafka_offset").collect()] == [True] * 2 + [False] * 8
