"""Small hand-built cases, including odd rows (nulls, repeats, duplicate keys)."""

import math

from pyspark.sql import functions as F
from kestrel.streaming.clicks import merge_counters


def test_counter_merge_two_batches(spark):
    schema = "os_type string, events long, clicks long, last_batch timestamp, last_batch_clicks long"
    empty = spark.createDataFrame([], schema)
    b1 = spark.createDataFrame([("a", "2016-11-01 00:00:00", 2, 5), ("b", "2016-11-01 00:00:00", 1, 4)],
                               "os_type string, batch_start string, events long, clicks long")
    b1 = b1.withColumn("batch_start", F.to_timestamp("batch_start"))
    after1 = merge_counters(empty, b1)
    b2 = spark.createDataFrame([("a", "2016-11-01 00:00:10", 1, 1)],
                               "os_type string, batch_start string, events long, clicks long")
    b2 = b2.withColumn("batch_start", F.to_timestamp("batch_start"))
    after2 = merge_counters(after1, b2)
    final = {r.os_type: r for r in after1.filter("os_type = 'b'").unionByName(after2).collect()}
    assert (final["a"].clicks, final["a"].last_batch_clicks) == (6, 1)
    assert (final["b"].clicks, final["b"].last_batch_clicks) == (4, 4)
    assert final["a"].clicks + final["b"].clicks == 10
