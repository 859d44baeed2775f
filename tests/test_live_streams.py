import threading
import time

from kestrel.streaming import clicks as C


def test_late_event_joins_two_sessions(spark):
    # Made-up visits of one user, as three micro-batches would leave them.
    parts = spark.createDataFrame([("u", 0, 600, 2, 5), ("u", 3600, 4000, 3, 1), ("u", 2000, 2000, 1, 1), ("u", 5800, 5800, 1, 0)],
                                  "uid string, a long, b long, events long, clicks long")
    parts = parts.selectExpr("uid", "timestamp_seconds(a) session_start", "timestamp_seconds(b) session_end", "events", "clicks")
    got = C.merge_sessions(parts, "30 minutes").selectExpr("unix_seconds(session_start)", "unix_seconds(session_end)", "events", "clicks")
    assert sorted(map(tuple, got.collect())) == [(0, 4000, 6, 7), (5800, 5800, 1, 0)]
