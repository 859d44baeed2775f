import math

import numpy as np

from kestrel.streaming import online as O


def contexts(spark, history, *events):
    """Contexts of made-up events (arrival, movie, score, ts) of user 1, one after another."""
    known, rows = np.array([(t, O.LONG_AGO, -1, -1, m, s) for u, m, s, t in history if u == 1], dtype=O.RATING), []
    for at, movie, score, ts in events:
        known, rows = O.event_contexts(1, known, np.array([(ts, at, 0, at, movie, score)], dtype=O.RATING))
    return spark.createDataFrame(rows, O.CONTEXT)


def test_job_properties(spark, sf001, tmp_path):
    recs = O.online_recommendations_job(spark, sf001, out_dir=str(tmp_path / "online"))
    rows = recs.collect()
    from kestrel.functions.ratings import valid_ratings

    raw = spark.read.parquet(f"{sf001}/movie_ratings.parquet")
    history = {(r.user_id, r.movie_id) for r in valid_ratings(raw).collect()}
    assert all((r.user_id, r.rec_movie_id) not in history for r in rows)
    events = spark.read.parquet(str(tmp_path / "online" / "events")).collect()
    records = spark.read.parquet(f"{sf001}/topic_records.parquet").filter("topic = 'ratings'").collect()
    arrival = {(e.kafka_partition, e.kafka_offset): (e.kafka_ts, e.kafka_partition, e.kafka_offset) for e in records}
    first = {}
    for e in events:
        at = arrival[e.kafka_partition, e.kafka_offset]
        first[e.user_id, e.movie_id] = min(at, first.get((e.user_id, e.movie_id), at))
    assert not any(first.get((r.user_id, r.rec_movie_id), (arrival[r.kafka_partition, r.kafka_offset])) <
                   arrival[r.kafka_partition, r.kafka_offset] for r in rows)
    assert all(1 <= r.rank <= 20 and r.similarity > 0.4 for r in rows)
    assert all(r.predicted_score is None or 1.0 - 1e-9 <= r.predicted_score <= 5.0 + 1e-9 for r in rows)


def test_reuses_offline_similarity(spark, sf001, tmp_path):
    first = O.online_recommendations_job(spark, sf001, out_dir=str(tmp_path / "a"))
    again = O.online_recommendations(spark, f"{sf001}/topic_records.parquet", f"{sf001}/movie_ratings.parquet",
                                     str(tmp_path / "b"), similarity_dir=str(tmp_path / "a"))
    key = ["kafka_partition", "kafka_offset", "rank"]
    assert sorted(map(tuple, first.select(*key, "rec_movie_id").collect())) == \
        sorted(map(tuple, again.select(*key, "rec_movie_id").collect()))
