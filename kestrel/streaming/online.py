"""Online recommendations for incoming rating events.

For an event (user u rates movie i with score s at time t):

* candidates are the movies similar to i (factor cosine above the similarity threshold,
  from the offline similarity table) that u has not rated, best 20 by cosine, ties by id;
  u's ratings are the valid rows of the rating history and u's earlier stream events;
* u's recent ratings are the event itself and u's 19 latest ratings up to time t, from the
  history and the stream;
* a candidate's predicted score is the similarity-weighted mean of the recent scores,
  over the recent movies that are similar to the candidate (i always is).

Each user's ratings, from the history and the stream, are the state of the streaming query.
It is filled from the history once; from then on a micro-batch touches the users of its
events alone and never reads the history again. A batch writes its events and
recommendations under its batch id, so replays rewrite the same files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from kestrel.functions.ratings import valid_ratings
from kestrel.operators.pairs import usable_vectors, with_row_dot
from kestrel.operators.ranking import top_k_per_group
from kestrel.session import run_folder
from kestrel.sources.ratings import read_ratings
from kestrel.streaming.rating_events import rating_records
from kestrel.streaming.runner import run_available

EVENT_KEY = ["kafka_partition", "kafka_offset"]
#: A user's rating: when it was given, when and where it arrived (history: long ago), and what.
RATING = np.dtype([("ts", "i8"), ("arrived", "i8"), ("partition", "i4"), ("offset", "i8"), ("movie", "i8"), ("score", "f8")])
LONG_AGO = -(2**63)
CONTEXT = """kafka_partition int, kafka_offset long, user_id long, movie_id long, score double, ts long,
    rated array<long>, recent array<struct<movie_id: long, score: double>>"""
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def similarity_tables(ratings: DataFrame, threshold: float = 0.4) -> tuple[DataFrame, DataFrame]:
    """(unit movie factors, similar-movie lists) from ALS fitted on ``ratings``.

    The lists hold, per movie, every other movie with factor cosine above ``threshold``,
    best first (ties by id) -- the offline similarity table.
    """
    from kestrel.plans.als import fit_als
    from kestrel.plans.recommend import similar_items

    model = fit_als(ratings)
    unit = usable_vectors(model.itemFactors, "id", "features", unit=True)
    sims = similar_items(unit, threshold).select(F.col("item_id").alias("movie_id"), "sims")
    return unit.select(F.col("id").alias("movie_id"), "vec"), sims


def flat_neighbours(sims: DataFrame) -> DataFrame:
    """(movie_id, pos, cand, sim): the similarity lists with 0-based positions, for serving."""
    return sims.select("movie_id", F.posexplode("sims").alias("pos", "s")).select(
        "movie_id", "pos", F.col("s.item_id").alias("cand"), F.col("s.score").alias("sim"))


def event_contexts(user: int, known: np.ndarray, new: np.ndarray, k_recent: int = 20) -> tuple[np.ndarray, list[Row]]:
    """A user's ratings with the ``new`` ones, and what each of these needs to be served.

    That is the movies rated before the event arrived, and the ``k_recent`` latest ratings
    given up to its own time, itself included. Both arguments hold RATING records.
    """
    ratings = np.concatenate([known, new])
    ratings = ratings[np.lexsort((-ratings["movie"], ratings["offset"], ratings["partition"], ratings["arrived"], ratings["ts"]))]
    at, part, offset = ratings["arrived"], ratings["partition"], ratings["offset"]
    rows = []
    for event in new:
        same = at == event["arrived"]
        place = int(np.flatnonzero(same & (part == event["partition"]) & (offset == event["offset"]))[0])
        earlier = (at < event["arrived"]) | same & (
            (part < event["partition"]) | (part == event["partition"]) & (offset < event["offset"]))
        recent = ratings[max(0, place + 1 - k_recent) : place + 1]
        rows.append(Row(
            kafka_partition=int(event["partition"]), kafka_offset=int(event["offset"]), user_id=user,
            movie_id=int(event["movie"]), score=float(event["score"]), ts=int(event["ts"]),
            rated=np.unique(ratings["movie"][earlier]).tolist(),
            recent=[Row(movie_id=m, score=s) for m, s in zip(recent["movie"].tolist(), recent["score"].tolist())]))
    return ratings, rows


class UserRatings(StatefulProcessor):
    """Keeps the ratings of each user and adds them to the user's events."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.ratings = handle.getValueState("ratings", "packed binary")

    def handleInitialState(self, key: tuple, initialState: Row, timerValues) -> None:
        history = [(r["ts"], LONG_AGO, -1, -1, r["movie_id"], r["score"]) for r in initialState["ratings"]]
        self.ratings.update((np.array(history, dtype=RATING).tobytes(),))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new = np.array([(r["ts"], r["arrived"], r["kafka_partition"], r["kafka_offset"], r["movie_id"], r["score"]) for r in rows], dtype=RATING)
        stored = self.ratings.get()
        known = np.frombuffer(bytes(stored[0]) if stored else b"", dtype=RATING)
        ratings, contexts = event_contexts(key[0], known, new)
        self.ratings.update((ratings.tobytes(),))
        yield from contexts

    def close(self) -> None:
        pass


def with_contexts(events: DataFrame, history: DataFrame) -> DataFrame:
    """The stream's events with the movies their users rated before and rated last (CONTEXT)."""
    past = history.groupBy("user_id").agg(F.collect_list(F.struct("ts", "movie_id", "score")).alias("ratings"))
    events = events.withColumn("arrived", F.unix_micros("kafka_ts")).drop("kafka_ts")
    return events.groupBy("user_id").transformWithState(
        UserRatings(), CONTEXT, "Append", "None", initialState=past.groupBy("user_id"))


def recommend_for_events(events: DataFrame, unit: DataFrame, neighbours: DataFrame, k_similar: int = 20,
                         threshold: float = 0.4) -> DataFrame:
    """Recommendations for events with their contexts; see the module description.

    ``neighbours`` is :func:`flat_neighbours` of the similarity lists. A user who rated r
    movies can exclude at most r entries of a sorted list, so the first ``k_similar + r``
    entries always hold the best ``k_similar`` unrated ones: only that prefix is joined and
    checked against the user's ratings.
    """
    limited = events.select(*EVENT_KEY, "user_id", F.col("movie_id").alias("event_movie"),
                            (F.size("rated") + k_similar).alias("prefix_len"))
    prefix = neighbours.join(limited, (neighbours.movie_id == limited.event_movie) & (neighbours.pos < limited.prefix_len))
    prefix = prefix.select(*EVENT_KEY, "user_id", "event_movie", "pos", "cand", "sim")
    # Arrays take far more room once they are rows than their files suggest, so these two
    # tables are always merged: Spark would collect them on the driver to broadcast them.
    rated = events.select(*EVENT_KEY, F.explode("rated").alias("cand")).hint("merge")
    best = top_k_per_group(prefix.join(rated, [*EVENT_KEY, "cand"], "left_anti"), EVENT_KEY, [F.asc("pos")], k_similar)
    recent = events.select(*EVENT_KEY, F.inline("recent")).select(
        *EVENT_KEY, F.col("movie_id").alias("r"), F.col("score").alias("r_score")).hint("merge")
    pairs = (best.select(*EVENT_KEY, "cand").join(recent, EVENT_KEY)
             .join(unit.select(F.col("movie_id").alias("cand"), F.col("vec").alias("cv")), "cand")
             .join(unit.select(F.col("movie_id").alias("r"), F.col("vec").alias("rv")), "r"))
    pairs = with_row_dot(pairs, "cv", "rv", "w").filter((F.col("w") > threshold) & (F.col("r") != F.col("cand")))
    predicted = pairs.groupBy(*EVENT_KEY, "cand").agg(
        (F.sum(F.col("w") * F.col("r_score")) / F.sum(F.abs("w"))).alias("predicted_score"))
    return best.join(predicted, EVENT_KEY + ["cand"], "left").select(
        *EVENT_KEY, "user_id", F.col("event_movie").alias("movie_id"), F.col("rank").cast("int"),
        F.col("cand").alias("rec_movie_id"), F.col("sim").alias("similarity"), "predicted_score")


def online_recommendations(spark: SparkSession, topic_path: str | DataFrame, ratings_path: str, out_dir: str,
                           max_files_per_trigger: int | None = None,
                           similarity_dir: str | None = None, interval: str | None = None) -> DataFrame:
    """Serve every rating event of the stream. Returns all recommendations written so far.

    ``similarity_dir`` names an offline output holding ``movie_factors`` (unit vectors)
    and ``similarity`` (nested lists); without it both are built first from the rating
    history with ALS.
    """
    history = valid_ratings(read_ratings(spark, ratings_path)).select("user_id", "movie_id", "score", "ts")
    if similarity_dir is None:
        unit, sims = similarity_tables(history)
        unit.write.mode("overwrite").parquet(f"{out_dir}/movie_factors")
        sims.write.mode("overwrite").parquet(f"{out_dir}/similarity")
        similarity_dir = out_dir
    flat_neighbours(spark.read.parquet(f"{similarity_dir}/similarity")).write.mode("overwrite").parquet(
        f"{out_dir}/neighbours")
    unit = spark.read.parquet(f"{similarity_dir}/movie_factors")
    neighbours = spark.read.parquet(f"{out_dir}/neighbours")
    events = rating_records(spark, topic_path, max_files_per_trigger).filter("ok").drop("ok", "value")

    def serve(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/events/version={batch_id}")
        kept = spark.read.schema(batch.schema).parquet(f"{out_dir}/events/version={batch_id}")
        recommend_for_events(kept, unit, neighbours).write.mode("overwrite").parquet(
            f"{out_dir}/recommendations/version={batch_id}")

    run_available(with_contexts(events, history), f"{out_dir}/checkpoint", serve, output_mode="append",
                  interval=interval, settings=STATE_STORE)
    return spark.read.parquet(f"{out_dir}/recommendations").drop("version")


def online_recommendations_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "online_recommendations")
    base = data_dir.rstrip("/")
    return online_recommendations(spark, f"{base}/topic_records.parquet", f"{base}/movie_ratings.parquet", out)
