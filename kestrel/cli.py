"""Command-line entry points: ``python -m kestrel.cli <job> --input ... --output ...``.

Each job reads from the given input location and writes its tables under the given
output location (overwriting earlier runs). ``--input`` is a folder of tables unless a
job says otherwise. The session comes from ``spark-submit`` or a local default.
"""

from __future__ import annotations

import argparse
import sys

from kestrel.session import build_session, ensure_checkpoint_dir


def _session(args):
    spark = build_session(master=args.master)
    ensure_checkpoint_dir(spark, f"{args.output.rstrip('/')}/_work")
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kestrel")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="input folder (or file, see the job)")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--master", default=None)
    parser.add_argument("--format", default="parquet", help="input format where a job accepts text")
    parser.add_argument("--movies", default=None, help="catalogue location when --input is a text file")
    parser.add_argument("--jdbc-url", default=None)
    parser.add_argument("--jdbc-table", default=None)
    parser.add_argument("--user", default=None)
    parser.add_argument("--password", default=None)
    args = parser.parse_args(argv)
    spark = _session(args)
    JOBS[args.job](spark, args)
    return 0


def _ingest(spark, a):
    from kestrel.plans.ratings import ingest_ratings_catalog

    if a.format == "parquet":
        ratings_path, movies_path = f"{a.input}/movie_ratings.parquet", a.movies or f"{a.input}/movies.parquet"
    else:
        ratings_path, movies_path = a.input, a.movies
    ingest_ratings_catalog(spark, ratings_path, movies_path, a.output, fmt="csv" if a.format == "tsv" else a.format)


def _statistics(spark, a):
    from kestrel.plans.ratings import publish_rating_statistics
    from kestrel.sources.ratings import read_ratings

    path = f"{a.input}/movie_ratings.parquet" if a.format == "parquet" else a.input
    publish_rating_statistics(spark, read_ratings(spark, path, fmt=a.format), a.output)


def _traffic(spark, a):
    from kestrel.plans.logs import device_traffic_ranking, device_traffic_ranking_from_text

    if a.format == "tsv":
        ranked = device_traffic_ranking_from_text(spark, a.input)
    else:
        ranked = device_traffic_ranking(spark.read.parquet(f"{a.input}/app_traffic.parquet"))
    ranked.write.mode("overwrite").parquet(f"{a.output}/device_ranking")


def _trips(spark, a):
    from kestrel.plans.trips import trips_csv_report

    path = a.input if a.format == "csv" else f"{a.input}/pickups.parquet"
    trips_csv_report(spark, path, fmt=a.format).write.mode("overwrite").parquet(f"{a.output}/trips_report")


def _hotspots(spark, a):
    from kestrel.plans.trips import pickup_hotspots
    from kestrel.sources.files import PICKUPS_SCHEMA

    pickups = spark.read.schema(PICKUPS_SCHEMA).parquet(f"{a.input}/pickups.parquet")
    pickup_hotspots(spark, pickups, a.output)


def _matched(spark, a):
    from kestrel.plans.trips import pickups_matched_to_bases_db

    pickups_matched_to_bases_db(spark, f"{a.input}/pickups.parquet", a.jdbc_url, a.jdbc_table, a.user,
                                a.password).write.mode("overwrite").parquet(f"{a.output}/matched")


def _recs(spark, a):
    from kestrel.plans.als import _valid, offline_als_recommendations

    offline_als_recommendations(spark, _valid(spark, a.input), a.output)


def _sims(spark, a):
    from kestrel.plans.als import _valid, offline_movie_similarity

    offline_movie_similarity(spark, _valid(spark, a.input), a.output)


def _page_lr(spark, a):
    from kestrel.plans.pages import clean_pages, page_logistic_holdout

    page_logistic_holdout(spark, clean_pages(spark, a.input), f"{a.output}/pipeline").write.mode(
        "overwrite").parquet(f"{a.output}/report")


def _segment(spark, a):
    from kestrel.plans.text import segment_and_store

    segment_and_store(spark, f"{a.input}/sentences.parquet", f"{a.input}/lexicon.parquet", "segmented_sentences",
                      f"{a.output}/segmented_sentences")


def _counters(spark, a):
    from kestrel.streaming.clicks import click_counters

    click_counters(spark, a.input, a.output)


def _rating_events(spark, a):
    from kestrel.streaming.rating_events import decode_rating_events

    decode_rating_events(spark, a.input, a.output)


JOBS = {
    "ingest-ratings": _ingest,
    "rating-statistics": _statistics,
    "device-traffic": _traffic,
    "trips-report": _trips,
    "pickup-hotspots": _hotspots,
    "pickups-matched": _matched,
    "offline-recommendations": _recs,
    "movie-similarity": _sims,
    "page-logistic": _page_lr,
    "segment-sentences": _segment,
    "click-counters": _counters,
    "rating-events": _rating_events,
}


if __name__ == "__main__":
    sys.exit(main())
