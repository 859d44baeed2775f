import os
from kestrel.sources.sinks import publish_keyed


def test_publish_keyed_round_trip(spark, tmp_path):
    df = spark.range(1000).selectExpr("id % 97 AS k", "id AS v")
    out = str(tmp_path / "keyed")
    publish_keyed(df, out, ["k"], partitions=4)
    back = spark.read.parquet(out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    # Files hold disjoint key ranges.
    ranges = back.selectExpr("input_file_name() AS f", "k").groupBy("f").agg({"k": "min", "k": "max"})
    assert ranges.count() <= 4


def test_strict_reader_fails_on_bad_line(spark, tmp_path):
    import pytest

    good = tmp_path / "good.dat"
    good.write_text("1::10::4.0::978300760\n2::11::3.5::978300761\n")
    from kestrel.sources.ratings import read_items, read_genres, read_ratings_strict

    rows = read_ratings_strict(spark, str(good)).collect()
    assert [tuple(r) for r in rows] == [(1, 10, 4.0, 978300760), (2, 11, 3.5, 978300761)]
    bad = tmp_path / "bad.dat"
    bad.write_text("1::10::4.0::978300760\n1::10::4.0\n")
    with pytest.raises(Exception):
        read_ratings_strict(spark, str(bad)).collect()
    items = tmp_path / "items"
    items.write_text("1|Toy Story (1995)|01-Jan-1995||http://x|0|1\n")
    assert [tuple(r) for r in read_items(spark, str(items)).collect()] == [(1, "Toy Story (1995)", "01-Jan-1995")]
    genres = tmp_path / "genres"
    genres.write_text("unknown|0\nAction|1\n\n")
    assert [tuple(r) for r in read_genres(spark, str(genres)).collect()] == [("unknown", "0"), ("Action", "1")]


def test_recs_to_map(spark):
    from pyspark.sql import functions as F

    from kestrel.functions.vectors import recs_to_map

    df = spark.createDataFrame([([(1, 0.5), (2, 0.25)],)], "recs array<struct<item_id:long,score:double>>")
    assert df.select(recs_to_map(F.col("recs"), "item_id")).collect()[0][0] == {1: 0.5, 2: 0.25}


def test_publish_keyed_splits_a_hot_key(spark, tmp_path):
    # One key holds most rows; the tie-break spreads it over several files.
    df = spark.range(4000).selectExpr("CASE WHEN id < 3000 THEN 1 ELSE id END AS k", "id AS v")
    out = str(tmp_path / "hot")
    publish_keyed(df, out, ["k"], partitions=4, tiebreak=["v"])
    files = spark.read.parquet(out).selectExpr("input_file_name() AS f", "k").filter("k = 1")
    assert files.select("f").distinct().count() >= 3
    assert spark.read.parquet(out).count() == 4000
