import pyarrow as pa
from pyspark.sql import functions as F

from kestrel.functions.dates import year_month

TABLES = ["movie_ratings", "movies"]


def test_year_month_boundary(spark):
    df = spark.createDataFrame([(1706745599,), (1706745600,)], "ts long")
    assert [r[0] for r in df.select(year_month(F.col("ts"))).collect()] == [202401, 202402]
