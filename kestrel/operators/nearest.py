"""Nearest-centre assignment against a bounded set of centres.

Centres (depots, k-means centres) are model-sized. They are checked against a size
bound, then embedded in the plan as a literal array, so assignment is a per-row
expression inside whole-stage codegen: no join, no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CENTRES = 10_000


def load_centres(centres: DataFrame, code: str, lat: str = "lat", lon: str = "lon",
                 limit: int = MAX_CENTRES) -> list[tuple]:
    """Distinct (code, lat, lon) centres, refusing more than ``limit`` of them."""
    distinct = centres.select(code, lat, lon).dropna().distinct()
    rows = distinct.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} centres; assignment expects a bounded centre set")
    return [tuple(r) for r in rows]


def nearest(lat: Column, lon: Column, centres: list[tuple]) -> Column:
    """Struct (d2, code) of the centre nearest to (lat, lon) by Euclidean distance.

    Ties in distance go to the smaller code because structs compare field by field.
    """
    if not centres:
        raise ValueError("no centres")
    table = F.array(*[F.struct(F.lit(c).alias("code"), F.lit(float(a)).alias("clat"), F.lit(float(b)).alias("clon"))
                      for c, a, b in centres])

    def score(c):
        dlat = lat - c["clat"]
        dlon = lon - c["clon"]
        return F.struct((dlat * dlat + dlon * dlon).alias("d2"), c["code"].alias("code"))

    return F.array_min(F.transform(table, score))


def assign_nearest(df: DataFrame, centres: list[tuple], lat: str = "lat", lon: str = "lon",
                   code_name: str = "cid", distance_name: str | None = "distance") -> DataFrame:
    """Tag rows having both coordinates with their nearest centre and its distance."""
    located = df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    best = nearest(F.col(lat), F.col(lon), centres)
    out = located.withColumn("_best", best).withColumn(code_name, F.col("_best.code"))
    if distance_name:
        out = out.withColumn(distance_name, F.sqrt(F.col("_best.d2")))
    return out.drop("_best")
