"""Vector expressions over ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    """Euclidean norm."""
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))


def cosine(a: Column, b: Column) -> Column:
    """Dot product over the product of norms; null when either vector is zero."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def usable(vec: Column) -> Column:
    """True for a non-empty vector with no null or NaN entry."""
    return vec.isNotNull() & (F.size(vec) > 0) & F.forall(vec, lambda v: v.isNotNull() & ~F.isnan(v))


def recs_to_map(recs: Column, key: str, value: str = "score") -> Column:
    """An array of (key, score) structs as a map from key to score."""
    return F.map_from_entries(F.transform(recs, lambda r: F.struct(r[key], r[value])))
