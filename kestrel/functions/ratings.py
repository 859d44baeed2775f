"""Rating-row validity shared by every rating job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 1.0
MAX_SCORE = 5.0


def is_valid_rating(user="user_id", movie="movie_id", score="score", ts="ts") -> Column:
    """True when ids and score are present, 1 <= score <= 5 and ts is a positive epoch.

    A plain conjunction: every null input makes one of the ``isNotNull`` terms false, so
    the result is never null, and Catalyst can push each term into the Parquet scan.
    """
    s = F.col(score)
    return (
        F.col(user).isNotNull()
        & F.col(movie).isNotNull()
        & s.isNotNull()
        & ~F.isnan(s)
        & (s >= MIN_SCORE)
        & (s <= MAX_SCORE)
        & F.col(ts).isNotNull()
        & (F.col(ts) > 0)
    )


def rejection_reason(user="user_id", movie="movie_id", score="score", ts="ts") -> Column:
    """Why a rating row is invalid: null field, score out of range or bad ts; null when valid."""
    s = F.col(score)
    return (
        F.when(F.col(user).isNull() | F.col(movie).isNull() | s.isNull(), F.lit("null field"))
        .when(F.isnan(s) | (s < MIN_SCORE) | (s > MAX_SCORE), F.lit("score out of range"))
        .when(F.col(ts).isNull() | (F.col(ts) <= 0), F.lit("bad ts"))
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows of ``ratings`` that pass :func:`is_valid_rating`; repeats and re-ratings stay."""
    return ratings.filter(is_valid_rating())
