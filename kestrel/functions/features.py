"""Feature cleaning expressions over arrays of raw strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
MISSING = "?"


def clean_value(raw: Column) -> Column:
    """Strip every double quote; '?' becomes 0.0, a decimal number its value, else null."""
    text = F.regexp_replace(raw, '"', "")
    return (
        F.when(text == MISSING, F.lit(0.0))
        .when(text.rlike(DECIMAL_PATTERN), text.cast("double"))
    )


def clean_array(raw: Column) -> Column:
    """Element-wise :func:`clean_value`."""
    return F.transform(raw, clean_value)


def all_present(values: Column) -> Column:
    """True when the array exists and holds no null."""
    return values.isNotNull() & F.forall(values, lambda v: v.isNotNull())


def clamp_non_negative(values: Column) -> Column:
    """Negative entries become 0.0."""
    return F.transform(values, lambda v: F.greatest(v, F.lit(0.0)))
