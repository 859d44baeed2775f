"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date_of_epoch_seconds(seconds: Column) -> Column:
    """Calendar date (UTC) of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def year_month(seconds: Column) -> Column:
    """Integer ``yyyyMM`` of an epoch-seconds value read in UTC.

    1706745599 gives 202401 and 1706745600 gives 202402.
    """
    day = utc_date_of_epoch_seconds(seconds)
    return (F.year(day) * 100 + F.month(day)).cast("int")


def as_utc_text(ts: Column) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss`` in UTC whatever the session zone."""
    seconds = F.unix_seconds(ts)
    of_day = F.pmod(seconds, F.lit(86400))
    clock = F.format_string("%02d:%02d:%02d", F.floor(of_day / 3600), F.floor(of_day % 3600 / 60), of_day % 60)
    return F.when(ts.isNotNull(), F.concat_ws(" ", utc_date_of_epoch_seconds(seconds).cast("string"), clock))


# Access-log stamp: day/month-abbreviation/year:hour:minute:second and a numeric offset.
LOG_STAMP_PATTERN = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
LOG_STAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
EPOCH_TEXT = "1970-01-01 00:00:00"


def log_stamp(line: Column) -> Column:
    """Text between the first '[' and the last ']' after it; empty when absent."""
    return F.regexp_extract(line, r"(?s)\[(.*)\]", 1)


def parse_log_stamp(stamp: Column) -> Column:
    """Instant of a ``dd/MMM/yyyy:HH:mm:ss Z`` stamp, or null when it is not exactly that."""
    well_formed = stamp.rlike(LOG_STAMP_PATTERN)
    return F.when(well_formed, F.try_to_timestamp(stamp, F.lit(LOG_STAMP_FORMAT)))
