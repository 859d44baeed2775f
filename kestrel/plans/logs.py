"""App traffic and web access logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.dates import EPOCH_TEXT, as_utc_text, log_stamp, parse_log_stamp
from kestrel.operators.ranking import global_rank
from kestrel.session import run_folder
from kestrel.sources.files import TRAFFIC_SCHEMA, read_delimited
from kestrel.sources.tables import table


def device_traffic(log: DataFrame) -> DataFrame:
    """Per device: summed up and down traffic (nulls skipped) and the first ts.

    Sums and minimum combine map-side, so a device holding a large share of the log
    is reduced inside each task before the shuffle.
    """
    return log.groupBy("device").agg(
        F.min("ts").alias("first_ts"), F.sum("up").alias("up_total"), F.sum("down").alias("down_total"))


def device_traffic_ranking(log: DataFrame) -> DataFrame:
    """Devices ranked by up_total, then down_total (both descending, nulls last), then id."""
    totals = device_traffic(log)
    order = [F.col("up_total").desc_nulls_last(), F.col("down_total").desc_nulls_last(), F.col("device").asc()]
    return global_rank(totals, order).select("rank", "device", "first_ts", "up_total", "down_total")


def device_traffic_ranking_from_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """The ranking over a headerless tab-separated log read with an explicit schema."""
    return device_traffic_ranking(read_delimited(spark, path, TRAFFIC_SCHEMA, sep=sep))


def device_traffic_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_traffic_ranking(table(spark, data_dir, "app_traffic"))


DEVICE_TRAFFIC_RANKING_SQL = """
WITH t AS (SELECT device, min(ts) AS first_ts, sum(up) AS up_total, sum(down) AS down_total
           FROM app_traffic GROUP BY device)
SELECT CAST(row_number() OVER (ORDER BY up_total DESC NULLS LAST, down_total DESC NULLS LAST, device) AS INTEGER) AS rank,
       device, first_ts, CAST(up_total AS BIGINT) AS up_total, CAST(down_total AS BIGINT) AS down_total
FROM t
"""


def access_log_times(log: DataFrame) -> DataFrame:
    """Per line: the bracketed stamp as UTC text, or the epoch text and parsed = false."""
    instant = parse_log_stamp(log_stamp(F.col("line")))
    return log.select(
        "line_id",
        F.coalesce(as_utc_text(instant), F.lit(EPOCH_TEXT)).alias("log_time"),
        instant.isNotNull().alias("parsed"),
    )


def access_log_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_log_times(table(spark, data_dir, "access_log"))


#: client, two fields, [stamp], "request", status and size, one blank apart; more may follow a blank.
ACCESS_LINE = r'(?s)^(\S+) \S+ \S+ \[([^\]]*)\] "[^"]*" ([0-9]{3}) ([0-9]+|-)(?: .*)?\z'


def access_log_report(log: DataFrame, out_dir: str) -> DataFrame:
    """Requests, distinct clients, bytes and failed requests per UTC hour.

    Lines of another form, or whose stamp is no real time, are written to
    ``<out_dir>/quarantine`` with their line_id.
    """
    def part(number: int) -> Column:
        return F.regexp_extract("line", ACCESS_LINE, number)

    size = F.when(part(4) == "-", F.lit(0)).otherwise(part(4).try_cast("long"))
    rows = log.select("line_id", "line", part(1).alias("client"), parse_log_stamp(part(2)).alias("at"),
                      part(3).try_cast("int").alias("status"), size.alias("size"))
    readable = F.col("at").isNotNull() & F.col("status").isNotNull() & F.col("size").isNotNull()
    rows.filter(~readable).select("line_id", "line").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("at") / 3600) * 3600)
    return rows.filter(readable).groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("client").alias("clients"), F.sum("size").alias("bytes"),
        F.count_if(F.col("status") >= 400).alias("failed"))


def access_log_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return access_log_report(table(spark, data_dir, "access_log"), out_dir or run_folder(spark, "access_log_report"))


#: The first and last millisecond that a timestamp can show, in the years 1 and 9999.
TIMES = (-62_135_596_800_000, 253_402_300_799_999)
#: Sketches of 2^14 counters: a standard error of 0.8%.
SKETCH_BITS = 14


def store_hourly_devices(traffic: DataFrame, store: str) -> None:
    """Add one distinct-count sketch of the devices of each hour in ``traffic`` to the store.

    An hour may come in parts, or again: sketches merge, and count each device once.
    """
    rows = traffic.where(F.col("ts").between(*TIMES)).select(F.floor(F.col("ts") / 3_600_000).alias("hour"), "device")
    hours = rows.groupBy("hour").agg(F.hll_sketch_agg("device", SKETCH_BITS).alias("devices"))
    hours.write.mode("append").parquet(store)


def daily_active_devices(summaries: DataFrame) -> DataFrame:
    """(day, devices, devices_7d): distinct devices on each UTC day and in the week that ends with it.

    Answered from the stored hourly sketches alone. Days without traffic get no row.
    """
    days = summaries.groupBy(F.floor(F.col("hour") / 24).cast("int").alias("number")).agg(F.hll_union_agg("devices").alias("devices"))
    shares = days.select("devices", "number", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("later"))
    own = F.when(F.col("later") == 0, F.hll_sketch_estimate("devices"))
    weeks = shares.groupBy((F.col("number") + F.col("later")).alias("number")).agg(
        F.max(own).alias("devices"), F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices_7d"))
    return weeks.where("devices is not null").select(
        F.date_add(F.lit("1970-01-01").cast("date"), "number").alias("day"), "devices", "devices_7d")


def daily_active_devices_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    store = store or run_folder(spark, "hourly_devices")
    store_hourly_devices(table(spark, data_dir, "app_traffic"), store)
    return daily_active_devices(spark.read.parquet(store))
