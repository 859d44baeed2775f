"""Click events: decoding, per-batch totals, keyed counters, per-user and per-minute totals.

A batch is the set of records whose broker time falls in the same interval aligned to
the epoch, so totals do not depend on how the stream happens to be cut into
micro-batches, and a restart from the checkpoint gives the same final tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import run_folder
from kestrel.streaming.runner import run_available
from kestrel.streaming.sources import topic_stream
from kestrel.streaming.store import KeyedStore

CLICK_TOPIC = "user_events"
#: 9999-12-31 23:59:59.999 UTC, the end of the timestamp type's range.
LAST_MILLISECOND = 253_402_300_799_999
NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_number(type_name: Column) -> Column:
    return type_name.isin(*NUMBER_TYPES) | type_name.startswith("DECIMAL")


def _click_fields(v: Column) -> Column:
    """``ok`` and the typed fields of one parsed payload."""
    uid = F.try_variant_get(v, "$.uid", "string")
    event_ms = F.try_variant_get(v, "$.event_time", "string")
    os_type = F.try_variant_get(v, "$.os_type", "string")
    count = F.try_variant_get(v, "$.click_count", "double")
    event_long = F.when(event_ms.try_cast("long") <= LAST_MILLISECOND, event_ms.try_cast("long"))
    ok = (
        F.schema_of_variant(v).startswith("OBJECT")
        & (_json_type(v, "$.uid") == "STRING") & (F.length(uid) > 0)
        & (_json_type(v, "$.event_time") == "STRING") & event_ms.rlike(r"^[0-9]+\z")
        & (_json_type(v, "$.os_type") == "STRING")
        & _is_number(_json_type(v, "$.click_count")) & (count == F.floor(count)) & (count >= 0) & (count <= 9)
    )
    return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), uid.alias("uid"),
                    F.timestamp_millis(event_long).alias("event_time"), os_type.alias("os_type"),
                    count.cast("long").alias("click_count"))


def decode_clicks(records: DataFrame, timed: bool = True) -> DataFrame:
    """Add ``ok`` and the typed fields to click-topic records.

    The payload is parsed as VARIANT, which keeps JSON token types: a click count
    written as a number (3 or 3.0) is accepted, the text "3" is not. uid must be a
    non-empty string, event_time a digit string (epoch ms), os_type a string, and
    click_count a whole number from 0 to 9. With ``timed`` the event time must also be one
    that a timestamp can hold, up to the year 9999; without, such an event has a null time.

    The parser ignores text after a value, so the payload is parsed as the first of two
    elements. The second is a mark made from the payload: when it isn't found in its place,
    the payload was more or less than one value.

    Lambdas hold the parsed payload, and exploding the one result keeps later filters from
    being merged into it, so each payload is parsed once.
    """
    mark = F.xxhash64("value")
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(","), mark.cast("string"), F.lit("]")))

    def only_value(parsed: Column) -> Column:
        whole = (F.try_variant_get(parsed, "$[1]", "long") == mark) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(parsed, "$[0]", "variant"))

    values = F.transform(F.array(pair), only_value)
    decoded = records.select("kafka_partition", "kafka_offset", "kafka_ts", "value",
                             F.explode_outer(F.transform(values, _click_fields)).alias("click"))
    decoded = decoded.select("kafka_partition", "kafka_offset", "kafka_ts", "value", "click.*")
    return decoded.withColumn("ok", F.col("ok") & F.col("event_time").isNotNull()) if timed else decoded


def click_records(spark: SparkSession, topic_path: str | DataFrame, max_files_per_trigger: int | None = None,
                  timed: bool = True) -> DataFrame:
    stream = topic_stream(spark, topic_path, max_files_per_trigger)
    return decode_clicks(stream.filter(F.col("topic") == CLICK_TOPIC), timed)


def valid_clicks(spark: SparkSession, topic_path: str | DataFrame, max_files_per_trigger: int | None = None,
                 timed: bool = False) -> DataFrame:
    return click_records(spark, topic_path, max_files_per_trigger, timed).filter("ok").drop("ok", "value")


EVENT_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "uid", "event_time", "os_type", "click_count"]


def decode_click_events(spark: SparkSession, topic_path: str | DataFrame, out_dir: str,
                        max_files_per_trigger: int | None = None,
                        interval: str | None = None) -> DataFrame:
    """Decode the click stream into typed events; invalid records go to a quarantine.

    Each micro-batch writes its events and its quarantined records under its batch id,
    so a replay after a failure rewrites the same files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.filter("ok").select(*EVENT_COLUMNS).write.mode("overwrite").parquet(
            f"{out_dir}/events/version={batch_id}")
        batch.filter("not ok").select("kafka_partition", "kafka_offset", "value").write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/version={batch_id}")
        batch.unpersist()

    run_available(click_records(spark, topic_path, max_files_per_trigger), f"{out_dir}/checkpoint", write,
                  output_mode="append", interval=interval)
    return spark.read.parquet(f"{out_dir}/events").select(*EVENT_COLUMNS)


def decode_click_events_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "decode_click_events")
    return decode_click_events(spark, f"{data_dir.rstrip('/')}/topic_records.parquet", out)


def batch_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    return F.window(ts, f"{seconds} seconds").start


BATCH_TOTALS_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()), T.StructField("os_type", T.StringType()),
    T.StructField("events", T.LongType()), T.StructField("clicks", T.LongType())])


def click_batch_totals(spark: SparkSession, topic_path: str | DataFrame, out_dir: str, seconds: int = 10,
                       max_files_per_trigger: int | None = None,
                       interval: str | None = None) -> DataFrame:
    """Events and click sum per (batch interval, os_type), kept in a keyed store.

    Each micro-batch is reduced to sums, which are added to what earlier ones stored, so
    records count whatever order they come in.
    """
    store = KeyedStore(f"{out_dir}/store", ["batch_start", "os_type"], BATCH_TOTALS_SCHEMA)

    def add(batch: DataFrame, batch_id: int) -> None:
        store.add(batch.groupBy(batch_start(F.col("kafka_ts"), seconds).alias("batch_start"), "os_type").agg(
            F.count(F.lit(1)).alias("events"), F.sum("click_count").alias("clicks")), batch_id, span="batch_start")

    run_available(valid_clicks(spark, topic_path, max_files_per_trigger), f"{out_dir}/checkpoint", add,
                  output_mode="append", interval=interval)
    return store.read(spark)


def click_batch_totals_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "click_batch_totals")
    return click_batch_totals(spark, f"{data_dir.rstrip('/')}/topic_records.parquet", out)


CLICK_BATCH_TOTALS_SQL_HEAD = """
WITH c AS (
  SELECT kafka_ts, try(json(value)) AS j FROM topic_records WHERE topic = 'user_events'),
t AS (
  SELECT kafka_ts, j,
         json_type(j, '$.uid') AS tu, json_type(j, '$.event_time') AS te, json_type(j, '$.os_type') AS tos,
         json_type(j, '$.click_count') AS tc,
         json_extract_string(j, '$.uid') AS uid, json_extract_string(j, '$.event_time') AS event_ms,
         json_extract_string(j, '$.os_type') AS os_type, TRY_CAST(json_extract(j, '$.click_count') AS DOUBLE) AS cc
  FROM c WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
v AS (
  SELECT kafka_ts, uid, event_ms, os_type, CAST(cc AS BIGINT) AS click_count FROM t
  WHERE tu = 'VARCHAR' AND length(uid) > 0 AND te = 'VARCHAR' AND regexp_full_match(event_ms, '[0-9]+')
    AND tos = 'VARCHAR' AND tc IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND cc = floor(cc) AND cc BETWEEN 0 AND 9)
"""

CLICK_BATCH_TOTALS_SQL = CLICK_BATCH_TOTALS_SQL_HEAD + """
SELECT to_timestamp(floor(epoch(kafka_ts) / 10) * 10) AS batch_start, os_type, count(*) AS events,
       CAST(sum(click_count) AS BIGINT) AS clicks
FROM v GROUP BY 1, 2
"""

USER_CLICK_TOTALS_SQL = CLICK_BATCH_TOTALS_SQL_HEAD + """
SELECT uid, count(*) AS events, CAST(sum(click_count) AS BIGINT) AS clicks FROM v GROUP BY uid
"""

CLICKS_PER_MINUTE_SQL = CLICK_BATCH_TOTALS_SQL_HEAD + """
, e AS (SELECT *, make_timestamp(CAST(event_ms AS BIGINT) * 1000) AS event_time FROM v)
SELECT to_timestamp(floor(epoch(event_time) / 60) * 60) AS window_start, os_type, count(*) AS events,
       CAST(sum(click_count) AS BIGINT) AS clicks
FROM e WHERE epoch(kafka_ts) - epoch(event_time) <= 3600 GROUP BY 1, 2
"""

COUNTERS_SCHEMA = T.StructType([
    T.StructField("os_type", T.StringType()), T.StructField("events", T.LongType()),
    T.StructField("clicks", T.LongType()), T.StructField("last_batch", T.TimestampType()),
    T.StructField("last_batch_clicks", T.LongType())])
GRAND_TOTAL_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("clicks", T.LongType())])


def merge_counters(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """New absolute counters of the os_types in ``delta`` (one row per (os_type, batch_start)).

    All-time events and clicks add up; the latest batch is the greater of the stored and
    the new ones, and its click sum keeps accumulating while it stays the latest.
    """
    d = delta.groupBy("os_type").agg(
        F.sum("events").alias("d_events"), F.sum("clicks").alias("d_clicks"),
        F.max("batch_start").alias("d_last"), F.max_by("clicks", "batch_start").alias("d_last_clicks"))
    j = d.join(previous, "os_type", "left")
    last = F.greatest(F.col("last_batch"), F.col("d_last"))
    last_clicks = (F.when(F.col("last_batch") == last, F.col("last_batch_clicks")).otherwise(0)
                   + F.when(F.col("d_last") == last, F.col("d_last_clicks")).otherwise(0))
    return j.select("os_type", (F.coalesce(F.col("events"), F.lit(0)) + F.col("d_events")).alias("events"),
                    (F.coalesce(F.col("clicks"), F.lit(0)) + F.col("d_clicks")).alias("clicks"),
                    last.alias("last_batch"), last_clicks.cast("long").alias("last_batch_clicks"))


def click_counters(spark: SparkSession, topic_path: str | DataFrame, out_dir: str, seconds: int = 10,
                   max_files_per_trigger: int | None = None,
                   interval: str | None = None) -> DataFrame:
    """All-time and latest-batch counters per os_type plus a grand total, in keyed stores.

    Each micro-batch is reduced to (os_type, batch interval) sums first, then merged with
    the counters stored by earlier batches. Version ``n`` depends only on versions below
    ``n`` and batch ``n``'s input, so replaying a batch rewrites identical values.
    """
    counters = KeyedStore(f"{out_dir}/counters", ["os_type"], COUNTERS_SCHEMA)
    grand = KeyedStore(f"{out_dir}/grand_total", ["key"], GRAND_TOTAL_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy(batch_start(F.col("kafka_ts"), seconds).alias("batch_start"), "os_type").agg(
            F.count(F.lit(1)).alias("events"), F.sum("click_count").alias("clicks")).persist()
        merged = merge_counters(counters.read(spark, before=batch_id), delta)
        counters.write(merged, batch_id)
        total = grand.read(spark, before=batch_id).select("clicks").unionByName(delta.select("clicks"))
        grand.write(total.agg(F.lit("clicks").alias("key"), F.coalesce(F.sum("clicks"), F.lit(0)).cast("long")
                              .alias("clicks")), batch_id)
        delta.unpersist()

    run_available(valid_clicks(spark, topic_path, max_files_per_trigger), f"{out_dir}/checkpoint", write,
                  output_mode="append", interval=interval)
    return counters.read(spark)


def click_counters_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "click_counters_stream")
    return click_counters(spark, f"{data_dir.rstrip('/')}/topic_records.parquet", out)


CLICK_COUNTERS_SQL = CLICK_BATCH_TOTALS_SQL_HEAD + """
, b AS (SELECT to_timestamp(floor(epoch(kafka_ts) / 10) * 10) AS batch_start, os_type, count(*) AS events,
               sum(click_count) AS clicks FROM v GROUP BY 1, 2)
SELECT os_type, CAST(sum(events) AS BIGINT) AS events, CAST(sum(clicks) AS BIGINT) AS clicks,
       max(batch_start) AS last_batch, CAST(arg_max(clicks, batch_start) AS BIGINT) AS last_batch_clicks
FROM b GROUP BY os_type
"""

USER_TOTALS_SCHEMA = T.StructType([
    T.StructField("uid", T.StringType()), T.StructField("events", T.LongType()), T.StructField("clicks", T.LongType())])


def user_click_totals(spark: SparkSession, topic_path: str | DataFrame, out_dir: str,
                      max_files_per_trigger: int | None = None,
                      interval: str | None = None) -> DataFrame:
    """All-time events and clicks per uid: a stateful aggregation (partial sums per task,
    so a hot uid is combined map-side) written to a keyed store in update mode."""
    store = KeyedStore(f"{out_dir}/store", ["uid"], USER_TOTALS_SCHEMA)
    totals = valid_clicks(spark, topic_path, max_files_per_trigger).groupBy("uid").agg(
        F.count(F.lit(1)).alias("events"), F.sum("click_count").alias("clicks"))
    run_available(totals, f"{out_dir}/checkpoint", lambda df, i: store.write(df, i), interval=interval)
    return store.read(spark)


def user_click_totals_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "user_click_totals_stream")
    return user_click_totals(spark, f"{data_dir.rstrip('/')}/topic_records.parquet", out)


MINUTE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("os_type", T.StringType()),
    T.StructField("events", T.LongType()), T.StructField("clicks", T.LongType())])


def clicks_per_minute(spark: SparkSession, topic_path: str | DataFrame, out_dir: str, lateness: str = "1 hour",
                      max_files_per_trigger: int | None = None,
                      interval: str | None = None) -> DataFrame:
    """Events and clicks per event-time minute and os_type.

    Events whose broker time is more than ``lateness`` after their event time are left
    out, and no others: the sums of each micro-batch are added to stored ones, so the
    watermark of the same delay has no state to close and one event with a wrong date
    can't make later ones late.
    """
    events = valid_clicks(spark, topic_path, max_files_per_trigger, timed=True)
    on_time = events.filter(F.col("kafka_ts") <= F.col("event_time") + F.expr(f"INTERVAL {lateness}"))
    store = KeyedStore(f"{out_dir}/store", ["window_start", "os_type"], MINUTE_SCHEMA)

    def add(batch: DataFrame, batch_id: int) -> None:
        store.add(batch.groupBy(batch_start(F.col("event_time"), 60).alias("window_start"), "os_type").agg(
            F.count(F.lit(1)).alias("events"), F.sum("click_count").alias("clicks")), batch_id, span="window_start")

    run_available(on_time.withWatermark("event_time", lateness), f"{out_dir}/checkpoint", add, output_mode="append", interval=interval)
    return store.read(spark)


def clicks_per_minute_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "clicks_per_minute")
    return clicks_per_minute(spark, f"{data_dir.rstrip('/')}/topic_records.parquet", out)


SESSION_SCHEMA = "uid string, session_start timestamp, session_end timestamp, events long, clicks long"


def merge_sessions(parts: DataFrame, gap: str, *within: str) -> DataFrame:
    """Join a user's sessions, or single events, that lie less than ``gap`` apart.

    With ``within`` only those of equal values there are joined, which spreads a busy
    user's events over tasks when a first pass goes by day.
    """
    key = Window.partitionBy("uid", *within)
    reach = F.max("session_end").over(key.orderBy("session_start").rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session_start") - F.expr(f"INTERVAL {gap}") >= reach, F.lit(True)).cast("int")
    number = F.sum("opens").over(key.orderBy("session_start", F.desc("opens")).rowsBetween(Window.unboundedPreceding, 0))
    return parts.withColumn("opens", opens).withColumn("number", number).groupBy("uid", *within, "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.sum("clicks").alias("clicks")).drop("number", *within)


def click_sessions(spark: SparkSession, topic_path: str | DataFrame, out_dir: str, gap: str = "30 minutes",
                   max_files_per_trigger: int | None = None, interval: str | None = None) -> DataFrame:
    """Visits per user: an event ``gap`` or more after the one before it starts a new one.

    Each micro-batch writes the sessions of its own events under its batch id. Reading
    joins them, so a late event counts however late it is and may close a gap.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        events = batch.groupBy("uid", F.col("event_time").alias("session_start")).agg(
            F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("events"), F.sum("click_count").alias("clicks"))
        daily = merge_sessions(events.withColumn("day", F.date_trunc("day", "session_start")), gap, "day")
        merge_sessions(daily, gap).write.mode("overwrite").parquet(f"{out_dir}/parts/version={batch_id}")

    run_available(valid_clicks(spark, topic_path, max_files_per_trigger, timed=True), f"{out_dir}/checkpoint", write,
                  output_mode="append", interval=interval)
    return merge_sessions(spark.read.schema(SESSION_SCHEMA).parquet(f"{out_dir}/parts"), gap)


def click_sessions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "click_sessions")
    return click_sessions(spark, f"{data_dir.rstrip('/')}/topic_records.parquet", out)


CLICK_SESSIONS_SQL = CLICK_BATCH_TOTALS_SQL_HEAD + """
, e AS (SELECT uid, make_timestamp(CAST(event_ms AS BIGINT) * 1000) AS t, click_count FROM v),
g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY uid ORDER BY t) >= INTERVAL 30 MINUTE, true) AS opens FROM e),
s AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY uid ORDER BY t, opens DESC ROWS UNBOUNDED PRECEDING) AS n FROM g)
SELECT uid, min(t) AS session_start, max(t) AS session_end, count(*) AS events, CAST(sum(click_count) AS BIGINT) AS clicks
FROM s GROUP BY uid, n
"""
