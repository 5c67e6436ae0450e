"""Jobs over the event topic read as a batch: decoding, routes, audits, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import events as ev
from contrail.operators import quality, views
from contrail.plans import table_path
from contrail.plans.sql import TOPIC_CTE, VALIDATED_CTE
from contrail.schema import EVENT_FIELDS
from contrail.session import run_folder
from contrail.sinks.files import sink_parquet
from contrail.sources.topics import TopicFolder, read_topic, records_as_text


def event_topic(data_dir: str) -> TopicFolder:
    """The event topic of a data folder, kept as Parquet in the Kafka record schema."""
    return TopicFolder(table_path(data_dir, "topic_records"))


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, event_topic(data_dir), "earliest")


def topic_records_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record from the earliest offset, with key and value as text."""
    return records_as_text(topic_records(spark, data_dir))


def feed_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring figures of the event topic per partition and hour."""
    return quality.feed_health_by_hour(topic_records(spark, data_dir))


def decode_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic payload decoded with the fixed event schema; unreadable payloads keep their row."""
    records = topic_records(spark, data_dir).select("partition", "offset", "value")
    return ev.topic_events(records).select("partition", "offset", *EVENT_FIELDS)


def payload_field_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and destination text of each payload, telling a missing field from a JSON null."""
    records = topic_records(spark, data_dir).select("partition", "offset", "value")
    return ev.with_field_texts(records).select("partition", "offset", "origin_text", "destination_text")


def payload_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record mapped to its route string, or to ``invalid``."""
    records = topic_records(spark, data_dir).select(
        "partition", "offset", F.col("key").cast("string").alias("key"), "value"
    )
    return ev.extract_route(records).select("partition", "offset", "key", "route")


def invalid_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that cannot give a route, written apart with their reason."""
    out = run_folder(spark, "invalid-payloads")
    records = topic_records(spark, data_dir).select("partition", "offset", "key", "value")
    sink_parquet(quality.invalid_payloads(records), out)
    return spark.read.parquet(out).select("partition", "offset", "key", "value", "reason")


def typed_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live payloads as typed events with parsed departures and the delay in minutes."""
    records = topic_records(spark, data_dir).select("partition", "offset", "value")
    return ev.typed_events(ev.topic_events(records)).select("partition", "offset", *EVENT_FIELDS, "delay_min")


def live_windowed_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live flights per route in 5-minute windows of scheduled departure, over the whole topic."""
    records = topic_records(spark, data_dir).select("value")
    events = ev.topic_events(records, ("origin", "destination", "scheduled_departure"))
    typed = events.withColumn("scheduled_departure", ev.parse_instant(F.col("scheduled_departure")))
    return views.windowed_route_counts(typed)


def redelivered_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that repeat an earlier record's key and value: producer retries."""
    return quality.redelivered_records(topic_records(spark, data_dir))


def stream_counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes counted by the fixed-schema counter next to the validating counter's counts."""
    records = topic_records(spark, data_dir).select("value")
    return quality.reconcile_counters(records)


# ---------------------------------------------------------------------------
# DuckDB statements of what the topic jobs return, over the raw tables
# ---------------------------------------------------------------------------


TOPIC_RECORDS_AS_TEXT_SQL = 'SELECT "partition", "offset", decode(key) AS key, decode(value) AS value FROM topic_records'
DECODE_TOPIC_EVENTS_SQL = TOPIC_CTE + """
SELECT "partition", "offset", flight_id, airline, origin, destination, scheduled_departure, actual_departure, status, aircraft
FROM records
"""
TYPED_LIVE_EVENTS_SQL = TOPIC_CTE + """
SELECT "partition", "offset", flight_id, airline, origin, destination, scheduled_departure, actual_departure, status,
  aircraft, delay_min
FROM events
"""
PAYLOAD_FIELD_TEXTS_SQL = VALIDATED_CTE + 'SELECT "partition", "offset", origin_text, destination_text FROM texts'
PAYLOAD_ROUTES_SQL = VALIDATED_CTE + 'SELECT "partition", "offset", key, route FROM routed'
INVALID_PAYLOAD_QUARANTINE_SQL = VALIDATED_CTE + """
SELECT "partition", "offset", key, v AS value,
  CASE WHEN v IS NULL THEN 'null_value' WHEN j IS NULL THEN 'not_json' ELSE 'missing_field' END AS reason
FROM routed WHERE route = 'invalid'
"""
LIVE_WINDOWED_ROUTE_COUNTS_SQL = TOPIC_CTE + """
SELECT to_timestamp(epoch_us(scheduled_departure) // 300000000 * 300) AS window_start,
  to_timestamp(epoch_us(scheduled_departure) // 300000000 * 300 + 300) AS window_end,
  origin, destination, count(*) AS flight_count
FROM events WHERE scheduled_departure IS NOT NULL GROUP BY ALL
"""
STREAM_COUNTER_RECONCILIATION_SQL = VALIDATED_CTE + """
, fixed AS (
  SELECT json_extract_string(j, '$.origin') || '-' || json_extract_string(j, '$.destination') AS route FROM objects
), tagged AS (
  SELECT route, 1 AS f, 0 AS v FROM fixed WHERE route IS NOT NULL
  UNION ALL
  SELECT route, 0, 1 FROM routed WHERE route <> 'invalid'
)
SELECT route, sum(f)::BIGINT AS spark_count, sum(v)::BIGINT AS validated_count, (sum(f) - sum(v))::BIGINT AS difference
FROM tagged GROUP BY route
"""
REDELIVERED_TOPIC_RECORDS_SQL = """
SELECT "partition", "offset", key, first_offset FROM (
  SELECT "partition", "offset", decode(key) AS key,
    min("offset") OVER (PARTITION BY "partition", key, value) AS first_offset
  FROM topic_records
) WHERE "offset" > first_offset
"""
FEED_HEALTH_BY_HOUR_SQL = VALIDATED_CTE.replace('SELECT "partition"', 'SELECT topic, "partition"', 1) + """
, placed AS (
  SELECT *, max("timestamp") OVER earlier AS latest, max("offset") OVER earlier AS previous FROM routed
  WINDOW earlier AS (PARTITION BY topic, "partition" ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), lagged AS (
  SELECT *, greatest(coalesce(epoch_us(latest) - epoch_us("timestamp"), 0), 0) AS lag FROM placed
)
SELECT topic, "partition", date_trunc('hour', "timestamp") AS hour, count(*) AS records,
  count(*) FILTER (origin_text IS NULL OR destination_text IS NULL) AS invalid_records,
  count(*) FILTER (lag > 0) AS late_records, max(lag) / 1000000 AS max_lag_s,
  sum(coalesce("offset" - previous - 1, 0))::BIGINT AS missing_offsets
FROM lagged GROUP BY ALL
"""
