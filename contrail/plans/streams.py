"""Speed-layer jobs run over the whole event topic until caught up.

Each plan streams the topic from its earliest record with an ``availableNow``
trigger, into sinks under a new run folder, and returns what the sinks hold.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import events as ev
from contrail.operators import serving, views
from contrail.plans import DEFAULT_CUTOVER
from contrail.plans.history import avg_delay_by_airline, batch_views_job, read_view_folders
from contrail.plans.live import event_topic
from contrail.plans.sql import HISTORY_CTE, TOPIC_CTE, VALIDATED_CTE, batch_views_sql
from contrail.session import run_folder
from contrail.sinks.files import sink_parquet
from contrail.sources.topics import TopicFolder, offsets_at, stream_topic_from
from contrail.streaming.archive import (
    read_offset_archive,
    read_raw_archive,
    start_offset_archive,
    start_raw_archive,
    write_offset_archive,
)
from contrail.streaming.changelog import read_changelog, read_state_snapshot, run_to_end, start_changelog
from contrail.streaming.counters import few_state_partitions, stream_route_counts
from contrail.streaming.jobs import live_delay_job, status_board, status_board_job, validated_route_count_job
from contrail.streaming.windowed import stream_windowed_route_counts

CATCH_UP = {"availableNow": True}


def validated_route_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-route totals of the validating counter, with the line of each route's last update."""
    base = run_folder(spark, "validated-counts")
    run_to_end(validated_route_count_job(spark, event_topic(data_dir), f"{base}/checkpoint", f"{base}/changelog", trigger=CATCH_UP))
    log = read_changelog(spark, f"{base}/changelog", "route string, flight_count bigint, line string")
    return log.groupBy("route").agg(
        F.max_by(F.struct("flight_count", "line"), "batch_id").alias("last")
    ).select("route", "last.flight_count", "last.line")


def validated_route_counts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validating counter publishing changed totals keyed by route; returns each route's last message."""
    base = run_folder(spark, "validated-topic")
    topic = TopicFolder(f"{base}/counts", "flight-route-counts")
    run_to_end(validated_route_count_job(spark, event_topic(data_dir), f"{base}/checkpoint", topic=topic, trigger=CATCH_UP))
    messages = topic.read(spark).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "offset"
    )
    last = messages.groupBy("key").agg(F.max_by("value", "offset").alias("value"))
    parsed = last.withColumn("doc", F.from_json("value", "route string, flight_count bigint"))
    return parsed.select(F.col("doc.route").alias("route"), F.col("doc.flight_count").alias("flight_count"), "key", "value")


def route_count_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route counter's totals read back from its stored state after consuming the topic."""
    base = run_folder(spark, "state-snapshot")
    checkpoint = f"{base}/checkpoint"
    records = event_topic(data_dir).read_stream(spark, "earliest", checkpoint)
    with few_state_partitions(spark):
        query = start_changelog(stream_route_counts(records), f"{base}/changelog", checkpoint, CATCH_UP)
    run_to_end(query)
    return read_state_snapshot(spark, checkpoint).select("origin", "destination", "flight_count")


def flight_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The departures board after a stream has consumed the event topic."""
    base = run_folder(spark, "status-board")
    run_to_end(status_board_job(spark, event_topic(data_dir), f"{base}/checkpoint", f"{base}/table", CATCH_UP))
    return status_board(spark, f"{base}/table")


def live_delay_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live departure's delay beside its airline's average delay in the batch view."""
    base = run_folder(spark, "live-delays")
    # Stored, so that micro-batches don't work the averages out anew.
    sink_parquet(avg_delay_by_airline(spark, data_dir), f"{base}/usual")
    usual = spark.read.parquet(f"{base}/usual")
    run_to_end(live_delay_job(spark, event_topic(data_dir), usual, f"{base}/delays", f"{base}/checkpoint", CATCH_UP))
    schema = "partition int, offset bigint, flight_id string, airline string, delay_min double, usual_delay_min double"
    return spark.read.schema(schema).parquet(f"{base}/delays")


def raw_archive(spark: SparkSession, data_dir: str) -> str:
    """Archive every event payload as text; returns the archive folder."""
    base = run_folder(spark, "raw-archive")
    records = event_topic(data_dir).read_stream(spark, "earliest", f"{base}/checkpoint")
    run_to_end(start_raw_archive(records, f"{base}/archive", f"{base}/checkpoint", CATCH_UP))
    return f"{base}/archive"


def topic_file_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw text archive of every non-null payload, read back."""
    return read_raw_archive(spark, raw_archive(spark, data_dir)).select("value")


def topic_archive_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columnar archive of every record with partition, offset and time."""
    base = run_folder(spark, "offset-archive")
    records = event_topic(data_dir).read_stream(spark, "earliest", f"{base}/checkpoint")
    run_to_end(start_offset_archive(records, f"{base}/archive", f"{base}/checkpoint", CATCH_UP))
    return read_offset_archive(spark, f"{base}/archive")


def windowed_route_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live flights per route in 5-minute windows with a 3-hour watermark; the latest count per window."""
    base = run_folder(spark, "windowed-stream")
    checkpoint = f"{base}/checkpoint"
    records = event_topic(data_dir).read_stream(spark, "earliest", checkpoint)
    run_to_end(start_changelog(stream_windowed_route_counts(records), f"{base}/changelog", checkpoint, CATCH_UP))
    log = read_changelog(
        spark,
        f"{base}/changelog",
        "window_start timestamp, window_end timestamp, origin string, destination string, flight_count bigint",
    )
    return serving.latest_from_changelog(log, ["window_start", "window_end", "origin", "destination"])


def archive_batch_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three batch views recomputed over the raw archive of live payloads."""
    archive = raw_archive(spark, data_dir)
    output = run_folder(spark, "archive-views")
    batch_views_job(spark, read_raw_archive(spark, archive), "files", output)
    return read_view_folders(spark, output)


def full_cycle_route_counts(spark: SparkSession, data_dir: str, cutover: datetime = DEFAULT_CUTOVER) -> DataFrame:
    """Both layers over one topic: an archive up to the cutover, recounted, and a stream from there on.

    The cutover becomes one offset for each topic partition. The batch layer has
    all records before it and the stream begins at it, so no record is counted
    twice or left out, whatever its time.
    """
    base, topic = run_folder(spark, "full-cycle"), event_topic(data_dir)
    cut = offsets_at(topic.read(spark), cutover)
    write_offset_archive(topic.read(spark, before=cut), f"{base}/archive")
    archived = read_offset_archive(spark, f"{base}/archive").select("value")
    batch = views.route_counts(ev.events_from_json(archived, "value", ("origin", "destination")))
    live = stream_route_counts(stream_topic_from(spark, topic, cut, f"{base}/checkpoint"))
    with few_state_partitions(spark):
        query = start_changelog(live, f"{base}/changelog", f"{base}/checkpoint", CATCH_UP)
    run_to_end(query)
    log = read_changelog(spark, f"{base}/changelog", "origin string, destination string, flight_count bigint")
    merged = serving.add_batch_and_live(batch, serving.latest_from_changelog(log, ["origin", "destination"]))
    sink_parquet(merged, f"{base}/serving")
    return spark.read.schema(merged.schema).parquet(f"{base}/serving")


# ---------------------------------------------------------------------------
# DuckDB statements of the final state of each stream, over the raw tables
# ---------------------------------------------------------------------------


VALIDATED_ROUTE_COUNTS_SQL = VALIDATED_CTE + """
SELECT route, count(*) AS flight_count, 'Route: ' || route || ' | Flights: ' || count(*) AS line
FROM routed WHERE route <> 'invalid' GROUP BY route
"""
VALIDATED_ROUTE_COUNT_MESSAGES_SQL = VALIDATED_CTE + """
SELECT route, count(*) AS flight_count, route AS key,
  to_json(struct_pack(route := route, flight_count := count(*)))::VARCHAR AS value
FROM routed WHERE route <> 'invalid' GROUP BY route
"""
TOPIC_ROUTE_COUNTS_SQL = TOPIC_CTE + (
    "SELECT origin, destination, count(*) AS flight_count FROM records GROUP BY origin, destination"
)
TOPIC_FILE_ARCHIVE_SQL = "SELECT decode(value) AS value FROM topic_records WHERE value IS NOT NULL"
TOPIC_ARCHIVE_WITH_OFFSETS_SQL = (
    'SELECT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value FROM topic_records'
)
WINDOWED_ROUTE_COUNTS_STREAM_SQL = TOPIC_CTE + """
SELECT to_timestamp(epoch_us(scheduled_departure) // 300000000 * 300) AS window_start,
  to_timestamp(epoch_us(scheduled_departure) // 300000000 * 300 + 300) AS window_end,
  origin, destination, count(*) AS flight_count
FROM events WHERE scheduled_departure IS NOT NULL GROUP BY ALL
"""
ARCHIVE_BATCH_VIEWS_SQL = (
    TOPIC_CTE
    + r", archived AS (SELECT * FROM events WHERE NOT regexp_full_match(v, '\s*'))"
    + batch_views_sql("archived")
)
FULL_CYCLE_ROUTE_COUNTS_SQL = TOPIC_CTE + """
, cuts AS (
  SELECT "partition", min("offset") FILTER ("timestamp" >= TIMESTAMPTZ '2026-03-16 00:00:00+00') AS cut
  FROM topic_records GROUP BY ALL
)
SELECT origin, destination, count(*) FILTER (cut IS NULL OR "offset" < cut) AS batch_count,
  count(*) FILTER ("offset" >= cut) AS live_count, count(*) AS flight_count
FROM records JOIN cuts USING ("partition") GROUP BY ALL
"""
FLIGHT_STATUS_BOARD_SQL = TOPIC_CTE + """
SELECT flight_id, airline, origin, destination, scheduled_departure, actual_departure, status, "timestamp" AS updated_at
FROM events WHERE flight_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""
LIVE_DELAY_AGAINST_HISTORY_SQL = (
    TOPIC_CTE
    + ", usual AS ("
    + HISTORY_CTE
    + """
SELECT airline, sum(delay_s) / count(delay_s) / 60 AS usual_delay_min FROM events GROUP BY airline)
SELECT e."partition", e."offset", e.flight_id, e.airline, e.delay_min, u.usual_delay_min
FROM events e LEFT JOIN usual u ON e.airline IS NOT DISTINCT FROM u.airline WHERE e.delay_min IS NOT NULL
"""
)
