"""Long-running speed-layer jobs, from the event topic to counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.json import route_counts_to_json
from contrail.operators import board, serving, views
from contrail.sinks.topics import publish_stream
from contrail.sources.topics import stream_topic_latest, stream_topic_replay
from contrail.streaming.changelog import start_changelog, start_console
from contrail.streaming.counters import count_lines, few_state_partitions, stream_route_counts, stream_valid_route_counts
from contrail.streaming.tables import CurrentTable


def route_count_stream_job(
    spark: SparkSession,
    source,
    sink,
    checkpoint: str,
    trigger: dict | None = None,
    key_by_route: bool = False,
) -> StreamingQuery:
    """Count flights per route from the event topic and publish changed totals.

    A first start begins at the end of the topic; offsets and counts live in
    ``checkpoint``, so a restart resumes without loss or recount. Each
    micro-batch publishes ``{"origin":..,"destination":..,"flight_count":n}``
    for the routes it changed, with no message key unless ``key_by_route``.
    Runs until stopped, or until caught up with an ``availableNow`` trigger.
    """
    counts = stream_route_counts(stream_topic_latest(spark, source, checkpoint))
    key = (
        F.concat(F.col("origin"), F.lit("-"), F.col("destination"))
        if key_by_route
        else F.lit(None).cast("string")
    )
    messages = counts.select(
        key.alias("key"),
        route_counts_to_json(F.col("origin"), F.col("destination"), F.col("flight_count")).alias("value"),
    )
    with few_state_partitions(spark):
        return publish_stream(messages, sink, checkpoint, "update", trigger)


def validated_route_count_job(
    spark: SparkSession,
    source,
    checkpoint: str,
    changelog: str | None = None,
    topic=None,
    trigger: dict | None = None,
    store_name: str | None = "route-counts",
) -> StreamingQuery:
    """Count valid events per route string from the start of the topic.

    Invalid payloads are dropped. Every changed total is emitted as a line
    ``Route: A-B | Flights: n``: to ``changelog`` (one folder per batch) when
    given, else to ``topic`` keyed by route as ``{"route":..,"flight_count":n}``,
    else to standard output. The query, and so its state store of per-route
    counts in the checkpoint, is named ``store_name``.
    """
    counts = count_lines(stream_valid_route_counts(stream_topic_replay(spark, source, checkpoint)))
    with few_state_partitions(spark):
        if changelog:
            return start_changelog(counts, changelog, checkpoint, trigger, name=store_name)
        if topic is not None:
            messages = counts.select(
                F.col("route").alias("key"),
                F.to_json(F.struct("route", "flight_count")).alias("value"),
            )
            return publish_stream(messages, topic, checkpoint, "update", trigger)
        return start_console(counts.select("line"), checkpoint, trigger)


def totals_table(path: str, buckets: int = 8) -> CurrentTable:
    """The serving table: each route's greatest published total, and when it was first published."""
    return CurrentTable(path, serving.TOTALS_SCHEMA, ("origin", "destination"), serving.latest_totals, buckets)


def serving_totals_job(spark: SparkSession, counts_topic, checkpoint: str, table: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the serving table in folder ``table`` current as count messages arrive.

    A redelivered old total changes nothing. Lookups read the table with
    :func:`serving_totals`, also while it is written.
    """
    messages = counts_topic.read_stream(spark, "earliest", checkpoint).select("value", "timestamp")
    return totals_table(table).keep_current(serving.parse_count_messages(messages), checkpoint, trigger)


def serving_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current total of every route, from the table that :func:`serving_totals_job` keeps."""
    return totals_table(table).read(spark)


def board_table(path: str, buckets: int = 8) -> CurrentTable:
    return CurrentTable(path, board.STATE_SCHEMA, ("flight_id",), board.newest_states, buckets)


def status_board_job(spark: SparkSession, source, checkpoint: str, table: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest state of every flight id in folder ``table`` as events arrive."""
    states = board.flight_states(source.read_stream(spark, "earliest", checkpoint))
    return board_table(table).keep_current(states, checkpoint, trigger)


def status_board(spark: SparkSession, table: str) -> DataFrame:
    """The board that :func:`status_board_job` keeps, one row per flight id."""
    return board_table(table).read(spark).select(*board.BOARD_COLUMNS)


def live_delay_job(
    spark: SparkSession, source, usual: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every live departure's delay, beside its airline's average in ``usual``, to Parquet files in ``path``."""
    delays = views.delays_against_usual(source.read_stream(spark, "earliest", checkpoint), usual)
    writer = delays.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
