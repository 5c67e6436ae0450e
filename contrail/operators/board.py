"""The departures board: the newest known state of every flight id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators import events as ev

BOARD_COLUMNS = [
    "flight_id",
    "airline",
    "origin",
    "destination",
    "scheduled_departure",
    "actual_departure",
    "status",
    "updated_at",
]
STATE_SCHEMA = (
    "flight_id string, airline string, origin string, destination string, scheduled_departure timestamp,"
    " actual_departure timestamp, status string, updated_at timestamp, partition int, offset bigint, topic string"
)
# Of two states the one with the later record time is newer, then that with the greater place.
_ORDER = ["updated_at", "partition", "offset", "topic"]


def flight_states(records: DataFrame) -> DataFrame:
    """One state per topic record that names a flight, with the record's time and place."""
    placed = records.select("value", F.col("timestamp").alias("updated_at"), "partition", "offset", "topic")
    events = ev.parse_departures(ev.topic_events(placed, BOARD_COLUMNS[:-1]))
    return events.where(F.col("flight_id").isNotNull()).select(*BOARD_COLUMNS, *_ORDER[1:])


def newest_states(states: DataFrame) -> DataFrame:
    """The newest state of each flight id, whole: its nulls aren't filled from older ones."""
    state = F.struct(*[c for c in states.columns if c != "flight_id"])
    newest = states.groupBy("flight_id").agg(F.max_by(state, F.struct(*_ORDER)).alias("state"))
    return newest.select("flight_id", "state.*").select(*states.columns)
