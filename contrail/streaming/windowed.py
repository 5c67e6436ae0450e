"""Windowed route counts over a live stream, with a watermark on scheduled departure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.times import parse_instant
from contrail.operators import events as ev
from contrail.operators import views

# Live scheduled departures run up to about three hours ahead of the feed and
# arrive out of order, so a shorter watermark would drop most of them.
DEFAULT_WATERMARK = "3 hours"


def stream_windowed_route_counts(
    records: DataFrame, size: str = "5 minutes", watermark: str = DEFAULT_WATERMARK
) -> DataFrame:
    """Flights per route in tumbling windows of scheduled departure.

    State of a window is dropped once the watermark passes its end, so state
    stays bounded however long the stream runs.
    """
    events = ev.topic_events(records.select("value"), ("origin", "destination", "scheduled_departure"))
    typed = events.withColumn("scheduled_departure", parse_instant(F.col("scheduled_departure")))
    return views.windowed_route_counts(typed, "scheduled_departure", size, watermark)
