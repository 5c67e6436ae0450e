"""The two all-time route counters, with their different bad-record policies."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import events as ev
from contrail.operators import views

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PARTITIONS = 8


@contextmanager
def few_state_partitions(spark: SparkSession, most: int = STATE_PARTITIONS) -> Iterator[None]:
    """Start a route counter in this block, and its state has at most ``most`` partitions.

    Every micro-batch loads and commits each of them, however few routes it
    changed. The state is one row per route and doesn't grow with the records, so
    its partitions need not either. A counter that resumes keeps those it has.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, min(most, int(before)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def stream_route_counts(records: DataFrame) -> DataFrame:
    """All-time count per (origin, destination) with the fixed schema.

    Unreadable payloads count under (null, null); only the two route fields
    are parsed out of each payload.
    """
    return views.route_counts(ev.topic_events(records.select("value"), ("origin", "destination")))


def stream_valid_route_counts(records: DataFrame) -> DataFrame:
    """All-time count per route string of valid payloads; invalid payloads are dropped."""
    routed = ev.extract_route(records.select(F.col("value").cast("string").alias("value")))
    return views.count_by_route_key(ev.drop_invalid_routes(routed))


def count_lines(counts: DataFrame) -> DataFrame:
    """Add the printed form of each update: ``Route: DXB-ZRH | Flights: 3``."""
    return counts.withColumn("line", F.format_string("Route: %s | Flights: %d", F.col("route"), F.col("flight_count")))
