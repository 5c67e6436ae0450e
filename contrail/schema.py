"""Schemas of flight events and of the topic records that carry them."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight fields of a flight event, in their canonical order.
EVENT_FIELDS = (
    "flight_id",
    "airline",
    "origin",
    "destination",
    "scheduled_departure",
    "actual_departure",
    "status",
    "aircraft",
)

# Scalar event fields; every one is text on the wire.
SCALAR_EVENT_FIELDS = EVENT_FIELDS[:-1]

AIRCRAFT_SCHEMA = StructType(
    [StructField("model", StringType()), StructField("registration", StringType())]
)

# Columns of one record of a topic, as Spark's Kafka source delivers it.
TOPIC_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# A table of text lines: the file it came from, its 1-based number and its text.
LINE_SCHEMA = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)

# Default topic names of the flight system.
EVENTS_TOPIC = "flight-events"
ROUTE_COUNTS_TOPIC = "flight-route-counts"
