"""Small input tables for tests."""

import datetime as dt

from contrail.schema import LINE_SCHEMA, TOPIC_RECORD_SCHEMA


def make_lines(spark, texts, file="landing/flights/test.json"):
    """A table of history lines from a list of texts, numbered from 1."""
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


BASE_TIME = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def make_records(spark, values, partitions=2, start=None, keys=None):
    """Topic records for a list of payload texts (None for a null value)."""
    start = start or BASE_TIME
    rows = []
    for i, v in enumerate(values):
        key = keys[i] if keys else f"K{i}"
        rows.append(
            (
                None if key is None else key.encode(),
                None if v is None else v.encode(),
                "flight-events",
                i % partitions,
                1000 + i,
                start + dt.timedelta(minutes=i),
                0,
            )
        )
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
