"""Decoding flight events from lines and topic payloads, and typing them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.json import (
    parse_document,
    infer_object_schema,
    is_json_object,
    json_field_text,
    parse_event_json,
)
from contrail.functions.routes import route_key
from contrail.functions.times import delay_minutes, parse_instant
from contrail.schema import EVENT_FIELDS

INVALID_ROUTE = "invalid"
CORRUPT_COLUMN = "corrupt_record"

# Blank lines (empty or white space only) hold no record.
BLANK_LINE_PATTERN = r"^\s*$"


def non_blank_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Drop empty and white-space-only lines; each remaining line is one record."""
    return lines.where(~F.col(text_col).rlike(BLANK_LINE_PATTERN))


def events_from_json(
    df: DataFrame, json_col: str, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Parse a JSON text column into event columns with the fixed schema.

    Text that is no JSON object keeps its row, with every field null.
    """
    return parse_event_json(df, json_col, fields)


def history_records(
    lines: DataFrame, fields: Sequence[str] = EVENT_FIELDS, skip_blank: bool = True
) -> DataFrame:
    """One record per non-blank history line, with event fields as exact text.

    Repeated lines stay: a flight id is no identity, and each line counts.
    With ``skip_blank=False`` every line is a record, blank ones with null fields.
    """
    return events_from_json(non_blank_lines(lines) if skip_blank else lines, "value", fields)


def topic_events(records: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """One event per topic record, decoded with the fixed schema; bad payloads keep their row."""
    return events_from_json(records.withColumn("value", F.col("value").cast("string")), "value", fields)


def scan_json_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Read a column of JSON Lines with a schema inferred from every object.

    Event fields come first in their usual order, then any other fields found,
    then ``corrupt_record`` holding the full text of lines that are not objects.
    Names that differ only in case share one column, as text.
    """
    records = non_blank_lines(lines, text_col)
    inferred = infer_object_schema(records, text_col)
    names = [f.name for f in inferred.fields if f.name != CORRUPT_COLUMN]
    ordered = [n for n in EVENT_FIELDS if n in names] + sorted(n for n in names if n not in EVENT_FIELDS)
    spellings = Counter(n.lower() for n in names)
    nested = {f.name: f.dataType for f in inferred.fields if f.dataType.typeName() == "struct" and spellings[f.name.lower()] == 1}
    return parse_event_json(records, text_col, ordered, corrupt_column=CORRUPT_COLUMN, nested=nested)


def parse_departures(events: DataFrame) -> DataFrame:
    """Parse both departure texts in place; text that is not RFC 3339 gives null."""
    return events.withColumn(
        "scheduled_departure", parse_instant(F.col("scheduled_departure"))
    ).withColumn("actual_departure", parse_instant(F.col("actual_departure")))


def with_delay_minutes(events: DataFrame) -> DataFrame:
    """Add ``delay_min``: actual minus scheduled departure in signed minutes."""
    return events.withColumn(
        "delay_min", delay_minutes(F.col("actual_departure"), F.col("scheduled_departure"))
    )


def typed_events(events: DataFrame) -> DataFrame:
    """Events with parsed departure instants and their delay in minutes."""
    return with_delay_minutes(parse_departures(events))


def filter_cancelled(events: DataFrame, status: str = "cancelled") -> DataFrame:
    """Keep records whose status matches exactly; case, spaces and nulls do not match."""
    return events.where(F.col("status") == F.lit(status))


def payload_doc(value: Column) -> Column:
    """A topic value parsed without a schema, as a variant; null when it is not JSON."""
    return parse_document(value.cast("string"))


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns computed in one pass over each row.

    The new columns come out of a one-row generator, so a later filter on
    them is evaluated above the pass instead of being pushed below it, which
    would repeat an expensive parse once per reference.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select(*[F.col(c) for c in df.columns], F.inline(F.array(F.struct(*fields))))


def with_field_texts(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``origin_text`` and ``destination_text`` read from each payload without a schema."""
    doc, text = "__doc", F.col(value_col).cast("string")
    return (
        records.withColumn(doc, payload_doc(F.col(value_col)))
        .withColumn("origin_text", json_field_text(F.col(doc), "origin", text))
        .withColumn("destination_text", json_field_text(F.col(doc), "destination", text))
        .withColumn("__is_object", is_json_object(F.col(doc)))
        .drop(doc)
    )


def extract_route(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Map each record to its route string, or to ``invalid`` when the payload gives none.

    A payload is invalid when it is null, not a JSON object, or lacks origin or
    destination. A JSON null counts as the word ``null`` and an object or array
    as the empty string, so such records still have a route.
    """
    texts = with_field_texts(records, value_col)
    route = F.coalesce(route_key(F.col("origin_text"), F.col("destination_text")), F.lit(INVALID_ROUTE))
    return with_columns_once(texts, {"route": route}).drop("origin_text", "destination_text", "__is_object")


def invalid_reason(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason`` for records that cannot give a route, null for valid ones.

    ``null_value`` for a null payload, ``not_json`` for text that is not one JSON
    object, ``missing_field`` for an object without origin or destination.
    """
    texts = with_field_texts(records, value_col)
    reason = (
        F.when(F.col(value_col).isNull(), F.lit("null_value"))
        .when(~F.col("__is_object"), F.lit("not_json"))
        .when(F.col("origin_text").isNull() | F.col("destination_text").isNull(), F.lit("missing_field"))
    )
    return with_columns_once(texts, {"reason": reason}).drop("origin_text", "destination_text", "__is_object")


def drop_invalid_routes(routed: DataFrame) -> DataFrame:
    """Drop the records that :func:`extract_route` marked invalid."""
    return routed.where(F.col("route") != F.lit(INVALID_ROUTE))
