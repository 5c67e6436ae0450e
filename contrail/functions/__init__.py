"""Column expressions shared by batch and streaming plans."""

from contrail.functions.json import (
    event_to_json,
    json_field_text,
    parse_event_json,
    route_counts_to_json,
)
from contrail.functions.routes import route_key
from contrail.functions.times import (
    delay_minutes,
    epoch_seconds,
    format_rfc3339,
    parse_instant,
    utc_day,
)

__all__ = [
    "delay_minutes",
    "epoch_seconds",
    "event_to_json",
    "format_rfc3339",
    "json_field_text",
    "parse_event_json",
    "parse_instant",
    "route_counts_to_json",
    "route_key",
    "utc_day",
]
