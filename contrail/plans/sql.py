"""Shared pieces of the DuckDB statements that state what the plans compute.

The raw tables are DuckDB views named ``history_lines``, ``topic_records``,
``route_requests`` and ``route_count_messages``. These fragments are SQL text
only; the plans themselves never run them.
"""

# RFC 3339 date-time with a T separator, up to nine fraction digits and Z or an offset.
RFC3339_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})"

EVENT_SCALARS = (
    "flight_id",
    "airline",
    "origin",
    "destination",
    "scheduled_departure",
    "actual_departure",
    "status",
)


def instant(col: str) -> str:
    """An RFC 3339 text column as TIMESTAMPTZ, fraction cut to microseconds; else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{RFC3339_RE}') "
        f"THEN TRY_CAST(regexp_replace({col}, '(\\.\\d{{6}})\\d+', '\\1') AS TIMESTAMPTZ) END"
    )


def epoch_s(col: str) -> str:
    return f"(epoch_us({col}) // 1000000)"


def text_fields(doc: str) -> str:
    """The seven scalar event fields of a JSON object column, as text."""
    return ", ".join(f"json_extract_string({doc}, '$.{f}') AS {f}" for f in EVENT_SCALARS)


def aircraft(doc: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '$.aircraft') = 'OBJECT' THEN struct_pack("
        f"model := json_extract_string({doc}, '$.aircraft.model'), "
        f"registration := json_extract_string({doc}, '$.aircraft.registration')) END AS aircraft"
    )


def object_or_null(text: str) -> str:
    return f"CASE WHEN {text} IS NOT NULL AND json_valid({text}) AND json_type({text}) = 'OBJECT' THEN {text} END"


# Non-blank history lines, each with its JSON object (or NULL) and typed fields.
HISTORY_CTE = f"""
WITH lines AS (
  SELECT file, line_no, value FROM history_lines
  WHERE value IS NOT NULL AND NOT regexp_full_match(value, '\\s*')
), objects AS (
  SELECT *, {object_or_null('value')} AS j FROM lines
), records AS (
  SELECT file, line_no, value, j IS NOT NULL AS is_object, {text_fields('j')}, {aircraft('j')} FROM objects
), typed AS (
  SELECT * EXCLUDE (scheduled_departure, actual_departure),
    {instant('scheduled_departure')} AS scheduled_departure,
    {instant('actual_departure')} AS actual_departure
  FROM records
), events AS (
  SELECT *, ({epoch_s('actual_departure')} - {epoch_s('scheduled_departure')}) / 60 AS delay_min,
    {epoch_s('actual_departure')} - {epoch_s('scheduled_departure')} AS delay_s
  FROM typed
)
"""

# Every topic record with its payload text, JSON object (or NULL) and typed fields.
TOPIC_CTE = f"""
WITH recs AS (
  SELECT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS v FROM topic_records
), objects AS (
  SELECT *, {object_or_null('v')} AS j FROM recs
), records AS (
  SELECT "partition", "offset", "timestamp", key, v, j, {text_fields('j')}, {aircraft('j')} FROM objects
), typed AS (
  SELECT * EXCLUDE (scheduled_departure, actual_departure),
    {instant('scheduled_departure')} AS scheduled_departure,
    {instant('actual_departure')} AS actual_departure
  FROM records
), events AS (
  SELECT *, ({epoch_s('actual_departure')} - {epoch_s('scheduled_departure')}) / 60 AS delay_min,
    {epoch_s('actual_departure')} - {epoch_s('scheduled_departure')} AS delay_s
  FROM typed
)
"""


def field_text(doc: str, field: str) -> str:
    """Schema-free text of a top-level field: 'null' for JSON null, '' for objects and arrays."""
    kind = f"json_type({doc}, '$.{field}')"
    return (
        f"CASE WHEN {doc} IS NULL OR {kind} IS NULL THEN NULL WHEN {kind} = 'NULL' THEN 'null' "
        f"WHEN {kind} IN ('OBJECT', 'ARRAY') THEN '' ELSE json_extract_string({doc}, '$.{field}') END"
    )


# Topic records with the validating counter's field texts and route.
VALIDATED_CTE = f"""
WITH recs AS (
  SELECT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS v FROM topic_records
), objects AS (
  SELECT *, {object_or_null('v')} AS j FROM recs
), texts AS (
  SELECT *, {field_text('j', 'origin')} AS origin_text, {field_text('j', 'destination')} AS destination_text FROM objects
), routed AS (
  SELECT *, coalesce(origin_text || '-' || destination_text, 'invalid') AS route FROM texts
)
"""

# Current all-time totals folded from the count topic.
LIVE_TOTALS_CTE = f"""
WITH m AS (
  SELECT decode(value) AS v FROM route_count_messages
), o AS (
  SELECT {object_or_null('v')} AS j FROM m
), t AS (
  SELECT
    CASE WHEN json_type(j, '$.origin') = 'VARCHAR' THEN json_extract_string(j, '$.origin') END AS origin,
    CASE WHEN json_type(j, '$.destination') = 'VARCHAR' THEN json_extract_string(j, '$.destination') END AS destination,
    CASE WHEN json_type(j, '$.flight_count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.flight_count') AS BIGINT) END
      AS flight_count
  FROM o WHERE j IS NOT NULL
), live AS (
  SELECT origin, destination, max(flight_count) AS flight_count FROM t WHERE flight_count IS NOT NULL GROUP BY ALL
)
"""


def bulk_lookup(counts_cte: str, counts: str) -> str:
    """Answer every request from a CTE named ``counts`` with origin, destination, flight_count."""
    return f"""{counts_cte}
SELECT r.request_id,
  CASE WHEN r.origin IS NULL OR r.destination IS NULL THEN NULL ELSE r.origin || '-' || r.destination END AS route,
  CASE WHEN r.origin IS NULL OR r.destination IS NULL THEN NULL ELSE coalesce(c.flight_count, 0) END AS flight_count
FROM route_requests r LEFT JOIN {counts} c ON r.origin = c.origin AND r.destination = c.destination
"""


def batch_views_sql(events: str) -> str:
    """The three views of an ``events`` relation, stacked and tagged by view."""
    return f"""
SELECT 'avg_delay' AS view, airline, NULL::VARCHAR AS origin, NULL::VARCHAR AS destination,
  sum(delay_s) / count(delay_s) / 60 AS avg_delay_min, NULL::BIGINT AS flight_count, NULL::BIGINT AS cancelled_flights
FROM {events} GROUP BY airline
UNION ALL
SELECT 'routes', NULL, origin, destination, NULL, count(*), NULL FROM {events} GROUP BY origin, destination
UNION ALL
SELECT 'cancelled', airline, NULL, NULL, NULL, NULL, count(*) FROM {events} WHERE status = 'cancelled' GROUP BY airline
"""
