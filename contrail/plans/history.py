"""Batch-layer jobs over the history lines: records, audits and the three views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.files import file_names
from contrail.functions.json import event_to_json
from contrail.functions.times import format_rfc3339
from contrail.operators import events as ev
from contrail.operators import quality, serving, views
from contrail.plans import table_path
from contrail.plans.sql import HISTORY_CTE, batch_views_sql, bulk_lookup
from contrail.schema import EVENT_FIELDS, EVENTS_TOPIC
from contrail.session import ensure_checkpoint_dir, run_folder
from contrail.sinks.files import sink_catalog_table, sink_json_overwrite, sink_parquet, sink_text_shards
from contrail.sinks.topics import publish
from contrail.sources.history import read_line_table
from contrail.sources.topics import TopicFolder

TYPED_COLUMNS = list(EVENT_FIELDS) + ["delay_min"]

# The event fields the three batch views read.
VIEW_INPUT_FIELDS = ("airline", "origin", "destination", "scheduled_departure", "actual_departure", "status")

# Folder and table names of the three batch views.
VIEW_FOLDERS = {"avg_delay": "avg_delay", "routes": "routes", "cancelled": "cancelled"}
VIEW_TABLES = {
    "avg_delay": "flight_analytics.avg_delay",
    "routes": "flight_analytics.route_counts",
    "cancelled": "flight_analytics.cancelled_flights",
}
VIEW_SCHEMAS = {
    "avg_delay": "airline string, avg_delay_min double",
    "routes": "origin string, destination string, flight_count bigint",
    "cancelled": "airline string, cancelled_flights bigint",
}


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, "history_lines"))


def typed_history(spark: SparkSession, data_dir: str, fields=EVENT_FIELDS) -> DataFrame:
    """Typed flight events of every non-blank history line, parsing only ``fields``."""
    return ev.typed_events(ev.history_records(history_lines(spark, data_dir), fields))


def scan_history_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """History records with a schema inferred from every line; bad lines kept with their text."""
    return ev.scan_json_lines(history_lines(spark, data_dir).select("value"))


def typed_history_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history events: parsed departures and the signed delay in minutes."""
    return typed_history(spark, data_dir).select(*TYPED_COLUMNS)


def avg_delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay in minutes per airline over all history records."""
    fields = ("airline", "scheduled_departure", "actual_departure")
    return views.avg_delay_by_airline(typed_history(spark, data_dir, fields))


def history_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History records per directed route."""
    records = ev.history_records(history_lines(spark, data_dir), ("origin", "destination"))
    return views.route_counts(records)


def delay_percentiles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typical and the bad departure delays of every route in the history."""
    fields = ("origin", "destination", "scheduled_departure", "actual_departure")
    return views.delay_percentiles_by_route(typed_history(spark, data_dir, fields))


def cancelled_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled history records per airline."""
    records = ev.history_records(history_lines(spark, data_dir), ("airline", "status"))
    return views.cancelled_by_airline(records)


def cancelled_history_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the cancelled typed history events, the input of cancellation reports."""
    return ev.filter_cancelled(typed_history(spark, data_dir)).select(*TYPED_COLUMNS)


def windowed_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History flights per route in 5-minute tumbling windows of scheduled departure."""
    records = ev.history_records(history_lines(spark, data_dir), ("origin", "destination", "scheduled_departure"))
    typed = records.withColumn("scheduled_departure", ev.parse_instant(F.col("scheduled_departure")))
    return views.windowed_route_counts(typed)


def corrupt_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines that are not JSON objects, written to a quarantine apart from the views' input."""
    out = run_folder(spark, "corrupt-history-lines")
    sink_parquet(quality.corrupt_lines(history_lines(spark, data_dir)), out)
    return spark.read.parquet(out).select("file", "line_no", "value")


def unparsed_departure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure-time strings in history objects that cannot be read as instants."""
    return quality.unparsed_departure_times(history_lines(spark, data_dir)).select(
        "file", "line_no", "field", "text"
    )


def repeated_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines repeating the text of an earlier line, with the first copy's location."""
    return quality.repeated_lines(history_lines(spark, data_dir))


def history_route_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table: history flights per route string."""
    records = ev.history_records(history_lines(spark, data_dir), ("origin", "destination"))
    return serving.route_key_counts(records)


# ---------------------------------------------------------------------------
# The batch-views job
# ---------------------------------------------------------------------------


def compute_batch_views(events: DataFrame) -> DataFrame:
    """The three views of typed events, materialised once.

    One parse and one shuffle feed all views; the small result (one row per
    airline and per route) is checkpointed to the shared checkpoint folder, so
    writing three outputs does not re-read the input and survives the loss of
    an executor.
    """
    ensure_checkpoint_dir(events.sparkSession)
    return views.batch_views(events).checkpoint(eager=True)


# Sums of one file. A file's row without a kind of group tells that it was counted.
FILE_SUMS_SCHEMA = (
    "file string, changed timestamp, size bigint, by_route int, airline string, origin string, destination string,"
    " delay_seconds bigint, delays bigint, flights bigint, cancelled bigint"
)


def incremental_batch_views_job(spark: SparkSession, landing: str, sums: str, output: str) -> int:
    """Bring the three view folders under ``output`` up to date with the JSON Lines files in ``landing``.

    Folder ``sums`` keeps partial sums of every file, under its path, size and time
    of change. Only files that are new there are read; the views are the sum over
    the files that lie in ``landing`` now, so a replaced or removed file leaves
    them. A run without changes, or again after a failure, changes nothing.
    Returns how many files were read. One job at a time may run on ``sums``.
    """
    stamp = ["file", "changed", "size"]
    identity = [
        F.col(f"_metadata.{field}").alias(name)
        for field, name in (("file_path", "file"), ("file_modification_time", "changed"), ("file_size", "size"))
    ]
    landed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing).select("path", *identity)
    if file_names(spark, sums):
        counted = spark.read.schema(FILE_SUMS_SCHEMA).parquet(sums)
        new = landed.join(counted.where("by_route IS NULL"), stamp, "left_anti")
    else:
        new = landed
    paths = [r["path"] for r in new.select("path").collect()]  # as many as Spark's own reader lists
    if paths:
        lines = spark.read.text(paths).select(*identity, "value")
        events = ev.typed_events(ev.history_records(lines, VIEW_INPUT_FIELDS))
        read = new.where(F.col("path").isin(paths)).select(*stamp)
        views.view_sums(events, within=stamp).unionByName(read, allowMissingColumns=True).write.mode("append").parquet(sums)
    current = spark.read.schema(FILE_SUMS_SCHEMA).parquet(sums).join(landed.select(*stamp), stamp, "left_semi")
    ensure_checkpoint_dir(spark)
    stacked = views.views_of_sums(views.added_view_sums(current.where("by_route IS NOT NULL"))).checkpoint(eager=True)
    for view, folder in VIEW_FOLDERS.items():
        sink_json_overwrite(_view_rows(stacked, view), f"{output.rstrip('/')}/{folder}")
    return len(paths)


def _view_rows(stacked: DataFrame, view: str) -> DataFrame:
    cols = [c.split()[0] for c in VIEW_SCHEMAS[view].split(", ")]
    return stacked.where(F.col("view") == view).select(*cols)


def batch_views_job(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    output: str | None = None,
    table_format: str = "delta",
    database_location: str | None = None,
    skip_blank: bool = True,
) -> dict[str, DataFrame]:
    """Recompute the three batch views and replace their outputs.

    ``target="files"`` replaces the JSON Lines folders ``avg_delay``,
    ``routes`` and ``cancelled`` under ``output``; ``target="tables"``
    replaces the managed tables of database ``flight_analytics`` in
    ``table_format`` (a database created here is placed at
    ``database_location`` when given). Blank lines hold no record unless
    ``skip_blank`` is false. Returns the views as written.
    """
    records = ev.history_records(lines, VIEW_INPUT_FIELDS, skip_blank=skip_blank)
    stacked = compute_batch_views(ev.typed_events(records))
    written = {}
    for view in VIEW_SCHEMAS:
        rows = _view_rows(stacked, view)
        if target == "files":
            sink_json_overwrite(rows, f"{output.rstrip('/')}/{VIEW_FOLDERS[view]}")
        elif target == "tables":
            sink_catalog_table(rows, VIEW_TABLES[view], table_format, database_location)
        else:
            raise ValueError(f"unknown target {target!r}; use 'files' or 'tables'")
        written[view] = rows
    return written


def read_view_folders(spark: SparkSession, output: str) -> DataFrame:
    """Read the three view folders back into one tagged table."""
    parts = {
        view: spark.read.schema(VIEW_SCHEMAS[view]).json(f"{output.rstrip('/')}/{folder}")
        for view, folder in VIEW_FOLDERS.items()
    }
    return views.stack_views(parts)


def read_view_tables(spark: SparkSession) -> DataFrame:
    """Read the three view tables back into one tagged table."""
    return views.stack_views({view: spark.table(table) for view, table in VIEW_TABLES.items()})


def batch_views_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace three JSON Lines view folders from the history, then read them back."""
    output = run_folder(spark, "batch-views")
    batch_views_job(spark, history_lines(spark, data_dir), "files", output)
    return read_view_folders(spark, output)


def batch_views_to_tables(spark: SparkSession, data_dir: str, table_format: str = "parquet") -> DataFrame:
    """Replace the three view tables of ``flight_analytics`` from the history, then read them back.

    The job's own default format is Delta; this entry point takes Parquet so
    that it runs on a session without the Delta package. If the database does
    not exist yet it is created in a new folder under the checkpoint root.
    """
    location = run_folder(spark, "flight-analytics-db")
    batch_views_job(
        spark, history_lines(spark, data_dir), "tables", table_format=table_format, database_location=location
    )
    return read_view_tables(spark)


# ---------------------------------------------------------------------------
# Republishing and exporting history events
# ---------------------------------------------------------------------------


def canonical_event_json(events: DataFrame) -> DataFrame:
    """``key`` (the flight id) and ``value``: compact event JSON with explicit nulls.

    Departures are re-rendered in UTC with six fraction digits; fields beyond
    the eight event fields are dropped.
    """
    typed = ev.parse_departures(events)
    event = F.struct(
        *[
            format_rfc3339(F.col(n)).alias(n) if n in ("scheduled_departure", "actual_departure") else F.col(n)
            for n in EVENT_FIELDS
        ]
    )
    return typed.select(F.col("flight_id").alias("key"), event_to_json(event).alias("value"))


def history_objects(lines: DataFrame) -> DataFrame:
    """History records of lines that are JSON objects; other lines are left out."""
    flag = "__corrupt"
    parsed = ev.parse_event_json(ev.non_blank_lines(lines), "value", EVENT_FIELDS, corrupt_column=flag)
    return parsed.where(F.col(flag).isNull()).drop(flag)


def history_to_topic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish history records to the event topic keyed by flight id; returns what was published."""
    topic = TopicFolder(run_folder(spark, "events-topic"), EVENTS_TOPIC)
    publish(canonical_event_json(history_objects(history_lines(spark, data_dir))), topic)
    return topic.read(spark).select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def export_history_json_shards(spark: SparkSession, data_dir: str, rows_per_file: int = 500) -> DataFrame:
    """Write history events as JSON Lines files of at most ``rows_per_file`` lines; returns the lines."""
    out = run_folder(spark, "history-shards")
    messages = canonical_event_json(history_objects(history_lines(spark, data_dir)))
    sink_text_shards(messages, out, rows_per_file)
    return spark.read.text(out)


def route_count_lookup(spark: SparkSession, data_dir: str, origin: str = "QAR", destination: str = "VEL") -> DataFrame:
    """One route lookup answered from the batch route counts."""
    records = ev.history_records(history_lines(spark, data_dir), ("origin", "destination"))
    return serving.lookup_route_count(views.route_counts(records), origin, destination)


def history_route_view(spark: SparkSession, data_dir: str) -> DataFrame:
    records = ev.history_records(history_lines(spark, data_dir), ("origin", "destination"))
    return views.route_counts(records)


def route_count_lookup_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged route request answered from the batch route counts."""
    requests = spark.read.parquet(table_path(data_dir, "route_requests"))
    return serving.lookup_route_counts_bulk(history_route_view(spark, data_dir), requests)


# ---------------------------------------------------------------------------
# DuckDB statements of what the history jobs return, over the raw tables
# ---------------------------------------------------------------------------


_TYPED_SELECT = (
    "SELECT flight_id, airline, origin, destination, scheduled_departure, actual_departure, status, aircraft, delay_min"
)
TYPED_HISTORY_EVENTS_SQL = HISTORY_CTE + _TYPED_SELECT + " FROM events"
CANCELLED_HISTORY_EVENTS_SQL = HISTORY_CTE + _TYPED_SELECT + " FROM events WHERE status = 'cancelled'"
AVG_DELAY_BY_AIRLINE_SQL = HISTORY_CTE + (
    "SELECT airline, sum(delay_s) / count(delay_s) / 60 AS avg_delay_min FROM events GROUP BY airline"
)
DELAY_PERCENTILES_BY_ROUTE_SQL = HISTORY_CTE + """
, ranked AS (
  SELECT origin, destination, delay_s, cume_dist() OVER (PARTITION BY origin, destination ORDER BY delay_s) AS share
  FROM events WHERE delay_s IS NOT NULL
)
SELECT origin, destination, count(*) AS delays, min(delay_s) FILTER (share >= 0.5) / 60 AS median_min,
  min(delay_s) FILTER (share >= 0.9) / 60 AS p90_min, min(delay_s) FILTER (share >= 0.99) / 60 AS p99_min
FROM ranked GROUP BY ALL
"""
HISTORY_ROUTE_COUNTS_SQL = HISTORY_CTE + (
    "SELECT origin, destination, count(*) AS flight_count FROM events GROUP BY origin, destination"
)
CANCELLED_BY_AIRLINE_SQL = HISTORY_CTE + (
    "SELECT airline, count(*) AS cancelled_flights FROM events WHERE status = 'cancelled' GROUP BY airline"
)
CORRUPT_HISTORY_LINES_SQL = HISTORY_CTE + "SELECT file, line_no, value FROM records WHERE NOT is_object"
UNPARSED_DEPARTURE_TIMES_SQL = HISTORY_CTE + """
, fields AS (
  SELECT file, line_no, 'scheduled_departure' AS field, j, '$.scheduled_departure' AS p FROM objects WHERE j IS NOT NULL
  UNION ALL
  SELECT file, line_no, 'actual_departure', j, '$.actual_departure' FROM objects WHERE j IS NOT NULL
), texts AS (
  SELECT file, line_no, field, CASE WHEN json_type(j, p) = 'VARCHAR' THEN json_extract_string(j, p) END AS text FROM fields
)
SELECT file, line_no, field, text FROM texts
WHERE text IS NOT NULL AND (NOT regexp_full_match(text, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
  OR TRY_CAST(regexp_replace(text, '(\\.\\d{6})\\d+', '\\1') AS TIMESTAMPTZ) IS NULL)
"""
WINDOWED_ROUTE_COUNTS_SQL = HISTORY_CTE + """
SELECT to_timestamp(epoch_us(scheduled_departure) // 300000000 * 300) AS window_start,
  to_timestamp(epoch_us(scheduled_departure) // 300000000 * 300 + 300) AS window_end,
  origin, destination, count(*) AS flight_count
FROM events WHERE scheduled_departure IS NOT NULL GROUP BY ALL
"""
HISTORY_ROUTE_KEY_COUNTS_SQL = HISTORY_CTE + """
SELECT origin || '-' || destination AS route, count(*) AS flight_count
FROM events WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1
"""
BATCH_VIEWS_SQL = HISTORY_CTE + batch_views_sql("events")
_BACKFILL_TIME = "strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00'"
HISTORY_EVENT_MESSAGES_SQL = HISTORY_CTE + f"""
SELECT flight_id AS key, to_json(struct_pack(
  flight_id := flight_id, airline := airline, origin := origin, destination := destination,
  scheduled_departure := {_BACKFILL_TIME.format(c='scheduled_departure')},
  actual_departure := {_BACKFILL_TIME.format(c='actual_departure')},
  status := status, aircraft := aircraft))::VARCHAR AS value
FROM events WHERE is_object
"""
ROUTE_COUNT_LOOKUP_SQL = HISTORY_CTE + """
SELECT 'QAR-VEL' AS route, count(*) AS flight_count FROM events WHERE origin = 'QAR' AND destination = 'VEL'
"""
ROUTE_COUNT_LOOKUP_BULK_SQL = bulk_lookup(
    HISTORY_CTE + ", counts AS (SELECT origin, destination, count(*) AS flight_count FROM events GROUP BY ALL)", "counts"
)
REPEATED_HISTORY_LINES_SQL = HISTORY_CTE + """
, ranked AS (
  SELECT file, line_no, value,
    first_value(file) OVER w AS first_file, first_value(line_no) OVER w AS first_line_no
  FROM lines WINDOW w AS (PARTITION BY value ORDER BY file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT file, line_no, first_file, first_line_no FROM ranked WHERE (file, line_no) <> (first_file, first_line_no)
"""
