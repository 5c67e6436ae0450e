"""Serving-layer jobs: live totals from the count topic, lookups and the merged view."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.times import utc_day
from contrail.operators import events as ev
from contrail.operators import quality, serving, views
from contrail.plans import DEFAULT_CUTOVER, table_path
from contrail.plans.history import history_route_view
from contrail.plans.live import topic_records
from contrail.plans.sql import HISTORY_CTE, LIVE_TOTALS_CTE, bulk_lookup, object_or_null, text_fields
from contrail.session import run_folder
from contrail.sinks.files import sink_parquet
from contrail.sources.topics import TopicFolder, read_topic
from contrail.streaming.changelog import run_to_end
from contrail.streaming.jobs import serving_totals, serving_totals_job, totals_table
from contrail.streaming.tables import CurrentTable, Version

END_OF_TIME = datetime(9999, 1, 1, tzinfo=timezone.utc)


def count_topic(data_dir: str) -> TopicFolder:
    return TopicFolder(table_path(data_dir, "route_count_messages"))


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "route_requests"))


def published_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the latest total on the count topic beside a recount of the event topic.

    A route whose published total differs from the recount shows the speed
    layer losing events (below zero) or counting some twice (above zero).
    """
    messages = read_topic(spark, count_topic(data_dir)).select("value")
    return quality.published_count_drift(serving.parse_count_messages(messages), topic_records(spark, data_dir))


def serving_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table of current all-time totals per route, once a stream has consumed the count topic."""
    base = run_folder(spark, "serving-totals")
    run_to_end(serving_totals_job(spark, count_topic(data_dir), f"{base}/checkpoint", f"{base}/table", {"availableNow": True}))
    return serving_totals(spark, f"{base}/table").drop("updated_at")


def route_lookup_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged route request answered from the serving table."""
    return serving.lookup_route_counts_bulk(serving_latest_counts(spark, data_dir), route_requests(spark, data_dir))


def published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every total on the count topic, with the time of its message."""
    return serving.parse_count_messages(read_topic(spark, count_topic(data_dir)).select("value", "timestamp"))


def answer_requests_job(requests: DataFrame, totals: DataFrame, table: CurrentTable, output: str, until: datetime) -> None:
    """Answer the requests received since the last run and before ``until``, each with the total of its moment.

    The serving table holds one row per route, as of the end of the last run; totals
    published since are put in order with the requests and then brought into
    it. Answers land in a folder of ``output`` named for the run's end; a run
    that was cut off is repeated with the same ``until``.
    """
    spark, end = requests.sparkSession, until.isoformat()
    since = table.newest(spark).label

    def new(rows: DataFrame, time: str) -> DataFrame:
        rows = rows.where(F.col(time) < F.lit(until))
        return rows if since is None else rows.where(F.col(time) >= F.lit(datetime.fromisoformat(since)))

    published = new(totals, "updated_at")
    answers = serving.answers_as_served(new(requests, "received_at"), table.read(spark).unionByName(published))
    sink_parquet(answers, f"{output}/until={end.replace(':', '.')}")
    table.update(published, label=end)


def lookup_answers_as_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged route request with the total that the serving table held at its receipt, over two runs."""
    base = run_folder(spark, "served-answers")
    table, requests, totals = totals_table(f"{base}/table"), route_requests(spark, data_dir), published_totals(spark, data_dir)
    for until in (DEFAULT_CUTOVER, END_OF_TIME):
        answer_requests_job(requests, totals, table, f"{base}/answers", until)
    schema = "request_id bigint, route string, flight_count bigint, updated_at timestamp"
    return spark.read.schema(schema).parquet(f"{base}/answers/until=*")


def serving_table_rollback(spark: SparkSession, data_dir: str, bad_from: datetime = DEFAULT_CUTOVER) -> DataFrame:
    """Lookups put back to the last version of the serving table from before ``bad_from``.

    Each UTC day with count messages gives a version. The result has the restored
    total of every route beside the one that was withdrawn.
    """
    base = run_folder(spark, "serving-versions")
    daily = published_totals(spark, data_dir).withColumn("day", utc_day(F.col("updated_at")).cast("string"))
    daily.write.partitionBy("day").parquet(f"{base}/totals")
    totals = spark.read.schema(f"{serving.TOTALS_SCHEMA}, day string").parquet(f"{base}/totals")
    table = totals_table(f"{base}/table")
    for row in totals.select("day").distinct().orderBy("day").collect():
        table.update(totals.where(F.col("day") == row["day"]).drop("day"), label=row["day"])
    versions = table.versions(spark)
    good = [v for v in versions if v.label < bad_from.date().isoformat()]
    if versions and versions[-1] not in good:
        table.restore(spark, good[-1] if good else Version(0))
    return _beside(table.read(spark), table.read(spark, versions[-1] if versions else None))


def _beside(restored: DataFrame, withdrawn: DataFrame) -> DataFrame:
    rows = withdrawn.select("origin", "destination", F.col("flight_count").alias("withdrawn_count")).unionByName(
        restored.select("origin", "destination", "flight_count"), allowMissingColumns=True
    )
    both = rows.groupBy("origin", "destination").agg(F.max("flight_count").alias("flight_count"), F.max("withdrawn_count").alias("withdrawn_count"))
    return both.where(F.col("withdrawn_count").isNotNull())


def route_count_drift(spark: SparkSession, data_dir: str, cutover: datetime = DEFAULT_CUTOVER) -> DataFrame:
    """Per route, landed lines beside topic records of the same record times, those before ``cutover``."""
    landed = spark.read.parquet(table_path(data_dir, "landed_events")).where(F.col("record_time") < F.lit(cutover))
    return quality.route_count_drift(landed, topic_records(spark, data_dir).where(F.col("timestamp") < F.lit(cutover)))


def speed_route_counts(records: DataFrame, cutover: datetime) -> DataFrame:
    """Route counts of topic records whose record time is at or after ``cutover``."""
    recent = records.where(F.col("timestamp") >= F.lit(cutover)).select("value")
    return views.route_counts(ev.topic_events(recent, ("origin", "destination")))


def merged_route_counts(spark: SparkSession, data_dir: str, cutover: datetime = DEFAULT_CUTOVER) -> DataFrame:
    batch = history_route_view(spark, data_dir)
    speed = speed_route_counts(topic_records(spark, data_dir), cutover)
    return serving.merge_batch_and_speed(batch, speed)


def merge_batch_and_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """History route counts plus live counts after the cutover, each record counted once."""
    return merged_route_counts(spark, data_dir)


def route_lookup_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged route request answered from the merged batch-plus-live counts."""
    return serving.lookup_route_counts_bulk(merged_route_counts(spark, data_dir), route_requests(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of what the serving jobs return, over the raw tables
# ---------------------------------------------------------------------------


SERVING_LATEST_COUNTS_SQL = LIVE_TOTALS_CTE + "SELECT origin, destination, flight_count FROM live"
ROUTE_LOOKUP_LIVE_SQL = bulk_lookup(LIVE_TOTALS_CTE, "live")
_TIMED_TOTALS_CTE = f"""
WITH o AS (
  SELECT {object_or_null('decode(value)')} AS j, "timestamp" AS ts FROM route_count_messages
), t AS (
  SELECT ts,
    CASE WHEN json_type(j, '$.origin') = 'VARCHAR' THEN json_extract_string(j, '$.origin') END AS origin,
    CASE WHEN json_type(j, '$.destination') = 'VARCHAR' THEN json_extract_string(j, '$.destination') END AS destination,
    CAST(json_extract(j, '$.flight_count') AS BIGINT) AS n
  FROM o WHERE json_type(j, '$.flight_count') IN ('BIGINT', 'UBIGINT')
)
"""
LOOKUP_ANSWERS_AS_SERVED_SQL = _TIMED_TOTALS_CTE + """
, hits AS (
  SELECT request_id, n, min(ts) AS first_at FROM route_requests r
  JOIN t ON t.origin = r.origin AND t.destination = r.destination AND ts <= received_at GROUP BY ALL
)
SELECT request_id, r.origin || '-' || r.destination AS route,
  CASE WHEN r.origin IS NOT NULL AND r.destination IS NOT NULL THEN coalesce(max(n), 0) END AS flight_count,
  arg_max(first_at, n) AS updated_at
FROM route_requests r LEFT JOIN hits USING (request_id) GROUP BY request_id, r.origin, r.destination
"""
SERVING_TABLE_ROLLBACK_SQL = _TIMED_TOTALS_CTE + """
SELECT origin, destination, max(n) FILTER (ts < TIMESTAMPTZ '2026-03-16 00:00:00+00') AS flight_count, max(n) AS withdrawn_count
FROM t GROUP BY ALL
"""
_MERGED_CTE = HISTORY_CTE + f"""
, speed_objects AS (
  SELECT {object_or_null('decode(value)')} AS j FROM topic_records
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-16 00:00:00+00'
), speed AS (
  SELECT {text_fields('j')} FROM speed_objects
), merged AS (
  SELECT origin, destination, count(*) AS flight_count FROM (
    SELECT origin, destination FROM events UNION ALL SELECT origin, destination FROM speed
  ) GROUP BY ALL
)
"""
MERGE_BATCH_AND_SPEED_SQL = _MERGED_CTE + "SELECT origin, destination, flight_count FROM merged"
ROUTE_LOOKUP_MERGED_SQL = bulk_lookup(_MERGED_CTE, "merged")
PUBLISHED_COUNT_DRIFT_SQL = LIVE_TOTALS_CTE + f"""
, recs AS (
  SELECT {object_or_null('decode(value)')} AS j FROM topic_records
), recount AS (
  SELECT json_extract_string(j, '$.origin') AS origin, json_extract_string(j, '$.destination') AS destination,
    count(*) AS n
  FROM recs GROUP BY ALL
)
SELECT CASE WHEN l.flight_count IS NULL THEN r.origin ELSE l.origin END AS origin,
  CASE WHEN l.flight_count IS NULL THEN r.destination ELSE l.destination END AS destination,
  l.flight_count AS published_count, coalesce(r.n, 0)::BIGINT AS recounted_count,
  (coalesce(l.flight_count, 0) - coalesce(r.n, 0))::BIGINT AS difference
FROM live l FULL JOIN recount r
  ON l.origin IS NOT DISTINCT FROM r.origin AND l.destination IS NOT DISTINCT FROM r.destination
"""
ROUTE_COUNT_DRIFT_SQL = f"""
WITH texts AS (
  SELECT value AS v, 1 AS batch, 0 AS live FROM landed_events
  WHERE record_time < TIMESTAMPTZ '2026-03-16 00:00:00+00' AND NOT regexp_full_match(value, '\\s*')
  UNION ALL
  SELECT decode(value), 0, 1 FROM topic_records WHERE "timestamp" < TIMESTAMPTZ '2026-03-16 00:00:00+00'
), objects AS (
  SELECT batch, live, {object_or_null('v')} AS j FROM texts
), records AS (
  SELECT batch, live, {text_fields('j')} FROM objects
)
SELECT origin, destination, sum(batch)::BIGINT AS batch_count, sum(live)::BIGINT AS live_count,
  (sum(live) - sum(batch))::BIGINT AS drift
FROM records GROUP BY ALL
"""
