"""Each job against a DuckDB statement of its result, over the raw tables."""

import pytest

from compare import assert_same_rows
from contrail.plans import history, live, serving, streams

CASES = [
    ("typed_history_events", history.typed_history_events, history.TYPED_HISTORY_EVENTS_SQL),
    ("avg_delay_by_airline", history.avg_delay_by_airline, history.AVG_DELAY_BY_AIRLINE_SQL),
    ("history_route_counts", history.history_route_counts, history.HISTORY_ROUTE_COUNTS_SQL),
    ("cancelled_by_airline", history.cancelled_by_airline, history.CANCELLED_BY_AIRLINE_SQL),
    ("cancelled_history_events", history.cancelled_history_events, history.CANCELLED_HISTORY_EVENTS_SQL),
    ("corrupt_history_lines", history.corrupt_history_lines, history.CORRUPT_HISTORY_LINES_SQL),
    ("unparsed_departure_times", history.unparsed_departure_times, history.UNPARSED_DEPARTURE_TIMES_SQL),
    ("windowed_route_counts", history.windowed_route_counts, history.WINDOWED_ROUTE_COUNTS_SQL),
    ("history_route_key_counts", history.history_route_key_counts, history.HISTORY_ROUTE_KEY_COUNTS_SQL),
    ("batch_views_to_files", history.batch_views_to_files, history.BATCH_VIEWS_SQL),
    ("batch_views_to_tables", history.batch_views_to_tables, history.BATCH_VIEWS_SQL),
    ("history_to_topic_backfill", history.history_to_topic_backfill, history.HISTORY_EVENT_MESSAGES_SQL),
    (
        "export_history_json_shards",
        history.export_history_json_shards,
        "SELECT value FROM (" + history.HISTORY_EVENT_MESSAGES_SQL + ")",
    ),
    ("route_count_lookup", history.route_count_lookup, history.ROUTE_COUNT_LOOKUP_SQL),
    ("route_count_lookup_bulk", history.route_count_lookup_bulk, history.ROUTE_COUNT_LOOKUP_BULK_SQL),
    ("topic_records_as_text", live.topic_records_as_text, live.TOPIC_RECORDS_AS_TEXT_SQL),
    ("decode_topic_events", live.decode_topic_events, live.DECODE_TOPIC_EVENTS_SQL),
    ("payload_field_texts", live.payload_field_texts, live.PAYLOAD_FIELD_TEXTS_SQL),
    ("payload_routes", live.payload_routes, live.PAYLOAD_ROUTES_SQL),
    ("invalid_payload_quarantine", live.invalid_payload_quarantine, live.INVALID_PAYLOAD_QUARANTINE_SQL),
    ("typed_live_events", live.typed_live_events, live.TYPED_LIVE_EVENTS_SQL),
    ("live_windowed_route_counts", live.live_windowed_route_counts, live.LIVE_WINDOWED_ROUTE_COUNTS_SQL),
    ("stream_counter_reconciliation", live.stream_counter_reconciliation, live.STREAM_COUNTER_RECONCILIATION_SQL),
    ("serving_latest_counts", serving.serving_latest_counts, serving.SERVING_LATEST_COUNTS_SQL),
    ("route_lookup_live", serving.route_lookup_live, serving.ROUTE_LOOKUP_LIVE_SQL),
    ("merge_batch_and_speed", serving.merge_batch_and_speed, serving.MERGE_BATCH_AND_SPEED_SQL),
    ("route_lookup_merged", serving.route_lookup_merged, serving.ROUTE_LOOKUP_MERGED_SQL),
    ("validated_route_count_stream", streams.validated_route_count_stream, streams.VALIDATED_ROUTE_COUNTS_SQL),
    (
        "validated_route_counts_to_topic",
        streams.validated_route_counts_to_topic,
        streams.VALIDATED_ROUTE_COUNT_MESSAGES_SQL,
    ),
    ("route_count_state_snapshot", streams.route_count_state_snapshot, streams.TOPIC_ROUTE_COUNTS_SQL),
    ("topic_file_archive", streams.topic_file_archive, streams.TOPIC_FILE_ARCHIVE_SQL),
    ("topic_archive_with_offsets", streams.topic_archive_with_offsets, streams.TOPIC_ARCHIVE_WITH_OFFSETS_SQL),
    ("windowed_route_counts_stream", streams.windowed_route_counts_stream, streams.WINDOWED_ROUTE_COUNTS_STREAM_SQL),
    ("archive_batch_views", streams.archive_batch_views, streams.ARCHIVE_BATCH_VIEWS_SQL),
    ("redelivered_topic_records", live.redelivered_topic_records, live.REDELIVERED_TOPIC_RECORDS_SQL),
    ("repeated_history_lines", history.repeated_history_lines, history.REPEATED_HISTORY_LINES_SQL),
    ("delay_percentiles_by_route", history.delay_percentiles_by_route, history.DELAY_PERCENTILES_BY_ROUTE_SQL),
    ("feed_health_by_hour", live.feed_health_by_hour, live.FEED_HEALTH_BY_HOUR_SQL),
    ("route_count_drift", serving.route_count_drift, serving.ROUTE_COUNT_DRIFT_SQL),
    ("flight_status_board", streams.flight_status_board, streams.FLIGHT_STATUS_BOARD_SQL),
    ("live_delay_against_history", streams.live_delay_against_history, streams.LIVE_DELAY_AGAINST_HISTORY_SQL),
    ("lookup_answers_as_served", serving.lookup_answers_as_served, serving.LOOKUP_ANSWERS_AS_SERVED_SQL),
    ("serving_table_rollback", serving.serving_table_rollback, serving.SERVING_TABLE_ROLLBACK_SQL),
    ("full_cycle_route_counts", streams.full_cycle_route_counts, streams.FULL_CYCLE_ROUTE_COUNTS_SQL),
    ("published_count_drift", serving.published_count_drift, serving.PUBLISHED_COUNT_DRIFT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_its_statement(spark, test_data_dir, dataset, name, job, sql):
    data_dir = f"{test_data_dir}/{dataset}"
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_scan_history_events_keeps_every_non_blank_line(spark, test_data_dir):
    from compare import duckdb_rows

    data_dir = f"{test_data_dir}/odd"
    scanned = history.scan_history_events(spark, data_dir)
    _, rows = duckdb_rows(
        "SELECT count(*) FILTER (WHERE NOT regexp_full_match(value, '\\s*')) FROM history_lines", data_dir
    )
    assert scanned.count() == rows[0][0]
    assert scanned.columns[:8] == list(history.EVENT_FIELDS)
    assert scanned.columns[-1] == "corrupt_record"
    corrupt = scanned.where("corrupt_record IS NOT NULL")
    assert corrupt.count() == history.corrupt_history_lines(spark, data_dir).count()
    assert corrupt.where("flight_id IS NOT NULL OR airline IS NOT NULL OR aircraft IS NOT NULL").count() == 0
