import datetime as dt
import json

from pyspark.sql import functions as F

from builders import BASE_TIME, make_records
from contrail.operators import events as ev
from contrail.operators import serving, views
from contrail.schema import TOPIC_RECORD_SCHEMA
from contrail.sources.topics import TopicFolder, _kafka_offsets, offsets_at, stream_topic_from
from contrail.streaming.archive import archived_end_offsets, read_offset_archive, read_raw_archive, start_offset_archive, start_raw_archive
from contrail.streaming.changelog import read_changelog, read_state_changes, read_state_snapshot, run_to_end, start_changelog
from contrail.streaming.counters import STATE_PARTITIONS, stream_route_counts
from contrail.streaming.jobs import route_count_stream_job, validated_route_count_job
from contrail.streaming.windowed import stream_windowed_route_counts
from fixtures import DIRTY_PAYLOADS, GOLDEN_EVENTS

CATCH_UP = {"availableNow": True}
COUNTS = "origin string, destination string, flight_count bigint"


def _append(records, topic):
    records.select(*TOPIC_RECORD_SCHEMA.fieldNames()).write.mode("append").parquet(topic.path)


def _run_counter(spark, topic, base):
    records = topic.read_stream(spark, "earliest", f"{base}/checkpoint")
    return run_to_end(start_changelog(stream_route_counts(records), f"{base}/changelog", f"{base}/checkpoint", CATCH_UP))


def test_changelog_emits_new_totals_of_changed_routes_across_restarts(spark, scratch_dir):
    topic = TopicFolder(f"{scratch_dir}/events")
    records = make_records(spark, GOLDEN_EVENTS)
    expected = [
        {("DXB", "ZRH"): 2, ("ZRH", "DXB"): 1},
        {("DXB", "ZRH"): 3, ("DOH", "LHR"): 1, ("FRA", "JFK"): 1},
        {("FRA", "JFK"): 2, ("CDG", "MAD"): 1},
    ]
    for step, (lo, hi) in enumerate([(1000, 1002), (1003, 1005), (1006, 1007)]):
        _append(records.where(F.col("offset").between(lo, hi)), topic)
        query = _run_counter(spark, topic, scratch_dir)
        log = read_changelog(spark, f"{scratch_dir}/changelog", COUNTS)
        batch = query.lastProgress["batchId"]
        got = {(r["origin"], r["destination"]): r["flight_count"] for r in log.where(F.col("batch_id") == batch).collect()}
        assert got == expected[step]
    before = read_changelog(spark, f"{scratch_dir}/changelog", COUNTS).count()
    _run_counter(spark, topic, scratch_dir)
    assert read_changelog(spark, f"{scratch_dir}/changelog", COUNTS).count() == before


def test_restarts_count_each_record_once_and_state_matches_batch(spark, scratch_dir):
    topic = TopicFolder(f"{scratch_dir}/events")
    payloads = [p for p, *_ in DIRTY_PAYLOADS] * 3
    records = make_records(spark, payloads)
    for lo, hi in [(1000, 1009), (1010, 1030), (1031, 1041)]:
        _append(records.where(F.col("offset").between(lo, hi)), topic)
        _run_counter(spark, topic, scratch_dir)
    batch = {tuple(r) for r in views.route_counts(ev.topic_events(records, ("origin", "destination"))).collect()}
    log = read_changelog(spark, f"{scratch_dir}/changelog", COUNTS)
    folded = {tuple(r) for r in serving.latest_from_changelog(log, ["origin", "destination"]).collect()}
    state = {tuple(r) for r in read_state_snapshot(spark, f"{scratch_dir}/checkpoint").select("origin", "destination", "flight_count").collect()}
    assert folded == batch == state
    assert sum(r[2] for r in batch) == len(payloads)


def test_first_start_at_latest_skips_existing_records(spark, scratch_dir):
    events, counts = TopicFolder(f"{scratch_dir}/events"), TopicFolder(f"{scratch_dir}/counts", "flight-route-counts")
    checkpoint = f"{scratch_dir}/checkpoint"
    _append(make_records(spark, GOLDEN_EVENTS[:3]), events)
    run_to_end(route_count_stream_job(spark, events, counts, checkpoint, CATCH_UP))
    _append(make_records(spark, GOLDEN_EVENTS[3:], start=None).withColumn("offset", F.col("offset") + 100), events)
    run_to_end(route_count_stream_job(spark, events, counts, checkpoint, CATCH_UP))
    messages = [json.loads(r["value"]) for r in counts.read(spark).select(F.col("value").cast("string")).collect()]
    assert sorted(messages, key=str) == sorted(
        [
            {"origin": "DXB", "destination": "ZRH", "flight_count": 1},
            {"origin": "DOH", "destination": "LHR", "flight_count": 1},
            {"origin": "FRA", "destination": "JFK", "flight_count": 2},
            {"origin": "CDG", "destination": "MAD", "flight_count": 1},
        ],
        key=str,
    )
    assert all(r["key"] is None for r in counts.read(spark).collect())


def test_validated_counter_drops_invalid_payloads_and_prints_lines(spark, scratch_dir):
    topic = TopicFolder(f"{scratch_dir}/events")
    _append(make_records(spark, [p for p, *_ in DIRTY_PAYLOADS]), topic)
    run_to_end(validated_route_count_job(spark, topic, f"{scratch_dir}/checkpoint", f"{scratch_dir}/log", trigger=CATCH_UP))
    log = read_changelog(spark, f"{scratch_dir}/log", "route string, flight_count bigint, line string")
    got = {r["route"]: (r["flight_count"], r["line"]) for r in log.collect()}
    assert got["A-B-C"] == (2, "Route: A-B-C | Flights: 2")
    assert got["null-ZRH"] == (1, "Route: null-ZRH | Flights: 1")
    assert "invalid" not in got and sum(c for c, _ in got.values()) == 10


def test_raw_archive_keeps_every_payload_whole_after_restart(spark, scratch_dir):
    """The last payloads are made up: line breaks, blanks and the archive's own separator."""
    topic = TopicFolder(f"{scratch_dir}/events")
    payloads = GOLDEN_EVENTS + [None, "{cut", '{"a":\n1}\n', "", "  ", "\x1e\n\x1b", "\x1b^\r\n"]
    records = make_records(spark, payloads)
    for lo, hi in [(1000, 1004), (1005, 1099)]:
        _append(records.where(F.col("offset").between(lo, hi)), topic)
        stream = topic.read_stream(spark, "earliest", f"{scratch_dir}/checkpoint")
        run_to_end(start_raw_archive(stream, f"{scratch_dir}/archive", f"{scratch_dir}/checkpoint", CATCH_UP))
    archived = sorted(r["value"] for r in read_raw_archive(spark, f"{scratch_dir}/archive").collect())
    assert archived == sorted(p for p in payloads if p is not None)


def test_stream_begins_at_the_offset_of_each_partition(spark, scratch_dir):
    topic = TopicFolder(f"{scratch_dir}/events")
    _append(make_records(spark, GOLDEN_EVENTS, partitions=3), topic)  # a record a minute, offsets from 1000
    cut = offsets_at(topic.read(spark), BASE_TIME + dt.timedelta(minutes=len(GOLDEN_EVENTS) - 2))
    assert sorted(cut.values()) == [1000 + len(GOLDEN_EVENTS) - n for n in (2, 2, 1)]
    before = {r["offset"] for r in topic.read(spark, before=cut).collect()}
    run_to_end(start_changelog(stream_topic_from(spark, topic, cut, f"{scratch_dir}/c").select("offset"), f"{scratch_dir}/log", f"{scratch_dir}/c", CATCH_UP, "append"))
    after = {r["offset"] for r in read_changelog(spark, f"{scratch_dir}/log", "offset bigint").collect()}
    assert before | after == {1000 + i for i in range(len(GOLDEN_EVENTS))} and not before & after
    assert json.loads(_kafka_offsets({("a", 0): 5, ("a", 1): 7, ("b", 0): 1})) == {"a": {"0": 5, "1": 7}, "b": {"0": 1}}


def test_state_changes_give_totals_before_and_after_each_batch(spark, scratch_dir):
    topic, checkpoint = TopicFolder(f"{scratch_dir}/events"), f"{scratch_dir}/checkpoint"
    a, b = ('{"origin":"%s","destination":"ZRH"}' % origin for origin in "AB")
    for i, payloads in enumerate([[a, b, a], [b], [a, None]]):  # a restart before each batch
        _append(make_records(spark, payloads).withColumn("offset", F.col("offset") + 10 * i), topic)
        run_to_end(start_changelog(stream_route_counts(topic.read_stream(spark, "earliest", checkpoint)), f"{scratch_dir}/log", checkpoint, CATCH_UP))
    expected = {(0, "A", 0, 2), (0, "B", 0, 1), (1, "B", 1, 2), (2, "A", 2, 3), (2, None, 0, 1)}
    for first in (0, 2):
        changes = read_state_changes(spark, checkpoint, first).select("batch_id", "origin", "previous_flight_count", "flight_count")
        assert {tuple(r) for r in changes.collect()} == {r for r in expected if r[0] >= first}


def test_offset_archive_records_every_record_and_end_offsets(spark, scratch_dir):
    topic = TopicFolder(f"{scratch_dir}/events")
    records = make_records(spark, GOLDEN_EVENTS + [None], partitions=3)
    for lo, hi in [(1000, 1003), (1004, 1008)]:
        _append(records.where(F.col("offset").between(lo, hi)), topic)
        stream = topic.read_stream(spark, "earliest", f"{scratch_dir}/checkpoint")
        run_to_end(start_offset_archive(stream, f"{scratch_dir}/archive", f"{scratch_dir}/checkpoint", CATCH_UP))
    archived = read_offset_archive(spark, f"{scratch_dir}/archive")
    assert archived.count() == 9 and archived.select("partition", "offset").distinct().count() == 9
    ends = {r["partition"]: r["end_offset"] for r in archived_end_offsets(spark, f"{scratch_dir}/archive").collect()}
    assert ends == {0: 1006, 1: 1007, 2: 1008}


def test_windowed_stream_drops_records_behind_the_watermark(spark, scratch_dir):
    topic = TopicFolder(f"{scratch_dir}/events")

    def event(ts):
        return json.dumps({"origin": "DXB", "destination": "ZRH", "scheduled_departure": ts})

    first = make_records(spark, [event("2024-01-01T12:00:00Z"), event("2024-01-01T12:01:00Z")])
    late = make_records(spark, [event("2024-01-01T08:00:00Z"), event("2024-01-01T11:00:00Z")]).withColumn(
        "offset", F.col("offset") + 10
    )
    for part in (first, late):
        _append(part, topic)
        stream = topic.read_stream(spark, "earliest", f"{scratch_dir}/checkpoint")
        run_to_end(start_changelog(stream_windowed_route_counts(stream), f"{scratch_dir}/log", f"{scratch_dir}/checkpoint", CATCH_UP))
    log = read_changelog(
        spark,
        f"{scratch_dir}/log",
        "window_start timestamp, window_end timestamp, origin string, destination string, flight_count bigint",
    )
    got = {r["window_start"].strftime("%H:%M"): r["flight_count"] for r in serving.latest_from_changelog(log, ["window_start", "origin", "destination"]).collect()}
    assert got == {"12:00": 2, "11:00": 1}


def test_state_of_the_route_counters_does_not_follow_the_shuffle_partitions(spark, scratch_dir):
    events, checkpoint = TopicFolder(f"{scratch_dir}/events"), f"{scratch_dir}/checkpoint"
    _append(make_records(spark, GOLDEN_EVENTS), events)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        query = run_to_end(validated_route_count_job(spark, events, checkpoint, changelog=f"{scratch_dir}/log", trigger=CATCH_UP))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == STATE_PARTITIONS
