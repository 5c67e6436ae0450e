import datetime as dt

from pyspark.sql import functions as F

from builders import make_lines, make_records
from contrail.functions.times import delay_minutes, format_rfc3339, parse_instant
from contrail.operators import events as ev
from contrail.operators import views
from fixtures import DIRTY_PAYLOADS, GOLDEN_DELAYS, GOLDEN_EVENTS

UTC = dt.timezone.utc


def test_parse_instant_accepts_rfc3339_only(spark):
    cases = {
        "2026-03-01T10:00:00Z": dt.datetime(2026, 3, 1, 10, 0),
        "2026-03-01T14:00:00+04:00": dt.datetime(2026, 3, 1, 10, 0),
        "2026-03-01T10:00:00.123456789-01:30": dt.datetime(2026, 3, 1, 11, 30, 0, 123456),
        "2026-03-01 10:00:00Z": None,
        "2026-03-01T10:00:00": None,
        "2026-03-01": None,
        "2026-02-30T10:00:00Z": None,
        "soon": None,
        "": None,
        "n/a": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_instant(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_delay_cuts_each_instant_to_whole_seconds(spark):
    df = spark.createDataFrame(
        [("2026-03-01T10:00:00.9Z", "2026-03-01T10:01:00.1Z"), ("2026-03-01T10:00:00Z", None)], "s string, a string"
    )
    out = df.select(delay_minutes(parse_instant(F.col("a")), parse_instant(F.col("s"))).alias("d")).collect()
    assert [r["d"] for r in out] == [1.0, None]


def test_format_rfc3339_renders_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 10, 0, 0, 5, tzinfo=UTC),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Dubai")
    try:
        row = df.select(format_rfc3339(F.col("t")).alias("m"), format_rfc3339(F.col("t"), "seconds").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["m"] == "2026-03-01T10:00:00.000005+00:00"
    assert row["s"] == "2026-03-01T10:00:00Z"


def test_golden_events_delays_and_views(spark):
    typed = ev.typed_events(ev.history_records(make_lines(spark, GOLDEN_EVENTS)))
    assert [r["delay_min"] for r in typed.collect()] == GOLDEN_DELAYS
    avg = {r["airline"]: r["avg_delay_min"] for r in views.avg_delay_by_airline(typed).collect()}
    assert avg == {"Emirates": 10.0, "SWISS": 1.5, "Qatar Airways": 1.0, "Lufthansa": None, "Air France": None}
    cancelled = {r["airline"]: r["cancelled_flights"] for r in views.cancelled_by_airline(typed).collect()}
    assert cancelled == {"Emirates": 1, "Lufthansa": 2}
    routes = {(r["origin"], r["destination"]): r["flight_count"] for r in views.route_counts(typed).collect()}
    assert routes == {("DXB", "ZRH"): 3, ("ZRH", "DXB"): 1, ("DOH", "LHR"): 1, ("FRA", "JFK"): 2, ("CDG", "MAD"): 1}


def test_batch_views_match_the_single_views(spark):
    typed = ev.typed_events(ev.history_records(make_lines(spark, GOLDEN_EVENTS + ["{cut", ""])))
    stacked = views.batch_views(typed)
    got = sorted((tuple(r) for r in stacked.collect()), key=str)
    expected = sorted(
        [("avg_delay", r["airline"], None, None, r["avg_delay_min"], None, None) for r in views.avg_delay_by_airline(typed).collect()]
        + [("routes", None, r["origin"], r["destination"], None, r["flight_count"], None) for r in views.route_counts(typed).collect()]
        + [("cancelled", r["airline"], None, None, None, None, r["cancelled_flights"]) for r in views.cancelled_by_airline(typed).collect()],
        key=str,
    )
    assert got == expected


def test_golden_windows(spark):
    typed = ev.typed_events(ev.history_records(make_lines(spark, GOLDEN_EVENTS)))
    got = {
        (r["window_start"].strftime("%H:%M"), r["origin"], r["destination"]): r["flight_count"]
        for r in views.windowed_route_counts(typed).collect()
    }
    assert got == {
        ("10:00", "DXB", "ZRH"): 2,
        ("10:00", "ZRH", "DXB"): 1,
        ("10:00", "DOH", "LHR"): 1,
        ("10:05", "DXB", "ZRH"): 1,
        ("23:50", "FRA", "JFK"): 2,
    }


def test_fixed_and_validating_policies_on_dirty_payloads(spark):
    records = make_records(spark, [p for p, *_ in DIRTY_PAYLOADS])
    fixed = ev.topic_events(records.select("offset", "value"), ("origin", "destination")).orderBy("offset").collect()
    assert [(r["origin"], r["destination"]) for r in fixed] == [(o, d) for _, o, d, _ in DIRTY_PAYLOADS]
    routed = ev.extract_route(records.select("offset", "value")).orderBy("offset").collect()
    assert [r["route"] for r in routed] == [route for *_, route in DIRTY_PAYLOADS]
    assert views.route_counts(ev.topic_events(records, ("origin", "destination"))).count() == 11
    valid = ev.drop_invalid_routes(ev.extract_route(records))
    assert valid.count() == 10
    assert views.count_by_route_key(valid).count() == 7


def test_field_texts_tell_missing_from_null(spark):
    records = make_records(spark, ['{"origin":null}', '{"origin":[1]}', '{"origin":false,"destination":12}', "[]"])
    got = [(r["origin_text"], r["destination_text"]) for r in ev.with_field_texts(records).orderBy("offset").collect()]
    assert got == [("null", None), ("", None), ("false", "12"), (None, None)]


def test_scan_infers_union_of_fields_and_keeps_bad_lines(spark):
    # Made-up history lines: a numeric id, a partial aircraft, an extra field, a cut-off line.
    lines = make_lines(
        spark,
        [
            '{"flight_id":202,"airline":"Ä","aircraft":{"model":"M"}}',
            '{"flight_id":"X1","gate":"G1","aircraft":null}',
            '{"flight_id":"X2","aircraft":"not an object"}',
            '{"flight_id": "TE3',
            "   ",
        ],
    )
    out = ev.scan_json_lines(lines)
    assert out.columns[:3] == ["file", "line_no", "flight_id"]
    assert out.columns[-1] == "corrupt_record"
    rows = out.orderBy("line_no").collect()
    assert len(rows) == 4
    assert rows[0]["flight_id"] == "202" and rows[0]["aircraft"]["model"] == "M" and rows[0]["aircraft"]["registration"] is None
    assert rows[1]["gate"] == "G1" and rows[1]["aircraft"] is None and rows[1]["corrupt_record"] is None
    assert rows[2]["flight_id"] == "X2" and rows[2]["aircraft"] is None
    assert rows[3]["flight_id"] is None and rows[3]["corrupt_record"] == '{"flight_id": "TE3'


def _brute_force_redeliveries(rows):
    firsts, out = {}, set()
    for part, offset, key, value in sorted(rows, key=lambda r: (r[0], r[1])):
        first = firsts.setdefault((part, key, value), offset)
        if offset > first:
            out.add((part, offset, None if key is None else key.decode(), first))
    return out


def test_inferred_schema_keeps_awkward_field_names(spark):
    from contrail.functions.json import infer_object_schema

    # Field names with separators, quotes and spaces; objects nested two deep;
    # a field that is an object in one line and text in another becomes text.
    lines = [
        '{"a,b":1,"c:d":"x","e`f":true,"g h":{"i<j>":{"k":null}}}',
        '{"a,b":"2","m":{"n":1},"g h":{"i<j>":{"k":[1]}}}',
        '{"m":"flat"}',
        "[1,2]",
        "not json",
    ]
    schema = infer_object_schema(spark.createDataFrame([(v,) for v in lines], "value string"), "value")
    assert schema.simpleString() == "struct<a,b:string,c:d:string,e`f:string,g h:struct<i<j>:struct<k:string>>,m:string>"
