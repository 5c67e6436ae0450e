"""Lines and payloads count as events only if they are one complete JSON object."""

from builders import make_lines, make_records

from contrail.operators import events
from contrail.streaming.changelog import run_to_end, start_console

# Deliberately corrupted texts, made up for the test.
BAD = [
    '{"origin":"A","destination":"B"} trailing',
    '{"origin":"A"}{"origin":"B"}',
    '{"origin":"A"},{"origin":"B"}',
    "{'origin':'A','destination':'B'}",
    '{"origin":NaN}',
    '{"origin":"A"',
    "5",
    "[]",
]
GOOD = ['{"origin":"A","destination":"B"}', ' {"origin":"A","destination":"B"} ', "{}"]


def test_a_time_followed_by_a_line_break_is_no_time(spark):
    lines = make_lines(spark, ['{"actual_departure":"2026-03-01T10:00:00Z\\n"}', '{"actual_departure":"2026-03-01T10:00:00Z"}'])
    typed = events.typed_events(events.history_records(lines))
    assert typed.where("actual_departure IS NOT NULL").count() == 1


def test_fields_named_like_the_line_columns_are_read(spark):
    scanned = events.scan_json_lines(make_lines(spark, ['{"file":"x","line_no":7}']).select("value"))
    assert scanned.select("file", "line_no").first() == ("x", "7")


def test_the_console_prints_every_update(spark, scratch_dir, capsys):
    spark.range(3000).selectExpr("concat('line ', id) AS line").write.parquet(f"{scratch_dir}/in")
    stream = spark.readStream.schema("line string").parquet(f"{scratch_dir}/in")
    run_to_end(start_console(stream, f"{scratch_dir}/checkpoint", {"availableNow": True}, output_mode="append"))
    assert sorted(capsys.readouterr().out.split("\n")[:-1]) == sorted(f"line {i}" for i in range(3000))


def test_a_text_that_looks_like_an_aircraft_is_none(spark):
    # Made-up events: an object, a text holding an object, a number.
    values = ['{"model":"X","registration":7}', '"{\\"model\\":\\"X\\"}"', "5"]
    lines = make_lines(spark, [f'{{"aircraft":{v},"status":"s"}}' for v in values])
    got = [(r["aircraft"] and tuple(r["aircraft"]), r["status"]) for r in events.history_records(lines).collect()]
    assert got == [(("X", "7"), "s"), (None, "s"), (None, "s")]


def test_names_that_differ_in_case_share_a_column(spark):
    lines = make_lines(spark, ['{"Origin":"A"}', '{"origin":"B"}', '{"Origin":"C","origin":"D"}']).select("value")
    scanned = events.scan_json_lines(lines)
    assert scanned.columns == ["origin", "corrupt_record"]
    assert [r["origin"] for r in scanned.collect()] == ["A", "B", "D"]


def test_numbers_keep_their_text_and_the_last_of_repeated_keys_counts(spark):
    """Payloads made up for the test."""
    payloads = [
        '{"origin":1.50,"destination":1e3,"aircraft":{"model":1.0,"registration":[2.50,"2.0"]}}',
        '{"origin":"1.5","destination":"x 1.50, \\"7.0\\" ","origin":-0}',
        '{"origin":"A","origin":"B","destination":true}',
        '{ 1 :2,"origin":1.50}',
        '{"origin":"' + "\\\\" * 30_000 + '","destination":7.0}',
    ]
    records = make_records(spark, payloads)
    found = {r.offset - 1000: r for r in events.topic_events(records).collect()}
    assert (found[0].origin, found[0].destination, *found[0].aircraft) == ("1.50", "1e3", "1.0", '[2.50,"2.0"]')
    assert (found[1].origin, found[1].destination) == ("-0", 'x 1.50, "7.0" ')
    assert (found[2].origin, found[2].destination) == ("B", "true")
    assert (found[3].origin, found[4].destination) == (None, "7.0")
    routes = {r.offset - 1000: r.route for r in events.extract_route(records).collect()}
    assert [routes[i] for i in range(4)] == ["1.50-1e3", '-0-x 1.50, "7.0" ', "B-true", "invalid"]
