"""Properties that hold for any input: counts add up and merging never double counts."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import make_records
from contrail.operators import events as ev
from contrail.operators import serving, views

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

AIRPORTS = st.sampled_from(["DXB", "ZRH", "A-B", "", "null"])
FIELD = st.one_of(AIRPORTS, st.none(), st.integers(-3, 3), st.booleans(), st.just({"x": 1}), st.just(["DXB"]))


@st.composite
def payloads(draw):
    """Payload texts: objects with or without the route fields, JSON that is no object, non-JSON, null."""
    kind = draw(st.integers(0, 9))
    if kind == 0:
        return None
    if kind == 1:
        return draw(st.sampled_from(["", "not json", '{"origin":"DXB"', "[1,2]", '"DXB"', "42", "null"]))
    doc = {}
    if draw(st.booleans()) or kind > 4:
        doc["origin"] = draw(FIELD)
    if draw(st.booleans()) or kind > 4:
        doc["destination"] = draw(FIELD)
    return json.dumps(doc)


@st.composite
def flights(draw):
    n = draw(st.integers(1, 40))
    return [(draw(st.sampled_from(["DXB", "ZRH", None])), draw(st.sampled_from(["DOH", "JFK", None])), draw(st.integers(0, 60))) for _ in range(n)]


@SETTINGS
@given(rows=flights(), cutover=st.integers(-1, 61))
def test_merge_equals_a_full_recount_for_any_cutover(spark, rows, cutover):
    df = spark.createDataFrame(rows, "origin string, destination string, minute int")
    before = views.route_counts(df.where(df.minute < cutover))
    after = views.route_counts(df.where(df.minute >= cutover))
    merged = serving.merge_batch_and_speed(before, after)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, views.route_counts(df).collect()), key=repr)


def test_extract_route_never_mistakes_a_route_for_invalid(spark):
    values = ['{"origin":"invalid","destination":""}', '{"origin":"","destination":"invalid"}', '{"origin":null,"destination":null}']
    routes = [r["route"] for r in ev.extract_route(make_records(spark, values).selectExpr("CAST(value AS STRING) AS value")).collect()]
    assert sorted(routes) == sorted(["invalid-", "-invalid", "null-null"])


TIMES = st.one_of(
    st.integers(0, 10_000).map(lambda s: f"2026-03-01T{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}Z"),
    st.sampled_from(["soon", "", "2026-03-01 10:00:00Z", "2026-02-30T10:00:00Z"]),
    st.none(),
)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["DXB", None]), st.sampled_from(["ZRH", "DOH"]), TIMES), min_size=1, max_size=40))
def test_windowed_counts_add_up_to_the_records_with_a_time(spark, rows):
    lines = [json.dumps({"origin": o, "destination": d, "scheduled_departure": t}) for o, d, t in rows]
    records = ev.history_records(spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file string, line_no bigint, value string"))
    typed = ev.typed_events(records)
    windows = views.windowed_route_counts(typed)
    timed = sum(1 for _, _, t in rows if t and re.fullmatch(r"2026-03-01T\d{2}:\d{2}:\d{2}Z", t))
    assert (windows.agg({"flight_count": "sum"}).collect()[0][0] or 0) == timed
    assert windows.where("window_end - window_start != INTERVAL 5 MINUTES").count() == 0
