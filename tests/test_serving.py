from builders import make_records
from contrail.operators import serving


def test_lookup_single_route_answers_zero_when_unknown(spark):
    view = spark.createDataFrame([("QAR", "VEL", 5), ("VEL", "QAR", 2)], "origin string, destination string, flight_count bigint")
    assert serving.lookup_route_count(view, "QAR", "VEL").collect()[0].asDict() == {"route": "QAR-VEL", "flight_count": 5}
    assert serving.lookup_route_count(view, "qar", "VEL").collect()[0].asDict() == {"route": "qar-VEL", "flight_count": 0}


def test_bulk_lookup_rejects_missing_keys_and_keeps_repeats(spark):
    view = spark.createDataFrame(
        [("QAR", "VEL", 5), (None, "VEL", 9)], "origin string, destination string, flight_count bigint"
    )
    requests = spark.createDataFrame(
        [(1, "QAR", "VEL"), (2, "QAR", "VEL"), (3, None, "VEL"), (4, " QAR", "VEL"), (5, "", ""), (6, "QAR", None)],
        "request_id bigint, origin string, destination string",
    )
    got = {r["request_id"]: (r["route"], r["flight_count"]) for r in serving.lookup_route_counts_bulk(view, requests).collect()}
    assert got == {1: ("QAR-VEL", 5), 2: ("QAR-VEL", 5), 3: (None, None), 4: (" QAR-VEL", 0), 5: ("-", 0), 6: (None, None)}


def test_latest_counts_ignore_redelivered_totals_and_bad_messages(spark):
    messages = make_records(
        spark,
        [
            '{"origin":"QAR","destination":"VEL","flight_count":3}',
            '{"origin":"QAR","destination":"VEL","flight_count":5}',
            '{"origin":"QAR","destination":"VEL","flight_count":4}',
            '{"destination":"VEL","flight_count":2}',
            '{"origin":"QAR","destination":"VEL","flight_count":9.5}',
            '{"origin":"QAR","destination":"VEL","flight_co',
            None,
        ],
    )
    got = {(r["origin"], r["destination"]): r["flight_count"] for r in serving.latest_counts(serving.parse_count_messages(messages)).collect()}
    assert got == {("QAR", "VEL"): 5, (None, "VEL"): 2}


def test_merge_adds_disjoint_views_and_matches_null_keys(spark):
    schema = "origin string, destination string, flight_count bigint"
    batch = spark.createDataFrame([("A", "B", 2), (None, None, 1)], schema)
    speed = spark.createDataFrame([("A", "B", 3), (None, None, 4), ("C", "D", 1)], schema)
    got = {(r["origin"], r["destination"]): r["flight_count"] for r in serving.merge_batch_and_speed(batch, speed).collect()}
    assert got == {("A", "B"): 5, (None, None): 5, ("C", "D"): 1}


def test_changelog_fold_takes_the_latest_batch(spark):
    log = spark.createDataFrame(
        [("A", 1, 0), ("A", 3, 2), ("B", 2, 1)], "route string, flight_count bigint, batch_id bigint"
    )
    got = {r["route"]: r["flight_count"] for r in serving.latest_from_changelog(log, ["route"]).collect()}
    assert got == {"A": 3, "B": 2}
