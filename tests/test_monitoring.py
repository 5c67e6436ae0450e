"""Monitoring figures, the board and delay percentiles on small made-up inputs."""

import datetime as dt

from builders import BASE_TIME, make_records
from pyspark.sql import functions as F

from contrail.operators import board, views

GOOD = '{"origin":"A","destination":"B"}'


def test_the_board_keeps_the_newest_state_whole(spark):
    values = ['{"flight_id":"F","status":"boarding","airline":"X"}', '{"flight_id":"F","status":"departed"}', '{"status":"lost"}']
    states = board.flight_states(make_records(spark, values))
    # In any order, and with rows repeated.
    got = board.newest_states(states.orderBy(F.desc("offset")).union(states)).collect()
    assert [(r["flight_id"], r["status"], r["airline"]) for r in got] == [("F", "departed", None)]


def test_percentiles_are_delays_that_occurred(spark):
    minutes = [*range(1, 101), None]
    events = spark.createDataFrame(
        [("A", "B", BASE_TIME, None if m is None else BASE_TIME + dt.timedelta(minutes=m)) for m in minutes],
        "origin string, destination string, scheduled_departure timestamp, actual_departure timestamp",
    )
    assert [tuple(r) for r in views.delay_percentiles_by_route(events).collect()] == [("A", "B", 100, 50.0, 90.0, 99.0)]
