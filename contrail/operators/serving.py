"""Serving-layer operators: route lookups, live totals and the batch-plus-live merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.json import is_json_object, json_integer_field, json_string_field
from contrail.functions.routes import route_key
from contrail.operators.events import payload_doc, with_columns_once


def route_key_counts(events: DataFrame) -> DataFrame:
    """Flights per route string; records missing origin or destination have no route.

    Pairs that spell the same string (``A-B`` to ``C`` and ``A`` to ``B-C``) share a row.
    """
    return (
        events.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .groupBy(route_key(F.col("origin"), F.col("destination")).alias("route"))
        .agg(F.count(F.lit(1)).alias("flight_count"))
    )


def lookup_route_count(view: DataFrame, origin: str, destination: str) -> DataFrame:
    """One route's count from a route-count view; an unknown route answers 0.

    The filter on the grouping keys is pushed below the view's aggregate.
    """
    hit = view.where((F.col("origin") == F.lit(origin)) & (F.col("destination") == F.lit(destination)))
    return hit.agg(F.coalesce(F.sum("flight_count"), F.lit(0)).cast("bigint").alias("flight_count")).select(
        F.lit(f"{origin}-{destination}").alias("route"), "flight_count"
    )


def lookup_route_counts_bulk(
    view: DataFrame, requests: DataFrame, id_col: str = "request_id"
) -> DataFrame:
    """Answer every request at once: one row per request with its route and count.

    A request missing origin or destination is rejected (null route and count)
    and never enters the join, so nulls do not pile up in one join partition.
    Unknown routes answer 0. The view side is an aggregate, one row per pair,
    so adaptive execution can broadcast it once its real size is known.
    """
    has_keys = F.col("origin").isNotNull() & F.col("destination").isNotNull()
    counts = view.where(has_keys).select("origin", "destination", "flight_count")
    answered = (
        requests.where(has_keys)
        .select(id_col, "origin", "destination")
        .join(counts, ["origin", "destination"], "left")
        .select(
            id_col,
            route_key(F.col("origin"), F.col("destination")).alias("route"),
            F.coalesce(F.col("flight_count"), F.lit(0)).cast("bigint").alias("flight_count"),
        )
    )
    rejected = requests.where(~has_keys).select(
        id_col, F.lit(None).cast("string").alias("route"), F.lit(None).cast("bigint").alias("flight_count")
    )
    return answered.unionByName(rejected)


def parse_count_messages(messages: DataFrame) -> DataFrame:
    """Route totals from count-topic messages: origin, destination, flight_count.

    Messages with a ``timestamp`` keep it as ``updated_at``.

    A message counts when its value is a JSON object whose ``flight_count`` is
    an integer; origin and destination are its string fields, absent meaning null.
    """
    doc = F.col("__doc")
    times = [F.col("timestamp").alias("updated_at")] if "timestamp" in messages.columns else []
    parsed = messages.select(payload_doc(F.col("value")).alias("__doc"), *times)
    totals = with_columns_once(
        parsed,
        {
            "origin": json_string_field(doc, "origin"),
            "destination": json_string_field(doc, "destination"),
            "flight_count": F.when(is_json_object(doc), json_integer_field(doc, "flight_count")),
        },
    )
    return totals.where(F.col("flight_count").isNotNull()).drop("__doc")


def latest_counts(totals: DataFrame) -> DataFrame:
    """Current all-time total per route: the greatest total ever published.

    Totals never fall, so redelivered old totals change nothing.
    """
    return totals.groupBy("origin", "destination").agg(F.max("flight_count").alias("flight_count"))


TOTALS_SCHEMA = "origin string, destination string, flight_count bigint, updated_at timestamp"


def _total() -> Column:
    """A total as one value: the greatest is the highest count, and of equal counts the earliest."""
    return F.struct(F.col("flight_count").alias("count"), (-F.unix_micros("updated_at")).alias("age"))


def _total_columns(total: Column) -> list[Column]:
    return [total["count"].alias("flight_count"), F.timestamp_micros(-total["age"]).alias("updated_at")]


def latest_totals(totals: DataFrame) -> DataFrame:
    """Like :func:`latest_counts`, with ``updated_at``, when the total was first published."""
    greatest = totals.groupBy("origin", "destination").agg(F.max(_total()).alias("total"))
    return greatest.select("origin", "destination", *_total_columns(F.col("total")))


def answers_as_served(requests: DataFrame, totals: DataFrame, block: int = 3600) -> DataFrame:
    """Answer each request with the greatest total published for its route up to its receipt.

    ``requests`` has ``request_id``, ``received_at``, ``origin`` and
    ``destination``, ``totals`` the columns of ``TOTALS_SCHEMA``. A request
    without origin or destination gets nulls; one that no total precedes gets 0,
    without ``updated_at``.

    Requests and totals of a route are put in order of time together. A busy
    route is worked on in blocks of ``block`` seconds at once: each begins with the
    greatest total of all blocks before it.
    """
    named = F.col("origin").isNotNull() & F.col("destination").isNotNull()
    route = ["origin", "destination"]
    published = totals.where(named).select(*route, F.unix_micros("updated_at").alias("at"), _total().alias("total"))
    asked = requests.where(named).select(*route, F.unix_micros("received_at").alias("at"), "request_id")
    events = published.unionByName(asked, allowMissingColumns=True).withColumn("block", F.floor(F.col("at") / (block * 1_000_000)))
    # One row for each block of a route, also for blocks with requests alone.
    earlier = Window.partitionBy(*route).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy(*route, "block").agg(F.max("total").alias("total"))
    carried = blocks.withColumn("total", F.max("total").over(earlier)).where(F.col("total").isNotNull())
    # Of equal times, totals come before requests, and what was carried comes before all.
    order = F.struct(F.coalesce("at", F.lit(-(2**63))), F.col("request_id").isNotNull())
    upto = Window.partitionBy(*route, "block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    served = (
        events.unionByName(carried, allowMissingColumns=True)
        .withColumn("total", F.max("total").over(upto))
        .where(F.col("request_id").isNotNull())
        .select("request_id", route_key(F.col("origin"), F.col("destination")).alias("route"), *_total_columns(F.col("total")))
        .withColumn("flight_count", F.coalesce("flight_count", F.lit(0).cast("bigint")))
    )
    return served.unionByName(requests.where(~named).select("request_id"), allowMissingColumns=True)


def latest_from_changelog(changelog: DataFrame, keys: list[str], batch_col: str = "batch_id") -> DataFrame:
    """Fold a changelog of new totals into the current total per key: the latest batch wins."""
    return changelog.groupBy(*keys).agg(F.max_by("flight_count", batch_col).alias("flight_count"))


def merge_batch_and_speed(batch_view: DataFrame, speed_view: DataFrame) -> DataFrame:
    """Add batch route counts to live counts of records after the cutover.

    The two inputs must cover disjoint records. Pairs match exactly, null
    matching null; pairs whose merged count is 0 are dropped.
    """
    cols = ["origin", "destination", "flight_count"]
    return (
        batch_view.select(*cols)
        .unionByName(speed_view.select(*cols))
        .groupBy("origin", "destination")
        .agg(F.sum("flight_count").cast("bigint").alias("flight_count"))
        .where(F.col("flight_count") > 0)
    )


def add_batch_and_live(batch_view: DataFrame, live_view: DataFrame) -> DataFrame:
    """Batch and live route counts of disjoint records side by side, with their sum; null matches null."""
    count = F.col("flight_count")
    rows = batch_view.select("origin", "destination", count.alias("batch_count")).unionByName(
        live_view.select("origin", "destination", count.alias("live_count")), allowMissingColumns=True
    )
    sides = rows.groupBy("origin", "destination").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("batch_count", "live_count")]
    )
    return sides.withColumn("flight_count", F.col("batch_count") + F.col("live_count"))
