"""The batch views: delay per airline, flights per route, cancellations per airline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.times import epoch_seconds
from contrail.operators import events as ev

VIEW_COLUMNS = (
    "view",
    "airline",
    "origin",
    "destination",
    "avg_delay_min",
    "flight_count",
    "cancelled_flights",
)


def _delay_seconds() -> Column:
    return epoch_seconds(F.col("actual_departure")) - epoch_seconds(F.col("scheduled_departure"))


def _mean_minutes(total_seconds: Column, n: Column) -> Column:
    # Whole seconds are summed exactly, then divided once: the mean does not
    # depend on how the rows were partitioned.
    return F.try_divide(total_seconds, n) / F.lit(60)


def avg_delay_by_airline(events: DataFrame) -> DataFrame:
    """Mean delay in minutes per airline over all records, whatever their status.

    Input: typed events (parsed departure instants). An airline with no
    computable delay keeps its row, with null. Null airline is a group.
    """
    sec = _delay_seconds()
    return events.groupBy("airline").agg(_mean_minutes(F.sum(sec), F.count(sec)).alias("avg_delay_min"))


def delay_percentiles_by_route(events: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of the delay in minutes per route, each a delay that occurred.

    Equal delays are counted first, so the delays of a busy route are ranked by
    their distinct seconds and not flight by flight.
    """
    route = ["origin", "destination"]
    counted = events.groupBy(*route, _delay_seconds().alias("sec")).agg(F.count(F.lit(1)).alias("n")).where("sec IS NOT NULL")
    ranked = counted.withColumn("upto", F.sum("n").over(Window.partitionBy(*route).orderBy("sec"))).withColumn(
        "delays", F.sum("n").over(Window.partitionBy(*route))
    )

    def percentile(share: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("delays") * share, F.col("sec"))) / F.lit(60)

    return ranked.groupBy(*route).agg(
        F.sum("n").alias("delays"),
        percentile(50).alias("median_min"),
        percentile(90).alias("p90_min"),
        percentile(99).alias("p99_min"),
    )


def delays_against_usual(records: DataFrame, usual: DataFrame) -> DataFrame:
    """Delay of each topic record that has one, beside its airline's ``avg_delay_min`` in ``usual``.

    Airlines match exactly, null matching null; without a usual delay the row stays, with null.
    """
    fields = ("flight_id", "airline", "scheduled_departure", "actual_departure")
    live = ev.typed_events(ev.topic_events(records.select("partition", "offset", "value"), fields))
    live = live.where(F.col("delay_min").isNotNull())
    known = usual.select(F.col("airline").alias("usual_airline"), F.col("avg_delay_min").alias("usual_delay_min"))
    return live.join(known, F.col("airline").eqNullSafe(F.col("usual_airline")), "left").select(
        "partition", "offset", "flight_id", "airline", "delay_min", "usual_delay_min"
    )


def route_counts(events: DataFrame) -> DataFrame:
    """Records per directed (origin, destination) pair; null keys form their own groups."""
    return events.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("flight_count"))


def cancelled_by_airline(events: DataFrame, status: str = "cancelled") -> DataFrame:
    """Cancelled records per airline; an airline with none has no row."""
    return (
        events.where(F.col("status") == F.lit(status))
        .groupBy("airline")
        .agg(F.count(F.lit(1)).alias("cancelled_flights"))
    )


def count_by_route_key(routed: DataFrame, route_col: str = "route") -> DataFrame:
    """Records per route string."""
    return routed.groupBy(route_col).agg(F.count(F.lit(1)).alias("flight_count"))


def windowed_route_counts(
    events: DataFrame,
    time_col: str = "scheduled_departure",
    size: str = "5 minutes",
    watermark: str | None = None,
) -> DataFrame:
    """Records per route in tumbling windows ``[start, start + size)`` of ``time_col``.

    Windows align to the epoch in UTC. Records with a null time fall in no
    window. With ``watermark`` set (streams), state of closed windows is dropped.
    """
    if watermark:
        events = events.withWatermark(time_col, watermark)
    return (
        events.where(F.col(time_col).isNotNull())
        .groupBy(F.window(time_col, size).alias("window"), "origin", "destination")
        .agg(F.count(F.lit(1)).alias("flight_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "origin",
            "destination",
            "flight_count",
        )
    )


def _view_row(view: str, **values: Column) -> Column:
    types = dict(
        airline="string",
        origin="string",
        destination="string",
        avg_delay_min="double",
        flight_count="bigint",
        cancelled_flights="bigint",
    )
    fields = [F.lit(view).alias("view")]
    fields += [values.get(name, F.lit(None)).cast(t).alias(name) for name, t in types.items()]
    return F.struct(*fields)


def view_sums(events: DataFrame, status: str = "cancelled", within: Sequence[str] = ()) -> DataFrame:
    """What all three batch views need, in one row per airline and one per route.

    One aggregate over grouping sets scans, parses and shuffles the input once,
    with partial aggregation before the shuffle. Sums of parts add up to the sum
    of the whole; ``within`` names columns that keep parts apart, such as the file.
    """
    sec, own = _delay_seconds(), list(within)
    return events.groupingSets(
        [[*own, "airline"], [*own, "origin", "destination"]], *own, "airline", "origin", "destination"
    ).agg(
        F.sum(sec).alias("delay_seconds"),
        F.count(sec).alias("delays"),
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("status") == F.lit(status)).alias("cancelled"),
        F.grouping(F.col("airline")).alias("by_route"),
    )


def added_view_sums(sums: DataFrame) -> DataFrame:
    """The sums of several parts as those of the whole."""
    numbers = ("delay_seconds", "delays", "flights", "cancelled")
    return sums.groupBy("by_route", "airline", "origin", "destination").agg(*[F.sum(c).alias(c) for c in numbers])


def views_of_sums(sums: DataFrame) -> DataFrame:
    """The three views in one tagged table.

    Each airline yields its ``avg_delay`` row and, if it has cancellations, its
    ``cancelled`` row; each route yields its ``routes`` row.
    """
    airline_rows = F.array(
        _view_row("avg_delay", airline=F.col("airline"), avg_delay_min=_mean_minutes(F.col("delay_seconds"), F.col("delays"))),
        _view_row("cancelled", airline=F.col("airline"), cancelled_flights=F.col("cancelled")),
    )
    route_rows = F.array(
        _view_row("routes", origin=F.col("origin"), destination=F.col("destination"), flight_count=F.col("flights"))
    )
    rows = sums.select(F.inline(F.when(F.col("by_route") == 1, route_rows).otherwise(airline_rows)))
    return rows.where((F.col("view") != "cancelled") | (F.col("cancelled_flights") > 0))


def batch_views(events: DataFrame, status: str = "cancelled") -> DataFrame:
    """All three batch views of typed events in one tagged table."""
    return views_of_sums(view_sums(events, status))


def stack_views(views: dict[str, DataFrame]) -> DataFrame:
    """One table of all views, tagged by ``view``; columns a view lacks are null."""
    types = {
        "airline": "string",
        "origin": "string",
        "destination": "string",
        "avg_delay_min": "double",
        "flight_count": "bigint",
        "cancelled_flights": "bigint",
    }
    stacked = None
    for name, df in views.items():
        cols = [F.lit(name).alias("view")] + [
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()
        ]
        part = df.select(*cols)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked
