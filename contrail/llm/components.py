"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import discard, stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """One round: link the larger neighbours of each node to its smallest, then the smaller ones."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    larger = both.where("b > a").join(smallest, "a").select(F.col("least").alias("a"), "b").distinct()
    smallest = larger.groupBy("b").agg(F.min("a").alias("least"))
    return (
        larger.join(smallest, "b")
        .select(F.explode(F.array("a", "b")).alias("b"), F.col("least").alias("a"))
        .where("a <> b")
        .select("a", "b")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every linked id: the smallest id it reaches, also for that id itself.

    Rounds of joins turn each component into a star around its smallest id; the
    links stay in stored tables and only whether any is out of place comes to
    the driver. A null end or a link of an id with itself is ignored; an empty
    table gives an empty result.
    """
    stars = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    while not stars.join(stars.select(F.col("b").alias("a")), "a", "left_semi").isEmpty() or not (
        stars.groupBy("b").count().where("count > 1").isEmpty()
    ):
        before, stars = stars, stored(_to_smallest(stars), "links")
        discard(before)
    return stars.select(F.col("b").alias("id"), F.col("a").alias("component")).union(stars.select("a", "a").distinct())
