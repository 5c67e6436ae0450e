"""Route keys: a directed origin-destination pair as one string."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def route_key(origin: Column, destination: Column) -> Column:
    """``origin-destination``; null when either side is null.

    ``concat`` (not ``concat_ws``) keeps a missing side from collapsing the key.
    """
    return F.concat(origin, F.lit("-"), destination)
