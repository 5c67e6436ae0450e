"""File and table sinks for batch views and event exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sink_json_overwrite(df: DataFrame, path: str) -> None:
    """Replace a folder with the rows of ``df`` as JSON Lines (null fields left out)."""
    df.write.mode("overwrite").json(path)


def sink_catalog_table(
    df: DataFrame, table: str, fmt: str = "delta", database_location: str | None = None
) -> None:
    """Replace a managed catalog table, creating its database if missing.

    ``database_location`` places a newly created database (and so its managed
    tables) in a chosen folder; an existing database keeps its own location.
    """
    if "." in table:
        database = table.rsplit(".", 1)[0]
        location = f" LOCATION '{database_location}'" if database_location else ""
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {database}{location}")
    df.write.mode("overwrite").format(fmt).saveAsTable(table)


def sink_text_shards(df: DataFrame, path: str, rows_per_file: int = 500, col: str = "value") -> None:
    """Replace a folder with one text line per row, at most ``rows_per_file`` lines per file."""
    df.select(col).write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).text(path)


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, for quarantines and other audit tables."""
    df.write.mode(mode).parquet(path)
