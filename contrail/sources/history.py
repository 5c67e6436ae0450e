"""History input: a table of lines, or folders of JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.operators.events import history_records, scan_json_lines


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of lines with columns ``file``, ``line_no`` and ``value``."""
    return spark.read.parquet(path).select("file", "line_no", "value")


def read_json_lines_files(spark: SparkSession, path: str | list[str], record_end: str | None = None) -> DataFrame:
    """JSON Lines files (a folder, glob or list) as a table of lines.

    Every file is split across tasks as Spark sees fit; ``file`` names the
    source file and ``line_no`` is null, since a split has no line numbers.
    With ``record_end``, records end there and may hold line breaks.
    """
    return spark.read.text(path, lineSep=record_end).select(
        F.col("_metadata.file_path").alias("file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value"),
    )


def scan_json_events(spark: SparkSession, path: str | list[str], schema: StructType | None = None) -> DataFrame:
    """Read JSON Lines files into event records.

    Without ``schema`` the columns are inferred from every object (see
    :func:`contrail.operators.events.scan_json_lines`); with the fixed event
    schema the inference pass is skipped and bad lines become null records.
    """
    lines = read_json_lines_files(spark, path)
    if schema is None:
        return scan_json_lines(lines.select("value"))
    return history_records(lines, [f.name for f in schema.fields]).drop("file", "line_no")
