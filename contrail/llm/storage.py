"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from contrail.files import remove_own_folder
from contrail.session import run_folder

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BATCH_ROWS = 1000

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def bounded_batches(spark: SparkSession) -> None:
    """Let Spark hand whole texts to Python in small batches, so that those of long texts fit in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read, so an
    expensive step runs once and is not repeated when an executor is lost. What
    the step shuffled is freed at its end.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`stored` wrote in this run, once nothing that is still to run reads them."""
    for table in tables:
        remove_own_folder(table.sparkSession, _folders.pop(table))
