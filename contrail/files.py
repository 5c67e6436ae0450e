"""Small files on the shared file system, through Hadoop's own client, so any path that Spark reads will do."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    context = spark.sparkContext
    located = context._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(context._jsc.hadoopConfiguration()), located


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder, in order; none if it doesn't exist."""
    system, located = _located(spark, folder)
    return sorted(f.getPath().getName() for f in system.listStatus(located)) if system.exists(located) else []


def read_small_text(spark: SparkSession, path: str) -> str:
    system, located = _located(spark, path)
    stream = system.open(located)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that readers see whole or not at all; fails if it exists."""
    system, unfinished = _located(spark, f"{path}.unfinished")
    stream = system.create(unfinished, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    _, located = _located(spark, path)
    if not system.rename(unfinished, located):
        raise FileExistsError(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a file or folder. Only for what the caller itself made in this run."""
    system, located = _located(spark, path)
    system.delete(located, True)
