"""Archives of a topic: raw payload text, and records with their offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.sources.history import read_json_lines_files


# Stands between the records of a raw archive; escapes keep it out of the payloads, most of which have none.
RECORD_END = "\x1e\n"
_ESCAPES = {"\x1b": "\x1b[", "\x1e": "\x1b^"}


def _framed(payload: Column) -> Column:
    for plain, safe in _ESCAPES.items():
        payload = F.replace(payload, F.lit(plain), F.lit(safe))
    return payload


def archived_text(records: DataFrame) -> DataFrame:
    """Every non-null payload as UTF-8 text that holds no ``RECORD_END``."""
    return records.where(F.col("value").isNotNull()).select(_framed(F.col("value").cast("string")).alias("value"))


def start_raw_archive(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every non-null payload to text files, one record per payload, whatever text it holds.

    The file sink commits each batch in its metadata log, so a restart never
    repeats or loses records, and readers of ``path`` see committed files only.
    """
    writer = (
        archived_text(records)
        .writeStream.format("text")
        .outputMode("append")
        .option("lineSep", RECORD_END)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def write_raw_archive(records: DataFrame, path: str) -> None:
    """Archive the payloads of a closed range of records, in the form of :func:`start_raw_archive`."""
    archived_text(records).write.mode("overwrite").option("lineSep", RECORD_END).text(path)


def read_raw_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived payloads as a table of lines for the batch layer, one row each, line breaks included."""
    value = F.col("value")
    for plain, safe in reversed(_ESCAPES.items()):
        value = F.replace(value, F.lit(safe), F.lit(plain))
    return read_json_lines_files(spark, path, RECORD_END).withColumn("value", value)


def write_offset_archive(records: DataFrame, path: str, batch_id: int = 0) -> None:
    """Archive records with partition, offset and time as batch ``batch_id``, replacing an earlier copy of it.

    The records land in ``path/records/batch_id=N`` and the highest offset of each
    partition in ``path/offsets/batch_id=N``.
    """
    written = f"{path}/records/batch_id={batch_id}"
    texts = [F.col(c).cast("string").alias(c) for c in ("key", "value")]
    records.select("partition", "offset", "timestamp", *texts).write.mode("overwrite").parquet(written)
    # The offsets come from the files just written, so nothing is cached.
    offsets = records.sparkSession.read.schema("partition int, offset bigint").parquet(written)
    offsets.groupBy("partition").agg(F.max("offset").alias("end_offset")).write.mode("overwrite").parquet(
        f"{path}/offsets/batch_id={batch_id}"
    )


def start_offset_archive(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive every record of a stream; a batch replayed after a restart replaces its own copy, so nothing repeats."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_offset_archive(batch, path, batch_id)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_offset_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records: partition, offset, timestamp, key, value."""
    return spark.read.schema(
        "partition int, offset bigint, timestamp timestamp, key string, value string, batch_id bigint"
    ).parquet(f"{path}/records").drop("batch_id")


def archived_end_offsets(spark: SparkSession, path: str) -> DataFrame:
    """The highest archived offset of every partition."""
    return (
        spark.read.schema("partition int, end_offset bigint, batch_id bigint")
        .parquet(f"{path}/offsets")
        .groupBy("partition")
        .agg(F.max("end_offset").alias("end_offset"))
    )
