"""Publishing keyed messages to a topic: Kafka, or a folder in the Kafka record schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.sources.topics import KafkaTopic, TopicFolder

# A task's rows take every so many offsets, so up to 2^20 tasks never share one.
_TASKS_PER_WRITE = 1 << 20


def _offset_in_write() -> Column:
    """Unique within a write, and small: the row's place in its task, then the task."""
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return place * _TASKS_PER_WRITE + F.spark_partition_id()


def _folder_messages(df: DataFrame, topic: str, partitions: int, base_offset: Column) -> DataFrame:
    key = F.col("key").cast("binary")
    partition = F.when(
        key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(partitions))
    ).otherwise(F.pmod(F.spark_partition_id(), F.lit(partitions)))
    return df.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        partition.cast("int").alias("partition"),
        (base_offset + _offset_in_write()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(df: DataFrame, target, partitions: int = 4) -> None:
    """Publish a batch of ``key``/``value`` rows (key may be absent or null).

    A failed send fails the job with the connector's error, so nothing is lost
    silently. Folder topics get partitions from the key's hash (unkeyed rows
    spread over partitions) and offsets above any already in the folder.
    """
    if "key" not in df.columns:
        df = df.withColumn("key", F.lit(None).cast("string"))
    if isinstance(target, KafkaTopic):
        out = df.select(F.col("key").cast("string"), F.col("value").cast("string"))
        writer = out.write.format("kafka").option("kafka.bootstrap.servers", target.bootstrap_servers)
        for k, v in target.options.items():
            writer = writer.option(k, v)
        writer.option("topic", target.topic).save()
        return
    if isinstance(target, TopicFolder):
        # The write starts above the highest offset already there, so offsets
        # stay unique and increasing however many partitions the write has.
        highest = target.end_offsets(spark=df.sparkSession).agg(F.max("end_offset")).first()[0]
        base = F.lit(0 if highest is None else highest + 1)
        _folder_messages(df, target.topic or "", partitions, base).write.mode("append").parquet(target.path)
        return
    raise TypeError(f"unsupported topic target: {target!r}")


def publish_stream(
    sdf: DataFrame,
    target,
    checkpoint: str,
    output_mode: str = "update",
    trigger: dict | None = None,
    partitions: int = 4,
) -> StreamingQuery:
    """Publish each micro-batch of a streaming ``key``/``value`` DataFrame.

    Kafka targets use the Kafka sink. Folder targets write each micro-batch to
    its own ``batch_id`` folder, replaced if the batch is replayed after a
    restart, so a topic folder never holds a batch twice.
    """
    if "key" not in sdf.columns:
        sdf = sdf.withColumn("key", F.lit(None).cast("string"))
    if isinstance(target, KafkaTopic):
        sdf = sdf.select(F.col("key").cast("string"), F.col("value").cast("string"))
    writer = sdf.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if isinstance(target, KafkaTopic):
        writer = writer.format("kafka").option("kafka.bootstrap.servers", target.bootstrap_servers)
        for k, v in target.options.items():
            writer = writer.option(k, v)
        return writer.option("topic", target.topic).start()
    if isinstance(target, TopicFolder):
        # Known after the first micro-batch since the start, which looks it up in the folder.
        following: list[int] = []

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            following[:] = [write_folder_batch(batch, target, batch_id, partitions, *following)]

        return writer.foreachBatch(write_batch).start()
    raise TypeError(f"unsupported topic target: {target!r}")


def write_folder_batch(
    batch: DataFrame, target: TopicFolder, batch_id: int, partitions: int = 4, first_offset: int | None = None
) -> int:
    """Write one micro-batch to a topic folder, replacing an earlier copy of it.

    Offsets begin at ``first_offset``, by default above all in the folder.
    Returns the first offset for the next micro-batch.
    """
    spark = batch.sparkSession
    if first_offset is None:
        highest = target.end_offsets(spark).agg(F.max("end_offset")).first()[0]
        first_offset = 0 if highest is None else highest + 1
    path = f"{target.path}/batch_id={batch_id}"
    _folder_messages(batch, target.topic or "", partitions, F.lit(first_offset)).write.mode("overwrite").parquet(path)
    highest = spark.read.schema("offset bigint").parquet(path).agg(F.max("offset")).first()[0]
    return first_offset if highest is None else highest + 1
