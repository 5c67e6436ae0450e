"""Event topics: Spark's Kafka source, or a folder of Parquet files in the same record schema.

Both transports give the columns of Spark's Kafka source (key, value, topic,
partition, offset, timestamp, timestampType), so every operator downstream is
the same. The folder form serves tests and offline replays.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schema import TOPIC_RECORD_SCHEMA

# The first record that counts, by topic and partition.
Offsets = dict[tuple[str, int], int]

_GLOB_CHARS = set("*?[]{}")
TOPIC_COLUMNS = TOPIC_RECORD_SCHEMA.fieldNames()


def _kafka_offsets(position: str | Offsets) -> str:
    if isinstance(position, str):
        return position
    found: dict[str, dict[str, int]] = {}
    for (topic, partition), offset in position.items():
        found.setdefault(topic, {})[str(partition)] = offset
    return json.dumps(found)


def _from(position: Offsets) -> Column:
    """Whether a record lies at its partition's offset or after it; all of a partition without one do."""
    if not position:
        return F.lit(True)
    pairs = [F.lit(x) for (topic, partition), offset in position.items() for x in (f"{partition}:{topic}", offset)]
    first = F.element_at(F.create_map(*pairs), F.concat_ws(":", "partition", "topic"))
    return first.isNull() | (F.col("offset") >= first)


def _as_glob(path: str) -> str:
    """A glob naming exactly ``path``, so a single Parquet file can feed a stream."""
    if _GLOB_CHARS & set(path):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}" if head else f"{{{name}}}"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster, read and written with Spark's Kafka connector.

    ``options`` go to the connector as they are. For a topic with fewer
    partitions than the cluster has cores, ``{"minPartitions": "<cores>"}``
    splits each read's offset ranges over more tasks, so parsing is not held
    to one task per topic partition.
    """

    bootstrap_servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def _reader(self, reader, starting: str | Offsets):
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("subscribe", self.topic)
            .option("startingOffsets", _kafka_offsets(starting))
        )
        for key, value in self.options.items():
            reader = reader.option(key, value)
        return reader

    def read(self, spark: SparkSession, starting: str | Offsets = "earliest", before: Offsets | None = None) -> DataFrame:
        reader = self._reader(spark.read, starting)
        return (reader.option("endingOffsets", _kafka_offsets(before)) if before else reader).load()

    def read_stream(self, spark: SparkSession, starting: str | Offsets, checkpoint: str) -> DataFrame:
        return self._reader(spark.readStream, starting).load()


@dataclass(frozen=True)
class TopicFolder:
    """A topic kept as Parquet files with the Kafka record schema.

    ``path`` is a folder, a glob or a single file. New files appended to a
    folder are new records for a running stream.
    """

    path: str
    topic: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, starting: str | Offsets = "earliest", before: Offsets | None = None) -> DataFrame:
        records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(self.path).select(*TOPIC_COLUMNS)
        if self.topic is not None:
            records = records.where(F.col("topic") == self.topic)
        if isinstance(starting, dict):
            records = records.where(_from(starting))
        return records.where(~_from(before)) if before else records

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        """The highest offset of every partition: one row per partition."""
        try:
            return self.read(spark).groupBy("partition").agg(F.max("offset").alias("end_offset"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], "partition int, end_offset bigint")

    def read_stream(self, spark: SparkSession, starting: str | Offsets, checkpoint: str) -> DataFrame:
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        records = reader.parquet(_as_glob(self.path)).select(*TOPIC_COLUMNS)
        if self.topic is not None:
            records = records.where(F.col("topic") == self.topic)
        if isinstance(starting, dict):
            records = records.where(_from(starting))
        elif starting == "latest":
            records = _skip_records_before_first_start(spark, self, records, checkpoint)
        return records


def _skip_records_before_first_start(
    spark: SparkSession, source: TopicFolder, records: DataFrame, checkpoint: str
) -> DataFrame:
    """Begin at the end of the topic as it was when the query first started.

    The end offsets are saved beside the checkpoint at the first start and
    reused on every restart, so a resumed query neither skips nor repeats.
    One offset per topic partition reaches the driver.
    """
    saved = f"{checkpoint}/contrail-start-offsets"
    try:
        ends = spark.read.parquet(saved).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ends_df = source.end_offsets(spark)
        ends_df.coalesce(1).write.mode("overwrite").parquet(saved)
        ends = spark.read.parquet(saved).collect()
    if not ends:
        return records
    pairs = []
    for row in ends:
        pairs += [F.lit(row["partition"]), F.lit(row["end_offset"])]
    end = F.element_at(F.create_map(*pairs), F.col("partition"))
    return records.where(end.isNull() | (F.col("offset") > end))


def offsets_at(records: DataFrame, instant: datetime) -> Offsets:
    """Where each topic partition stands at an instant: the lowest offset with that record time or a later one.

    A partition whose records are all earlier stands behind its last one. One
    row per partition reaches the driver.
    """
    late = F.min(F.when(F.col("timestamp") >= F.lit(instant), F.col("offset")))
    cuts = records.groupBy("topic", "partition").agg(F.coalesce(late, F.max("offset") + 1).alias("cut"))
    return {(r["topic"], r["partition"]): r["cut"] for r in cuts.collect()}


def read_topic(spark: SparkSession, source, starting: str = "earliest") -> DataFrame:
    """All records of a topic as a batch DataFrame."""
    return source.read(spark, starting)


def stream_topic_latest(spark: SparkSession, source, checkpoint: str) -> DataFrame:
    """Subscribe to a topic; a first start skips the records already in it."""
    return source.read_stream(spark, "latest", checkpoint)


def stream_topic_from(spark: SparkSession, source, offsets: Offsets, checkpoint: str) -> DataFrame:
    """Subscribe to a topic from a given offset in each partition, as :func:`offsets_at` finds them."""
    return source.read_stream(spark, offsets, checkpoint)


def stream_topic_replay(spark: SparkSession, source, checkpoint: str) -> DataFrame:
    """Read a topic from its earliest record, with key and value as text."""
    return records_as_text(source.read_stream(spark, "earliest", checkpoint))


def records_as_text(records: DataFrame) -> DataFrame:
    """Partition, offset and the key and value decoded from UTF-8 (null stays null)."""
    return records.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
