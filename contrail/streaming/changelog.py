"""Changelog sinks: each micro-batch's new totals, kept per batch id, and the state snapshot."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _writer(sdf: DataFrame, checkpoint: str, output_mode: str, trigger: dict | None, name: str | None):
    writer = sdf.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer


def start_changelog(
    counts: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "update",
    name: str | None = None,
) -> StreamingQuery:
    """Write every micro-batch's changed totals to ``path/batch_id=N``.

    Update mode emits the new total (not a delta) of each key changed in the
    batch. A batch replayed after a restart overwrites its own folder, so the
    changelog holds each batch once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return _writer(counts, checkpoint, output_mode, trigger, name).foreachBatch(write_batch).start()


def start_console(sdf: DataFrame, checkpoint: str, trigger: dict | None = None, output_mode: str = "update") -> StreamingQuery:
    """Print every update of each micro-batch as a line of its first column, one partition at a time."""

    def print_batch(batch: DataFrame, batch_id: int) -> None:
        for row in batch.toLocalIterator():
            print(row[0], flush=True)

    return _writer(sdf, checkpoint, output_mode, trigger, None).foreachBatch(print_batch).start()


def read_changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The changelog written by :func:`start_changelog`, with its ``batch_id`` column.

    ``schema`` gives the row columns (DDL), so an empty changelog reads as empty.
    """
    try:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch_id bigint")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` or ``once`` trigger, raising its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def read_state_snapshot(spark: SparkSession, checkpoint: str, value_name: str = "flight_count") -> DataFrame:
    """The totals a stateful query holds in its checkpoint, read without recounting.

    Key columns come from the grouping keys; the single aggregate value is
    named ``value_name``.
    """
    state = spark.read.format("statestore").load(checkpoint)
    value_fields = state.schema["value"].dataType.fieldNames()
    return state.select("key.*", F.col(f"value.{value_fields[0]}").cast("bigint").alias(value_name))


def read_state_changes(spark: SparkSession, checkpoint: str, first_batch: int = 0, value_name: str = "flight_count") -> DataFrame:
    """What each batch changed in a stateful query's totals, from the log that its state store keeps.

    One row per batch and changed key: ``batch_id``, the key columns, the total
    after the batch and, as ``previous_<value_name>``, the one before it (0 for a new
    key). The store keeps as many batches as ``spark.sql.streaming.minBatchesToRetain``
    says; for the first of those still there, earlier totals come from the
    state as it was before.
    """

    def totals(state: DataFrame, batch_id: Column) -> DataFrame:
        value = state.schema["value"].dataType.fieldNames()[0]
        return state.select(batch_id.alias("batch_id"), "key.*", F.col(f"value.{value}").cast("bigint").alias(value_name))

    store = spark.read.format("statestore")
    feed = store.option("readChangeFeed", "true").option("changeStartBatchId", first_batch).load(checkpoint)
    changes = totals(feed.where("change_type = 'update'"), F.col("batch_id").cast("bigint"))
    keys = [c for c in changes.columns if c not in ("batch_id", value_name)]
    if first_batch > 0:
        before = spark.read.format("statestore").option("batchId", first_batch - 1).load(checkpoint)
        changes = changes.unionByName(totals(before, F.lit(first_batch - 1).cast("bigint")))
    previous = F.lag(value_name, 1, 0).over(Window.partitionBy(*keys).orderBy("batch_id"))
    return changes.withColumn(f"previous_{value_name}", previous).where(F.col("batch_id") >= first_batch)
