"""Tables kept current by a stream or by batches: one row a key, in buckets, with versions.

Rows lie in buckets by a hash of their key. An update writes anew only the
buckets that it touches, in a folder of its own, and then one small commit file
that names the valid folder of every bucket. Files never change once they are
committed, so a reader that has picked a version isn't disturbed by later
updates, and an earlier version can be put back without computing anything.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.files import file_names, read_small_text, remove_own_folder, write_small_text

Fold = Callable[[DataFrame], DataFrame]
BUCKET = "table_bucket"


@dataclass(frozen=True)
class Version:
    """A commit: for every bucket that has rows, the number of the update that wrote it."""

    number: int
    written: dict[int, int] = field(default_factory=dict)
    label: str | None = None
    source: str | None = None  # the checkpoint of the stream, and its batch
    batch: int | None = None
    restored: int | None = None  # the version that was put back


@dataclass(frozen=True)
class CurrentTable:
    """The table in folder ``path`` with one row for each value of ``keys``.

    ``fold`` leaves the current row of each key, whatever the order of its
    input. ``buckets`` is fixed when the table is first written; a good number
    keeps a bucket at some hundred megabytes.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    fold: Fold
    buckets: int = 8

    def versions(self, spark: SparkSession) -> list[Version]:
        """All committed versions, oldest first."""
        return [self._version(spark, name) for name in self._commits(spark)]

    def newest(self, spark: SparkSession) -> Version:
        commits = self._commits(spark)
        return self._version(spark, commits[-1]) if commits else Version(0)

    def _commits(self, spark: SparkSession) -> list[str]:
        return [name for name in file_names(spark, f"{self.path}/commits") if name.endswith(".json")]

    def _version(self, spark: SparkSession, name: str) -> Version:
        found = json.loads(read_small_text(spark, f"{self.path}/commits/{name}"))
        return Version(**found | {"written": {int(b): n for b, n in found["written"].items()}})

    def _commit(self, spark: SparkSession, version: Version) -> Version:
        write_small_text(spark, f"{self.path}/commits/{version.number:012d}.json", json.dumps(vars(version)))
        return version

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _rows(self, spark: SparkSession, written: dict[int, int]) -> DataFrame:
        paths = [f"{self.path}/rows/update={n}/{BUCKET}={b}" for b, n in sorted(written.items())]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession, version: Version | None = None) -> DataFrame:
        """The rows of a version, by default of the newest."""
        return self._rows(spark, (version or self.newest(spark)).written)

    def update(self, rows: DataFrame, label: str | None = None, source: str | None = None, batch: int | None = None) -> Version:
        """Fold ``rows`` into the table, as a new version.

        A batch that a stream repeats after a restart changes nothing, and
        neither do no rows. Only one writer may update a table at a time.
        """
        spark, before = rows.sparkSession, self.newest(rows.sparkSession)
        if batch is not None and before.source == source and before.batch is not None and batch <= before.batch:
            return before
        rows = rows.withColumn(BUCKET, self._bucket()).persist()
        try:
            touched = [r[BUCKET] for r in rows.select(BUCKET).distinct().collect()]  # at most one row a bucket
            if not touched:
                return before
            old = self._rows(spark, {b: n for b, n in before.written.items() if b in touched})
            number = before.number + 1
            folded = self.fold(old.unionByName(rows.drop(BUCKET))).withColumn(BUCKET, self._bucket())
            folded.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.path}/rows/update={number}")
        finally:
            rows.unpersist()
        return self._commit(spark, Version(number, before.written | dict.fromkeys(touched, number), label, source, batch))

    def restore(self, spark: SparkSession, version: Version) -> Version:
        """Put an earlier version back, as the newest; those in between stay for inspection."""
        newest = self.newest(spark)
        back = Version(newest.number + 1, version.written, version.label, newest.source, newest.batch, version.number)
        return self._commit(spark, back)

    def keep_current(self, rows: DataFrame, checkpoint: str, trigger: dict | None = None, keep: int = 100) -> StreamingQuery:
        """Update the table with every micro-batch of ``rows``.

        Of the versions that this run of the stream writes, the last ``keep`` stay readable.
        """
        own: list[Version] = []

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            version = self.update(batch, source=checkpoint, batch=batch_id)
            if version.batch == batch_id and (not own or own[-1].number < version.number):
                own.append(version)
            while len(own) > keep:
                self._forget(batch.sparkSession, own.pop(0), own)

        writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def _forget(self, spark: SparkSession, version: Version, later: list[Version]) -> None:
        """Remove a version of this run, with the buckets it wrote that no later version has."""
        needed = {(b, n) for other in later for b, n in other.written.items()}
        for bucket, number in version.written.items():
            if number == version.number and (bucket, number) not in needed:
                remove_own_folder(spark, f"{self.path}/rows/update={number}/{BUCKET}={bucket}")
        remove_own_folder(spark, f"{self.path}/commits/{version.number:012d}.json")
