"""Tables kept current: versions, buckets, and answers as of a moment."""

import datetime as dt
import random
import threading

from pyspark.sql import functions as F

from builders import BASE_TIME
from contrail.files import file_names
from contrail.operators import serving
from contrail.streaming.jobs import totals_table

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, origin string, destination string"


def totals(spark, rows):
    at = [(o, d, n, BASE_TIME + dt.timedelta(minutes=m)) for o, d, n, m in rows]
    return spark.createDataFrame(at, serving.TOTALS_SCHEMA)


def content(df):
    return {(r.origin, r.destination): (r.flight_count, (r.updated_at - BASE_TIME.replace(tzinfo=None)).total_seconds() // 60) for r in df.collect()}


def test_an_update_leaves_other_buckets_alone(spark, scratch_dir):
    table = totals_table(f"{scratch_dir}/table", buckets=16)
    table.update(totals(spark, [(f"O{i}", "X", 5, i) for i in range(60)]))
    before = table.newest(spark)
    table.update(totals(spark, [("O7", "X", 4, 90), ("O7", "X", 6, 80), ("O7", "X", 6, 85)]))
    after = table.newest(spark)
    assert len(before.written) > 10 and sum(before.written[b] != after.written[b] for b in before.written) == 1
    assert len([n for n in file_names(spark, f"{scratch_dir}/table/rows/update=2") if "=" in n]) == 1
    assert content(table.read(spark)) == {(f"O{i}", "X"): (5, i) for i in range(60)} | {("O7", "X"): (6, 80)}


def test_versions_can_be_read_and_put_back(spark, scratch_dir):
    table = totals_table(f"{scratch_dir}/table")
    assert content(table.read(spark)) == {}
    good = table.update(totals(spark, [("A", "B", 1, 0), (None, "B", 2, 1)]), label="good")
    bad = table.update(totals(spark, [("A", "B", 99, 2), ("C", "D", 99, 3)]), label="bad")
    table.restore(spark, good)
    assert content(table.read(spark)) == {("A", "B"): (1, 0), (None, "B"): (2, 1)}
    assert content(table.read(spark, bad))[("C", "D")] == (99, 3)
    table.update(totals(spark, [("A", "B", 3, 5)]))
    assert content(table.read(spark)) == {("A", "B"): (3, 5), (None, "B"): (2, 1)}
    assert [(v.number, v.label, v.restored) for v in table.versions(spark)] == [(1, "good", None), (2, "bad", None), (3, "good", 1), (4, None, None)]


def test_a_repeated_batch_changes_nothing(spark, scratch_dir):
    table = totals_table(f"{scratch_dir}/table")
    rows = totals(spark, [("A", "B", 1, 0)])
    assert table.update(rows, source="c", batch=0).number == 1
    assert table.update(rows, source="c", batch=0).number == 1 and table.update(rows.limit(0), source="c", batch=1).number == 1


def test_readers_see_whole_versions_while_batches_are_written(spark, scratch_dir):
    """Each batch gives all routes the same total, so a reader must never find two."""
    table = totals_table(f"{scratch_dir}/table")
    routes = spark.range(40).select(F.col("id").cast("string").alias("origin"), F.lit("X").alias("destination"))

    def batch(n):
        return routes.withColumn("flight_count", F.lit(n).cast("bigint")).withColumn("updated_at", F.lit(BASE_TIME))

    table.update(batch(0))
    failed = []

    def write():
        try:
            for n in range(1, 8):
                table.update(batch(n))
        except Exception as error:
            failed.append(error)

    writer = threading.Thread(target=write)
    writer.start()
    seen = set()
    while writer.is_alive():
        found = [r["flight_count"] for r in table.read(spark).collect()]
        assert len(found) == 40 and len(set(found)) == 1
        seen.add(found[0])
    writer.join()
    assert not failed and len(seen) > 1


def test_a_stream_forgets_only_its_own_old_versions(spark, scratch_dir):
    table = totals_table(f"{scratch_dir}/table")
    earlier = table.update(totals(spark, [("A", "B", 1, 0), ("C", "D", 1, 0)]))
    schema = totals(spark, []).schema
    for i in range(5):
        totals(spark, [("A", "B", 2 + i, i)]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
    table.keep_current(rows, f"{scratch_dir}/checkpoint", {"availableNow": True}, keep=2).awaitTermination()
    versions = table.versions(spark)
    assert versions[0] == earlier and len(versions) == 3
    for version in versions:
        assert set(content(table.read(spark, version))) == {("A", "B"), ("C", "D")}
    assert content(table.read(spark))[("A", "B")][0] == 6


def test_requests_get_the_total_of_their_moment(spark):
    """Against a loop over all messages, for a busy route over many time blocks and some quiet ones."""
    rng = random.Random(9)
    names = ["A", "B", "C-D", ""]
    published = [(rng.choice([*names, None]), "X", rng.randrange(50), rng.randrange(3000)) for _ in range(150)]
    published += [("A", "X", 100 + m // 7, m) for m in range(500, 2500, 5)]
    asked = [(i, rng.choice([*names, None, "A", "Z"]), rng.choice(["X", "X", "X", None]), rng.randrange(-10, 3000)) for i in range(400)]
    requests = spark.createDataFrame([(i, BASE_TIME + dt.timedelta(minutes=m), o, d) for i, o, d, m in asked], REQUEST_SCHEMA)
    answers = {r.request_id: r for r in serving.answers_as_served(requests, totals(spark, published)).collect()}
    assert len(answers) == len(asked)
    for i, o, d, minute in asked:
        route, count, since = None, None, None
        if o is not None and d is not None:
            held = [(n, -m) for po, pd, n, m in published if (po, pd) == (o, d) and m <= minute]
            route, count = f"{o}-{d}", max(held)[0] if held else 0
            since = BASE_TIME.replace(tzinfo=None) - dt.timedelta(minutes=max(held)[1]) if held else None
        assert (answers[i].route, answers[i].flight_count, answers[i].updated_at) == (route, count, since)
