import glob
import os

from pyspark.sql import functions as F

from builders import make_lines
from contrail.operators import events as ev
from contrail.plans.history import batch_views_job, canonical_event_json, history_objects, incremental_batch_views_job, read_view_folders
from contrail.sinks.files import sink_catalog_table, sink_text_shards
from contrail.sinks.topics import publish
from contrail.sources.history import read_json_lines_files, scan_json_events
from contrail.sources.topics import TopicFolder
from fixtures import GOLDEN_EVENTS


def test_view_folders_are_replaced_not_appended(spark, scratch_dir):
    lines = make_lines(spark, GOLDEN_EVENTS)
    out = f"{scratch_dir}/views"
    batch_views_job(spark, lines, "files", out)
    first = sorted(map(tuple, read_view_folders(spark, out).collect()), key=str)
    batch_views_job(spark, lines, "files", out)
    assert sorted(map(tuple, read_view_folders(spark, out).collect()), key=str) == first
    assert {os.path.basename(p) for p in glob.glob(f"{out}/*")} == {"avg_delay", "routes", "cancelled"}
    assert len(first) == 5 + 5 + 2


def test_catalog_tables_are_replaced(spark, scratch_dir):
    df = spark.createDataFrame([("A", 1)], "airline string, cancelled_flights bigint")
    sink_catalog_table(df, "flight_analytics_test.cancelled", "parquet", f"{scratch_dir}/db")
    sink_catalog_table(df, "flight_analytics_test.cancelled", "parquet")
    assert spark.table("flight_analytics_test.cancelled").count() == 1


def test_event_messages_write_nulls_and_canonical_times(spark):
    lines = make_lines(spark, [GOLDEN_EVENTS[3], '{"flight_id":7,"scheduled_departure":"2024-01-01T14:00:00+04:00","gate":"A1"}', "{cut"])
    got = [r["value"] for r in canonical_event_json(history_objects(lines)).collect()]
    assert got == [
        '{"flight_id":"EM100","airline":"Emirates","origin":"DXB","destination":"ZRH",'
        '"scheduled_departure":"2024-01-01T10:05:00.000000+00:00","actual_departure":null,"status":"cancelled",'
        '"aircraft":{"model":"Boeing 777","registration":"A6-EA"}}',
        '{"flight_id":"7","airline":null,"origin":null,"destination":null,'
        '"scheduled_departure":"2024-01-01T10:00:00.000000+00:00","actual_departure":null,"status":null,"aircraft":null}',
    ]


def test_text_shards_hold_at_most_the_limit(spark, scratch_dir):
    df = spark.range(1234).select(F.col("id").cast("string").alias("value")).repartition(3)
    sink_text_shards(df, f"{scratch_dir}/shards", rows_per_file=500)
    sink_text_shards(df, f"{scratch_dir}/shards", rows_per_file=500)
    sizes = []
    for path in glob.glob(f"{scratch_dir}/shards/part-*"):
        with open(path) as fh:
            sizes.append(sum(1 for _ in fh))
    assert sum(sizes) == 1234 and max(sizes) <= 500


def test_json_files_read_back_like_the_line_table(spark, scratch_dir):
    folder = f"{scratch_dir}/landing"
    os.makedirs(folder)
    with open(f"{folder}/a.json", "w") as fh:
        fh.write("\n".join(GOLDEN_EVENTS[:4] + ["", "{cut"]) + "\n")
    with open(f"{folder}/b.json", "w") as fh:
        fh.write("\n".join(GOLDEN_EVENTS[4:]) + "\n")
    files = ev.typed_events(ev.history_records(read_json_lines_files(spark, folder)))
    table = ev.typed_events(ev.history_records(make_lines(spark, GOLDEN_EVENTS + ["{cut"])))
    cols = ["flight_id", "status", "delay_min"]
    assert sorted(map(tuple, files.select(cols).collect()), key=str) == sorted(map(tuple, table.select(cols).collect()), key=str)
    inferred = scan_json_events(spark, folder)
    assert inferred.count() == 9 and "corrupt_record" in inferred.columns


def test_publish_to_folder_topic_keeps_keys_and_unique_offsets(spark, scratch_dir):
    topic = TopicFolder(f"{scratch_dir}/topic", "flight-events")
    df = spark.createDataFrame([("K1", "a"), (None, "b"), ("K1", "c")], "key string, value string")
    publish(df, topic)
    publish(df, topic)
    rows = topic.read(spark).collect()
    assert len(rows) == 6
    assert len({(r["partition"], r["offset"]) for r in rows}) == 6
    assert len({r["partition"] for r in rows if r["key"] == b"K1"}) == 1


def test_wide_micro_batches_never_share_offsets(spark, scratch_dir):
    from contrail.sinks.topics import write_folder_batch

    topic = TopicFolder(f"{scratch_dir}/wide", "flight-events")
    wide = spark.range(0, 2060, 1, 2060).where(F.col("id") >= 2040)
    write_folder_batch(wide.select(F.col("id").cast("string").alias("key"), F.lit("x").alias("value")), topic, 0)
    write_folder_batch(spark.createDataFrame([("a", "y"), (None, "z")], "key string, value string"), topic, 524_288)
    records = topic.read(spark)
    assert records.count() == 22
    assert records.select("partition", "offset").distinct().count() == 22
    last, first = (records.where(c).agg(f("offset")).first()[0] for c, f in ((F.col("value") == "x", F.max), (F.col("value") != "x", F.min)))
    assert last < first


def test_batch_views_follow_new_changed_and_removed_files(spark, scratch_dir):
    """Made-up events, one airline a file."""
    landing, sums, views = (f"{scratch_dir}/{name}" for name in ("landing", "sums", "views"))

    def land(name, *routes):
        os.makedirs(landing, exist_ok=True)
        with open(f"{landing}/{name}", "w") as file:
            file.writelines(f'{{"airline":"{name}","origin":"{o}","destination":"X"}}\n' for o in routes)

    def update():
        read = incremental_batch_views_job(spark, landing, sums, views)
        rows = read_view_folders(spark, views).where("view = 'routes'").collect()
        return read, {r.origin: r.flight_count for r in rows}

    land("one.json", "A", "A")
    land("two 2%.json", "A", "B")
    land("empty.json")  # holds nothing to read
    assert update() == (2, {"A": 3, "B": 1})
    assert update() == (0, {"A": 3, "B": 1})
    land("two 2%.json", "B", "B", "C")
    land("three.json", "C")
    assert update() == (2, {"A": 2, "B": 2, "C": 2})
    os.rename(f"{landing}/one.json", f"{scratch_dir}/elsewhere.json")
    assert update() == (0, {"B": 2, "C": 2})
