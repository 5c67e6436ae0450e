"""The command-line jobs, run in process on folder topics and local files."""

import argparse
import os

from builders import make_lines, make_records
from pyspark.sql import functions as F

from contrail.__main__ import _topic, main
from contrail.operators import events as ev
from contrail.operators import views
from contrail.plans.history import read_view_folders
from contrail.sources.topics import KafkaTopic
from contrail.streaming.archive import read_offset_archive, read_raw_archive
from contrail.streaming.jobs import serving_totals
from fixtures import GOLDEN_EVENTS


def test_batch_views_job_from_json_files(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    with open(f"{landing}/part-1.json", "w") as fh:
        fh.write("\n".join(GOLDEN_EVENTS[:3] + ["", "{cut"]) + "\n")
    with open(f"{landing}/part-2.json", "w") as fh:
        fh.write("\n".join(GOLDEN_EVENTS[3:]) + "\n")
    out = f"{scratch_dir}/views"
    main(["batch-views", "--input", landing, "--output", out])
    got = sorted(map(tuple, read_view_folders(spark, out).collect()), key=str)
    expected = views.batch_views(ev.typed_events(ev.history_records(make_lines(spark, GOLDEN_EVENTS + ["{cut"]))))
    assert got == sorted(map(tuple, expected.select(*read_view_folders(spark, out).columns).collect()), key=str)


def test_archive_job_keeps_every_payload_once(spark, scratch_dir):
    values = ['{"origin":"DXB","destination":"ZRH"}', "not json", None, '{"origin":"DOH"}', ""]
    topic = f"{scratch_dir}/events"
    make_records(spark, values).write.parquet(topic)
    args = ["archive", "--events-folder", topic, "--checkpoint", f"{scratch_dir}/ck", "--output", f"{scratch_dir}/archive", "--available-now"]
    main(args)
    main(args)
    archived = sorted(r["value"] for r in read_raw_archive(spark, f"{scratch_dir}/archive").collect())
    assert archived == sorted(v for v in values if v is not None)


def test_only_the_source_topic_gets_read_options():
    args = argparse.Namespace(bootstrap_servers="broker:9092", min_partitions=8)
    source = _topic(args, None, "flight-events", source=True)
    sink = _topic(args, None, "route-counts")
    assert source == KafkaTopic("broker:9092", "flight-events", {"minPartitions": "8"})
    assert sink == KafkaTopic("broker:9092", "route-counts", {})


def test_counts_are_published_and_served(spark, scratch_dir):
    # Made-up events.
    make_records(spark, ['{"origin":"A","destination":"B"}'] * 3 + ["{}"]).write.parquet(f"{scratch_dir}/events")
    run = ["--events-folder", f"{scratch_dir}/events", "--events-topic", "flight-events", "--available-now"]
    main(["validated-counts", *run, "--counts-folder", f"{scratch_dir}/validated", "--checkpoint", f"{scratch_dir}/c1"])
    published = spark.read.parquet(f"{scratch_dir}/validated").selectExpr("string(key)", "string(value)").collect()
    assert [tuple(r) for r in published] == [("A-B", '{"route":"A-B","flight_count":3}')]
    main(["offset-archive", *run, "--output", f"{scratch_dir}/archive", "--checkpoint", f"{scratch_dir}/c2"])
    assert read_offset_archive(spark, f"{scratch_dir}/archive").count() == 4


def test_the_serving_table_survives_restarts_and_old_totals(spark, scratch_dir):
    def serve(*totals):
        # Made-up count messages.
        values = [f'{{"origin":"A","destination":"{to}","flight_count":{n}}}' for to, n in totals]
        records = make_records(spark, values).withColumn("topic", F.lit("flight-route-counts"))
        records.write.mode("append").parquet(f"{scratch_dir}/counts")
        args = ["--counts-folder", f"{scratch_dir}/counts", "--output", f"{scratch_dir}/table", "--checkpoint", f"{scratch_dir}/c"]
        main(["serving-table", *args, "--available-now"])
        return sorted(tuple(r)[:3] for r in serving_totals(spark, f"{scratch_dir}/table").collect())

    assert serve(("B", 2), ("C", 1)) == [("A", "B", 2), ("A", "C", 1)]
    assert serve(("B", 5)) == [("A", "B", 5), ("A", "C", 1)]
    assert serve(("B", 2), ("D", 1)) == [("A", "B", 5), ("A", "C", 1), ("A", "D", 1)]
    # One row per route, however many batches came.
    assert serving_totals(spark, f"{scratch_dir}/table").count() == 3
