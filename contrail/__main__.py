"""Command-line entry: ``spark-submit -m contrail <job> ...`` or ``python -m contrail <job> ...``.

Jobs:

* ``batch-views``   recompute the three batch views from history input;
* ``route-counts``  run the speed-layer route counter from the event topic
  to the count topic until stopped;
* ``validated-counts``  run the validating route counter, printing updates, or
  publishing them if a count topic is given;
* ``windowed-counts``  write live flights per route and 5-minute window to a changelog;
* ``serving-table``  keep the table of current totals per route from the count topic;
* ``status-board``  keep the newest state of every flight id from the event topic;
* ``archive``       append every event payload to a text archive;
* ``offset-archive``  archive every event record with its partition, offset and time.

Topics are Kafka topics (``--bootstrap-servers``) or Parquet topic folders
(``--events-folder`` / ``--counts-folder``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from contrail.schema import EVENTS_TOPIC, ROUTE_COUNTS_TOPIC
from contrail.sources.history import read_json_lines_files, read_line_table
from contrail.sources.topics import KafkaTopic, TopicFolder
from contrail.streaming.archive import read_raw_archive


def _topic(args, folder: str | None, name: str, source: bool = False):
    if args.bootstrap_servers:
        options = {"minPartitions": str(args.min_partitions)} if source and args.min_partitions else {}
        return KafkaTopic(args.bootstrap_servers, name, options)
    if folder:
        return TopicFolder(folder, name)
    raise SystemExit("give --bootstrap-servers or a topic folder")


def _trigger(args) -> dict | None:
    if args.available_now:
        return {"availableNow": True}
    return {"processingTime": args.interval} if args.interval else None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="contrail")
    sub = parser.add_subparsers(dest="job", required=True)

    views = sub.add_parser("batch-views", help="recompute the three batch views")
    views.add_argument("--input", required=True, help="JSON Lines files (folder or glob), an archive of raw payloads, or a Parquet line table")
    views.add_argument("--input-format", choices=["json", "archive", "lines"], default="json")
    views.add_argument("--target", choices=["files", "tables"], default="files")
    views.add_argument("--output", help="folder for the view folders (target files)")
    views.add_argument("--table-format", default="delta", help="table format (target tables)")

    current = sub.add_parser("batch-views-update", help="bring the three view folders up to date with new, changed and removed files")
    current.add_argument("--input", required=True, help="folder of JSON Lines files")
    current.add_argument("--sums", required=True, help="folder that keeps partial sums of every file")
    current.add_argument("--output", required=True, help="folder for the view folders")

    with_output = ("windowed-counts", "serving-table", "status-board", "archive", "offset-archive")
    for name in ("route-counts", "validated-counts", *with_output):
        job = sub.add_parser(name)
        job.add_argument("--bootstrap-servers")
        job.add_argument(
            "--min-partitions",
            type=int,
            help="split each micro-batch's Kafka offsets over at least this many tasks (for topics with few partitions)",
        )
        job.add_argument("--events-folder")
        job.add_argument("--events-topic", default=EVENTS_TOPIC)
        job.add_argument("--checkpoint", required=True)
        job.add_argument("--interval", help="processing-time trigger, e.g. '10 seconds'")
        job.add_argument("--available-now", action="store_true", help="process what is there, then stop")
        if name in ("route-counts", "serving-table", "validated-counts"):
            job.add_argument("--counts-folder")
            job.add_argument("--counts-topic", default=None if name == "validated-counts" else ROUTE_COUNTS_TOPIC)
        if name == "route-counts":
            job.add_argument("--key-by-route", action="store_true")
        if name in with_output:
            job.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"contrail-{args.job}").getOrCreate()

    if args.job == "batch-views":
        from contrail.plans.history import batch_views_job

        readers = {"json": read_json_lines_files, "archive": read_raw_archive, "lines": read_line_table}
        lines = readers[args.input_format](spark, args.input)
        batch_views_job(spark, lines, args.target, args.output, args.table_format)
        return

    if args.job == "batch-views-update":
        from contrail.plans.history import incremental_batch_views_job

        print(f"files read: {incremental_batch_views_job(spark, args.input, args.sums, args.output)}")
        return

    if args.job == "serving-table":
        from contrail.streaming.jobs import serving_totals_job

        counts = _topic(args, args.counts_folder, args.counts_topic, source=True)
        serving_totals_job(spark, counts, args.checkpoint, args.output, _trigger(args)).awaitTermination()
        return

    events = _topic(args, args.events_folder, args.events_topic, source=True)
    if args.job == "route-counts":
        from contrail.streaming.jobs import route_count_stream_job

        counts = _topic(args, args.counts_folder, args.counts_topic)
        query = route_count_stream_job(spark, events, counts, args.checkpoint, _trigger(args), args.key_by_route)
    elif args.job == "validated-counts":
        from contrail.streaming.jobs import validated_route_count_job

        publish = args.counts_folder or args.counts_topic
        counts = _topic(args, args.counts_folder, args.counts_topic or ROUTE_COUNTS_TOPIC) if publish else None
        query = validated_route_count_job(spark, events, args.checkpoint, topic=counts, trigger=_trigger(args))
    elif args.job == "windowed-counts":
        from contrail.streaming.changelog import start_changelog
        from contrail.streaming.windowed import stream_windowed_route_counts

        counts = stream_windowed_route_counts(events.read_stream(spark, "earliest", args.checkpoint))
        query = start_changelog(counts, args.output, args.checkpoint, _trigger(args))
    elif args.job == "status-board":
        from contrail.streaming.jobs import status_board_job

        query = status_board_job(spark, events, args.checkpoint, args.output, _trigger(args))
    elif args.job == "offset-archive":
        from contrail.streaming.archive import start_offset_archive

        records = events.read_stream(spark, "earliest", args.checkpoint)
        query = start_offset_archive(records, args.output, args.checkpoint, _trigger(args))
    else:
        from contrail.streaming.archive import start_raw_archive

        records = events.read_stream(spark, "earliest", args.checkpoint)
        query = start_raw_archive(records, args.output, args.checkpoint, _trigger(args))
    query.awaitTermination()


if __name__ == "__main__":
    main()
