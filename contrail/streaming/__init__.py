"""Structured Streaming jobs: route counters, changelogs, archives and windowed counts.

Every counter is the batch operator applied to a streaming DataFrame; state is
one row per route, kept in the checkpoint, and there is no watermark, so a
record counts whenever it arrives.
"""
