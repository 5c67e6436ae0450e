"""Batch, speed and serving views of flight departures, built on Spark DataFrames.

The package is organised by role:

* ``contrail.functions``  - column expressions (time parsing, JSON, route keys)
* ``contrail.operators``  - DataFrame -> DataFrame steps (decoding, views, lookups)
* ``contrail.sources``    - readers for history lines, JSON files and event topics
* ``contrail.sinks``      - writers for files, catalog tables and topics
* ``contrail.streaming``  - Structured Streaming counters, changelogs and archives
* ``contrail.plans``      - end-to-end jobs over a folder of raw tables
"""

__version__ = "0.1.0"
