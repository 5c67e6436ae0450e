"""End-to-end jobs over a folder of the flight system's raw tables.

Each public function takes a Spark session and the folder holding the raw
tables (``history_lines``, ``topic_records``, ``route_requests``,
``route_count_messages``, one Parquet dataset each) and returns a DataFrame.
"""

from datetime import datetime, timezone

# The batch layer answers for what happened before this instant, the speed layer for the rest.
DEFAULT_CUTOVER = datetime(2026, 3, 16, tzinfo=timezone.utc)


def table_path(data_dir: str, name: str) -> str:
    """Path of one raw table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
