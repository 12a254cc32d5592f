"""Structured Streaming jobs over arriving crash records."""

from crashlens.streaming.alerts import read_uncharged_fatal_crashes, start_uncharged_fatal_crashes
from crashlens.streaming.queries import (
    AVAILABLE_NOW,
    read_offence_state_counts,
    read_table_stream,
    start_daily_casualties,
    start_latest_unit_versions,
    start_male_fatality_crashes,
    start_offence_state_counts,
    start_two_wheeler_count,
    start_units_ingest,
    use_rocksdb_state,
)

__all__ = [
    "AVAILABLE_NOW",
    "read_offence_state_counts",
    "read_table_stream",
    "read_uncharged_fatal_crashes",
    "start_daily_casualties",
    "start_latest_unit_versions",
    "start_male_fatality_crashes",
    "start_offence_state_counts",
    "start_two_wheeler_count",
    "start_uncharged_fatal_crashes",
    "start_units_ingest",
    "use_rocksdb_state",
]
