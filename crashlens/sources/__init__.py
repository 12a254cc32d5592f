"""Sources and sinks for the crash tables."""

from crashlens.sources.sinks import read_result, run_dir, shared_dir, write_result
from crashlens.sources.tables import (
    CRASH_TABLES,
    REQUIRED_COLUMNS,
    CrashTables,
    MissingColumnsError,
    check_required_columns,
    deduplicate_tables,
    distinct_rows,
    load_crash_tables,
    load_report,
    load_tables,
    missing_columns,
    missing_columns_frame,
    read_csv,
    read_table,
    read_tables,
    read_tables_at,
    table_path,
)

__all__ = [
    "CRASH_TABLES",
    "REQUIRED_COLUMNS",
    "CrashTables",
    "MissingColumnsError",
    "check_required_columns",
    "deduplicate_tables",
    "distinct_rows",
    "load_crash_tables",
    "load_report",
    "load_tables",
    "missing_columns",
    "missing_columns_frame",
    "read_csv",
    "read_result",
    "read_table",
    "read_tables",
    "read_tables_at",
    "run_dir",
    "shared_dir",
    "table_path",
    "write_result",
]
