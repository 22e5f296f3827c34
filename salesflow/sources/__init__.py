"""Table loading, file readers and file sinks."""

from salesflow.sources.files import (
    read_csv,
    read_fact_files,
    read_json_array,
    read_json_lines,
    read_parquet_nanos,
    run_concurrently,
    write_csv,
    write_json_array,
    write_json_lines,
    write_parquet,
)
from salesflow.sources.tables import SCHEMAS, load

__all__ = [
    "SCHEMAS",
    "load",
    "read_csv",
    "read_fact_files",
    "read_json_array",
    "read_json_lines",
    "read_parquet_nanos",
    "run_concurrently",
    "write_csv",
    "write_json_array",
    "write_json_lines",
    "write_parquet",
]
