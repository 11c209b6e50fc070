"""Readers and writers for the input and output tables."""

from quarry.sources.tables import read_stored, read_table, table_path
from quarry.sources.files import (csv_to_parquet, detect_format, read_by_path_format,
                                  read_csv, read_json, read_text, write_table)

__all__ = ["read_stored", "read_table", "table_path", "csv_to_parquet", "detect_format",
           "read_by_path_format", "read_csv", "read_json", "read_text", "write_table"]
