"""Export layouts and readers: typed exports, CSV files and raw text lines."""

from beatline.sources.layouts import EXPORT_COLUMNS, EXPORT_SCHEMA, TYPED_COLUMNS
from beatline.sources.lines import count_fields, drop_header_lines, header_texts, parse_lines
from beatline.sources.readers import (
    read_csv_header,
    read_csv_prefix,
    read_export_csv,
    read_exports,
    read_exports_by_header,
    read_lines,
    read_table,
    table_path,
    typed_incidents,
    union_by_position,
)

__all__ = [
    "EXPORT_COLUMNS",
    "EXPORT_SCHEMA",
    "TYPED_COLUMNS",
    "count_fields",
    "drop_header_lines",
    "header_texts",
    "parse_lines",
    "read_csv_header",
    "read_csv_prefix",
    "read_export_csv",
    "read_exports",
    "read_exports_by_header",
    "read_lines",
    "read_table",
    "table_path",
    "typed_incidents",
    "union_by_position",
]
