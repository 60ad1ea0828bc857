"""Readers: landed tables, raw CSV exports, the body-part map and saved summaries."""

from liftlog.sources.body_parts import load_body_part_map, read_body_part_json
from liftlog.sources.exports import (
    read_export_csv,
    type_export_lines,
)
from liftlog.sources.summaries import read_summary_csv, restore_summary_types
from liftlog.sources.tables import read_table

__all__ = [
    "load_body_part_map",
    "read_body_part_json",
    "read_export_csv",
    "read_summary_csv",
    "read_table",
    "restore_summary_types",
    "type_export_lines",
]
