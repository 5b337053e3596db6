"""Sources and sinks: line-numbered text folders, delimited files, Kafka."""

from feedsmith.sources.lines import (
    ARTICLE_GLOB,
    drop_headers,
    in_source_order,
    lines_from_table,
    scan_lines,
)
from feedsmith.sources.delimited import read_delimited, write_delimited

__all__ = [
    "ARTICLE_GLOB",
    "drop_headers",
    "in_source_order",
    "lines_from_table",
    "read_delimited",
    "scan_lines",
    "write_delimited",
]
