"""Column functions (``Column -> Column``), all native Spark expressions."""

from feedsmith.functions.text import (
    POINTS_PATTERN,
    extract_token,
    glob_to_regex,
    strip_terminator,
    truncate_text,
)
from feedsmith.functions.time import format_timestamp, shifted_time
from feedsmith.functions.json import canonical_json, message_json

__all__ = [
    "POINTS_PATTERN",
    "canonical_json",
    "extract_token",
    "format_timestamp",
    "glob_to_regex",
    "message_json",
    "shifted_time",
    "strip_terminator",
    "truncate_text",
]
