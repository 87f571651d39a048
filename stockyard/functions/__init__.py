"""Column expressions shared by the operators and workloads."""

from stockyard.functions.numeric import (
    nan_to_null,
    percent_change,
    round_to,
    to_number,
)
from stockyard.functions.text import (
    format_row,
    parse_date,
    plain_decimal,
    replace_text,
    split_fields,
    strip_chars,
    year_of,
)

__all__ = [
    "format_row", "nan_to_null", "parse_date", "percent_change",
    "plain_decimal", "replace_text", "round_to", "split_fields", "strip_chars",
    "to_number", "year_of",
]
