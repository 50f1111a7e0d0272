"""Column expressions shared by the operators: parsing, tokenizing and time."""

from tidewater.functions.parsing import (
    comma_fields,
    decode_utf8,
    field,
    space_tokens,
    strict_int,
    strict_long,
)
from tidewater.functions.time import (
    epoch_ms_from_seconds,
    format_utc,
    seconds_to_timestamp,
    window_start,
)

__all__ = [
    "comma_fields",
    "decode_utf8",
    "field",
    "space_tokens",
    "strict_int",
    "strict_long",
    "epoch_ms_from_seconds",
    "format_utc",
    "seconds_to_timestamp",
    "window_start",
]
