"""Parsing of raw text fields, kept inside Spark's JVM expressions.

Feeds carry numbers as text. An integer field counts only when it is an
optional ``+`` or ``-`` followed by ASCII digits and fits the target width.
Spark's own cast would trim spaces and accept forms such as ``1.0`` in some
modes, so the pattern check comes first and ``try_cast`` only guards the range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then decimal digits only. ``\z`` anchors at
# the true end of the text; ``$`` would also match before a final carriage return.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Trailing commas at the very end of the text (``\z``, not ``$``, so that a
# final carriage return is not treated as a line end).
TRAILING_COMMAS = r",+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_long(col: Column | str) -> Column:
    """64-bit integer from text, or null when the text is not a plain integer."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def strict_int(col: Column | str) -> Column:
    """32-bit integer from text, or null when not a plain integer in range."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def comma_fields(line: Column | str) -> Column:
    """Split on commas, dropping trailing empty fields; fields are not trimmed.

    ``"s7,"`` gives one field, ``"s1,,9"`` three (the middle one empty) and an
    empty line a single empty field.
    """
    return F.split(F.regexp_replace(_c(line), TRAILING_COMMAS, ""), ",")


def field(fields: Column, index: int) -> Column:
    """Zero-based field of a split line, null when the line is too short."""
    return F.get(fields, index)


def space_tokens(line: Column | str) -> Column:
    """Tokens of a line split on the single space character.

    Trailing spaces are dropped first. Consecutive spaces give empty tokens, a
    leading space an empty first token, an empty line one empty token, and a
    line of spaces no token at all. Tabs, carriage returns and case stay in
    the tokens.
    """
    c = _c(line)
    trimmed = F.rtrim(c)
    return F.when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def decode_utf8(value: Column | str) -> Column:
    """Bytes decoded as UTF-8 text; null stays null."""
    return _c(value).cast("string")


def is_valid_utf8(value: Column | str) -> Column:
    """True when the bytes are non-null, valid UTF-8."""
    text = decode_utf8(value)
    return text.isNotNull() & F.is_valid_utf8(text)
