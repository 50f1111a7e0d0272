"""Tokenizing and counting words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import space_tokens


def tokenize(df: DataFrame, line: str, keep: Sequence[str], pos: str = "pos", token: str = "token") -> DataFrame:
    """One row per token with its 0-based position; lines without tokens vanish."""
    return df.select(*keep, F.posexplode(space_tokens(line)).alias(pos, token))


def word_counts(tokens: DataFrame, token: str = "word", out: str = "count") -> DataFrame:
    """Occurrences per distinct token (case-sensitive), aggregated map-side first."""
    return tokens.groupBy(token).agg(F.count(F.lit(1)).alias(out))
