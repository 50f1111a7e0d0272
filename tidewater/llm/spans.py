"""Matches of regular expressions with their positions, by built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind: string, start: int, end: int, value: string>"


def matches(text: Column, kind: str, pattern: str) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` as an array of SPAN.

    Start and end count code points, the end is exclusive. The text between
    the matches gives their positions.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, x: Column) -> Column:
        a = state["at"] + F.length(x["before"])
        b = a + F.length(x["value"])
        span = F.struct(F.lit(kind).alias("kind"), a.alias("start"), b.alias("end"), x["value"].alias("value"))
        return F.struct(b.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("before"), found.alias("value"))
    # Most texts have no match; they skip the split.
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda s: s["spans"])).otherwise(start["spans"])


def masked(text: Column, pattern: str, mask: str, holds: Callable[[Column], Column]) -> Column:
    """``text`` with ``mask`` for every match of ``pattern`` that ``holds`` accepts (as a value)."""
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("value"))
    # After the last match comes only text, so its value is null.
    part = lambda x: F.concat(x["before"], F.when(holds(x["value"]), mask).otherwise(F.coalesce(x["value"], F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(F.transform(pairs, part), "")).otherwise(text)


def all_matches(
    text: Column, patterns: Mapping[str, str], holds: Mapping[str, Callable[[Column], Column]], needs: str = ""
) -> Column:
    """Matches of every kind in one array; ``holds`` has a test of the matched text for some kinds.

    ``needs`` is a cheap expression that every text with a match fits; others
    are searched no further.
    """

    def some(kind: str) -> Column:
        found = matches(text, kind, patterns[kind])
        return F.filter(found, lambda x: holds[kind](x["value"])) if kind in holds else found

    found = F.concat(*[some(kind) for kind in patterns])
    return F.when(text.rlike(needs), found).otherwise(F.array().cast(f"array<{SPAN}>")) if needs else found


def listed(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of every span, comma-joined, by start and then in the order of ``kinds``."""
    order = F.create_map(*[F.lit(x) for i, k in enumerate(kinds) for x in (k, i)])
    keys = F.transform(
        spans, lambda x: F.struct(x["start"], order[x["kind"]].alias("order"), x["end"], x["kind"])
    )
    return F.concat_ws(",", F.transform(F.array_sort(keys), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
