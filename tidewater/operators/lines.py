"""Parsing of comma-separated feed lines into typed columns.

Every parser keeps the outcome next to the values (``ok`` plus a
``reason``), so one pass both feeds the typed output and the quarantine of
lines that do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import comma_fields, field, strict_int, strict_long
from tidewater.functions.time import representable_seconds

TOO_FEW_FIELDS = "too few fields"
BAD_EVENT_TIME = "event time is not a 64-bit integer"
BAD_LEVEL = "level is not a 32-bit integer"
NOT_AN_INTEGER = "not an integer"
NOT_UTF8 = "value is null or not UTF-8"


def parse_sensor_line(
    df: DataFrame, line: str = "line", min_fields: int = 2, as_instant: bool = True
) -> DataFrame:
    """Add ``sensor_id``, ``event_s``, ``vc``, ``ok`` and ``reason`` from ``id,ts[,vc]`` lines.

    A line is valid with at least ``min_fields`` fields, field 2 a 64-bit
    integer and, when a third field exists, field 3 a 32-bit integer. Extra
    fields are ignored. Invalid lines keep null values and carry a reason.
    With ``as_instant`` the event time must also be a representable
    timestamp. The line is split once; every test reads the split column.
    """
    fields = df.withColumn("_tw_fields", comma_fields(line))
    f = F.col("_tw_fields")
    event_s = strict_long(field(f, 1))
    if as_instant:
        event_s = representable_seconds(event_s)
    typed = fields.withColumns({"_tw_n": F.size(f), "_tw_e": event_s, "_tw_v": strict_int(field(f, 2))})
    n, e, v = F.col("_tw_n"), F.col("_tw_e"), F.col("_tw_v")
    reason = (
        F.when(n < F.lit(min_fields), F.lit(TOO_FEW_FIELDS))
        .when(e.isNull(), F.lit(BAD_EVENT_TIME))
        .when((n >= F.lit(3)) & v.isNull(), F.lit(BAD_LEVEL))
    )
    checked = typed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return checked.withColumns(
        {
            "ok": ok,
            "sensor_id": F.when(ok, field(f, 0)),
            "event_s": F.when(ok, e),
            "vc": F.when(ok, v),
        }
    ).drop("_tw_fields", "_tw_n", "_tw_e", "_tw_v")


def parse_pair_line(df: DataFrame, line: str = "line", first: str = "id", second: str = "name") -> DataFrame:
    """Add the first two comma fields as text, with ``ok`` and ``reason``.

    Lines with fewer than two fields are rejected; later fields are dropped.
    """
    staged = df.withColumn("_tw_fields", comma_fields(line))
    fields = F.col("_tw_fields")
    ok = F.size(fields) >= F.lit(2)
    return staged.withColumns(
        {
            "ok": ok,
            "reason": F.when(~ok, F.lit(TOO_FEW_FIELDS)),
            first: F.when(ok, field(fields, 0)),
            second: F.when(ok, field(fields, 1)),
        }
    ).drop("_tw_fields")


def parse_number_line(df: DataFrame, line: str = "line", out: str = "n", bits: int = 32) -> DataFrame:
    """Add the whole line as an integer of ``bits`` width, with ``ok`` and ``reason``."""
    n = strict_int(line) if bits == 32 else strict_long(line)
    return df.withColumn(out, n).withColumns(
        {"ok": F.col(out).isNotNull(), "reason": F.when(F.col(out).isNull(), F.lit(NOT_AN_INTEGER))}
    )


def keep_flagged(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose ``flag`` is true, selected after the flag is computed.

    A plain ``where`` on a flag derived from a parse is pushed below the
    projection that parses, and the parse is then evaluated again inside
    the filter. Passing each row through a zero- or one-element ``explode``
    keeps the selection above the parse, so every line is parsed once.
    """
    pick = F.when(F.col(flag), F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.withColumn("_tw_keep", F.explode(pick)).drop("_tw_keep")


def valid(df: DataFrame) -> DataFrame:
    """Rows that parsed (``ok``)."""
    return keep_flagged(df, "ok")


def quarantine(df: DataFrame, keep: list[str]) -> DataFrame:
    """Rejected rows with their identifying columns and the reason."""
    return df.where(~F.col("ok")).select(*keep, "reason")
