"""DuckDB fragments shared by the reference SQL of the jobs.

They restate the parsing rules in DuckDB terms: a plain integer is an
optional sign and digits only, and comma splitting drops trailing empty
fields without trimming.
"""


def int64(x: str) -> str:
    """DuckDB expression: ``x`` as BIGINT when it is a plain integer in range."""
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def int32(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def comma_fields(x: str) -> str:
    return f"string_split(regexp_replace({x}, ',+$', ''), ',')"


def space_tokens(x: str) -> str:
    return (
        f"(CASE WHEN {x} <> '' AND rtrim({x}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({x}, ' '), ' ') END)"
    )


def pmod(x: str, m: int) -> str:
    return f"((({x}) % {m} + {m}) % {m})"


def floor_to(x: str, m: int) -> str:
    return f"(({x}) - {pmod(x, m)})"


EVENT_S = int64("ts")
