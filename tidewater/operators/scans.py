"""Order-dependent scans that stay distributed.

A running value over the global arrival order (a watermark) or over each
key's arrival order (a running total) is, written as a plain SQL window, a
window with no partition or one partition per key: one task for the whole
table, or one task for a hot key. These scans split the order into
contiguous buckets instead:

1. every bucket (or key and bucket) is reduced to one summary row, with
   map-side partial aggregation;
2. an exclusive prefix over the summaries gives each bucket the value of
   everything before it;
3. each bucket runs its own ordered window, and the two parts combine.

A bucket is a range of an integral order column, sized from the column's
min, max and count so that it holds about ``rows_per_bucket`` rows (and so
that there are at least a few buckets per core, to keep every core busy on
small inputs). The number of buckets is capped, so the summary table has a
known size bound.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1 << 21
MAX_BUCKETS = 1 << 17

_BUCKET = "_tw_bucket"


@dataclass(frozen=True)
class Buckets:
    """Equal-width ranges over an integral order value."""

    low: int
    width: int

    def of(self, order_value: Column) -> Column:
        return F.floor((order_value - F.lit(self.low)) / F.lit(self.width)).cast("long")


def plan_buckets(
    df: DataFrame,
    order_value: Column,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    min_rows_per_bucket: int = 16_384,
) -> Buckets:
    """Size buckets from one small aggregate (min, max, count) of the order value."""
    row = df.agg(
        F.min(order_value).alias("lo"), F.max(order_value).alias("hi"), F.count(order_value).alias("n")
    ).first()
    lo, hi, n = row["lo"], row["hi"], row["n"]
    if not n:
        return Buckets(0, 1)
    by_size = -(-n // max(1, rows_per_bucket))
    by_cores = min(4 * df.sparkSession.sparkContext.defaultParallelism, max(1, n // min_rows_per_bucket))
    wanted = min(max_buckets, max(1, by_size, by_cores if rows_per_bucket >= min_rows_per_bucket else 1))
    span = int(hi) - int(lo) + 1
    return Buckets(int(lo), max(1, -(-span // wanted)))


def _order(order_cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def running_max_before(
    df: DataFrame,
    values: Mapping[str, Column | str],
    order_cols: Sequence[str | Column],
    order_value: Column,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Add, per output name, the max of a value over all strictly earlier rows.

    "Earlier" is the global order ``order_cols``; ``order_value`` is an
    integral column that never decreases along that order (usually its first
    column) and defines the buckets. The result is null where no earlier row
    has a non-null value.
    """
    buckets = buckets or plan_buckets(df, order_value, rows_per_bucket)
    temps = {name: f"_tw_v{i}" for i, name in enumerate(values)}
    # The summary comes from the rows as they lie: a task sends one row per
    # bucket, and only the in-bucket window shuffles the rows themselves.
    staged = (
        df.withColumn(_BUCKET, buckets.of(order_value))
        .withColumns({temps[name]: (F.col(v) if isinstance(v, str) else v) for name, v in values.items()})
    )
    summary = staged.groupBy(_BUCKET).agg(*[F.max(t).alias(t) for t in temps.values()])
    # At most MAX_BUCKETS rows, so a single ordered window over it is cheap.
    earlier_buckets = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        _BUCKET, *[F.max(t).over(earlier_buckets).alias(f"{t}_carry") for t in temps.values()]
    )
    earlier_rows = Window.partitionBy(_BUCKET).orderBy(*_order(order_cols)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = staged.withColumns({f"{t}_local": F.max(t).over(earlier_rows) for t in temps.values()})
    joined = local.join(F.broadcast(carried), _BUCKET, "left")
    out = joined.withColumns(
        {name: F.greatest(F.col(f"{t}_local"), F.col(f"{t}_carry")) for name, t in temps.items()}
    )
    drop = [_BUCKET, *temps.values(), *[f"{t}_local" for t in temps.values()], *[f"{t}_carry" for t in temps.values()]]
    return out.drop(*drop)


def hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Keys with more than ``threshold`` rows; there are at most ``rows / threshold`` of them."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tw_rows"))
    return counts.where(F.col("_tw_rows") > F.lit(threshold)).select(*keys, F.lit(True).alias("_tw_hot"))


def keyed_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str | Column],
    order_value: Column,
    sums: Mapping[str, Column | str],
    inclusive: bool = True,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
    max_hot_keys: int = 1_000_000,
) -> DataFrame:
    """Add per-key running sums in ``order_cols`` order, split for hot keys.

    Each output is the sum of its value over the key's rows up to and
    including the current one (``inclusive``) or strictly before it. Nulls
    count as zero, so an output is never null. Keys must not be null.

    Only keys with more than ``rows_per_bucket`` rows are split into
    buckets; every other key runs one ordered window and needs no summary,
    so the summary table stays small however many keys there are.
    """
    from tidewater.operators.joins import broadcast_if_small

    buckets = buckets or plan_buckets(df, order_value, rows_per_bucket)
    temps = {name: f"_tw_s{i}" for i, name in enumerate(sums)}
    hot = broadcast_if_small(hot_keys(df, keys, rows_per_bucket), max_hot_keys)
    flagged = df.join(hot, list(keys), "left")
    bucket = F.when(F.col("_tw_hot"), buckets.of(order_value)).otherwise(F.lit(-1).cast("long"))
    staged = (
        flagged.withColumn(_BUCKET, bucket)
        .withColumns(
            {temps[name]: F.coalesce((F.col(v) if isinstance(v, str) else v).cast("long"), F.lit(0)) for name, v in sums.items()}
        )
    )
    summary = staged.where(F.col("_tw_hot")).groupBy(*keys, _BUCKET).agg(*[F.sum(t).alias(t) for t in temps.values()])
    earlier_buckets = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *keys, _BUCKET, *[F.sum(t).over(earlier_buckets).alias(f"{t}_carry") for t in temps.values()]
    )
    frame_end = Window.currentRow if inclusive else -1
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(*_order(order_cols)).rowsBetween(
        Window.unboundedPreceding, frame_end
    )
    local = staged.withColumns({f"{t}_local": F.sum(t).over(in_bucket) for t in temps.values()})
    joined = local.join(carried, [*keys, _BUCKET], "left")
    out = joined.withColumns(
        {
            name: F.coalesce(F.col(f"{t}_local"), F.lit(0)) + F.coalesce(F.col(f"{t}_carry"), F.lit(0))
            for name, t in temps.items()
        }
    )
    drop = [_BUCKET, "_tw_hot", *temps.values(), *[f"{t}_local" for t in temps.values()], *[f"{t}_carry" for t in temps.values()]]
    return out.drop(*drop)


def keyed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str | Column],
    order_value: Column,
    out: str = "row_no",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """1-based position of each row within its key, in ``order_cols`` order."""
    return keyed_running_sums(
        df, keys, order_cols, order_value, {out: F.lit(1)}, True, rows_per_bucket, buckets
    )
