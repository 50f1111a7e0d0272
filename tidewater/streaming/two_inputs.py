"""Keyed state shared by two inputs, and a watchdog for deadlines built on it."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidewater.session import prepare_streaming


class TwoInputProcessor(StatefulProcessor):
    """Handles the rows of two inputs with a callback each; both see the same state.

    Rows carry ``side`` (0 or 1) and are put in the order of the columns named
    in ``order`` within a micro-batch. Subclasses open their state in ``init``,
    load what they need in ``begin``, and write it back in ``finish``; the
    callbacks return result rows for ``columns``.
    """

    order: list[str]
    columns: list[str]

    def begin(self, key: tuple) -> None:
        pass

    def on_first(self, key: tuple, row: tuple) -> list[tuple]:
        raise NotImplementedError

    def on_second(self, key: tuple, row: tuple) -> list[tuple]:
        raise NotImplementedError

    def finish(self, key: tuple) -> None:
        pass

    def table(self, rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=self.columns, dtype=object)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        self.begin(key)
        out = []
        for row in batch.itertuples(index=False):
            out += self.on_second(key, row) if row.side else self.on_first(key, row)
        self.finish(key)
        if out:
            yield self.table(out)

    def close(self) -> None:
        pass


class DeadlineWatchdog(TwoInputProcessor):
    """Tells for each requested deadline whether the key reported in time (first input: reports, second: requests).

    A timer on the machine's clock reports a missed deadline even if nothing
    more arrives. It waits ``grace_ms`` for reports that are still on their way.
    """

    order = ["at_us", "side", "action"]
    columns = ["request_id", "sensor_id", "deadline_ms", "outcome", "settled_us"]

    def __init__(self, grace_ms: int):
        self.grace_ms = grace_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.stored = handle.getMapState("pending", "request_id long", "deadline_ms long")

    def begin(self, key: tuple) -> None:
        self.pending = {int(k[0]): int(v[0]) for k, v in self.stored.iterator()}
        self.kept = set(self.pending)

    def finish(self, key: tuple) -> None:
        for request in self.kept - set(self.pending):
            self.stored.removeKey((request,))
        for request in set(self.pending) - self.kept:
            self.stored.updateValue((request,), (self.pending[request],))
            self.handle.registerTimer(self.pending[request] + self.grace_ms)

    def _settled(self, key: tuple, at_us: int, outcome: str, deadline: int | None = None) -> list[tuple]:
        """Settle what is pending (with that deadline only, if given); what was due before ``at_us`` was missed."""
        out = []
        for request, due in list(self.pending.items()):
            if deadline is None or due == deadline:
                in_time = at_us <= due * 1000
                out.append((request, key[0], due, outcome if in_time else "missed", at_us if in_time else None))
                del self.pending[request]
        return out

    def on_first(self, key: tuple, row: tuple) -> list[tuple]:
        return self._settled(key, int(row.at_us), "met")

    def on_second(self, key: tuple, row: tuple) -> list[tuple]:
        due = int(row.deadline_ms)
        if row.action == "delete":
            return self._settled(key, int(row.at_us), "cancelled", due)
        if due * 1000 <= row.at_us:
            return [(int(row.request_id), key[0], due, "missed", None)]
        self.pending[int(row.request_id)] = due
        return []

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        until = expiredTimerInfo.getExpiryTimeInMs() - self.grace_ms
        self.begin(key)
        missed = [(r, key[0], due, "missed", None) for r, due in self.pending.items() if due <= until]
        for row in missed:
            self.stored.removeKey((row[0],))
        if missed:
            yield self.table(missed)


def deadline_watchdog(requests: DataFrame, readings: DataFrame, grace_ms: int = 1000) -> DataFrame:
    """Whether each requested deadline was met, cancelled or missed, on the clock of the running job; append mode.

    Meant for live input: a deadline that lies far in the past when its
    request is read is reported as missed unless the answer comes in the same
    micro-batch. Run it with a processing-time trigger, so that deadlines pass
    on an idle stream too.
    """
    prepare_streaming(requests.sparkSession)
    empty = [F.lit(None).cast(t).alias(c) for c, t in (("request_id", "long"), ("action", "string"), ("deadline_ms", "long"))]
    heard = readings.select("sensor_id", F.lit(0).alias("side"), F.unix_micros("arrived_at").alias("at_us"), *empty)
    asked = requests.where("deadline_ms is not null").select(
        "sensor_id", F.lit(1).alias("side"), F.unix_micros("arrived_at").alias("at_us"), "request_id", "action", "deadline_ms"
    )
    found = heard.unionByName(asked).groupBy("sensor_id").transformWithStateInPandas(
        DeadlineWatchdog(grace_ms), "request_id long, sensor_id string, deadline_ms long, outcome string, settled_us long", "Append", "ProcessingTime"
    )
    return found.withColumn("settled_at", F.timestamp_micros("settled_us")).drop("settled_us")
