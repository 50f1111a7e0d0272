"""Stateful processors for per-row streaming outputs.

Spark's streaming aggregations emit once per key per micro-batch; a running
total that must appear on every row, a count window that fires every n-th
row, first-arrival de-duplication and per-key deadline timers need
per-key state that sees each row. These processors run through
``transformWithStateInPandas``: Spark shuffles rows by key, keeps the state
in the checkpointed RocksDB store, and hands each key's rows of a
micro-batch to the processor as pandas frames, which it orders itself
(a shuffle keeps no arrival order).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


def _rows(frames: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    pdf = pd.concat(list(frames), ignore_index=True)
    return pdf.sort_values(list(order), kind="stable").reset_index(drop=True)


class RunningTotal(StatefulProcessor):
    """Per key, every row with the key's running sum of ``value`` (nulls add 0).

    With ``value=None`` it counts rows, giving running counts.
    """

    def __init__(self, order: Sequence[str], value: str | None, out: str, columns: Sequence[str]):
        self.order, self.value, self.out, self.columns = list(order), value, out, list(columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "total long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, self.order)
        before = self.total.get()[0] if self.total.exists() else 0
        step = np.ones(len(pdf), dtype="int64") if self.value is None else pdf[self.value].fillna(0).astype("int64").to_numpy()
        running = before + np.cumsum(step)
        pdf[self.out] = running
        self.total.update((int(running[-1]),))
        yield pdf[self.columns]

    def close(self) -> None:
        pass


class FirstArrival(StatefulProcessor):
    """One row per key, the first arrival (smallest ``order``); the key is remembered for good."""

    def __init__(self, order: str, columns: Sequence[str]):
        self.order, self.columns = order, list(columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if self.seen.exists():
            return
        self.seen.update((True,))
        # One candidate per frame, so a key with very many copies is never held whole.
        firsts = pd.concat([pdf.nsmallest(1, self.order) for pdf in rows])
        yield firsts.nsmallest(1, self.order)[self.columns]

    def close(self) -> None:
        pass


class NewOffsets(StatefulProcessor):
    """Rows whose offset is above every offset of earlier micro-batches, each offset once."""

    def __init__(self, offset: str):
        self.offset = offset

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.highest = handle.getValueState("highest", "offset long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before = self.highest.get()[0] if self.highest.exists() else -1
        seen = np.zeros(0, "int64")
        for pdf in rows:
            new = pdf[(pdf[self.offset] > before) & ~pdf[self.offset].isin(seen)].drop_duplicates(self.offset)
            if len(new):
                seen = np.concatenate([seen, new[self.offset].to_numpy("int64")])
                yield new
        if len(seen):
            self.highest.update((int(seen.max()),))

    def close(self) -> None:
        pass


class CountWindow(StatefulProcessor):
    """Count windows per key: every ``slide``-th row emits the last ``size`` items."""

    def __init__(self, order: str, item: str, size: int, slide: int, key_col: str, out_no: str, out_items: str):
        self.order, self.item, self.size, self.slide = order, item, size, slide
        self.key_col, self.out_no, self.out_items = key_col, out_no, out_items

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")
        self.recent = handle.getListState("recent", "item long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, [self.order])
        n = self.count.get()[0] if self.count.exists() else 0
        recent = [r[0] for r in self.recent.get()] if self.recent.exists() else []
        out_no, out_items = [], []
        for item in pdf[self.item].tolist():
            n += 1
            recent = (recent + [int(item)])[-self.size:]
            if n % self.slide == 0 and (self.slide != self.size or len(recent) == self.size):
                out_no.append(n)
                out_items.append(list(recent))
        self.count.update((n,))
        self.recent.put([(i,) for i in recent])
        if out_no:
            yield pd.DataFrame({self.key_col: [key[0]] * len(out_no), self.out_no: out_no, self.out_items: out_items})

    def close(self) -> None:
        pass


class DeadlineAlerts(StatefulProcessor):
    """Per key, an alert row when the event-time watermark passes each registered deadline.

    A live engine fires a timer once its watermark, ``max - delay - 1``,
    reaches it; Spark's watermark is ``max - delay``, so the timer is set one
    millisecond later to fire at the same input. Equal deadlines of a key
    merge into one timer, and fired ones are remembered, so that a late
    reading neither loses its alert nor repeats one.
    """

    def __init__(self, deadline: str, key_col: str, out: str):
        self.deadline, self.key_col, self.out = deadline, key_col, out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.fired = handle.getMapState("fired", "deadline long", "fired boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            for d in pd.unique(pdf[self.deadline]):
                if not self.fired.containsKey((int(d),)):
                    self.handle.registerTimer(int(d) + 1)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fired = expiredTimerInfo.getExpiryTimeInMs() - 1
        self.fired.updateValue((fired,), (True,))
        yield pd.DataFrame({self.key_col: [key[0]], self.out: [fired]})

    def close(self) -> None:
        pass


class SetDeleteDeadlines(StatefulProcessor):
    """Per (key, deadline): apply set and delete requests on the ingest clock.

    Keyed by (key, deadline). Requests are applied in arrival order; before
    each one a pending deadline that is due fires. ``set`` makes the deadline
    pending (or fires it at once when already due) and registers a timer;
    ``delete`` cancels it and its timer. When the watermark of the ingest
    clock passes a pending deadline, its timer fires it. Emits one row per
    firing.
    """

    def __init__(self, clock_us: str, order: Sequence[str], action: str, key_cols: Sequence[str]):
        self.clock_us, self.order, self.action, self.key_cols = clock_us, list(order), action, list(key_cols)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getValueState("pending", "pending boolean")

    def _fired(self, key) -> pd.DataFrame:
        return pd.DataFrame({self.key_cols[0]: [key[0]], self.key_cols[1]: [int(key[1])]})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, self.order)
        deadline_us = int(key[1]) * 1000
        pending = self.pending.exists() and self.pending.get()[0]
        fires = 0
        for action, clock in zip(pdf[self.action].tolist(), pdf[self.clock_us].tolist()):
            if pending and deadline_us <= clock:
                fires, pending = fires + 1, False
            if action == "set":
                if deadline_us <= clock:
                    fires += 1
                    pending = False
                else:
                    pending = True
            elif action == "delete":
                pending = False
        if pending:
            self.pending.update((True,))
            self.handle.registerTimer(int(key[1]))
        else:
            if self.pending.exists():
                for t in self.handle.listTimers():
                    self.handle.deleteTimer(t)
            self.pending.clear()
        if fires:
            yield pd.concat([self._fired(key)] * fires, ignore_index=True)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.pending.exists() and self.pending.get()[0]:
            self.pending.clear()
            yield self._fired(key)

    def close(self) -> None:
        pass
