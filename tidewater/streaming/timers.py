"""Per-key timers on a stream's clock, kept in state and fired whether or not the key gets another row.

The clock is the latest arrival time in the stream, over all keys.  On a live stream a source of ticks, such
as Spark's ``rate`` source, can move it on while nothing else arrives (:func:`clocked`).  Rows must arrive in the order of
that time, as micro-batches of a log do.  Timers count whole milliseconds, so one
that is due in the clock's last millisecond fires once the clock moves on.

A micro-batch hands each key its rows in one Python call, which sorts them.  Readings wait for that as plain numbers, about
forty bytes each; ``maxFilesPerTrigger`` bounds how many there are.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.streaming.stateful_processor import StatefulProcessorHandle

ALARM_EVENTS = "id string, ts long, vc int, at long, seq long, alarm_at long, armed_seq long"
SESSIONS = "word string, start_at long, end_at long, cnt long"


def clocked(rows: DataFrame, time: str, ticks: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``time`` as the clock of timers; ``ticks`` is a stream with a ``timestamp`` column that also moves it."""
    if ticks is not None:
        blank = [F.lit(None).cast(field.dataType).alias(field.name) for field in rows.schema.fields if field.name != time]
        rows = rows.unionByName(ticks.select(F.col("timestamp").alias(time), *blank))
    return rows.withWatermark(time, "0 milliseconds")


def _due_ms(at: int) -> int:
    return -(-at // 1000)


#: Stands for null among packed numbers; no level and no time in seconds is that low.
MISSING = -(2**63)


def _in_order(rows: Iterable[Row]) -> Iterator[tuple[int, int, int | None, int | None]]:
    """``(at, seq, ts, vc)`` of the rows by ``(at, seq)``."""
    at, seq, ts, vc = columns = [array("q") for _ in range(4)]
    for row in rows:
        for column, value in zip(columns, (row.at, row.seq, row.ts, row.vc)):
            column.append(MISSING if value is None else value)
    for i in np.lexsort((np.asarray(seq), np.asarray(at))):
        yield at[i], seq[i], None if ts[i] == MISSING else ts[i], None if vc[i] == MISSING else vc[i]


class RisingAlarm(StatefulProcessor):
    """Passes every reading on, and raises an alarm when a level has kept rising for ``hold_us``.

    Keeps each sensor's last reading and armed timer.  Readings up to the last one's ``(at, seq)`` are copies.
    """

    def __init__(self, hold_us: int):
        self.hold_us = hold_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "at long, seq long, vc int")
        self.armed = handle.getValueState("armed", "due long, seq long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] is None:  # ticks of the clock
            return
        at, seq, level = self.last.get() if self.last.exists() else (-(2**63), 0, None)
        before = armed = tuple(self.armed.get()) if self.armed.exists() else None
        for row_at, row_seq, ts, vc in _in_order(rows):
            if (row_at, row_seq) <= (at, seq):
                continue
            at, seq = row_at, row_seq
            yield Row(id=key[0], ts=ts, vc=vc, at=at, seq=seq, alarm_at=None, armed_seq=None)
            if vc is None:
                continue
            if armed and armed[0] <= at:
                yield self._alarm(key, armed)
                armed = None
            armed = (armed or (at + self.hold_us, seq)) if level is None or vc > level else None
            level = vc
        self.last.update((at, seq, level))
        if armed != before:
            if before:
                self.handle.deleteTimer(_due_ms(before[0]))
            if armed:
                self.armed.update(armed)
                self.handle.registerTimer(_due_ms(armed[0]))
            else:
                self.armed.clear()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self.armed.exists():
            yield self._alarm(key, self.armed.get())
            self.armed.clear()

    def _alarm(self, key, armed) -> Row:
        return Row(id=key[0], ts=None, vc=None, at=None, seq=None, alarm_at=armed[0], armed_seq=armed[1])

    def close(self) -> None:
        pass


def alarm_events(readings: DataFrame, hold_seconds: int) -> DataFrame:
    """The readings of a clocked stream ``(id, ts, vc, arrival, seq)`` once each, and alarms with ``alarm_at`` set."""
    rows = readings.select("id", "ts", "vc", F.unix_micros("arrival").alias("at"), "seq", "arrival")
    return rows.groupBy("id").transformWithState(RisingAlarm(hold_seconds * 1_000_000), ALARM_EVENTS, "Append", "EventTime")


class SilentSessions(StatefulProcessor):
    """Counts a key's rows until none has come for ``gap_us``, then emits the session once."""

    def __init__(self, gap_us: int):
        self.gap_us = gap_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "start long, last long, n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] is None:  # ticks of the clock
            return
        before = session = tuple(self.open.get()) if self.open.exists() else None
        for at, n in sorted((row.at, row.n) for row in rows):
            if session and at - session[1] > self.gap_us:
                yield self._closed(key, session)
                session = None
            start, _, count = session or (at, at, 0)
            session = (start, at, count + n)
        if before:
            self.handle.deleteTimer(self._silent_ms(before))
        self.open.update(session)
        self.handle.registerTimer(self._silent_ms(session))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self.open.exists():
            yield self._closed(key, self.open.get())
            self.open.clear()

    def _silent_ms(self, session: tuple) -> int:
        return _due_ms(session[1] + self.gap_us + 1)  # a row just as the gap ends still belongs to the session

    def _closed(self, key, session) -> Row:
        return Row(word=key[0], start_at=session[0], end_at=session[1] + self.gap_us, cnt=session[2])

    def close(self) -> None:
        pass


def silent_sessions(words: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions ``(word, session_start, session_end, cnt)`` of a clocked stream ``(word, arrival)``, each once it is over."""
    rows = words.select("word", F.unix_micros("arrival").alias("at"), F.lit(1).alias("n"), "arrival")
    closed = rows.groupBy("word").transformWithState(SilentSessions(gap_seconds * 1_000_000), SESSIONS, "Append", "EventTime")
    return closed.select("word", F.timestamp_micros("start_at").alias("session_start"), F.timestamp_micros("end_at").alias("session_end"), "cnt")
