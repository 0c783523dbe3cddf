"""Match payments and receipts as both arrive, with the rows that wait kept in keyed state."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.streaming.stateful_processor import StatefulProcessorHandle

SETTLE_MS = 24 * 3_600_000


class Half(NamedTuple):
    side: str
    order_id: int | None
    pay_channel: str | None
    event_time: int


HALF = "side string, order_id long, pay_channel string, event_time long"
MATCHES = "array<struct<order_id: long, pay_time: long, receipt_time: long, pay_channel: string>>"
RECONCILED = f"tx_id string, part long, matches {MATCHES}, waiting struct<side: string, order_id: long, event_time: long>"


def in_turn(half: Half) -> tuple:
    """By time, payments before receipts; then by order, or by channel with null first."""
    return half.event_time, half.side != "pay", half.order_id or 0, half.pay_channel is not None, half.pay_channel or ""


def match_halves(halves: Iterable[Half]) -> tuple[list[tuple], Half | None]:
    """The matches of one transaction and the half left waiting.

    A half takes the waiting one of the other side, or else waits itself and replaces one of its own side.
    """
    matches, waiting = [], None
    for half in sorted(halves, key=in_turn):
        if waiting and waiting.side != half.side:
            pay, receipt = (half, waiting) if half.side == "pay" else (waiting, half)
            matches.append((pay.order_id, pay.event_time, receipt.event_time, receipt.pay_channel))
            waiting = None
        else:
            waiting = half
    return matches, waiting


class Reconciler(StatefulProcessor):
    """Keeps the waiting half of each transaction for good and its recent rows for a while.

    Rows of the two streams come in any order.  While a transaction is recent, a new row leads to all its
    matches being worked out and published anew.  After ``settle_ms`` without a row they are final: the recent
    rows expire, and a later row begins a new part with the half that still waits.
    """

    def __init__(self, settle_ms: int = SETTLE_MS):
        self.settle_ms = settle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.waiting = handle.getValueState("waiting", HALF)
        self.recent = handle.getListState("recent", f"part long, {HALF}", self.settle_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        recent = [tuple(row) for row in self.recent.get()]
        part = recent[0][0] if recent else timerValues.getCurrentProcessingTimeInMs()
        halves = [Half(*row[1:]) for row in recent]
        if not recent and self.waiting.exists():
            halves.append(Half(*self.waiting.get()))
        halves += [Half(row.side, row.order_id, row.pay_channel, row.event_time) for row in rows]
        matches, waiting = match_halves(halves)
        self.recent.put([(part, *half) for half in halves])
        if waiting:
            self.waiting.update(tuple(waiting))
        else:
            self.waiting.clear()
        yield Row(tx_id=key[0], part=part, matches=matches, waiting=waiting and (waiting.side, waiting.order_id, waiting.event_time))

    def close(self) -> None:
        pass


def reconciled(halves: DataFrame, settle_ms: int = SETTLE_MS) -> DataFrame:
    """Changes ``RECONCILED`` of a stream of payments and receipts ``(tx_id, side, order_id, pay_channel, event_time)``."""
    return halves.groupBy("tx_id").transformWithState(Reconciler(settle_ms), RECONCILED, "Update", "ProcessingTime")
