"""Payments and receipts followed live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.plans.payments import halves, payment_rows, receipt_rows
from tidewater.session import job_folder
from tidewater.streaming.matching import RECONCILED, SETTLE_MS, reconciled
from tidewater.streaming.runner import run_available_now, stream_table
from tidewater.streaming.tables import PublishedTable

EVENTS = "order_id long, event_type string, tx_id string, event_time long"
RECEIPTS = "tx_id string, pay_channel string, event_time long"


def reconciliation(folder: str) -> PublishedTable:
    return PublishedTable(f"{folder}/reconciled", RECONCILED, ["tx_id", "part"])


def reconcile_live(spark: SparkSession, data_dir: str, folder: str, trigger_files: int | None = None, settle_ms: int = SETTLE_MS) -> DataStreamWriter:
    """The query that reads both tables as streams and publishes each transaction's matches whenever they change."""
    paid = payment_rows(stream_table(spark, data_dir, "order_events", None, trigger_files, EVENTS))
    received = receipt_rows(stream_table(spark, data_dir, "tx_receipts", None, trigger_files, RECEIPTS))
    changes = reconciled(halves(paid, received), settle_ms)
    return changes.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(reconciliation(folder).publish)


def order_receipt_reconcile(spark: SparkSession, data_dir: str, folder: str | None = None, trigger_files: int | None = None) -> DataFrame:
    """One row per matched payment and receipt, whichever arrived first, kept up to date from both streams."""
    folder = folder or job_folder(spark, "order_receipt_reconcile")
    run_available_now(reconcile_live(spark, data_dir, folder, trigger_files), idle_batches=False)
    return reconciliation(folder).latest(spark).select("tx_id", F.inline("matches"))


def live_interval_join(paid: DataFrame, received: DataFrame, folder: str, bound: int = 5, delay: str = "1 second") -> DataStreamWriter:
    """The query that appends each payment and receipt of one ``tx_id`` at most ``bound`` seconds apart to ``folder``/pairs.

    A row waits in the state only until the other side has passed its time range.  Rows more than ``delay`` behind the
    slower stream are dropped.
    """
    left = paid.select(F.col("tx_id").alias("paid_id"), "order_id", F.timestamp_seconds("event_time").alias("paid_at")).withWatermark("paid_at", delay)
    right = received.select("tx_id", "pay_channel", F.timestamp_seconds("event_time").alias("received_at")).withWatermark("received_at", delay)
    near = F.expr(f"received_at BETWEEN paid_at - INTERVAL {bound} SECONDS AND paid_at + INTERVAL {bound} SECONDS")
    pairs = left.join(right, (F.col("paid_id") == F.col("tx_id")) & near).select(
        "tx_id", "order_id", F.unix_seconds("paid_at").alias("pay_time"), F.unix_seconds("received_at").alias("receipt_time"), "pay_channel"
    )
    return pairs.writeStream.format("parquet").option("path", f"{folder}/pairs").option("checkpointLocation", f"{folder}/checkpoint")


HALVES = "tx_id string, payment struct<event_time: long, order_id: long>, received_at long, latest long"


def live_halves(spark: SparkSession, data_dir: str, folder: str, trigger_files: int | None = None) -> tuple[DataStreamWriter, PublishedTable]:
    """The query that keeps each transaction's earliest payment and receipt, and the table it publishes changed ones to.

    All other rows count under a null ``tx_id``: their times still move the clock.
    """
    events = stream_table(spark, data_dir, "order_events", None, trigger_files, EVENTS)
    received = stream_table(spark, data_dir, "tx_receipts", None, trigger_files, RECEIPTS)
    named = F.col("tx_id") != ""
    pays = F.coalesce((F.col("event_type") == "pay") & named, F.lit(False))
    paid = F.when(pays, F.struct("event_time", "order_id"))
    left = events.select(F.when(pays, F.col("tx_id")).alias("tx_id"), paid.alias("payment"), F.lit(None).cast("long").alias("received_at"), "event_time")
    right = received.select(F.when(named, F.col("tx_id")).alias("tx_id"), F.lit(None).cast(left.schema["payment"].dataType).alias("payment"), F.when(named, F.col("event_time")).alias("received_at"), "event_time")
    halves_ = left.unionByName(right).groupBy("tx_id").agg(F.min("payment").alias("payment"), F.min("received_at").alias("received_at"), F.max("event_time").alias("latest"))
    table = PublishedTable(f"{folder}/halves", HALVES, ["tx_id"])
    return halves_.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(table.publish), table


def alerts(halves_: DataFrame, wait: int = 5) -> DataFrame:
    """An alert for each transaction whose second half came more than ``wait`` seconds after the first, or has not come though the clock is past that.

    The clock is the latest time of any row.  Alerts follow from the halves whenever they are read: they are raised as the clock
    moves on, closed by the missing half and withdrawn if a late row proves them wrong.
    """
    clock = halves_.agg(F.max("latest").alias("__now"))
    paid_at, received_at = F.col("payment.event_time"), F.col("received_at")
    first, second = F.least(paid_at, received_at), F.when(paid_at.isNotNull() & received_at.isNotNull(), F.greatest(paid_at, received_at))
    open_or_late = halves_.filter("tx_id IS NOT NULL").crossJoin(F.broadcast(clock)).filter(F.coalesce(second, F.col("__now")) - first > wait)  # one row
    missing = F.when(received_at.isNull() | (paid_at < received_at), "receipt").otherwise("payment")
    return open_or_late.select("tx_id", F.col("payment.order_id").alias("order_id"), missing.alias("missing"), (first + wait).alias("due_time"), second.alias("closed_time"))


def payment_alerts(spark: SparkSession, data_dir: str, folder: str | None = None, trigger_files: int | None = None) -> DataFrame:
    """Payments without a receipt, and receipts without a payment, within five seconds."""
    folder = folder or job_folder(spark, "payment_alerts")
    writer, halves_ = live_halves(spark, data_dir, folder, trigger_files)
    run_available_now(writer)
    return alerts(halves_.latest(spark))


PAYMENT_ALERTS_SQL = """
WITH p AS (SELECT tx_id, MIN(event_time) AS p, ARG_MIN(order_id, (event_time, order_id)) AS order_id FROM order_events
           WHERE event_type = 'pay' AND tx_id <> '' GROUP BY 1),
r AS (SELECT tx_id, MIN(event_time) AS r FROM tx_receipts WHERE tx_id <> '' GROUP BY 1),
c AS (SELECT MAX(event_time) AS now FROM (SELECT event_time FROM order_events UNION ALL SELECT event_time FROM tx_receipts))
SELECT tx_id, order_id, CASE WHEN r IS NULL OR p < r THEN 'receipt' ELSE 'payment' END AS missing, LEAST(p, r) + 5 AS due_time,
       CASE WHEN p IS NOT NULL AND r IS NOT NULL THEN GREATEST(p, r) END AS closed_time
FROM p FULL JOIN r USING (tx_id), c WHERE COALESCE(closed_time, now) - LEAST(p, r) > 5"""
