"""Order payments against the payment provider's receipts.

A payment is an ``order_events`` row with ``event_type`` exactly ``'pay'`` and
a non-empty ``tx_id``; a receipt is a ``tx_receipts`` row with such a
``tx_id``.  ``tx_id`` matches only when equal as stored.  Every row counts,
repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import interval_join, reconcile
from tidewater.sources.tables import read_table


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_rows(read_table(spark, data_dir, "order_events", ["order_id", "event_type", "tx_id", "event_time"]))


def payment_rows(events: DataFrame) -> DataFrame:
    return events.filter((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != "")).select(
        "tx_id", "order_id", "event_time"
    )


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return receipt_rows(read_table(spark, data_dir, "tx_receipts", ["tx_id", "pay_channel", "event_time"]))


def receipt_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("tx_id").isNotNull() & (F.col("tx_id") != "")).select("tx_id", "pay_channel", "event_time")


def halves(paid: DataFrame, received: DataFrame) -> DataFrame:
    """Payments and receipts in one table, told apart by ``side``."""
    p = paid.select("tx_id", F.lit("pay").alias("side"), "order_id", F.lit(None).cast("string").alias("pay_channel"), "event_time")
    r = received.select("tx_id", F.lit("receipt").alias("side"), F.lit(None).cast("long").alias("order_id"), "pay_channel", "event_time")
    return p.unionByName(r)


def _reconciled(spark, data_dir):
    # At equal times payments come first, then by order id; receipts tie-break on channel.
    order = ["event_time", F.when(F.col("side") == "pay", 0).otherwise(1), "order_id", "pay_channel"]
    return reconcile(halves(payments(spark, data_dir), receipts(spark, data_dir)), "tx_id", order, "side")


def order_receipt_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per matched payment and receipt, whichever arrived first."""
    m = _reconciled(spark, data_dir).filter("__matched")
    pay_first = F.col("side") == "receipt"
    return m.select(
        "tx_id",
        F.when(pay_first, F.col("__prev.order_id")).otherwise(F.col("order_id")).alias("order_id"),
        F.when(pay_first, F.col("__prev.event_time")).otherwise(F.col("event_time")).alias("pay_time"),
        F.when(pay_first, F.col("event_time")).otherwise(F.col("__prev.event_time")).alias("receipt_time"),
        F.when(pay_first, F.col("pay_channel")).otherwise(F.col("__prev.pay_channel")).alias("pay_channel"),
    )


def reconcile_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments without a receipt and receipts without a payment after reconciliation."""
    return _reconciled(spark, data_dir).filter("__waiting_at_end").select("side", "tx_id", "order_id", "event_time")


def pay_receipt_interval_join(spark: SparkSession, data_dir: str, bound: int = 5) -> DataFrame:
    """Every payment/receipt pair with the same ``tx_id`` and receipt within ``bound`` seconds either side."""
    p = payments(spark, data_dir).withColumnRenamed("event_time", "pay_time")
    r = receipts(spark, data_dir).withColumnRenamed("event_time", "receipt_time")
    out = interval_join(p, r, ["tx_id"], "pay_time", "receipt_time", -bound, bound, width=2 * bound)
    return out.select("tx_id", "order_id", "pay_time", "receipt_time", "pay_channel")


def order_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: when it was created and paid, its distinct transactions, and how many have a receipt."""
    events = read_table(spark, data_dir, "order_events", ["order_id", "event_type", "event_time"])
    first = {name: F.min(F.when(F.col("event_type") == kind, F.col("event_time"))).alias(name) for name, kind in (("created_time", "create"), ("paid_time", "pay"))}
    times = events.groupBy("order_id").agg(*first.values())
    confirmed = receipts(spark, data_dir).select("tx_id", F.lit(1).alias("receipt")).distinct()
    paid = payments(spark, data_dir).select("order_id", "tx_id").distinct().join(confirmed, "tx_id", "left")
    counted = paid.groupBy("order_id").agg(F.count("tx_id").alias("payments"), F.count("receipt").alias("confirmed"))
    return times.join(counted, "order_id", "left").fillna(0, ["payments", "confirmed"])


_SIDES = """
WITH RECURSIVE p AS (SELECT tx_id, 'pay' AS side, order_id, NULL::VARCHAR AS pay_channel, event_time FROM order_events
           WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT tx_id, 'receipt' AS side, NULL::BIGINT AS order_id, pay_channel, event_time FROM tx_receipts
      WHERE tx_id IS NOT NULL AND tx_id <> ''),
e AS (SELECT * FROM p UNION ALL SELECT * FROM r),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY event_time, CASE WHEN side = 'pay' THEN 0 ELSE 1 END,
                                   order_id NULLS FIRST, pay_channel NULLS FIRST) AS i FROM e),
-- the matching state machine, one step per row: did this row consume the waiting one?
s AS (
  SELECT tx_id, i, side, FALSE AS matched FROM o WHERE i = 1
  UNION ALL
  SELECT o.tx_id, o.i, o.side, (o.side <> s.side AND NOT s.matched) FROM s JOIN o ON o.tx_id = s.tx_id AND o.i = s.i + 1),
m AS (SELECT o.*, s.matched, MAX(o.i) OVER (PARTITION BY o.tx_id) AS n FROM o JOIN s USING (tx_id, i))
"""

ORDER_RECEIPT_RECONCILE_SQL = _SIDES + """
SELECT m.tx_id,
       CASE WHEN m.side = 'receipt' THEN q.order_id ELSE m.order_id END AS order_id,
       CASE WHEN m.side = 'receipt' THEN q.event_time ELSE m.event_time END AS pay_time,
       CASE WHEN m.side = 'receipt' THEN m.event_time ELSE q.event_time END AS receipt_time,
       CASE WHEN m.side = 'receipt' THEN m.pay_channel ELSE q.pay_channel END AS pay_channel
FROM m JOIN m q ON q.tx_id = m.tx_id AND q.i = m.i - 1 WHERE m.matched"""

RECONCILE_LEFTOVERS_SQL = _SIDES + "SELECT side, tx_id, order_id, event_time FROM m WHERE i = n AND NOT matched"

PAY_RECEIPT_INTERVAL_JOIN_SQL = """
SELECT p.tx_id, p.order_id, p.event_time AS pay_time, r.event_time AS receipt_time, r.pay_channel
FROM order_events p JOIN tx_receipts r ON p.tx_id = r.tx_id
WHERE p.event_type = 'pay' AND p.tx_id <> '' AND r.event_time BETWEEN p.event_time - 5 AND p.event_time + 5"""

ORDER_TRACKING_SQL = """
SELECT order_id, MIN(event_time) FILTER (event_type = 'create') AS created_time, MIN(event_time) FILTER (event_type = 'pay') AS paid_time,
       COUNT(DISTINCT tx_id) FILTER (event_type = 'pay' AND tx_id <> '') AS payments,
       COUNT(DISTINCT tx_id) FILTER (event_type = 'pay' AND tx_id <> '' AND tx_id IN (SELECT tx_id FROM tx_receipts WHERE tx_id IS NOT NULL)) AS confirmed
FROM order_events GROUP BY order_id"""
