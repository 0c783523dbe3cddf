"""Group-window jobs over sensor readings: event-time and wall-clock windows, top-N.

Event time is ``ts`` (epoch seconds); the wall clock is ``arrival``.  Every
reading counts in its windows whenever it arrived (the lateness jobs are in
``tidewater.plans.lateness``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.ranking import top_n
from tidewater.operators.windows import (
    hop_gapped_aggregate,
    session_windows,
    sliding_aggregate,
    tumbling_aggregate,
)
from tidewater.plans.sensors import distinct_readings

SESSION_BUCKET_SECONDS = 60


def _sum_vc():
    return ("sum", F.col("vc").cast("long"))


def tumble_event(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Count and sum of ``vc`` per sensor and ``size``-second tumbling window."""
    df = distinct_readings(spark, data_dir, ("id", "ts", "vc", "seq"))
    out = tumbling_aggregate(df, ["id"], F.col("ts"), size, {"cnt": ("count", F.lit(1)), "vc_sum": _sum_vc()})
    return out.select("id", "window_start", "window_end", "cnt", "vc_sum")


def slide_event(spark: SparkSession, data_dir: str, size: int = 6, slide: int = 2) -> DataFrame:
    """Reading count per sensor in ``size``-second windows every ``slide`` seconds."""
    df = distinct_readings(spark, data_dir, ("id", "ts", "seq"))
    out = sliding_aggregate(df, ["id"], F.col("ts"), size, slide, {"cnt": ("count", F.lit(1))})
    return out.select("id", "window_start", "window_end", "cnt")


def session_event(spark: SparkSession, data_dir: str, gap: int = 5, bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Reading count per sensor session (readings at most ``gap`` seconds apart join one session)."""
    df = distinct_readings(spark, data_dir, ("id", "ts", "seq"))
    out = session_windows(df, ["id"], "ts", gap, bucket_seconds, {"cnt": ("count", F.lit(1))})
    return out.select("id", "session_start", "session_end", "cnt")


def window_aggregate(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Mean ``vc`` per sensor and tumbling window, labelled with the window end."""
    df = distinct_readings(spark, data_dir, ("id", "ts", "vc", "seq"))
    out = tumbling_aggregate(
        df, ["id"], F.col("ts"), size,
        {"cnt": ("count", F.lit(1)), "s": ("sum", F.col("vc").cast("long")), "n": ("count", F.col("vc"))},
    )
    return out.select("id", "window_end", "cnt", F.when(F.col("n") > 0, F.col("s") / F.col("n")).cast("double").alias("vc_avg"))


def sql_tumble(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL form: ``GROUP BY id, window(t, '3 seconds')`` with bounds as epoch seconds."""
    df = distinct_readings(spark, data_dir, ("id", "ts", "vc", "seq"))
    return spark.sql(
        """
        SELECT id, unix_seconds(w.start) AS window_start, unix_seconds(w.end) AS window_end, vc_sum
        FROM (SELECT id, window(timestamp_seconds(ts), '3 seconds') AS w, CAST(SUM(vc) AS BIGINT) AS vc_sum
              FROM {r} GROUP BY id, window(timestamp_seconds(ts), '3 seconds'))
        """,
        r=df,
    )


def sql_slide(spark: SparkSession, data_dir: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Sum of ``vc`` per sensor over ``size`` seconds every ``slide`` seconds (slide need not divide size)."""
    df = distinct_readings(spark, data_dir, ("id", "ts", "vc", "seq"))
    return sliding_aggregate(df, ["id"], F.col("ts"), size, slide, {"vc_sum": _sum_vc()})


def sql_hop_gapped(spark: SparkSession, data_dir: str, size: int = 2, slide: int = 5) -> DataFrame:
    """Hopping windows shorter than their slide; readings in the gaps belong to no window."""
    df = distinct_readings(spark, data_dir, ("id", "ts", "vc", "seq"))
    return hop_gapped_aggregate(df, ["id"], F.col("ts"), size, slide, {"vc_sum": _sum_vc()})


def sql_session(spark: SparkSession, data_dir: str, gap: int = 2, bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Sum of ``vc`` per sensor session with a ``gap``-second gap, with bounds."""
    df = distinct_readings(spark, data_dir, ("id", "ts", "vc", "seq"))
    out = session_windows(df, ["id"], "ts", gap, bucket_seconds, {"vc_sum": _sum_vc()})
    return out.select("id", F.col("session_start").alias("window_start"), F.col("session_end").alias("window_end"), "vc_sum")


def window_reduce(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Per sensor and wall-clock window: ``ts`` of the last reading (arrival order) and the highest ``vc``."""
    df = distinct_readings(spark, data_dir, ("id", "ts", "vc", "arrival", "seq"))
    out = df.groupBy("id", F.window("arrival", size).alias("w")).agg(
        F.max_by("ts", F.struct("arrival", "seq")).alias("ts"), F.max("vc").alias("vc_max")
    )
    return out.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ts", "vc_max")


def window_process(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Per sensor and wall-clock window, all of its readings at once: count and ``vc`` in arrival order."""
    df = distinct_readings(spark, data_dir, ("id", "vc", "arrival", "seq"))
    out = df.groupBy("id", F.window("arrival", size).alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"), F.array_sort(F.collect_list(F.struct("arrival", "seq", "vc"))).alias("rows")
    )
    return out.select(
        "id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt",
        F.transform("rows", lambda r: r["vc"]).alias("vcs"),
    )


def window_top_n(spark: SparkSession, data_dir: str, size: int = 30, slide: int = 5, n: int = 3) -> DataFrame:
    """The ``n`` most frequent sensor ids per sliding event-time window, labelled by window end.

    Counts are taken per ``slide``-second pane before each pane is copied into
    the windows covering it; the rank keeps ``n`` rows per window.
    """
    df = distinct_readings(spark, data_dir, ("id", "ts", "seq"))
    counts = sliding_aggregate(df, ["id"], F.col("ts"), size, slide, {"ct": ("count", F.lit(1))})
    ranked = top_n(counts, ["window_end"], [F.col("ct").desc(), F.col("id").asc()], n)
    return ranked.select("window_end", "id", "ct", "rnk")


_DISTINCT = "WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings)\n"

TUMBLE_EVENT_SQL = _DISTINCT + """
SELECT id, ts - ts % 5 AS window_start, ts - ts % 5 + 5 AS window_end, COUNT(*) AS cnt, CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM r GROUP BY 1, 2, 3"""

SLIDE_EVENT_SQL = _DISTINCT + """
SELECT id, w AS window_start, w + 6 AS window_end, COUNT(*) AS cnt
FROM r, range(0, 3) k(i), LATERAL (SELECT (ts - ts % 2) - 2 * i AS w) GROUP BY 1, 2, 3"""

WINDOW_AGGREGATE_SQL = _DISTINCT + """
SELECT id, ts - ts % 5 + 5 AS window_end, COUNT(*) AS cnt, AVG(vc) AS vc_avg FROM r GROUP BY 1, 2"""

SQL_TUMBLE_SQL = _DISTINCT + """
SELECT id, ts - ts % 3 AS window_start, ts - ts % 3 + 3 AS window_end, CAST(SUM(vc) AS BIGINT) AS vc_sum FROM r GROUP BY 1, 2, 3"""

SQL_SLIDE_SQL = _DISTINCT + """
SELECT id, w AS window_start, w + 5 AS window_end, CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM r, range(0, 3) k(i), LATERAL (SELECT (ts - ts % 2) - 2 * i AS w) WHERE ts < w + 5 GROUP BY 1, 2, 3"""

SQL_HOP_GAPPED_SQL = _DISTINCT + """
SELECT id, ts - ts % 5 AS window_start, ts - ts % 5 + 2 AS window_end, CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM r WHERE ts % 5 < 2 GROUP BY 1, 2, 3"""

_SESSIONS = _DISTINCT + """
, g AS (SELECT *, CASE WHEN ts - LAG(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= {gap} THEN 0 ELSE 1 END AS s FROM r),
n AS (SELECT *, SUM(s) OVER (PARTITION BY id ORDER BY ts, seq) AS sid FROM g)
"""

SESSION_EVENT_SQL = _SESSIONS.format(gap=5) + """
SELECT id, MIN(ts) AS session_start, MAX(ts) + 5 AS session_end, COUNT(*) AS cnt FROM n GROUP BY id, sid"""

SQL_SESSION_SQL = _SESSIONS.format(gap=2) + """
SELECT id, MIN(ts) AS window_start, MAX(ts) + 2 AS window_end, CAST(SUM(vc) AS BIGINT) AS vc_sum FROM n GROUP BY id, sid"""

WINDOW_REDUCE_SQL = _DISTINCT + """
SELECT id, make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end,
       arg_max(ts, {'a': epoch_us(arrival), 's': seq}) AS ts, MAX(vc) AS vc_max
FROM (SELECT *, epoch_us(arrival) - epoch_us(arrival) % 5000000 AS w FROM r) GROUP BY 1, 2, 3"""

WINDOW_TOP_N_SQL = _DISTINCT + """
, c AS (SELECT w + 30 AS window_end, id, COUNT(*) AS ct
        FROM r, range(0, 6) k(i), LATERAL (SELECT (ts - ts % 5) - 5 * i AS w) GROUP BY 1, 2)
SELECT window_end, id, ct, rnk FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY ct DESC, id) AS INTEGER) AS rnk FROM c) WHERE rnk <= 3"""
