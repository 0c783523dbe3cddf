"""Late-data jobs over sensor readings: per-row watermark, dropping, allowed
lateness with revised firings, side outputs and top-N with late revisions.

Arrival order is ``(arrival, seq)``; event time ``ts`` is in epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.lateness import DROPPED, LATE, ON_TIME, counted_window_ends, lateness_class, with_watermark_column
from tidewater.operators.ranking import top_n
from tidewater.sources.tables import sensor_readings

WATERMARK_BUCKET_SECONDS = 1


def readings_with_watermark(spark: SparkSession, data_dir: str, delay: int = 2, bucket_seconds: int = WATERMARK_BUCKET_SECONDS) -> DataFrame:
    df = sensor_readings(spark, data_dir, ["id", "ts", "vc", "arrival", "seq"])
    return with_watermark_column(df, "ts", ["arrival", "seq"], "arrival", delay, bucket_seconds=bucket_seconds, distinct_on=["seq"])


def watermark_per_row(spark: SparkSession, data_dir: str, delay: int = 2) -> DataFrame:
    """Each reading's watermark (global, ``delay`` seconds of disorder) and whether it is behind it."""
    df = readings_with_watermark(spark, data_dir, delay)
    behind = F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False))
    return df.select("seq", "id", "ts", "watermark", behind.alias("behind"))


def _tumbling_classes(spark, data_dir, size, delay, lateness):
    df = readings_with_watermark(spark, data_dir, delay)
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(size))
    df = df.withColumn("window_start", start).withColumn("window_end", start + F.lit(size))
    return df.withColumn("cls", lateness_class(F.col("watermark"), F.col("window_end"), lateness))


def late_drop(spark: SparkSession, data_dir: str, size: int = 5, delay: int = 2) -> DataFrame:
    """Per sensor count of on-time readings in tumbling windows; late readings are discarded."""
    df = _tumbling_classes(spark, data_dir, size, delay, 0).filter(F.col("cls") == ON_TIME)
    return df.groupBy("id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))


def late_allowed(spark: SparkSession, data_dir: str, size: int = 5, delay: int = 2, lateness: int = 3) -> DataFrame:
    """Firings of tumbling counts with allowed lateness.

    Firing 0 counts the on-time readings (if any); every late reading, in
    arrival order, adds one revised firing with the count so far.  Dropped
    readings change nothing.
    """
    df = _tumbling_classes(spark, data_dir, size, delay, lateness).filter(F.col("cls") != DROPPED)
    columns = ["id", "window_start", "window_end"]
    window, late = Window.partitionBy(*columns), F.col("cls") == LATE
    # On-time readings come first in their window, so a late one's place is the count it leads to.
    placed = df.select(*columns, late.alias("late"), F.count_if(~late).over(window).alias("n0"), F.row_number().over(window.orderBy(late, "arrival", "seq")).cast("long").alias("cnt"))
    firing = F.when(F.col("late"), F.col("cnt") - F.greatest("n0", F.lit(1))).otherwise(0)  # without on-time readings the first late one fires first
    return placed.filter(F.col("late") | (F.col("cnt") == F.col("n0"))).select(*columns, firing.cast("int").alias("firing"), "cnt")


def late_side_output(spark: SparkSession, data_dir: str, size: int = 5, delay: int = 2, lateness: int = 3) -> DataFrame:
    """Readings too late even for the allowed lateness (the side output of ``late_allowed``)."""
    df = _tumbling_classes(spark, data_dir, size, delay, lateness).filter(F.col("cls") == DROPPED)
    return df.select("seq", "id", "ts", "arrival")


def _sliding_counted(spark, data_dir, size, slide, delay, lateness):
    df = readings_with_watermark(spark, data_dir, delay)
    lo, hi = counted_window_ends(F.col("ts"), F.col("watermark"), size, slide, lateness)
    return df.withColumn("__lo", lo).withColumn("__hi", hi)


def sliding_counts(df, slide):
    # Rows that count in the same run of windows are counted together before the
    # run is copied into its windows.
    runs = df.filter(F.col("__lo") <= F.col("__hi")).groupBy("id", "__lo", "__hi").agg(F.count(F.lit(1)).alias("__n"))
    ends = runs.withColumn("window_end", F.explode(F.sequence("__lo", "__hi", F.lit(slide).cast("long"))))
    return ends.groupBy("id", "window_end").agg(F.sum("__n").alias("cnt"))


def late_sliding_count(spark: SparkSession, data_dir: str, size: int = 30, slide: int = 5, delay: int = 2, lateness: int = 5) -> DataFrame:
    """Per sensor final counts (on time plus late) in sliding windows with allowed lateness."""
    return sliding_counts(_sliding_counted(spark, data_dir, size, slide, delay, lateness), slide)


def late_sliding_dropped(spark: SparkSession, data_dir: str, size: int = 30, slide: int = 5, delay: int = 2, lateness: int = 5) -> DataFrame:
    """Side output of ``late_sliding_count``: readings dropped from every window they lie in."""
    df = _sliding_counted(spark, data_dir, size, slide, delay, lateness)
    return df.filter(F.col("__lo") > F.col("__hi")).select("seq", "id", "ts")


def window_top_n_late(spark: SparkSession, data_dir: str, size: int = 30, slide: int = 5, delay: int = 2, lateness: int = 5, n: int = 3) -> DataFrame:
    """Top ``n`` ids per sliding window by final count, where late revisions replace earlier counts."""
    counts = sliding_counts(_sliding_counted(spark, data_dir, size, slide, delay, lateness), slide).withColumnRenamed("cnt", "ct")
    return top_n(counts, ["window_end"], [F.col("ct").desc(), F.col("id").asc()], n).select("window_end", "id", "ct", "rnk")


_WM = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings),
w AS (SELECT *, MAX(ts) OVER (ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm FROM r)
"""

WATERMARK_PER_ROW_SQL = _WM + "SELECT seq, id, ts, wm AS watermark, COALESCE(ts < wm, FALSE) AS behind FROM w"

_TUMBLE_CLS = _WM + """
, c AS (SELECT *, ts - ts % 5 AS ws, ts - ts % 5 + 5 AS we,
        CASE WHEN wm IS NULL OR wm < ts - ts % 5 + 5 THEN 'on_time'
             WHEN wm < ts - ts % 5 + 5 + {lateness} THEN 'late' ELSE 'dropped' END AS cls FROM w)
"""

LATE_DROP_SQL = _TUMBLE_CLS.format(lateness=0) + """
SELECT id, ws AS window_start, we AS window_end, COUNT(*) AS cnt FROM c WHERE cls = 'on_time' GROUP BY 1, 2, 3"""

LATE_ALLOWED_SQL = _TUMBLE_CLS.format(lateness=3) + """
, n AS (SELECT id, ws, we, COUNT(*) FILTER (WHERE cls = 'on_time') AS n0 FROM c WHERE cls <> 'dropped' GROUP BY 1, 2, 3),
l AS (SELECT id, ws, we, ROW_NUMBER() OVER (PARTITION BY id, ws ORDER BY arrival, seq) AS j FROM c WHERE cls = 'late')
SELECT id, ws AS window_start, we AS window_end, 0 AS firing, n0 AS cnt FROM n WHERE n0 > 0
UNION ALL
SELECT l.id, l.ws, l.we, CAST(l.j - CASE WHEN n.n0 > 0 THEN 0 ELSE 1 END AS INTEGER), n.n0 + l.j
FROM l JOIN n USING (id, ws, we)"""

LATE_SIDE_OUTPUT_SQL = _TUMBLE_CLS.format(lateness=3) + "SELECT seq, id, ts, arrival FROM c WHERE cls = 'dropped'"

_SLIDE_CLS = _WM + """
, x AS (SELECT w.*, (ts - ts % 5) + 5 * i AS we FROM w, range(1, 7) k(i)),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < we THEN 'on_time' WHEN wm < we + 5 THEN 'late' ELSE 'dropped' END AS cls FROM x)
"""

LATE_SLIDING_COUNT_SQL = _SLIDE_CLS + "SELECT id, we AS window_end, COUNT(*) AS cnt FROM c WHERE cls <> 'dropped' GROUP BY 1, 2"

WINDOW_TOP_N_LATE_SQL = _SLIDE_CLS + """
, t AS (SELECT id, we AS window_end, COUNT(*) AS ct FROM c WHERE cls <> 'dropped' GROUP BY 1, 2)
SELECT window_end, id, ct, rnk FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY ct DESC, id) AS INTEGER) AS rnk FROM t) WHERE rnk <= 3"""

LATE_SLIDING_DROPPED_SQL = _WM + "SELECT seq, id, ts FROM w WHERE wm >= ts - ts % 5 + 30 + 5"
