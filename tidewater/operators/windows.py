"""Group windows over an integer time column (epoch seconds, or microseconds).

Windows are half-open ``[start, end)`` and aligned to the epoch.

* Tumbling and sliding windows pre-aggregate per *pane* (the greatest common
  divisor of size and slide) before a pane is copied into the windows that
  cover it, so the copy touches one row per (key, pane) instead of one per
  event, and Spark's partial aggregation shrinks the data before the shuffle.
* Hopping windows whose slide exceeds the size (gaps between windows) drop the
  rows in the gaps and tumble by the slide.
* Session windows are built inside time buckets first and joined across their
  borders afterwards.  A hot key is thus spread over many tasks, which a plain
  session window is not.
* Count windows number the rows of a key with the same bucketed scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import Running, dealt, number_bucket, running

# Partial aggregate, then how partials merge.
_MERGE = {"count": "sum", "sum": "sum", "max": "max", "min": "min"}


def _agg(kind: str, col: Column) -> Column:
    return {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}[kind](col)


def window_start(t: Column, size: int, offset: int = 0) -> Column:
    """Start of the tumbling window of ``size`` that holds ``t``."""
    return t - F.pmod(t - F.lit(offset), F.lit(size))


def sliding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    t: Column,
    size: int,
    slide: int,
    aggs: dict[str, tuple[str, Column]],
) -> DataFrame:
    """Aggregate per key and window ``[k*slide, k*slide + size)`` for every ``k``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind ``count``,
    ``sum``, ``max`` or ``min``.  Returns ``keys, window_start, window_end`` and
    the outputs, one row per window that holds at least one row.
    """
    if slide > size:
        raise ValueError("slide > size leaves gaps; use hop_gapped_aggregate")
    pane = math.gcd(size, slide)
    panes = df.groupBy(*keys, window_start(t, pane).alias("__pane")).agg(
        *[_agg(kind, col).alias(name) for name, (kind, col) in aggs.items()]
    )
    if pane == size == slide:
        out = panes.withColumnRenamed("__pane", "window_start")
    else:
        p = F.col("__pane")
        first_k = F.ceil((p + F.lit(pane - size)) / F.lit(slide))
        last_k = F.floor(p / F.lit(slide))
        # A task holds the windows of all its panes.  With the columns in this order Spark keeps the shuffle beside that of the panes.
        out = (
            dealt(panes, "__pane", *keys).withColumn("__k", F.explode(F.sequence(first_k, last_k)))
            .groupBy(*keys, (F.col("__k") * F.lit(slide)).alias("window_start"))
            .agg(*[_agg(_MERGE[kind], F.col(name)).alias(name) for name, (kind, _) in aggs.items()])
        )
    return out.select(*keys, "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"), *aggs)


def tumbling_aggregate(df: DataFrame, keys: Sequence[str], t: Column, size: int, aggs: dict[str, tuple[str, Column]]) -> DataFrame:
    return sliding_aggregate(df, keys, t, size, size, aggs)


def hop_gapped_aggregate(
    df: DataFrame, keys: Sequence[str], t: Column, size: int, slide: int, aggs: dict[str, tuple[str, Column]]
) -> DataFrame:
    """Windows ``[k*slide, k*slide + size)`` with ``size < slide``: rows in the gaps belong to no window."""
    kept = df.filter(F.pmod(t, F.lit(slide)) < F.lit(size))
    out = tumbling_aggregate(kept, keys, t, slide, aggs)
    return out.withColumn("window_end", F.col("window_start") + F.lit(size))


def session_windows(df: DataFrame, keys: Sequence[str], t: str, gap: int, bucket_width: int, aggs: dict[str, tuple[str, Column]]) -> DataFrame:
    """Sessions per key: rows sorted by ``t`` join one session while consecutive
    times differ by at most ``gap``.  Returns ``keys, session_start,
    session_end`` (last time + gap) and the outputs.

    Rows are shuffled once, on key and time bucket, and leave their bucket as aggregated
    parts of sessions.  A whole key meets only to join these parts, of which
    it has no more than buckets and sessions together.
    """
    rows = df.withColumn("__bucket", number_bucket(F.col(t), bucket_width))
    parts = _session_starts(rows, [*keys, "__bucket"], F.col(t), F.col(t), gap, "__part")
    parts = parts.groupBy(*keys, "__bucket", "__part").agg(F.max(t).alias("__last"), *[_agg(kind, col).alias(name) for name, (kind, col) in aggs.items()])
    joined = _session_starts(parts, keys, F.col("__part"), F.col("__last"), gap, "session_start")
    return joined.groupBy(*keys, "session_start").agg(
        (F.max("__last") + F.lit(gap)).alias("session_end"),
        *[_agg(_MERGE[kind], F.col(name)).alias(name) for name, (kind, _) in aggs.items()],
    )


def _session_starts(df: DataFrame, keys: Sequence[str], first: Column, last: Column, gap: int, name: str) -> DataFrame:
    """Add the start of the session of each row, which itself reaches from ``first`` to ``last``."""
    order = Window.partitionBy(*keys).orderBy(first)
    before = F.lag(last).over(order)
    starts = df.withColumn("__start", F.when(before.isNull() | (first - before > F.lit(gap)), first))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn(name, F.last("__start", ignorenulls=True).over(so_far)).drop("__start")


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    size: int,
    aggs: dict[str, tuple[str, Column]],
    last_of: str,
) -> DataFrame:
    """Tumbling windows of ``size`` rows per key, in ``order``; an incomplete
    last window is never emitted.  ``last_<last_of>`` is the column of the
    window's last row.
    """
    numbered = running(df, keys, order, bucket, {"__n": Running("count", F.lit(1))})
    grouped = numbered.groupBy(*keys, F.floor((F.col("__n") - 1) / F.lit(size)).alias("__w")).agg(
        F.count(F.lit(1)).alias("__size"),
        F.max_by(F.col(last_of), F.col("__n")).alias(f"last_{last_of}"),
        *[_agg(kind, col).alias(name) for name, (kind, col) in aggs.items()],
    )
    return grouped.filter(F.col("__size") == size).drop("__w", "__size")
