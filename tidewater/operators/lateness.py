"""Watermarks and lateness, evaluated per row.

The watermark seen by a row is ``M = (largest event time among rows strictly
earlier in arrival order) - delay``, or null for the first row.  It is global
(not per key) and is computed with the bucketed global prefix of ``scan``: a
maximum inside each arrival bucket, a prefix over one row per bucket, and a
join back, so no task ever holds the whole stream.

Each (row, window ``[start, end)``) pair is then in one class:

* ``on_time`` if ``M`` is null or ``M < end``;
* ``late`` if ``end <= M < end + lateness``;
* ``dropped`` if ``M >= end + lateness``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Running, running, time_bucket

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def with_watermark_column(
    df: DataFrame,
    event_time: str,
    order: Sequence[str],
    clock: str,
    delay: int,
    out: str = "watermark",
    bucket_seconds: int = 1,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``out``: the watermark each row sees, in the unit of ``event_time``.

    ``order`` is the total arrival order (for example ``arrival, seq``) and
    ``clock`` its timestamp column, used to bucket the global prefix.
    """
    seen = running(
        df, [], order, time_bucket(F.col(clock), bucket_seconds),
        {"__max_before": Running("max", F.col(event_time), inclusive=False)}, distinct_on=distinct_on,
    )
    return seen.withColumn(out, F.col("__max_before") - F.lit(delay)).drop("__max_before")


def lateness_class(watermark: Column, window_end: Column, lateness: int) -> Column:
    return (
        F.when(watermark.isNull() | (watermark < window_end), F.lit(ON_TIME))
        .when(watermark < window_end + F.lit(lateness), F.lit(LATE))
        .otherwise(F.lit(DROPPED))
    )


def counted_window_ends(t: Column, watermark: Column, size: int, slide: int, lateness: int) -> tuple[Column, Column]:
    """First and last end of the sliding windows that still count a row (on time or late).

    The row lies in the windows ending at ``e0, e0 + slide, ..., e_last``; a
    window counts it unless ``watermark >= end + lateness``, so the counted
    ends form a contiguous tail of that list.
    """
    e_last = t - F.pmod(t, F.lit(slide)) + F.lit(size)
    e_first = e_last - F.lit(size - slide)
    # smallest end e with e > watermark - lateness, rounded up onto the slide grid
    floor_ok = watermark - F.lit(lateness) + F.lit(1)
    aligned = floor_ok + F.pmod(F.lit(slide) - F.pmod(floor_ok - e_first, F.lit(slide)), F.lit(slide))
    lo = F.when(watermark.isNull(), e_first).otherwise(F.greatest(e_first, aligned))
    return lo, e_last
