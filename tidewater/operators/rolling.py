"""Running aggregates per key in arrival order, in trace form (one row per input row).

All of them ride on the bucketed scans of ``scan``: rows of a key are cut into
arrival-time buckets, so a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewater.operators.scan import BUCKET, Running, neighbors, running


def running_top_k(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    value: str,
    k: int,
    out: str,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``out``: the ``k`` largest non-null ``value`` so far per key, descending, duplicates kept.

    1. per (key, bucket) the largest values so far within the bucket;
    2. per key, the largest of all earlier buckets, from at most ``k`` values of each;
    3. for each row, the largest of both.
    """
    df = df.withColumn(BUCKET, bucket)
    if distinct_on:
        df = df.repartition(key, BUCKET).dropDuplicates([key, BUCKET, *distinct_on])
    local = _top_so_far(df, Window.partitionBy(key, BUCKET).orderBy(*order), value, k, "__top")

    # Such lists only ever grow in array order, so the greatest is the last.
    last = F.max("__top").alias("__top")
    values = local.groupBy(key, BUCKET).agg(last).select(key, BUCKET, F.posexplode_outer("__top").alias("__place", "__value"))
    reached = _top_so_far(values, Window.partitionBy(key).orderBy(BUCKET, "__place"), "__value", k, "__top").groupBy(key, BUCKET).agg(last)
    before = reached.select(key, BUCKET, F.lag("__top").over(Window.partitionBy(key).orderBy(BUCKET)).alias("__before"))

    both = F.concat("__top", F.coalesce("__before", F.array().cast(reached.schema["__top"].dataType)))
    merged = local.join(before, [key, BUCKET]).withColumn(out, F.slice(F.sort_array(both, asc=False), 1, k))
    return merged.drop(BUCKET, "__top", "__before")


def _top_so_far(rows: DataFrame, window: WindowSpec, value: str, k: int, out: str) -> DataFrame:
    """Add the ``k`` largest values up to each row of ``window``.

    The largest is a running maximum.  Each row passes on the smaller of its value and the maximum before
    it, and the running maximum of what is passed on is the next largest.  All steps share one sort.
    """
    upto, before = (window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    rows = rows.withColumn("__v", F.col(value))
    tops = [f"__top{i}" for i in range(k)]
    for top in tops:
        rows = rows.withColumn(top, F.max("__v").over(upto)).withColumn("__old", F.max("__v").over(before))
        rows = rows.withColumn("__v", F.when(F.col("__v").isNotNull() & F.col("__old").isNotNull(), F.least("__v", "__old")))
    return rows.withColumn(out, F.array_compact(F.array(*tops))).drop("__v", "__old", *tops)


def previous_value(
    df: DataFrame, key: str, order: Sequence[Column | str], bucket: Column, value: Column, out: str,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row in ``order`` (null for the first)."""
    return neighbors(df, [key], order, bucket, value, lag=1, distinct_on=distinct_on).withColumn(
        out, F.col("prev_vals")[0]
    ).drop("prev_vals")


__all__ = ["Running", "running", "running_top_k", "previous_value"]
