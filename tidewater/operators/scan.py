"""Ordered scans per key that stay parallel when one key is hot.

A running aggregate "per key, in arrival order" is naturally a window function
partitioned by the key.  When one key holds a large share of all rows, such a
window sends that whole key to one task.  The helpers here cut each key's order
into buckets: an order-preserving coarse column such as the arrival time rounded
down to a minute.  They then

1. compute the aggregate inside each ``(key, bucket)`` with a window function,
2. summarise every bucket in one row,
3. take the prefix over that small summary (one row per bucket), and
4. join the prefix back on ``(key, bucket)`` and combine.

Only step 3 sees a whole key, and it sees one row per bucket, not per event.
The bucket width bounds the work of a task, so it is a parameter of every
operator built on these helpers.

With no key the same scheme gives a global prefix (for example the watermark,
the largest event time among all earlier arrivals).  Its buckets are as many as the table is
long, so step 3 then works in levels: buckets inside groups of neighbouring ones, and the groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "__bucket"
GROUP = "__group"
#: Neighbouring buckets of a global prefix that one task puts in order.
GROUP_BUCKETS = 1_000


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``kind`` is ``sum``, ``count``, ``max``, ``min``, ``first`` or ``last``.
    ``inclusive`` includes the current row; otherwise only earlier rows count.
    ``first`` / ``last`` skip nulls when ``ignore_nulls`` is set; otherwise they
    return the value of the very first / last row, null or not.
    ``peers`` uses a RANGE frame on the first order column, so rows that tie on
    it share one result (the bucket must then be a function of that column).
    """

    kind: str
    value: Column
    inclusive: bool = True
    ignore_nulls: bool = True
    peers: bool = False


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket of a timestamp column: whole ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def number_bucket(value: Column, width: int) -> Column:
    """Bucket of an integer order column such as epoch seconds or a sequence number."""
    return F.floor(value / F.lit(width)).cast("long")


def dealt(df: DataFrame, *by: Column | str) -> DataFrame:
    """``df`` shuffled by these columns over all shuffle partitions, however small it is.

    Spark merges small partitions after a shuffle.  Where few bytes turn into very many rows or take much memory, that would
    leave these to a few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def _wrapped(r: Running) -> Column:
    if r.kind in ("first", "last") and not r.ignore_nulls:
        return F.struct(r.value.alias("v"))
    return r.value


def _over(r: Running, value: Column, w) -> Column:
    k = r.kind
    if k == "sum":
        return F.sum(value).over(w)
    if k == "count":
        return F.count(value).over(w)
    if k == "max":
        return F.max(value).over(w)
    if k == "min":
        return F.min(value).over(w)
    if k == "first":
        return F.first(value, ignorenulls=True).over(w)
    if k == "last":
        return F.last(value, ignorenulls=True).over(w)
    raise ValueError(f"unknown running kind {k!r}")


def _prefix(r: Running, total: Column, w) -> Column:
    k = r.kind
    if k in ("sum", "count"):
        return F.sum(total).over(w)
    if k == "max":
        return F.max(total).over(w)
    if k == "min":
        return F.min(total).over(w)
    if k == "first":
        return F.first(total, ignorenulls=True).over(w)
    if k == "last":
        return F.last(total, ignorenulls=True).over(w)
    raise ValueError(f"unknown running kind {k!r}")


def _combine(r: Running, pre: Column, loc: Column) -> Column:
    k = r.kind
    if k == "sum":
        return F.when(pre.isNull(), loc).when(loc.isNull(), pre).otherwise(pre + loc)
    if k == "count":
        return F.coalesce(pre, F.lit(0)) + F.coalesce(loc, F.lit(0))
    if k == "max":
        return F.greatest(pre, loc)
    if k == "min":
        return F.least(pre, loc)
    return F.coalesce(pre, loc) if k == "first" else F.coalesce(loc, pre)


def _bucket_total(r: Running, value: Column) -> Column:
    """The aggregate over all rows of a bucket, for the kinds that need no order."""
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[r.kind](value)


def _joined_totals(r: Running, total: Column) -> Column:
    """The aggregate over neighbouring buckets from their totals."""
    if r.kind in ("first", "last"):
        pick = F.min_by if r.kind == "first" else F.max_by
        return pick(total, F.when(total.isNotNull(), F.col(BUCKET)))
    return (F.sum if r.kind == "count" else {"sum": F.sum, "max": F.max, "min": F.min}[r.kind])(total)


def _prefixes(totals: DataFrame, keys: list[str], outputs: dict[str, Running]) -> DataFrame:
    """``(*keys, BUCKET, __pre_<name>)``: for each bucket the aggregate over the key's earlier buckets."""
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    if keys:
        w = before(Window.partitionBy(*keys).orderBy(BUCKET))
        return totals.select(*keys, BUCKET, *[_prefix(r, F.col(f"__tot_{n}"), w).alias(f"__pre_{n}") for n, r in outputs.items()])
    totals = totals.withColumn(GROUP, number_bucket(F.col(BUCKET), GROUP_BUCKETS))
    inner = before(Window.partitionBy(GROUP).orderBy(BUCKET))
    inside = totals.select(GROUP, BUCKET, *[_prefix(r, F.col(f"__tot_{n}"), inner).alias(f"__in_{n}") for n, r in outputs.items()])
    groups = totals.groupBy(GROUP).agg(*[_joined_totals(r, F.col(f"__tot_{n}")).alias(f"__tot_{n}") for n, r in outputs.items()])
    outer = before(Window.orderBy(GROUP))  # one row for each thousand buckets
    earlier = groups.select(GROUP, *[_prefix(r, F.col(f"__tot_{n}"), outer).alias(f"__out_{n}") for n, r in outputs.items()])
    return inside.join(earlier, GROUP).select(BUCKET, *[_combine(r, F.col(f"__out_{n}"), F.col(f"__in_{n}")).alias(f"__pre_{n}") for n, r in outputs.items()])


def _frame(r: Running, part: list[str], order: Sequence[Column | str], w):
    if r.peers:
        # RANGE frame on the first order column: rows with an equal value share a result.
        lead = order[0] if isinstance(order[0], Column) else F.col(order[0])
        return Window.partitionBy(*part).orderBy(lead).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return w.rowsBetween(Window.unboundedPreceding, 0 if r.inclusive else -1)


def _prepare(df: DataFrame, keys: Sequence[str], bucket: Column, distinct_on: Sequence[str] | None) -> DataFrame:
    df = df.withColumn(BUCKET, bucket)
    part = [*keys, BUCKET]
    if distinct_on:
        # Copies of a row fall in the same (key, bucket), so removing them after the
        # exchange on (key, bucket) costs no second shuffle.
        for name in part:
            df = df.filter(F.col(name).isNotNull())
        df = dealt(df, *part).dropDuplicates([*part, *distinct_on])
    return df


def _summed_up(df: DataFrame, part: list[str], totals: list[Column], distinct_on: Sequence[str] | None) -> DataFrame:
    """One row of ``totals`` for each bucket of prepared rows.

    Where these were shuffled to remove copies, the summary asks for the same columns as the rows themselves: Spark then
    sees one exchange and reuses it instead of reading and shuffling the table twice.
    """
    if not distinct_on:
        return df.groupBy(*part).agg(*totals)
    return df.groupBy(*part).agg(*totals, F.max(F.xxhash64(*df.columns)).alias("__all")).where("__all IS NOT NULL").drop("__all")


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    outputs: dict[str, Running],
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add one column per entry of ``outputs``: the running aggregate per key.

    ``order`` must be a total order within a key and ``bucket`` must never
    decrease along it.  Keys must be non-null.  ``distinct_on`` drops rows that
    repeat those columns (whole-row copies) before the scan.
    """
    keys = list(keys)
    part = [*keys, BUCKET]
    given = df.withColumn(BUCKET, bucket)
    df = _prepare(df, keys, bucket, distinct_on)
    w = Window.partitionBy(*part).orderBy(*order)

    if any(r.kind in ("first", "last") for r in outputs.values()):
        w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        marked = df.select("*", *[_over(r, _wrapped(r), w_all).alias(f"__tot_{n}") for n, r in outputs.items()])
        totals = _summed_up(marked, part, [F.first(f"__tot_{n}").alias(f"__tot_{n}") for n in outputs], distinct_on)
    else:
        parts = [_bucket_total(r, r.value).alias(f"__tot_{n}") for n, r in outputs.items()]
        # Copies change no maximum and no minimum, so totals of these are combined before any shuffle.
        free = all(r.kind in ("max", "min") for r in outputs.values())
        totals = _summed_up(given, part, parts, None) if free else _summed_up(df, part, parts, distinct_on)

    for name, r in outputs.items():
        df = df.withColumn(f"__loc_{name}", _over(r, _wrapped(r), _frame(r, part, order, w)))
    summary = _prefixes(totals, keys, outputs).withColumnsRenamed({c: f"__s{i}" for i, c in enumerate(part)})
    cond = [F.col(c) == F.col(f"__s{i}") for i, c in enumerate(part)]
    out = df.join(summary, cond, "inner")
    for name, r in outputs.items():
        both = _combine(r, F.col(f"__pre_{name}"), F.col(f"__loc_{name}"))
        out = out.withColumn(name, both if r.ignore_nulls or r.kind not in ("first", "last") else both.getField("v"))
    drop = [f"__s{i}" for i in range(len(part))]
    drop += [f"__pre_{n}" for n in outputs] + [f"__loc_{n}" for n in outputs] + [BUCKET]
    return out.drop(*drop)


def neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column,
    lead: int = 0,
    lag: int = 0,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``next_vals`` (the next ``lead`` values) and ``prev_vals`` (the previous ``lag``).

    Both are arrays of length ``lead`` / ``lag``; element ``i`` is the value of the
    row ``i + 1`` places away in the key's order, or null past the end.  Rows of a
    hot key spread over buckets; neighbours across a bucket border come from the
    first / last rows of the adjacent non-empty buckets.
    """
    keys = list(keys)
    df = _prepare(df, keys, bucket, distinct_on)
    part = [*keys, BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = (
        df.withColumn("__v", value)
        .withColumn("__rn", F.row_number().over(w))
        .withColumn("__cnt", F.count(F.lit(1)).over(w_all))
    )
    for i in range(1, lead + 1):
        df = df.withColumn(f"__lead{i}", F.lead("__v", i).over(w))
    for i in range(1, lag + 1):
        df = df.withColumn(f"__lag{i}", F.lag("__v", i).over(w))
    aggs = []
    if lead:
        aggs.append(F.collect_list(F.when(F.col("__rn") <= lead, F.struct("__rn", "__v"))).alias("__head"))
    if lag:
        aggs.append(F.collect_list(F.when(F.col("__rn") > F.col("__cnt") - lag, F.struct("__rn", "__v"))).alias("__tail"))
    if not aggs:
        raise ValueError("ask for lead or lag")
    summary = _summed_up(df, part, aggs, distinct_on)
    wk = (Window.partitionBy(*keys) if keys else Window).orderBy(BUCKET)
    cols = [F.col(c).alias(f"__s{i}") for i, c in enumerate(part)]
    if lead:
        head = F.transform(F.array_sort("__head"), lambda x: x["__v"])
        cols.append(F.slice(F.flatten(F.collect_list(head).over(wk.rowsBetween(1, lead))), 1, lead).alias("__after"))
    if lag:
        tail = F.transform(F.array_sort("__tail"), lambda x: x["__v"])
        cols.append(F.reverse(F.flatten(F.collect_list(tail).over(wk.rowsBetween(-lag, -1)))).alias("__before"))
    summary = summary.select(*cols)
    cond = [F.col(c) == F.col(f"__s{i}") for i, c in enumerate(part)]
    out = df.join(summary, cond, "inner")
    rn, cnt = F.col("__rn"), F.col("__cnt")
    if lead:
        nxt = [
            F.when(rn + i <= cnt, F.col(f"__lead{i}")).otherwise(F.get(F.col("__after"), rn + i - cnt - 1))
            for i in range(1, lead + 1)
        ]
        out = out.withColumn("next_vals", F.array(*nxt))
    if lag:
        prv = [
            F.when(rn - i >= 1, F.col(f"__lag{i}")).otherwise(F.get(F.col("__before"), i - rn))
            for i in range(1, lag + 1)
        ]
        out = out.withColumn("prev_vals", F.array(*prv))
    drop = [f"__s{i}" for i in range(len(part))] + ["__v", "__rn", "__cnt", BUCKET, "__after", "__before"]
    drop += [f"__lead{i}" for i in range(1, lead + 1)] + [f"__lag{i}" for i in range(1, lag + 1)]
    return out.drop(*[c for c in drop if c in out.columns])
