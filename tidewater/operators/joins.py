"""Stream-style joins expressed as batch DataFrame plans.

* ``interval_join``: equality on keys plus a bounded time difference.  Both
  sides also join on a time bucket, so one very frequent key is spread over
  many (key, bucket) groups instead of one.
* ``reconcile``: pairs rows of two sides per key in time order, where a new
  row consumes the waiting row of the other side or replaces its own side's.
* ``with_value_in_force``: adds the latest value of a small control table to each row, without
  shuffling the rows.
* ``left_join_changelog``: the retract changelog of an eager left join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import Running, running, time_bucket


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    lower: int,
    upper: int,
    width: int,
    lower_inclusive: bool = True,
    upper_inclusive: bool = True,
) -> DataFrame:
    """Pairs with equal ``keys`` and ``lower <= right_time - left_time <= upper``.

    Times are integers (seconds, microseconds...).  ``width`` is the bucket
    size on the right time; each left row is copied into the
    ``(upper - lower) / width + 2`` buckets its range can touch.  Columns of the
    two sides must not clash apart from ``keys``.
    """
    rb = F.floor(F.col(right_time) / F.lit(width)).cast("long")
    r = right.withColumn("__ibk", rb)
    lo_b = F.floor((F.col(left_time) + F.lit(lower)) / F.lit(width)).cast("long")
    hi_b = F.floor((F.col(left_time) + F.lit(upper)) / F.lit(width)).cast("long")
    l = left.withColumn("__ibk", F.explode(F.sequence(lo_b, hi_b)))
    diff = F.col(right_time) - F.col(left_time)
    cond_lo = diff >= F.lit(lower) if lower_inclusive else diff > F.lit(lower)
    cond_hi = diff <= F.lit(upper) if upper_inclusive else diff < F.lit(upper)
    return l.join(r, [*keys, "__ibk"], "inner").filter(cond_lo & cond_hi).drop("__ibk")


def reconcile(events: DataFrame, key: str, order: Sequence[Column | str], side: str) -> DataFrame:
    """Match rows of two sides per ``key`` in ``order``.

    A row whose side differs from the waiting row consumes it (a match);
    otherwise it becomes the waiting row, replacing an older one of its side.
    Within a run where sides alternate, the second, fourth, ... rows match the
    row just before them, so the whole scan is a few window functions.

    Returns the rows with ``__matched`` (this row consumed the previous one),
    ``__prev`` (the consumed row as a struct of all columns) and
    ``__waiting_at_end`` (the row is left waiting after all input).
    """
    w = Window.partitionBy(key).orderBy(*order)
    cols = events.columns
    df = events.withColumn("__row", F.struct(*cols))
    df = df.withColumn("__prev_side", F.lag(side).over(w)).withColumn("__prev", F.lag("__row").over(w))
    df = df.withColumn("__run_start", F.when(F.col("__prev_side").isNull() | (F.col("__prev_side") == F.col(side)), 1).otherwise(0))
    df = df.withColumn("__run", F.sum("__run_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.withColumn("__in_run", F.row_number().over(Window.partitionBy(key, "__run").orderBy(*order)))
    df = df.withColumn("__matched", F.col("__in_run") % 2 == 0)
    df = df.withColumn("__is_last", F.lead(F.lit(1)).over(w).isNull())
    return df.withColumn("__waiting_at_end", F.col("__is_last") & ~F.col("__matched")).drop(
        "__row", "__prev_side", "__run_start", "__run", "__in_run", "__is_last"
    )


def with_value_in_force(rows: DataFrame, time: str, control: DataFrame, order: str, value: str, max_broadcast: int = 100_000) -> DataFrame:
    """Add ``value``: that of the last row of ``control`` up to each row's ``time``, by ``(time, order)``; null before the first.

    Both tables have the timestamp ``time``.  Control rows become time ranges without overlap.  The ranges go to every task,
    filed under about a thousand equal slices of their span, so that a row searches those of one slice only.
    A control table of more than ``max_broadcast`` rows is merged into the rows instead and carried along by a running scan.
    """
    at = F.unix_micros(time)
    extent = control.agg(F.count(F.lit(1)), F.min(at), F.max(at)).first()
    count, start, end = extent
    if count > max_broadcast:
        return _value_carried_along(rows, time, control, order, value)
    width = ((end or 0) - (start or 0)) // 1000 + 1
    piece = lambda us: F.floor((us - F.lit(start or 0)) / F.lit(width)).cast("long")
    last = ((end or 0) - (start or 0)) // width
    latest = control.groupBy(at.alias("__from")).agg(F.max_by(F.struct(value), order).alias("__value"))
    ranges = latest.withColumn("__to", F.lead("__from").over(Window.orderBy("__from")))  # at most max_broadcast rows
    upto = F.coalesce(piece(F.col("__to") - 1), F.lit(last))
    filed = ranges.select("__from", "__to", "__value", F.explode(F.sequence(piece(F.col("__from")), upto)).alias("__piece"))
    held = (F.least(piece(at), F.lit(last)) == F.col("__piece")) & (at >= F.col("__from")) & (F.col("__to").isNull() | (at < F.col("__to")))
    return rows.join(F.broadcast(filed), held, "left").withColumn(value, F.col("__value")[value]).drop("__from", "__to", "__value", "__piece")


def _value_carried_along(rows: DataFrame, time: str, control: DataFrame, order: str, value: str) -> DataFrame:
    given = control.select(time, F.lit(0).alias("__kind"), F.col(order).alias("__tie"), F.struct(value).alias("__value"), F.lit(None).cast(rows.schema).alias("__row"))
    asked = rows.select(time, F.lit(1).alias("__kind"), F.lit(None).cast(control.schema[order].dataType).alias("__tie"), F.lit(None).cast(given.schema["__value"].dataType).alias("__value"), F.struct("*").alias("__row"))
    merged = running(given.unionByName(asked), [], [time, "__kind", "__tie"], time_bucket(F.col(time), 1), {"__cur": Running("last", F.col("__value"))})
    return merged.filter("__kind = 1").select("__row.*", F.col("__cur")[value].alias(value))


def left_join_changelog(
    left: DataFrame, right: DataFrame, key: str, time: str, left_cols: Sequence[str], right_cols: Sequence[str]
) -> DataFrame:
    """Retract changelog of an eager left join, both inputs merged in ``time`` order (left first on ties).

    A left row emits ``+ (left, right)`` per earlier right row of its key, or
    ``+ (left, null)`` when there is none.  A right row emits, per earlier
    left row, ``- (left, null)`` if it is the key's first right row, then
    ``+ (left, right)``.  ``trigger`` is the time of the row causing a change.
    """
    first_right = right.groupBy(key).agg(F.min(time).alias("__first_r"))
    l = left.select(key, *left_cols, F.col(time).alias("__lt")).join(first_right, key, "left")
    null_right = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
    has_earlier = F.coalesce(F.col("__first_r") < F.col("__lt"), F.lit(False))
    pads = l.filter(~has_earlier).select(F.lit(True).alias("is_add"), key, *left_cols, *null_right, F.col("__lt").alias("trigger"))
    retracts = l.filter(~has_earlier & F.col("__first_r").isNotNull()).select(
        F.lit(False).alias("is_add"), key, *left_cols, *null_right, F.col("__first_r").alias("trigger")
    )
    r = right.select(key, *right_cols, F.col(time).alias("__rt"))
    pairs = l.select(key, *left_cols, "__lt").join(r, key, "inner").select(
        F.lit(True).alias("is_add"), key, *left_cols, *right_cols, F.greatest("__lt", "__rt").alias("trigger")
    )
    return pads.unionByName(retracts).unionByName(pairs)
