"""Timers on a clock column, evaluated over recorded input.

* ``heartbeats``: a processing-time timer per key that re-arms itself every
  period from the key's first row, fired up to the end of input.
* ``rising_alarms``: a timer armed by a rise of a value and cancelled by a
  non-rise; firing raises an alarm.  The previous value comes from the
  bucketed neighbour scan, runs of rises are numbered with a bucketed count,
  and only runs long enough to fire are handed, sorted, to a small pandas scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.scan import Running, dealt, neighbors, running, time_bucket

BUCKET_SECONDS = 60
TICKS_PER_CHUNK = 10_000


def heartbeats(df: DataFrame, key: str, clock: str, period_ms: int, chunk: int = TICKS_PER_CHUNK) -> DataFrame:
    """Rows ``key, tick`` with ticks at ``first + k * period`` (k >= 1) up to the latest clock of ``df``.

    Each key's ticks are dealt out to tasks in chunks, so neither a task nor an array grows with the time span.
    """
    first = df.groupBy(key).agg(F.min(F.unix_micros(clock)).alias("__a0"))
    horizon = df.agg(F.max(F.unix_micros(clock)).alias("__h"))
    # The horizon is a single row, so broadcasting it is bounded.
    ticks = F.floor((F.col("__h") - F.col("__a0")) / (period_ms * 1000))
    counted = first.crossJoin(F.broadcast(horizon)).select(key, "__a0", ticks.alias("__n")).filter("__n > 0")
    # Chunks are numbered in two steps as well: a thousand of them, then each one.
    block = chunk * 1000
    blocks = counted.select("*", F.explode(F.sequence(F.lit(1), "__n", F.lit(block))).alias("__from"))
    upto = lambda size: F.least("__n", F.col("__from") + (size - 1))
    chunks = dealt(blocks.select(key, "__a0", "__n", F.explode(F.sequence("__from", upto(block), F.lit(chunk))).alias("__from")), key, "__from")
    return chunks.select(key, "__a0", F.explode(F.sequence("__from", upto(chunk))).alias("__k")).select(
        key, F.timestamp_micros(F.col("__a0") + F.col("__k") * (period_ms * 1000)).alias("tick")
    )


def _alarm_scan(hold_us: int):
    """Replay runs of rises one row at a time; a run may go on in the next batch."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for pdf in batches for row in zip(*(pdf[name].tolist() for name in ["__k", "__run", "__t", "__seq", "__rise", "__open", "__h"])))
        fired: list[tuple] = []
        for (key, _), run in groupby(rows, key=lambda row: row[:2]):
            armed = None
            for _, _, t, seq, rise, is_open, horizon in run:
                if armed and armed[0] <= t:
                    fired.append((key, *armed))
                    armed = None
                armed = (armed or (t + hold_us, seq)) if rise else None
            if armed and is_open and armed[0] <= horizon:
                fired.append((key, *armed))
            if len(fired) >= 10_000:
                yield _alarm_frame(fired)
                fired = []
        yield _alarm_frame(fired)

    return scan


def _alarm_frame(fired: list[tuple]) -> pd.DataFrame:
    keys, due, seqs = zip(*fired) if fired else ((), (), ())
    return pd.DataFrame({"__k": pd.Series(keys, dtype=object), "__due": pd.Series(due, dtype="int64"), "armed_seq": pd.Series(seqs, dtype="int64")})


def rising_alarms(
    df: DataFrame,
    key: str,
    value: str,
    clock: str,
    seq: str,
    hold_seconds: int,
    bucket_seconds: int = BUCKET_SECONDS,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Alarms ``key, alarm_time, armed_seq``.

    Per key in ``(clock, seq)`` order: a due timer fires first (alarm, disarm);
    then a rise (the key's first row, or a value above the previous one) arms
    a timer ``hold_seconds`` later unless one is armed, and a non-rise cancels
    it.  Timers due by the latest clock of the input fire at the end.  Rows with a
    null value only move that clock.
    """
    t_us = F.unix_micros(clock)
    horizon = df.agg(F.max(t_us).alias("__h"))
    df = df.filter(F.col(value).isNotNull())
    order = [clock, seq]
    bucket = time_bucket(F.col(clock), bucket_seconds)
    prev = neighbors(df, [key], order, bucket, F.col(value), lag=1, distinct_on=distinct_on)
    p = F.col("prev_vals")[0]
    # Runs are counted, measured and replayed from these rows, so they are kept instead of being worked out each time.
    flagged = prev.select(key, clock, seq, (p.isNull() | (F.col(value) > p)).alias("__rise")).checkpoint()
    # A run is the rises after a non-rise, plus the non-rise that ends it.
    runs = running(flagged, [key], order, time_bucket(F.col(clock), bucket_seconds),
                   {"__run": Running("count", F.when(~F.col("__rise"), 1), inclusive=False)})
    stats = runs.groupBy(key, "__run").agg(
        F.min(t_us).alias("__t0"), F.max(t_us).alias("__t1"), F.bool_and("__rise").alias("__open")
    )
    hold_us = hold_seconds * 1_000_000
    # Only runs that last the hold time, or stay open at the end of input, can fire.
    live = stats.crossJoin(F.broadcast(horizon)).filter(
        (F.col("__t1") - F.col("__t0") >= hold_us) | (F.col("__open") & (F.col("__t0") + hold_us <= F.col("__h")))
    )
    rows = runs.join(live, [key, "__run"], "inner").select(
        F.col(key).alias("__k"), "__run", t_us.alias("__t"), F.col(seq).alias("__seq"), "__rise", "__open", "__h"
    )
    ordered = rows.repartition("__k", "__run").sortWithinPartitions("__k", "__run", "__t", "__seq")
    schema = T.StructType([
        T.StructField("__k", df.schema[key].dataType), T.StructField("__due", T.LongType()), T.StructField("armed_seq", T.LongType()),
    ])
    alarms = ordered.mapInPandas(_alarm_scan(hold_us), schema)
    return alarms.select(F.col("__k").alias(key), F.timestamp_micros("__due").alias("alarm_time"), "armed_seq")
