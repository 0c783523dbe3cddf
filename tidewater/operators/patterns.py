"""Sequence patterns over the rows of each key, in a total order.

Spark has no row-pattern operator, so each pattern is assembled from parts
that stay parallel when a key is hot:

* ``next`` / ``previous`` rows come from the bucketed neighbour scan;
* "the first later row that satisfies B" is a running ``last`` over the
  reversed order;
* time-bounded combinations are a self-join on (key, time bucket);
* time-bounded runs are slices of the ordered rows of a (key, time bucket);
* the one sequential rule (skip past the last row of a kept match) is a
  pandas scan over candidate matches only, split into independent clusters.

A match is returned as ``key, seqs`` (the matched rows' sequence numbers in
order) and ``first_ts, last_ts``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.joins import interval_join
from tidewater.operators.scan import Running, dealt, neighbors, number_bucket, running

REC = "rec"


def with_record(df: DataFrame, seq: str = "seq", t: str = "ts", value: str = "vc") -> DataFrame:
    return df.withColumn(REC, F.struct(F.col(seq).alias("seq"), F.col(t).alias("ts"), F.col(value).alias("vc")))


def match_row(key: str, recs: Sequence[Column]) -> list[Column]:
    """Columns ``key, seqs, first_ts, last_ts`` of a match made of the records ``recs``."""
    return [
        F.col(key),
        F.array(*[r["seq"] for r in recs]).alias("seqs"),
        recs[0]["ts"].alias("first_ts"),
        recs[-1]["ts"].alias("last_ts"),
    ]


def with_next(df: DataFrame, key: str, order, bucket: Column, n: int = 1) -> DataFrame:
    """Add ``nxt``: array of the next ``n`` records of the key."""
    return neighbors(df, [key], order, bucket, F.col(REC), lead=n).withColumnRenamed("next_vals", "nxt")


def with_previous(df: DataFrame, key: str, order, bucket: Column, n: int = 1) -> DataFrame:
    """Add ``prv``: array of the previous ``n`` records of the key (nearest first)."""
    return neighbors(df, [key], order, bucket, F.col(REC), lag=n).withColumnRenamed("prev_vals", "prv")


def with_next_matching(df: DataFrame, key: str, t: str, tie: str, bucket_width: int, predicate: Column, out: str) -> DataFrame:
    """Add ``out``: the record of the first later row of the key that satisfies ``predicate``."""
    reversed_order = [F.col(t).desc(), F.col(tie).desc()]
    bucket = -number_bucket(F.col(t), bucket_width)
    return running(df, [key], reversed_order, bucket, {out: Running("last", F.when(predicate, F.col(REC)), inclusive=False)})


def pairs_within(
    left: DataFrame, right: DataFrame, key: str, t: str, tie: str, limit: int, bucket_width: int
) -> DataFrame:
    """Pairs (l, r) of the same key with r after l and ``r.t - l.t < limit`` (integer times).

    Returns ``key, l, r`` where ``l`` and ``r`` are the rows' records.
    """
    l = left.select(key, F.col(t).alias("__lt"), F.col(tie).alias("__lq"), F.col(REC).alias("l"))
    r = right.select(key, F.col(t).alias("__rt"), F.col(tie).alias("__rq"), F.col(REC).alias("r"))
    joined = interval_join(l, r, [key], "__lt", "__rt", 0, limit - 1, width=max(limit, bucket_width))
    later = (F.col("__rt") > F.col("__lt")) | ((F.col("__rt") == F.col("__lt")) & (F.col("__rq") > F.col("__lq")))
    return joined.filter(later).select(key, "l", "r")


def runs_within(
    rows: DataFrame, key: str, t: str, tie: str, limit: int, bucket_width: int, min_len: int, stop: Column | None = None
) -> DataFrame:
    """Every run of at least ``min_len`` successive ``rows`` of a key whose span is under ``limit``.

    ``rows`` must already be only the rows that make up runs (for example the rows meeting a condition) and those
    where ``stop`` is true, which are in no run and break the run they fall into.

    A run is found in the time bucket of its first row.  Rows near the start of a bucket therefore also go to the
    buckets in which a run that reaches them can start.  There the rows are in order once, and a run is a slice of that
    list, so only rows are shuffled, never runs or pairs.
    """
    home = number_bucket(F.col(t), bucket_width)
    reaches = F.explode(F.sequence(number_bucket(F.col(t) - (limit - 1), bucket_width), home))
    stops = F.lit(0) if stop is None else F.coalesce(stop, F.lit(False)).cast("int")
    near = dealt(rows.select(key, t, tie, stops.alias("__stop"), home.alias("__home"), reaches.alias("__in")), key, "__in")
    before = Window.partitionBy(key, "__in").orderBy(t, tie).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = near.withColumn("__part", F.sum("__stop").over(before)).filter("__stop = 0")

    part = Window.partitionBy(key, "__in", "__part")
    order = part.orderBy(t, tie)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = parts.withColumn("__first", F.row_number().over(order)).withColumn(
        "__last", F.count(F.lit(1)).over(part.orderBy(t).rangeBetween(Window.unboundedPreceding, limit - 1)).cast("int")
    )
    # The lists come last: a window holds all rows of its part at once, and each would hold a copy of the whole list.
    listed = numbered.select(
        key, F.col(t).alias("first_ts"), "__home", "__in", "__first", "__last",
        F.collect_list(tie).over(whole).alias("__seqs"),
        F.collect_list(t).over(whole).alias("__times"),
    )
    shortest = F.col("__first") + (min_len - 1)
    starts = listed.filter((F.col("__home") == F.col("__in")) & (F.col("__last") >= shortest))
    runs = starts.withColumn("__end", F.explode(F.sequence(shortest, "__last")))
    return runs.select(
        key,
        F.slice("__seqs", F.col("__first"), F.col("__end") - F.col("__first") + 1).alias("seqs"),
        "first_ts",
        F.element_at("__times", F.col("__end")).alias("last_ts"),
    )


def _skip_scan(batches):
    current = None
    last_kept = None
    for pdf in batches:
        keep = []
        for k, cl, first, last in zip(pdf["__k"], pdf["__cl"], pdf["__first"], pdf["__last"]):
            if (k, cl) != current:
                current, last_kept = (k, cl), None
            if last_kept is None or (first["ts"], first["seq"]) > last_kept:
                keep.append(True)
                last_kept = (last["ts"], last["seq"])
            else:
                keep.append(False)
        kept = pdf[pd.Series(keep, index=pdf.index)]
        yield pd.DataFrame({
            "__k": kept["__k"],
            "seqs": kept["seqs"],
            "first_ts": [f["ts"] for f in kept["__first"]],
            "last_ts": [x["ts"] for x in kept["__last"]],
        })


def skip_past_last(matches: DataFrame, key: str, bucket_width: int) -> DataFrame:
    """Keep, per key, each match whose first row comes after the last row of the previously kept match.

    ``matches`` holds ``key, recs, seqs``.  Matches are visited by (last row,
    first row).  A match whose first row is after the previous candidate's
    last row is kept whatever came before, so it starts an independent
    cluster; clusters are scanned one by one in sorted partitions, holding
    only the last kept row.
    """
    m = matches.withColumn("__first", F.col("recs")[0]).withColumn("__last", F.element_at("recs", -1))
    order = [F.col("__last.ts"), F.col("__last.seq"), F.col("__first.ts"), F.col("__first.seq")]
    bucket = number_bucket(F.col("__last.ts"), bucket_width)
    prev = neighbors(m, [key], order, bucket, F.col("__last"), lag=1)
    p = F.col("prev_vals")[0]
    after = p.isNull() | (F.col("__first.ts") > p["ts"]) | ((F.col("__first.ts") == p["ts"]) & (F.col("__first.seq") > p["seq"]))
    # Counted and scanned from here on, so the matches are kept instead of being searched again.
    flagged = prev.select(key, "seqs", "__first", "__last", F.when(after, 1).otherwise(0).alias("__new")).checkpoint()
    clustered = running(flagged, [key], order, bucket, {"__cl": Running("sum", F.col("__new"))})
    ordered = (
        clustered.select(F.col(key).alias("__k"), "__cl", "__first", "__last", "seqs")
        .repartition("__k", "__cl")
        .sortWithinPartitions("__k", "__cl", "__last.ts", "__last.seq", "__first.ts", "__first.seq")
    )
    schema = T.StructType([
        T.StructField("__k", matches.schema[key].dataType),
        T.StructField("seqs", T.ArrayType(T.LongType())),
        T.StructField("first_ts", T.LongType()),
        T.StructField("last_ts", T.LongType()),
    ])
    return ordered.mapInPandas(_skip_scan, schema).withColumnRenamed("__k", key)
