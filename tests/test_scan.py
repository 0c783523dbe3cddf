"""The bucketed scans agree with a plain window over the whole key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.scan import Running, neighbors, number_bucket, running


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        vc = None if rnd.random() < 0.1 else rnd.randint(-5, 50)
        rows.append((key, i, rnd.randint(0, 60), vc))
    return rows


def test_running_matches_window(spark):
    df = spark.createDataFrame(_rows(), "k string, pos long, t long, vc int")
    bucketed = running(
        df, ["k"], ["pos"], number_bucket(F.col("pos"), 7),
        {
            "s": Running("sum", F.col("vc")),
            "c": Running("count", F.col("vc"), inclusive=False),
            "mx": Running("max", F.col("vc")),
            "f": Running("first", F.col("vc"), ignore_nulls=False),
            "l": Running("last", F.col("vc"), inclusive=False),
        },
    )
    w = Window.partitionBy("k").orderBy("pos")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    plain = df.select(
        "pos",
        F.sum("vc").over(run).alias("s"),
        F.count("vc").over(excl).alias("c"),
        F.max("vc").over(run).alias("mx"),
        F.first("vc").over(run).alias("f"),
        F.last("vc", ignorenulls=True).over(excl).alias("l"),
    )
    got = sorted(bucketed.select("pos", "s", "c", "mx", "f", "l").collect())
    want = sorted(plain.collect())
    assert got == want


def test_global_running(spark):
    df = spark.createDataFrame(_rows(), "k string, pos long, t long, vc int")
    bucketed = running(df, [], ["pos"], number_bucket(F.col("pos"), 13), {"m": Running("max", F.col("t"), inclusive=False)})
    plain = df.select("pos", F.max("t").over(Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    assert sorted(bucketed.select("pos", "m").collect()) == sorted(plain.collect())


def test_neighbors_match_lead_lag(spark):
    df = spark.createDataFrame(_rows(), "k string, pos long, t long, vc int")
    got = neighbors(df, ["k"], ["pos"], number_bucket(F.col("pos"), 5), F.col("vc"), lead=3, lag=2)
    w = Window.partitionBy("k").orderBy("pos")
    plain = df.select(
        "pos",
        F.array(*[F.lead("vc", i).over(w) for i in (1, 2, 3)]).alias("next_vals"),
        F.array(*[F.lag("vc", i).over(w) for i in (1, 2)]).alias("prev_vals"),
    )
    assert sorted(got.select("pos", "next_vals", "prev_vals").collect()) == sorted(plain.collect())


def test_neighbors_of_a_small_table_are_spread_over_tasks(spark):
    df = spark.createDataFrame(_rows(), "k string, pos long, t long, vc int")
    found = neighbors(df, ["k"], ["pos"], number_bucket(F.col("pos"), 5), F.col("vc"), lead=1, distinct_on=["pos"])
    assert found.groupBy(F.spark_partition_id()).count().count() > 4
