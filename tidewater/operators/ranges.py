"""Remember which numbers have been seen as ranges, not one by one.

Message offsets and sequence numbers come almost without gaps, so the numbers seen so far are a few long
ranges however many there are.  Ranges are cut at multiples of ``BLOCK``; a number and the range that
may hold it thus meet by a plain equality join, and no task gets more than one block of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import number_bucket

BLOCK = 1_000_000


def unseen(rows: DataFrame, keys: Sequence[str], number: str, seen: DataFrame, block: int = BLOCK) -> DataFrame:
    """The rows whose ``number`` no range of their key in ``seen`` holds; of several with one number, one row."""
    ranges = seen.select(*(F.col(key).alias(f"__{key}") for key in keys), F.col("block").alias("__of"), "first", "last")
    same = [F.col(key).eqNullSafe(F.col(f"__{key}")) for key in keys]
    once = rows.dropDuplicates([*keys, number]).withColumn("__block", number_bucket(F.col(number), block))
    held = [F.col("__block") == F.col("__of"), *same, F.col(number).between(F.col("first"), F.col("last"))]
    return once.join(ranges, held, "left_anti").drop("__block")


def seen_with(seen: DataFrame, rows: DataFrame, keys: Sequence[str], number: str, block: int = BLOCK) -> DataFrame:
    """``seen`` and the numbers of ``rows`` as the fewest ranges ``(*keys, block, first, last)``."""
    new = rows.select(*keys, number_bucket(F.col(number), block).alias("block"), F.col(number).alias("first"), F.col(number).alias("last"))
    every = seen.unionByName(new)
    order = Window.partitionBy(*keys, "block").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = every.withColumn("__starts", F.when(F.col("first") <= before + 1, 0).otherwise(1))
    runs = starts.withColumn("__run", F.sum("__starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "block", "__run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("__run")
