"""User-defined functions, registered by name so SQL can call them.

Each has a built-in equivalent that the jobs prefer on the hot path; these
show the extension points and stay vectorised (pandas UDFs over Arrow
batches) or run once per task.

* ``id_length``: scalar function, code points of a string.
* ``split_parts``: table function for ``LATERAL``, one row per part.
* ``avg_from_parts``: aggregate that merges ``(sum, count)`` accumulators.
  The accumulate step is a built-in partial aggregate per (key, bucket), so
  the Python merge sees one row per bucket, never a whole hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf


@pandas_udf(T.IntegerType())
def id_length(s: pd.Series) -> pd.Series:
    """Number of Unicode code points (a character outside the basic plane counts once)."""
    return s.str.len().astype("Int32")


@udtf(returnType=T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("word", T.StringType())]))
class SplitParts:
    """Split a string on a separator; empty parts before or between separators
    are kept, trailing empty parts dropped; a string of only separators gives
    no row and the empty string one empty part."""

    def eval(self, text: str, sep: str = "_"):
        if text is None:
            return
        if text == "":
            yield 0, ""
            return
        parts = text.split(sep)
        while parts and parts[-1] == "":
            parts.pop()
        for i, part in enumerate(parts):
            yield i, part


@pandas_udf(T.DoubleType())
def avg_from_parts(sums: pd.Series, counts: pd.Series) -> float:
    """Merge ``(sum, count)`` accumulators into a mean; null when the count is 0.

    A grouped-aggregate pandas UDF: Spark hands it the accumulators of one group.
    """
    total = int(sums.fillna(0).sum())
    n = int(counts.fillna(0).sum())
    return float(total) / n if n else None


def register_all(spark: SparkSession) -> None:
    spark.udf.register("id_length", id_length)
    spark.udtf.register("split_parts", SplitParts)
    spark.udf.register("avg_from_parts", avg_from_parts)


class TaskResource:
    """A stand-in for a per-task connection: opened before the first row, closed after the last."""

    opened = 0
    closed = 0

    def __enter__(self):
        TaskResource.opened += 1
        return self

    def __exit__(self, *exc):
        TaskResource.closed += 1
        return False


def square_with_resource(batches: Iterator[pd.DataFrame], make_resource=TaskResource) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: one resource per task, released even when a batch fails."""
    with make_resource():
        for pdf in batches:
            v = pdf["vc"].astype("Int64")
            yield pd.DataFrame({"seq": pdf["seq"], "id": pdf["id"], "vc_sq": v * v})
