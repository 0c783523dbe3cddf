"""Top-N per group.

``row_number() <= n`` over a window is planned by Spark as a window group
limit: each task keeps only ``n`` rows per group before the exchange, so a
group with many candidates does not ship them all to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rnk") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` (a total order: add a tie-breaker)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )
