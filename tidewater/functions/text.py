"""Splitting text into tokens the way a classic string split does.

The split keeps empty tokens between and before separators but drops trailing
empty tokens: ``'a  b'`` gives ``a, '', b``; ``' a'`` gives ``'', a``; ``'a '``
gives ``a``.  A string made only of separators gives no token, and the empty
string gives one empty token.  Tokens are exact strings: no trimming, no case
folding and no Unicode normalisation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_tokens(text: Column, sep: str) -> Column:
    """Array of tokens of ``text`` split on the single character ``sep``."""
    quoted = re.escape(sep)
    trimmed = F.regexp_replace(text, rf"(?:{quoted})+\z", "")
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, quoted, -1))
    )


def explode_tokens(df: DataFrame, text: str, sep: str = " ", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based, int) and ``word``."""
    return df.select(*keep, F.posexplode(split_tokens(F.col(text), sep)).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )
