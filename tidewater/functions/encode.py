"""Encode rows as message text: compact JSON objects and CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_message(*cols: str) -> Column:
    """A compact JSON object of ``cols`` in order; null fields are left out."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})


def csv_message(*cols: str, sep: str = ",") -> Column:
    """Fields joined by ``sep``; numbers in plain decimal form."""
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in cols])
