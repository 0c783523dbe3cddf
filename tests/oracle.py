"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "sensor_readings", "behavior_log", "word_lines", "sensor_feed", "ad_clicks", "marketing_events",
    "order_events", "tx_receipts", "control_values", "person_names", "person_sexes",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def compare(spark_df, con, sql, columns=None):
    """Return (ok, message) comparing multisets of rows on ``columns``."""
    columns = columns or spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], columns)
    ref = con.execute(sql).fetchdf()
    want = rows_of(ref.to_dict("records"), columns)
    if got == want:
        return True, f"{len(got)} rows"
    gs, ws = set(got), set(want)
    return False, f"got {len(got)} want {len(want)}; extra {list(gs - ws)[:3]} missing {list(ws - gs)[:3]}"
