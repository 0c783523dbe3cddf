"""Parse the raw sensor message feed.

A payload is a CSV line ``id,ts,vc``.  It is well formed when it has exactly
three comma-separated fields: a non-empty ``id``, and ``ts`` and ``vc`` made of
an optional minus sign and ASCII digits, with ``ts`` inside the 64-bit range
and ``vc`` inside the 32-bit range.  Fields are taken as stored (no trimming).
Everything else, null and empty payloads included, is malformed and goes to a
reject output with its raw payload, or fails the job when asked to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# id, then ts and vc as optionally signed ASCII digit strings; \z anchors at the
# very end so a trailing line break is not tolerated.
PAYLOAD_PATTERN = r"^([^,]+),(-?[0-9]+),(-?[0-9]+)\z"

MESSAGE_KEY = ["topic_partition", "msg_offset"]


def parsed_fields(payload: Column) -> dict[str, Column]:
    ok = F.coalesce(payload.rlike(PAYLOAD_PATTERN), F.lit(False))
    id_ = F.regexp_extract(payload, PAYLOAD_PATTERN, 1)
    ts = F.regexp_extract(payload, PAYLOAD_PATTERN, 2).try_cast("bigint")
    vc = F.regexp_extract(payload, PAYLOAD_PATTERN, 3).try_cast("int")
    valid = ok & ts.isNotNull() & vc.isNotNull()
    return {"valid": valid, "id": id_, "ts": ts, "vc": vc}


def classify_feed(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """Feed rows with ``valid, id, ts, vc`` added; redelivered messages once."""
    if distinct:
        feed = feed.dropDuplicates(MESSAGE_KEY)
    f = parsed_fields(F.col("payload"))
    return feed.select(
        *feed.columns,
        f["valid"].alias("valid"),
        F.when(f["valid"], f["id"]).alias("id"),
        F.when(f["valid"], f["ts"]).alias("ts"),
        F.when(f["valid"], f["vc"]).alias("vc"),
    )


def reject_reason(payload: Column) -> Column:
    """Why a malformed payload was rejected."""
    return (
        F.when(payload.isNull(), F.lit("null payload"))
        .when(payload == "", F.lit("empty payload"))
        .when(~payload.rlike(PAYLOAD_PATTERN), F.lit("not three fields id,ts,vc"))
        .otherwise(F.lit("number out of range"))
    )


def parse_feed(feed: DataFrame, fail_on_malformed: bool = False, distinct: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split the feed into ``(readings, rejects)``.

    ``readings``: ``topic_partition, msg_offset, id, ts, vc`` of well-formed messages.
    ``rejects``: ``topic_partition, msg_offset, payload, reason`` of the others.
    With ``fail_on_malformed`` the readings raise on the first malformed message
    instead (``raise_error`` inside the query, so the job fails where it reads).
    """
    c = classify_feed(feed, distinct)
    if fail_on_malformed:
        checked = c.filter(
            F.when(F.col("valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed message: "), F.coalesce(F.col("payload"), F.lit("null"))))
            ),
        )
        readings = checked.select(*MESSAGE_KEY, "id", "ts", "vc")
    else:
        readings = c.filter("valid").select(*MESSAGE_KEY, "id", "ts", "vc")
    rejects = c.filter(~F.col("valid")).select(*MESSAGE_KEY, "payload", reject_reason(F.col("payload")).alias("reason"))
    return readings, rejects
