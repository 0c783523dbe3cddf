"""Jobs over the raw sensor message feed ``sensor_feed``.

Messages are identified by ``(topic_partition, msg_offset)``; redelivered
messages count once.  Payloads parse as described in ``tidewater.sources.feed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.encode import csv_message, json_message
from tidewater.session import job_folder
from tidewater.sinks.stores import write_messages
from tidewater.sources.feed import parse_feed
from tidewater.sources.tables import read_table


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_feed", ["topic_partition", "msg_offset", "payload"])


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every well-formed message (malformed ones go to ``parse_rejects``)."""
    readings, _ = parse_feed(feed(spark, data_dir))
    return readings


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed messages with their raw payload and a reason."""
    _, rejects = parse_feed(feed(spark, data_dir))
    return rejects


def sensor_csv_rows(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """Well-formed readings of one sensor (exact id), as kept by the pipe-delimited file sink."""
    readings, _ = parse_feed(feed(spark, data_dir))
    return readings.filter(F.col("id") == F.lit(sensor))


def sensor_topic_to_json(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish each well-formed message as a compact JSON object ``{"id","ts","vc"}`` and set the malformed ones aside.

    ``folder`` gets the messages under ``topic`` and the others, with payload and reason, under ``rejects``.
    """
    folder = folder or job_folder(spark, "sensor_topic_to_json")
    readings, rejects = parse_feed(feed(spark, data_dir))
    messages = readings.select("topic_partition", "msg_offset", json_message("id", "ts", "vc").alias("message"))
    write_messages(messages, f"{folder}/topic")
    rejects.write.parquet(f"{folder}/rejects")
    return messages


def sensor_topic_filter_rows(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """The sink messages of the topic copy: readings of one sensor re-encoded as ``id,ts,vc``."""
    readings, _ = parse_feed(feed(spark, data_dir))
    kept = readings.filter(F.col("id") == F.lit(sensor))
    return kept.select("topic_partition", "msg_offset", csv_message("id", "ts", "vc").alias("message"))


_PARSED = r"""
WITH d AS (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM sensor_feed),
m AS (SELECT topic_partition, msg_offset, payload,
             regexp_matches(payload, '^[^,]+,-?[0-9]+,-?[0-9]+$') AND NOT contains(payload, chr(10)) AS shape,
             split_part(payload, ',', 1) AS id, TRY_CAST(split_part(payload, ',', 2) AS BIGINT) AS ts,
             TRY_CAST(split_part(payload, ',', 3) AS INTEGER) AS vc FROM d),
p AS (SELECT topic_partition, msg_offset, id, ts, vc FROM m WHERE shape AND ts IS NOT NULL AND vc IS NOT NULL)
"""

PARSE_RECORDS_SQL = _PARSED + "SELECT * FROM p"
SENSOR_CSV_ROWS_SQL = _PARSED + "SELECT * FROM p WHERE id = 'sensor_1'"
SENSOR_TOPIC_TO_JSON_SQL = _PARSED + """
SELECT topic_partition, msg_offset, '{"id":' || to_json(id) || ',"ts":' || ts || ',"vc":' || vc || '}' AS message FROM p"""
SENSOR_TOPIC_FILTER_ROWS_SQL = _PARSED + """
SELECT topic_partition, msg_offset, id || ',' || ts || ',' || vc AS message FROM p WHERE id = 'sensor_1'"""
