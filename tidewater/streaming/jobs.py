"""Streaming jobs with checkpoints under ``spark.checkpoint.dir``.

Each job writes through a sink that makes a restart safe: the file sink's own
commit log, or ``foreachBatch`` writes that are filed by batch or merged by key so a
replayed micro-batch changes nothing.  Each function runs the stream over the
input available now and returns the sink's contents as a batch DataFrame.
A second call with the same ``folder`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.functions.encode import csv_message
from tidewater.functions.text import explode_tokens
from tidewater.operators.ranges import seen_with, unseen
from tidewater.plans.control import switched
from tidewater.session import job_folder
from tidewater.sources.feed import MESSAGE_KEY, classify_feed, parse_feed, reject_reason
from tidewater.sources.tables import read_table
from tidewater.streaming.runner import run_available_now, stream_table
from tidewater.streaming.tables import PublishedTable, StateTable, write_batch
from tidewater.streaming.timers import clocked, silent_sessions

FEED = "topic_partition int, msg_offset long, arrival timestamp, payload string"
CLICKS = "user_id long, item_id long, category_id int, behavior string, ts long, seq long"
SEEN_MESSAGES = "topic_partition int, block long, first long, last long"
VALID_BEHAVIORS = ["pv", "cart", "fav", "buy"]


def word_count_stream(spark: SparkSession, data_dir: str, folder: str | None = None, trigger_files: int | None = None) -> DataFrame:
    """Running word counts over lines read as a stream; survives stop and restart.

    The counts live in the checkpoint; every micro-batch publishes those it has changed.
    """
    folder = folder or job_folder(spark, "word_count_stream")
    lines = stream_table(spark, data_dir, "word_lines", ["line"], trigger_files)
    counts = explode_tokens(lines, "line").groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    table = PublishedTable(f"{folder}/counts", "word string, cnt long", ["word"])
    run_available_now(counts.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(table.publish))
    return table.latest(spark)


def sensor_topic_filter_copy(
    spark: SparkSession, data_dir: str, folder: str | None = None, sensor: str = "sensor_1", trigger_files: int | None = None
) -> DataFrame:
    """Continuous copy of one sensor's well-formed messages, re-encoded as ``id,ts,vc``.

    The copies go to ``sink`` under ``folder``, malformed messages with payload and reason to ``rejects``.  Offsets seen are kept as
    ranges, so a message delivered twice is copied once, however late the second delivery is.
    """
    folder = folder or job_folder(spark, "sensor_topic_filter_copy")
    seen = StateTable(spark, f"{folder}/seen", SEEN_MESSAGES)

    def copy(batch: DataFrame, batch_id: int) -> None:
        new = _new_messages(batch, seen, batch_id)
        readings, rejects = parse_feed(new, distinct=False)
        copies = readings.filter(F.col("id") == F.lit(sensor)).select(*MESSAGE_KEY, csv_message("id", "ts", "vc").alias("message"))
        write_batch(copies, f"{folder}/sink/batch_id={batch_id}")
        write_batch(rejects, f"{folder}/rejects/batch_id={batch_id}")
        new.unpersist()

    feed = stream_table(spark, data_dir, "sensor_feed", [*MESSAGE_KEY, "payload"], trigger_files, FEED)
    run_available_now(feed.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(copy))
    return spark.read.parquet(f"{folder}/sink").select(*MESSAGE_KEY, "message")


def _new_messages(batch: DataFrame, seen: StateTable, batch_id: int) -> DataFrame:
    """The messages that no earlier batch had, each once; notes them as seen."""
    new = unseen(batch, MESSAGE_KEY[:1], MESSAGE_KEY[1], seen.before(batch_id)).persist()
    seen.replace(seen_with(seen.before(batch_id), new, MESSAGE_KEY[:1], MESSAGE_KEY[1]), batch_id)
    return new


def sensor_status_board(spark: SparkSession, data_dir: str, folder: str | None = None, trigger_files: int | None = None) -> DataFrame:
    """Each sensor's latest, highest and mean level from the raw feed, kept current with every micro-batch.

    A message counts if it is well formed and not dated after its arrival; all others go to ``rejects`` under
    ``folder`` with payload and reason.  The board has one row for each sensor; a micro-batch adds its own totals to it.
    """
    folder = folder or job_folder(spark, "sensor_status_board")
    seen = StateTable(spark, f"{folder}/seen", SEEN_MESSAGES)
    board = StateTable(spark, f"{folder}/board", "id string, readings long, newest struct<ts: long, arrival: timestamp, topic_partition: int, msg_offset: long, vc: int>, max_vc int, vc_sum long")

    def update(batch: DataFrame, batch_id: int) -> None:
        new = _new_messages(batch, seen, batch_id)
        messages = classify_feed(new, distinct=False)
        counts = F.col("valid") & (F.col("ts") <= F.floor(F.unix_micros("arrival") / 1_000_000))
        reason = F.when(F.col("valid"), "dated after its arrival").otherwise(reject_reason(F.col("payload")))
        write_batch(messages.filter(~counts).select(*MESSAGE_KEY, "payload", reason.alias("reason")), f"{folder}/rejects/batch_id={batch_id}")
        newest = F.struct("ts", "arrival", *MESSAGE_KEY, "vc")
        added = messages.filter(counts).select("id", F.lit(1).cast("long").alias("readings"), newest.alias("newest"), F.col("vc").alias("max_vc"), F.col("vc").cast("long").alias("vc_sum"))
        totals = [F.sum("readings").alias("readings"), F.max("newest").alias("newest"), F.max("max_vc").alias("max_vc"), F.sum("vc_sum").alias("vc_sum")]
        board.replace(board.before(batch_id).unionByName(added).groupBy("id").agg(*totals), batch_id)
        new.unpersist()

    feed = stream_table(spark, data_dir, "sensor_feed", [*MESSAGE_KEY, "arrival", "payload"], trigger_files, FEED)
    run_available_now(feed.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(update))
    mean = (F.col("vc_sum") / F.col("readings")).alias("avg_vc")
    return board.current().select("id", "readings", F.col("newest.ts").alias("last_ts"), F.col("newest.vc").alias("last_vc"), "max_vc", mean)


def live_switch(readings: DataFrame, data_dir: str, folder: str) -> DataStreamWriter:
    """The query that routes readings by the control values; each micro-batch reads these anew, so a new value counts from then on."""
    spark = readings.sparkSession

    def route(batch: DataFrame, batch_id: int) -> None:
        control = read_table(spark, data_dir, "control_values", ["seq", "arrival", "setting"])
        write_batch(switched(batch.dropDuplicates(["seq"]), control), f"{folder}/branches/batch_id={batch_id}")

    return readings.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(route)


def live_sessions(lines: DataFrame, folder: str, gap_seconds: int = 5, ticks: DataFrame | None = None) -> DataStreamWriter:
    """The query that appends each word's session to ``folder``/sessions once the word has been silent for ``gap_seconds``."""
    words = explode_tokens(clocked(lines, "arrival", ticks), "line", keep=("arrival",))
    sessions = silent_sessions(words, gap_seconds)
    return sessions.writeStream.format("parquet").option("path", f"{folder}/sessions").option("checkpointLocation", f"{folder}/checkpoint")


def behavior_log_ingest(spark: SparkSession, data_dir: str, folder: str | None = None, trigger_files: int | None = None) -> DataFrame:
    """Load the raw clickstream into a day-partitioned table without duplicates.

    Each micro-batch splits valid and invalid rows.  Invalid rows go to a
    quarantine table with the reason.  Valid rows are de-duplicated on ``seq``
    within the batch and against the days of the table that the batch
    touches (partition pruning keeps that read small), then appended.  A
    replayed batch therefore adds nothing.
    """
    folder = folder or job_folder(spark, "behavior_log_ingest")
    table, quarantine = f"{folder}/table", f"{folder}/quarantine"
    raw = stream_table(spark, data_dir, "behavior_log", None, trigger_files, CLICKS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        valid = F.coalesce(F.col("behavior").isin(VALID_BEHAVIORS), F.lit(False))
        reason = F.when(F.col("behavior").isNull(), "null behavior").otherwise(F.concat(F.lit("unknown behavior: "), F.col("behavior")))
        write_batch(batch.filter(~valid).withColumn("reason", reason), f"{quarantine}/batch_id={batch_id}")
        day = F.date_from_unix_date(F.floor(F.col("ts") / 86_400).cast("int")).cast("string")  # in UTC, whatever the session's zone
        rows = batch.filter(valid).dropDuplicates(["seq"]).withColumn("day", day)
        rows = rows.select("seq", "user_id", "item_id", "category_id", "behavior", "ts", "day")
        try:
            # The days of one micro-batch: a short list that prunes the table read to those partitions.
            days = [r.day for r in rows.select("day").distinct().collect()]
            existing = _read_days(spark, table).filter(F.col("day").isin(days)).select("seq", "day")
            rows = rows.join(existing, ["seq", "day"], "left_anti")
        except Exception as exc:  # the table does not exist before the first batch
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        rows.write.mode("append").partitionBy("day").parquet(table)

    run_available_now(raw.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(merge))
    return _read_days(spark, table).select("seq", "user_id", "item_id", "category_id", "behavior", "ts", "day")


def _read_days(spark: SparkSession, table: str) -> DataFrame:
    # Partition values are read back as the strings they were written as.
    return spark.read.option("basePath", table).parquet(table).withColumn("day", F.col("day").cast("string"))


BEHAVIOR_LOG_INGEST_SQL = """
SELECT DISTINCT ON (seq) seq, user_id, item_id, category_id, behavior, ts,
       strftime(make_timestamp(ts * 1000000), '%Y-%m-%d') AS day
FROM behavior_log WHERE behavior IN ('pv', 'cart', 'fav', 'buy')"""

SENSOR_STATUS_BOARD_SQL = r"""
WITH d AS (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM sensor_feed),
f AS (SELECT *, regexp_extract(payload, '^([^,]+),(-?[0-9]+),(-?[0-9]+)\z', ['id', 'ts', 'vc']) AS x FROM d
      WHERE regexp_matches(payload, '^([^,]+),(-?[0-9]+),(-?[0-9]+)\z')),
m AS (SELECT x.id AS id, TRY_CAST(x.ts AS BIGINT) AS ts, TRY_CAST(x.vc AS INTEGER) AS vc, arrival, topic_partition, msg_offset FROM f),
v AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts DESC, arrival DESC, topic_partition DESC, msg_offset DESC) AS rn
      FROM m WHERE vc IS NOT NULL AND ts <= floor(epoch_us(arrival) / 1000000))
SELECT id, COUNT(*) AS readings, MAX(ts) AS last_ts, MAX(vc) FILTER (rn = 1) AS last_vc, MAX(vc) AS max_vc, AVG(vc) AS avg_vc
FROM v GROUP BY id"""
