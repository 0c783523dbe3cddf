"""Streaming jobs resume without loss or double counting; sources and sinks round-trip."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.oracle import compare, duck
from tidewater.plans import feed, words
from tidewater.streaming import jobs
from tidewater.streaming import sensors as live


def _folder():
    return tempfile.mkdtemp(prefix="tidewater-stream-")


def test_word_count_stream_equals_batch_and_survives_restart(spark, sf001):
    folder = _folder()
    first = jobs.word_count_stream(spark, sf001, folder=folder)
    ok, msg = compare(first, duck(sf001), words.WORD_COUNT_BATCH_SQL)
    assert ok, msg
    again = jobs.word_count_stream(spark, sf001, folder=folder)
    assert sorted(again.collect()) == sorted(first.collect())


def test_resumable_count_restart_counts_once(spark, sf001):
    folder = _folder()
    live.resumable_count(spark, sf001, folder=folder)
    out = live.resumable_count(spark, sf001, folder=folder)
    ok, msg = compare(out, duck(sf001), live.RESUMABLE_COUNT_SQL)
    assert ok, msg


def test_topic_copy_writes_each_message_once(spark, sf001):
    folder = _folder()
    jobs.sensor_topic_filter_copy(spark, sf001, folder=folder)
    out = jobs.sensor_topic_filter_copy(spark, sf001, folder=folder)
    ok, msg = compare(out, duck(sf001), feed.SENSOR_TOPIC_FILTER_ROWS_SQL)
    assert ok, msg


def test_ingest_rerun_adds_nothing(spark, sf001):
    folder = _folder()
    jobs.behavior_log_ingest(spark, sf001, folder=folder)
    out = jobs.behavior_log_ingest(spark, sf001, folder=folder)
    assert out.count() == out.select("seq").distinct().count()
    ok, msg = compare(out, duck(sf001), jobs.BEHAVIOR_LOG_INGEST_SQL)
    assert ok, msg
    quarantine = spark.read.parquet(os.path.join(folder, "quarantine"))
    assert quarantine.filter("reason IS NULL").count() == 0


def test_replayable_source_reads_a_new_file_once_wherever_it_sorts(spark):
    from tidewater.sources.replay import SCHEMA, SensorReadingsSource

    folder = _folder()
    spark.dataSource.register(SensorReadingsSource)

    def add(name, seqs):
        rows = spark.range(seqs.start, seqs.stop).selectExpr("'s' AS id", "id AS ts", "CAST(id AS int) AS vc", "timestamp_seconds(id) AS arrival", "id AS seq")
        rows.coalesce(1).write.parquet(f"{folder}/in/{name}")

    def run():
        stream = spark.readStream.format(SensorReadingsSource.name()).option("rowsPerSplit", 2).option("log", f"{folder}/log").load(f"{folder}/in")
        writer = stream.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/ck")
        assert writer.trigger(availableNow=True).start().awaitTermination(300)
        return spark.read.schema(SCHEMA).parquet(f"{folder}/out").selectExpr("seq", "unix_seconds(arrival) AS at").orderBy("seq").collect()

    add("m", range(0, 5))
    assert run() == [(i, i) for i in range(5)]
    add("a", range(5, 9))
    assert run() == [(i, i) for i in range(9)]
    assert run() == [(i, i) for i in range(9)]


class FolderStore:
    """A stand-in for a document store: one file for each key, with the version it was written at."""

    def __init__(self, folder):
        self.folder = folder

    def put_if_newer(self, key, version, doc):
        path = os.path.join(self.folder, key)
        if not os.path.exists(path) or open(path).read().split("\n")[0] < str(version[1]).zfill(12):
            with open(path, "w") as out:
                out.write(f"{str(version[1]).zfill(12)}\n{doc}")

    def close(self):
        pass


def test_status_board_resumes_without_counting_twice(spark, tmp_path):
    # Made-up messages: a redelivery, a malformed line, one dated after its arrival and a late older level.
    def deliver(*messages):
        rows = spark.createDataFrame(messages, "topic_partition int, msg_offset long, seconds long, payload string")
        rows.select("topic_partition", "msg_offset", F.timestamp_seconds("seconds").alias("arrival"), "payload").write.mode("append").parquet(f"{tmp_path}/sensor_feed.parquet")
        board = jobs.sensor_status_board(spark, str(tmp_path), f"{tmp_path}/job")
        return {row["id"]: tuple(row)[1:] for row in board.collect()}

    assert deliver((0, 1, 100, "a,90,5"), (0, 2, 100, "b,95,1"), (0, 3, 100, "a,101,9"), (1, 1, 100, None)) == {"a": (1, 90, 5, 5, 5.0), "b": (1, 95, 1, 1, 1.0)}
    assert deliver((0, 1, 100, "a,90,5"), (1, 2, 120, "a,80,8")) == {"a": (2, 90, 5, 8, 6.5), "b": (1, 95, 1, 1, 1.0)}
    assert sorted(row["reason"] for row in spark.read.parquet(f"{tmp_path}/job/rejects").collect()) == ["dated after its arrival", "null payload"]
