"""Inputs at the edges of what the jobs promise, on small tables made up for the tests."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.brute import rising_alarms
from tidewater.functions.text import explode_tokens
from tidewater.plans import control, sensors
from tidewater.sources.feed import parse_feed
from tidewater.streaming import sensors as live

START = datetime(2026, 3, 2, 8)
READINGS = "id string, ts long, vc int, arrival timestamp, seq long"


def write_readings(spark, folder, rows, name="part"):
    """Rows of (id, seconds, vc, seq); each call adds a file to the table."""
    full = [(i, int(s), vc, START + timedelta(seconds=s), seq) for i, s, vc, seq in rows]
    spark.createDataFrame(full, READINGS).coalesce(1).write.mode("append").parquet(f"{folder}/sensor_readings.parquet")


def test_a_line_break_character_is_a_token(spark):
    lines = spark.createDataFrame([("a \r",), ("b  ",)], "line string")
    assert [row["word"] for row in explode_tokens(lines, "line").collect()] == ["a", "\r", "b"]


def test_large_levels_do_not_overflow(spark, tmp_path):
    write_readings(spark, tmp_path, [("s", 0, 2**31 - 1, 0), ("s", 1, -(2**31), 1), ("s", 2, -(2**31), 2)])
    assert {row["vc_sum"] for row in sensors.count_slide(spark, str(tmp_path)).collect()} == {2**31 - 1, -1, -(2**32)}
    assert {row["seq"] for row in sensors.jump_alert(spark, str(tmp_path)).collect()} == {0, 1}


def test_even_partitions_differ_by_one_row_at_most(spark, tmp_path):
    write_readings(spark, tmp_path, [("s", i, i, i) for i in range(101)])
    even = sensors.repartition_even(spark, str(tmp_path), 8)
    sizes = Counter(row["real"] for row in even.select(F.spark_partition_id().alias("real")).collect())
    assert sorted(sizes.values()) == [12] * 3 + [13] * 5


def test_a_malformed_message_fails_on_request(spark):
    feed = spark.createDataFrame([(0, 0, "s,1,2"), (0, 1, "junk")], "topic_partition int, msg_offset long, payload string")
    with pytest.raises(Exception, match="malformed message: junk"):
        parse_feed(feed, fail_on_malformed=True)[0].collect()


@pytest.mark.parametrize("batch", ["2", "10000"])
def test_alarms_do_not_depend_on_the_batch_size(spark, tmp_path, batch):
    rises = [("s", 3 * i, 5 * i - 40 * (i % 17 == 0), i) for i in range(120)]
    write_readings(spark, tmp_path, [*rises, ("t", 300, 1, 500), ("t", 420, None, 501)])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = control.rising_alarm(spark, str(tmp_path)).select("id", F.unix_micros("alarm_time"), "armed_seq").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    rows = spark.read.parquet(f"{tmp_path}/sensor_readings.parquet").withColumn("arrival", F.unix_micros("arrival")).toPandas()
    assert {tuple(row) for row in found} == rising_alarms(rows) and any(row["id"] == "t" for row in found)


def test_older_readings_count_after_a_restart(spark, tmp_path):
    write_readings(spark, tmp_path, [("s", 9000 + i, i, i) for i in range(5)])
    folder = f"{tmp_path}/job"
    assert live.resumable_count(spark, str(tmp_path), folder).first()["cnt"] == 5
    write_readings(spark, tmp_path, [("s", i, i, 10 + i) for i in range(7)] + [("s", 9001, 1, 1)])
    assert live.resumable_count(spark, str(tmp_path), folder).first()["cnt"] == 12
