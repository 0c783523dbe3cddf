"""Live jobs give the batch result for any split into micro-batches and across restarts, and act when nothing arrives."""

import time
import tracemalloc

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from tidewater.operators.ranges import seen_with, unseen
from tidewater.plans import control, lateness, payments, words
from tidewater.sources.tables import read_table
from tidewater.streaming import jobs
from tidewater.streaming import payments as live_payments
from tidewater.streaming import sensors as live
from tidewater.streaming.runner import run_available_now, start_live, stream_table
from tidewater.streaming.timers import RisingAlarm


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def deliver(spark, sf001, tmp_path):
    """Writes a table in parts, one file each, in the given order or at random."""
    parts = {}

    def write(name, n, of, order=None):
        if name not in parts:
            place = Window.orderBy(*(order or [F.xxhash64("*")]))
            parts[name] = read_table(spark, sf001, name).withColumn("__part", F.ntile(of).over(place)).persist()
        parts[name].where(F.col("__part") == n).drop("__part").coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    return write


def test_reconciliation_of_shuffled_streams_equals_batch(spark, sf001, tmp_path, deliver):
    job = lambda: live_payments.order_receipt_reconcile(spark, str(tmp_path), f"{tmp_path}/job", trigger_files=1)
    for names in (["order_events", "tx_receipts"], ["tx_receipts"], ["order_events"]):
        for name in names:
            deliver(name, 1 if len(names) == 2 else 2, 2)
        found = job()
    assert rows(found) == rows(payments.order_receipt_reconcile(spark, sf001))
    waiting = live_payments.reconciliation(f"{tmp_path}/job").latest(spark).where("waiting IS NOT NULL").select("waiting.side", "tx_id", "waiting.order_id", "waiting.event_time")
    assert rows(waiting) == rows(payments.reconcile_leftovers(spark, sf001))


def test_settled_transactions_keep_their_matches_and_the_waiting_half(spark, tmp_path):
    # Made-up payments; each run comes after the last rows have settled.
    def run(*halves):
        schema = "order_id long, event_type string, tx_id string, event_time long"
        spark.createDataFrame([h for h in halves if len(h) == 4], schema).write.mode("append").parquet(f"{tmp_path}/order_events.parquet")
        spark.createDataFrame([h for h in halves if len(h) == 3], "tx_id string, pay_channel string, event_time long").write.mode("append").parquet(f"{tmp_path}/tx_receipts.parquet")
        run_available_now(live_payments.reconcile_live(spark, str(tmp_path), f"{tmp_path}/job", settle_ms=1), idle_batches=False)
        time.sleep(0.01)
        return rows(live_payments.reconciliation(f"{tmp_path}/job").latest(spark).select("tx_id", F.inline("matches")))

    assert run((1, "pay", "t", 10), ("t", "c", 11), (2, "pay", "t", 20)) == [("t", 1, 10, 11, "c")]
    assert run(("t", None, 25)) == [("t", 1, 10, 11, "c"), ("t", 2, 20, 25, None)]


def test_alarms_equal_batch_across_restarts(spark, sf001, tmp_path, deliver):
    for part in (1, 2, 3):
        deliver("sensor_readings", part, 3, ["arrival", "seq"])
        if part > 1:
            alarms = live.sensor_alarm_streaming(spark, str(tmp_path), f"{tmp_path}/job", trigger_files=1)
    assert rows(alarms) == rows(control.rising_alarm(spark, sf001))
    passed = spark.read.parquet(f"{tmp_path}/job/readings")
    assert passed.count() == passed.select("seq").distinct().count() == read_table(spark, sf001, "sensor_readings").select("seq").distinct().count()


def test_alarm_and_session_come_without_further_input(spark, tmp_path):
    # Made-up readings and words that stop at once; only the clock goes on.
    now = int(time.time())
    spark.createDataFrame([("s", now, 5, 1), ("s", now, 7, 2)], "id string, ts long, vc int, seq long").select("id", "ts", "vc", F.timestamp_seconds("ts").alias("arrival"), "seq").write.parquet(f"{tmp_path}/sensor_readings.parquet")
    spark.createDataFrame([(now, "a b a")], "at long, line string").select(F.timestamp_seconds("at").alias("arrival"), "line").write.parquet(f"{tmp_path}/word_lines.parquet")
    ticks = lambda: spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    alarms = live.live_alarms(stream_table(spark, str(tmp_path), "sensor_readings", None, None, live.READINGS), f"{tmp_path}/a", 2, ticks())
    sessions = jobs.live_sessions(stream_table(spark, str(tmp_path), "word_lines"), f"{tmp_path}/s", 2, ticks())
    queries = [start_live(writer, "1 second") for writer in (alarms, sessions)]
    try:
        until, found = time.time() + 90, ([], [])
        while not all(found) and time.time() < until:
            time.sleep(2)
            assert not any(query.exception() for query in queries)
            read = lambda path, *columns: rows(spark.read.parquet(path).select(*columns)) if list(tmp_path.glob(f"{path.removeprefix(str(tmp_path) + '/')}/**/*.parquet")) else []
            found = read(f"{tmp_path}/a/alarms", "id", F.unix_seconds("alarm_time"), "armed_seq"), read(f"{tmp_path}/s/sessions", "word", F.unix_seconds("session_end"), "cnt")
    finally:
        for query in queries:
            query.stop()
    assert found == ([("s", now + 2, 1)], [("a", now + 2, 2), ("b", now + 2, 1)])


def test_sessions_equal_batch(spark, sf001, tmp_path, deliver):
    for part in (1, 2):
        deliver("word_lines", part, 2, ["arrival", "line_id"])
    # A made-up last line without words, an hour on, ends all sessions.
    end = read_table(spark, sf001, "word_lines").agg(F.max("arrival") + F.expr("INTERVAL 1 HOUR")).first()[0]
    spark.createDataFrame([(10**9, "end", 1, " ", end)], read_table(spark, sf001, "word_lines").schema).write.mode("append").parquet(f"{tmp_path}/word_lines.parquet")
    run_available_now(jobs.live_sessions(stream_table(spark, str(tmp_path), "word_lines", None, 1), f"{tmp_path}/job"))
    assert rows(spark.read.parquet(f"{tmp_path}/job/sessions")) == rows(words.session_processing(spark, sf001))


def test_rankings_equal_batch_and_closed_windows_leave_the_state(spark, sf001, tmp_path, deliver):
    for part in (1, 2, 3, 4):
        deliver("sensor_readings", part, 4, ["arrival", "seq"])
        if part != 3:
            ranks = live.window_top_n_stream(spark, str(tmp_path), f"{tmp_path}/job", trigger_files=1)
    assert rows(ranks) == rows(lateness.window_top_n_late(spark, sf001))
    latest = read_table(spark, sf001, "sensor_readings").agg(F.max("ts")).first()[0]
    state = spark.read.parquet(f"{tmp_path}/job/windows/version=3")
    assert state.count() and state.agg(F.min("window_end")).first()[0] + 5 > latest - 2


def test_seen_numbers_stay_few_ranges(spark):
    numbers = lambda *parts: spark.createDataFrame([("k", n) for part in parts for n in part], "key string, n long")
    seen = spark.createDataFrame([], "key string, block long, first long, last long")
    for new, fresh, ranges in (
        (numbers(range(0, 50), range(60, 130), range(10)), 120, [("k", 0, 0, 49), ("k", 0, 60, 99), ("k", 1, 100, 129)]),
        (numbers(range(40, 65)), 10, [("k", 0, 0, 99), ("k", 1, 100, 129)]),
        (numbers(range(130), [-5]), 1, [("k", -1, -5, -5), ("k", 0, 0, 99), ("k", 1, 100, 129)]),
    ):
        assert unseen(new, ["key"], "n", seen, 100).count() == fresh
        seen = seen_with(seen, new, ["key"], "n", 100).checkpoint()
        assert rows(seen) == ranges


def test_interval_join_of_streams_equals_batch_and_forgets_old_rows(spark, sf001, tmp_path, deliver):
    for part in (1, 2, 3):
        deliver("order_events", part, 3, ["event_time"])
        deliver("tx_receipts", part, 3, ["event_time"])
    read = lambda name: stream_table(spark, str(tmp_path), name, None, 1)
    writer = live_payments.live_interval_join(payments.payment_rows(read("order_events")), payments.receipt_rows(read("tx_receipts")), f"{tmp_path}/job", delay="1 hour")
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(300)
    assert rows(spark.read.parquet(f"{tmp_path}/job/pairs")) == rows(payments.pay_receipt_interval_join(spark, sf001))
    state = [operator["numRowsTotal"] for progress in query.recentProgress for operator in progress["stateOperators"]]
    assert state[-1] < max(state)


def test_control_values_are_read_anew_for_each_micro_batch(spark, tmp_path):
    # Made-up readings and control values.
    def run(reading, value):
        at = F.timestamp_seconds("at").alias("arrival")
        spark.createDataFrame([value], "seq long, at long, setting string").select("seq", at, "setting").write.mode("append").parquet(f"{tmp_path}/control_values.parquet")
        spark.createDataFrame([reading], "seq long, at long").select(F.lit("s").alias("id"), F.col("at").alias("ts"), F.lit(1).alias("vc"), at, "seq").write.mode("append").parquet(f"{tmp_path}/sensor_readings.parquet")
        run_available_now(jobs.live_switch(stream_table(spark, str(tmp_path), "sensor_readings"), str(tmp_path), f"{tmp_path}/job"))
        return rows(spark.read.parquet(f"{tmp_path}/job/branches").select("seq", "branch"))

    assert run((1, 10), (1, 5, "1")) == [(1, "logic_1")]
    assert run((2, 20), (2, 15, "2")) == [(1, "logic_1"), (2, "logic_2")]


class _Value:
    """A state value that is kept in memory."""

    value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def clear(self):
        self.value = None


class _Handle:
    def getValueState(self, name, schema):
        return _Value()

    def registerTimer(self, at):
        pass

    deleteTimer = registerTimer


def test_a_busy_sensor_takes_little_memory():
    alarm = RisingAlarm(10_000_000)
    alarm.init(_Handle())
    n = 50_000
    # Made-up readings, newest first.
    rows = (Row(id="s", ts=i, vc=i % 7 or None, at=1_000_000 * i, seq=i) for i in range(n, 0, -1))
    tracemalloc.start()
    passed = sum(1 for row in alarm.handleInputRows(("s",), rows, None) if row.alarm_at is None)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert passed == n
    assert peak < 100 * n
