"""Hand-built rows with their expected results, including odd rows."""

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.brute import rising_alarms
from tidewater.functions.text import split_tokens
from tidewater.operators.patterns import runs_within
from tidewater.operators.timers import heartbeats
from tidewater.plans import control, lateness, patterns, sensors, windows
from tidewater.sources.feed import parse_feed

T0 = datetime(2026, 3, 2, 8, 0, 0, tzinfo=timezone.utc)


def _readings_dir(spark, rows):
    """Write made-up sensor readings (id, ts, vc, arrival offset in seconds, seq) as a table folder."""
    d = tempfile.mkdtemp(prefix="tidewater-case-")
    data = [(i, ts, vc, T0 + timedelta(seconds=a), s) for i, ts, vc, a, s in rows]
    df = spark.createDataFrame(data, "id string, ts long, vc int, arrival timestamp, seq long")
    df.write.parquet(os.path.join(d, "sensor_readings.parquet"))
    return d


@pytest.fixture(scope="module")
def sensor_table(spark):
    # The six-row sensor table: key 1 has (1,10) (2,20) (4,40) (5,50); key 2 has (3,30) (6,60).
    rows = [("1", 1, 10, 1, 1), ("1", 2, 20, 2, 2), ("2", 3, 30, 3, 3), ("1", 4, 40, 4, 4), ("1", 5, 50, 5, 5), ("2", 6, 60, 6, 6)]
    return _readings_dir(spark, rows)


def test_split_keeps_inner_and_leading_empties(spark):
    lines = ["a  b", " a", "a ", "   ", "", "x\ty,z", "Ka ka"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(split_tokens(F.col("line"), " ")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a"], [], [""], ["x\ty,z"], ["Ka", "ka"]]


def test_feed_parsing_rejects_odd_payloads(spark):
    # Made-up feed messages covering the malformed shapes.
    payloads = [
        "sensor_1,10,5", " sensor_1,10,5", "sensor_1, 10,5", "sensor_1,10,5.5", "sensor_1,10", "sensor_1,10,5,9",
        "sensor_1;10;5", "", None, "sensor_1,10,3000000000", "sensor_1,99999999999999999999,1", ",10,5", "s,-7,-0",
        "sensor_1,10,5\n",
    ]
    feed = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)], "topic_partition int, msg_offset long, payload string")
    readings, rejects = parse_feed(feed)
    ok = {r.msg_offset: (r.id, r.ts, r.vc) for r in readings.collect()}
    assert ok == {0: ("sensor_1", 10, 5), 1: (" sensor_1", 10, 5), 12: ("s", -7, 0)}
    assert rejects.count() == len(payloads) - 3


def test_window_shapes_on_sensor_table(spark, sensor_table):
    tumble = {(r.id, r.window_start): r.vc_sum for r in windows.sql_tumble(spark, sensor_table).collect()}
    assert tumble == {("1", 0): 30, ("1", 3): 90, ("2", 3): 30, ("2", 6): 60}
    slide = {(r.id, r.window_start): r.vc_sum for r in windows.sql_slide(spark, sensor_table).collect()}
    assert slide == {("1", -2): 30, ("1", 0): 70, ("1", 2): 110, ("1", 4): 90, ("2", 0): 30, ("2", 2): 90, ("2", 4): 60, ("2", 6): 60}
    hop = {(r.id, r.window_start): r.vc_sum for r in windows.sql_hop_gapped(spark, sensor_table).collect()}
    assert hop == {("1", 0): 10, ("1", 5): 50, ("2", 5): 60}
    session = {(r.id, r.window_start, r.window_end): r.vc_sum for r in windows.sql_session(spark, sensor_table).collect()}
    assert session == {("1", 1, 7): 120, ("2", 3, 5): 30, ("2", 6, 8): 60}


def test_running_results_on_sensor_table(spark, sensor_table):
    over = {r.seq: r.vc_sum for r in sensors.over_rows(spark, sensor_table).collect()}
    assert over == {1: 10, 2: 30, 4: 70, 5: 120, 3: 30, 6: 90}
    changes = sorted((r.seq, r.ord, r.vc_sum) for r in sensors.retract_changelog(spark, sensor_table).collect() if r.id == "1")
    assert changes == [(1, 1, 10), (2, 0, 10), (2, 1, 30), (4, 0, 30), (4, 1, 70), (5, 0, 70), (5, 1, 120)]
    top = {r.seq: list(r.top3) for r in sensors.running_top_k_readings(spark, sensor_table).collect()}
    assert top[5] == [50, 40, 20] and top[6] == [60, 30]
    jumps = sorted((r.id, r.ts) for r in sensors.jump_alert(spark, sensor_table).collect())
    assert jumps == [("1", 4), ("2", 3), ("2", 6)]
    slide = {r.seq: r.vc_sum for r in sensors.count_slide(spark, sensor_table).collect()}
    assert slide == {1: 10, 2: 30, 4: 60, 5: 90, 3: 30, 6: 90}


def test_allowed_lateness_firings(spark):
    # Event times arriving as 1, 4, 7, 2, 10, 3 with 5 s windows, delay 2, lateness 3.
    rows = [("s", ts, 1, i, i) for i, ts in enumerate([1, 4, 7, 2, 10, 3])]
    d = _readings_dir(spark, rows)
    firings = sorted((r.window_start, r.firing, r.cnt) for r in lateness.late_allowed(spark, d).collect())
    assert firings[:2] == [(0, 0, 2), (0, 1, 3)]
    dropped = [r.ts for r in lateness.late_side_output(spark, d).collect()]
    assert dropped == [3]


def test_rising_alarm_small_case(spark):
    # (clock, value): (0,1) (4,2) (12,3) (15,3) (20,4) raise alarms at 10 and 30 with horizon 40.
    rows = [("s", 0, v, a, i) for i, (a, v) in enumerate([(0, 1), (4, 2), (12, 3), (15, 3), (20, 4), (40, 0)])]
    d = _readings_dir(spark, rows)
    got = sorted(int((r.alarm_time.replace(tzinfo=timezone.utc) - T0).total_seconds()) for r in control.rising_alarm(spark, d).collect())
    assert got == [10, 30]


def test_rising_alarm_matches_replay(spark, sf001):
    import pandas as pd

    got = {
        (r.id, int(pd.Timestamp(r.alarm_time).value // 1000), r.armed_seq) for r in control.rising_alarm(spark, sf001).collect()
    }
    pdf = pd.read_parquet(os.path.join(sf001, "sensor_readings.parquet"))
    pdf["arrival"] = pdf["arrival"].dt.tz_convert(None).astype("datetime64[ns]")
    assert got == rising_alarms(pdf)


@pytest.fixture(scope="module")
def pattern_table(spark):
    # Seven rows of one sensor: kinds A A A B A B B at ts 1 2 3 4 4 5 6 (vc 10 20 30 70 25 80 90).
    rows = [("p", ts, vc, i, i) for i, (ts, vc) in enumerate([(1, 10), (2, 20), (3, 30), (4, 70), (4, 25), (5, 80), (6, 90)], start=1)]
    return _readings_dir(spark, rows)


def _seqs(df):
    return sorted(tuple(r.seqs) for r in df.collect())


def test_patterns_small(spark, pattern_table):
    assert _seqs(patterns.cep_next(spark, pattern_table)) == [(3, 4), (5, 6)]
    assert _seqs(patterns.cep_followed_by(spark, pattern_table)) == [(1, 4), (2, 4), (3, 4), (5, 6)]
    assert _seqs(patterns.cep_times(spark, pattern_table)) == [(1, 2), (2, 3), (3, 5)]
    assert _seqs(patterns.cep_group(spark, pattern_table)) == [(3, 4, 5, 6)]
    greedy = _seqs(patterns.cep_greedy(spark, pattern_table))
    assert greedy == []


def test_heartbeats_are_spread_over_tasks(spark):
    start = datetime(2026, 3, 2)
    # Made-up arrivals: forty sensors, and a last reading two hours later.
    rows = [(f"s{i}", start + timedelta(seconds=i)) for i in range(40)] + [("s0", start + timedelta(hours=2))]
    ticks = heartbeats(spark.createDataFrame(rows, "id string, arrival timestamp"), "id", "arrival", 200)
    per_task = [r["count"] for r in ticks.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == sum((7200 - i) * 5 for i in range(40))
    assert len(per_task) > 4 and max(per_task) < sum(per_task) / 2


def test_runs_match_brute_force_without_joining_readings(spark):
    rnd = random.Random(3)
    # Made-up readings of a busy and a quiet sensor, many of them in the same second.
    rows = [("busy" if rnd.random() < 0.8 else "quiet", rnd.randint(-5, 20), rnd.choice([None, 10, 20, 40, 60]), 0, i) for i in range(150)]
    d = _readings_dir(spark, rows)

    def runs(shortest, stop):
        for sensor in ("busy", "quiet"):
            ordered = sorted((ts, seq, vc) for id_, ts, vc, _, seq in rows if id_ == sensor and vc is not None)
            for i, (first, _, low) in enumerate(ordered):
                run = []
                for ts, seq, vc in ordered[i:] if low <= 30 else []:
                    if ts - first >= 3 or vc > stop:
                        break
                    if vc <= 30:
                        run.append(seq)
                        if len(run) >= shortest:
                            yield sensor, tuple(run), first, ts

    for job, expected in ((patterns.cep_one_or_more, runs(2, 100)), (patterns.cep_until, runs(1, 50))):
        found = job(spark, d)
        assert sorted((r.id, tuple(r.seqs), r.first_ts, r.last_ts) for r in found.collect()) == sorted(expected)
        assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_window_holds_readings_with_the_list_of_their_neighbours(spark):
    n = 3_000
    # Made-up readings, all of one sensor and one second.
    rows = spark.range(n).select(F.lit("busy").alias("id"), F.lit(7).cast("long").alias("ts"), F.col("id").alias("seq"))
    found = runs_within(rows, "id", "ts", "seq", 3, 3, min_len=n - 1)
    assert sorted(r.seqs for r in found.collect()) == [list(range(n - 1)), list(range(n)), list(range(1, n))]
    last, *earlier = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line]
    assert "collect_list" in last and not any("collect_list" in line for line in earlier)


def test_panes_are_spread_over_tasks_before_they_become_windows(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("item"), "id")
    counts = windows.sliding_aggregate(df, ["item"], F.col("id"), 60, 5, {"ct": ("count", F.lit(1))})
    assert counts.agg(F.sum("ct")).first()[0] == 100 * 12
    assert "REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()
