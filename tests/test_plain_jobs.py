"""Jobs whose results hold wall-clock values, estimates or partition numbers, checked by their properties."""

from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest

from tests.brute import skip_past_last
from tidewater.functions.udfs import square_with_resource
from tidewater.operators.joins import with_value_in_force
from tidewater.plans import clickstream, control, feed, lateness, patterns, sensors, windows, words
from tidewater.sources.tables import read_table, table_path


def _distinct_readings(spark, folder):
    return {row.seq: row for row in spark.read.parquet(table_path(folder, "sensor_readings")).collect()}


def test_union_keeps_every_row_of_both_inputs(spark, sf001):
    got = Counter(tuple(row) for row in control.union_all(spark, sf001).collect())
    wanted = Counter(("socket", r.id, r.ts, r.vc) for r in _distinct_readings(spark, sf001).values())
    wanted.update(("feed", r.id, r.ts, r.vc) for r in feed.parse_records(spark, sf001).collect())
    assert got == wanted


def test_window_process_lists_readings_in_arrival_order(spark, sf001):
    wanted = defaultdict(list)
    for r in sorted(_distinct_readings(spark, sf001).values(), key=lambda r: (r.arrival, r.seq)):
        start = r.arrival - timedelta(seconds=r.arrival.second % 5, microseconds=r.arrival.microsecond)
        wanted[r.id, start].append(r.vc)
    rows = windows.window_process(spark, sf001).collect()
    assert {(r.id, r.window_start): r.vcs for r in rows} == wanted
    assert all(r.cnt == len(r.vcs) and r.window_end - r.window_start == timedelta(seconds=5) for r in rows)


def test_approximate_visitors_are_near_the_exact_count(spark, sf001):
    exact = defaultdict(set)
    for r in clickstream.page_views(spark, sf001, ("user_id", "ts")).collect():
        exact[r.ts - r.ts % 86400].add(r.user_id)
    got = {r.day_start: r.uv for r in clickstream.unique_visitors_approx(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[day] - len(users)) <= 1 + 0.05 * len(users) for day, users in exact.items())


def test_processing_time_is_one_value_in_a_query(spark, sf001):
    rows = sensors.processing_time_column(spark, sf001).collect()
    assert {r.seq for r in rows} == _distinct_readings(spark, sf001).keys()
    assert len({r.proc_time for r in rows}) == 1


def test_rows_of_a_key_share_a_partition(spark, sf001):
    rows = sensors.repartition_by_key(spark, sf001, n=4).collect()
    assert len(rows) == spark.read.parquet(table_path(sf001, "sensor_readings")).count()
    assert len({(r.id, r.part) for r in rows}) == len({r.id for r in rows})
    assert {r.part for r in rows} <= set(range(4))


def test_rows_spread_at_random_stay_in_their_part(spark, sf001):
    first, again = (sensors.repartition_even(spark, sf001, n=4, mode="random").collect() for _ in range(2))
    sizes = Counter(r.part for r in first)
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    assert sizes.keys() == set(range(4)) and min(sizes.values()) > 0.7 * max(sizes.values())


def test_watermark_without_disorder_is_the_latest_time_so_far(spark, sf001):
    latest, wanted = None, {}
    for r in sorted(_distinct_readings(spark, sf001).values(), key=lambda r: (r.arrival, r.seq)):
        wanted[r.seq] = (latest, latest is not None and r.ts < latest)
        latest = max(r.ts, latest or r.ts)
    assert {r.seq: (r.watermark, r.behind) for r in lateness.watermark_per_row(spark, sf001, delay=0).collect()} == wanted


def test_overlapping_matches_are_skipped(spark, sf001):
    place = {r.seq: (r.ts, r.seq) for r in _distinct_readings(spark, sf001).values()}
    matches = [(r.id, r.seqs) for r in patterns.cep_greedy(spark, sf001).collect()]
    kept = {(r.id, tuple(r.seqs)) for r in patterns.cep_skip_past_last(spark, sf001).collect()}
    assert kept == skip_past_last(matches, place) and len(kept) < len(matches)


def test_malformed_messages_are_kept_with_a_reason(spark, sf001):
    rejects = feed.parse_rejects(spark, sf001).collect()
    every = {(r.topic_partition, r.msg_offset): r.payload for r in feed.feed(spark, sf001).collect()}
    parsed = {(r.topic_partition, r.msg_offset) for r in feed.parse_records(spark, sf001).collect()}
    assert {(r.topic_partition, r.msg_offset): r.payload for r in rejects} == {key: payload for key, payload in every.items() if key not in parsed}
    assert rejects and {r.reason for r in rejects} <= {"null payload", "empty payload", "not three fields id,ts,vc", "number out of range"}


def test_resource_is_opened_once_and_closed_after_a_failure():
    calls = []

    class Resource:
        __enter__ = lambda self: calls.append("open")
        __exit__ = lambda self, *error: calls.append("close")

    batch = pd.DataFrame({"seq": [1], "id": ["a"], "vc": [3]})
    assert [frame["vc_sq"].tolist() for frame in square_with_resource(iter([batch, batch]), Resource)] == [[9], [9]]
    assert calls == ["open", "close"]
    with pytest.raises(KeyError):
        list(square_with_resource(iter([batch, pd.DataFrame()]), Resource))
    assert calls == ["open", "close"] * 2


def test_words_of_text_files_are_counted_into_a_table(spark, tmp_path):
    for name, text in (("a.txt", "x y\r\n\nx  x \n"), ("deep/b.txt", "y")):
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
    counts = words.count_text_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert dict(counts.collect()) == {"x": 3, "y": 1, "y\r": 1, "": 2} and spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_messages_go_round_the_partitions_and_rejects_are_kept(spark, sf001, tmp_path):
    wanted = [r.message for r in feed.sensor_topic_to_json(spark, sf001, f"{tmp_path}/out").collect()]
    topic = spark.read.text(f"{tmp_path}/out/topic").collect()
    sizes = Counter(r.partition for r in topic)
    assert sorted(r.value for r in topic) == sorted(wanted) and len(sizes) == 6 and max(sizes.values()) - min(sizes.values()) <= 8
    assert spark.read.parquet(f"{tmp_path}/out/rejects").count() == feed.parse_rejects(spark, sf001).count()


def test_side_output_has_a_table_of_its_own(spark, sf001, tmp_path):
    sensors.side_output(spark, sf001, folder=f"{tmp_path}/out")
    side = spark.read.parquet(f"{tmp_path}/out/output=side").collect()
    assert {r.seq for r in side} == {r.seq for r in _distinct_readings(spark, sf001).values() if (r.vc or 0) > 5}


def test_a_large_control_table_gives_the_same_values(spark, sf001):
    readings = sensors.distinct_readings(spark, sf001).select("seq", "arrival")
    settings = read_table(spark, sf001, "control_values", ["seq", "arrival", "setting"])
    small, large = (with_value_in_force(readings, "arrival", settings, "seq", "setting", most).collect() for most in (1000, 1))
    assert sorted(map(tuple, small), key=repr) == sorted(map(tuple, large), key=repr)
