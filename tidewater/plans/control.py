"""Jobs that combine sensor readings with other inputs: the broadcast control
stream, the parsed message feed, and timers on the readings' clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import with_value_in_force
from tidewater.operators.timers import heartbeats, rising_alarms
from tidewater.plans.feed import parse_records
from tidewater.plans.sensors import distinct_readings
from tidewater.sources.tables import read_table, sensor_readings

def switched(readings: DataFrame, control: DataFrame) -> DataFrame:
    """``(seq, id, branch)``: each reading routed by the control value in force at its arrival."""
    now = with_value_in_force(readings, "arrival", control, "seq", "setting")
    branch = F.when(F.col("setting") == "1", "logic_1").when(F.col("setting") == "2", "logic_2").otherwise("default")
    return now.select("seq", "id", branch.alias("branch"))


def broadcast_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each reading by the latest control value at its arrival: ``logic_1``, ``logic_2`` or ``default``.

    The control values are broadcast as time ranges, so readings are not moved to find theirs.
    At equal arrival the control row comes first.
    """
    control = read_table(spark, data_dir, "control_values", ["seq", "arrival", "setting"])
    return switched(distinct_readings(spark, data_dir, ("id", "arrival", "seq")), control)


def connect_co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two inputs of different types into one output, each mapped by its own function."""
    readings = distinct_readings(spark, data_dir, ("id", "seq")).select(
        F.lit("reading").alias("origin"), F.col("seq").alias("origin_seq"), F.concat("id", F.lit("zzz")).alias("msg")
    )
    control = read_table(spark, data_dir, "control_values", ["seq", "setting"]).select(
        F.lit("control").alias("origin"), F.col("seq").alias("origin_seq"), F.concat("setting", F.lit("map2")).alias("msg")
    )
    return readings.unionByName(control)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Socket readings and parsed feed readings as one stream, duplicates kept."""
    socket = distinct_readings(spark, data_dir, ("id", "ts", "vc", "seq")).select(F.lit("socket").alias("origin"), "id", "ts", "vc")
    fed = parse_records(spark, data_dir).select(F.lit("feed").alias("origin"), "id", "ts", "vc")
    return socket.unionByName(fed)


def timer_event(spark: SparkSession, data_dir: str, delay: int = 5) -> DataFrame:
    """One event-time timer per sensor and time ``ts + delay``."""
    df = sensor_readings(spark, data_dir, ["id", "ts"])
    return df.select("id", (F.col("ts") + F.lit(delay)).alias("fire_ts")).distinct()


def heartbeat_timer(spark: SparkSession, data_dir: str, period_ms: int = 200) -> DataFrame:
    """Per sensor, a tick every ``period_ms`` after its first arrival, up to the latest arrival of the table."""
    return heartbeats(sensor_readings(spark, data_dir, ["id", "arrival"]), "id", "arrival", period_ms)


def rising_alarm(spark: SparkSession, data_dir: str, hold_seconds: int = 10) -> DataFrame:
    """Alarm when a sensor's level keeps rising for ``hold_seconds`` on the arrival clock."""
    df = sensor_readings(spark, data_dir, ["id", "vc", "arrival", "seq"])
    return rising_alarms(df, "id", "vc", "arrival", "seq", hold_seconds, distinct_on=["seq"])


BROADCAST_SWITCH_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings),
e AS (SELECT seq, id, arrival, 1 AS kind, NULL AS setting, FALSE AS is_ctl FROM r
      UNION ALL SELECT seq, NULL, arrival, 0, setting, TRUE FROM control_values),
c AS (SELECT *, COUNT(*) FILTER (WHERE is_ctl) OVER (ORDER BY arrival, kind, seq) AS grp FROM e),
v AS (SELECT *, FIRST(setting) OVER (PARTITION BY grp ORDER BY arrival, kind, seq) AS cur FROM c)
SELECT seq, id, CASE WHEN grp > 0 AND cur = '1' THEN 'logic_1' WHEN grp > 0 AND cur = '2' THEN 'logic_2' ELSE 'default' END AS branch
FROM v WHERE kind = 1"""

CONNECT_CO_MAP_SQL = """
SELECT 'reading' AS origin, seq AS origin_seq, id || 'zzz' AS msg FROM (SELECT DISTINCT ON (seq) * FROM sensor_readings)
UNION ALL SELECT 'control', seq, setting || 'map2' FROM control_values"""

TIMER_EVENT_SQL = "SELECT DISTINCT id, ts + 5 AS fire_ts FROM sensor_readings"

HEARTBEAT_TIMER_SQL = """
WITH a AS (SELECT id, MIN(arrival) AS a0 FROM sensor_readings GROUP BY id),
h AS (SELECT MAX(arrival) AS hz FROM sensor_readings)
SELECT id, a0 + to_microseconds(200000 * k) AS tick
FROM a, h, range(1, 1 + CAST((epoch_us(hz) - epoch_us(a0)) // 200000 AS BIGINT)) r(k)"""
