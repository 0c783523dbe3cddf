"""Jobs over the water-level readings ``sensor_readings``.

Readings are ``id, ts, vc, arrival, seq``: ``ts`` is event time in epoch
seconds, ``arrival`` when the row reached the job and ``seq`` the arrival
order that breaks ties of ``arrival``.  Whole-row copies share ``seq`` and
count once.  ``id`` is a key exactly as stored.

Keyed scans cut each sensor's readings into arrival-time buckets of
``bucket_seconds`` (see ``tidewater.operators.scan``) so that a sensor holding
most of the rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.rolling import previous_value, running_top_k
from tidewater.operators.scan import Running, number_bucket, running, time_bucket
from tidewater.operators.windows import count_windows
from tidewater.session import job_folder
from tidewater.sources.tables import sensor_readings

BUCKET_SECONDS = 60
ARRIVAL_ORDER = ["arrival", "seq"]
EVENT_ORDER = ["ts", "seq"]
LEVEL_COLUMNS = ["id", "vc", "arrival", "seq"]


def _arrival_bucket(bucket_seconds: int):
    return time_bucket(F.col("arrival"), bucket_seconds)


def distinct_readings(spark: SparkSession, data_dir: str, columns=("id", "ts", "vc", "arrival", "seq")) -> DataFrame:
    """Readings with whole-row copies removed (one row per ``seq``)."""
    return sensor_readings(spark, data_dir, list(columns)).dropDuplicates(["seq"])


def _scan(spark, data_dir, outputs, order=ARRIVAL_ORDER, bucket=None, bucket_seconds=BUCKET_SECONDS, columns=None):
    # ``columns`` names what the job uses: all of it moves through one shuffle.
    df = sensor_readings(spark, data_dir, columns or ["id", "ts", "vc", "arrival", "seq"])
    return running(df, ["id"], order, bucket if bucket is not None else _arrival_bucket(bucket_seconds), outputs, distinct_on=["seq"])


def rolling_sum(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Running sum of ``vc`` per sensor in arrival order, one row per reading."""
    out = _scan(spark, data_dir, {"vc_sum": Running("sum", F.col("vc").cast("long"))}, bucket_seconds=bucket_seconds, columns=LEVEL_COLUMNS)
    return out.select("seq", "id", "vc_sum")


def rolling_max(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Running maximum of ``vc``; ``ts`` stays that of the sensor's first reading."""
    out = _scan(
        spark,
        data_dir,
        {"first_ts": Running("first", F.col("ts"), ignore_nulls=False), "vc_max": Running("max", F.col("vc"))},
        bucket_seconds=bucket_seconds,
    )
    return out.select("seq", "id", F.col("first_ts").alias("ts"), "vc_max")


def rolling_max_by(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """After each reading, the whole reading with the highest ``vc`` so far; ties keep the earlier one."""
    best = F.when(
        F.col("vc").isNotNull(),
        F.struct(
            F.col("vc").alias("vc"),
            (-F.unix_micros("arrival")).alias("neg_arrival"),
            (-F.col("seq")).alias("neg_seq"),
            F.col("seq").alias("seq"),
            F.col("ts").alias("ts"),
        ),
    )
    out = _scan(spark, data_dir, {"best": Running("max", best)}, bucket_seconds=bucket_seconds)
    return out.select(
        "seq", "id", F.col("best.seq").alias("max_seq"), F.col("best.ts").alias("max_ts"), F.col("best.vc").alias("max_vc")
    )


def rolling_reduce(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Running fold to (id, latest ts in arrival order, highest vc)."""
    out = _scan(spark, data_dir, {"vc_max": Running("max", F.col("vc"))}, bucket_seconds=bucket_seconds)
    return out.select("seq", "id", "ts", "vc_max")


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ``vc`` per sensor as a 64-bit sum (``SUM(vc) GROUP BY id``)."""
    df = distinct_readings(spark, data_dir, ("id", "vc", "seq"))
    return spark.sql("SELECT id, CAST(SUM(vc) AS BIGINT) AS vc_sum FROM {r} GROUP BY id", r=df)


def retract_changelog(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per-sensor running sum as a retract changelog.

    The first reading of a sensor adds its result; every later reading
    retracts the previous result (``ord`` 0) and adds the new one (``ord`` 1).
    """
    v = F.col("vc").cast("long")
    out = _scan(
        spark,
        data_dir,
        {
            "new_sum": Running("sum", v),
            "old_sum": Running("sum", v, inclusive=False),
            "before": Running("count", F.lit(1), inclusive=False),
        },
        bucket_seconds=bucket_seconds,
        columns=LEVEL_COLUMNS,
    )
    changes = F.when(
        F.col("before") == 0,
        F.array(F.struct(F.lit(1).alias("ord"), F.lit(True).alias("is_add"), F.col("new_sum").alias("vc_sum"))),
    ).otherwise(
        F.array(
            F.struct(F.lit(0).alias("ord"), F.lit(False).alias("is_add"), F.col("old_sum").alias("vc_sum")),
            F.struct(F.lit(1).alias("ord"), F.lit(True).alias("is_add"), F.col("new_sum").alias("vc_sum")),
        )
    )
    return out.select("seq", "id", F.inline(changes)).select("seq", "ord", "id", "is_add", "vc_sum")


def over_rows(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``SUM(vc) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)``."""
    out = _scan(
        spark, data_dir, {"vc_sum": Running("sum", F.col("vc").cast("long"))},
        order=EVENT_ORDER, bucket=number_bucket(F.col("ts"), bucket_seconds), columns=["id", "ts", "vc", "seq"],
    )
    return out.select("seq", "id", "ts", "vc", "vc_sum")


def over_range(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``SUM(vc) OVER (PARTITION BY id ORDER BY ts)``: equal ``ts`` share one sum (RANGE frame)."""
    out = _scan(
        spark, data_dir, {"vc_sum": Running("sum", F.col("vc").cast("long"), peers=True)},
        order=EVENT_ORDER, bucket=number_bucket(F.col("ts"), bucket_seconds), columns=["id", "ts", "vc", "seq"],
    )
    return out.select("seq", "id", "ts", "vc", "vc_sum")


def running_avg(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Running mean of non-null ``vc`` per sensor, on every reading."""
    out = _scan(
        spark, data_dir,
        {"s": Running("sum", F.col("vc").cast("long")), "n": Running("count", F.col("vc"))},
        bucket_seconds=bucket_seconds,
        columns=LEVEL_COLUMNS,
    )
    return out.select("seq", "id", F.when(F.col("n") > 0, F.col("s") / F.col("n")).cast("double").alias("vc_avg"))


def jump_alert(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS, threshold: int = 10) -> DataFrame:
    """Readings whose ``vc`` differs from the sensor's previous non-null ``vc`` (0 at first) by more than ``threshold``."""
    df = sensor_readings(spark, data_dir, ["id", "ts", "vc", "arrival", "seq"]).filter(F.col("vc").isNotNull())
    prev = previous_value(df, "id", ARRIVAL_ORDER, _arrival_bucket(bucket_seconds), F.col("vc"), "prev", distinct_on=["seq"])
    prev = prev.withColumn("prev_vc", F.coalesce(F.col("prev"), F.lit(0)))
    return prev.filter(F.abs(F.col("vc").cast("long") - F.col("prev_vc")) > threshold).select("seq", "id", "ts", "prev_vc", "vc")


def running_top_k_readings(spark: SparkSession, data_dir: str, k: int = 3, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """After each reading, the sensor's ``k`` highest ``vc`` so far, descending, duplicates kept."""
    df = sensor_readings(spark, data_dir, ["id", "vc", "arrival", "seq"])
    out = running_top_k(df, "id", ARRIVAL_ORDER, _arrival_bucket(bucket_seconds), "vc", k, "top3", distinct_on=["seq"])
    return out.select("seq", "id", "top3")


def count_tumble(spark: SparkSession, data_dir: str, size: int = 2, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Sum of ``vc`` over each consecutive group of ``size`` readings per sensor; incomplete tails dropped."""
    df = distinct_readings(spark, data_dir, ("id", "vc", "arrival", "seq"))
    out = count_windows(
        df, ["id"], ARRIVAL_ORDER, _arrival_bucket(bucket_seconds), size, {"vc_sum": ("sum", F.col("vc").cast("long"))}, "seq"
    )
    return out.select("id", "last_seq", "vc_sum")


def count_slide(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """On every reading, the sum of ``vc`` over it and the sensor's previous reading."""
    df = sensor_readings(spark, data_dir, ["id", "vc", "arrival", "seq"])
    prev = previous_value(df, "id", ARRIVAL_ORDER, _arrival_bucket(bucket_seconds), F.col("vc"), "prev_vc", distinct_on=["seq"])
    both = F.when(F.col("vc").isNull(), F.col("prev_vc")).when(F.col("prev_vc").isNull(), F.col("vc")).otherwise(
        F.col("vc").cast("long") + F.col("prev_vc")
    )
    return prev.select("seq", "id", both.cast("long").alias("vc_sum"))


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest reading (arrival order) of each distinct ``(id, vc)``; null ``vc`` is a value of its own."""
    df = sensor_readings(spark, data_dir, ["id", "ts", "vc", "arrival", "seq"])
    first = df.groupBy("id", "vc").agg(F.min(F.struct("arrival", "seq", "ts")).alias("r"))
    return first.select(F.col("r.seq").alias("seq"), "id", F.col("r.ts").alias("ts"), "vc")


def map_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row in, one out: the square of ``vc`` as a 64-bit integer."""
    df = distinct_readings(spark, data_dir, ("vc", "seq"))
    return df.select("seq", "vc", (F.col("vc").cast("long") * F.col("vc").cast("long")).alias("vc_sq"))


def filter_rows(spark: SparkSession, data_dir: str, sensor: str = "sensor_2") -> DataFrame:
    """Readings of one sensor, compared exactly as stored."""
    df = sensor_readings(spark, data_dir, ["id", "ts", "vc", "seq"]).filter(F.col("id") == F.lit(sensor))
    return df.dropDuplicates(["seq"]).select("seq", "id", "ts", "vc")


def tag_side_output(df: DataFrame, predicate, main: str = "main", side: str = "side") -> DataFrame:
    """Every row tagged ``main``; rows meeting ``predicate`` also copied once tagged ``side``."""
    tags = F.when(predicate, F.array(F.lit(main), F.lit(side))).otherwise(F.array(F.lit(main)))
    return df.withColumn("output", F.explode(tags))


def side_output(spark: SparkSession, data_dir: str, threshold: int = 5, folder: str | None = None) -> DataFrame:
    """Write every reading to the main output and those with ``vc > threshold`` to the side output too; return both.

    The outputs are tables of their own, ``output=main`` and ``output=side`` under ``folder``.
    """
    folder = folder or job_folder(spark, "side_output")
    df = distinct_readings(spark, data_dir, ("id", "vc", "seq"))
    tagged = tag_side_output(df, F.coalesce(F.col("vc") > threshold, F.lit(False)))
    tagged.write.partitionBy("output").parquet(folder)
    return spark.read.schema(tagged.schema).parquet(folder).select("seq", "output", "id", "vc")


def event_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time as a timestamp and the arrival delay in whole milliseconds (floor)."""
    df = distinct_readings(spark, data_dir, ("id", "ts", "arrival", "seq"))
    event_time = F.timestamp_seconds("ts")
    delay_us = F.unix_micros("arrival") - F.col("ts") * F.lit(1_000_000)
    return df.select("seq", "id", event_time.alias("event_time"), F.floor(delay_us / F.lit(1000)).cast("long").alias("delay_ms"))


def processing_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the wall-clock processing time (constant within one query or micro-batch)."""
    df = distinct_readings(spark, data_dir, ("id", "ts", "vc", "seq"))
    return df.withColumn("proc_time", F.current_timestamp())


def repartition_by_key(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Every row, hash-partitioned on ``id`` into ``n`` partitions, with its partition number."""
    df = sensor_readings(spark, data_dir, ["id", "ts", "vc", "seq"])
    return df.repartition(n, "id").withColumn("part", F.spark_partition_id())


def repartition_even(spark: SparkSession, data_dir: str, n: int = 8, mode: str = "round_robin", seed: int = 17) -> DataFrame:
    """Every row spread over ``n`` parts regardless of key.

    ``round_robin``: a dense global row index modulo ``n``, so part sizes differ
    by at most one.  The index comes from the partition id and position inside
    it plus the sizes of earlier partitions (a summary with one row per input
    partition).  ``random``: a seeded hash of ``seq``, so a retried task assigns
    the same parts.
    """
    df = sensor_readings(spark, data_dir, ["id", "ts", "vc", "seq"])
    if mode == "random":
        part = F.pmod(F.xxhash64(F.col("seq"), F.lit(seed)), F.lit(n)).cast("int")
        tagged = df.withColumn("part", part)
    else:
        mid = F.monotonically_increasing_id()
        ided = df.withColumn("__pid", F.shiftright(mid, 33)).withColumn("__pos", mid.bitwiseAND(F.lit((1 << 33) - 1)))
        sizes = ided.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
        earlier = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off"))
        # One summary row per input partition: its size is bounded by the scan's
        # partition count, not by the data, so broadcasting it is safe.
        tagged = (
            ided.join(F.broadcast(offsets), "__pid")
            .withColumn("part", F.pmod(F.col("__off") + F.col("__pos"), F.lit(n)).cast("int"))
            .drop("__pid", "__pos", "__off")
        )
    return tagged.repartitionById(n, "part").select("id", "ts", "vc", "seq", "part")


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each job returns; tests compare the jobs with it.

_DISTINCT = "WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings)\n"
_RUN = "OVER (PARTITION BY id ORDER BY arrival, seq ROWS UNBOUNDED PRECEDING)"

ROLLING_SUM_SQL = _DISTINCT + f"SELECT seq, id, CAST(SUM(vc) {_RUN} AS BIGINT) AS vc_sum FROM r"

ROLLING_MAX_SQL = _DISTINCT + f"SELECT seq, id, FIRST(ts) {_RUN} AS ts, MAX(vc) {_RUN} AS vc_max FROM r"

ROLLING_MAX_BY_SQL = _DISTINCT + f"""
SELECT seq, id, best.seq AS max_seq, best.ts AS max_ts, best.vc AS max_vc FROM (
  SELECT seq, id,
         MAX(CASE WHEN vc IS NOT NULL THEN {{'vc': vc, 'na': -epoch_us(arrival), 'ns': -seq, 'seq': seq, 'ts': ts}} END) {_RUN} AS best
  FROM r)"""

ROLLING_REDUCE_SQL = _DISTINCT + f"SELECT seq, id, ts, MAX(vc) {_RUN} AS vc_max FROM r"

GROUP_SUM_SQL = _DISTINCT + "SELECT id, CAST(SUM(vc) AS BIGINT) AS vc_sum FROM r GROUP BY id"

RETRACT_CHANGELOG_SQL = _DISTINCT + f"""
, s AS (SELECT seq, id, CAST(SUM(vc) {_RUN} AS BIGINT) AS new_sum,
               ROW_NUMBER() OVER (PARTITION BY id ORDER BY arrival, seq) AS n FROM r),
p AS (SELECT *, LAG(new_sum) OVER (PARTITION BY id ORDER BY n) AS old_sum FROM s)
SELECT seq, 1 AS ord, id, TRUE AS is_add, new_sum AS vc_sum FROM p
UNION ALL
SELECT seq, 0 AS ord, id, FALSE AS is_add, old_sum AS vc_sum FROM p WHERE n > 1"""

OVER_ROWS_SQL = _DISTINCT + """
SELECT seq, id, ts, vc, CAST(SUM(vc) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS vc_sum FROM r"""

OVER_RANGE_SQL = _DISTINCT + "SELECT seq, id, ts, vc, CAST(SUM(vc) OVER (PARTITION BY id ORDER BY ts) AS BIGINT) AS vc_sum FROM r"

RUNNING_AVG_SQL = _DISTINCT + f"SELECT seq, id, AVG(vc) {_RUN} AS vc_avg FROM r"

JUMP_ALERT_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings WHERE vc IS NOT NULL),
p AS (SELECT seq, id, ts, vc, COALESCE(LAG(vc) OVER (PARTITION BY id ORDER BY arrival, seq), 0) AS prev_vc FROM r)
SELECT seq, id, ts, prev_vc, vc FROM p WHERE abs(vc - prev_vc) > 10"""

RUNNING_TOP3_SQL = _DISTINCT + f"""
SELECT seq, id, COALESCE(list_sort(list(vc) FILTER (WHERE vc IS NOT NULL) {_RUN}, 'DESC')[1:3], []) AS top3 FROM r"""

COUNT_TUMBLE_SQL = _DISTINCT + """
, n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY arrival, seq) AS n FROM r)
SELECT id, MAX_BY(seq, n) AS last_seq, CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM n GROUP BY id, (n - 1) // 2 HAVING COUNT(*) = 2"""

COUNT_SLIDE_SQL = _DISTINCT + """
SELECT seq, id, CAST(SUM(vc) OVER (PARTITION BY id ORDER BY arrival, seq ROWS 1 PRECEDING) AS BIGINT) AS vc_sum FROM r"""

DEDUP_FIRST_SQL = """
SELECT seq, id, ts, vc FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id, vc ORDER BY arrival, seq) AS rn FROM sensor_readings) WHERE rn = 1"""

MAP_PROJECT_SQL = _DISTINCT + "SELECT seq, vc, CAST(vc AS BIGINT) * vc AS vc_sq FROM r"

FILTER_ROWS_SQL = _DISTINCT + "SELECT seq, id, ts, vc FROM r WHERE id = 'sensor_2'"

SIDE_OUTPUT_SQL = _DISTINCT + """
SELECT seq, 'main' AS output, id, vc FROM r
UNION ALL SELECT seq, 'side' AS output, id, vc FROM r WHERE vc > 5"""

EVENT_TIME_COLUMNS_SQL = _DISTINCT + """
SELECT seq, id, make_timestamp(ts * 1000000) AS event_time,
       CAST(floor((epoch_us(arrival) - ts * 1000000) / 1000) AS BIGINT) AS delay_ms FROM r"""
