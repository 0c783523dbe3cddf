"""Jobs that exercise user-defined functions over sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.udfs import register_all, square_with_resource
from tidewater.operators.ranking import top_n
from tidewater.operators.scan import time_bucket
from tidewater.plans.sensors import distinct_readings

BUCKET_SECONDS = 60


def udf_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of the sensor id through the registered scalar function, called from SQL."""
    register_all(spark)
    df = distinct_readings(spark, data_dir, ("id", "seq"))
    return spark.sql("SELECT seq, id, id_length(id) AS id_len FROM {r}", r=df)


def udtf_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sensor id on underscores with the registered table function in a lateral join."""
    register_all(spark)
    df = distinct_readings(spark, data_dir, ("id", "seq"))
    return spark.sql("SELECT r.seq, p.pos, p.word FROM {r} AS r, LATERAL split_parts(r.id, '_') AS p", r=df)


def udaf_avg(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Mean ``vc`` per sensor through the registered aggregate over (sum, count) accumulators."""
    register_all(spark)
    df = distinct_readings(spark, data_dir, ("id", "vc", "arrival", "seq")).withColumn("b", time_bucket(F.col("arrival"), bucket_seconds))
    return spark.sql(
        """
        SELECT id, avg_from_parts(s, n) AS vc_avg
        FROM (SELECT id, b, CAST(SUM(vc) AS BIGINT) AS s, COUNT(vc) AS n FROM {r} GROUP BY id, b)
        GROUP BY id
        """,
        r=df,
    )


def udtaf_top2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, its two highest ``vc`` with ranks 1 and 2 (a repeated maximum takes both)."""
    df = distinct_readings(spark, data_dir, ("id", "vc", "seq")).filter(F.col("vc").isNotNull())
    return top_n(df, ["id"], [F.col("vc").desc(), F.col("seq")], 2).select("id", "rnk", "vc")


def udf_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square each ``vc`` in a row function that opens and closes a resource once per task."""
    df = distinct_readings(spark, data_dir, ("id", "vc", "seq"))
    return df.mapInPandas(square_with_resource, "seq long, id string, vc_sq long")


_D = "WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings)\n"
UDF_SCALAR_SQL = _D + "SELECT seq, id, CAST(length(id) AS INTEGER) AS id_len FROM r"
UDTF_LATERAL_SQL = _D + """
, p AS (SELECT seq, CASE WHEN id = '' THEN [''] ELSE string_split(regexp_replace(id, '_+$', ''), '_') END AS parts FROM r)
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS word FROM p, range(1, len(parts) + 1) t(i)"""
UDAF_AVG_SQL = _D + "SELECT id, AVG(vc) AS vc_avg FROM r GROUP BY id"
UDTAF_TOP2_SQL = _D + """
SELECT id, rnk, vc FROM (SELECT id, vc, CAST(ROW_NUMBER() OVER (PARTITION BY id ORDER BY vc DESC, seq) AS INTEGER) AS rnk
                         FROM r WHERE vc IS NOT NULL) WHERE rnk <= 2"""
UDF_LIFECYCLE_SQL = _D + "SELECT seq, id, CAST(vc AS BIGINT) * vc AS vc_sq FROM r"
