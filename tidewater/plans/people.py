"""Joins of the two socket-fed tables ``person_names (id, name)`` and
``person_sexes (id, sex)``.  Ids match only when equal as stored; every row
counts, repeated ids and rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import interval_join, left_join_changelog
from tidewater.operators.scan import Running, neighbors, running, time_bucket
from tidewater.sources.tables import read_table


def names(spark: SparkSession, data_dir: str, with_time: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "person_names", ["id", "name", "arrival"] if with_time else ["id", "name"])


def sexes(spark: SparkSession, data_dir: str, with_time: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "person_sexes", ["id", "sex", "arrival"] if with_time else ["id", "sex"])


def _join(spark, data_dir, how):
    out = names(spark, data_dir).join(sexes(spark, data_dir), "id", how)
    return out.select("id", "name", "sex")


def person_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner equi-join on id."""
    return _join(spark, data_dir, "inner")


def person_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left outer join of names to sexes."""
    return _join(spark, data_dir, "left")


def person_join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right outer join of names to sexes."""
    return _join(spark, data_dir, "right")


def person_join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join; ``id`` comes from whichever side has it."""
    return _join(spark, data_dir, "full")


def person_join_left_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eager streaming left join as a retract changelog (adds and withdrawals of null-padded rows)."""
    out = left_join_changelog(names(spark, data_dir, True), sexes(spark, data_dir, True), "id", "arrival", ["name"], ["sex"])
    return out.select("is_add", "id", "name", "sex", "trigger")


def person_join_ttl(spark: SparkSession, data_dir: str, ttl_seconds: int = 10) -> DataFrame:
    """Inner join where rows are forgotten ``ttl_seconds`` after arrival: pairs arriving less than that apart."""
    a = names(spark, data_dir, True).withColumn("__at", F.unix_micros("arrival")).drop("arrival")
    b = sexes(spark, data_dir, True).withColumn("__bt", F.unix_micros("arrival")).drop("arrival")
    ttl = ttl_seconds * 1_000_000
    out = interval_join(a, b, ["id"], "__at", "__bt", -ttl, ttl, width=2 * ttl, lower_inclusive=False, upper_inclusive=False)
    return out.select("id", "name", "sex")


def person_history(spark: SparkSession, data_dir: str, bucket_seconds: int = 600) -> DataFrame:
    """One row per person and period ``valid_from`` to ``valid_to`` with what both tables had said by then.

    A row sets its field from its arrival on, to null too; of rows with equal id and arrival the greatest value counts.
    """
    set_name = names(spark, data_dir, with_time=True).select("id", "arrival", F.struct("name").alias("n"), F.lit(None).cast("struct<sex:string>").alias("s"))
    set_sex = sexes(spark, data_dir, with_time=True).select("id", "arrival", F.lit(None).cast("struct<name:string>").alias("n"), F.struct("sex").alias("s"))
    updates = set_name.unionByName(set_sex).groupBy("id", "arrival").agg(F.max("n").alias("n"), F.max("s").alias("s"))

    order, bucket = ["arrival"], time_bucket(F.col("arrival"), bucket_seconds)
    known = running(updates, ["id"], order, bucket, {"n": Running("last", F.col("n")), "s": Running("last", F.col("s"))})
    state = known.select("id", "arrival", F.struct(F.col("n.name"), F.col("s.sex")).alias("state"))
    before = neighbors(state, ["id"], order, bucket, F.col("state"), lag=1)
    changes = before.filter(~F.col("state").eqNullSafe(F.col("prev_vals")[0])).drop("prev_vals")
    periods = neighbors(changes, ["id"], order, bucket, F.col("arrival"), lead=1)
    return periods.select("id", F.col("arrival").alias("valid_from"), F.col("next_vals")[0].alias("valid_to"), "state.name", "state.sex")


PERSON_HISTORY_SQL = """
WITH t AS (SELECT id, arrival FROM person_names UNION SELECT id, arrival FROM person_sexes),
n AS (SELECT id, arrival, MAX(name) AS name FROM person_names GROUP BY 1, 2),
s AS (SELECT id, arrival, MAX(sex) AS sex FROM person_sexes GROUP BY 1, 2),
k AS (SELECT t.id, t.arrival, n.name, s.sex FROM t ASOF LEFT JOIN n ON n.id = t.id AND n.arrival <= t.arrival
      ASOF LEFT JOIN s ON s.id = t.id AND s.arrival <= t.arrival),
c AS (SELECT *, LAG({'n': name, 's': sex}) OVER w IS NOT DISTINCT FROM {'n': name, 's': sex} AS same, ROW_NUMBER() OVER w AS i FROM k WINDOW w AS (PARTITION BY id ORDER BY arrival))
SELECT id, arrival AS valid_from, LEAD(arrival) OVER (PARTITION BY id ORDER BY arrival) AS valid_to, name, sex FROM c WHERE i = 1 OR NOT same"""

PERSON_JOIN_INNER_SQL = "SELECT a.id, a.name, b.sex FROM person_names a JOIN person_sexes b ON a.id = b.id"
PERSON_JOIN_LEFT_SQL = "SELECT a.id, a.name, b.sex FROM person_names a LEFT JOIN person_sexes b ON a.id = b.id"
PERSON_JOIN_RIGHT_SQL = "SELECT b.id, a.name, b.sex FROM person_names a RIGHT JOIN person_sexes b ON a.id = b.id"
PERSON_JOIN_FULL_SQL = "SELECT COALESCE(a.id, b.id) AS id, a.name, b.sex FROM person_names a FULL JOIN person_sexes b ON a.id = b.id"
PERSON_JOIN_TTL_SQL = """
SELECT a.id, a.name, b.sex FROM person_names a JOIN person_sexes b ON a.id = b.id
WHERE abs(epoch_us(a.arrival) - epoch_us(b.arrival)) < 10000000"""
PERSON_JOIN_LEFT_CHANGELOG_SQL = """
WITH f AS (SELECT id, MIN(arrival) AS fr FROM person_sexes GROUP BY id)
SELECT TRUE AS is_add, a.id, a.name, NULL::VARCHAR AS sex, a.arrival AS trigger
FROM person_names a LEFT JOIN f USING (id) WHERE f.fr IS NULL OR f.fr >= a.arrival
UNION ALL
SELECT FALSE, a.id, a.name, NULL::VARCHAR, f.fr FROM person_names a JOIN f USING (id) WHERE f.fr >= a.arrival
UNION ALL
SELECT TRUE, a.id, a.name, b.sex, greatest(a.arrival, b.arrival) FROM person_names a JOIN person_sexes b USING (id)"""
