"""Sequence-pattern jobs over sensor readings.

Readings of one sensor are matched in event-time order ``(ts, seq)``; "next"
is the very next reading of the sensor.  ``A`` is ``vc <= 30`` and ``B`` is
``vc >= 60``; a null ``vc`` satisfies nothing.  Every match is reported,
overlaps included, as ``id, seqs, first_ts, last_ts``.  Successive ``A``
readings are consecutive among the sensor's ``A`` readings (other readings in
between are skipped).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.patterns import (
    REC,
    match_row,
    pairs_within,
    runs_within,
    skip_past_last,
    with_next,
    with_next_matching,
    with_previous,
    with_record,
)
from tidewater.operators.scan import Running, number_bucket, running
from tidewater.plans.sensors import distinct_readings

BUCKET_SECONDS = 60
ORDER = ["ts", "seq"]
KEY = "id"


def is_a(c: Column) -> Column:
    return F.coalesce(c <= 30, F.lit(False))


def is_b(c: Column) -> Column:
    return F.coalesce(c >= 60, F.lit(False))


def is_c(c: Column) -> Column:
    return F.coalesce((c >= 25) & (c <= 35), F.lit(False))


def _rows(spark, data_dir) -> DataFrame:
    return with_record(distinct_readings(spark, data_dir, ("id", "ts", "vc", "seq")))


def _bucket(bucket_seconds=BUCKET_SECONDS):
    return number_bucket(F.col("ts"), bucket_seconds)


def _single(df: DataFrame) -> DataFrame:
    return df.select(*match_row(KEY, [F.col(REC)]))


def cep_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading satisfying A."""
    return _single(_rows(spark, data_dir).filter(is_a(F.col("vc"))))


def cep_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading satisfying the chained conditions vc > 20, vc > 50 and vc < 100."""
    vc = F.col("vc")
    return _single(_rows(spark, data_dir).filter((vc > 20) & (vc > 50) & (vc < 100)))


def _next_pairs(spark, data_dir, bucket_seconds=BUCKET_SECONDS):
    df = with_next(_rows(spark, data_dir), KEY, ORDER, _bucket(bucket_seconds))
    return df.withColumn("b", F.col("nxt")[0]).filter(is_a(F.col("vc")) & is_b(F.col("b.vc")))


def cep_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reading satisfying A immediately followed by one satisfying B."""
    return _next_pairs(spark, data_dir).select(*match_row(KEY, [F.col(REC), F.col("b")]))


def cep_within(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """``cep_next`` completed within ``limit`` seconds (strictly less)."""
    df = _next_pairs(spark, data_dir).filter(F.col("b.ts") - F.col("ts") < limit)
    return df.select(*match_row(KEY, [F.col(REC), F.col("b")]))


def cep_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cep_next`` matches projected by named stage: one row per matched reading."""
    df = _next_pairs(spark, data_dir)
    stages = F.array(
        F.struct(F.lit("start").alias("stage"), F.col(REC).alias("r")), F.struct(F.lit("next").alias("stage"), F.col("b").alias("r"))
    )
    return df.select(KEY, F.col("seq").alias("match_seq"), F.inline(stages)).select(
        KEY, "match_seq", "stage", F.col("r.seq").alias("seq"), F.col("r.vc").alias("vc")
    )


def cep_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reading satisfying A whose very next reading also satisfies A."""
    df = with_next(_rows(spark, data_dir), KEY, ORDER, _bucket()).withColumn("b", F.col("nxt")[0])
    return df.filter(is_a(F.col("vc")) & is_a(F.col("b.vc"))).select(*match_row(KEY, [F.col(REC), F.col("b")]))


def cep_followed_by(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """A reading satisfying A and the first later reading satisfying B."""
    df = with_next_matching(_rows(spark, data_dir), KEY, "ts", "seq", bucket_seconds, is_b(F.col("vc")), "b")
    return df.filter(is_a(F.col("vc")) & F.col("b").isNotNull()).select(*match_row(KEY, [F.col(REC), F.col("b")]))


def cep_followed_by_any(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Every pair (a, b): a satisfies A, b comes later, satisfies B and ``b.ts - a.ts < limit``."""
    rows = _rows(spark, data_dir)
    pairs = pairs_within(rows.filter(is_a(F.col("vc"))), rows.filter(is_b(F.col("vc"))), KEY, "ts", "seq", limit, limit)
    return pairs.select(*match_row(KEY, [F.col("l"), F.col("r")]))


def cep_combinations(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Any two A readings of a sensor in order, not necessarily successive, within ``limit`` seconds."""
    a = _rows(spark, data_dir).filter(is_a(F.col("vc")))
    return pairs_within(a, a, KEY, "ts", "seq", limit, limit).select(*match_row(KEY, [F.col("l"), F.col("r")]))


def _a_rows_with_next(spark, data_dir, n):
    return with_next(_rows(spark, data_dir).filter(is_a(F.col("vc"))), KEY, ORDER, _bucket(), n)


def cep_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any two successive A readings."""
    df = _a_rows_with_next(spark, data_dir, 1).filter(F.col("nxt")[0].isNotNull())
    return df.select(*match_row(KEY, [F.col(REC), F.col("nxt")[0]]))


def cep_times_range(spark: SparkSession, data_dir: str, low: int = 2, high: int = 4) -> DataFrame:
    """Every run of ``low`` to ``high`` successive A readings."""
    df = _a_rows_with_next(spark, data_dir, high - 1)
    df = df.withColumn("__n", F.explode(F.sequence(F.lit(low), F.lit(high))))
    run = F.concat(F.array(REC), F.slice("nxt", 1, F.col("__n") - 1))
    df = df.withColumn("__run", run).filter(~F.exists("__run", lambda x: x.isNull()))
    return df.select(
        KEY, F.transform("__run", lambda x: x["seq"]).alias("seqs"), F.col("ts").alias("first_ts"), F.element_at("__run", -1)["ts"].alias("last_ts")
    )


def cep_one_or_more(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Every run of at least two successive A readings spanning less than ``limit`` seconds."""
    a = distinct_readings(spark, data_dir, ("id", "ts", "vc", "seq")).filter(is_a(F.col("vc")))
    return runs_within(a, KEY, "ts", "seq", limit, limit, min_len=2)


def cep_until(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Runs of successive A readings not broken by a stop reading (vc > 50), spanning less than ``limit`` seconds."""
    rows = distinct_readings(spark, data_dir, ("id", "ts", "vc", "seq"))
    stop = F.col("vc") > 50
    return runs_within(rows.filter(is_a(F.col("vc")) | stop), KEY, "ts", "seq", limit, limit, min_len=1, stop=stop)


def _greedy_candidates(spark, data_dir, loop_max: int = 3) -> DataFrame:
    """Greedy loop of 1..loop_max successive A readings followed next by a reading satisfying C."""
    full = with_next(_rows(spark, data_dir), KEY, ORDER, _bucket()).withColumn("c", F.col("nxt")[0]).drop("nxt")
    # The second look at neighbours reads these rows more than once.
    a = with_previous(full.filter(is_a(F.col("vc"))).checkpoint(), KEY, ORDER, _bucket(), loop_max - 1)
    a = a.filter(is_c(F.col("c.vc")))
    a = a.withColumn("__len", F.explode(F.sequence(F.lit(1), F.lit(loop_max))))
    loop = F.concat(F.reverse(F.slice("prv", 1, F.col("__len") - 1)), F.array(REC))
    ok = ~F.exists(loop, lambda x: x.isNull()) & ((F.col("__len") == loop_max) | ~is_a(F.col("c.vc")))
    recs = F.concat(loop, F.array("c"))
    return a.filter(ok).select(KEY, recs.alias("recs")).withColumn("seqs", F.transform("recs", lambda x: x["seq"]))


def cep_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy loop of one to three A readings followed immediately by a reading with 25 <= vc <= 35."""
    m = _greedy_candidates(spark, data_dir)
    return m.select(KEY, "seqs", F.col("recs")[0]["ts"].alias("first_ts"), F.element_at("recs", -1)["ts"].alias("last_ts"))


def cep_skip_past_last(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``cep_greedy`` with skip-past-last-event: overlapping later matches are discarded."""
    return skip_past_last(_greedy_candidates(spark, data_dir), KEY, bucket_seconds)


def cep_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every B reading alone, and two successive A readings whose second is followed next by B."""
    rows = _rows(spark, data_dir)
    alone = _single(rows.filter(is_b(F.col("vc"))))
    full = with_next(rows, KEY, ORDER, _bucket()).withColumn("b", F.col("nxt")[0]).drop("nxt")
    a = with_previous(full.filter(is_a(F.col("vc"))), KEY, ORDER, _bucket(), 1).withColumn("a1", F.col("prv")[0])
    three = a.filter(F.col("a1").isNotNull() & is_b(F.col("b.vc"))).select(*match_row(KEY, [F.col("a1"), F.col(REC), F.col("b")]))
    return alone.unionByName(three)


def cep_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """(A next B) twice: a pair and the earliest pair starting after its B reading."""
    pairs = _next_pairs(spark, data_dir).select(KEY, "ts", "seq", F.struct(F.col(REC).alias("a"), F.col("b").alias("b")).alias(REC))
    nxt = with_next(pairs, KEY, ORDER, _bucket()).withColumn("p2", F.col("nxt")[0]).filter(F.col("p2").isNotNull())
    return nxt.select(*match_row(KEY, [F.col(f"{REC}.a"), F.col(f"{REC}.b"), F.col("p2.a"), F.col("p2.b")]))


_R = """
WITH r AS (SELECT DISTINCT ON (seq) id, ts, vc, seq FROM sensor_readings),
o AS (SELECT *, LEAD(seq) OVER w AS n_seq, LEAD(ts) OVER w AS n_ts, LEAD(vc) OVER w AS n_vc FROM r
      WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
"""

CEP_SINGLE_SQL = _R + "SELECT id, [seq] AS seqs, ts AS first_ts, ts AS last_ts FROM r WHERE vc <= 30"
CEP_CONDITIONS_SQL = _R + "SELECT id, [seq] AS seqs, ts AS first_ts, ts AS last_ts FROM r WHERE vc > 50 AND vc < 100"
CEP_NEXT_SQL = _R + "SELECT id, [seq, n_seq] AS seqs, ts AS first_ts, n_ts AS last_ts FROM o WHERE vc <= 30 AND n_vc >= 60"
CEP_WITHIN_SQL = CEP_NEXT_SQL + " AND n_ts - ts < 3"
CEP_CONSECUTIVE_SQL = _R + "SELECT id, [seq, n_seq] AS seqs, ts AS first_ts, n_ts AS last_ts FROM o WHERE vc <= 30 AND n_vc <= 30"
CEP_SELECT_SQL = _R + """
SELECT id, seq AS match_seq, 'start' AS stage, seq, vc FROM o WHERE vc <= 30 AND n_vc >= 60
UNION ALL SELECT id, seq, 'next', n_seq, n_vc FROM o WHERE vc <= 30 AND n_vc >= 60"""
CEP_FOLLOWED_BY_SQL = _R + """
SELECT id, [a.seq, b.seq] AS seqs, a.ts AS first_ts, b.ts AS last_ts FROM (
  SELECT a.id, a.seq, a.ts, MIN({'ts': b.ts, 'seq': b.seq}) AS b FROM r a JOIN r b
    ON a.id = b.id AND (b.ts > a.ts OR (b.ts = a.ts AND b.seq > a.seq))
  WHERE a.vc <= 30 AND b.vc >= 60 GROUP BY a.id, a.seq, a.ts) a"""
CEP_FOLLOWED_BY_ANY_SQL = _R + """
SELECT a.id, [a.seq, b.seq] AS seqs, a.ts AS first_ts, b.ts AS last_ts FROM r a JOIN r b
  ON a.id = b.id AND (b.ts > a.ts OR (b.ts = a.ts AND b.seq > a.seq)) AND b.ts - a.ts < 3
WHERE a.vc <= 30 AND b.vc >= 60"""
CEP_COMBINATIONS_SQL = _R + """
SELECT a.id, [a.seq, b.seq] AS seqs, a.ts AS first_ts, b.ts AS last_ts FROM r a JOIN r b
  ON a.id = b.id AND (b.ts > a.ts OR (b.ts = a.ts AND b.seq > a.seq)) AND b.ts - a.ts < 3
WHERE a.vc <= 30 AND b.vc <= 30"""
_A = """
WITH a AS (SELECT DISTINCT ON (seq) id, ts, vc, seq FROM sensor_readings WHERE vc <= 30),
n AS (SELECT *, LEAD(seq, 1) OVER w AS s1, LEAD(seq, 2) OVER w AS s2, LEAD(seq, 3) OVER w AS s3,
             LEAD(ts, 1) OVER w AS t1, LEAD(ts, 2) OVER w AS t2, LEAD(ts, 3) OVER w AS t3
      FROM a WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
"""
CEP_TIMES_SQL = _A + "SELECT id, [seq, s1] AS seqs, ts AS first_ts, t1 AS last_ts FROM n WHERE s1 IS NOT NULL"
CEP_TIMES_RANGE_SQL = _A + """
SELECT id, [seq, s1] AS seqs, ts AS first_ts, t1 AS last_ts FROM n WHERE s1 IS NOT NULL
UNION ALL SELECT id, [seq, s1, s2], ts, t2 FROM n WHERE s2 IS NOT NULL
UNION ALL SELECT id, [seq, s1, s2, s3], ts, t3 FROM n WHERE s3 IS NOT NULL"""
CEP_ONE_OR_MORE_SQL = """
WITH a AS (SELECT DISTINCT ON (seq) id, ts, vc, seq FROM sensor_readings WHERE vc <= 30),
p AS (SELECT x.id, x.seq AS s0, x.ts AS t0, e.seq AS se, e.ts AS te FROM a x JOIN a e
        ON x.id = e.id AND (e.ts > x.ts OR (e.ts = x.ts AND e.seq > x.seq)) AND e.ts - x.ts < 3)
SELECT p.id, list(m.seq ORDER BY m.ts, m.seq) AS seqs, p.t0 AS first_ts, p.te AS last_ts
FROM p JOIN a m ON m.id = p.id AND (m.ts, m.seq) >= (p.t0, p.s0) AND (m.ts, m.seq) <= (p.te, p.se)
GROUP BY p.id, p.s0, p.t0, p.se, p.te"""
CEP_OPTIONAL_SQL = _R + """
, a AS (SELECT *, LAG(seq) OVER w AS p_seq, LAG(ts) OVER w AS p_ts FROM o WHERE vc <= 30 WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, [seq] AS seqs, ts AS first_ts, ts AS last_ts FROM r WHERE vc >= 60
UNION ALL SELECT id, [p_seq, seq, n_seq], p_ts, n_ts FROM a WHERE p_seq IS NOT NULL AND n_vc >= 60"""
CEP_GROUP_SQL = _R + """
, p AS (SELECT id, seq, ts, n_seq, n_ts FROM o WHERE vc <= 30 AND n_vc >= 60),
q AS (SELECT *, LEAD(seq) OVER w AS seq2, LEAD(n_seq) OVER w AS nseq2, LEAD(n_ts) OVER w AS nts2 FROM p
      WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, [seq, n_seq, seq2, nseq2] AS seqs, ts AS first_ts, nts2 AS last_ts FROM q WHERE seq2 IS NOT NULL"""
CEP_GREEDY_SQL = _R + """
, a AS (SELECT *, LAG(seq, 1) OVER w AS p1, LAG(seq, 2) OVER w AS p2, LAG(ts, 1) OVER w AS q1, LAG(ts, 2) OVER w AS q2
        FROM o WHERE vc <= 30 WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, [seq, n_seq] AS seqs, ts AS first_ts, n_ts AS last_ts FROM a WHERE n_vc BETWEEN 31 AND 35
UNION ALL SELECT id, [p1, seq, n_seq], q1, n_ts FROM a WHERE n_vc BETWEEN 31 AND 35 AND p1 IS NOT NULL
UNION ALL SELECT id, [p2, p1, seq, n_seq], q2, n_ts FROM a WHERE n_vc BETWEEN 25 AND 35 AND p2 IS NOT NULL"""
CEP_UNTIL_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) id, ts, vc, seq FROM sensor_readings),
g AS (SELECT *, COUNT(*) FILTER (WHERE vc > 50) OVER (PARTITION BY id ORDER BY ts, seq) AS seg FROM r),
a AS (SELECT * FROM g WHERE vc <= 30),
p AS (SELECT x.id, x.seq AS s0, x.ts AS t0, e.seq AS se, e.ts AS te FROM a x JOIN a e
        ON x.id = e.id AND x.seg = e.seg AND (e.ts, e.seq) >= (x.ts, x.seq) AND e.ts - x.ts < 3)
SELECT p.id, list(m.seq ORDER BY m.ts, m.seq) AS seqs, p.t0 AS first_ts, p.te AS last_ts
FROM p JOIN a m ON m.id = p.id AND (m.ts, m.seq) >= (p.t0, p.s0) AND (m.ts, m.seq) <= (p.te, p.se)
GROUP BY p.id, p.s0, p.t0, p.se, p.te"""
