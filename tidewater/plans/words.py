"""Word counts over text lines (``word_lines``).

Lines split on the single space as a classic string split does: empty tokens
between and before separators are kept, trailing ones dropped; a line of only
spaces gives no token and an empty line one empty token.  Tokens are exact
strings.  Arrival order of tokens is ``(arrival, line_id, pos)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import explode_tokens
from tidewater.operators.scan import Running, running, time_bucket
from tidewater.operators.windows import session_windows, sliding_aggregate
from tidewater.session import job_folder
from tidewater.sources.tables import text_lines, word_lines

BUCKET_SECONDS = 60


def tokens(spark: SparkSession, data_dir: str, keep=("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` and ``word``."""
    lines = word_lines(spark, data_dir, ["line", *keep])
    return explode_tokens(lines, "line", " ", tuple(keep))


def flat_map_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line in, one row per token out."""
    return tokens(spark, data_dir).select("line_id", "pos", "word")


def count_words(tokens_df: DataFrame) -> DataFrame:
    return tokens_df.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct token over all lines."""
    return count_words(tokens(spark, data_dir, ()))


def count_text_files(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Count the words of all text files of a folder and write the counts as a table at the path ``table``."""
    table = table or job_folder(spark, "word_counts")
    count_words(explode_tokens(text_lines(spark, folder), "line")).write.parquet(table)
    return spark.read.parquet(table)


def word_count_running(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """For every token occurrence in arrival order, its word's count so far.

    Frequent words are spread over arrival-time buckets (see ``scan``), so the
    most common word does not end up in one task.
    """
    t = tokens(spark, data_dir, ("line_id", "arrival"))
    out = running(t, ["word"], ["arrival", "line_id", "pos"], time_bucket(F.col("arrival"), bucket_seconds), {"cnt": Running("count", F.lit(1))})
    return out.select("line_id", "pos", "word", "cnt")


def distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word once, at its first occurrence in arrival order."""
    t = tokens(spark, data_dir, ("line_id", "arrival"))
    first = t.groupBy("word").agg(F.min(F.struct("arrival", "line_id", "pos")).alias("f"))
    return first.select("word", F.col("f.line_id").alias("first_line_id"), F.col("f.pos").alias("first_pos"))


def _micros_window_counts(spark, data_dir, size_s: int, slide_s: int) -> DataFrame:
    t = tokens(spark, data_dir, ("arrival",)).withColumn("__us", F.unix_micros("arrival"))
    out = sliding_aggregate(t, ["word"], F.col("__us"), size_s * 1_000_000, slide_s * 1_000_000, {"cnt": ("count", F.lit(1))})
    return out.select(
        F.timestamp_micros("window_start").alias("window_start"), F.timestamp_micros("window_end").alias("window_end"), "word", "cnt"
    )


def tumble_processing(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Word count per ``size`` seconds of wall-clock (arrival) time."""
    return _micros_window_counts(spark, data_dir, size, size)


def slide_processing(spark: SparkSession, data_dir: str, size: int = 6, slide: int = 2) -> DataFrame:
    """Word count over ``size`` seconds of wall-clock time, every ``slide`` seconds."""
    return _micros_window_counts(spark, data_dir, size, slide)


def session_processing(spark: SparkSession, data_dir: str, gap: int = 5, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per word, one count per wall-clock session: occurrences at most ``gap`` seconds apart."""
    t = tokens(spark, data_dir, ("arrival",)).withColumn("__us", F.unix_micros("arrival"))
    out = session_windows(t, ["word"], "__us", gap * 1_000_000, bucket_seconds * 1_000_000, {"cnt": ("count", F.lit(1))})
    return out.select(
        "word", F.timestamp_micros("session_start").alias("session_start"), F.timestamp_micros("session_end").alias("session_end"), "cnt"
    )


_TOK = """
WITH l AS (SELECT line_id, arrival,
             CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks FROM word_lines),
t AS (SELECT line_id, arrival, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word
      FROM l, range(1, len(toks) + 1) r(i))
"""

FLAT_MAP_TOKENS_SQL = _TOK + "SELECT line_id, pos, word FROM t"
WORD_COUNT_BATCH_SQL = _TOK + "SELECT word, COUNT(*) AS cnt FROM t GROUP BY word"
WORD_COUNT_RUNNING_SQL = _TOK + """
SELECT line_id, pos, word, COUNT(*) OVER (PARTITION BY word ORDER BY arrival, line_id, pos ROWS UNBOUNDED PRECEDING) AS cnt FROM t"""
DISTINCT_WORDS_SQL = _TOK + """
SELECT word, line_id AS first_line_id, pos AS first_pos FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY word ORDER BY arrival, line_id, pos) AS rn FROM t) WHERE rn = 1"""
TUMBLE_PROCESSING_SQL = _TOK + """
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end, word, COUNT(*) AS cnt
FROM (SELECT *, epoch_us(arrival) - epoch_us(arrival) % 5000000 AS w FROM t) GROUP BY 1, 2, 3"""
SLIDE_PROCESSING_SQL = _TOK + """
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 6000000) AS window_end, word, COUNT(*) AS cnt
FROM t, range(0, 3) k(i), LATERAL (SELECT (epoch_us(arrival) - epoch_us(arrival) % 2000000) - 2000000 * i AS w)
GROUP BY 1, 2, 3"""
SESSION_PROCESSING_SQL = _TOK + """
, g AS (SELECT *, CASE WHEN epoch_us(arrival) - LAG(epoch_us(arrival)) OVER (PARTITION BY word ORDER BY arrival, line_id, pos) <= 5000000
                        THEN 0 ELSE 1 END AS s FROM t),
n AS (SELECT *, SUM(s) OVER (PARTITION BY word ORDER BY arrival, line_id, pos) AS sid FROM g)
SELECT word, MIN(arrival) AS session_start, MAX(arrival) + INTERVAL 5 SECOND AS session_end, COUNT(*) AS cnt
FROM n GROUP BY word, sid"""
