"""Quality rules as a cascade that runs the most useful rule for its cost first."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import SPACE, replacing

WINDOW = 8
SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Rule:
    """A text is rejected if ``rejects``, an expression over the named measures, holds."""

    name: str
    measures: tuple[str, ...]
    rejects: str


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_RULES = (
    Rule("short", ("n_words",), "n_words < 20"),
    Rule("repetitive", ("n_words", "n_repeat_words"), "100 * n_repeat_words > 30 * n_words"),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", ("n_words", "n_symbols"), "10 * n_symbols > n_words"),
    Rule("word length", ("n_words", "word_chars"), "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("repeated lines", ("n_words", "n_dup_lines"), "n_dup_lines > 2 AND 20 * n_dup_lines > n_words"),
)


def measures(docs: DataFrame, names: tuple[str, ...] = MEASURES) -> DataFrame:
    """Add counts of each whole ``text``; a null text has none of anything.

    n_words: words between ASCII whitespace; word_chars: their characters; n_symbols: characters
    of ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words
    inside 8-word windows that the text has twice or more.  Input columns of these names are replaced.
    """
    return replacing(_measured(_split(docs), names), "row", **{name: F.col(name) for name in names})


def _split(docs: DataFrame) -> DataFrame:
    """``(row, text, words)``: the input row, and its text split into words once for all measures."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), SPACE), lambda w: w != "")
    return docs.select(F.struct("*").alias("row"), "text", words.alias("words"))


def _measured(rows: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Add the measures ``names`` to rows that :func:`_split` made."""
    whole, out = F.coalesce("text", F.lit("")), rows
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")),
    }
    if "n_dup_lines" in names:
        out = out.withColumn("lines", F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        counts["n_dup_lines"] = F.size("lines") - F.size(F.array_distinct("lines"))
    if "n_repeat_words" in names:
        out = _repeated_windows(out)
        # A window adds the words that the one before it does not cover.
        step = lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n"))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        counts["n_repeat_words"] = F.aggregate("again", start, step, lambda seen: seen["n"])
    # Exploding the single row of counts keeps filters above it: pushed down, they would repeat the counting.
    counted = F.explode(F.array(F.struct(*(counts[name].cast("long").alias(name) for name in names))))
    return out.select("row", "text", "words", counted.alias("counts")).select("row", "text", "words", "counts.*")


def _repeated_windows(rows: DataFrame) -> DataFrame:
    """Add ``again``: sorted starts of the windows of ``words`` whose hash occurs twice or more.

    Window hashes grow by doubling: two words, then four, then eight.  Most texts repeat no window, which the
    distinct hashes tell; only the others sort theirs and compare neighbours.
    """
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    offset = 1
    while offset < WINDOW:
        hashes, offset = _paired(hashes, offset), 2 * offset
    rows = rows.withColumn("windows", F.slice(hashes, 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    near = lambda all_: F.filter(all_, lambda x, j: x["h"].eqNullSafe(F.get(all_, j - 1)["h"]) | x["h"].eqNullSafe(F.get(all_, j + 1)["h"]))
    again = F.sort_array(F.transform(_with(F.sort_array(placed), near), lambda x: x["i"]))
    unique = F.size(F.array_distinct("windows")) == F.size("windows")
    return rows.withColumn("again", F.when(unique, F.array().cast("array<int>")).otherwise(again)).drop("windows")


def _paired(hashes: Column, offset: int) -> Column:
    """Hash each element together with the one ``offset`` places on."""
    return _with(hashes, lambda all_: F.transform(all_, lambda h, i: F.xxhash64(h, F.get(all_, i + offset))))


def _with(array: Column, use: Callable[[Column], Column]) -> Column:
    """``use(array)``, with the array computed once however often ``use`` looks into it."""
    return F.transform(F.array(array), use)[0]


def rank_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Order the rules by the share of texts they reject for each second they take, on about ``sample_rows`` rows.

    The order decides how much work a cascade saves and never which texts it keeps.
    """
    rows = docs.count()
    sample = _split(docs.select("text").sample(min(1.0, sample_rows / max(rows, 1)), seed=1)).persist()
    sample.count()

    def timed_count(some: DataFrame) -> tuple[int, float]:
        began = time.monotonic()
        return some.count(), time.monotonic() - began

    _, idle = timed_count(sample.where("text < ''"))  # what any job takes
    gains = {}
    for rule in rules:
        rejected, seconds = timed_count(_measured(sample, rule.measures).where(rule.rejects))
        gains[rule] = rejected / max(seconds - idle, 0.001)
    sample.unpersist()
    return sorted(rules, key=gains.__getitem__, reverse=True)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that no rule rejects, with the input's columns.

    Each rule measures only what the rules before it have left.  Null and empty texts go
    if a rule asks for a minimum of words; repeated rows are judged alike.
    """
    left = _split(docs)
    for rule in rank_rules(docs, rules):
        left = _measured(left, rule.measures).where(~F.expr(rule.rejects)).select("row", "text", "words")
    return left.select("row.*")


def first_rejection(ranked: list[Rule]) -> Column:
    """The first of the ranked rules that rejects a measured text, or null; later rules are not evaluated."""
    cascade = F
    for rule in ranked:
        cascade = cascade.when(F.expr(rule.rejects), rule.name)
    return cascade


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and say whether the cascade keeps it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    base = " OR ".join(f"({rule.rejects})" for rule in BASE_RULES)
    judged = measures(docs).withColumn("base_failed", F.expr(base)).withColumn("kept", first_rejection(rank_rules(docs)).isNull())
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")
