"""Find benchmark passages in documents by a set join on the rarest word of each window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import broadcast_if_small, content_key, lower_ascii, replacing

WINDOW = 13
#: Words of windows that are broadcast; windows with more are joined by a shuffle.
BROADCAST_WORDS = 650_000
#: Characters between words once A-Z are lower-cased: ASCII other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(lower_ascii(text), F.lit("")), BETWEEN), lambda w: w != "")


def item_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Each run of ``size`` words of an item, or the whole item if it has fewer: ``(item_id, window)``."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    return items.select("item_id", "words", F.explode(starts).alias("start")).select("item_id", F.slice("words", F.col("start"), size).alias("window")).distinct()


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Group the windows by their rarest word in the corpus: ``(word, windows)`` with the word's place in each.

    A window can only occur where its rarest word does, so one word is all the prefix that exact containment needs.
    """
    vocabulary = windows.select(F.explode("window").alias("word")).distinct().checkpoint()
    seen = docs.select(F.explode(words_of(F.col("text"))).alias("word")).join(broadcast_if_small(vocabulary), "word")
    frequency = seen.groupBy("word").agg(F.count("*").alias("n"))
    placed = windows.select("item_id", "window", F.posexplode("window").alias("place", "word"))
    rarest = placed.join(frequency, "word", "left").groupBy("item_id", "window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rarest"))
    return rarest.where("rarest.n > 0").select("rarest.word", "rarest.place", "item_id", "window")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Where windows of benchmark items occur: ``(key, start, end, item_id)`` for each text, by its content key.

    ``start`` and ``end`` count words from 0.
    """
    probes = rarest_words(docs, item_windows(benchmark, size)).checkpoint()
    texts = docs.select(content_key(F.col("text")).alias("key"), words_of(F.col("text")).alias("words"))
    placed = texts.select("key", "words", F.posexplode("words").alias("at", "word"))
    words = probes.agg(F.sum(F.size("window"))).first()[0] or 0
    return _broadcast_hits(placed, probes) if words <= BROADCAST_WORDS else _shuffled_hits(placed, probes, size)


def _broadcast_hits(placed: DataFrame, probes: DataFrame) -> DataFrame:
    start = F.col("at") - F.col("place")
    inside = (start >= 0) & (start + F.size("window") <= F.size("words"))
    same = F.slice("words", F.when(inside, start + 1).otherwise(1), F.size("window")) == F.col("window")
    found = placed.join(F.broadcast(probes), "word").where(inside & same)
    return found.select("key", start.alias("start"), (start + F.size("window")).alias("end"), "item_id")


def _shuffled_hits(placed: DataFrame, probes: DataFrame, size: int) -> DataFrame:
    """Join by the rare word and a neighbour that its window has too; an occurrence moves only with the words around it.

    The neighbour is the next word, the one before if the rare word ends its window, or none if it is all of it.
    """
    ends, single = F.col("place") == F.size("window") - 1, F.size("window") == 1
    side = F.when(single, 0).when(ends, -1).otherwise(1)
    beside = F.when(~single, F.get("window", F.col("place") + side))
    listed = probes.select("word", side.alias("side"), F.coalesce(beside, F.lit("")).alias("beside"), "place", "window", "item_id")

    rare = broadcast_if_small(probes.select("word").distinct().checkpoint())
    at, before = F.col("at"), F.least("at", F.lit(size - 1))
    around = F.slice("words", at - before + 1, before + size)
    sides = F.array(*(F.struct(F.lit(s).alias("side"), F.coalesce(F.get("words", at + s), F.lit("")).alias("beside")) for s in (-1, 1)), F.struct(F.lit(0).alias("side"), F.lit("").alias("beside")))
    used = F.filter(sides, lambda x: (x["side"] == 0) | (x["beside"] != ""))
    occurring = placed.join(rare, "word").select("key", "word", "at", before.alias("before"), around.alias("around"), F.inline(used))

    first = F.col("before") - F.col("place")
    inside = (first >= 0) & (first + F.size("window") <= F.size("around"))
    same = F.slice("around", F.when(inside, first + 1).otherwise(1), F.size("window")) == F.col("window")
    start = F.col("at") - F.col("place")
    found = occurring.join(listed, ["word", "side", "beside"]).where(inside & same)
    return found.select("key", start.alias("start"), (start + F.size("window")).alias("end"), "item_id")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, share: int = 20) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    ``n_words``; ``n_hit``, the words inside any window found; ``items``, the sorted items found; and
    ``contaminated``: at least one word in ``share`` is hit.  Null and empty texts have no words and no hits, and
    items without words match nothing.  An item without an id counts in ``n_hit`` but has no place in ``items``.  Repeated rows are judged alike; input columns with the names of added ones are replaced.
    """
    span = F.struct("start", "end")
    found = benchmark_hits(docs, benchmark, size).groupBy("key").agg(F.sort_array(F.collect_set(span)).alias("spans"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    grow = lambda seen, x: F.struct(F.greatest(seen["end"], x["end"]).alias("end"), (seen["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], seen["end"]))).alias("n"))
    n_hit = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), grow, lambda seen: seen["n"])
    hits = found.select(F.col("key").alias("of"), n_hit.cast("long").alias("n_hit"), "items").checkpoint()

    text = F.coalesce("text", F.lit(""))
    word = F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = docs.select(F.struct("*").alias("row"), content_key(F.col("text")).alias("key"), F.regexp_count(text, word).cast("long").alias("n_words"))
    joined = counted.join(broadcast_if_small(hits, elements="items"), F.col("key") == F.col("of"), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return replacing(
        joined,
        "row",
        n_words=F.col("n_words"),
        n_hit=n_hit,
        items=F.coalesce("items", F.array().cast("array<string>")),
        contaminated=(n_hit > 0) & (share * n_hit >= F.col("n_words")),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with the input's columns."""
    packed = docs.select(F.struct("*").alias("_row"), "text")
    return contamination(packed, benchmark).where("NOT contaminated").select("_row.*")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every document with every benchmark item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")
