"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, broadcast_if_small, replacing

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2.0
DRAWS = 16


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Share ``budget`` times the whole size among the sources: ``(source, source_size, target)``.

    Sources in code-point order, null last, take the weights in turn.  No target exceeds ``max_repeats``
    times its source; the excess goes to the others by weight.  Sorted by the level at which each
    source is full, the common level follows from prefix sums over one row per source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    everywhere = Window.partitionBy()
    full = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(max_repeats)).withColumn("full_at", F.col("cap") / F.col("weight"))
    from_here = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) * F.lit(budget) - F.sum("cap").over(everywhere) + F.sum("cap").over(from_here)
    levels = full.withColumn("level", left / F.sum("weight").over(from_here))
    # Of sources that are full at the same level, the first sees all of them and has the greatest level.
    level = -F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", (-F.col("level")).alias("below")))).over(everywhere)["below"]
    return levels.select("source", "source_size", F.least("cap", F.col("weight") * F.coalesce(level, F.lit(float("inf")))).alias("target"))


def plan_copies(docs: DataFrame, seed: int = 0, draws: int = DRAWS, **shares) -> DataFrame:
    """Add to each document how often the mix takes it: ``size``, ``source_size``, ``target``, ``copies``.

    A source's rate is its target over its size.  Every document is taken floor(rate) times, and once
    more if its hash falls below the rate's fraction.  ``draws`` hash seeds are tried for each source and the
    one whose words come nearest to the target is used; reruns choose the same one.

    Null texts have no words; a source without words is not taken.  Null sources form a source of their own.
    Rows equal in doc_id and text are taken alike.  Input columns with the names of added ones are replaced.
    """
    chance = F.xxhash64(F.lit(seed), "doc_id", "text")
    words = docs.select("source", word_count().alias("size"), chance.alias("chance")).checkpoint()
    targets = source_targets(words.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
    rates = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)).checkpoint()
    rates = broadcast_if_small(rates)

    part = F.col("rate") - F.floor("rate")
    drawn = words.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).groupBy("of", "source_size", "target", "rate").agg(
        *(F.sum(F.when(_uniform(F.col("chance"), k) < part, F.col("size")).otherwise(0)).alias(f"drawn{k}") for k in range(draws))
    )
    aim = F.col("target") - F.col("source_size") * F.floor("rate")
    misses = F.array(*(F.struct(F.abs(F.col(f"drawn{k}") - aim).alias("miss"), F.lit(k).alias("draw")) for k in range(draws)))
    chosen = drawn.select("of", "source_size", "target", "rate", F.array_min(misses)["draw"].alias("draw")).checkpoint()

    packed = docs.select(F.struct("*").alias("row"), F.col("source"), word_count().alias("size"), chance.alias("chance"))
    joined = packed.join(broadcast_if_small(chosen), F.col("source").eqNullSafe(F.col("of")))
    copies = F.floor("rate") + (_uniform(F.col("chance"), F.col("draw")) < part).cast("long")
    return replacing(joined, "row", size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"), copies=copies)


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as :func:`plan_copies` says, with the input's columns."""
    planned = plan_copies(docs.select(F.struct("*").alias("_row"), "doc_id", "source", "text"), **options).where("copies > 0")
    return planned.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def _uniform(chance: Column, draw: int | Column) -> Column:
    """A number from 0 up to 1 that a document's hash and the draw decide."""
    return F.shiftrightunsigned(F.xxhash64(chance, F.lit(draw) if isinstance(draw, int) else draw), 11) * F.lit(2.0**-53)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with 150% of all words takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return plan_copies(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
