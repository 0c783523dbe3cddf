"""Contiguous shards of equal bytes, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import replacing, staged

N_SHARDS = 16


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text and one for its separator; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def contiguous_shards(rows: DataFrame, order_by: list[str], size: Column, n_shards: int = N_SHARDS) -> DataFrame:
    """Cut the rows, in the given order, into ``n_shards`` neighbouring runs of nearly equal total size.

    Adds ``shard`` (0 to n_shards - 1) and ``slot`` (the row's place in its shard, from 0, without gaps).
    The rows are range-partitioned once and staged with their places; one total per partition then turns
    sums inside it into global offsets, for which only sizes move.  A row belongs to the shard
    in which its middle byte falls, so a shard misses its target by one row at most.

    Rows with equal or null order columns keep the order in which they were read and may part at
    a cut, so a key with very many rows is no obstacle.  A row larger than a shard leaves
    the shards it covers empty.  An empty table gives an empty result.  Input columns named
    ``shard`` or ``slot`` are replaced.
    """
    placed = rows.select(F.struct("*").alias("row"), size.cast("long").alias("size"), F.struct(*order_by, F.monotonically_increasing_id()).alias("place"))
    ordered = placed.repartitionByRange("place").sortWithinPartitions("place")
    # Of the new ids, the upper bits number the sorted partition and the lower ones the row in it.
    numbered = ordered.select("row", "size", F.monotonically_increasing_id().alias("at"))
    parts = staged(numbered, "shards").withColumn("part", F.shiftright("at", 33))

    totals = parts.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    totals = totals.select(
        "part",
        F.expr("sum(bytes) OVER (ORDER BY part) - bytes").alias("first_byte"),
        F.expr("sum(rows) OVER (ORDER BY part) - rows").alias("first_row"),
        F.expr("sum(bytes) OVER ()").alias("all_bytes"),
    ).checkpoint()  # one row for each partition
    sizes = parts.select("part", "at", "size").join(F.broadcast(totals), "part")
    middle = F.col("first_byte") + F.sum("size").over(Window.partitionBy("part").orderBy("at")) - F.col("size") / 2
    shard = F.least(F.floor(middle * n_shards / F.greatest("all_bytes", F.lit(1))), F.lit(n_shards - 1)).cast("int")
    runs = sizes.select("part", "at", "first_row", shard.alias("shard")).groupBy("part", "shard").agg(F.min("at").alias("start"), F.first("first_row").alias("first_row"))
    nth = F.col("first_row") + F.col("start").bitwiseAND(2**33 - 1)
    slots = runs.select("part", F.struct("start", "shard", (nth - F.min(nth).over(Window.partitionBy("shard"))).alias("slot")).alias("run"))
    cuts = slots.groupBy("part").agg(F.collect_list("run").alias("runs")).checkpoint()  # as many runs as partitions and shards together

    own = F.array_max(F.filter("runs", lambda run: run["start"] <= F.col("at")))
    cut = parts.join(F.broadcast(cuts), "part").select("row", "at", own.alias("own"))
    return replacing(cut, "row", shard=F.col("own")["shard"], slot=F.col("own")["slot"] + F.col("at") - F.col("own")["start"])


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 16 shards of equal bytes, in the order of doc_id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    narrow = docs.select("doc_id", text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    shards = contiguous_shards(narrow, ["doc_id"], F.col("size"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
