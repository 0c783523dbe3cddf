"""Exact duplicates, white space aside, found without gathering a large group anywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import broadcast_if_small, replacing

#: Groups are merged within so many salts before they are merged as a whole.
SALTS = 32
ASCII_SPACE = "\t\n\x0b\f\r "


def without_space(text: str = "text") -> Column:
    """The text without ASCII white space; a null text is an empty one."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_SPACE, "")


def mark_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to each document.

    Texts are equal if they are so without ASCII white space.  Of equal ones the longest original text stays, then the smallest
    doc_id; ``keep_id`` is that document's id.  ``text_sha256`` is the digest of the text without white space.

    A narrow count of digests first tells which texts have company; only these are compared.  Each task combines its own
    copies, the rest merge within salts and then as a whole, and each step groups by the full
    text beside its digest.  So no task receives more than one row of a group for each salt or task.  If
    different texts ever shared a digest, the job would stop.

    Null texts equal empty ones.  Null ids come last, and a group without any id has a null keep_id.  Rows that
    repeat the kept one's id and length are all marked as kept; :func:`drop_duplicates` leaves one of them.
    An empty table gives an empty result; input columns with the names of added ones are replaced.
    """
    order = F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    content = without_space()
    rows = docs.select(F.struct("*").alias("row"), order.alias("order"), content.alias("content"), F.sha2(content, 256).alias("digest"))

    repeated = rows.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest").checkpoint()
    company = rows.select("digest", "content", "order", F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt")).join(broadcast_if_small(repeated), "digest")
    salted = company.groupBy("salt", "digest", "content").agg(F.min("order").alias("first"), F.count("*").alias("n"))
    whole = salted.groupBy("digest", "content").agg(F.min("first").alias("first"), F.sum("n").alias("n")).select("digest", "first", "n").checkpoint()
    clash = F.when(F.count("*") > 1, F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long"))
    groups = whole.groupBy("digest").agg(F.min("first").alias("first"), F.coalesce(clash, F.max("n")).alias("n")).checkpoint()

    joined = rows.select("row", "order", "digest").join(broadcast_if_small(groups), "digest", "left")
    first = F.coalesce("first", "order")
    return replacing(joined, "row", keep_id=first["doc_id"], group_size=F.coalesce("n", F.lit(1)), kept=F.col("order") == first, text_sha256=F.col("digest"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with the input's columns."""
    marked = mark_duplicates(docs.select(F.struct("*").alias("_row"), "doc_id", "text")).where("kept")
    again = marked.where("group_size > 1").dropDuplicates(["text_sha256"])
    return marked.where("group_size = 1").unionByName(again).select("_row.*")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return mark_duplicates(docs).drop("text")
