"""Turn a raw document table into balanced training shards.

``STAGES`` lists the steps; each gets the documents that the step before it has kept.
``run`` applies them all and stages every result in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import staged
from tidewater.llm.decontamination import drop_contaminated
from tidewater.llm.mixing import mix
from tidewater.llm.quality import keep_good
from tidewater.llm.sharding import contiguous_shards, text_bytes
from tidewater.llm.simhash import keep_one_of_each


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that a quality rule rejects."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source towards its target."""
    return mix(docs)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard and the place in it."""
    return contiguous_shards(docs, ["doc_id"], text_bytes())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
