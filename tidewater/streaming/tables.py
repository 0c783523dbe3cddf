"""Tables that the micro-batches of a stream keep up to date.

A micro-batch can run twice: if it fails half-way, it is repeated after the restart, with the same input and state.
What a batch writes is therefore filed under its number, and a repeated batch finds its own rows there.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fields(schema: str | T.StructType, number: str) -> T.StructType:
    return T.StructType([*(T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields, T.StructField(number, T.LongType())])


def write_batch(rows: DataFrame, path: str) -> None:
    """Write the rows of a micro-batch as folder ``path``, all at once.

    A folder that is already there stays as it is: the batch had written it before it was repeated.  The rows are worked
    out even so, since that also brings the stream's own state up to date.  The store must rename folders in one step, as HDFS does.
    """
    parent, name = path.rsplit("/", 1)
    draft = f"{parent}/.{name}-{uuid.uuid4().hex[:12]}"  # readers skip hidden folders
    rows.write.parquet(draft)
    context = rows.sparkSession.sparkContext
    source, target = (context._jvm.org.apache.hadoop.fs.Path(folder) for folder in (draft, path))
    store = target.getFileSystem(context._jsc.hadoopConfiguration())
    if store.exists(target):
        store.delete(source, True)
    elif not store.rename(source, target):
        raise OSError(f"could not move {draft} to {path}")


class PublishedTable:
    """Results that readers see: each batch adds the rows it changed, and the newest row of a key counts."""

    def __init__(self, path: str, schema: str | T.StructType, keys: Sequence[str]):
        self.path, self.schema, self.keys = path, _fields(schema, "batch_id"), list(keys)

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, f"{self.path}/batch_id={batch_id}")

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every row ever published, with its ``batch_id``."""
        return spark.read.schema(self.schema).option("basePath", self.path).parquet(self.path)

    def latest(self, spark: SparkSession) -> DataFrame:
        rest = [name for name in self.schema.names[:-1] if name not in self.keys]
        newest = self.changes(spark).groupBy(*self.keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("row"))
        return newest.select(*self.keys, "row.*")


class StateTable:
    """State that each batch reads and replaces: version N is the state after batch N.

    Versions that no restart can need are removed if this object wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType):
        self.spark, self.path, self.schema, self.written = spark, path, _fields(schema, "version"), []

    def before(self, batch_id: int) -> DataFrame:
        """The state that batch ``batch_id`` finds."""
        own = T.StructType(self.schema.fields[:-1])
        return self.spark.read.schema(own).parquet(f"{self.path}/version={batch_id - 1}") if batch_id else self.spark.createDataFrame([], own)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, f"{self.path}/version={batch_id}")
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for old in [version for version in self.written if version < batch_id - 1]:
            folder = hadoop(f"{self.path}/version={old}")
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self.written.remove(old)
        self.written.append(batch_id)

    def current(self) -> DataFrame:
        """The newest state that has rows."""
        kept = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(self.path)
        return kept.where(F.col("version") == kept.agg(F.max("version")).first()[0]).drop("version")
