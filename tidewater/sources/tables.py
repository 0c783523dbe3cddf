"""Load the event tables as DataFrames.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Callers pass the columns they need so the scan reads only those (column pruning
reaches the Parquet reader as ``ReadSchema``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def sensor_readings(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Water-level readings ``id, ts, vc, arrival, seq``; whole-row copies share ``seq``."""
    return read_table(spark, data_dir, "sensor_readings", columns)


def behavior_log(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Shop clickstream ``user_id, item_id, category_id, behavior, ts, seq``."""
    return read_table(spark, data_dir, "behavior_log", columns)


def word_lines(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Text lines ``line_id, file_path, line_no, line, arrival``."""
    return read_table(spark, data_dir, "word_lines", columns)


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all text files at or below ``folder`` as column ``line``; large files are read in parts."""
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")
