"""Pieces the corpus operators share: word patterns, content keys, staged tables, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import job_folder

#: A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def content_key(text: Column) -> Column:
    """128 bits that stand for a text, so that rows can be matched without moving the text."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: a lost executor never repeats what led to it."""
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000, elements: str | None = None) -> DataFrame:
    """Mark a staged table for broadcast if it is small; a larger one is joined by a shuffle.

    Rows are counted, or the ``elements`` of an array column where rows have no fixed width.
    """
    size = df.count() if elements is None else df.agg(F.sum(F.size(elements))).first()[0] or 0
    return F.broadcast(df) if size <= max_rows else df


def replacing(rows: DataFrame, packed: str, **added: Column) -> DataFrame:
    """Unpack the input row held in the struct ``packed`` and add columns; an input column of the same name gives way."""
    names = {name.lower() for name in added}
    kept = [F.col(packed)[f.name].alias(f.name) for f in rows.schema[packed].dataType.fields if f.name.lower() not in names]
    return rows.select(*kept, *(value.alias(name) for name, value in added.items()))
