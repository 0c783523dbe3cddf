"""Near duplicates by SimHash, found with a covering family of bit masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.common import broadcast_if_small, content_key
from tidewater.llm.components import connected_components

SHINGLE = 4
RADIUS = 4
#: Fingerprints that one comparison group takes from each of two blocks of a bucket.
BLOCK = 4_096


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set if more than half of their hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII whitespace count
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1 :] if len(words) > shingle else ends[-1:]
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(line[a:b], 42) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(last))
    ones = sum(np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


@F.arrow_udf(T.LongType())
def simhash(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([fingerprint(text.as_py()) for text in texts], np.uint64).view(np.int64))


def covering_masks(radius: int = RADIUS) -> list[int]:
    """2^(radius+1) - 1 masks of 64 bits, at least one of which misses any ``radius`` given bits.

    Every bit gets a nonzero vector of radius + 1 binary digits, every mask another; a mask has the bits
    whose vectors have an odd product with its own.  Up to ``radius`` vectors never span the
    whole space, so some mask's vector is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << bit for bit in range(64) if (vectors[bit % len(vectors)] & mask).bit_count() % 2) for mask in vectors]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Link distinct ``fingerprint`` values at most ``radius`` bits apart: ``(a, b)``.

    Two such values agree on all bits of at least one mask and meet in its bucket.  The links of a bucket join
    whatever is connected in it without listing all pairs.  A bucket beyond one block
    is dealt out as pairs of blocks, so that no task gets it whole.
    """
    masks = [m - 2**64 if m >= 2**63 else m for m in covering_masks(radius)]
    tables = F.explode(F.transform(F.array(*map(F.lit, masks)), lambda m, i: F.struct(i.alias("table"), F.col("fingerprint").bitwiseAND(m).alias("bucket"))))
    placed = prints.select("fingerprint", tables.alias("at")).select("at.table", "at.bucket", "fingerprint")
    shared = placed.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = placed.join(shared, ["table", "bucket"]).select("table", "bucket", "fingerprint", blocks.alias("blocks"), F.pmod(F.xxhash64("fingerprint"), blocks).cast("int").alias("own"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = members.select("*", other.alias("other")).select("table", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint")
    group = ["table", "bucket", "i", "j"]
    grouped = paired.repartition(*group).sortWithinPartitions(*group)
    return grouped.mapInArrow(lambda batches: _linked(batches, radius), "a long, b long").distinct()


def _linked(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Go through sorted comparison groups; the last group of a batch waits for the next one."""
    rest = None
    for batch in batches:
        rows = np.column_stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])
        rows = rows if rest is None else np.concatenate((rest, rows))
        cuts = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
        last = cuts[-1] if len(cuts) else 0
        yield _links(np.split(rows[:last, 4], cuts[:-1]) if last else [], radius)
        rest = rows[last:]
    if rest is not None:
        yield _links([rest[:, 4]], radius)


def _links(groups: list[np.ndarray], radius: int) -> pa.RecordBatch:
    found: list[tuple[int, int]] = []
    for group in groups:
        left = group
        while len(left) > 1:
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                one = reached.pop()
                near = np.bitwise_count((left ^ one).view(np.uint64)) <= radius
                if near.any():
                    found += [(int(one), int(x)) for x in left[near]]
                    reached += list(left[near])
                    left = left[~near]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def near_duplicates(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked: ``(doc_id, key, fingerprint, component, component_id)``, a row for each document.

    ``component_id`` is the smallest doc_id that can be reached over links and ``component`` the group's smallest
    fingerprint; ``key`` is the text's content key.  Null and
    empty texts share fingerprint 0 and are linked like any other.  Equal fingerprints are one node, however many documents
    have them.  Null ids never name a component that has others; repeated rows stay repeated.
    """
    marked = docs.select("doc_id", content_key(F.col("text")).alias("key"), simhash("text").alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    joined = connected_components(near_links(prints.select("fingerprint"), radius))
    grouped = prints.join(joined, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "key", "fingerprint", "component", "component_id")


def ranked_members(groups: DataFrame) -> DataFrame:
    """Each document of the groups once, with its number of rows ``n`` and whether it is the ``first`` of its component.

    The first ones are found before the join, which can thus split a large group over many tasks.
    """
    rows = groups.groupBy("component", "doc_id", "key").agg(F.count("*").alias("n")).checkpoint()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    least = rows.groupBy("component").agg(F.min(order).alias("least")).checkpoint()
    return rows.join(least, "component").select("doc_id", "key", "n", (order == F.col("least")).alias("first")).checkpoint()


def keep_one_of_each(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest doc_id, with the input's columns.

    Ids and content keys of the others decide what goes, so texts move only if those are too many to
    broadcast.  Of repeated rows one stays; a document without an id stays only if its group has none with one.
    """
    ranked = ranked_members(near_duplicates(docs, radius))
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), content_key(F.col("text")).alias("content"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("content") == F.col("key"))
    repeated = broadcast_if_small(ranked.where("first AND n > 1"))
    kept = packed.join(broadcast_if_small(ranked.where("NOT first OR n > 1")), same, "left_anti")
    return kept.unionByName(packed.join(repeated, same, "left_semi").dropDuplicates(["id", "content"])).select("row.*")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return near_duplicates(docs).select("doc_id", digits.alias("fingerprint"), "component_id")
