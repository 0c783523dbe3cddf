"""Draw the documents whose n-grams look most like a target corpus."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import staged
from tidewater.llm.sharding import contiguous_shards

NGRAM = 1
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

#: Bytes of text and n-grams that are worked on at a time; only a single longer text takes more.
BLOCK_BYTES = 4_000_000
BLOCK_GRAMS = 1_000_000
#: Leading bytes of n-grams that are compared for all at once; what is left of longer ones is compared one by one.
LANES = 32

#: What a byte becomes: A-Z in lower case, digits, letters and all bytes of other scripts as they are, the rest a space.
_FOLDED = np.array([b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in bytes(range(256)).lower()], np.uint8)
_SPACE = 0x20


class NgramTable:
    """The distinct n-grams of a block in an open-addressed table.

    An n-gram's XXH64 names its first slot and it moves on while another one holds the slot.  Equal
    hashes are only taken for one n-gram if all bytes are equal.  Each taken slot has the n-gram's bucket and
    count; ``slots`` has the slot of every occurrence.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: int):
        text, hashed = data.tobytes(), xxhash.xxh64_intdigest
        keys = np.fromiter((hashed(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
        size = 1 << (2 * len(starts) + 1).bit_length()
        owner = np.full(size, -1, np.int64)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(len(starts))
        while len(left):
            at = self.slots[left]
            free = owner[at] < 0
            owner[at[free]] = left[free]  # of several that want a slot, one gets it
            settled = _equal(data, text, keys, starts, ends, left, owner[at])
            left = left[~settled]
            self.slots[left] = (self.slots[left] + 1) & (size - 1)
        taken = np.flatnonzero(owner >= 0)
        first = owner[taken]
        self.bucket = np.zeros(size, np.int64)
        self.bucket[taken] = [zlib.crc32(text[a:b]) % buckets for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        self.count = np.bincount(self.slots, minlength=size)


def _equal(data: np.ndarray, text: bytes, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which n-grams of ``some`` equal those beside them in ``others``: first by hash and length, then byte for byte."""
    length = ends[some] - starts[some]
    same = (keys[some] == keys[others]) & (length == ends[others] - starts[others])
    left = np.flatnonzero(same & (some != others))
    for offset in range(LANES):
        differ = data[starts[some[left]] + offset] != data[starts[others[left]] + offset]
        same[left[differ]] = False
        left = left[~differ & (length[left] > offset + 1)]
    for i in left.tolist():
        a, b = starts[some[i]] + LANES, starts[others[i]] + LANES
        same[i] = text[a : ends[some[i]]] == text[b : ends[others[i]]]
    return same


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``BLOCK_BYTES``, each with the place of its first."""
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        encoded = (text.as_py() or "").encode("utf-8", "surrogatepass")
        if block and size + len(encoded) > BLOCK_BYTES:
            yield first, block
            first, block, size = i, [], 0
        block.append(encoded)
        size += len(encoded)
    if block:
        yield first, block


def ngrams(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of texts joined by single spaces, the bounds and text of each run of 1 to ``n`` words in it, and the words of each text."""
    raw = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    folded = _FOLDED[raw]
    ends_of_texts = np.cumsum([len(text) + 1 for text in texts])
    inside = folded != _SPACE
    kept = inside | np.concatenate(([False], inside[:-1]))  # each word and one space after it
    data = folded[kept]
    ends = np.flatnonzero(data == _SPACE)
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(ends)]
    last_bytes = np.flatnonzero(inside & ~np.concatenate((inside[1:], [False])))
    text_of = np.searchsorted(ends_of_texts, last_bytes, side="right")
    words = np.bincount(text_of, minlength=len(texts))
    runs = [(starts, ends, text_of)]
    for longer in range(1, n):
        whole = text_of[longer:] == text_of[:-longer]
        runs.append((starts[:-longer][whole], ends[longer:][whole], text_of[longer:][whole]))
    return data, *(np.concatenate(part) for part in zip(*runs)), words


def _tables(texts: pa.Array, n: int, buckets: int) -> Iterator[tuple[int, np.ndarray, NgramTable | None, np.ndarray]]:
    """For each block its first text, the words of its texts, and n-gram tables with the texts of their occurrences."""
    for first, block in _blocks(texts):
        data, starts, ends, text_of, words = ngrams(block, n)
        yield first, words, None, text_of[:0]
        for i in range(0, len(starts), BLOCK_GRAMS):
            part = slice(i, i + BLOCK_GRAMS)
            yield first, words[:0], NgramTable(data, starts[part], ends[part], buckets), text_of[part]


def bucket_counts(texts: DataFrame, n: int = NGRAM, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, table, _ in _tables(batch.column(0), n, buckets):
                if table:
                    np.add.at(counts, table.bucket, table.count)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target than in the source: 1000 times the log ratio, rounded down."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: object, seed: int) -> int:
    """1000 times a Gumbel variate that the id and the seed decide, rounded down; a null id counts as an empty one."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, n: int = NGRAM, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)``: the mean gain of each document's n-grams, without and with noise."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, gained = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for first, counted, table, text_of in _tables(batch.column("text"), n, len(gains)):
                words[first : first + len(counted)] = counted
                if table:
                    at = first + text_of
                    np.add.at(features, at, 1)
                    np.add.at(gained, at, gains[table.bucket][table.slots])
            weight = gained // np.maximum(features, 1)
            drawn = np.fromiter((noise(i.as_py(), seed) for i in batch.column("doc_id")), np.int64, batch.num_rows)
            columns = [batch.column("doc_id"), *map(pa.array, (words, features, weight, weight + drawn))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, n: int = NGRAM, buckets: int = BUCKETS, least_words: int = LEAST_WORDS, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Score every document against the texts of ``target`` and rank those that are drawn: ``(doc_id, n_features, weight, score, rank)``.

    ``percent`` of the documents with ``least_words`` words or more are drawn, those with the highest scores; equal scores go
    by doc_id.  The noise in the score makes this a draw without replacement in proportion to the importance weights.
    Others have a null rank.  Only bucket counts pass through the driver.  Ranks come from range partitions and
    their sizes, so no task sees all documents.

    Null texts have no words.  Repeated rows are scored alike and ranked one after the other.  Without documents the
    result is empty; without target texts all buckets of the target count as equally likely.
    """
    gains = bucket_gains(bucket_counts(docs, n, buckets), bucket_counts(target, n, buckets))
    all_ = staged(scored(docs, gains, n, seed), "scores")
    able = all_.where(F.col("n_words") >= least_words)
    draws = able.count() * percent // 100
    ranked = contiguous_shards(able.withColumn("behind", -F.col("score")), ["behind", "doc_id"], F.lit(1), 1)
    rank = F.when(F.col("slot") < draws, F.col("slot") + 1).cast("long")
    columns = ["doc_id", "n_features", "weight", "score"]
    others = all_.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, rank.alias("rank")).unionByName(others)


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents by their likeness to the benchmark texts."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return resample(read("documents"), read("benchmark"))
