"""Remove long substrings that occur more than once in the corpus, to the byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.common import broadcast_if_small, content_key, replacing, staged

LENGTH = 200
#: Windows are first told apart by substrings of this share of their length.
FIRST = 4
#: Window starts that are worked on at once; bounds the memory that a long text takes.
BLOCK = 1 << 18
#: Runs with one seed that a task compares window by window; more are dealt out by the windows' names.
GROUP = 20_000
BASE = 0x9E3779B97F4A7C15
KEY = "key struct<a:bigint,b:bigint>"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    factors = np.full((2, 2 * BLOCK + 1), 1, np.uint64)
    factors[0, 1:], factors[1, 1:] = BASE, pow(BASE, -1, 2**64)
    up, down = np.cumprod(factors, axis=1, dtype=np.uint64)
    return up, down


class Hashes:
    """Names of any substrings of a piece of text: equal bytes, equal 64-bit names."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def names(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        name = (self.sums[ends] - self.sums[starts]) * self.down[: len(self.sums)][starts]
        name ^= name >> np.uint64(32)
        name *= np.uint64(0xD6E8FEB86659FD93)
        return name ^ (name >> np.uint64(32))


def pieces(data: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping pieces of a text that together hold each window once, with the offset of each."""
    whole = np.frombuffer(data, np.uint8)
    for start in range(0, len(whole) - length + 1, BLOCK):
        yield start, whole[start : start + BLOCK + length - 1]


def runs(piece: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Split the windows of a piece into runs that share a seed: ``(seed name, run name, first window, windows)``.

    The seed of a window is the substring of a quarter of its length with the smallest name in it, so equal windows have
    equal seeds at equal places, wherever they occur.  The run's name covers all the text of its windows.
    """
    first = length // FIRST
    width = length - first + 1
    hashes = Hashes(piece)
    seeds = hashes.names(slice(0, len(piece) - first + 1), slice(first, len(piece) + 1))
    place = np.arange(len(seeds), dtype=np.uint64)
    ranked = (seeds & ~np.uint64(0xFFFFFF)) | place
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    windows = len(piece) - length + 1
    least = (np.minimum(after[:windows], before[width - 1 : width - 1 + windows]) & np.uint64(0xFFFFFF)).astype(np.int64)
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    counts = np.diff(np.concatenate((starts, [windows])))
    return seeds[least[starts]], hashes.names(starts, starts + counts - 1 + length), starts, counts


def _runs_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, owners = [], []
        for row, text in enumerate(batch["text"]):
            for offset, piece in pieces((text.as_py() or "").encode("utf-8", "surrogatepass"), length):
                seed, name, start, count = runs(piece, length)
                found.append(np.stack([seed.view(np.int64), name.view(np.int64), start + offset, count]))
                owners.append(np.full(len(seed), row))
        if found:
            columns = [pa.array(c) for c in np.concatenate(found, axis=1)]
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(np.concatenate(owners))), *columns], names=["key", "seed", "run", "start", "n"])


def _windows_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Name every window of the runs listed for a text, in as many parts as the run's seed needs."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            data = np.frombuffer(row["text"].encode("utf-8", "surrogatepass"), np.uint8)
            for run in row["todo"]:
                starts = np.arange(run["n"])
                names = Hashes(data[run["start"] : run["start"] + run["n"] + length - 1]).names(starts, starts + length)
                part = names % np.uint64(run["parts"])
                for p in np.unique(part) if run["parts"] > 1 else [0]:
                    mine = part == p
                    out.append((run["seed"], int(p), row["key"] if run["single"] else None, run["start"], starts[mine].astype(np.int32).tobytes(), names[mine].tobytes()))
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(("seed", "part", "key", "start", "places", "names"), x)) for x in out], _WINDOWS)


_HALVES = pa.struct([("a", pa.int64()), ("b", pa.int64())])
_WINDOWS = pa.schema([("seed", pa.int64()), ("part", pa.int64()), ("key", _HALVES), ("start", pa.int64()), ("places", pa.binary()), ("names", pa.binary())])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In rows sorted by seed and part, find the windows whose name another run has too."""
    schema = pa.schema([("key", _HALVES), ("start", pa.int64()), ("n", pa.int64())])
    rows = (row for batch in batches for row in batch.to_pylist())
    found: list[dict] = []
    for _, group in groupby(rows, key=lambda row: (row["seed"], row["part"])):
        members = list(group)
        names = [np.frombuffer(row["names"], np.uint64) for row in members]
        distinct, counts = np.unique(np.concatenate(names), return_counts=True)
        again = distinct[counts > 1]
        for row, own in zip(members, names):
            if row["key"] is not None and len(again):
                places = np.frombuffer(row["places"], np.int32)[np.isin(own, again)]
                for near in np.split(places, np.flatnonzero(np.diff(places) != 1) + 1) if len(places) else []:
                    found.append({"key": row["key"], "start": row["start"] + int(near[0]), "n": len(near)})
        if len(found) > 10_000:
            yield pa.RecordBatch.from_pylist(found, schema)
            found = []
    yield pa.RecordBatch.from_pylist(found, schema)


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where substrings of ``length`` bytes start that also start anywhere else: ``(key, start, n)``, n neighbouring starts.

    Runs whose seed is unique are done.  If all runs with a seed are equal, or one run occurs twice, all its windows repeat.
    Only the other runs, at the edges of repeated passages, name each window and compare those of one run for each different text.
    """
    texts = docs.select(content_key(F.col("text")).alias("key"), "text")
    all_runs = texts.mapInArrow(lambda batches: _runs_of(batches, length), f"{KEY}, seed bigint, run bigint, start bigint, n bigint")
    seeds = all_runs.groupBy("seed").agg(F.count("*").alias("uses"), F.min("run").alias("low"), F.max("run").alias("high")).where("uses > 1")
    # Staged first, the seeds are an ordinary side of the join, in which Spark can split a frequent one.
    seeds = staged(seeds.select("seed", (F.col("low") != F.col("high")).alias("mixed")), "shared-seeds")
    shared = staged(all_runs.join(seeds, "seed"), "runs")

    mixed = shared.where("mixed")
    names = staged(mixed.groupBy("seed", "run").agg(F.count("*").alias("uses"), F.min(F.struct("key", "start", "n")).alias("one")), "run-names")
    parts = names.groupBy("seed").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    todo = F.struct("seed", "one.start", "one.n", (F.col("uses") == 1).alias("single"), "parts")
    undecided = names.join(parts, "seed").groupBy("one.key").agg(F.collect_list(todo).alias("todo"))
    undecided = broadcast_if_small(staged(undecided, "undecided"), 2_000_000, "todo")
    once = texts.join(undecided, "key").dropDuplicates(["key"])
    windows = once.select("key", "text", "todo").mapInArrow(lambda batches: _windows_of(batches, length), f"seed bigint, part bigint, {KEY}, start bigint, places binary, names binary")
    edges = windows.repartition("seed", "part").sortWithinPartitions("seed", "part").mapInArrow(_repeated, f"{KEY}, start bigint, n bigint")

    twice = mixed.join(broadcast_if_small(names.where("uses > 1").select("seed", "run")), ["seed", "run"])
    columns = ["key", "start", "n"]
    return shared.where("NOT mixed").select(columns).unionByName(twice.select(columns)).unionByName(edges)


def drop_repeated_substrings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte inside a substring of ``length`` bytes that also starts anywhere else in the corpus.

    Matches never cross documents, may overlap, lie in one document, and are judged on the text as given.
    Adds ``kept``, the remaining bytes (a cut can fall inside a character), and ``removed``, the spans taken out as ``start`` and
    ``end`` bytes of the UTF-8 text.  Null texts count as empty.  Repeated rows are copies of each other and go
    wholly if they are long enough.  Other columns stay; those named ``kept`` or ``removed`` are replaced.
    """
    windows = repeated_windows(docs, length).distinct()
    found = windows.groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("found")).select(F.col("key").alias("of"), "found")
    packed = docs.select(F.struct("*").alias("row"), content_key(F.col("text")).alias("key"))
    joined = packed.join(found, F.col("key") == F.col("of"), "left")
    kind = T.StructType().add("kept", T.BinaryType()).add("removed", T.ArrayType(T.StructType().add("start", T.LongType()).add("end", T.LongType())))
    cut = F.arrow_udf(lambda texts, found: _cut(texts, found, length), kind)
    done = joined.select("row", cut(F.col("row")["text"], F.col("found")).alias("cut"))
    return replacing(done, "row", kept=F.col("cut")["kept"], removed=F.col("cut")["removed"])


def _cut(texts: pa.Array, found: pa.Array, length: int) -> pa.Array:
    kept, removed = [], []
    for text, windows in zip(texts, found.to_pylist()):
        data = (text.as_py() or "").encode("utf-8", "surrogatepass")
        spans: list[dict] = []
        for start, end in sorted((w["start"], w["start"] + w["n"] - 1 + length) for w in windows or ()):
            if spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], end)
            else:
                spans.append({"start": start, "end": end})
        edges = [0, *(edge for span in spans for edge in (span["start"], span["end"])), len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append(spans)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, SPANS)], ["kept", "removed"])


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without substrings of 200 bytes that occur again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    done = drop_repeated_substrings(docs)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    kept = F.octet_length("kept")
    return done.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - kept).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
