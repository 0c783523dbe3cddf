"""Remove passages that repeat across the corpus, found by hashing lines and windows of words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.common import broadcast_if_small, content_key, staged
from tidewater.llm.substrings import BLOCK, Hashes, runs

#: Neighbouring repeated words are removed if there are so many of them.
LEAST_WORDS = 50
DOC = "doc_id bigint, key struct<a:bigint,b:bigint>"
UNIT = "start int, words int, seed bigint, name bigint"


def normalised(line: str) -> str:
    """What decides whether two lines are equal: letter case and the amount of white space do not."""
    return " ".join(line.casefold().split())


def _words(line: str) -> list[bytes]:
    return normalised(line).encode("utf-8", "surrogatepass").split()


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _of_batch(batch: pa.RecordBatch, owners: list[np.ndarray], found: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of ``start``, ``words``, ``seed`` and ``name``, each with the document that it lies in."""
    start, words, seed, name = np.concatenate(found, axis=1) if found else np.empty((4, 0), np.int64)
    owner = pa.array(np.concatenate(owners) if owners else [], pa.int32())
    columns = [batch["doc_id"].take(owner), batch["key"].take(owner), pa.array(start.astype(np.int32)), pa.array(words.astype(np.int32)), pa.array(seed), pa.array(name)]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "start", "words", "seed", "name"])


def _units(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """The shorter lines of each text, and its windows of ``least_words`` words in runs that share a seed."""
    for batch in batches:
        owners, found = [], []
        for row, text in enumerate(batch["text"]):
            words, starts, counts, digests = [], [], [], bytearray()
            for line in (text.as_py() or "").split("\n"):
                own = _words(line)
                if 0 < len(own) < least_words:
                    starts.append(len(words))
                    counts.append(len(own))
                    digests += xxhash.xxh3_128_digest(b" ".join(own))
                words += own
            units = [np.stack([np.array(starts, np.int64), np.array(counts, np.int64), *np.frombuffer(bytes(digests), np.int64).reshape(-1, 2).T])]
            hashes = _hashed(words) if len(words) >= least_words else []
            for offset in range(0, len(hashes) - least_words + 1, BLOCK):
                seed, name, start, windows = runs(hashes[offset : offset + BLOCK + least_words - 1], least_words)
                units.append(np.stack([start + offset, windows + least_words - 1, seed.view(np.int64), name.view(np.int64)]))
            found += units
            owners.append(np.full(sum(unit.shape[1] for unit in units), row, np.int32))
        yield _of_batch(batch, owners, found)


def _windows(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """Name every window of the runs listed for a text."""
    for batch in batches:
        owners, found = [], []
        for row, (text, todo) in enumerate(zip(batch["text"], batch["todo"])):
            hashes = _hashed(_words(text.as_py()))
            for run in todo.as_py():
                n = run["words"] - least_words + 1
                names = Hashes(hashes[run["start"] : run["start"] + run["words"]]).names(slice(0, n), slice(least_words, least_words + n))
                found.append(np.stack([np.arange(run["start"], run["start"] + n), np.full(n, least_words), np.full(n, run["seed"]), names.view(np.int64)]))
                owners.append(np.full(n, row, np.int32))
        yield _of_batch(batch, owners, found)


def _place() -> Column:
    """The order in which occurrences count: by document, those without an id last, then by word."""
    return F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "start")


def _later(units: DataFrame, first: DataFrame, least_words: int) -> DataFrame:
    """The words ``start`` to ``end`` of all units but the first of each name, without words that the first one has itself."""
    both = units.join(first, ["seed", "name"]).where(_place() > F.col("first"))
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("key") == F.col("first.key"))
    after = F.col("first.start") + F.least("words", F.lit(least_words))
    return both.select("doc_id", "key", F.when(same, F.greatest("start", after)).otherwise(F.col("start")).alias("start"), (F.col("start") + F.col("words")).alias("end"))


def repeated_words(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Which words lie in a line or in a window of ``least_words`` words that occurs earlier: ``(doc_id, key, start, end)``.

    A window's seed is a part of it that equal windows share, so runs of windows with a unique seed are done.  Of equal runs all
    but the first repeat.  Only where runs with one seed differ, at the edges of repeated passages, is the first of
    each kind compared window by window.
    """
    texts = docs.select("doc_id", content_key(F.col("text")).alias("key"), "text")
    units = texts.mapInArrow(lambda batches: _units(batches, least_words), f"{DOC}, {UNIT}")
    seeds = units.groupBy("seed").agg(F.count("*").alias("uses"), F.min("name").alias("low"), F.max("name").alias("high")).where("uses > 1")
    seeds = staged(seeds.select("seed", (F.col("low") != F.col("high")).alias("mixed")), "shared-seeds")  # a join of plain tables can split a frequent seed
    shared = staged(units.join(seeds, "seed"), "shared-units")
    first = shared.groupBy("seed", "name").agg(F.min(_place()).alias("first"), F.max(_place()).alias("final"), F.max("words").alias("words"), F.max("mixed").alias("mixed"))
    first = staged(first, "first-units")
    equal = _later(shared.drop("mixed"), first.where("first < final").select("seed", "name", "first"), least_words)

    todo = F.collect_list(F.struct("seed", "first.start", "words")).alias("todo")
    edges = first.where(F.col("mixed") & (F.col("words") >= least_words)).groupBy(F.col("first.doc_id").alias("id"), F.col("first.key").alias("content")).agg(todo)
    edges = broadcast_if_small(staged(edges, "edges"), 2_000_000, "todo")
    listed = texts.join(edges, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("content"))).select("doc_id", "key", "text", "todo")
    windows = staged(listed.mapInArrow(lambda batches: _windows(batches, least_words), f"{DOC}, {UNIT}"), "edge-windows")
    named = windows.groupBy("seed", "name").agg(F.min(_place()).alias("first"), F.max(_place()).alias("final")).where("first < final").drop("final")
    return equal.unionByName(_later(windows, staged(named, "named-windows"), least_words))


def _cut(texts: pa.Array, repeated: pa.Array, least_words: int) -> pa.Array:
    """Leave out repeated words where enough of them join up; report them as character spans of the original text."""
    out = []
    for text, spans in zip(texts.to_pylist(), repeated.to_pylist()):
        joined: list[list[int]] = []
        for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
            if joined and start <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], end)
            else:
                joined.append([start, end])
        long = [span for span in joined if span[1] - span[0] >= least_words]
        words = [word.span() for word in re.finditer(r"\S+", text)] if long else []
        kept, removed, at = [], [], 0
        for first, last in long:
            start, end = words[first][0], words[last - 1][1]
            before = text[words[first - 1][1] if first else 0 : start]
            after = text[end : words[last][0]] if last < len(words) else text[end:] + "\n"
            whole = (not first or "\n" in before) and "\n" in after
            if whole:  # the lines go with their white space, blank lines after them and one line break
                start -= len(before) - before.rfind("\n") - 1
                end += after.rfind("\n")
            kept.append(text[at:start])
            removed.append({"start": start, "end": end})
            at = end + whole
        if removed:
            left = "".join(kept) + text[at:]
            text = left.removesuffix("\n") if at > len(text) else left
        out.append({"text": text, "removed": removed})
    return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Keep the first occurrence of every passage in the corpus, by doc_id and place in the text, and remove later ones.

    A passage repeats if it is made of whole lines, or of windows of ``least_words`` words wherever lines break, that occur
    earlier.  Only ``least_words`` or more neighbouring repeated words go, so a greeting or a licence line alone
    stays.  Blank lines inside a passage belong to it.  ``text`` is what is left, and ``removed`` lists the spans taken out, as
    ``start`` and ``end`` characters of the original text.

    Null texts stay null and empty ones empty.  Documents without an id come last in the order.  Rows equal in doc_id
    and text count as one document and are treated alike.  Other columns are kept; one named ``removed`` is replaced.
    """
    spans = F.collect_set(F.struct("start", "end")).alias("repeated")
    repeated = repeated_words(docs, least_words).groupBy("doc_id", "key").agg(spans).select(F.col("doc_id").alias("id"), F.col("key").alias("content"), "repeated")

    spans = "struct<text:string,removed:array<struct<start:bigint,end:bigint>>>"
    cut = F.arrow_udf(lambda texts, marked: _cut(texts, marked, least_words), T.StructType.fromDDL(f"cut {spans}")["cut"].dataType)
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("of"), content_key(F.col("text")).alias("key"))
    joined = packed.join(repeated, F.col("of").eqNullSafe(F.col("id")) & (F.col("key") == F.col("content")), "left")
    done = joined.select("row", cut(F.col("row")["text"], F.col("repeated")).alias("cut"))
    kept = [F.col("row")[c].alias(c) if c != "text" else F.col("cut")["text"].alias("text") for c in docs.columns if c.lower() != "removed"]
    return done.select(*kept, F.col("cut")["removed"].alias("removed"))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and the spans removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
