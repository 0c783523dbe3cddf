"""Importance resampling against a plain Python version, on texts made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import resampling

DOCS = "doc_id long, text string, score string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_texts(n, seed):
    rng = random.Random(seed)
    words = ["Alpha", "beta", "GAMMA7", "été", "ÉTÉ", "x" * 40, "x" * 39 + "y", "数据", "z"]
    texts = [None, "", " \n", "\x7f@[`{", "one", "x" * 3000 + " " + "x" * 3000]
    return texts + ["".join(rng.choice(words) + rng.choice([" ", "-", "\n\t", "."]) for _ in range(rng.randint(1, 60))) for _ in range(n)]


def features(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + k]) for k in range(1, n + 1) for i in range(len(words) - k + 1)], len(words)


def plain_ranks(docs, target, n, buckets, least, percent, seed):
    bucket = lambda gram: zlib.crc32(gram.encode()) % buckets
    s, t = (Counter(bucket(gram) for text in texts for gram in features(text, n)[0]) for texts in ([text for _, text in docs], target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)}
    rows = {}
    for i, text in docs:
        grams, words = features(text, n)
        weight = sum(gain[bucket(gram)] for gram in grams) // len(grams) if grams else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words]
    able = sorted((i for i in rows if rows[i][4] >= least), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row[:4]) for i, row in rows.items()}


@pytest.mark.parametrize("n, block", [(1, 4_000_000), (3, 500)])
def test_draw_equals_plain_version(spark, monkeypatch, n, block):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", block)
    docs, target = list(enumerate(made_up_texts(200, 1))), made_up_texts(20, 2)
    rows = spark.createDataFrame([(i, text, "old") for i, text in docs], DOCS).repartition(3)
    drawn = resampling.resample(rows, spark.createDataFrame([(text,) for text in target], "text string"), n, 50, 10, 30, 9).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in drawn} == plain_ranks(docs, target, n, 50, 10, 30, 9)


def test_equal_hashes_are_told_apart_by_bytes(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda gram: 7)
    texts = [" ".join(["ab", "ac", "ab", "q" * 50, "q" * 49 + "p", "q" * 50, "abc"]).encode()]
    data, starts, ends, text_of, _ = resampling.ngrams(texts, 1)
    table = resampling.NgramTable(data, starts, ends, 1000)
    assert table.slots[0] == table.slots[2] and table.slots[3] == table.slots[5] and len(set(table.slots.tolist())) == 5
    assert sorted(table.count[table.count > 0].tolist()) == [1, 1, 1, 2, 2] and np.array_equal(text_of, np.zeros(7))


def test_repeated_rows_and_empty_tables(spark):
    text = "a b c d e f g h i j k"
    target = spark.createDataFrame([], "text string")
    rows = resampling.resample(spark.createDataFrame([(5, text, None)] * 4 + [(None, text, None)] * 2, DOCS), target, least_words=11, percent=100).collect()
    assert sorted(row["rank"] for row in rows) == [1, 2, 3, 4, 5, 6] and len({row["score"] for row in rows}) == 2
    assert resampling.resample(spark.createDataFrame([], DOCS), target).collect() == []
