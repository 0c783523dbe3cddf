"""Exact duplicates against a plain Python version, on texts made up for the test."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.llm import exact

DOCS = "doc_id long, text string, kept string"


def made_up_rows():
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab \n é") for _ in range(rng.randint(0, 7))) for _ in range(300)]
    hot = ["the same text", "the  same\ttext", "thesametext"]
    rows = [(i, text) for i, text in enumerate(texts + [rng.choice(hot) for _ in range(150)] + [None, "", "\r\x0b"])]
    rows += [(None, "the same text"), (None, "only without an id"), (None, "only without an id"), (3, texts[3])]
    rng.shuffle(rows)
    return rows


def test_groups_equal_plain_version(spark):
    rows = made_up_rows()
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    groups = defaultdict(list)
    for i, text in rows:
        groups[plain(text)].append((-len(text or ""), i is None, i or 0))
    expected = Counter()
    for i, text in rows:
        first = min(groups[plain(text)])
        kept = first == (-len(text or ""), i is None, i or 0)
        expected[i, None if first[1] else first[2], len(groups[plain(text)]), kept, hashlib.sha256(plain(text).encode()).hexdigest()] += 1

    docs = spark.createDataFrame([(i, text, "old") for i, text in rows], DOCS).repartition(7)
    marked = exact.mark_duplicates(docs)
    assert Counter(tuple(row) for row in marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()) == expected
    left = exact.drop_duplicates(docs).collect()
    assert sorted(plain(row["text"]) for row in left) == sorted(groups) and {row["kept"] for row in left} == {"old"}


def test_empty_table(spark):
    assert exact.mark_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_different_texts_with_one_digest_stop_the_job(spark, monkeypatch):
    monkeypatch.setattr(exact.F, "sha2", lambda text, bits: F.lit("same"))
    with pytest.raises(Exception, match="share a SHA-256 digest"):
        exact.mark_duplicates(spark.createDataFrame([(1, "a", ""), (2, "b", "")], DOCS)).collect()
