"""The jobs over whole tables, on small tables made up for the test."""

import hashlib
import re
import zlib

import pytest

from tests.llm.test_operators import made_up_texts
from tidewater.llm import decontamination, exact, lines, mixing, quality, resampling, sharding, simhash, substrings, url_filter, warc


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = made_up_texts(60)
    passage = " ".join(f"benchmark{i}" for i in range(20))
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate([*texts, passage, f"{passage} and more", None])]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q2", passage), ("q10", passage), ("q3", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, f"http://x{i}.net/es/", html) for i, html in enumerate(["<p>" + "a" * 200, "<p>" + "a" * 200, None, ""])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


JOBS = [
    sharding.shard_documents, mixing.mix_documents, quality.judge_documents, substrings.deduplicate_documents, decontamination.find_contamination,
    simhash.group_documents, lines.clean_documents, resampling.resample_documents, exact.deduplicate_documents,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_each_document_has_one_row(spark, folder, job):
    assert sorted(row["doc_id"] for row in job(spark, folder).collect()) == list(range(63))


def test_digests_are_those_of_the_texts(spark, folder):
    texts = {row["doc_id"]: row["text"] or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    shards = sharding.shard_documents(spark, folder).collect()
    assert {row["doc_id"]: row["text_crc32"] for row in shards} == {i: zlib.crc32(text.encode()) for i, text in texts.items()}
    same = exact.deduplicate_documents(spark, folder).collect()
    assert {row["doc_id"]: row["text_sha256"] for row in same} == {i: digest(re.sub(r"[\x20\x09-\x0D]", "", text)) for i, text in texts.items()}
    cut = substrings.deduplicate_documents(spark, folder).collect()
    assert all(row["kept_sha256"] == digest(texts[row["doc_id"]]) for row in cut if not row["n_removed"])
    found = {row["doc_id"]: row for row in decontamination.find_contamination(spark, folder).collect()}
    assert [(found[i]["n_hit"], found[i]["n_items"], found[i]["items_sha256"]) for i in (60, 61, 62)] == [(20, 2, digest("q10,q2")), (20, 2, digest("q10,q2")), (0, 0, digest(""))]


def test_page_jobs(spark, folder):
    archived = {row["page_id"]: row for row in warc.archive_pages(spark, folder).collect()}
    assert [(archived[i]["record_type"], archived[i]["refers_to"], archived[i]["payload_bytes"]) for i in range(4)] == [("response", None, 203), ("revisit", 0, 203), ("response", None, 0), ("response", None, 0)]
    assert {row["verdict"] for row in url_filter.judge_pages(spark, folder).collect()} == {"block"}
