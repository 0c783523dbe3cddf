"""Corpus operators against plain Python versions, on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import chat, components, decontamination, lines, mixing, quality, sharding, simhash, substrings, url_filter, warc
from tidewater.session import job_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(n, seed=5):
    """Texts from a small made-up vocabulary, with copies, edits, shared passages and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice(["ra", "to", "É", "é", "lun", "-x", "zzz"]) * rng.randint(1, 3)
    passage = " ".join(word() for _ in range(70))
    texts = [None, "", " \n\t", "one", "Zwei Worte", "\\ <s> a" * 3, "a" * 450, "ab" * 300]
    while len(texts) < n:
        text = "\n".join(" ".join(word() for _ in range(rng.randint(1, 25))) for _ in range(rng.randint(1, 8)))
        kind = rng.random()
        if kind < 0.2 and texts[-1]:
            text = texts[-1]
        elif kind < 0.4 and texts[-1]:
            at = rng.randrange(len(texts[-1]))
            text = texts[-1][:at] + "#" + texts[-1][at + 1 :]
        elif kind < 0.6:
            text = f"{text}\n{passage}\n{word()}"
        texts.append(text)
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(90)


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", [None, "a", "b", "c"][i % 4], None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(rows):
    return {row["doc_id"]: row for row in rows.collect()}


def test_shards_are_contiguous_and_near_equal(docs, texts):
    rows = sharding.contiguous_shards(docs.withColumn("shard", F.lit("old")), ["doc_id"], sharding.text_bytes(), 5).orderBy("doc_id").collect()
    assert [row["doc_id"] for row in rows] == list(range(len(texts)))
    sizes, shards = Counter(), [row["shard"] for row in rows]
    for row in rows:
        assert row["slot"] == sum(1 for other in rows if other["shard"] == row["shard"] and other["doc_id"] < row["doc_id"])
        sizes[row["shard"]] += len((row["text"] or "").encode()) + 1
    assert shards == sorted(shards)
    largest = max(len((text or "").encode()) + 1 for text in texts)
    assert all(abs(sizes[k] - sum(sizes.values()) / 5) <= largest for k in range(5))


def test_equal_keys_are_spread_over_shards(spark):
    rows = spark.createDataFrame([(None, "same")] * 40, "doc_id long, text string")
    counts = sharding.contiguous_shards(rows, ["doc_id"], sharding.text_bytes(), 4).groupBy("shard").count().collect()
    assert sorted(row["count"] for row in counts) == [10] * 4


def shares(sizes, weights=(5, 2, 1), budget=1.5, most=2.0):
    """Share by weight and hand on what is above the limit until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), budget * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def test_mix_follows_targets(docs, texts):
    sizes = Counter()
    for i, text in enumerate(texts):
        sizes[[None, "a", "b", "c"][i % 4]] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    expected = shares(sizes)
    rows = mixing.plan_copies(docs.withColumn("copies", F.lit(-1))).collect()
    taken = Counter()
    for row in rows:
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")) and 0 <= row["copies"] <= 2
        assert row["target"] == pytest.approx(expected[row["source"]]) and row["source_size"] == sizes[row["source"]]
        taken[row["source"]] += row["copies"] * row["size"]
    assert all(taken[s] == pytest.approx(expected[s], rel=0.1) for s in sizes)
    copies = Counter(row["doc_id"] for row in mixing.mix(docs).collect())
    assert copies == +Counter({row["doc_id"]: row["copies"] for row in rows})


def test_sources_that_fill_up_together_share_the_whole_budget(spark):
    for sizes in ({"a": 500, "b": 200}, {"a": 50, "b": 20, "c": 10}, {"a": 100, "b": 100, "c": 100, "d": 100}):
        rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {row["source"]: row["target"] for row in rows} == pytest.approx(shares(sizes))
        assert sum(row["target"] for row in rows) == pytest.approx(1.5 * sum(sizes.values()))


def test_chat_round_trip_with_control_strings(spark):
    # Made-up turns with control strings, odd numbers and missing values.
    said = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>\\", None, "\\\\<", "a\nb<\\|im_sep|>"]
    turns = [(c, t if t < 6 else None, role, said[(c + t) % 5]) for c in range(6) for t, role in enumerate(["system", "user", "assistant", "assistant", None, "user", "assistant"][: c + 2])]
    examples = chat.reply_examples(spark.createDataFrame([*turns, turns[3]], "conv_id long, turn long, role string, text string"))
    read = {row["conv_id"]: row for row in chat.read_back(examples).collect()}
    conversations = defaultdict(list)
    for c, t, role, text in [*turns, turns[3]]:
        conversations[c].append((t is None, t or 0, role or "", text or ""))
    for c, rows in conversations.items():
        rows.sort()
        trained = "".join(text for *_, role, text in rows if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
        assert read[c]["n_turns"] == len(rows) and read[c]["loss_chars"] == len(trained)
        assert read[c]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert read[c]["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()
    assert examples.where("loss_length > 0 OR substring(text, loss_start + 1, 1) = '<'").count() >= 6


def test_components_equal_a_search(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(100 + i, 101 + i) for i in range(40)] + [(200, 200), (None, 3)]
    label = {x: x for a, b in edges if a is not None and a != b for x in (a, b)}
    for _ in label:
        for a, b in edges:
            if a in label and b in label:
                label[a] = label[b] = min(label[a], label[b])
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {row["node"]: row["component"] for row in found.collect()} == label


def test_url_rules_and_aliases(spark):
    # Made-up addresses.
    urls = ["http://a.com/x", "https://Example.COM/en/1", "http://www.example.com/en/1?q", "http://x.net/es/1", "http://y.org/p#top", "http://z.org", "ftp:/none", None, "http://w.org/"]
    link = '<head><link rel="canonical" href="http://x.net/es/1"></head>'
    html = {4: link, 0: link, 5: '<meta http-equiv="refresh" content="0; url=http://y.org/p">', 8: '<link rel=canonical href="/self">'}
    pages = spark.createDataFrame([(i, url, html.get(i)) for i, url in enumerate(urls)], "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    rows = {row["page_id"]: row for row in url_filter.judge_urls(pages, rules, url_filter.page_links(pages)).collect()}
    assert [rows[i]["rule"] for i in range(9)] == ["com/", "example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None, None]
    assert [rows[i]["verdict"] for i in range(9)] == ["allow", "block", "allow", "block", "block", "block", "allow", "allow", "allow"]
    assert (rows[1]["host"], rows[1]["path"], rows[5]["path"], rows[6]["host"], rows[7]["host"]) == ("example.com", "/en/1", "", "", "")


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    full = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(covered)


def test_quality_measures_and_cascade(spark, docs, texts):
    more = ["w x " * 30, "a b c d e f g h i " * 2 + "j k l m", "\n".join(["same line"] * 9), "# " * 50, "x y z " * 3]
    every = docs.unionByName(spark.createDataFrame([(1000 + i, text, None, None, None) for i, text in enumerate(more)], DOCS))
    every = every.withColumn("n_words", F.lit("old"))
    rows = by_id(quality.measures(every))
    for i, text in [*enumerate(texts), *((1000 + i, text) for i, text in enumerate(more))]:
        assert tuple(rows[i][name] for name in quality.MEASURES) == counted(text), text
    kept = quality.measures(every).where(" AND ".join(f"NOT ({rule.rejects})" for rule in quality.RULES))
    assert by_id(quality.keep_good(every)).keys() == by_id(kept).keys()


def test_warc_round_trip(spark):
    # Made-up pages: two with one long payload, short equal ones, a null row and an odd address.
    html = {3: "é" * 80, 1: "é" * 80, 4: "short", 5: "short", 6: None, 7: "x\r\n\r\ny" * 40}
    pages = spark.createDataFrame([(i, None if i == 6 else f"http://a b/ü\n{i}", text) for i, text in html.items()], "page_id long, url string, html string")
    index = warc.write_warc(pages.repartition(2), job_folder(spark, "warc-test"))
    rows = {row["page_id"]: row for row in warc.read_warc(index).collect()}
    for i, text in html.items():
        payload = (text or "").encode()
        assert (rows[i]["payload_bytes"], rows[i]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert rows[i]["refers_to"] == (1 if i == 3 else None) and rows[i]["html"] == (None if i == 3 else text or "")
    one = index.where(F.array_contains("record_ids", warc.record_id(7))).first()
    data = warc.read_frame(one["path"], one["frame"])
    assert data[one["offsets"][one["record_ids"].index(warc.record_id(7))] :].startswith(b"WARC/1.1\r\n")


@pytest.mark.parametrize("length", [40, 200])
def test_substrings_equal_brute_force(spark, docs, texts, length, monkeypatch):
    monkeypatch.setattr(substrings, "GROUP", 3)
    data = [(text or "").encode() for text in texts]
    starts = Counter(text[i : i + length] for text in data for i in range(len(text) - length + 1))
    rows = by_id(substrings.drop_repeated_substrings(docs, length))
    for i, text in enumerate(data):
        gone = {i + k for i in range(len(text) - length + 1) if starts[text[i : i + length]] > 1 for k in range(length)}
        assert bytes(rows[i]["kept"]) == bytes(byte for k, byte in enumerate(text) if k not in gone), i
        assert len(rows[i]["removed"]) == sum(1 for k in gone if k - 1 not in gone)


def test_long_texts_are_worked_on_in_pieces(monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK", 64)
    text = random.Random(1).randbytes(500)
    found = [(start + offset, n) for offset, piece in substrings.pieces(text, 40) for start, n in zip(*substrings.runs(piece, 40)[2:])]
    assert [start + k for start, n in found for k in range(n)] == list(range(461))


@pytest.mark.parametrize("broadcast_words", [10**6, 0])
def test_benchmark_hits_equal_brute_force(spark, docs, texts, monkeypatch, broadcast_words):
    monkeypatch.setattr(decontamination, "BROADCAST_WORDS", broadcast_words)
    words = lambda text: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    items = {1: texts[20], 2: texts[33][:90], 3: "One", 4: None, 5: "...", 10: texts[50].upper() if texts[50].isascii() else texts[50], 11: "nowhere at all"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = by_id(decontamination.contamination(docs.withColumn("items", F.lit(0)), benchmark))
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in items.items():
            theirs = words(passage)
            size = min(13, len(theirs))
            windows = {tuple(theirs[k : k + size]) for k in range(len(theirs) - size + 1)} if size else set()
            places = {k + j for k in range(len(own) - size + 1) if tuple(own[k : k + size]) in windows for j in range(size)}
            hit |= places
            found |= {str(item)} if places else set()
        assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["items"]) == (len(own), len(hit), sorted(found))
        assert rows[i]["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(own))


def plain_simhash(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs, texts):
    prints = [plain_simhash(text) for text in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    label[i] = label[j] = min(label[i], label[j])
    rows = by_id(simhash.near_duplicates(docs))
    assert [rows[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [rows[i]["component_id"] for i in range(len(texts))] == label
    kept = simhash.keep_one_of_each(docs.unionByName(docs))
    assert kept.count() == len(set(label)) and by_id(kept).keys() == set(label)


def test_every_near_pair_meets_in_a_mask():
    rng = random.Random(3)
    masks = simhash.covering_masks(4)
    assert len(masks) == 31 and all(24 <= mask.bit_count() <= 40 for mask in masks)
    for _ in range(3000):
        apart = sum({1 << bit for bit in rng.sample(range(64), 4)})
        assert any(not mask & apart for mask in masks)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = random.Random(4)
    prints = sorted({sum(1 << b for b in rng.sample(range(20), 6)) for _ in range(60)})
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)
    assert all((row["a"] ^ row["b"]).bit_count() <= 4 for row in links.collect())
    found = {row["node"]: row["component"] for row in components.connected_components(links).collect()}
    label = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 4:
                    label[a] = label[b] = min(label[a], label[b])
    assert {p: found.get(p, p) for p in prints} == label


def test_a_large_group_is_ranked_in_several_tasks(spark):
    groups = spark.range(1000).selectExpr("7L AS component", "id AS doc_id", "named_struct('a', id, 'b', id) AS key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = simhash.ranked_members(groups)
        assert ranked.select(F.spark_partition_id()).distinct().count() > 1
        assert [row["doc_id"] for row in ranked.where("first").collect()] == [0]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_links_are_resolved_like_a_browser_does(spark):
    page = "http://X.org/a/b/page.html?q=1"
    targets = {
        "next.html": "http://x.org/a/b/next.html",
        "../c": "http://x.org/a/c",
        "../../../up/./": "http://x.org/up/",
        "..": "http://x.org/a/",
        "?id=3&amp;p=http://z": "http://x.org/a/b/page.html?id=3&p=http://z",
        "go?u=http://z/../y": "http://x.org/a/b/go?u=http://z/../y",
        "/r?a=1&#38;b=2#top": "http://x.org/r?a=1&b=2",
        "//y.org": "http://y.org/",
        "https://y.org/p/../q": "http://y.org/q",
        "mailto:someone": None,
    }
    pages = spark.createDataFrame([(page, f'<link rel="canonical" href="{target}">') for target in targets], "url string, html string")
    assert sorted(row["target"] for row in url_filter.page_links(pages).collect()) == sorted(filter(None, targets.values()))


def test_blocks_reach_aliases_over_relative_links(spark):
    urls = {1: "http://x.org/a/page", 2: "http://x.org/a/bad?x=1&y=2", 3: "http://x.org/other"}
    html = {1: '<link rel="canonical" href="bad?x=1&amp;y=2">', 3: '<meta http-equiv="refresh" content="0; url=a/page">'}
    pages = spark.createDataFrame([(i, url, html.get(i)) for i, url in urls.items()], "page_id long, url string, html string")
    rules = spark.createDataFrame([("x.org", "/a/bad", "block")], "host string, path string, verdict string")
    rows = url_filter.judge_urls(pages, rules, url_filter.page_links(pages)).collect()
    assert {row["page_id"]: row["verdict"] for row in rows} == {1: "block", 2: "block", 3: "block"}


def test_repeated_lines_go_and_short_ones_stay(spark):
    # Made-up lines: a long passage in two lines, a greeting and a document of its own.
    long = [" ".join(f"{k}{i}" for i in range(30)) for k in "ab"]
    texts = {2: f"hello\n{long[0]}\n\n{long[1].upper()}\nown end", 1: f"first\n{long[0]}\n\n{long[1]}", 3: "hello\nnew", 4: None, 5: "", 6: long[0]}
    rows = by_id(lines.drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {i: row["text"] for i, row in rows.items()} == texts | {2: "hello\nown end"}
    (span,) = rows[2]["removed"]
    assert texts[2][span["start"] : span["end"]] == f"{long[0]}\n\n{long[1].upper()}"


def test_repeated_passages_go_wherever_lines_break(spark):
    # Made-up words: a passage that other documents break into lines differently, or hold inside a line.
    words = [f"w{i}" for i in range(90)]
    passage = " ".join(words)
    texts = {
        1: f"intro {passage} outro",
        2: f"own start\n{' '.join(words[:30])}\n{' '.join(words[30:55])}\n{' '.join(words[55:])} own end",
        3: f"before {' '.join(words[20:70])} after",
        4: f"ahead {' '.join(words[20:69])} after",
        5: " ".join(["again"] * 200),
    }
    rows = by_id(lines.drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    left = {i: row["text"].split() for i, row in rows.items()}
    assert left == {1: texts[1].split(), 2: "own start own end".split(), 3: ["before", "after"], 4: texts[4].split(), 5: ["again"] * 50}
    assert [texts[3][s["start"] : s["end"]] for s in rows[3]["removed"]] == [" ".join(words[20:70])]


def test_repeated_passages_equal_brute_force(spark, texts):
    least = 12
    seen, lined, expected = {}, {}, {}
    for i, text in enumerate(texts):
        words, marked = (text or "").casefold().split(), set()
        for at in range(len(words) - least + 1):
            doc, first = seen.setdefault(tuple(words[at : at + least]), (i, at))
            marked |= set(range(max(at, first + least) if doc == i else at, at + least)) if (doc, first) != (i, at) else set()
        at = 0
        for line in (text or "").split("\n"):
            own = tuple(line.casefold().split())
            if own and lined.setdefault(own, (i, at)) != (i, at):
                marked |= set(range(at, at + len(own)))
            at += len(own)
        runs = re.finditer("1+", "".join("01"[n in marked] for n in range(len(words))))
        gone = {n for run in runs if run.end() - run.start() >= least for n in range(*run.span())}
        expected[i] = [word for n, word in enumerate((text or "").split()) if n not in gone]
    rows = by_id(lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), least))
    assert {i: (row["text"] or "").split() for i, row in rows.items()} == expected


def test_pipeline_stages_keep_columns_and_take_empty_tables(spark, docs, empty, tmp_path):
    spark.createDataFrame([(1, "some passage of no document")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for rows, filled in ((docs, True), (empty, False)):
        for name, stage in corpus_pipeline.STAGES:
            rows = stage(spark, rows, str(tmp_path))
            assert name == "sharding" or rows.columns == docs.columns
            rows = rows.persist()
        assert (rows.count() > 0) == filled
