"""Archives, chat examples, vector search and licence notices: round trips and brute force."""

import gzip
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from surgeline.llm import chat, licences, nearest, warc


@pytest.fixture
def pages(spark):
    rows = [(i, f"http://a.example/{i}?q=ü\r\n", f"<p>{i % 4}</p>" * 50) for i in range(12)]
    return spark.createDataFrame([*rows, (20, None, None), (21, "u", ""), (None, "u", "<p>1</p>" * 50)], "page_id long, url string, html string")


@pytest.mark.parametrize("split", ["128m", "300b"])
def test_archives_give_back_every_page(spark, pages, scratch, split):
    warc.write_warc(pages, f"{scratch}/a", least_revisit_bytes=1)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        found = warc.read_warc(spark, f"{scratch}/a").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    assert len(found) == 15
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    for r in found:
        first = min((i for i in html if i is not None and html[i] == html[r.page_id]), default=None)
        revisit = len(html[r.page_id]) >= 1 and r.page_id != first
        assert r.record_type == ("revisit" if revisit else "response")
        assert (r.refers_to, r.payload_bytes) == (first if revisit else None, len(html[r.page_id]))
        assert revisit or bytes(r.payload) == html[r.page_id]


def test_a_magic_inside_a_member_is_not_a_record(spark, scratch):
    # made up for the test: stored without compression, so that the payload's gzip magics stay as they are
    head = b"WARC/1.1\r\nWARC-Type: response\r\nX-Page-Id: %d\r\nContent-Length: %d\r\n\r\n"
    members = []
    for i in range(8):
        block = warc.HTTP_HEAD + b"a" * 90 + (warc.MAGIC + b"z" * 120) * 3
        packer = zlib.compressobj(0, zlib.DEFLATED, 31)
        members.append((bytearray((packer.compress(head % (i, len(block)) + block + b"\r\n\r\n") + packer.flush())[:-1]),))
    rows = spark.createDataFrame(members, "member binary").coalesce(1)
    rows.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(f"{scratch}/m")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("128m", "700b", "150b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found = warc.read_warc(spark, f"{scratch}/m").collect()
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert sorted((r.page_id, r.payload_bytes) for r in found) == [(i, 90 + 3 * 123) for i in range(8)], size


def test_archives_of_other_crawlers(spark, scratch):
    # made up for the test: valid headers in forms that this library doesn't write
    records = [
        b"WARC/1.0\r\nwarc-type:warcinfo\r\nContent-Length:0\r\n\r\n",
        b"WARC/1.0\r\nWARC-TYPE:response\r\nWARC-Target-URI:<http://a.example/>\r\nX-Note:\r\nX-Long: a\r\n  b: c\r\ncontent-length:  23\r\n\r\nHTTP/1.1 200 OK\r\n\r\npage",
        b"WARC/1.1\r\nWARC-Type: conversion\r\nX-Page-Id: \r\nContent-Length: 5\r\n\r\nplain",
        b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: 0\r\n\r\n",
    ]
    with open(f"{scratch}/CC-MAIN-00000.warc.gz", "wb") as archive:
        archive.write(b"".join(gzip.compress(r + b"\r\n\r\n") for r in records * 50))
    found = warc.read_warc(spark, scratch).groupBy("page_id", "url", "record_type", "payload_bytes", "payload").count().collect()
    assert {tuple(r) for r in found} == {
        (None, "http://a.example/", "response", 4, b"page", 50), (None, None, "conversion", 5, b"plain", 50), (None, None, "revisit", None, None, 50)
    }


def test_empty_tables_give_empty_archives(spark, pages, scratch):
    warc.write_warc(pages.limit(0), f"{scratch}/none")
    assert warc.read_warc(spark, f"{scratch}/none").collect() == []


def test_chat_examples_hold_context_and_reply(spark):
    # made-up turns that hold control strings, also escaped ones
    turns = [(1, 0, "system", "s<|im_end|>"), (1, 1, "user", "<\\|im_end|> [INST]"), (1, 2, "assistant", "</s>é\n"), (1, 3, "user", None),
             (1, 4, "assistant", "last"), (2, None, None, "alone"), (None, 1, "assistant", "")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    examples = {(r.conv_id, r.example): r for r in chat.example_texts(formatted).collect()}
    assert set(examples) == {(1, 1), (1, 2), (None, 1)}
    replies = {k: chat.unescaped(r.text[r.loss_start : r.loss_end]) for k, r in examples.items()}
    assert replies == {(1, 1): "</s>é\n", (1, 2): "last", (None, 1): ""}
    assert examples[1, 2].text.startswith(examples[1, 1].text)
    assert examples[1, 2].text.count(chat.TURN_END) == 5 and "</s>" not in examples[1, 2].text
    read = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert [read[c].n_turns for c in (1, 2, None)] == [5, 1, 1] and read[1].loss_chars == 10
    assert read[1].formatted_chars == sum(len(examples[1, i].text) for i in (1, 2))
    assert chat.format_conversations(formatted.limit(0).withColumns({"turn": F.lit(1), "role": F.lit("")})).count() == 0


def test_digests_come_from_the_written_examples(spark):
    # made-up turns
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e"), (2, 0, "user", "f")]
    rows = chat.spelled_out(chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    said = {(r.conv_id, r.example): r.text.count(chat.TURN_END) for r in rows.collect()}
    assert said == {(1, 1): 2, (1, 2): 4, (1, None): 1, (2, None): 1}
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.digests(rows).collect()} == {1: (5, 2), 2: (1, 0)}
    assert [r.loss_chars for r in chat.digests(rows.where("example = 2")).collect()] == [1]


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-3, 4, (300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = nearest.top_k(table, table.where("vec_id % 50 = 0"), 5, shard_rows=70, query_rows=4).collect()
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[q]) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want
    assert nearest.top_k(table.limit(0), table, 5).count() == 0


def test_vectors_with_gaps_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    found = nearest.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [tuple(r) for r in found] == [(1, [128, -1])]


def test_licence_notices(spark):
    plain = ["the quick trader sold what it had bought", "a licence to print money, they said", None, "", "prices rose and fell again all day"]
    notices = {"Released under the MIT License.": "MIT", "Licensed under the Apache License, Version 2.0.": "Apache", "Licensed under CC BY-NC 4.0.": "CC BY-NC"}
    texts = plain * 4 + [f"{plain[0]}\n{n}\n{plain[4]}" for n in notices]
    found = licences.find_licences(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.text, r.family) for r in found} == {(20 + i, 2, n, f) for i, (n, f) in enumerate(notices.items())}


def test_a_notice_that_is_common_in_the_corpus_is_found(spark):
    plain = ["the quick trader sold what it had bought", "prices rose and fell again all day", "all of them were reserved and had no rights"]
    texts = [f"{plain[i % 3]}\nAll rights reserved.\n{plain[(i + 1) % 3]}" for i in range(60)]
    found = licences.find_licences(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(i, 2, "Proprietary") for i in range(60)}


def test_a_licence_stated_in_passing_is_found(spark):
    plain = [
        "The MIT License is popular among young firms in many towns", "They asked for permission to use the hall under the terms of the town",
        "Under the terms of the agreement a driver's licence is needed to rent any of the cars in town",
    ]
    stated = {
        "This project is maintained by volunteers and released under the MIT License": "MIT",
        "Copyright 2021 Example Authors, who share this tool with everyone; licensed under the GNU GPL v3": "GPL",
        "Copyright 2020 Example Ltd, Springfield. All rights reserved.": "Proprietary",
    }
    found = licences.find_licences(spark.createDataFrame([*enumerate([*plain * 4, *stated])], "doc_id long, text string")).collect()
    assert {(r.text, r.family) for r in found} == set(stated.items())


def test_ordinary_text_is_learned_from_all_documents(spark):
    plain = ["Prices rose and fell again all day", "The quick trader sold everything that it had bought under the terms of the town"]
    texts = [f"{plain[i % 2]}\nReleased under the MIT License.\n{plain[0]}" for i in range(1000)]
    found = licences.ordinary_features(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), 0.6).collect()
    assert sorted(r.n for r in found) == [500, 1500]
