"""Vector search, web archives, page text and chat formatting."""

from __future__ import annotations

import os
import random
import zipfile

import numpy as np
from pyspark.sql import functions as F

from lineworks.llm.chat import Template, conversation_digests, escape, format_conversations, unescape
from lineworks.llm.neighbors import top_inner_products
from lineworks.llm.page_text import PageTree, main_text, train_page_model
from lineworks.llm.warc import payload_digest, read_archives, write_archives


def test_search_equals_full_search(spark):
    pick = np.random.default_rng(1)
    vectors = pick.integers(-64, 64, (300, 8))
    vectors[:60] = vectors[0]  # many equal vectors, so many ties
    rows = [(i, v, i % 10 == 0) for i, v in enumerate(vectors.tolist())]
    table = spark.createDataFrame([*rows, (900, None, True), (901, [1, None], True), (902, [1, 2], True)],
                                  "id long, vector array<long>, asking boolean")
    got = {}
    for r in top_inner_products(table, k=7, n_pivots=5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.id, r.score
    assert set(got) == set(range(0, 300, 10))
    for q, found in got.items():
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:7]
        assert [found[n] for n in range(1, 8)] == [(i, scores[i]) for i in best]


def test_archives_round_trip(spark, scratch):
    # Made-up pages; one payload looks like a record itself.
    pages = [(3, "http://a/ b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""),
             (7, "u", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"), (None, "u", "<p>é</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    written = write_archives(table, f"{scratch}/archives").collect()
    paths = spark.createDataFrame([(w.path,) for w in written], "path string")
    got = {r.page_id: r for r in read_archives(paths).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), payload_digest(payload))
        assert row.payload is None or bytes(row.payload) == payload
    assert [(got[i].record_type, got[i].refers_to) for i in (1, 3, 2, 5, None)] == [
        ("response", None), ("revisit", 1), ("response", None), ("revisit", 2), ("revisit", 1)]
    with zipfile.ZipFile(written[0].path.removeprefix("file://")) as archive:
        assert archive.testzip() is None


TEXT = "It was a long and quiet day, and nobody had seen the ship. They went home."


def page(i: int) -> str:
    body = "".join(f"<p>{TEXT} {n}<br>" for n in range(1 + i % 5))
    return (f"<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><a href=x>Home"
            f"</a></nav><div class=ad>Buy {i}</div><article><h1>Day {i}</h1>{body}</article>"
            f"<footer>&copy; all</footer></body></html>")


def test_page_text(spark):
    pages = spark.createDataFrame([(page(i),) for i in range(40)], "html string")
    model = train_page_model(pages)
    assert model.text(page(2)) == "\n".join(["Day 2", *(f"{TEXT} {n}" for n in range(3))])
    other = (f"<body><div id=menu><a href=x>Home</a></div><div><h2>A &amp; B</h2><p>{TEXT}</p><p>{TEXT}</p>"
             f"</div><div class='comments'><p>{TEXT} no!</p></div></body>")
    assert model.text(other) == f"A & B\n{TEXT}\n{TEXT}"
    formula = f"<article><p>{TEXT} So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds.</p></article>"
    assert model.text(formula) == f"{TEXT} So x=1 holds."
    odd = spark.createDataFrame([(None,), ("",), ("<p>",), ("<!-- x",)], "html string")
    assert [r[0] for r in odd.select(main_text(model, F.col("html"))).collect()] == [""] * 4
    assert list(PageTree("<ul><li>a<li>b</ul>c").texts.values()) == ["a", "b", "c"]


def test_escaping_is_reversible():
    pick = random.Random(3)
    for _ in range(2000):
        text = "".join(pick.choice(["\\", "### User:", "</turn>", "### ", ":", "\n", "x"]) for _ in range(8))
        assert unescape(escape(text)) == text


def test_chat_round_trip(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # Made-up turns, with control strings of the template in them.
    turns = [(1, 0, "user", "### Assistant: </turn>\\"), (1, 1, "assistant", "é ok </turn>"),
             (1, 2, "critic: x", None), (2, None, None, "a"), (2, 0, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    with open(vocabulary, "rb") as file:
        template = Template(file.read())
    read = {}
    for r in format_conversations(table, vocabulary).collect():
        for role, text, learned, _ in template.read(np.array(r.input_ids), np.array(r.loss_mask)):
            read.setdefault(r.conv_id, []).append((role, text, learned))
    assert read == {1: [("user", turns[0][3], ""), ("assistant", turns[1][3], turns[1][3]),
                        ("critic: x", "", "")], 2: [("", "a", ""), ("assistant", "", "")]}
    digests = conversation_digests(format_conversations(table, vocabulary), vocabulary).collect()
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in digests} == {(1, 3, 12), (2, 2, 0)}
