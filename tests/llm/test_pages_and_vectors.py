"""Page texts and nearest vectors, on pages and vectors made up for the test."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import nearest, page_text


@pytest.fixture(scope="module")
def model():
    return page_text.fit_extractor()


def test_main_blocks_of_unseen_pages_are_found(model):
    rng = random.Random(77)
    both = wrong = missed = 0
    for _ in range(200):
        page, blocks = page_text.training_page(rng)
        got = set(re.findall(r"n\d+n", page_text.main_texts([page], model)[0]))
        both, wrong, missed = both + len(got & blocks), wrong + len(got - blocks), missed + len(blocks - got)
    assert both / (both + wrong) > 0.95 and both / (both + missed) > 0.93


def test_odd_pages(spark, model):
    story = "The river rose, and the town moved up the hill. " * 8
    cases = [
        (None, ""), ("", ""), ("   ", ""), ("<nav><a href=/>Menu</a></nav>", ""),
        (f"<body><nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>A &amp; B</h1><p><b>{story}<br><p>E\n\tnd&eacute;"
         f"<script>if (a < b) '</p>'</script><!-- <p>no</p> --></article><footer>&copy; us</footer>",
         f"A & B {story.strip()} E ndé"),
        (f"<article><p>{story}</p><p>{story}", f"{story}{story}".strip()),
        ("<article>" + f"<p>{story}</p>" * 2000 + "</article>", (story * 2000).strip()),
        (f"<article><p>{story}</p><svg class='icon'/><p>{story}</p><SVG/><p>{story}<svg><text>no</text></svg></p></article>",
         (story * 3).strip()),
        ("<div " * 50 + "<p class=\"open>", None),
    ]
    pages = spark.createDataFrame([(k, c[0]) for k, c in enumerate(cases)], "id long, html string")
    got = {r.id: r.text for r in pages.select("id", page_text.main_text(F.col("html"), model).alias("text")).collect()}
    for k, (_, want) in enumerate(cases):
        assert got[k] is not None and (want is None or got[k] == want), k


#: Three made-up pages with a main text of numbered sentences, each laid out in its own way.
LAYOUTS = {
    "news with a menu in capitals": """<!DOCTYPE html><HTML><BODY><DIV CLASS="NAV"><A HREF="/a">Home</A> <A HREF="/b">World</A></DIV>
<DIV ID="CONTENT"><H1>{0}</H1><P>{1}<P>{2}<P>{3}</DIV><DIV CLASS="FOOTER">All rights reserved, Example Press.</DIV></BODY></HTML>""",
    "blog with a sidebar and comments": """<html><body><header class="siteHeader"><h1>My blog</h1></header><div class="layout">
<div class="post-body"><h2>{0}</h2><p>{1}</p><blockquote>{2}</blockquote><p>{3}</p></div>
<aside><h3>Recent</h3><ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul></aside></div>
<section id="comments"><h3>2 comments</h3><p>Nice post, thank you.</p><p>I do not agree at all.</p></section></body></html>""",
    "manual with lists and a notice": """<body><div class="cookie-notice">We use cookies. <button>Accept</button></div>
<nav><ul><li><a href="#1">Setup</a><li><a href="#2">Use</a></ul></nav><main><h1>{0}</h1><p>{1}</p><ul><li>{2}</li></ul><p>{3}</p></main>
<form action="/search"><label>Search</label><input name=q></form><footer><p>Version 3</p></footer></body>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_main_text_of_pages_in_other_layouts(model, layout):
    parts = ["How the mill was saved", *(f"Part {k} tells, in some detail, how the wheel was mended by the river people. " * 4
                                         for k in range(3))]
    got = page_text.main_texts([LAYOUTS[layout].format(*parts)], model)[0]
    assert got == " ".join(p.strip() for p in parts)


@pytest.mark.parametrize("page", [
    "<" + "a" * 10 ** 6, "<a " * 300_000, "<!" * 500_000, "<div>" * 200_000, "<div>" * 90_000 + "</ul>" * 100_000,
    '<a ">"' * 160_000, "<script>" + "</script " * 100_000])
def test_long_pages_of_unclosed_markup_are_read_in_linear_time(page):
    start = time.process_time()
    page_text.node_features([page_text.read_nodes(page)])
    assert time.process_time() - start < 5


def plain_nearest(rows, k):
    """Query ids divisible by 10 against all others, by comparing every pair."""
    good = [(i, np.array(v, float)) for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    out = {}
    for i, q in good:
        if i % 10 == 0:
            near = [(-round(float((q * v).sum() / np.sqrt((q * q).sum()) / np.sqrt((v * v).sum())), 9), j)
                    for j, v in good if j != i and len(v) == len(q)]
            out[i] = sorted(near)[:k]
    return out


def test_small_and_odd_tables_are_searched_whole(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.1]), (2, [-1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, float("nan")]),
            (6, [1.0, None]), (7, [1.0, 0.0, 0.0]), (10, [0.0, 1.0]), (11, [0.0, 3.0]), (12, [0.0, 3.0]), (20, [])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    got = nearest.nearest(table, table.where("id % 10 = 0"), 4).orderBy("query_id", "rank").collect()
    want = plain_nearest(rows, 4)
    assert {i: [(-round(r.score, 9), r.vec_id) for r in got if r.query_id == i] for i in want} == want
    assert nearest.nearest(table.where("false"), table, 4).count() == 0


def test_blocks_of_queries_and_slices_find_the_same(spark, monkeypatch):
    rng = np.random.default_rng(9)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(400, 3)))]
    table = spark.createDataFrame(rows, "id long, vector array<double>")

    def found():
        return sorted(map(tuple, nearest.nearest(table, table.where("id % 10 = 0"), 4).collect()))

    whole = found()
    monkeypatch.setattr(nearest, "SLICE", 7)
    assert found() == whole and len(whole) == 160


def test_recall_and_ties_in_a_larger_table(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 48))
    vectors[1000:1900] = vectors[0]  # a third of all rows are one vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    got = nearest.nearest(table, table.where("id % 10 = 0 and id < 1100"), 5).collect()
    want = {i: n for i, n in plain_nearest(rows, 5).items() if i < 1100}
    hits = sum(r.vec_id in {j for _, j in want[r.query_id]} for r in got)
    assert len(got) == 5 * len(want) and hits / len(got) >= 0.9
    assert sorted(r.vec_id for r in got if r.query_id == 0) == [1000, 1001, 1002, 1003, 1004]
