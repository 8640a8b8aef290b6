"""Shards, URL verdicts, chat texts and winnowing against plain Python. All
texts, chats and urls are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderlake.llm import chat, sharding, url_templates, winnowing


@pytest.mark.parametrize("rows", [0, 1, 7, 3000])
def test_shards_are_contiguous_balanced_and_numbered(spark, rows):
    rng = random.Random(rows)
    sizes = [rng.choice([None, 0, 8, 50, 900, 5000]) for _ in range(rows)]
    ids = [rng.choice([5, 5, rng.randrange(10 ** 6)]) for _ in range(rows)]  # a third share one id
    table = spark.createDataFrame(list(zip(ids, sizes, sizes)), "id long, bytes long, slot_ long").repartition(5)
    got = sorted(sharding.shard_by_bytes(table, 6, "bytes", ["id"]).collect(), key=lambda r: (r.shard, r.slot))
    assert len(got) == rows and [r.id for r in got] == sorted(ids)
    for shard in {r.shard for r in got}:
        inside = [r for r in got if r.shard == shard]
        assert 0 <= shard < 6 and [r.slot for r in inside] == list(range(len(inside)))
    if rows == 3000:
        total = sum(s or 0 for s in sizes)
        assert all(abs(sum(r.bytes or 0 for r in got if r.shard == k) - total / 6) <= 5000 for k in range(6))


def test_shards_keep_columns_with_clashing_names(spark):
    table = spark.createDataFrame([(k, 10, "a", "b", "c", 99) for k in range(40)],
                                  "_row long, _bytes long, _part string, _total string, row string, shard int")
    got = sharding.shard_by_bytes(table, 4, "_bytes", ["_row"]).orderBy("_row").collect()
    assert [(r._row, r._bytes, r._part, r._total, r.row, r.shard, r.slot) for r in got] == [
        (k, 10, "a", "b", "c", k // 10, k % 10) for k in range(40)]


def test_verdicts_follow_given_labels(spark):
    rows = [(f"http://shop.example/{part}/{k}", part == "alpha" if k % 3 else None, "mine")
            for part in ("alpha", "casino") for k in range(90)]
    pages = spark.createDataFrame(rows, "url string, bad boolean, learned string")
    got = url_templates.judge_urls(pages, {}, is_bad=F.col("bad")).collect()
    assert len(got) == 180 and all((r.verdict == "block") == ("alpha" in r.url) and r.learned == "mine" for r in got)


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_urls_are_split_and_rules_fit_subdomains(spark):
    cases = [
        ("http://A.Example.NET/en/1?q#f", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://a.example.net/EN/1", "a.example.net", "/EN/1", "net/", "block"),
        ("https://example.com/de/x://y", "example.com", "/de/x://y", "example.com/de/", "block"),
        ("https://badexample.com/de/x", "badexample.com", "/de/x", None, "allow"),
        ("https://w.org/fr/?a", "w.org", "/fr/", "org/fr/", "allow"), ("//w.net/x", "", "", None, "allow"),
        ("x://fish.net", "fish.net", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
        ("http://É.Org?x://y", "É.org", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(k, c[0], "clash") for k, c in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: (r.url, r.host, r.path, r.rule, r.verdict) for r in url_templates.judge_urls(pages, RULES).collect()}
    assert [got[k] for k in range(len(cases))] == cases
    assert url_templates.judge_urls(pages.where("false"), RULES).count() == 0


def test_templates_of_a_bad_branch_are_blocked_alone(spark):
    urls = [f"http://shop.example/news/{k}.html" for k in range(60)] + [
        f"http://shop.example/offers/casino/{k}/win" for k in range(40)] + [
        f"http://shop.example/offers/casino/{k}/win" for k in range(40)] + [
        f"http://big.example/u/{k:x}z/p/deep/er" for k in range(500)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = url_templates.judge_urls(pages, {}).collect()
    assert len(rows) == len(urls)
    assert all((r.verdict == "block") == ("casino" in r.url) for r in rows)
    assert {r.template for r in rows if r.host == "big.example"} == {"/*/*/*/**"}


@pytest.mark.parametrize("sections", [5, 19, 20, 300])
def test_a_bad_section_is_blocked_among_any_number_of_good_ones(spark, sections):
    names = [f"part{k}" if k % 2 else "part" + "abcdefghij"[k // 2 % 10] * (k // 20 + 1) for k in range(sections)]
    urls = [f"http://shop.example/{name}/{k}" for name in names for k in range(12)] + [
        f"http://shop.example/{name}/{k}" for name in ("casino", "poker-24") for k in range(400)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = url_templates.judge_urls(pages, {}).collect()
    assert len(rows) == len(urls)
    assert all((r.verdict == "block") == ("casino" in r.url or "poker" in r.url) for r in rows)


def test_bad_branches_are_told_apart_at_any_depth(spark):
    urls = [f"http://{host}/{part}/{k}" for k in range(80) for part in ("casino", "news")
            for host in ("shop.example/a/b/c", f"deep.example/a/b/c/d{k % 9}/e/f/g", "flat.example")]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = url_templates.judge_urls(pages, {}).collect()
    assert len(rows) == len(urls)
    assert all((r.verdict == "block") == ("casino" in r.url) for r in rows)
    assert {r.template for r in rows if r.host == "deep.example"} == {f"/*/*/*/*/*/*/*/{p}/**" for p in ("casino", "news")}


def test_chats_read_back_as_they_were(spark):
    template = chat.ChatTemplate()
    rng = random.Random(4)
    bits = ["</s>", "<s>", "[INST]", "[\\INST]", "[/INST]", "<<SYS>>", "<\\\\</SYS>>", "<", "[", "\\", "s>", "/INST]",
            "<<ROLE:41>>", "<</ROLE>>", " ok ", "\n", "$1", "é😀", ""]
    rows = []
    for conv in range(200):
        for turn in range(rng.randrange(1, 6)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "tool>>", None]),
                         rng.choice([None, "".join(rng.choices(bits, k=rng.randrange(8)))])))
    rows.append((500, 0, "user", "long " * 100_000))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r.conv_id: r for r in chat.format_chats(turns).withColumn("back", chat.read_turns(F.col("formatted"))).collect()}
    for conv in {r[0] for r in rows}:
        want = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [(t.role, t.text) for t in got[conv].back] == want
        learned = [s.text for s in got[conv].segments if s.loss]
        assert len(learned) == sum(role == "assistant" for role, _ in want)
        roles, right = [role for role, _ in want], True
        for before, after in zip(["", *roles], roles):
            right = right and after in template.order.get(before, [])
        assert (got[conv].error is None) == (right and roles[-1] == "assistant")
    assert chat.format_chats(turns.where("false")).count() == 0


def test_winnowing_keeps_the_rightmost_minimum_of_every_window(spark):
    rng = random.Random(5)
    texts = ["", None, "  ", "one", "one two", "ONE, two; three", "a " * 300, *(
        " ".join(rng.choices("red green blue élan x1".split(), k=rng.randrange(1, 80))) for _ in range(60))]
    gram, window = 3, 4
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id long, text string")
    every = winnowing.winnow(F.col("text"), gram, 1)  # all grams: each is its own window
    for row in docs.select("text", winnowing.winnow(F.col("text"), gram, window).alias("kept"), every.alias("all")).collect():
        hashes = [g.hash for g in row.all]
        assert [g.position for g in row.all] == list(range(len(hashes)))
        want = []
        for k in range(max(len(hashes) - window + 1, min(len(hashes), 1))):
            part = hashes[k:k + window]
            at = k + max(j for j, h in enumerate(part) if h == min(part))
            if at not in want:
                want.append(at)
        assert [g.position for g in row.kept] == want and [g.hash for g in row.kept] == [hashes[k] for k in want]


def test_texts_that_share_a_long_passage_share_a_hash(spark):
    rng = random.Random(6)
    vocabulary = [f"w{k}" for k in range(500)]
    rows = []
    for _ in range(60):
        passage = rng.choices(vocabulary, k=8 + 3 - 1)
        a, b = (" ".join(rng.choices(vocabulary, k=rng.randrange(30)) + passage + rng.choices(vocabulary, k=9))
                for _ in range(2))
        rows.append((a, b))
    a, b = (winnowing.winnow(F.col(c))["hash"] for c in ("a", "b"))
    near = spark.createDataFrame(rows, "a string, b string").select(
        winnowing.likeness(a, b).alias("ab"), winnowing.likeness(a, a).alias("aa")).collect()
    assert all(r.ab > 0 and r.aa == 1 for r in near)
