"""Quality scores, mixing and token ids, on texts made up for the test."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from orderlake.llm import bpe, mixing, quality

ODD = [None, "", " ", "\n\n", "a", "é" * 50_000, "x " * 200_000, "same", "same", "tab\t\x00 　​😀  "]


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(1)
    words = ["river", "stone", "to", "of", "the", "light", "walks", "again,", "slowly."]
    rows = []
    for k in range(600):
        good = rng.random() < 0.7
        text = " ".join(rng.choices(words, k=rng.randrange(20, 200)))
        rows.append((k, text if good else text.upper().replace(" ", "!! "), int(good)))
    rows += [(1000 + k, t, None) for k, t in enumerate(ODD)] + [(None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.drop("quality"), docs.where("doc_id < 400").select("doc_id", "quality"))
    scored = docs.withColumn("score", quality.quality_score(F.col("text"), model)).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == len(rows)
    wrong = [r for r in scored if r.doc_id is not None and 400 <= r.doc_id < 1000
             and (r.score >= 0.3) != bool(r.quality)]
    assert len(wrong) <= 2
    untaught = quality.fit_quality(docs, docs.where("false"))
    assert docs.select(quality.quality_score(F.col("text"), untaught).alias("s")).distinct().first().s == 0.5


def test_labels_of_bad_texts_are_never_read(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(rng.choices(["river", "stone", "LOUD!!", "walks,"], k=40))) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = docs.where("doc_id < 50").selectExpr("doc_id", "1 as quality")
    both = good.union(docs.where("doc_id >= 50").selectExpr("doc_id", "0 as quality"))
    assert np.array_equal(quality.fit_quality(docs, good)["weights"], quality.fit_quality(docs, both)["weights"])


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_the_prior_is_estimated_without_bad_labels(share):
    rng = np.random.default_rng(3)
    good, bad = rng.normal(0, 1, (9000, 4)), rng.normal(3, 1, (9000, 4))
    unlabelled = np.where(rng.random((9000, 1)) < share, good, bad)
    assert quality.class_prior(rng.normal(0, 1, (3000, 4)), unlabelled) == pytest.approx(share, abs=0.05)


def test_mixing_keeps_columns_with_clashing_names(spark):
    rows = [(k, "word " * (k % 40), f"s{k % 9}", "en", "mine", "old") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, _lang string, mix_rate string")
    kept = mixing.mix(docs).collect()
    assert kept and all(r["_lang"] == "mine" and 0 < r.mix_rate <= 1 for r in kept)


def test_raking_meets_the_margins():
    cells = np.array([[50., 30.], [10., 10.]]) * 1e4
    fitted = mixing.rake(cells, [np.array([.7, .3]), np.array([.5, .5])], 0.5)
    assert np.allclose(fitted.sum(1) / fitted.sum(), [.7, .3], atol=1e-3)
    assert np.allclose(fitted.sum(0) / fitted.sum(), [.5, .5], atol=1e-3)
    assert np.isclose(fitted.sum(), 0.5 * cells.sum(), rtol=1e-3) and (fitted <= cells).all()


def test_mixing_moves_shares_to_the_targets(spark):
    rng = random.Random(2)
    rows = [(k, "word " * rng.randrange(5, 60), rng.choice(["big"] * 8 + ["small", "tiny"]),
             rng.choice(["en", "en", "de", None]), "clash") for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens string")
    targets = {"source": {"big": 0.6, mixing.OTHER: 0.4}, "lang": {"en": 0.5, "de": 0.5}, "topic": 0.9}
    kept = mixing.mix(docs, targets, topics=2, keep=0.3)
    by = {r.source: r.t for r in kept.groupBy("source").agg(F.sum("mix_tokens").alias("t")).collect()}
    assert by["big"] / sum(by.values()) == pytest.approx(0.6, abs=0.05)
    langs = {r.lang: r.t for r in kept.groupBy("lang").agg(F.sum("mix_tokens").alias("t")).collect()}
    assert langs["en"] / sum(langs.values()) == pytest.approx(0.5, abs=0.05) and None not in langs
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in mixing.mix(docs, targets, 2, 0.3).collect()}
    assert mixing.mix(docs.where("false"), targets).count() == 0
    odd = spark.createDataFrame([(None, t, None, None, None) for t in ODD], docs.schema)
    assert mixing.mix(odd).count() <= len(ODD)


def test_languages_without_a_target_keep_their_share(spark):
    rng = random.Random(7)
    rows = [(k, "word " * rng.randrange(5, 60), f"src{rng.randrange(12)}",
             rng.choice(["en"] * 5 + ["de", "fr", "es", "it", None])) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    kept = mixing.mix(docs).groupBy("lang").agg(F.sum("mix_tokens").alias("t")).collect()
    by = {r.lang: r.t for r in kept}
    assert (by["it"] + by[None]) / sum(by.values()) == pytest.approx(0.2, abs=0.03)
    assert by["en"] / (by["en"] + by["de"] + by["fr"] + by["es"]) == pytest.approx(0.6, abs=0.05)


def test_no_source_stays_above_the_cap_whatever_its_name(spark):
    rng = random.Random(8)
    rows = [(k, "word " * rng.randrange(5, 60), rng.choice(["src7"] * 10 + [f"src{n}" for n in range(20)]),
             rng.choice(["en", "en", "en", "de", "fr", "es"])) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    kept = mixing.mix(docs).groupBy("source").agg(F.sum("mix_tokens").alias("t")).collect()
    by = {r.source: r.t for r in kept}
    assert len(by) == 20 and max(by, key=by.get) == "src7"
    assert by["src7"] / sum(by.values()) == pytest.approx(1 / 6, abs=0.02)


def test_caps_rise_when_there_are_too_few_sources():
    now = np.array([.5, .3, .2])
    every = np.ones(3, bool)
    assert np.allclose(mixing._capped(now, every, 1 / 6, 0.5), [1 / 3] * 3)
    assert np.allclose(mixing._capped(now, every, 1 / 6, 1.0), now)
    assert np.allclose(mixing._capped(now, now < .5, 1 / 4, 0.6), [.75 / 1.4, .25, .3 / 1.4])


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def test_ids_equal_the_publishers_library_and_decode(spark, ranks):
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    pieces = [" ", "  ", "\n", "\t", "a", "b,", "'s", "'", "é", "\x1c", " ", "　", "1", "...",
              "\r\n", " \n", "x y", "\x85", "😀", "中文", "<|endoftext|>", "aaaa", "xyxyx"]
    texts = ODD + ["".join(rng.choices(pieces, k=rng.randrange(14))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    codec = bpe.BytePairCodec(spark, ranks)
    coded = docs.withColumn("ids", codec.encode(F.col("text")))
    rows = coded.withColumn("back", codec.decode(F.col("ids"))).withColumn(
        "starts", codec.offsets(F.col("ids"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = r.text or ""
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == plain.encode_ordinary(text) and r.back.decode() == text
        if len(text) < 100:
            assert r.starts == (plain.decode_with_offsets(ids)[1] if ids else [])


def test_byte_characters_are_distinct_and_printable():
    chars = bpe.byte_characters()
    assert len(set(chars)) == 256 and all(c.isprintable() and not c.isspace() for c in chars)
    assert chars[ord("A")] == "A" and chars[ord(" ")] == "Ġ" and base64.b64decode("QQ==") == b"A"
