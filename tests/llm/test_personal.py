"""Personal data in texts. All names, numbers and addresses are made up for the
test."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from orderlake.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_check(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "card":
        total = sum(d if k % 2 == 0 else (d * 2 - 9 if d > 4 else d * 2) for k, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return True


def plain_spans(text):
    return sorted((m.start(), k, m.end()) for k, (kind, pattern) in enumerate(PLAIN.items())
                  for m in re.finditer(pattern, text) if plain_check(kind, m[0]))


def test_known_formats_equal_plain_patterns():
    rng = random.Random(5)
    parts = ["a@b.co", "@", ".", "-", "_", " ", "+", "1", "22", "255", "256", "4539 1488 0343 6467", "4539148803436467", "79927398713",
             "+49 (30) 1234-567", "(", ")", "é", "x", "\n", "10.0.0.1", "a.b", "00"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert personal.known_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("part", ["a", "1", "a.", "1.", "+1(", "1 ", "@", "a@", "a@b.c_", ":a", "(", "+1 2", "1:2@"])
def test_very_long_texts_take_linear_time(part):
    text = part * (1_000_000 // len(part))
    start = time.process_time()
    personal.likely_spans(text, personal.known_spans(text))
    assert time.process_time() - start < 8


def letters(rng):
    """Made-up letters, most of which end in a number that a format covers."""
    out = []
    for k in range(60):
        a, b = rng.randrange(100, 999), rng.randrange(1000, 9999)
        out.append(f"Dear all, thanks for letter {k}. Phone: +49 30 {a} {b}, or write.")
        out.append(f"We met {k} times, and the order {a}{b}77 was late. Order no. {a}{b}1 is lost.")
        out.append(f"Login from host u{a}@mail.example.com at noon. The the the {b}")
    out += ["Call again. Phone: 030 555 0199, after six.", "Seen from host root@localhost today."]
    return out


def test_cues_reveal_identifiers_of_other_formats(spark):
    texts = letters(random.Random(6))
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "id long, text string, spans int")
    cues = personal.learn_cues(docs)
    assert set(cues) == {(3, "phone :"), (0, "from host")}
    found = docs.select("id", F.explode(personal.personal_spans(F.col("text"), cues)).alias("s")).where("not s.known").collect()
    assert {(r.s.kind, texts[r.id][r.s.start:r.s.end]) for r in found} == {("phone", "030 555 0199"), ("email", "root@localhost")}


def test_copies_do_not_make_a_cue(spark):
    rows = [("Phone: +49 30 1234567",)] * 500 + [("Phone: 030 555 0199",), (None,), ("",)]
    docs = spark.createDataFrame(rows, "text string")
    assert personal.learn_cues(docs) == {} == personal.learn_cues(docs.where("false"))


def test_odd_texts(spark):
    texts = [None, "", "ü😀 a@b.co", "phone : 555 0199 phone : 555-0198x, phone:555.0197"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id long, text string")
    rows = docs.select("id", personal.personal_spans(F.col("text"), {(3, "phone :"): 0.9}).alias("s")).orderBy("id").collect()
    assert [[tuple(s) for s in r.s] for r in rows] == [
        [], [], [("email", 3, 9, True)], [("phone", 8, 16, False), ("phone", 42, 50, False)]]
