"""Personal data in texts: known formats, and identifiers learned from context.

E-mail addresses, IP addresses, card numbers and international phone numbers
are found by their format. These are the seeds: the two words or signs before
each one are its cue, such as "phone :". Cues and identifiers form a graph, with a link
wherever a cue stands before an identifier. Spark scores it in turns: a cue is
trusted by the share of its occurrences that trusted identifiers follow, and an
identifier of another format is trusted when trusted cues precede it. Cues that
stay above ``TRUSTED`` then reveal identifiers which no format covers, such as
phone numbers without a country code or hosts without a domain.

A cue needs ``SEEDS`` different seeds at least, and a share of ``SHARE`` of all
links between cues and seeds of its kind. That share bounds the number of cues that tasks are
sent at 1 / ``SHARE`` per kind, however large the corpus is.

Defined results: null and empty texts hold nothing; positions count
characters, the end is the first one after the identifier; spans of different
known formats may overlap, learned ones overlap no other span; copies of a
text do not make its cues more trusted, since seeds count once each.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.plans.workspace import shared_root

KINDS = ["email", "ip", "card", "phone"]

SEEDS, SHARE, TRUSTED, TURNS = 5, 1e-5, 0.8, 3

# Runs are taken whole and never given back, with what makes them an
# identifier as an optional group: a search stays linear in any text.
_KNOWN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}

# What identifiers of each kind may look like where a cue announces them, and
# how many digits they have. They do not start or end within a word.
_LIKELY = {
    "email": re.compile(r"[^\s@<>(),;:\"']++(@[^\s@<>(),;:\"']*+(?<=\w))?"),
    "ip": re.compile(r"[0-9A-Fa-f]{1,4}+((?::[0-9A-Fa-f]{0,4}+){3,7}+)?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"([(0-9](?:[ ()./-]{0,2}[0-9])++)"),
}
_DIGITS = {"email": (0, 254), "ip": (1, 32), "card": (8, 34), "phone": (6, 15)}

#: A character that every identifier of the kind holds; texts without it need no search.
_SIGNS = {"email": "@", "ip": ".", "phone": "+"}

_COLONS = re.compile(":[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]{0,4}:")

_TOKEN = re.compile(r"\w+|[^\w\s]")


def _luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    """What a format says beyond its characters."""
    if kind == "ip":
        return all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in found.split("."))
    if kind == "email":
        return True
    count = sum(map(str.isdigit, found))
    if kind == "phone":
        return 10 <= count <= 15
    return 14 <= count <= 19 and _luhn(re.sub("[ -]", "", found))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in ``KINDS``, end) of all identifiers of a
    known format, in order."""
    out = []
    for k, kind in enumerate(KINDS):
        if _SIGNS.get(kind, "") in text:
            out += [(m.start(), k, m.end()) for m in _KNOWN[kind].finditer(text) if m[1] and _holds(kind, m[0])]
    return sorted(out)


def cue(text: str, start: int) -> str | None:
    """The two words or signs before a place in a text."""
    before = _TOKEN.findall(text[max(0, start - 100):start].lower())[-2:]
    return " ".join(before) if len(before) == 2 else None


def likely_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Places that could be identifiers of some kind, apart from known ones."""
    starts, ends = [s for s, _, _ in known], list(accumulate((e for _, _, e in known), max))
    out = []
    for k, kind in enumerate(KINDS):
        if kind == "email" and "@" not in text or kind == "ip" and not _COLONS.search(text):
            continue
        fewest, most = _DIGITS[kind]
        for m in _LIKELY[kind].finditer(text):
            start, end = m.span()
            if not m[1] or not fewest <= sum(map(str.isdigit, m[0])) <= most:
                continue
            before = bisect_left(starts, end) - 1
            within = any(map(str.isalnum, text[start - 1:start] + text[end:end + 1]))
            if not within and (before < 0 or ends[before] <= start):
                out.append((start, k, end))
    return sorted(out)


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every link between a cue and an identifier, with its number of uses."""
    for pdf in batches:
        found: Counter = Counter()
        for text in pdf["text"]:
            known = known_spans(text)
            for spans, seed in [(known, True), (likely_spans(text, known), False)]:
                found.update((k, cue(text, s), text[s:e], seed) for s, k, e in spans)
        yield pd.DataFrame([(*link, n) for link, n in found.items() if link[1]],
                           columns=["kind", "cue", "identifier", "seed", "uses"])


def _occurrences(cues: set[str]):
    """How often a task's texts hold each cue, whatever follows it."""
    firsts = {c.split(" ")[0] for c in cues}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for pdf in batches:
            for text in pdf["text"]:
                tokens = _TOKEN.findall(text.lower())
                found.update(c for a, b in zip(tokens, tokens[1:]) if a in firsts and (c := f"{a} {b}") in cues)
        yield pd.DataFrame(list(found.items()), columns=["cue", "occurrences"])

    return count


def learn_cues(docs: DataFrame) -> dict[tuple[int, str], float]:
    """The trusted cues of a corpus with a ``text`` column: their kind (its
    place in ``KINDS``) and words, and how far each is trusted."""
    shared_root(docs.sparkSession)
    texts = docs.where(F.length("text") > 0).select("text")
    links = (texts.mapInPandas(_links, "kind int, cue string, identifier string, seed boolean, uses long")
             .groupBy("kind", "cue", F.xxhash64("identifier").alias("identifier"))
             .agg(F.max("seed").alias("seed"), F.sum("uses").alias("uses")).checkpoint())
    seeds = links.where("seed").groupBy("kind", "cue").count()
    needed = {r.kind: max(SEEDS, SHARE * r.links) for r in seeds.groupBy("kind").agg(F.sum("count").alias("links")).collect()}
    enough = [F.when(F.col("kind") == kind, F.col("count") >= least) for kind, least in needed.items()]
    cues = {r.cue for r in seeds.where(F.coalesce(*enough, F.lit(False))).collect()}
    if not cues:
        return {}
    totals = (texts.mapInPandas(_occurrences(cues), "cue string, occurrences long")
              .groupBy("cue").agg(F.sum("occurrences").alias("occurrences")))
    links = links.join(F.broadcast(totals), "cue").checkpoint()
    trust = links.withColumn("trust", F.col("seed").cast("double"))
    for turn in range(TURNS):
        # One more occurrence than seen, so that rare cues are trusted less.
        cued = trust.groupBy("kind", "cue").agg(
            (F.sum(F.col("uses") * F.col("trust")) / (F.greatest(F.sum("uses"), F.max("occurrences")) + 1)).alias("score"))
        if turn < TURNS - 1:
            scored = links.join(cued, ["kind", "cue"])
            believed = scored.groupBy("kind", "identifier").agg(
                F.when(F.max("seed"), 1.0).otherwise(1 - F.exp(F.sum(F.log1p(-F.col("score"))))).alias("trust"))
            trust = links.join(believed, ["kind", "identifier"]).checkpoint()
    good = cued.where(F.col("score") >= TRUSTED).join(seeds.where(F.coalesce(*enough, F.lit(False))), ["kind", "cue"], "left_semi")
    return {(r.kind, r.cue): r.score for r in good.collect()}


def personal_spans(text: Column, cues: dict[tuple[int, str], float]) -> Column:
    """All personal data of each whole text by start: kind, start, end, and
    whether its format is ``known``."""
    def spans(texts: pd.Series) -> pd.Series:
        out = []
        for value in texts:
            value = value or ""
            known, last = known_spans(value), 0
            found = [(s, k, e, True) for s, k, e in known]
            for s, k, e in likely_spans(value, known) if cues else []:
                if s >= last and (k, cue(value, s)) in cues:
                    found.append((s, k, e, False))
                    last = e
            out.append([{"kind": KINDS[k], "start": s, "end": e, "known": seed} for s, k, e, seed in sorted(found)])
        return pd.Series(out, dtype=object)

    return F.pandas_udf(spans, "array<struct<kind: string, start: long, end: long, known: boolean>>")(text)
