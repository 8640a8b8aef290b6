"""URL verdicts from rules and from path templates learned for every host.

A host's paths form a tree of segments. Level by level, a segment becomes a
wildcard unless its branch's share of bad pages differs from that of the other
branches at its place by more than chance. The more branches a place has, the
clearer the difference must be, so that identifiers do not stand out by luck.
Below the first levels, only branches that differ are told apart, at any depth,
and ``/**`` stands for the rest. What remains are templates such as ``/en/*``; a
template is blocked when its share of good pages among labelled ones, smoothed
towards the share that unknown hosts are given, is too low.

Only counts per path go through the tree, so a host with most of the pages
costs as much as its distinct paths.

Defined results: a null url, or one without ``://``, has an empty host and
path and is judged like a host of that name; templates without labels are
allowed; repeated rows count as often as they occur.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import unused
from orderlake.plans.workspace import shared_root

#: Segments that every template spells out; deeper ones only as far as branches differ.
DEPTH = 3

#: The chance that any of a place's branches stands out though all are alike.
BY_LUCK = 0.05

#: Words in a host or path that mark a page as unwanted.
BAD_WORDS = ["ads", "adult", "bet", "bets", "betting", "casino", "casinos", "escort", "gambling", "pills",
             "poker", "porn", "sex", "slots", "spam", "track", "tracker", "viagra", "warez", "xxx"]


def split_url(url: Column) -> tuple[Column, Column]:
    """The host, its letters A to Z in lower case, and the path of a url."""
    def part(k: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", k), F.lit(""))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null. A rule is a host and the start
    of a path, and fits the host's subdomains too."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), rule))
    return F.coalesce(*found, F.lit(None).cast("string"))


def has_bad_word(host: Column, path: Column) -> Column:
    """Whether a url holds one of ``BAD_WORDS`` as a whole word."""
    return F.concat_ws("/", host, path).rlike(rf"(?i)(?<![a-z0-9])({'|'.join(BAD_WORDS)})(?![a-z0-9])")


def _mixture(bad: Column, pages: Column) -> Column:
    """How mixed some pages are: their number times the entropy of the bad share."""
    def term(n: Column) -> Column:
        return F.when(n > 0, n * F.log(n)).otherwise(0.0)

    return term(pages) - term(bad) - term(pages - bad)


def _next_level(paths: DataFrame, level: int) -> DataFrame:
    """``paths`` with the segment at ``level``, or a wildcard, added to the template."""
    paths = paths.withColumn("segment", F.get("segments", F.lit(level)))
    place = ["host", "template"]
    branches = paths.where("segment is not null").groupBy(*place, "segment").agg(
        F.sum("labelled").alias("n"), F.sum("bad").alias("k"))
    places = branches.groupBy(*place).agg(
        F.count("*").alias("values"), F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    # The log likelihood ratio of two shares, the branch's and the others', against one.
    gain = (_mixture(F.col("all_k"), F.col("all_n")) - _mixture(F.col("k"), F.col("n"))
            - _mixture(F.col("all_k") - F.col("k"), F.col("all_n") - F.col("n")))
    steps = branches.join(places, place).where(gain > F.log(F.col("values") / BY_LUCK)).select(
        *place, "segment", F.col("segment").alias("step"))
    step = F.when(F.col("segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("step", F.lit("*"))))
    return (paths.join(steps, [*place, "segment"], "left")
            .withColumn("template", F.concat("template", step)).drop("segment", "step"))


def path_templates(urls: DataFrame, depth: int = DEPTH) -> DataFrame:
    """host, path, template for every distinct path, with the path's counts:
    ``labelled`` pages and ``bad`` ones. ``urls`` has host, path and ``is_bad``
    (null: unlabelled)."""
    shared_root(urls.sparkSession)
    paths = (urls.groupBy("host", "path")
             .agg(F.count("is_bad").alias("labelled"), F.count_if("is_bad").alias("bad"))
             .withColumns({"segments": F.array_remove(F.split("path", "/"), ""), "template": F.lit("")}))
    for level in range(depth):
        paths = _next_level(paths, level)
    done, level = [], depth
    while True:
        # Pages less mixed than this have no branch that could pass the test for a difference.
        deeper = F.size("segments") > level
        mixed = (paths.where(deeper).groupBy("host", "template")
                 .agg(_mixture(F.sum("bad"), F.sum("labelled")).alias("mixture"))
                 .where(F.col("mixture") > F.log(F.lit(2 / BY_LUCK))))
        paths = (paths.join(mixed, ["host", "template"], "left")
                 .withColumn("more", deeper & F.col("mixture").isNotNull()).drop("mixture").checkpoint())
        done.append(paths.where("not more").withColumn(
            "template", F.concat("template", F.when(deeper, "/*").otherwise(""))))
        paths = paths.where("more")
        if paths.isEmpty():
            break
        paths = _next_level(paths, level)
        level += 1
    tail = rf"(?s)^((?:/[^/]*){{{depth}}}.*?)(?:/\*)+\z"
    return reduce(DataFrame.unionByName, done).withColumn(
        "template", F.regexp_replace("template", tail, "$1/**")).drop("segments", "more")


def judge_urls(pages: DataFrame, rules: dict[str, str], least_purity: float = 0.5,
               prior: float = 0.8, weight: float = 2.0, is_bad: Column | None = None) -> DataFrame:
    """``pages`` (with url) with host, path, rule, template and verdict, in
    place of columns of these names.

    ``is_bad`` is the pages' label: true, false, or null where nobody has
    judged the page. Without it, words in the url stand in for labels.
    ``rules`` maps a rule to ``allow`` or ``block``. A template's purity is its
    share of good labelled pages with ``weight`` pages of purity ``prior`` added.
    """
    host, path = split_url(F.col("url"))
    label = has_bad_word(host, path) if is_bad is None else is_bad.cast("boolean")
    paths = path_templates(pages.select(host.alias("host"), path.alias("path"), label.alias("is_bad")))
    known = pages.drop("host", "path", "rule", "template", "verdict").withColumns({"host": host, "path": path})
    learned, = unused(known, "learned")
    purity = (F.sum(F.col("labelled") - F.col("bad")) + weight * prior) / (F.sum("labelled") + weight)
    verdicts = paths.groupBy("host", "template").agg(
        F.when(purity < least_purity, "block").otherwise("allow").alias(learned))
    judged = known.join(paths.join(verdicts, ["host", "template"]).select("host", "path", "template", learned),
                        ["host", "path"])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = reduce(lambda so_far, kv: so_far.when(F.col("rule") == kv[0], kv[1]), rules.items(),
                     F.when(F.lit(False), ""))
    return judged.withColumn("rule", rule).withColumn("verdict", F.coalesce(by_rule, learned)).drop(learned)
