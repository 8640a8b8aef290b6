"""The main text of web pages.

A page is read into its tree of block elements; inline elements belong to the
block around them. Boosted trees score every node from its tag, the words in
its class, id and role and in those of the elements around it, how much text
and how many links its subtree holds, its depth and its siblings. The scores
are then made consistent over the tree: a node is kept only inside a kept
node, and a container is kept when that gains more over its whole subtree than
dropping it. Kept blocks are joined in page order.

The model is fitted on pages made from templates in this module, where the
main text is known; see ``training_page``.

Defined results: null and empty pages, and pages without main text, give an
empty text; cut-off pages and unclosed elements are read to their end; every
row is read by itself, so repeated rows give equal texts.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.boosting import BoostedTrees, fit_boosted

#: A comment, a declaration, or a tag up to its end or to a quoted ``>``.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\">]*\"|'[^'>]*')*+)(>?)", re.S)

QUOTE_OR_END = re.compile("[>\"']")

#: Elements nested deeper than this count as children of the last one above, as in browsers.
DEEPEST = 512

#: Elements whose content is not text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "iframe", "svg", "object"}

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s "
             "samp small span strike strong sub sup time tt u var wbr br input picture source".split())

VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that end an open paragraph or an open element of their own kind.
ENDS_ITSELF = {"li", "dt", "dd", "tr", "td", "th", "option", "p"}

TAGS = ["article", "main", "section", "nav", "header", "footer", "aside", "form", "ul", "li", "p", "h", "div",
        "table", "blockquote", "pre", "figure", "#text", "body", "dialog"]

#: Words in class, id and role that say what an element is for.
PURPOSES = {
    "main": "article content post entry main story body text prose page blog",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager tabs toc links",
    "advert": "ad ads advert advertisement advertising sponsor sponsored promo promotion banner",
    "side": "sidebar side aside widget related recommended trending popular complementary rail more",
    "comments": "comment comments reply replies discussion disqus thread respond",
    "footer": "footer foot copyright legal contentinfo colophon bottom",
    "header": "header masthead top logo branding topbar",
    "notice": "cookie cookies consent notice alert gdpr newsletter subscribe subscription popup modal overlay "
              "message warning signup paywall",
    "form": "form login search signin register contact",
    "share": "share sharing social follow tools toolbar meta byline tags",
}
_PURPOSE_OF = {word: k for k, words in enumerate(PURPOSES.values()) for word in words.split()}


@lru_cache(10_000)
def purposes(tag: str, attributes: str) -> int:
    """The purposes that an element's attributes name, one bit each."""
    bits = 0
    for value in re.findall(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", attributes):
        for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", value):
            bits |= 1 << _PURPOSE_OF[word.lower()] if word.lower() in _PURPOSE_OF else 0
    same = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form", "dialog": "modal"}
    return bits | (1 << _PURPOSE_OF[same[tag]] if tag in same else 0)


def _tag_end(page: str, at: int, lost: set[int]) -> int:
    """Where the tag around ``at`` ends: after the first ``>`` outside quotes,
    or after the very first where quotes leave none. ``lost`` holds the opening
    quotes known to leave none, so no stretch is read over and over."""
    opened, here = [], at
    while stop := QUOTE_OR_END.search(page, here):
        if stop[0] == ">":
            return stop.end()
        if stop.start() in lost:
            break
        opened.append(stop.start())
        here = page.find(stop[0], stop.end()) + 1
        if not here:
            break
    lost.update(opened)
    return page.index(">", at) + 1


def read_nodes(page: str) -> list[list]:
    """The page's nodes in order: parent, tag, purposes, text parts, link
    characters. Each run of text in a block is a node of its own. The time
    taken grows with the page's length alone, whatever is left unclosed."""
    nodes: list[list] = [[-1, "body", 0, [], 0]]
    open_tags: list[tuple[str, int]] = [("", 0)]
    how_many_open: Counter[str] = Counter()
    lost: set[int] = set()
    # No tag ends after the last ">": what follows is text, up to a comment.
    tags_end = page.rfind(">") + 1
    comment = page.find("<!--", tags_end)
    links, at, run, end = 0, 0, None, len(page) if comment < 0 else comment

    def around() -> int:
        return open_tags[min(len(open_tags) - 1, DEEPEST)][1]

    def add(part: str) -> None:
        nonlocal run
        if run is None:
            if part.isspace():
                return
            run = len(nodes)
            nodes.append([around(), "#text", 0, [], 0])
        nodes[run][3].append(part)
        nodes[run][4] += len(part) if links else 0

    while at < end:
        found = MARKUP.search(page, at, tags_end)
        if found is None:
            add(page[at:end])
            break
        if found.start() > at:
            add(page[at:found.start()])
        at, tag = found.end(), found[2]
        if tag is None:
            if at == tags_end and found[0].startswith("<!--") and not found[0].endswith("-->"):
                break
            continue
        tag, attributes = tag.lower(), found[3]
        if not found[4]:
            at = _tag_end(page, at, lost)
            attributes = page[found.start(3):at - 1]
        if tag in HIDDEN:
            if not found[1] and not (tag == "svg" and attributes.endswith("/")):
                close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at, tags_end)
                at = close.end() if close else end
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if found[1] else 1
            elif tag == "br" and run is not None:
                nodes[run][3].append("\n")
            continue
        run, links = None, 0
        if found[1]:
            while how_many_open[tag]:
                closed = open_tags.pop()[0]
                how_many_open[closed] -= 1
                if closed == tag:
                    break
            continue
        if open_tags[-1][0] == "p" or (tag in ENDS_ITSELF and open_tags[-1][0] == tag):
            how_many_open[open_tags.pop()[0]] -= 1
        if tag in VOID or tag in ("html", "body", "head"):
            continue
        nodes.append([around(), tag, purposes(tag, attributes), [], 0])
        open_tags.append((tag, len(nodes) - 1))
        how_many_open[tag] += 1
    return nodes


def node_features(pages: list[list[list]]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Features and parents of all nodes of some pages, and the nodes of each
    depth. Parents come before their children."""
    starts = np.cumsum([0, *map(len, pages)])
    parent = np.concatenate([np.array([n[0] for n in p]) + s for p, s in zip(pages, starts)])
    roots = starts[:-1]
    parent[roots] = roots
    flat = [n for p in pages for n in p]
    tag = np.array([TAGS.index(t) if (t := "h" if re.match(r"h\d$", n[1]) else n[1]) in TAGS else 12 for n in flat])
    own = np.array([n[2] for n in flat])
    text = np.array([sum(map(len, n[3])) for n in flat], float)
    link = np.array([n[4] for n in flat], float)
    stops = np.array([sum(p.count(".") + p.count(",") for p in n[3]) for n in flat], float)
    levels, depth = [roots], np.full(len(flat), -1)
    depth[roots] = 0
    while True:
        next_level = np.flatnonzero((depth < 0) & (depth[parent] == len(levels) - 1))
        if not len(next_level):
            break
        depth[next_level] = len(levels)
        levels.append(next_level)
    nodes, paragraphs = np.ones(len(flat)), (tag == TAGS.index("p")).astype(float)
    for level in levels[:0:-1]:
        for total in (text, link, stops, nodes, paragraphs):
            np.add.at(total, parent[level], total[level])
    around = own.copy()
    above = np.zeros((len(flat), len(TAGS)), bool)
    for level in levels[1:]:
        around[level] |= around[parent[level]]
        above[level] = above[parent[level]]
        above[level, tag[parent[level]]] = True
    children = np.bincount(parent, minlength=len(flat)) - (parent == np.arange(len(flat)))
    order = np.zeros(len(flat))
    seen: dict[int, int] = {}
    for k, p in enumerate(parent.tolist()):
        order[k] = seen[p] = seen.get(p, -1) + 1
    page_text = text[roots][np.repeat(np.arange(len(pages)), np.diff(starts))]
    bits = 1 << np.arange(len(PURPOSES))
    features = np.column_stack([
        tag[:, None] == np.arange(len(TAGS)), above[:, :10], (own[:, None] & bits) > 0, (around[:, None] & bits) > 0,
        np.log1p(text), link / np.maximum(text, 1), stops / np.maximum(text, 1), text / nodes, np.log1p(nodes),
        np.log1p(paragraphs), text / np.maximum(page_text, 1), text / np.maximum(text[parent], 1), depth,
        children[parent], order / np.maximum(children[parent], 1), order,
    ]).astype(np.float32)
    return features, parent, levels[1:]


def keep_nodes(log_odds: np.ndarray, parent: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The consistent choice of greatest total: nothing is kept inside a
    dropped node."""
    gain = log_odds.copy()
    for level in levels[::-1]:
        np.add.at(gain, parent[level], np.maximum(gain[level], 0))
    kept = gain > 0
    for level in levels:
        kept[level] &= kept[parent[level]]
    return kept


def training_page(rng: random.Random) -> tuple[str, set[str]]:
    """A page made from random templates, and its main blocks. Every block
    starts with a number of its own, by which it is recognised."""
    blocks, count = set(), iter(range(10 ** 6))
    syllables = ["an", "the", "re", "ti", "on", "lo", "mi", "ka", "su", "ber", "é", "sch"]

    def words(low, high, main=False):
        some = " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))
        number = f"n{next(count)}n"
        if main:
            blocks.add(number)
        return f"{number} " + re.sub(" ", lambda _: rng.choice([" "] * 9 + [", ", ". "]), some) + "."

    def element(names, purpose, inner):
        tag = rng.choice(names)
        named = rng.choice(PURPOSES[purpose].split())
        mark = rng.choice([f' class="{named}"', f' id="{named}"', f' class="x-{named} box"', ""])
        if tag == "div" and not mark and purpose != "main":
            mark = f' class="{named}"'
        return f"<{tag}{mark}>{inner}</{tag}>"

    def items(low, high):
        return "<ul>" + "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(rng.randint(low, high))) + "</ul>"

    def boilerplate():
        kind = rng.randrange(9)
        if kind == 0:
            return element(["nav", "div"], "menu", items(2, 12))
        if kind == 1:
            return element(["div", "aside", "section"], "advert", words(2, 30))
        if kind == 2:
            return element(["aside", "div"], "side", f"<h3>{words(1, 4)}</h3>" + rng.choice(
                [items(2, 8), f"<p>{words(5, 60)}</p>"]))
        if kind == 3:
            return element(["div", "section"], "notice", rng.choice(["{}", "<p>{}</p>"]).format(words(4, 40))
                           + rng.choice(["", f"<button>{words(1, 2)}</button>"]))
        if kind == 4:
            return element(["form", "div"], "form", f"<label>{words(1, 4)}</label><input><button>{words(1, 2)}</button>")
        if kind == 5:
            return element(["div", "ul"], "share", items(2, 5))
        said = "".join(element(["div", "li", "article"], "comments", f"<p>{words(3, 80)}</p>")
                       for _ in range(rng.randint(1, 6)))
        return element(["section", "div"], "comments", f"<h3>{words(1, 3)}</h3>" + said)

    body = [f"<h{rng.choice([1, 1, 2])}>{words(1, 14, True)}</h1>"] if rng.random() < 0.85 else []
    for _ in range(rng.choice([0, 1, 1, 2, 4, 8, 20])):
        text = words(*rng.choice([(1, 4), (5, 40), (30, 200)]), True)
        body.append(rng.choice(["<p>{}</p>"] * 8 + ["<p><b>{}<br>", "<div>{}</div>", "<blockquote>{}</blockquote>",
                                                    "<ul><li>{}</li></ul>", "<h2>{}</h2>", "<pre>{}</pre>", "{}"]).format(text))
        if rng.random() < 0.06:
            body.append(boilerplate())
    main = element(rng.choice([["article"], ["main"], ["div", "section"]]), "main", "".join(body))
    if rng.random() < 0.3:
        main = f"<div{rng.choice(['', ' class=wrapper', ' id=container'])}>{main}{boilerplate() if rng.random() < .5 else ''}</div>"
    top = element(["header", "div"], "header", rng.choice(["", f"<h1>{words(1, 4)}</h1>"]) + rng.choice(
        [words(1, 6), element(["nav", "div"], "menu", items(2, 9))]))
    bottom = element(["footer", "div"], "footer", rng.choice(["{}", "<p>{}</p>"]).format(
        rng.choice(["&copy; ", ""]) + words(2, 40)))
    parts = [boilerplate() for _ in range(rng.randint(0, 3))]
    page = [top if rng.random() < 0.6 else "", *parts, main, *[boilerplate() for _ in range(rng.randint(0, 3))],
            bottom if rng.random() < 0.85 else ""]
    return f"<html><head><title>{words(1, 5)}</title></head><body>{''.join(page)}</body></html>", blocks


def fit_extractor(pages: int = 500, seed: int = 1) -> BoostedTrees:
    """The model, from ``pages`` template pages. A node counts as main when
    it is a main block or holds one."""
    rng = random.Random(seed)
    made = [training_page(rng) for _ in range(pages)]
    read = [read_nodes(page) for page, _ in made]
    features, parent, levels = node_features(read)
    wanted = np.array([any(m in blocks for m in re.findall(r"n\d+n", "".join(n[3])))
                       for nodes, (_, blocks) in zip(read, made) for n in nodes])
    for level in levels[::-1]:
        np.logical_or.at(wanted, parent[level], wanted[level])
    return fit_boosted(features, wanted.astype(float))


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page."""
    read = [read_nodes(page or "") for page in pages]
    features, parent, levels = node_features(read)
    kept = iter(keep_nodes(model.log_odds(features), parent, levels).tolist())
    out = []
    for nodes in read:
        chosen = [" ".join(html.unescape("".join(n[3])).split()) for n, keep in zip(nodes, kept) if keep and n[3]]
        out.append(" ".join(filter(None, chosen)))
    return out


def main_text(page: Column, model: BoostedTrees, at_once: int = 200) -> Column:
    """The main text of each whole page in a column of HTML."""
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([text for k in range(0, len(pages), at_once)
                          for text in main_texts(list(pages[k:k + at_once]), model)], dtype=object)

    return F.pandas_udf(of, "string")(page)
