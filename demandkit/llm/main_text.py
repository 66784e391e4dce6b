"""Extract the main text of web pages by wrapper induction.

Pages of one host are built from one template. Their element trees are aligned
by simple tree matching and merged into the host's wrapper, in which texts that
stay the same belong to the template and slots whose text varies hold content.
Partitions build partial wrappers, which are merged in a tree, so a host with
most of the pages needs no task of its own. Varying slots that by their element
or name are menus, adverts, comments and the like are left out as well, unless
they hold the page's article or, under a name that says little, most of the text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.page_tree import Node, is_inline, merged, pairs, parse, plain, runs, text_key, wrapper_of
from demandkit.llm.storage import saved

#: A host's wrapper says what is template once it has seen this many pages.
LEAST_PAGES = 3
#: Hosts whose wrappers a task holds at a time, and partial wrappers merged at a time.
HELD_HOSTS, FAN_IN = 2_000, 200
_ASIDE_TAGS = frozenset("nav header footer aside form button select dialog menu head script style noscript template "
                        "iframe svg textarea title object".split())
#: Words that mark an aside wherever they stand in a name.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus gdpr newsletter pagination popular popup promo promoted promotion recommended related replies reply "
    "respond share sharing skyscraper sponsor sponsored subscribe subscription".split())
#: Words that name parts of a layout: they count only in names made of nothing but such words and places.
_LAYOUT_WORDS = frozenset(
    "banner complementary contentinfo footer header login menu modal nav navbar navigation notice notices notification "
    "search sidebar signup social tags toolbar widget widgets".split())
_PLACES = frozenset(
    "area bar bottom box container global item items left links list main page primary right secondary section site top "
    "wrap wrapper".split())
#: Names that start like this tell what else a page has.
_ELSEWHERE = ("has", "no", "with", "without")
_MAIN_TAGS = frozenset(("article", "main"))


def _host() -> Column:
    return F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def _named_aside(names: str) -> str | None:
    """What an element's names say: 'aside', 'layout' (maybe an aside) or nothing."""
    found = None
    for name in names.split():
        words = re.split("[_-]+", name)
        if words[0] in _ELSEWHERE:
            continue
        if not _ASIDE_WORDS.isdisjoint(words):
            return "aside"
        if not _LAYOUT_WORDS.isdisjoint(words) and _PLACES.union(_LAYOUT_WORDS).issuperset(words):
            found = "layout"
    return found


class _Page:
    """A page's elements with the length of their text and the number of article and main elements they hold."""

    def __init__(self, root: Node):
        self.root, self.held = root, {}
        self._weigh(root)
        self.articles = self.held[id(root)][1]
        self.has_main = self._has_main(root)

    def _weigh(self, node: Node) -> tuple[int, int]:
        length, articles = 0, int(node.tag in _MAIN_TAGS)
        for child in node.inside:
            more = (len(child), 0) if isinstance(child, str) else self._weigh(child)
            length, articles = length + more[0], articles + more[1]
        self.held[id(node)] = length, articles
        return length, articles

    def aside(self, node: Node, main: Node | None) -> bool:
        """Whether an element is no content; ``main`` is the article or main element around it."""
        if node.tag in _ASIDE_TAGS:
            return not (main and node.tag == "header")  # an article's own header holds its title
        kind = _named_aside(node.names) if node.names and node.tag != "body" else None
        length, articles = self.held[id(node)]
        if not kind or not main and articles and articles == self.articles:
            return False
        return kind == "aside" or 2 * length <= self.held[id(main or self.root)][0]

    def _has_main(self, node: Node) -> bool:
        return any(isinstance(c, Node) and not self.aside(c, None) and (c.tag in _MAIN_TAGS or self._has_main(c))
                   for c in node.inside)


def main_text(page: str | None, wrapper: dict | None = None) -> str:
    """The page's main text, its blocks joined by single spaces; empty if there is none.

    ``wrapper`` is that of the page's host. Without one, or with one of too few
    pages, only elements and names tell what is no content. An article or main
    element, if the page has one, holds the content. What stays the same inside
    it is template too if at least half of the host's pages have it: a few copies
    of one article don't make its text a template. If that leaves nothing, the
    element is read without the wrapper.
    """
    tree = _Page(parse(page or ""))
    known = wrapper if wrapper and wrapper["pages"] >= LEAST_PAGES else None

    def read(by: dict | None) -> str:
        pieces: list[str] = []
        _collect(tree, tree.root, by, not tree.has_main, None, pieces, max(LEAST_PAGES, -(-by["pages"] // 2)) if by else 0)
        return plain("".join(pieces))

    return read(known) or (read(None) if known and tree.has_main else "")


def _collect(tree: _Page, node: Node, wrapper: dict | None, wanted: bool, main: Node | None, pieces: list[str],
             least_in_main: int) -> None:
    found = runs(node)
    known: dict[int, dict] = {}
    if wrapper:
        ours = [wrapper_of(*run) for run in found] if [r[0] for r in found] != [w["label"] for w in wrapper["inside"]] else None
        same = ((i, i) for i in range(len(found))) if ours is None else pairs(ours, wrapper["inside"])
        known = {id(n): wrapper["inside"][b] for a, b in same for n in found[a][1]}
    own = [c for c in node.inside if isinstance(c, str) and c.strip()]
    # Where part of an element's own text varies, all of it is content, the words in its inline elements too.
    least = least_in_main if main else LEAST_PAGES
    template = bool(own) and wrapper is not None and all(_constant(t, wrapper, least) for t in own)
    for child in node.inside:
        if isinstance(child, str):
            if wanted and not template:
                pieces.append(child)
            continue
        gap = "" if is_inline(child.tag) else " "
        pieces.append(gap)
        if not tree.aside(child, main):
            around = main or (child if child.tag in _MAIN_TAGS else None)
            part = None if own and not template and is_inline(child.tag) else known.get(id(child))
            _collect(tree, child, part, wanted or around is not None, around, pieces, least_in_main)
        pieces.append(gap)


def _constant(text: str, wrapper: dict, least: int) -> bool:
    """Whether a text stands at this place on all of the host's pages that have the place, ``least`` or more."""
    return bool(wrapper["texts"]) and wrapper["pages"] >= least \
        and wrapper["texts"].get(text_key(text)) == wrapper["pages"]


def _partial_wrappers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[str, dict] = {}
    for frame in frames:
        for host, page in zip(frame["host"], frame["html"]):
            new = wrapper_of("page", [parse(page)])
            held[host] = merged(held[host], new) if host in held else new
            if len(held) >= HELD_HOSTS:
                yield _as_rows(held)
                held = {}
    yield _as_rows(held)


def _as_rows(held: dict[str, dict]) -> pd.DataFrame:
    return pd.DataFrame({"host": list(held), "wrapper": [json.dumps(w) for w in held.values()]}, dtype=object)


def _merge_group(rows: pd.DataFrame) -> pd.DataFrame:
    found = None
    for text in sorted(rows["wrapper"]):
        found = merged(found, json.loads(text)) if found else json.loads(text)
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(_without_single_page(found))]})


def _without_single_page(wrapper: dict) -> dict:
    """Drop what only one of many pages has: it says nothing about the template and lets wrappers grow."""
    inside = [_without_single_page(w) for w in wrapper["inside"] if wrapper["pages"] < 50 or w["pages"] > 1]
    return wrapper | {"inside": inside}


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host of ``pages`` (``url``, ``html``): ``host`` and its ``wrapper`` as JSON.

    Pages without a host or html teach nothing.
    """
    seen = pages.select(_host().alias("host"), "html").where("host <> '' AND html IS NOT NULL")
    partial = saved(seen.mapInPandas(_partial_wrappers, "host string, wrapper string"), "wrappers")
    most = partial.groupBy("host").count().agg(F.max("count")).first()[0] or 0
    while most > 1:
        groups = -(-most // FAN_IN)
        partial = saved(partial.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(groups))).groupBy("host", "part")
                        .applyInPandas(_merge_group, "host string, wrapper string"), "wrappers")
        most = groups if groups > 1 else 1
    return partial


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url`` and ``text``.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Character references are decoded, white space inside a block becomes one
    space, and blocks follow each other in page order. A null or empty page has
    an empty text; a page whose url names no host is read without a wrapper.
    Repeated rows stay repeated. An empty table gives an empty result.
    """
    pages = pages.select("page_id", "url", "html")
    wrappers = host_wrappers(pages).withColumnRenamed("host", "of")

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, wrapper = None, None
        for frame in frames:
            texts = []
            for page, stored in zip(frame["html"], frame["wrapper"]):
                if stored != last:
                    last, wrapper = stored, json.loads(stored) if stored else None
                texts.append(main_text(page, wrapper))
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts})

    return (pages.join(wrappers, _host() == F.col("of"), "left").select("page_id", "url", "html", "wrapper")
            .mapInPandas(extract, "page_id long, url string, text string"))
