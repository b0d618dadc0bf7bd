"""The main text of web pages, without what a site repeats on its pages.

Each element is hashed with all it holds. Spark counts in how many pages of a
host each hash occurs; elements that recur are the site's template and go.
What recurs nowhere, such as adverts drawn anew for each page, goes by the
kind of its element.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.url_rules import url_host
from dockflow.session import saved

#: An element belongs to a template if this many different pages of its host, and this share of them, hold it.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.1
#: Parts into which the pages of each host are spread where they meet its template.
SPREAD = 32

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr br img".split())
#: Elements that never hold the main text.
ASIDE = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg"
    " template textarea".split())
ASIDE_ROLES = frozenset("banner complementary contentinfo dialog form navigation search".split())
#: Last words of class names and ids of such elements.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer"
    " menu nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor"
    " sponsored subscribe".split())
#: A start tag of the first kind ends an open element of the second within the same container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
IN_HEAD = frozenset("noscript object script style template title".split())
CONTAINERS = frozenset("article aside body div dl footer form header html main nav ol section table ul".split())


class Page(HTMLParser):
    """Elements of a page in the order of their start tags, and its text piece by piece."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.attributes = ["#page"], [0], [{}]
        self.digests: list[int | None] = [None]  # None for an element without text
        self.pieces: list[tuple[int, str | None]] = []  # element and text; None ends a block
        self._open, self._held = [0], [[]]
        self.feed(html)
        self.close()
        while self._open:
            self._end()

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.pieces.append((self._open[-1], None if tag == "hr" else " " if tag == "br" else ""))
            return
        if tag not in INLINE:
            self._close_open(ENDS.get(tag, set()) | ({"p"} if tag in IN_HEAD else {"p", "head"}))
            self.pieces.append((self._open[-1], None))
        self.parents.append(self._open[-1])
        self._open.append(len(self.tags))
        self.tags.append(tag)
        self.attributes.append({k: v or "" for k, v in attrs})
        self.digests.append(None)
        self._held.append([])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # "/>" ends only elements that are empty anyway

    def handle_endtag(self, tag):
        for depth in range(len(self._open) - 1, 0, -1):
            found = self.tags[self._open[depth]]
            if found == tag:
                while len(self._open) > depth:
                    self._end()
                return
            if found not in INLINE and (tag in INLINE or tag not in CONTAINERS and found in CONTAINERS):
                return

    def handle_data(self, data):
        self.pieces.append((self._open[-1], data))
        if data.strip():
            self._held[-1].append(" ".join(data.split()))

    def _close_open(self, tags):
        for depth in range(len(self._open) - 1, 0, -1):
            found = self.tags[self._open[depth]]
            if found in tags:
                while len(self._open) > depth:
                    self._end()
            elif found in CONTAINERS:
                return

    def _end(self):
        element, held = self._open.pop(), self._held.pop()
        if held:
            kind = repr((self.tags[element], sorted(self.attributes[element].items()), held))
            digest = blake2b(kind.encode("utf-8", "replace"), digest_size=8).digest()
            self.digests[element] = int.from_bytes(digest, "little", signed=True)
            if self._held:
                self._held[-1].append(digest.hex())
        if self.tags[element] not in INLINE:
            self.pieces.append((self.parents[element], None))

    def main_elements(self) -> tuple[list[bool], list[bool]]:
        """For each element, whether it lies in the page's ``article`` (or else ``main``), and whether it holds one.

        In a page without either, no element does.
        """
        aside = self._inherited([self._is_aside(e, False) for e in range(len(self.tags))])
        for tag in ("article", "main"):
            roots = [e for e, t in enumerate(self.tags) if t == tag and not aside[e]]
            if roots:
                break
        within, holds = [False] * len(self.tags), [False] * len(self.tags)
        for root in roots:
            within[root] = True
            while root and not holds[root]:
                holds[root] = True
                root = self.parents[root]
        return self._inherited(within), holds

    def _inherited(self, marked: list[bool]) -> list[bool]:
        for element in range(1, len(marked)):
            marked[element] = marked[element] or marked[self.parents[element]]
        return marked

    def _is_aside(self, element: int, in_article: bool) -> bool:
        tag, attributes = self.tags[element], self.attributes[element]
        if tag in ASIDE or tag == "header" and not in_article:
            return True
        if tag in ("html", "body", "main") or tag in INLINE:
            return False
        names = [re.split(r"[^a-z]+", name.lower())[-1] for name in
                 [*attributes.get("class", "").split(), attributes.get("id", "")]]
        return attributes.get("role", "").lower() in ASIDE_ROLES or not ASIDE_NAMES.isdisjoint(names)

    def candidates(self) -> tuple[int, list[int]]:
        """Digest of the main text's element, and of each element that may belong to a template.

        Plain paragraphs, headings and lists of an article never do, so articles that a site
        prints on several pages stay whole; neither do parts of a line.
        """
        within, holds = self.main_elements()
        found = {self.digests[e] for e, tag in enumerate(self.tags)
                 if e and self.digests[e] is not None and tag not in INLINE and not holds[e]
                 and tag not in ("html", "body") and (not within[e] or self.attributes[e])}
        main = [self.digests[e] or 0 for e in range(len(self.tags)) if within[e] and holds[e]] or [self.digests[0] or 0]
        return hash(tuple(main)), sorted(found)

    def text(self, template: set[int]) -> str:
        """The main text, one block a line, without elements whose digest is in ``template``."""
        within, holds = self.main_elements()
        only_main = any(within)
        gone = self._inherited([
            not holds[e] and (self._is_aside(e, within[e])
                              or tag not in INLINE and self.digests[e] in template and (not within[e] or bool(self.attributes[e])))
            for e, tag in enumerate(self.tags)])
        blocks, block = [], []
        for element, piece in [*self.pieces, (0, None)]:
            if piece is None:
                blocks.append(" ".join("".join(block).split()))
                block = []
            elif not gone[element] and (within[element] or not only_main):
                block.append(piece)
        return "\n".join(filter(None, blocks))


def _elements(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([Page(html or "").candidates() for html in batch], columns=["page", "elements"])


def _main_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pages, templates in batches:
        yield pd.Series([Page(html or "").text(set() if template is None else set(template.tolist()))
                         for html, template in zip(pages, templates)], dtype=object)


def site_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host`` and ``template``: the hashes of elements that recur on its pages.

    Pages with the same main text count once. As each element is on a share of the pages, a
    template is at most 1 / TEMPLATE_SHARE times as large as a page of the host is on average.
    """
    elements = F.pandas_udf(_elements, "page bigint, elements array<bigint>").asNondeterministic()
    found = pages.select(url_host(F.col(url)).alias("host"), elements(html).alias("found")).where(
        "host <> ''").select("host", "found.page", F.explode(F.array_append("found.elements", F.lit(None))).alias("element"))
    # The row without an element counts the pages of the host.
    counts = saved(found.groupBy("host", "element").agg(F.count_distinct("page").alias("n")), "page-elements")
    sizes = counts.where("element is null").select("host", F.col("n").alias("pages"))
    often = (F.col("n") >= TEMPLATE_PAGES) & (F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    return counts.where(F.col("element").isNotNull() & (F.col("n") >= TEMPLATE_PAGES)).join(sizes, "host").where(
        often).groupBy("host").agg(F.collect_list("element").alias("template"))


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text`` to each page: its main text, one block a line; empty if there is none.

    The main text is that of the page's ``article`` elements, else of ``main``,
    else of the whole page, without the site's template and without menus,
    forms, adverts and the like. Character references are decoded and white
    space within a block becomes one space. Null and empty pages have an empty
    text; pages without a host have no template. Repeated rows stay. A column
    named ``text`` is replaced.
    """
    templates = saved(site_templates(pages, url, html), "site-templates").select(
        F.col("host").alias("_host"), F.col("template").alias("_template"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    placed = pages.withColumns({"_host": url_host(F.col(url)), "_part": F.pmod(F.xxhash64(url, html), F.lit(SPREAD)).cast("int")})
    main_text = F.pandas_udf(_main_text, "string").asNondeterministic()
    return placed.join(templates, ["_host", "_part"], "left").withColumn("text", main_text(html, "_template")).drop("_host", "_part", "_template")
