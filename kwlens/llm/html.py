"""Main text of web pages, found by how much text their lines hold per tag.

The standard library's parser streams a page's tags and text. Each block of text is one line; its
text-to-tag ratio is smoothed over its neighbours, and a threshold between the low and the high
ratios splits the page into navigation and content. The container with most of the content is the
article, with what stands around it up to the first lists of links; all its text counts, short
headings too, but for parts that say they are something else.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements without readable text.
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas", "math"}
# Elements that are never part of an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
# What may stand in a head; anything else ends it, as its end tag may be left out.
HEAD_PARTS = {"base", "link", "meta", "title", "noscript", "script", "style", "template"}
# Class names and ids that mark other things than the article.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus "
    "footer form header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside them in a name: "site-footer" marks a footer, "with-sidebar" no sidebar.
PLACES = set(
    "site page main global top bottom left right primary secondary post posts entry article articles links link list "
    "area section block box bar container wrapper wrap inner".split()
)
# Elements that begin and end a block of text.
BLOCKS = set(
    "address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html li main ol option p pre section summary table tbody td tfoot th thead tr ul".split()
) | ASIDE
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A new one of these ends an open one, as their end tags may be left out.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ARTICLES = {"article", "main"}
# Elements that can hold a whole article, unlike a paragraph or a list item.
CONTAINERS = ARTICLES | {"html", "body", "div", "section", "center", "form", "td"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Neighbours on each side that the smoothing looks at.
RADIUS = 2
SPACE = re.compile(r"\s+")


def names_aside(names: str) -> bool:
    """Whether one of these class names or ids, taken whole, says that its element is not the article."""
    words = (set(re.split(r"[^a-z]+", name)) - {""} for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split())
    return any(not w.isdisjoint(ASIDE_NAMES) and w <= ASIDE_NAMES | PLACES for w in words)


class Line(NamedTuple):
    text: str
    tags: int
    inside: tuple[int, ...]  # numbers of the open elements, from the outside in
    heading: bool
    linked: bool  # most of it is links


class PageLines(HTMLParser):
    """Collects the blocks of text of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []  # tag, number of the element
        self.lines: list[Line] = []
        self.articles: set[int] = set()
        self.containers: set[int] = set()
        self.asides: set[int] = set()
        # Elements that only a name or a form makes aside; both also stand around whole pages.
        self.doubtful: set[int] = set()
        self.titles: set[int] = set()
        self.text: list[str] = []
        self.tags = self.elements = self.silent = self.linked = 0

    def end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            heading = any(e[0] in HEADINGS for e in self.open)
            self.lines.append(Line(text, self.tags, tuple(e[1] for e in self.open), heading, self.linked * 2 > len(text)))
            self.tags = 0
        self.text, self.linked = [], 0

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()
            self.silent -= 1

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag not in HEAD_PARTS:
            self.end_head()
        if tag in BLOCKS:
            self.end_line()
        if tag in VOID:
            return
        if tag in SELF_CLOSING and self.open and self.open[-1][0] in SELF_CLOSING[tag]:
            self.open.pop()
        names = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden")}
        self.elements += 1
        if (
            (tag in ASIDE and tag != "form")
            or names.get("role", "").lower() in ASIDE_ROLES
            or "hidden" in names
            or names.get("aria-hidden") == "true"
        ):
            self.asides.add(self.elements)
        elif tag == "form" or (tag not in ("html", "body") and names_aside(f"{names.get('class', '')} {names.get('id', '')}")):
            self.doubtful.add(self.elements)
        self.open.append((tag, self.elements))
        self.silent += tag in SILENT
        if tag in ARTICLES:
            self.articles.add(self.elements)
        if tag in CONTAINERS:
            self.containers.add(self.elements)
        if tag == "h1":
            self.titles.add(self.elements)

    def handle_startendtag(self, tag, attrs):
        # In HTML the slash of <div/> means nothing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.silent -= sum(e[0] in SILENT for e in self.open[i:])
                del self.open[i:]
                return
            # An inline end tag cannot close a block, nor any end tag an article.
            if self.open[i][0] in ARTICLES or (tag not in BLOCKS and self.open[i][0] in BLOCKS):
                if tag not in ("body", "html", "div", "section", "main", "article"):
                    return

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not self.silent:
            self.text.append(data)
            if any(e[0] == "a" for e in self.open):
                self.linked += len(data.strip())


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to content: their smoothed ratio lies in the upper of two clusters."""
    reach = np.arange(-RADIUS, RADIUS + 1)
    kernel = np.exp(-(reach**2) / 2)
    padded = np.pad(ratios, RADIUS, mode="edge")
    smooth = np.convolve(padded, kernel / kernel.sum(), mode="valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        border = (low + high) / 2
        upper = smooth >= border
        if upper.all():
            break
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    return smooth >= (low + high) / 2


def article_lines(parser: PageLines) -> list[Line]:
    """The lines of a page that are not marked as something else.

    A doubtful mark does not count on an element with most of the page's text, unless the page's
    title stands outside: then it may be a long list of comments. Nor does it where nothing else is left.
    """
    lines = [line for line in parser.lines if parser.asides.isdisjoint(line.inside)]
    held = Counter()
    for line in lines:
        held.update({e: len(line.text) for e in parser.doubtful.intersection(line.inside)})
    total = sum(len(line.text) for line in parser.lines)
    titles = [line.inside for line in parser.lines if not parser.titles.isdisjoint(line.inside)]
    marked = {e for e, n in held.items() if n * 2 <= total or any(e not in inside for inside in titles)}
    return [line for line in lines if marked.isdisjoint(line.inside)] or lines


def widened(region: int, lines: list[Line]) -> int:
    """The widest element around ``region`` that adds no lines of links to it."""
    around = next(line.inside for line in lines if region in line.inside)
    linked = {e for line in lines if line.linked and region not in line.inside for e in line.inside}
    for element in reversed(around[: around.index(region)]):
        if element in linked:
            break
        region = element
    return region


def main_text(page: str | None) -> str:
    """The article of a page: blocks in page order, one per line; empty for pages without text."""
    if not page:
        return ""
    parser = PageLines()
    parser.feed(page)
    parser.close()
    parser.end_line()
    lines = article_lines(parser)
    if not lines:
        return ""
    chosen = content_lines(np.array([len(line.text) / max(1, line.tags) for line in lines]))
    # Content characters under each open element; the article is the innermost container with most of them.
    weight: dict[int, int] = {}
    for line, good in zip(lines, chosen):
        if good:
            for element in line.inside:
                weight[element] = weight.get(element, 0) + len(line.text)
    total = sum(len(line.text) for line, good in zip(lines, chosen) if good)
    named = [e for e in parser.articles if weight.get(e, 0) * 2 > total]
    if named:
        return "\n".join(line.text for line in lines if min(named) in line.inside)
    held = [e for e, w in weight.items() if w * 10 >= total * 9 and e in parser.containers]
    if not held:
        return "\n".join(line.text for line in lines)
    region = widened(max(held), lines)
    # Beside lists of links, headings and long text still belong to the article.
    also = lambda line, good: not line.linked and (good or line.heading)
    return "\n".join(line.text for line, good in zip(lines, chosen) if region in line.inside or also(line, good))


@F.pandas_udf(StringType())
def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(main_text, na_action=None)


def with_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with their main text in column ``text``; null, empty and textless pages get an empty one."""
    return pages.withColumn(text, extract(F.coalesce(F.col(html), F.lit(""))))


def page_texts(spark, base_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
