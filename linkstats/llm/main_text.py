"""Main text of web pages.

A streaming parser turns a page into lines, one for each block element, and counts the
tags of each line. Lines rich in text and poor in tags are content: the ratio of text to
tags is smoothed with a Gaussian over neighbouring lines, and lines above a threshold
taken from the page's own spread form the content clusters. The regions that hold a
cluster are kept whole, so a short paragraph between long ones is not lost; menus,
footers, adverts, forms and comments inside them are left out by their markup. Forms and
blocks that only a class, id or role marks are left out only where they are small or rich in
links, as wrappers and articles carry such words too."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.rows import only
from linkstats.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small "
    "span strike strong sub sup time tt u var img br wbr input".split()
)
BOILERPLATE = frozenset(
    "script style noscript template head nav footer aside button select textarea iframe svg canvas "
    "object video audio dialog menu".split()
)
REGIONS = frozenset(("article", "main"))
#: Words in a class, id or role that mark page furniture.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
    "consent notice notices sidebar menu nav navbar navigation breadcrumb breadcrumbs footer contentinfo "
    "complementary comment comments disqus share sharing social related newsletter subscribe popup modal "
    "dialog search alert".split()
)
HEADER_MARKS = frozenset(("header", "masthead"))
CLOSED_BY_SIBLING = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "th", "th": "td", "option": "option"}
#: A line with a larger share of its text in links is part of a menu rather than a paragraph.
PLAIN_LINKED = 0.5
WORDS = re.compile(r"[a-z]+")


class Line(NamedTuple):
    """A block's text, its tags, how many of its characters are in links, and the numbers of
    the region and of the innermost marked element around it (0 for none)."""

    text: str
    tags: int
    linked: int
    region: int
    marked: int


class PageLines(HTMLParser):
    """Collects a line for every block of a page that markup does not rule out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.dropped_at: int | None = None
        self.region_at: int | None = None
        self.region = 0
        self.regions = 0
        self.parts: list[str] = []
        self.tags = 0
        self.linked = 0
        self.links = 0
        self.lines: list[Line] = []
        #: Of every marked element, the one around it and whether it is or holds a region.
        self.around, self.holds_region = [0], [True]
        #: Depth, number and tags so far of the marked elements that are open.
        self.marks: list[tuple[int, int, int]] = []
        self.line_mark: int | None = None

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.tags, min(self.linked, len(text)), self.region, self.line_mark or 0))
            self.tags = 0
        self.parts, self.linked, self.line_mark = [], 0, None

    def shut(self, depth: int) -> None:
        """Close every element from ``depth`` on. Tags of a marked block do not count for
        the line after it."""
        self.links -= self.open[depth:].count("a")
        while self.marks and self.marks[-1][0] >= depth:
            at, _, tags = self.marks.pop()
            if self.open[at] not in INLINE:
                self.tags = tags
        del self.open[depth:]
        if self.dropped_at is not None and self.dropped_at >= depth:
            self.dropped_at = None
        if self.region_at is not None and self.region_at >= depth:
            self.region_at, self.region = None, 0

    def shut_open_sibling(self, tag: str) -> None:
        """A block ends an open paragraph, a list item or cell the one before it."""
        also = {tag, CLOSED_BY_SIBLING[tag]} if tag in CLOSED_BY_SIBLING else ()
        for depth in range(len(self.open) - 1, -1, -1):
            name = self.open[depth]
            if name == "p" or name in also:
                return self.shut(depth)
            if name not in INLINE:
                return None

    def is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether the element is never content."""
        if tag in BOILERPLATE or tag == "header" and self.region_at is None:
            return True
        return tag not in ("html", "body") and any(name == "hidden" or name == "style" and value and "display:none" in value.replace(" ", "").lower() for name, value in attrs)

    def is_marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether the element may be furniture, depending on what it holds."""
        if tag in ("html", "body"):
            return False
        words = {w for name, value in attrs if name in ("class", "id", "role") and value for w in WORDS.findall(value.lower())}
        return tag == "form" or bool(words & MARKS or self.region_at is None and words & HEADER_MARKS)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.tags += self.dropped_at is None
            self.end_line()
            self.shut_open_sibling(tag)
        elif self.dropped_at is None:
            self.tags += 1
        if tag in VOID:
            return
        if self.dropped_at is None:
            if self.is_furniture(tag, attrs):
                self.dropped_at = len(self.open)
                self.tags -= 1
            else:
                if self.is_marked(tag, attrs):
                    self.marks.append((len(self.open), len(self.around), self.tags))
                    self.around.append(self.marks[-2][1] if len(self.marks) > 1 else 0)
                    self.holds_region.append(False)
                if tag in REGIONS:
                    if self.marks and "article" not in self.open:
                        self.holds_region[self.marks[-1][1]] = True
                    if self.region_at is None:
                        self.regions += 1
                        self.region_at, self.region = len(self.open), self.regions
        self.open.append(tag)
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += self.dropped_at is None
        if tag not in INLINE:
            self.end_line()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth] == tag:
                return self.shut(depth)
            if tag in INLINE and self.open[depth] not in INLINE:
                return None

    def handle_data(self, data: str) -> None:
        if self.dropped_at is not None:
            return
        self.parts.append(data)
        if data.strip():
            self.linked += len(data.strip()) if self.links else 0
            mark = self.marks[-1][1] if self.marks else 0
            line = mark if self.line_mark is None else self.line_mark
            while line != mark:  # the innermost element around both; outer ones have lower numbers
                line, mark = (self.around[line], mark) if line > mark else (line, self.around[mark])
            self.line_mark = line

    def content(self) -> list[Line]:
        """The lines outside marked elements that are small or rich in links. An element that
        is or holds a region stays, and so does one with most of the page's text, unless that is
        mostly links."""
        size, linked, holds = [0] * len(self.around), [0] * len(self.around), list(self.holds_region)
        for line in self.lines:
            size[line.marked] += len(line.text)
            linked[line.marked] += line.linked
        for i in range(len(size) - 1, 0, -1):
            outer = self.around[i]
            size[outer], linked[outer], holds[outer] = size[outer] + size[i], linked[outer] + linked[i], holds[outer] or holds[i]
        stays = [True]
        for i in range(1, len(size)):
            large = 2 * size[i] > size[0] and 2 * linked[i] <= size[i]
            stays.append(stays[self.around[i]] and (holds[i] or large))
        return [line for line in self.lines if stays[line.marked]]


def smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian mean over neighbouring lines; weights are renewed at the page's ends."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total = np.convolve(ratios, kernel)[reach : reach + len(ratios)]
    return total / np.convolve(np.ones(len(ratios)), kernel)[reach : reach + len(ratios)]


def content_lines(lines: list[Line], sigma: float, spread: float) -> list[str]:
    """The lines of every region that holds a content cluster. Where the page marks no
    region, the lines from the first to the last clustered one, and the paragraphs and headings
    that adjoin them, also past a single line of links."""
    if not lines:
        return []
    size = np.array([len(line.text) for line in lines], dtype=float)
    ratio = smoothed(size / np.maximum([line.tags for line in lines], 1), sigma)
    rich = ratio >= min(spread * ratio.std(), ratio.max())
    region = np.array([line.region for line in lines])
    if region.any():
        inside = np.unique(region[rich & (region > 0)])
        if not len(inside):
            inside = [np.bincount(region, weights=size * (region > 0)).argmax()]
        keep = np.isin(region, inside)
    else:
        first, last = np.flatnonzero(rich)[[0, -1]]
        plain = np.flatnonzero([line.linked <= PLAIN_LINKED * len(line.text) for line in lines])
        for i in plain[plain < first][::-1]:
            first = i if first - i <= 2 else first
        for i in plain[plain > last]:
            last = i if i - last <= 2 else last
        keep = (np.arange(len(lines)) >= first) & (np.arange(len(lines)) <= last)
    return [lines[i].text for i in np.flatnonzero(keep)]


def page_text(html: str | None, sigma: float = 1.0, spread: float = 1.0) -> str:
    """The page's content lines in page order, joined by newlines; empty if there are none."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    return "\n".join(content_lines(page.content(), sigma, spread))


def extract_main_text(pages: DataFrame, sigma: float = 1.0, spread: float = 1.0) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    A null or empty page, and one without content, gives an empty text. Repeated rows give
    repeated results; further columns of ``pages`` are ignored. Pages are parsed whole, one
    at a time within an Arrow batch, and no row leaves its partition.
    """

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(lambda page: page_text(page, sigma, spread))

    found = only(pages, page_id="long", url="string", html="string").withColumn("text", text_of("html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
