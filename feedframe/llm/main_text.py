"""Extracting the main text of web pages.

The standard library's parser streams a page as events. Text between two block
tags is a line, with the number of tags within it. A line's text-to-tag ratio,
smoothed along the page with a Gaussian and split by a threshold into a high and a
low cluster, tells where the main text lies. The element around it is the
content region, and all its lines belong to the text, short ones too. Lines in
elements that never hold main text, such as menus and comments, count as
zero and are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedframe.llm.storage import corpus_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; every other element begins and ends a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup td th time tt u var wbr".split())
#: Elements that an end tag of a smaller element doesn't close.
CONTAINERS = frozenset("article body div dl html main ol section table ul".split())
#: Elements that never hold main text.
BOILERPLATE = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe map menu nav noscript object script select style "
    "svg template textarea title video".split())
#: Words in the class, id or role of elements that never hold main text.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies dialog footer gdpr login menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted promotion recommended related search share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription toolbar widget widgets".split())
COMMENT_WORDS = frozenset("comment comments discussion disqus replies respond responses".split())
#: Words that tell an article's own header from the page's.
ARTICLE_WORDS = frozenset("article content entry post story".split())

#: A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")

#: Width of the smoothing, in lines.
SMOOTHING = 1.0
#: A child that holds this share of the text above the threshold is looked into for the content region.
MOST = 0.8


@lru_cache(maxsize=1 << 14)
def _kind(names: str) -> str:
    """What the class, id and role of an element say it holds: ``comments``, ``boilerplate``, ``header`` or nothing."""
    kinds = set()
    for name in names.split():
        words = re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower().replace("-", " ").replace("_", " ").split()
        if not words or words[0] in ("has", "no", "with"):
            continue
        if not COMMENT_WORDS.isdisjoint(words):
            return "comments"
        if not BOILERPLATE_WORDS.isdisjoint(words):
            kinds.add("boilerplate")
        elif "header" in words and ARTICLE_WORDS.isdisjoint(words):
            kinds.add("header")
    return "boilerplate" if "boilerplate" in kinds else "header" if kinds else ""


@dataclass(slots=True)
class Element:
    """An open element; ``region`` is the number of the container it belongs to."""

    tag: str
    skipped: str
    region: int
    in_article: bool


@dataclass(slots=True)
class Line:
    region: int
    skipped: bool
    parts: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class PageLines(HTMLParser):
    """The lines of a page, and the tree of containers that hold them.

    ``regions`` has the parent of each container and whether it is an article.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.regions: list[tuple[int, bool]] = [(-1, False)]
        self.open = [Element("", "", 0, False)]
        self.opened: Counter[str] = Counter()
        self.lines: list[Line] = []
        self.line = Line(0, False)

    def _end_line(self) -> None:
        if self.line.parts:
            self.lines.append(self.line)
        top = self.open[-1]
        self.line = Line(top.region, bool(top.skipped))

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all within it, unless a container lies between."""
        if not self.opened[tag]:
            return
        at = len(self.open) - 1
        while self.open[at].tag != tag:
            if self.open[at].tag in CONTAINERS and tag not in CONTAINERS and tag not in BOILERPLATE:
                return
            at -= 1
        for element in self.open[at:]:
            self.opened[element.tag] -= 1
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "td", "th"):
            self.line.parts.append(" ")
        if tag in INLINE:
            self.line.tags += 1
        else:
            self._close("p")
            if tag in ("li", "tr", "dt", "dd", "option"):
                self._close(tag)
            self._end_line()
        if tag in VOID:
            return
        above = self.open[-1]
        skipped, is_article = above.skipped, tag in ("article", "main")
        if tag not in ("html", "body"):
            names, hidden = [], False
            for name, value in attrs:
                if name in ("class", "id", "role") and value:
                    names.append(value)
                hidden |= name == "hidden"
            kind = _kind(" ".join(names)) if names else ""
            if kind == "comments" or skipped == "comments":
                skipped = "comments"
            elif is_article:
                skipped = ""
            elif tag in BOILERPLATE or hidden or kind == "boilerplate" or (
                    not above.in_article and (tag == "header" or kind == "header")):
                skipped = "boilerplate"
        region = above.region
        if tag in CONTAINERS:
            self.regions.append((region, is_article))
            region = len(self.regions) - 1
        self.open.append(Element(tag, skipped, region, above.in_article or is_article))
        self.opened[tag] += 1
        if tag not in INLINE:
            self._end_line()
        elif skipped and not above.skipped:
            self._end_line()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        before = self.open[-1].skipped
        self._close(tag)
        if tag not in INLINE or before != self.open[-1].skipped:
            self._end_line()
        else:
            self.line.tags += 1

    def handle_data(self, data: str) -> None:
        self.line.parts.append(data)
        if self.opened["a"]:
            self.line.linked += len(data)

    def updatepos(self, i: int, j: int) -> int:
        """Keep no count of source lines, which nothing here asks for."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` whatever it holds; the parser's own rule fails on unknown ones."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def smoothed(ratios: np.ndarray) -> np.ndarray:
    reach = int(np.ceil(3 * SMOOTHING))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    return np.convolve(ratios, weights / weights.sum())[reach : reach + len(ratios)]


def threshold(values: np.ndarray) -> float:
    """The value half-way between the means of those below and above it."""
    at = float(values.mean())
    for _ in range(100):
        high = values > at
        if high.all() or not high.any():
            break
        new = float(values[high].mean() + values[~high].mean()) / 2
        if new == at:
            break
        at = new
    return at


def content_lines(lines: list[Line], texts: list[str], regions: list[tuple[int, bool]]) -> list[int]:
    """The numbers of the lines that make up the main text."""
    usable = [i for i, line in enumerate(lines) if texts[i] and not line.skipped]
    if not usable:
        return []
    ratios = np.zeros(len(lines))
    for i in usable:
        ratios[i] = max(0, len(texts[i]) - lines[i].linked) / (1 + lines[i].tags)
    level = smoothed(ratios)
    limit = threshold(level)
    core = [i for i in usable if level[i] > limit and ratios[i] > 0] or [max(usable, key=lambda i: level[i])]

    article = [0] * len(regions)  # the outermost article around each container
    for r in range(1, len(regions)):
        parent, is_article = regions[r]
        article[r] = article[parent] or (r if is_article else 0)
    chosen = {article[lines[i].region] for i in core} - {0}
    if chosen:
        return [i for i in usable if article[lines[i].region] in chosen]

    weight = np.zeros(len(regions))
    for i in core:
        weight[lines[i].region] += len(texts[i])
    for r in range(len(regions) - 1, 0, -1):
        weight[regions[r][0]] += weight[r]
    inside = [False] * len(regions)
    region = max(r for r in range(len(regions)) if weight[r] >= MOST * weight[0])
    for r in range(region, len(regions)):
        inside[r] = r == region or inside[regions[r][0]]
    wanted = set(core)
    return [i for i in usable if inside[lines[i].region] and (i in wanted or 2 * lines[i].linked <= len(texts[i]))]


def main_text(html: str | None) -> str:
    """The main text of a page, one line for each block."""
    page = PageLines()
    page.feed(CUT_TAG.sub("", html or ""))
    page.close()
    page._end_line()
    texts = [line.text for line in page.lines]
    return "\n".join(texts[i] for i in content_lines(page.lines, texts, page.regions))


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def with_main_text(pages: DataFrame, html: str = "html", name: str = "main_text") -> DataFrame:
    """Add the main text of each page.

    Character references are decoded; white space within a block, no-break
    spaces included, becomes one space; blocks are joined by a line break. A page
    that is null, empty or without main text gives an empty text. Every row is
    judged by itself, whatever its length and however often it is repeated; a
    column that already has the added name gives way to the new one.
    """
    keep = [F.col(f"`{c}`") for c in pages.columns if c.lower() != name.lower()]
    return pages.select(*keep, arrow_udf(_main_texts, "string").asNondeterministic()(html).alias(name))


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the table ``pages``, with its length in code points."""
    found = with_main_text(corpus_table(spark, tables_dir, "pages", "page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
