"""Main text of web pages by text density.

The standard library's parser streams a page's events into lines, one for each
block of text. Text that the markup itself sets apart (menus, page headers and
footers, side columns, adverts, forms, notices, reader comments, scripts) never
becomes a line. Each line has a ratio of text to tags; a Gaussian smooths these
ratios over neighbouring lines, and lines above a threshold form the dense
clusters. The content region is the smallest element around all of them, or the
article that holds nearly all of their text, and all of its lines are kept,
short ones too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.store import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot
th thead title tr ul""".split())
SET_APART = frozenset("""aside button dialog footer form head iframe math menu nav noscript object script select style
svg template textarea""".split())
CONTAINERS = frozenset("article body div main section table td th tr tbody blockquote".split())
# Words in an element's class, id or role that tell what is not the article.
LABELS = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
comments complementary consent contentinfo cookie cookies disclaimer disqus dropdown footer form gdpr masthead menu
modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion
related replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar
widget""".split())
# Words that say where such an element is or what holds it. A name with any other word, such as "has-sidebar" or
# "share-price", tells of something else.
PLACES = frozenset("""area bar block body bottom box center column container content footer global group header inner item
items left list main outer page panel post primary reader right secondary section side site sticky sub top user users
wrap wrapper""".split())
NEVER_LABELLED = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
SIGMA, REACH = 1.5, 4
KERNEL = np.exp(-0.5 * (np.arange(-REACH, REACH + 1) / SIGMA) ** 2)


@dataclass(slots=True)
class Line:
    text: str
    tags: int
    linked: int
    path: tuple[int, ...]
    heading: bool


class LineParser(HTMLParser):
    """Collects the lines of a page with the containers they lie in."""

    def __init__(self, labels: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.labels = labels
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, int]] = []  # tag, set apart, container number
        self.apart = 0
        self.articles: set[int] = set()
        self.containers = 0
        self.parts: list[str] = []
        self.tags = self.linked = self.links = 0
        self.heading = False

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(number for _, _, number in self.open if number)
            self.lines.append(Line(text, self.tags, self.linked, path, self.heading))
            self.tags = 0
        self.parts, self.linked = [], 0

    def is_apart(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SET_APART or tag == "header" and not any(open_tag == "article" for open_tag, _, _ in self.open):
            return True
        if tag in NEVER_LABELLED:
            return False
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if self.labels and value and name in ("class", "id", "role"):
                names = [set(re.findall("[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", part).lower())) for part in value.split()]
                if any(words & LABELS and words <= LABELS | PLACES for words in names):
                    return True
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.heading = tag in ("h1", "h2", "h3")
            if self.open and self.open[-1][0] == "p":  # a block ends an open paragraph
                self.close_to(len(self.open) - 1)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.links += tag == "a"
        if tag in ("article", "main") and self.apart and not self.articles:
            self.let_in()
        apart = self.is_apart(tag, attrs)
        if apart or tag in CONTAINERS:
            number = 0
            if tag in CONTAINERS:
                self.containers += 1
                number = self.containers
                if tag == "article":
                    self.articles.add(number)
            self.open.append((tag, apart, number))
            self.apart += apart

    def let_in(self) -> None:
        """The page's first article begins: menus left open before it have ended, and labels around it are wrong."""
        holds = [apart and (tag in SET_APART and tag not in ("nav", "menu")) for tag, apart, _ in self.open]
        self.open = [(tag, hold, number) for (tag, _, number), hold in zip(self.open, holds)]
        self.apart = sum(holds)

    def close_to(self, size: int) -> None:
        for _, apart, _ in self.open[size:]:
            self.apart -= apart
        del self.open[size:]

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.heading = False
        self.links = max(0, self.links - (tag == "a"))
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.close_to(at)
                break
            if tag not in BLOCKS and self.open[at][0] in BLOCKS:  # inline tags never close a block
                break

    def handle_data(self, data: str) -> None:
        if not self.apart:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def dense(lines: list[Line]) -> np.ndarray:
    """Whether each line's smoothed text-to-tag ratio reaches the threshold."""
    ratio = np.array([(len(line.text) - min(line.linked, len(line.text))) / max(line.tags, 1) for line in lines], float)
    weight = np.convolve(np.ones(len(ratio)), KERNEL, "full")[REACH:REACH + len(ratio)]
    smooth = np.convolve(ratio, KERNEL, "full")[REACH:REACH + len(ratio)] / weight
    return smooth >= min(smooth.std(), smooth.mean())


def content_lines(lines: list[Line], articles: set[int]) -> list[str]:
    """The lines of the content region."""
    chosen = dense(lines)
    mass = np.array([len(line.text) for line in lines]) * chosen
    held: dict[int, int] = {}
    for line, size in zip(lines, mass):
        for number in line.path:
            held[number] = held.get(number, 0) + size
    to_article = {number for line in lines for at, last in enumerate(line.path, 1)
                  if last in articles and held[last] >= 0.9 * mass.sum() for number in line.path[:at]}
    depth, region = 0, 0
    while True:
        inside: dict[int, int] = {}
        for line, size in zip(lines, mass):
            if len(line.path) > depth and (not region or region in line.path):
                inside[line.path[depth]] = inside.get(line.path[depth], 0) + size
        best = max(inside, key=inside.get, default=0)
        if not best or inside[best] < mass.sum() and best not in to_article:
            break
        if region and any(line.heading and region in line.path and best not in line.path for line in lines):
            break
        region, depth = best, depth + 1
    path = next((line.path for line in lines if region in line.path), ())
    region = next((number for number in path[:depth] if number in articles), region)
    kept = [line for line in lines if not region or region in line.path]
    if region in articles or not chosen.any():
        return [line.text for line in kept]
    first, last = np.flatnonzero(chosen)[[0, -1]]
    places = {id(line): at for at, line in enumerate(lines)}
    return [line.text for line in kept
            if first <= places[id(line)] <= last or line.heading or 2 * line.linked < len(line.text)]


def main_text(html: str) -> str:
    """The article's blocks in page order, one a line; empty if the page has none.

    Character references are decoded and white space inside a block is one
    space. If every line is labelled as something else, the labels are ignored.
    A tag that the end of the page cuts off is no text.
    """
    html = UNFINISHED_TAG.sub("", html)
    for labels in (True, False):
        parser = LineParser(labels)
        parser.feed(html)
        parser.close()
        parser.end_line()
        if parser.lines:
            return "\n".join(content_lines(parser.lines, parser.articles))
    return ""


def page_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """One row per page: ``page`` (the row as a struct) and ``text``; null and empty pages have empty text."""
    rows = pages.select(F.struct("*").alias("page"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = pa.array([main_text(html.as_py()) for html in part.column("html")], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page"), texts], names=["page", "text"])

    return rows.mapInArrow(run, f"page {rows.schema['page'].dataType.simpleString()}, text string")


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = page_texts(read_table(spark, tables_dir, "pages"))
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("bigint").alias("n_chars"))
