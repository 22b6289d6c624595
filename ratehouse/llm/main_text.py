"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's parser turns a page into lines, one for each block, with their
characters, tags and enclosing element; nothing else is kept. The ratio of
characters to tags, smoothed over neighbouring lines by a Gaussian, separates running
text from the rest. The element that holds the separated lines is the content region,
and all its blocks are the main text, short ones too, except parts that are marked as
menus, adverts, notices, forms, comments and the like. Some of these marks are vague, as
page builders call every part a widget and some pages are one large form: parts with such
a mark stay if all of them together hold much of the page's running text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that never hold main text.
DROPPED = set(
    "head script style nav header footer aside template noscript iframe object svg canvas button select "
    "option textarea dialog menu audio video".split()
)
#: Words of a class, id or role that mark a part as something else than the article.
NOISE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation "
    "sidebar breadcrumb breadcrumbs masthead footer cookie cookies consent gdpr popup "
    "newsletter subscribe subscription signup login paywall share sharing social comment comments "
    "disqus replies respond toolbar pagination pager complementary contentinfo search".split()
)
#: Words (and the element form) that mark such a part only if little running text has the same mark.
VAGUE = {"header", "notice", "notices", "modal", "overlay", "related", "recommended", "widget", "alert", "form"}
LITTLE = 0.3
#: Words beside which a mark means nothing, and those beside which a header is that of the article.
PLAIN, ARTICLE_WORDS = {"with", "has", "no", "work"}, {"article", "post", "entry", "story", "content", "title"}
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 hr "
    "html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of these begins, as their end tags are optional.
CLOSED_BY = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}, "head": {"body"},
}
REGIONS = {"article", "main"}
#: Elements that can hold a whole article; quotes, lists, tables and the like are only parts of one.
CONTAINERS = {"body", "center", "div", "html", "section", "td"}
KERNEL = np.exp(-0.5 * (np.arange(-2, 3) / 1.0) ** 2)


class PageLines(HTMLParser):
    """The lines of a page: text, number of tags, enclosing element. Elements are numbered; 0 is the page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []
        self.n_open: Counter[str] = Counter()
        self.names, self.parents, self.marks = [""], [0], [None]
        self.lines: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        self.tags = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS or tag in DROPPED:
            self.end_line()
            while self.open and tag in CLOSED_BY.get(self.open[-1][0], ()):
                self.close_from(len(self.open) - 1)
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            mark = _mark(tag, attrs)
            dropped = bool(self.open and self.open[-1][2]) or tag in DROPPED or mark in NOISE
            self.parents.append(self.open[-1][1] if self.open else 0)
            self.open.append((tag, len(self.names), dropped))
            self.n_open[tag] += 1
            self.names.append(tag)
            self.marks.append(mark)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in DROPPED:
            self.end_line()
        self.tags += 1
        for i in range(len(self.open) - 1, -1, -1) if self.n_open[tag] else ():
            if self.open[i][0] == tag:
                self.close_from(i)
                break
            if self.open[i][0] in BLOCKS and tag not in BLOCKS and tag not in DROPPED:
                break

    def close_from(self, first: int) -> None:
        """Close the open elements from place ``first`` on."""
        self.n_open.subtract(name for name, _, _ in self.open[first:])
        del self.open[first:]

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)

    def end_line(self) -> None:
        """Finish the current line; white space inside it becomes one space."""
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][1] if self.open else 0))
        self.text, self.tags = [], 0


def _mark(tag: str, attrs: list) -> str | None:
    """The word for something else than the article with which a class, id or role begins or ends; a clear one before a vague one."""
    if tag in ("html", "body", "main"):
        return None
    vague = "form" if tag == "form" else None
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return "popup"
        if name in ("class", "id", "role") and value:
            for label in value.split():
                words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", label)]
                if not words or PLAIN & {*words}:
                    continue
                for word in (words[0], words[-1]):
                    if word in NOISE:
                        return word
                    if word in VAGUE and not (word == "header" and ARTICLE_WORDS & {*words}):
                        vague = vague or word
    return vague


def main_text(html: str) -> str:
    """The main text of one page, a line for each block; empty if there is none."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    sizes = np.array([len(text) for text, _, _ in page.lines], float)
    ratio = sizes / np.array([max(1, tags) for _, tags, _ in page.lines])
    near = np.convolve(np.ones(len(ratio)), KERNEL)[2:-2]
    smooth = np.convolve(ratio, KERNEL)[2:-2] / near
    running = smooth >= min(smooth.std(), smooth.max())
    own = [0] * len(page.names)
    for (_, _, element), size, is_running in zip(page.lines, sizes, running):
        own[element] += int(size) if is_running else 0
    dropped = _dropped(page, own)
    region = _region([0 if d else size for d, size in zip(dropped, own)], page)
    inside = [region == 0] * len(own)
    for n in range(1, len(own)):
        inside[n] = n == region or inside[page.parents[n]]
    return "\n".join(text for text, _, element in page.lines if inside[element] and not dropped[element])


def _dropped(page: PageLines, own: list[int]) -> list[bool]:
    """Whether each element lies in a part with a vague mark that holds little of the running text."""
    marked: Counter[str] = Counter()
    within: list[frozenset] = [frozenset()] * len(own)
    for n in range(1, len(own)):
        within[n] = within[page.parents[n]]
        if page.marks[n] in VAGUE and page.marks[n] not in within[n]:
            within[n] = within[n] | {page.marks[n]}
        for mark in within[n] if own[n] else ():
            marked[mark] += own[n]
    little = {mark for mark in VAGUE if marked[mark] < LITTLE * sum(own)}
    return [not little.isdisjoint(marks) for marks in within]


def _region(own: list[int], page: PageLines) -> int:
    """The marked article with most running text, else the innermost container with all running text, else the page."""
    held = list(own)
    for n in range(len(own) - 1, 0, -1):
        held[page.parents[n]] += held[n]
    marked = [n for n in range(1, len(own)) if held[n] and page.names[n] in REGIONS]
    articles = [n for n in marked if page.names[n] == "article"] or marked
    if articles:
        return max(articles, key=lambda n: (held[n], -n))
    return max((n for n in range(1, len(own)) if held[n] == held[0] and page.names[n] in CONTAINERS), default=0)


def extract_main_text(html: Column) -> Column:
    """Main text of whole pages; null counts as an empty page."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(h or "") for h in pages], dtype=object)

    return extract(html)
