"""The main text of web pages, without the menus, adverts and comments around it.

The standard library's HTML parser streams a page's tags and text.  Every block of text
is a line with its text-to-tag ratio: articles have much text between few tags, menus and
teasers little.  The ratios are smoothed along the page, and regions of the page are parted
into two clusters by them; those of the upper cluster are the main text.  Elements that say
themselves that they are no content (a menu, a footer, a comment section) take no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import flat

#: Elements that never hold main text.
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog embed fieldset footer form frameset head iframe input map math menu meter nav noembed "
    "noframes noscript object option picture progress script select style svg template textarea title video".split()
)
#: Words in a class or id, and roles, that mark such elements.
MARKS = frozenset(
    "ad ads adslot advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion "
    "recommended related respond share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Classes such as "no-sidebar" or "has-comments" speak of the page, not of the element.
NEGATED = frozenset("has no with without".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements whose start ends an open element of the same kind.
SIBLINGS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
ARTICLES = frozenset(("article", "main"))
#: Spread of the smoothing, in lines, and how far apart the clusters' ratios have to be.
SPREAD, APART = 1.0, 3.0
#: A tag that the page's end cut off.
CUT_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")


def is_marked(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether an element says that it holds no main text."""
    if tag in SKIPPED or (attributes.get("role") or "").lower() in ROLES:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if re.search(r"display\s*:\s*none", attributes.get("style") or ""):
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        parts = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()))
        if parts & MARKS and not parts & NEGATED:
            return True
    return False


@dataclass
class Line:
    text: str
    tags: int
    #: The part of the page that the line belongs to, and whether this is an article.
    region: int
    article: bool


class Lines(HTMLParser):
    """Cuts a page into lines: the text of its blocks outside of marked elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._text: list[str] = []
        self._tags = 0
        #: Open elements as (tag, marked, region, in an article).
        self._open: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]
        self._regions = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            _, _, region, article = self._open[-1]
            self.lines.append(Line(text, self._tags, region, article))
            self._tags = 0
        self._text = []

    def _close(self, at: int) -> None:
        """Close the open elements from ``at`` on."""
        if any(tag not in INLINE for tag, *_ in self._open[at:]):
            self._end_line()
        del self._open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        if tag in VOID:
            if tag == "hr":
                self._end_line()
            return
        _, marked, region, article = self._open[-1]
        if tag in INLINE:
            self._open.append((tag, marked or is_marked(tag, dict(attrs)), region, article))
            return
        self._end_line()
        ends = SIBLINGS.get(tag, ())
        for at in range(len(self._open) - 1, 0, -1):
            name = self._open[at][0]
            if name == "p" or name in ends:
                self._close(at)
            elif name not in INLINE:
                break
        _, marked, region, article = self._open[-1]
        if tag in ARTICLES and marked:
            # Some pages are one large form.
            causes = [i for i, (_, m, *_) in enumerate(self._open) if m]
            marked = self._open[causes[0]][0] != "form"
        title = tag == "header" and article
        marked = marked or (not title and (tag == "header" or is_marked(tag, dict(attrs))))
        # An article is one region, however it is built; elsewhere every container is one.
        if not article and tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "td", "th", "tr"):
            self._regions += 1
            region = self._regions
        self._open.append((tag, marked, region, article or tag in ARTICLES))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == tag:
                self._close(at)
                return
            if tag in INLINE and self._open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def smoothed(ratios: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Gaussian mean of each ratio and its neighbours."""
    reach = np.arange(-int(3 * spread), int(3 * spread) + 1)
    weights = np.exp(-(reach**2) / (2 * spread**2))
    middle = slice(len(reach) // 2, len(reach) // 2 + len(ratios))
    return np.convolve(ratios, weights)[middle] / np.convolve(np.ones(len(ratios)), weights)[middle]


def threshold(values: np.ndarray) -> float:
    """The least value of the upper of two clusters, or of all if these are not far apart."""
    ordered = np.sort(values)
    if len(ordered) < 2:
        return float(ordered[0])
    cuts = np.arange(1, len(ordered))
    sums, squares = np.cumsum(ordered), np.cumsum(ordered**2)
    below = squares[:-1] - sums[:-1] ** 2 / cuts
    above = squares[-1] - squares[:-1] - (sums[-1] - sums[:-1]) ** 2 / (len(ordered) - cuts)
    cut = int(np.argmin(below + above)) + 1
    return float(ordered[cut] if ordered[cut:].mean() > APART * ordered[:cut].mean() else ordered[0])


def extract(html: str) -> str:
    """The main text of one page: its blocks, each on a line of its own."""
    parser = Lines()
    parser.feed(CUT_TAG.sub("", html))
    parser.close()
    lines = parser.lines
    if any(line.article for line in lines):
        lines = [line for line in lines if line.article]
    if not lines:
        return ""
    ratios = smoothed(np.array([len(line.text) / max(line.tags, 1) for line in lines]))
    regions = np.array([line.region for line in lines])
    names, own = np.unique(regions, return_inverse=True)
    best = np.zeros(len(names))
    np.maximum.at(best, own, ratios)
    return "\n".join(line.text for line, kept in zip(lines, (best >= threshold(best))[own]) if kept)


def main_texts(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """key, url and text of every row of ``pages`` (key, url, html); a null page is empty.  A page
    without text or without main text has an empty text; repeated rows stay."""
    schema = f"key {pages.schema[key].dataType.simpleString()}, url string, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.text_batches(batches, 2):
            texts = [extract(html or "") for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["key", "url", "text"])

    return pages.select(F.col(key).alias("key"), "url", "html").mapInArrow(run, schema).withColumnRenamed("key", key)
