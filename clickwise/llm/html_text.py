"""The main text of web pages, by how much text there is to each tag.

The standard library's parser reads a page once and hands over its lines: the
texts between tags that break a line. The ratio of text to tags of each line,
smoothed over its neighbours by a Gaussian, is high in running text and low in
menus and teasers. Lines over the threshold form clusters, and the element that
holds them is the content region: all its lines belong to the main text,
also short ones.

Elements that say what they are (menus, footers, forms, adverts, comments and
so on, by tag, role or class) have no text that counts.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line; all others begin a new one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr output q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of an article's text.
DROPPED = frozenset(
    "aside audio button canvas datalist dialog embed footer form head iframe math menu nav noscript object option script "
    "select style svg template textarea title video".split()
)
DROPPED_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
#: Words in a class or id that tell what an element is for.
DROPPED_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice notification "
    "pager pagination popup promo promoted promotion related share sharing sidebar signup skyscraper social sponsor "
    "sponsored subscribe subscription toolbar widget widgets".split()
)
#: A class such as ``has-sidebar`` tells what is beside an element.
BESIDE = frozenset("has is js no not with without".split())
#: Elements nested deeper than this count as part of the one around them.
DEEPEST = 256
#: An element of these ends an open one of the same group.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
MAIN = frozenset(("article", "main"))
#: How far smoothing reaches, in lines, and the share of the clusters' text that a region holds.
REACH, HELD = 1.0, 0.9


def _named(attrs: dict[str, str | None]) -> bool:
    """Whether a class or id names something beside the article."""
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        words = re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
        if words and words[0] not in BESIDE and not DROPPED_NAMES.isdisjoint([*words, "".join(words)]):
            return True
    return False


class Element:
    """An open or closed element: its parent, and what is known of it."""

    __slots__ = ("tag", "parent", "depth", "dropped", "named", "heading")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, named: bool = False):
        self.tag, self.parent, self.dropped, self.named = tag, parent, dropped, named
        self.depth = parent.depth + 1 if parent else 0
        self.heading = False

    def lineage(self) -> list[Element]:
        """The element and all around it, outermost first."""
        found, at = [], self
        while at:
            found.append(at)
            at = at.parent
        return found[::-1]


class Line:
    """Text between two line breaks, with the number of tags in and before it."""

    __slots__ = ("element", "text", "tags")

    def __init__(self, element: Element, text: str, tags: int):
        self.element, self.text, self.tags = element, text, tags


class Lines(HTMLParser):
    """Collects the lines of a page while it is parsed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._at = Element("", None)
        self._open = {"": 1}
        self._parts: list[str] = []
        self._tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append(Line(self._at, text, self._tags))
            self._tags = 0
        self._parts.clear()

    def _close(self) -> None:
        self._open[self._at.tag] -= 1
        self._at = self._at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        known = dict(attrs)
        if tag == "br":
            self._parts.append("\n")
        hidden = "hidden" in known or re.search(r"display\s*:\s*none", known.get("style") or "") is not None
        dropped = tag in DROPPED or hidden or (known.get("role") or "").lower() in DROPPED_ROLES
        named = tag not in ("html", "body") and _named(known)
        if tag in VOID or (tag in INLINE and not dropped and not named):
            return
        if tag not in INLINE:
            self._end_line()
            if self._at.tag == "p":
                self._close()
        if self._at.tag in SIBLINGS.get(tag, ()):
            self._close()
        if tag in INLINE:
            self._end_line()
        if self._at.depth >= DEEPEST:
            return
        header = tag == "header" and not any(self._open.get(t) for t in MAIN)
        self._at = Element(tag, self._at, dropped or header, named)
        self._open[tag] = self._open.get(tag, 0) + 1
        if tag in ("h1", "main"):
            around: Element | None = self._at
            while around and not around.heading:
                around.heading = True
                around = around.parent

    def _past(self, mark: str, start: int) -> int:
        """Where markup ends; if it stays open it takes the rest of the page, so that is searched only once."""
        end = self.rawdata.find(mark, start)
        return len(self.rawdata) if end < 0 else end + len(mark)

    def parse_comment(self, i: int, report: int = 1) -> int:
        return self._past("-->", i + 2)

    def parse_pi(self, i: int) -> int:
        return self._past(">", i)

    def parse_html_declaration(self, i: int) -> int:
        return self._past(">", i)

    def parse_starttag(self, i: int) -> int:
        return len(self.rawdata) if self.rawdata.find(">", i) < 0 else super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        return len(self.rawdata) if self.rawdata.find(">", i) < 0 else super().parse_endtag(i)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in INLINE or self._at.tag == tag:
            self._end_line()
        if self._open.get(tag):
            while self._at.tag != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        self._parts.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def _beside(element: Element, known: dict[Element, bool]) -> bool:
    """Whether an element lies in one that is no part of the article.

    A name doesn't count on an element that holds the page's headline or main part.
    """
    above = []
    at: Element | None = element
    while at and at not in known:
        above.append(at)
        at = at.parent
    verdict = known[at] if at else False
    for each in reversed(above):
        known[each] = verdict = verdict or each.dropped or (each.named and not each.heading)
    return verdict


def smoothed(ratios: np.ndarray, reach: float = REACH) -> np.ndarray:
    """Each value averaged with its neighbours, weighted by a Gaussian; beyond the ends nothing counts."""
    steps = np.arange(-int(3 * reach), int(3 * reach) + 1)
    weights = np.exp(-(steps**2) / (2 * reach * reach))
    spread = lambda values: np.convolve(values, weights, "full")[len(steps) // 2 :][: len(values)]
    return spread(ratios) / spread(np.ones(len(ratios)))


def _region(lines: list[Line]) -> Element:
    """The smallest element that holds nearly all text of the clusters of text-rich lines.

    If that lies in an ``article`` or ``main`` element, the whole of this one is the region.
    """
    ratios = smoothed(np.array([len(x.text) / max(1, x.tags) for x in lines]))
    threshold = ratios.std()
    rich = [x for x, ratio in zip(lines, ratios, strict=True) if ratio >= threshold]
    held: dict[Element, int] = {}
    for line in rich:
        for element in line.element.lineage():
            held[element] = held.get(element, 0) + len(line.text)
    enough = HELD * sum(len(x.text) for x in rich)
    region = max((e for e, n in held.items() if n >= enough), key=lambda e: e.depth)
    return next((e for e in region.lineage() if e.tag in MAIN), region)


def main_text(html: str) -> str:
    """The article of a page as text: its lines in order, joined by spaces."""
    parser = Lines()
    parser.feed(html)
    parser.close()
    known: dict[Element, bool] = {}
    lines = [x for x in parser.lines if not _beside(x.element, known)]
    if not lines:
        return ""
    region = _region(lines)
    inside = [region in x.element.lineage() for x in lines]
    first = inside.index(True)
    # A headline above the region belongs to it.
    headline = [x.text for x in lines[:first] if any(e.tag == "h1" for e in x.element.lineage())][-1:]
    return " ".join([*headline, *(x.text for x, kept in zip(lines, inside, strict=True) if kept)])


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the columns ``text``, the main text of ``html_col``, and ``n_chars``, its code points.

    A null or empty page, or one without text of its own, has an empty text.
    White space within a line counts as one space. Rows stay as they are,
    repeated ones too; columns named ``text`` or ``n_chars`` are replaced.
    """

    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    run.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    found = pages.withColumn("text", arrow_udf(run, "string")(F.col(html_col).cast("string")))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
