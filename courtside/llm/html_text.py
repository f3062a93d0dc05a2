"""Extract the main text of web pages by how much text their lines hold for each tag.

A page is read once as a stream of parser events. Text between two block-level tags is a line. Its
text-to-tag ratio (characters outside links for each tag in it) is high in articles and low in menus.
The ratios are smoothed with a Gaussian, so a short paragraph between long ones counts as text, and
the threshold that best parts them in two clusters tells content from the rest. The content region is
the element that holds most text of content lines and least of others, which gives it exact edges.

Elements that say what they are, by tag, role, class or id, need no guess: menus, footers, sidebars,
notices, adverts, forms, scripts, styles and comments are left out wherever they stand, unless they
hold the page's headline, as a form around a whole page does. If a page marks its articles, other text
adds nothing to a region.

Null or empty pages, and pages without such text, give an empty text. Broken markup is read as far as it can
be. Repeated rows are treated alike, an empty table gives an empty result, and other columns stay as they are.
A page is handled in one piece and takes about 20 times its size in memory.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that never hold text of an article.
UNREAD = frozenset("script style template noscript title nav footer aside button select textarea iframe svg object dialog".split())
#: Elements that are left out unless they hold the headline.
FRAMES = frozenset(["form", "header"])
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
#: Words in a class or id that name what is not the article.
NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notification alert popup modal overlay newsletter subscribe subscription signup login sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead header topbar toolbar comment comments commentlist disqus respond replies "
    "discussion related recommended recommendations share sharing social pagination pager widget".split()
)
#: Words that turn such a name into a remark on the page's layout.
LAYOUT = frozenset(["with", "has", "no", "without"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: What ends when an element of the same kind starts, and where that stops.
SIBLINGS = {
    "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",),
}
SMOOTHING = 1.0
#: How much of a region's value an element around it must have to be taken instead, for the headline in it.
HEADLINE_REACH = 0.8

_WORDS = re.compile(r"[A-Za-z]+")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def _named(tag: str, attrs: dict[str, str | None]) -> bool:
    """Whether an element says that it is not the article."""
    if tag in ("html", "body", "main"):
        return False
    if tag in FRAMES or (attrs.get("role") or "").lower() in ROLES:
        return True
    own = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
    words = [w.lower() for w in _WORDS.findall(own) + _PARTS.findall(own)]
    return not NAMES.isdisjoint(words) and LAYOUT.isdisjoint(words)


class Page(HTMLParser):
    """Elements in page order, each with its parent, and lines of text pieces with the elements that hold them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["html"], [0]
        self.unread, self.named = [False], [False]
        self.open = [0]
        self.lines: list[tuple[list[tuple[int, str, bool]], int]] = []
        self.text: list[tuple[int, str, bool]] = []
        self.marks = self.links = 0

    def handle_starttag(self, tag, attrs):
        self.marks += 1
        if tag == "br":
            self.text.append((self.open[-1], " ", False))
        elif tag not in INLINE:
            self._end_line()
            self._close("p", ())
            if tag in SIBLINGS:
                self._close(tag, SIBLINGS[tag])
        if tag in VOID:
            return
        attrs, parent = dict(attrs), self.open[-1]
        hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true" or _HIDDEN.search(attrs.get("style") or "")
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        self.unread.append(self.unread[parent] or tag in UNREAD or bool(hidden))
        self.named.append(_named(tag, attrs))
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "path", "use"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.marks += 1
        if tag not in INLINE:
            self._end_line()
        self._close(tag, () if tag not in INLINE else None)

    def handle_data(self, data):
        if not self.unread[self.open[-1]]:
            self.text.append((self.open[-1], data, self.links > 0))

    def close(self):
        super().close()
        self._end_line()

    def _close(self, tag, limits):
        """End the innermost open element of this kind, with all in it; ``limits``: tags to stop at, None for all blocks."""
        for at in range(len(self.open) - 1, 0, -1):
            own = self.tags[self.open[at]]
            if own == tag:
                self.links -= sum(self.tags[k] == "a" for k in self.open[at:])
                del self.open[at:]
                return
            if own not in INLINE and (limits is None or own in limits or tag == "p"):
                return

    def _end_line(self):
        if self.text:
            self.lines.append((self.text, self.marks))
            self.text = []
        self.marks = 0


def smoothed(ratios: np.ndarray, width: float = SMOOTHING) -> np.ndarray:
    """Each value with its neighbours, weighted by a Gaussian that is cut at three widths."""
    reach = math.ceil(3 * width)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    size = len(ratios)
    return np.convolve(ratios, kernel)[reach : reach + size] / np.convolve(np.ones(size), kernel)[reach : reach + size]


def threshold(values: np.ndarray) -> float:
    """The least value of the upper of two clusters that have most variance between them; all are upper if they hardly differ."""
    ordered = np.sort(values)
    if ordered[-1] - ordered[0] < math.log(2):
        return float(ordered[0])
    below = np.arange(1, len(ordered))
    sums = np.cumsum(ordered)
    low, high = sums[:-1] / below, (sums[-1] - sums[:-1]) / (len(ordered) - below)
    return float(ordered[int(np.argmax(below * (len(ordered) - below) * (high - low) ** 2)) + 1])


def _left_out(page: Page) -> list[bool]:
    """Which elements hold nothing of an article: those that say so and don't hold the headline, and all in them."""
    count = len(page.tags)
    headline = [tag in ("h1", "main") and not page.unread[k] for k, tag in enumerate(page.tags)]
    for k in range(count - 1, 0, -1):
        headline[page.parents[k]] |= headline[k]
    out = page.unread[:]
    for k in range(1, count):
        out[k] |= out[page.parents[k]] or (page.named[k] and not headline[k])
    return out


def main_text(html: str | None) -> str:
    """The text of a page's article, its blocks joined by an empty line."""
    if not html:
        return ""
    page = Page()
    page.feed(html)
    page.close()
    out = _left_out(page)
    lines, ratios = [], []
    for pieces, marks in page.lines:
        kept = [piece for piece in pieces if not out[piece[0]]]
        text = " ".join("".join(t for _, t, _ in kept).split())
        plain = len("".join(t for _, t, linked in kept if not linked).strip()) if text else 0
        lines.append((text, next((k for k, t, _ in kept if t.strip()), 0), plain))
        ratios.append(math.log1p(plain / max(marks, 1)))
    if not any(text for text, _, _ in lines):
        return ""
    soft = smoothed(np.array(ratios))
    content = soft >= threshold(soft)

    count = len(page.tags)
    inside = [False] * count  # in an article
    heading = [False] * count
    for k in range(1, count):
        inside[k] = page.tags[k] == "article" or inside[page.parents[k]]
        heading[k] = page.tags[k] in HEADINGS or heading[page.parents[k]]
    marked = sum(plain for _, k, plain in lines if inside[k]) * 2 >= sum(plain for _, _, plain in lines)
    value = [0] * count  # characters of content, less those of other lines
    for (text, k, _), good in zip(lines, content):
        if good and (inside[k] or not marked):
            value[k] += len(text)
        elif not good and not inside[k] and not heading[k]:
            value[k] -= len(text)
    headline = [tag == "h1" and not out[k] for k, tag in enumerate(page.tags)]
    for k in range(count - 1, 0, -1):
        value[page.parents[k]] += value[k]
        headline[page.parents[k]] |= headline[k]
    blocks = [k for k in range(count) if page.tags[k] not in INLINE and page.tags[k] not in HEADINGS and page.tags[k] != "p"]
    best = outer = max(blocks, key=lambda k: (value[k], page.tags[k] == "article", page.tags[k] == "main", -k))
    while outer and not headline[outer]:
        outer = page.parents[outer]
    if headline[outer] and value[outer] >= HEADLINE_REACH * value[best]:
        best = outer

    within = [False] * count
    for k in range(best, count):
        within[k] = k == best or within[page.parents[k]]
    chosen = [at for at, (text, k, _) in enumerate(lines) if text and within[k]]
    if page.tags[best] != "article":
        written = lambda at: content[at] or heading[lines[at][1]] or (lines[at][2] > 0 and page.tags[lines[at][1]] == "p")
        good = [at for at in chosen if written(at)] or chosen
        chosen = [at for at in chosen if good[0] <= at <= good[-1]]
    return "\n\n".join(lines[at][0] for at in chosen)


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def with_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """The rows with the main text of their page in column ``text``, which is never null."""
    return pages.withColumn(text, _main_texts(F.col(html)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
