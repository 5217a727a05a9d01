"""Main text of web pages.

The page streams through the standard library's parser, which gives one line for each block of text
and the number of tags since the line before.  Lines of an article have much text for few tags.  That
ratio is smoothed over neighbouring lines, and parts of the page whose text lies over a threshold are
kept whole, so a short paragraph stays with its article.  Parts that say what they are (menus, forms,
comments and so on) are left out.  What a page marks as its article stays together if the
ratio finds text in it, but the mark alone brings nothing in and keeps nothing out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaloom.llm.words import text_pieces

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rt rp s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
DROPPED = set("nav footer aside form script style noscript template iframe object svg canvas select button dialog menu head".split())
PARTS = {"article", "main", "section", "div", "td", "body"}
MARKED = {"article", "main"}
# Elements that end where one of the same group begins, and the elements that bound the search for it.
CELLS = {"td", "th"}
SIBLINGS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"})}
SIBLINGS |= dict.fromkeys(CELLS, (CELLS, {"tr", "table"})) | dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"}))
# A paragraph ends where any block begins, but not a paragraph around a table cell or the like.
PARAGRAPH = {"p"}, {"table", "button", "object", *CELLS}
# Class names that say what a layout has or lacks, and those that say what an article is about.
LAYOUT = re.compile(r"(?<!\S)(?:\S+[-_])?(?:has|no|with|without)[-_]\S+", re.IGNORECASE)
TOPICS = re.compile(r"(?<!\S)(?:category|tag|topic|format|comments)-\S+", re.IGNORECASE)
# A line that is nobody's text, wherever it stands outside of an article.
RIGHTS = re.compile(r"\W*(?:©|\(c\)|copyright\b)", re.IGNORECASE)
# Words in a class, id or role that name what doesn't belong to the text.
ROLES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|banner|sponsor(?:ed)?|promo|nav|navbar|navigation|menu|breadcrumbs?|sidebar|"
    r"complementary|footer|contentinfo|masthead|site-header|page-header|topbar|cookies?|consent|notices?|popup|modal|newsletter|subscribe|signup|login|"
    r"search|share|sharing|social|related|recommended|comments?|disqus|replies|respond|widget|toolbar|pagination|pager|skip-link)(?:$|[\s_-])",
    re.IGNORECASE,
)


class Line(NamedTuple):
    text: str
    tags: int  # since the line before
    part: int  # number of the innermost article, section or the like
    marked: int  # number of the innermost article or main element, 0 outside of them
    menu: bool = False  # a list item that is nothing but a link, outside of an article


class PageLines(HTMLParser):
    """Collects the lines of a page; feed it the page, close it and read ``lines``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.tags = self.parts = self.linked = 0
        self.count: Counter[str] = Counter()  # open elements by tag
        # Open elements: tag, whether its content is left out, its part, its article.
        self.open: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            _, _, part, marked = self.open[-1]
            menu = bool(self.count["li"]) and not self.count["article"] and self.linked >= sum(not c.isspace() for c in text)
            if marked or not RIGHTS.match(text):
                self.lines.append(Line(text, self.tags, part, marked, menu))
            self.tags = 0
        self.text.clear()
        self.linked = 0

    def leave(self, group: set[str], bounds: set[str]) -> None:
        """End the innermost open element of a group, if there is one within the innermost of ``bounds``."""
        if any(self.count[tag] for tag in group):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in group:
                    return self.cut(i)
                if self.open[i][0] in bounds:
                    return None
        return None

    def cut(self, place: int) -> None:
        self.count.subtract(tag for tag, *_ in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE and tag != "br":
            self.end_line()
            self.leave(*PARAGRAPH)
            if tag in SIBLINGS:
                self.leave(*SIBLINGS[tag])
        if tag in VOID:
            return
        _, dropped, part, marked = self.open[-1]
        named = LAYOUT.sub("", " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")))
        hidden = any(name == "hidden" for name, _ in attrs)
        if tag == "article":
            named = TOPICS.sub("", named)
        header = tag == "header" and not marked  # an article's own header has its title
        dropped |= tag in DROPPED or header or hidden or (tag not in ("html", "body", "main") and bool(ROLES.search(named)))
        if tag in PARTS:
            self.parts += 1
            part = self.parts
        self.open.append((tag, dropped, part, part if tag in MARKED else marked))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if self.count[tag]:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    return self.cut(i)
                if tag in INLINE and self.open[i][0] not in INLINE:
                    return None  # an inline element's end doesn't close blocks that began after it
        return None

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)
            if self.count["a"]:
                self.linked += sum(not c.isspace() for c in data)

    def close(self) -> None:
        super().close()
        self.end_line()


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian average of neighbouring values; at the ends, of those that there are."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(values, kernel)[reach : reach + len(values)] / np.convolve(np.ones(len(values)), kernel)[reach : reach + len(values)]


def split_threshold(values: np.ndarray) -> float:
    """The value that parts ``values`` in two clusters, by moving both means until they rest."""
    low, high = values.min(), values.max()
    for _ in range(50):
        middle = (low + high) / 2
        over = values > middle
        means = values[~over].mean(), values[over].mean() if over.any() else high
        if means == (low, high):
            break
        low, high = means
    return (low + high) / 2


def main_text(page: str, sigma: float = 1.0) -> str:
    """The blocks of the main text in page order, one a line; empty if the page has none."""
    parser = PageLines()
    parser.feed(page)
    parser.close()
    lines = parser.lines
    # A menu is several links in a row; a single one may belong to the text.
    runs = [(menu, list(run)) for menu, run in groupby(lines, key=lambda line: line.menu)]
    lines = [line for menu, run in runs if not menu or len(run) < 3 for line in run]
    if not lines:
        return ""
    size = np.array([len(line.text) for line in lines], float)
    ratio = smooth(size / np.maximum([line.tags for line in lines], 1), sigma)
    over = ratio >= split_threshold(ratio)
    # A part is kept if most of its text is over the threshold, or if it has more such text than any other.
    part = np.array([line.part for line in lines])
    long = np.bincount(part, size * over)
    chosen = long >= 0.5 * np.maximum(np.bincount(part, size), 1)
    chosen[long.argmax()] = True
    # What is marked as an article stays together if the ratio finds text in it.
    marked = np.array([line.marked for line in lines])
    found = np.bincount(marked, over & chosen[part]) > 0
    found[0] = False
    kept = chosen[part] | found[marked]
    return "\n".join(line.text for line, stays in zip(lines, kept, strict=True) if stays)


def extract(pages: DataFrame, html: str = "html", id_col: str = "page_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Main text of every page: the id, the columns ``keep`` and ``text``.

    A null or empty page, and one without main text, gives an empty text.  Unclosed and cut-off tags,
    repeated rows and null ids are taken as they come; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, 0):
            texts = pa.array([main_text(page or "") for page in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], names)

    kept = [id_col, *keep]
    names = [f"c{i}" for i in range(len(kept))] + ["text"]
    schema = ", ".join(f"{n} {pages.schema[c].dataType.simpleString()}" for n, c in zip(names, kept, strict=False)) + ", text string"
    found = pages.select(F.col(html).alias("page"), *(F.col(c).alias(n) for n, c in zip(names, kept, strict=False)))
    return found.mapInArrow(run, schema).toDF(*kept, "text")
