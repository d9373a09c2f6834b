"""Main text of web pages.

A parser turns each page into blocks, the lines of the page as a reader sees them. The ratio of text to tags of
the blocks is smoothed along the page, and a threshold between its high and low values tells which blocks
belong to the content. The smallest element that holds them is returned whole, so short items, cells and quotes
between long paragraphs stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimload.llm.flat import text_slices

#: Elements without content, which are never closed.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is never part of an article.
DROPPED = {
    "button", "dialog", "head", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title",
}
#: Elements beside the article, unless they hold it. A form may hold the whole page, so it is in doubt.
BESIDE = {"aside", "footer", "header", "menu", "nav"}
#: Elements that run on within a line.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext", "munder", "semantics",
}
#: Elements that may be left open: a new one ends those of the first set, unless an element of the second lies between.
ENDS_OPEN = {
    "li": ({"li"}, {"ol", "ul", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
}
_ASIDE = (
    r"(?:ads?|advert[^\W_]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|masthead|menu|modal|nav[^\W_]*|"
    r"newsletter|notices?|popup|promo[^\W_]*|related|replies|share|sharing|sidebar|social|sponsor[^\W_]*|subscribe|toolbar|widget)"
)
_PLACE = (
    r"(?:area|articles?|bar|block|bottom|box|buttons?|container|entry|form|global|icons?|inner|items?|left|links?|list|main|outer|page|posts?|"
    r"primary|right|secondary|section|signup|site|slot|sticky|stories|text|top|unit|wrap|wrapper|\d+)"
)
#: A class, id or role of an element beside the article: such words alone or with a place or kind, as in ``sidebar-right``.
#: Names that say more, as ``no-sidebar`` or ``has-comments``, describe the page around it.
ASIDE = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*{_ASIDE}(?:[_-]+(?:{_ASIDE}|{_PLACE}))*(?!\S)", re.IGNORECASE)
CONTENT = {"article", "main"}
SMOOTHING = 1.0
#: What becomes of the text in an element. In doubt are forms, and articles inside an element beside the article or with such a name.
KEPT, DOUBTFUL, ASIDE_TEXT, NEVER = range(4)


class BlockReader(HTMLParser):
    """Collects the blocks of a page: text, number of tags, the container that holds them, and whether they are in doubt."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool]] = []
        self.open: list[tuple[str, int, int]] = [("", KEPT, 0)]  # element, what becomes of its text, container
        self.parts: list[str] = []
        self.tags = self.seen = 0
        #: For each container the one around it; outer ones come first and have smaller numbers.
        self.parents: dict[int, int] = {0: 0}

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.tags, self.open[-1][2], self.open[-1][1] == DOUBTFUL))
        self.parts, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        self.end_left_open(tag)
        _, state, container = self.open[-1]
        self.seen += 1
        if tag in DROPPED:
            state = NEVER
        elif state < ASIDE_TEXT:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            if tag == "form":
                state = DOUBTFUL
            if tag in BESIDE or names and tag not in ("html", "body") and ASIDE.search(names):
                state = ASIDE_TEXT
        if tag in CONTENT and state == ASIDE_TEXT:
            state = DOUBTFUL
        if container >= 0 and tag not in INLINE and tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
            self.parents[self.seen] = container
            container = -self.seen if tag in CONTENT else self.seen  # what lies deeper in an article belongs to it as well
        self.open.append((tag, state, container))

    def end_left_open(self, tag: str) -> None:
        """End the elements that ``tag`` ends by its start: one of its own kind, and a paragraph before anything but inline elements."""
        ended, fences = ENDS_OPEN.get(tag, ({"p"}, None))
        if tag in INLINE:
            return
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name in ended:
                del self.open[at:]
                return
            if name in fences if fences else name not in INLINE:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.tags += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] < ASIDE_TEXT:
            self.parts.append(data)


def content_threshold(values: np.ndarray) -> float:
    """Halfway between the means of the high and the low values, moved until they settle."""
    cut = float(values.mean())
    for _ in range(20):
        low, high = values[values < cut], values[values >= cut]
        moved = (float(low.mean() if len(low) else cut) + float(high.mean() if len(high) else cut)) / 2
        if abs(moved - cut) < 1e-6:
            break
        cut = moved
    return min(cut, float(values.max()))


def common_region(dense: set[int], parents: dict[int, int]) -> set[int]:
    """The smallest container that holds all of ``dense``, with all containers in it."""
    # Containers are numbered in page order, so what holds the first and the last holds all.
    top, last = min(dense), max(dense)
    while top != last:
        top, last = min(top, last), parents[max(top, last)]
    region = {top}
    for container, around in parents.items():
        if around in region:
            region.add(container)
    return region


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, with one space between each two."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    # Comments and teasers are often articles too: those in doubt count only if the page has no other and less text elsewhere.
    size = lambda doubtful: sum(len(text) for text, _, _, doubt in reader.blocks if doubt == doubtful)
    doubtful = size(True) > size(False) and not any(c < 0 and not doubt for _, _, c, doubt in reader.blocks)
    blocks = [block[:3] for block in reader.blocks if block[3] == doubtful]
    if not blocks:
        return ""
    ratio = np.array([len(text) / (tags + 1) for text, tags, _ in blocks])
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), kernel / kernel.sum(), "valid")
    cut = content_threshold(smooth)
    dense = {c for (_, _, c), x in zip(blocks, smooth, strict=True) if x >= cut}
    marked = {c for c in dense if c < 0}
    if marked:
        return " ".join(text for text, _, c in blocks if c in marked)
    # A short block beside a long one is dense by its neighbour alone, which must not widen the region.
    own = {c for (_, _, c), x, y in zip(blocks, smooth, ratio, strict=True) if min(x, y) >= cut}
    region = dense | common_region({abs(c) for c in own or dense}, reader.parents)
    return " ".join(text for text, _, c in blocks if abs(c) in region)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of ``html_col``: the main text of the whole page.

    A null or empty page, and one without an article, gives an empty text. The other columns stay.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(*(f"`{c}`" for c in kept), F.col(html_col).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, _, _ in text_slices(batch.column(len(kept))):
                part = batch.slice(begin, end - begin)
                texts = [main_text(h or "") for h in part.column(len(kept)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*kept, "text"])

    return rows.mapInArrow(extract, rows.schema)
