"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block element. Text lengths are summed over sliding
windows of lines. Where the sums surge, the main text starts; where they dive to nothing, it
ends. The parts around an article (menus, headers, footers) leave empty lines, so that they end a
stretch of text. Adverts, scripts and forms leave none, since they also stand inside articles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW = 3
SURGE = 80  # characters in a window that start a stretch of main text

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table td th tr ul".split()
)
FURNITURE = set(
    "head script style nav footer aside noscript iframe select button template svg object canvas menu dialog textarea title".split()
)
AROUND = {"nav", "header", "footer", "aside"}  # furniture that ends a stretch of text outside article elements
# Names (classes, ids or roles) that mark an element as furniture: such words, with words for a place or part.
_MARK = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|menu|nav|navbar|navigation|breadcrumbs?|footer|comments?|disqus|replies|respond|"
    r"cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|recommended|complementary|contentinfo|"
    r"login|signup|pagination|pager|toolbar|masthead)"
)
# Names that some pages also give to the element around their whole layout.
_MAYBE = r"(?:widget|banner|sidebar|side|search|tags?)"
_PART = r"(?:site|page|main|top|bottom|left|right|primary|secondary|box|bar|list|links?|items?|section|block|area|container|wrapper|body|buttons?|form|posts?|\d+)"
_named = lambda mark: re.compile(rf"(?:^|\s)(?:{_PART}[_-]+)*{mark}(?:[_-]+(?:{mark}|{_PART}))*(?:$|\s)", re.I)
MARKS, MAYBE_MARKS = _named(_MARK), _named(rf"(?:{_MARK}|{_MAYBE})")
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>|<[!?/][^<>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = {"script", "style", "textarea", "title"}


class Tag(NamedTuple):
    start: int
    stop: int
    name: str  # empty for comments and declarations
    opens: bool
    attributes: str


def _tags(html: str) -> tuple[list[Tag], dict[int, int]]:
    """The page's tags, and for each one that opens an element, by its place in the list, where the element ends.

    Each closing tag ends the last open element of its name, in one pass. Elements that are never
    closed have no end, and scripts, styles and the like hold no tags.
    """
    tags: list[Tag] = []
    ends: dict[int, int] = {}
    open_tags: dict[str, list[int]] = {}
    never_closed: set[str] = set()
    place = 0
    while m := TAG.search(html, place):
        place = m.end()
        name = (m[2] or "").lower()
        tags.append(Tag(m.start(), place, name, bool(name) and not m[1], m[3] or ""))
        if name in RAW and not m[1] and name not in never_closed:
            if closing := re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(html, place):
                ends[len(tags) - 1] = place = closing.end()
            else:
                never_closed.add(name)
        elif name and not m[1]:
            open_tags.setdefault(name, []).append(len(tags) - 1)
        elif name and open_tags.get(name):
            ends[open_tags[name].pop()] = place
    return tags, ends


class Line(NamedTuple):
    text: str
    wrapper: int = 0  # the innermost wrapper around it
    article: bool = False


class Wrapper:
    """An element that is either furniture or lies around the page's layout. The first stands for the page."""

    def __init__(self, end: int, outer: int):
        self.end, self.outer = end, outer
        self.size = 0  # characters of text in it
        self.has_layout = False  # whether it holds an article, or other furniture


def _without_wrapped(lines: list[Line], wrappers: list[Wrapper]) -> list[Line]:
    """The lines outside wrappers, and those in wrappers that hold a layout and half of the text or more."""
    for line in lines:
        wrappers[line.wrapper].size += len(line.text)
    for w in reversed(wrappers[1:]):
        wrappers[w.outer].size += w.size
        wrappers[w.outer].has_layout |= w.has_layout
    stays = [True]
    for w in wrappers[1:]:
        stays.append(stays[w.outer] and w.has_layout and 2 * w.size >= wrappers[0].size)
    return [x for x in lines if stays[x.wrapper]]


def lines_of(html: str) -> list[Line]:
    """The page's text by block, with empty lines for what stands around an article and at its ends.

    Elements named as comments, notices, adverts and the like are left out, whatever their size. Forms, and
    elements with less certain names, only stay if the page's layout lies in them.
    """
    tags, ends = _tags(html)
    lines: list[Line] = []
    wrappers = [Wrapper(len(html) + 1, 0)]
    inside = [0]  # the open wrappers
    parts: list[str] = []
    articles = place = 0

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(Line(text, inside[-1], articles > 0))

    for i, tag in enumerate(tags):
        if tag.start < place:  # in an element that was left out
            continue
        parts.append(html[place : tag.start])
        while tag.stop >= wrappers[inside[-1]].end:
            flush()
            inside.pop()
        place, name, opens, end = tag.stop, tag.name, tag.opens, ends.get(i, 0)
        if not name:
            continue
        if name == "br":
            parts.append(" ")
            continue
        names = " ".join(x.strip("\"'") for x in NAMES.findall(tag.attributes)) if opens and tag.attributes and name not in ("body", "html") else ""
        furniture = opens and (name in FURNITURE or (name == "header" and not articles) or bool(names and MARKS.search(names)))
        maybe = opens and (name == "form" or bool(names and MAYBE_MARKS.search(names)))
        if name in BLOCKS or furniture or maybe:
            flush()
        if furniture:
            if end:
                place = end
                wrappers[inside[-1]].has_layout |= name in AROUND or bool(names and MARKS.search(names))
                if name in AROUND and not articles:
                    lines.extend([Line("")] * WINDOW)
            continue
        if maybe and end:
            wrappers.append(Wrapper(end, inside[-1]))
            inside.append(len(wrappers) - 1)
        if name in ("article", "main"):
            wrappers[inside[-1]].has_layout = True
            before, articles = articles, max(0, articles + (1 if opens else -1))
            if not before or not articles:
                lines.extend([Line("")] * WINDOW)
    parts.append(html[place:])
    flush()
    return _without_wrapped(lines, wrappers)


def main_text(html: str | None) -> str:
    """The main text: its blocks in page order, two line ends between them; empty if there is none.

    It reaches from the first stretch of lines in which a window surges to the last one, with all
    that lies between; on a page where nothing surges, it is the longest stretch. Where the
    page's strongest stretch is in an article element, the article elements set the ends instead.
    """
    stretches: list[list[Line]] = [[]]
    empty = 0
    for line in lines_of(html or ""):
        empty = 0 if line.text else empty + 1
        if line.text:
            stretches[-1].append(line)
        elif empty == WINDOW and stretches[-1]:
            stretches.append([])
    stretches = [s for s in stretches if s]
    if not stretches:
        return ""
    peaks = [max(sum(len(x.text) for x in s[i : i + WINDOW]) for i in range(len(s))) for s in stretches]
    if stretches[peaks.index(max(peaks))][0].article:
        main = [i for i, s in enumerate(stretches) if s[0].article]
    else:
        main = [i for i, p in enumerate(peaks) if p >= min(SURGE, max(peaks))]
    return "\n\n".join(x.text for s in stretches[main[0] : main[-1] + 1] for x in s)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x.as_py()) for x in batch.column("html")]
        columns = {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())}
        yield pa.record_batch(columns | {"n_chars": pa.array(map(len, texts), pa.int64())})


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; a null page has the empty text."""
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
