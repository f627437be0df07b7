"""Visible text of HTML pages, laid out roughly as a browser shows it.

A tree builder closes the tags that authors leave open and drops what is never
shown. The renderer then writes all visible text: blocks on lines of their own,
paragraphs apart, list items with marks, table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.words import read_parquet, slices, texts_of

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head script style template noscript title datalist iframe object "
             "audio canvas noembed noframes video".split())
LINES = set("address article aside body dd details dialog div dt fieldset figcaption figure footer form "
            "header hgroup html legend li main nav option section summary table tr".split())
APART = set("blockquote dl h1 h2 h3 h4 h5 h6 hr ol p pre ul".split())
# A start tag ends open elements of these kinds, as far up as the ones in SCOPE.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "thead", "tbody"},
    "body": {"head"},
} | {tag: {"p"} for tag in (APART | LINES) - {
    "li", "dt", "dd", "option", "tr", "body", "html", "legend", "summary"}}
SCOPE = {"ul", "ol", "dl", "table", "select", "td", "th"}
# Any other start tag, like text, ends an open head: authors may leave out its end and the body.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements whose content holds no tags: it ends at their own end tag.
RAW = set("iframe noembed noframes script style textarea title xmp".split())
# A comment, a declaration, an end tag or a start tag with its attributes. What
# is left open runs to the end of the page, so each character is read once.
TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?|</([a-z][^\s/>]*+)[^>]*+>?"
    r"""|<([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?""", re.I | re.S)
ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s]++)))?""")
NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.I)
BLANK = re.compile(r"[ \t\n\r\f]+")
# Longer lines do not widen their table column: the next cells go below them.
WIDE = 40
# The widest and longest spans of a table cell that browsers allow.
MAX_SPANS = {"colspan": 1000, "rowspan": 65534}


class Element:
    """A tag with its content. ``seen`` is false where text is invisible, but takes up space."""

    def __init__(self, tag: str, given: dict[str, str] | None = None, seen: bool = True):
        self.tag, self.given, self.seen, self.children = tag, given or {}, seen, []

    def span(self, name: str) -> int:
        value = re.match(r"\s*(\d{1,9})", self.given.get(name, ""))
        return min(max(1, int(value[1])), MAX_SPANS[name]) if value else 1


class TreeBuilder:
    """Builds a tree of :class:`Element` and text, with implied end tags.

    What is never displayed stays out of the tree.
    """

    def __init__(self):
        self.open = [Element("html")]
        self.places = defaultdict(list)  # where in ``open`` the elements of each tag are

    def _last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element of these kinds, 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def _close(self, place: int) -> None:
        """Close the element at ``place`` and all inside it."""
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        ends = ENDS.get(tag, ())
        while (place := self._last(ends)) and place >= self._last(SCOPE):
            self._close(place)
        given = {}
        for name, *values in ATTRIBUTE.findall(attributes):
            given.setdefault(name.lower(), unescape("".join(values)))
        style = given.get("style", "")
        seen = VISIBILITY.findall(style)
        element = Element(tag, given, seen[-1].lower() == "visible" if seen else self.open[-1].seen)
        if not (tag in UNSEEN or "hidden" in given or NO_DISPLAY.search(style)
                or (tag == "dialog" and "open" not in given)):
            self.open[-1].children.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        place = self._last([tag])
        if place and (tag in ("table", "tr") or place >= self._last(("td", "th", "table"))):
            self._close(place)

    def text(self, data: str) -> None:
        if self.open[-1].tag == "head" and BLANK.sub("", data):
            self._close(len(self.open) - 1)
        if data and self.open[-1].seen:
            self.open[-1].children.append(unescape(data))

    def read(self, html: str) -> Element:
        """The tree of a whole page."""
        at = 0
        while found := TAG.search(html, at):
            self.text(html[at:found.start()])
            at = found.end()
            if found[1]:
                self.end(found[1].lower())
            elif found[2]:
                tag = found[2].lower()
                self.start(tag, found[3])
                if tag in RAW:
                    end = re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I).search(html, at).start()
                    self.text(html[at:end])
                    at = end
        self.text(html[at:])
        return self.open[0]


class Page:
    """Lines of text with pending spaces and line breaks."""

    def __init__(self):
        self.parts, self.breaks, self.space = [], 0, False

    def feed(self, count: int) -> None:
        self.breaks, self.space = max(self.breaks, count), False

    def write(self, text: str) -> None:
        if self.parts and self.breaks:
            # A line break that ends preformatted text is the first of them.
            self.parts.append("\n" * (self.breaks - self.parts[-1].endswith("\n")))
        elif self.parts and self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space = 0, False

    def text(self, data: str) -> None:
        words = BLANK.sub(" ", data)
        self.space = self.space or (words[0] == " " and not self.breaks)
        if core := words.strip(" "):
            self.write(core)
            self.space = words[-1] == " "


# The functions below are generators that yield the calls they need done, so
# that ``_run`` can nest them as deeply as a page nests its elements.
Steps = Generator["Steps", str | None, str | None]


def _run(steps: Steps) -> str | None:
    calls, result = [steps], None
    while calls:
        try:
            calls.append(calls[-1].send(result))
            result = None
        except StopIteration as end:
            calls.pop()
            result = end.value
    return result


def _render(element: Element, page: Page, verbatim: bool = False) -> Steps:
    """Write an element's visible content to ``page``."""
    number = 0
    for child in element.children:
        if isinstance(child, str):
            if verbatim:
                page.write(child)
            else:
                page.text(child)
            continue
        inner_list = element.tag == "li" and child.tag in ("ul", "ol")
        gap = 1 if inner_list or child.tag in LINES else 2 if child.tag in APART else 0
        if child.tag == "br" and verbatim:
            page.write("\n")
            continue
        if child.tag == "br":
            page.feed(page.breaks + 1 if page.breaks < 2 else 2)
            continue
        if gap:
            page.feed(gap)
        if child.tag == "li":
            number += 1
            mark = f"{number}. " if element.tag == "ol" else "- "
            if item := (yield _block(child, verbatim)):
                page.write(mark + re.sub(r"\n(?!\n)", "\n" + " " * len(mark), item))
        elif child.tag == "table":
            if table := (yield _table(child)):
                page.write(table)
        elif child.tag == "pre":
            if block := (yield _block(child, True)):
                page.write(block)
        elif child.children:
            yield _render(child, page, verbatim)
        if gap:
            page.feed(gap)


def _block(element: Element, verbatim: bool = False) -> Steps:
    page = Page()
    yield _render(element, page, verbatim)
    text = "".join(page.parts)
    return text.strip("\n") if verbatim else text


def _table(table: Element) -> Steps:
    """Rows as lines and cells in columns; text outside of rows comes first."""
    rows, outside = [], Element("caption")
    for part in table.children:
        inner = isinstance(part, Element) and part.tag in ("thead", "tbody", "tfoot")
        for child in part.children if inner else [part]:
            if isinstance(child, Element) and child.tag == "tr":
                rows.append([c if isinstance(c, Element) and c.tag in ("td", "th") else _wrap(c)
                             for c in child.children if not isinstance(c, str) or c.strip()])
            else:
                outside.children.append(child)
    cells = []  # row, first column, column after the last, lines
    for number, first, cell in _placed(rows):
        if text := (yield _block(cell)):
            cells.append((number, first, first + cell.span("colspan"), text.split("\n")))
    above = yield _block(outside)
    return "\n".join([above] * bool(above) + _aligned(cells))


def _placed(rows: list[list[Element]]) -> Iterator[tuple[int, int, Element]]:
    """Each cell with its row and first column, beside cells that reach down from above."""
    reaching = []  # first column, column after the last, row after the last
    for number, row in enumerate(rows):
        column, kept = 0, []
        above = iter(reaching)
        ahead = next(above, None)
        for cell in row:
            while ahead and (ahead[2] <= number or ahead[0] <= column):
                if ahead[2] > number:
                    column = max(column, ahead[1])
                    kept.append(ahead)
                ahead = next(above, None)
            yield number, column, cell
            after = column + cell.span("colspan")
            if (down := cell.span("rowspan")) > 1:
                kept.append((column, after, number + down))
            column = after
        if row:
            reaching = sorted(kept + [ahead] * bool(ahead) + list(above))


def _aligned(cells: list[tuple[int, int, int, list[str]]]) -> list[str]:
    """The lines of a table whose columns start at the same place in every row."""
    firsts = sorted({first for _, first, _, _ in cells})
    place = {first: i for i, first in enumerate(firsts)}
    widths = [0] * len(firsts)
    for _, first, after, lines in sorted(cells, key=lambda c: c[2] - c[1]):
        last = place[first]
        while last + 1 < len(firsts) and firsts[last + 1] < after:
            last += 1
        longest = max(map(len, lines))
        if longest <= WIDE:
            room = sum(widths[place[first]:last + 1]) + 2 * (last - place[first])
            widths[last] += max(0, longest - room)
    starts = {first: sum(widths[:i]) + 2 * i for i, first in enumerate(firsts)}

    out, beside = [], []
    for cell, following in zip_longest(cells, cells[1:]):
        beside.append((starts[cell[1]], cell[3]))
        if (following and following[0] == cell[0]
                and starts[cell[1]] + max(map(len, cell[3])) + 2 <= starts[following[1]]):
            continue
        for i in range(max(len(lines) for _, lines in beside)):
            line = ""
            for start, lines in beside:
                if i < len(lines) and lines[i]:
                    line = line.ljust(start) + lines[i]
            out.append(line.rstrip())
        beside = []
    return [line for line in out if line]


def _wrap(child: Element | str) -> Element:
    outer = Element("td")
    outer.children.append(child)
    return outer


def visible_text(html: str) -> str:
    """All text that a browser would show of ``html``, one block per line."""
    return _run(_block(TreeBuilder().read(html.replace("\r\n", "\n").replace("\r", "\n"))))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the visible text of each page, to every row.

    Null and empty pages have an empty text. A column named ``text`` is
    replaced, the column ``html`` is left out of the result; an empty table
    gives an empty result.
    """
    rest = [c for c in pages.columns if c not in ("text", html)]
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"),
                        F.col(html).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [visible_text(h) for h in texts_of(batch, "html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, text string").select("row.*", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every row of ``pages``."""
    return extract_text(read_parquet(spark, folder, "pages").select("page_id", "url", "html"))
