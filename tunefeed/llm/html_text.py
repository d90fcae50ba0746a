"""HTML rendered to plain text the way a text browser lays it out.

A small tree builder reads the markup, closes the tags that HTML lets authors
leave open, and drops what a browser would not show. The tree is then written
out: blocks on lines of their own with blank lines where margins would be,
list items with their marks, table cells aligned in columns, preformatted text
as it stands.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Elements a browser does not render as text.
HIDDEN = frozenset("head script style template noscript iframe object svg math canvas audio video select datalist".split())

# Elements whose content is text up to their own end tag, whatever it looks like.
RAW = frozenset("script style textarea title iframe noscript".split())

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Blocks that browsers set off with a blank line before and after.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul menu".split())

# A start tag ends these open elements, unless one of the second group lies in between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select"}),
}

# What may stand in a head; anything else ends it and belongs to the body.
HEAD_CONTENT = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())

# Elements nested deeper than this become siblings, as in browsers.
MAX_DEPTH = 200

# Columns are padded to this width at most; a longer cell pushes on the rest of its own line.
WIDEST_COLUMN = 100

# Wider tables are written without aligning their columns.
MOST_COLUMNS = 200

TAG_START = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|[!?])")
UNTIL_TAG_END = re.compile(r"(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+")
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def visible(self) -> bool:
        known = self.attributes
        return not (
            self.tag in HIDDEN
            or "hidden" in known
            or known.get("aria-hidden") == "true"
            or INVISIBLE_STYLE.search(known.get("style", ""))
        )


def tag_end(html: str, at: int) -> int:
    """Where the ``>`` stands that ends a tag whose name ends at ``at``; -1 for none.

    One in quotes doesn't count, unless the quote never closes. What was read
    to find the end belongs to the tag, so no part of a page is read twice.
    """
    return html.find(">", UNTIL_TAG_END.match(html, at).end())


def build_tree(html: str) -> Element:
    """The element tree of ``html``; any input gives a tree."""
    root = Element("html", {})
    open_elements, at = [root], 0

    def close(tags: set[str], barriers: set[str]) -> None:
        for depth in range(len(open_elements) - 1, 0, -1):
            if open_elements[depth].tag in tags:
                del open_elements[depth:]
                return
            if open_elements[depth].tag in barriers:
                return

    def write(text: str) -> None:
        if open_elements[-1].tag == "head" and text.strip():
            open_elements.pop()
        open_elements[-1].children.append(unescape(text))

    while tag := TAG_START.search(html, at):
        if comment := html.startswith("<!--", tag.start()):
            end = html.find("-->", tag.end())
        else:
            end = tag_end(html, tag.end()) if tag[2] else html.find(">", tag.end())
            if end < 0:  # nor does any later tag end
                break
        if tag.start() > at:
            write(html[at : tag.start()])
        at = len(html) if end < 0 else end + (3 if comment else 1)
        if not tag[2]:
            continue
        inside = html[tag.end() : end]
        name = tag[2].lower()
        if tag[1]:
            close({name}, {"table"} if name not in ("table", "html", "body") else set())
            continue
        if open_elements[-1].tag == "head" and name not in HEAD_CONTENT:
            open_elements.pop()
        if name in BLOCKS and name not in ("html", "body"):
            close({"p"}, {"table", "td", "th", "li", "button"})
        while name in ("tr", "thead", "tbody", "tfoot") and any(e.tag in ("td", "th") for e in open_elements[_last(open_elements, "table") :]):
            close({"td", "th"}, {"table"})
        if name in ("thead", "tbody", "tfoot"):
            close({"tr"}, {"table"})
        if name in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[name])
        if name in ("td", "th") and open_elements[-1].tag in ("table", "thead", "tbody", "tfoot") and len(open_elements) < MAX_DEPTH:
            row = Element("tr", {})
            open_elements[-1].children.append(row)
            open_elements.append(row)
        attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(inside)} if inside.strip(" /") else {}
        element = Element(name, attributes)
        open_elements[-1].children.append(element)
        if name in RAW:
            end = re.compile(f"</{name}\\s*>", re.I).search(html, at)
            text = html[at : end.start() if end else len(html)]
            element.children.append(unescape(text) if name in ("textarea", "title") else text)
            at = end.end() if end else len(html)
        elif name not in VOID and not inside.endswith("/") and len(open_elements) < MAX_DEPTH:
            open_elements.append(element)
    if at < len(html):
        write(html[at:])
    return root


def _last(open_elements: list[Element], tag: str) -> int:
    return max((i for i, e in enumerate(open_elements) if e.tag == tag), default=0)


class Page:
    """Lines of text under construction; blank lines never pile up."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def write(self, text: str) -> None:
        text = BLANKS.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def end_line(self, gap: bool = False) -> None:
        line = "".join(self.line)
        if line.strip():
            self.put(line.strip(" "))
        self.line = []
        self.gap |= gap

    def put(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append(line)

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


def _rows(table: Element) -> list[list[Element]]:
    """The cells of a table by row, those of inner tables excluded."""
    rows, todo = [], [table]
    while todo:
        element = todo.pop()
        for child in reversed(element.children):
            if isinstance(child, Element) and child.visible() and child.tag in ("thead", "tbody", "tfoot", "tr"):
                todo.append(child)
        if element.tag == "tr":
            rows.append([c for c in element.children if isinstance(c, Element) and c.tag in ("td", "th") and c.visible()])
    return rows


def _outside_cells(table: Element) -> Element:
    """What stands in a table but in none of its cells; browsers show it before the table."""
    loose, todo = Element("div", {}), [table]
    while todo:
        for child in todo.pop().children:
            if isinstance(child, str):
                loose.children += [child] if child.strip() else []
            elif child.tag in ("thead", "tbody", "tfoot", "tr"):
                todo += [child] if child.visible() else []
            elif child.tag not in ("td", "th", "caption"):
                loose.children.append(child)
    return loose


def _span(cell: Element, attribute: str) -> int:
    """How many columns or rows a cell covers, within the bounds that browsers set."""
    digits = re.match(r"\s*([0-9]{1,9})", cell.attributes.get(attribute, ""))
    return min(max(int(digits[1]), 1), 1000) if digits else 1


def _columns(rows: list[list[Element]]) -> list[list[tuple[int, int]]] | None:
    """The first column of every cell and the one after its last; None for a very wide table.

    A cell that covers several rows keeps its columns free in the rows below.
    """
    places, covered = [], {}
    for row in rows:
        column, own, below = 0, [], {c: left - 1 for c, left in covered.items() if left > 1}
        for cell in row:
            while column in covered:
                column += 1
            if column >= MOST_COLUMNS:
                return None
            end = column + _span(cell, "colspan")
            if (down := _span(cell, "rowspan")) > 1:
                below |= dict.fromkeys(range(column, end), down - 1)
            own.append((column, end))
            column = end
        places.append(own)
        covered = below
    return places


def _render_table(table: Element, page: Page) -> None:
    rows = _rows(table)
    texts = [[render(cell).split("\n") for cell in row] for row in rows]
    places = _columns(rows)
    # Where each column begins: behind all cells that end before it.
    size = 1 + max((start for row in places or [] for start, _ in row), default=0)
    ending: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
    for row, cells in zip(places or [], texts):
        for (start, end), lines in zip(row, cells):
            ending[min(end, size)].append((start, min(max(map(len, lines)), WIDEST_COLUMN * (end - start))))
    left = [0] * (size + 1)
    for column in range(1, size + 1):
        left[column] = 2 + max([left[column - 1], *(left[start] + width for start, width in ending[column])])
    for i, cells in enumerate(texts):
        for k in range(max(map(len, cells), default=0)):
            line = ""
            for j, cell in enumerate(cells):
                if j:
                    line += "  "
                line = line.ljust(left[places[i][j][0]] if places else 0) + (cell[k] if k < len(cell) else "")
            if line := line.rstrip():
                page.put(line)


def render(element: Element) -> str:
    """The visible text of an element."""
    page = Page()
    # (node, list item number or mark) still to be written; None ends a block.
    todo: list[tuple] = [(child, "") for child in reversed(element.children)]
    while todo:
        node, mark = todo.pop()
        if node is None:
            page.end_line(gap=mark)
        elif isinstance(node, str):
            page.write(node)
        elif not node.visible():
            continue
        elif node.tag == "br":
            page.end_line(gap=not any(map(str.strip, page.line)))
        elif node.tag == "img":
            page.write(node.attributes.get("alt", ""))
        elif node.tag == "table":
            page.end_line(gap=True)
            if loose := render(_outside_cells(node)):
                for line in loose.split("\n"):
                    page.put(line)
                page.gap = True
            for child in node.children:
                if isinstance(child, Element) and child.tag == "caption" and child.visible():
                    page.put(render(child))
            _render_table(node, page)
            page.gap = True
        elif node.tag == "pre":
            page.end_line(gap=True)
            for line in _plain(node).strip("\n").split("\n"):
                page.put(line.rstrip())
            page.gap = True
        elif node.tag in ("ul", "ol", "menu") or node.tag == "blockquote":
            nested = element.tag in ("li", "ul", "ol")
            page.end_line(gap=not nested)
            if node.tag == "blockquote":
                lines = ["> " + line if line else ">" for line in render(node).split("\n")]
            else:
                lines = _list_lines(node)
            for line in lines:
                page.put(line)
            page.gap = not nested
        elif node.tag in BLOCKS:
            gap = node.tag in SPACED
            page.end_line(gap=gap)
            todo.append((None, gap))
            todo.extend((child, "") for child in reversed(node.children))
        else:
            todo.extend((child, "") for child in reversed(node.children))
    return page.text()


def _list_lines(items: Element) -> list[str]:
    lines, number = [], int(items.attributes.get("start", "1")) if items.attributes.get("start", "1").isdecimal() else 1
    for child in items.children:
        if isinstance(child, str):
            lines += [child.strip()] if child.strip() else []
        elif child.visible():
            mark = f"{number}. " if items.tag == "ol" else "- "
            number += child.tag == "li"
            text = render(child).split("\n") if child.tag == "li" else [render(_wrapped(child))]
            if child.tag != "li":
                lines += text
            elif text != [""]:
                lines += [mark + text[0], *(" " * len(mark) + line if line else "" for line in text[1:])]
    return lines


def _wrapped(element: Element) -> Element:
    outer = Element("div", {})
    outer.children.append(element)
    return outer


def _plain(element: Element) -> str:
    """Text with its own white space, line breaks for ``br``."""
    parts, todo = [], [element]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.tag == "br":
            parts.append("\n")
        elif node.visible():
            todo.extend(reversed(node.children))
    return "".join(parts)


def html_to_text(html: str | None) -> str:
    """All visible text of a page; empty for a null or empty page."""
    return render(build_tree(html)) if html else ""


def render_pages(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col`` with the visible text of every page; a column of that
    name is replaced. Broken markup never fails, a null page has an empty text."""

    @F.pandas_udf("string")
    def rendered(html: pd.Series) -> pd.Series:
        return html.map(html_to_text)

    return pages.withColumn(text_col, rendered(html_col))
