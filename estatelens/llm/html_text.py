"""The visible text of web pages, laid out as a browser would show it."""

from __future__ import annotations

import operator
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
NEVER_SHOWN = frozenset("head script style title template noscript iframe noembed noframes datalist object svg".split())
#: What a page's head can hold; anything else ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Blocks, and how many line breaks stand before and after each.
BLOCKS = dict.fromkeys(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header hgroup "
    "html legend li main nav option search section summary tbody td tfoot th thead tr".split(),
    1,
) | dict.fromkeys("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), 2)
#: Open elements that a start tag ends, up to the elements that hold them.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
}
#: These end an open paragraph.
ENDS_PARAGRAPH = frozenset(BLOCKS) - frozenset("body caption html legend option summary tbody td tfoot th thead tr".split())

_TAG = re.compile(
    r"<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]+|[^\s/>][^\s/>=]*(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*))?)*+)>"
)
_ATTRIBUTE = re.compile(r"([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>][^\s>]*)))?")
_SPACES = re.compile(r"[ \t\n\r\f]+")
#: Comments, strings and addresses in style sheets, whose signs mean nothing there.
_NO_CODE = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->|\"(?:\\.|[^\"\\\n])*\"|'(?:\\.|[^'\\\n])*'|url\([^)]*\)", re.S | re.I)
_SIMPLE = re.compile(r">?(?:\*|[\w-]+)?(?:[.#][\w-]+)*")

#: A normal screen, in pixels and in words.
SCREEN = {"width": 1280, "height": 800, "device-width": 1280, "device-height": 800}
SCREEN_IS = {
    "orientation": "landscape",
    "hover": "hover",
    "any-hover": "hover",
    "pointer": "fine",
    "any-pointer": "fine",
    "color": "8",
    "scripting": "enabled",
    "display-mode": "browser",
    "prefers-color-scheme": "light",
    "prefers-reduced-motion": "no-preference",
    "prefers-contrast": "no-preference",
}
PIXELS = {"": 1, "px": 1, "em": 16, "rem": 16, "pt": 4 / 3, "in": 96, "cm": 96 / 2.54, "mm": 9.6 / 2.54}
COMPARE = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge, "=": operator.eq}


#: Characters up to which a cell or a table is padded, and columns up to which cells can span rows.
WIDE_CELL, WIDE_TABLE, MOST_COLUMNS = 100, 1000, 1000
#: Properties that hide elements.
HIDING = ("display", "visibility", "content-visibility")


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]) -> None:
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Texts, start tags and end tags, as (kind, name or text, attributes)."""
    at = 0
    while at < len(html):
        start = html.find("<", at)
        if start < 0:
            yield "text", html[at:], ""
            return
        if start > at:
            yield "text", html[at:start], ""
        after = html[start + 1 : start + 3]
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = len(html) if end < 0 else end + 3
        elif found := _TAG.match(html, start):
            at, name = found.end(), found[2].lower()
            yield ("end" if found[1] else "start"), name, found[3]
            if name in RAW and not found[1]:
                end = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
                stop = end.start() if end else len(html)
                yield "raw", html[at:stop], name
                at = stop
        elif after[:1] in ("!", "?") or after[:1] == "/" and after[1:] and not after[1:].isalpha():
            end = html.find(">", start)
            at = len(html) if end < 0 else end + 1
        elif after[:1].isalpha() and after.isascii() or after[:1] == "/":
            return  # a tag that never ends hides the rest
        else:
            yield "text", "<", ""
            at = start + 1


def build_tree(html: str) -> Element:
    """The elements of a page, with the end tags that its author left out."""
    root = Element("html", {})
    open_ = [root]
    #: Where in ``open_`` the elements of each name stand.
    places: dict[str, list[int]] = {"html": [0]}

    def close(to: int) -> None:
        while len(open_) > to:
            places[open_.pop().tag].pop()

    def end(names: set[str], within: set[str]) -> None:
        """Close the outermost open element of these names inside the nearest holder."""
        holder = max((places[x][-1] for x in within if places.get(x)), default=0)
        inside = [places[x][bisect(places[x], holder)] for x in names if places.get(x) and places[x][-1] > holder]
        if inside:
            close(min(inside))

    for kind, name, more in _tokens(html):
        if open_[-1].tag == "head" and (kind == "text" and name.strip(" \t\n\r\f") or kind == "start" and name not in IN_HEAD):
            close(len(open_) - 1)
        if kind == "text":
            open_[-1].children.append(unescape(name) if "&" in name else name)
        elif kind == "raw":
            open_[-1].children.append(unescape(name) if more in ("textarea", "title") else name)
        elif kind == "end":
            if places.get(name) and name not in ("html", "body"):
                close(places[name][-1])
        else:
            if name in ENDS_PARAGRAPH and places.get("p"):
                end({"p"}, {"table", "td", "th", "button", "caption"})
            if name in IMPLIED_END:
                end(*IMPLIED_END[name])
            if name == "body":
                end({"head"}, set())
            attributes = {}
            if more.strip(" /\n\t\r"):
                for x in _ATTRIBUTE.finditer(more):
                    attributes.setdefault(x[1].lower(), unescape(x[2] or x[3] or x[4] or ""))
            element = Element(name, attributes)
            open_[-1].children.append(element)
            if name not in VOID:
                places.setdefault(name, []).append(len(open_))
                open_.append(element)
    return root


class Flow:
    """Text in lines: white space collapses, blocks start lines, list items are indented."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.indent: list[str] = []
        self.marker = ""

    def block(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def _start(self) -> None:
        if self.breaks or not self.parts:
            self.parts.append("\n" * self.breaks if self.parts else "")
            lead = "".join(self.indent)
            self.parts.append(lead[: len(lead) - len(self.marker)] + self.marker)
            self.breaks, self.space, self.marker = 0, False, ""
        elif self.space:
            self.parts.append(" ")
            self.space = False

    def write(self, text: str) -> None:
        words = _SPACES.sub(" ", text)
        if words == " " or not words:
            self.space |= bool(words)
            return
        self.space |= words[0] == " "
        self._start()
        self.parts.append(words.strip(" "))
        self.space = words[-1] == " "

    def write_lines(self, text: str) -> None:
        for number, line in enumerate(text.split("\n")):
            if number:
                self.breaks += 1
            if line:
                self._start()
                self.parts.append(line)

    def text(self) -> str:
        return "".join(self.parts)


class Cell(NamedTuple):
    """A table cell and how many columns and rows it takes."""

    text: str
    columns: int
    rows: int


def _span(element: Element, name: str, most: int) -> int:
    value = element.attributes.get(name, "").strip()
    number = int(value) if re.fullmatch("[0-9]{1,9}", value) else 1
    # No rows means all that follow.
    return min(number or (most if name == "rowspan" else 1), most)


def _aligned(rows: list[list[Cell]]) -> str:
    """Cells side by side, each where its column starts.

    Rows in which a wide cell has others to its right are written cell by cell.
    """
    grid: list[list[tuple[int, list[str]]]] = []
    starts: dict[int, int] = {}
    free_from: dict[int, int] = {}
    for number, row in enumerate(rows):
        at, placed = 0, []
        for cell in row:
            while free_from.get(at, 0) > number:
                at += 1
            if cell.rows > 1:
                free_from |= dict.fromkeys(range(at, min(at + cell.columns, MOST_COLUMNS)), number + cell.rows)
            placed.append((at, cell.text.split("\n")))
            at += cell.columns
        longest = [max(map(len, lines)) for _, lines in placed]
        if any(size > WIDE_CELL for size in longest[:-1]):
            grid += [[(0, lines)] for _, lines in placed]
            continue
        grid.append(placed)
        for (column, _), cell, size in zip(placed, row, longest):
            # What spans columns makes none of them wider.
            size = min(size, WIDE_CELL) + 2 if cell.columns == 1 else 0
            starts[column] = max(starts.get(column, 0), size)
    place = 0
    for column in sorted(starts):
        starts[column], place = place, min(place + starts[column], WIDE_TABLE)
    written = []
    for placed in grid:
        side_by_side: list[list[tuple[int, str]]] = [[] for _ in range(max((len(lines) for _, lines in placed), default=0))]
        for column, lines in placed:
            for pieces, line in zip(side_by_side, lines):
                if line:
                    pieces.append((starts.get(column, 0), line))
        for pieces in side_by_side:
            parts, width = [], 0
            for start, piece in pieces:
                gap = max(start - width, 2 if parts else 0)
                parts += [" " * gap, piece]
                width += gap + len(piece)
            written.append("".join(parts).rstrip())
    return "\n".join(written)


class Rule(NamedTuple):
    """What a style rule sets a property to; of those that fit an element, the greatest wins."""

    weight: tuple[int, ...]
    name: str
    value: str
    #: Tag, classes and ids of the element and, before it, of those around it; and whether each is the next one's parent.
    steps: tuple[tuple[frozenset[str], bool], ...]


def _holds(query: str) -> bool:
    """Whether a media query holds on a normal screen."""
    query = query.strip().lower()
    if query.startswith("not "):
        return not _holds(query[4:])
    return any(all(map(_has, re.split(r"\s+and\s+", x))) for x in re.split(r"\s+or\s+", query.removeprefix("only ")))


def _has(feature: str) -> bool:
    feature = re.sub(r"\s", "", feature)
    if not feature.startswith("("):
        return feature in ("", "all", "screen")
    name, _, value = feature.strip("()").partition(":")
    compared = re.split("(<=?|>=?|=)", name)
    if len(compared) > 1:
        sizes = [SCREEN.get(x, _pixels(x)) for x in compared[::2]]
        return None not in sizes and all(COMPARE[sign](a, b) for a, sign, b in zip(sizes, compared[1::2], sizes[1:]))
    if not value:
        return name in SCREEN or SCREEN_IS.get(name, "no-preference") not in ("no-preference", "none")
    bound, size = name[:4], _pixels(value)
    if bound in ("min-", "max-") and name[4:] in SCREEN and size is not None:
        return SCREEN[name[4:]] >= size if bound == "min-" else SCREEN[name[4:]] <= size
    return SCREEN_IS.get(name) == value or name in SCREEN and SCREEN[name] == size


def _pixels(size: str) -> float | None:
    found = re.fullmatch(r"([0-9]{1,9}(?:\.[0-9]{0,9})?|\.[0-9]{1,9})(px|r?em|pt|in|cm|mm|)", size)
    return float(found[1]) * PIXELS[found[2]] if found else None


def _declared(declarations: Iterable[str]) -> dict[str, tuple[bool, str]]:
    """What each property is set to, and before it whether that is marked as important."""
    found: dict[str, tuple[bool, str]] = {}
    for declaration in declarations:
        name, _, value = declaration.partition(":")
        value, mark, _ = value.strip().lower().partition("!")
        if re.fullmatch(r"[a-z -]+", value) and bool(mark) >= found.get(name.strip().lower(), (False,))[0]:
            found[name.strip().lower()] = bool(mark), value.strip()
    return found


def _sheet_rules(sheet: str) -> Iterator[tuple[str, list[str]]]:
    """Selectors and declarations of all rules that hold on a normal screen."""
    sheet = _NO_CODE.sub("", sheet)
    sheet += "}" * sheet.count("{")  # blocks may stay open
    blocks: list[tuple[str, bool, list[str]]] = []
    at = 0
    for mark in re.finditer("[{};]", sheet):
        piece, at = " ".join(sheet[at : mark.start()].split()), mark.end()
        holds = not blocks or blocks[-1][1] and blocks[-1][0].startswith("@")
        if mark[0] == "{":
            name, _, query = piece.partition(" ") if piece[:7].lower() != "@media(" else ("@media", "", piece[6:])
            if name.lower() == "@media":
                holds = holds and any(map(_holds, query.split(",")))
            elif name.lower() == "@supports":
                holds = holds and not query.lower().startswith("not")
            elif name.startswith("@"):
                holds = holds and name.lower() == "@layer"
            blocks.append((piece, holds, []))
        elif blocks:
            blocks[-1][2].append(piece)
            if mark[0] == "}":
                selectors, holds, declarations = blocks.pop()
                if holds and not selectors.startswith("@"):
                    yield selectors, declarations


def _hiding_rules(root: Element) -> dict[str, list[Rule]]:
    """The rules of a page's style sheets that show or hide elements, by a name that the element must have."""
    rules: dict[str, list[Rule]] = {}
    todo, count = [root], 0
    while todo:
        element = todo.pop()
        if element.tag != "style":
            todo += [x for x in reversed(element.children) if isinstance(x, Element) and x.tag not in ("noscript", "template")]
            continue
        sheet = "".join(x for x in element.children if isinstance(x, str))
        if not any(x in sheet.lower() for x in HIDING) or not any(map(_holds, element.attributes.get("media", "").split(","))):
            continue
        for selectors, declarations in _sheet_rules(sheet):
            declared = {name: value for name, value in _declared(declarations).items() if name in HIDING}
            for selector in selectors.split(",") if declared else ():
                parts = re.sub(r"\s*>\s*", " >", selector.strip()).split()
                if not parts or not all(map(_SIMPLE.fullmatch, parts)):
                    continue
                steps = [(frozenset(_names(x)), following.startswith(">")) for x, following in zip(parts, [*parts[1:], ""])]
                names = [x for step, _ in steps for x in step]
                ids, classes = (sum(x[0] == sign for x in names) for sign in "#.")
                for name, (important, value) in declared.items():
                    count += 1
                    rule = Rule((important, ids, classes, len(names) - ids - classes, count), name, value, tuple(steps))
                    rules.setdefault(max(steps[-1][0], default="*"), []).append(rule)
    return rules


def _names(selector: str) -> list[str]:
    return [x if x[0] in ".#" else x.lower() for x in re.findall(r"[.#]?[\w-]+", selector)]


def _fits(rule: Rule, names: frozenset[str], around: list[frozenset[str]]) -> bool:
    """Whether a rule is for an element with these names, inside elements with those."""
    if not rule.steps[-1][0] <= names:
        return False
    places = {len(around)}
    for step, is_parent in reversed(rule.steps[:-1]):
        if not is_parent and step <= {"html", "body"}:
            continue  # these are around everything, also where their tags are left out
        inside = {x - 1 for x in places if x} if is_parent else range(max(places))
        places = {x for x in inside if step <= around[x]}
        if not places:
            return False
    return True


def _styles(element: Element, names: frozenset[str], around: list[frozenset[str]], rules: dict[str, list[Rule]]) -> dict[str, str]:
    """What the page's rules and the element's own style set properties to."""
    fit = sorted(rule for name in (*names, "*") for rule in rules.get(name, ()) if _fits(rule, names, around)) if rules else ()
    found = {rule.name: (bool(rule.weight[0]), rule.value) for rule in fit}
    if "style" in element.attributes:
        for name, own in _declared(_NO_CODE.sub("", element.attributes["style"]).split(";")).items():
            if own[0] >= found.get(name, own)[0]:
                found[name] = own
    return {name: value for name, (_, value) in found.items()}


def _displayed(element: Element, parent: Element, styles: dict[str, str]) -> bool:
    if parent.tag == "details" and "open" not in parent.attributes and element.tag != "summary":
        return False
    if styles.get("content-visibility") == "hidden":
        return False
    if "display" in styles:
        return styles["display"] != "none"
    return "hidden" not in element.attributes and (element.tag != "dialog" or "open" in element.attributes)


def render(html: str) -> str:
    """All visible text of a page."""
    root = build_tree(html)
    rules = _hiding_rules(root)
    around: list[frozenset[str]] = []
    flow = Flow()
    outer: list[Flow] = []
    tables: list[list[list[Cell]]] = []
    numbers: list[int | None] = []
    #: Steps to take: an element to enter or leave, or a text; with its parent, and whether it is visible and preformatted.
    todo: list[tuple] = [("enter", root, root, True, False)]
    while todo:
        step, what, parent, visible, exact = todo.pop()
        if step == "text":
            if not visible or parent.tag == "details" and "open" not in parent.attributes:
                continue
            if parent.tag in ("table", "tbody", "thead", "tfoot", "tr") and not what.strip():
                continue
            flow.write_lines(what) if exact else flow.write(what)
            continue
        tag = what.tag
        breaks = BLOCKS.get(tag, 0)
        if tag in ("ul", "ol", "menu") and numbers:
            breaks = 1  # no blank lines around inner lists
        if step == "leave":
            if rules:
                around.pop()
            if tag in ("td", "th") and outer and tables:
                cell, flow = flow.text(), outer.pop()
                tables[-1][-1].append(Cell(cell, _span(what, "colspan", MOST_COLUMNS), _span(what, "rowspan", 65534)))
            elif tag == "table":
                rows, flow = tables.pop(), _into(outer.pop(), flow)
                flow.block(1)
                flow.write_lines(_aligned(rows))
            elif tag == "li":
                flow.indent.pop()
                flow.marker = ""
            elif tag in ("ul", "ol", "menu"):
                numbers.pop()
            if breaks and tag not in ("td", "th"):
                flow.block(breaks)
            continue
        if tag in NEVER_SHOWN:
            continue
        names = frozenset()
        if rules:
            names = frozenset((tag, f"#{what.attributes.get('id')}", *(f".{x}" for x in what.attributes.get("class", "").split())))
        styles = _styles(what, names, around, rules)
        if not _displayed(what, parent, styles):
            continue
        if styles.get("visibility", "inherit") not in ("inherit", "unset"):
            visible = styles["visibility"] not in ("hidden", "collapse")
        if tag == "br":
            flow.breaks, flow.space = flow.breaks + 1, False
            continue
        if tag in ("td", "th") and tables:
            if not tables[-1]:
                tables[-1].append([])
            outer.append(flow)
            flow = Flow()
        elif breaks:
            flow.block(breaks)
        if tag == "table":
            outer.append(flow)
            flow = Flow()
            tables.append([])
        elif tag == "tr" and tables:
            tables[-1].append([])
        elif tag in ("ul", "ol", "menu"):
            start = what.attributes.get("start", "1")
            numbers.append((int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1) if tag == "ol" else None)
        elif tag == "li":
            number = numbers[-1] if numbers else None
            flow.marker = "- " if number is None else f"{number}. "
            if number is not None:
                numbers[-1] += 1
            flow.indent.append(" " * len(flow.marker))
        if rules:
            around.append(names)
        todo.append(("leave", what, parent, visible, exact))
        exact = exact or tag in ("pre", "textarea", "xmp")
        for child in reversed(what.children):
            todo.append(("text" if isinstance(child, str) else "enter", child, what, visible, exact))
    return flow.text()


def _into(outer: Flow, inner: Flow) -> Flow:
    """Put what stood in a table outside its cells, such as its caption, before it."""
    if inner.parts:
        outer.block(1)
        outer.write_lines(inner.text())
    return outer


def extract_text(pages: DataFrame) -> DataFrame:
    """The visible text of each page: ``page_id`` and ``text``.

    Blocks stand on lines of their own, with a blank line around paragraphs,
    headings, lists and tables. List items have markers and are indented, and
    the cells of a table's columns are aligned, but for rows with wide cells. Scripts, comments, the head and
    what attributes or the page's own style rules hide on a normal screen are
    left out; menus, footers and all else that a reader sees stays in. Rules
    count if they name elements by tag, class, id and the elements around them.

    A null page gives null, an empty one or one that shows nothing an empty
    text. Broken markup never fails: a tag that isn't closed hides the rest, as
    in browsers. Repeated rows and null ids stay; other columns are ignored.
    """

    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else render(x) for x in pages.tolist()], dtype=object)

    return pages.select("page_id", F.pandas_udf(texts, "string")("html").alias("text"))
