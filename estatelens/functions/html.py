"""The HTML pass: the one Python stage of the library.

Spark has no HTML parser that copes with real pages (``xpath`` fails on an
unclosed ``<br>``), so pages are parsed by Python UDFs with the standard
library's event parser. Each page is parsed once and only the selected strings
leave Python; everything after (JSON, typing, validation) runs in the JVM.
The UDFs take rows, not Arrow batches: those hold 10,000 whole pages at once
and fill an executor's memory, and parsing takes far longer than the way there.

Selectors follow CSS semantics as used by the pages: a one-word class
matches any element whose class list contains it; a multi-word class must
equal the element's whole class attribute.
"""

from __future__ import annotations

import json
import sys
from html.parser import HTMLParser

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default markers of the listing site's pages.
DESCRIPTION_CLASS = "dsc-body x7Qm"
MODEL_MARKER = "PAGE_MODEL = "
RESULT_COUNT_CLASS = "results-header-count"
CARD_CLASS = "result-card is-list"
CARD_LINK_CLASS = "card-price-link card-sale-price"

# Ship this module's parser to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))


def class_matches(attrs: list[tuple[str, str | None]], wanted: str) -> bool:
    cls = next((v for k, v in attrs if k == "class"), None)
    if cls is None:
        return False
    if " " in wanted:
        return cls == wanted
    return wanted in cls.split()


class _ListingPageParser(HTMLParser):
    """Finds the description text and the text of the first model script."""

    def __init__(self, description_class: str, marker: str):
        super().__init__(convert_charrefs=True)
        self.description_class = description_class
        self.marker = marker
        self.desc_parts: list[str] | None = None
        self.desc_depth = 0
        self.desc_done = False
        self.in_raw: str | None = None
        self.script_parts: list[str] = []
        self.model: str | None = None

    def handle_starttag(self, tag, attrs):
        if tag in RAW_TEXT_TAGS:
            self.in_raw = tag
            self.script_parts = []
        if tag != "div":
            return
        if self.desc_parts is not None and not self.desc_done:
            self.desc_depth += 1
        elif self.desc_parts is None and class_matches(attrs, self.description_class):
            self.desc_parts = []
            self.desc_depth = 1

    def handle_startendtag(self, tag, attrs):
        if tag == "div" and self.desc_parts is None and class_matches(attrs, self.description_class):
            self.desc_parts = []
            self.desc_done = True

    def handle_endtag(self, tag):
        if tag in RAW_TEXT_TAGS and self.in_raw == tag:
            self._end_raw()
        if tag == "div" and self.desc_parts is not None and not self.desc_done:
            self.desc_depth -= 1
            if self.desc_depth == 0:
                self.desc_done = True

    def _end_raw(self):
        if self.in_raw == "script" and self.model is None:
            text = "".join(self.script_parts)
            at = text.find(self.marker)
            if at >= 0:
                self.model = text[at + len(self.marker):].strip()
        self.in_raw = None
        self.script_parts = []

    def handle_data(self, data):
        if self.in_raw is not None:
            self.script_parts.append(data)
        elif self.desc_parts is not None and not self.desc_done:
            self.desc_parts.append(data)

    def finish(self):
        self.close()
        if self.in_raw is not None:
            self._end_raw()


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _members(text: str, repeated: list[str]) -> dict[str, str]:
    """The members of the one JSON object in ``text``, each as the text it stands in.

    Names that an object holds twice are added to ``repeated``."""

    def pairs(items):
        if len(dict(items)) < len(items):
            repeated.append(items[0][0])
        return None

    decoder = json.JSONDecoder(parse_constant=_reject_constant, object_pairs_hook=pairs)
    space = json.decoder.WHITESPACE
    at = space.match(text, 0).end()
    if text[at : at + 1] != "{":
        raise ValueError("no object")
    at = space.match(text, at + 1).end()
    found: dict[str, str] = {}
    while text[at : at + 1] != "}":
        if text[at : at + 1] != '"':
            raise ValueError("no member name")
        name, at = json.decoder.scanstring(text, at + 1)
        at = space.match(text, at).end()
        if text[at : at + 1] != ":":
            raise ValueError("no colon")
        start = space.match(text, at + 1).end()
        _, end = decoder.raw_decode(text, start)
        found[name] = text[start:end]
        at = space.match(text, end).end()
        if text[at : at + 1] == ",":
            at = space.match(text, at + 1).end()
            if text[at : at + 1] == "}":
                raise ValueError("no member after comma")
        elif text[at : at + 1] != "}":
            raise ValueError("no comma")
    if space.match(text, at + 1).end() != len(text):
        raise ValueError("more text")
    return found


class _Number(str):
    """A number as the page writes it, so that it keeps all its digits."""


def _written(value) -> str:
    """JSON text of a parsed value whose numbers are ``_Number``."""
    if isinstance(value, _Number):
        return value
    if isinstance(value, dict):
        return "{" + ", ".join(f"{json.dumps(name)}: {_written(x)}" for name, x in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(_written, value)) + "]"
    return json.dumps(value)


def property_data_json(model_text: str | None, member: str = "propertyData") -> str | None:
    """The JSON text of ``member``, as the page has it, when ``model_text`` is
    exactly one JSON object holding it (no trailing text, no NaN/Infinity);
    else None. Where an object names a member twice, the last one counts."""
    if not model_text:
        return None
    repeated: list[str] = []
    try:
        text = _members(model_text, repeated).get(member)
        if text is not None and repeated:
            text = _written(json.loads(text, parse_int=_Number, parse_float=_Number))
    except (ValueError, RecursionError):
        return None
    return text


def parse_listing_page(
    html: str | None, description_class: str = DESCRIPTION_CLASS, marker: str = MODEL_MARKER
) -> tuple[str | None, str | None]:
    """(description text, propertyData JSON) of one listing page."""
    if html is None:
        return None, None
    p = _ListingPageParser(description_class, marker)
    p.feed(html)
    p.finish()
    desc = None if p.desc_parts is None else "".join(p.desc_parts)
    return desc, property_data_json(p.model)


class _ResultPageParser(HTMLParser):
    """Finds the result-count text and one link slot per result card."""

    def __init__(self, count_class: str, card_class: str, link_class: str):
        super().__init__(convert_charrefs=True)
        self.count_class, self.card_class, self.link_class = count_class, card_class, link_class
        self.count_parts: list[str] | None = None
        self.count_depth = 0
        self.count_done = False
        self.cards: list[str | None] = []
        self.divs = 0
        self.open_cards: list[tuple[int, int]] = []  # card number and depth of its div
        self.linked: set[int] = set()
        self.in_raw = False

    def handle_starttag(self, tag, attrs):
        if tag in RAW_TEXT_TAGS:
            self.in_raw = True
            return
        if tag == "span":
            if self.count_parts is not None and not self.count_done:
                self.count_depth += 1
            elif self.count_parts is None and class_matches(attrs, self.count_class):
                self.count_parts = []
                self.count_depth = 1
        if tag == "div":
            self.divs += 1
            if class_matches(attrs, self.card_class):
                self.open_cards.append((len(self.cards), self.divs))
                self.cards.append(None)
        if tag == "a" and self.open_cards and class_matches(attrs, self.link_class):
            for card, _ in self.open_cards:
                if card not in self.linked:
                    self.linked.add(card)
                    self.cards[card] = next((v for k, v in attrs if k == "href"), None)

    def handle_startendtag(self, tag, attrs):
        if tag == "div" and class_matches(attrs, self.card_class):
            self.cards.append(None)
        elif tag == "a":
            self.handle_starttag(tag, attrs)
        elif tag == "span" and self.count_parts is None and class_matches(attrs, self.count_class):
            self.count_parts = []
            self.count_done = True

    def handle_endtag(self, tag):
        if tag in RAW_TEXT_TAGS:
            self.in_raw = False
            return
        if tag == "span" and self.count_parts is not None and not self.count_done:
            self.count_depth -= 1
            if self.count_depth == 0:
                self.count_done = True
        if tag == "div" and self.divs:
            if self.open_cards and self.open_cards[-1][1] == self.divs:
                self.open_cards.pop()
            self.divs -= 1

    def handle_data(self, data):
        if self.in_raw:
            return
        if self.count_parts is not None and not self.count_done:
            self.count_parts.append(data)


def parse_result_page(
    html: str | None,
    count_class: str = RESULT_COUNT_CLASS,
    card_class: str = CARD_CLASS,
    link_class: str = CARD_LINK_CLASS,
) -> tuple[str | None, list[str | None]]:
    """(result-count text, link href or None for each card in document order)."""
    if html is None:
        return None, []
    p = _ResultPageParser(count_class, card_class, link_class)
    p.feed(html)
    p.close()
    return (None if p.count_parts is None else "".join(p.count_parts)), p.cards


LISTING_PAGE_PARTS = T.StructType(
    [T.StructField("description", T.StringType()), T.StructField("model", T.StringType())]
)
RESULT_PAGE_PARTS = T.StructType(
    [
        T.StructField("count_text", T.StringType()),
        T.StructField("links", T.ArrayType(T.StringType())),
    ]
)


def listing_page_parts(html: Column | str) -> Column:
    """Struct ``(description, model)`` of each listing page; ``model`` is the
    JSON text of the page's ``propertyData`` when the page has a model."""

    @F.udf(LISTING_PAGE_PARTS, useArrow=False)
    def _parts(page: str | None) -> tuple[str | None, str | None]:
        return parse_listing_page(page)

    return _parts(F.col(html) if isinstance(html, str) else html)


def result_page_parts(html: Column | str) -> Column:
    """Struct ``(count_text, links)``: the result-count text and one slot
    per result card holding its link or null."""

    @F.udf(RESULT_PAGE_PARTS, useArrow=False)
    def _parts(page: str | None) -> tuple[str | None, list[str | None]]:
        return parse_result_page(page)

    return _parts(F.col(html) if isinstance(html, str) else html)
