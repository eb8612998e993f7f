"""Reading the fields of a match page out of its HTML.

This is the one place where Python runs per row. Spark has no lenient HTML
parser (``xpath`` needs well-formed XML), so each page is tokenised with one
compiled regular expression into a flat list of elements in document order,
each knowing the range of elements nested inside it; only the raw texts the
selectors point at leave Python. Splitting, validation, typing and team
attribution happen afterwards in native Spark expressions.

Parsing is lenient: comments and doctypes are skipped, ``script`` and
``style`` bodies are raw text, entities are decoded (``html.unescape``),
void elements take no children, an end tag closes the most recent open
element of its name (and is ignored when there is none), and elements still
open at the end of the input end there.

Selectors are classes. A one-word class matches any token of an element's
``class`` attribute; a class of several words must equal the whole
attribute. ``X > Y`` is the first element of class Y inside the first
element of class X, in document order.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import accumulate, pairwise

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))

# Quotes matter only right after an equals sign; a quote that never closes is
# an ordinary character. The quantifiers never give back what they took, so a
# page is read in one pass whatever is broken in it.
_ATTRS = r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)"
# One token per match: a run of plain cells that hold text alone, which most of a
# page consists of; a heading or span of that kind; a script or style element with its raw body, a
# comment or declaration (no group set), a start or end tag with the text after
# it, or text alone. A tag cut off by the end of the input lacks its ">" and is text.
_TOKEN = re.compile(
    r"((?:<td>[^<]*+</td>)++)"
    r"|<(th|span)>([^<]*+)</\2>"
    r"|<((?i:script|style))\b" + _ATTRS + r">(.*?)(?:</(?i:\4)\s*>|\Z)"
    r"|<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)" + _ATTRS + r"(>?)([^<]*+)"
    r"|([^<]+|<)",
    re.S,
)
_ATTR = re.compile(r"([^\s/=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?+")


# Characters copied out of one page, and what a cell costs besides its text. Rows
# and cells without end tags hold each other, so their texts can add up to far
# more than the page; one like that is given up instead of filling the memory.
COPIED = 64 << 20
CELL_COST = 64
HELD_TOO_OFTEN = "elements without end tags hold each other too often"


class Element:
    __slots__ = ("tag", "cls", "index", "end", "first_text", "end_text")

    def __init__(self, tag: str, cls: str | None, index: int, first_text: int):
        self.tag = tag
        self.cls = cls
        self.index = index
        self.end = index + 1
        self.first_text = self.end_text = first_text

    def has_class(self, cls: str) -> bool:
        if self.cls is None:
            return False
        if " " in cls:
            return self.cls == cls
        return cls in self.cls and cls in self.cls.split()


class Document:
    """Elements and text nodes of a page, each in document order.

    ``elements[e.index + 1:e.end]`` lies inside e, and so do the text nodes from
    ``e.first_text`` to ``e.end_text``. The text of any element is thus one slice
    of the page's text, and no step walks over nested elements again. A plain
    element, without a class and with one text node alone, is listed as the number
    of that node.
    """

    def __init__(self, html: str):
        self.elements: list[Element | int] = []
        self._tags: defaultdict[str, list[int]] = defaultdict(list)
        # Places of the elements that have a class: few, in a page full of cells.
        self._classed: list[int] = []
        self._left = COPIED
        self._texts = texts = self._build(html)
        self._raw, self._raw_at = self._joined(texts)
        self._stripped, self._stripped_at = self._joined([t.strip() for t in texts])

    @staticmethod
    def _joined(texts: list[str]) -> tuple[str, list[int]]:
        return "".join(texts), [0, *accumulate(map(len, texts))]

    def _open(self, tag: str, attrs: str, first_text: int) -> Element:
        cls = None
        index = len(self.elements)
        if attrs and ("class" in attrs or "CLASS" in attrs.upper()):
            for name, *values in _ATTR.findall(attrs):
                if name.lower() == "class":
                    value = "".join(values)
                    cls = unescape(value) if "&" in value else value
                    self._classed.append(index)
                    break
        node = Element(tag, cls, index, first_text)
        self.elements.append(node)
        self._tags[tag].append(index)
        return node

    def _build(self, html: str) -> list[str]:
        """Fills the list of elements; returns the text nodes."""
        elements = self.elements
        open_: list[Element] = []
        opened: defaultdict[str, int] = defaultdict(int)
        # The pieces of all text nodes, and where each node's pieces start. A tag
        # that opens or closes an element ends the node before it.
        pieces: list[str] = []
        starts: list[int] = []
        ended = True

        for run, plain, inside, raw_tag, raw_attrs, raw_body, slash, tag, attrs, end_mark, after, text in _TOKEN.findall(html):
            if run or plain:
                cells = run[4:-5].split("</td><td>") if run else [inside]
                if "&" in run or "&" in inside:
                    cells = [unescape(cell) for cell in cells]
                count, index = len(cells), len(elements)
                elements.extend(range(len(starts), len(starts) + count))
                self._tags[plain or "td"].extend(range(index, index + count))
                starts.extend(range(len(pieces), len(pieces) + count))
                pieces.extend(cells)
                ended = True
                continue
            if tag:
                if not end_mark:
                    text = f"<{slash}{tag}{attrs}"
                else:
                    text = after
                    tag = tag.lower()
                    if not slash:
                        node = self._open(tag, attrs, len(starts))
                        if tag not in VOID_TAGS and not (attrs and attrs.rstrip().endswith("/")):
                            open_.append(node)
                            opened[tag] += 1
                        ended = True
                    elif opened[tag]:
                        # Everything passed on the way is closed, so no element is passed twice.
                        while True:
                            node = open_.pop()
                            node.end, node.end_text = len(elements), len(starts)
                            opened[node.tag] -= 1
                            if node.tag == tag:
                                break
                        ended = True
            elif raw_tag:
                node = self._open(raw_tag.lower(), raw_attrs, len(starts))
                if raw_body:
                    starts.append(len(pieces))
                    pieces.append(raw_body)
                node.end_text = len(starts)
                ended = True
            if text:
                if ended:
                    starts.append(len(pieces))
                    ended = False
                pieces.append(unescape(text) if "&" in text else text)
        for node in open_:
            node.end, node.end_text = len(elements), len(starts)
        if len(starts) == len(pieces):
            return pieces
        return ["".join(pieces[i:j]) for i, j in pairwise([*starts, len(pieces)])]

    def _copied(self, text: str, at: list[int], element: Element) -> str:
        start, end = at[element.first_text], at[element.end_text]
        self._left -= end - start + CELL_COST
        if self._left < 0:
            raise ValueError(HELD_TOO_OFTEN)
        return text[start:end]

    def stripped_text(self, element: Element) -> str:
        """Each text node below the element stripped of white space, joined with nothing."""
        return self._copied(self._stripped, self._stripped_at, element)

    def raw_text(self, element: Element) -> str:
        """All text below the element, as it is."""
        return self._copied(self._raw, self._raw_at, element)

    def _among(self, places: list[int], first: int, end: int) -> Iterator[Element]:
        """The elements from ``first`` up to ``end`` that ``places`` (ascending) names."""
        inside = range(bisect_left(places, first), bisect_left(places, end))
        return (self._element(places[k]) for k in inside)

    def _element(self, index: int) -> Element:
        found = self.elements[index]
        if isinstance(found, Element):
            return found
        plain = Element("", None, index, found)
        plain.end_text = found + 1
        return plain

    def find_all_class(self, cls: str, parent: Element | None = None) -> Iterator[Element]:
        first, end = (0, len(self.elements)) if parent is None else (parent.index + 1, parent.end)
        return (e for e in self._among(self._classed, first, end) if e.has_class(cls))

    def find_class(self, cls: str, parent: Element | None = None) -> Element | None:
        return next(self.find_all_class(cls, parent), None)

    def find_all_tag(self, tag: str, parent: Element) -> Iterator[Element]:
        return self._among(self._tags.get(tag, []), parent.index + 1, parent.end)

    def find_tag(self, tag: str, parent: Element) -> Element | None:
        return next(self.find_all_tag(tag, parent), None)


    def raw_texts(self, tag: str, parent: Element) -> list[str]:
        """``raw_text`` of every element that ``find_all_tag`` gives."""
        places = self._tags.get(tag, [])
        first, end = bisect_left(places, parent.index + 1), bisect_left(places, parent.end)
        elements, texts, found = self.elements, self._texts, []
        for k in range(first, end):
            element = elements[places[k]]
            if isinstance(element, int):
                text = texts[element]
                self._left -= len(text) + CELL_COST
                found.append(text)
            else:
                found.append(self.raw_text(element))
        if self._left < 0:
            raise ValueError(HELD_TOO_OFTEN)
        return found


def _path_text(doc: Document, outer: str, inner: str):
    container = doc.find_class(outer)
    if container is None:
        return None
    node = doc.find_class(inner, container)
    return None if node is None else doc.stripped_text(node)


def _all_texts(doc: Document, outer: str, inner: str, by_tag: bool):
    container = doc.find_class(outer)
    if container is None:
        return None
    find = doc.find_all_tag if by_tag else doc.find_all_class
    return [doc.stripped_text(e) for e in find(inner, container)]


def _stats_tables(doc: Document) -> list:
    tables = []
    for container in doc.find_all_class("responsive-scroll"):
        table = doc.find_tag("table", container)
        if table is None:
            tables.append({"has_table": False, "rows": None})
            continue
        rows = [doc.raw_texts("td", tr) for tr in doc.find_all_tag("tr", table)]
        tables.append({"has_table": True, "rows": rows})
    return tables


def page_fields(html: str) -> dict:
    """The raw texts of one match page that the box-score tables are built from.

    Header fields are null when an element on their path is missing and ''
    when it holds no text. ``spans`` and ``referees`` are null when their
    container is missing. ``tables`` has one entry per stats container;
    its rows are the raw (unstripped) ``td`` texts of every ``tr`` of the
    container's first table, or null when the container has no table.
    """
    doc = Document(html)
    return {
        "home_name": _path_text(doc, "columna equipo local", "nombre"),
        "home_score": _path_text(doc, "columna equipo local", "resultado"),
        "away_name": _path_text(doc, "columna equipo visitante", "nombre"),
        "away_score": _path_text(doc, "columna equipo visitante", "resultado"),
        "spans": _all_texts(doc, "fila parciales", "span", by_tag=True),
        "played_at": _path_text(doc, "fecha", "txt"),
        "referees": _all_texts(doc, "arbitros", "txt referee", by_tag=False),
        "venue": _path_text(doc, "pista", "txt pabellon"),
        "address": _path_text(doc, "pista", "txt direccion"),
        "tables": _stats_tables(doc),
        "parse_error": None,
    }


def empty_fields() -> dict:
    """The fields of a row without a page body: all null."""
    return {
        "home_name": None,
        "home_score": None,
        "away_name": None,
        "away_score": None,
        "spans": None,
        "played_at": None,
        "referees": None,
        "venue": None,
        "address": None,
        "tables": None,
        "parse_error": None,
    }


def failed_fields(error: Exception) -> dict:
    """The fields of a page the reader could not read, with the reason."""
    return dict(empty_fields(), parse_error=f"{type(error).__name__}: {error}")
