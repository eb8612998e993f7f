"""A slow, obviously-correct reading of match pages for comparison in tests.

It builds a full element tree with the standard library's ``html.parser``
and answers each selector by walking the tree from the top, with no
indexing. The library's fast tokenizer must give the same fields.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)


class Node:
    def __init__(self, tag, cls):
        self.tag, self.cls, self.children = tag, cls, []

    def walk(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.walk()

    def strings(self):
        for c in self.children:
            if isinstance(c, str):
                yield c
            else:
                yield from c.strings()

    def matches(self, cls):
        if self.cls is None:
            return False
        return self.cls == cls if " " in cls else cls in self.cls.split()


class Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        cls = next(((v or "") for k, v in attrs if k == "class"), None)
        node = Node(tag, cls)
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        cls = next(((v or "") for k, v in attrs if k == "class"), None)
        self.stack[-1].children.append(Node(tag, cls))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        kids = self.stack[-1].children
        if kids and isinstance(kids[-1], str):
            kids[-1] += data
        else:
            kids.append(data)


def plain_fields(html: str) -> dict:
    b = Builder()
    b.feed(html)
    b.close()
    root = b.root

    def first(node, cls):
        return next((n for n in node.walk() if n.matches(cls)), None)

    def text(node):
        return "".join(s.strip() for s in node.strings())

    def path(outer, inner):
        o = first(root, outer)
        i = first(o, inner) if o else None
        return text(i) if i else None

    par = first(root, "fila parciales")
    arb = first(root, "arbitros")
    tables = []
    for cont in [n for n in root.walk() if n.matches("responsive-scroll")]:
        table = next((n for n in cont.walk() if n.tag == "table"), None)
        if table is None:
            tables.append({"has_table": False, "rows": None})
            continue
        rows = []
        for tr in [n for n in table.walk() if n.tag == "tr"]:
            rows.append(["".join(td.strings()) for td in tr.walk() if td.tag == "td"])
        tables.append({"has_table": True, "rows": rows})
    return {
        "home_name": path("columna equipo local", "nombre"),
        "home_score": path("columna equipo local", "resultado"),
        "away_name": path("columna equipo visitante", "nombre"),
        "away_score": path("columna equipo visitante", "resultado"),
        "spans": [text(n) for n in par.walk() if n.tag == "span"] if par else None,
        "played_at": path("fecha", "txt"),
        "referees": [text(n) for n in arb.walk() if n.matches("txt referee")] if arb else None,
        "venue": path("pista", "txt pabellon"),
        "address": path("pista", "txt direccion"),
        "tables": tables,
        "parse_error": None,
    }
