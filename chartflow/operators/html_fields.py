"""A small, forgiving HTML element tree for field extraction inside tasks.

Built on the standard library's ``html.parser``. It tolerates what fetched
pages show: unclosed ``tr``/``td``/``li``/``p`` (closed implicitly by the next
sibling, as browsers do), stray end tags, void elements, entities (decoded,
``&nbsp;`` to U+00A0) and script or style bodies, whose text is never part
of an element's text.
"""

from __future__ import annotations

from html.parser import HTMLParser

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_NO_TEXT = {"script", "style", "template", "noscript"}
# Start tag -> open tags it closes implicitly, and the tags that bound that search.
_IMPLIED = {
    "tr": ({"tr"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "p": ({"p"}, {"div", "section", "main", "body", "td", "li"}),
    "option": ({"option"}, {"select"}),
}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def text(self) -> str:
        """All descendant text in document order, untrimmed."""
        out: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in _NO_TEXT:
                stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self, tag: str | None = None):
        """Descendants in document order, optionally of one tag."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            if tag is None or node.tag == tag:
                yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find_all(self, tag: str, cls: str | None = None, **attrs: str) -> list[Element]:
        """Descendants of ``tag`` whose class tokens include ``cls`` and whose attributes equal ``attrs``."""
        hits = []
        for el in self.iter(tag):
            if cls is not None and cls not in el.classes():
                continue
            if any(el.attrs.get(k.replace("_", "-")) != v for k, v in attrs.items()):
                continue
            hits.append(el)
        return hits

    def find(self, tag: str, cls: str | None = None, **attrs: str) -> Element | None:
        for el in self.iter(tag):
            if cls is not None and cls not in el.classes():
                continue
            if any(el.attrs.get(k.replace("_", "-")) != v for k, v in attrs.items()):
                continue
            return el
        return None


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.open: list[Element] = [self.root]

    def _close_implied(self, tag: str) -> None:
        rule = _IMPLIED.get(tag)
        if not rule:
            return
        closes, bounds = rule
        for i in range(len(self.open) - 1, 0, -1):
            t = self.open[i].tag
            if t in bounds:
                return
            if t in closes:
                del self.open[i:]
                return

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(el)
        if tag not in _VOID:
            self.open.append(el)

    def handle_startendtag(self, tag, attrs):
        self._close_implied(tag)
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as browsers do, as a comment that ends with the next ``>``."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    """Parse a page into an element tree; malformed markup is read as browsers read it."""
    builder = _Builder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root
