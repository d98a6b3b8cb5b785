"""Small HTML readers used inside ``mapInPandas`` tasks.

Portal pages are untidy (unclosed paragraphs, a ``</p>`` inside a script), so
they are read with the standard library's tolerant ``html.parser`` into a
light element tree.  These helpers are per-page functions; Spark distributes
the pages.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
         "param", "source", "track", "wbr"}
_RAW = {"script", "style", "template", "noscript"}
_WS = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def text(self) -> str:
        out = []
        stack = [self]
        # Depth-first, left to right.
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
                continue
            if n.tag in _RAW:
                continue
            stack.extend(reversed(n.children))
        return "".join(out)

    def iter(self):
        stack = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                continue
            yield n
            stack.extend(reversed(n.children))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        if tag == "p":
            # An open paragraph ends where the next one starts.
            n = self.cur
            while n is not None and n.tag != "p":
                n = n.parent
            if n is not None:
                self.cur = n.parent
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        self.cur.children.append(Node(tag, attrs, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str | None) -> Node:
    b = _TreeBuilder()
    try:
        b.feed(html or "")
        b.close()
    except Exception:
        pass
    return b.root


def _matches(node: Node, selector: str) -> bool:
    if selector.startswith("."):
        return selector[1:] in node.attrs.get("class", "").split()
    if selector.startswith("#"):
        return node.attrs.get("id", "") == selector[1:]
    if selector.startswith("["):
        k, _, v = selector[1:-1].partition("=")
        return node.attrs.get(k) == v.strip("\"'")
    return node.tag == selector


def select_one(root: Node, selector: str) -> Node | None:
    for n in root.iter():
        if n is not root and _matches(n, selector):
            return n
    return None


def page_title(html: str | None, metas) -> str | None:
    """``<title>``, else the first listed meta tag with content, else the first
    ``<h1>``; entities decoded, trimmed, blanks skipped."""
    root = parse(html)
    nodes = list(root.iter())
    for n in nodes:
        if n.tag == "title":
            t = n.text().strip()
            if t:
                return t
            break
    for attr, value in metas:
        for n in nodes:
            if n.tag == "meta" and n.attrs.get(attr) == value:
                content = (n.attrs.get("content") or "").strip()
                if content:
                    return content
                break
    for n in nodes:
        if n.tag == "h1":
            t = n.text().strip()
            return t or None
    return None


def about_paragraphs(html: str | None, containers) -> str | None:
    """Paragraphs of the first matching container, else the page's paragraphs
    over 50 characters; joined by spaces, white space collapsed; None when empty."""
    root = parse(html)
    text, found = "", False
    for sel in containers:
        el = select_one(root, sel)
        if el is not None:
            ps = [n for n in el.iter() if n.tag == "p" and n is not el]
            if ps:
                found = True
                text = " ".join(p.text().strip() for p in ps)
            break
    if not found:
        long_ps = [t for t in (n.text().strip() for n in root.iter() if n.tag == "p") if len(t) > 50]
        text = " ".join(long_ps)
    text = _WS.sub(" ", text).strip()
    return text or None
