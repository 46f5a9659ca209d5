"""Lenient per-page HTML reading, run inside Arrow batches on executors.

The portal's pages are HTML, not XML: cells and rows are often left open and
scripts carry markup. This module builds a light element tree with the
standard library's tokenizer, closing the tags HTML closes implicitly, and
offers the few look-ups the extractors need. Text is never trimmed, entities
are decoded (``&nbsp;`` becomes U+00A0), and whitespace-only text nodes are
kept, because the listing rules count them.

It is a helper for one page at a time; all selection across pages, typing and
cleaning happen in Spark expressions.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# A start tag of the key closes the nearest open element named in the first
# set, searching no further than an element named in the second set.
IMPLIED_CLOSE = {
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot"}, {"table"}),
    "li": ({"li"}, {"ul", "ol", "table"}),
    "option": ({"option"}, {"select"}),
    "p": ({"p"}, {"table", "td", "th", "div", "li"}),
}

# An end tag of these closes only within its own table.
TABLE_SCOPED = frozenset({"td", "th", "tr", "tbody", "thead", "tfoot"})


class Element:
    # No link to the parent: without cycles, a page's tree is freed as soon as it was read.
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def direct_texts(self) -> list[str]:
        return [c for c in self.children if isinstance(c, str)]

    def first_direct_text(self) -> str:
        for c in self.children:
            if isinstance(c, str):
                return c
        return ""

    def iter(self):
        """This element and its descendant elements, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            kids = [c for c in node.children if isinstance(c, Element)]
            stack.extend(reversed(kids))

    def first_descendant_text(self) -> str | None:
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                return node
            stack.extend(reversed(node.children))
        return None

    def text_content(self) -> str:
        out = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def child_elements(self, tag: str | None = None):
        for c in self.children:
            if isinstance(c, Element) and (tag is None or c.tag == tag):
                yield c

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _attrs(self, attrs) -> dict:
        out = {}
        for k, v in attrs:
            if k not in out:
                out[k] = "" if v is None else v
        return out

    def _implied_close(self, tag: str) -> None:
        rule = IMPLIED_CLOSE.get(tag)
        if rule is None:
            return
        targets, barriers = rule
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in targets:
                del self.stack[i:]
                return
            if t in barriers:
                return

    def handle_starttag(self, tag, attrs):
        self._implied_close(tag)
        parent = self.stack[-1]
        el = Element(tag, self._attrs(attrs))
        parent.children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._implied_close(tag)
        parent = self.stack[-1]
        parent.children.append(Element(tag, self._attrs(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                del self.stack[i:]
                return
            if tag in TABLE_SCOPED and t == "table":
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_stdlib(html: str | None) -> Element:
    """The element tree built with the standard library's tokenizer (slower; kept as a cross-check)."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


# One token of markup: comment, declaration or processing instruction, end tag, start tag, or text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|</([A-Za-z][^\s/>]*)[^>]*(?:>|\Z)"
    # A quote encloses a value only right after "="; anywhere else it is plain text.
    r"|<([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>"
    r"|[^<]+"
    r"|<",
    re.S,
)
ATTR = re.compile(r"""([^\s"'=<>/`][^\s"'=<>/`]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
RAW_TEXT_END = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style")}


REFERENCE = re.compile(r"&(#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*)(;?)(?=(=?))")


def unescape_attribute(value: str) -> str:
    """Decode the references in an attribute value.

    A named reference without its semicolon stays as it is before a letter,
    digit or ``=``, so ``?id=1&region=2`` keeps its second parameter.
    """
    def decode(m: re.Match) -> str:
        name, end, equals = m.groups()
        known = name[0] == "#" or name + end in html5
        return unescape(m.group(0)) if known and (name[0] == "#" or end or not equals) else m.group(0)

    return REFERENCE.sub(decode, value)


def _attributes(text: str) -> dict:
    out = {}
    for m in ATTR.finditer(text):
        name = m.group(1).lower()
        if name in out:
            continue
        value = m.group(2)
        if value is None:
            value = m.group(3)
        if value is None:
            value = m.group(4)
        if value is None:
            value = ""
        elif "&" in value:
            value = unescape_attribute(value)
        out[name] = value
    return out


def parse(html: str | None) -> Element:
    """The element tree of one page; an empty or missing page gives an empty tree.

    A single regular expression cuts the page into tokens, and a small stack
    machine builds the tree with the implied closes of ``IMPLIED_CLOSE``.
    Adjacent text pieces form one text node, as in a browser's tree; a comment
    between them separates two nodes.
    """
    root = Element("#document", {})
    if not html:
        return root
    stack = [root]
    pos, n = 0, len(html)
    match = TOKEN.match
    after_comment = False

    def add_text(text):
        if "&" in text:
            text = unescape(text)
        kids = stack[-1].children
        if kids and isinstance(kids[-1], str) and not after_comment:
            kids[-1] += text
        else:
            kids.append(text)

    while pos < n:
        m = match(html, pos)
        pos = m.end()
        end_tag, start_tag, attr_text = m.groups()
        if start_tag is not None:
            tag = start_tag.lower()
            closed = attr_text.rstrip().endswith("/")
            rule = IMPLIED_CLOSE.get(tag)
            if rule is not None:
                targets, barriers = rule
                for i in range(len(stack) - 1, 0, -1):
                    t = stack[i].tag
                    if t in targets:
                        del stack[i:]
                        break
                    if t in barriers:
                        break
            parent = stack[-1]
            el = Element(tag, _attributes(attr_text) if attr_text else {})
            parent.children.append(el)
            if closed or tag in VOID_TAGS:
                continue
            if tag in RAW_TEXT_END:
                close = RAW_TEXT_END[tag].search(html, pos)
                stop = close.start() if close else n
                if stop > pos:
                    el.children.append(html[pos:stop])
                pos = close.end() if close else n
                continue
            stack.append(el)
        elif end_tag is not None:
            tag = end_tag.lower()
            for i in range(len(stack) - 1, 0, -1):
                t = stack[i].tag
                if t == tag:
                    del stack[i:]
                    break
                if tag in TABLE_SCOPED and t == "table":
                    break
        else:
            token = m.group(0)
            if token.startswith("<") and len(token) > 1:
                after_comment = True
                continue
            add_text(token)
            after_comment = False
    return root
