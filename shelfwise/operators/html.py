"""A small HTML tree and CSS selector matcher for extraction tasks.

This is the per-page helper behind :func:`shelfwise.operators.extract.extract`.
It builds a light element tree with the standard library's ``html.parser``
(tolerant of unclosed, void and cut-short markup) and matches the selector
subset the page specifications use: type, ``#id``, ``.class``, ``[a]``,
``[a=v]``, ``[a^=v]``, ``[a$=v]``, ``[a*=v]``, ``[a~=v]``, ``:nth-child(n)``,
``:first-child``, the descendant and child combinators, and ``,`` lists.
Only strings, lists and counts leave it; trees never leave the task.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset({"script", "style", "template", "noscript"})
# Opening the key tag closes an open element of one of these kinds on top of the stack.
IMPLIED_END = {
    "li": {"li"},
    "option": {"option"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
}
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split()
)


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "pos", "seq", "ids", "_classes")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None", pos: int, seq: int = 0):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.pos = pos
        self.seq = seq  # document order
        self.ids = None  # on the document node: id -> elements with that id, in document order
        self._classes = None

    @property
    def classes(self) -> frozenset:
        if self._classes is None:
            self._classes = frozenset((self.attrs.get("class") or "").split())
        return self._classes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None, 1)
        self.root.ids = {}
        self.stack = [self.root]
        self.counts = [0]
        self.seq = 0

    def _open(self, tag, attrs, void):
        top = self.stack[-1]
        implied = IMPLIED_END.get(tag)
        if len(self.stack) > 1 and (
            (implied and top.tag in implied) or (top.tag == "p" and tag in CLOSES_P)
        ):
            self.stack.pop()
            self.counts.pop()
            top = self.stack[-1]
        values = {}
        for name, value in attrs:
            if name not in values:
                values[name] = "" if value is None else value
        self.counts[-1] += 1
        self.seq += 1
        node = Node(tag, values, top, self.counts[-1], self.seq)
        top.children.append(node)
        if "id" in values:
            self.root.ids.setdefault(values["id"], []).append(node)
        if not void:
            self.stack.append(node)
            self.counts.append(0)

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as browsers do, whatever stands in it, and go on behind it."""
        end = self.rawdata.find(">", i)
        return -1 if end < 0 else end + 1

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                del self.counts[i:]
                return

    def handle_data(self, data):
        top = self.stack[-1]
        if top.tag in RAW_TEXT_TAGS:
            return
        kids = top.children
        if kids and isinstance(kids[-1], str):
            kids[-1] += data
        else:
            kids.append(data)


#: a numeric character reference too long to be one; it stays text
OVERLONG_REFERENCE = re.compile(r"&(?=#[0-9]{1000})")


def parse(html: str | None) -> Node:
    """Parse a page into a tree; NULL or empty input gives an empty tree."""
    builder = _TreeBuilder()
    if html:
        builder.feed(OVERLONG_REFERENCE.sub("&amp;", html))
        builder.close()
    return builder.root


def iter_elements(scope: Node):
    """Descendant elements of ``scope`` in document order (no recursion)."""
    stack = [iter(scope.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, Node):
                yield child
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


def iter_texts(scope: Node):
    """Text nodes of ``scope``'s subtree in document order."""
    stack = [iter(scope.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, str):
                yield child
            else:
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


def own_texts(node: Node) -> list:
    return [c for c in node.children if isinstance(c, str)]


# ---------------------------------------------------------------- selectors

_PIECE = re.compile(
    r"""(?P<tag>[A-Za-z][\w-]*|\*)
      | \#(?P<id>[\w-]+)
      | \.(?P<cls>[\w-]+)
      | \[\s*(?P<attr>[\w:-]+)\s*
            (?:(?P<op>[~^$*|]?=)\s*(?:"(?P<dq>[^"]*)"|'(?P<sq>[^']*)'|(?P<bare>[^\]\s]+))\s*)?\]
      | :nth-child\(\s*(?P<nth>\d+)\s*\)
      | (?P<first>:first-child)""",
    re.X,
)


class SelectorError(ValueError):
    pass


@lru_cache(maxsize=512)
def compile_selector(selector: str) -> tuple:
    """Compile ``a > b c, d`` into alternatives of (combinator, compound) chains."""
    alternatives = []
    for part in selector.split(","):
        chain = []
        i, n = 0, len(part)
        combinator = None
        while i < n:
            if part[i].isspace():
                i += 1
                if chain and combinator is None:
                    combinator = " "
                continue
            if part[i] == ">":
                combinator = ">"
                i += 1
                continue
            tag, ids, classes, attrs, nth = None, [], [], [], None
            start = i
            while i < n:
                m = _PIECE.match(part, i)
                if not m or m.end() == i:
                    break
                if m.group("tag"):
                    tag = None if m.group("tag") == "*" else m.group("tag").lower()
                elif m.group("id"):
                    ids.append(m.group("id"))
                elif m.group("cls"):
                    classes.append(m.group("cls"))
                elif m.group("attr"):
                    value = next((v for v in (m.group("dq"), m.group("sq"), m.group("bare")) if v is not None), None)
                    attrs.append((m.group("attr").lower(), m.group("op"), value))
                elif m.group("nth"):
                    nth = int(m.group("nth"))
                elif m.group("first") is not None:
                    nth = 1
                i = m.end()
            if i == start:
                raise SelectorError(f"cannot parse selector {selector!r} at {part[i:]!r}")
            chain.append((combinator if chain else None, (tag, tuple(ids), frozenset(classes), tuple(attrs), nth)))
            combinator = None
        if not chain:
            raise SelectorError(f"empty selector in {selector!r}")
        alternatives.append(tuple(chain))
    return tuple(alternatives)


def _attr_ok(actual, op, value) -> bool:
    if actual is None:
        return False
    if op is None:
        return True
    if op == "=":
        return actual == value
    if op == "^=":
        return bool(value) and actual.startswith(value)
    if op == "$=":
        return bool(value) and actual.endswith(value)
    if op == "*=":
        return bool(value) and value in actual
    if op == "~=":
        return value in actual.split()
    if op == "|=":
        return actual == value or actual.startswith(value + "-")
    return False


def _compound_ok(node: Node, compound) -> bool:
    tag, ids, classes, attrs, nth = compound
    if tag is not None and node.tag != tag:
        return False
    if ids and any(node.attrs.get("id") != i for i in ids):
        return False
    if classes and not classes <= node.classes:
        return False
    for name, op, value in attrs:
        if not _attr_ok(node.attrs.get(name), op, value):
            return False
    if nth is not None and node.pos != nth:
        return False
    return True


def _chain_ok(node: Node, chain, i: int, memo: dict) -> bool:
    key = (id(node), i)
    hit = memo.get(key)
    if hit is not None:
        return hit
    ok = False
    if _compound_ok(node, chain[i][1]):
        if i == 0:
            ok = True
        else:
            parent = node.parent
            if chain[i][0] == ">":
                ok = parent is not None and parent.parent is not None and _chain_ok(parent, chain, i - 1, memo)
            else:
                while parent is not None and parent.parent is not None:
                    if _chain_ok(parent, chain, i - 1, memo):
                        ok = True
                        break
                    parent = parent.parent
    memo[key] = ok
    return ok


def _document(node: Node) -> Node:
    while node.parent is not None:
        node = node.parent
    return node


def _within(node: Node, scope: Node) -> bool:
    """Whether ``node`` is a proper descendant of ``scope``."""
    parent = node.parent
    while parent is not None:
        if parent is scope:
            return True
        parent = parent.parent
    return False


def _anchor(chain) -> tuple | None:
    """(position, id) of the first compound of a chain that names an id."""
    for i, (_, compound) in enumerate(chain):
        if compound[1]:
            return i, compound[1][0]
    return None


def _candidates(scope: Node, chain):
    """Elements that can match ``chain``: below an element with the chain's anchor id, if it has one."""
    anchor = _anchor(chain)
    doc = _document(scope)
    if anchor is None or doc.ids is None:
        yield from iter_elements(scope)
        return
    i, wanted = anchor
    for el in doc.ids.get(wanted, ()):
        if i == len(chain) - 1:
            if scope is doc or _within(el, scope):
                yield el
        else:
            # an anchor outside the scope still leads into it; one inside it bounds the search
            inner = el if (scope is doc or _within(el, scope)) else scope
            yield from iter_elements(inner)


def select(scope: Node, selector: str) -> list:
    """All descendant elements of ``scope`` matching ``selector``, in document order.

    A selector naming an ``#id`` is matched only below (or at) the elements
    with that id, found from the document's id index; others walk the scope.
    """
    alternatives = compile_selector(selector)
    found: dict = {}
    for chain in alternatives:
        memo: dict = {}  # per alternative: positions of different chains differ
        last = len(chain) - 1
        for el in _candidates(scope, chain):
            if el.seq not in found and _chain_ok(el, chain, last, memo):
                found[el.seq] = el
    return [found[k] for k in sorted(found)]
