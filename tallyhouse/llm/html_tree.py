"""A web page as a tree of its visible blocks and runs of text, for use inside tasks."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML elements by their part in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("body main article section div td center form".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
LIST_TAGS = frozenset("ul ol dl table".split())
BLOCK_TAGS = HEADING_TAGS.union(
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    LIST_TAGS,
    "p pre blockquote address figure figcaption details summary hgroup fieldset li dt dd tr th caption".split(),
)
INVISIBLE_TAGS = frozenset(
    "title script style noscript template svg iframe object audio video canvas select textarea button".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that a start tag ends, besides paragraphs and headings, which every block ends.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Markup that is left open runs to the end of the page, as in a browser. So no match is ever tried twice, whereas
# the standard library's parser takes quadratic time over such pages.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)\s*+(?:=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea")
}
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ADVERT_CLASS = re.compile(r"(?<![a-z])(?:ads?(?![a-z])|adsby|advert)", re.IGNORECASE)


@dataclass(eq=False)
class Node:
    """A block element, or (without a tag) a run of text and inline elements. `place` gives the document order.

    `parts` are the children that have text, and `first` and `last` the outermost runs of it.
    """

    tag: str
    parent: "Node | None"
    place: int
    attributes: dict[str, str] = field(default_factory=dict)
    pieces: list[str] = field(default_factory=list)
    text: str = ""
    parts: "list[Node]" = field(default_factory=list)
    first: "Node | None" = None
    last: "Node | None" = None
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    children: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    best: "Node | None" = None

    def path(self) -> Iterator["Node"]:
        """This node and its ancestors up to the body."""
        node = self
        while node:
            yield node
            node = node.parent

    def holds(self, other: "Node") -> bool:
        """Whether a node with text is this one or lies below it."""
        return self.last is not None and self.place <= other.place <= self.last.place


def parse_page(html: str) -> list[Node]:
    """The visible nodes in document order, from the body on."""
    return prune(_TreeBuilder().build(html), set())


def prune(nodes: list[Node], unwanted: set[Node]) -> list[Node]:
    """The nodes outside the `unwanted` subtrees, with `parts`, `first` and `last` brought up to date."""
    dropped, kept = set(unwanted), []
    for node in nodes:
        if node in dropped or node.parent in dropped:
            dropped.add(node)
        else:
            kept.append(node)
            node.parts = []
    for node in reversed(kept):
        node.parts.reverse()
        own = node if node.text else None
        node.first, node.last = (
            (node.parts[0].first, node.parts[-1].last) if node.parts else (own, own)
        )
        if node.first and node.parent:
            node.parent.parts.append(node)
    return kept


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    hidden: bool
    linked: bool


class _TreeBuilder:
    """Lists a page's visible nodes in document order, ending unclosed elements much as a browser does."""

    def build(self, html: str) -> list[Node]:
        self._nodes = [Node("body", None, 0)]
        self._open = [_OpenElement("", self._nodes[0], False, False)]
        self._open_tags = Counter()
        self._run = None
        html, done = _OVERLONG_CHAR_REF.sub("&#0", html.removeprefix("\ufeff")), 0
        while markup := _MARKUP.search(html, done):
            self._add_text(html[done : markup.start()])
            tag = (markup["tag"] or "").lower()
            done = markup.end()
            if tag and not markup["end"]:
                self._start(tag, markup["attributes"])
            if tag and (
                markup["end"] or (markup["attributes"].endswith("/") and tag != "a")
            ):
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS:
                done = _RAW_TEXT_ENDS[tag].search(html, done).start()
        self._add_text(html[done:])
        for node in self._nodes:
            node.text = " ".join("".join(node.pieces).split())
            node.chars = len(node.text)
            node.link_chars = min(node.link_chars, node.chars)
        return self._nodes

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in VOID_TAGS:
            if not self._open[-1].hidden and tag not in ("meta", "link", "base"):
                self._open[-1].block.tags += 1
                self._run = None if tag in ("br", "hr") else self._run
            return
        self._end_implied(tag)
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        _, block, hidden, linked = self._open[-1]
        hidden = hidden or _is_hidden(tag, attributes)
        if not hidden and tag in BLOCK_TAGS:
            block, self._run = Node(tag, block, len(self._nodes), attributes), None
            self._nodes.append(block)
        elif not hidden:
            self._text_run().tags += 1
            self._text_run().link_tags += tag == "a"
        self._open.append(
            _OpenElement(
                tag, block, hidden, linked or (tag == "a" and "href" in attributes)
            )
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        count = self._open_tags[tag]
        while count and self._open_tags[tag] == count:
            self._open_tags[self._open.pop().tag] -= 1
        if tag in BLOCK_TAGS or tag == "br":
            self._run = None

    def _add_text(self, escaped: str) -> None:
        data = unescape(escaped)
        if data and not self._open[-1].hidden and (self._run or not data.isspace()):
            run = self._text_run()
            run.pieces.append(data)
            run.link_chars += len(data.strip()) + 1 if self._open[-1].linked else 0

    def _end_implied(self, tag: str) -> None:
        if tag == "a":
            self._end(tag)
        while tag in BLOCK_TAGS:
            innermost = self._open[-1]
            current = innermost.tag if innermost.hidden else innermost.block.tag
            if (
                current != "p"
                and current not in HEADING_TAGS
                and current not in IMPLIED_END_TAGS.get(tag, ())
            ):
                return
            self._end(current)

    def _text_run(self) -> Node:
        if not self._run or self._run.parent is not self._open[-1].block:
            self._run = Node("", self._open[-1].block, len(self._nodes))
            self._nodes.append(self._run)
        return self._run


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """An inline advert counts as hidden, since it gets no node that could be dropped later."""
    if (
        tag in INVISIBLE_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return True
    return tag not in BLOCK_TAGS and bool(
        _ADVERT_CLASS.search(attributes.get("class", ""))
    )
