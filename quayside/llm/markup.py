"""A lenient HTML parser that builds an element tree and groups its text into blocks."""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Tags, grouped by how browsers treat them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr main menu "
    "nav ol section table tbody td tfoot thead tr ul".split()
)
# These tags are often left unclosed or closed too early, so the root element represents all of them.
TOP_LEVEL_TAGS = frozenset({"html", "head", "body"})
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


class Element:
    """An HTML element. ``number`` is its index in document order; ``block`` is its nearest block ancestor or itself."""

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: Element | None,
        number: int,
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.number = number
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block
        self.article = self if tag == "article" else parent and parent.article


class TextNode(NamedTuple):
    """A text node directly inside ``element``. Nodes with the same ``run`` form one block of text."""

    run: int
    element: Element
    content: str
    is_link: bool


class Page(HTMLParser):
    """A parsed page: ``elements`` in document order and visible ``texts`` with character references decoded."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("body", {}, None, 0)]
        self.texts: list[TextNode] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._unseen = 0
        self._run = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._run += 1
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a" and self._current.tag == "a":
            self.handle_endtag("a")
        if tag not in VOID_TAGS and tag not in TOP_LEVEL_TAGS:
            self._current = Element(tag, dict(attrs), self._current, len(self.elements))
            self.elements.append(self._current)
            self._open[tag] += 1
            self._unseen += tag in NON_TEXT_TAGS

    def handle_endtag(self, tag: str) -> None:
        self._run += tag in BLOCK_TAGS
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            self._unseen -= closed.tag in NON_TEXT_TAGS
            self._run += closed.tag in BLOCK_TAGS

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self.texts.append(
                TextNode(self._run, self._current, data, self._open["a"] > 0)
            )

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i)
