"""Main text extraction from web pages by DOM tree scoring. Runs in a single pass with no shuffle.

Each paragraph is scored by length and comma count, and its score is propagated to its ancestors with a weight that
decays with distance. A container's score is discounted by its link density. The article consists of the top-scoring
container and any siblings that appear to continue it.
"""

import re
from collections import defaultdict
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.llm.batches import map_texts
from quayside.llm.markup import HEADING_TAGS, PARAGRAPH_TAGS, Element, Page

# Tags, and keywords in classes, ids and roles, that identify boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset("""
    alert alertdialog banner consent cookie cookies dialog disclaimer gdpr modal notice popup
    newsletter signup subscribe
    breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination search toolbar topbar
    comment comments discussion disqus replies reply respond
    complementary contentinfo copyright foot footer header masthead
    aside recommended related share sharing side sidebar social widget
    """.split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Classes such as "has-sidebar", "sidebar-layout" or "tag-social" describe layout or topic, not the element's purpose.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without|tag|category)[-_]|\S*layout|comments[-_](?:open|closed))\S*"
)
# Classes such as "sidebar-right" or "nav-open" appear on boilerplate, but also on whole-page wrappers.
AMBIGUOUS_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:\S+[-_](?:left|right|open|closed|fixed|sticky)|(?:left|right|fixed|sticky)[-_]\S+)(?!\S)"
)
# Comment section headings in English, German, French and Spanish, without the comment count.
COMMENT_HEADINGS = {
    *(
        "comment",
        "comments",
        "reader comments",
        "leave a comment",
        "leave a reply",
        "replies",
    ),
    *("kommentar", "kommentare", "leserkommentare"),
    *("commentaire", "commentaires", "laisser un commentaire"),
    *("comentario", "comentarios", "deja un comentario"),
}
LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
IDENTIFIER_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# These character references are invalid, and Python raises an error when converting thousands of digits to an int.
OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
CONTENT_BONUS = 25
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
PROSE_LINK_DENSITY, MENU_LINK_DENSITY = 0.25, 0.7


class Paragraph(NamedTuple):
    element: Element
    text: str
    link_chars: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url``, extracted article ``text`` and its length ``n_chars``.

    Whitespace is collapsed within each block, and blocks are joined with a space in document order. Null, empty and
    boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis, with no limit on
    length or depth. Every row is processed independently, even if it has a duplicate id.
    """
    text = map_texts(
        lambda htmls: [extract_text_from_html(html) for html in htmls],
        col("html").cast("string"),
        "string",
    )
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_text_from_html(html: str) -> str:
    page = Page(OVERLONG_CHAR_REF_PATTERN.sub("�", html))
    paragraphs = _extract_paragraphs(
        page, _find_boilerplate(page, _find_content_wrappers(page))
    )
    if (
        sum(len(paragraph.text) - paragraph.link_chars for paragraph in paragraphs)
        < FULL_PARAGRAPH_CHARS
    ):
        paragraphs = _extract_paragraphs(
            page,
            _find_boilerplate(
                page, _find_content_wrappers(page) | _find_fallback_wrappers(page)
            ),
        )
    if not paragraphs:
        return ""
    scores = TreeScores(page.elements, paragraphs)
    article_elements = scores.article_parts()
    for element in page.elements[1:]:
        if element.parent in article_elements and not scores.is_link_list(element):
            article_elements.add(element)
    return " ".join(
        paragraph.text
        for paragraph in paragraphs
        if paragraph.element in article_elements
    )


class TreeScores:
    """Propagated content scores and subtree character and link character counts, indexed by element number."""

    def __init__(self, elements: list[Element], paragraphs: list[Paragraph]):
        self.elements = elements
        self.points, self.chars, self.link_chars = (
            [0.0] * len(elements) for _ in range(3)
        )
        for paragraph in paragraphs:
            self._credit(paragraph)
        for element in reversed(elements[1:]):
            self.chars[element.parent.number] += self.chars[element.number]
            self.link_chars[element.parent.number] += self.link_chars[element.number]

    def article_parts(self) -> set[Element]:
        """Return the top-scoring container, expanded to its enclosing ``article``, and siblings that continue it."""
        best = max(
            (element for element in self.elements if self.points[element.number]),
            key=self._score,
        )
        best = best.article or best
        if self.is_link_list(best):
            return set()
        min_score = max(SIBLING_POINTS, SIBLING_SHARE * self._score(best))
        while best.parent and self.chars[best.parent.number] == self.chars[best.number]:
            best = best.parent
        siblings = (
            element for element in self.elements if element.parent is best.parent
        )
        return {
            best,
            *(
                sibling
                for sibling in siblings
                if self._continues(sibling, best, min_score)
            ),
        }

    def is_link_list(self, element: Element) -> bool:
        return (
            element.tag in ("div", "ol", "section", "ul")
            and self._link_density(element) > MENU_LINK_DENSITY
        )

    def _credit(self, paragraph: Paragraph) -> None:
        element = paragraph.element
        length = len(paragraph.text)
        self.chars[element.number] += length
        self.link_chars[element.number] += paragraph.link_chars
        score = (
            min(length / FULL_PARAGRAPH_CHARS, 1)
            + min(length / 100, 3)
            + sum(map(paragraph.text.count, ",，、"))
        )
        ancestor = element.parent if element.tag in PARAGRAPH_TAGS else element
        for weight in ANCESTOR_WEIGHTS:
            if ancestor is None:
                break
            self.points[ancestor.number] += score * weight
            ancestor = ancestor.parent

    def _link_density(self, element: Element) -> float:
        return self.link_chars[element.number] / max(self.chars[element.number], 1)

    def _score(self, element: Element) -> float:
        return (self.points[element.number] + CONTENT_BONUS * _is_content(element)) * (
            1 - self._link_density(element)
        )

    def _continues(self, sibling: Element, best: Element, min_score: float) -> bool:
        if self._link_density(sibling) > PROSE_LINK_DENSITY or (
            best.tag == "article" != sibling.tag
        ):
            return False
        css_class = best.attributes.get("class")
        same_tag_and_class = bool(css_class) and (
            sibling.tag,
            sibling.attributes.get("class"),
        ) == (best.tag, css_class)
        return (
            same_tag_and_class
            or sibling.tag in PARAGRAPH_TAGS
            or self._score(sibling) >= min_score
        )


def _extract_paragraphs(page: Page, boilerplate: set[Element]) -> list[Paragraph]:
    """Return the page's text blocks, excluding text in boilerplate elements."""
    paragraphs = []
    for _, run in groupby(
        (node for node in page.texts if node.element not in boilerplate),
        attrgetter("run"),
    ):
        nodes = list(run)
        if text := " ".join("".join(node.content for node in nodes).split()):
            link_chars = sum(
                len(node.content.strip()) for node in nodes if node.is_link
            )
            paragraphs.append(
                Paragraph(nodes[0].element.block, text, min(link_chars, len(text)))
            )
    return paragraphs


def _find_boilerplate(page: Page, wrappers: set[Element]) -> set[Element]:
    """Return the elements in menus, ads, comments and other boilerplate. ``wrappers`` are not flagged by name."""
    boilerplate = set()
    comment_headings = _find_comment_headings(page)
    for element in page.elements[1:]:
        is_headline = (
            element.tag in HEADING_TAGS
            and element.parent.tag == "header"
            and element.article
        )
        if is_headline and element.parent.parent not in boilerplate:
            continue
        is_wrapper = element in wrappers and element.tag != "aside"
        is_comment = (
            element.parent in comment_headings
            and element.number >= comment_headings[element.parent].number
        )
        if element.parent in boilerplate or (
            not is_wrapper and (is_comment or _is_boilerplate(element))
        ):
            boilerplate.add(element)
    return boilerplate


def _find_content_wrappers(page: Page) -> set[Element]:
    """Return the elements explicitly marked up as main content, along with their ancestors."""

    def is_main(element: Element) -> bool:
        has_main_attr = (
            element.attributes.get("role") == "main"
            or element.attributes.get("itemprop") == "articleBody"
        )
        return (
            has_main_attr
            or element.tag == "main"
            or (element.tag == "h1" and element.article is not None)
        )

    return _with_ancestors(
        [element.article or element for element in page.elements if is_main(element)]
    )


def _find_fallback_wrappers(page: Page) -> set[Element]:
    """Return forms and ambiguously named containers that wrap content, for use when the page has no other prose."""
    ancestors = _with_ancestors(
        [element for element in page.elements if _is_content(element)]
    )
    containers = (
        element
        for element in ancestors
        if element.tag in ("div", "form", "section") and not _is_hidden(element)
    )
    return {
        element
        for element in containers
        if BOILERPLATE_WORDS.isdisjoint(
            _split_identifiers(
                AMBIGUOUS_CLASS_PATTERN.sub("", _get_element_identifiers(element))
            )
        )
    }


def _with_ancestors(elements: list[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _find_comment_headings(page: Page) -> dict[Element, Element]:
    """Map each element that ends with a comment section to that section's heading.

    A section with a comment heading is treated as part of the article if another section follows it.
    """
    heading_texts = defaultdict(list)
    for node in page.texts:
        if node.element.block.tag in HEADING_TAGS:
            heading_texts[node.element.block].append(node.content)
    heading_by_parent = {}
    for heading, fragments in heading_texts.items():
        if (
            heading.tag != "h1"
            and " ".join(LETTERS_PATTERN.findall("".join(fragments).lower()))
            in COMMENT_HEADINGS
        ):
            heading_by_parent.setdefault(heading.parent, heading)
        elif (
            heading.parent in heading_by_parent
            and heading.tag <= heading_by_parent[heading.parent].tag
        ):
            del heading_by_parent[heading.parent]
    return heading_by_parent


def _is_boilerplate(element: Element) -> bool:
    if element.tag in BOILERPLATE_TAGS or _is_hidden(element):
        return True
    # On inline elements in a paragraph, names such as "comment" or "related" describe the topic, not the purpose.
    is_inline = element.block is not element and element.block.tag in PARAGRAPH_TAGS
    keywords = ADVERT_WORDS if is_inline else BOILERPLATE_WORDS
    # aria-label is free text, so match the whole label rather than individual words.
    label = (element.attributes.get("aria-label") or "").lower()
    return label in keywords or not keywords.isdisjoint(
        _split_identifiers(_get_element_identifiers(element))
    )


def _is_hidden(element: Element) -> bool:
    return "hidden" in element.attributes or bool(
        HIDDEN_STYLE_PATTERN.search(element.attributes.get("style") or "")
    )


def _is_content(element: Element) -> bool:
    return element.tag in ("article", "main") or not CONTENT_WORDS.isdisjoint(
        _split_identifiers(_get_element_identifiers(element))
    )


def _get_element_identifiers(element: Element) -> str:
    """Join the element's identifying attributes. Heading ids are skipped because they repeat the heading text."""
    if not element.attributes:
        return ""
    attr_names = (
        ("class", "role")
        if element.tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    return MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(filter(None, map(element.attributes.get, attr_names)))
    )


def _split_identifiers(identifiers: str) -> list[str]:
    return [word.lower() for word in IDENTIFIER_WORD_PATTERN.findall(identifiers)]
