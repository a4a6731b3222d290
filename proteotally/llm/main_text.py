"""Main content extraction for web pages, based on DOM scoring.

1. Exclude elements whose tag, role or name marks them as boilerplate.
2. Score each remaining paragraph by length and comma count, and propagate the score to its
   ancestor containers with a weight that decays with distance.
3. Discount each container's score by its link density.
4. Keep the highest-scoring container, plus any siblings that continue its content.
"""

import re
from collections import Counter
from collections.abc import Iterator
from enum import Enum, auto
from functools import cached_property
from itertools import groupby, takewhile
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from proteotally.llm.batches import make_text_udf
from proteotally.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    TextNode,
    parse_html,
)

# Tags and ARIA roles whose text is never part of an article.
BOILERPLATE_TAGS = set(
    """aside audio button canvas datalist dialog footer label menu nav object select svg template
    video""".split()
)
BOILERPLATE_ROLES = set(
    """alert alertdialog banner comment complementary contentinfo dialog menu menubar navigation
    search status toolbar""".split()
)
# Keywords in class names and ids that mark non-content (ads, comments, popups), layout and content.
# Words after a qualifier, as in "has-sidebar", do not describe the element itself.
NON_CONTENT_WORDS = set(
    """ad ads adsbygoogle adv advert adverts advertisement advertising banner comment commentlist
    comments consent cookie cookies disqus gdpr login modal newsletter notice notices outbrain
    paywall popup promo promotion recommended related replies reply respond share sharing signup
    social sponsor sponsored subscribe subscription taboola""".split()
)
LAYOUT_WORDS = set(
    """aside breadcrumb breadcrumbs foot footer header masthead menu nav navbar navigation pager
    pagination rail side sidebar toolbar topbar widget widgets""".split()
)
CONTENT_WORDS = set(
    "article articlebody blog body content entry main post story text".split()
)
QUALIFIER_WORDS = set("category has is no tag with without".split())

ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
COMMAS = ",،，、"
SENTENCE_ENDS = (".", "!", "?", ":", "。", '"', "”")

# Weights applied to a paragraph's points for each ancestor container, nearest first.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH, LONG_PARAGRAPH = 25, 80
SIBLING_SCORE_RATIO = 0.2
PROSE_LINK_DENSITY, MENU_LINK_DENSITY = 0.25, 0.75


class ElementKind(Enum):
    """Element category, inferred from its tag and attributes."""

    PLAIN = auto()
    CONTENT = auto()
    ARTICLE = auto()
    MAIN = auto()
    LAYOUT = auto()
    INSERT = auto()
    FURNITURE = auto()


EXCLUDED_KINDS = (ElementKind.LAYOUT, ElementKind.INSERT, ElementKind.FURNITURE)
# (multiplier, bonus) applied to the points of containers marked as content.
KIND_SCORE_BOOSTS = {
    ElementKind.CONTENT: (1.5, 2),
    ElementKind.MAIN: (1.5, 5),
    ElementKind.ARTICLE: (2, 10),
}


class Paragraph(NamedTuple):
    text: str
    block: Element
    linked: int
    links: int

    @property
    def is_prose(self) -> bool:
        return len(self.text) >= max(LONG_PARAGRAPH, self.linked / PROSE_LINK_DENSITY)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the extracted article ``text`` and its length, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Null or empty pages, and pages without an article, yield
    an empty string. All rows (including duplicates) and other columns are preserved, except that
    existing ``text`` and ``n_chars`` columns are overwritten. Empty input yields empty output.
    Score ties go to the first container. Time and memory are linear in page length, and no shuffle
    is required.
    """
    extract_udf = make_text_udf(lambda: _extract_text_batch, "string")
    text_df = pages.withColumn("text", extract_udf("html")).drop("html")
    return text_df.withColumn("n_chars", length("text").cast("bigint"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    return "\n\n".join(paragraph.text for paragraph in _ScoredPage(html).article())


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    raw_pages = pages.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [extract_article_text(html.decode(errors="replace")) for html in raw_pages],
        pa.string(),
    )


class _ScoredPage:
    def __init__(self, html: str):
        self.elements, text_nodes = parse_html(html)
        self.kinds = {element: _classify_element(element) for element in self.elements}
        self.paragraphs = list(_iter_paragraphs(text_nodes, self._contenders()))
        self.points, self.length, self.linked, self.links = (
            Counter() for _ in range(4)
        )
        self._container = {None: None}
        self._prose = Counter()
        for element in self.elements:
            is_container = element.tag in CONTAINER_TAGS
            self._container[element] = (
                element if is_container else self._container[element.parent]
            )
        for paragraph in self.paragraphs:
            self._pass_points(paragraph)
            self.length[paragraph.block] += len(paragraph.text)
            self.linked[paragraph.block] += paragraph.linked
            self.links[paragraph.block] += paragraph.links
            self._prose[paragraph.block] += paragraph.is_prose
        for element in reversed(self.elements[1:]):
            if element in self.length and self.kinds[element] not in EXCLUDED_KINDS:
                for counter in (self.length, self.linked, self.links, self._prose):
                    counter[element.parent] += counter[element]

    def article(self) -> list[Paragraph]:
        """Return the paragraphs of the top container and related siblings, without boilerplate."""
        best = max(self.points, key=self._score, default=None)
        if best is None or self._score(best) <= 0:
            return []
        article_root = self._widened(best)
        selected = {article_root}
        min_score = SIBLING_SCORE_RATIO * self._score(best)
        if self._is_menu(article_root):
            return []
        allow_sibling_header = (
            article_root not in self._titled
            and self.kinds.get(article_root.parent) in KIND_SCORE_BOOSTS
        )
        headers, menus = set(), set()
        for element in self.elements[1:]:
            is_inside = element.parent in selected
            is_sibling = (
                element.parent is article_root.parent
                and self.kinds[article_root] is not ElementKind.MAIN
            )
            can_be_header = is_inside or (is_sibling and allow_sibling_header)
            if element.parent in headers or (can_be_header and _is_header(element)):
                headers.add(element)
            elif element.parent in menus or (is_inside and self._is_menu(element)):
                menus.add(element)
            elif self.kinds[element] in EXCLUDED_KINDS:
                continue
            elif is_inside or (
                is_sibling and self._continues(element, article_root, min_score)
            ):
                selected.add(element)
        # Keep only the headings from the article's header; the rest is not article text.
        selected |= {element for element in headers if element.tag in HEADING_TAGS}
        return _drop_menu_headings(self.paragraphs, selected, menus)

    @cached_property
    def _titled(self) -> set[Element]:
        """The elements that contain an ``h1`` or the page's main landmark."""
        ancestors = set()
        for element in reversed(self.elements):
            if (
                element in ancestors
                or element.tag == "h1"
                or self.kinds[element] is ElementKind.MAIN
            ):
                ancestors.add(element.parent)
        return ancestors

    def _contenders(self) -> dict[Element, Element | None]:
        """Map each candidate content element to its enclosing link, or None.

        Tags and class names can be misleading: a form or a "sidebar-layout" may wrap the whole
        page. Such an element remains a candidate if it contains a content landmark.
        """
        content_ancestors = set()
        for element in reversed(self.elements):
            if element in content_ancestors or self.kinds[element] in KIND_SCORE_BOOSTS:
                content_ancestors.add(element.parent)
        link_by_element = {self.elements[0]: None}
        for element in self.elements[1:]:
            kind, parent = self.kinds[element], element.parent
            wraps_content = element in self._titled or (
                element.tag == "form" and element in content_ancestors
            )
            is_article_header = (
                _is_header(element) and self.kinds[parent] is ElementKind.ARTICLE
            )
            is_exempt = kind is not ElementKind.FURNITURE and (
                wraps_content or is_article_header
            )
            if parent in link_by_element and (kind not in EXCLUDED_KINDS or is_exempt):
                is_link = element.tag == "a" and "href" in element.attributes.lower()
                link_by_element[element] = (
                    element if is_link else link_by_element[parent]
                )
        return link_by_element

    def _pass_points(self, paragraph: Paragraph) -> None:
        text = paragraph.text
        container = self._container[paragraph.block]
        points = min(len(text) / 100, 3)
        if len(text) >= FULL_PARAGRAPH and paragraph.block.tag not in HEADING_TAGS:
            points += 1 + sum(map(text.count, COMMAS))
        for weight in ANCESTOR_SCORE_WEIGHTS:
            if container is None or _is_header(container):
                return
            self.points[container] += weight * points
            is_wrapper = self.kinds[container] in EXCLUDED_KINDS
            container = None if is_wrapper else self._container[container.parent]

    def _link_density(self, element: Element) -> float:
        return min(self.linked[element] / max(self.length[element], 1), 1)

    def _score(self, container: Element) -> float:
        multiplier, bonus = KIND_SCORE_BOOSTS.get(self.kinds[container], (1, 0))
        return (multiplier * self.points[container] + bonus) * (
            1 - self._link_density(container)
        )

    def _is_menu(self, element: Element) -> bool:
        is_link_list = (
            element.tag != "p" and self.links[element] > 1 and not self._prose[element]
        )
        return is_link_list and self._link_density(element) > MENU_LINK_DENSITY

    def _widened(self, container: Element) -> Element:
        """Return the enclosing article, or else the outermost element with the same text."""
        ancestor = outermost = container
        while self.kinds[ancestor] is not ElementKind.ARTICLE:
            if ancestor.parent is None or self.kinds[ancestor] in (
                ElementKind.MAIN,
                *EXCLUDED_KINDS,
            ):
                return outermost
            ancestor = ancestor.parent
            outermost = (
                ancestor
                if self.length[ancestor] == self.length[container]
                else outermost
            )
        return ancestor

    def _continues(
        self, sibling: Element, article_root: Element, min_score: float
    ) -> bool:
        if (
            sibling not in self.length
            or self._link_density(sibling) >= PROSE_LINK_DENSITY
        ):
            return False
        has_same_markup = (sibling.tag, sibling.attributes) == (
            article_root.tag,
            article_root.attributes,
        )
        if self.kinds[article_root] is ElementKind.ARTICLE:
            return (
                has_same_markup
                and self.length[sibling]
                >= SIBLING_SCORE_RATIO * self.length[article_root]
            )
        if sibling.tag in CONTAINER_TAGS:
            is_continuation = has_same_markup and (
                bool(article_root.attributes) or article_root.tag == "section"
            )
            return is_continuation or self._score(sibling) >= min_score
        is_sentence = sibling in self._ending_sentences
        return (
            is_sentence
            or sibling.tag in HEADING_TAGS
            or self.length[sibling] >= LONG_PARAGRAPH
        )

    @cached_property
    def _ending_sentences(self) -> set[Element]:
        return {p.block for p in self.paragraphs if p.text.endswith(SENTENCE_ENDS)}


def _iter_paragraphs(
    text_nodes: list[TextNode], link_by_element: dict[Element, Element | None]
) -> Iterator[Paragraph]:
    candidate_nodes = (node for node in text_nodes if node.element in link_by_element)
    for _, [*nodes] in groupby(candidate_nodes, attrgetter("paragraph")):
        if text := " ".join("".join(node.text for node in nodes).split()):
            link_nodes = [node for node in nodes if link_by_element[node.element]]
            n_link_chars = len(
                " ".join(" ".join(node.text for node in link_nodes).split())
            )
            n_links = len({link_by_element[node.element] for node in link_nodes})
            yield Paragraph(text, nodes[0].element.block, n_link_chars, n_links)


def _drop_menu_headings(
    paragraphs: list[Paragraph], selected: set[Element], menus: set[Element]
) -> list[Paragraph]:
    """Return the selected blocks' paragraphs, dropping subheadings that only introduce a menu."""
    result, precedes_menu = [], False
    for paragraph in reversed(paragraphs):
        tag = paragraph.block.tag
        next_tag = result[-1].block.tag if result else "h1"
        is_empty_section = (
            tag != "h1" and {tag, next_tag} <= HEADING_TAGS and next_tag <= tag
        )
        if paragraph.block in selected and not (precedes_menu and is_empty_section):
            result.append(paragraph)
        precedes_menu = paragraph.block in menus
    return result[::-1]


def _is_header(element: Element) -> bool:
    if "header" not in element.attributes.lower():
        return element.tag == "header"
    return element.tag == "header" or "header" in _extract_name_words(
        _parse_attributes(element)
    )


def _classify_element(element: Element) -> ElementKind:
    tag = element.tag
    attributes = _parse_attributes(element)
    role = attributes.get("role", "").lower()
    words = _extract_name_words(attributes)
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or is_hidden:
        return ElementKind.FURNITURE
    if "main" in (tag, role):
        return ElementKind.MAIN
    # Skip keyword matching: heading ids repeat the heading text, and classes in code blocks are
    # for syntax highlighting.
    if tag in HEADING_TAGS or element.block.tag == "pre":
        return ElementKind.PLAIN
    if words & NON_CONTENT_WORDS:
        return ElementKind.INSERT
    if "article" in (tag, role):
        return ElementKind.ARTICLE
    if tag in ("form", "header") or words & LAYOUT_WORDS:
        return ElementKind.LAYOUT
    return ElementKind.CONTENT if words & CONTENT_WORDS else ElementKind.PLAIN


def _parse_attributes(element: Element) -> dict[str, str]:
    matches = ATTRIBUTE_PATTERN.findall(element.attributes)
    return {name.lower(): "".join(values) for name, *values in matches}


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    words = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "itemprop")
    ).split():
        tokens = map(str.lower, NAME_WORD_PATTERN.findall(name))
        words.update(takewhile(lambda word: word not in QUALIFIER_WORDS, tokens))
    return words
