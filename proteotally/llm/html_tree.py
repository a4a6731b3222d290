"""Single-pass HTML parser that tolerates malformed and deeply nested markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard: containers that group paragraphs, other block-level
# elements, void elements (no content) and raw text elements (content is not parsed as markup).
CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        """address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr
    legend li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()

# Open elements that each start tag implicitly closes, unless a nested list or table is open.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
ITEM_AND_LIST_TAGS = {*IMPLIED_END_TAGS, "dl", "menu", "ol", "table", "ul"}

MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+) ((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Python's int() rejects strings with thousands of digits, so truncate long character references.
# Eight digits already exceed the maximum code point.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element.

    ``block`` is the nearest enclosing block-level element, and ``item`` is the nearest enclosing
    list, table, list item, row or cell. Either can be the element itself.
    """

    tag: str
    attributes: str
    parent: "Element | None"
    block: "Element | None" = None
    item: "Element | None" = None


class TextNode(NamedTuple):
    """Decoded text with its innermost element and the index of its text block."""

    text: str
    element: Element
    paragraph: int


def parse_html(html: str) -> tuple[list[Element], list[TextNode]]:
    """Parse HTML into elements (parents first) and text nodes, both in document order.

    Missing end tags are inferred as in a browser, and unmatched ones are ignored. A single ``<br>``
    becomes a space, and two in a row end a text block.
    """
    root = Element("body", "", None)
    root.block = root.item = current = root
    elements, text_nodes, open_tag_counts = [root], [], Counter()
    paragraph, after_break = 0, False

    def close_element(tag: str) -> None:
        nonlocal current, paragraph
        while True:
            closed, current = current, current.parent
            open_tag_counts[closed.tag] -= 1
            paragraph += closed.tag in BLOCK_TAGS
            if closed.tag == tag:
                return

    for text, is_end_tag, tag, attributes in _tokenize_html(
        OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html)
    ):
        if text:
            text_nodes.append(TextNode(unescape(text), current, paragraph))
            after_break = after_break and text.isspace()
        if tag in ("", "html", "head", "body"):
            continue
        paragraph += tag in BLOCK_TAGS or (tag == "br" and after_break)
        if tag == "br":
            text_nodes.append(TextNode(" ", current, paragraph))
            after_break = True
        elif is_end_tag:
            if tag in HEADING_TAGS and current.block.tag in HEADING_TAGS:
                close_element(current.block.tag)
            elif open_tag_counts[tag]:
                close_element(tag)
        else:
            while current.item.tag in IMPLIED_END_TAGS.get(tag, ()):
                close_element(current.item.tag)
            if tag in BLOCK_TAGS and (
                current.block.tag == "p" or current.block.tag in HEADING_TAGS
            ):
                close_element(current.block.tag)
            if tag not in VOID_TAGS and not _is_self_closing(tag, attributes):
                current = Element(tag, attributes, current, current.block, current.item)
                current.block = current if tag in BLOCK_TAGS else current.block
                current.item = current if tag in ITEM_AND_LIST_TAGS else current.item
                elements.append(current)
                open_tag_counts[tag] += 1
    return elements, text_nodes


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, tag, attributes)`` for each text run and the tag that follows it."""
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while match := MARKUP_PATTERN.search(html, position):
        slash, name, attributes = match.groups("")
        tag = name.lower()
        yield html[position : match.start()], bool(slash), tag, attributes
        position = match.end()
        if (
            tag in RAW_TEXT_END_PATTERNS
            and not slash
            and not _is_self_closing(tag, attributes)
        ):
            position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    yield html[position:], False, "", ""


def _is_self_closing(tag: str, attributes: str) -> bool:
    return tag not in BLOCK_TAGS and (
        attributes == "/" or attributes.endswith((" /", '"/', "'/"))
    )
