"""A lenient, linear-time HTML parser that builds a minimal DOM tree for computing text metrics."""

from __future__ import annotations

import html
import re
from collections import defaultdict

# Void elements, and elements whose content is code or otherwise not rendered as text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)

# Block-level elements: paragraph-like blocks, text structure (lists, tables), and all others.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dt figcaption p pre summary".split()
)
TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote dd dl figure li ol table tbody td tfoot th thead tr ul".split()
)
SECTION_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup hr main menu "
    "nav option section".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | TEXT_STRUCTURE_TAGS | SECTION_TAGS

# Open blocks that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_CLOSED_BY_ANY_BLOCK = HEADING_TAGS | {"p"}
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)>?"
    r"|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in NON_RENDERED_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element. ``block`` is itself if block-level, otherwise its nearest block ancestor."""

    __slots__ = ("number", "tag", "attributes", "parent", "block")

    def __init__(
        self, number: int, tag: str, attributes: dict[str, str], parent: Element | None
    ):
        self.number = number
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block = self if tag in BLOCK_TAGS else parent.block


class Page:
    """A parsed page, with its ``elements`` (body first) and ``texts`` in document order.

    ``texts`` contains ``(element, text)`` pairs. Character references are decoded, and a space is
    inserted at block boundaries and line breaks.
    """

    def __init__(self, markup: str):
        self._current = Element(0, "body", {}, None)
        self._open: dict[str, list[Element]] = defaultdict(list)
        self.elements = [self._current]
        self.texts: list[tuple[Element, str]] = []

        position = 0
        while match := _MARKUP_PATTERN.search(markup, position):
            self._add_text(markup[position : match.start()])
            position = match.end()
            slash, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if tag in BLOCK_TAGS or tag == "br":
                self.texts.append((self._current, " "))
            if slash:
                self._end(tag)
            elif tag not in NON_RENDERED_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _END_TAG_PATTERNS[tag].search(markup, position).end()
        self._add_text(markup[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate long numeric references to stay under Python's integer parsing limit.
            # Eight digits are already outside the Unicode range.
            text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if text:
            self.texts.append((self._current, text))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            closed_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (
                block := self._current.block
            ).tag in _CLOSED_BY_ANY_BLOCK or block.tag in closed_tags:
                self._close(block)
        elif tag == "a":
            self._end(tag)
        attributes = {
            name.lower(): a or b or c
            for name, a, b, c in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        element = Element(len(self.elements), tag, attributes, self._current)
        self.elements.append(element)
        if tag not in VOID_TAGS and (tag == "a" or not raw_attributes.endswith("/")):
            self._open[tag].append(element)
            self._current = element

    def _end(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags are ignored; formatting tags never close a block."""
        if stack := self._open[tag]:
            if (
                tag in BLOCK_TAGS
                or tag in ("a", "select")
                or stack[-1].block is self._current.block
            ):
                self._close(stack[-1])

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent
