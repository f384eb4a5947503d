"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalized for links. The container with the highest
sum of child densities is taken as the core of the article, and the minimum density on the path
from the body to that container is the threshold for blocks in and around it. Elements that the
markup identifies as boilerplate, such as menus or comment sections, count entirely as link text.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.dom import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TEXT_STRUCTURE_TAGS,
    Element,
    Page,
)
from tickloom.llm.texts import TextBuffer, add_columns

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Class or id keywords that distinguish an article header from a site header.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Score multiplier for the headline's container, so a comment does not outrank a short article.
_HEADLINE_WEIGHT = 3
_HEADLINE_TAGS = frozenset(["h1"])

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace each page's HTML with its article ``text`` and the text's length, ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. Null, empty and boilerplate-only pages produce an empty string.
    Malformed HTML is parsed on a best-effort basis, regardless of length or nesting depth. Rows
    are processed independently, with no shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> list[list]:
        texts = [
            extract_article_text(page.decode(errors="replace"))
            for page in TextBuffer.of(html_batch)
        ]
        return [texts, [len(text) for text in texts]]

    return add_columns(
        pages,
        html_column,
        extract_batch,
        "text string, n_chars long",
        keep_source=False,
    )


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    nodes = _compute_node_stats(page)
    if not nodes[0].content:
        return ""
    densest = _find_densest_container(nodes)
    path, node = set(), densest
    while node:
        path.add(node)
        node = node.parent
    threshold = min(node.density for node in path)

    article_root = _expand_to_article_root(densest, threshold)
    content_nodes = {article_root}
    densest_subtree = {densest}
    for node in nodes[article_root.element.number + 1 :]:
        if node.parent in densest_subtree:
            densest_subtree.add(node)
        if node.parent in content_nodes and not node.is_furniture:
            is_low_density = node.is_container and node.density < threshold
            is_likely_content = (
                node in densest_subtree or node.article or node.headlines
            )
            if not is_low_density or (is_likely_content and not node.is_mostly_links):
                content_nodes.add(node)
    texts = (
        text
        for element, text in page.texts
        if text == " " or nodes[element.number] in content_nodes
    )
    return " ".join("".join(texts).split())


class _Node:
    """A DOM tree node with statistics aggregated over its subtree."""

    own_chars = chars = link_chars = furniture_chars = tags = link_tags = headlines = (
        mains
    ) = 0
    density = density_sum = 0.0
    is_furniture = is_link = is_title = False

    def __init__(self, element: Element, parent: _Node | None):
        self.element = element
        self.parent = parent
        self.tag = element.tag
        self.children = []
        self.is_container = self.tag in BLOCK_TAGS and self.tag not in PARAGRAPH_TAGS
        self.article = self if self.tag == "article" else parent and parent.article
        self.is_in_main = self.tag == "main" or bool(parent and parent.is_in_main)
        if parent:
            parent.children.append(self)

    @property
    def content(self) -> int:
        return self.chars - self.furniture_chars

    @property
    def is_mostly_links(self) -> bool:
        return 2 * (self.link_chars - self.furniture_chars) > self.content

    def holds(self, tags: frozenset[str]) -> bool:
        return any(child.tag in tags and child.content for child in self.children)


def _compute_node_stats(page: Page) -> list[_Node]:
    nodes: list[_Node] = []
    for element in page.elements:
        nodes.append(_Node(element, element.parent and nodes[element.parent.number]))
    for element, text in page.texts:
        nodes[element.number].own_chars += len(text.strip())
    body, descendants = nodes[0], nodes[1:]

    body.chars = body.own_chars
    for node in reversed(descendants):
        node.chars += node.own_chars
        node.headlines += node.tag == "h1"
        node.mains += node.tag == "main"
        node.parent.chars += node.chars
        node.parent.headlines += node.headlines
        node.parent.mains += node.mains
    for node in descendants:
        _classify_boilerplate(node, body)
        node.is_link = (
            node.parent.is_link
            or node.is_furniture
            or "href" in node.element.attributes
        )
    for node in reversed(descendants):
        node.link_chars += node.is_link * node.own_chars
        node.furniture_chars += node.is_furniture * node.own_chars
        node.parent.link_chars += node.link_chars
        node.parent.furniture_chars += node.furniture_chars
        node.parent.tags += node.tags + 1
        node.parent.link_tags += node.link_tags + node.is_link

    link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    for node in nodes:
        node.density = _composite_text_density(
            node.chars, node.tags, node.link_chars, node.link_tags, link_ratio
        )
        if node.is_container and not node.is_link:
            node.density_sum += _composite_text_density(
                node.own_chars, 0, 0, 0, link_ratio
            )
        if node.parent:
            node.parent.density_sum += node.density
    return nodes


def _composite_text_density(
    chars: int, tags: int, link_chars: int, link_tags: int, link_ratio: float
) -> float:
    """Compute composite text density. ``link_ratio`` is the page-wide fraction of link text."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    log_base = math.log(
        chars / (chars - link_chars) * link_chars + link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), log_base)
    )


def _classify_boilerplate(node: _Node, body: _Node) -> None:
    """Flag a node as boilerplate based on its markup, exempting article headers and wrappers."""
    attributes = node.element.attributes
    markers = {node.tag} & BOILERPLATE_TAGS
    name_tokens = set()
    is_hidden = False
    if attributes:
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        # Ignore heading ids: they repeat the heading text, so they can contain any keyword.
        element_id = "" if node.tag in HEADING_TAGS else attributes.get("id", "")
        class_and_id = _MODIFIER_CLASS_PATTERN.sub(
            "", f"{attributes.get('class', '')} {element_id}"
        )
        name_tokens = {
            token.lower() for token in _NAME_TOKEN_PATTERN.findall(class_and_id)
        }
        markers |= BOILERPLATE_ROLES.intersection(
            attributes.get("role", "").lower().split()
        )
        markers |= BOILERPLATE_KEYWORDS & name_tokens

    is_in_article = node.article or node.is_in_main or name_tokens & ARTICLE_KEYWORDS
    node.is_title = bool(markers == {"header"} and node.headlines and is_in_article)
    wraps_main_content = node.mains or (node.headlines and 2 * node.chars > body.chars)
    is_exempt = node.is_title or (
        wraps_main_content and node.tag not in ("header", "nav")
    )
    node.is_furniture = (
        node.parent.is_furniture or is_hidden or bool(markers and not is_exempt)
    )


def _find_densest_container(nodes: list[_Node]) -> _Node:
    """Return the container with the highest density sum, preferring articles with a headline."""
    body = nodes[0]
    containers = [node for node in nodes[1:] if node.is_container and node.content]
    if body.own_chars or body.holds(PARAGRAPH_TAGS) or not containers:
        containers.append(body)
    article_containers = [
        node for node in containers if node.article and node.article.headlines
    ]

    def score_container(node: _Node) -> float:
        return node.density_sum * (
            _HEADLINE_WEIGHT if node.holds(_HEADLINE_TAGS) else 1
        )

    return max(article_containers or containers, key=score_container)


def _expand_to_article_root(node: _Node, threshold: float) -> _Node:
    """Walk up from the densest container until the node spans the whole article."""
    while parent := node.parent:
        tag_and_class = node.tag, node.element.attributes.get("class")
        has_similar_sibling = (node.tag != "div" or tag_and_class[1]) and any(
            (sibling.tag, sibling.element.attributes.get("class")) == tag_and_class
            and sibling is not node
            and sibling.density >= threshold
            and sibling.holds(PARAGRAPH_TAGS)
            for sibling in parent.children
        )
        is_text_structure = node.tag in TEXT_STRUCTURE_TAGS and not node.headlines
        parent_has_title = parent.holds(HEADING_TAGS) or any(
            sibling.is_title for sibling in parent.children
        )
        is_missing_title = parent_has_title and not node.headlines
        is_fragment = (
            node.article or has_similar_sibling or is_text_structure or is_missing_title
        )
        if node is node.article or not is_fragment:
            break
        node = parent
    return node
