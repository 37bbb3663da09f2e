"""Extract the main text of web pages by scoring DOM nodes.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
a weight that decays per level. An element's score is discounted by its link density. The
highest-scoring container is kept, along with any siblings that belong to the same article.

Elements marked up as boilerplate (menus, adverts, etc.) are excluded. Unlabelled reader comments
are detected structurally, as lists of similar posts with bylines, and are down-weighted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.page_tree import BLOCK_TAGS, HEADING_TAGS, Element, PageTree
from daybook.llm.words import text_or_empty
from daybook.llm.workers import map_texts

# Tags and class/id/role keywords that identify boilerplate or article content.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form label menu nav object select svg template
    video""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Common titles of boilerplate sections.
BOILERPLATE_TITLE_PATTERN = re.compile(
    r"(\d+ |reader |user )?(comments?|replies|responses)( \(\d+\))?:?|leave a (comment|reply)"
    r"|advertisement|sponsored( content)?|related (articles|posts|stories)",
    re.IGNORECASE,
)

_PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "li",
    "dd",
    "dt",
    "figcaption",
}
_PARAGRAPH_CHARS = 25
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MAX_BYLINE_CHARS = 60
_POST_SHARE = 0.1
_CONTENT_BONUS, _CONTENT_FACTOR = 5, 1.5
_SIBLING_SHARE = 0.2
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add each page's `main_text` as `text_column`, replacing any existing column of that name.

    Null or empty pages yield an empty string. Pages are parsed row by row, without truncation or
    a shuffle, so duplicate rows and all other columns are preserved.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(html) for html in batch.to_pylist()], pa.string())

    text = map_texts(
        pages.sparkSession, extract_batch, "string", text_or_empty(html_column)
    )
    return pages.withColumn(text_column, text)


def main_text(html: str) -> str:
    """Return the article's blocks, one per line with blank lines between, or "" if none."""
    nodes, paragraphs = _analyze_tree(PageTree(html))
    paragraphs = _remove_boilerplate(nodes, paragraphs)
    _aggregate_paragraph_stats(nodes, paragraphs)
    _mark_posts(nodes)
    _propagate_scores(paragraphs)
    candidates = [node for node in nodes if node.points and node.link_density <= 0.5]
    if not candidates:
        return ""

    best = _expand_to_article(max(candidates, key=lambda node: node.score))
    for node in nodes:
        if node is best:
            node.kept = True
        elif node.in_post and not best.in_post:
            node.kept = False
        elif node.parent is best.parent:
            node.kept = _is_article_continuation(node, best)
        elif node.parent:
            is_link_list = (
                node.tag in ("div", "section", "ol", "ul") and node.link_density > 0.5
            )
            node.kept = node.parent.kept and not (
                is_link_list and "h1" not in node.landmarks
            )
    return "\n\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.node.kept
    )


class _Node:
    """A DOM element with flags derived from its markup and text statistics for its subtree."""

    n_chars = n_link_chars = 0
    first: _Paragraph | None = None
    last: _Paragraph | None = None
    points = own_points = 0.0
    has_blocks = in_post = kept = False
    landmarks: frozenset[str] = frozenset()

    def __init__(self, element: Element, position: int, parent: _Node | None):
        attributes = element.attributes if element.attribute_text else {}
        names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
        self.tag = element.tag
        self.position = position
        self.parent = parent
        self.style = attributes.get("class")
        self.is_content = self.tag in CONTENT_WORDS or not CONTENT_WORDS.isdisjoint(
            words
        )
        self.in_link = (
            self.tag == "a" and "href" in attributes or bool(parent and parent.in_link)
        )
        self.in_code = self.tag in ("pre", "code") or bool(parent and parent.in_code)
        self.in_story = self.tag in ("article", "main") or bool(
            parent and parent.in_story
        )

        is_header = (
            self.tag == "header" or "header" in words and self.tag not in HEADING_TAGS
        )
        self.is_clutter = self.tag not in ("html", "body", "main") and (
            self.tag in BOILERPLATE_TAGS
            or (
                is_header
                and not self.in_story
                and CONTENT_WORDS.isdisjoint(words - {"main"})
            )
            or (not BOILERPLATE_WORDS.isdisjoint(words) and not self.in_code)
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        # Inline boilerplate is excluded from the text of its enclosing block.
        is_inline_boilerplate = self.is_clutter and self.tag not in BLOCK_TAGS
        self.is_muted = is_inline_boilerplate or bool(parent and parent.is_muted)

    @property
    def link_density(self) -> float:
        return min(self.n_link_chars / max(self.n_chars, 1), 1)

    @property
    def score(self) -> float:
        base_score = self.points
        if self.is_content:
            base_score = _CONTENT_FACTOR * base_score + _CONTENT_BONUS * bool(
                self.own_points
            )
        return base_score * (1 - self.link_density)

    def upwards(self) -> Iterator[_Node]:
        node = self
        while node:
            yield node
            node = node.parent


@dataclass(slots=True)
class _Paragraph:
    node: _Node
    text: str
    n_link_chars: int
    position: int

    @property
    def is_byline(self) -> bool:
        is_sentence = (
            self.text.endswith(tuple(".!?。")) or len(self.text) > _MAX_BYLINE_CHARS
        )
        return not is_sentence and self.node.tag not in ("h1", "h2", "h3")


def _analyze_tree(tree: PageTree) -> tuple[list[_Node], list[_Paragraph]]:
    nodes: list[_Node] = []
    for position, element in enumerate(tree.elements):
        nodes.append(
            _Node(element, position, nodes[element.parent] if position else None)
        )
    paragraphs = []
    for block in tree.blocks:
        runs = [
            (nodes[position], text)
            for position, text in block
            if not nodes[position].is_muted
        ]
        if text := " ".join("".join(text for _, text in runs).split()):
            n_link_chars = sum(
                len(" ".join(text.split())) for node, text in runs if node.in_link
            )
            block_node = nodes[tree.elements[runs[0][0].position].block]
            paragraphs.append(
                _Paragraph(block_node, text, n_link_chars, len(paragraphs))
            )
    return nodes, paragraphs


def _remove_boilerplate(
    nodes: list[_Node], paragraphs: list[_Paragraph]
) -> list[_Paragraph]:
    """Drop boilerplate, except for wrappers (e.g. `with-sidebar`) that contain the article."""
    _aggregate_paragraph_stats(nodes, paragraphs)
    for node in reversed(nodes[1:]):
        if node.tag in ("h1", "main") or (
            node.tag == "article" and "h1" in node.landmarks
        ):
            node.landmarks |= {node.tag}
        node.parent.landmarks |= node.landmarks
        node.parent.has_blocks |= node.tag in BLOCK_TAGS or node.has_blocks
    for node in nodes[1:]:
        is_wrapper = node.tag in ("div", "form", "section", "article") and (
            not node.landmarks <= {"h1"}
            or (node.landmarks and 2 * node.n_chars > nodes[0].n_chars)
        )
        is_boilerplate = node.is_clutter or _has_boilerplate_title(node)
        node.is_clutter = node.parent.is_clutter or (is_boilerplate and not is_wrapper)
    return [paragraph for paragraph in paragraphs if not paragraph.node.is_clutter]


def _has_boilerplate_title(node: _Node) -> bool:
    """Return whether the element starts with a boilerplate title.

    The title must be the element's only block, or a direct child that is either a heading or
    followed by exactly one block.
    """
    if not node.first or node.is_content or node.landmarks or node.tag == "body":
        return False
    title = node.first.node
    n_following = node.last.position - node.first.position
    is_heading = title.parent is node and (
        title.tag in HEADING_TAGS or n_following == 1
    )
    return (is_heading or not n_following) and bool(
        BOILERPLATE_TITLE_PATTERN.fullmatch(node.first.text)
    )


def _aggregate_paragraph_stats(
    nodes: list[_Node], paragraphs: list[_Paragraph]
) -> None:
    """Compute the character counts and the first and last paragraph of each node's subtree."""

    def add(
        node: _Node, n_chars: int, n_linked: int, first: _Paragraph, last: _Paragraph
    ) -> None:
        node.n_chars += n_chars
        node.n_link_chars += n_linked
        node.first = (
            node.first if node.first and node.first.position < first.position else first
        )
        node.last = (
            node.last if node.last and node.last.position > last.position else last
        )

    for node in nodes:
        node.n_chars, node.n_link_chars, node.first, node.last = 0, 0, None, None
    for paragraph in paragraphs:
        add(
            paragraph.node,
            len(paragraph.text),
            paragraph.n_link_chars,
            paragraph,
            paragraph,
        )
    for node in reversed(nodes[1:]):
        if node.first:
            add(node.parent, node.n_chars, node.n_link_chars, node.first, node.last)


def _mark_posts(nodes: list[_Node]) -> None:
    """Flag comment threads by setting `in_post`.

    A thread is a group of siblings with the same tag and class that each start or end with a
    byline and together account for most of their parent's text.
    """
    sibling_groups = defaultdict(list)
    for node in nodes:
        is_container = (
            node.tag in ("article", "div", "li", "section")
            and node.first is not node.last
        )
        if is_container and not node.landmarks and node.link_density <= 0.5:
            if node.first.is_byline or node.last.is_byline:
                sibling_groups[node.parent, node.tag, node.style].append(node)
    for (parent, _, css_class), posts in sibling_groups.items():
        dominates_parent = sum(post.n_chars for post in posts) >= 0.7 * parent.n_chars
        if (
            dominates_parent
            and not parent.landmarks
            and len(posts) >= (2 if css_class else 3)
        ):
            parent.in_post = True
    for node in nodes[1:]:
        node.in_post |= node.parent.in_post


def _propagate_scores(paragraphs: list[_Paragraph]) -> None:
    for paragraph in paragraphs:
        node, text = paragraph.node, paragraph.text
        n_commas = sum(map(text.count, ",，、،"))
        score = (
            min(len(text) / _PARAGRAPH_CHARS, 1) + n_commas + min(len(text) // 100, 3)
        )
        score *= _POST_SHARE if node.in_post else 1
        is_plain_div = node.tag == "div" and not node.has_blocks and not node.is_content
        container = node.parent if node.tag in _PARAGRAPH_TAGS or is_plain_div else node
        container.own_points += score
        for weight, ancestor in zip(_ANCESTOR_SCORE_WEIGHTS, container.upwards()):
            ancestor.points += weight * score


def _expand_to_article(best: _Node) -> _Node:
    """Return the enclosing `article`, or else ascend past lists, quotes and text-free wrappers."""
    if article := next(
        (node for node in best.upwards() if node.tag == "article"), None
    ):
        return article
    fragment_tags = ("blockquote", "dl", "li", "ol", "ul")
    while best.parent and (
        best.tag in fragment_tags or best.parent.n_chars == best.n_chars
    ):
        best = best.parent
    return best


def _is_article_continuation(sibling: _Node, best: _Node) -> bool:
    """Return whether a sibling of the best container belongs to the same article."""
    if sibling.tag == "h1" or (sibling.is_content and sibling.landmarks == {"h1"}):
        return sibling.position < best.position and "h1" not in best.landmarks
    if sibling.link_density > 0.25:
        return False
    has_same_markup = (sibling.tag, sibling.style) == (best.tag, best.style)
    meets_threshold = sibling.own_points >= max(10, _SIBLING_SHARE * best.points)
    if best.tag in ("article", "main"):
        return has_same_markup and meets_threshold
    if has_same_markup and (best.style or best.tag == "section"):
        return True
    if sibling.tag in _PARAGRAPH_TAGS or sibling.tag in ("ol", "ul", "table"):
        return best.parent.is_content or (sibling.tag == "p" and sibling.n_chars >= 80)
    return meets_threshold
