"""A lenient HTML parser that builds an element tree and extracts text blocks.

Parsing is iterative and runs in linear time, even for malformed or deeply nested markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# HTML tag categories that affect the tree structure.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+|&#0++")


@dataclass(slots=True)
class Element:
    """An HTML element with its raw attribute text. Elements reference each other by index."""

    tag: str
    attribute_text: str
    parent: int
    block: int

    @property
    def attributes(self) -> dict[str, str]:
        """The parsed attributes, keyed by lowercase name."""
        matches = _ATTRIBUTE_PATTERN.findall(self.attribute_text)
        return {name.lower(): value.strip("\"'") for name, value in matches}


class PageTree:
    """A parsed page: `elements` in pre-order under a single root, and `blocks` in document order.

    A block is the text between two block-level tags, as a list of (element index, decoded text).
    """

    def __init__(self, page: str):
        self.elements = [Element("", "", 0, 0)]
        self.blocks: list[list[tuple[int, str]]] = []
        self._in_block = self._after_break = False
        self._current = 0
        self._n_open: Counter[str] = Counter()

        position = 0
        while match := _MARKUP_PATTERN.search(page, position):
            self._text(page[position : match.start()])
            position = match.end()
            closing_slash, tag, attribute_text = match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
            elif tag:
                self._start(tag, attribute_text)
        self._text(page[position:])

    def _text(self, text: str) -> None:
        if not text or (not self._in_block and text.isspace()):
            return
        if not self._in_block:
            self.blocks.append([])
            self._in_block = True
        self._after_break = self._after_break and text.isspace()
        if "&" in text:
            # Truncate numeric character references to stay under Python's integer parsing limit.
            # Eight digits already exceed the largest valid code point.
            text = html.unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub(lambda m: f"&#{m[1] or 0}", text)
            )
        self.blocks[-1].append((self._current, text))

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            self._in_block = False
            while (
                open_tag := self._open_block().tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        elif tag == "br":
            self._line_break()
        if tag in _VOID_TAGS or (
            tag in ("svg", "math") and attribute_text.endswith("/")
        ):
            return
        element_idx = len(self.elements)
        block_idx = (
            element_idx if tag in BLOCK_TAGS else self.elements[self._current].block
        )
        self.elements.append(Element(tag, attribute_text, self._current, block_idx))
        self._current = element_idx
        self._n_open[tag] += 1

    def _line_break(self) -> None:
        """Treat a single <br> as whitespace, and end the block on a second consecutive one."""
        self._in_block = self._in_block and not self._after_break
        self._text(" ")
        self._after_break = True

    def _end(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            element = self.elements[self._current]
            closed_tag, self._current = element.tag, element.parent
            self._n_open[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._in_block = False

    def _open_block(self) -> Element:
        return self.elements[self.elements[self._current].block]
