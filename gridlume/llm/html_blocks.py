"""Parse HTML into blocks of visible text, each with its position in the element tree."""

import html
import re
from collections import Counter
from typing import NamedTuple

from gridlume.llm.markup_hints import (
    is_boilerplate_caption,
    has_advert_name,
    has_boilerplate_name,
)
from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
# Block-level elements used to group other blocks.
CONTAINER_TAGS = frozenset("article div form main section td".split())
# Opaque elements hold no body text. The raw text subset contains no markup and runs to the end of input if unclosed.
_RAW_TEXT_TAGS = ("script", "style", "textarea", "title")
_OPAQUE_TAGS = (
    *_RAW_TEXT_TAGS,
    *"audio button canvas iframe noscript object select svg template video".split(),
)
# Opaque elements that can contain nested elements with the same tag.
_NESTING_TAGS = ("object", "svg", "template")
# Void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES})(?:>|\Z)|<!--.*?(?:-->|\Z)|<[!?][^<>]*+>",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OPAQUE_MARKUP = {
    tag: re.compile(rf"<(/?){tag}(?:\s[^<>]*+)?(?<!/)>", re.IGNORECASE)
    for tag in _OPAQUE_TAGS
}
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element(NamedTuple):
    """A block-level element. ``parent`` indexes ``Page.elements``; ``names`` holds the class, #id and role."""

    tag: str
    parent: int
    depth: int
    names: str
    hidden: bool


class Block(NamedTuple):
    """A run of text between block boundaries, with its enclosing element's index and its link character count."""

    text: str
    element: int
    link_chars: int


def _parse_names_and_visibility(attributes: str) -> tuple[str, bool]:
    if not attributes:
        return "", False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden_by_css = _INVISIBLE_STYLE.search(values.get("style", "")) is not None
    hidden = (
        is_hidden_by_css or "hidden" in values or values.get("aria-hidden") == "true"
    )
    names = [
        "#" * (name == "id") + values[name]
        for name in ("class", "id", "role", "itemprop")
        if name in values
    ]
    if is_boilerplate_caption(values.get("aria-label", "")) or any(
        f"{name}-".startswith("data-ad-") for name in values
    ):
        names.append("complementary")
    return " ".join(names), hidden


def _find_end_tag(source: str, tag: str, position: int) -> re.Match[str] | None:
    """Find the matching end tag of the opaque element whose content starts at ``position``."""
    depth = 1
    for markup in _OPAQUE_MARKUP[tag].finditer(source, position):
        depth += -1 if markup[1] else tag in _NESTING_TAGS
        if not depth:
            return markup
    return None


class Page:
    """A parsed page with its ``title``, and its ``elements`` and ``blocks`` in document order; element 0 is the root.

    Malformed HTML is handled much as in a browser: omitted end tags are inferred, unmatched end tags are ignored,
    and truncated pages are parsed up to the end of the input.
    """

    def __init__(self, source: str):
        self.title = ""
        self.elements = [Element("html", 0, 0, "", False)]
        self.blocks: list[Block] = []
        self._open, self._open_tags = [0], Counter()
        self._parts: list[str] = []
        self._link_chars, self._in_link = 0, False
        # Stack of the inline tag being skipped and nested tags of the same name, plus the enclosing element's index.
        self._hiding: list[str] = []
        self._hiding_in = 0

        position, unclosed_tags = 0, set()
        while markup := _MARKUP.search(source, position):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag not in _OPAQUE_MARKUP:
                self._start(tag, attributes)
            elif tag not in unclosed_tags and not _SELF_CLOSING.search(attributes):
                if end_tag := _find_end_tag(source, tag, position):
                    if tag == "title" and not self.title:
                        self.title = " ".join(
                            html.unescape(source[position : end_tag.start()]).split()
                        )
                    position = end_tag.end()
                elif tag in _RAW_TEXT_TAGS:
                    position = len(source)
                else:
                    unclosed_tags.add(tag)
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, escaped_text: str) -> None:
        if escaped_text and not self._hiding:
            text = html.unescape(escaped_text)
            self._parts.append(text)
            if self._in_link:
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text and not self.elements[self._open[-1]].hidden:
                self.blocks.append(
                    Block(text, self._open[-1], min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._open_block(tag, *_parse_names_and_visibility(attributes))
        elif tag == "hr":
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _VOID_TAGS and not _SELF_CLOSING.search(attributes):
            self._open_inline(tag, *_parse_names_and_visibility(attributes))

    def _open_block(self, tag: str, names: str, hidden: bool) -> None:
        self._end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(self.elements[self._open[-1]].tag, ()):
            self._close_innermost()
        parent = self._open[-1]
        self.elements.append(
            Element(
                tag,
                parent,
                len(self._open),
                names,
                hidden or self.elements[parent].hidden,
            )
        )
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1

    def _open_inline(self, tag: str, names: str, hidden: bool) -> None:
        """One that stands between blocks and is named like a frame, as ``<cookie-banner>`` is, counts as a block."""
        names = f"{tag} {names}" if "-" in tag else names
        if self._hiding:
            self._hiding += [tag] * (tag == self._hiding[0])
        elif hidden or has_advert_name(names):
            self._hiding, self._hiding_in = [tag], self._open[-1]
        elif self._open_tags[tag] or (
            has_boilerplate_name(names) and self._is_between_blocks()
        ):
            self._open_block(tag, names, hidden)

    def _is_between_blocks(self) -> bool:
        parent_tag = self.elements[self._open[-1]].tag
        return (
            parent_tag in CONTAINER_TAGS or parent_tag in ("body", "html")
        ) and not any(map(str.strip, self._parts))

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._hiding and tag == self._hiding[0]:
            self._hiding.pop()
        elif self._open_tags[tag]:
            self._end_block()
            while self._close_innermost() != tag:
                pass

    def _close_innermost(self) -> str:
        index = self._open.pop()
        if index == self._hiding_in:
            self._hiding = []
        tag = self.elements[index].tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def spans(self) -> list[range]:
        """Return the range of block indices contained in each element."""
        starts = [len(self.blocks)] * len(self.elements)
        stops = [0] * len(self.elements)
        for index, block in enumerate(self.blocks):
            starts[block.element], stops[block.element] = (
                min(starts[block.element], index),
                index + 1,
            )
        for index in range(len(self.elements) - 1, 0, -1):
            parent = self.elements[index].parent
            starts[parent], stops[parent] = min(starts[parent], starts[index]), max(
                stops[parent], stops[index]
            )
        return [range(min(start, stop), stop) for start, stop in zip(starts, stops)]

    def distance(self, left: int, right: int, limit: int) -> int:
        """Return the tree distance between two elements, capped at ``limit``."""
        steps = 0
        while left != right and steps < limit:
            if self.elements[left].depth < self.elements[right].depth:
                left, right = right, left
            left = self.elements[left].parent
            steps = steps + 1
        return steps
