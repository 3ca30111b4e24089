"""Parse an HTML page into a sequence of leaf blocks: the text runs between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import chain

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, followed by elements whose content is not rendered as body text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_EMPTY_TAGS = frozenset(
    "area base col embed head html img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes (HTML's optional end tags).
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python raises on integers with thousands of digits; HTML decodes such character references as the
# replacement character.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{1000,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, or an inline element that wraps all the text of a block.

    ``names`` holds its classes, id and role, each split into words. An anchor has only an id.
    """

    tag: str
    names: tuple[tuple[str, ...], ...] = ()
    is_anchor: bool = False
    parent: Element | None = None
    depth: int = field(init=False)
    words: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        self.depth = self.parent.depth + 1 if self.parent else 0
        self.words = tuple(chain.from_iterable(self.names))


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text and the number of its characters that are inside links."""

    text: str
    link_chars: int
    element: Element


@dataclass
class Page:
    """A page's blocks and elements in document order. The first element represents the body."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=lambda: [Element("body")])


def _element(
    tag: str, attributes: list[tuple[str, str | None]], parent: Element
) -> Element:
    names, source_attrs = [], set()
    for attribute, value in attributes:
        if attribute in _NAMING_ATTRIBUTES and value:
            names += (
                tuple(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
                for name in value.split()
            )
            source_attrs.add(attribute)
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            names.append(("hidden",))
            source_attrs.add(attribute)
    return Element(tag, tuple(names), source_attrs == {"id"}, parent)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self._element = self.page.elements[0]
        self._open: Counter[str] = Counter()
        self._unread: list[str] = []
        self._open_unread: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0
        # Track the outermost open named inline element, the nesting depth of its tag, and the
        # inline elements wrapping the current block's text (None for unwrapped text).
        self._inline: Element | None = None
        self._inline_depth = 0
        self._holders: dict[Element | None, None] = {}

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _SKIPPED_TAGS or self._unread and tag in _BLOCK_TAGS:
            self._unread.append(tag)
            self._open_unread[tag] += 1
        elif tag == "body":
            self._leave_unread()
        elif self._unread:
            return
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                (open_tag := self._element.tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            element = _element(tag, attrs, self._element)
            if self._inline and self._inline.parent is self._element:
                element = Element(
                    tag, element.names + self._inline.names, parent=self._element
                )
            self._element = element
            self.page.elements.append(self._element)
            self._open[tag] += 1
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in _EMPTY_TAGS:
            self._open_inline(tag, attrs)

    def _open_inline(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        if self._inline:
            self._inline_depth += tag == self._inline.tag
        elif attrs and (inline := _element(tag, attrs, self._element)).names:
            self._inline, self._inline_depth = inline, 1

    def handle_endtag(self, tag: str) -> None:
        if self._inline and tag == self._inline.tag and not self._unread:
            self._inline_depth -= 1
            self._inline = self._inline if self._inline_depth else None
        if tag == "a":
            self._in_link = False
        elif self._open_unread.get(tag):
            self._leave_unread(tag)
        elif self._open.get(tag):
            # An unclosed button or image is closed along with its enclosing block.
            self._leave_unread()
            self._end_block()
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            if visible_chars := len(data.strip()):
                self._link_chars += self._in_link and visible_chars
                self._holders[self._inline] = None
        elif self._unread == ["title"]:
            self.page.title = self.page.title or " ".join(data.split())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class would raise."""
        return self.parse_bogus_comment(i)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused and takes a fifth of the parsing time."""
        return j

    def close(self) -> None:
        # Drop an incomplete tag or comment at the end of a truncated page; it is not text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _leave_unread(self, tag: str | None = None) -> None:
        """Close skipped elements through the innermost ``tag``, or all of them if none matches."""
        while self._unread:
            closed_tag = self._unread.pop()
            self._open_unread[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _leave(self) -> str:
        closed, self._element = self._element, self._element.parent
        self._open[closed.tag] -= 1
        self._in_link = False
        if self._inline and self._inline.parent is closed:
            self._inline = None
        return closed.tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self.page.blocks.append(Block(text, link_chars, self._holder()))
            self._pieces, self._link_chars, self._holders = [], 0, {}

    def _holder(self) -> Element:
        """Return the block's element, or a new child if named inline elements wrap all its text."""
        if None in self._holders:
            return self._element
        names = tuple(name for inline in self._holders for name in inline.names)
        is_text_tag = self._element.tag in HEADING_TAGS or self._element.tag in (
            "li",
            "p",
        )
        tag = self._element.tag if is_text_tag else "span"
        self.page.elements.append(Element(tag, names, parent=self._element))
        return self.page.elements[-1]


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML into text blocks, decoding character references."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.page
