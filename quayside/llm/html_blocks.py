"""Parse an HTML page into an element tree and a list of visible text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain code, UI controls or fallback content.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to (siblings, containers). The tag implicitly closes an open sibling,
# unless one of the containers was opened after that sibling.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` holds the lowercase tokens of its class, id, role and itemprop attributes.

    ``opaque`` is set for ``NON_CONTENT_TAGS`` elements and their descendants. ``unread`` is set for
    opaque or hidden elements, whose text is excluded from blocks.
    """

    tag: str
    parent: Element | None = None
    style_class: str = ""
    names: frozenset[str] = frozenset()
    opaque: bool = False
    unread: bool = False
    linked: bool = False


@dataclass
class Block:
    """A run of text between block-level tags.

    ``element`` is the enclosing block element, and ``holder`` is the innermost element containing all the text.
    """

    element: Element
    holder: Element
    text: str
    link_share: float


class Page(NamedTuple):
    """A parsed page, with parent elements listed before their children and blocks in document order.

    All text has whitespace collapsed and character references decoded.
    """

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return Page(" ".join(parser.title.split()), parser.elements, parser.blocks)


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title = ""
        self.elements = [Element("html")]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._block_depths = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._holder: Element | None = None
        self._chars = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].opaque:
            self.end_block()
            self._close(self._innermost("p"))
            siblings, containers = IMPLIED_END_TAGS.get(tag, ((), ()))
            if siblings and self._innermost(*siblings) > self._innermost(*containers):
                self._close(self._innermost(*siblings))
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost(tag)
        if tag in BLOCK_TAGS:
            if not self._open[depth - 1].opaque:
                self.end_block()
            self._close(depth)
        elif tag == "br":
            self.handle_data(" ")
        elif depth > self._block_depths[-1] or tag in NON_CONTENT_TAGS:
            self._close(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title" and not self.title:
            self.title = data
        if element.unread:
            return
        self._parts.append(data)
        if num_chars := len(data.strip()):
            self._holder = (
                element
                if self._holder in (None, element)
                else self._open[self._block_depths[-1]]
            )
            self._chars += num_chars
            self._link_chars += num_chars * element.linked

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do, since the base class can raise on them."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._chars:
            element = self._open[self._block_depths[-1]]
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(element, self._holder, text, self._link_chars / self._chars)
            )
        self._parts, self._holder, self._chars, self._link_chars = [], None, 0, 0

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        is_non_content = parent.opaque or tag in NON_CONTENT_TAGS
        element = Element(
            tag,
            parent,
            opaque=is_non_content,
            unread=is_non_content or parent.unread,
            linked=parent.linked,
        )
        if attributes and tag not in ("html", "body"):
            attribute_text = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
            element.names = frozenset(
                map(str.lower, NAME_PART_PATTERN.findall(attribute_text))
            )
            element.style_class = attributes.get("class") or ""
            element.unread |= "hidden" in attributes or bool(
                HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
            element.linked |= tag == "a" and "href" in attributes
        self._depths[tag].append(len(self._open))
        if tag in BLOCK_TAGS:
            self._block_depths.append(len(self._open))
        self._open.append(element)
        self.elements.append(element)

    def _innermost(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            if self._depths[self._open.pop().tag].pop() == self._block_depths[-1]:
                self._block_depths.pop()
