"""Parse HTML into leaf blocks: runs of visible text between block tags, with their ancestors."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from strongroom.llm.html.parts import parts_named

# Labels training elements as "main" or "other". Inherited by descendants; never used as a feature.
LABEL_ATTRIBUTE = "data-block-label"

# Block-level elements, the subset allowed inside a paragraph, and elements whose content is never
# rendered as page text.
_BLOCK_TAGS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt"
    " fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li"
    " main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTROL_TAGS = {"button", "label"}
_IGNORED_TAGS = set(
    "audio canvas datalist iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Elements that contain running text, and void elements, which have no end tag.
_TEXT_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block element.

    ``names`` holds its tag, classes, id, role and itemprop; ``tags`` holds its own tag and those of
    its ancestors.
    """

    tag: str
    names: str = ""
    parent: "Element | None" = None
    tags: frozenset[str] = frozenset()
    label: str | None = None
    is_hidden: bool = False
    # Index range of the blocks inside this element; ``end`` is exclusive.
    start: int = 0
    end: int = 0


class Block(NamedTuple):
    """A run of text with its enclosing element and link density."""

    text: str
    element: Element
    link_share: float


class Page(NamedTuple):
    """A parsed page: its blocks and its elements in document order, starting with the root."""

    blocks: list[Block]
    elements: list[Element]


def _join_element_names(tag: str, attributes: dict[str, str | None]) -> str:
    return " ".join([tag, *filter(None, map(attributes.get, _NAMING_ATTRIBUTES))])


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._element = Element("")
        self._page = Page([], [self._element])
        self._unseen: list[str] = []
        self._times_unseen: Counter[str] = Counter()
        self._text: list[str] = []
        self._in_link = False
        self._linked = 0
        self._after_break = False

    def finish(self) -> Page:
        self._end_block()
        while self._element:
            self._leave()
        return self._page

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                link_density = min(self._linked / len(text), 1)
                self._page.blocks.append(Block(text, self._element, link_density))
            self._text, self._linked = [], 0

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._element
        self._element = Element(
            tag,
            _join_element_names(tag, attributes),
            parent,
            parent.tags | {tag, "a" if self._in_link else tag},
            attributes.get(LABEL_ATTRIBUTE, parent.label),
            # Treat a hidden body as visible, since a script reveals it after the page loads.
            parent.is_hidden or (tag != "body" and _is_hidden(attributes)),
            len(self._page.blocks),
        )
        self._page.elements.append(self._element)

    def _leave(self) -> str:
        closed, self._element = self._element, self._element.parent
        closed.end = len(self._page.blocks)
        self._in_link &= "a" in closed.tags
        return closed.tag

    def _is_boxed(self, tag: str, attributes: dict[str, str | None]) -> bool:
        """Whether an inline or custom element stands between blocks, named for a part of a page."""
        in_text = self._element.tag in _TEXT_TAGS or "pre" in self._element.tags
        if in_text or not (tag in ("ins", "span") or "-" in tag):
            return False
        is_page_part = bool(
            parts_named(_join_element_names(tag, attributes)) - {"story"}
        )
        return is_page_part and not any(map(str.strip, reversed(self._text)))

    def _end_unseen(self, tag: str | None) -> None:
        """Close ignored elements up to and including the innermost ``tag``, or all if it is None."""
        while self._unseen:
            self._times_unseen[closed_tag := self._unseen.pop()] -= 1
            if closed_tag == tag:
                break

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes = dict(attrs)
        is_inline = tag not in _BLOCK_TAGS and tag != "html"
        if (
            self._unseen
            or tag in _IGNORED_TAGS
            or (is_inline and _is_hidden(attributes))
        ):
            if tag not in _VOID_TAGS:
                self._unseen.append(tag)
                self._times_unseen[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._text.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if self._element.tag == "p" and tag not in _CONTROL_TAGS:
                self._leave()
            while self._element.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._leave()
            if tag != "hr":
                self._enter(tag, attributes)
        elif tag in self._element.tags or self._is_boxed(tag, attributes):
            self._end_block()
            self._enter(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen and self._times_unseen[tag]:
            self._end_unseen(tag)
        elif tag == "a":
            self._in_link = False
        elif tag in self._element.tags:
            # Closing an element also closes any unclosed descendants.
            self._end_unseen(None)
            self._end_block()
            while self._leave() != tag:
                pass
        elif tag in _BLOCK_TAGS and not self._unseen:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._unseen and not self._element.is_hidden:
            self._text.append(data)
            self._linked += len(data.strip()) if self._in_link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)


def read_page(html: str) -> Page:
    """Split a page into blocks, decoding character references and collapsing whitespace.

    A single ``<br>`` becomes a space, and two in a row end the block.
    """
    parser = _PageParser()
    # Avoid Python's digit limit for int conversion; such references are invalid characters anyway.
    html = re.sub(r"&#\d{4000,}", "&#0", html)
    # The appended tag flushes trailing text and terminates a truncated tag.
    parser.feed(f"{html}<br>")
    return parser.finish()
