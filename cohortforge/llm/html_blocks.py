"""Split an HTML page into leaf blocks of visible text, each with tag-path features describing its ancestors."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag categories: void elements, elements whose content is not visible text, and inline elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas audio video select textarea datalist".split()
)
INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span
    strike strong sub sup time tt u var
    """.split())
# Maximum number of open elements searched to match an inline end tag. Avoids quadratic time with many unclosed tags.
MAX_INLINE_MATCH_DEPTH = 32
# Open elements that a start tag implicitly closes, in addition to <p>, which any block-level tag closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = (*_IMPLIED_END_TAGS["td"], "tr")

# Tag-path features. Structural features come from the tag name; roles also from keywords in a class, id or ARIA role.
STRUCTURE_TAGS = {
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tr td th caption",
    "display": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
}
ROLE_KEYWORDS = {
    "content": "content article entry post story main body text",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    "header": "header masthead topbar",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side widget complementary related recommended share sharing social tags",
    "notice": "dialog notice cookie cookies consent gdpr banner alert popup modal disclaimer",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "form": "form button label fieldset search login signup subscribe newsletter",
    "comments": "comment comments reply replies respond responses discussion",
}
PATH_FEATURES = (*STRUCTURE_TAGS, *ROLE_KEYWORDS)
PATH_FEATURE_BITS = {name: 1 << index for index, name in enumerate(PATH_FEATURES)}
BOILERPLATE_MASK = sum(
    PATH_FEATURE_BITS[role] for role in ROLE_KEYWORDS if role != "content"
)

_ROLE_BIT_BY_WORD = {
    word: PATH_FEATURE_BITS[role]
    for role, words in ROLE_KEYWORDS.items()
    for word in words.split()
}
_BITS_BY_TAG = {
    word: bit for word, bit in _ROLE_BIT_BY_WORD.items() if bit & BOILERPLATE_MASK
}
_BITS_BY_TAG |= {
    tag: PATH_FEATURE_BITS[name]
    for name, tags in STRUCTURE_TAGS.items()
    for tag in tags.split()
}
_TEXT_LEVEL_MASK = sum(
    PATH_FEATURE_BITS[name]
    for name in ("paragraph", "headline", "heading", "list", "table", "display")
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names such as "has-sidebar" or "tag-social" describe an element's state or metadata, not its role.
_STATE_NAMES = re.compile(r"(?<![^\s_-])(?:has|with|no|tag|category)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element. ``marks`` is its own feature bitmask; ``path`` adds its ancestors' and ``holds`` its descendants'.

    ``prose`` counts the non-link characters in its subtree, and ``container`` is its enclosing page section.
    Its subtree spans the preorder indices from ``number`` to ``last``, inclusive.
    """

    tag: str
    parent: Element | None
    marks: int = 0
    unseen: bool = False
    linked: bool = False
    path: int = 0
    prose: int = 0
    holds: int = 0
    container: Element | None = None
    number: int = 0
    last: int = 0

    def contains(self, other: Element) -> bool:
        return self.number <= other.number <= self.last


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    link_share: float


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", None)]
        self.blocks = []
        self._stack = list(self.elements)
        self._open = Counter()
        # Stack indices of the open non-inline elements.
        self._frames = [0]
        self._parts = []
        self._link_chars = 0
        self._owner = None
        self._low_water = 0

    def end_block(self) -> None:
        if self._parts:
            raw = "".join(self._parts)
            self.blocks.append(
                Block(" ".join(raw.split()), self._owner, self._link_chars / len(raw))
            )
        self._parts, self._link_chars = [], 0

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if self._frames[-1] == len(self._stack):
                self._frames.pop()
                if not element.unseen:
                    self.end_block()
            if element.tag == tag:
                self._low_water = min(self._low_water, len(self._stack))
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag not in INLINE_TAGS and tag not in SKIPPED_TAGS:
            while (enclosing := self._stack[self._frames[-1]].tag) in (
                "p",
                "head",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_through(enclosing)

        parent = self._stack[-1]
        element = Element(
            tag,
            parent,
            _BITS_BY_TAG.get(tag, 0),
            parent.unseen or tag in SKIPPED_TAGS,
            parent.linked,
        )
        for name, value in () if tag in ("html", "body") else attrs:
            element.linked |= name == "href"
            element.unseen |= (
                name == "hidden"
                or name == "style"
                and bool(_HIDING_STYLE.search(value or ""))
            )
            if value and name in ("class", "id", "role"):
                for word in _NAME_WORDS.findall(_STATE_NAMES.sub("", value)):
                    element.marks |= _ROLE_BIT_BY_WORD.get(word.lower(), 0)
        if tag not in INLINE_TAGS:
            self._frames.append(len(self._stack))
            if not element.unseen:
                self.end_block()
        self.elements.append(element)
        self._stack.append(element)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            # An unmatched inline end tag must not close the enclosing block.
            candidates = self._stack[
                max(self._frames[-1], len(self._stack) - MAX_INLINE_MATCH_DEPTH) :
            ]
            if any(element.tag == tag for element in candidates):
                self._close_through(tag)
        elif self._open[tag]:
            self._close_through(tag)
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        """Append visible text to the current block, which belongs to the innermost element containing all its text."""
        element = self._stack[-1]
        if element.unseen or not data or (data.isspace() and not self._parts):
            return
        if not data.isspace():
            if not self._parts:
                self._low_water = len(self._stack)
            self._owner = self._stack[self._low_water - 1]
        self._parts.append(data)
        self._link_chars += len(data) * element.linked

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The standard library parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)


def _compute_tag_paths(elements: list[Element], blocks: list[Block]) -> None:
    """Populate each element's subtree statistics, tag path and container in place.

    A non-header element containing most of the non-link text and either ``main`` or a headline and a paragraph is
    treated as a page wrapper, so its own boilerplate roles are ignored.
    """
    for block in blocks:
        block.element.prose += round(len(block.text) * (1 - block.link_share))
    for index, element in enumerate(elements):
        element.number = element.last = index
    for element in reversed(elements[1:]):
        element.parent.last = max(element.parent.last, element.last)
        element.holds |= element.marks
        element.parent.prose += element.prose
        element.parent.holds |= element.holds

    root = elements[0]
    root.container = root
    for element in elements[1:]:
        has_content = (
            element.holds & PATH_FEATURE_BITS["main"]
            or element.holds & PATH_FEATURE_BITS["headline"]
            and element.holds & PATH_FEATURE_BITS["paragraph"]
        )
        is_wrapper = (
            has_content and element.tag != "header" and 2 * element.prose > root.prose
        )
        element.path = element.parent.path | (
            element.marks & ~BOILERPLATE_MASK if is_wrapper else element.marks
        )
        is_text_level = element.tag in INLINE_TAGS or element.marks & _TEXT_LEVEL_MASK
        element.container = element.parent.container if is_text_level else element


def split_blocks(html: str) -> list[Block]:
    """Return the page's non-empty blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    _compute_tag_paths(parser.elements, parser.blocks)
    return parser.blocks
