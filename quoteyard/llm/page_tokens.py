"""Tokenize a web page into words and tags, each with the features used to score it.

The HTML may be malformed. It is parsed once, in linear time and without recursion.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from quoteyard.functions.markup import ATTRIBUTE_RE, TOKEN_RE, unescape

# Page zones inferred from the markup. BESIDE is outside the main content; FURNITURE is boilerplate.
ARTICLE = "article"
BESIDE = "beside"
UNMARKED = "unmarked"
FURNITURE = "furniture"
# Element kinds. All except inline elements end a text block.
PARAGRAPH = "paragraph"
HEADING = "heading"
ITEM = "item"
CONTAINER = "container"
INLINE = "inline"

_TAGS_BY_KIND = {
    PARAGRAPH: "p blockquote pre figure figcaption hr",
    HEADING: "h1 h2 h3 h4 h5 h6 hgroup summary",
    ITEM: "ul ol li dl dt dd table caption thead tbody tfoot tr th td",
    CONTAINER: "html head body main article section div center details address"
    " header footer nav menu aside form fieldset dialog",
}
_KIND_BY_TAG = {
    name: kind for kind, names in _TAGS_BY_KIND.items() for name in names.split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_SECTION_TAGS = {"header", "footer", "nav", "menu", "aside"}
_BOILERPLATE_TAGS = _BOILERPLATE_SECTION_TAGS | set(
    "form button select label dialog noscript template iframe object svg canvas audio video".split()
)
_BOILERPLATE_KEYWORDS = set("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer contentinfo copyright
    sidebar aside complementary widget related recommended share sharing social
    notice alert cookie cookies consent gdpr popup modal newsletter subscribe signup login
    ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored
    comment comments commentlist reply replies disqus
    """.split())
# Modifier classes such as ``has-sidebar`` or ``tag-ads`` do not make an element boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8
# Maximum word counts for tiny, short and medium blocks.
LENGTH_CLASSES = (3, 12, 40)


class Feature(NamedTuple):
    """Features of a tag or word. For a word, ``kind`` and the ``length`` class describe its block."""

    is_word: bool
    zone: str
    kind: str
    linked: bool = False
    length: int = 0


class Token(NamedTuple):
    """A tag, or ``count`` consecutive words in the block at index ``block``."""

    feature: Feature
    count: int = 1
    block: int | None = None


class Page(NamedTuple):
    """A page's tokens and the text of each block, with boilerplate removed from the text."""

    tokens: list[Token]
    blocks: list[str]


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None
    block: _Element | None = None
    linked: bool = False
    is_furniture: bool = False
    ended: bool = False
    zone: str = UNMARKED
    # The fields below are aggregated over the element and its non-boilerplate descendants.
    has_headline: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0


def _has_boilerplate_attributes(attributes: str) -> bool:
    if not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return False
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    words = map(
        str.lower, _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    )
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    return bool(is_hidden) or not _BOILERPLATE_KEYWORDS.isdisjoint(words)


class _PageStructure:
    """A parsed page: its ``elements``, with parents before children, and its parse ``events``.

    An event is ``(element, text)`` for a text node or ``(element, None)`` for a start or end tag.
    """

    def __init__(self, html: str, use_names: bool):
        self.root = self._current = _Element("html", None)
        self.root.block = self.root
        self.elements: list[_Element] = []
        self.events: list[tuple[_Element, str | None]] = []
        self._open: defaultdict[str, list[_Element]] = defaultdict(list)
        self._use_names = use_names
        self._chars = 0
        for token in TOKEN_RE.finditer(f"<html>{html}"):
            tag = (token["tag"] or "").lower()
            if tag.startswith("/"):
                self._end(tag[1:])
            elif tag and tag not in ("html", "head", "body"):
                self._start(tag, token["attributes"])
            if token["text"]:
                self._write(unescape(token["text"]))
        self._settle_furniture()
        self._settle_zones()

    def _write(self, text: str) -> None:
        element = self._current
        n_chars = len(text.strip())
        element.chars += n_chars
        element.link_chars += n_chars * element.linked
        self._chars += n_chars
        self.events.append((element, text))

    def _start(self, name: str, attributes: str) -> None:
        if name in _KIND_BY_TAG:
            tags_to_close = _IMPLICITLY_CLOSED_BY.get(name, ())
            while (
                block := self._current.block
            ).name == "p" or block.name in tags_to_close:
                self._close(block)
        parent = self._current
        element = _Element(name, parent, parent.block, parent.linked or name == "a")
        element.links, element.has_headline = int(name == "a"), name == "h1"
        if name in _KIND_BY_TAG:
            element.block = element
        if self._use_names:
            element.is_furniture = (
                name in _BOILERPLATE_TAGS or _has_boilerplate_attributes(attributes)
            )
        self.elements.append(element)
        self.events.append((element, None))
        if name == "br":
            self._write(" ")
        elif not (name in _VOID_TAGS or name == "svg" and attributes.endswith("/")):
            self._open[name].append(element)
            self._current = element

    def _end(self, name: str) -> None:
        """Close the innermost open ``name`` element, unless it is inline and in an outer block."""
        open_elements = self._open[name]
        if open_elements and (
            name in _KIND_BY_TAG or open_elements[-1].block is self._current.block
        ):
            open_elements[-1].ended = True
            self._close(open_elements[-1])

    def _close(self, element: _Element) -> None:
        while self._current is not element.parent:
            self.events.append((self._open[self._current.name].pop(), None))
            self._current = self._current.parent

    def _settle_furniture(self) -> None:
        """Flag unlabelled menus as boilerplate by link density, and unflag main content wrappers."""
        for element in reversed(self.elements):
            parent = element.parent
            has_most_text = 2 * element.chars > self._chars
            if element.has_headline and has_most_text:
                element.is_furniture &= (
                    element.ended and element.name in _BOILERPLATE_SECTION_TAGS
                )
            elif element.links >= _MENU_LINKS and _KIND_BY_TAG.get(element.name) in (
                ITEM,
                CONTAINER,
            ):
                element.is_furniture |= (
                    element.link_chars >= _MENU_LINK_SHARE * element.chars
                )
            if element.has_headline and parent.name == "article":
                element.is_furniture = False
            if not element.is_furniture:
                parent.has_headline |= element.has_headline
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.links += element.links
        for element in self.elements:
            element.is_furniture |= element.parent.is_furniture

    def _landmark(self, name: str) -> _Element | None:
        """Return the ``name`` element that holds the main content, ignoring teasers and comments."""
        candidates = (
            element
            for element in self.elements
            if element.name == name and not element.is_furniture
            if element.has_headline or 3 * element.chars > self.root.chars
        )
        return max(candidates, key=lambda element: element.chars, default=None)

    def _settle_zones(self) -> None:
        landmark = self._use_names and (
            self._landmark("article") or self._landmark("main")
        )
        self.root.zone = BESIDE if landmark else UNMARKED
        for element in self.elements:
            zone = element.parent.zone
            # Per the HTML standard, a nested article is a comment on the outer article.
            if element.is_furniture or (element.name == "article" and zone == ARTICLE):
                zone = (
                    ARTICLE
                    if element.has_headline and not element.is_furniture
                    else FURNITURE
                )
            elif element is landmark:
                zone = ARTICLE if element.name == "article" else UNMARKED
            element.zone = zone


def _add_block_tokens(page: Page, events: list[tuple[_Element, str | None]]) -> None:
    """Append one text block to ``page``, with tokens for its words and tags."""
    texts = (text for element, text in events if text and element.zone != FURNITURE)
    words = "".join(texts).split()
    block_index = len(page.blocks)
    length_class = bisect_left(LENGTH_CLASSES, len(words))
    for element, text in events:
        if text is None:
            # Skip boilerplate tags so that embedded boilerplate does not split the main content.
            if element.zone != FURNITURE:
                kind = _KIND_BY_TAG.get(element.name, INLINE)
                page.tokens.append(Token(Feature(False, element.parent.zone, kind)))
        elif n_words := len(text.split()):
            kind = _KIND_BY_TAG[element.block.name]
            feature = Feature(True, element.zone, kind, element.linked, length_class)
            page.tokens.append(Token(feature, n_words, block_index))
    page.blocks.append(" ".join(words))


def read_page(html: str | None, use_names: bool = True) -> Page:
    """Parse a page into tokens and text blocks, dropping scripts, styles, comments and the title.

    Character references are decoded, and runs of whitespace in a block collapse to one space. If
    ``use_names`` is false, tags and attributes that label the article or boilerplate are ignored.
    """
    page, pending = Page([], []), []
    for event in _PageStructure(html or "", use_names).events:
        element, text = event
        if text is None and element.block is element and pending:
            _add_block_tokens(page, pending)
            pending = []
        pending.append(event)
    _add_block_tokens(page, pending)
    return page
