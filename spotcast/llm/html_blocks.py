"""Parse an HTML page into blocks of visible text, each annotated with metadata from its markup."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = set(
    "blockquote caption dd dl dt li ol p pre table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav search".split())
_CONTAINER_TAGS = set(
    "address article body center details div fieldset figcaption figure hgroup hr html legend main "
    "section summary".split()
)
_BLOCK_TAGS = _HEADING_TAGS | _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Elements with optional end tags. Maps each start tag to the open siblings it implicitly closes
# and the parent tags that bound the search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "discussion footer header masthead menu menubar modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Modifiers indicating that a class describes the page instead, e.g. "has-sidebar" or "tag-social".
_MODIFIER_KEYWORDS = set("category has layout no tag with without".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Scope(IntEnum):
    """How strongly a block's enclosing markup indicates main content."""

    PAGE, MAIN, ARTICLE = range(3)


class Block(NamedTuple):
    """A span of text between block-level tags. Blocks in equivalent containers share a ``slot``."""

    text: str
    tag: str
    slot: int
    scope: Scope
    furniture: bool
    mostly_links: bool

    @property
    def n_words(self) -> int:
        """The number of words."""
        return self.text.count(" ") + 1


def parse_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    slot: int = 0
    scope: Scope = Scope.PAGE
    furniture: frozenset[str] = frozenset()
    hidden: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._path, self._open = [_Element()], Counter()
        self._slots: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if not self._path[-1].hidden or self._path[-1].tag == "p":
                self._close("p")
            self._close_sibling(tag)
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _VOID_TAGS:
            self._path.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._path[-1].hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open["a"] else 0

    def parse_html_declaration(self, i: int) -> int:
        """Parse an unknown ``<![...`` as a comment, as browsers do; the base class may raise."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def close(self) -> None:
        super().close()
        while self._path[-1].hidden:
            self._path.pop()
        self._end_block()

    def _element(self, tag: str, attrs: dict[str, str]) -> _Element:
        parent = self._path[-1]
        role = attrs.get("role", "")
        boilerplate = parent.furniture
        scope = parent.scope
        if attrs and tag not in ("html", "body"):
            # Heading ids are generated from the heading text and say nothing about its purpose.
            element_id = "" if tag in _HEADING_TAGS else attrs.get("id", "")
            boilerplate |= _find_boilerplate_keywords(
                f"{attrs.get('class', '')} {element_id} {role}"
            )
        hidden = (
            parent.hidden or tag in _NON_TEXT_TAGS or bool(attrs) and _is_hidden(attrs)
        )
        if tag not in _BLOCK_TAGS:
            hidden = (
                hidden or boilerplate != parent.furniture and not self._open["code"]
            )
            return _Element(
                tag, parent.block_tag, parent.slot, scope, parent.furniture, hidden
            )

        if tag in _BOILERPLATE_TAGS:
            boilerplate |= {tag}
        elif "main" in (tag, role):
            boilerplate = frozenset()
            scope = max(scope, Scope.MAIN)
        elif "article" in (tag, role) or attrs.get("itemprop") == "articleBody":
            # Some frameworks wrap the whole page in a form.
            boilerplate = boilerplate - {"form"}
            scope = Scope.ARTICLE
        slot = parent.slot
        css_class = attrs.get("class", "")
        if tag not in _HEADING_TAGS and (css_class or tag not in _PROSE_TAGS):
            slot_key = (
                slot,
                tag,
                css_class or attrs.get("id", "").rstrip("0123456789"),
            )
            slot = self._slots.setdefault(slot_key, len(self._slots) + 1)
        return _Element(tag, tag, slot, scope, boilerplate, hidden)

    def _close_sibling(self, tag: str) -> None:
        siblings, parents = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open[sibling] for sibling in siblings):
            nearest = next(
                e.tag for e in reversed(self._path) if e.tag in siblings | parents
            )
            if nearest in siblings:
                self._close(nearest)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if self._path[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._path.pop().tag
            self._open[closed_tag] -= 1

    def _end_block(self) -> None:
        element = self._path[-1]
        if element.hidden or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            is_headline = element.block_tag == "h1" and element.scope > Scope.PAGE
            boilerplate = (
                element.furniture - {"header"} if is_headline else element.furniture
            )
            mostly_links = 2 * self._link_chars > len(text)
            self.blocks.append(
                Block(
                    text,
                    element.block_tag,
                    element.slot,
                    element.scope,
                    bool(boilerplate),
                    mostly_links,
                )
            )
        self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=4096)
def _find_boilerplate_keywords(names: str) -> frozenset[str]:
    keywords: set[str] = set()
    for name in names.split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if not words & _MODIFIER_KEYWORDS:
            keywords |= words & _BOILERPLATE_KEYWORDS
    return frozenset(keywords)


def _is_hidden(attrs: dict[str, str]) -> bool:
    style_match = _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    return "hidden" in attrs or attrs.get("aria-hidden") == "true" or bool(style_match)
