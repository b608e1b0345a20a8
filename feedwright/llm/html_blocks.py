"""Split an HTML page into text blocks, each annotated with its position in the page layout."""

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# Block zones inferred from the markup. FURNITURE is boilerplate. PLAIN and above may be main content, with
# higher values meaning higher confidence. HEADLINE is an h1 outside any marked article.
FURNITURE, FORM, PLAIN, HEADLINE, MAIN, ARTICLE = range(6)

# HTML tag names, grouped by how they affect text extraction.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption address".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """html head body div section article main header footer nav aside menu form fieldset legend dialog details
    summary hgroup center table caption thead tbody tfoot tr td th hr search""".split()
)
_VOID_AND_ROOT_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav footer aside menu dialog search button select svg template object audio video".split()
)
_NON_CONTENT_TAGS = (
    "script style title textarea noscript iframe noembed noframes".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role attribute that commonly mark boilerplate.
_BOILERPLATE_LABELS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar""".split()
)
# Labels such as has-sidebar and tag-cookies describe an element's contents or topic, so they do not mark boilerplate.
_MODIFIER_WORDS = frozenset("has with without no tag category".split())

_MARKUP_PATTERN = re.compile(
    rf"<!--(?:-?>|.*?(?:-->|\Z))|<({'|'.join(_NON_CONTENT_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LABEL_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_ENTITY_PATTERN = re.compile("&#[0-9]{100,};?")
_MENU_LINK_DENSITY = 0.6


class Block(NamedTuple):
    """A block of text with HTML entities decoded and whitespace collapsed.

    ``slot`` is a hash of the ancestor containers, with the low bit set for prose elements. ``depth`` is the number
    of ancestors shared with the previous block.
    """

    text: str
    slot: int
    zone: int
    depth: int


class _Element(NamedTuple):
    name: str
    slot: int
    zone: int
    muted: bool


def extract_blocks(page: str) -> list[Block]:
    """Return a page's non-empty blocks in order, skipping scripts, styles and comments. Accepts any string as HTML."""
    parser = _BlockParser()
    position = int(page.startswith("\ufeff"))
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, raw_attributes = match.groups()
        if tag and closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), raw_attributes)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Builds text blocks while tracking the stack of open elements and inferring omitted end tags."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element("", 0, PLAIN, False)]
        self._open = Counter()
        self._depth = 0
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        if self._stack[-1].muted:
            return
        text = (
            html.unescape(_OVERSIZED_ENTITY_PATTERN.sub("\ufffd", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._open.get("a"):
            self._link_chars += len(text.strip())

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag in _BLOCK_TAGS:
            self.close("p")
            while self._stack[-1].name in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._stack[-1].name)
        if tag not in _VOID_AND_ROOT_TAGS and (
            tag == "a" or not raw_attributes.endswith("/")
        ):
            self._stack.append(_build_element(tag, raw_attributes, self._stack[-1]))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Handle an end tag, also closing open descendants. An inline end tag never closes a block element."""
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
        closed_tag = None
        while (
            self._open.get(tag)
            and closed_tag != tag
            and (is_block or self._stack[-1].name not in _BLOCK_TAGS)
        ):
            closed_tag = self._stack.pop().name
            self._open[closed_tag] -= 1
        self._depth = min(self._depth, len(self._stack))

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            _, slot, zone, _ = self._stack[-1]
            is_menu = zone in (
                PLAIN,
                MAIN,
            ) and self._link_chars > _MENU_LINK_DENSITY * len(text)
            self.blocks.append(
                Block(text, slot, FURNITURE if is_menu else zone, self._depth)
            )
            self._depth = len(self._stack)
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as the end of a block."""
        if self._after_break:
            self.end_block()
        self._pieces.append(" ")
        self._after_break = True


def _build_element(tag: str, raw_attributes: str, parent: _Element) -> _Element:
    attributes = {
        groups[0].lower(): "".join(groups[1:])
        for groups in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    zone = _classify_zone(tag, attributes, parent.zone)
    if tag not in _BLOCK_TAGS:
        # Drop inline boilerplate, such as an icon or a button, without splitting the surrounding sentence.
        return _Element(
            tag,
            parent.slot,
            parent.zone,
            parent.muted or zone < min(parent.zone, PLAIN),
        )
    if tag in _PROSE_TAGS:
        return _Element(tag, parent.slot | 1, zone, parent.muted)
    label_words = _LABEL_WORD_PATTERN.findall(
        (attributes.get("class") or attributes.get("id", "")).partition(" ")[0]
    )
    return _Element(
        tag,
        zlib.crc32(f"{parent.slot}{tag}{label_words}".encode()) << 1,
        zone,
        parent.muted,
    )


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: int) -> int:
    role = attributes.get("role", tag)
    if "hidden" in attributes or (
        "style" in attributes and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    ):
        return FURNITURE
    if role == "main":
        return max(parent_zone, MAIN)
    if (
        parent_zone == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or (attributes and _has_boilerplate_label(tag, attributes))
    ):
        return FURNITURE
    if role == "article" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    if parent_zone < MAIN and "header" in (
        tag,
        attributes.get("id"),
        attributes.get("class"),
    ):
        return FURNITURE
    if tag == "form":
        return FORM
    return HEADLINE if tag == "h1" and parent_zone in (PLAIN, MAIN) else parent_zone


def _has_boilerplate_label(tag: str, attributes: dict[str, str]) -> bool:
    # Ignore the id of a heading or paragraph, since it is often generated from the element's text.
    attribute_names = (
        ("class", "role")
        if tag in _PROSE_TAGS - {"ul", "ol"}
        else ("class", "role", "id")
    )
    for label in " ".join(attributes.get(name, "") for name in attribute_names).split():
        words = {word.lower() for word in _LABEL_WORD_PATTERN.findall(label)}
        if words & _BOILERPLATE_LABELS and not words & _MODIFIER_WORDS:
            return True
    return False
