"""A lenient HTML parser that builds an element tree and a list of text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Unterminated markup matches to the end of the input, so no part of a page is scanned twice.
MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    |!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Element:
    """An HTML element. ``holder`` is its nearest block-level ancestor, or None if it is a block."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    holder: "Element | None" = None
    in_link: bool = False


@dataclass
class TextBlock:
    """A run of text uninterrupted by block elements, stored as ``(element, text)`` parts."""

    holder: Element
    parts: list[tuple[Element, str]] = field(default_factory=list)


class Page:
    """A parsed page: ``elements`` (parents before children) and ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("html", {}, None)]
        self.blocks: list[TextBlock] = []
        self._open = self.elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._in_block = self._after_break = False

        position = 0
        while match := MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            is_end_tag, tag, raw_attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start(tag, raw_attributes)
            elif not raw_attributes.endswith("/"):
                position = RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if not text or (text.isspace() and not self._in_block):
            return
        element = self._open[-1]
        if not self._in_block:
            self.blocks.append(TextBlock(element.holder or element))
        self.blocks[-1].parts.append((element, decode_references(text)))
        self._in_block = True
        self._after_break &= text.isspace()

    def _start(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._in_block = False
            while (
                block_tag := self._holder_tag()
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(block_tag)
        elif tag == "br":
            # A single <br> counts as whitespace; two in a row end the block.
            self._add_text(" ")
            self._in_block &= not self._after_break
            self._after_break = True
        elif tag == "a":
            self._end("a")
        if (
            tag in VOID_TAGS
            or tag == "head"
            or (tag in ("svg", "math") and raw_attributes.endswith("/"))
        ):
            return

        parent = self._open[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        block_ancestor = None if is_block else parent.holder or parent
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self.elements.append(Element(tag, attributes, parent, block_ancestor, in_link))
        self._open.append(self.elements[-1])
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._in_block &= tag not in BLOCK_TAGS
        while self._open_tags[tag]:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            self._in_block &= closed.holder is not None
            if closed.tag == tag:
                break

    def _holder_tag(self) -> str:
        return (self._open[-1].holder or self._open[-1]).tag


def decode_references(text: str) -> str:
    """Decode HTML character references. Numeric references too long to parse become U+FFFD."""
    try:
        return unescape(text)
    except ValueError:
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))
