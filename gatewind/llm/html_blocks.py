"""Parse possibly malformed HTML into an element tree and text blocks.

Time and memory are linear in the page size. The parser is iterative, so there is no limit on nesting depth.
"""

import html
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

# Block-level elements (start a new text block), void elements (have no content) and inline formatting elements.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset("a b big code em font i s small span strong tt u".split())

# End tag patterns for raw text elements, whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in (
        "iframe",
        "noembed",
        "noframes",
        "noscript",
        "script",
        "style",
        "textarea",
        "title",
    )
}

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Start tag -> (tags it implicitly closes, scope boundary tags). An element stays open if a boundary is open inside it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("menu", "ol", "ul")),
    **dict.fromkeys(["dd", "dt"], (("dd", "dt"), ("dl",))),
    **dict.fromkeys(["td", "th"], (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Python rejects integer strings with thousands of digits. Like any out-of-range reference, these decode to U+FFFD.
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(slots=True)
class Element:
    """An HTML element and the index of its parent. Elements are indexed in document order, with the root at 0."""

    tag: str
    parent: int
    attributes: dict[str, str]


@dataclass(slots=True)
class TextNode:
    """Decoded text with the indices of its enclosing element and its block."""

    content: str
    element: int
    block: int
    is_link: bool


@dataclass
class Page:
    """Elements and text nodes in document order. ``blocks`` maps each text block to its innermost block element."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", 0, {})])
    texts: list[TextNode] = field(default_factory=list)
    blocks: list[int] = field(default_factory=lambda: [0])

    def summed(self, values: Iterable[tuple[int, int]]) -> list[int]:
        """Return the subtree sum for each element, given (element index, value) pairs."""
        sums = [0] * len(self.elements)
        for index, value in values:
            sums[index] += value
        for index in range(len(sums) - 1, 0, -1):
            sums[self.elements[index].parent] += sums[index]
        return sums


def parse_html(markup: str) -> Page:
    """Parse HTML roughly as a browser would, inferring missing end tags and ignoring unmatched ones."""
    builder, pos = _PageBuilder(), 0
    while match := _MARKUP.search(markup, pos):
        builder.add_text(markup[pos : match.start()])
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if match["end"] and tag != "br":
            builder.end(tag)
        elif tag not in _RAW_TEXT_ENDS:
            builder.start(tag, match["attributes"])
        elif not match["attributes"].endswith("/"):
            raw_end = _RAW_TEXT_ENDS[tag].search(markup, pos)
            pos = raw_end.start() if raw_end else len(markup)
    builder.add_text(markup[pos:])
    return builder.page


class _PageBuilder:
    """Build a page incrementally, tracking open elements both in a stack of (element, block element) and by tag."""

    def __init__(self) -> None:
        self.page = Page()
        self._stack = [(0, 0)]
        self._line_breaks = 0
        self._open: dict[str, list[int]] = {}

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            sanitized = _LONG_CHAR_REFERENCE.sub(
                lambda match: f"&#0{match[1].lstrip('0')[:8]}", raw_text
            )
            page = self.page
            is_link = bool(self._open.get("a"))
            page.texts.append(
                TextNode(
                    html.unescape(sanitized),
                    self._stack[-1][0],
                    len(page.blocks) - 1,
                    is_link,
                )
            )
            self._line_breaks *= raw_text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._break_line()
        if tag in _IMPLIED_END_TAGS:
            close_index, boundary_index = (
                max(map(self._innermost, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_index > boundary_index:
                self.end(self.page.elements[close_index].tag)
        if tag in _BLOCK_TAGS and self._innermost("p"):
            self.end("p")
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._push(
                tag,
                {
                    name.lower(): "".join(value)
                    for name, *value in _ATTRIBUTE.findall(attributes)
                },
            )
        if tag in _BLOCK_TAGS:
            self._break_block()

    def end(self, tag: str) -> None:
        index = (
            max(map(self._innermost, HEADINGS))
            if tag in HEADINGS
            else self._innermost(tag)
        )
        if tag == "a" and not index:
            index = self._innermost("anchor")
        # A misnested formatting end tag must not close a block that was opened after its start tag.
        if tag in _FORMATTING_TAGS and index and self._stack[-1][1] > index:
            self._open[self.page.elements[index].tag].pop()
            return
        block_element = self._stack[-1][1]
        while index and self._stack[-1][0] >= index:
            closed_index = self._stack.pop()[0]
            if (
                open_indices := self._open[self.page.elements[closed_index].tag]
            ) and open_indices[-1] == closed_index:
                open_indices.pop()
        if tag == "p" or self._stack[-1][1] != block_element:
            self._break_block()

    def _innermost(self, tag: str) -> int:
        return indices[-1] if (indices := self._open.get(tag)) else 0

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        tag = "anchor" if tag == "a" and "href" not in attributes else tag
        index = len(self.page.elements)
        parent, block_element = self._stack[-1]
        self.page.elements.append(Element(tag, parent, attributes))
        self._stack.append((index, index if tag in _BLOCK_TAGS else block_element))
        self._open.setdefault(tag, []).append(index)

    def _break_line(self) -> None:
        """Treat one line break as whitespace and two in a row as a paragraph break, as used by older pages."""
        self.add_text(" ")
        self._line_breaks += 1
        if self._line_breaks == 2:
            self._break_block()

    def _break_block(self) -> None:
        self.page.blocks.append(self._stack[-1][1])
