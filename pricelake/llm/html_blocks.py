"""Single-pass HTML parser that extracts visible text blocks and tolerates malformed markup."""

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Element categories, as defined by the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.I) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element.

    `names` holds the tokens of its class, id, role and itemprop attributes. `box` is the nearest
    enclosing block element, or the element itself if it is a block.
    """

    tag: str
    parent: "Element | None" = None
    box: "Element | None" = None
    names: frozenset[str] = frozenset()
    depth: int = 0
    hidden: bool = False
    linked: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, contained in `element` and the block element `box`."""

    text: str
    link_share: float
    element: Element
    box: Element


@dataclass
class Page:
    """A parsed page: elements (parents before children), blocks in reading order, and title."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    title: str = ""


@functools.lru_cache(maxsize=4096)
def _tokenise_name(name: str) -> frozenset[str]:
    return frozenset(part.lower() for part in _NAME_PART_PATTERN.findall(name))


def _parse_attributes(text: str) -> tuple[frozenset[str], bool, bool]:
    """Return an element's name tokens, whether it is hidden and whether it has an href."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(text)
    }
    names = " ".join(
        attributes[key]
        for key in ("class", "id", "role", "itemprop")
        if key in attributes
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return _tokenise_name(names), is_hidden, "href" in attributes


class _PageBuilder:
    def __init__(self):
        self.current = Element("")
        self.current.box = self.current
        self.page = Page([self.current])
        self.open_tags = Counter()
        self.parts: list[str] = []
        self.holder: Element | None = None
        self.size = self.linked_size = 0
        self.after_break = False

    def text(self, text: str) -> None:
        if self.current.hidden:
            return
        self.parts.append(text := _decode_references(text))
        if size := len(text.strip()):
            self.holder = (
                self.current
                if self.holder in (None, self.current)
                else self.current.box
            )
            self.size += size
            self.linked_size += size * self.current.linked
            self.after_break = False

    def title(self, text: str) -> None:
        """Record the first title, ignoring titles inside hidden elements such as <svg>."""
        if not (self.page.title or self.current.hidden):
            self.page.title = " ".join(_decode_references(text).split())

    def end_block(self) -> None:
        if self.holder:
            text = " ".join("".join(self.parts).split())
            link_share = self.linked_size / self.size
            self.page.blocks.append(
                Block(text, link_share, self.holder, self.holder.box)
            )
        self.parts, self.holder, self.size, self.linked_size = [], None, 0, 0

    def line_break(self) -> None:
        """Treat a single <br> as whitespace and two consecutive ones as a paragraph break."""
        if self.after_break:
            self.end_block()
        self.parts.append(" ")
        self.after_break = True

    def start(self, tag: str, attributes: str) -> None:
        names, is_hidden, is_link = (
            _parse_attributes(attributes) if attributes else _NO_ATTRIBUTES
        )
        if tag in BLOCK_TAGS:
            while (
                open_tag := self.current.box.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
            if not (is_hidden or self.current.hidden):
                self.end_block()
        elif tag == "br":
            self.line_break()
        if tag in VOID_TAGS or (tag in IGNORED_TAGS and attributes.endswith("/")):
            return
        parent = self.current
        element = Element(
            tag, parent, parent.box, names, parent.depth + (tag in BLOCK_TAGS)
        )
        element.hidden = parent.hidden or is_hidden or tag in IGNORED_TAGS
        element.linked = parent.linked or is_link
        if tag in BLOCK_TAGS:
            element.box = element
        self.page.elements.append(element)
        self.open_tags[tag] += 1
        self.current = element

    def end(self, tag: str) -> None:
        """Close the element and any unclosed descendants. Unmatched end tags are ignored."""
        closing = self.open_tags[tag] > 0
        while closing:
            closed, self.current = self.current, self.current.parent
            self.open_tags[closed.tag] -= 1
            if closed.box is closed and not closed.hidden:
                self.end_block()
            closing = closed.tag != tag


_NO_ATTRIBUTES = frozenset(), False, False
# No valid code point has this many digits, and int() raises on strings with thousands of digits.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")


def _decode_references(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


def parse_page(source: str) -> Page:
    """Parse HTML, dropping markup, comments, scripts, styles, controls and hidden elements.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    """
    builder = _PageBuilder()
    pos = int(source.startswith("\ufeff"))
    while markup := _MARKUP_PATTERN.search(source, pos):
        if markup.start() > pos:
            builder.text(source[pos : markup.start()])
        pos, (closing_slash, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS:
            if not attributes.endswith(('"/', "'/", " /")) and attributes != "/":
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(source, pos)
                if end_match and tag == "title":
                    builder.title(source[pos : end_match.start()])
                pos = end_match.end() if end_match else len(source)
        elif tag:
            builder.start(tag, attributes)
    builder.text(source[pos:])
    builder.end_block()
    return builder.page
