"""Parse possibly malformed HTML into a tree of block elements.

Tags are matched with a regex that reads each character once. Depending on the Python version, the
built-in HTML parser raises an error or takes quadratic time on some malformed markup.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

ROOT, TEXT = "#document", "#text"
# In a labelled page, "1" marks an element as main content and "0" excludes a nested element.
LABEL_ATTRIBUTE = "data-main"

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Prose blocks contain body text; grouping blocks are containers for other blocks.
PROSE_TAGS = (
    *HEADING_TAGS,
    *"p pre blockquote ul ol li dl dt dd figure figcaption caption details summary".split(),
)
GROUPING_TAGS = tuple(
    "div section article main center table thead tbody tfoot tr td th hgroup "
    "header footer nav aside menu form fieldset dialog address".split()
)

_BLOCK_TAGS = frozenset(PROSE_TAGS + GROUPING_TAGS)
_BREAK_TAGS = frozenset(("br", "hr"))
_NON_TEXT_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video "
    "button select textarea datalist".split()
)
_TRACKED_TAGS = _BLOCK_TAGS | _NON_TEXT_TAGS | {"a", "label", "span"}
_IGNORED_TAGS = frozenset(
    "html head meta link base img input area col embed source track wbr".split()
)
_CLOSED_BY_ANY_BLOCK = frozenset(("p", *HEADING_TAGS))
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*+)"""
    r"""(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# The content of these elements is raw text up to the matching end tag.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "noscript", "iframe")
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises an error on integers with thousands of digits, and no code point is that large.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Node(NamedTuple):
    """A block element or the text between block boundaries. ``parent`` indexes an earlier node."""

    tag: str
    parent: int
    depth: int
    is_labelled_main: bool = False
    names: str = ""
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: int
    is_hidden: bool = False
    is_link: bool = False


def parse_blocks(html: str) -> list[Node]:
    """Parse ``html`` into nodes in document order, skipping scripts, controls and hidden content.

    The root comes first. Character references are decoded and whitespace is collapsed. A line break
    ends the current text node.
    """
    html = _OVERSIZED_CHAR_REF.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\ufeff")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["slash"]:
            builder.end_tag(tag)
        elif tag in _NON_TEXT_TAGS and markup["attributes"].endswith("/"):
            continue
        elif tag in _RAW_TEXT_ENDS:
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        elif tag:
            builder.start_tag(tag, markup["attributes"])
    builder.add_text(html[position:])
    builder.end_text()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(ROOT, parent=0, depth=0)]
        self._open = [_OpenElement(ROOT, block=0)]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in _BREAK_TAGS or tag in _BLOCK_TAGS:
            self._end_text_unless_hidden()
        if tag in _BREAK_TAGS or tag in _IGNORED_TAGS:
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        is_hidden = (
            tag in _NON_TEXT_TAGS or bool(attributes) and _is_invisible(attributes)
        )
        if tag == "body":
            self.nodes[0] = Node(ROOT, 0, 0, attributes.get(LABEL_ATTRIBUTE) == "1")
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, attributes, is_hidden)
        elif is_hidden or tag in _TRACKED_TAGS:
            if tag == "a" and self._open[-1].tag == "a":
                self.end_tag("a")
            self._push(tag, self._open[-1].block, is_hidden)

    def end_tag(self, tag: str) -> None:
        while self._n_open[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_text_unless_hidden()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_hidden:
            self._pieces.append(text := unescape(raw_text))
            if self._open[-1].is_link:
                self._link_chars += len(text.strip())

    def end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._open[-1].block
            parent = self.nodes[block]
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    TEXT,
                    block,
                    parent.depth + 1,
                    parent.is_labelled_main,
                    "",
                    text,
                    link_chars,
                )
            )
        self._pieces, self._link_chars = [], 0

    def _open_block(self, tag: str, attributes: dict, is_hidden: bool) -> None:
        while True:
            parent = self.nodes[self._open[-1].block]
            if (
                parent.tag not in _CLOSED_BY_ANY_BLOCK
                and parent.tag not in _IMPLIED_END_TAGS.get(tag, ())
            ):
                break
            self.end_tag(parent.tag)
        label = attributes.get(LABEL_ATTRIBUTE)
        is_main = parent.is_labelled_main if label is None else label == "1"
        names = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
        self.nodes.append(
            Node(tag, self._open[-1].block, parent.depth + 1, is_main, names)
        )
        self._push(tag, len(self.nodes) - 1, is_hidden)

    def _push(self, tag: str, block: int, is_hidden: bool) -> None:
        parent = self._open[-1]
        is_link = parent.is_link or tag in ("a", "label")
        self._open.append(
            _OpenElement(tag, block, parent.is_hidden or is_hidden, is_link)
        )
        self._n_open[tag] += 1

    def _end_text_unless_hidden(self) -> None:
        if self._pieces and not self._open[-1].is_hidden:
            self.end_text()


def _is_invisible(attributes: dict) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _INVISIBLE_STYLE.search(attributes.get("style", "")) is not None
    )
