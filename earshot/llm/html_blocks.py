"""Split an HTML page into leaf text blocks, each with features of its enclosing elements.

The single-pass parser handles unclosed and unmatched tags much as a browser does, at any nesting depth.
An element is described by its *markup tokens*: its tag and the words in its class, id and role. Token sets are
stored as integer bitmasks, with bit positions assigned by a vocabulary; out-of-vocabulary tokens are ignored.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Inline elements, void elements, and elements whose content is not rendered as page text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Any block element closes a paragraph.
IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "comments-open" describe an element's state rather than its purpose.
_STATE_CLASS = re.compile(
    r"(?<![\w-])(?:(?:has|with|without|no)[-_][\w-]*|[\w-]*[-_](?:open|closed|enabled)\b)"
)
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAY_HIDE = re.compile("hidden|none", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#0*+([0-9]{8})[0-9]+|&#0{8,}([0-9]+)")


class Element(NamedTuple):
    """An open block element. ``path`` is the markup token bitmask of the element and all its ancestors."""

    tag: str
    number: int
    parent: int
    depth: int
    marks: int
    path: int
    unseen: bool


class Block(NamedTuple):
    """Text between block boundaries.

    ``shared_depth`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    element: Element
    link_share: float
    shared_depth: int


def extract_markup_tokens(page: str) -> Iterator[str]:
    """Yield the markup tokens of every element in a page, for building a vocabulary."""
    for closing, tag, attributes in _MARKUP.findall(page):
        if tag and not closing:
            yield from _parse_element(tag.lower(), attributes)[0]


def extract_leaf_blocks(page: str, vocabulary: Mapping[str, int]) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed.

    A single ``<br>`` is treated as whitespace; two in a row end the block.
    """
    parser, position = _ParserState(vocabulary), 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE_TAGS:
            parser.pass_inline(tag, bool(closing), attributes)
        elif tag == "br":
            parser.break_line()
        elif closing:
            parser.close(tag)
        elif tag in RAW_TEXT_TAGS:
            end_tag = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                page, position
            )
            position = end_tag.start() if end_tag else len(page)
        else:
            parser.open(tag, attributes)
    parser.add_text(page[position:])
    return parser.finish()


class _ParserState:
    """Tracks the stack of open elements and the current block's text while a page is parsed."""

    def __init__(self, vocabulary: Mapping[str, int]) -> None:
        self.vocabulary = vocabulary
        self.stack = [Element("", 0, 0, 0, 0, 0, False)]
        self.open_tags = Counter()
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.elements = self.link_chars = self.shared_depth = 0
        self.in_link = self.after_break = False

    def add_text(self, text: str) -> None:
        if self.stack[-1].unseen:
            return
        if "&" in text:
            # Truncate numeric references: Python rejects thousands of digits, and eight are already out of range.
            text = html.unescape(_LONG_REFERENCE.sub(r"&#\1\2", text))
        self.pieces.append(text)
        self.link_chars += self.in_link * len(text)
        self.after_break = self.after_break and text.isspace()

    def break_line(self) -> None:
        if self.stack[-1].unseen:
            return
        if self.after_break:
            self.end_block()
        self.pieces.append(" ")
        self.after_break = True

    def end_block(self) -> None:
        if not self.pieces:
            return
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(
                Block(
                    text,
                    self.stack[-1],
                    min(self.link_chars / len(text), 1),
                    self.shared_depth,
                )
            )
            self.shared_depth = self.stack[-1].depth
        self.pieces, self.link_chars = [], 0

    def pass_inline(self, tag: str, is_closing: bool, attributes: str) -> None:
        """Handle an inline tag. Only links and hidden content affect the parser state."""
        if self.stack[-1].unseen and is_closing:
            self.close(tag)
        elif (
            self.stack[-1].unseen
            or _MAY_HIDE.search(attributes)
            and _parse_element(tag, attributes)[1]
        ):
            self.open(tag, attributes)
        elif tag == "a":
            self.in_link = not is_closing

    def open(self, tag: str, attributes: str) -> None:
        """Handle a start tag. Embedded media, controls and hidden text can appear in a block without ending it."""
        is_embedded = tag in NON_TEXT_TAGS or tag in INLINE_TAGS
        while not is_embedded and self.stack[-1].tag in IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self._pop()
        parent, (tokens, is_hidden) = self.stack[-1], _parse_element(tag, attributes)
        skip_text = parent.unseen or is_hidden or tag in NON_TEXT_TAGS
        if not skip_text:
            self.end_block()
        if tag in VOID_TAGS or is_embedded and attributes.endswith("/"):
            return
        mask = sum(
            1 << self.vocabulary[token] for token in tokens if token in self.vocabulary
        )
        self.elements += 1
        self.open_tags[tag] += 1
        element = Element(
            tag,
            self.elements,
            parent.number,
            parent.depth + 1,
            mask,
            parent.path | mask,
            skip_text,
        )
        self.stack.append(element)

    def close(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> list[Block]:
        while len(self.stack) > 1:
            self._pop()
        self.end_block()
        return self.blocks

    def _pop(self) -> str:
        if not self.stack[-1].unseen:
            self.end_block()
            self.in_link = False
        element = self.stack.pop()
        self.open_tags[element.tag] -= 1
        self.shared_depth = min(self.shared_depth, element.depth - 1)
        return element.tag


def _parse_element(tag: str, attributes: str) -> tuple[set[str], bool]:
    """Return an element's markup tokens and whether it is hidden.

    Attributes of ``<html>`` and ``<body>`` are ignored because page-level classes do not describe individual blocks.
    """
    tokens, is_hidden = {f"<{tag}>"}, False
    if attributes and tag not in ("html", "body"):
        for name, value in _ATTRIBUTE.findall(attributes):
            name = name.lower()
            if name in ("class", "id", "role"):
                tokens.update(
                    map(str.lower, _NAME_WORD.findall(_STATE_CLASS.sub("", value)))
                )
            elif name == "hidden" or name == "style" and _NOT_DISPLAYED.search(value):
                is_hidden = True
    return tokens, is_hidden
