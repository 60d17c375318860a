"""Split HTML into leaf blocks: runs of text delimited by non-inline tags."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text flow.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base col embed hr input link meta param source track".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object select svg template video".split()
)
TAGS_WITHIN_PARAGRAPHS = NON_TEXT_TAGS | {
    "button",
    "input",
    "label",
    "picture",
    "source",
}
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*>?
           | (script|style|textarea|title)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
        )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"\shidden(?:$|\s*=|\s+[\w-]+=)|display\s*:\s*none", re.IGNORECASE
)


class Block(NamedTuple):
    """A leaf text block of an HTML page.

    ``path`` holds the tag names of the enclosing elements, their class, id and role tokens
    (prefixed with ``.``), and the innermost tag (prefixed with ``>``). ``n_closed`` and
    ``n_opened`` count the steps up and down the DOM tree from the previous block.
    """

    text: str
    path: frozenset[str]
    link_share: float
    n_closed: int
    n_opened: int


def split_blocks(html: str | None) -> list[Block]:
    """Return a page's blocks in document order, with entities decoded and whitespace collapsed.

    Malformed HTML is parsed leniently: missing end tags are inferred and unmatched ones ignored.
    """
    parts = _MARKUP_PATTERN.split(html or "")
    parser = _ParserState()
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            parser.add_tag(tag.lower(), bool(closing_slash), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _ParserState:
    """Tracks the stack of open elements and the buffered text while parsing a page."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.elements: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.n_open = Counter()
        self.n_unseen = 0
        self.texts: list[str] = []
        self.in_link, self.link_length = False, 0
        self.last_depth = self.least_depth = 1

    def add_text(self, text: str) -> None:
        if not self.n_unseen:
            self.texts.append(unescape(text))
            self.link_length += self.in_link and len(text.strip())

    def add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag in INLINE_TAGS:
            if tag == "a":
                self.in_link = not is_closing
            elif tag == "br":
                self.add_text(" ")
            return
        if not (self.n_unseen or tag in NON_TEXT_TAGS):
            self.end_block()
        if not is_closing:
            self._open(tag, attributes)
        elif self.n_open[tag]:
            while self._close() != tag:
                pass

    def end_block(self) -> None:
        if self.texts and (text := " ".join("".join(self.texts).split())):
            tag, path = self.elements[-1]
            depth = len(self.elements)
            min_depth = self.least_depth
            link_density = min(self.link_length / len(text), 1)
            depth_changes = self.last_depth - min_depth, depth - min_depth
            self.blocks.append(
                Block(text, path | {f">{tag}"}, link_density, *depth_changes)
            )
            self.last_depth = self.least_depth = depth
        self.texts, self.link_length = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        if self.elements[-1][0] == "p" and tag not in TAGS_WITHIN_PARAGRAPHS:
            self._close()
        while self.elements[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        if tag in VOID_TAGS or attributes.endswith("/"):
            return
        # Ignore the ancestors of <main> and the classes on <html> and <body>: they describe the
        # page layout ("with-sidebar") rather than the text.
        parent_path = frozenset() if tag == "main" else self.elements[-1][1]
        tokens = (
            [] if tag in ("html", "body") else _extract_attribute_tokens(attributes)
        )
        self.elements.append((tag, parent_path.union([tag], tokens)))
        self.n_open[tag] += 1
        self.n_unseen += tag in NON_TEXT_TAGS

    def _close(self) -> str:
        tag, _ = self.elements.pop()
        self.n_open[tag] -= 1
        self.n_unseen -= tag in NON_TEXT_TAGS
        self.least_depth = min(self.least_depth, len(self.elements))
        return tag


def _extract_attribute_tokens(attributes: str) -> list[str]:
    if not attributes:
        return []
    tokens = _NAME_WORD_PATTERN.findall(
        " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    )
    return [f".{token.lower()}" for token in tokens] + [".hidden"] * bool(
        _HIDDEN_ATTRIBUTE_PATTERN.search(attributes)
    )
