"""Parse HTML pages into trees of block elements with visible text nodes as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# Bit flags derived from a node's tag and attributes. The FURNITURE flags indicate boilerplate.
TEXT, PARAGRAPH, HEADLINE, HEADING, ITEM, ARTICLE, HEADER, FURNITURE, CONTROL = (
    1 << bit for bit in range(9)
)
NAMED_CONTENT, NAMED_FURNITURE = 1 << 9, 1 << 10
N_FLAGS = 11

# Maps each block-level HTML tag to its flag.
_BLOCK_TAG_FLAGS = {
    tag: flag
    for flag, tags in {
        0: "address center details div dl fieldset figure hgroup ol section table tr ul",
        PARAGRAPH: "blockquote caption figcaption p pre summary",
        HEADLINE: "h1",
        HEADING: "h2 h3 h4 h5 h6 legend",
        ITEM: "dd dt li td th",
        ARTICLE: "article main",
        HEADER: "header",
        FURNITURE: "aside dialog footer form menu nav search",
    }.items()
    for tag in tags.split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = set("button input select textarea".split())
_IGNORED_TAGS = _FORM_CONTROL_TAGS | set(
    "canvas iframe noscript object script style svg template title".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Common class, id and role keywords that indicate main content or boilerplate.
CONTENT_NAMES = "article body content entry main post prose story text".split()
BOILERPLATE_NAMES = """
    ad ads adsbygoogle advert advertisement advertising alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus foot footer gdpr legal login masthead menu modal nav navbar navigation
    newsletter notice overlay pager pagination paywall popular popup promo rail recommended related
    replies reply respond responses search share sharing side sidebar signup social sponsor
    sponsored subscribe tags teaser toolbar topbar trending widget
""".split()

_NAME_FLAGS = {
    **dict.fromkeys(CONTENT_NAMES, NAMED_CONTENT),
    **dict.fromkeys(BOILERPLATE_NAMES, NAMED_FURNITURE),
    **dict.fromkeys(["head", "header"], HEADER),
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Forest(NamedTuple):
    """DOM nodes of a batch of pages in document order. Node i's subtree spans ``[i, end[i])``.

    Root nodes have a ``parent`` of -1. Only leaves with the ``TEXT`` flag have non-empty ``text``.
    """

    parent: np.ndarray
    end: np.ndarray
    marks: np.ndarray
    link_chars: np.ndarray
    text: list[str]

    def page(self) -> np.ndarray:
        """Return the page index of each node."""
        return (self.parent < 0).cumsum() - 1

    def has(self, flags: int) -> np.ndarray:
        """Return a mask of the nodes with any of ``flags`` set."""
        return self.marks & flags != 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        cumulative = np.append(0, values.cumsum())
        return cumulative[self.end] - cumulative[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors selected by ``mask``, including the node itself."""
        end_counts = np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        return (mask - end_counts).cumsum()


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse HTML pages, tolerating unclosed, unmatched and arbitrarily nested tags."""
    builder = _TreeBuilder()
    for html in pages:
        builder.add_page(html)
    numeric_columns = builder.parent, builder.end, builder.marks, builder.link_chars
    return Forest(
        *(np.array(column, np.int64) for column in numeric_columns), builder.text
    )


class _OpenElement(NamedTuple):
    """An open element, with the node and stack index of its innermost enclosing block."""

    tag: str
    node: int
    block_depth: int
    hidden: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent = []
        self.end = []
        self.marks = []
        self.link_chars = []
        self.text = []
        self._stack: list[_OpenElement] = []
        self._n_open: Counter[str] = Counter()
        self._run: list[str] = []
        self._run_link_chars = 0

    def add_page(self, html: str) -> None:
        root = self._add_node(-1, 0)
        self._stack = [_OpenElement("", root, 0, False, False)]
        self.reset()
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
        self.close()
        self._close_from(1)
        self._end_run()
        self.end[root] = len(self.end)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def handle_data(self, data: str) -> None:
        parent = self._stack[-1]
        if not parent.hidden:
            self._run.append(data)
            if parent.linked:
                self._run_link_chars += len(data.strip())

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        is_block = tag in _BLOCK_TAG_FLAGS
        if is_block:
            self._end_implied(tag)
        parent = self._stack[-1]
        if tag in _FORM_CONTROL_TAGS:
            self.marks[parent.node] |= CONTROL
        if not parent.hidden and (is_block or tag in ("br", "hr")):
            self._end_run()
        if tag in _VOID_TAGS:
            return
        flags, hidden = _read_attributes(attributes)
        hidden = (
            parent.hidden
            or tag in _IGNORED_TAGS
            or (hidden and tag not in ("html", "body"))
        )
        node, depth = parent.node, parent.block_depth
        if is_block or tag in _IGNORED_TAGS:
            depth = len(self._stack)
        if is_block and not hidden:
            node = self._add_node(parent.node, _BLOCK_TAG_FLAGS[tag] | flags)
        is_link = tag == "a" and ("href" in dict(attributes) or not attributes)
        self._stack.append(
            _OpenElement(tag, node, depth, hidden, parent.linked or is_link)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            depth = len(self._stack) - 1
            # An inline element's end tag does not close a block that was opened inside it.
            closes_blocks = tag in _BLOCK_TAG_FLAGS or tag in _IGNORED_TAGS
            stop_depth = 0 if closes_blocks else self._stack[-1].block_depth
            while depth > stop_depth and self._stack[depth].tag != tag:
                depth -= 1
            if depth > stop_depth:
                self._close_from(depth)

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            block := self._stack[self._stack[-1].block_depth]
        ).tag == "p" or block.tag in tags_to_close:
            self._close_from(block.block_depth)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack[-1]
            if element.node != self._stack[-2].node:
                self._end_run()
                self.end[element.node] = len(self.end)
            self._n_open[self._stack.pop().tag] -= 1

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                link_chars = min(self._run_link_chars, len(text))
                self._add_node(self._stack[-1].node, TEXT, text, link_chars)
            self._run, self._run_link_chars = [], 0

    def _add_node(
        self, parent: int, flags: int, text: str = "", link_chars: int = 0
    ) -> int:
        self.parent.append(parent)
        self.marks.append(flags)
        self.text.append(text)
        self.link_chars.append(link_chars)
        self.end.append(len(self.parent))
        return len(self.parent) - 1


def _read_attributes(attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return the flags derived from an element's attributes and whether it is hidden."""
    flags, hidden = 0, False
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop", "aria-label"):
            for word in _NAME_WORD.findall(value or ""):
                flags |= _NAME_FLAGS.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or ""):
            hidden = True
    return flags, hidden
