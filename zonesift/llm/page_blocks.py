"""Cutting a web page into its leaf blocks of text, each with the markup around it. For use inside tasks."""

import math
import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# From the HTML standard: elements that break the flow of text, those without content, and those not shown as text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody
    td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# An element ends these open ones without their end tags. Every block also ends a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys((*HEADINGS, "p"), HEADINGS),
}
NAMING_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop"))
NUM_SHAPE_FEATURES = 7

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A comment, an element of raw text, a tag, or a declaration. Each also ends where the page breaks off.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
           | [!?/][^>]*>?)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python refuses to convert a number of thousands of digits, and eight are already beyond Unicode.
_NUMERIC_CHAR_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Blocks(NamedTuple):
    """The ``texts`` of a page's blocks, ``SHAPE_SIZE`` numbers on the shape of each, and their tag paths.

    A path is told by ``marks``: ``(name, first, end)`` says that a stretch of blocks lies in an element ``<tag``, in
    one with the ``.word`` in its class, id or role, or directly in a ``=tag``. So deep nesting costs no more than the
    markup itself.
    """

    texts: list[str]
    shapes: list[tuple[float, ...]]
    marks: list[tuple[str, int, int]]


def page_blocks(html: str) -> Blocks:
    """The visible blocks of a page in order, with references decoded and white space made single. None is empty."""
    parser = _BlockParser()
    first_text, *pieces = _MARKUP.split(html.removeprefix("\ufeff"))
    parser.add_text(first_text)
    for slash, tag, attributes, text in zip(
        pieces[1::5], pieces[2::5], pieces[3::5], pieces[4::5]
    ):
        if slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _Element(NamedTuple):
    tag: str
    names: set[str]
    number: int
    is_unseen: bool


class _BlockParser:
    """Keeps a stack of the open block elements. Inline ones stay off it, so that a stray one cannot bend the path."""

    def __init__(self):
        self._blocks = Blocks([], [], [])
        self._stack = [_Element("", set(), 0, False)] * 2
        self._open_names = defaultdict(int)
        self._opened_at = {}
        self._element_parents = [0]
        self._block_parents = []
        self._prose_under = defaultdict(int)
        self._pieces = []
        self._linked = 0
        self._link_depth = 0
        self._previous_depth = self._least_depth = len(self._stack)

    def start_tag(self, tag: str, spelled: str) -> None:
        attributes = (
            {name.lower(): value for name, value in _ATTRIBUTE.findall(spelled)}
            if spelled
            else {}
        )
        is_hidden = "hidden" in attributes or (
            "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
        )
        is_unseen = tag in NON_CONTENT_TAGS or (
            is_hidden and tag not in ("html", "body")
        )
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._stack[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close_element()
        elif tag == "a":
            self._link_depth = len(self._stack) * ("href" in attributes)
        elif tag == "br":
            self.add_text(" ")

        is_unseen |= self._stack[-1].is_unseen
        if (is_unseen or tag in BLOCK_TAGS) and tag not in VOID_TAGS and tag != "body":
            names = {f"<{tag}"}
            for attribute in NAMING_ATTRIBUTES.intersection(attributes):
                names.update(
                    f".{word.lower()}"
                    for word in _NAME_WORD.findall(attributes[attribute])
                )
            self._element_parents.append(self._stack[-1].number)
            self._stack.append(
                _Element(tag, names, len(self._element_parents) - 1, is_unseen)
            )
            for name in names:
                self._open_names[name] += 1
                self._opened_at.setdefault(name, len(self._blocks.texts))

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        elif tag == "a":
            self._link_depth = 0
        if self._open_names[f"<{tag}"]:
            while self._close_element() != tag:
                pass

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_unseen:
            self._pieces.append(
                unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self._link_depth:
                self._linked += len(self._pieces[-1].strip())

    def finish(self) -> Blocks:
        while self._stack[-1].tag:
            self._close_element()
        self._end_block()
        texts, shapes, marks = self._blocks
        most = max(self._prose_under.values(), default=0) or 1
        own = [
            self._prose_under[element] / most
            for element in range(len(self._element_parents))
        ]
        inherited = own.copy()
        for element, parent in enumerate(self._element_parents):
            inherited[element] = max(own[element], inherited[parent])
        shapes = [
            (*shape, own[parent], inherited[parent])
            for shape, parent in zip(shapes, self._block_parents)
        ]
        return Blocks(texts, shapes, sorted(marks))

    def _close_element(self) -> str:
        self._end_block()
        element = self._stack.pop()
        end = len(self._blocks.texts)
        self._least_depth = min(self._least_depth, len(self._stack))
        self._link_depth *= self._link_depth <= len(self._stack)
        for name in element.names:
            self._open_names[name] -= 1
            if (
                not self._open_names[name]
                and (first := self._opened_at.pop(name)) < end
            ):
                self._blocks.marks.append((name, first, end))
        return element.tag

    def _end_block(self) -> None:
        """The shape is the block's length, its share of links, whether it ends a sentence, and the levels up and down
        from the block before. How much prose its parent holds, and its richest ancestor, is added at the end.
        """
        if not self._pieces or self._stack[-1].is_unseen:
            return
        text = " ".join("".join(self._pieces).split())
        linked = self._linked
        self._pieces, self._linked = [], 0
        if not text:
            return
        texts, shapes, marks = self._blocks
        depth = len(self._stack)
        parent = self._stack[-2].number
        up = self._previous_depth - self._least_depth
        down = depth - self._least_depth
        marks.append((f"={self._stack[-1].tag}", len(texts), len(texts) + 1))
        texts.append(text)
        sizes = (
            math.log(min(len(text), 1000)) / 4,
            min(linked / len(text), 1),
            float(text[-1] in ".!?。"),
        )
        shapes.append((*sizes, min(up, 4) / 2, min(down, 4) / 2))
        self._block_parents.append(parent)
        self._prose_under[parent] += max(len(text) - linked, 0)
        self._previous_depth = self._least_depth = depth
