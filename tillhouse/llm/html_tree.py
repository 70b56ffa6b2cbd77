"""A lenient HTML parser that extracts block elements and the text runs inside them.

Parsing is a single non-recursive pass, so it takes linear time even on deeply nested or malformed pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements that contain text, and those that contain other blocks.
TEXT_TAGS = HEADINGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary td th".split()
)
CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup "
    "main menu nav ol section table tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = TEXT_TAGS | CONTAINER_TAGS
# Void elements, plus those that are implicit in every page (html, head, body).
_VOID_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Inline elements whose end tags do not close blocks opened inside them.
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)
# Elements whose content is neither parsed as markup nor rendered.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.I)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Start tags that implicitly close an open element whose end tag is optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+>?",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` is an index into ``Page.elements``, where parents precede their children."""

    tag: str
    attribute_text: str
    parent: int

    def attributes(self) -> dict[str, str]:
        return {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(self.attribute_text)
        }


@dataclass(slots=True)
class TextRun:
    """Raw text between two block boundaries, stored as (enclosing element index, text) pairs."""

    block: int
    pieces: list[tuple[int, str]]


def decode(text: str) -> str:
    """Unescape character references, collapse whitespace and trim."""
    if "&#" in text:
        text = _NUMERIC_CHAR_REF.sub(r"&#\1", text)
    return " ".join(unescape(text).split())


def _is_self_closing(attribute_text: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    if not attribute_text.endswith("/"):
        return False
    last_token = attribute_text.split()[-1]
    return "=" not in last_token or last_token[-2] in "\"'"


class Page:
    """A parsed page: its elements, root first, and its text runs in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body", "", -1)]
        self.runs: list[TextRun] = []
        self._open, self._open_blocks = [0], [0]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)
        self._ended_early: set[int] = set()
        self._pieces: list[tuple[int, str]] = []
        self._after_break = False
        self._read(html.removeprefix("\ufeff"))

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attribute_text = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._start(tag, attribute_text)
            elif not _is_self_closing(attribute_text):
                raw_end = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                position = raw_end.end() if raw_end else len(html)
        self._text(html[position:])
        self._end_run()

    def _text(self, text: str) -> None:
        visible = bool(text.strip())
        self._after_break &= not visible
        if visible or self._pieces:
            self._pieces.append((self._open[-1], text))

    def _end_run(self) -> None:
        if self._pieces:
            self.runs.append(TextRun(self._open_blocks[-1], self._pieces))
            self._pieces = []

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_run()
        elif tag == "br":
            self._text(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._end_run()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                innermost_tag := self.elements[self._open_blocks[-1]].tag
            ) == "p" or innermost_tag in tags_to_close:
                self._end(innermost_tag)
            self._open_blocks.append(len(self.elements))
            self._push(tag, attribute_text)
        elif tag == "a":
            self._end(tag)
            self._push(tag, attribute_text)
        elif tag not in _VOID_TAGS and not _is_self_closing(attribute_text):
            self._push(tag, attribute_text)

    def _push(self, tag: str, attribute_text: str) -> None:
        self.elements.append(Element(tag, attribute_text, self._open[-1]))
        self._open.append(len(self.elements) - 1)
        self._open_by_tag[tag].append(self._open[-1])

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. Unmatched end tags are ignored.

        If a formatting element still contains an open block, closing is deferred until that block closes.
        """
        if not self._open_by_tag[tag]:
            return
        element_index = self._open_by_tag[tag][-1]
        if tag in _FORMATTING_TAGS and element_index < self._open_blocks[-1]:
            self._ended_early.add(self._open_by_tag[tag].pop())
            return
        while self._open[-1] >= element_index or self._open[-1] in self._ended_early:
            closed_index = self._open.pop()
            if closed_index not in self._ended_early:
                self._open_by_tag[self.elements[closed_index].tag].pop()
            if closed_index == self._open_blocks[-1]:
                self._end_run()
                self._open_blocks.pop()
