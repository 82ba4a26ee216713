"""A lenient HTML parser that keeps only what extraction needs: block elements and the text between them.

It runs in linear time and without recursion, even on malformed or deeply nested markup.
"""

from __future__ import annotations

import html
import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass

# Tag names grouped by their role in the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark math nobr picture q rp rt ruby s "
    "samp select small span strike strong sub sup svg time tt u var".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTENT_TAGS = {"article", "main"}
# Start tag -> (tags it implicitly closes, scope tags that prevent this if they were opened more recently).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(["dd", "dt"], (("dd", "dt"), ("dl",))),
    **dict.fromkeys(["td", "th"], (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(HEADINGS, (tuple(sorted(HEADINGS)), ())),
    "a": (("a",), ()),
}
_PARAGRAPH_SCOPES = ("button", "math", "select", "svg")

# Matches a comment, declaration or tag, any of which may be truncated at the end of the input.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
# Python's int() rejects strings with thousands of digits. Truncating a numeric character reference is safe because
# all values with more than seven digits are out of range and decode identically.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. ``block`` is the element itself if it is block-level, otherwise its nearest block ancestor.

    ``kind`` is the ARIA role if that is "article" or "main", otherwise the tag. ``number`` is the element's index in
    document order, and its descendants have the following indices, up to and including ``last``.
    """

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    number: int = 0
    last: int = sys.maxsize

    def __post_init__(self) -> None:
        self.kind = (
            role if (role := self.attributes.get("role")) in CONTENT_TAGS else self.tag
        )
        self.block = self.parent.block if self.tag in _INLINE_TAGS else self
        self.in_link = (self.tag == "a" and "href" in self.attributes) or bool(
            self.parent and self.parent.in_link
        )
        self.in_code = bool(
            self.parent and (self.parent.in_code or self.parent.tag in ("code", "pre"))
        )

    def holds(self, other: Element) -> bool:
        return self.number <= other.number <= self.last


class Page:
    """A parsed page with ``elements`` in document order, root first, and ``lines`` of text split at block boundaries.

    Each line is a list of ``(enclosing element, decoded text)`` segments.
    """

    def __init__(self, markup: str):
        self.elements = [Element("", {}, None)]
        self.lines: list[list[tuple[Element, str]]] = [[]]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = {}
        position = 0
        while match := _MARKUP.search(markup, position):
            self._text(markup[position : match.start()])
            position = match.end()
            closing_slash, name, raw_attributes = match.groups()
            if name is None:
                continue
            tag = name.lower()
            if tag == "br":
                self._line_break()
            elif closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not raw_attributes.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(markup, position).end()
            else:
                self._start(tag, raw_attributes)
        self._text(markup[position:])

    def _text(self, raw_text: str) -> None:
        if raw_text:
            decoded = (
                html.unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.lines[-1].append((self._open[-1], decoded))

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a block boundary."""
        line = self.lines[-1]
        while line and line[-1][0].tag != "br" and line[-1][1].isspace():
            line.pop()
        if line and line[-1][0].tag == "br":
            self._new_line()
        else:
            self.elements.append(
                Element(
                    "br", {}, self._open[-1], len(self.elements), len(self.elements)
                )
            )
            line.append((self.elements[-1], " "))

    def _new_line(self) -> None:
        if self.lines[-1] and not self._innermost(_PARAGRAPH_SCOPES):
            self.lines.append([])

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        if tag == "hr" or not (tag in _INLINE_TAGS or tag in _VOID_TAGS):
            self._end_implied(("p",), _PARAGRAPH_SCOPES)
            self._new_line()
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith(("'/", '"/', " /"))
            or raw_attributes == "/"
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(Element(tag, attributes, self._open[-1], len(self.elements)))
        self.elements.append(self._open[-1])

    def _end(self, tag: str) -> None:
        if depth := self._innermost(HEADINGS if tag in HEADINGS else (tag,)):
            self._close_from(depth)
        if not (tag in _INLINE_TAGS or tag in _VOID_TAGS):
            self._new_line()

    def _end_implied(self, tags: tuple[str, ...], scopes: tuple[str, ...]) -> None:
        if (depth := self._innermost(tags)) and depth > self._innermost(scopes):
            self._close_from(depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of the given tags, or 0 if there is none."""
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def _close_from(self, depth: int) -> None:
        block = self._open[-1].block
        while len(self._open) > depth:
            self._open[-1].last = len(self.elements) - 1
            self._depths[self._open.pop().tag].pop()
        if self._open[-1].block is not block:
            self._new_line()
