"""Content scoring for a DOM tree: paragraph points propagate to ancestors and are discounted by link density."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from spanloom.llm.html_tree import HEADINGS, Element, Page

# Tags treated as paragraphs, and tags that only group paragraphs within an enclosing container.
PARAGRAPH_TAGS = {
    "p",
    "pre",
    "li",
    "dd",
    "dt",
    "figcaption",
    "caption",
    "address",
    *HEADINGS,
}
GROUPING_TAGS = {"ul", "ol", "dl", "blockquote", "figure", "hgroup"}
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

_COMMAS = ",，、،"
_SHORT_PARAGRAPH, _LONG_PARAGRAPH = 25, 80


class TextBlock(NamedTuple):
    """A line of text with its enclosing element (``holder``) and the first ``container`` credited with its points."""

    holder: Element
    container: Element
    text: str
    link_chars: int
    points: float

    @classmethod
    def of(cls, element: Element, text: str, link_chars: int) -> TextBlock:
        container = (
            element.block.parent.block
            if element.block.tag in PARAGRAPH_TAGS
            else element.block
        )
        container = (
            container.parent.block if container.tag in GROUPING_TAGS else container
        )
        points = (
            min(len(text) / _SHORT_PARAGRAPH, 1) ** 2
            + sum(map(text.count, _COMMAS))
            + min(len(text) / 100, 3)
        )
        return cls(element, container, text, min(link_chars, len(text)), points)

    @property
    def tag(self) -> str:
        return self.holder.block.tag

    @property
    def is_prose(self) -> bool:
        return len(self.text) - self.link_chars > _LONG_PARAGRAPH


def with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    result = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result


def with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    """Return the given elements and all their descendants."""
    result = set(elements)
    for element in page.elements if result else ():
        if element.parent in result:
            result.add(element)
    return result


class ContentScores:
    """The ``score`` of each container, and subtree totals of ``points``, ``chars`` and link characters per element.

    Each block is scaled by the weight of its enclosing element, or by 1 if ``weights`` is omitted.
    """

    def __init__(
        self,
        page: Page,
        blocks: Sequence[TextBlock],
        weights: Mapping[Element, float] | None = None,
    ):
        self.points = Counter()
        self.chars = Counter()
        self._link_chars = Counter()
        propagated_points = Counter()
        for text_element, container, text, link_chars, points in blocks:
            if not (weight := 1 if weights is None else weights[text_element]):
                continue
            self.points[text_element] += weight * points
            self.chars[text_element] += weight * len(text)
            self._link_chars[text_element] += weight * link_chars
            for ancestor_weight in ANCESTOR_WEIGHTS:
                propagated_points[container] += weight * points * ancestor_weight
                if not container.parent:
                    break
                container = container.parent.block
        for element in reversed(page.elements[1:]):
            if element in self.chars:
                for totals in (self.points, self.chars, self._link_chars):
                    totals[element.parent] += totals[element]
        self.score = {
            element: points * (1 - self.link_density(element))
            for element, points in propagated_points.items()
        }

    def link_density(self, element: Element) -> float:
        return self._link_chars[element] / self.chars[element]
