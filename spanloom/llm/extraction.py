"""Extract the main text of a web page by scoring its DOM tree.

Each paragraph is scored by length and comma count, and its points propagate to its ancestors, decaying at each level.
A container's score is discounted by its link density. Tags and class/id names only weight these points, so an article
in a misleadingly named wrapper still ranks first, and ancestors of the top-scoring container are never removed. The
output is that container, minus its boilerplate, plus any siblings that also score well or contain prose.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from spanloom.llm.batches import add_computed_columns
from spanloom.llm.html_hints import (
    COMMENTS,
    CONTENT_BOOST,
    SURE,
    Hint,
    get_element_hints,
    is_unread,
)
from spanloom.llm.html_scores import (
    GROUPING_TAGS,
    PARAGRAPH_TAGS,
    TextBlock,
    ContentScores,
    with_ancestors,
    with_descendants,
)
from spanloom.llm.html_tree import CONTENT_TAGS, HEADINGS, Element, Page
from spanloom.llm.tables import sanitize_text

_CELL_TAGS = {"td", "th", "tr"}
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? |user |leave a )?(?:comments?|repl(?:y|ies)|responses)( ?\(\d+\))?:?",
    re.IGNORECASE,
)
_COPYRIGHT = re.compile(r"©|\(c\) ?\d{4}|copyright (?:©|\(c\)|\d{4})", re.IGNORECASE)
_SENTENCE_ENDS = tuple(".!?。！？")

# An unlabeled comment thread can be many times longer than the article that contains the headline.
_HEADLINE_BOOST = 32 * CONTENT_BOOST
# Following the HTML standard, treat an article nested in another article that has its own prose as a comment.
_NESTED_ARTICLE_HINT = Hint("<article>", COMMENTS)
_FAIR_SHARE = 0.2
_LAYOUT_SHARE = 0.5
_SOLID_SCORE = 10
_PROSE_LINKS, _MENU_LINKS = 0.25, 0.5
_MENU_ENTRIES, _STORY_PARAGRAPHS = 3, 2


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add a ``text`` column with the page's main content, one block per line, with HTML entities decoded.

    Whitespace within a block collapses to a single space. A null page or a page without text yields an empty string.
    Long pages are parsed in full, in linear time. Rows are processed independently, so duplicates are preserved and
    empty input returns an empty result. Other columns pass through, except an existing ``text`` column.
    """

    def extract_batch(html_batch: pa.Array) -> Sequence:
        return [[parse_main_text(page) for page in html_batch.to_pylist()]]

    return add_computed_columns(
        pages, [sanitize_text(column)], extract_batch, "text string"
    )


def parse_main_text(markup: str) -> str:
    page = Page(markup)
    blocks = _drop_comment_sections(_blocks(page))
    page_hints = _PageHints(page, blocks)
    weighted_scores = ContentScores(page, blocks, page_hints.weights())
    top_candidate = max(
        weighted_scores.score, key=weighted_scores.score.get, default=None
    )
    if top_candidate is None:
        return ""
    boilerplate = page_hints.furniture_beside(top_candidate)
    blocks = [block for block in blocks if block.holder not in boilerplate]
    selected = _ContentSelector(page, blocks).starting_from(top_candidate)
    return "\n".join(block.text for block in blocks if block.holder in selected)


def _blocks(page: Page) -> list[TextBlock]:
    """Return the visible text blocks, skipping menu-like lines that contain only links and separators."""
    ignored = with_descendants(page, set(filter(is_unread, page.elements)))
    blocks = []
    for line in page.lines:
        segments = [(element, text) for element, text in line if element not in ignored]
        if not (line_text := " ".join("".join([text for _, text in segments]).split())):
            continue
        text_elements = list(
            dict.fromkeys(element for element, text in segments if text.strip())
        )
        non_link_text = "".join(
            text for element, text in segments if not element.in_link
        )
        if sum(element.tag == "a" for element in text_elements) < _MENU_ENTRIES or any(
            map(str.isalnum, non_link_text)
        ):
            link_chars = sum(
                len(text.strip()) for element, text in segments if element.in_link
            )
            is_standalone = (
                len(text_elements) == 1
                and text_elements[0].block.tag not in PARAGRAPH_TAGS | _CELL_TAGS
            )
            blocks.append(
                TextBlock.of(
                    text_elements[0] if is_standalone else text_elements[0].block,
                    line_text,
                    link_chars,
                )
            )
    return blocks


def _drop_comment_sections(blocks: list[TextBlock]) -> list[TextBlock]:
    """Drop headings such as "3 comments" that follow prose, along with their section within the same container.

    A plain "Comments" heading may title a regular section. It is kept if a sibling paragraph follows it, because
    user comments would each have their own wrapper element.
    """
    filtered_blocks = []
    has_prose = False
    heading = None
    for block, next_block in zip(blocks, [*blocks[1:], None]):
        if heading and heading.container.holds(block.holder):
            if not (
                block.container is heading.container
                and block.tag in HEADINGS
                and block.tag <= heading.tag
            ):
                continue
        match = (
            has_prose
            and block.tag in HEADINGS
            and _COMMENTS_HEADING.fullmatch(block.text)
        )
        starts_section = (
            next_block
            and next_block.container is block.container
            and next_block.tag in ("p", "pre")
        )
        heading = (
            block if match and (any(match.groups()) or not starts_section) else None
        )
        if not heading:
            has_prose |= block.tag not in HEADINGS and (
                block.is_prose or block.text.endswith(_SENTENCE_ENDS)
            )
            filtered_blocks.append(block)
    return filtered_blocks


class _PageHints:
    """Scoring hints for a page's elements, adjusted for the text they contain."""

    def __init__(self, page: Page, blocks: list[TextBlock]):
        self._page = page
        self._blocks = blocks
        self._hints = {}
        self._headlined = with_ancestors(
            block.holder
            for block in blocks
            if block.tag == "h1" and not block.link_chars
        )
        self._paragraphs = Counter(
            block.container for block in blocks if block.tag in ("p", "pre")
        )
        first_tags = {block.container: block.tag for block in reversed(blocks)}
        nearest_article, in_article = {None: None}, set()
        for element in page.elements:
            nearest_article[element] = (
                element
                if element.kind == "article"
                else nearest_article[element.parent]
            )
        prose_articles = {
            nearest_article[block.holder] for block in blocks if block.is_prose
        } - {None}
        for element in page.elements:
            is_section = element in self._paragraphs and (
                element.tag == "section" or first_tags[element] in HEADINGS
            )
            hints = get_element_hints(element, element.parent in in_article, is_section)
            if element.kind == "article" and element in self._headlined:
                hints.append(Hint("<h1>", boost=_HEADLINE_BOOST))
            elif (
                element.kind == "article"
                and nearest_article[element.parent] in prose_articles
            ):
                hints.append(_NESTED_ARTICLE_HINT)
            elif (
                element in self._headlined
                and element in self._paragraphs
                and element.tag in ("div", "section")
            ):
                hints.append(Hint("<h1>", boost=CONTENT_BOOST, is_article=True))
            if element.parent in in_article or any(hint.is_article for hint in hints):
                in_article.add(element)
            if hints:
                self._hints[element] = hints

    def weights(self) -> dict[Element, float]:
        """Return each element's score multiplier: the maximum boost times the minimum confidence on its root path.

        Wrappers around the main content are never penalized, regardless of name. Text in definite boilerplate counts
        only if it has enough prose paragraphs to be an article.
        """
        prose_blocks = [block for block in self._blocks if block.is_prose]
        n_paragraphs = Counter(block.container for block in prose_blocks)
        multi_paragraph = with_ancestors(
            node for node, n in n_paragraphs.items() if n >= _STORY_PARAGRAPHS
        )
        articles = (node for node in self._headlined if node.kind == "article")
        wrappers = with_ancestors(
            [*articles, *(node for node in self._hints if node.kind == "main")]
        )
        titled = self._headlined & with_ancestors(
            block.holder for block in prose_blocks
        )
        confidence = {None: 1.0}
        boost = {None: 1.0}
        weights = {}
        for element in self._page.elements:
            confidence[element], boost[element] = (
                confidence[element.parent],
                boost[element.parent],
            )
            for hint in self._hints.get(element, ()):
                boost[element] = max(boost[element], hint.boost)
                if element not in wrappers and not (
                    element in titled and hint.doubt < SURE
                ):
                    penalty = (
                        COMMENTS
                        if hint.doubt == SURE and element not in multi_paragraph
                        else hint.doubt
                    )
                    confidence[element] = min(
                        confidence[element],
                        1 - (min(penalty, SURE) if element in titled else penalty),
                    )
            weights[element] = confidence[element] * boost[element]
        return weights

    def furniture_beside(self, top_candidate: Element) -> set[Element]:
        """Return the penalized elements and their descendants, excluding the top candidate and its ancestors.

        A hint with a penalty below ``SURE`` is treated as a layout name and ignored if the top candidate or one of
        its ancestors also has it, or if its text scores well relative to the rest of the top candidate.
        """
        path = with_ancestors([top_candidate])
        penalized = [
            (element, hint)
            for element, hints in self._hints.items()
            for hint in hints
            if hint.doubt
        ]
        ambiguous = [
            (element, hint)
            for element, hint in penalized
            if hint.doubt < SURE and element.tag != "form"
        ]
        layout_hints = {hint for element, hint in ambiguous if element in path}

        def find_boilerplate() -> set[Element]:
            return with_descendants(
                self._page,
                {element for element, hint in penalized if hint not in layout_hints}
                - path,
            )

        if ambiguous:
            subtree = with_descendants(self._page, {top_candidate})
            scores = ContentScores(self._page, self._blocks)
            hint_points = Counter()
            for element, hint in ambiguous:
                if element in subtree and element in scores.chars:
                    hint_points[hint] += (
                        scores.points[element]
                        * (1 - scores.link_density(element))
                        * (1 - hint.doubt)
                    )
            content = subtree - find_boilerplate()
            content_points = sum(
                block.points
                for block in self._blocks
                if block.holder in content and block.tag != "h1"
            )
            layout_hints.update(
                hint
                for hint, points in hint_points.items()
                if points >= _LAYOUT_SHARE * content_points
            )
        return find_boilerplate()


class _ContentSelector:
    """Selects the content around the top candidate using unweighted scores."""

    def __init__(self, page: Page, blocks: list[TextBlock]):
        self._page = page
        self._scores = ContentScores(page, blocks)
        self._headlined = with_ancestors(
            block.holder for block in blocks if block.tag == "h1"
        )
        body_blocks = [block for block in blocks if not _COPYRIGHT.match(block.text)]
        self._has_prose = with_ancestors(
            block.holder for block in body_blocks if block.is_prose
        )
        self._has_sentence = with_ancestors(
            block.holder for block in body_blocks if block.text.endswith(_SENTENCE_ENDS)
        )
        self._children = {}
        for element in page.elements:
            if element in self._scores.chars:
                self._children.setdefault(element.parent, []).append(element)

    def starting_from(self, top_candidate: Element) -> set[Element]:
        """Return the elements to keep: the top candidate, its related siblings and their descendants, minus link lists.

        If they cover all of the parent's text, or the parent is inside an article, repeat for the parent's siblings.
        """
        if (
            top_candidate not in self._scores.chars
            or self._is_link_list(top_candidate)
            and top_candidate not in self._headlined
        ):
            return set()
        content_root = top_candidate
        while content_root and content_root.kind not in CONTENT_TAGS:
            content_root = content_root.parent
        selected, current, min_score = (
            {top_candidate},
            top_candidate,
            _FAIR_SHARE * self._scores.score.get(top_candidate, 0),
        )
        while current.parent:
            related = self._with_siblings(
                current,
                min_score,
                content_root is not None and content_root.kind == "article",
            )
            selected.update(node for node in related if node is not current)
            covers_parent = (
                sum(map(self._scores.chars.get, related))
                == self._scores.chars[current.parent]
            )
            if current is content_root or not (covers_parent or content_root):
                break
            current = current.parent
        for element in self._page.elements:
            if element.parent in selected and not self._is_link_list(element):
                selected.add(element)
        return selected

    def _with_siblings(
        self, element: Element, min_score: float, in_article: bool
    ) -> list[Element]:
        """Return the element and its related siblings.

        If the element has no headline, this includes the nearest preceding headline and the siblings in between.
        """
        siblings = self._children[element.parent]
        headline_positions = [
            node.number
            for node in siblings
            if node in self._headlined and node.number <= element.number
        ]
        intro_range = range(
            max(headline_positions, default=element.number), element.number
        )

        def is_related(sibling: Element) -> bool:
            if self._scores.link_density(sibling) >= _PROSE_LINKS:
                return False
            if sibling.number in intro_range:
                return True
            if element.kind in CONTENT_TAGS and sibling.kind != element.kind:
                return False
            if (
                sibling.tag in PARAGRAPH_TAGS
                or sibling.tag in GROUPING_TAGS
                or sibling.tag == "table"
            ):
                has_body_text = (
                    sibling in self._has_sentence or sibling in self._has_prose
                )
                return (
                    sibling.tag in HEADINGS
                    or has_body_text
                    or (in_article and sibling.tag != "p")
                )
            if sibling.tag == element.tag == "section" and (
                in_article or sibling in self._has_sentence
            ):
                return True
            has_same_class = (
                element.attributes.get("class")
                and sibling.attributes.get("class") == element.attributes["class"]
            )
            if sibling in self._has_prose:
                return (
                    bool(has_same_class)
                    or in_article
                    or self._scores.points[sibling] >= min_score
                )
            return self._scores.score.get(sibling, 0) >= max(min_score, _SOLID_SCORE)

        return [node for node in siblings if node is element or is_related(node)]

    def _is_link_list(self, element: Element) -> bool:
        if (
            element.block is not element
            or element.tag in PARAGRAPH_TAGS
            or element.tag in _CELL_TAGS
        ):
            return False
        lacks_prose = element in self._scores.chars and element not in self._has_prose
        return lacks_prose and self._scores.link_density(element) > _MENU_LINKS
