"""Scoring hints from an element's tag, ARIA role and class/id names. Hints adjust scores but remove nothing directly."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

from spanloom.llm.html_tree import CONTENT_TAGS, HEADINGS, Element

# Fraction of its points a paragraph loses inside user comments, definite boilerplate and likely boilerplate.
COMMENTS, SURE, LIKELY = 1.0, 0.98, 0.9
CONTENT_BOOST = 4

# Tags that render no body text, followed by tags, ARIA roles and class/id words that indicate boilerplate.
_CONTROL_TAGS = set(
    "audio button canvas label object select svg template video".split()
)
_TAG_PENALTIES = {
    **dict.fromkeys("aside dialog footer menu nav".split(), SURE),
    "form": LIKELY,
}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_WORD_PENALTIES = {
    **dict.fromkeys("comment comments disqus replies reply respond".split(), COMMENTS),
    **dict.fromkeys(
        "ad ads adsense advert adverts advertisement advertising breadcrumb breadcrumbs consent cookie cookies "
        "copyright disclaimer footer gdpr masthead nav navbar navigation newsletter pager pagination popup promo "
        "signup sponsor sponsored subscribe toolbar topbar".split(),
        SURE,
    ),
    **dict.fromkeys(
        "alert aside banner foot menu modal notice recommended related share sharing sidebar social widget".split(),
        LIKELY,
    ),
}
# Inside an article these words refer to content, such as the header with its headline or a paper's discussion section.
_OUTSIDE_ARTICLE_PENALTIES = {
    **_WORD_PENALTIES,
    **dict.fromkeys(["discussion", "header", "responses"], SURE),
}
_CONTENT_WORDS = set("article blog body content entry main post story text".split())
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Generic container and position words, and modifier classes such as "has-sidebar", don't describe an element's content.
_CONTAINER_WORDS = (
    "area bar block box container form list slot unit wrap wrapper".split()
)
_NEUTRAL_WORDS = {
    *_CONTAINER_WORDS,
    *"bottom inner left outer primary right secondary top".split(),
}
_QUALIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_STATE_SUFFIXES = ("-closed", "-disabled", "-enabled", "-free", "-open")

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Affixes to strip from names with no word separator, such as "sitefooter" and "commentlist".
_AFFIXES = re.compile(
    rf"^(?:main|page|site|top)(?=...)|(?<=..)(?:{'|'.join(_CONTAINER_WORDS)})$"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Hint(NamedTuple):
    """The penalty (``doubt``) and ``boost`` for one tag or ``name``, and whether it marks an article.

    A match is ``partial`` if the name also contains other words, as in "related-work", so it may be a false positive.
    """

    name: str
    doubt: float = 0.0
    boost: float = 1.0
    partial: bool = False
    is_article: bool = False


def is_unread(element: Element) -> bool:
    """Return whether the element is hidden, a UI control, or inline and clearly marked as boilerplate (e.g. an ad)."""
    attributes = element.attributes
    if element.tag in _CONTROL_TAGS:
        return True
    if not attributes or element.kind in ("html", "body", "main"):
        return False
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if element.block is not element and any(
        hint.doubt >= SURE and not hint.partial
        for hint in get_element_hints(element, True)
    ):
        return True
    return bool(_HIDDEN_STYLE.search(attributes.get("style", "")))


def get_element_hints(
    element: Element, in_article: bool, is_section: bool = False
) -> list[Hint]:
    """Return the element's non-neutral hints.

    Skips heading and section names that may just describe the topic, and names inside code, which are used for
    syntax highlighting.
    """
    tag = element.tag
    attributes = element.attributes
    hints = []
    if element.kind in CONTENT_TAGS:
        hints.append(Hint(f"<{element.kind}>", boost=CONTENT_BOOST, is_article=True))
    elif (
        tag in _TAG_PENALTIES
        or (tag == "header" and not in_article)
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        hints.append(Hint(f"<{tag}>", _TAG_PENALTIES.get(tag, SURE)))
    elif (label := attributes.get("aria-label", "").lower()) in _WORD_PENALTIES:
        hints.append(Hint(label, _WORD_PENALTIES[label]))
    if not attributes or element.kind in ("html", "body", "main") or element.in_code:
        return hints

    for attribute in (
        ("class", "itemprop") if tag in HEADINGS else ("class", "itemprop", "id")
    ):
        for hint in _get_name_hints(attributes.get(attribute, ""), in_article):
            may_be_topic = (
                hint.doubt < COMMENTS
                if attribute == "id"
                else tag == "section" and hint.doubt < SURE
            )
            if not (is_section and hint.partial and may_be_topic):
                hints.append(hint)
    return hints


@lru_cache(maxsize=4096)
def _get_name_hints(names: str, in_article: bool) -> tuple[Hint, ...]:
    """Return the hints for a whitespace-separated list of names.

    A single definite boilerplate word sets a name's penalty. Likely boilerplate words and content words count in
    proportion to their share of the name.
    """
    word_penalties = _WORD_PENALTIES if in_article else _OUTSIDE_ARTICLE_PENALTIES
    hints = []
    for name in names.split():
        parts = [part.lower() for part in _NAME_WORD.findall(name)]
        parts = ["".join(parts)] if "".join(parts) in word_penalties else parts
        words = [
            part if part in word_penalties else _AFFIXES.sub("", part)
            for part in parts
            if part not in _NEUTRAL_WORDS
        ]
        if (
            not words
            or name.startswith(_QUALIFIER_PREFIXES)
            or name.endswith(_STATE_SUFFIXES)
        ):
            continue
        is_article = not _ARTICLE_WORDS.isdisjoint(words)
        penalties = [
            (_WORD_PENALTIES if is_article else word_penalties).get(word, 0.0)
            for word in words
        ]
        penalty = (
            max(penalties) if max(penalties) >= SURE else sum(penalties) / len(words)
        )
        if penalty:
            hints.append(Hint(name, penalty, partial=not all(penalties)))
        elif n_content := sum(word in _CONTENT_WORDS for word in words):
            hints.append(
                Hint(
                    name,
                    boost=CONTENT_BOOST ** (n_content / len(words)),
                    is_article=is_article,
                )
            )
    return tuple(hints)
