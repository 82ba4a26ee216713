"""Scan texts for license notices and SPDX tags in a single pass, using an Aho-Corasick automaton over their words."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spanloom.llm.batches import add_computed_columns
from spanloom.llm.license_expressions import (
    UNKNOWN_RESTRICTION,
    LicenseTerms,
    evaluate_postfix,
    get_restriction_score,
    to_postfix,
)
from spanloom.llm.tables import sanitize_text
from spanloom.llm.words import NOT_ALPHANUMERIC, WordBatch

# Notice phrases (lowercase, without punctuation) mapped to their license labels.
CORE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = {
    **CORE_NOTICES,
    "all rights reserved": "all-rights-reserved",
    "apache license 2 0": "apache-2",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution 3 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
SPDX_TAG = "spdx license identifier"
MALFORMED_TAG = "malformed-tag"


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES, column: str = "text"
) -> DataFrame:
    """Add ``n_words``, license ``mentions``, their sorted distinct ``labels``, and the text's ``restriction`` score.

    Text is tokenized on ASCII punctuation, whitespace and control characters, with A-Z lowercased. Each mention has
    the zero-based index of its first ``word``, the matched ``phrase``, its ``labels`` and a ``restriction`` score from
    0 to 1. For an SPDX tag, the labels and score come from the expression that follows it. All mentions apply, even
    overlapping ones, so the text's score is their maximum, or 0 if there are none.

    Null text is treated as empty, and long texts are not truncated. Rows are processed independently, so duplicates
    are preserved and empty input gives empty output. Other columns pass through unless an output column replaces them.
    """
    notice_terms = {
        phrase: LicenseTerms({label}, get_restriction_score(label))
        for phrase, label in notices.items()
    }

    def scan_batch(text: pa.Array) -> Sequence:
        matcher = ahocorasick.Automaton()
        for phrase in (*notice_terms, SPDX_TAG):
            matcher.add_word(f" {phrase} ", phrase)
        matcher.make_automaton()
        words = WordBatch.of(pc.ascii_lower(text), NOT_ALPHANUMERIC)
        mentions = _find_mentions(words, matcher, notice_terms)
        labels = [
            sorted(
                {
                    label
                    for _, _, mention_labels, _ in matches
                    for label in mention_labels
                }
            )
            for matches in mentions
        ]
        restrictions = [
            max((restriction for *_, restriction in matches), default=0.0)
            for matches in mentions
        ]
        return np.diff(words.bounds), mentions, labels, restrictions

    mention_type = (
        "struct<word: long, phrase: string, labels: array<string>, restriction: double>"
    )
    schema = f"n_words long, mentions array<{mention_type}>, labels array<string>, restriction double"
    return add_computed_columns(docs, [sanitize_text(column)], scan_batch, schema)


def _find_mentions(
    words: WordBatch,
    matcher: ahocorasick.Automaton,
    notice_terms: Mapping[str, LicenseTerms],
) -> list[list[tuple]]:
    """Return each text's mentions sorted by position, using one pass of the automaton over the whole batch."""
    word_offsets, joined_words = words.spaced()
    raw_text = words.data.tobytes().decode("latin-1")
    bounds = words.bounds
    offsets = words.offsets
    mentions = [[] for _ in bounds[1:]]
    for end, phrase in matcher.iter(" " + joined_words.decode("latin-1")):
        start_word, end_word = np.searchsorted(
            word_offsets, [end - len(phrase) - 1, end]
        )
        row = np.searchsorted(bounds, start_word, "right") - 1
        if end_word <= bounds[row + 1]:
            terms = notice_terms.get(phrase) or _parse_spdx_tag(
                raw_text, words.ends[end_word - 1], offsets[row + 1]
            )
            mentions[row].append(
                (
                    start_word - bounds[row],
                    phrase,
                    sorted(terms.labels),
                    terms.restriction,
                )
            )
    return [sorted(matches) for matches in mentions]


def _parse_spdx_tag(text: str, start: int, end: int) -> LicenseTerms:
    postfix = to_postfix(text, start + text.startswith(":", start, end), end)
    return (
        evaluate_postfix(postfix)
        if postfix
        else LicenseTerms({MALFORMED_TAG}, UNKNOWN_RESTRICTION)
    )
