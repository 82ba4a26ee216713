"""Tests for license notice detection and SPDX expression parsing on synthetic texts."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from spanloom.llm.license_expressions import (
    evaluate_postfix,
    get_restriction_score,
    to_postfix,
)
from spanloom.llm.licenses import CORE_NOTICES, scan_licenses
from tests.helpers import as_dicts, as_tuples
from tests.llm import brute_force
from tests.llm.helpers import documents


@pytest.mark.parametrize(
    ("text", "postfix"),
    [
        ("a or b and c with d", "a b c d with and or"),
        ("(a or b) and c */ more", "a b or c and"),
        ("a and b and c. or d", "a b and c and"),
        ("gpl-2.0+) prose", "gpl-2.0+"),
        ("a or later", "a"),
        ("a or b and the rest", "a b or"),
        ("(a or b) and (c or anything-else)", "a b or"),
        ("a\nor b", "a"),
        ("(" * 5000 + "a" + ")" * 5000, "a"),
        *[
            (malformed, "")
            for malformed in ("", "a or", "(a", "and a", "()", "see below")
        ],
    ],
    ids=lambda value: value[:20],
)
def test_to_postfix_respects_precedence_and_ignores_trailing_text(text, postfix):
    text, postfix = (
        re.sub(r"\b[a-d]\b", r"\g<0>-1", template) for template in (text, postfix)
    )
    assert to_postfix(text) == postfix.split()


def reference_parse_expression(tokens, operators=("or", "and", "with")):
    """Consume the leading expression from ``tokens`` and return its labels and restriction score."""
    if not operators:
        if (token := tokens.pop(0)) != "(":
            return {token}, get_restriction_score(token)
        inner = reference_parse_expression(tokens)
        _ = tokens.pop(0)
        return inner
    labels, restriction = reference_parse_expression(tokens, operators[1:])
    while tokens and tokens[0] == operators[0]:
        operator, (right_labels, right_restriction) = tokens.pop(
            0
        ), reference_parse_expression(tokens, operators[1:])
        scores = {
            "or": min(restriction, right_restriction),
            "and": max(restriction, right_restriction),
            "with": 0.75 * restriction,
        }
        labels = labels if operator == "with" else labels | right_labels
        restriction = scores[operator]
    return labels, restriction


def test_random_expressions_match_recursive_descent_reference():
    rng = random.Random(0)

    def generate_expression(depth):
        if not depth or rng.random() < 0.2:
            return [
                rng.choice(["mit", "gpl-3", "mpl-2", "cc0-1", "other-1"]),
                *rng.choice([[], ["with", "x-note"]]),
            ]
        compound = [
            *generate_expression(depth - 1),
            rng.choice(["and", "or"]),
            *generate_expression(depth - 1),
        ]
        return rng.choice([compound, ["(", *compound, ")"]])

    for tokens in (generate_expression(5) for _ in range(500)):
        text = " ".join(tokens) + rng.choice(["", " or later", " and the rest", " */"])
        assert evaluate_postfix(to_postfix(text)) == reference_parse_expression(tokens)


@pytest.mark.parametrize(
    ("text", "labels", "restriction"),
    [
        ("mit or gpl-3.0-or-later", "gpl-3 mit", 0.2),
        ("mit and gpl-3.0-only", "gpl-3 mit", 0.6),
        ("gpl-2.0+ with classpath-exception-2.0", "gpl-2", 0.45),
        ("cc0-1.0 or mit and cc-by-nc-sa-4.0", "cc-by-nc-sa-4 cc0-1 mit", 0.0),
        (
            "(cc0-1.0 or lgpl-2.1) and licenseref-mine",
            "cc0-1 lgpl-2.1 licenseref-mine",
            0.8,
        ),
    ],
)
def test_expression_score_uses_least_restrictive_alternative(text, labels, restriction):
    assert evaluate_postfix(to_postfix(text)) == (
        set(labels.split()),
        pytest.approx(restriction),
    )


def test_mention_positions_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "cc by",
        "CC-BY-NC",
        "nc",
        "Under the",
        "MIT\nlicense",
        "Apache License, Version 2",
        "é",
        "_",
        "\xa0",
        "0",
    ]
    separators = [" ", " ", ". ", ""]
    texts = [
        "".join(
            fragment + rng.choice(separators)
            for fragment in rng.choices(fragments, k=n % 12)
        )
        for n in range(600)
    ]
    texts += [None, "cc", "by nc", "filler " * 100_000 + "cc by nc"]
    for row in as_dicts(
        scan_licenses(documents(spark, enumerate(texts)), CORE_NOTICES)
    ):
        matches = [(mention["word"], mention["phrase"]) for mention in row["mentions"]]
        assert (row["n_words"], matches) == brute_force.find_phrase_positions(
            row["text"], CORE_NOTICES
        )


def test_restriction_score_combines_spdx_tags_and_notices(spark):
    texts = [
        "é // SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;",
        "SPDX-License-Identifier: MIT\nAll rights reserved.",
        "SPDX-License-Identifier:",
        "mit",
        "SPDX-License-Identifier: GPL-2.0 or later",
        "SPDX-License-Identifier: MIT and the rest is yours",
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (5, texts[5]), (None, None)]
    ).withColumn("labels", lit(0))
    assert as_tuples(
        scan_licenses(docs_df.coalesce(1)).select("doc_id", "labels", "restriction")
    ) == [
        (None, [], 0.0),
        (0, ["apache-2", "mit"], 0.2),
        (1, ["all-rights-reserved", "mit"], 1.0),
        (2, ["malformed-tag"], 0.8),
        (3, [], 0.0),
        (4, ["gpl-2"], 0.6),
        *[(5, ["mit"], 0.2)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert as_tuples(scan_licenses(documents(spark, []))) == []
