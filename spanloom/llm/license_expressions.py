"""SPDX licence expressions such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``."""

from __future__ import annotations

import re
import sys
from typing import NamedTuple

# Restriction score per license family, from 0 (unrestricted) to 1 (no reuse). The longest matching prefix is used.
RESTRICTION_SCORES = {
    **dict.fromkeys(["0bsd", "cc0", "public-domain", "unlicense", "wtfpl"], 0.0),
    **dict.fromkeys(
        [
            "apache",
            "bsd",
            "bsl",
            "cc-by",
            "curl",
            "isc",
            "mit",
            "ncsa",
            "postgresql",
            "zlib",
        ],
        0.2,
    ),
    **dict.fromkeys(["cddl", "epl", "lgpl", "mpl"], 0.4),
    **dict.fromkeys(["agpl", "cc-by-sa", "eupl", "gfdl", "gpl"], 0.6),
    **dict.fromkeys(["busl", "cc-by-nc", "cc-by-nd"], 0.8),
    **dict.fromkeys(["all-rights-reserved", "proprietary", "unlicensed"], 1.0),
}
UNKNOWN_RESTRICTION = 0.8
# A license exception relaxes the restrictions but never removes them entirely.
EXCEPTION_FACTOR = 0.75

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
# Identifiers outside the known families must have a version or be an SPDX reference, exception or NOASSERTION.
_UNKNOWN_IDENTIFIER = re.compile(
    r"[a-z].*-\d.*|(?:license|document|addition)ref-.+|.+-(?:exception|note)|noassertion"
)
_FAMILY_END = re.compile(r"$|[-+]|v?\d")
_VERSION_NOISE = re.compile(r"(?<=\d)\.0(?![.\d])|-only$|-or-later$|\+$")


class LicenseTerms(NamedTuple):
    """A set of license labels and the restriction score of the most permissive choice they allow."""

    labels: set[str]
    restriction: float


def _match_license_families(label: str) -> list[str]:
    return [
        family
        for family in RESTRICTION_SCORES
        if label.startswith(family) and _FAMILY_END.match(label, len(family))
    ]


def get_restriction_score(label: str) -> float:
    return RESTRICTION_SCORES.get(
        max(_match_license_families(label), key=len, default=None), UNKNOWN_RESTRICTION
    )


def is_license_identifier(token: str) -> bool:
    """Return whether a token is a license or exception identifier rather than prose such as "later" or "the"."""
    return bool(_match_license_families(token) or _UNKNOWN_IDENTIFIER.fullmatch(token))


def to_postfix(text: str, position: int = 0, end: int = sys.maxsize) -> list[str]:
    """Convert the expression at ``position`` in lowercase text to postfix, using the shunting-yard algorithm.

    Parsing stops at the first token that can't continue the expression, such as a comment terminator. If an operand
    or closing parenthesis is still expected, the expression is malformed and the result is empty. If prose appears in
    place of an operand, as in "GPL-2.0 or later", the operator is treated as prose too, and the last complete
    expression before it is returned.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    last_complete = (0, [])
    while match := _TOKEN.match(text, position, end):
        token, position = match[1], match.end()
        if expects_operand == (token in _PRECEDENCE or token == ")") or (
            token == ")" and not depth
        ):
            break
        if token == "(":
            operator_stack.append(token)
            depth += 1
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif token in _PRECEDENCE:
            last_complete = (
                last_complete if depth else (len(output), operator_stack[::-1])
            )
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif is_license_identifier(token):
            output.append(token)
            expects_operand = False
        else:
            return output[: last_complete[0]] + last_complete[1]
    return [] if expects_operand or depth else output + operator_stack[::-1]


def evaluate_postfix(postfix: list[str]) -> LicenseTerms:
    """Evaluate a postfix license expression to its labels and restriction score.

    ``AND`` takes the higher score, ``OR`` takes the lower, and ``WITH`` discounts its left operand. Labels are
    normalized by stripping ``.0``, ``-only`` and ``-or-later``, so a tag and a notice for the same license match.
    """
    stack: list[LicenseTerms] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            label = _VERSION_NOISE.sub("", token)
            stack.append(LicenseTerms({label}, get_restriction_score(label)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(LicenseTerms(left.labels, left.restriction * EXCEPTION_FACTOR))
        else:
            left.labels.update(right.labels)
            stack.append(
                LicenseTerms(
                    left.labels,
                    (max if token == "and" else min)(
                        left.restriction, right.restriction
                    ),
                )
            )
    return stack.pop()
