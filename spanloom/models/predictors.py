"""The predictor interface for batch inference, and a rule-based stub for dry runs."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial

from spanloom.formats import CHAT_PROMPT

# Takes a batch of prompts and an optional limit on new tokens. Returns one completion per prompt, without the prompt.
Predictor = Callable[[list[str], int | None], Sequence[str]]


def predictor_name(make_predictor: Callable[[], Predictor]) -> str:
    """Return a name for the predictor factory that is stable across runs."""
    if isinstance(make_predictor, partial):
        return f"{predictor_name(make_predictor.func)}{make_predictor.args}{make_predictor.keywords}"
    factory = (
        make_predictor
        if hasattr(make_predictor, "__qualname__")
        else type(make_predictor)
    )
    return f"{factory.__module__}:{factory.__qualname__}"


def digit_tagger() -> Predictor:
    """Return a stub predictor that echoes a chat prompt's passage with each run of ASCII digits tagged as ``time``."""
    prefix, suffix = CHAT_PROMPT.split("${passage}")
    digits = re.compile("[0-9]+")

    def predict(prompts: list[str], max_new_tokens: int | None) -> list[str]:
        return [
            digits.sub(
                r"{{time:\g<0>}}", prompt.removeprefix(prefix).removesuffix(suffix)
            )
            for prompt in prompts
        ]

    return predict
