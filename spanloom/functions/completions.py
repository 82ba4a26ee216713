"""Parse raw completions, where ``output_ids`` holds ``prompt_tokens`` prompt IDs followed by the generated IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    greatest,
    least,
    lit,
    nullif,
    when,
)

from spanloom.formats import EOS_ID
from spanloom.functions.basics import ColumnOrName

FAILED = "failed"
FINISHED = "finished"
CUT = "cut"


def _prompt_length() -> Column:
    return least(greatest("prompt_tokens", lit(0)), array_size("output_ids"))


def prompt_ids() -> Column:
    return F.slice("output_ids", 1, _prompt_length())


def new_ids() -> Column:
    return F.slice(
        "output_ids", _prompt_length() + 1, array_size("output_ids") - _prompt_length()
    )


def answer_tokens(generated_ids: ColumnOrName, eos_id: int = EOS_ID) -> Column:
    """Count the generated tokens before the first EOS token. Returns null if there is no EOS token."""
    return nullif(array_position(generated_ids, eos_id), lit(0)) - 1


def outcome(generated_ids: ColumnOrName, eos_id: int = EOS_ID) -> Column:
    """Classify a completion as ``finished`` (contains EOS), ``cut`` (truncated before EOS) or ``failed`` (no tokens)."""
    return (
        when(array_contains(generated_ids, eos_id), FINISHED)
        .when(array_size(generated_ids) > 0, CUT)
        .otherwise(FAILED)
    )
