"""Convert texts to sets of word shingles and compute exact overlaps between them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit

from spanloom.llm.batches import lengths_to_offsets
from spanloom.llm.words import WordBatch, rolling_hashes

DEFAULT_SHINGLE_WIDTH = 5
JACCARD_THRESHOLD = 0.8

_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``."""

    threshold: Fraction
    width: int

    @classmethod
    def of(cls, threshold: float, width: int) -> JaccardSimilarity:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError("threshold must lie in (0, 1] and width be 1 or more")
        return cls(Fraction(threshold).limit_denominator(10**6), width)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle fingerprints in ascending order."""
        words = WordBatch.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingles = rolling_hashes(word_hashes, self.width).view(np.int64)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.width:
                yield rolling_hashes(word_hashes[start:end], max(end - start, 1)).view(
                    np.int64
                )
            else:
                sorted_shingles = np.sort(shingles[start : end - self.width + 1])
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]

    def needed_overlap(self, size_col: str, other_size_col: str) -> Column:
        """Return the minimum number of shingles two sets must share to match, given their size columns."""
        ratio = self.threshold / (1 + self.threshold)
        scaled = (col(size_col).cast("long") + col(other_size_col)) * ratio.numerator
        return call_function(
            "div", scaled + ratio.denominator - 1, lit(ratio.denominator)
        )


def hash_shingle_set(shingles: np.ndarray) -> bytes:
    return hashlib.sha256(shingles).digest()[:16]


def shared_counts(
    sets: Sequence[np.ndarray], rows: slice, columns: slice
) -> np.ndarray:
    """Compute pairwise intersection sizes between ``sets[rows]`` and ``sets[columns]``, ignoring self-pairs.

    Counts are summed from products of narrow incidence matrices, restricted to elements that occur in multiple sets.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    _, element_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    set_ids = set_ids[is_shared[element_ids]]
    column_ids = lengths_to_offsets(is_shared)[element_ids[is_shared[element_ids]]]
    counts = np.zeros((len(sets[rows]), len(sets[columns])), np.int64)
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, _MATRIX_COLUMNS):
        in_block = (start <= column_ids) & (column_ids < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, n_shared - start)), np.float32
        )
        incidence[set_ids[in_block], column_ids[in_block] - start] = 1
        counts += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return counts
