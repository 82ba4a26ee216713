"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spanloom.llm.batches import (
    expand_run_lengths,
    pack_binary_array,
    unpack_binary_array,
)

WHITESPACE_BYTES = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


@dataclass(frozen=True)
class WordBatch:
    """Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at byte ``offsets[t]`` and word ``bounds[t]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE_BYTES) -> WordBatch:
        offsets, data = unpack_binary_array(texts)
        in_word = np.frombuffer(
            data.tobytes().translate(
                bytes(code not in separators for code in range(256))
            ),
            bool,
        )
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across machines."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self._load(self.starts, lengths))
            + lengths.astype(np.uint64) * _GOLDEN
        )
        long_words = np.flatnonzero(lengths > 8)
        run_indices, positions = expand_run_lengths((lengths[long_words] - 1) // 8)
        word_indices = long_words[run_indices]
        byte_offsets = 8 * (positions + 1)
        blocks = self._load(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(blocks + byte_offsets.astype(np.uint64) * _GOLDEN),
        )
        return mix64(hashes)

    def stems(self, length: int) -> np.ndarray:
        """Return the first ``length`` bytes of each word (at most eight), packed into an integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, length))

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based ids. The ids are only comparable within this batch."""
        return self.listed().dictionary_encode().indices.to_numpy() + 1

    def spaced(self) -> tuple[np.ndarray, bytes]:
        """Concatenate the words with one space after each, returning the word offsets and the resulting bytes."""
        offsets, data = unpack_binary_array(self.listed())
        return (
            offsets + np.arange(len(offsets)),
            np.insert(data, offsets[1:], ord(" ")).tobytes(),
        )

    def listed(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        with_gaps = pack_binary_array(
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
            self.data,
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        padded = np.append(self.data, np.zeros(8, np.uint8))
        sliding_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return sliding_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every ``window_size`` consecutive words, in ``log(window_size)`` passes."""
    if window_size == 1:
        return hashes
    half = window_size // 2
    half_hashes = rolling_hashes(hashes, half)
    window_hashes = (
        half_hashes[:-half] * pow(_GOLDEN, half, 1 << 64) + half_hashes[half:]
    )
    return (
        window_hashes[:-1] * _GOLDEN + hashes[window_size - 1 :]
        if window_size % 2
        else window_hashes
    )
