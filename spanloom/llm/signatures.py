"""One-permutation MinHash signatures and LSH banding.

One-permutation hashing (Li, Owen and Zhang, NIPS 2012) hashes each shingle once, splits the hash range into bins and
keeps the minimum of each bin. Short texts leave some bins empty. Optimal densification (Shrivastava, ICML 2017) fills
each empty bin from the first non-empty bin in a random probe order that is specific to that bin and shared by all
texts. Two texts then collide in any given bin with probability equal to their Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from spanloom.llm.words import mix64

MISS_RATE = 1e-6

_USUAL_BANDS, _MAX_BAND_BINS = 32, 16
_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_minhash_signatures(sets: Sequence[np.ndarray], n_bins: int) -> np.ndarray:
    """Return a signature of ``n_bins`` minima per fingerprint set. The signature of an empty set is undefined."""
    sizes = np.array([len(shingles) for shingles in sets])
    permuted = mix64(np.concatenate(sets).view(np.uint64))
    bins = ((permuted >> 32) * n_bins >> 32).view(np.int64)
    minima = np.full((len(sets), n_bins), _EMPTY_BIN)
    np.minimum.at(
        minima.ravel(),
        np.repeat(np.arange(len(sets)) * n_bins, sizes) + bins,
        permuted >> 1,
    )

    signatures, (set_ids, empty_bins) = minima.copy(), np.nonzero(
        (minima == _EMPTY_BIN) & (sizes > 0)[:, None]
    )
    probe_keys = mix64(mix64(np.arange(1, n_bins**2 + 1, dtype=np.uint64))).reshape(
        n_bins, n_bins
    )
    for source_bins in np.argsort(probe_keys, axis=0):
        signatures[set_ids, empty_bins] = fill_values = minima[
            set_ids, source_bins[empty_bins]
        ]
        set_ids = set_ids[fill_values == _EMPTY_BIN]
        empty_bins = empty_bins[fill_values == _EMPTY_BIN]
        if not len(empty_bins):
            break
    return signatures


@dataclass(frozen=True)
class LSHBanding:
    """Two sets share a bucket if their signatures match in all ``n_bins`` bins of any of the ``n_bands`` bands."""

    n_bands: int
    n_bins: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float = MISS_RATE
    ) -> LSHBanding:
        """The widest bands, about thirty, with which at most ``miss_rate`` of the pairs at the threshold never meet."""
        if not 0 < miss_rate < 1:
            raise ValueError("miss_rate must lie in (0, 1)")
        if threshold == 1:
            return cls(1, _MAX_BAND_BINS)
        n_bins = min(
            max(
                math.floor(math.log(1 - miss_rate ** (1 / _USUAL_BANDS), threshold)), 1
            ),
            _MAX_BAND_BINS,
        )
        return cls(math.ceil(math.log(miss_rate, 1 - threshold**n_bins)), n_bins)

    def buckets(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per set with its bucket key for each band. Buckets are never shared across bands."""
        bands = compute_minhash_signatures(sets, self.n_bands * self.n_bins).reshape(
            len(sets), self.n_bins, self.n_bands
        )
        keys = np.arange(self.n_bands, dtype=np.uint64)
        for bin_index in range(self.n_bins):
            keys = mix64(mix64(keys) ^ bands[:, bin_index])
        return keys.view(np.int64)
