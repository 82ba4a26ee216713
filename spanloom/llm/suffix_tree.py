"""In-memory subtrees of a sparse word-level suffix tree, used to find repeated windows."""

from __future__ import annotations

import numpy as np

from spanloom.llm.words import WordBatch


class SuffixSubtree:
    """A compacted trie over rows of symbols, stored as sorted leaves and their longest common prefix (LCP) array.

    An internal node of depth ``d`` is a maximal run of leaves whose adjacent LCPs are all at least ``d``.
    """

    def __init__(self, paths: np.ndarray):
        paths = np.pad(paths, [(0, 0), (0, 1)])
        self.leaves = np.argsort(paths.view(f"V{paths[0].nbytes}").ravel())
        mismatches = paths[self.leaves[1:]] != paths[self.leaves[:-1]]
        mismatches[:, -1] = True
        self.fork_depths = mismatches.argmax(axis=1)

    def nodes(self, depth: int) -> np.ndarray:
        """Return, for each row, the id of the shallowest node on its path that is at least ``depth`` symbols deep."""
        node_ids = np.zeros(len(self.leaves), np.int64)
        node_ids[self.leaves[1:]] = np.cumsum(self.fork_depths < depth)
        return node_ids


def find_repeated_windows(
    words: WordBatch, anchor_offsets: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Flag each segment's windows that also occur, at the same offset from the anchor, in a document with a smaller id.

    ``words`` holds the segments sorted by document id; each segment's suffix starts ``anchor_offsets`` words in. The
    leaves under a deep node of the suffix tree share a right-maximal repeat, and a second tree over the preceding
    words, reversed, gives its extent to the left. A window is repeated if it lies within both extents.
    """
    symbols = words.symbols()
    starts = words.bounds[:-1]
    ends = words.bounds[1:]
    n_windows = ends - starts - window + 1
    max_offset = int(anchor_offsets.max())

    def gather_paths(steps: np.ndarray) -> np.ndarray:
        positions = (starts + anchor_offsets)[:, None] + steps
        return symbols.take(positions, mode="clip") * (
            (starts[:, None] <= positions) & (positions < ends[:, None])
        )

    forward_tree = SuffixSubtree(gather_paths(np.arange(window)))
    backward_tree = SuffixSubtree(gather_paths(-1 - np.arange(max_offset)))
    is_repeated = np.zeros((len(anchor_offsets), n_windows.max()), bool)
    for n_before in range(max_offset + 1):
        rows = np.flatnonzero(
            (n_before <= anchor_offsets) & (anchor_offsets - n_before < n_windows)
        )
        window_keys = (
            forward_tree.nodes(window - n_before) * len(anchor_offsets)
            + backward_tree.nodes(n_before)
        )[rows]
        _, first_idx, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        is_repeated[rows, anchor_offsets[rows] - n_before] = (
            doc_ids[rows] > doc_ids[rows[first_idx]][inverse]
        )
    return is_repeated
