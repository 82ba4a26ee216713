"""Represent text batches as code point arrays so tasks can scan characters with NumPy instead of Python loops."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# One past the largest Unicode code point. Appended to every text to prevent matches across text boundaries.
SEPARATOR = 0x110000
SPANS_SCHEMA = "array<struct<start: int, type: string, entity: string>>"

_CODE_POINT_BITS = 21
_CHUNK_CHARACTERS = 1 << 17
_CHUNK_WORDS = 1 << 14
# Number of code points that fit in a signed 64-bit integer.
_PREFIX_CODE_POINTS = 3


def iter_chunk_slices(
    texts: Sequence[str], chunk_size: int = _CHUNK_CHARACTERS
) -> Iterator[slice]:
    """Yield slices of whole texts totaling about ``chunk_size`` characters each, to bound a task's memory usage."""
    start = size = 0
    for stop, text in enumerate(texts, 1):
        size += len(text) + 1
        if size >= chunk_size or stop == len(texts):
            yield slice(start, stop)
            start, size = stop, 0


def split_lines(
    texts: pa.StringArray, no_split_before: Sequence[int] = ()
) -> pa.ListArray:
    """Split each text into lines (zero-copy), keeping line feeds. Never split before a byte in ``no_split_before``."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    utf8 = np.frombuffer(data, np.uint8)[text_offsets[0] : text_offsets[-1]]
    starts = np.flatnonzero(utf8[:-1] == ord("\n")) + 1
    starts = starts[~np.isin(utf8[starts], no_split_before)] + text_offsets[0]
    line_offsets = np.sort(np.concatenate([text_offsets, starts])).astype(np.int32)
    lines = pa.StringArray.from_buffers(
        line_offsets.size - 1, pa.py_buffer(line_offsets), data
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(line_offsets, text_offsets).astype(np.int32), lines
    )


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a separator after each text, and the ``len(texts) + 1`` offsets."""
    code_points = np.frombuffer(
        "\0".join([*texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    code_points[offsets[1:] - 1] = SEPARATOR
    return code_points, offsets


def build_span_lists(
    starts: np.ndarray, types: pa.Array, entities: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build one ``SPANS_SCHEMA`` list per text. ``starts`` holds the entities' batch positions in ascending order."""
    relative_starts = (
        starts - offsets[np.searchsorted(offsets, starts, side="right") - 1]
    )
    spans = pa.StructArray.from_arrays(
        [relative_starts.astype(np.int32), types, entities], ["start", "type", "entity"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )


class LongestMatcher:
    """Greedy left-to-right longest-match segmenter, using a trie traversal vectorized over all text positions."""

    def __init__(self, words: Sequence[str]):
        code_points, offsets = to_code_points(words)
        word_ids = np.flatnonzero(np.diff(offsets) > 1)
        positions = offsets[word_ids]
        nodes = np.zeros_like(word_ids)
        self._levels = []
        while word_ids.size:
            nodes, edges = pd.factorize(
                nodes << _CODE_POINT_BITS | code_points[positions]
            )
            is_terminal = code_points[positions + 1] == SEPARATOR
            word_id_by_node = np.full(edges.size, -1)
            word_id_by_node[nodes[is_terminal]] = word_ids[is_terminal]
            self._levels.append((pd.Index(edges), word_id_by_node))
            word_ids = word_ids[~is_terminal]
            positions = positions[~is_terminal] + 1
            nodes = nodes[~is_terminal]
        # Every position looks up the first trie level, so use a dense array for it instead of a hash table.
        self._first_node = np.full(SEPARATOR + 1, -1)
        for edges, _ in self._levels[:1]:
            self._first_node[edges] = np.arange(edges.size)

    def segment(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's start position and word index. An index of -1 marks a single unmatched character."""
        word_ids = np.full(code_points.size, -1)
        ends = np.arange(1, code_points.size + 1)
        active = ends - 1
        nodes = self._first_node[code_points]
        for depth, (edges, word_id_by_node) in enumerate(self._levels):
            if depth:
                nodes = edges.get_indexer(
                    nodes << _CODE_POINT_BITS | code_points[depth:][active]
                )
            prefix_matches = np.flatnonzero(nodes >= 0)
            if not prefix_matches.size:
                break
            active = active[prefix_matches]
            nodes = nodes[prefix_matches]
            node_word_ids = word_id_by_node[nodes]
            full_matches = np.flatnonzero(node_word_ids >= 0)
            match_starts = active[full_matches]
            word_ids[match_starts], ends[match_starts] = node_word_ids[
                full_matches
            ], match_starts + (depth + 1)
        return _greedy_segment(code_points, word_ids, ends)


class SortedMatcher:
    """A slower, more compact alternative to ``LongestMatcher`` that uses 4 bytes per character and 20 per word.

    Words must be sorted by code point, so that those sharing a prefix form a contiguous range that acts as a trie node.
    """

    def __init__(self, words: pa.StringArray):
        self._starts = np.append(
            0, np.cumsum(pc.utf8_length(words).to_numpy() + 1, dtype=np.int64)
        )
        # Symbols are code points plus one, with 0 as the terminator, so a prefix sorts before any longer word.
        self._symbols = np.zeros(self._starts[-1], np.int32)
        for chunk_start in range(0, len(words), _CHUNK_WORDS):
            code_points, _ = to_code_points(
                words[chunk_start : chunk_start + _CHUNK_WORDS].to_pylist()
            )
            self._symbols[self._starts[chunk_start] :][: code_points.size] = (
                code_points + 1
            ) % (SEPARATOR + 1)
        self._heads = np.zeros(len(words), np.int64)
        for depth in range(_PREFIX_CODE_POINTS):
            positions = np.minimum(self._starts[:-1] + depth, self._starts[1:] - 1)
            self._heads = self._heads << _CODE_POINT_BITS | self._symbols[positions]

    def segment(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's start position and word index. An index of -1 marks a single unmatched character."""
        word_ids = np.full(code_points.size, -1)
        ends = np.arange(1, code_points.size + 1)
        active, prefix, depth = ends - 1, np.zeros(code_points.size, np.int64), 0
        while active.size:
            symbol = code_points[active + depth] + 1
            if depth < _PREFIX_CODE_POINTS:
                prefix, shift = (
                    prefix << _CODE_POINT_BITS | symbol,
                    _CODE_POINT_BITS * (_PREFIX_CODE_POINTS - 1 - depth),
                )
                low, high = (
                    np.searchsorted(self._heads, bound << shift)
                    for bound in (prefix, prefix + 1)
                )
            else:
                low, high = (
                    self._bisect(low, high, depth, bound)
                    for bound in (symbol, symbol + 1)
                )
            in_range = np.flatnonzero(low < high)
            active, prefix, low, high, depth = (
                active[in_range],
                prefix[in_range],
                low[in_range],
                high[in_range],
                depth + 1,
            )
            full_matches = np.flatnonzero(self._symbols[self._starts[low] + depth] == 0)
            match_starts = active[full_matches]
            word_ids[match_starts], ends[match_starts] = (
                low[full_matches],
                match_starts + depth,
            )
        return _greedy_segment(code_points, word_ids, ends)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, target: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first word whose symbol at ``depth`` is >= ``target``, else ``high``."""
        low, high, active = low.copy(), high.copy(), np.arange(low.size)
        while active.size:
            mid = (low[active] + high[active]) // 2
            is_below = self._symbols[self._starts[mid] + depth] < target[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[low[active] < high[active]]
        return low


def _greedy_segment(
    code_points: np.ndarray, word_ids: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and word indices of a greedy left-to-right scan, given the longest match at each position."""
    # A position that no earlier match overlaps must start a segment. Follow match ends from there to find the rest.
    is_start = np.ones(code_points.size + 1, bool)
    is_start[1:] = np.maximum.accumulate(ends) <= np.arange(1, code_points.size + 1)
    frontier = np.flatnonzero(is_start[:-1])
    while frontier.size:
        frontier = ends[frontier]
        frontier = frontier[~is_start[frontier]]
        is_start[frontier] = True
    starts = np.flatnonzero(is_start[:-1] & (code_points != SEPARATOR))
    return starts, word_ids[starts]
