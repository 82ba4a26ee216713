"""Match each sample's predicted entities to its gold entities, one-to-one within the row.

Set functions such as ``array_intersect`` drop duplicates, a substring join can match an entity twice, and each
partial match depends on the previous ones. A fold with higher-order array functions works, but Spark interprets
them and takes several times as long as this single Arrow UDF.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from spanloom.functions.basics import ColumnOrName

UNPAIRED = -1

Pairs = tuple[np.ndarray, np.ndarray]


def _pair_by_key(gold: np.ndarray, pred: np.ndarray, keys: np.ndarray) -> Pairs:
    """Pair the k-th gold entity of each key with the k-th predicted entity of that key."""
    gold, pred = (side[np.argsort(keys[side], kind="stable")] for side in (gold, pred))
    gold_keys, pred_keys = keys[gold], keys[pred]
    gold_pos = (
        np.searchsorted(gold_keys, pred_keys)
        + np.arange(pred.size)
        - np.searchsorted(pred_keys, pred_keys)
    )
    has_match = gold_pos < np.searchsorted(gold_keys, pred_keys, side="right")
    return gold[gold_pos[has_match]], pred[has_match]


def _find_substring_pairs(
    patterns: Collection[str], texts: Collection[str]
) -> Iterator[tuple[str, str]]:
    """Yield every (pattern, text) pair where the text contains the pattern.

    Looks up each text's substrings in ``patterns``, or scans the patterns directly if there are fewer of those.
    """
    lengths = set(map(len, patterns))
    for text in texts:
        if len(patterns) <= len(text) * len(lengths):
            matches = [pattern for pattern in patterns if pattern in text]
        else:
            substrings = {
                text[start : start + n]
                for n in lengths
                for start in range(len(text) - n + 1)
            }
            matches = [pattern for pattern in substrings if pattern in patterns]
        for pattern in matches:
            yield pattern, text


def _overlaps_in_group(
    gold: list[tuple[int, str]], pred: list[tuple[int, str]]
) -> Iterator[tuple[int, int]]:
    """Yield the (gold, predicted) index pairs of the partial matches in one group.

    Each distinct predicted text has a min-heap of overlapping gold texts, keyed by their first unpaired index.
    """
    unpaired_gold = defaultdict(list)
    candidates = {text: [] for _, text in pred}
    for index, text in reversed(gold):
        unpaired_gold[text].append(index)
    for gold_text, text in _find_substring_pairs(unpaired_gold, candidates):
        heapq.heappush(candidates[text], (unpaired_gold[gold_text][-1], gold_text))
    for text, gold_text in _find_substring_pairs(candidates, unpaired_gold):
        heapq.heappush(candidates[text], (unpaired_gold[gold_text][-1], gold_text))
    for index, text in pred:
        while heap := candidates[text]:
            gold_index, gold_text = heap[0]
            if not unpaired_gold[gold_text]:
                heapq.heappop(heap)
            elif unpaired_gold[gold_text][-1] != gold_index:
                heapq.heapreplace(heap, (unpaired_gold[gold_text][-1], gold_text))
            else:
                yield unpaired_gold[gold_text].pop(), index
                break


def _pair_by_overlap(
    gold: np.ndarray, pred: np.ndarray, groups: np.ndarray, texts: pa.Array
) -> Pairs:
    """Greedily pair each prediction with the first overlapping, unpaired gold entity in its group.

    Two texts overlap if both are non-empty and one contains the other.
    """

    def group_entities(
        side: np.ndarray, other_side: np.ndarray
    ) -> dict[int, list[tuple[int, str]]]:
        side = side[np.isin(groups[side], groups[other_side])]
        entries = defaultdict(list)
        for index, group, text in zip(
            side.tolist(), groups[side].tolist(), texts.take(side).to_pylist()
        ):
            if text:
                entries[group].append((index, text))
        return entries

    gold_by_group = group_entities(gold, pred)
    pred_by_group = group_entities(pred, gold)
    pairs = [
        pair
        for group, entries in pred_by_group.items()
        for pair in _overlaps_in_group(gold_by_group[group], entries)
    ]
    return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)


def _refine_group_ids(groups: np.ndarray, strings: pa.Array) -> np.ndarray:
    """Assign a new group id to each distinct (group, string) combination."""
    composite_keys = (
        groups * groups.size + strings.dictionary_encode().indices.to_numpy()
    )
    return (
        pa.array(composite_keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    )


def pair_batch(
    gold: pa.ListArray,
    pred: pa.ListArray,
    across_types: bool = False,
    exact_only: bool = False,
) -> pa.StructArray:
    """Compute ``pairing`` for an Arrow batch of samples."""
    entities = [side.flatten() for side in (gold, pred)]
    sizes = [side.value_lengths().to_numpy() for side in (gold, pred)]
    offsets = [
        np.concatenate([[0], np.cumsum(size)]).astype(np.int32) for size in sizes
    ]

    # These arrays have one element per entity in the batch: all gold entities first, then all predicted ones.
    types, texts = (
        pa.concat_arrays([side.field(name) for side in entities])
        for name in ("type", "entity")
    )
    sample_idx = np.concatenate(
        [np.repeat(np.arange(len(gold)), size) for size in sizes]
    )
    position = np.concatenate(
        [
            np.arange(bounds[-1]) - np.repeat(bounds[:-1], size)
            for bounds, size in zip(offsets, sizes)
        ]
    )
    is_gold = np.arange(sample_idx.size) < len(entities[0])
    match_pos = np.full(sample_idx.size, UNPAIRED, np.int32)

    def pair_remaining(matcher: Callable[..., Pairs], *args: object) -> np.ndarray:
        """Apply ``matcher`` to the unpaired entities, record the new pairs, and return their count per sample."""
        is_unpaired = match_pos == UNPAIRED
        gold_idx, pred_idx = matcher(
            np.flatnonzero(is_unpaired & is_gold),
            np.flatnonzero(is_unpaired & ~is_gold),
            *args,
        )
        match_pos[gold_idx], match_pos[pred_idx] = (
            position[pred_idx],
            position[gold_idx],
        )
        return np.bincount(sample_idx[gold_idx], minlength=len(gold))

    sample_type_ids = _refine_group_ids(sample_idx, types)
    exact_counts = pair_remaining(
        _pair_by_key, _refine_group_ids(sample_type_ids, texts)
    )
    partial_counts = (
        np.zeros_like(exact_counts)
        if exact_only
        else pair_remaining(_pair_by_overlap, sample_type_ids, texts)
    )
    if across_types:
        pair_remaining(_pair_by_key, _refine_group_ids(sample_idx, texts))
    match_lists = [
        pa.ListArray.from_arrays(bounds, match_pos[mask])
        for bounds, mask in zip(offsets, (is_gold, ~is_gold))
    ]
    return pa.StructArray.from_arrays(
        [exact_counts, partial_counts, *match_lists],
        ["exact", "partial", "of_gold", "of_pred"],
    )


def pairing(
    gold: ColumnOrName,
    pred: ColumnOrName,
    across_types: bool = False,
    exact_only: bool = False,
) -> Column:
    """Pair the entities of two ``array<struct<type, entity>>`` columns, which must not contain nulls.

    Exact matches have the same type and text and are paired in order of appearance. Among the rest, partial matches
    have the same type and one text contains the other; ``exact_only`` skips these. With ``across_types``, entities
    that are still unpaired are then matched on text alone.

    Returns a struct with the ``exact`` and ``partial`` counts, plus ``of_gold`` and ``of_pred``, which hold the
    position of each entity's match in the other array, or -1 if it is unpaired.
    """

    @arrow_udf(
        "struct<exact: bigint, partial: bigint, of_gold: array<int>, of_pred: array<int>>"
    )
    def pair_entities(gold_lists: pa.Array, pred_lists: pa.Array) -> pa.Array:
        return pair_batch(gold_lists, pred_lists, across_types, exact_only)

    return pair_entities(gold, pred)
