"""Substring deduplication: remove long passages found in an earlier document, using prefix-partitioned suffix trees.

The partitioning follows Mansour, Allam, Skiadopoulos and Kalnis, "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (VLDB 2011). The tree is sparse, since a full one would be larger than the corpus:

1. Each window selects one of its words as an anchor (a minimizer). The choice depends only on content, so identical
   windows select the same anchor. Each anchored suffix is a leaf, with the segment of text whose windows selected it.
2. Suffixes whose seed (their first few words) occurs in no other document cannot match and are filtered out.
3. The remaining suffixes are partitioned by a prefix that is extended until its group fits in memory.
4. A task builds each group's subtree from the actual words and finds the duplicates at its deep nodes.

A passage too frequent for any prefix to split is salted, and an aggregation merges each bucket's first occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    min_by,
    pmod,
    posexplode,
    shiftright,
    struct,
    xxhash64,
)

from spanloom.llm.batches import (
    add_computed_columns,
    make_batch_builder,
    expand_run_lengths,
    map_batch_slices,
    slice_batches,
    unpack_binary_array,
)
from spanloom.llm.suffix_tree import find_repeated_windows
from spanloom.llm.tables import (
    broadcast_join_if_small,
    row_key,
    settle,
    unique_column_name,
    sanitize_text,
)
from spanloom.llm.words import WordBatch, mix64, rolling_hashes
from spanloom.operators.distribution import shuffle_join, join_lookup, salted_join

WINDOW_WORDS = 50
GROUP_BYTES = 4 << 20

_SEED_FRACTION = 0.4
# A suffix's first four words are packed into one integer as 16-bit symbols. The next longer prefix is the full seed.
_HEAD_WORDS, _SYMBOL_BITS = 4, 16


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal word ranges, 0-based, ``end`` exclusive) and
    ``kept_text``, which preserves the original whitespace. All windows are compared against the unmodified input.

    Null text is treated as empty. Rows with a null id are excluded from matching, and rows that share an id are not
    deduplicated against each other. Long texts are not truncated, and empty input gives an empty result. Other columns
    pass through unless their names collide with an output column.
    """
    if window < 1:
        raise ValueError("window must be 1 or more")
    texts = docs.where(col("doc_id").isNotNull()).select(
        sanitize_text().alias("text"), row_key().alias("row")
    )
    suffixes = settle(_extract_anchored_suffixes(texts, window))
    grouped = salted_join(
        suffixes, settle(_plan_prefix_groups(suffixes, group_bytes)), "seed", "doc_id"
    )
    salt = pmod(xxhash64("doc_id", "variant", "first"), col("lanes"))
    group = xxhash64("prefix", salt).alias("group")
    is_salted = (col("lanes") > 1).alias("dealt")
    leaf = struct("offset", "bytes", "first", "lead", group, is_salted)
    row = struct("doc_id", "variant").alias("row")
    leaves_by_row = settle(
        grouped.groupBy(row).agg(
            collect_set(leaf).alias("leaves"), count("*").alias("n_listed")
        )
    )
    leaves = _extract_leaf_texts(texts, leaves_by_row)
    duplicates = _merge_salted_results(
        settle(_search_subtrees(leaves, window, group_bytes))
    )

    key_col = unique_column_name(docs, "row")
    ranges_col = unique_column_name(docs, "found")
    ranges_by_row = settle(
        duplicates.groupBy(row).agg(collect_list(struct("start", "end")).alias("found"))
    ).toDF(key_col, ranges_col)
    joined = broadcast_join_if_small(
        docs.withColumn(key_col, row_key()), ranges_by_row, key_col, "left"
    )
    schema = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"
    deduplicated = add_computed_columns(
        joined,
        [sanitize_text(), col(ranges_col)],
        lambda text, ranges: _remove_spans(text, ranges, window),
        schema,
    )
    return deduplicated.drop(key_col, ranges_col)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_anchored_suffixes(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per anchor, with its segment's ``first`` window, words before the anchor (``lead``) and byte range."""
    seed_words = max(1, round(_SEED_FRACTION * window))

    def find_anchors(text: pa.Array, row: pa.Array) -> Sequence:
        words = WordBatch.of(text)
        hashes = words.hashes()
        seeds = rolling_hashes(hashes, seed_words)
        # Pack the position into the low 32 bits, so the minimum also gives its index and ties go to the leftmost seed.
        minimizers = _sliding_minimum(
            seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64),
            window - seed_words + 1,
        )
        text_idx, window_idx = expand_run_lengths(
            np.maximum(np.diff(words.bounds) - window + 1, 0)
        )
        starts = words.bounds[text_idx] + window_idx
        anchors = minimizers[starts].astype(np.uint32).astype(np.int64)
        edges = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
        first, last = edges[:-1], edges[1:] - 1
        # Deduplicate segments within a text; _remove_spans applies the result to all identical windows in that text.
        segment_hashes = np.add.reduceat(
            mix64(rolling_hashes(hashes, window)[starts]), first
        ) + text_idx[first].astype(np.uint64)
        distinct = np.sort(np.unique(segment_hashes, return_index=True)[1])
        first, last = first[distinct], last[distinct]

        anchor_pos = anchors[first]
        head = np.zeros(len(first), np.uint64)
        for depth in range(_HEAD_WORDS):
            head = (
                head << _SYMBOL_BITS
                | hashes[anchor_pos + min(depth, seed_words - 1)] >> 64 - _SYMBOL_BITS
            )
        begin = words.starts[starts[first]]
        end = words.ends[starts[last] + window - 1]
        segment_columns = (
            window_idx[first],
            anchor_pos - starts[first],
            begin - words.offsets[text_idx[first]],
            end - begin,
        )
        return (
            seeds[anchor_pos].view(np.int64),
            head.view(np.int64),
            *row.take(text_idx[first]).flatten(),
            *segment_columns,
        )

    schema = "seed long, head long, doc_id long, variant int, first int, lead int, offset int, bytes int"
    return map_batch_slices(texts, find_anchors, schema)


def _plan_prefix_groups(suffixes: DataFrame, group_bytes: int) -> DataFrame:
    """Assign each shared ``seed`` the shortest ``prefix`` whose group fits, and a number of salt buckets (``lanes``)."""
    seeds = suffixes.groupBy("seed").agg(
        F.min("head").alias("head"),
        F.sum("bytes").alias("bytes"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    head_prefixes = [
        xxhash64(lit(length), shiftright("head", _SYMBOL_BITS * (_HEAD_WORDS - length)))
        for length in range(1, _HEAD_WORDS + 1)
    ]
    prefixes = settle(seeds.where("shared")).select(
        "seed",
        "bytes",
        posexplode(array(*head_prefixes, "seed")).alias("level", "prefix"),
    )
    sizes = (
        prefixes.where(col("level") < _HEAD_WORDS)
        .groupBy("prefix")
        .agg(F.sum("bytes").alias("bytes"))
    )
    oversized = settle(sizes.where(col("bytes") > group_bytes).select("prefix"))
    candidates = join_lookup(prefixes, oversized, "prefix", "seed", "left_anti")
    return candidates.groupBy("seed").agg(
        min_by("prefix", "level").alias("prefix"),
        ceil(F.max("bytes") / group_bytes).alias("lanes"),
    )


def _extract_leaf_texts(texts: DataFrame, leaves_by_row: DataFrame) -> DataFrame:
    """Return one row per leaf with its segment text (``stretch``). Duplicate input rows list each leaf more than once.

    The leaves quickly become too large to broadcast, so a semi join on the row key filters the texts before the shuffle.
    """

    def slice_segments(text: pa.Array, row: pa.Array, leaves: pa.Array) -> Sequence:
        bounds, data = unpack_binary_array(text)
        text_idx, _ = expand_run_lengths(pc.list_value_length(leaves).to_numpy())
        offset, size, *leaf_columns = leaves.flatten().flatten()
        raw = data.tobytes()
        begin = bounds[text_idx] + offset.to_numpy()
        segments = [
            raw[start:end]
            for start, end in zip(begin.tolist(), (begin + size.to_numpy()).tolist())
        ]
        return segments, *row.take(text_idx).flatten(), *leaf_columns

    is_duplicate_row = col("n_listed") > F.size("leaves")
    unique_rows = leaves_by_row.where(~is_duplicate_row)
    joined = shuffle_join(
        broadcast_join_if_small(texts, unique_rows.select("row"), "row", "semi"),
        unique_rows,
        "row",
    )
    if not leaves_by_row.where(is_duplicate_row).isEmpty():
        joined = joined.union(
            broadcast_join_if_small(
                texts, leaves_by_row.where(is_duplicate_row), "row"
            ).dropDuplicates(["row"])
        )
    schema = "stretch binary, doc_id long, variant int, first int, lead int, group long, dealt boolean"
    return map_batch_slices(
        joined.select("text", "row", "leaves"), slice_segments, schema
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``group`` so that no group is split. Small groups share a batch, and therefore a tree."""
    pending = []
    for batch in slice_batches(batches, size):
        groups = batch["group"].to_numpy()
        last_group_start = int(np.searchsorted(groups, groups[-1]))
        if last_group_start or (
            pending and pending[-1]["group"][-1].as_py() != groups[-1]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _search_subtrees(leaves: DataFrame, window: int, group_bytes: int) -> DataFrame:
    """Return ranges of duplicate windows. Salted groups also emit their unmatched windows, each with a ``digest``."""
    schema = "doc_id long, variant int, start int, end int, digest binary"
    build_batch = make_batch_builder(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, group_bytes):
            segments, *leaf_columns = batch.sort_by("doc_id").columns
            doc_id, variant, first, lead, _, is_salted = (
                column.to_numpy(zero_copy_only=False) for column in leaf_columns
            )
            words = WordBatch.of(segments)
            is_duplicate = find_repeated_windows(words, lead, doc_id, window)
            rows, edges = np.nonzero(np.diff(is_duplicate, prepend=False, append=False))
            rows = rows[::2]
            starts = edges[::2]
            ends = edges[1::2]
            yield build_batch(
                [
                    doc_id[rows],
                    variant[rows],
                    first[rows] + starts,
                    first[rows] + ends,
                    pa.nulls(len(rows)),
                ]
            )

            if is_salted.any():
                in_bounds = (
                    np.arange(is_duplicate.shape[1])
                    <= (np.diff(words.bounds) - window)[:, None]
                )
                rows, starts = np.nonzero(
                    is_salted[:, None] & in_bounds & ~is_duplicate
                )
                digests = _hash_windows(words, words.bounds[rows] + starts, window)
                yield build_batch(
                    [
                        doc_id[rows],
                        variant[rows],
                        first[rows] + starts,
                        first[rows] + starts + 1,
                        digests,
                    ]
                )

    return (
        leaves.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(search_partition, schema)
    )


def _hash_windows(words: WordBatch, starts: np.ndarray, window: int) -> list[bytes]:
    offsets, normalized = words.spaced()
    ranges = zip(offsets[starts].tolist(), offsets[starts + window].tolist())
    return [
        hashlib.sha256(normalized[start:end]).digest()[:16] for start, end in ranges
    ]


def _merge_salted_results(results: DataFrame) -> DataFrame:
    """Find duplicates among each salt bucket's first occurrences. A window appears once per bucket, so there is no skew."""
    candidates = results.where(col("digest").isNotNull())
    earliest = candidates.groupBy("digest").agg(F.min("doc_id").alias("earliest"))
    duplicates = shuffle_join(candidates, earliest, "digest").where(
        col("doc_id") > col("earliest")
    )
    return results.where(col("digest").isNull()).unionByName(
        duplicates.drop("earliest")
    )


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true at positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_spans(text: pa.Array, duplicate_ranges: pa.Array, window: int) -> Sequence:
    words = WordBatch.of(text)
    fingerprints = rolling_hashes(words.hashes(), window)
    n_removed = np.zeros(len(text), np.int64)
    spans = [[] for _ in range(len(text))]
    kept_text = text.cast(pa.large_binary()).to_pylist()
    for row in np.flatnonzero(duplicate_ranges.is_valid()):
        word_slice = slice(words.bounds[row], words.bounds[row + 1])
        window_hashes = fingerprints[word_slice.start : word_slice.stop - window + 1]
        is_duplicate = _range_mask(
            *(column.to_numpy() for column in duplicate_ranges[row].values.flatten()),
            len(window_hashes),
        )
        starts = np.flatnonzero(np.isin(window_hashes, window_hashes[is_duplicate]))
        is_removed = _range_mask(
            starts, starts + window, word_slice.stop - word_slice.start
        )
        edges = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        n_removed[row], spans[row] = is_removed.sum(), list(
            zip(edges[::2], edges[1::2])
        )
        # Removing a word also removes its trailing whitespace.
        kept_bounds = [
            0,
            *(
                np.append(words.starts[word_slice], words.offsets[row + 1])[edges]
                - words.offsets[row]
            ),
            None,
        ]
        kept_text[row] = b"".join(
            kept_text[row][start:end]
            for start, end in zip(kept_bounds[::2], kept_bounds[1::2])
        )
    return np.diff(words.bounds), n_removed, spans, kept_text
