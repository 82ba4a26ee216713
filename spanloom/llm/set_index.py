"""Prefix index for the Jaccard similarity join: finds candidate pairs of shingle set families.

With shingles ordered rarest first, matching sets must overlap in their prefixes, so only prefixes are indexed. Each
shingle's posting list is split into blocks by set size and sorted by position, so a probe can stop at the first entry
that fails the positional filter. A family of highly similar sets has one entry per posting list, regardless of how
many members it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    when,
)

from spanloom.functions.basics import coalesce_array
from spanloom.llm.batches import (
    make_batch_builder,
    lengths_to_offsets,
    map_batch_slices,
)
from spanloom.llm.shingles import JaccardSimilarity, hash_shingle_set
from spanloom.llm.tables import ROW_KEY_TYPE, settle
from spanloom.operators.distribution import shuffle_join, salted_join

# Shingle order only affects performance. The first pass sorts up to this many frequent shingles (16 MiB) last.
_RANKED_SHINGLES = 1 << 20
# If the index then yields more than _PAIRS_PER_SHINGLE pairs per shingle in the corpus, fall back to exact counts and
# sort shingles that occur in more than _FEW_ROWS rows last.
_PAIRS_PER_SHINGLE, _FEW_ROWS = 4, 8
_LAST_SHINGLE = np.iinfo(np.int64).max
# Prefixes are extended by the required overlap divided by this value, and must then share that many extra shingles.
# This prunes texts that only share a passage before they are fetched (Wang, Li and Feng, SIGMOD 2012).
_SPARE_PART = 16
_BLOCKS_PER_LANE = 256


def build_prefix_index(
    texts: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized set profile of each row and the blocks of the prefix index."""
    frequent_shingles = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(texts, similarity)
    )
    rows = settle(_build_set_profiles(texts, similarity, frequent_shingles))
    blocks = settle(_build_index_blocks(rows))
    if _has_too_many_candidates(rows, blocks):
        rows = settle(
            _build_set_profiles(_with_exact_counts(texts, similarity), similarity)
        )
        blocks = settle(_build_index_blocks(rows))
    return rows, blocks


def _has_too_many_candidates(rows: DataFrame, blocks: DataFrame) -> bool:
    """Check whether shingles treated as rare yield too many pairs, in posting lists or in the families they key."""
    block_sizes = blocks.where("rare").select(
        "shingle", array_size("families").alias("n")
    )
    groups = (
        block_sizes.union(rows.where("NOT common").select("family", lit(1)))
        .dropna()
        .groupBy("shingle")
    )
    pair_count = groups.agg((F.pow(F.sum("n"), 2) / 2).alias("pairs")).agg(
        F.sum("pairs").alias("pairs")
    )
    return bool(
        pair_count.select(
            col("pairs") > rows.agg(_PAIRS_PER_SHINGLE * F.sum("size")).scalar()
        ).first()[0]
    )


def _build_set_profiles(
    texts: DataFrame,
    similarity: JaccardSimilarity,
    frequent_shingles: Broadcast | None = None,
) -> DataFrame:
    """Compute each row's set ``size``, ``digest`` (null if it cannot match) and the ``_profile_set`` fields.

    If ``frequent_shingles`` is not given, frequencies are read from each row's ``counted`` column.
    """

    def profile_batch(
        text: pa.Array, row: pa.Array, counted: pa.Array | None = None
    ) -> Sequence:
        lookups = (
            repeat(frequent_shingles.value)
            if frequent_shingles
            else (
                map(np.asarray, row_counts.values.flatten()) for row_counts in counted
            )
        )
        has_ids = row.field("doc_id").is_valid().to_pylist()
        records = []
        for shingles, has_id, (frequent, counts) in zip(
            similarity.sets(text), has_ids, lookups
        ):
            if len(shingles) and has_id:
                idx = np.searchsorted(frequent, shingles)
                profile = _profile_set(
                    shingles,
                    counts[idx] * (frequent[idx] == shingles),
                    similarity.threshold,
                )
                records.append((len(shingles), hash_shingle_set(shingles), *profile))
            else:
                records.append(
                    (len(shingles), None, None, None, False, 0, shingles[:0])
                )
        *columns, prefixes = zip(*records)
        offsets = lengths_to_offsets(list(map(len, prefixes)))
        return (
            row,
            *columns,
            pa.LargeListArray.from_arrays(offsets, np.concatenate(prefixes)),
        )

    profile_schema = (
        "family long, typical double, common boolean, n_rare int, prefix array<long>"
    )
    return map_batch_slices(
        texts,
        profile_batch,
        f"row {ROW_KEY_TYPE}, size int, digest binary, {profile_schema}",
    )


def _profile_set(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> tuple:
    """Return a set's family, mean log frequency, whether its prefix has frequent shingles, rare count and prefix.

    The family key is a min-hash, which highly similar sets share. It is taken over shingles with about the same
    frequency as the last one at which the set could first match a set of equal size. As a result, small edits do not
    separate near-duplicates, and a shared template does not group pages that have too much unique content to match.
    """
    size = len(shingles)
    order = np.argsort(frequencies, kind="stable")
    min_overlap = math.ceil(threshold * size)
    prefix = order[: size - min_overlap + 1 + min_overlap // _SPARE_PART]
    cutoff_freq = frequencies[
        order[size - math.ceil(2 * threshold / (1 + threshold) * size)]
    ]
    family = shingles[
        np.argmax((cutoff_freq <= 2 * frequencies) & (frequencies <= 2 * cutoff_freq))
    ]
    n_rare = size - np.count_nonzero(frequencies)
    return (
        family,
        np.log1p(frequencies).mean(),
        n_rare < len(prefix),
        n_rare,
        shingles[prefix],
    )


def _find_frequent_shingles(
    texts: DataFrame, similarity: JaccardSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by fingerprint, and their counts.

    Shingles that occur only once in a batch slice are dropped before the shuffle.
    """

    def count_repeated_shingles(text: pa.Array) -> Sequence:
        shingles, counts = np.unique(
            np.concatenate(list(similarity.sets(text))), return_counts=True
        )
        return shingles[counts > 1], counts[counts > 1]

    partial_counts = map_batch_slices(
        texts.select("text"),
        count_repeated_shingles,
        "shingle long, n long",
        size=4 << 20,
    )
    totals = settle(partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")))
    histogram = sorted(totals.groupBy(floor(log2("n"))).count().collect())
    while sum(n_shingles for _, n_shingles in histogram) > _RANKED_SHINGLES:
        del histogram[0]
    frequent = (
        totals.where(floor(log2("n")).isin([bucket for bucket, _ in histogram]))
        .toArrow()
        .sort_by("shingle")
    )
    # Append a sentinel so that binary searches always return a valid index.
    return np.append(frequent["shingle"], _LAST_SHINGLE), np.append(frequent["n"], 0)


def _with_exact_counts(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Add ``counted``, an exact, per-row equivalent of ``_find_frequent_shingles``. This shuffles every shingle."""

    def explode_shingles(text: pa.Array, row: pa.Array) -> Sequence:
        sets = list(similarity.sets(text))
        return np.concatenate(sets), row.take(
            np.repeat(np.arange(len(row)), list(map(len, sets)))
        )

    shingles = settle(
        map_batch_slices(texts, explode_shingles, f"shingle long, row {ROW_KEY_TYPE}")
    )
    totals = settle(
        shingles.groupBy("shingle")
        .agg(count("*").alias("n"))
        .where(col("n") > _FEW_ROWS)
    )
    by_row = salted_join(shingles, totals, "shingle", "row").groupBy("row")
    row_counts = settle(
        by_row.agg(sort_array(collect_set(struct("shingle", "n"))).alias("counted"))
    )
    sentinel = struct(
        lit(_LAST_SHINGLE).alias("shingle"), lit(0).cast("long").alias("n")
    )
    counts_col = concat(coalesce_array("counted"), array(sentinel)).alias("counted")
    return shuffle_join(texts, row_counts, "row", "left").select(
        "text", "row", counts_col
    )


def _build_index_blocks(rows: DataFrame) -> DataFrame:
    """Build the inverted prefix index: blocks keyed by ``shingle`` and ``size``, with ``families`` and ``rests``.

    ``rests`` holds each entry's suffix length (the number of shingles from its position onward) in descending order.
    A family is indexed with its members' minimum size and maximum suffix length, so it passes any filter that a member
    would pass. Blocks never span Arrow batches, which bounds their size regardless of posting list length.

    The posting list of a ``rare`` shingle is shuffled to one partition and dropped if it has only one family. Posting
    lists of frequent shingles stay distributed across partitions.
    """
    entries = rows.select("*", posexplode("prefix").alias("position", "shingle"))
    suffix_length = (col("size") - col("position")).alias("rest")
    is_rare = (col("position") < col("n_rare")).alias("rare")
    entries = entries.select(
        "shingle", is_rare, "common", "family", "size", suffix_length
    )
    key_cols = ["shingle", "rare", "common"]
    schema = "shingle long, rare boolean, common boolean, size int, families array<long>, rests array<int>"
    build_batch = make_batch_builder(schema)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingle = batch["shingle"].to_numpy()
            family = batch["family"].to_numpy()
            same_shingle = shingle[1:] == shingle[:-1]
            list_ids = lengths_to_offsets(~same_shingle)
            keep_list = np.zeros(list_ids[-1] + 1, bool)
            keep_list[list_ids[1:][same_shingle & (family[1:] != family[:-1])]] = True
            keep_list[[0, -1]] = (
                True  # The first and last posting lists may continue in another batch.
            )
            postings = pa.table(
                batch.filter(keep_list[list_ids] | ~np.asarray(batch["rare"]))
            )
            merged = postings.group_by(
                [*key_cols, "family"], use_threads=False
            ).aggregate([("size", "min"), ("rest", "max")])
            by_block = merged.sort_by([("rest_max", "descending")]).group_by(
                [*key_cols, "size_min"], use_threads=False
            )
            blocks = by_block.aggregate([("family", "list"), ("rest_max", "list")])
            yield build_batch([column.combine_chunks() for column in blocks.columns])

    frequent_entries = (
        entries.where("NOT rare")
        .groupBy(*key_cols, "family")
        .agg(F.min("size"), F.max("rest"))
    )
    partitioned = entries.where("rare").repartition("shingle").union(frequent_entries)
    return partitioned.sortWithinPartitions("shingle").mapInArrow(build_blocks, schema)


def find_candidate_family_pairs(
    blocks: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return a (``family``, ``other``) row for each pair of distinct families whose members might match.

    Two ``common`` sets may co-occur in a long posting list, so they must share a shingle within the unextended prefix,
    and one shared shingle is enough.
    """
    probes = blocks.drop("rare").toDF(
        "shingle", "probe_common", "probe_size", "probe_families", "probe_rests"
    )
    same_size_overlap, min_overlap = (
        similarity.needed_overlap("size", size_col)
        for size_col in ("size", "probe_size")
    )
    max_extension = when(col("rare"), floor(same_size_overlap / _SPARE_PART)).otherwise(
        0
    )
    indexed = blocks.where(col("rests")[0] >= same_size_overlap - max_extension)
    extension = when(col("common") & col("probe_common"), 0).otherwise(
        floor(min_overlap / _SPARE_PART)
    )

    def is_in_prefix(suffix_length: Column) -> Column:
        return suffix_length >= min_overlap - extension

    def filter_families(families_col: str, suffix_lengths_col: str) -> Column:
        return F.slice(
            families_col, 1, array_size(F.filter(suffix_lengths_col, is_in_prefix))
        ).alias(families_col)

    both_in_prefix = is_in_prefix(col("rests")[0]) & is_in_prefix(col("probe_rests")[0])
    joined = salted_join(
        probes, indexed, "shingle", "probe_families", rows_per_lane=_BLOCKS_PER_LANE
    )
    return (
        joined.where((col("size") <= col("probe_size")) & both_in_prefix)
        .select(
            filter_families("families", "rests"),
            filter_families("probe_families", "probe_rests"),
            extension.alias("spare"),
        )
        .withColumn("probe", explode("probe_families"))
        .withColumn("match", explode(array_remove("families", col("probe"))))
        .groupBy(
            least("probe", "match").alias("family"),
            greatest("probe", "match").alias("other"),
        )
        .agg((count("*") > F.min("spare")).alias("enough"))
        .where("enough")
        .drop("enough")
    )
