"""Hard negative mining for contrastive training: find rows with another label that score nearly as high as a positive.

Positives and negatives are both top-k queries over a score range, implemented as threshold joins in the style of L2AP
(Anastasiu and Karypis, ICDE 2014). The inverted index omits a row's trailing dimensions when their norm is too small
to reach any threshold. Partial scores accumulate over the posting lists, and a pair is pruned once its suffix norms
show that it cannot reach the threshold. The first join covers only the top of each range, where the bounds are tight;
later joins lower the thresholds only for ranges that still have fewer than k results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    when,
)

from spanloom.llm.batches import lengths_to_offsets, expand_run_lengths
from spanloom.llm.tables import settle
from spanloom.llm.vectors import (
    BLOCK_COMPONENTS,
    MAX_GROUPS,
    OVERFLOW_SCORE,
    QUERIES_PER_STEP,
    ROWS_PER_STEP,
    TopKLists,
    VectorBlock,
    to_score_bound,
    checked_score,
    deduplicate_vectors,
    map_tiles,
    quantize,
)
from spanloom.operators.distribution import shuffle_join

# Cumulative percentage of each score range, measured from the top, that successive joins cover.
_DEPTHS = (0, 12, 38, 100)
_NUM_BANDS = 8
_WIDE_DECIMAL_TYPE = "decimal(24,0)"


def mine_embedding_triplets(
    embeddings: DataFrame, anchor_every: int = 100, scale: int = 256
) -> DataFrame:
    """Quantize ``embedding`` and run ``mine_hard_negatives``, using ids divisible by ``anchor_every`` as anchors."""
    rows = embeddings.select(
        "vec_id", "label", quantize("embedding", scale).alias("vector")
    )
    return mine_hard_negatives(rows.where(col("vec_id") % anchor_every == 0), rows)


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    percents: tuple[int, int] = (30, 90),
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with a 1-based ``rank`` and both scores.

    Both inputs need ``vec_id``, ``label`` and an integer-valued ``vector``; shorter vectors are zero-padded. The score
    is the inner product with the anchor, with ties broken by the smaller id. An anchor's positives are its top
    ``n_positives`` rows with the same label. Each positive is paired with the top ``n_negatives`` rows with a different
    label whose score lies between the two ``percents`` of the positive's score, inclusive; higher-scoring rows are too
    likely to be mislabelled. A positive with a score below zero gets no negatives. The query fails only if an output
    score overflows 64 bits.

    Rows are skipped if their id, label, vector or any component is null or non-finite. Duplicate rows count once, an
    anchor is never paired with rows that have its id, and distinct anchors that share an id each get their own
    triplets. The result is empty if either input is empty. Other columns are ignored.
    """
    min_percent, max_percent = percents
    if n_positives < 1 or n_negatives < 1 or not 0 <= min_percent <= max_percent <= 100:
        raise ValueError(
            "counts must be 1 or more, and percents ascend within 0 to 100"
        )
    anchors, _, anchor_width = deduplicate_vectors(
        anchors.withColumn("label", col("label").cast("string")), "label"
    )
    rows, n_rows, width = deduplicate_vectors(
        rows.withColumn("label", col("label").cast("string")), "label"
    )
    width = max(width, anchor_width)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_block = max(
        min(block_components // width, max(n_rows // parallelism, ROWS_PER_STEP)), 1
    )
    joins = _ThresholdJoins(anchors, rows, width, rows_per_block)

    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    max_norm = rows.agg(F.max(norm)).first()[0] or 0.0
    score_bound = least(
        (1.001 * max_norm * norm + 1).try_cast("long"), lit(OVERFLOW_SCORE)
    )
    full_ranges = anchors.select(
        "serial",
        lit(0).alias("slot"),
        (-score_bound).alias("low"),
        score_bound.alias("high"),
    )
    positives = joins.fill(full_ranges, n_positives, same_label=True).select(
        "serial", "rank", "vec_id", "score"
    )
    positives = settle(
        positives.toDF("serial", "slot", "positive_id", "positive_score")
    )

    score = col("positive_score").cast(_WIDE_DECIMAL_TYPE)
    low = ceil(score * min_percent / 100)
    high = when(score < OVERFLOW_SCORE, floor(score * max_percent / 100)).otherwise(
        score
    )
    score_ranges = positives.select(
        "serial", "slot", low.cast("long").alias("low"), high.cast("long").alias("high")
    )
    negatives = joins.fill(
        score_ranges.where("0 <= low AND low <= high"), n_negatives, same_label=False
    )
    return shuffle_join(negatives, positives, ["serial", "slot"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        checked_score("positive_score"),
        col("score").alias("negative_score"),
    )


@dataclass(frozen=True)
class _ThresholdJoins:
    anchors: DataFrame
    rows: DataFrame
    width: int
    per_block: int

    def fill(self, score_ranges: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the ranked top ``k`` rows scoring from ``low`` to ``high`` for each anchor ``serial`` and ``slot``."""

        def threshold_at(depth: int) -> Column:
            exclusive_high = col("high").cast(_WIDE_DECIMAL_TYPE) + 1
            return (
                exclusive_high - floor((exclusive_high - col("low")) * depth / 100)
            ).cast("long")

        results = []
        for prev_depth, depth in pairwise(_DEPTHS):
            interval = struct(
                "slot",
                threshold_at(depth).alias("floor"),
                (threshold_at(prev_depth) - 1).alias("ceiling"),
            )
            intervals = score_ranges.groupBy("serial").agg(
                collect_list(interval).alias("stretches")
            )
            pending_anchors = settle(shuffle_join(self.anchors, intervals, "serial"))
            if results and pending_anchors.isEmpty():
                break
            results.append(
                settle(_rank_top_k(self._join(pending_anchors, k, same_label), k))
            )
            counts = reduce(DataFrame.union, results).groupBy("serial", "slot").count()
            score_ranges = shuffle_join(
                score_ranges,
                counts.where(col("count") >= k),
                ["serial", "slot"],
                "left_anti",
            )
        return _rank_top_k(reduce(DataFrame.union, results), k)

    def _join(self, pending_anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return each tile's top ``k`` rows for every score interval in the anchors' ``stretches`` column."""
        width = self.width

        def join_tile(anchors: pa.Table, rows: pa.Table) -> Sequence:
            intervals = pc.list_flatten(anchors["stretches"]).combine_chunks()
            slots, min_scores, max_scores = (
                np.asarray(field) for field in intervals.flatten()
            )
            n_intervals = pc.list_value_length(anchors["stretches"]).to_numpy()
            offsets = lengths_to_offsets(n_intervals)
            top_k = TopKLists(min_scores, k)
            left = VectorBlock.of(anchors["vector"], width)
            right = VectorBlock.of(rows["vector"], width)
            anchor_ids = anchors["vec_id"].to_numpy()
            row_ids = rows["vec_id"].to_numpy()
            distinct_labels = pc.unique(anchors["label"])
            anchor_labels, row_labels = (
                pc.index_in(side["label"], distinct_labels).fill_null(-1).to_numpy()
                for side in (anchors, rows)
            )

            for row_start in range(0, len(right) if len(left) else 0, ROWS_PER_STEP):
                row_batch = slice(row_start, row_start + ROWS_PER_STEP)
                thresholds = to_score_bound(
                    np.minimum.reduceat(top_k.needed(), offsets[:-1])
                )
                index = NormIndex(right[row_batch], left, thresholds)
                for anchor_start in range(0, len(left), QUERIES_PER_STEP):
                    anchor_batch = slice(anchor_start, anchor_start + QUERIES_PER_STEP)
                    allowed = (
                        (anchor_labels[anchor_batch, None] == row_labels[row_batch])
                        == same_label
                    ) & (anchor_ids[anchor_batch, None] != row_ids[row_batch])
                    anchor_idx, row_idx = index.survivors(
                        left[anchor_batch], thresholds[anchor_batch], allowed
                    )
                    scores = left[anchor_batch].products(
                        anchor_idx, right[row_batch], row_idx
                    )
                    pair_idx, interval_pos = expand_run_lengths(
                        n_intervals[anchor_start + anchor_idx]
                    )
                    interval_idx = (
                        offsets[anchor_start + anchor_idx[pair_idx]] + interval_pos
                    )
                    in_range = scores[pair_idx] <= max_scores[interval_idx]
                    top_k.offer(
                        interval_idx[in_range],
                        row_start + row_idx[pair_idx[in_range]],
                        scores[pair_idx[in_range]],
                    )

            interval_idx, row_idx, scores = top_k.entries()
            result_anchor_idx = expand_run_lengths(n_intervals)[0][interval_idx]
            return (
                anchors["serial"].to_numpy()[result_anchor_idx],
                anchor_ids[result_anchor_idx],
                slots[interval_idx],
                row_ids[row_idx],
                scores,
            )

        # Bucket by label when mining positives, since only rows with the anchor's label can match.
        bucket = pmod(F.hash("label"), lit(MAX_GROUPS if same_label else 1))
        sides = (
            side.withColumn("group", bucket) for side in (pending_anchors, self.rows)
        )
        schema = "serial long, anchor_id long, slot int, vec_id long, score long"
        return map_tiles(*sides, self.per_block, join_tile, schema)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("serial", "slot").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).where(col("rank") <= k)


class NormIndex:
    """Inverted index over a batch of rows, with no false negatives for the given anchors and thresholds.

    Dimensions are sorted by descending total magnitude and split into bands. Each entry of ``postings`` holds a band's
    dimensions, the rows indexed in that band, and their values per dimension. A row is omitted from the first band at
    which its suffix norm times each anchor's norm is below that anchor's threshold, and from all later bands. It is
    also omitted from bands where all its values are zero.
    """

    def __init__(self, rows: VectorBlock, anchors: VectorBlock, thresholds: np.ndarray):
        order = np.argsort(-np.abs(rows.values).sum(axis=0), kind="stable")
        self._bands = np.array_split(order, min(_NUM_BANDS, len(order)))
        self._norms = rows.norms
        self._rests = self._suffix_norms(rows)
        # Clamping the divisor to 1 is safe: only a zero vector has a smaller norm, and for it only the sign matters.
        min_norm = (
            (thresholds - anchors.slack(rows.norms.max()))
            / np.maximum(anchors.norms, 1)
        ).min()
        is_indexed = ~(self._rests[:, :-1] < min_norm)
        self._depths = is_indexed.sum(axis=1)
        self.postings = []
        for band, dimensions in enumerate(self._bands):
            values = rows.values[:, dimensions]
            indexed_rows = np.flatnonzero(is_indexed[:, band] & values.any(axis=1))
            self.postings.append((dimensions, indexed_rows, values[indexed_rows].T))

    def survivors(
        self, anchors: VectorBlock, thresholds: np.ndarray, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor and row indices of the ``allowed`` pairs whose score may reach the anchor's threshold."""
        active_rows = np.flatnonzero(self._depths)
        anchor_suffix_norms = self._suffix_norms(anchors).T
        pair_mask = allowed.T[active_rows]
        partial_scores = anchors.slack(self._norms[active_rows]).T.copy()
        for band, (dimensions, indexed_rows, values) in enumerate(self.postings):
            _, active_idx, posting_idx = np.intersect1d(
                active_rows, indexed_rows, assume_unique=True, return_indices=True
            )
            partial_scores[active_idx] += (
                anchors.values[:, dimensions] @ values[:, posting_idx]
            ).T
            n_scored_bands = np.minimum(self._depths[active_rows], band + 1)
            pair_mask &= ~(
                partial_scores
                + anchor_suffix_norms[n_scored_bands]
                * self._rests[active_rows, n_scored_bands, None]
                < thresholds
            )
            if not (row_mask := pair_mask.any(axis=1)).all():
                active_rows = active_rows[row_mask]
                pair_mask = pair_mask[row_mask]
                partial_scores = partial_scores[row_mask]
        row_idx, anchor_idx = np.nonzero(pair_mask)
        return anchor_idx, active_rows[row_idx]

    def _suffix_norms(self, vectors: VectorBlock) -> np.ndarray:
        """Return each vector's suffix norm starting at every band, followed by a trailing 0."""
        squares = [
            np.square(vectors.values[:, band]).sum(axis=1)
            for band in reversed(self._bands)
        ]
        return np.sqrt(np.cumsum([np.zeros(len(vectors)), *squares], axis=0))[::-1].T
