"""Exact top-k search by integer inner product, with coarse-to-fine pruning based on segment statistics.

When two vectors are split into the same segments, the squared distance within a segment of length ``m`` is at least
``m`` times the squared distance between their (mean, standard deviation) pairs (Hwang, Han and Ahn, "A Fast Nearest
Neighbor Search Algorithm by Nonlinear Embedding", CVPR 2012). These statistics preserve a vector's norm, so the lower
bound on the distance gives an upper bound on the inner product. They are computed along the principal axes, with short
segments for the high-energy axes and longer ones for the rest. Each finer level builds on the previous one and tightens
the bound for the remaining pairs. Only pairs that could still beat a query's k-th best score are scored exactly.

Candidates are first clustered into cells around centroids. Each query gets a score threshold from its most promising
cell, and is then routed only to the cells whose centroid and radius allow a score that reaches that threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    xxhash64,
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
)
from spanloom.operators.distribution import shuffle_join

# Number of components (8 MiB) sampled to fit the axes and centroids. The fit affects performance, never results.
SAMPLE_COMPONENTS = 1 << 20

_MAX_ROTATED = 1024
_CELLS_PER_CORE = 4
_CENTRE_STEPS = 3
# Fraction of axes used as single-axis segments at each level. The last level prunes even on isotropic data.
_LEVEL_SHARES = (1 / 16, 1 / 4, 13 / 16)
# Compact the pair matrix once the rows and columns with unpruned pairs span less than this fraction of it.
_WORTH_GATHERING = 0.75


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
    sample_components: int = SAMPLE_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer-valued ``vector`` of any magnitude and length; shorter vectors are
    zero-padded. Candidates with the query's own id are excluded, and ties are broken by the smaller id. The search
    fails only if an output score overflows 64 bits.

    Rows are skipped if their id, vector or any component is null or non-finite. Duplicate candidates are returned once
    per occurrence, duplicate queries are deduplicated, and distinct queries that share an id are ranked separately.
    The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    queries, _, query_width = deduplicate_vectors(queries)
    candidates, n_candidates, width = deduplicate_vectors(candidates)
    width = max(width, query_width)
    index = _CellIndex(
        candidates,
        n_candidates,
        width,
        max(block_components // width, 1),
        sample_components,
    )

    initial_matches = index.search(
        index.at_home(queries.withColumn("bar", lit(-OVERFLOW_SCORE))),
        index.first_blocks(),
        k,
    )
    thresholds = initial_matches.where(col("rank") == k).select(
        "serial", col("score").alias("bar")
    )
    with_thresholds = shuffle_join(queries, thresholds, "serial", "left").withColumn(
        "bar", coalesce("bar", lit(-OVERFLOW_SCORE))
    )
    matches = index.search(index.within_reach(with_thresholds), index.candidates, k)
    return matches.select("query_id", "rank", "vec_id", checked_score("score"))


class PruningLevel(NamedTuple):
    """Per-vector statistics for one pruning level.

    ``singles`` holds the individual components added at this level. ``segments`` holds the mean and standard deviation
    of each longer segment, both scaled by the square root of the segment length. The level's upper bound is the inner
    product of all singles so far plus the inner product of the segments.
    """

    singles: np.ndarray
    segments: np.ndarray


@dataclass(frozen=True)
class SearchSpace:
    """The principal ``axes`` of the leading components, by descending energy, and the cell centroids (``centres``)."""

    axes: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, sample: VectorBlock, n_cells: int) -> SearchSpace:
        """Fit the axes, then the centroids by k-means with farthest-first initialization to keep cell radii small."""
        sample = sample[(0 < sample.norms) & (sample.norms < OVERFLOW_SCORE)]
        directions = sample.values[:, :_MAX_ROTATED] / sample.norms[:, None]
        axes = np.linalg.eigh(directions.T @ directions)[1][:, ::-1].copy()
        centroids = [np.zeros(sample.values.shape[1])]
        min_sq_distances = sample.norms**2
        while len(centroids) < n_cells and min_sq_distances.max(initial=0) >= 1:
            centroids.append(centroid := sample.values[min_sq_distances.argmax()])
            min_sq_distances = np.minimum(
                min_sq_distances,
                sample.norms**2 - 2 * (sample.values @ centroid) + centroid @ centroid,
            )
        fitted = cls(axes, np.array(centroids))
        for _ in range(_CENTRE_STEPS):
            cells = fitted.nearest(sample)
            for cell in np.unique(cells):
                fitted.centres[cell] = sample.values[cells == cell].mean(axis=0)
        return fitted

    def nearest(self, vectors: VectorBlock) -> np.ndarray:
        return np.argmax(
            2 * (vectors.values @ self.centres.T)
            - np.vecdot(self.centres, self.centres),
            axis=1,
        )

    def statistics(self, vectors: VectorBlock) -> list[PruningLevel]:
        """Compute the statistics for each pruning level, coarsest first."""
        rotated = np.hstack(
            [
                vectors.values[:, : len(self.axes)] @ self.axes,
                vectors.values[:, len(self.axes) :],
            ]
        )
        levels, width = [], rotated.shape[1]
        for prev_start, start in pairwise(
            [0, *(math.ceil(fraction * width) for fraction in _LEVEL_SHARES)]
        ):
            singles = rotated[:, prev_start:start]
            segment_stats = [rotated[:, :0]]
            while start < width:
                segment = rotated[:, start : 4 * start]
                start = 4 * start
                segment_stats.append(
                    math.sqrt(segment.shape[1])
                    * np.column_stack([segment.mean(1), segment.std(1)])
                )
            levels.append(PruningLevel(singles, np.hstack(segment_stats)))
        return levels


class _CellIndex:
    """Materialized ``candidates`` with their cell id in ``group``, plus a small per-cell summary of size and radius."""

    def __init__(
        self,
        candidates: DataFrame,
        n_rows: int,
        width: int,
        rows_per_block: int,
        sample_components: int,
    ):
        sc = candidates.sparkSession.sparkContext
        sample_size = max(sample_components // width, 1)
        sampled_df = candidates.where(
            pmod(xxhash64("serial"), lit(max(n_rows, 1))) < sample_size
        )
        sample = VectorBlock.of(
            sampled_df.select("vector").limit(sample_size).toArrow()["vector"], width
        )
        n_cells = min(
            max(_CELLS_PER_CORE * sc.defaultParallelism, n_rows // rows_per_block),
            MAX_GROUPS,
        )
        space_bc = sc.broadcast(SearchSpace.fit(sample, n_cells))

        def assign_cells(vector_array: pa.Array) -> pa.Array:
            vectors = VectorBlock.of(vector_array, width)
            cells = space_bc.value.nearest(vectors)
            distances = np.linalg.norm(
                vectors.values - space_bc.value.centres[cells], axis=1
            )
            return pa.StructArray.from_arrays([cells, distances], ["group", "distance"])

        assigned = candidates.withColumn(
            "place", arrow_udf(assign_cells, "group long, distance double")("vector")
        )
        self.candidates = settle(assigned.select(*candidates.columns, "place.*"))
        self._geometry = space_bc
        self._width = width
        self._per_block = rows_per_block
        self._sizes, self._radii = np.zeros((2, len(space_bc.value.centres)))
        for cell, size, radius in (
            self.candidates.groupBy("group")
            .agg(count("*"), F.max("distance"))
            .collect()
        ):
            self._sizes[cell], self._radii[cell] = size, radius

    def first_blocks(self) -> DataFrame:
        """Sample roughly one block of candidates from each cell."""
        cell_size = lit(self._sizes.astype(np.int64))[col("group").cast("int")]
        return self.candidates.where(
            pmod(F.hash("serial"), cell_size) < self._per_block
        )

    def at_home(self, queries: DataFrame) -> DataFrame:
        """Assign each query to the non-empty cell whose centroid scores highest."""
        space_bc = self._geometry
        width = self._width
        sizes = self._sizes

        def find_best_cell(vector_array: pa.Array) -> pa.Array:
            scores = (
                VectorBlock.of(vector_array, width).values @ space_bc.value.centres.T
            )
            return pa.array(np.where(sizes > 0, scores, -np.inf).argmax(axis=1))

        return settle(
            queries.withColumn("group", arrow_udf(find_best_cell, "long")("vector"))
        )

    def within_reach(self, queries: DataFrame) -> DataFrame:
        """Route each query to every cell that could contain a score reaching its threshold (``bar``)."""
        space_bc = self._geometry
        width = self._width
        sizes = self._sizes
        radii = self._radii

        def find_cells_to_probe(
            vector_array: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            vectors = VectorBlock.of(vector_array, width)
            centroids = space_bc.value.centres
            upper_bounds = vectors.values @ centroids.T + np.outer(vectors.norms, radii)
            upper_bounds += vectors.slack(np.linalg.norm(centroids, axis=1) + radii)
            should_probe = ~(
                upper_bounds < to_score_bound(np.asarray(thresholds))[:, None]
            ) & (sizes > 0)
            return pa.ListArray.from_arrays(
                lengths_to_offsets(should_probe.sum(axis=1)),
                np.nonzero(should_probe)[1],
            )

        routed = settle(
            queries.withColumn(
                "group", arrow_udf(find_cells_to_probe, "array<long>")("vector", "bar")
            )
        )
        return routed.withColumn("group", explode("group"))

    def search(self, queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
        """Return each query's ranked top ``k`` among the candidates in its cells that reach its threshold (``bar``)."""
        space_bc, width = self._geometry, self._width

        def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> Sequence:
            candidate_table = candidate_table.take(
                expand_run_lengths(np.minimum(candidate_table["copies"].to_numpy(), k))[
                    0
                ]
            )
            query_ids = query_table["vec_id"].to_numpy()
            ids = candidate_table["vec_id"].to_numpy()
            best = TopKLists(query_table["bar"].to_numpy(), k)
            left = VectorBlock.of(query_table["vector"], width)
            right = VectorBlock.of(candidate_table["vector"], width)
            scan(left, query_ids, right, ids, space_bc.value, best)
            query_idx, candidate_idx, scores = best.entries()
            return (
                query_table["serial"].to_numpy()[query_idx],
                query_ids[query_idx],
                ids[candidate_idx],
                scores,
            )

        schema = "serial long, query_id long, vec_id long, score long"
        rank = row_number().over(
            Window.partitionBy("serial").orderBy(desc("score"), "vec_id")
        )
        ranked = map_tiles(
            queries, candidates, self._per_block, search_tile, schema
        ).withColumn("rank", rank)
        return ranked.where(col("rank") <= k)


def scan(
    queries: VectorBlock,
    query_ids: np.ndarray,
    candidates: VectorBlock,
    ids: np.ndarray,
    space: SearchSpace,
    best: TopKLists,
) -> np.ndarray:
    """Update ``best`` with the candidates that survive pruning. Return the number of pairs that passed each level."""
    levels = list(zip(space.statistics(queries), space.statistics(candidates)))
    n_passed = np.zeros(len(levels), np.int64)
    for start in range(0, len(queries), QUERIES_PER_STEP):
        query_batch = np.arange(start, min(start + QUERIES_PER_STEP, len(queries)))
        for columns in _iter_growing_batches(len(candidates)):
            rows = query_batch
            pair_mask = query_ids[query_batch, None] != ids[columns]
            thresholds = to_score_bound(best.needed()) - queries.slack(
                candidates.norms[columns].max()
            )
            residual_thresholds = np.repeat(
                thresholds[rows, None], len(columns), axis=1
            )
            for level, (query_stats, candidate_stats) in enumerate(levels):
                residual_thresholds -= (
                    query_stats.singles[rows] @ candidate_stats.singles[columns].T
                )
                pair_mask &= ~(
                    query_stats.segments[rows] @ candidate_stats.segments[columns].T
                    < residual_thresholds
                )
                n_passed[level] += np.count_nonzero(pair_mask)
                row_mask = pair_mask.any(axis=1)
                column_mask = pair_mask.any(axis=0)
                if (
                    row_mask.sum() * column_mask.sum()
                    < _WORTH_GATHERING * pair_mask.size
                ):
                    rows = rows[row_mask]
                    columns = columns[column_mask]
                    submatrix_idx = np.ix_(row_mask, column_mask)
                    pair_mask = pair_mask[submatrix_idx]
                    residual_thresholds = residual_thresholds[submatrix_idx]
            row_idx, column_idx = np.nonzero(pair_mask)
            exact_scores = queries[rows].products(
                row_idx, candidates[columns], column_idx
            )
            best.offer(rows[row_idx], columns[column_idx], exact_scores)
    return n_passed


def _iter_growing_batches(n_candidates: int) -> Iterator[np.ndarray]:
    """Yield batches of candidate indices in increasing size.

    The small early batches raise the thresholds, so most later candidates are pruned at a coarse level.
    """
    start = 0
    while start < n_candidates:
        end = min(start + min(max(start, 32), ROWS_PER_STEP), n_candidates)
        yield np.arange(start, end)
        start = end
