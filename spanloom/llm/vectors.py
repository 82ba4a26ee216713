"""Integer vector utilities: exact inner products, running top-k lists, and tiling to bound the work per task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import FractionalType

from spanloom.functions.basics import ColumnOrName
from spanloom.llm.batches import make_batch_builder
from spanloom.llm.tables import cpu_bound_partition_count, settle

# A task compares two blocks of about this many vector components (16 MiB each).
BLOCK_COMPONENTS = 1 << 21
MAX_GROUPS = 1024
# Number of queries and rows compared per step within a tile.
QUERIES_PER_STEP, ROWS_PER_STEP = 256, 2048
# Products that overflow 64 bits are clamped to +/- this value, which preserves their rank against unclamped scores.
OVERFLOW_SCORE = (1 << 63) - 2

_NO_SCORE = -OVERFLOW_SCORE - 1
_EXACT_DOUBLE_LIMIT = 2.0**52
_ROUNDING_TOLERANCE = 1e-9
# Gathering a pair costs about as much as this many entries of a matrix product.
_GATHER_COST = 32


def _is_finite(vector: ColumnOrName) -> Column:
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Compute ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value.

    The results are doubles, which represent them exactly even beyond the 64-bit integer range.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        floor = when(
            F.abs(scaled) < _EXACT_DOUBLE_LIMIT, F.floor(scaled).cast("double")
        )
        return floor.when(F.abs(scaled) < float("inf"), scaled).otherwise(
            raise_error("a scaled component overflows")
        )

    return when(_is_finite(vector), transform(vector, quantize_component))


def checked_score(name: str) -> Column:
    """Return the score column, failing the query if a score was clamped on overflow."""
    overflow = raise_error(
        f"a {name} to be returned doesn't fit 64 bits; quantize with a smaller scale"
    )
    return when(F.abs(name) < OVERFLOW_SCORE, col(name)).otherwise(overflow).alias(name)


def to_score_bound(thresholds: np.ndarray) -> np.ndarray:
    """Convert score thresholds to doubles for bound checks. The lower clamp maps to -inf to admit clamped scores."""
    return np.where(thresholds > -OVERFLOW_SCORE, thresholds, -np.inf)


def deduplicate_vectors(df: DataFrame, *extra_cols: str) -> tuple[DataFrame, int, int]:
    """Return the distinct rows without null or non-finite values, their count, and the maximum vector length.

    The materialized table has ``vec_id``, ``vector``, ``extra_cols``, a count of ``copies`` and a unique ``serial``.
    """
    dtype = (
        "double"
        if isinstance(
            df.select("vector").schema[0].dataType.elementType, FractionalType
        )
        else "long"
    )
    df = df.select(
        col("vec_id").cast("long"), col("vector").cast(f"array<{dtype}>"), *extra_cols
    )
    distinct_df = (
        df.dropna()
        .where(_is_finite("vector"))
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
    )
    distinct_df = settle(
        distinct_df.withColumn("serial", monotonically_increasing_id())
    )
    n_rows, max_dim = distinct_df.agg(count("*"), F.max(size("vector"))).first()
    return distinct_df, n_rows, max_dim or 1


def map_tiles(
    queries: DataFrame,
    rows: DataFrame,
    block_size: int,
    compute: Callable[[pa.Table, pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to every tile: a block of queries paired with a block of rows from the same ``group``.

    Each side of a group is hash-partitioned on ``serial`` into blocks of about ``block_size`` rows, so a large group
    spans many tiles. Rows in groups without queries are not shuffled. There must be at most ``MAX_GROUPS`` groups.
    """

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("group").agg(ceil(count("*") / block_size).alias(name))

    block_counts = broadcast(
        count_blocks(queries, "query_block").join(
            count_blocks(rows, "row_block"), "group"
        )
    )
    tile_keys = ("group", "query_block", "row_block")
    build_batch = make_batch_builder(schema)

    def group_by_tile(df: DataFrame, block_col: str, other_col: str) -> GroupedData:
        bucketed = df.join(block_counts, "group").withColumn(
            block_col, pmod(xxhash64("serial"), col(block_col))
        )
        replicated = bucketed.withColumn(
            other_col, explode(sequence(lit(0), col(other_col) - 1))
        )
        return replicated.repartition(
            cpu_bound_partition_count(df), *tile_keys
        ).groupBy(*tile_keys)

    tiles = group_by_tile(queries, "query_block", "row_block").cogroup(
        group_by_tile(rows, "row_block", "query_block")
    )
    return tiles.applyInArrow(
        lambda left, right: pa.table(
            build_batch(compute(left.combine_chunks(), right.sort_by("vec_id")))
        ),
        schema,
    )


@dataclass(frozen=True)
class VectorBlock:
    """A matrix of vectors in their original dtype (``given``) and as doubles (``values``), with their L2 norms."""

    given: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array | pa.ChunkedArray, dim: int) -> VectorBlock:
        """Build a block from an Arrow list array, zero-padding vectors shorter than ``dim``."""
        components = np.asarray(pc.list_flatten(vectors))
        matrix = np.zeros((len(vectors), dim), components.dtype)
        matrix[np.arange(dim) < np.asarray(pc.list_value_length(vectors))[:, None]] = (
            components
        )
        values = matrix.astype(np.float64, copy=False)
        return cls(matrix, values, np.linalg.norm(values, axis=1))

    def __len__(self) -> int:
        return len(self.norms)

    def __getitem__(self, index: slice | np.ndarray) -> VectorBlock:
        return VectorBlock(self.given[index], self.values[index], self.norms[index])

    def slack(self, other_norms: np.ndarray | float) -> np.ndarray:
        """Return a margin that covers rounding error in bounds on inner products with vectors of the given norms."""
        return np.multiply.outer(_ROUNDING_TOLERANCE * self.norms, other_norms)

    def products(
        self, rows: np.ndarray, other: VectorBlock, columns: np.ndarray
    ) -> np.ndarray:
        """Return the exact inner product of each ``(rows[i], columns[i])`` pair, clamped to +/- ``OVERFLOW_SCORE``."""
        if _GATHER_COST * len(rows) > len(self) * len(other):
            approx = (self.values @ other.values.T)[rows, columns]
        else:
            chunks = np.array_split(
                np.arange(len(rows)), 1 + len(rows) // ROWS_PER_STEP
            )
            approx = np.concatenate(
                [
                    np.vecdot(self.values[rows[idx]], other.values[columns[idx]])
                    for idx in chunks
                ]
            )
        is_exact = self.norms[rows] * other.norms[columns] < _EXACT_DOUBLE_LIMIT
        products = np.where(is_exact, approx, 0).astype(np.int64)
        for pair in np.flatnonzero(~is_exact):
            product = sum(
                int(x) * int(y)
                for x, y in zip(self.given[rows[pair]], other.given[columns[pair]])
            )
            products[pair] = max(-OVERFLOW_SCORE, min(product, OVERFLOW_SCORE))
        return products


class TopKLists:
    """Tracks the top ``k`` scores per list, subject to each list's minimum score. Ties go to the lower position."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self._floors = min_scores
        self._places = np.zeros((len(min_scores), k), np.int64)
        self._scores = np.full((len(min_scores), k), _NO_SCORE)

    def needed(self) -> np.ndarray:
        """Return the minimum score to enter each list, for a candidate positioned after all previous ones."""
        return np.maximum(self._floors, self._scores[:, -1] + 1)

    def offer(
        self, list_ids: np.ndarray, positions: np.ndarray, scores: np.ndarray
    ) -> None:
        qualifies = scores >= self.needed()[list_ids]
        updated_ids = np.unique(list_ids[qualifies])
        k = self._scores.shape[1]
        list_ids = np.append(np.repeat(updated_ids, k), list_ids[qualifies])
        positions = np.append(self._places[updated_ids], positions[qualifies])
        scores = np.append(self._scores[updated_ids], scores[qualifies])
        order = np.lexsort([positions, -scores, list_ids])
        top_k = order[
            np.searchsorted(list_ids[order], updated_ids)[:, None] + np.arange(k)
        ]
        self._places[updated_ids], self._scores[updated_ids] = (
            positions[top_k],
            scores[top_k],
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the list index, position and score of every entry, by descending score within each list."""
        filled = np.nonzero(self._scores != _NO_SCORE)
        return filled[0], self._places[filled], self._scores[filled]
