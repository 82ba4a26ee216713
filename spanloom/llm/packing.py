"""Pack documents into training sequences with best-fit vector bin packing, splitting only those that are too long.

A sequence has three capacity limits: tokens, documents, and attention cost, which under a per-document mask is the sum
of its chunks' squared lengths. Chunks are packed longest first (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Among the sequences where a chunk fits all three limits, it is assigned to the one left with the
smallest weighted residual norm (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from spanloom.llm.batches import (
    make_batch_builder,
    expand_run_lengths,
    map_batch_slices,
    pack_binary_array,
    unpack_binary_array,
)
from spanloom.llm.piece_encoder import PieceEncoder
from spanloom.llm.tables import settle, sanitize_text
from spanloom.llm.vocabulary import make_cached_loader

SEQUENCE_TOKENS = 1024
PIECES_PER_POOL = 4096


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits on tokens, documents and attention cost, with their ``weights`` in the residual norm.

    ``attention`` is a fraction of the cost of one full-length chunk. A chunk that exceeds it gets its own sequence.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = 128
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if (
            min(self.tokens, self.documents, self.attention) <= 0
            or min(self.weights) < 0
        ):
            raise ValueError(
                "capacities must be positive, and weights must not be negative"
            )


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split it into chunks of ``max_tokens``; the first may be shorter.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``token_ids`` (32-bit little-endian). A null or empty text yields one chunk containing only ``end_id``. Rows with
    null or duplicate ids are chunked too, and very long texts simply yield more chunks. Empty input returns an empty
    result. Other columns are ignored.
    """
    get_encoder = make_cached_loader(docs.sparkSession, tokenizer_file, PieceEncoder)

    def chunk_batch(text: pa.Array, doc_id: pa.Array) -> Sequence:
        doc_offsets, token_ids = get_encoder().encode(text)
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        n_chunks = -(-np.diff(doc_offsets) // max_tokens)
        doc_idx, chunk_idx = expand_run_lengths(n_chunks)
        chunk_offsets = np.append(
            0,
            doc_offsets[doc_idx + 1] - max_tokens * (n_chunks[doc_idx] - 1 - chunk_idx),
        )
        return (
            doc_id.take(doc_idx),
            chunk_idx,
            chunk_offsets[:-1] - doc_offsets[doc_idx],
            np.diff(chunk_offsets),
            pack_binary_array(chunk_offsets, token_ids),
        )

    texts = docs.select(sanitize_text(), col("doc_id").cast("long"))
    return map_batch_slices(
        texts,
        chunk_batch,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def assign_to_sequences(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_size: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack rows by ``length``, adding each row's ``sequence_id`` and its ``offset`` in it, contiguous from 0.

    A null length is treated as 0, an oversized chunk gets its own sequence, and empty input returns an empty result.
    Other columns are preserved unless their names collide with the new ones.
    """
    schema = chunks.withColumns(
        dict.fromkeys(["sequence_id", "offset"], lit(None).cast("long"))
    ).schema
    return _pack_pools(chunks, capacity, pool_size, lambda packed: packed, schema)


def build_sequences(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_size: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack and concatenate the output of ``chunk_documents`` into sequences, shuffling the token ids only once.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids``, and the ordered per-chunk arrays
    ``doc_ids``, ``starts`` (offsets in those documents) and ``lengths``, from which a trainer builds the attention
    mask. Empty input returns an empty result. Other columns are ignored.
    """
    array_fields = ", ".join(
        f"{name} array<long>" for name in ("doc_ids", "starts", "lengths")
    )
    schema = f"sequence_id long, n_tokens long, token_ids binary, {array_fields}"
    build_batch = make_batch_builder(schema)

    def concat_chunks(packed: pa.Table) -> pa.Table:
        (batch,) = packed.combine_chunks().to_batches()
        boundaries = np.flatnonzero(
            np.diff(batch["sequence_id"], prepend=-1, append=-1)
        )
        offsets, data = unpack_binary_array(batch["token_ids"])
        list_columns = [
            pa.LargeListArray.from_arrays(boundaries, batch[name])
            for name in ("doc_id", "start", "length")
        ]
        n_tokens = np.add.reduceat(batch["length"].to_numpy(), boundaries[:-1])
        return pa.table(
            build_batch(
                [
                    batch["sequence_id"].take(boundaries[:-1]),
                    n_tokens,
                    pack_binary_array(offsets[boundaries], data),
                    *list_columns,
                ]
            )
        )

    return _pack_pools(
        chunks.select("doc_id", "start", "length", "token_ids"),
        capacity,
        pool_size,
        concat_chunks,
        schema,
    )


def _pack_pools(
    chunks: DataFrame,
    capacity: SequenceCapacity,
    pool_size: int,
    postprocess: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Hash-partition the chunks into pools, pack each, and pass it to ``postprocess`` sorted by sequence and offset.

    Each pool is a representative sample of chunk lengths, so it packs almost as tightly as the full dataset. Rows are
    partitioned by a generated row id to avoid key skew. The id is materialized first so that a retried task receives
    the same rows.
    """
    indexed = settle(
        chunks.withColumns(
            {"sequence_id": monotonically_increasing_id(), "offset": lit(0)}
        )
    )
    n_pools = max(1, math.ceil(indexed.count() / pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        lengths = pool["length"].fill_null(0).to_numpy().astype(np.int64)
        row_ids = pool["sequence_id"].to_numpy()
        order = np.lexsort([row_ids, -lengths])
        bins = best_fit_pack(lengths[order], capacity)
        order = order[np.argsort(bins, kind="stable")]
        bins = np.sort(bins)
        bin_starts = np.searchsorted(bins, bins)
        pool_offsets = np.cumsum(lengths[order]) - lengths[order]
        packed = pool.take(order)
        for name, values in (
            ("sequence_id", row_ids[order][bin_starts]),
            ("offset", pool_offsets - pool_offsets[bin_starts]),
        ):
            packed = packed.set_column(
                packed.schema.get_field_index(name), name, pa.array(values)
            )
        return postprocess(packed)

    return indexed.groupBy(pmod(xxhash64("sequence_id"), lit(n_pools))).applyInArrow(
        pack_pool, schema
    )


def best_fit_pack(lengths: np.ndarray, capacity: SequenceCapacity) -> np.ndarray:
    """Return each chunk's bin index, packing in input order. Ties go to the bin that was opened first."""
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2]
    )
    scale = np.array(capacity.weights) / limits
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
    residuals = np.empty((len(lengths), 3), order="F")
    bins = np.empty(len(lengths), np.int64)
    n_bins = 0
    for index, demand in enumerate(demands):
        candidate_bins = np.flatnonzero(residuals[:n_bins, 0] >= demand[0])
        remaining = residuals[candidate_bins] - demand
        fits = (remaining[:, 1] >= 0) & (remaining[:, 2] >= 0)
        if fits.any():
            bins[index] = candidate_bins[
                np.where(fits, np.square(remaining) @ np.square(scale), np.inf).argmin()
            ]
        else:
            bins[index], residuals[n_bins] = n_bins, limits
            n_bins += 1
        residuals[bins[index]] -= demand
    return bins
