"""Verify candidate pairs within groups of shingle sets, using tiles to avoid task skew from large groups.

Some members of a group are leaders, and only pairs that include a leader are compared. Leaders and non-leaders are
hash-partitioned separately into bounded chunks, and the unit of work is a tile: a pair of chunks. Pairs are only
materialized as a matrix within a tile, which outputs a spanning forest and match counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sign,
    struct,
    when,
    xxhash64,
)

from spanloom.llm.batches import make_batch_builder, slice_batches
from spanloom.llm.components import find_connected_components, add_component_roots
from spanloom.llm.shingles import JaccardSimilarity
from spanloom.llm.tables import ROW_KEY_TYPE, broadcast_join_if_small, settle
from spanloom.operators.distribution import join_lookup

SETS_PER_CHUNK = 512

_SHINGLES_PER_CHUNK = 1 << 19
_ROWS_PER_BATCH = 10_000

# Takes a tile's sets plus row and column slices, and returns the matrix of intersection sizes.
OverlapFunction = Callable[[Sequence[np.ndarray], slice, slice], np.ndarray]


def materialize_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Materialize ``text`` and ``node`` for the members only, so that comparisons do not rescan the corpus."""
    return settle(
        broadcast_join_if_small(
            texts.toDF("text", "node"),
            settle(members.select("node").distinct()),
            "node",
            "semi",
        )
    )


@dataclass(frozen=True)
class TileComparator:
    """Compares group members tile by tile to find similarity edges.

    Each member row has a ``group``, a ``node`` key into ``texts``, its set ``size``, its number of ``copies``, a leader
    flag (``leads``), whether the group's leaders are compared with each other (``mutual``), and a ``typical`` score.

    The output has one row per tile and matched ``node``, with the smallest node in its component within that tile
    (``first``) and the number of rows it matches there (``partners``).
    """

    texts: DataFrame
    similarity: JaccardSimilarity
    overlaps: OverlapFunction
    sets_per_chunk: int = SETS_PER_CHUNK

    def all_links(self, members: DataFrame) -> DataFrame:
        """Find all edges that involve a leader, counting each once per endpoint."""
        return self._compare(self._chunked(members), col("n_leading"))

    def connecting_links(self, members: DataFrame) -> DataFrame:
        """Find enough edges to preserve the connected components, in linear time for a large, well-connected group.

        The first pass compares each chunk only with the chunk containing the most typical leader. A second pass
        compares the members that are still disconnected.
        """
        chunked = self._chunked(members)
        initial_edges = self._compare(chunked, lit(1))
        large_groups = chunked.where("n_leading > 1").select(members.columns)
        if large_groups.isEmpty():
            return initial_edges
        return initial_edges.union(
            self.all_links(
                prune_connected_pairs(
                    large_groups,
                    find_connected_components(initial_edges.select("node", "first")),
                )
            )
        )

    def _chunked(self, members: DataFrame) -> DataFrame:
        """Add each member's ``chunk`` and its group's ``n_chunks``. The first ``n_leading`` chunks hold the leaders."""

        def count_chunks(condition: Column) -> Column:
            n_sets = count_if(condition)
            n_shingles = F.sum(when(condition, col("size")))
            return least(
                ceil(
                    greatest(
                        n_sets / self.sets_per_chunk, n_shingles / _SHINGLES_PER_CHUNK
                    )
                ),
                n_sets,
            )

        is_leader = col("leads")
        n_leading = col("n_leading")
        groups = members.groupBy("group").agg(
            count_chunks(is_leader).alias("n_leading"),
            (count_chunks(is_leader) + count_chunks(~is_leader)).alias("n_chunks"),
            (count_if(is_leader & col("mutual")) > 1).alias("mutual"),
            max_by(xxhash64("node"), when(is_leader, col("typical"))).alias("hub"),
        )
        groups = settle(
            groups.where("n_leading > 0 AND (mutual OR n_chunks > n_leading)")
        )
        node_hash = xxhash64("node")
        leader_chunk = when(node_hash == col("hub"), 0).otherwise(
            pmod(node_hash, n_leading)
        )
        chunk = when(is_leader, leader_chunk).otherwise(
            n_leading + pmod(node_hash, col("n_chunks") - n_leading)
        )
        return settle(
            join_lookup(members.drop("mutual"), groups, "group", "node").withColumn(
                "chunk", chunk
            )
        )

    def _compare(self, chunked: DataFrame, n_build_chunks: Column) -> DataFrame:
        """Find the edges in all tiles that involve one of a group's first ``n_build_chunks`` chunks."""
        first_probe_chunk = when(col("mutual"), 0).otherwise(col("n_leading"))
        other_chunks = when(
            col("chunk") < n_build_chunks,
            sequence(first_probe_chunk, col("n_chunks") - 1),
        )
        other_chunks = other_chunks.when(
            col("chunk") >= first_probe_chunk, sequence(lit(0), n_build_chunks - 1)
        )
        assignments = chunked.select(
            "node", "group", "chunk", "copies", "mutual", "n_leading", "n_chunks"
        )
        replicated = broadcast_join_if_small(
            self.texts, assignments, "node"
        ).withColumn("other", explode(other_chunks))
        tile = array(
            "group", least("chunk", "other"), greatest("chunk", "other")
        ).alias("tile")
        side = sign(col("chunk") - col("other")).cast("int").alias("side")
        schema = f"node {ROW_KEY_TYPE}, first {ROW_KEY_TYPE}, partners long"
        build_batch = make_batch_builder(schema)
        similarity = self.similarity
        overlap_fn = self.overlaps

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            members = (
                _TileMember(*values)
                for text, *other_columns in (
                    batch.columns for batch in slice_batches(batches)
                )
                for values in zip(
                    similarity.sets(text),
                    *(column.to_pylist() for column in other_columns),
                )
            )
            tiles = groupby(members, lambda member: member.tile)
            edges = (
                edge
                for _, tile_members in tiles
                for edge in _find_tile_edges(
                    tile_members, overlap_fn, similarity.threshold
                )
            )
            while edge_batch := list(islice(edges, _ROWS_PER_BATCH)):
                yield build_batch(list(zip(*edge_batch)))

        partitioned = replicated.select(
            "text", tile, "node.*", side, "copies"
        ).repartition("tile")
        return settle(
            partitioned.sortWithinPartitions("tile", "side").mapInArrow(
                compare_tiles, schema
            )
        )


def prune_connected_pairs(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Regroup members to drop candidate pairs within each group's core, its largest known connected component.

    Each group is split in two. The first compares leaders outside the core with all members. The second compares
    non-leaders outside the core with leaders inside it.
    """
    with_roots = settle(add_component_roots(members, roots))
    components = with_roots.groupBy("group", "root").agg(
        count("*").alias("n"), count_if("leads").alias("n_leaders")
    )
    core = F.max(struct("n", "n_leaders", "root"))
    n_outside = F.sum("n") - core["n"]
    n_outside_leaders = F.sum("n_leaders") - core["n_leaders"]
    cores = components.groupBy("group").agg(
        core["root"].alias("core"),
        (n_outside_leaders > 0).alias("led"),
        (n_outside > n_outside_leaders).alias("followed"),
    )
    with_core = join_lookup(
        with_roots, settle(cores.where("led OR followed")), "group", "node"
    )
    is_outside_core = col("root") != col("core")
    is_leader = col("leads")
    leader_groups = with_core.where("led").withColumn(
        "leads", is_leader & is_outside_core
    )
    non_leader_groups = with_core.where(
        col("followed") & (is_leader != is_outside_core)
    )
    non_leader_groups = non_leader_groups.withColumns(
        {"group": xxhash64("group"), "leads": is_outside_core, "mutual": lit(False)}
    )
    return settle(leader_groups.union(non_leader_groups).select(members.columns))


class _TileMember(NamedTuple):
    shingles: np.ndarray
    tile: list[int]
    doc_id: int
    variant: int
    side: int
    copies: int


def _find_tile_edges(
    tile_members: Iterator[_TileMember],
    overlap_fn: OverlapFunction,
    threshold: Fraction,
) -> list[tuple]:
    members = list(
        {
            (member.side, member.doc_id, member.variant): member
            for member in tile_members
        }.values()
    )
    nodes = [(member.doc_id, member.variant) for member in members]
    sizes, sides, copies = np.array(
        [(len(member.shingles), member.side, member.copies) for member in members]
    ).T
    # When a chunk is compared with itself, every member has side 0 and falls in both slices.
    rows = slice(np.count_nonzero(sides <= 0))
    columns = slice(np.count_nonzero(sides < 0), None)
    overlaps = overlap_fn([member.shingles for member in members], rows, columns)
    is_match = (
        overlaps * threshold.denominator
        >= (sizes[rows, None] + sizes[columns] - overlaps) * threshold.numerator
    )
    if not sides.any():
        np.fill_diagonal(is_match, False)
    if not is_match.any():
        return []
    match_counts = np.zeros(len(members), np.int64)
    match_counts[rows], match_counts[columns] = (
        is_match @ copies[columns],
        copies[rows] @ is_match,
    )

    node_order = np.array(sorted(range(len(nodes)), key=nodes.__getitem__))
    labels, prev_labels = np.argsort(node_order), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        labels[rows] = np.minimum(
            labels[rows], np.where(is_match, labels[columns], len(nodes)).min(axis=1)
        )
        labels[columns] = np.minimum(
            labels[columns],
            np.where(is_match, labels[rows, None], len(nodes)).min(axis=0),
        )
        labels = labels[node_order[labels]]
    return [
        (nodes[index], nodes[node_order[labels[index]]], match_counts[index])
        for index in np.flatnonzero(match_counts)
    ]
