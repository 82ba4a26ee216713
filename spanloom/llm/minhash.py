"""Near-duplicate detection with MinHash LSH, generating a number of candidate pairs linear in the bucket size.

1. Identical shingle sets are deduplicated, and each distinct set is assigned one bucket per band of its signature.
2. A bucket's candidate edges form a star around its most popular member, and are verified against the full sets.
3. A star misses edges between members that are both dissimilar to its center. This matters only in buckets that still
   span several components, and only for members that share enough shingles with other components. Those members
   become centers in turn, so bucket sizes are not capped and no connection within a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    least,
    lit,
    struct,
    xxhash64,
)

from spanloom.llm.batches import map_batch_slices
from spanloom.llm.components import find_connected_components, add_component_roots
from spanloom.llm.copies import deduplicate_by_component, join_component_roots
from spanloom.llm.set_tiles import (
    SETS_PER_CHUNK,
    TileComparator,
    prune_connected_pairs,
    materialize_member_texts,
)
from spanloom.llm.shingles import (
    DEFAULT_SHINGLE_WIDTH,
    JACCARD_THRESHOLD,
    JaccardSimilarity,
    hash_shingle_set,
    shared_counts,
)
from spanloom.llm.signatures import MISS_RATE, LSHBanding
from spanloom.llm.tables import (
    ROW_KEY_TYPE,
    broadcast_join_if_small,
    row_key,
    settle,
    sanitize_text,
)
from spanloom.operators.distribution import salted_join


def minhash_groups(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    width: int = DEFAULT_SHINGLE_WIDTH,
    miss_rate: float = MISS_RATE,
    sets_per_chunk: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``doc_id`` and ``text``.

    Each text becomes a set of ``width``-word shingles, with A-Z lowercased, compared by 64-bit fingerprint. A shorter
    text is a single shingle. Rows match if their Jaccard similarity is at least ``threshold``. There are no false
    positives. A pair exactly at the threshold is missed with a probability of about ``miss_rate``, and more similar
    pairs far less often. ``component_id`` is the smallest id in the connected component; rows with it are ``kept``.

    Rows with a null id or with null, empty or blank text never match and are kept. Rows that share an id are separate
    documents, and identical rows are duplicates. Long texts are not truncated, and empty input gives empty output.
    Other columns are ignored.
    """
    rows = _assign_components(
        docs, JaccardSimilarity.of(threshold, width), miss_rate, sets_per_chunk
    )
    size = col("size").cast("long").alias("n_shingles")
    component = col("root.doc_id").alias("component_id")
    return rows.select(
        "row.doc_id",
        size,
        component,
        col("row.doc_id").eqNullSafe(component).alias("kept"),
    )


def deduplicate_by_minhash(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    width: int = DEFAULT_SHINGLE_WIDTH,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Keep one row per ``minhash_groups`` component, choosing the smallest id and preserving all columns."""
    return deduplicate_by_component(
        docs,
        _assign_components(
            docs, JaccardSimilarity.of(threshold, width), miss_rate, SETS_PER_CHUNK
        ),
    )


def _assign_components(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    miss_rate: float,
    sets_per_chunk: int,
) -> DataFrame:
    texts = docs.select(sanitize_text().alias("text"), row_key().alias("row"))
    sketches = settle(
        _compute_sketches(
            texts,
            similarity,
            LSHBanding.for_threshold(float(similarity.threshold), miss_rate),
        )
    )
    by_set = sketches.where(col("digest").isNotNull()).groupBy("digest", "size")
    n_copies = count("*").alias("copies")
    buckets = first("buckets").alias("buckets")
    sets = settle(by_set.agg(F.min("row").alias("node"), n_copies, buckets))

    memberships = _shared_bucket_memberships(sets)
    comparator = TileComparator(
        materialize_member_texts(texts, memberships),
        similarity,
        shared_counts,
        sets_per_chunk,
    )
    roots = find_connected_components(
        comparator.all_links(_build_star_groups(memberships)).select("node", "first")
    )
    unresolved = _filter_unresolved_memberships(memberships, roots, comparator)
    if not unresolved.isEmpty():
        new_edges = comparator.connecting_links(
            prune_connected_pairs(_neighbourhoods(unresolved), roots)
        )
        roots = (
            roots
            if new_edges.isEmpty()
            else find_connected_components(
                roots.union(new_edges.select("node", "first"))
            )
        )
    return join_component_roots(
        sketches,
        add_component_roots(sets, roots)
        .where("root <> node OR copies > 1")
        .select("digest", "root"),
    )


def _compute_sketches(
    texts: DataFrame, similarity: JaccardSimilarity, banding: LSHBanding
) -> DataFrame:
    """Compute each row's shingle set ``size``, ``digest`` (null for an empty set or null id) and LSH ``buckets``."""

    def sketch_batch(text: pa.Array, row_keys: pa.Array) -> Sequence:
        sets = list(similarity.sets(text))
        has_ids = row_keys.field("doc_id").is_valid().to_pylist()
        digests = [
            hash_shingle_set(shingles) if len(shingles) and has_id else None
            for shingles, has_id in zip(sets, has_ids)
        ]
        buckets = pa.FixedSizeListArray.from_arrays(
            banding.buckets(sets).ravel(), banding.n_bands
        )
        return row_keys, list(map(len, sets)), digests, buckets

    return map_batch_slices(
        texts,
        sketch_batch,
        f"row {ROW_KEY_TYPE}, size int, digest binary, buckets array<long>",
    )


def _shared_bucket_memberships(sets: DataFrame) -> DataFrame:
    """Return one row per ``node`` and shared ``bucket``. ``typical`` is the total size of the node's shared buckets."""
    memberships = sets.select(explode("buckets").alias("bucket"), "node", "size")
    shared_buckets = settle(memberships.groupBy("bucket").count().where("count > 1"))
    by_node = salted_join(memberships, shared_buckets, "bucket", "node").groupBy(
        "node", "size"
    )
    nodes = by_node.agg(
        F.sum("count").alias("typical"), collect_list("bucket").alias("bucket")
    )
    return settle(nodes.withColumn("bucket", explode("bucket")))


def _build_star_groups(memberships: DataFrame) -> DataFrame:
    """Build one ``TileComparator`` group per star center, deduplicating edges. Only the center has ``leads`` set."""
    centers = memberships.groupBy("bucket").agg(
        F.max(struct("typical", "node"))["node"].alias("centre")
    )
    edges = (
        salted_join(memberships, centers, "bucket", "node").drop("bucket").distinct()
    )
    member_columns = {
        "leads": col("node") == col("centre"),
        "mutual": lit(True),
        "copies": lit(1),
    }
    return settle(
        edges.withColumns({"group": xxhash64("centre"), **member_columns}).drop(
            "centre"
        )
    )


def _filter_multi_component_buckets(memberships: DataFrame) -> DataFrame:
    """Keep the memberships of buckets that span more than one component (``part``)."""
    split_buckets = (
        memberships.groupBy("bucket")
        .agg((F.min("part") < F.max("part")).alias("split"))
        .where("split")
    )
    return settle(
        salted_join(
            memberships, split_buckets.select("bucket"), "bucket", "node", "semi"
        )
    )


def _filter_unresolved_memberships(
    memberships: DataFrame, roots: DataFrame, comparator: TileComparator
) -> DataFrame:
    """Keep the memberships whose node could still match another known component (``part``) in the same bucket.

    A node's overlap with other components is bounded by the number of shingles its component shares with them. In any
    matching pair, the smaller node's bound is high enough to match a set of its own size; such nodes are flagged with
    ``leads``. This prunes pages that share only a template, however many there are.
    """
    candidates = _filter_multi_component_buckets(
        settle(
            add_component_roots(memberships, roots)
            .withColumn("part", xxhash64("root"))
            .drop("root")
        )
    )
    if candidates.isEmpty():
        return candidates
    with_overlap = salted_join(
        candidates, _count_shared_shingles(candidates, comparator), "part", "node"
    )
    max_overlap = least("size", "n_shared")
    required_overlap = comparator.similarity.needed_overlap
    with_overlap = settle(
        with_overlap.withColumn(
            "leads", max_overlap >= required_overlap("size", "size")
        )
    )
    min_sizes = (
        with_overlap.where("leads")
        .groupBy("bucket")
        .agg(F.min("size").alias("smallest"))
    )
    eligible = salted_join(with_overlap, min_sizes, "bucket", "node").where(
        max_overlap >= required_overlap("size", "smallest")
    )
    return _filter_multi_component_buckets(settle(eligible))


def _count_shared_shingles(
    memberships: DataFrame, comparator: TileComparator
) -> DataFrame:
    """Count the distinct shingles each ``part`` shares with other components, without collecting a list per shingle."""
    similarity = comparator.similarity

    def list_shingles(text: pa.Array, component_ids: pa.Array) -> Sequence:
        sets = list(similarity.sets(text))
        table = pa.table(
            {
                "shingle": np.concatenate(sets),
                "part": np.repeat(component_ids.to_numpy(), list(map(len, sets))),
            }
        )
        return [
            column.combine_chunks()
            for column in table.group_by(table.column_names, False)
            .aggregate([])
            .columns
        ]

    texts = broadcast_join_if_small(
        comparator.texts, settle(memberships.select("node", "part").distinct()), "node"
    ).select("text", "part")
    shingles = settle(
        map_batch_slices(texts, list_shingles, "shingle long, part long").distinct()
    )
    unshared = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("n"), F.min("part").alias("part"))
        .where("n = 1")
    )
    signed_counts = shingles.select("part", lit(1).alias("n")).union(
        unshared.select("part", lit(-1))
    )
    return settle(signed_counts.groupBy("part").agg(F.sum("n").alias("n_shared")))


def _neighbourhoods(memberships: DataFrame) -> DataFrame:
    """Merge overlapping buckets into ``TileComparator`` groups, so that a pair isn't compared once per band."""
    min_components = memberships.groupBy("bucket").agg(F.min("part").alias("first"))
    edges = settle(
        salted_join(memberships, min_components, "bucket", "node")
        .select("part", "first")
        .distinct()
    )
    nodes = memberships.select("node", "part", "size", "typical", "leads").distinct()
    grouped = salted_join(
        nodes,
        find_connected_components(edges).toDF("part", "group"),
        "part",
        "node",
        "left",
    )
    member_columns = {
        "group": coalesce("group", "part"),
        "mutual": lit(True),
        "copies": lit(1),
    }
    return grouped.withColumns(member_columns).drop("part")
