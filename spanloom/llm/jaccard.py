"""An exact Jaccard self-join on word shingles that uses set relations to avoid redundant comparisons.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017).
Identical sets are deduplicated, and highly similar sets are grouped into a family. ``set_index`` finds candidate
family pairs, pruning blocks of its posting lists by position. ``set_overlaps`` computes the overlaps for one family
member and derives those of the other members incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from spanloom.llm.components import find_connected_components, add_component_roots
from spanloom.llm.copies import deduplicate_by_component, join_component_roots
from spanloom.llm.set_index import build_prefix_index, find_candidate_family_pairs
from spanloom.llm.set_overlaps import derived_overlaps, build_comparison_groups
from spanloom.llm.set_tiles import (
    SETS_PER_CHUNK,
    TileComparator,
    materialize_member_texts,
)
from spanloom.llm.shingles import (
    DEFAULT_SHINGLE_WIDTH,
    JACCARD_THRESHOLD,
    JaccardSimilarity,
)
from spanloom.llm.tables import row_key, settle, sanitize_text
from spanloom.operators.distribution import shuffle_join


def jaccard_join(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    width: int = DEFAULT_SHINGLE_WIDTH,
    count_links: bool = False,
    sets_per_chunk: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    Each text becomes a set of ``width``-word shingles, ASCII-lowercased and compared by 64-bit fingerprint; a shorter
    text is a single shingle. Two rows are linked if their Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the smallest id in the connected component. ``count_links`` adds ``n_links``, the number of
    rows each row matches, including exact duplicates. This requires comparing all distinct texts in a group, even
    those that are already connected.

    Rows with a null id or a null, empty or blank text match nothing and keep their own id. Rows that share an id are
    treated as separate documents, and repeated rows count as duplicates. Long texts are compared in full, and empty
    input returns an empty result. Other columns are ignored.
    """
    rows = _assign_components(
        docs, JaccardSimilarity.of(threshold, width), count_links, sets_per_chunk
    )
    n_shingles = col("size").cast("long").alias("n_shingles")
    component_id = col("root.doc_id").alias("component_id")
    return rows.select(
        "row.doc_id",
        n_shingles,
        component_id,
        *[zeroifnull("n_links").alias("n_links")] * count_links,
    )


def deduplicate_by_jaccard(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    width: int = DEFAULT_SHINGLE_WIDTH,
    sets_per_chunk: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, preserving all columns."""
    return deduplicate_by_component(
        docs,
        _assign_components(
            docs, JaccardSimilarity.of(threshold, width), False, sets_per_chunk
        ),
    )


def _assign_components(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    count_links: bool,
    sets_per_chunk: int,
) -> DataFrame:
    """Return each row's key (``row``), set ``size``, component root key (``root``) and, optionally, ``n_links``."""
    texts = docs.select(sanitize_text().alias("text"), row_key().alias("row"))
    rows, index_blocks = build_prefix_index(texts, similarity)
    rows_by_set = rows.where(col("digest").isNotNull()).groupBy(
        "digest", "family", "size", "typical"
    )
    distinct_sets = settle(
        rows_by_set.agg(F.min("row").alias("node"), count("*").alias("copies"))
    )

    members = build_comparison_groups(
        distinct_sets, find_candidate_family_pairs(index_blocks, similarity)
    )
    comparator = TileComparator(
        materialize_member_texts(texts, members),
        similarity,
        derived_overlaps,
        sets_per_chunk,
    )
    edges = (
        comparator.all_links(members)
        if count_links
        else comparator.connecting_links(members)
    )
    sets_with_roots = add_component_roots(
        distinct_sets, find_connected_components(edges.select("node", "first"))
    )
    if not count_links:
        return join_component_roots(
            rows,
            sets_with_roots.where("root <> node OR copies > 1").select(
                "digest", "root"
            ),
        )
    sets_with_counts = shuffle_join(
        sets_with_roots,
        edges.groupBy("node").agg(F.sum("partners").alias("partners")),
        "node",
        "left",
    )
    n_links = (zeroifnull("partners") + col("copies") - 1).alias("n_links")
    return join_component_roots(
        rows, sets_with_counts.select("digest", "root", n_links).where("n_links > 0")
    )
