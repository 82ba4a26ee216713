"""Verification step of the Jaccard similarity join: exact overlaps between members of candidate families.

Each family is grouped with the members of all smaller families it is paired with. Among the sets being compared,
overlaps are computed for one pivot set, and the rest are derived from the few shingles in which each set differs from
the pivot.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct

from spanloom.llm.shingles import shared_counts
from spanloom.llm.tables import settle
from spanloom.operators.distribution import salted_join


def build_comparison_groups(sets: DataFrame, family_pairs: DataFrame) -> DataFrame:
    """Build the member rows for ``TileComparator``.

    A family gets a group if it has multiple sets or is paired with a smaller family. Its own sets are the leaders.
    """
    stats = struct(
        count("*").alias("n_sets"), F.sum("size").alias("n_shingles"), "family"
    )
    family_stats = settle(sets.groupBy("family").agg(stats.alias("extent")))
    endpoints = settle(family_pairs).select(
        struct("*").alias("pair"), explode(array("family", "other")).alias("family")
    )
    by_pair = salted_join(endpoints, family_stats, "family", "pair").groupBy("pair")
    directed_pairs = settle(
        by_pair.agg(
            F.min("extent")["family"].alias("family"),
            F.max("extent")["family"].alias("group"),
        )
    )
    group_ids = (
        directed_pairs.select("group")
        .union(family_stats.where("extent.n_sets > 1").select("family"))
        .distinct()
    )
    assignments = directed_pairs.drop("pair").union(group_ids.select("group", "group"))
    members = salted_join(sets, assignments, "family", "node")
    is_leader = (col("family") == col("group")).alias("leads")
    is_mutual = lit(True).alias("mutual")
    return settle(
        members.select(
            "group", "node", "size", "copies", "typical", is_leader, is_mutual
        )
    )


def derived_overlaps(
    sets: Sequence[np.ndarray], rows: slice, columns: slice
) -> np.ndarray:
    """Compute intersection sizes between ``sets[rows]`` and ``sets[columns]`` using a pivot, ignoring self-pairs.

    The overlap of A and B is the pivot's overlap with B, minus the number of pivot shingles missing from A, plus the
    number of shingles in which both differ from the pivot. The pairwise cost scales with the size of these symmetric
    differences rather than the size of the sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    pivot = sets[np.argsort(sizes)[len(sets) // 2]]
    differences = [
        np.setxor1d(shingles, pivot, assume_unique=True) for shingles in sets
    ]
    distances = np.array([len(difference) for difference in differences])
    pivot_overlaps = (sizes + len(pivot) - distances) // 2
    n_missing = len(pivot) - pivot_overlaps
    return (
        pivot_overlaps[columns]
        - n_missing[rows, None]
        + shared_counts(differences, rows, columns)
    )
