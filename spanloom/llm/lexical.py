"""Ranked lexical search by MaxScore (Turtle and Flood, 1995), with bounds on pairs of terms.

MaxScore walks only the lists without which no document can reach a query's k-th best score, and merely looks the
others up for the documents that it meets. Summing each term's own maximum overrates what those others can add, since
two terms seldom peak in one document. So the query's terms are bounded two by two, by the joint maximum that is stored
with their intersection list. A pair that matters only where both terms occur is walked along that short list alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, concat, desc, lit, row_number

from spanloom.llm.lexical_index import PAIRS_PER_BLOCK, LexicalIndex, Postings, Shard
from spanloom.llm.tables import settle
from spanloom.operators.distribution import shuffle_join

# One in so many shards is searched first, and sets the bars for all the others.
_SEED_SHARDS = 16


def rank_documents(queries: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """Index ``docs``, store the pair lists that suit ``queries``, and ``search`` for these."""
    index = LexicalIndex.build(docs)
    paired = index.paired_terms(queries)
    return search(index.with_pair_lists(paired), paired, k)


def search(
    index: LexicalIndex,
    paired: DataFrame,
    k: int,
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> DataFrame:
    """The ``k`` best documents of each query in ``index.paired_terms``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Ranks count from 1, ties go to the smaller id, and only scores above 0 count, so a query without a known term, a
    null one included, gets no rows; nor does an empty table on either side. Queries may have any length, and their
    repeated terms count each time. A repeated query is answered once, and different queries under one id, or without
    one, each get their own ranks. Pairs that the index has no list for cost more, but give the same result.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")

    def search_lane(pairs: pa.Table, shards: Iterable[tuple[int, Shard]]) -> Sequence:
        rows = pairs.sort_by(
            [("query", "ascending"), ("pair", "ascending")]
        ).to_pylist()
        queries = [
            QueryState(list(own), k)
            for _, own in groupby(rows, lambda row: row["query"])
        ]
        for _, shard in shards:
            for query in queries:
                query.visit(shard)
        return (
            list(zip(*(hit for query in queries for hit in query.hits()))) or [[]] * 4
        )

    def hits(part: LexicalIndex, barred: DataFrame) -> DataFrame:
        terms = array(
            "first.term", "second.term", concat("first.term", lit(" "), "second.term")
        )
        schema = "query long, item_id long, doc_id long, score long"
        return part.map_lanes(
            barred, col("query"), terms, pairs_per_block, search_lane, schema
        )

    def ranked(found: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "doc_id")
        )
        return found.withColumn("rank", rank).where(col("rank") <= k)

    few, others = index.split(_SEED_SHARDS)
    seeds = settle(ranked(hits(few, paired.withColumn("bar", lit(1)))))
    bars = seeds.where(col("rank") == k).select("query", col("score").alias("bar"))
    found = hits(
        others, settle(shuffle_join(paired, bars, "query", "left").fillna({"bar": 1}))
    )
    return ranked(found.union(seeds.drop("rank"))).select(
        "item_id", "rank", "doc_id", "score"
    )


class _TermPair(NamedTuple):
    """Two terms' postings with their weights, the documents with ``both``, and the most that one or two can add."""

    terms: list[tuple[Postings, int]]
    both: np.ndarray
    bound_of_one: int
    bound: int

    @classmethod
    def of(cls, shard: Shard, first: dict, second: dict | None) -> _TermPair:
        held = [
            (term, found)
            for term in (first, second)
            if term and (found := shard.postings(term["term"])).top
        ]
        terms = [
            (postings, term["weight"] * term["repeats"]) for term, postings in held
        ]
        maxima = [postings.top * weight for postings, weight in terms]
        # Without a stored list, the rarer term's documents include all that have both.
        both = shard.postings(second["term"] if len(held) == 2 else None).docs
        bound = sum(maxima)
        if len(held) == 2 and (
            stored := shard.intersection(first["term"], second["term"])
        ):
            both, joint = stored
            saved = (
                sum(postings.top * term["weight"] for term, postings in held) - joint
            )
            bound = max(
                *maxima, bound - min(first["repeats"], second["repeats"]) * saved
            )
        return cls(terms, both, max(maxima, default=0), bound)


class QueryState:
    """One query's rows of ``paired_terms``, its best documents so far, and the ``postings_read`` to find them."""

    def __init__(self, rows: list[dict], k: int):
        self._rows = rows
        self._k = k
        self._bar = rows[0]["bar"]
        self._doc_ids = self._scores = np.empty(0, np.int64)
        self.postings_read = 0

    def visit(self, shard: Shard) -> None:
        scores = np.zeros(len(shard.doc_ids), np.int64)
        is_met = np.zeros(len(shard.doc_ids), bool)
        # The most that a document can score without being met, and the pairs that are only looked up.
        unseen, deferred = 0, []
        for pair in (
            _TermPair.of(shard, row["first"], row["second"]) for row in self._rows
        ):
            if unseen + pair.bound < self._bar:
                unseen += pair.bound
                deferred.append(pair)
            elif unseen + pair.bound_of_one < self._bar:
                unseen += pair.bound_of_one
                deferred.append(pair)
                is_met[pair.both] = True
                self.postings_read += len(pair.both)
            else:
                for postings, weight in pair.terms:
                    scores[postings.docs] += weight * postings.impacts
                    self.postings_read += len(postings.docs)
        docs = np.flatnonzero(is_met | (scores > 0))
        docs, scores = self._complete(docs, scores[docs], deferred)
        if len(docs):
            self._admit(shard.doc_ids[docs], scores)

    def hits(self) -> list[tuple]:
        query = self._rows[0]["query"]
        item_id = self._rows[0]["item_id"]
        return [
            (query, item_id, *hit)
            for hit in zip(self._doc_ids.tolist(), self._scores.tolist())
        ]

    def _complete(
        self, docs: np.ndarray, scores: np.ndarray, deferred: list[_TermPair]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add the deferred pairs, rarest first, for the documents that can still reach the bar."""
        remaining = sum(pair.bound for pair in deferred)
        while True:
            is_alive = scores >= self._bar - remaining
            docs, scores = docs[is_alive], scores[is_alive]
            if not (remaining and len(docs)):
                return docs, scores
            pair = deferred.pop()
            remaining -= pair.bound
            for postings, weight in pair.terms:
                places = postings.docs[:-1].searchsorted(docs)
                scores += (
                    weight * postings.impacts[places] * (postings.docs[places] == docs)
                )
                self.postings_read += len(docs)

    def _admit(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids = np.append(self._doc_ids, doc_ids)
        scores = np.append(self._scores, scores)
        kept = np.lexsort([doc_ids, -scores])[: self._k]
        self._doc_ids, self._scores = doc_ids[kept], scores[kept]
        if len(kept) == self._k:
            self._bar = int(self._scores[-1])
