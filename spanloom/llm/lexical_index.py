"""An inverted index for BM25 search with integer scores, with posting lists for single terms and term pairs.

Each task splits its documents into shards and writes one row per shard and term. Building the index needs no shuffle,
and even the most frequent term's rows are bounded by the shard size. Document frequencies are sums over these rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count,
    explode,
    floor,
    lead,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    translate,
    xxhash64,
    zeroifnull,
)

from spanloom.llm.batches import (
    make_batch_builder,
    lengths_to_offsets,
    expand_run_lengths,
    pack_binary_array,
    set_default_arrow_batch_size,
    slice_batches,
)
from spanloom.llm.tables import cpu_bound_partition_count, settle, sanitize_text
from spanloom.llm.words import NOT_ALPHANUMERIC, WordBatch
from spanloom.operators.distribution import join_lookup

SHARD_BYTES = 8 << 20
# Approximate number of query term pairs, and of shards, that one task processes together.
PAIRS_PER_BLOCK, SHARDS_PER_LANE = 20_000, 8

# ``docs`` holds shard-local document indices and ``counts`` the term frequencies. Each shard has a metadata row, keyed
# by the empty term, that holds document ids and lengths in those columns instead. A pair's row is keyed by both terms
# joined with a space. It has no counts, but has ``top``: the highest combined score of the two terms in any document.
_POSTINGS_SCHEMA = "shard long, term string, n_docs long, n_terms long, docs binary, counts binary, top long"
_DOC_IDS_TERM = ""
_PLACE = np.dtype("<u2")
_COUNT = np.dtype("<u4")
_ID = np.dtype("<i8")
_MAX_SHARD_DOCS = 1 << 16
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class BM25Scorer:
    """BM25 scoring for ``n_docs`` documents with ``n_terms`` terms in total, with k1 in tenths and b in percent."""

    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_frequency: Column) -> Column:
        return floor(1000 * log(float(2 * self.n_docs + 2) / (2 * doc_frequency + 1)))

    def dampers(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's length norm: 1000 times the term frequency that gives half the maximum impact."""
        relative_lengths = [
            self.b_percent * length * self.n_docs // self.n_terms
            for length in lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )


class Postings(NamedTuple):
    """A term's posting list in one shard: ascending document indices, their impacts, and the maximum impact."""

    docs: np.ndarray
    impacts: np.ndarray
    top: int


class Shard:
    """One shard's ``doc_ids`` and the subset of its posting lists sent to a task."""

    def __init__(self, lists: pa.Table, scorer: BM25Scorer):
        is_metadata = pc.equal(lists["term"], _DOC_IDS_TERM)
        metadata = lists.filter(is_metadata).to_pylist()[0]
        lists = lists.filter(pc.invert(is_metadata))
        self.doc_ids = np.frombuffer(metadata["docs"], _ID)
        terms = lists.filter(lists["top"].is_null())
        pairs = lists.filter(lists["top"].is_valid())

        offsets = lengths_to_offsets(terms["n_docs"].to_numpy())
        docs = _numbers(terms["docs"], _PLACE)
        counts = _numbers(terms["counts"], _COUNT)
        norms = scorer.dampers(np.frombuffer(metadata["counts"], _COUNT))
        impacts = 10**9 * counts // (1000 * counts + norms[docs])
        max_impacts = np.maximum.reduceat(impacts, offsets[:-1]).tolist()
        self._terms = {
            term: Postings(docs[start:end], impacts[start:end], max_impact)
            for term, (start, end), max_impact in zip(
                terms["term"].to_pylist(), pairwise(offsets.tolist()), max_impacts
            )
        }
        self._absent = Postings(docs[:0], impacts[:0], 0)
        self._pairs = dict(
            zip(
                pairs["term"].to_pylist(),
                zip(pairs["docs"].to_pylist(), pairs["top"].to_pylist()),
            )
        )

    def postings(self, term: str | None) -> Postings:
        return self._terms.get(term, self._absent)

    def intersection(
        self, first: str, second: str | None
    ) -> tuple[np.ndarray, int] | None:
        """Return the documents containing both terms and their joint maximum, or None if the pair isn't indexed."""
        docs, joint_max = self._pairs.get(f"{first} {second}", (None, None))
        return None if docs is None else (np.frombuffer(docs, _PLACE), joint_max)


def _numbers(packed: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).astype(np.int64)


@dataclass(frozen=True)
class LexicalIndex:
    """The materialized posting ``lists`` of ``n_shards`` shards, reusable across searches."""

    lists: DataFrame
    n_shards: int
    scoring: BM25Scorer

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        k1_tenths: int = 12,
        b_percent: int = 25,
        shard_bytes: int = SHARD_BYTES,
    ) -> LexicalIndex:
        """Index the full ``text`` of every ``doc_id``.

        Text is tokenized on ASCII punctuation, whitespace and control characters, with A-Z lowercased. Rows with a
        null id or no terms are skipped, and duplicate rows are indexed as separate documents. A very long text is not
        split, so it enlarges its shard. Other columns are ignored.
        """
        set_default_arrow_batch_size(docs.sparkSession)
        build_batch = make_batch_builder(_POSTINGS_SCHEMA)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, rows in enumerate(
                _split_into_shards(batches, shard_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                yield from map(
                    build_batch,
                    _build_shard_postings(
                        shard_id, *(column.combine_chunks() for column in rows.columns)
                    ),
                )

        texts = docs.select(
            sanitize_text().alias("text"), col("doc_id").cast("long")
        ).dropna()
        lists = settle(texts.mapInArrow(index_partition, _POSTINGS_SCHEMA))
        totals = count("*"), zeroifnull(F.sum("n_docs")), zeroifnull(F.sum("n_terms"))
        n_shards, n_docs, n_terms = (
            lists.where(col("term") == _DOC_IDS_TERM).agg(*totals).first()
        )
        return cls(lists, n_shards, BM25Scorer(n_docs, n_terms, k1_tenths, b_percent))

    def paired_terms(self, queries: DataFrame) -> DataFrame:
        """Return a materialized table of the scoring terms of each distinct ``item_id`` and ``text``, two per row.

        ``query`` is a generated query id, and ``pair`` orders a query's rows from its most to least frequent terms.
        ``first`` and ``second`` are structs of ``term``, ``weight`` and ``repeats``; ``second`` may be null in the
        last row. Terms with similar document frequencies are paired, because a joint maximum can tighten the bound by
        at most the smaller of the two maxima.
        """
        distinct_queries = queries.select(
            col("item_id").cast("long"), sanitize_text().alias("text")
        ).distinct()
        tokens = regexp_extract_all(
            translate("text", _UPPER, _UPPER.lower()), lit(_TERM), 0
        )
        queries_with_ids = settle(
            distinct_queries.withColumn("query", monotonically_increasing_id())
        )
        terms = queries_with_ids.select(
            "query", "item_id", explode(tokens).alias("term")
        )
        terms = terms.groupBy(*terms.columns).agg(count("*").alias("repeats"))

        doc_counts = self.lists.select("term", "shard", "n_docs")
        matched_counts = join_lookup(
            doc_counts,
            settle(terms.select("term").distinct()),
            "term",
            "shard",
            "left_semi",
        )
        weights = matched_counts.groupBy("term").agg(
            self.scoring.weight(F.sum("n_docs")).alias("weight")
        )
        weighted = join_lookup(
            terms, settle(weights.where("weight > 0")), "term", "query"
        )
        window = Window.partitionBy("query").orderBy("weight", "term")
        entry = struct("term", "weight", "repeats")
        position = row_number().over(window)
        next_entry = lead(entry).over(window)
        rows = weighted.select(
            "query",
            "item_id",
            position.alias("pair"),
            entry.alias("first"),
            next_entry.alias("second"),
        )
        return settle(rows.where("pair % 2 = 1"))

    def with_pair_lists(
        self, term_pairs: DataFrame, pairs_per_block: int = PAIRS_PER_BLOCK
    ) -> LexicalIndex:
        """Return a new index that adds an intersection list for each ``paired_terms`` pair of the expected queries."""

        def intersect_postings(
            pairs: pa.Table, shards: Iterable[tuple[int, Shard]]
        ) -> Sequence:
            block_pairs = list(
                zip(pairs["first"].to_pylist(), pairs["second"].to_pylist())
            )
            rows = []
            for shard_id, shard in shards:
                for first, second in block_pairs:
                    common = shard.postings(first["term"])
                    rare = shard.postings(second["term"])
                    if common.top and rare.top:
                        indices = np.searchsorted(common.docs[:-1], rare.docs)
                        has_both = common.docs[indices] == rare.docs
                        scores = (
                            first["weight"] * common.impacts[indices]
                            + second["weight"] * rare.impacts
                        )[has_both]
                        term = f"{first['term']} {second['term']}"
                        docs = rare.docs[has_both].astype(_PLACE).tobytes()
                        rows.append(
                            (
                                shard_id,
                                term,
                                len(scores),
                                None,
                                docs,
                                None,
                                scores.max(initial=0),
                            )
                        )
            return list(zip(*rows)) or [[]] * 7

        term_columns = (
            col(name).dropFields("repeats").alias(name) for name in ("first", "second")
        )
        pairs = settle(
            term_pairs.dropna(subset="second").select(*term_columns).distinct()
        )
        terms = array("first.term", "second.term")
        pair_lists = self.map_lanes(
            pairs,
            col("first.term"),
            terms,
            pairs_per_block,
            intersect_postings,
            _POSTINGS_SCHEMA,
        )
        return replace(self, lists=self.lists.union(settle(pair_lists)))

    def map_lanes(
        self,
        pairs: DataFrame,
        block_key: Column,
        terms: Column,
        pairs_per_block: int,
        compute: Callable[[pa.Table, Iterable[tuple[int, Shard]]], Sequence],
        schema: str,
    ) -> DataFrame:
        """Apply ``compute`` to every combination of a block of ``pairs`` and a lane (a small group of shards).

        Rows with the same ``block_key`` share a block. Each block receives only the posting lists for its ``terms``.
        """
        n_cores = pairs.sparkSession.sparkContext.defaultParallelism
        scorer = self.scoring
        build_batch = make_batch_builder(schema)
        n_lanes = max(
            math.ceil(self.n_shards / SHARDS_PER_LANE),
            min(self.n_shards, 4 * n_cores),
            1,
        )
        n_blocks = max(math.ceil(pairs.count() / pairs_per_block), 1)
        pairs = pairs.withColumn("block", pmod(F.hash(block_key), lit(n_blocks)))
        term_blocks = pairs.select(
            "block", explode(array_append(terms, _DOC_IDS_TERM)).alias("term")
        ).dropna()
        term_blocks = settle(
            term_blocks.groupBy("term").agg(collect_set("block").alias("block"))
        )
        lists = join_lookup(self.lists, term_blocks, "term", "shard").withColumn(
            "block", explode("block")
        )
        lists = lists.withColumn("lane", pmod(F.hash("shard"), lit(n_lanes)))
        pairs = pairs.withColumn("lane", explode(sequence(lit(0), lit(n_lanes - 1))))

        def compute_lane(block_pairs: pa.Table, lane_lists: pa.Table) -> pa.Table:
            shard_ids = pc.unique(lane_lists["shard"]).to_pylist()
            shards = (
                (
                    sid,
                    Shard(
                        lane_lists.filter(pc.equal(lane_lists["shard"], sid)), scorer
                    ),
                )
                for sid in shard_ids
            )
            return pa.table(
                build_batch(
                    compute(
                        block_pairs if shard_ids else block_pairs.slice(0, 0), shards
                    )
                )
            )

        group_keys = ("block", "lane")
        n_partitions = cpu_bound_partition_count(pairs)
        left, right = (
            df.repartition(n_partitions, *group_keys).groupBy(*group_keys)
            for df in (pairs, lists)
        )
        return left.cogroup(right).applyInArrow(compute_lane, schema)

    def split(self, modulus: int) -> tuple[LexicalIndex, LexicalIndex]:
        """Split into a sample of about one in ``modulus`` shards and the rest. Both keep the full corpus statistics."""
        is_sampled = pmod(xxhash64("shard"), lit(modulus)) == 0
        n_sampled = self.n_shards // modulus
        return (
            replace(self, lists=self.lists.where(is_sampled), n_shards=n_sampled),
            replace(
                self,
                lists=self.lists.where(~is_sampled),
                n_shards=self.n_shards - n_sampled,
            ),
        )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    buffered = []
    for batch in slice_batches(batches, max(shard_bytes // 8, 1)):
        for start in range(0, len(batch), _MAX_SHARD_DOCS // 2):
            buffered.append(batch.slice(start, _MAX_SHARD_DOCS // 2))
            if (
                sum(chunk.nbytes for chunk in buffered) >= shard_bytes
                or 2 * sum(map(len, buffered)) > _MAX_SHARD_DOCS
            ):
                yield pa.Table.from_batches(buffered)
                buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_shard_postings(
    shard_id: int, texts: pa.Array, doc_ids: pa.Array
) -> Iterator[Sequence]:
    """Yield the columns of a shard's metadata row, then those of its posting lists, or nothing if it has no terms."""
    words = WordBatch.of(pc.ascii_lower(texts), NOT_ALPHANUMERIC)
    lengths = np.diff(words.bounds)
    ids = doc_ids.to_numpy()[lengths > 0]
    lengths = lengths[lengths > 0]
    if not len(ids):
        return
    metadata = (
        shard_id,
        _DOC_IDS_TERM,
        len(ids),
        lengths.sum(),
        ids.astype(_ID).tobytes(),
        lengths.astype(_COUNT).tobytes(),
        None,
    )
    yield [[value] for value in metadata]

    encoded = words.listed().dictionary_encode()
    occurrences = (
        encoded.indices.to_numpy().astype(np.int64) * _MAX_SHARD_DOCS
        + expand_run_lengths(lengths)[0]
    )
    term_doc_keys, counts = np.unique(occurrences, return_counts=True)
    term_ids, docs = np.divmod(term_doc_keys, _MAX_SHARD_DOCS)
    n_docs = np.bincount(term_ids)
    offsets = lengths_to_offsets(n_docs)
    nulls = pa.nulls(len(n_docs))
    packed = pack_binary_array(offsets, docs.astype(_PLACE)), pack_binary_array(
        offsets, counts.astype(_COUNT)
    )
    yield np.full(
        len(n_docs), shard_id
    ), encoded.dictionary, n_docs, nulls, *packed, nulls
