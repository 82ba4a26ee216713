"""Integration tests for the corpus jobs and pipeline on the sample tables."""

import hashlib
import html
import re
import zlib
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from spanloom.llm import jobs, jobs_sql
from spanloom.llm.inputs import BYTE_TOKENIZER, WORD_TOKENIZER
from spanloom.llm.licenses import CORE_NOTICES
from spanloom.plans import catalog
from tests.helpers import as_dicts, assert_same_rows, read_rows, run_sql
from tests.llm import brute_force
from tests.llm.helpers import (
    in_order,
    reference_token_ids,
    library_tokenizer,
    random_words,
)


@pytest.fixture(scope="module")
def data(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="module")
def texts(data):
    return {row["doc_id"]: row["text"] for row in read_rows(data, "documents")}


@pytest.fixture(scope="module")
def labels(data):
    return {row["doc_id"]: row for row in read_rows(data, "labels")}


@pytest.fixture(scope="module")
def rows_of(spark, data):
    """Yield a function that returns a job's output rows.

    The jobs run concurrently because a single job leaves most cores idle at this data size.
    """
    with ThreadPoolExecutor(4) as pool:
        all_jobs = [corpus_pipeline.run, *catalog.discover_jobs([jobs]).values()]
        futures = {
            job: pool.submit(
                lambda job_fn: as_dicts(job_fn(spark.newSession(), data)), job
            )
            for job in all_jobs
        }
        yield lambda job: futures[job].result()
        pool.shutdown(wait=False, cancel_futures=True)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def sha256(value):
    return hashlib.sha256(value).hexdigest()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.jaccard_join, jobs_sql.JACCARD_JOIN),
        (jobs.top_k_search, jobs_sql.TOP_K_SEARCH),
        (jobs.hard_negatives, jobs_sql.HARD_NEGATIVES),
        (jobs.minhash_dedup, jobs_sql.MINHASH_DEDUP),
        (jobs.lexical_search, jobs_sql.LEXICAL_SEARCH),
    ],
    ids=["join", "search", "negatives", "minhash", "lexical"],
)
def test_job_matches_reference_sql(rows_of, data, job, statement):
    assert_same_rows(rows_of(job), run_sql(data, statement))


def test_packing_covers_all_tokens_with_near_optimal_sequence_count(rows_of, texts):
    ids_by_doc = {
        doc_id: [*reference_token_ids(BYTE_TOKENIZER, text), 2]
        for doc_id, text in texts.items()
    }
    sequence_lengths = defaultdict(int)
    packed_counts = defaultdict(int)
    for row in sorted(rows_of(jobs.best_fit_packing), key=lambda row: row["offset"]):
        token_ids, end = ids_by_doc[row["doc_id"]], row["start"] + row["length"]
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        assert row["ids_crc32"] == zlib.crc32(packed(token_ids[row["start"] : end]))
        assert (len(token_ids) - end) % 1024 == 0 and row["piece"] == (end - 1) // 1024
        sequence_lengths[row["sequence_id"]] += row["length"]
        packed_counts[row["doc_id"]] += row["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) <= 1024
        and len(sequence_lengths) <= 1.005 * sum(packed_counts.values()) / 1024
    )


def test_toxicity_is_accurate_on_held_out_labels(rows_of, texts, labels):
    rows = rows_of(jobs.toxicity_scores)
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in texts
    }
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    outcomes = [(labels[row["doc_id"]]["toxic"], row["predicted"]) for row in held_out]
    assert np.mean([predicted for toxic, predicted in outcomes if toxic]) >= 0.6
    assert np.mean([predicted for toxic, predicted in outcomes if not toxic]) <= 0.03


def test_quality_rules_match_reference_counts_and_labels(rows_of, texts, labels):
    rows = rows_of(jobs.quality_rules)
    assert len(rows) == len(texts)
    for row in rows:
        counts = brute_force.text_counts(texts[row["doc_id"]])
        assert all(
            row[name] == counts[name]
            for name in row.keys() - {"doc_id", "kept", "outliers"}
        )
    labelled_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert (
        np.mean(
            [row["kept"] == labels[row["doc_id"]]["quality"] for row in labelled_rows]
        )
        >= 0.99
    )


def test_substring_dedup_matches_brute_force(rows_of, texts):
    actual = [tuple(row.values())[:4] for row in rows_of(jobs.substring_dedup)]
    expected = [
        (*counts, sha256(text.encode()))
        for *counts, text in brute_force.remove_repeats(list(texts.items()))
    ]
    assert sorted(actual) == sorted(expected)


def test_round_trips_and_token_counts_match_tokenizers_library(rows_of, texts):
    expected_round_trips, expected_counts = [], []
    for doc_id, text in texts.items():
        ids = reference_token_ids(WORD_TOKENIZER, text)
        n_tokens = len(reference_token_ids(BYTE_TOKENIZER, text))
        decoded = library_tokenizer(WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        checksums = {
            "ids_sha256": sha256(packed(ids)),
            "decoded_sha256": sha256(decoded.encode()),
        }
        expected_round_trips.append(
            {"doc_id": doc_id, "n_tokens": len(ids), **checksums}
        )
        sizes = {"n_bytes": len(text.encode()), "n_tokens": n_tokens}
        expected_counts.append(
            {"doc_id": doc_id, **sizes, "over_limit": n_tokens > 512}
        )
    assert_same_rows(rows_of(jobs.bpe_round_trip), expected_round_trips)
    assert_same_rows(rows_of(jobs.token_counts), expected_counts)


def test_license_scan_finds_all_core_notices(rows_of, texts):
    rows = rows_of(jobs.license_scan)
    assert len(rows) == len(texts) and any(
        row["labels"] != row["base_labels"] for row in rows
    )
    for row in rows:
        n_words, matches = brute_force.find_phrase_positions(
            texts[row["doc_id"]], CORE_NOTICES
        )
        positions = [position for position, _ in matches] or [None]
        core_labels = sorted({CORE_NOTICES[phrase] for _, phrase in matches})
        assert list(row.values())[1:6] == [
            n_words,
            len(matches),
            positions[0],
            positions[-1],
            ",".join(core_labels),
        ]
        assert (
            set(core_labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
        )


def test_html_extraction_returns_article_text(rows_of, data):
    expected = []
    for page in read_rows(data, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1],
        )
        lines = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, lines))
        expected.append({**page, "text": text, "n_chars": len(text)})
    assert_same_rows(rows_of(jobs.html_extraction), expected)


def unpack_sequences(sequences):
    """Yield ``(doc_id, start, ids)`` for each piece in the packed sequences."""
    for row in sequences:
        ids = np.split(
            np.frombuffer(row["token_ids"], "<u4"), np.cumsum(row["lengths"])
        )
        yield from zip(
            row["doc_ids"], row["starts"], (piece_ids.tolist() for piece_ids in ids)
        )


def test_pipeline_packs_filtered_and_deduplicated_documents(rows_of, labels):
    pieces_by_doc = defaultdict(dict)
    for doc_id, start, ids in unpack_sequences(rows_of(corpus_pipeline.run)):
        pieces_by_doc[doc_id][start] = ids
    decode = library_tokenizer(BYTE_TOKENIZER).decode
    output_texts = {
        doc_id: decode([i for start in sorted(pieces) for i in pieces[start]][:-1])
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert not any(
        n_removed
        for _, _, n_removed, _ in brute_force.remove_repeats(list(output_texts.items()))
    )

    rejected_ids = {
        row["doc_id"] for row in rows_of(jobs.toxicity_scores) if row["predicted"]
    }
    rejected_ids |= {doc_id for doc_id, label in labels.items() if not label["quality"]}
    assert not rejected_ids & output_texts.keys()
    components = {
        row["doc_id"]: row["component_id"] for row in rows_of(jobs.jaccard_join)
    }
    assert len({components[doc_id] for doc_id in output_texts}) >= 0.99 * len(
        output_texts
    )
    expected_ids = {
        row["doc_id"] for row in rows_of(jobs.quality_rules) if row["kept"]
    } & set(components.values()) - rejected_ids
    assert len(expected_ids & output_texts.keys()) >= 0.99 * len(expected_ids)


ORIGINAL = " ".join(random_words(0, 60))
OWN = " ".join(random_words(1, 60))
LONG = " ".join(random_words(2, 100_000))
EDGE_CASE_ROWS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, ORIGINAL),
    (3, f"{ORIGINAL} {OWN}"),
    (6, f"{LONG} {OWN}"),
    (None, OWN),
]
EDGE_CASE_ROWS += [(4, None), (5, "")]
EXPECTED_RETAINED_ROWS = {
    "toxicity": EDGE_CASE_ROWS,
    "quality_rules": EDGE_CASE_ROWS[:6],
    "jaccard_join": [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[3:]],
    "substring_dedup": [
        *EDGE_CASE_ROWS[:2],
        (3, OWN),
        (6, f"{LONG} "),
        *EDGE_CASE_ROWS[5:],
    ],
}


def with_conflicting_columns(spark, rows):
    column_names = "lang", "source", "score", "kept", "n_words", "length", "a.b"
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    return docs_df.withColumns(
        {
            "n_chars": length("text"),
            **dict.fromkeys(column_names, lit(None).cast("string")),
        }
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, data, name, stage, rows
):
    result_df = stage(spark, with_conflicting_columns(spark, rows), data)
    assert result_df.dtypes == with_conflicting_columns(spark, []).dtypes
    assert_same_rows(
        result_df,
        with_conflicting_columns(spark, EXPECTED_RETAINED_ROWS[name] if rows else []),
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_final_stage_packs_all_tokens_of_edge_case_rows(spark, data, rows):
    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(BYTE_TOKENIZER, text), 2]
        expected += [
            (doc_id, max(end - 1024, 0), ids[max(end - 1024, 0) : end])
            for end in range(len(ids), 0, -1024)
        ]
    sequences = as_dicts(
        corpus_pipeline.pack_sequences(
            spark, with_conflicting_columns(spark, rows), data
        )
    )
    assert in_order(unpack_sequences(sequences)) == in_order(expected)
