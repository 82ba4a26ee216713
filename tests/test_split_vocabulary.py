"""Tests for jobs that read the vocabulary from multiple Parquet files. All test data is synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from spanloom.plans.catalog import discover_jobs
from tests import awkward
from tests.helpers import arrow_table, assert_same_rows, write_tables

JOBS = [
    "batch_inference",
    "block_manifest",
    "batching_cost_comparison",
    "detokenize_completions",
    "evaluate_completions",
    "extract_answer",
    "evaluate_model",
    "extract_answers",
    "generate_batch",
    "length_grouped_batches",
    "pack_sequences",
    "prepare_training_blocks",
    "refresh_training_data",
    "stream_inference",
    "token_length_profile",
    "token_model_loss",
    "tokenize",
    "tokenize_records",
]


@pytest.fixture(scope="module")
def layouts(tmp_path_factory):
    """Return two data directories with the same rows. The second stores special and regular tokens in separate files."""
    tables = awkward.generate_tables()
    split_dir = tmp_path_factory.mktemp("split")
    (split_dir / "vocab_tokens.parquet").mkdir()
    for special in (False, True):
        vocab_part = arrow_table(
            "vocab_tokens",
            [row for row in tables["vocab_tokens"] if row["special"] == special],
        )
        pq.write_table(
            vocab_part, split_dir / "vocab_tokens.parquet" / f"part-{special:d}.parquet"
        )
    other_tables = {
        name: rows for name, rows in tables.items() if name != "vocab_tokens"
    }
    return write_tables(tmp_path_factory.mktemp("whole"), tables), write_tables(
        split_dir, other_tables
    )


@pytest.fixture(scope="module")
def started(spark, layouts):
    """Yield a future per job. Jobs run concurrently because one job on this little data leaves most cores idle."""

    def run_job(job):
        return [discover_jobs()[job](spark, data_dir).toArrow() for data_dir in layouts]

    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in JOBS}
        pool.shutdown(wait=False, cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
def test_multi_file_vocabulary_matches_single_file_output(started, job):
    single_file_result, multi_file_result = started[job].result()
    assert len(single_file_result)
    assert_same_rows(multi_file_result, single_file_result)
