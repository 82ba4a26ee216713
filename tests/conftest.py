import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.csv
import pytest

from spanloom.plans.catalog import discover_jobs
from spanloom.schemas import TABLE_SCHEMAS
from spanloom.session import build_session
from tests import awkward
from tests.helpers import arrow_table, write_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Tests read row counts from stage metrics, and a full status store evicts skipped stages first, even recent ones.
    "spark.ui.retainedStages": "1000000",
    "spark.sql.ui.retainedExecutions": "20",
    # Thousands of tiny queries finish before the JVM's optimizing compiler would pay off.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}

# Force every join onto its large-table path, and use a time zone with a DST transition in the data's date range.
ADVERSARIAL_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.spanloom.maxBroadcastBytes": "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries failed tasks, as a cluster would."""
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("local[*,2]", TEST_SETTINGS | checkpoint_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def unfriendly_spark(spark):
    session = spark.newSession()
    for name, value in ADVERSARIAL_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(sample_tables, tmp_path_factory):
    """Data folders by name: sample tables at two scale factors, edge cases as Parquet and CSV, and empty tables."""
    csv_dir = tmp_path_factory.mktemp("csv")
    pyarrow.csv.write_csv(
        arrow_table("corpus_rows", awkward.generate_tables()["corpus_rows"]),
        csv_dir / "corpus_rows.csv",
    )
    return {
        "csv": str(csv_dir),
        "small": str(sample_tables / "sf0.001"),
        "sample": str(sample_tables / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_SCHEMAS}
        ),
    }


@pytest.fixture(scope="module")
def started_jobs(request, spark, unfriendly_spark, folders):
    """Run the module's selected jobs concurrently; at this data size a single job leaves most cores idle."""

    def run_job(job, data):
        return discover_jobs()[job](
            unfriendly_spark if data == "awkward" else spark, folders[data]
        ).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params for item in selected_tests if "result" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        yield {
            (job, data): (
                stream_pool if job.startswith(("stream", "ingest")) else batch_pool
            ).submit(run_job, job, data)
            for job, data in dict.fromkeys(
                (case["job"], case["data"]) for case in cases
            )
        }
        for pool in (batch_pool, stream_pool):
            pool.shutdown(wait=False, cancel_futures=True)


@pytest.fixture
def result(started_jobs, job, data):
    """The Arrow table that ``job`` returns for the folder named ``data``."""
    return started_jobs[job, data].result()
