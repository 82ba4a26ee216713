"""Tests for the command-line interface."""

import re
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest

from spanloom.cli import main
from spanloom.plans.catalog import discover_jobs


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_describe_prints_output_columns_and_parameters(capsys):
    main(["describe", "top_entity_types"])
    output = capsys.readouterr().out
    assert (
        "Returns place, entity_type" in output
        and "  sample = 1000\n  k = 20\n" in output
    )


def test_run_passes_parameters_and_saves_result(spark, folders, tmp_path, capsys):
    main(
        [
            "run",
            "top_entity_types",
            "--data",
            folders["small"],
            "--out",
            str(tmp_path),
            "--set",
            "k=3",
        ]
    )
    assert pq.read_table(tmp_path / "top_entity_types").num_rows == 3
    assert "entity_type" in capsys.readouterr().out


def test_run_overrides_individual_config_fields(spark, capsys):
    @dataclass(frozen=True)
    class Span:
        start: int = 70
        end: int = 99

    def count_up(spark, data_dir, span=Span()):
        return spark.range(span.start, span.end)

    main(
        ["run", "count_up", "--data", "anywhere", "--set", 'span={"end": 72}'],
        {"count_up": count_up},
    )
    assert re.findall(r"\d+", capsys.readouterr().out) == ["70", "71"]


def test_run_loads_model_by_name(spark, folders, tmp_path):
    model = "spanloom.models.predictors:digit_tagger"
    main(
        [
            "run",
            "batch_inference",
            "--data",
            folders["small"],
            "--out",
            str(tmp_path),
            "--model",
            model,
        ]
    )
    assert pq.read_table(tmp_path / "answers").num_rows > 0


@pytest.mark.parametrize(
    "option", [["--set", "colour=red"], ["--tokenizer", "tokenizer.json"]]
)
def test_run_rejects_unknown_job_parameter(capsys, option):
    with pytest.raises(SystemExit):
        main(["run", "top_entity_types", "--data", "anywhere", *option])
    assert "its parameters are: sample, k" in capsys.readouterr().err


def test_run_reports_missing_table_without_traceback(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["run", "inference_prompts", "--data", str(tmp_path)])
    assert (
        capsys.readouterr().err
        == f"spanloom: no such input: {tmp_path}/eval_samples.parquet\n"
    )
