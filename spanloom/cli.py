"""Command-line interface: ``list``, ``describe JOB`` and ``run JOB --data FOLDER --out FOLDER``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
from collections.abc import Mapping, Sequence

from spanloom.models.tokenizers import JsonTokenizer
from spanloom.plans.catalog import Job, discover_jobs
from spanloom.schemas import SchemaError
from spanloom.session import build_session
from spanloom.sources import storage
from spanloom.sources.files import save_table


def _parse_setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(catalog: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spanloom", description="Spark jobs for a language model's training data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    describe_parser = subparsers.add_parser(
        "describe", help="explain one job, its result and its parameters"
    )
    run_parser = subparsers.add_parser("run", help="run one job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument(
            "job", choices=catalog, metavar="JOB", help="a name from the list command"
        )
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run_parser.add_argument(
        "--out",
        help="the folder for the job's tables; a job that has none saves its result there",
    )
    run_parser.add_argument(
        "--scratch",
        help="a folder that all executors share, unless spark.checkpoint.dir names one",
    )
    run_parser.add_argument(
        "--tokenizer",
        metavar="FILE",
        help="a tokenizer.json to use instead of the vocabulary table",
    )
    run_parser.add_argument(
        "--end-token",
        default="<|im_end|>",
        help="the token of that file that ends a sequence",
    )
    run_parser.add_argument(
        "--model",
        metavar="MODULE:FUNCTION",
        help="loads the predictor for the inference jobs",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    return parser


def _get_help_text(job: Job) -> str:
    return inspect.getdoc(job).replace("``", "")


def _get_job_defaults(job: Job) -> dict[str, object]:
    """Return the job's parameter defaults by name, excluding the session and the data directory."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }


def _run(parser: argparse.ArgumentParser, args: argparse.Namespace, job: Job) -> None:
    options = dict(args.set)
    job_defaults = _get_job_defaults(job)
    resource_args = {"tokenizer": args.tokenizer, "make_predictor": args.model}
    unknown_params = [
        name
        for name in [*options, *filter(resource_args.get, resource_args)]
        if name not in job_defaults
    ]
    if unknown_params:
        parser.error(
            f"{args.job} takes no {', '.join(unknown_params)}; its parameters are: {', '.join(job_defaults) or 'none'}"
        )
    for name, value in options.items():
        if dataclasses.is_dataclass(job_defaults[name]):
            options[name] = dataclasses.replace(job_defaults[name], **value)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spanloom").setLevel(logging.INFO)
    spark = build_session(
        args.master, {"spark.checkpoint.dir": args.scratch} if args.scratch else None
    )
    if args.tokenizer:
        options["tokenizer"] = JsonTokenizer(
            storage.read_text(spark, args.tokenizer), args.end_token
        )
    if args.model:
        options["make_predictor"] = pkgutil.resolve_name(args.model)
    if "out_dir" in job_defaults:
        options.setdefault("out_dir", args.out)
    result = job(spark, args.data, **options)
    if args.out and "out_dir" not in job_defaults:
        result = save_table(result, args.out, args.job)
    if args.show:
        result.show(args.show, truncate=60)


def main(
    argv: Sequence[str] | None = None, catalog: Mapping[str, Job] | None = None
) -> None:
    catalog = catalog or discover_jobs()
    parser = _build_parser(catalog)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in catalog.items():
            print(f"{name:28} {_get_help_text(job).splitlines()[0]}")
    elif args.command == "describe":
        print(_get_help_text(catalog[args.job]), end="\n\n")
        for name, default in _get_job_defaults(catalog[args.job]).items():
            print(f"  {name} = {getattr(default, '__name__', default)}")
    else:
        try:
            _run(parser, args, catalog[args.job])
        except (FileNotFoundError, FileExistsError, SchemaError) as error:
            parser.exit(1, f"spanloom: {error}\n")
