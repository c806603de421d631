"""Command-line interface: ``python -m scrubline list | run | import | inspect | clean``."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from scrubline.catalog import JOBS
from scrubline.plans.cafe.rules import CafeRules
from scrubline.plans.datasets.cleaning import clean_dataset
from scrubline.plans.datasets.inference import propose_spec
from scrubline.plans.datasets.spec import DatasetSpec
from scrubline.plans.postings.rules import PostingRules
from scrubline.session import build_session
from scrubline.sources.files import Location
from scrubline.sources.importing import import_table
from scrubline.sources.readers import SchemaError, read_table, read_without_schema
from scrubline.sources.schemas import SCHEMAS
from scrubline.sources.scratch import discarding_steps
from scrubline.sources.writers import create_catalog_table, export_csv, write_table
from scrubline.streaming.runner import StreamSettings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scrubline", description="Clean, publish and report on dirty tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all jobs and say what they do")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--result",
        metavar="TARGET",
        help="write the result here instead of showing its first rows",
    )
    common_parser.add_argument(
        "--result-format", choices=["parquet", "csv", "catalog"], default="parquet"
    )
    common_parser.add_argument(
        "--replace", action="store_true", help="supersede tables that exist"
    )

    run_cmd = subparsers.add_parser("run", parents=[common_parser], help="run a job")
    run_cmd.add_argument("job", choices=JOBS, metavar="JOB")
    run_cmd.add_argument(
        "--data",
        required=True,
        help="a folder of <table>.parquet, or catalog:<database>",
    )
    run_cmd.add_argument(
        "--output", metavar="FOLDER", help="where the job keeps its tables"
    )
    run_cmd.add_argument(
        "--rules",
        type=Path,
        metavar="FILE",
        help="JSON with the business rules to override",
    )
    run_cmd.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, e.g. '1 minute'"
    )
    run_cmd.add_argument(
        "--files-per-batch",
        type=int,
        default=StreamSettings.files_per_batch,
        metavar="N",
        help="for streams",
    )
    run_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="another argument of the job",
    )

    raw_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    raw_parser.add_argument("raw", help="the raw table's file, folder or name")
    raw_parser.add_argument(
        "--format", choices=["parquet", "orc", "csv", "catalog"], default="parquet"
    )
    import_cmd = subparsers.add_parser(
        "import", parents=[raw_parser], help="copy a table into the data folder"
    )
    import_cmd.add_argument(
        "--table",
        required=True,
        choices=SCHEMAS,
        help="which of the input tables it is",
    )
    import_cmd.add_argument("--data", required=True, metavar="FOLDER")
    inspect_cmd = subparsers.add_parser(
        "inspect",
        parents=[raw_parser],
        help="propose a specification for any raw table",
    )
    inspect_cmd.add_argument("--output", required=True, metavar="FOLDER")
    inspect_cmd.add_argument("--name", required=True, help="what to call the data set")
    clean_cmd = subparsers.add_parser(
        "clean", parents=[raw_parser], help="clean any raw table by a specification"
    )
    clean_cmd.add_argument("--output", required=True, metavar="FOLDER")
    clean_cmd.add_argument("--spec", required=True, metavar="FILE")
    clean_cmd.add_argument(
        "--mappings",
        metavar="TABLE",
        help="the mapping sheet, if the specification uses one",
    )
    return parser


def _apply_rule_overrides(
    rules: CafeRules | PostingRules, file: Path
) -> CafeRules | PostingRules:
    overrides = json.loads(file.read_text("utf-8"))
    if unknown := overrides.keys() - dataclasses.asdict(rules).keys():
        raise ValueError(f"there is no rule {', '.join(sorted(unknown))}")
    if "fallback_date" in overrides:
        overrides["fallback_date"] = date.fromisoformat(overrides["fallback_date"])
    return dataclasses.replace(rules, **overrides)


def _job_options(arguments: argparse.Namespace) -> dict:
    """Build the job's keyword arguments. Raise ValueError for options the job does not support."""
    job_params = inspect.signature(JOBS[arguments.job]).parameters
    options = {
        name: json.loads(value)
        for name, _, value in (pair.partition("=") for pair in arguments.set)
    }
    if (
        unknown := {*options, *(["rules"] if arguments.rules else [])}
        - job_params.keys()
    ):
        raise ValueError(
            f"{arguments.job} has no argument {', '.join(sorted(unknown))}"
        )
    if ("output_dir" in job_params) != bool(arguments.output):
        hint = (
            "writes tables and needs --output"
            if "output_dir" in job_params
            else "keeps no tables; use --result"
        )
        raise ValueError(f"{arguments.job} {hint}")
    if arguments.every and "pace" not in job_params:
        raise ValueError(f"{arguments.job} isn't a stream")
    if arguments.rules:
        options["rules"] = _apply_rule_overrides(
            job_params["rules"].default, arguments.rules
        )
    stream_settings = StreamSettings(arguments.files_per_batch, arguments.every)
    common_options = {
        "output_dir": arguments.output,
        "replace": arguments.replace,
        "pace": stream_settings,
    }
    return {
        name: value for name, value in common_options.items() if name in job_params
    } | options


def _run_command(
    spark: SparkSession, arguments: argparse.Namespace, options: dict
) -> DataFrame:
    if arguments.command == "run":
        return JOBS[arguments.job](spark, arguments.data, **options)
    raw_df = read_without_schema(spark, arguments.raw, arguments.format)
    if arguments.command == "import":
        return import_table(raw_df, arguments.data, arguments.table, arguments.replace)
    if arguments.command == "inspect":
        return propose_spec(raw_df, arguments.name, arguments.output)
    spec = DatasetSpec.from_json(Location(spark, arguments.spec).read_text())
    mappings_df = (
        read_table(spark, arguments.mappings, SCHEMAS["label_mappings"])
        if arguments.mappings
        else None
    )
    return clean_dataset(raw_df, spec, arguments.output, mappings_df, arguments.replace)


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if not arguments.result:
        result.show(30, truncate=40)
    elif arguments.result_format == "catalog":
        create_catalog_table(result, arguments.result)
    elif arguments.result_format == "csv":
        export_csv(result, arguments.result, arguments.replace)
    else:
        write_table(result, arguments.result, arguments.replace)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Expected errors, such as a missing column, exit with a message instead of a traceback."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        options = _job_options(arguments) if arguments.command == "run" else {}
    except (OSError, ValueError) as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with discarding_steps():
            _output_result(
                _run_command(build_session(arguments.master), arguments, options),
                arguments,
            )
    except (AnalysisException, FileExistsError, FileNotFoundError, SchemaError) as exc:
        parser.exit(1, f"scrubline: {exc}\n")
