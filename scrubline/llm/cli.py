"""Command-line interface for the corpus jobs: ``python -m scrubline.llm JOB --data FOLDER --result FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from scrubline.llm import jobs
from scrubline.session import build_session
from scrubline.sources.scratch import discarding_steps
from scrubline.sources.writers import publishing

_JOBS = (
    jobs.quality_scores,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.personal_data,
    jobs.source_mix,
    jobs.packed_sequences,
    jobs.balanced_shards,
    jobs.nearest_embeddings,
    jobs.top_scoring_embeddings,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m scrubline.llm", description="Run one job on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        job_cmd = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        job_cmd.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="a folder of <table>.parquet",
        )
        job_cmd.add_argument(
            "--result",
            required=True,
            metavar="FOLDER",
            help="where to publish the result",
        )
        job_cmd.add_argument(
            "--replace", action="store_true", help="supersede a result that exists"
        )
        job_cmd.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        job_cmd.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and publish its output. Fail fast if the output already exists and ``--replace`` is not set."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        with publishing(
            spark, args.result, args.replace
        ) as staging_dir, discarding_steps():
            args.job(spark, args.data).write.parquet(staging_dir)
    except (AnalysisException, FileExistsError) as exc:
        parser.exit(1, f"scrubline: {exc}\n")
