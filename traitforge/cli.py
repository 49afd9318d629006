"""Run one job from an input folder to an output folder, or list the jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from traitforge.catalog import Job, get_all_jobs
from traitforge.runtime import cleanup_scratch
from traitforge.session import build_session
from traitforge.sources.store import save_table


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the CLI with the given ``jobs``, defaulting to all jobs in the catalog."""
    jobs = jobs or get_all_jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job_fn in jobs.items():
            print(f"{name:30} {inspect.getdoc(job_fn).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job}; run without arguments for a list")
    if not (args.input and args.output):
        parser.error("a job needs --input and --output")
    job_fn = jobs[args.job]
    options = dict(args.options)
    try:
        _bind_job_arguments(job_fn, None, args.input, args.output, options)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("traitforge").setLevel(logging.INFO)
    spark = build_session(args.job)
    try:
        run_job(job_fn, spark, args.input, args.output, options, args.result)
    finally:
        cleanup_scratch(spark)
        spark.stop()


def run_job(
    job_fn: Job,
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: Mapping[str, Any],
    save_result: bool = True,
) -> None:
    """Run a job and optionally save its result to ``<output_dir>/<job name>``."""
    bound_args = _bind_job_arguments(job_fn, spark, input_dir, output_dir, options)
    result_df = job_fn(*bound_args.args, **bound_args.kwargs)
    if save_result:
        result_dir = f"{output_dir}/{job_fn.__name__}"
        save_table(result_df, result_dir)
        logging.getLogger(__name__).info("Saved the result in %s", result_dir)


def _bind_job_arguments(
    job_fn: Job,
    spark: SparkSession | None,
    input_dir: str,
    output_dir: str,
    options: Mapping[str, Any],
) -> inspect.BoundArguments:
    signature = inspect.signature(job_fn)
    output_kwargs = (
        {"output_dir": output_dir} if "output_dir" in signature.parameters else {}
    )
    return signature.bind(spark, input_dir, **output_kwargs, **options)


def _option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="traitforge", description=__doc__)
    parser.add_argument(
        "job", nargs="?", help="the job to run; leave out to list all jobs"
    )
    parser.add_argument("--input", help="the folder with the input tables")
    parser.add_argument(
        "--output", help="the folder for results; reuse it to resume a job"
    )
    parser.add_argument(
        "--set",
        dest="options",
        metavar="NAME=VALUE",
        type=_option,
        action="append",
        default=[],
        help="an argument of the job, as JSON or plain text, such as refresh=true",
    )
    parser.add_argument(
        "--result",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether to save the returned rows besides the job's own files",
    )
    return parser
