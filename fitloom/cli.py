"""Command-line interface: ``python -m fitloom list``, ``load`` and ``run``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from fitloom.jobs import all_jobs
from fitloom.session import get_session
from fitloom.sources.exports import EXPORT_READERS
from fitloom.sources.folders import OutputFolder
from fitloom.sources.tables import get_table_filename

RESULT = "result"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    try:
        options.command(options)
    except FileExistsError as error:
        raise SystemExit(f"{error}; nothing is overwritten") from error


def _list_jobs(_: Namespace) -> None:
    for name, job_fn in all_jobs().items():
        print(f"{name:34}{inspect.getdoc(job_fn).splitlines()[0]}")


def _import_table(options: Namespace) -> None:
    spark = get_session(options.master)
    df = EXPORT_READERS[options.table](spark, options.csv, options.encoding)
    OutputFolder(spark, options.source).write(get_table_filename(options.table), df)


def _run_job(options: Namespace) -> None:
    job_fn = all_jobs()[options.job]
    job_params = inspect.signature(job_fn).parameters
    job_options = {
        name: getattr(options, name) for name in ("processed", "interval", "model")
    }
    job_kwargs = {name: value for name, value in job_options.items() if value}
    for name in job_kwargs.keys() - job_params.keys():
        raise SystemExit(f"{options.job} takes no --{name}")

    spark = get_session(options.master)
    folder = OutputFolder(spark, options.output, resume=options.resume)
    if folder.is_finished(RESULT):
        if options.resume:
            return
        raise SystemExit(f"{options.output} already holds a finished run")
    if "output" in job_params:
        job_kwargs["output"] = folder
    result_df = job_fn(spark, options.source, **job_kwargs)
    is_streaming = "interval" in job_params
    if not (is_streaming or folder.holds(result_df)):
        folder.write(RESULT, result_df)


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source", required=True, help="the folder of source tables"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )

    parser = ArgumentParser(
        prog="fitloom", description="Tabular modelling jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show what every job does").set_defaults(
        command=_list_jobs
    )

    load_parser = subparsers.add_parser(
        "load", parents=[common_parser], help="make a source table from CSV"
    )
    load_parser.add_argument("table", choices=EXPORT_READERS)
    load_parser.add_argument(
        "--csv", required=True, help="an export file, or a folder of them"
    )
    load_parser.add_argument("--encoding", default="UTF-8")
    load_parser.set_defaults(command=_import_table)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="a name from 'list'"
    )
    run_parser.add_argument(
        "--output", required=True, help="the folder for the result and other tables"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="keep what a stopped run finished"
    )
    run_parser.add_argument(
        "--processed", help="the folder for derived tables (energy_study_run)"
    )
    run_parser.add_argument(
        "--interval", help="keep a stream running, e.g. '1 minute' between batches"
    )
    run_parser.add_argument(
        "--model", help="a saved model to score with, instead of fitting one"
    )
    run_parser.set_defaults(command=_run_job)
    return parser
