"""Command-line interface: ``python -m tillmark <job> --input <folder> [--output <folder>]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans import (
    churn,
    cleaning,
    customers,
    dashboard,
    forecast,
    ingest,
    panel,
    refresh,
    reports,
    revenue,
    scorers,
    segments,
    stages,
    streams,
    warehouse,
)
from tillmark.session import build_session, configure_shuffle_partitions
from tillmark.sources import filesystem
from tillmark.sources.csv_files import write_csv
from tillmark.sources.store import Store
from tillmark.streaming.arrivals import LandingZone

_JOB_MODULES = (
    stages,
    ingest,
    cleaning,
    warehouse,
    revenue,
    customers,
    segments,
    panel,
    churn,
    scorers,
    forecast,
    dashboard,
    refresh,
    reports,
    streams,
)


def _sql_catalog(folder: str) -> dict[str, warehouse.Analysis]:
    files = sorted(Path(folder).glob("*.sql"))
    return warehouse.CATALOG | {
        file.stem: warehouse.Analysis.from_sql(file.read_text()) for file in files
    }


# The job parameters that can be set from the command line.
_OPTIONS = {
    "only": {"help": "run just this stage, analysis or report"},
    "resume": {
        "action": "store_true",
        "help": "keep the stages that an earlier run finished",
    },
    "database": {"help": "also list the tables in this catalog database"},
    "catalog": {
        "type": _sql_catalog,
        "help": "folder of further analyses, one <name>.sql file each",
    },
    "sql_file": {"help": "file of statements, each under a line '-- name: <word>'"},
    "max_fitting_rows": {
        "type": int,
        "help": "fit on about this many labelled rows at most",
    },
    "as_of": {"type": date.fromisoformat, "help": "the observation date, yyyy-mm-dd"},
    "days": {"type": int, "help": "how far back the earlier state lies"},
    "k": {"type": int, "help": "the number of clusters"},
    "champion_by": {
        "choices": ["test", "val"],
        "help": "the period whose ROC-AUC picks the champion",
    },
    "batches": {"type": int, "help": "apply the deliveries in this many batches"},
    "landing": {
        "help": "follow the files that arrive in this folder instead of replaying the input table"
    },
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if _get_parameter_names(job)[:2] == ["spark", "data_dir"]
    }


def parse_args(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tillmark", description="Data jobs on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "--input",
            required=True,
            help="folder of the raw tables, or an earlier output folder",
        )
        subparser.add_argument(
            "--output", help="folder for the results; without it nothing is kept"
        )
        subparser.add_argument(
            "--csv",
            action="store_true",
            help="also store the result as <output>/<job>_csv",
        )
        subparser.add_argument(
            "--local-cores", type=int, help="cores to use when not run by spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for option in (
            parameter
            for parameter in _get_parameter_names(job)
            if parameter in _OPTIONS
        ):
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_OPTIONS[option],
            )
        if "landing" in _get_parameter_names(job):
            subparser.add_argument(
                "--poll-interval",
                help="keep running and look for files this often: '1 minute'",
            )
    args = parser.parse_args(argv)
    if args.csv and not args.output:
        parser.error("--csv needs --output")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it does not write its own output, save the result under the job name."""
    job = args.function
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    if "landing" in options:
        options["landing"] = LandingZone(args.landing, args.poll_interval)
    store = Store(spark, args.output)
    if "out_dir" in _get_parameter_names(job):
        result_df = job(spark, args.input, args.output, **options)
    else:
        result_df = store.write(args.job, job(spark, args.input, **options))
    if args.csv:
        write_csv(result_df, store.path(f"{args.job}_csv"))
    return result_df


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    args = parse_args(argv, modules)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    spark = build_session(
        args.local_cores or (None if is_spark_submit else os.cpu_count())
    )
    configure_shuffle_partitions(spark, filesystem.size_in_bytes(spark, args.input))
    run(spark, args).show(args.show, truncate=40)


def _get_parameter_names(job: Callable) -> list[str]:
    return list(inspect.signature(job).parameters)
