"""The command line: ``list`` the jobs, ``run`` one, or do the ``daily`` run."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import JOBS, JOBS_BY_AREA
from tillhouse.plans.daily_run import platform_daily_run
from tillhouse.plans.ingestion.external import extract_database
from tillhouse.session import build_session, configure_shuffle_partitions
from tillhouse.sources import FolderSource
from tillhouse.sources.csv_tables import write_csv


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options = _parse_job_options(parser, args) if args.command == "run" else {}
    spark = build_session(args.master)
    _output_result(_run_job(spark, args, options), args.output, args.rows)


def _run_job(
    spark: SparkSession, args: argparse.Namespace, options: dict[str, Any]
) -> DataFrame:
    if args.command == "extract":
        return extract_database(spark, warehouse=args.warehouse)
    source = FolderSource(spark, args.source, suffix="_dirty" if args.dirty else "")
    configure_shuffle_partitions(spark, source.folder.size())
    if args.command == "daily":
        return platform_daily_run(spark, source, args.warehouse, runs=[args.until])
    return JOBS[args.job](spark, source, **options)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common_parser.add_argument(
        "--output", help="write the result here, as CSV if the name ends in .csv"
    )
    common_parser.add_argument(
        "--rows", type=int, default=200, help="rows to print without --output"
    )
    source_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    source_parser.add_argument(
        "--source", required=True, help="folder with the input tables"
    )
    source_parser.add_argument(
        "--dirty", action="store_true", help="read <table>_dirty where there is one"
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")

    run_parser = subparsers.add_parser(
        "run", parents=[source_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("--warehouse", help="folder for the job's tables and logs")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further argument of the job, as JSON, a date or plain text",
    )

    daily_parser = subparsers.add_parser(
        "daily", parents=[source_parser], help="load new deliveries up to gold"
    )
    daily_parser.add_argument("--warehouse", required=True)
    daily_parser.add_argument(
        "--until", type=date.fromisoformat, help="last delivery day to load"
    )

    extract_parser = subparsers.add_parser(
        "extract", parents=[common_parser], help="copy a database into bronze"
    )
    extract_parser.add_argument("--warehouse", required=True)
    return parser


def _print_jobs() -> None:
    for area, jobs in JOBS_BY_AREA.items():
        print(area)
        for job in jobs:
            print(f"  {job.__name__:<34}{inspect.getdoc(job).splitlines()[0]}")


def _parse_job_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict[str, Any]:
    settings = (setting.partition("=") for setting in args.set)
    options = {name: parse_option(text) for name, _, text in settings}
    accepted_params = list(inspect.signature(JOBS[args.job]).parameters)[2:]
    if unknown_params := sorted(set(options) - set(accepted_params)):
        parser.error(f"{args.job} takes {accepted_params}, not {unknown_params}")
    if args.warehouse and "warehouse" in accepted_params:
        options["warehouse"] = args.warehouse
    return options


def parse_option(text: str) -> Any:
    """Parse a value as JSON with exact decimals, falling back to plain text; yyyy-MM-dd strings become dates."""
    try:
        return _parse_dates(json.loads(text, parse_float=Decimal))
    except json.JSONDecodeError:
        return _parse_dates(text)


def _parse_dates(value: Any) -> Any:
    if isinstance(value, list):
        return [_parse_dates(element) for element in value]
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        return date.fromisoformat(value)
    return value


def _output_result(df: DataFrame, output_path: str | None, num_rows: int) -> None:
    if output_path is None:
        df.show(num_rows, truncate=60)
    elif output_path.endswith(".csv"):
        write_csv(df, output_path, mode="error")
    else:
        df.write.parquet(output_path)
