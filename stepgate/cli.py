"""Command-line interface to run configured jobs, audit a config table, or run a built-in job."""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stepgate.functions.registry import default_registry
from stepgate.jobs import get_builtin_jobs
from stepgate.plans.audit import audit
from stepgate.plans.fleet import run_all
from stepgate.plans.runner import JobFailed, run_pipeline
from stepgate.sources.storage import scratch_scope
from stepgate.sources.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, or 1 if a job did not complete or the audit reported findings."""
    options = _build_parser().parse_args(argv)
    for module in options.modules:
        importlib.import_module(module)
    spark = SparkSession.builder.appName("stepgate").getOrCreate()
    warehouse = Warehouse(
        spark, dict(options.catalog), options.schema_prefix, options.root
    )
    with scratch_scope():
        try:
            for name, path in options.table:
                warehouse.attach(name, path)
            report, succeeded = options.command(warehouse, options)
        except (AnalysisException, ValueError) as error:
            print(f"stepgate: {error}", file=sys.stderr)
            return 1
        if options.output:
            report.write.parquet(options.output)
        else:
            report.show(_MAX_DISPLAY_ROWS, truncate=100)
    return 0 if succeeded else 1


def _run(warehouse: Warehouse, options: argparse.Namespace) -> tuple[DataFrame, bool]:
    try:
        run = run_pipeline(
            warehouse.spark,
            options.pipeline_id,
            options.config_table,
            warehouse,
            streamed=options.stream,
            dry_run=options.dry_run,
            run_log=options.run_log,
            refresh=options.refresh,
            full_refresh=options.full_refresh,
        )
    except JobFailed as error:
        print(f"stepgate: {error}", file=sys.stderr)
        return error.run.rule_report(), False
    return run.rule_report(), True


def _run_all(
    warehouse: Warehouse, options: argparse.Namespace
) -> tuple[DataFrame, bool]:
    configs = warehouse.read(options.config_table)
    settings = {"parallel": options.parallel, "hold_back": options.hold_back}
    report = run_all(
        warehouse, configs, streamed=options.stream, run_log=options.run_log, **settings
    )
    return report, report.filter("outcome != 'done'").isEmpty()


def _audit(warehouse: Warehouse, options: argparse.Namespace) -> tuple[DataFrame, bool]:
    findings = audit(warehouse.read(options.config_table), default_registry)
    return findings, findings.isEmpty()


def _run_builtin_job(
    warehouse: Warehouse, options: argparse.Namespace
) -> tuple[DataFrame, bool]:
    return get_builtin_jobs()[options.name](warehouse.spark, options.data_dir), True


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add = common_parser.add_argument
    add(
        "--import",
        dest="modules",
        action="append",
        default=[],
        help="a module that registers transformations",
    )
    add(
        "--catalog",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=REAL",
        help="map a catalog name",
    )
    add(
        "--table",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="point a table at Parquet files",
    )
    add(
        "--stream",
        action="append",
        default=[],
        metavar="SOURCE",
        help="read this source as a stream",
    )
    add(
        "--schema-prefix",
        default="",
        help="put this in front of the schemas of mapped catalogs",
    )
    add(
        "--root",
        help="the folder for stored targets; by default each schema's own location",
    )
    add(
        "--run-log",
        metavar="FOLDER",
        help="record the steps of each run in this folder",
    )
    add(
        "--output",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )

    parser = argparse.ArgumentParser(prog="stepgate", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job of a config table"
    )
    run_parser.add_argument(
        "--config-table", help="by default the session setting config_table"
    )
    run_parser.add_argument(
        "--pipeline-id", help="by default the session setting pipeline_id"
    )
    run_parser.add_argument(
        "--dry-run", action="store_true", help="count and check, but store nothing"
    )
    run_parser.add_argument(
        "--refresh",
        action="append",
        metavar="TARGET",
        help="run only this target and what follows it",
    )
    run_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild streamed tables from the start",
    )
    run_parser.set_defaults(command=_run)

    run_all_parser = subparsers.add_parser(
        "run-all", parents=[common_parser], help="run every job of a config table"
    )
    run_all_parser.add_argument("--config-table", required=True)
    run_all_parser.add_argument(
        "--parallel",
        type=int,
        default=4,
        help="how many independent jobs run side by side",
    )
    run_all_parser.add_argument(
        "--hold-back",
        action="store_true",
        help="start no job whose sources' jobs are not done",
    )
    run_all_parser.set_defaults(command=_run_all)

    audit_parser = subparsers.add_parser(
        "audit", parents=[common_parser], help="list the faults in a config table"
    )
    audit_parser.add_argument("--config-table", required=True)
    audit_parser.set_defaults(command=_audit)

    jobs = dict(sorted(get_builtin_jobs().items()))
    job_parser = subparsers.add_parser(
        "job",
        parents=[common_parser],
        help="run a ready-made job on a folder of Parquet tables",
        epilog="\n".join(
            f"{name}: {function.__doc__.splitlines()[0]}"
            for name, function in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_parser.add_argument(
        "name", choices=jobs, metavar="NAME", help="one of the jobs listed below"
    )
    job_parser.add_argument("data_dir")
    job_parser.set_defaults(command=_run_builtin_job)
    return parser
