"""Run all jobs in a config table."""

from __future__ import annotations

import logging
from collections.abc import Container
from functools import partial
from itertools import groupby, islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stepgate.functions.registry import Registry, default_registry
from stepgate.operators.joins import lookup
from stepgate.plans.config import ConfigError, Job, Step
from stepgate.plans.dependencies import run_order
from stepgate.plans.runner import JobFailed, StepOutcome, run_job
from stepgate.session import side_by_side
from stepgate.sources.storage import SpillableRowBuffer, scratch_scope
from stepgate.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "pipeline_id STRING, outcome STRING, failed_step INT, stored_targets INT, stored_rows BIGINT, error STRING"
_JOBS_IN_FLIGHT = 64


def run_all(
    warehouse: Warehouse,
    configs: DataFrame,
    registry: Registry = default_registry,
    parallel: int = 4,
    hold_back: bool = False,
    **options,
) -> DataFrame:
    """Run all jobs in dependency order and return a report with one row per config row.

    A job's outcome is 'rejected' (before any write), 'failed' (at a step) or 'done'. With `hold_back`,
    a job is skipped as 'blocked' if a job that writes one of its stored sources did not succeed;
    otherwise no job blocks another. Writers of the same table run sequentially, as set by `run_order`.

    Up to `parallel` independent jobs run concurrently; when `parallel` exceeds 1, temporary views are
    not registered in the shared session. Config rows are fetched one partition at a time, and the
    number of jobs in flight is bounded. `options` are passed to `run_job`.
    """
    spark = warehouse.spark
    report = SpillableRowBuffer(spark, _REPORT_SCHEMA)
    unavailable_targets = set()
    try_run = partial(
        _try_run_job,
        warehouse,
        unavailable_targets,
        registry=registry,
        session_views=parallel == 1,
        **options,
    )
    with scratch_scope():
        row_counts = configs.groupBy("pipeline_id").agg(F.count("*").alias("n_rows"))
        queue = lookup(
            configs, run_order(configs).join(row_counts, "pipeline_id"), "pipeline_id"
        )
        queue = queue.orderBy(
            F.asc_nulls_last("turn"), F.asc_nulls_last("wave"), "pipeline_id"
        )
        for turn, rows in groupby(queue.toLocalIterator(), lambda row: row.turn):
            while batch := list(islice(rows, 1 if turn is None else _JOBS_IN_FLIGHT)):
                for row, result in zip(
                    batch, side_by_side(spark, try_run, batch, threads=parallel)
                ):
                    report.append(result)
                    if hold_back and result[1] != "done":
                        unavailable_targets.update(
                            step.target.lower()
                            for step in _parse_steps(row)
                            if step.is_stored and step.target
                        )
    return report.frame()


def _parse_steps(row: Row) -> list[Step]:
    return [
        Step.from_config(step) for step in row.asDict(recursive=True)["steps"] or ()
    ]


def _try_run_job(
    warehouse: Warehouse, not_made: Container[str], row: Row, **options
) -> tuple:
    for source in (
        source.name for step in _parse_steps(row) for source in step.sources
    ):
        if source and source.lower() in not_made:
            return (
                row.pipeline_id,
                "blocked",
                None,
                0,
                0,
                f"A job that stores {source} is not done",
            )
    try:
        if row.n_rows != 1:
            raise ConfigError(
                row.pipeline_id, ["it needs an id that no other config row has"]
            )
        run = run_job(warehouse, Job.from_config(row), **options)
        outcome, failed_step, error = "done", None, None
    except ConfigError as config_error:
        log.warning("%s", config_error)
        return row.pipeline_id, "rejected", None, 0, 0, str(config_error)
    except JobFailed as failure:
        log.warning("%s", failure)
        run, outcome, failed_step, error = (
            failure.run,
            "failed",
            failure.step_index,
            str(failure),
        )
    published = [
        step
        for step in run.steps
        if step.outcome == StepOutcome.PUBLISHED and step.step.is_stored
    ]
    return (
        row.pipeline_id,
        outcome,
        failed_step,
        len(published),
        sum(s.rows_published or 0 for s in published),
        error,
    )
