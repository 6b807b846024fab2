"""Job execution: read, transform, validate and publish the data of each step."""

from __future__ import annotations

import secrets
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime
from enum import StrEnum
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stepgate.functions.columns import quote
from stepgate.functions.registry import Registry, default_registry
from stepgate.operators.rules import Action, RuleCounts, RuleViolation
from stepgate.operators.targets import validate_view, store, with_declared_schema
from stepgate.plans.config import ConfigError, Job, Step, TargetType, load_job
from stepgate.plans.refresh import RefreshReason, build_refresh_plan
from stepgate.sources.files import create_local_dataframe
from stepgate.sources.storage import UniqueFolder
from stepgate.sources.warehouse import Warehouse
from stepgate.streaming.targets import append_stream, validate_stream

# Session config keys that `run_pipeline` falls back to when an argument is omitted.
PIPELINE_ID_SETTING = "pipeline_id"
CONFIG_TABLE_SETTING = "config_table"

RUN_LOG_COLUMNS = """
    run_id BIGINT, pipeline_id STRING, step_index INT, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ,
    outcome STRING, rows_seen BIGINT, checks ARRAY<STRUCT<name: STRING, failed_rows: BIGINT>>
"""


class StepOutcome(StrEnum):
    PUBLISHED = "published"
    FAILED = "failed"
    SKIPPED = "skipped"


@dataclass
class StepRun:
    """The result of one step. `counts` is None if the step did not reach validation, or is a view without rules."""

    index: int
    step: Step
    outcome: StepOutcome = StepOutcome.SKIPPED
    counts: RuleCounts | None = None
    started_at: datetime | None = None
    finished_at: datetime | None = None

    @property
    def violations(self) -> int | None:
        """The number of rows that violated a fail rule, or None if unknown."""
        if self.outcome == StepOutcome.PUBLISHED:
            return 0
        return self.counts and self.counts.broken[Action.FAIL]

    @property
    def rows_published(self) -> int | None:
        return (
            self.counts.rows_kept
            if self.counts and self.outcome == StepOutcome.PUBLISHED
            else None
        )


@dataclass
class JobRun:
    """The result of one job run. Its reports use metrics collected during the run and read no data."""

    job: Job
    warehouse: Warehouse
    steps: list[StepRun]
    views: dict[str, DataFrame] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read one of the job's temporary views, falling back to a table of that name."""
        view = self.views.get(name.lower())
        return self.warehouse.read(name) if view is None else view

    def rule_report(self) -> DataFrame:
        """Return one row per evaluated rule, with the number of rows that its step published."""
        rows = [
            (
                step_run.index,
                rule_index,
                step_run.step.target,
                *result,
                step_run.rows_published,
            )
            for step_run in self.steps
            if step_run.counts
            for rule_index, *result in step_run.counts.per_rule()
        ]
        return create_local_dataframe(
            self.warehouse.spark,
            rows,
            "step_index INT, rule_index INT, target_name STRING, rule_name STRING, action STRING, "
            "passed BIGINT, failed BIGINT, rows_published BIGINT",
        )

    def step_report(self) -> DataFrame:
        """Return one row per step, with the number of rows that violated a fail rule."""
        rows = [
            (
                step_run.index,
                step_run.step.target,
                str(step_run.outcome),
                step_run.violations,
            )
            for step_run in self.steps
        ]
        schema = "step_index INT, target_name STRING, outcome STRING, violations BIGINT"
        return create_local_dataframe(self.warehouse.spark, rows, schema)

    def log_rows(self, run_id: int) -> DataFrame:
        """Return one row per started step, in the run log schema."""
        rows = [
            (
                run_id,
                self.job.pipeline_id,
                step_run.index,
                step_run.started_at,
                step_run.finished_at,
                "done" if step_run.outcome == StepOutcome.PUBLISHED else "failed",
                step_run.counts and step_run.counts.rows_seen,
                step_run.counts
                and [
                    (name, failed)
                    for _, name, _, _, failed in step_run.counts.per_rule()
                ],
            )
            for step_run in self.steps
            if step_run.outcome != StepOutcome.SKIPPED
        ]
        return create_local_dataframe(self.warehouse.spark, rows, RUN_LOG_COLUMNS)


class JobFailed(Exception):
    """Raised when a failed step aborts the run. `run` records what was published; `__cause__` is the original error."""

    def __init__(self, run: JobRun, failed: StepRun, cause: Exception):
        super().__init__(
            f"Job {run.job.pipeline_id!r} stopped at step {failed.index} ({failed.step.target}): {cause}"
        )
        self.run = run
        self.step_index = failed.index


def run_pipeline(
    spark: SparkSession,
    pipeline_id: str | None = None,
    config_table: str | None = None,
    warehouse: Warehouse | None = None,
    **options,
) -> JobRun:
    """Look up a job in a config table and run it, forwarding `options` to `run_job`.

    The id and the table default to the session settings `pipeline_id` and `config_table`.
    """
    warehouse = warehouse or Warehouse(spark)
    configs = warehouse.read(
        _get_setting(spark, CONFIG_TABLE_SETTING)
        if config_table is None
        else config_table
    )
    job = load_job(
        configs,
        (
            _get_setting(spark, PIPELINE_ID_SETTING)
            if pipeline_id is None
            else pipeline_id
        ),
    )
    return run_job(warehouse, job, **options)


def run_job(
    warehouse: Warehouse,
    job: Job,
    registry: Registry = default_registry,
    streamed: Collection[str] = (),
    only_steps: Collection[int] | None = None,
    session_views: bool = True,
    dry_run: bool = False,
    run_log: str | None = None,
    refresh: Collection[str] | None = None,
    full_refresh: bool = False,
) -> JobRun:
    """Validate a job and run its steps in dependency order, regardless of their order in the config.

    An invalid config or a missing source raises `ConfigError` before anything is written. A step that
    fails raises `JobFailed`: its target is left unchanged, later steps are skipped, earlier targets stay
    published, and nothing is retried.

    The sources named in `streamed` are read as streams, so only new rows are appended to the `table`
    targets built from them; those tables can also be streamed. An intermediate temporary view
    validates each batch once for all its readers. `full_refresh` reprocesses all streams from the start.
    `refresh` names the targets to refresh (see `build_refresh_plan`), and `only_steps` resumes a stopped
    run with the steps listed by `history.build_resume_plan`.

    While the job runs, SQL can read its temporary views by name; disable `session_views` if other jobs
    share the session. A `dry_run` stores nothing: it treats every target as a view, and reports
    the counts a real run would produce and where it would fail. A real run, successful or not, logs
    its steps to the `run_log` folder if one is given.
    """
    spark = warehouse.spark
    job.validate(spark, registry)
    run = JobRun(
        job, warehouse, [StepRun(index, step) for index, step in enumerate(job.steps)]
    )
    selected_runs = [
        run.steps[index]
        for index in job.run_order()
        if only_steps is None or index in only_steps
    ]
    if refresh is not None:
        plan = build_refresh_plan(job, refresh)
        selected_runs = [
            step_run
            for step_run in selected_runs
            if plan[step_run.index] != RefreshReason.UNTOUCHED
        ]
    _validate_dataset_names(
        warehouse, job, [step_run.step for step_run in selected_runs]
    )
    streaming_sources = set() if dry_run else {name.lower() for name in streamed}

    def read_source(name: str, step: Step) -> DataFrame:
        if name.lower() not in streaming_sources:
            return run.read(name)
        return warehouse.read_stream(
            name, reader=step.target if step.is_stored and not full_refresh else None
        )

    with ExitStack() as cleanup:
        if run_log and not dry_run:
            cleanup.callback(_write_run_log, run, run_log)
        for step_run in selected_runs:
            step = step_run.step
            step_run.started_at = _utc_now()
            try:
                sources = {
                    source.alias: read_source(source.name, step)
                    for source in step.sources
                }
                result = registry[step.transformation](sources, **step.arguments)
                step_run.counts = _publish_target(
                    run, step, result, dry_run, full_refresh
                )
                if session_views and not step.is_stored:
                    cleanup.enter_context(
                        _scoped_temp_view(spark, step.target, run.read(step.target))
                    )
                step_run.outcome = StepOutcome.PUBLISHED
            except Exception as error:
                step_run.outcome = StepOutcome.FAILED
                step_run.counts = (
                    error.counts if isinstance(error, RuleViolation) else None
                )
                raise JobFailed(run, step_run, error) from error
            finally:
                step_run.finished_at = _utc_now()
    return run


def view_ledger_table_name(warehouse: Warehouse, pipeline_id: str, view: str) -> str:
    """Return the name of the table that tracks a streaming view's progress and rule counts, for `read_rule_totals`."""
    return warehouse.own_table("checks", pipeline_id, view.lower())


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the run log from a folder, for the analyses in `history`."""
    return spark.read.schema(RUN_LOG_COLUMNS).parquet(folder, recursiveFileLookup=True)


def _publish_target(
    run: JobRun, step: Step, result: DataFrame, dry_run: bool, full_refresh: bool
) -> RuleCounts | None:
    if not isinstance(result, DataFrame):
        raise TypeError(
            f"{step.transformation} returned {type(result).__name__} instead of a DataFrame"
        )
    if result.isStreaming and step.target_type == TargetType.MATERIALIZED_VIEW:
        raise ValueError(
            "A stream can feed only a table, directly or through temporary views"
        )
    if result.isStreaming and dry_run and step.rules:
        raise ValueError(
            "A dry run cannot count the rules of a stream that a transformation opens itself"
        )
    if result.isStreaming and step.rules and not step.is_stored:
        ledger_table = view_ledger_table_name(
            run.warehouse, run.job.pipeline_id, step.target
        )
        valid_df, counts = validate_stream(
            run.warehouse, step.target, ledger_table, result, step.rules, full_refresh
        )
        run.views[step.target.lower()] = valid_df
        return counts
    if dry_run or not step.is_stored:
        result, rules = with_declared_schema(
            result, step.rules, step.schema if step.is_stored else None
        )
        run.views[step.target.lower()], counts = validate_view(
            step.target, result, rules
        )
        return counts
    write = (
        partial(append_stream, full_refresh=full_refresh)
        if result.isStreaming
        else store
    )
    return write(
        run.warehouse, step.target, result, step.rules, step.schema, step.comment or ""
    )


def _write_run_log(run: JobRun, run_log: str) -> None:
    # Appends from concurrent jobs would share one staging folder, so each run writes to its own folder.
    folder = UniqueFolder(run.warehouse.spark, run_log)
    run.log_rows(run_id=secrets.randbits(63)).coalesce(1).write.parquet(folder.path)


def _validate_dataset_names(
    warehouse: Warehouse, job: Job, selected_steps: list[Step]
) -> None:
    """Raise `ConfigError` if a selected step cannot store its target, or reads a source that will not be available."""
    views = {step.target.lower() for step in job.steps if not step.is_stored}
    selected_targets = {step.target.lower() for step in selected_steps}
    problems = [
        f"its target {step.target!r} is no valid name in a catalog that is configured or mapped to one"
        for step in selected_steps
        if step.is_stored and not warehouse.is_storable(step.target)
    ]
    table_counts = Counter(
        warehouse.resolve(step.target) for step in job.steps if step.is_stored
    )
    problems += [
        f"{count} of its targets are the one table {table}"
        for table, count in table_counts.items()
        if count > 1
    ]
    for name in dict.fromkeys(
        source.name for step in selected_steps for source in step.sources
    ):
        if name.lower() in selected_targets:
            continue
        if name.lower() in views:
            problems.append(f"the step that makes the view {name!r} must run too")
        elif not warehouse.is_readable(name):
            problems.append(f"its source {name!r} does not exist")
    if problems:
        raise ConfigError(job.pipeline_id, problems)


@contextmanager
def _scoped_temp_view(spark: SparkSession, name: str, df: DataFrame) -> Iterator[None]:
    """Register a temporary view for the duration of the block, then restore any view it shadowed."""
    identifier = quote(name)
    shadowed_view = None
    with suppress(AnalysisException):
        if (
            spark.catalog.tableExists(identifier)
            and spark.catalog.getTable(identifier).isTemporary
        ):
            shadowed_view = spark.table(identifier)
    df.createOrReplaceTempView(identifier)
    try:
        yield
    finally:
        if shadowed_view is None:
            spark.catalog.dropTempView(name)
        else:
            shadowed_view.createOrReplaceTempView(identifier)


def _get_setting(spark: SparkSession, name: str) -> str:
    # spark-submit only forwards settings that start with "spark.".
    value = spark.conf.get(name, None) or spark.conf.get(f"spark.stepgate.{name}", None)
    if not value:
        raise ValueError(
            f"Pass {name}, or set it in the session as {name} or spark.stepgate.{name}"
        )
    return value


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
