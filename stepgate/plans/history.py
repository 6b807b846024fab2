"""Run log analysis: rule trends, volume anomalies, incomplete runs and stale jobs.

The log comes from `runner.read_run_log`. Rows with the same `run_id` and `step_index` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepgate.operators.baselines import compare_with_baselines, fit_weekday_baselines
from stepgate.operators.joins import lookup
from stepgate.plans.dependencies import list_dataset_usage
from stepgate.plans.steps import (
    TARGET_TYPE,
    explode_steps,
    is_view,
    link_steps,
    step_count,
    upstream_step_indexes,
)

_STEP_KEY = ["pipeline_id", "step_index"]
_SUCCEEDED = "outcome = 'done'"


def compute_weekly_failure_rates(run_log: DataFrame) -> DataFrame:
    """Return each rule's weekly failure rate along with the previous week's rate."""
    rule_key = [*_STEP_KEY, "rule_name"]
    week_start = F.expr("date_sub(date(started_at), weekday(date(started_at)))")
    weekly_rates = (
        run_log.filter("rows_seen IS NOT NULL AND array_size(checks) > 0")
        .select("run_id", *_STEP_KEY, week_start.alias("week"), "rows_seen", "checks")
        .distinct()
        .select(*_STEP_KEY, "week", "rows_seen", F.inline("checks"))
        .filter("failed_rows IS NOT NULL")
        .groupBy(*_STEP_KEY, F.col("name").alias("rule_name"), "week")
        .agg(
            F.count("*").alias("n_checks"),
            *(F.sum(name).alias(name) for name in ("rows_seen", "failed_rows")),
        )
        .withColumn("failure_rate", F.try_divide("failed_rows", "rows_seen"))
    )
    # Each window partition has one row per week, regardless of how often the job ran.
    week_window = Window.partitionBy(*rule_key).orderBy("week")
    is_consecutive = F.lag("week").over(week_window) == F.date_sub("week", 7)
    return weekly_rates.withColumn(
        "previous_rate", F.when(is_consecutive, F.lag("failure_rate").over(week_window))
    )


def evaluate_rule_effectiveness(run_log: DataFrame, configs: DataFrame) -> DataFrame:
    """Classify each step's named rules based on the runs in which they checked at least one row.

    The `verdict` is 'never_checked', 'never_fails' (a candidate for tightening), 'always_fails' (fires
    on every run, causing alert fatigue) or 'discriminates'.
    """
    rule_key = [*_STEP_KEY, "rule_name"]
    configured = explode_steps(configs).select(
        *_STEP_KEY, F.explode("step.target.expectations.name").alias("rule_name")
    )
    observed = (
        run_log.filter("rows_seen > 0")
        .select("run_id", *_STEP_KEY, F.inline("checks"))
        .filter("failed_rows IS NOT NULL")
        .groupBy("run_id", *_STEP_KEY, F.col("name").alias("rule_name"))
        .agg(F.expr("bool_or(failed_rows > 0) AS fired"))
        .groupBy(*rule_key)
        .agg(F.count("*").alias("n_runs"), F.count_if("fired").alias("n_fired"))
    )
    verdict = (
        F.when(F.col("n_runs") == 0, "never_checked")
        .when(F.col("n_fired") == 0, "never_fails")
        .when(F.col("n_fired") == F.col("n_runs"), "always_fails")
        .otherwise("discriminates")
    )
    return (
        configured.dropna()
        .distinct()
        .join(observed, rule_key, "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def summarize_step_reliability(run_log: DataFrame) -> DataFrame:
    """Summarize each step's run outcomes, last success time and successful run durations."""
    duration_sql = "CAST(finished_at - started_at AS BIGINT)"
    return (
        run_log.select("run_id", *_STEP_KEY, "started_at", "finished_at", "outcome")
        .distinct()
        .groupBy(*_STEP_KEY)
        .agg(
            F.count("*").alias("n_runs"),
            F.expr("count_if(outcome = 'failed') AS n_failed"),
            F.expr("count_if(outcome IS NULL) AS n_killed"),
            F.expr(f"count_if({_SUCCEEDED}) / count(*) AS success_rate"),
            F.expr(f"max(finished_at) FILTER (WHERE {_SUCCEEDED}) AS last_done"),
            F.expr(f"avg({duration_sql}) FILTER (WHERE {_SUCCEEDED}) AS mean_seconds"),
            F.expr(f"max({duration_sql}) FILTER (WHERE {_SUCCEEDED}) AS max_seconds"),
        )
    )


def forecast_volumes(
    run_log: DataFrame, is_training: Column, min_runs: int = 4
) -> DataFrame:
    """Fit per-step row count baselines on training runs and flag other runs below half or above twice the baseline."""
    successful_steps = run_log.filter(f"{_SUCCEEDED} AND rows_seen >= 0")
    volumes = successful_steps.select(
        "run_id", *_STEP_KEY, "started_at", "rows_seen"
    ).distinct()
    baselines = fit_weekday_baselines(
        volumes.filter(is_training), _STEP_KEY, "started_at", "rows_seen", min_runs
    )
    return compare_with_baselines(
        volumes.filter(~is_training), baselines, _STEP_KEY, "started_at", "rows_seen"
    ).selectExpr(
        "run_id",
        "step_index",
        "pipeline_id",
        "rows_seen",
        "expected AS expected_rows",
        "unusual",
    )


def build_resume_plan(run_log: DataFrame, configs: DataFrame) -> DataFrame:
    """List the steps needed to resume each job whose latest run is incomplete; pass them to `run_job` as `only_steps`.

    `reason` is 'unfinished', or 'view_needed' for a completed temporary view that must be rebuilt
    because it does not outlive its run. Jobs without exactly one config row are excluded.
    """
    job_sizes = configs.groupBy("pipeline_id").agg(
        F.count("*").alias("n_rows"), F.max(step_count()).alias("n_steps")
    )
    latest_runs = (
        run_log.groupBy("pipeline_id")
        .agg(F.max(F.struct("started_at", "run_id"))["run_id"].alias("run_id"))
        .join(job_sizes.filter("n_rows = 1"), "pipeline_id")
    )
    # Collect only configured step indexes, so the set is bounded by the size of the job's config row.
    finished_step_sql = (
        f"IF({_SUCCEEDED} AND step_index BETWEEN 0 AND n_steps - 1, step_index, NULL)"
    )
    incomplete_runs = (
        lookup(run_log, latest_runs, ["pipeline_id", "run_id"], "inner")
        .groupBy("pipeline_id", "run_id", "n_steps")
        .agg(F.expr(f"collect_set({finished_step_sql}) AS done"))
        .filter("size(done) < n_steps")
    )

    def is_unfinished(link: Column) -> Column:
        return ~F.array_contains("done", link["step_index"])

    def must_run(link: Column, is_needed_downstream: Column) -> Column:
        return is_unfinished(link) | (is_view(link["step"]) & is_needed_downstream)

    link = F.col("link")
    reason = F.when(is_unfinished(link), "unfinished").otherwise("view_needed")
    return (
        link_steps(
            lookup(configs, incomplete_runs, "pipeline_id", "inner"), TARGET_TYPE
        )
        .withColumn("used", upstream_step_indexes(F.col("linked"), must_run))
        .select(
            "pipeline_id",
            "run_id",
            "done",
            "used",
            F.explode_outer("linked").alias("link"),
        )
        .filter(must_run(link, F.array_contains("used", link["step_index"])))
        .select("pipeline_id", "link.step_index", "run_id", reason.alias("reason"))
    )


def find_stale_jobs(run_log: DataFrame, configs: DataFrame) -> DataFrame:
    """Return direct dependencies where the upstream job completed a step more recently than the downstream job.

    Readers and writers are filtered before the join to those in at least one such pair.
    """
    last_successes = (
        run_log.filter(_SUCCEEDED)
        .groupBy("pipeline_id")
        .agg(F.max("finished_at").alias("last_done"))
        .dropna()
    )
    usage = lookup(list_dataset_usage(configs), last_successes, "pipeline_id", "inner")
    time_bounds = usage.groupBy("dataset").agg(
        F.expr("max(last_done) FILTER (WHERE writes) AS last_write"),
        F.expr("min(last_done) FILTER (WHERE reads) AS first_read"),
    )
    usage = lookup(
        usage, time_bounds.filter("last_write > first_read"), "dataset", "inner"
    )
    readers = usage.filter("reads AND last_done < last_write").select(
        "dataset", "pipeline_id", "last_done"
    )
    writers = usage.filter("writes AND last_done > first_read").selectExpr(
        "dataset", "pipeline_id AS upstream_id", "last_done AS upstream_done"
    )
    return (
        lookup(readers, writers, "dataset", "inner")
        .filter("upstream_done > last_done")
        .groupBy("pipeline_id", "upstream_id", "last_done", "upstream_done")
        .agg(F.count("*").alias("n_datasets"))
    )
