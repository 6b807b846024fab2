"""Entry points for the jobs defined in the `job_configs` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.registry import Registry
from stepgate.functions.transformations import Sources
from stepgate.jobs.lake import CONFIG_TABLE, open_lake
from stepgate.operators.rules import RuleViolation
from stepgate.plans.fleet import run_all
from stepgate.plans.runner import (
    CONFIG_TABLE_SETTING,
    PIPELINE_ID_SETTING,
    JobFailed,
    run_pipeline,
)
from stepgate.session import session_settings


def usage_totals(sources: Sources, threshold: int) -> DataFrame:
    """Sum usage per meter over reads of at least `threshold`, after deduplicating redelivered reads."""
    reads = sources["df"].filter(
        F.col("meter_id").isNotNull() & (F.col("usage_wh") >= threshold)
    )
    deduplicated_reads = reads.select("read_id", "meter_id", "usage_wh").distinct()
    return deduplicated_reads.groupBy(F.col("meter_id").alias("id")).agg(
        F.sum("usage_wh").alias("value")
    )


def run_configured_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `reads_daily`, which unions both feeds into validated tables, and return the valid reads.

    The job is selected through the Spark session config, as it would be by a scheduler.
    """
    lake = open_lake(spark, data_dir, "job_configs", "meter_reads", "manual_reads")
    with session_settings(
        spark, {PIPELINE_ID_SETTING: "reads_daily", CONFIG_TABLE_SETTING: CONFIG_TABLE}
    ):
        run_pipeline(spark, warehouse=lake)
    return lake.read("lake.silver.valid_reads").select(
        "read_id",
        "meter_id",
        "read_at",
        "usage_wh",
        "voltage",
        "status",
        "reader_code",
        "foo_column",
        "bar_column",
    )


def run_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `reads_daily` and report how many rows passed and failed each rule of each step."""
    lake = open_lake(spark, data_dir, "job_configs", "meter_reads", "manual_reads")
    return run_pipeline(spark, "reads_daily", CONFIG_TABLE, lake).rule_report()


def dry_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run `meter_register` and report its rule counts without writing any targets."""
    lake = open_lake(spark, data_dir, "job_configs", "meters")
    return run_pipeline(
        spark, "meter_register", CONFIG_TABLE, lake, dry_run=True
    ).rule_report()


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `reads_rulebook` and report metrics for its twenty rules, all collected during a single write."""
    lake = open_lake(spark, data_dir, "job_configs", "meter_reads")
    report = run_pipeline(spark, "reads_rulebook", CONFIG_TABLE, lake).rule_report()
    return report.selectExpr(
        "rule_index",
        "rule_name",
        "action",
        "passed",
        "failed",
        "rows_published AS stored_rows",
    )


def run_user_function_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `usage_gold`, whose config row calls `usage_totals` with a threshold, and return its target."""
    lake = open_lake(spark, data_dir, "job_configs", "meter_reads")
    run_pipeline(
        spark, "usage_gold", CONFIG_TABLE, lake, registry=Registry(usage_totals)
    )
    return lake.read("lake.gold.usage_totals")


def run_stopped_by_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `reads_strict`, which fails midway on a duplicate read ID, and report each step with its stored row count."""
    lake = open_lake(spark, data_dir, "job_configs", "meter_reads")
    try:
        run = run_pipeline(spark, "reads_strict", CONFIG_TABLE, lake)
    except JobFailed as exc:
        if not isinstance(exc.__cause__, RuleViolation):
            raise
        run = exc.run
    row_counts = F.array(
        *(F.lit(lake.count(step.target)).cast("bigint") for step in run.job.steps)
    )
    return run.step_report().withColumn("stored_rows", row_counts[F.col("step_index")])


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every job in the config table with only the built-in transformations, and report each outcome."""
    lake = open_lake(
        spark,
        data_dir,
        "job_configs",
        "meter_reads",
        "manual_reads",
        "meters",
        "meter_changes",
    )
    return run_all(lake, lake.read(CONFIG_TABLE), Registry()).drop("error")
