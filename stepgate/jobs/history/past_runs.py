"""Monitor the jobs in `fleet_configs` using `run_log`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepgate.jobs.lake import before_cutover
from stepgate.plans import history
from stepgate.sources.files import read_table


def _read_log_and_configs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "run_log"), read_table(
        spark, data_dir, "fleet_configs"
    )


def run_rule_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's weekly failure rate."""
    return history.compute_weekly_failure_rates(read_table(spark, data_dir, "run_log"))


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which configured rules never fail, always fail or were never evaluated."""
    return history.evaluate_rule_effectiveness(*_read_log_and_configs(spark, data_dir))


def step_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each step's duration and how often it fails or is killed."""
    return history.summarize_step_reliability(read_table(spark, data_dir, "run_log"))


def learned_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each step's data volume from runs before the cutover, and flag anomalies in later runs."""
    return history.forecast_volumes(
        read_table(spark, data_dir, "run_log"), is_training=before_cutover("started_at")
    )


def run_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the steps needed to complete each interrupted job."""
    return history.build_resume_plan(*_read_log_and_configs(spark, data_dir))


def stale_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that have not run since an upstream job produced data."""
    return history.find_stale_jobs(*_read_log_and_configs(spark, data_dir))
