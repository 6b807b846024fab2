"""Inspect and audit the job definitions in `fleet_configs`, and process their pending edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.jobs.lake import open_lake
from stepgate.plans import audit, inventory
from stepgate.plans.config import publish_configs
from stepgate.plans.edits import apply_edits, list_rule_changes
from stepgate.sources.files import read_table


def config_select_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which edited job IDs resolve to exactly one usable config row."""
    configs = read_table(spark, data_dir, "fleet_configs")
    edits = read_table(spark, data_dir, "config_edits")
    return inventory.resolve_ids(configs, edits)


def config_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every step of every job."""
    return inventory.list_steps(read_table(spark, data_dir, "fleet_configs"))


def config_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transformation arguments, preserving their JSON types."""
    return inventory.list_arguments(read_table(spark, data_dir, "fleet_configs"))


def config_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data dictionary from the declared schemas of persisted targets."""
    return inventory.list_declared_columns(read_table(spark, data_dir, "fleet_configs"))


def config_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule and key check coverage for each persisted dataset."""
    return inventory.compute_rule_coverage(read_table(spark, data_dir, "fleet_configs"))


def config_audit_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid types, names, conditions and kwargs."""
    return audit.audit_fields(read_table(spark, data_dir, "fleet_configs"))


def config_audit_wiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid IDs, missing steps, duplicate targets and aliases, and forward references between steps."""
    return audit.audit_structure(read_table(spark, data_dir, "fleet_configs"))


def config_audit_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List calls that the built-in transformations do not support."""
    return audit.audit_calls(read_table(spark, data_dir, "fleet_configs"))


def config_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all audits and count findings and affected jobs by problem type."""
    findings = audit.audit(read_table(spark, data_dir, "fleet_configs"))
    return findings.groupBy("problem").agg(
        F.count("*").alias("n_findings"),
        F.count_distinct("pipeline_id").alias("n_jobs"),
    )


def config_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved edits to a persisted copy of the config table, and summarize its rows."""
    lake = open_lake(spark, data_dir)
    config_table = "lake.meta.fleet_configs"
    publish_configs(lake, config_table, read_table(spark, data_dir, "fleet_configs"))
    apply_edits(lake, config_table, read_table(spark, data_dir, "config_edits"))
    updated_configs = lake.read(config_table).withColumns(
        inventory.job_size_expressions()
    )
    return updated_configs.select(
        "pipeline_id", "pipeline_name", "n_steps", "n_rules", "edit_id"
    )


def config_edit_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of the rules added or removed by each saved edit."""
    return list_rule_changes(read_table(spark, data_dir, "config_edits"))
