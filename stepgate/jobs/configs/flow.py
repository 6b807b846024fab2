"""Table and column lineage within and across the jobs in `fleet_configs`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepgate.plans import conditions, dependencies, lineage, outputs
from stepgate.sources.files import read_table


def _read_configs_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "fleet_configs"), read_table(
        spark, data_dir, "catalog_columns"
    )


def config_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source-to-target lineage edge with the origin of its source."""
    return lineage.list_edges(*_read_configs_and_catalog(spark, data_dir))


def step_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's depth in its job's DAG to show which steps could run in parallel."""
    return lineage.compute_step_depths(read_table(spark, data_dir, "fleet_configs"))


def dead_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unused temporary views that can be safely removed."""
    return lineage.find_unused_views(read_table(spark, data_dir, "fleet_configs"))


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downstream datasets that an issue in each external source table would affect."""
    return lineage.trace_impact(*_read_configs_and_catalog(spark, data_dir))


def column_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each step's output columns from the catalog, without reading any data."""
    return outputs.propagate_columns(*_read_configs_and_catalog(spark, data_dir))


def config_condition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rules whose conditions do not parse, are not boolean, reference missing columns or cannot be validated."""
    return conditions.check_conditions(*_read_configs_and_catalog(spark, data_dir))


def draft_condition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rules in `draft_configs` against the tables produced by active jobs and other drafts."""
    active_configs, catalog = _read_configs_and_catalog(spark, data_dir)
    draft_configs = read_table(spark, data_dir, "draft_configs")
    return conditions.check_conditions(
        draft_configs, outputs.with_stored_tables(catalog, active_configs)
    )


def config_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column mismatches between each step's declared schema and its output."""
    return outputs.check_declared_schemas(*_read_configs_and_catalog(spark, data_dir))


def union_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that differ between the two inputs of a configured union."""
    return outputs.find_union_drift(*_read_configs_and_catalog(spark, data_dir))


def target_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persisted datasets written by multiple jobs, and count their readers."""
    return dependencies.find_write_conflicts(
        read_table(spark, data_dir, "fleet_configs")
    )


def job_run_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs into execution waves so that each job runs after its upstream dependencies."""
    return dependencies.assign_execution_waves(
        read_table(spark, data_dir, "fleet_configs")
    )


def job_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of jobs with circular dependencies."""
    return dependencies.find_cycles(read_table(spark, data_dir, "fleet_configs"))


def job_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split jobs into groups that can be deployed or migrated independently."""
    return dependencies.find_independent_groups(
        read_table(spark, data_dir, "fleet_configs")
    )
