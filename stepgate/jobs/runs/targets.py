"""Schema enforcement, catalog comments and schema changes for target tables."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.registry import Registry
from stepgate.functions.transformations import KEY_COUNTS, select_columns
from stepgate.jobs.lake import MANUAL_READS, METERS, open_lake
from stepgate.operators.conform import SchemaMismatch
from stepgate.plans.config import Job, Source, Step, TargetType
from stepgate.plans.runner import JobFailed, run_job


def declared_schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manual reads with a declared schema; a rerun whose schema omits a column leaves the table unchanged."""
    lake = open_lake(spark, data_dir, "manual_reads")
    registry = Registry(select_columns)
    schema_without_status = "meter_id STRING, read_at TIMESTAMP_NTZ, read_id BIGINT NOT NULL, usage_wh BIGINT"
    step = Step(
        "lake.silver.declared_reads",
        [Source(MANUAL_READS)],
        "select_columns",
        json.dumps(
            {"columns": ["read_id", "usage_wh", "meter_id", "status", "read_at"]}
        ),
        TargetType.TABLE,
        schema=f"{schema_without_status}, status STRING",
    )
    run_job(lake, Job("declared_reads", [step]), registry)
    try:
        run_job(
            lake,
            Job("declared_reads", [replace(step, schema=schema_without_status)]),
            registry,
        )
    except JobFailed as exc:
        if not isinstance(exc.__cause__, SchemaMismatch):
            raise
    return lake.read(step.target)


def catalog_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the meter register twice with comments and return its column metadata from the catalog."""
    lake = open_lake(spark, data_dir, "meters")
    register_table = "lake.gold.register"
    view_step = Step(
        "register_columns",
        [Source(METERS)],
        "select_columns",
        json.dumps({"columns": ["meter_id", "district", "max_wh"]}),
        TargetType.TEMPORARY_VIEW,
        schema="meter_id STRING",
        comment="unused",
    )
    write_step = Step(
        register_table,
        [Source(view_step.target)],
        schema="meter_id BIGINT COMMENT 'Key, never null', district STRING, max_wh BIGINT COMMENT 'Limit (Wh)'",
        comment="Owner's café register",
    )
    for _ in range(2):
        run_job(
            lake, Job("register", [view_step, write_step]), Registry(select_columns)
        )
    row_count = F.lit(lake.count(register_table)).cast("bigint")
    return (
        lake.list_columns(register_table)
        .drop("table_name")
        .withColumn("stored_rows", row_count)
    )


def target_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the meter register, then rerun the step as a count by key, overwriting the table's data and schema."""
    lake = open_lake(spark, data_dir, "meters")
    copy_step = Step(
        "lake.gold.meter_overview", [Source(METERS)], target_type=TargetType.TABLE
    )
    kwargs_json = json.dumps({"primary_key_column": ["district", "tariff"]})
    count_step = replace(copy_step, transformation=KEY_COUNTS, kwargs=kwargs_json)
    for step in (copy_step, count_step):
        run_job(lake, Job("meter_overview", [step]))
    return lake.read(count_step.target)
