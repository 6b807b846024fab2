"""Batch jobs that apply the built-in transformations and a custom multi-source transformation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.registry import Registry
from stepgate.functions.transformations import (
    TAGGED_UNION,
    Sources,
    count_keys,
    union_all_by_name,
    stamp_constants,
)
from stepgate.jobs.lake import MANUAL_READS, METER_READS, READ_KEY, open_lake
from stepgate.operators.rules import drop
from stepgate.plans.config import Job, Source, Step, TargetType
from stepgate.plans.runner import run_job
from stepgate.sources.files import read_table


def daily_volumes(sources: Sources) -> DataFrame:
    """Count the rows received per source and day, in total and with a non-null meter ID."""
    tagged_sources = [
        df.select(
            F.lit(alias).alias("alias"),
            F.col("received_at").cast("date").alias("day"),
            (
                F.isnotnull("meter_id") if "meter_id" in df.columns else F.lit(False)
            ).alias("has_meter"),
        )
        for alias, df in sources.items()
    ]
    grouped = union_all_by_name(*tagged_sources).groupBy("alias", "day")
    return grouped.agg(
        F.count("*").alias("n_rows"), F.count_if("has_meter").alias("n_with_meter")
    )


def aliased_sources_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily volumes of four feeds passed to a single step as aliased sources."""
    lake = open_lake(
        spark, data_dir, "meter_reads", "manual_reads", "raw_messages", "meter_changes"
    )
    sources = [
        Source(METER_READS, alias=None),
        Source(MANUAL_READS, "field"),
        Source("lake.bronze.raw_messages", "raw"),
        Source("lake.bronze.meter_changes", "changes"),
    ]
    step = Step(
        "volumes", sources, "daily_volumes", target_type=TargetType.TEMPORARY_VIEW
    )
    return run_job(lake, Job("volumes", [step]), Registry(daily_volumes)).read(
        step.target
    )


def literal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add literal columns to the manual reads from a step's JSON arguments, preserving each value's type."""
    kwargs_json = '{"status": "loaded", "batch": 7, "share": 0.25, "is_final": true, "remark": null}'
    step = Step(
        "stamped",
        [Source(MANUAL_READS)],
        "stamp_constants",
        kwargs_json,
        TargetType.TEMPORARY_VIEW,
    )
    run = run_job(
        open_lake(spark, data_dir, "manual_reads"),
        Job("stamped", [step]),
        Registry(stamp_constants),
    )
    return run.read(step.target).select("read_id", "meter_id", *step.arguments)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the two feeds by name; their schemas differ in column order, width and nested fields."""
    reads = union_all_by_name(
        read_table(spark, data_dir, "meter_reads"),
        read_table(spark, data_dir, "manual_reads"),
    )
    return reads.selectExpr(
        "read_id",
        "meter_id",
        "usage_wh",
        "voltage",
        "reader_code",
        "note",
        "device IS NOT NULL AS has_device",
        "device.model",
        "device.firmware",
        "device.battery_pct",
        "array_size(flags) AS n_flags",
    )


def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag and union customers and suppliers, which share no columns, and write those with a non-negative balance."""
    step = Step(
        "lake.silver.solvent_parties",
        [Source("lake.bronze.customer", "df1"), Source("lake.bronze.supplier", "df2")],
        TAGGED_UNION,
        '{"foo": "customer", "bar": "supplier"}',
        rules=[drop("not in debt", "coalesce(c_acctbal, s_acctbal) >= 0")],
    )
    return run_job(
        open_lake(spark, data_dir, "customer", "supplier"), Job("parties", [step])
    ).read(step.target)


def key_counts_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reads per meter, a skewed key where one meter accounts for a large share of the rows."""
    return count_keys(
        {"df": read_table(spark, data_dir, "meter_reads")},
        primary_key_column="meter_id",
    )


def key_counts_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reads per meter and timestamp, a composite key that is nearly unique."""
    return count_keys(
        {"df": read_table(spark, data_dir, "meter_reads")}, primary_key_column=READ_KEY
    )
