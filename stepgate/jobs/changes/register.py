"""Jobs that process the meter dimension table and its CDC feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.transformations import union_all_by_name
from stepgate.jobs.lake import (
    MAX_READ_GAP,
    METER_ATTRIBUTES,
    METER_CHANGES,
    before_cutover,
    open_lake,
)
from stepgate.operators.changes import (
    append_changes,
    compute_validity_periods,
    build_version_history,
)
from stepgate.operators.gates import find_limit_violations_as_of
from stepgate.operators.intervals import overlap_join
from stepgate.operators.ordered import find_time_gaps
from stepgate.sources.files import read_table


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC feed to the meter table in two batches, before and after the cutover."""
    lake = open_lake(spark, data_dir)
    target_table = "lake.silver.register"
    lake.publish(
        target_table,
        read_table(spark, data_dir, "meters").select("meter_id", *METER_ATTRIBUTES),
    )
    changes = read_table(spark, data_dir, "meter_changes")
    for batch_filter in (before_cutover(), ~before_cutover()):
        append_changes(lake, target_table, changes.filter(batch_filter), METER_CHANGES)
    return lake.read(target_table).select("meter_id", *METER_ATTRIBUTES, "change_id")


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each meter with its validity period (SCD Type 2)."""
    lake = open_lake(spark, data_dir)
    history_table = "lake.silver.register_history"
    changes = read_table(spark, data_dir, "meter_changes")
    lake.publish(
        history_table, build_version_history(changes, METER_CHANGES, METER_ATTRIBUTES)
    )
    return lake.read(history_table)


def point_in_time_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reads that exceed their meter's usage limit as of the read time."""
    limit_changes = METER_CHANGES.valid(
        read_table(spark, data_dir, "meter_changes")
    ).select(
        "meter_id",
        "changed_at",
        "change_id",
        F.when(~METER_CHANGES.is_delete, F.col("max_wh")).alias("limit_wh"),
    )
    initial_limits = read_table(spark, data_dir, "meters").selectExpr(
        "meter_id", "max_wh AS limit_wh"
    )
    reads = read_table(spark, data_dir, "meter_reads").select(
        "read_id", "meter_id", "read_at", "usage_wh"
    )
    violations = find_limit_violations_as_of(
        reads,
        union_all_by_name(limit_changes, initial_limits),
        key="meter_id",
        time="read_at",
        value="usage_wh",
        limit="limit_wh",
        valid_from="changed_at",
        tie_break="change_id",
    )
    return violations.select("read_id", "meter_id", "usage_wh", "limit_wh", "change_id")


def silence_tariff_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each large gap in a meter's reads (unmetered usage) overlaps each tariff period."""
    gaps = find_time_gaps(
        read_table(spark, data_dir, "meter_reads"), "meter_id", "read_at", MAX_READ_GAP
    )
    meters_and_changes = (
        read_table(spark, data_dir, table) for table in ("meters", "meter_changes")
    )
    tariff_periods = compute_validity_periods(
        *meters_and_changes, METER_CHANGES, ["tariff"]
    )
    overlaps = overlap_join(
        gaps,
        tariff_periods,
        "meter_id",
        ("gap_start", "gap_end"),
        ("valid_from", "valid_to"),
    )
    overlap_seconds = (
        (F.col("overlap_end") - F.col("overlap_start"))
        .cast("bigint")
        .alias("overlap_seconds")
    )
    boundary_cols = ["gap_start", "gap_end", "overlap_start", "overlap_end"]
    return overlaps.select(
        "meter_id", *boundary_cols, overlap_seconds, "change_id", "tariff"
    )
