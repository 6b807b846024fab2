"""Jobs that profile the meter reads to derive data quality rules and thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.transformations import union_all_by_name
from stepgate.jobs.lake import HAS_METER, USAGE_NOT_NEGATIVE, before_cutover, open_lake
from stepgate.operators.baselines import fit_expected_ranges
from stepgate.operators.estimates import estimate_quantiles
from stepgate.operators.joins import lookup
from stepgate.operators.profile import detect_null_rate_drift, profile_columns
from stepgate.operators.suggestions import propose_rules
from stepgate.session import side_by_side
from stepgate.sources.files import read_table

PROFILED_COLUMNS = [
    "read_id",
    "meter_id",
    "read_at",
    "received_at",
    "usage_wh",
    "status",
    "attrs",
    "device.model",
    "device.firmware",
]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, distinct and blank values per column of the meter reads, including nested fields."""
    return profile_columns(read_table(spark, data_dir, "meter_reads"), PROFILED_COLUMNS)


def daily_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a column of the meter reads had an unusually high null rate."""
    reads = read_table(spark, data_dir, "meter_reads")
    return detect_null_rate_drift(
        reads, F.col("received_at").cast("date")
    ).withColumnRenamed("period", "day")


def approx_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of usage per tariff, as thresholds for range rules."""
    reads = (
        read_table(spark, data_dir, "meter_reads")
        .filter(USAGE_NOT_NEGATIVE)
        .select("meter_id", "usage_wh")
    )
    tariffs = read_table(spark, data_dir, "meters").select("meter_id", "tariff")
    quantiles = {"p01_wh": 0.01, "p50_wh": 0.5, "p99_wh": 0.99}
    return estimate_quantiles(
        lookup(reads, tariffs, "meter_id", "inner"), "tariff", "usage_wh", quantiles
    )


def learned_usage_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-meter usage bounds on the pre-cutover reads and publish them as a lookup table for a warn rule."""
    lake = open_lake(spark, data_dir)
    target = "lake.models.usage_bounds"
    valid_reads = read_table(spark, data_dir, "meter_reads").filter(
        f"{HAS_METER} AND {USAGE_NOT_NEGATIVE}"
    )
    training_reads = (
        valid_reads.filter(before_cutover())
        .select("read_id", "meter_id", "usage_wh")
        .distinct()
    )
    bounds = fit_expected_ranges(training_reads, "meter_id", "usage_wh", min_rows=10)
    lake.publish(
        target,
        bounds.withColumnsRenamed({"low": "low_wh", "high": "high_wh"}),
        "Plausible usage per meter",
    )
    return lake.read(target)


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules for both feeds, each with the number of existing rows that would violate it."""

    def suggest_for_table(table_name: str) -> DataFrame:
        return propose_rules(read_table(spark, data_dir, table_name)).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return union_all_by_name(
        *side_by_side(spark, suggest_for_table, ["meter_reads", "manual_reads"])
    )
