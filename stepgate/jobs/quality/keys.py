"""Key uniqueness checks and duplicate key diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepgate.jobs.lake import READ_KEY
from stepgate.operators.estimates import estimate_distinct_keys, estimate_hot_keys
from stepgate.operators.keys import check_key_uniqueness, classify_duplicates
from stepgate.sources.files import read_table

DECLARED_KEYS = {
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey", "l_linenumber"],
    "events": ["event_id"],
    "meter_reads": READ_KEY,
    "meters": ["meter_id"],
}


def key_gate_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table's declared key is unique."""
    return check_key_uniqueness(
        {
            name: (read_table(spark, data_dir, name), keys)
            for name, keys in DECLARED_KEYS.items()
        }
    )


def repeated_key_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate (meter, timestamp) key as a harmless redelivery or as conflicting reads."""
    reads = read_table(spark, data_dir, "meter_reads").dropna(subset=READ_KEY)
    return classify_duplicates(reads, READ_KEY, row_id="read_id", value="usage_wh")


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uniqueness of four candidate keys for the meter reads in a single pass."""
    candidate_keys = ["read_id", "meter_id", READ_KEY, [*READ_KEY, "received_at"]]
    return estimate_distinct_keys(
        read_table(spark, data_dir, "meter_reads"), candidate_keys
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which meters account for at least 0.5% of all reads."""
    return estimate_hot_keys(
        read_table(spark, data_dir, "meter_reads"), "meter_id", share=0.005
    )
