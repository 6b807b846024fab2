"""Cross-row quality checks on meter reads, and raw message ingestion."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.transformations import union_all_by_name, tagged_union
from stepgate.jobs.lake import MAX_READ_GAP, USAGE_NOT_NEGATIVE, open_lake
from stepgate.operators.gates import filter_groups_by_failure_rate, remove_orphans
from stepgate.operators.ordered import find_time_gaps
from stepgate.operators.payloads import split_payloads
from stepgate.operators.rolling import add_rolling_sums
from stepgate.operators.rules import drop
from stepgate.sources.files import read_table
from stepgate.sources.storage import save

MESSAGE_SCHEMA = "meter_id BIGINT NOT NULL, read_at TIMESTAMP_NTZ NOT NULL, usage_wh BIGINT NOT NULL, status STRING"


def daily_failure_rate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid reads from days with a failure rate of at most 10 percent, and return a summary for every day."""
    lake = open_lake(spark, data_dir)
    target_table = "lake.silver.accepted_reads"
    day = F.col("received_at").cast("date")
    reads = read_table(spark, data_dir, "meter_reads")
    accepted_reads, daily_summary = filter_groups_by_failure_rate(
        reads, drop("usage", USAGE_NOT_NEGATIVE), day, "day", Fraction(1, 10)
    )
    lake.publish(target_table, accepted_reads)
    stored_counts = (
        lake.read(target_table)
        .groupBy(day.alias("day"))
        .agg(F.count("*").alias("stored_rows"))
    )
    return daily_summary.join(stored_counts, "day", "left").fillna({"stored_rows": 0})


def orphan_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reads of registered meters from both feeds, and summarize orphan reads by meter."""
    sources = {
        "df1": read_table(spark, data_dir, "meter_reads"),
        "df2": read_table(spark, data_dir, "manual_reads"),
    }
    registered_reads, orphan_summary = remove_orphans(
        tagged_union(sources, "remote", "field"),
        read_table(spark, data_dir, "meters"),
        "meter_id",
        F.count("foo_column").alias("remote_rows"),
        F.count("bar_column").alias("field_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    open_lake(spark, data_dir).publish("lake.silver.registered_reads", registered_reads)
    return orphan_summary


def sequence_gap_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 72 hours between a meter's consecutive reads."""
    return find_time_gaps(
        read_table(spark, data_dir, "meter_reads"), "meter_id", "read_at", MAX_READ_GAP
    )


def rolling_usage_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reads whose usage exceeds twice their meter's rolling mean over the preceding 24 hours."""
    reads = read_table(spark, data_dir, "meter_reads").filter(USAGE_NOT_NEGATIVE)
    reads = save(
        reads.select("read_id", "meter_id", "read_at", "usage_wh").distinct()
    ).rows
    sum_exprs = {"window_reads": F.lit(1), "window_wh": F.col("usage_wh")}
    reads_with_sums = add_rolling_sums(
        reads, "meter_id", "read_at", "read_id", timedelta(hours=24), sum_exprs
    )
    return reads_with_sums.filter(
        "CAST(usage_wh AS DECIMAL(18, 0)) * window_reads > CAST(window_wh AS DECIMAL(20, 0)) * 2"
    )


def raw_to_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw message once into a typed or quarantine table, and return both with their validation results."""
    lake = open_lake(spark, data_dir)
    typed_table = "lake.silver.messages"
    quarantine_table = "lake.quarantine.messages"
    messages = read_table(spark, data_dir, "raw_messages").distinct()
    lake.publish_split(
        split_payloads(
            messages, "payload", MESSAGE_SCHEMA, typed_table, quarantine_table
        )
    )
    all_messages = union_all_by_name(
        lake.read(typed_table).withColumn("verdict", F.lit("ok")),
        lake.read(quarantine_table),
    )
    return all_messages.select(
        "message_id", "verdict", "meter_id", "read_at", "usage_wh", "status"
    )
