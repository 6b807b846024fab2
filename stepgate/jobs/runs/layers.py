"""A medallion pipeline: unioned feeds (bronze), deduplicated readings (silver) and district totals (gold)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.registry import Registry
from stepgate.functions.transformations import KEY_COUNTS, TAGGED_UNION, Sources
from stepgate.jobs.lake import (
    HAS_METER,
    HAS_TIME,
    MANUAL_READS,
    METER_READS,
    METERS,
    READ_KEY,
    USAGE_NOT_NEGATIVE,
    open_lake,
)
from stepgate.operators.joins import lookup
from stepgate.operators.keys import ONE_ROW_PER_KEY, latest_per_key
from stepgate.operators.rules import drop
from stepgate.plans.config import Job, Source, Step, TargetType
from stepgate.plans.runner import run_job

SILVER = "lake.silver.readings"
GOLD = "lake.gold.district_days"


def best_readings(sources: Sources) -> DataFrame:
    """Deduplicate by meter and timestamp, preferring the latest received, then manual reads, then the highest ID."""
    reads = sources["df"].select(
        *READ_KEY,
        "read_id",
        "received_at",
        "usage_wh",
        "status",
        F.isnotnull("bar_column").alias("is_manual"),
    )
    return latest_per_key(reads, READ_KEY, ["received_at", "is_manual", "read_id"])


def district_days(sources: Sources) -> DataFrame:
    """Aggregate the readings by district and day.

    Pre-aggregating by meter and day reduces join skew from high-volume meters and
    replaces the distinct count of meters with a plain count.
    """
    daily_meter_totals = (
        sources["readings"]
        .groupBy("meter_id", F.col("read_at").cast("date").alias("day"))
        .agg(F.count("*").alias("n_reads"), F.sum("usage_wh").alias("total_wh"))
    )
    return (
        lookup(
            daily_meter_totals,
            sources["meters"].select("meter_id", "district"),
            "meter_id",
        )
        .groupBy("district", "day")
        .agg(
            F.sum("n_reads").alias("n_reads"),
            F.count("*").alias("n_meters"),
            F.sum("total_wh").alias("total_wh"),
        )
    )


DISTRICT_USAGE = Job(
    "district_usage",
    [
        Step(
            "bronze",
            [Source(METER_READS, "df1"), Source(MANUAL_READS, "df2")],
            TAGGED_UNION,
            json.dumps({"foo": "remote", "bar": "field"}),
            TargetType.TEMPORARY_VIEW,
        ),
        Step(
            "usable",
            [Source("bronze")],
            target_type=TargetType.TEMPORARY_VIEW,
            rules=[
                drop("has meter", HAS_METER),
                drop("has time", HAS_TIME),
                drop("usage", USAGE_NOT_NEGATIVE),
            ],
        ),
        Step(SILVER, [Source("usable")], "best_readings", target_type=TargetType.TABLE),
        Step(
            "silver_keys",
            [Source(SILVER)],
            KEY_COUNTS,
            json.dumps({"primary_key_column": READ_KEY}),
            TargetType.TEMPORARY_VIEW,
            rules=[ONE_ROW_PER_KEY],
        ),
        Step(
            GOLD,
            [Source(SILVER, "readings"), Source(METERS, "meters")],
            "district_days",
        ),
    ],
)


def bronze_silver_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze, silver and gold layers and return the usage per district and day."""
    lake = open_lake(spark, data_dir, "meter_reads", "manual_reads", "meters")
    return run_job(lake, DISTRICT_USAGE, Registry(best_readings, district_days)).read(
        GOLD
    )
