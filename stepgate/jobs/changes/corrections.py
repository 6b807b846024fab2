"""Jobs that process meter reads re-sent with corrected values."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.registry import Registry
from stepgate.functions.transformations import KEY_COUNTS, Sources
from stepgate.jobs.lake import (
    METER_READS,
    READ_KEY,
    READ_ORDER_COLUMNS,
    USAGE_NOT_NEGATIVE,
    before_cutover,
    open_lake,
)
from stepgate.operators.changes import diff_refresh
from stepgate.operators.keys import ONE_ROW_PER_KEY, latest_per_key
from stepgate.plans.config import Job, Source, Step, TargetType
from stepgate.plans.runner import run_job
from stepgate.sources.files import read_table

LATEST_READS = "lake.silver.latest_reads"


def latest_reads(sources: Sources) -> DataFrame:
    """Return the latest version of each read, keyed by meter and read time, with its version count."""
    reads = (
        sources["df"]
        .dropna(subset=READ_KEY)
        .select(*READ_KEY, "read_id", "received_at", "usage_wh", "status")
    )
    return latest_per_key(
        reads.distinct(), READ_KEY, READ_ORDER_COLUMNS, count_as="n_versions"
    )


def latest_per_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest reads to a table, then validate its key uniqueness in a second step."""
    steps = [
        Step(
            LATEST_READS,
            [Source(METER_READS)],
            "latest_reads",
            target_type=TargetType.TABLE,
        ),
        Step(
            "latest_read_keys",
            [Source(LATEST_READS)],
            KEY_COUNTS,
            json.dumps({"primary_key_column": READ_KEY}),
            TargetType.TEMPORARY_VIEW,
            rules=[ONE_ROW_PER_KEY],
        ),
    ]
    lake = open_lake(spark, data_dir, "meter_reads")
    return run_job(lake, Job("latest_reads", steps), Registry(latest_reads)).read(
        LATEST_READS
    )


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inserts, deletes and updates to current usage caused by reads received since the cutover."""
    reads = read_table(spark, data_dir, "meter_reads").dropna(subset=READ_KEY)
    valid_usage = F.when(F.expr(USAGE_NOT_NEGATIVE), F.col("usage_wh"))
    changes = diff_refresh(
        reads, READ_KEY, READ_ORDER_COLUMNS, valid_usage, before_cutover()
    )
    return changes.withColumnsRenamed({"old": "old_wh", "new": "new_wh"})
