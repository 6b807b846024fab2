"""Streaming monitors for the meter feeds. Each resumes from its checkpoint, processes new data and returns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepgate.jobs.lake import (
    BILLABLE_STATUS,
    HAS_ID,
    HAS_METER,
    METER_READS,
    NOT_FUTURE_DATED,
    USAGE_NOT_NEGATIVE,
    VOLTAGE_IN_BAND,
)
from stepgate.operators.rules import Rule, drop, fail, warn
from stepgate.plans.config import Job, Source, Step, TargetType
from stepgate.plans.runner import JobRun, run_job, view_ledger_table_name
from stepgate.sources.warehouse import Warehouse
from stepgate.streaming.batches import StateMetrics
from stepgate.streaming.confirmations import ConfirmationSpec, write_unconfirmed_rows
from stepgate.streaming.drift import ReadingColumns, write_drift_alarms
from stepgate.streaming.episodes import maintain_episodes_table
from stepgate.streaming.intake import quarantine_table_name
from stepgate.streaming.targets import read_rule_totals
from stepgate.streaming.windows import (
    SlidingWindows,
    upsert_window_counts,
    read_windows,
)

FAILURE_WINDOWS = "lake.checks.failure_windows"
UNCONFIRMED_READS = "lake.checks.unconfirmed_reads"
DRIFT_ALARMS = "lake.checks.drift_alarms"
FAULT_EPISODES = "lake.checks.fault_episodes"
AUDIT_READS = "audit.silver.reads"
PROD_READS = "prod.silver.reads"

SIX_HOUR_WINDOWS = SlidingWindows(
    "read_at",
    length=timedelta(hours=6),
    slide=timedelta(hours=1),
    delay=timedelta(hours=24),
)
REMOTE_READ_NEARBY = ConfirmationSpec(
    "meter_id", "read_at", within=timedelta(hours=12), delay=timedelta(days=14)
)
SHARED_RULES = (
    fail("has_id", HAS_ID),
    drop("usage", USAGE_NOT_NEGATIVE),
    warn("voltage", VOLTAGE_IN_BAND),
)

_SHARING_JOB = "shared_reads"
_SHARED_VIEW = "checked_reads"


def track_failure_rates(lake: Warehouse, reads: DataFrame) -> StateMetrics:
    """Count total and invalid-usage reads per six-hour sliding window. Future-dated reads are quarantined."""
    conditions = {
        "n_rows": F.lit(True),
        "bad_rows": ~warn("usage", USAGE_NOT_NEGATIVE).passes,
    }
    return upsert_window_counts(
        lake,
        FAILURE_WINDOWS,
        reads,
        SIX_HOUR_WINDOWS,
        conditions,
        usable=NOT_FUTURE_DATED,
        n_buckets=1,
    )


def report_failure_rates(lake: Warehouse) -> DataFrame:
    """Report each window's failure rate and whether it is closed, along with the total number of quarantined reads."""
    return read_windows(lake, FAILURE_WINDOWS, SIX_HOUR_WINDOWS).select(
        "window_start",
        "n_rows",
        "bad_rows",
        (F.col("bad_rows") / F.col("n_rows")).alias("failure_rate"),
        "closed",
        F.lit(lake.count(quarantine_table_name(FAILURE_WINDOWS)))
        .cast("bigint")
        .alias("side_rows"),
    )


def confirm_manual_reads(
    lake: Warehouse,
    manual_reads: DataFrame,
    remote_reads: DataFrame,
    final: bool = False,
) -> StateMetrics:
    """Find the manual reads with no remote read for the same meter within twelve hours.

    Reads from either feed are only considered if they were taken in the two weeks before they were received.
    """
    recency_filter = f"{NOT_FUTURE_DATED} AND read_at >= received_at - INTERVAL {REMOTE_READ_NEARBY.delay.days} DAYS"
    reads = manual_reads.select("read_id", "meter_id", "read_at", "received_at")
    return write_unconfirmed_rows(
        lake,
        UNCONFIRMED_READS,
        reads,
        remote_reads,
        REMOTE_READ_NEARBY,
        recency_filter,
        final,
    )


def detect_drift(lake: Warehouse, reads: DataFrame) -> StateMetrics:
    """Write an alarm when three consecutive reads are more than 25% above, or below, the meter's baseline usage."""
    columns = ReadingColumns(
        id="read_id", key="meter_id", time="received_at", value="usage_wh"
    )
    return write_drift_alarms(
        lake, DRIFT_ALARMS, reads, columns, usable=USAGE_NOT_NEGATIVE
    )


def track_fault_episodes(lake: Warehouse, reads: DataFrame) -> None:
    """Sessionize each meter's non-billable reads into fault episodes, using a 24-hour inactivity gap."""
    faults = reads.filter(~warn("billable", BILLABLE_STATUS).passes)
    maintain_episodes_table(
        lake,
        FAULT_EPISODES,
        faults,
        "meter_id",
        "read_at",
        timedelta(hours=24),
        "read_id",
        n_buckets=None,
    )


def fan_out_checked_reads(
    warehouse: Warehouse, rules: Sequence[Rule] = SHARED_RULES
) -> JobRun:
    """Validate new reads once, then append them to `AUDIT_READS` and, if they have a meter ID, to `PROD_READS`."""
    steps = [
        Step(
            _SHARED_VIEW,
            [Source(METER_READS)],
            target_type=TargetType.TEMPORARY_VIEW,
            rules=rules,
        ),
        Step(AUDIT_READS, [Source(_SHARED_VIEW)], target_type=TargetType.TABLE),
        Step(
            PROD_READS,
            [Source(_SHARED_VIEW)],
            target_type=TargetType.TABLE,
            rules=[drop("has_meter", HAS_METER)],
        ),
    ]
    return run_job(warehouse, Job(_SHARING_JOB, steps), streamed=[METER_READS])


def aggregate_shared_rule_counts(warehouse: Warehouse) -> DataFrame:
    """Sum the shared rule counts from `fan_out_checked_reads` over all accepted batches."""
    return read_rule_totals(
        warehouse, view_ledger_table_name(warehouse, _SHARING_JOB, _SHARED_VIEW)
    )
