"""Warn, drop and fail rules for the remote meter reads, with diagnostic reports on their violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.transformations import union_all_by_name
from stepgate.jobs.lake import (
    BILLABLE_STATUS,
    HAS_ID,
    HAS_METER,
    HAS_TIME,
    METER_READS,
    READ_ORDER_COLUMNS,
    NOT_FUTURE_DATED,
    USAGE_NOT_NEGATIVE,
    VOLTAGE_IN_BAND,
    open_lake,
)
from stepgate.operators.diagnostics import (
    get_failure_examples,
    count_failure_combinations,
    estimate_failure_rates,
)
from stepgate.operators.rules import Action, Rule, RuleViolation, drop, fail, warn
from stepgate.operators.targets import (
    BROKEN_RULES_COLUMN,
    split_for_quarantine,
    release,
    store,
)
from stepgate.plans.config import Job, Source, Step, TargetType, load_job
from stepgate.plans.runner import StepOutcome, run_job
from stepgate.session import side_by_side
from stepgate.sources.catalog import BATCH_COLUMN
from stepgate.sources.files import create_local_dataframe, read_table

RULE_LISTS = {
    1: [drop("usage", USAGE_NOT_NEGATIVE), fail("usage", USAGE_NOT_NEGATIVE)],
    2: [fail("usage", USAGE_NOT_NEGATIVE), drop("usage", USAGE_NOT_NEGATIVE)],
    3: [
        warn("voltage", VOLTAGE_IN_BAND),
        drop("usage", USAGE_NOT_NEGATIVE),
        drop("has meter", HAS_METER),
        fail("has id", HAS_ID),
    ],
    4: [drop("never", "1 = 0"), warn("never", "1 = 0")],
    5: [drop("never", "1 = 0"), fail("never", "1 = 0")],
}
QUARANTINE_RULES = [
    drop("has_meter", HAS_METER),
    drop("has_time", HAS_TIME),
    drop("usage", USAGE_NOT_NEGATIVE),
]


def expect_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reads with a warn rule on voltage and return them with the recorded violation count."""
    lake = open_lake(spark, data_dir, "meter_reads")
    step = Step(
        "lake.silver.all_reads",
        [Source(METER_READS)],
        rules=[warn("voltage", VOLTAGE_IN_BAND)],
    )
    run = run_job(lake, Job("all_reads", [step]))
    (violation_count,) = run.steps[0].counts.failed
    return run.read(step.target).select(
        "read_id", "voltage", F.lit(violation_count).cast("bigint").alias("violations")
    )


def expect_drop_shared_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop negative usage in a shared view, then write billable and suspect reads from it using per-target rules."""
    usage_rule = drop("usage", USAGE_NOT_NEGATIVE)
    view_step = Step(
        "measured",
        [Source(METER_READS)],
        target_type=TargetType.TEMPORARY_VIEW,
        rules=[usage_rule],
    )
    conditions = {
        "billable": BILLABLE_STATUS,
        "suspect": "voltage < 207 OR voltage > 253",
    }
    targets = {
        name: Step(
            f"lake.silver.{name}",
            [Source(view_step.target)],
            rules=[drop(name, condition)],
        )
        for name, condition in conditions.items()
    }
    run = run_job(
        open_lake(spark, data_dir, "meter_reads"),
        Job("shared_view", [view_step, *targets.values()]),
    )
    result = union_all_by_name(
        *(
            run.read(step.target).withColumn("target", F.lit(name))
            for name, step in targets.items()
        )
    )
    return result.select(
        "target", "read_id", "meter_id", "usage_wh", "voltage", "status"
    )


def expect_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reads with each of `RULE_LISTS` to show that drop rules never mask a failure, regardless of order."""
    lake = open_lake(spark, data_dir, "meter_reads")

    def run_case(case: tuple[int, Sequence[Rule]]) -> tuple:
        case_number, rules = case
        target = f"lake.silver.case_{case_number}"
        try:
            counts, outcome = (
                store(lake, target, lake.read(METER_READS), rules, check_first=True),
                StepOutcome.PUBLISHED,
            )
        except RuleViolation as violation:
            counts, outcome = violation.counts, StepOutcome.FAILED
        return (
            case_number,
            *(counts.broken[action] for action in Action),
            str(outcome),
            lake.count(target),
        )

    return create_local_dataframe(
        spark,
        side_by_side(spark, run_case, RULE_LISTS.items()),
        "case_number INT, warn_rows BIGINT, drop_rows BIGINT, fail_rows BIGINT, outcome STRING, stored_rows BIGINT",
    )


def rule_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reads into clean and quarantine tables, and return the quarantined rows with their failed rules."""
    lake = open_lake(spark, data_dir)
    quarantine_table = "lake.quarantine.reads"
    reads = read_table(spark, data_dir, "meter_reads")
    lake.publish_split(
        split_for_quarantine(
            reads, QUARANTINE_RULES, "lake.silver.reads", quarantine_table
        )
    )
    return lake.read(quarantine_table).select(
        "read_id",
        "meter_id",
        "read_at",
        "usage_wh",
        F.array_join(BROKEN_RULES_COLUMN, ",").alias("broken"),
    )


def release_from_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid reads, run the release twice with a relaxed usage rule, and report each read's location."""
    lake = open_lake(spark, data_dir)
    clean_table = "lake.silver.reads"
    quarantine_table = "lake.quarantine.reads"
    reads = read_table(spark, data_dir, "meter_reads")
    lake.publish_split(
        split_for_quarantine(reads, QUARANTINE_RULES, clean_table, quarantine_table)
    )
    relaxed_rules = [
        *QUARANTINE_RULES[:-1],
        drop("usage", "usage_wh IS NULL OR usage_wh >= -100"),
    ]
    for _ in range(2):
        release(lake, clean_table, quarantine_table, relaxed_rules)

    columns = ["read_id", "meter_id", "read_at", "usage_wh", "status"]
    return union_all_by_name(
        lake.read_with_hidden(clean_table).selectExpr(
            "'clean' AS location", *columns, f"{BATCH_COLUMN} != 0 AS released"
        ),
        lake.read(quarantine_table).selectExpr(
            "'quarantine' AS location",
            *columns,
            "false AS released",
            f"array_join({BROKEN_RULES_COLUMN}, ',') AS broken",
        ),
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reads per combination of failed rules."""
    rules = [
        warn("has_meter", HAS_METER),
        warn("timely", NOT_FUTURE_DATED),
        warn("usage", USAGE_NOT_NEGATIVE),
        warn("voltage", VOLTAGE_IN_BAND),
        warn("status", BILLABLE_STATUS),
    ]
    return count_failure_combinations(read_table(spark, data_dir, "meter_reads"), rules)


def rule_failure_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently received reads that violate each rule."""
    rules = [
        warn("has_meter", HAS_METER),
        warn("timely", NOT_FUTURE_DATED),
        warn("usage", "usage_wh BETWEEN 0 AND 100000"),
        warn("has_id", HAS_ID),
    ]
    reads = read_table(spark, data_dir, "meter_reads")
    return get_failure_examples(
        reads, rules, ["read_id", "meter_id", "read_at", "usage_wh"], READ_ORDER_COLUMNS
    )


def sampled_rule_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the failure rates of the `reads_rulebook` rules on a 10% random sample, without enforcing them."""
    (step,) = load_job(
        read_table(spark, data_dir, "job_configs"), "reads_rulebook"
    ).steps
    return estimate_failure_rates(
        read_table(spark, data_dir, "meter_reads"), step.rules, fraction=0.1
    )
