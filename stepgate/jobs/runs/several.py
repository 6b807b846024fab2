"""Multi-job workflows that span catalogs or have dependencies between jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.registry import Registry
from stepgate.functions.transformations import (
    COUNT_COLUMN,
    KEY_ARGUMENT,
    KEY_COUNTS,
    Sources,
    union_all_by_name,
)
from stepgate.jobs.lake import (
    MANUAL_READS,
    METER_READS,
    USAGE_NOT_NEGATIVE,
    VOLTAGE_IN_BAND,
    open_lake,
)
from stepgate.operators.keys import ONE_ROW_PER_KEY
from stepgate.operators.rules import drop
from stepgate.plans.config import Job, Source, Step, config_frame
from stepgate.plans.fleet import run_all
from stepgate.plans.runner import run_job
from stepgate.sources.files import create_local_dataframe, table_path
from stepgate.sources.warehouse import Warehouse

SILVER_READS = "lake.silver.reads"
STATUS_COMPARISON = "audit.gold.status_counts"


def _counts(target: str, source: str, key: str, **step_kwargs) -> Step:
    return Step(
        target,
        [Source(source)],
        KEY_COUNTS,
        json.dumps({KEY_ARGUMENT: key}),
        **step_kwargs,
    )


def compare_counts(sources: Sources, key: str) -> DataFrame:
    """Pivot the key counts of any number of sources into `<alias>_rows` columns, using 0 for missing keys."""
    source_counts = [
        df.select(key, F.col(COUNT_COLUMN).alias(f"{alias}_rows"))
        for alias, df in sources.items()
    ]
    agg_exprs = [
        F.coalesce(F.sum(f"{alias}_rows"), F.lit(0)).alias(f"{alias}_rows")
        for alias in sources
    ]
    return union_all_by_name(*source_counts).groupBy(key).agg(*agg_exprs)


def run_across_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reads to `prod` and `dev` with different rules, and compare their status counts in `audit`."""
    warehouse = Warehouse.sandbox(spark, "lake", "prod", "dev", "audit")
    warehouse.attach(METER_READS, table_path(data_dir, "meter_reads"))
    count_sources = []
    for catalog, condition in (("prod", USAGE_NOT_NEGATIVE), ("dev", VOLTAGE_IN_BAND)):
        reads_table = f"{catalog}.silver.reads"
        counts_view = f"{catalog}.gold.status_counts"
        filter_step = Step(
            reads_table,
            [Source(METER_READS)],
            target_type="table",
            rules=[drop("plausible", condition)],
        )
        run_job(
            warehouse,
            Job(catalog, [filter_step, _counts(counts_view, reads_table, "status")]),
        )
        count_sources.append(Source(counts_view, catalog))
    comparison_step = Step(
        STATUS_COMPARISON,
        count_sources,
        "compare_counts",
        json.dumps({"key": "status"}),
    )
    run_job(warehouse, Job("audit", [comparison_step]), Registry(compare_counts))
    return warehouse.read(STATUS_COMPARISON)


BILLING_JOBS = [
    Job("archive", [Step("lake.archive.billing", [Source("lake.gold.billing")])]),
    Job("billing", [Step("lake.gold.billing", [Source("lake.checks.read_ids")])]),
    Job(
        "check",
        [
            _counts(
                "lake.checks.read_ids", SILVER_READS, "read_id", rules=[ONE_ROW_PER_KEY]
            )
        ],
    ),
    Job("counts", [_counts("lake.gold.meter_counts", SILVER_READS, "meter_id")]),
    Job(
        "remote",
        [
            Step(
                SILVER_READS,
                [Source(METER_READS)],
                rules=[drop("usage", USAGE_NOT_NEGATIVE)],
            )
        ],
    ),
    Job("field", [Step(SILVER_READS, [Source(MANUAL_READS)])]),
]


def run_dependent_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six jobs and report each outcome. Two share a target table, and a failed key check blocks billing."""
    lake = open_lake(spark, data_dir, "meter_reads", "manual_reads")
    report = run_all(
        lake, config_frame(spark, BILLING_JOBS), Registry(), hold_back=True
    )
    row_counts = [
        (job.pipeline_id, lake.count(job.steps[0].target)) for job in BILLING_JOBS
    ]
    return report.join(
        create_local_dataframe(
            spark, row_counts, "pipeline_id STRING, final_rows BIGINT"
        ),
        "pipeline_id",
    ).selectExpr(
        "pipeline_id",
        "outcome",
        "IF(outcome = 'done', stored_rows, NULL) AS rows_published",
        "final_rows",
    )
