"""Incremental table updates from the meter feeds.

Apart from `stream_tagged_union`, these jobs operate on a warehouse and a stream. Call one whenever
new files land: it resumes from its checkpoint, processes the available data and returns.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.registry import Registry
from stepgate.functions.transformations import (
    KEY_ARGUMENT,
    KEY_COUNTS,
    Sources,
    count_rows_by_key,
    union_all_by_name,
    tagged_union,
    with_constants,
)
from stepgate.jobs.lake import (
    HAS_ID,
    HAS_METER,
    METER_ATTRIBUTES,
    METER_CHANGES,
    METER_READS,
    METERS,
    READ_KEY,
    USAGE_NOT_NEGATIVE,
    VOLTAGE_IN_BAND,
    open_lake,
)
from stepgate.operators.joins import lookup
from stepgate.operators.keys import ONE_ROW_PER_KEY
from stepgate.operators.payloads import split_payloads
from stepgate.operators.rules import drop, fail, warn
from stepgate.plans.config import Job, Source, Step, TargetType
from stepgate.plans.runner import JobRun, run_job
from stepgate.sources.files import stream_table
from stepgate.sources.keyed import DEFAULT_BUCKETS
from stepgate.sources.warehouse import Warehouse
from stepgate.streaming.targets import (
    append_stream,
    upsert_stream_aggregates,
    merge_stream,
    split_stream,
)

CHECKED_READS = "lake.silver.checked_reads"
REPEATED_KEYS = "lake.checks.repeated_read_keys"
HOURLY_QUALITY = "lake.checks.hourly_quality"
TYPED_MESSAGES = "lake.silver.messages"
QUARANTINED_MESSAGES = "lake.quarantine.messages"
REGISTER = "lake.silver.register"
TARIFF_READS = "lake.silver.tariff_reads"
TARIFF_DAYS = "lake.gold.tariff_days"
BRONZE_READS = "lake.bronze.reads"
SILVER_READS = "lake.silver.reads"
STATUS_COUNTS = "lake.gold.status_counts"

INGEST_RULES = [
    fail("has_id", HAS_ID),
    drop("usage", USAGE_NOT_NEGATIVE),
    drop("has_meter", HAS_METER),
    warn("voltage", VOLTAGE_IN_BAND),
]


def stream_tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag both feeds and append them to one table in a single query that tracks offsets per source."""
    lake = open_lake(spark, data_dir)
    target = "lake.silver.all_reads"
    feeds = {
        "df1": stream_table(spark, data_dir, "meter_reads"),
        "df2": stream_table(spark, data_dir, "manual_reads"),
    }
    append_stream(
        lake,
        target,
        tagged_union(feeds, "remote", "field"),
        [drop("has meter", HAS_METER)],
    )
    return lake.read(target).select(
        "read_id",
        "meter_id",
        "read_at",
        "usage_wh",
        "voltage",
        "reader_code",
        "foo_column",
        "bar_column",
    )


def validate_incoming_reads(lake: Warehouse, reads: DataFrame) -> None:
    """Append the reads that pass `INGEST_RULES` to `CHECKED_READS`, recording rule counts per micro-batch."""
    append_stream(lake, CHECKED_READS, reads, INGEST_RULES)


def track_repeated_keys(lake: Warehouse, reads: DataFrame) -> None:
    """Upsert duplicate (meter, timestamp) keys into `REPEATED_KEYS`, however far apart the duplicates arrive."""
    duplicate_keys = count_rows_by_key(reads, READ_KEY).filter(~ONE_ROW_PER_KEY.passes)
    upsert_stream_aggregates(
        lake, REPEATED_KEYS, duplicate_keys, READ_KEY, n_buckets=None
    )


def track_hourly_quality(lake: Warehouse, reads: DataFrame) -> None:
    """Upsert hourly counts of on-time reads, their rule violations, and late reads into `HOURLY_QUALITY`.

    No watermark is set because late reads must be counted, not dropped. The state holds one row per hour.
    """
    is_on_time = F.expr("received_at - read_at <= INTERVAL 24 HOURS")
    rules = [
        warn("bad_usage", USAGE_NOT_NEGATIVE),
        warn("bad_voltage", VOLTAGE_IN_BAND),
    ]
    hourly_counts = reads.groupBy(
        F.window("read_at", "1 hour").start.alias("hour_start")
    ).agg(
        F.count_if(is_on_time).alias("n_on_time"),
        F.count_if(~is_on_time).alias("n_late"),
        *(F.count_if(is_on_time & ~rule.passes).alias(rule.name) for rule in rules),
    )
    upsert_stream_aggregates(
        lake,
        HOURLY_QUALITY,
        hourly_counts,
        "hour_start",
        small_state_partitions=4,
        n_buckets=1,
    )


def ingest_messages(lake: Warehouse, messages: DataFrame) -> None:
    """Parse messages with a meter ID and usage into `TYPED_MESSAGES`, and append the rest to `QUARANTINED_MESSAGES`."""
    payload_schema = "meter_id BIGINT NOT NULL, read_at TIMESTAMP_NTZ, usage_wh BIGINT NOT NULL, status STRING"
    tables = TYPED_MESSAGES, QUARANTINED_MESSAGES
    split_stream(
        lake,
        messages,
        lambda df: split_payloads(df, "payload", payload_schema, *tables),
    )


def count_daily_messages(lake: Warehouse) -> DataFrame:
    """Count the parsed, quarantined and negative-usage messages per day in the output of `ingest_messages`."""
    parsed_messages = lake.read(TYPED_MESSAGES).select("received_at", "usage_wh")
    messages = union_all_by_name(
        parsed_messages,
        lake.read(QUARANTINED_MESSAGES).select("received_at", "verdict"),
    )
    return messages.groupBy(F.col("received_at").cast("date").alias("day")).agg(
        F.count_if(F.isnull("verdict")).alias("typed_rows"),
        F.count("verdict").alias("quarantined_rows"),
        F.count_if(F.col("usage_wh") < 0).alias("negative_rows"),
    )


def upsert_register_changes(
    lake: Warehouse, changes: DataFrame, n_buckets: int | None = DEFAULT_BUCKETS
) -> None:
    """Merge the register's change feed into `REGISTER`. Without buckets, each batch writes only its own changes."""
    merge_stream(lake, REGISTER, changes, METER_CHANGES, METER_ATTRIBUTES, n_buckets)


def add_tariff(sources: Sources) -> DataFrame:
    return lookup(
        sources["reads"], sources["meters"].select("meter_id", "tariff"), "meter_id"
    )


def tariff_days(sources: Sources) -> DataFrame:
    grouped = sources["df"].groupBy(
        "tariff", F.col("received_at").cast("date").alias("day")
    )
    return grouped.agg(
        F.count("*").alias("n_reads"), F.sum("usage_wh").alias("total_wh")
    )


TARIFF_USAGE = Job(
    "tariff_usage",
    [
        Step(
            TARIFF_READS,
            [Source(METER_READS, "reads"), Source(METERS, "meters")],
            "add_tariff",
            target_type=TargetType.TABLE,
            rules=[drop("usage", USAGE_NOT_NEGATIVE)],
        ),
        Step(TARIFF_DAYS, [Source(TARIFF_READS)], "tariff_days"),
    ],
)


def refresh_tariff_usage(lake: Warehouse) -> JobRun:
    """Enrich new reads with their tariff, append them to `TARIFF_READS`, then refresh `TARIFF_DAYS` from that table."""
    return run_job(
        lake, TARIFF_USAGE, Registry(add_tariff, tariff_days), streamed=[METER_READS]
    )


def stamp(sources: Sources, **constants) -> DataFrame:
    return with_constants(sources["df"], constants)


def load_incremental_layers(
    lake: Warehouse, run_number: int, registry: Registry | None = None
) -> JobRun:
    """Append new reads with a meter ID to `BRONZE_READS`, then new bronze rows with valid usage to `SILVER_READS`.

    Each layer tags its rows with `run_number` and has its own checkpoint, so if the job stops between
    the two, silver catches up on the next run.
    """

    def build_layer_step(
        target: str, source: str, run_column: str, condition: str
    ) -> Step:
        constants = json.dumps({run_column: run_number})
        return Step(
            target,
            [Source(source)],
            "stamp",
            constants,
            TargetType.TABLE,
            [drop("usable", condition)],
        )

    bronze_step = build_layer_step(BRONZE_READS, METER_READS, "bronze_run", HAS_METER)
    silver_step = build_layer_step(
        SILVER_READS, BRONZE_READS, "silver_run", USAGE_NOT_NEGATIVE
    )
    job = Job("layers", [bronze_step, silver_step])
    return run_job(
        lake, job, registry or Registry(stamp), streamed=[METER_READS, BRONZE_READS]
    )


def refresh_status_counts(
    lake: Warehouse, condition: str, full_refresh: bool = False
) -> JobRun:
    """Append new reads that meet `condition` to `SILVER_READS`, and write its counts per status to `STATUS_COUNTS`.

    A changed condition applies to new reads only, unless `full_refresh` is set to rebuild the table.
    """
    reads_step = Step(
        SILVER_READS,
        [Source(METER_READS)],
        target_type=TargetType.TABLE,
        rules=[drop("usable", condition)],
    )
    count_step = Step(
        STATUS_COUNTS,
        [Source(SILVER_READS)],
        KEY_COUNTS,
        json.dumps({KEY_ARGUMENT: "status"}),
    )
    return run_job(
        lake,
        Job("status_counts", [reads_step, count_step]),
        streamed=[METER_READS],
        full_refresh=full_refresh,
    )
