"""Stream-stream anti join: find rows with no confirmation event for their key within a time tolerance.

A naive join on key and time range would keep every confirmation in state, send a hot key to a single
task, and compare each of its rows with each confirmation. Instead, event time is split into bins as wide
as the tolerance. The confirmations in one bin cover a contiguous interval, so only that interval is
stored. State store writes dominate the cost, so a key's intervals are packed into one entry per block
of bins and joined to the rows on key and block.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepgate.functions.columns import Keys, as_list, column
from stepgate.functions.times import MICROSECOND, to_micros, floor_to_period
from stepgate.functions.transformations import union_all_by_name
from stepgate.sources.files import create_local_dataframe
from stepgate.sources.warehouse import Warehouse
from stepgate.streaming.batches import (
    StateMetrics,
    process_available_now,
    get_state_store_settings,
)
from stepgate.streaming.intake import (
    MAX_EVENT_TIME,
    TIME_OFFSET_MICROS,
    LATEST_MICROS_COLUMN,
    REJECT_REASON_COLUMN,
    StreamIngestor,
    flag_invalid_rows,
    quarantine_table_name,
    watermark_delay,
)

UNMATCHED = "unmatched"

_STREAM_FILTERS = ("NOT is_witness", "is_witness")
_MAX_BINS_PER_BLOCK = 32
_MIN_WATERMARK_SETTINGS = {"spark.sql.streaming.multipleWatermarkPolicy": "min"}


@dataclass(frozen=True)
class ConfirmationSpec:
    """Join criteria: a confirmation matches a row if their `keys` are equal and `time` differs by at most `within`.

    Rows of either stream may arrive up to `delay` behind the latest event time that both have reached.
    """

    keys: Keys
    time: str
    within: timedelta
    delay: timedelta

    def __post_init__(self):
        if self.within <= timedelta(0):
            raise ValueError("within must be positive")

    @property
    def block(self) -> timedelta:
        """The length of a window whose rows are finalized together: whole bins, up to half the delay."""
        return self.within * min(
            max(self.delay // (2 * self.within), 1), _MAX_BINS_PER_BLOCK
        )


def write_unconfirmed_rows(
    warehouse: Warehouse,
    name: str,
    events_df: DataFrame,
    confirmations_df: DataFrame,
    spec: ConfirmationSpec,
    valid_condition: str = "true",
    final: bool = False,
) -> StateMetrics:
    """Append unmatched rows of `events_df` to a table once `confirmations_df` can no longer match them.

    Both sides are buffered in the state store until the watermark passes their block. A `final` run
    closes the streams: it flushes the buffered rows, and anything arriving afterwards is late. Rows of
    either stream that are late, fail `valid_condition`, or have a null key or time are quarantined.
    """
    match_cols = [*as_list(spec.keys), spec.time]
    keys = [column(key) for key in match_cols[:-1]]
    tolerance = spec.within
    block_size = spec.block

    def prepare_stream(stream: DataFrame, is_confirmation: bool) -> DataFrame:
        payload = (
            []
            if is_confirmation
            else [F.struct(*map(column, stream.columns)).alias("row")]
        )
        flags = [F.lit(is_confirmation).alias("is_witness"), REJECT_REASON_COLUMN]
        return flag_invalid_rows(stream, match_cols, valid_condition).select(
            *map(column, match_cols), *flags, *payload
        )

    def assign_blocks(df: DataFrame) -> DataFrame:
        event_time = to_micros(df, spec.time)
        latest = F.col(LATEST_MICROS_COLUMN)
        bin_width = tolerance // MICROSECOND
        keyed_df = df.select(
            F.struct(*keys).alias("key"),
            event_time.alias(LATEST_MICROS_COLUMN),
            "is_witness",
            "row",
        )
        bins = keyed_df.filter("is_witness").groupBy(
            "key", "is_witness", floor_to_period(latest, tolerance).alias("bin")
        )
        bins = bins.agg(
            F.min(LATEST_MICROS_COLUMN).alias("earliest"),
            F.max(LATEST_MICROS_COLUMN).alias(LATEST_MICROS_COLUMN),
        )
        candidate_blocks = F.array_distinct(
            F.array(
                *(
                    floor_to_period(F.col("bin") + offset * bin_width, block_size)
                    for offset in (-1, 0, 1)
                )
            )
        )
        interval = F.struct(
            (F.col("earliest") - bin_width).alias("start"),
            (latest + bin_width).alias("end"),
        )
        blocks = bins.withColumn("block", F.explode(candidate_blocks)).groupBy(
            "key", "block", "is_witness"
        )
        blocks = blocks.agg(
            F.max(LATEST_MICROS_COLUMN).alias(LATEST_MICROS_COLUMN),
            F.collect_list(interval).alias("stretches"),
        )
        return union_all_by_name(
            keyed_df.filter("NOT is_witness").withColumn(
                "block", floor_to_period(latest, block_size)
            ),
            blocks,
        )

    ingestor = StreamIngestor(warehouse, name, spec.time, spec.delay)
    ingestor.admit(
        union_all_by_name(
            prepare_stream(events_df, False), prepare_stream(confirmations_df, True)
        ),
        assign_blocks,
        _STREAM_FILTERS,
    )
    if final:
        # Spark drops rows with null join columns before they advance the watermark, so the sentinels populate them all.
        sentinel_key = F.struct(*(F.lit(None) for _ in keys)).cast(
            warehouse.read(ingestor.inbox).schema["key"].dataType
        )
        sentinel_df = create_local_dataframe(
            warehouse.spark, [(False,), (True,)], "is_witness BOOLEAN"
        ).withColumn("key", sentinel_key)
        sentinel_df = sentinel_df.withColumn(
            "stretches", F.array().cast("array<struct<start: bigint, end: bigint>>")
        )
        ingestor.close(
            sentinel_df.withColumns(
                dict.fromkeys(["block", LATEST_MICROS_COLUMN], F.lit(MAX_EVENT_TIME))
            )
        )

    def append_unmatched(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append_batch(
            name, batch_df.filter("row IS NOT NULL").select("row.*"), batch_id
        )

    checkpoint_dir = warehouse.open_stream_target(name, events_df.schema)
    settings = get_state_store_settings(warehouse.spark, None) | _MIN_WATERMARK_SETTINGS
    return process_available_now(
        _find_unmatched_rows(ingestor.admitted(), spec),
        checkpoint_dir,
        append_unmatched,
        settings=settings,
    )


def read_unconfirmed_rows(
    warehouse: Warehouse, name: str, reason_col: str = "reason"
) -> DataFrame:
    """Return all finalized unconfirmed rows, with `reason_col` set to 'unmatched', 'unusable' or 'late'."""
    quarantined_df = (
        warehouse.read(quarantine_table_name(name))
        .filter("NOT is_witness")
        .select("row.*", F.col(REJECT_REASON_COLUMN).alias(reason_col))
    )
    return (
        warehouse.read(name)
        .select("*", F.lit(UNMATCHED).alias(reason_col))
        .union(quarantined_df)
    )


def _find_unmatched_rows(staged_df: DataFrame, spec: ConfirmationSpec) -> DataFrame:
    """Return the `row` struct of events evicted from state unmatched. It is null for the end-of-stream sentinel."""
    # An interval extends one bin beyond its confirmations, and a block is needed until the following bin has ended.
    delay = watermark_delay(spec.delay + spec.block + 2 * spec.within)

    def add_block_watermark(df: DataFrame, alias: str) -> DataFrame:
        timestamped_df = df.withColumn(
            "clock", F.timestamp_micros(F.col("block") + TIME_OFFSET_MICROS)
        )
        return timestamped_df.withWatermark("clock", delay).alias(alias)

    events_df = add_block_watermark(
        staged_df.filter("NOT is_witness").select(
            "key", "block", LATEST_MICROS_COLUMN, "row"
        ),
        "waiting",
    )
    intervals_df = add_block_watermark(
        staged_df.filter("is_witness").select("key", "block", "stretches"), "seen"
    )
    join_condition = F.expr(
        f"""
        waiting.key = seen.key AND waiting.clock = seen.clock
        AND exists(seen.stretches, stretch -> waiting.{LATEST_MICROS_COLUMN} BETWEEN stretch.start AND stretch.end)"""
    )
    return (
        events_df.join(intervals_df, join_condition, "left_outer")
        .filter("seen.key IS NULL")
        .select("row")
    )
