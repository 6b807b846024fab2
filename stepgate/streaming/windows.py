"""Sliding-window counts over a stream. Old windows are finalized, and late rows are quarantined rather than dropped."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.functions.columns import Keys, as_list, column
from stepgate.functions.times import (
    MICROSECOND,
    from_micros,
    to_micros,
    floor_to_period,
)
from stepgate.sources.keyed import DEFAULT_BUCKETS
from stepgate.sources.warehouse import Warehouse
from stepgate.streaming.batches import StateMetrics
from stepgate.streaming.intake import (
    TIME_OFFSET_MICROS,
    LATEST_MICROS_COLUMN,
    StreamIngestor,
    flag_invalid_rows,
    watermark_delay,
)
from stepgate.streaming.targets import upsert_stream_aggregates


@dataclass(frozen=True)
class SlidingWindows:
    """Windows over the `time` column with duration `length`, starting (inclusive) at every multiple of `slide`.

    The watermark is the latest event time counted so far minus `delay`. A window that ends at or before it is closed.
    """

    time: str
    length: timedelta
    slide: timedelta
    delay: timedelta

    def __post_init__(self):
        if not timedelta(0) < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "The length of a window must be a positive multiple of its slide"
            )


def upsert_window_counts(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    windows: SlidingWindows,
    count_conditions: Mapping[str, Column],
    keys: Keys = (),
    usable: str = "true",
    n_buckets: int | None = DEFAULT_BUCKETS,
) -> StateMetrics:
    """Upsert the number of rows matching each of `count_conditions`, per window and `keys`, into a table.

    The table also has `window_start`, `window_end` and `latest_at`, the window's latest event time. A row
    is quarantined instead if its event time is null, it fails the `usable` condition, or it is at or before
    the watermark from earlier batches. Use `usable` to stop bad timestamps from advancing the watermark.
    Null is a valid key.

    Each batch is pre-aggregated per slide interval before any shuffle, and only those partial counts are
    expanded into the overlapping windows. The state store holds only open windows. If `n_buckets` is None,
    a batch writes only the windows that it changes, so closed windows are never rewritten.
    """
    keys = [column(key) for key in as_list(keys)]

    def count_per_slide(df: DataFrame) -> DataFrame:
        event_micros = to_micros(df, windows.time)
        count_exprs = (
            F.count_if(condition).alias(label)
            for label, condition in count_conditions.items()
        )
        grouped = df.groupBy(
            *keys, floor_to_period(event_micros, windows.slide).alias("_slide")
        )
        return grouped.agg(
            F.max(event_micros).alias(LATEST_MICROS_COLUMN), *count_exprs
        ).drop("_slide")

    ingestor = StreamIngestor(warehouse, name, windows.time, windows.delay)
    ingestor.admit(flag_invalid_rows(stream, [windows.time], usable), count_per_slide)

    time_type = stream.schema[windows.time].dataType
    slide_micros = windows.slide // MICROSECOND
    offset_micros = (TIME_OFFSET_MICROS // slide_micros + 1) * slide_micros
    slide_counts_df = ingestor.admitted().withColumn(
        "_clock", F.timestamp_micros(F.col(LATEST_MICROS_COLUMN) + offset_micros)
    )
    window = F.window(
        "_clock",
        f"{windows.length // MICROSECOND} microseconds",
        f"{slide_micros} microseconds",
    )
    window_counts_df = (
        slide_counts_df.withWatermark("_clock", watermark_delay(windows.delay))
        .groupBy(window.alias("_window"), *keys)
        .agg(
            F.max(LATEST_MICROS_COLUMN).alias(LATEST_MICROS_COLUMN),
            *(F.sum(column(label)).alias(label) for label in count_conditions),
        )
    )
    micros_exprs = {
        f"window_{bound}": F.unix_micros(F.col("_window")[bound]) - offset_micros
        for bound in ("start", "end")
    }
    micros_exprs["latest_at"] = F.col(LATEST_MICROS_COLUMN)
    time_columns = (
        from_micros(micros, time_type).alias(label)
        for label, micros in micros_exprs.items()
    )
    window_counts_df = window_counts_df.select(
        *keys, *time_columns, *map(column, count_conditions)
    )
    # Without keys, the state has one entry per open window regardless of input volume.
    return upsert_stream_aggregates(
        warehouse,
        name,
        window_counts_df,
        window_counts_df.columns[: len(keys) + 1],
        None if keys else 1,
        n_buckets,
    )


def read_windows(warehouse: Warehouse, name: str, windows: SlidingWindows) -> DataFrame:
    """Read a table written by `upsert_window_counts`, adding a `closed` flag for windows whose counts are final."""
    window_counts_df = warehouse.read(name)
    latest_micros = (
        window_counts_df.agg(F.max(to_micros(window_counts_df, "latest_at"))).first()[0]
        or 0
    )
    return window_counts_df.withColumn(
        "closed",
        to_micros(window_counts_df, "window_end")
        <= latest_micros - windows.delay // MICROSECOND,
    )
