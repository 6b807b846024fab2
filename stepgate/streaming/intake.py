"""Ingestion stage that runs before a stateful event-time streaming query.

Spark's stateful operators silently drop rows behind their watermark and send all rows for a key to
one task. Each batch therefore passes through an ingestion stage that tracks the same watermark with
microsecond precision. Invalid and late rows go to a quarantine table. The rest are pre-aggregated,
using any batch operator, into an inbox table. The stateful query streams from that inbox, so it sees
no late rows and few rows per key.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stepgate.functions.columns import column
from stepgate.functions.times import MICROSECOND, to_micros
from stepgate.session import side_by_side
from stepgate.sources.files import create_local_dataframe
from stepgate.sources.storage import (
    read_text,
    save,
    scratch_scope,
    write_text_if_absent,
)
from stepgate.sources.warehouse import Warehouse
from stepgate.streaming.batches import process_available_now

REJECT_REASON_COLUMN = "set_aside_as"
UNUSABLE, LATE = "unusable", "late"
LATEST_MICROS_COLUMN = "latest_micros"
# Spark's watermark starts at the Unix epoch. This offset shifts every timestamp past the epoch.
TIME_OFFSET_MICROS = timedelta(days=750_000) // MICROSECOND
# Later than any timestamp.
MAX_EVENT_TIME = 2**59

_CLOSING_BATCH_ID = 2**62


def quarantine_table_name(name: str) -> str:
    """Return the name of the quarantine table for `name`. Its `set_aside_as` column holds the reject reason."""
    return f"{name}_set_aside"


def flag_invalid_rows(
    stream: DataFrame, required_columns: Sequence[str], valid_condition: str
) -> DataFrame:
    """Flag rows that have a null in any of `required_columns`, or for which the SQL `valid_condition` is not true."""
    checks = F.array(
        F.expr(valid_condition).eqNullSafe(True),
        *(column(name).isNotNull() for name in required_columns),
    )
    return stream.withColumn(
        REJECT_REASON_COLUMN, F.when(~F.array_min(checks), UNUSABLE)
    )


def watermark_delay(delay: timedelta) -> str:
    return f"{math.ceil(delay / timedelta(milliseconds=1))} milliseconds"


class BatchSample(NamedTuple):
    """A random sample of a batch's accepted rows, with its row count and sampling fraction (`share`)."""

    rows: DataFrame
    n_rows: int
    share: float


@dataclass(frozen=True)
class StreamIngestor:
    """Ingestion stage for the table `name`. Its watermark is the latest `time` accepted in earlier batches minus `delay`."""

    warehouse: Warehouse
    name: str
    time: str
    delay: timedelta

    @property
    def inbox(self) -> str:
        return f"{self.name}_inbox"

    def admit(
        self,
        stream: DataFrame,
        pre_aggregate: Callable[..., DataFrame],
        feed_conditions: Sequence[str] = ("true",),
        sample_share: float | None = None,
    ) -> None:
        """Process the available rows of a stream returned by `flag_invalid_rows`.

        Every row is either quarantined or passed to `pre_aggregate`, exactly once. The output of
        `pre_aggregate` reports event-time progress in `LATEST_MICROS_COLUMN`. If its rows belong to several
        feeds, each selected by one of `feed_conditions`, the watermark follows the slowest. If `sample_share`
        is set, `pre_aggregate` also receives a `BatchSample` of its input, drawn in the same scan that
        finds the rows to quarantine.
        """
        if self.delay < timedelta(0):
            raise ValueError("The delay cannot be negative")
        warehouse = self.warehouse
        spark = self.warehouse.spark
        quarantine_table = quarantine_table_name(self.name)
        empty_df = create_local_dataframe(
            spark, [], stream.drop(REJECT_REASON_COLUMN).schema.toDDL()
        )
        inbox_schema = (
            pre_aggregate(empty_df, BatchSample(empty_df, 0, sample_share))
            if sample_share
            else pre_aggregate(empty_df)
        ).schema
        progress_dir = warehouse.open_stream_target(self.inbox, inbox_schema)
        warehouse.open_stream_target(
            quarantine_table, stream.schema, companion_of=self.inbox
        )
        is_closed = read_text(spark, f"{progress_dir}/closed") is not None

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous_max_times = [-MAX_EVENT_TIME] * len(feed_conditions)
            if batch_id:
                previous_max_times = json.loads(
                    read_text(spark, f"{progress_dir}/reached/{batch_id - 1}")
                )
            watermark = (
                MAX_EVENT_TIME
                if is_closed
                else min(previous_max_times) - self.delay // MICROSECOND
            )
            flagged_df = batch_df.withColumn(
                REJECT_REASON_COLUMN,
                F.coalesce(
                    REJECT_REASON_COLUMN,
                    F.when(to_micros(batch_df, self.time) <= watermark, LATE),
                ),
            )
            batch_max_times = (
                F.max(F.when(F.expr(condition), F.col(LATEST_MICROS_COLUMN)))
                for condition in feed_conditions
            )
            max_times = map(F.greatest, batch_max_times, map(F.lit, previous_max_times))
            observation = Observation()
            with scratch_scope():
                inbox_df, quarantine_df = _split_batch(
                    flagged_df, pre_aggregate, sample_share
                )
                outputs = {
                    self.inbox: inbox_df.observe(
                        observation, F.array(*max_times).alias("reached")
                    ),
                    quarantine_table: quarantine_df,
                }
                side_by_side(
                    spark,
                    lambda table: warehouse.append_batch(
                        table, outputs[table], batch_id
                    ),
                    outputs,
                )
            write_text_if_absent(
                spark,
                f"{progress_dir}/reached/{batch_id}",
                json.dumps(list(observation.get["reached"])),
            )

        process_available_now(stream, progress_dir, process_batch)

    def close(self, sentinel_df: DataFrame) -> None:
        """Treat all further rows as late, and append sentinel rows to the inbox to advance the watermark past all events."""
        write_text_if_absent(
            self.warehouse.spark,
            f"{self.warehouse.progress_folder(self.inbox)}/closed",
            "",
        )
        self.warehouse.append_batch(
            self.inbox,
            sentinel_df.to(self.warehouse.read(self.inbox).schema),
            _CLOSING_BATCH_ID,
        )

    def admitted(self) -> DataFrame:
        """Stream the inbox rows that the target table has not yet consumed."""
        return self.warehouse.read_stream(self.inbox, reader=self.name)


def _split_batch(
    df: DataFrame, pre_aggregate: Callable[..., DataFrame], sample_share: float | None
) -> tuple[DataFrame, DataFrame]:
    """Split a batch into inbox rows and quarantine rows. Each output costs one scan."""
    is_accepted = F.isnull(REJECT_REASON_COLUMN)
    accepted_df = df.filter(is_accepted).drop(REJECT_REASON_COLUMN)
    if not sample_share:
        return pre_aggregate(accepted_df), df.filter(~is_accepted)
    materialized = save(
        df.filter(~is_accepted | (F.rand(seed=0) < sample_share)),
        n_drawn=F.count_if(is_accepted),
    )
    sample = BatchSample(
        materialized.rows.filter(is_accepted).drop(REJECT_REASON_COLUMN),
        materialized.figures["n_drawn"],
        sample_share,
    )
    return pre_aggregate(accepted_df, sample), materialized.rows.filter(~is_accepted)
