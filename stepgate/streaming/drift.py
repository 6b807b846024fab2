"""Streaming drift detection: raise alarms for keys whose readings keep deviating from their baseline level.

Each level depends on the previous one, but a hot key is not processed in a single task. Its readings are
split into slices that are scanned in parallel, and only the leading rows and the last row of each slice
reach the stateful function, which carries state across slices and micro-batches. Alarms that depend on
data before their slice are speculative, and a later join resolves them. State for idle keys times out.

One call to a stateful Python function costs as much as processing hundreds of readings, so keys are
hashed into buckets and each call handles a whole bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import IntegralType, StringType, StructType

from stepgate.functions.columns import column
from stepgate.functions.times import from_micros, to_micros
from stepgate.operators.joins import lookup
from stepgate.operators.ordered import Timeline, get_sample_fraction
from stepgate.sources.storage import read_text, saved_briefly, write_text_if_absent
from stepgate.sources.warehouse import Warehouse
from stepgate.streaming.batches import (
    StateMetrics,
    process_available_now,
    get_state_store_settings,
)
from stepgate.streaming.intake import (
    TIME_OFFSET_MICROS,
    LATEST_MICROS_COLUMN,
    StreamIngestor,
    BatchSample,
    flag_invalid_rows,
)
from stepgate.streaming.levels import (
    ALARM_FIELDS,
    BUCKET_STATE_SCHEMA,
    CONDITION_FIELDS,
    RESULT_SCHEMA,
    MIN_TIMESTAMP,
    NUMERIC_FIELDS,
    TIME_SCALE_FACTOR,
    STATE_SCHEMA,
    DriftRule,
    cluster_alarms,
    make_bucket_state_updater,
    scan_slices,
    make_key_state_updater,
)

_BUCKETS = 4_096
_LOSSLESS_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class ReadingColumns:
    """Column names for a stream of readings. Within each `key`, readings are ordered by `time`, `id` and `value`."""

    id: str
    key: str
    time: str
    value: str


def write_drift_alarms(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    readings: ReadingColumns,
    rule: DriftRule = DriftRule(),
    usable: str = "true",
) -> StateMetrics:
    """Append drift alarms to a table, each with the reading's four columns, its `direction` and the prior `level`.

    Readings are deduplicated. Rows within a micro-batch may be in any order, but the batches must be in
    time order, as they are when using ingestion time. A row is quarantined if it is not later than all
    rows of earlier batches, fails the `usable` condition, or has a null in any of the four columns.
    """
    if (
        rule.memory < 1
        or rule.series < 1
        or not isinstance(stream.schema[readings.value].dataType, IntegralType)
    ):
        raise ValueError(
            "memory and series must be at least 1, and the readings whole numbers"
        )
    ingestor = StreamIngestor(warehouse, name, readings.time, timedelta(0))
    required_cols = [readings.id, readings.key, readings.time, readings.value]
    track_drift = partial(_track_drift_per_slice, readings=readings, rule=rule)
    ingestor.admit(
        flag_invalid_rows(stream, required_cols, usable),
        track_drift,
        sample_share=get_sample_fraction(),
    )

    staged_df = ingestor.admitted()
    slice_alarms_df = staged_df.where("alarm != 0").select(
        *ALARM_FIELDS, *CONDITION_FIELDS
    )
    alarm_schema = slice_alarms_df.select(*ALARM_FIELDS).schema
    output_cols = [
        F.col("id").alias(readings.id),
        F.col("key").alias(readings.key),
        from_micros(
            F.col("time") - TIME_OFFSET_MICROS, stream.schema[readings.time].dataType
        ).alias(readings.time),
        F.col("value").alias(readings.value),
        F.when(F.col("alarm") > 0, "high").otherwise("low").alias("direction"),
        "level",
    ]

    def append_alarms(batch: DataFrame, batch_id: int) -> None:
        with saved_briefly(batch) as materialized:
            if materialized.n_rows:
                warehouse.append_batch(
                    name,
                    _resolve_speculative_alarms(materialized.rows).select(*output_cols),
                    batch_id,
                )

    def build_candidate_alarms(n_buckets: int | None) -> DataFrame:
        return _link_slices_with_state(
            staged_df, alarm_schema, rule, n_buckets
        ).unionByName(slice_alarms_df, allowMissingColumns=True)

    checkpoint_dir = warehouse.open_stream_target(
        name, build_candidate_alarms(None).select(*output_cols).schema
    )
    candidates_df = build_candidate_alarms(
        _get_or_init_bucket_count(warehouse.spark, checkpoint_dir)
    )
    return process_available_now(
        candidates_df,
        checkpoint_dir,
        append_alarms,
        settings=get_state_store_settings(warehouse.spark, None),
    )


def _get_or_init_bucket_count(spark: SparkSession, progress: str) -> int | None:
    """Return the bucket count, saving it on the first run. None means an existing checkpoint with per-key state."""
    if read_text(spark, f"{progress}/checkpoint/metadata") is None:
        write_text_if_absent(spark, f"{progress}/state_buckets", str(_BUCKETS))
    saved_count = read_text(spark, f"{progress}/state_buckets")
    return int(saved_count) if saved_count else None


def _link_slices_with_state(
    staged_df: DataFrame, layout: StructType, rule: DriftRule, n_buckets: int | None
) -> DataFrame:
    """Apply the stateful function to the unresolved rows and the last row of each slice."""
    numeric_values = F.array(
        *(F.col(field).cast("bigint") for field in NUMERIC_FIELDS)
    ).alias("numbers")
    boundary_df = (
        staged_df.where("is_last OR NOT is_known")
        .select(
            "key",
            "id",
            numeric_values,
            F.timestamp_micros(F.expr(f"time div {TIME_SCALE_FACTOR}")).alias("clock"),
        )
        .withWatermark("clock", "1 millisecond")
    )
    state_args = "append", GroupStateTimeout.EventTimeTimeout
    if n_buckets is None:
        return boundary_df.groupBy("key").applyInPandasWithState(
            make_key_state_updater(rule), layout, STATE_SCHEMA, *state_args
        )
    is_int_or_string = isinstance(
        staged_df.schema["key"].dataType, IntegralType | StringType
    )
    serialized_key = (
        F.col("key").cast("string")
        if is_int_or_string
        else F.to_json(F.struct("key"), _LOSSLESS_FORMAT_OPTIONS)
    )
    buckets = boundary_df.withColumns(
        {
            "name": serialized_key,
            "bucket": F.pmod(F.xxhash64(serialized_key), F.lit(n_buckets)),
        }
    ).groupBy("bucket")
    return buckets.applyInPandasWithState(
        make_bucket_state_updater(rule), layout, BUCKET_STATE_SCHEMA, *state_args
    )


def _resolve_speculative_alarms(candidates_df: DataFrame) -> DataFrame:
    """Keep unconditional alarms, and speculative ones whose range contains the actual level at their branch point."""
    branch_points_df = candidates_df.where("alarm = 0").selectExpr(
        "key", "slice", "time AS fork", "level AS at_fork"
    )
    alarms_df = lookup(
        candidates_df.where("alarm != 0"), branch_points_df, ["key", "slice", "fork"]
    )
    return alarms_df.where(
        F.isnull("at_fork")
        | F.col("at_fork").between(F.col("least"), F.col("greatest"))
    )


def _track_drift_per_slice(
    batch: DataFrame, sample: BatchSample, readings: ReadingColumns, rule: DriftRule
) -> DataFrame:
    columns = [
        column(readings.key).alias("key"),
        (to_micros(batch, readings.time) + TIME_OFFSET_MICROS).alias("time"),
        column(readings.id).alias("id"),
        column(readings.value).cast("bigint").alias("value"),
    ]
    timeline = Timeline.of(
        sample.rows.select(*columns), "key", ["time", "id"], sample.n_rows, sample.share
    )
    window = Window.partitionBy("key", "slice").orderBy("time", "id", "value")
    sliced_df = (
        batch.select(*columns).distinct().withColumn("slice", timeline.slice_of_key())
    )
    window_cols = {
        "previous": F.lag("time", 1, MIN_TIMESTAMP).over(window),
        "is_last": F.lead("time").over(window).isNull(),
    }
    sorted_df = sliced_df.withColumns(window_cols).sortWithinPartitions(
        "key", "slice", "time", "id", "value"
    )
    output_schema = StructType([*sorted_df.schema, *StructType.fromDDL(RESULT_SCHEMA)])
    scanned_df = sorted_df.mapInArrow(
        lambda batches: cluster_alarms(scan_slices(batches, rule)), output_schema
    )
    return scanned_df.withColumn(
        LATEST_MICROS_COLUMN, F.col("time") - TIME_OFFSET_MICROS
    )
