"""Skew-aware window operations on time-ordered rows that avoid sorting a hot key in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stepgate.functions.columns import Keys, as_list
from stepgate.operators.joins import lookup

MIN_SLICE_ROWS = 50_000
MAX_SLICES = 4_096
_SAMPLES_PER_SLICE = 20
_SLICE = "_slice"
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def get_sample_fraction() -> float:
    """Return a sampling fraction large enough to build a `Timeline` for a table of any size."""
    return min(1.0, _SAMPLES_PER_SLICE / MIN_SLICE_ROWS)


@dataclass(frozen=True)
class Timeline:
    """A per-key row ordering, with hot keys range-partitioned into slices of roughly equal size.

    Windows are partitioned by key and slice. Each slice needs only one carry-over value from the other
    slices, which is computed separately. The slice boundaries (`cuts`) affect load balancing, never results.
    """

    key: str
    order: Sequence[str]
    hot_keys: Sequence = ()
    cuts: Column | None = None
    n_cuts: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        n_rows: int | None = None,
        share: float = 1.0,
    ) -> Timeline:
        """Detect hot keys and slice boundaries by sampling `df`, which should be cheap to read.

        If `df` is already a random sample, `share` is its sampling fraction. Pass `n_rows` to avoid counting `df`.
        """
        if n_rows is None:
            n_rows = df.count()
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_slices = min(
            4 * shuffle_partitions, MAX_SLICES, round(n_rows / share) // MIN_SLICE_ROWS
        )
        if n_slices < 2:
            return cls(key, order)
        sort_keys_df = df.select(F.struct(key, *order).alias("position"))
        sample_df = sort_keys_df.sample(
            min(1.0, n_slices * _SAMPLES_PER_SLICE / n_rows), seed=0
        )
        boundaries = (
            sample_df.agg(F.sort_array(F.collect_list("position")).alias("sample"))
            .select(
                F.filter(
                    "sample", lambda _, index: index % _SAMPLES_PER_SLICE == 0
                ).alias("cuts")
            )
            .select(F.array_distinct("cuts").alias("cuts"))
            .select(
                F.to_json("cuts", _LOSSLESS_TIMESTAMP_OPTIONS).alias("text"),
                F.col("cuts")[key].alias("keys"),
            )
            .first()
        )
        hot_keys = list(
            dict.fromkeys(
                a for a, b in zip(boundaries["keys"], boundaries["keys"][1:]) if a == b
            )
        )
        cuts = F.from_json(
            F.lit(boundaries["text"]),
            ArrayType(sort_keys_df.schema["position"].dataType),
            _LOSSLESS_TIMESTAMP_OPTIONS,
        )
        return cls(key, order, hot_keys, cuts, len(boundaries["keys"]))

    def previous(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column `name` with the last non-null `value` among the preceding rows of the same key."""
        return self._nearest(df, value, name, backwards=False)

    def following(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column `name` with the first non-null `value` among the following rows of the same key."""
        return self._nearest(df, value, name, backwards=True)

    def running_totals(
        self, df: DataFrame, values: Mapping[str, Column], tie_break: Sequence[str] = ()
    ) -> DataFrame:
        """Add a per-key running total, including the current row, for each of `values`, which must be non-null."""
        slice_window = Window.partitionBy(self.key, _SLICE).orderBy(
            *self.order, *tie_break
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sliced_df = df.withColumn(_SLICE, self.slice_of_key())
        local_totals_df = sliced_df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
        if not self.hot_keys:
            return local_totals_df.drop(_SLICE)

        slice_sums = F.struct(
            *(F.sum(value).alias(name) for name, value in values.items())
        ).alias("_sums")
        preceding_window = (
            Window.partitionBy(self.key)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = F.struct(
            *(
                F.sum(F.col("_sums")[name]).over(preceding_window).alias(name)
                for name in values
            )
        )
        # At most two rows per boundary, so the broadcast size is bounded by MAX_SLICES.
        offsets_df = (
            sliced_df.filter(self.is_hot())
            .groupBy(self.key, _SLICE)
            .agg(slice_sums)
            .withColumn("_sums", offsets)
        )
        joined_df = lookup(
            local_totals_df,
            F.broadcast(offsets_df),
            [self.key, _SLICE],
            match_nulls=True,
        )
        totals = {
            name: F.col(name) + F.coalesce(F.col("_sums")[name], F.lit(0))
            for name in values
        }
        return joined_df.withColumns(totals).drop(_SLICE, "_sums")

    def _nearest(
        self, df: DataFrame, value: Column, name: str, backwards: bool
    ) -> DataFrame:
        sort_direction, boundary_agg = (
            (F.desc, F.min_by) if backwards else (F.asc, F.max_by)
        )

        def get_nearest_non_null(
            col: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(sort_direction, order_cols)
            )
            return F.last(col, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        if not self.hot_keys:
            return df.withColumn(
                name, get_nearest_non_null(value, [self.key], self.order)
            )

        sliced_df = df.withColumn(_SLICE, self.slice_of_key())
        boundary_values_df = (
            sliced_df.filter(self.is_hot() & value.isNotNull())
            .groupBy(self.key, _SLICE)
            .agg(boundary_agg(value, F.struct(*self.order)).alias("_edge"))
        )
        # At most two rows per boundary, so the broadcast size is bounded by MAX_SLICES.
        carryover_df = lookup(
            self._hot_slices(df),
            boundary_values_df,
            [self.key, _SLICE],
            match_nulls=True,
        ).select(
            self.key,
            _SLICE,
            get_nearest_non_null(F.col("_edge"), [self.key], [_SLICE]).alias(
                "_carried"
            ),
        )
        local_values_df = sliced_df.withColumn(
            "_inside", get_nearest_non_null(value, [self.key, _SLICE], self.order)
        )
        joined_df = lookup(
            local_values_df,
            F.broadcast(carryover_df),
            [self.key, _SLICE],
            match_nulls=True,
        )
        return joined_df.withColumn(name, F.coalesce("_inside", "_carried")).drop(
            _SLICE, "_inside", "_carried"
        )

    def is_hot(self) -> Column:
        in_hot_keys = F.col(self.key).isin(
            [key for key in self.hot_keys if key is not None]
        )
        return (
            in_hot_keys | F.col(self.key).isNull()
            if None in self.hot_keys
            else in_hot_keys
        )

    def slice_of_key(self) -> Column:
        """Return the slice number for rows with a hot key, and 0 for all other rows."""
        return (
            F.when(self.is_hot(), self.slice_number()).otherwise(0)
            if self.hot_keys
            else F.lit(0)
        )

    def slice_number(self) -> Column:
        """Count the slice boundaries at or before the row using binary search."""
        sort_key = F.struct(self.key, *self.order)
        strides = [2**power for power in reversed(range(self.n_cuts.bit_length()))]

        def advance(offset: Column, stride: Column) -> Column:
            return F.when(
                F.get(self.cuts, offset + stride - 1) <= sort_key, offset + stride
            ).otherwise(offset)

        return F.aggregate(F.lit(strides), F.lit(0), advance)

    def _hot_slices(self, df: DataFrame) -> DataFrame:
        """Return every (hot key, slice) pair by taking the slices on both sides of each of the key's boundaries."""
        boundaries_df = df.sparkSession.range(1, numPartitions=1).select(
            F.posexplode(self.cuts)
        )
        adjacent_slices = F.explode(F.array(F.col("pos"), F.col("pos") + 1)).alias(
            _SLICE
        )
        return (
            boundaries_df.select(
                F.col("col")[self.key].alias(self.key), adjacent_slices
            )
            .filter(self.is_hot())
            .distinct()
        )


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    valid_from: str,
    tie_break: str,
) -> DataFrame:
    """Join each row to the latest version of its key with `valid_from` at or before `time`.

    Ties are resolved by the highest `tie_break`, an integer column. A null `valid_from` means the
    version has no lower time bound. The inputs are unioned into one timeline, so the cost scales
    with their combined row count rather than with the pairs a range join would produce. Both are
    read more than once; materialize any input that is expensive to compute.
    """
    attribute_cols = [
        name for name in versions.columns if name not in (key, valid_from)
    ]
    combined_df = rows.select(
        key,
        F.col(time).alias("_time"),
        F.lit(True).alias("_is_row"),
        F.xxhash64(*rows.columns).alias("_tie"),
        F.struct(*rows.columns).alias("_row"),
    ).unionByName(
        versions.filter(F.col(key).isNotNull()).select(
            key,
            F.col(valid_from).alias("_time"),
            F.lit(False).alias("_is_row"),
            F.col(tie_break).cast("bigint").alias("_tie"),
            F.struct(*attribute_cols).alias("_version"),
        ),
        allowMissingColumns=True,
    )
    timeline = Timeline.of(combined_df, key, ["_time", "_is_row", "_tie"])
    return (
        timeline.previous(combined_df, F.col("_version"), "_valid")
        .filter("_is_row")
        .select("_row.*", "_valid.*")
    )


def find_time_gaps(
    df: DataFrame, keys: Keys, time: str, max_gap: timedelta
) -> DataFrame:
    """Find gaps longer than `max_gap` between consecutive timestamps of the same key.

    Such a gap cannot fit inside a tumbling window of length `max_gap`, so only the first and last
    timestamp of each window matter. These are aggregated before the shuffle, so `lag` processes one
    row per tumbling window regardless of how many rows the key has.
    """
    keys = as_list(keys)
    tumbling_window = F.window(
        time, f"{max_gap // timedelta(microseconds=1)} microseconds"
    )
    periods_df = (
        df.dropna(subset=[*keys, time])
        .groupBy(*keys, tumbling_window.start.alias("_period"))
        .agg(F.min(time).alias("gap_end"), F.max(time).alias("_last"))
    )
    gaps_df = periods_df.withColumn(
        "gap_start", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_period"))
    )
    gap_duration = F.col("gap_end") - F.col("gap_start")
    gap_seconds = gap_duration.cast("bigint").alias("gap_seconds")
    return gaps_df.filter(gap_duration > max_gap).select(
        *keys, "gap_start", "gap_end", gap_seconds
    )
