"""Time interval operators: overlap joins and gap-based sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepgate.functions.columns import Keys, as_list, column, quote
from stepgate.functions.times import MICROSECOND, to_micros, floor_to_period
from stepgate.operators.joins import lookup
from stepgate.session import side_by_side
from stepgate.sources.storage import MaterializedResult, save

Period = tuple[str, str]

_UNBOUNDED_TIME = 2**60
# Each bin level is this many bits wider than the previous one, so a period spans at most 2 ** 3 + 1 bins.
_BITS_PER_BIN_LEVEL = 3
# Up to this many periods per key, comparing all pairs is cheaper than shuffling a copy of each period per bin.
_FEW_PERIODS = 1_024


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Keys,
    left_period: Period,
    right_period: Period,
) -> DataFrame:
    """Join rows with equal `keys` and overlapping periods, adding `overlap_start` and `overlap_end`.

    A period is a pair of start and end column names. The end is exclusive, so adjacent periods do not
    overlap. A null start or end is unbounded. Empty periods and null keys never match. Apart from the
    join keys, the two sides should not share column names.

    Keys with few periods are joined on the key alone, while hot keys use a binned range join.
    Two periods overlap exactly when the later start falls within the other period, so probing each
    start's time bin finds every pair once. A period is assigned to bins no longer than itself, which
    keeps the candidate count proportional to the result size whether periods are short or unbounded.
    """
    keys = as_list(keys)
    sides = [(left, left_period, "left"), (right, right_period, "right")]
    left_staged, right_staged = side_by_side(
        left.sparkSession, lambda side: _materialize_with_bin_sizes(*side, keys), sides
    )
    hot_keys_df = _find_hot_keys(left_staged, right_staged)
    left_unskewed_df, right_unskewed_df = (
        lookup(side.rows, hot_keys_df, "key", "left_anti")
        for side in (left_staged, right_staged)
    )
    left_staged, right_staged = (
        side._replace(rows=lookup(side.rows, hot_keys_df, "key", "left_semi"))
        for side in (left_staged, right_staged)
    )
    pairs_df = (
        _join_overlaps_by_key(left_unskewed_df, right_unskewed_df)
        .unionByName(
            _join_starts_within_periods(
                left_staged, right_staged, "start >= other_start"
            )
        )
        .unionByName(
            _join_starts_within_periods(
                right_staged, left_staged, "start > other_start"
            )
        )
    )
    starts, ends = (
        [F.col(side)[period[index]] for _, period, side in sides] for index in (0, 1)
    )
    overlap_bounds = F.greatest(*starts).alias("overlap_start"), F.least(*ends).alias(
        "overlap_end"
    )
    return pairs_df.select("key.*", "left.*", "right.*", *overlap_bounds)


def sessionize_events(
    events: DataFrame, keys: Keys, time: str, gap: timedelta
) -> DataFrame:
    """Group each key's events into sessions (episodes) with `first_at`, `last_at` and `n_events`.

    Consecutive events at most `gap` apart belong to the same session. Events with a null key or
    time are dropped.
    """
    keys = as_list(keys)
    session_cols = (
        column(time).alias("first_at"),
        column(time).alias("last_at"),
        F.lit(1).alias("n_events"),
    )
    sessions_df = events.dropna(subset=[quote(name) for name in (*keys, time)]).select(
        *map(column, keys), *session_cols
    )
    return merge_episodes(sessions_df, keys, gap)


def merge_episodes(sessions_df: DataFrame, keys: Keys, gap: timedelta) -> DataFrame:
    """Merge each key's sessions (episodes) that overlap or are at most `gap` apart.

    Sessions starting in the same time bin of length `gap` always merge. They are pre-aggregated before
    the shuffle, so the window processes one row per bin regardless of how many events a key has.
    """
    if gap <= timedelta(0):
        raise ValueError("The gap must be positive")
    keys = [column(key) for key in as_list(keys)]
    aggregates = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_events").alias("n_events"),
    )
    start_micros = to_micros(sessions_df, "first_at")
    end_micros = to_micros(sessions_df, "last_at")
    binned_df = sessions_df.groupBy(
        *keys, floor_to_period(start_micros, gap).alias("_period")
    ).agg(*aggregates)
    window = Window.partitionBy(*keys).orderBy("_period")
    max_previous_end = F.max(end_micros).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = binned_df.withColumn(
        "_opens", start_micros - max_previous_end > gap // MICROSECOND
    )
    numbered_df = flagged_df.withColumn("_episode", F.count_if("_opens").over(window))
    return numbered_df.groupBy(*keys, "_episode").agg(*aggregates).drop("_episode")


def _materialize_with_bin_sizes(
    df: DataFrame, period: Period, name: str, keys: list[str]
) -> MaterializedResult:
    """Materialize one side of the join with period bounds in microseconds, and collect the bin sizes it needs."""
    periods_df = df.dropna(subset=[quote(key) for key in keys]).select(
        F.struct(*map(column, keys)).alias("key"),
        F.struct(
            *(column(col_name) for col_name in df.columns if col_name not in keys)
        ).alias(name),
        F.coalesce(to_micros(df, period[0]), F.lit(-_UNBOUNDED_TIME)).alias("start"),
        F.coalesce(to_micros(df, period[1]), F.lit(_UNBOUNDED_TIME)).alias("end"),
    )
    bin_bits = F.expr(
        f"int((length(bin(end - start)) - 1) div {_BITS_PER_BIN_LEVEL} * {_BITS_PER_BIN_LEVEL})"
    )
    return save(
        periods_df.filter("start < end").withColumn("bits", bin_bits),
        sizes=F.collect_set("bits"),
    )


def _find_hot_keys(left: MaterializedResult, right: MaterializedResult) -> DataFrame:
    """Return the keys with many periods. The result is materialized so that Spark broadcasts it only if it is small."""
    counts_df = (
        left.rows.select("key").union(right.rows.select("key")).groupBy("key").count()
    )
    return save(counts_df.filter(F.col("count") > _FEW_PERIODS).select("key")).rows


def _join_overlaps_by_key(left: DataFrame, right: DataFrame) -> DataFrame:
    renamed_df = right.withColumnsRenamed({"start": "other_start", "end": "other_end"})
    return (
        left.join(renamed_df, "key")
        .filter("start < other_end AND other_start < end")
        .select("key", "left", "right")
    )


def _join_starts_within_periods(
    starts: MaterializedResult, periods: MaterializedResult, start_condition: str
) -> DataFrame:
    def get_bin_index(time: Column) -> Column:
        return F.call_function("shiftright", time, F.col("bits"))

    bin_sizes = F.array(*map(F.lit, periods.figures["sizes"])).cast("array<int>")
    probes_df = (
        starts.rows.drop("end")
        .withColumn("bits", F.explode(bin_sizes))
        .withColumn("bin", get_bin_index(F.col("start")))
    )
    binned_df = periods.rows.withColumn(
        "bin",
        F.explode(
            F.sequence(get_bin_index(F.col("start")), get_bin_index(F.col("end") - 1))
        ),
    )
    binned_df = binned_df.withColumnsRenamed(
        {"start": "other_start", "end": "other_end"}
    )
    matched_df = lookup(probes_df, binned_df, ["key", "bits", "bin"], "inner").filter(
        f"{start_condition} AND start < other_end"
    )
    return matched_df.select("key", "left", "right")
