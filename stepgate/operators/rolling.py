"""Rolling sums over a trailing time window, at a cost independent of the number of rows in the window."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepgate.functions.columns import column
from stepgate.functions.times import MICROSECOND, to_micros
from stepgate.operators.ordered import Timeline


def add_rolling_sums(
    df: DataFrame,
    key: str,
    time: str,
    row_id: str,
    lookback: timedelta,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key rolling sum for each entry in `values`, over the preceding rows within `lookback`.

    Rows with the same timestamp are excluded from each other's window. Null values count as 0, an empty
    window sums to 0, and rows with a null key or time are dropped. `row_id` is used only to spread rows
    with the same timestamp across slices. `df` is read several times; materialize it if it is expensive
    to compute.

    Spark recomputes a sliding frame for every row. This function subtracts two running totals instead,
    so use integers or decimals to avoid floating-point error. Hot keys are split into slices: each row
    is added to the total at its timestamp and subtracted `lookback` later, in whichever slice that falls.
    """
    if lookback < timedelta(0):
        raise ValueError("The span cannot be negative")
    lookback_micros = lookback // MICROSECOND
    sum_cols = [f"sum_{index}" for index in range(len(values))]
    rows_df = df.filter(column(key).isNotNull() & column(time).isNotNull()).select(
        column(key).alias("key"),
        to_micros(df, time).alias("time"),
        F.xxhash64(column(row_id)).alias("tie"),
        F.struct(*map(column, df.drop(*values).columns)).alias("row"),
        *(
            F.coalesce(value, F.lit(0)).alias(name)
            for name, value in zip(sum_cols, values.values())
        ),
    )

    def get_running_total(name: str, lag_micros: int) -> Column:
        window = (
            Window.partitionBy("key")
            .orderBy("time")
            .rangeBetween(Window.unboundedPreceding, -lag_micros)
        )
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    deltas_df = _expand_to_window_deltas(rows_df, sum_cols, lookback_micros)
    timeline = Timeline.of(deltas_df, "key", ["time", "is_move", "tie"])
    result_df = rows_df.filter(~timeline.is_hot()).select(
        "row",
        *(
            get_running_total(name, 1) - get_running_total(name, lookback_micros + 1)
            for name in sum_cols
        ),
    )
    if timeline.hot_keys:
        hot_totals_df = timeline.running_totals(
            deltas_df.filter(timeline.is_hot()),
            {name: F.col(name) for name in sum_cols},
        )
        result_df = result_df.union(
            hot_totals_df.filter("NOT is_move").select("row", *sum_cols)
        )
    return result_df.toDF("row", *sum_cols).select(
        "row.*", *(F.col(name).alias(alias) for name, alias in zip(sum_cols, values))
    )


def _expand_to_window_deltas(
    df: DataFrame, sum_cols: list[str], lookback_micros: int
) -> DataFrame:
    """Expand each row into three: the original with a zero delta, a window entry delta and a window exit delta."""
    sign = F.col("sign")
    return df.withColumn("sign", F.explode(F.lit([0, 1, -1]))).select(
        "key",
        (F.col("time") + F.when(sign < 0, lookback_micros).otherwise(0)).alias("time"),
        (sign != 0).alias("is_move"),
        "tie",
        F.when(sign == 0, F.col("row")).alias("row"),
        *((sign * F.col(name)).alias(name) for name in sum_cols),
    )
