"""Baselines fitted on historical data. They use quantiles, so they are robust to spikes and empty loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.functions.columns import Keys, as_list
from stepgate.operators.joins import lookup

_PERCENTILE_ACCURACY = 1_000
# Scales the distance from the median to the 10% and 90% quantiles to get the range bounds.
_SPREAD_MULTIPLIER = 2.5
# Each bound is clamped to these (min, max) multiples of the median, regardless of the quantiles.
_LOW_LIMITS = (0.2, 0.6)
_HIGH_LIMITS = (1.5, 2.5)
_MIN_ROWS_PER_WEEKDAY = 3


def fit_expected_ranges(
    history_df: DataFrame, keys: Keys, value: str, min_rows: int
) -> DataFrame:
    """Fit `low` and `high` bounds of a non-negative value for each key with at least `min_rows` rows.

    The range follows the skew of the key's distribution. Bounds are clamped relative to the median,
    because a small sample can understate the spread and a few outliers can overstate it. The same
    model is used for every sample size.
    """
    keys = as_list(keys)
    quantiles = F.percentile_approx(value, [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY)
    stats_df = history_df.groupBy(*keys).agg(
        F.count(value).alias("n_train"), quantiles.alias("quantiles")
    )
    lower, median, upper = (
        F.col("quantiles")[index].cast("double") for index in range(3)
    )

    def compute_bound(quantile: Column, limits: tuple[float, float]) -> Column:
        return F.greatest(
            F.least(
                median + _SPREAD_MULTIPLIER * (quantile - median), limits[1] * median
            ),
            limits[0] * median,
        )

    bounds = compute_bound(lower, _LOW_LIMITS).alias("low"), compute_bound(
        upper, _HIGH_LIMITS
    ).alias("high")
    return stats_df.filter(F.col("n_train") >= min_rows).select(
        *keys, "n_train", *bounds
    )


def fit_weekday_baselines(
    history_df: DataFrame, keys: Keys, time: str, value: str, min_rows: int
) -> DataFrame:
    """Fit a baseline `value` per key and day of the week, as a `levels` array starting on Monday.

    Each day uses its own median if it has enough rows, falling back to the working-day or weekend median,
    then to the overall median. A daily job thus gets weekly seasonality and a weekly job a single baseline.
    """
    keys = as_list(keys)
    day = F.weekday(F.col(time).cast("date"))
    periods = F.array(
        day.cast("string"),
        F.when(day < 5, "working days").otherwise("weekend"),
        F.lit("all"),
    )
    medians_df = (
        history_df.select(*keys, value, F.explode(periods).alias("period"))
        .groupBy(*keys, "period")
        .agg(
            F.count(value).alias("n"),
            F.percentile_approx(value, 0.5, _PERCENTILE_ACCURACY)
            .cast("double")
            .alias("median"),
        )
    )

    def build_median_sql(period: str, min_count: int = 1) -> str:
        return f"max(median) FILTER (WHERE period = '{period}' AND n >= {min_count})"

    level_exprs = [
        f"coalesce({build_median_sql(str(day), _MIN_ROWS_PER_WEEKDAY)}, "
        f"{build_median_sql('working days' if day < 5 else 'weekend')}, {build_median_sql('all')})"
        for day in range(7)
    ]
    baselines_df = medians_df.groupBy(*keys).agg(
        F.max("n").alias("n_train"),
        F.expr(f"array({', '.join(level_exprs)}) AS levels"),
    )
    return baselines_df.filter(F.col("n_train") >= min_rows)


def compare_with_baselines(
    df: DataFrame,
    baselines_df: DataFrame,
    keys: Keys,
    time: str,
    value: str,
    factor: float = 2.0,
) -> DataFrame:
    """Add the `expected` baseline and flag `value` as `unusual` if it deviates by more than `factor` in either direction.

    Rows whose key has no baseline are dropped.
    """
    expected = F.col("levels")[F.weekday(F.col(time).cast("date"))]
    return lookup(df, baselines_df, keys, "inner").select(
        *df.columns,
        expected.alias("expected"),
        ((F.col(value) < expected / factor) | (F.col(value) > expected * factor)).alias(
            "unusual"
        ),
    )
