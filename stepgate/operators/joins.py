"""Skew-tolerant lookup join, used wherever a single key may account for a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stepgate.functions.columns import Keys, as_list, column, quote


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to `table` using the join keys in `on`.

    No broadcast hint is used: Spark broadcasts `table` only if its size is below the session's
    threshold. Otherwise, adaptive query execution splits skewed partitions, but only if both sides
    come directly from a shuffle. A `table` just aggregated by the join key would reuse its partitioning,
    leaving the hot key in a single task. Null-safe equality partitions by different expressions than
    the aggregation, so both sides always qualify.
    """
    key_aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(as_list(on))}
    if not match_nulls:
        table = table.filter(
            " AND ".join(f"{quote(key)} IS NOT NULL" for key in key_aliases)
        )
    join_conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
