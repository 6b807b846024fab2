"""Key uniqueness checks, duplicate classification and deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepgate.functions.columns import Keys, as_list, column
from stepgate.functions.transformations import (
    COUNT_COLUMN,
    count_rows_by_key,
    union_all_by_name,
)
from stepgate.operators.joins import lookup
from stepgate.operators.rules import fail

ONE_ROW_PER_KEY = fail("one row per key", f"{COUNT_COLUMN} <= 1")


def check_key_uniqueness(tables: Mapping[str, tuple[DataFrame, Keys]]) -> DataFrame:
    """Report whether each named table's key is unique. A table with duplicates does not stop the other checks."""
    report_dfs = [
        count_rows_by_key(df, keys).agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum(COUNT_COLUMN), F.lit(0)).alias("n_rows"),
            F.count("*").alias("n_keys"),
            F.count_if(~ONE_ROW_PER_KEY.passes).alias("repeated_keys"),
            F.coalesce(F.max(COUNT_COLUMN), F.lit(0)).alias("max_count"),
        )
        for name, (df, keys) in tables.items()
    ]
    return union_all_by_name(*report_dfs).withColumn(
        "passed", F.col("repeated_keys") == 0
    )


def classify_duplicates(
    df: DataFrame, keys: Keys, row_id: str, value: str
) -> DataFrame:
    """Classify each duplicate key by cause.

    The cause is 'redelivery' if its rows have the same `row_id`, 'resend' if they have different ids but the
    same `value`, and 'conflict' otherwise. Distinct counts are computed only for duplicate keys.
    """
    keys = as_list(keys)
    duplicate_keys_df = (
        count_rows_by_key(df, keys).filter(~ONE_ROW_PER_KEY.passes).drop(COUNT_COLUMN)
    )
    duplicates_df = lookup(
        df.select(*keys, row_id, value),
        duplicate_keys_df,
        keys,
        "left_semi",
        match_nulls=True,
    )
    # Wrap the columns in a struct so that null counts as a distinct value.
    counts_df = duplicates_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.struct(row_id)).alias("n_ids"),
        F.count_distinct(F.struct(value)).alias("n_values"),
    )
    cause = (
        F.when(F.col("n_ids") == 1, "redelivery")
        .when(F.col("n_values") == 1, "resend")
        .otherwise("conflict")
    )
    return counts_df.withColumn("cause", cause)


def latest_per_key(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[str | Column],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values; nulls sort lowest.

    Each task reduces its rows to one per key before the shuffle. If `count_as` is set, a column with
    that name holds the key's row count before deduplication.
    """
    keys = as_list(keys)
    if count_as is None:
        window = Window.partitionBy(*map(column, keys)).orderBy(*map(F.desc, order_by))
        return (
            df.withColumn("_rank", F.row_number().over(window))
            .filter("_rank = 1")
            .drop("_rank")
        )
    values = F.struct(*(column(name) for name in df.columns if name not in keys))
    latest_df = df.groupBy(*map(column, keys)).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest"),
        F.count("*").alias(count_as),
    )
    return latest_df.select(*map(column, keys), "_latest.*", count_as).select(
        *map(column, df.columns), count_as
    )
