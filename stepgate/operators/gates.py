"""Group-level and cross-table data quality checks that cannot be expressed as row-level conditions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.operators.joins import lookup
from stepgate.operators.ordered import as_of_join
from stepgate.operators.rules import Rule
from stepgate.sources.storage import save


def filter_groups_by_failure_rate(
    df: DataFrame,
    rule: Rule,
    group_by: Column,
    group_alias: str,
    max_failure_rate: Fraction,
) -> tuple[DataFrame, DataFrame]:
    """Keep the groups whose failure rate for `rule` is at most `max_failure_rate`.

    Returns the valid rows of the accepted groups, and a per-group summary keyed by `group_alias`.
    Rates are compared using integer arithmetic, so a group exactly at the threshold is accepted.
    """
    counts_df = df.groupBy(group_by.alias(group_alias)).agg(
        F.count("*").alias("n_rows"), F.count_if(~rule.passes).alias("bad_rows")
    )
    summary_df = save(
        counts_df.withColumns(
            {
                "failure_rate": F.col("bad_rows") / F.col("n_rows"),
                "accepted": F.col("bad_rows") * max_failure_rate.denominator
                <= F.col("n_rows") * max_failure_rate.numerator,
            }
        )
    ).rows
    rejected_groups_df = summary_df.filter("NOT accepted").select(
        F.col(group_alias).alias("_group")
    )
    valid_df = df.filter(rule.condition).withColumn("_group", group_by)
    return (
        lookup(
            valid_df, rejected_groups_df, "_group", "left_anti", match_nulls=True
        ).drop("_group"),
        summary_df,
    )


def remove_orphans(
    df: DataFrame, reference_df: DataFrame, key: str, *metrics: Column
) -> tuple[DataFrame, DataFrame]:
    """Remove rows whose non-null `key` is missing from `reference_df`.

    Returns the remaining rows, and the aggregated `metrics` per orphan key. The reference table is joined
    to one row per key, and the full input is joined only to the orphan keys, which are usually few enough
    for Spark to broadcast regardless of the size of the reference table.
    """
    key_metrics_df = df.filter(F.col(key).isNotNull()).groupBy(key).agg(*metrics)
    orphans_df = save(
        key_metrics_df.join(reference_df.select(key), key, "left_anti")
    ).rows
    return lookup(df, orphans_df.select(key), key, "left_anti"), orphans_df


def find_limit_violations_as_of(
    df: DataFrame,
    limits_df: DataFrame,
    key: str,
    time: str,
    value: str,
    limit: str,
    valid_from: str,
    tie_break: str,
) -> DataFrame:
    """Return the distinct rows whose `value` exceeds the `limit` in effect for their key at their `time`.

    `limits_df` holds versioned rows as expected by `as_of_join`; a null limit allows any value. Only rows
    above their key's all-time minimum limit can fail, so only those are sorted for the as-of join.
    """
    min_limits_df = limits_df.groupBy(key).agg(F.min(limit).alias("_lowest"))
    non_null_df = df.dropna(subset=[key, time, value])
    candidates_df = lookup(non_null_df, min_limits_df, key, "inner").filter(
        F.col(value) > F.col("_lowest")
    )
    candidates_df = save(candidates_df.drop("_lowest").distinct()).rows
    return as_of_join(
        candidates_df, limits_df, key, time, valid_from, tie_break
    ).filter(F.col(value) > F.col(limit))
