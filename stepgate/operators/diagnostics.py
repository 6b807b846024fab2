"""Rule diagnostics: failure rates, failure combinations and example rows. None of them writes data or fails a run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepgate.operators.rules import Rule


def estimate_failure_rates(
    df: DataFrame, rules: Sequence[Rule], fraction: float = 1.0, seed: int = 0
) -> DataFrame:
    """Estimate each rule's `failure_rate` by sampling rows with probability `fraction`.

    All rules share one sample and one scan, and their conditions are evaluated only on the sample.
    """
    totals_df = df.withColumn("_drawn", F.rand(seed) < fraction).agg(
        F.count("*").alias("n_rows"),
        F.count_if("_drawn").alias("sample_rows"),
        _typed_array(
            [F.count_if(F.col("_drawn") & ~rule.passes) for rule in rules], "bigint"
        ).alias("failed"),
    )
    return totals_df.select(
        F.posexplode("failed").alias("rule_index", "failed"), "n_rows", "sample_rows"
    ).select(
        "rule_index",
        _rule_names_array(rules)[F.col("rule_index")].alias("rule_name"),
        "n_rows",
        "sample_rows",
        F.try_divide("failed", "sample_rows").alias("failure_rate"),
    )


def count_failure_combinations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows per combination of failed rules.

    Rows that fail exactly one rule would pass if that rule alone were removed.
    """
    result_cols = [f"_passes_{index}" for index in range(len(rules))]
    counts_df = df.groupBy(
        *(rule.passes.alias(name) for rule, name in zip(rules, result_cols))
    ).count()
    failed_rules = F.filter(
        _rule_names_array(rules),
        lambda _, index: ~_typed_array(result_cols, "boolean")[index],
    )
    return counts_df.select(
        F.array_join(failed_rules, ",").alias("broken"),
        F.size(failed_rules).alias("n_broken"),
        F.col("count").alias("n_rows"),
    )


def get_failure_examples(
    df: DataFrame,
    rules: Sequence[Rule],
    columns: Sequence[str],
    order_by: Sequence[str],
    limit: int = 5,
) -> DataFrame:
    """Return the latest `limit` failing rows for each rule, along with its total failing row count.

    Rows are deduplicated on `columns` and `order_by`. Each task keeps only its own latest rows per
    rule before the shuffle, so a rule that fails on every row does not become a bottleneck.
    """
    selected_cols = list(dict.fromkeys([*columns, *order_by]))
    failed_indices = F.array_compact(
        _typed_array(
            [F.when(~rule.passes, index) for index, rule in enumerate(rules)], "int"
        )
    )
    fails_any_rule = reduce(or_, (~rule.passes for rule in rules), F.lit(False))
    failures_df = (
        df.filter(fails_any_rule)
        .select(*selected_cols, failed_indices.alias("_broken"))
        .distinct()
        .select(*selected_cols, F.explode("_broken").alias("rule_index"))
    )
    window = Window.partitionBy("rule_index").orderBy(*map(F.desc, order_by))
    latest_df = failures_df.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= limit
    )
    totals_df = failures_df.groupBy("rule_index").agg(F.count("*").alias("n_offending"))
    return latest_df.join(totals_df, "rule_index").select(
        _rule_names_array(rules)[F.col("rule_index")].alias("rule_name"),
        "position",
        "n_offending",
        *columns,
    )


def _typed_array(elements: Sequence[Column | str], element_type: str) -> Column:
    return F.array(*elements).cast(f"array<{element_type}>")


def _rule_names_array(rules: Sequence[Rule]) -> Column:
    return _typed_array([F.lit(rule.name) for rule in rules], "string")
