"""Explain rule violations by finding the minimal data slices in which they are concentrated."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.operators.joins import lookup
from stepgate.operators.rules import Rule
from stepgate.sources.storage import save, scratch_scope


def find_failing_slices(
    df: DataFrame,
    rules: Sequence[Rule],
    dimensions: Mapping[str, Column],
    min_failure_rate: Fraction = Fraction(1, 2),
    min_share: Fraction = Fraction(1, 1000),
    max_depth: int | None = None,
) -> DataFrame:
    """Return the minimal slices in which a rule has a high failure rate.

    A slice fixes one value, possibly null, for each of up to `max_depth` of the named `dimensions`. It
    qualifies if it has failing rows that make up at least `min_failure_rate` of the slice and `min_share`
    of the rule's violations (the minimum support). It is minimal if no slice on a proper subset of its
    values qualifies. The result has `rule_name`, the comma-separated names of the fixed `dimensions`,
    one column per dimension, `n_rows` and `bad_rows`.

    The table is scanned once and aggregated by all dimensions. An Apriori-style search then adds one
    dimension per level, using grouping sets over those counts. It expands only *open* slices, which meet
    the minimum support but do not qualify, and prunes values that appear in no open slice. Each set of
    dimensions has at most `1 / min_share` open slices per rule, regardless of table size.
    """
    if not rules or not dimensions:
        raise ValueError("There must be at least one rule and one dimension")
    # Wrap values in structs to distinguish a null value from an unfixed dimension (a null struct).
    dim_cols = [f"slot_{index}" for index in range(len(dimensions))]
    dim_exprs = [
        F.struct(value.alias("value")).alias(dim)
        for dim, value in zip(dim_cols, dimensions.values())
    ]
    count_cols = ["n_rows", *(f"bad_{index}" for index in range(len(rules)))]
    count_exprs = (F.count("*"), *(F.count_if(~rule.passes) for rule in rules))
    meets_failure_rate = (
        F.col("bad_rows") * min_failure_rate.denominator
        >= F.col("n_rows") * min_failure_rate.numerator
    )

    with scratch_scope() as scratch:
        aggregated_df = df.groupBy(*dim_exprs).agg(
            *(expr.alias(name) for expr, name in zip(count_exprs, count_cols))
        )
        saved_counts = save(
            aggregated_df, **{name: F.sum(name) for name in count_cols[1:]}
        )
        min_supports = [
            max(1, math.ceil((saved_counts.figures[name] or 0) * min_share))
            for name in count_cols[1:]
        ]
        counts_df, grouping_sets, open_slices_df, level_dfs = (
            saved_counts.rows,
            [(dim,) for dim in dim_cols],
            None,
            [],
        )
        while grouping_sets and len(level_dfs) < (max_depth or len(dim_cols)):
            if len(level_dfs) == 1:
                counts_df = save(
                    _collapse_pruned_values(
                        counts_df, open_slices_df, dim_cols, count_cols
                    )
                ).rows
            slices_df = _find_slices_with_min_support(
                counts_df, grouping_sets, dim_cols, count_cols, min_supports
            )
            if level_dfs:
                slices_df = _prune_by_parent_slices(slices_df, open_slices_df, dim_cols)
            level = scratch.keep(
                save(
                    slices_df,
                    open_sets=F.collect_set(
                        F.when(
                            ~meets_failure_rate,
                            _fixed_dimension_names(dim_cols, dim_cols),
                        )
                    ),
                )
            )
            level_dfs.append(level.rows)
            open_slices_df = level.rows.filter(~meets_failure_rate)
            grouping_sets = _generate_candidate_sets(
                {tuple(names.split(",")) for names in level.figures["open_sets"]},
                dim_cols,
            )

    return (
        reduce(DataFrame.unionByName, level_dfs)
        .filter(meets_failure_rate)
        .select(
            F.lit([rule.name for rule in rules])[F.col("rule")].alias("rule_name"),
            _fixed_dimension_names(dim_cols, list(dimensions)).alias("dimensions"),
            *(
                F.col(dim)["value"].alias(name)
                for dim, name in zip(dim_cols, dimensions)
            ),
            "n_rows",
            "bad_rows",
        )
    )


def _fixed_dimension_names(dim_cols: list[str], names: list[str]) -> Column:
    return F.concat_ws(
        ",", *(F.when(F.isnotnull(dim), name) for dim, name in zip(dim_cols, names))
    )


def _count_fixed_dimensions(dim_cols: list[str]) -> Column:
    return sum(F.isnotnull(dim).cast("int") for dim in dim_cols)


def _generate_candidate_sets(
    open_sets: set[tuple[str, ...]], dim_cols: list[str]
) -> list[tuple[str, ...]]:
    """Return the grouping sets with one more dimension whose parent sets all have an open slice."""
    candidates = (
        (*dims, dim)
        for dims in open_sets
        for dim in dim_cols[dim_cols.index(dims[-1]) + 1 :]
    )
    return sorted(
        dims
        for dims in candidates
        if open_sets.issuperset(combinations(dims, len(dims) - 1))
    )


def _find_slices_with_min_support(
    counts_df: DataFrame,
    grouping_sets: list[tuple[str, ...]],
    dim_cols: list[str],
    count_cols: list[str],
    min_supports: list[int],
) -> DataFrame:
    """Return, per `rule`, the slices of `grouping_sets` whose violation count meets the rule's minimum support."""
    grouped = counts_df.groupingSets([list(dims) for dims in grouping_sets], *dim_cols)
    totals_df = grouped.agg(*(F.sum(name).alias(name) for name in count_cols)).filter(
        _count_fixed_dimensions(dim_cols) == len(grouping_sets[0])
    )
    per_rule_df = totals_df.select(
        *dim_cols,
        "n_rows",
        F.posexplode(F.array(*count_cols[1:])).alias("rule", "bad_rows"),
    )
    return per_rule_df.filter(F.col("bad_rows") >= F.lit(min_supports)[F.col("rule")])


def _prune_by_parent_slices(
    slices_df: DataFrame, open_slices_df: DataFrame, dim_cols: list[str]
) -> DataFrame:
    """Keep the slices whose parents, formed by removing any one fixed dimension, are all open."""

    def build_slice_key(excluded_dim: str | None) -> Column:
        return F.struct(
            "rule",
            *(
                F.when(F.lit(dim != excluded_dim), F.col(dim)).alias(dim)
                for dim in dim_cols
            ),
        )

    parents_df = slices_df.withColumn(
        "parent", F.explode(F.array(*map(build_slice_key, dim_cols)))
    )
    matched_df = lookup(
        parents_df,
        open_slices_df.select(build_slice_key(None).alias("parent")),
        "parent",
        "left_semi",
    )
    return (
        matched_df.groupBy(*slices_df.columns)
        .count()
        .filter(F.col("count") == _count_fixed_dimensions(dim_cols))
        .drop("count")
    )


def _collapse_pruned_values(
    counts_df: DataFrame,
    open_slices_df: DataFrame,
    dim_cols: list[str],
    count_cols: list[str],
) -> DataFrame:
    """Null out dimension values that have no open slice for any rule, then re-aggregate the counts."""
    for dim in dim_cols:
        open_values_df = open_slices_df.select(dim, F.col(dim).alias("kept")).distinct()
        counts_df = (
            lookup(counts_df, open_values_df, dim)
            .withColumn(dim, F.col("kept"))
            .drop("kept")
        )
    return (
        counts_df.filter(_count_fixed_dimensions(dim_cols) > 1)
        .groupBy(*dim_cols)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
