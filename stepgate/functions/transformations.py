"""Built-in transformations and their underlying DataFrame helpers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.functions.columns import Keys, as_list

Sources = Mapping[str, DataFrame]

# Names that existing config rows rely on: transformation IDs, aliases and output columns.
PASS_THROUGH = "donothing_transformation"
TAGGED_UNION = "dummy_transformation"
KEY_COUNTS = "with_primary_key_counts"
DEFAULT_ALIAS = "df"
LEFT_ALIAS = "df1"
RIGHT_ALIAS = "df2"
LEFT_TAG = "foo_column"
RIGHT_TAG = "bar_column"
COUNT_COLUMN = "count"
KEY_ARGUMENT = "primary_key_column"


def with_constants(df: DataFrame, constants: Mapping[str, Any]) -> DataFrame:
    """Add one constant column per entry, replacing any column of the same name."""
    return df.withColumns(
        {name: _constant(name, value) for name, value in constants.items()}
    )


def _constant(name: str, value: Any) -> Column:
    if isinstance(value, dict):
        raise TypeError(
            f"The constant {name!r} must be a scalar or a list, not an object"
        )
    # Untyped nulls and empty lists need an explicit cast before they can be written to a table.
    if value is None:
        return F.lit(None).cast("string")
    if isinstance(value, list) and all(element is None for element in value):
        return F.lit(value).cast("array<string>")
    return F.lit(value)


def union_all_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns and struct fields are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def normalize_key_columns(keys: Keys) -> list[str]:
    """Validate a key column name or list of names, and return the names deduplicated case-insensitively."""
    if (
        not isinstance(keys, str | list | tuple)
        or not keys
        or not all(isinstance(key, str) for key in keys)
    ):
        raise ValueError(
            f"the key must be a column name or a list of them, not {keys!r}"
        )
    distinct_keys = {key.lower(): key for key in as_list(keys)}
    if COUNT_COLUMN in distinct_keys:
        raise ValueError(
            f"a key column cannot be named {COUNT_COLUMN!r}, like the column of the counts"
        )
    return list(distinct_keys.values())


def count_rows_by_key(df: DataFrame, keys: Keys) -> DataFrame:
    """Count rows per key, including null keys.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    return df.groupBy(*normalize_key_columns(keys)).count()


def pass_through(sources: Sources) -> DataFrame:
    """Return the single input unchanged, for steps that only validate or write it."""
    return sources[DEFAULT_ALIAS]


def tagged_union(sources: Sources, foo: Any, bar: Any) -> DataFrame:
    """Union two inputs, tagging rows from the first with `foo` and rows from the second with `bar`."""
    tags = {LEFT_ALIAS: {LEFT_TAG: foo}, RIGHT_ALIAS: {RIGHT_TAG: bar}}
    return union_all_by_name(
        *(with_constants(sources[alias], tag) for alias, tag in tags.items())
    )


def count_keys(sources: Sources, primary_key_column: Keys) -> DataFrame:
    """Count input rows per key. Combine with the fail rule `count <= 1` to enforce uniqueness."""
    return count_rows_by_key(sources[DEFAULT_ALIAS], primary_key_column)


def stamp_constants(sources: Sources, /, **constants: Any) -> DataFrame:
    """Add one constant column per keyword argument. Must be registered before use in config rows."""
    return with_constants(sources[DEFAULT_ALIAS], constants)


def select_columns(sources: Sources, columns: list[str]) -> DataFrame:
    """Select the given columns. Must be registered before use in config rows."""
    return sources[DEFAULT_ALIAS].select(*columns)


BUILT_INS = {
    PASS_THROUGH: pass_through,
    TAGGED_UNION: tagged_union,
    KEY_COUNTS: count_keys,
}

REQUIRED_ALIASES = {
    PASS_THROUGH: (DEFAULT_ALIAS,),
    TAGGED_UNION: (LEFT_ALIAS, RIGHT_ALIAS),
    KEY_COUNTS: (DEFAULT_ALIAS,),
}
