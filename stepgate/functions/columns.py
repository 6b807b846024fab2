"""Helpers for referencing columns and building expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

Keys = str | Sequence[str]


def quote(name: str) -> str:
    """Quote a single identifier for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column whose name may contain dots or spaces."""
    return F.col(quote(name))


def as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `body`.

    Spark otherwise inlines the expression at each use and re-evaluates it for each element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lookup_array(key: Column, values_by_key: Mapping[str, Iterable[str]]) -> Column:
    """Look up `key` in `values_by_key` and return its values as an array, or null if the key is missing."""
    entries = [
        F.lit(item)
        for name, values in values_by_key.items()
        for item in (name, list(values))
    ]
    return F.try_element_at(
        F.create_map(*entries).cast("map<string, array<string>>"), key
    )


def iter_leaf_fields(
    schema: StructType, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and data type of every leaf field, recursing into structs."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from iter_leaf_fields(field.dataType, (*path, field.name))
        else:
            yield (*path, field.name), field.dataType
