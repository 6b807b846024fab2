"""Conform a DataFrame to the declared schema of its target."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    CharType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from stepgate.functions.columns import quote
from stepgate.operators.rules import Rule, fail


class SchemaMismatch(ValueError):
    """Raised when a result does not match the declared schema of its target."""


def conform_to_schema(df: DataFrame, schema_ddl: str) -> tuple[DataFrame, list[Rule]]:
    """Apply the column order, types and comments of a DDL column list to `df`.

    Columns and struct fields are matched by name, case-insensitively. Unlike plain `DataFrame.to`, which
    drops extra fields and fills missing ones with nulls, this rejects both. NOT NULL and length
    constraints depend on the data, so they are returned as fail rules to evaluate with the other rules.
    """
    target_schema = StructType.fromDDL(schema_ddl)
    if not isinstance(target_schema, StructType):
        raise SchemaMismatch(f"{schema_ddl!r} is not a column list")
    expected_paths = set(_field_paths(target_schema))
    actual_paths = set(_field_paths(df.schema))
    if expected_paths != actual_paths:
        raise SchemaMismatch(
            f"The result does not match its declared schema: it lacks {sorted(expected_paths - actual_paths)} "
            f"and has the undeclared {sorted(actual_paths - expected_paths)}"
        )
    try:
        return df.to(_strip_constraints(target_schema)), list(
            _derive_constraint_rules(target_schema)
        )
    except AnalysisException as error:
        raise SchemaMismatch(
            f"The result cannot take its declared types: {error.getMessage()}"
        ) from error


def _field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    match data_type:
        case StructType():
            for field in data_type:
                yield prefix + field.name.lower()
                yield from _field_paths(
                    field.dataType, f"{prefix}{field.name.lower()}."
                )
        case ArrayType():
            yield from _field_paths(data_type.elementType, prefix)
        case MapType():
            yield from _field_paths(data_type.keyType, f"{prefix}key.")
            yield from _field_paths(data_type.valueType, f"{prefix}value.")


def _strip_constraints(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(
                        f.name, _strip_constraints(f.dataType), True, f.metadata
                    )
                    for f in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_strip_constraints(data_type.elementType))
        case MapType():
            return MapType(
                _strip_constraints(data_type.keyType),
                _strip_constraints(data_type.valueType),
            )
        case CharType() | VarcharType():
            return StringType()
    return data_type


def _derive_constraint_rules(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[Rule]:
    for field in schema:
        path = (*parent_path, field.name)
        label = ".".join(path)
        quoted_path = ".".join(map(quote, path))
        if not field.nullable:
            null_parent_guard = (
                f"{'.'.join(map(quote, parent_path))} IS NULL OR "
                if parent_path
                else ""
            )
            yield fail(
                f"{label} is not null", f"{null_parent_guard}{quoted_path} IS NOT NULL"
            )
        if isinstance(field.dataType, CharType | VarcharType):
            max_length = field.dataType.length
            yield fail(
                f"{label} has at most {max_length} characters",
                f"{quoted_path} IS NULL OR length({quoted_path}) <= {max_length}",
            )
        if isinstance(field.dataType, StructType):
            yield from _derive_constraint_rules(field.dataType, path)
