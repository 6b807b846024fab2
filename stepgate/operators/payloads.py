"""Parse raw JSON payloads into typed columns using a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepgate.functions import json_values
from stepgate.functions.columns import quote
from stepgate.sources.warehouse import TableSplit

_PARSERS_BY_TYPE = {
    "bigint": json_values.as_integer,
    "double": json_values.as_number,
    "boolean": json_values.as_boolean,
    "string": json_values.as_string,
    "timestamp_ntz": json_values.as_timestamp,
}


def parse_payloads(df: DataFrame, payload_col: str, schema_ddl: str) -> DataFrame:
    """Add one column per field in `schema_ddl`, plus a `verdict` column with the validation status.

    Types are not coerced: a field that is missing or has a different JSON type becomes null without
    affecting the others. The verdict is 'malformed' unless the payload is a strictly valid JSON object,
    'incomplete' if a NOT NULL field is null, and 'ok' otherwise.
    """
    schema = StructType.fromDDL(schema_ddl)
    unsupported = [
        field.name
        for field in schema
        if field.dataType.simpleString() not in _PARSERS_BY_TYPE
    ]
    if unsupported:
        raise ValueError(
            f"The members {unsupported} must have one of the types {list(_PARSERS_BY_TYPE)}"
        )
    raw_fields = F.col("_members")
    parsed_df = df.withColumn(
        "_members", json_values.extract_members(F.col(payload_col), schema.names)
    ).withColumns(
        {
            field.name: _PARSERS_BY_TYPE[field.dataType.simpleString()](
                raw_fields[field.name]
            )
            for field in schema
        }
    )
    is_incomplete = F.expr(
        " OR ".join(f"{quote(f.name)} IS NULL" for f in schema if not f.nullable)
        or "false"
    )
    verdict = (
        F.when(raw_fields.isNull(), "malformed")
        .when(is_incomplete, "incomplete")
        .otherwise("ok")
    )
    return parsed_df.withColumn("verdict", verdict).drop("_members")


def split_payloads(
    df: DataFrame,
    payload_col: str,
    schema_ddl: str,
    valid_table: str,
    quarantine_table: str,
) -> TableSplit:
    """Route valid rows to `valid_table`, and invalid rows with their payload and verdict to `quarantine_table`."""
    is_invalid = F.col("verdict") != "ok"
    parsed_df = parse_payloads(df, payload_col, schema_ddl).withColumn(
        payload_col, F.when(is_invalid, F.col(payload_col))
    )
    typed_cols = [
        name for name in parsed_df.columns if name not in (payload_col, "verdict")
    ]
    return TableSplit(
        parsed_df,
        is_invalid,
        valid_table,
        typed_cols,
        quarantine_table,
        parsed_df.columns,
    )
