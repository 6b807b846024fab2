"""Helpers for reading Parquet tables and landing directories, and for creating small DataFrames from local rows."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# By default, Spark's file source skips new files whose timestamp is over a week older than the latest file's.
FILES_OF_ANY_AGE = {"maxFileAge": "100000d"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_folder(
    spark: SparkSession, folder: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream Parquet files from a landing directory, regardless of file age.

    `options` are passed to Spark's file source; use `maxBytesPerTrigger` to limit the micro-batch size.
    """
    return (
        spark.readStream.schema(schema)
        .options(**FILES_OF_ANY_AGE | options)
        .parquet(folder)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """Read the same table as `read_table`, but as a stream."""
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    pattern = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    return stream_folder(
        spark, pattern, read_table(spark, data_dir, name).schema, **options
    )


def build_glob_pattern(paths: Sequence[str]) -> str:
    """Return a single glob pattern that matches exactly the given directories."""
    escaped = [re.sub(r"([\\{}\[\]*?,])", r"\\\1", path) for path in paths]
    parent = commonprefix(escaped).rpartition("/")[0]
    return f"{parent}/{{{','.join(path[len(parent) + 1 :] for path in escaped)}}}"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from a small number of in-memory rows, such as one per step or rule.

    Converting through Arrow produces a local relation, which can be read without Python workers.
    """
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
