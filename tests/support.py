"""Shared test helpers for building inputs, inspecting query plans and comparing results with DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from stepgate.sources.files import create_local_dataframe


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def frame(spark: SparkSession, columns: str, rows) -> DataFrame:
    return create_local_dataframe(spark, rows, columns)


def to_multiset(rows) -> Counter:
    """Return rows as a multiset of plain tuples in which NaN equals NaN."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def run_duckdb_query(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, sql: str, input_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result, ignoring row order."""
    expected = run_duckdb_query(sql, input_dir)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    missing = expected - actual
    extra = actual - expected
    assert (
        not missing
    ), f"{missing.total()} rows are missing, such as {list(missing)[:3]}"
    assert not extra, f"{extra.total()} rows are extra, such as {list(extra)[:3]}"


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable], input_dir: str
) -> dict[str, Future]:
    """Run jobs concurrently in separate sessions and return a future with each job's result or exception."""

    def run_job(job: Callable) -> pa.Table:
        return job(spark.newSession(), input_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, job) for name, job in jobs.items()}


def delete_last_commit(lake, table_name: str) -> None:
    """Delete a streaming table's latest checkpoint commit to simulate a crash just before the batch commits."""
    commits_dir = (
        Path(urlparse(lake.progress_folder(table_name)).path) / "checkpoint" / "commits"
    )
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return its scan's output row count. The query must read one table and have no shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that is incremented each time a row is computed."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter
