"""Utilities for accessing storage shared by all executors and materializing intermediate results to it."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stepgate.sources.files import create_local_dataframe

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[list[UniqueFolder] | None] = ContextVar(
    "intermediate results", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to one under its warehouse directory.

    Unlike a node's local temporary directory, both are accessible to all executors.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    ).rstrip("/")


def unique_name() -> str:
    """Return a unique name for a directory or schema. Names sort by creation time."""
    return f"{datetime.now(UTC):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:8]}"


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and path object for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it is missing, so that reading it returns no rows instead of failing."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small file without a Spark job, or return None if it is missing."""
    file_system, source = get_fs_and_path(spark, path)
    if not file_system.exists(source):
        return None
    with closing(file_system.open(source)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file without a Spark job. Not atomic: a crash may leave it truncated."""
    file_system, target = get_fs_and_path(spark, path)
    with closing(file_system.create(target)) as stream:
        stream.write(text.encode())


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically, unless it already exists."""
    file_system, target = get_fs_and_path(spark, path)
    if file_system.exists(target):
        return
    temp_path = target.getParent().suffix(f"/.{unique_name()}")
    write_text(spark, temp_path.toString(), text)
    if not file_system.rename(temp_path, target):
        raise OSError(f"Could not write {path}")


class UniqueFolder:
    """A uniquely named directory. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self.path = f"{parent or shared_folder(spark) + '/stepgate'}/{unique_name()}"

    def subfolder(self, name: str) -> str:
        """Return the path of a subdirectory, creating it if it does not exist."""
        return ensure_folder(self._spark, f"{self.path}/{name}")

    def remove(self, subfolder: str = "") -> None:
        file_system, path = get_fs_and_path(self._spark, f"{self.path}/{subfolder}")
        file_system.delete(path, True)


class MaterializedResult(NamedTuple):
    """An intermediate result on shared storage, with the metrics observed during the write."""

    rows: DataFrame
    figures: dict
    folder: UniqueFolder

    @property
    def n_rows(self) -> int:
        return self.figures["n_rows"]


def save(df: DataFrame, **figures: Column) -> MaterializedResult:
    """Materialize `df` by writing it to shared storage and reading it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark the actual
    size of the result, so later joins broadcast it only if it is small. The aggregate metrics in
    `figures` are computed during the write. An enclosing `scratch_scope` deletes the files on exit.
    """
    spark = df.sparkSession
    folder = UniqueFolder(spark)
    if (scope := _current_scope.get()) is not None:
        scope.append(folder)
    observation = Observation()
    aggregates = [
        metric.alias(name)
        for name, metric in {"n_rows": F.count("*"), **figures}.items()
    ]
    df.observe(observation, *aggregates).write.parquet(folder.path)
    return MaterializedResult(
        spark.read.schema(df.schema).parquet(folder.path), observation.get, folder
    )


def read_materialized_results(results: Sequence[MaterializedResult]) -> DataFrame:
    """Read materialized results that share a schema as one DataFrame, in a single scan."""
    first_df = results[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(result.folder.path for result in results)
    )


@contextmanager
def saved_briefly(df: DataFrame, **figures: Column) -> Iterator[MaterializedResult]:
    """Materialize `df` with `save`, and delete its files when the context exits."""
    result = save(df, **figures)
    try:
        yield result
    finally:
        result.folder.remove()


class ScratchSpace:
    """Tracks the intermediate results owned by a `scratch_scope`."""

    def __init__(self, enclosing_scope: list[UniqueFolder] | None):
        self._enclosing = enclosing_scope
        self.folders: list[UniqueFolder] = []

    def keep(self, result: MaterializedResult) -> MaterializedResult:
        """Exclude a result from this scope's cleanup, transferring ownership to the enclosing scope, if any."""
        self.folders.remove(result.folder)
        if self._enclosing is not None:
            self._enclosing.append(result.folder)
        return result


@contextmanager
def scratch_scope() -> Iterator[ScratchSpace]:
    """Track the intermediate results materialized in this context and delete them on exit.

    Operators return DataFrames that read from their last intermediate result. Call them and write
    their output inside the context to avoid leaving temporary files on shared storage.
    """
    scratch = ScratchSpace(_current_scope.get())
    token = _current_scope.set(scratch.folders)
    try:
        yield scratch
    finally:
        _current_scope.reset(token)
        for folder in scratch.folders:
            folder.remove()


class SpillableRowBuffer:
    """Buffers rows on the driver, spilling to shared storage every `chunk_rows` rows."""

    def __init__(self, spark: SparkSession, columns: str, chunk_rows: int = 10_000):
        self._spark = spark
        self._columns = columns
        self._chunk_rows = chunk_rows
        self._rows: list[tuple] = []
        self._folder = UniqueFolder(spark)
        self._has_chunks = False
        if (scope := _current_scope.get()) is not None:
            scope.append(self._folder)

    def append(self, row: tuple) -> None:
        self._rows.append(row)
        if len(self._rows) >= self._chunk_rows:
            create_local_dataframe(self._spark, self._rows, self._columns).coalesce(
                1
            ).write.parquet(self._folder.path, "append")
            self._rows, self._has_chunks = [], True

    def frame(self) -> DataFrame:
        buffered_df = create_local_dataframe(self._spark, self._rows, self._columns)
        if not self._has_chunks:
            return buffered_df
        return buffered_df.union(
            self._spark.read.schema(self._columns).parquet(self._folder.path)
        )
