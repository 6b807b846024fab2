"""Helpers for keying documents, materializing narrow results on shared storage and joining them back."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.session import session_settings
from stepgate.sources.storage import MaterializedResult, get_fs_and_path, save

KEY = "doc_key"

_ROW_GROUP_BYTES = 128 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_key() -> Column:
    """Return the document's join key: a struct of its id and a hash of its text.

    The struct is never null and its null fields compare equal, so a plain equi-join works for rows with
    a null id. The hash distinguishes different texts with the same id. Only duplicate rows share a key.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text()).alias("text_hash")
    )


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition a table backed by a single small file across all cores. The rows are unchanged.

    Parquet splits only at row group boundaries, so a single task would otherwise process the whole file.
    Any other table is returned as is, without a shuffle.
    """
    spark = docs.sparkSession
    files = docs.inputFiles()
    if len(files) != 1:
        return docs
    file_system, path = get_fs_and_path(spark, unquote(files[0]))
    if file_system.getFileStatus(path).getLen() > _ROW_GROUP_BYTES:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for repartitioning rows that are small but costly to process."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, with underscores appended as needed to avoid colliding with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, computing it once per row."""
    temp_col = unique_column_name(docs, "fields")
    packed = docs.withColumn(temp_col, struct)
    return packed.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in packed.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def attach(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` onto `docs` by `doc_key`, which must be unique in `results`."""
    join_key = unique_column_name(docs, KEY)
    keyed_docs = docs.withColumn(join_key, doc_key()).drop(
        *(column for column in results.columns if column != KEY)
    )
    return keyed_docs.join(
        results.withColumnRenamed(KEY, join_key), join_key, "left"
    ).drop(join_key)


def materialize(df: DataFrame, **metrics: Column) -> MaterializedResult:
    """Save an intermediate result and clean up its shuffle files, which are no longer needed."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return save(df, **metrics)
