"""Small test corpora. All texts, names, numbers and credentials in this folder are synthetic."""

from __future__ import annotations

import io
import random
import re
from collections import Counter
from contextlib import redirect_stdout

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.session import session_settings
from tests.support import data_dir, frame

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "doc_key",
    "Fields",
    "score",
    "rank",
    "arc",
    "plan",
    "shard",
    "copies",
    "kept",
    "cuts",
    "numbers",
    "data",
    "contaminated",
    "fingerprint",
    "removed_spans",
    "removed_chunks",
    "pii_spans",
    "label",
    "posterior",
    "a.b",
)


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and long texts, a duplicate row, a duplicate id and null ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n "),
        (903, random_text(903, 70)),
        (903, random_text(903, 70)),
        (904, random_text(904, 70)),
        (904, random_text(905, 70)),
        (None, random_text(906, 70)),
        (None, None),
        (907, "😀 \x00 ünï code\r\n" * 3),
        (908, random_text(908, 30_000)),
    ]


def documents(spark: SparkSession, rows, clashing: bool = True) -> DataFrame:
    docs_df = frame(spark, "doc_id BIGINT, text STRING", rows).repartition(3)
    return (
        docs_df.select(
            "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
        )
        if clashing
        else docs_df
    )


def read_table_rows(name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    table = pq.read_table(f"{data_dir(scale)}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def make_skewed_df(spark: SparkSession, text: str) -> DataFrame:
    """Return 4,000 rows: half are duplicates of one row with a null id, and the rest are unique."""
    is_duplicate = F.col("id") % 2 == 0
    unique_text = F.concat_ws(
        "\n", *(F.sha2(F.concat(F.lit(prefix), "id"), 256) for prefix in "ab")
    )
    return spark.range(0, 4000, numPartitions=8).select(
        F.when(~is_duplicate, F.col("id")).alias("doc_id"),
        F.when(is_duplicate, text).otherwise(unique_text).alias("text"),
    )


def rows_per_task(df: DataFrame) -> list[int]:
    """Count output rows per task, with broadcast joins disabled and skew thresholds low enough to detect a small hot key."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    with session_settings(df.sparkSession, settings):
        return list(
            Counter(
                row.task
                for row in df.withColumn("task", F.spark_partition_id()).collect()
            ).values()
        )


def count_shuffles(df: DataFrame, column: str) -> int:
    """Count the shuffles in the query plan that include `column`, with automatic broadcast joins disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(df.sparkSession, settings), redirect_stdout(
        io.StringIO()
    ) as plan:
        df.select("*").explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan.getvalue()))
