"""Track the upstream streaming tables that a stream reads.

Spark only tracks which files it has processed. Rebuilding a table writes the same rows to new files,
which downstream readers would append as duplicates. Each reader therefore records which build it consumes.
"""

from __future__ import annotations

import hashlib
import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stepgate.sources.catalog import NO_BATCH
from stepgate.sources.storage import read_text, write_text_if_absent, write_text

_ORIGIN_OPTION = "stepgate.origin"


class SourceRebuilt(ValueError):
    """Raised when a streaming table was rebuilt after a downstream stream started reading it."""


class Origin(NamedTuple):
    """The batch range (`after`, `last`] of a source `table`, whose checkpoint location identifies its `build`."""

    table: str
    build: str
    after: int
    last: int

    def as_option(self) -> dict[str, str]:
        """Return a source option that lets `get_stream_origins` find this origin in any derived stream."""
        return {_ORIGIN_OPTION: json.dumps(self)}

    def claim(self, spark: SparkSession, reader_checkpoint: str) -> None:
        """Record the source build on first use, and raise if reading these batches would duplicate or skip rows."""
        build_path = f"{_folder(reader_checkpoint, self.table)}/build"
        write_text_if_absent(spark, build_path, self.build)
        if read_text(spark, build_path) != self.build:
            raise SourceRebuilt(
                f"{self.table} was rebuilt, so the tables that stream from it need a full refresh"
            )
        if self.after > get_last_consumed_batch(spark, reader_checkpoint, self.table):
            raise ValueError(
                f"This stream of {self.table} was opened for another reader and lacks earlier batches"
            )

    def mark_taken(self, spark: SparkSession, reader_checkpoint: str) -> None:
        # A lost or truncated batch ID is safe: the next run just lists more batches than necessary.
        if self.last > self.after:
            write_text(
                spark, f"{_folder(reader_checkpoint, self.table)}/taken", str(self.last)
            )


def get_stream_origins(stream_df: DataFrame) -> set[Origin]:
    """Return the origins of the streaming tables that `stream_df` reads."""
    leaves = stream_df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    options = (
        leaf.dataSource().options().get(_ORIGIN_OPTION)
        for leaf in sources
        if leaf.nodeName() == "StreamingRelation"
    )
    return {
        Origin(*json.loads(option.get())) for option in options if option.isDefined()
    }


def get_last_consumed_batch(
    spark: SparkSession, reader_checkpoint: str, table: str
) -> int:
    return int(
        read_text(spark, f"{_folder(reader_checkpoint, table)}/taken") or NO_BATCH
    )


def _folder(reader_checkpoint: str, table: str) -> str:
    return (
        f"{reader_checkpoint}/origins/{hashlib.sha256(table.encode()).hexdigest()[:16]}"
    )
