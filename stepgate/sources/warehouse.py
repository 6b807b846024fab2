"""Catalog tables that are overwritten or appended to only after the new data is fully written.

`saveAsTable` in overwrite mode drops the old table before it writes, so a failed write loses it.
Here every write is staged in a new directory and then committed with a single catalog command.
"""

from __future__ import annotations

import hashlib
import json
import re
import threading
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from stepgate.functions.columns import quote
from stepgate.sources.catalog import (
    BATCH_COLUMN,
    BUCKET_COLUMN,
    BUCKETS_PROPERTY,
    HIDDEN_COLUMNS,
    LOADS_PROPERTY,
    NO_BATCH,
    PROGRESS_PROPERTY,
    SESSION_CATALOG,
    CatalogTable,
    describe_table,
    is_external_parquet,
    layout,
    get_table_property,
    get_checkpoint_location,
)
from stepgate.sources.files import (
    FILES_OF_ANY_AGE,
    create_local_dataframe,
    build_glob_pattern,
    stream_folder,
)
from stepgate.sources.origins import Origin, get_last_consumed_batch
from stepgate.sources.storage import (
    UniqueFolder,
    get_fs_and_path,
    saved_briefly,
    shared_folder,
    unique_name,
)

Found = TypeVar("Found")

_THREE_PART_NAME = re.compile(r"\.".join([r"(`[^`.]+`|[^`.]+)"] * 3))
# Matches the location of a table written by a Warehouse, capturing the versions directory and the version.
_VERSIONED_LOCATION = re.compile(r"(.*\.versions(?:\.split)?)/([^/]+)(?:/[^/]+)?")
_RETAINED_VERSIONS = 2
_MAX_LABEL_LENGTH = 60
_ROUTING_COLUMN = "goes_to_second_table"
_LISTING_SCHEMA = (
    "table_name STRING, column_index INT, column_name STRING, data_type STRING, "
    "column_comment STRING, table_comment STRING"
)


@dataclass(frozen=True)
class TableSplit:
    """A DataFrame whose rows are routed to one of two tables, each with its own subset of the columns."""

    rows: DataFrame
    to_second: Column
    first: str
    first_columns: list[str]
    second: str
    second_columns: list[str]

    @property
    def first_schema(self) -> StructType:
        return StructType([self.rows.schema[name] for name in self.first_columns])

    @property
    def second_schema(self) -> StructType:
        return StructType([self.rows.schema[name] for name in self.second_columns])


class Warehouse:
    """Resolves the dataset names in config rows and manages their Parquet tables.

    `catalogs` maps the catalog aliases used in config rows to physical catalogs, and `schema_prefix` is
    prepended to the schema names in those catalogs. Together they let one config table drive production
    and any number of test runs. If several aliases share a physical catalog, each alias is also prepended
    to its schema names, as in `dev__silver`, to avoid table name collisions. Files are written under
    `root` if set, otherwise under each schema's own location.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalogs: Mapping[str, str] | None = None,
        schema_prefix: str = "",
        root: str | None = None,
    ):
        self.spark = spark
        self._catalogs = {
            alias.lower(): catalog for alias, catalog in (catalogs or {}).items()
        }
        alias_counts = Counter(catalog.lower() for catalog in self._catalogs.values())
        self._schema_prefixes = {
            alias: schema_prefix
            + (f"{alias}__" if alias_counts[catalog.lower()] > 1 else "")
            for alias, catalog in self._catalogs.items()
        }
        self._own_schema = f"{schema_prefix}stepgate"
        self._root = root and root.rstrip("/")
        self._schema_folders: dict[str, str] = {}
        self._own_versions: dict[tuple[str, str], deque[UniqueFolder]] = defaultdict(
            deque
        )
        self._catalog_lock = threading.RLock()

    @classmethod
    def sandbox(cls, spark: SparkSession, *catalogs: str) -> Warehouse:
        """Return an empty warehouse in the shared directory, with `catalogs` isolated from other warehouses."""
        name = f"run_{unique_name()}"
        mapping = dict.fromkeys(catalogs, SESSION_CATALOG)
        return cls(
            spark, mapping, f"{name}_", f"{shared_folder(spark)}/stepgate/{name}"
        )

    def resolve(self, name: str) -> str:
        """Return the Spark identifier for the dataset `name`."""
        parts = self._parts(name)
        return ".".join(map(quote, parts)) if parts else name

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.resolve(name)) or self._finish_swap(
            name
        )

    def is_readable(self, name: str) -> bool:
        """Like `exists`, but also handles paths such as parquet.`/data` and names in unknown catalogs."""
        try:
            return self.exists(name) or self.read(name) is not None
        except AnalysisException:
            return False

    def is_storable(self, name: str) -> bool:
        """Return whether `name` resolves to a valid table name in the session catalog or another configured one."""
        parts = self._parts(name)
        if parts and parts[0] != SESSION_CATALOG:
            return bool(self.spark.conf.get(f"spark.sql.catalog.{parts[0]}", None))
        return bool(parts) and all(re.fullmatch(r"(?a)\w+", part) for part in parts)

    def describe(self, name: str) -> dict:
        """Return a table's catalog metadata, such as its columns, comments and location."""
        return self._look_up(name, partial(describe_table, self.spark))

    def list_columns(self, *names: str) -> DataFrame:
        """Return one metadata row per column of the given tables, in the format the config analyses expect."""
        rows = []
        for name in names:
            table_comment = self.describe(name).get("comment")
            for index, (column, data_type, comment) in enumerate(
                layout(self.read(name).schema)
            ):
                rows.append(
                    (name.lower(), index, column, data_type, comment, table_comment)
                )
        return create_local_dataframe(self.spark, rows, _LISTING_SCHEMA)

    def read(self, name: str) -> DataFrame:
        """Read a table or view. For a published table, the result is a snapshot of the current version."""
        return self.read_with_hidden(name).drop(*HIDDEN_COLUMNS)

    def read_with_hidden(self, name: str) -> DataFrame:
        """Like `read`, but includes the hidden batch or bucket partition column."""
        return self._look_up(name, self.spark.read.table)

    def count(self, name: str) -> int | None:
        """Return a table's row count, or None if the table does not exist."""
        return self.read(name).count() if self.exists(name) else None

    def read_before_batch(self, name: str, batch_id: int) -> DataFrame:
        """Read a batch-partitioned table as it was before `batch_id`, even if that batch is being replayed."""
        return (
            self.read_with_hidden(name)
            .filter(F.col(BATCH_COLUMN) < batch_id)
            .drop(BATCH_COLUMN)
        )

    def read_stream(self, name: str, reader: str | None = None, **options) -> DataFrame:
        """Stream from an externally written table, or from the batches another stream appended to a table.

        In the latter case only batches already committed to the catalog are read, so partial or rejected
        writes never reach downstream tables. Call this again for each run. Pass the downstream table as
        `reader` to skip file listing for the batches it has already consumed.
        """
        metadata = self.describe(name) if self._in_session_catalog(name) else {}
        if not _VERSIONED_LOCATION.fullmatch(metadata.get("location", "")):
            return self.spark.readStream.options(**FILES_OF_ANY_AGE | options).table(
                self.resolve(name)
            )
        if not get_checkpoint_location(metadata) or metadata.get(
            "partition_columns"
        ) != [BATCH_COLUMN]:
            raise ValueError(
                f"{name} is a stored target whose rows get replaced, and can only be read as a batch"
            )
        table = self._entry(name)
        reader_checkpoint = (
            reader and self.exists(reader) and self.progress_folder(reader)
        )
        last_consumed = (
            get_last_consumed_batch(self.spark, reader_checkpoint, table.identifier)
            if reader_checkpoint
            else NO_BATCH
        )
        origin = Origin(
            table.identifier,
            get_checkpoint_location(metadata),
            last_consumed,
            table.last_batch(),
        )
        batch_paths = table.folders_in_use(
            f"{BATCH_COLUMN} > {origin.after} AND {BATCH_COLUMN} <= {origin.last}"
        )
        pattern = build_glob_pattern(batch_paths or [metadata["location"]])
        return stream_folder(
            self.spark, pattern, self.read(name).schema, **options, **origin.as_option()
        )

    def own_table(self, *name_parts: str) -> str:
        """Return the name of an internal metadata table, namespaced to this warehouse."""
        label = re.sub(r"(?a)\W", "_", "_".join(name_parts))[:_MAX_LABEL_LENGTH]
        digest = hashlib.sha256(
            json.dumps([sorted(self._catalogs.items()), name_parts]).encode()
        ).hexdigest()
        return f"{SESSION_CATALOG}.{self._own_schema}.{label}_{digest[:12]}".lower()

    def progress_folder(self, name: str) -> str | None:
        """Return the checkpoint directory of the stream that writes to a table, if any."""
        return get_checkpoint_location(self.describe(name))

    def superseded_folders(self, name: str) -> list[str]:
        """List a table's old version directories, for a retention job to delete once they have no readers.

        The two tables of a split share directories, so delete only those listed for both.
        """
        metadata = self.describe(name)
        location_match = _VERSIONED_LOCATION.fullmatch(metadata.get("location", ""))
        if location_match is None or metadata.get("partition_columns") == [
            BATCH_COLUMN
        ]:
            return []
        parent, current = location_match.groups()
        fs, path = get_fs_and_path(self.spark, parent)
        if metadata.get("partition_columns"):
            in_use = {
                tuple(location.split("/")[-2:])
                for location in self._entry(name).folders_in_use()
            }
            statuses = fs.globStatus(path.suffix(f"/*/{BUCKET_COLUMN}=*"))
            on_disk = {
                (status.getPath().getParent().getName(), status.getPath().getName())
                for status in statuses
            }
            latest = max(in_use, default=(current,))[0]
            return [
                f"{parent}/{version}/{bucket}"
                for version, bucket in sorted(on_disk - in_use)
                if version < latest
            ]
        versions = sorted(status.getPath().getName() for status in fs.listStatus(path))
        checkpoint_dir = get_checkpoint_location(metadata) or ""
        # A directory newer than the current version may belong to a write that is still in progress.
        return [
            f"{parent}/{version}"
            for version in versions
            if version < current and version not in checkpoint_dir
        ]

    def attach(self, name: str, path: str, schema: StructType | None = None) -> None:
        """Register existing Parquet files as a table without copying them."""
        self._table(name).point_at(path, schema or self.spark.read.parquet(path).schema)

    def publish(
        self,
        name: str,
        df: DataFrame,
        comment: str | None = None,
        check: Callable[[], None] | None = None,
    ) -> None:
        """Create or replace a table with the data and schema of `df`.

        `check` runs after the data is staged. If it or the write raises, the table is left
        unchanged. A `comment` of None keeps the existing one. Of the versions this instance wrote, the
        current and previous ones are retained; versions from other runs are never deleted.
        """
        if self.is_storable(name) and not self._in_session_catalog(name):
            self._publish_elsewhere(name, df, comment, check)
            return
        table = self._table(name)
        version_dir = self._write(self._versions_folder(table), df, check)
        with self._catalog_lock:
            table.point_at(version_dir.path, df.schema, comment)
            self._retire_own_versions(table, version_dir)

    def publish_buckets(
        self,
        name: str,
        df: DataFrame,
        buckets: Collection[int],
        bucket_spec: str | None = None,
    ) -> None:
        """Overwrite the given `buckets` of a table with `df`, whose last column must be `BUCKET_COLUMN`.

        Other buckets' files are untouched, and each bucket is committed atomically. If `bucket_spec`
        is given, the whole table is created or replaced and the spec is stored as a table property.
        """
        table = self._table(name)
        version_dir = self._write(self._versions_folder(table), df, None, BUCKET_COLUMN)
        bucket_paths = {
            bucket: f"{version_dir.path}/{BUCKET_COLUMN}={bucket}" for bucket in buckets
        }
        with self._catalog_lock:
            if bucket_spec:
                schema = StructType(
                    [*df.schema[:-1], StructField(BUCKET_COLUMN, IntegerType())]
                )
                table.point_at_partitions(
                    version_dir.path,
                    schema,
                    bucket_paths,
                    {BUCKETS_PROPERTY: bucket_spec},
                )
            for bucket in buckets:
                partition = f"{BUCKET_COLUMN}={bucket}"
                if not bucket_spec:
                    table.move_partition(
                        BUCKET_COLUMN, bucket, version_dir.subfolder(partition)
                    )
                self._retire_own_versions(table, version_dir, partition)

    def publish_split(self, split: TableSplit) -> None:
        """Overwrite both tables of a split in a single pass over the input."""
        for table, path, schema in self._write_split(split):
            with self._catalog_lock:
                table.point_at(path, schema)

    def move_to_first(self, split: TableSplit) -> None:
        """Split the second table again, moving the rows routed to the first table into a new batch there.

        The batch ID is derived from the second table's current version. If the update of the second
        table is interrupted, a retry therefore overwrites that batch instead of duplicating it.
        """
        source = self.describe(split.second)
        target = self.describe(split.first)
        is_merged = BUCKET_COLUMN in target.get(
            "partition_columns", ()
        ) or get_table_property(target, LOADS_PROPERTY)
        if (
            is_merged
            or get_checkpoint_location(source)
            or get_checkpoint_location(target)
        ):
            raise ValueError(
                f"{split.first} and {split.second} must be published tables, not streamed or merged ones"
            )
        batch_id = 1 + int(
            hashlib.sha256(source["location"].encode()).hexdigest()[:15], 16
        )
        (first, moved_path, _), (second, remaining_path, schema) = self._write_split(
            split
        )
        with self._catalog_lock:
            if not target.get("partition_columns"):
                batched_schema = StructType(
                    [
                        *self.read(split.first).schema,
                        StructField(BATCH_COLUMN, LongType()),
                    ]
                )
                first.point_at_partitions(
                    target["location"], batched_schema, {0: target["location"]}, {}
                )
            first.add_batch(moved_path, batch_id)
            first.move_partition(BATCH_COLUMN, batch_id, moved_path)
            second.point_at(remaining_path, schema)

    @contextmanager
    def rebuilding(self, name: str) -> Iterator[str]:
        """Yield a staging table name for a full rebuild, and swap that table in as `name` on success."""
        table = self._table(name)
        staging_table = table.stand_in()
        try:
            yield staging_table.identifier
        except BaseException:
            staging_table.forget()
            raise
        with self._catalog_lock:
            table.swap_for(staging_table)

    def open_stream_target(
        self,
        name: str,
        schema: StructType,
        comment: str | None = None,
        batched: bool = True,
        companion_of: str | None = None,
    ) -> str:
        """Create a stream's target table if it does not exist, and return its checkpoint directory.

        The directory is stored as a table property, which keeps data and checkpoint in sync: dropping
        the table resets the stream. A `batched` table has one partition per appended batch. With
        `companion_of`, the table shares the stream and checkpoint of the named table.
        """
        table = self._table(name)
        table_schema = (
            StructType([*schema, StructField(BATCH_COLUMN, LongType())])
            if batched
            else schema
        )
        shared_checkpoint = companion_of and self.progress_folder(companion_of)
        if not table.exists():
            version_dir = UniqueFolder(self.spark, self._versions_folder(table))
            checkpoint_dir = shared_checkpoint or version_dir.subfolder("progress")
            table.create(
                version_dir.subfolder("rows"),
                table_schema,
                comment,
                {PROGRESS_PROPERTY: checkpoint_dir},
            )
            return checkpoint_dir
        metadata = self.describe(name)
        checkpoint_dir = get_checkpoint_location(metadata)
        schema_matches = (
            self.read_with_hidden(name).drop(BUCKET_COLUMN).schema.simpleString()
            == table_schema.simpleString()
        )
        if not (
            checkpoint_dir
            and schema_matches
            and shared_checkpoint in (None, checkpoint_dir)
        ):
            raise ValueError(
                f"{name} was not made by this stream with the columns {schema.simpleString()}; "
                "drop it or ask for a full refresh to rebuild it from the start"
            )
        table.update_comment(metadata, comment)
        return checkpoint_dir

    def append_batch(
        self,
        name: str,
        df: DataFrame,
        batch_id: int,
        check: Callable[[], None] | None = None,
    ) -> None:
        """Atomically append a micro-batch to a batch-partitioned table. Replays are idempotent."""
        table = self._table(name)
        table.add_batch(
            self._write(self._versions_folder(table), df, check).path, batch_id
        )

    def append_load(
        self, name: str, df: DataFrame, build_view_query: Callable[[str], str]
    ) -> None:
        """Atomically append `df` as the next batch of the table backing the view `name`.

        On the first call `name` is a table. Its files are registered in place as batch 0, with nulls for
        columns that only `df` has; the table is copied first only if it is not external Parquet. `name`
        then becomes a view defined by `build_view_query`, which takes the backing table's identifier.
        """
        table = self._table(name)
        metadata = self.describe(name)
        if not get_table_property(metadata, LOADS_PROPERTY):
            if not is_external_parquet(metadata):
                self.publish(name, self.read(name))
                metadata = self.describe(name)
            batched_schema = StructType(
                [*df.schema, StructField(BATCH_COLUMN, LongType())]
            )
            with self._catalog_lock:
                table.loads.point_at_partitions(
                    metadata["location"], batched_schema, {0: metadata["location"]}, {}
                )
                table.become_view(build_view_query(table.loads.identifier))
        batch_dir = self._write(self._versions_folder(table.loads), df, None)
        with self._catalog_lock:
            table.loads.add_partitions(
                BATCH_COLUMN, {table.loads.last_batch() + 1: batch_dir.path}
            )

    def append_split(self, split: TableSplit, batch_id: int) -> None:
        """Append a micro-batch to two batch-partitioned tables in a single pass."""
        for table, path, _ in self._write_split(split):
            table.add_batch(path, batch_id)

    def _parts(self, name: str) -> tuple[str, str, str] | None:
        """Return the physical catalog, schema and table for a three-part name, or None for any other name."""
        match = _THREE_PART_NAME.fullmatch(name)
        if match is None:
            return None
        catalog, schema, table = (part.strip("`") for part in match.groups())
        if catalog.lower() in self._catalogs:
            catalog, schema = (
                self._catalogs[catalog.lower()],
                self._schema_prefixes[catalog.lower()] + schema,
            )
        # The session catalog is case-insensitive, so its table paths must be too; other catalogs may not be.
        if catalog.lower() == SESSION_CATALOG:
            return SESSION_CATALOG, schema.lower(), table.lower()
        return catalog, schema, table

    def _in_session_catalog(self, name: str) -> bool:
        parts = self._parts(name)
        return parts is None or parts[0] == SESSION_CATALOG

    def _publish_elsewhere(
        self,
        name: str,
        df: DataFrame,
        comment: str | None,
        check: Callable[[], None] | None,
    ) -> None:
        """Stage and check `df` in the shared directory, then replace the table. Atomicity depends on the catalog."""
        catalog, schema, _ = self._parts(name)
        with saved_briefly(df) as staged:
            if check:
                check()
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {quote(catalog)}.{quote(schema)}"
            )
            staged.rows.writeTo(self.resolve(name)).createOrReplace()
        if comment:
            self.spark.sql(
                f"COMMENT ON TABLE {self.resolve(name)} IS :comment",
                {"comment": comment},
            )

    def _retire_own_versions(
        self, table: CatalogTable, latest_version: UniqueFolder, partition: str = ""
    ) -> None:
        versions = self._own_versions[table.identifier, partition]
        versions.append(latest_version)
        if len(versions) > _RETAINED_VERSIONS:
            versions.popleft().remove(partition)

    def _table(self, name: str) -> CatalogTable:
        """Return a table's catalog entry for writing, creating its parent schema if needed."""
        if not (self.is_storable(name) and self._in_session_catalog(name)):
            raise ValueError(
                f"Cannot store {name!r}: it must resolve to {SESSION_CATALOG}.schema.table"
            )
        table = self._entry(name)
        with self._catalog_lock:
            if table.schema_name not in self._schema_folders:
                self._schema_folders[table.schema_name] = self._open_schema(
                    table.schema_name
                )
            table.settle_swap()
        return table

    def _entry(self, name: str) -> CatalogTable:
        """Like `_table`, but for readers, which must not abort a writer's in-progress table swap."""
        return CatalogTable(self.spark, *self._parts(name)[1:])

    def _look_up(self, name: str, fetch: Callable[[str], Found]) -> Found:
        try:
            return fetch(self.resolve(name))
        except AnalysisException:
            if not self._finish_swap(name):
                raise
        return fetch(self.resolve(name))

    def _finish_swap(self, name: str) -> bool:
        """Recover a table that is missing after an interrupted swap, and return whether it now exists."""
        if not (self.is_storable(name) and self._in_session_catalog(name)):
            return False
        with self._catalog_lock:
            return self._entry(name).finish_swap()

    def _open_schema(self, schema: str) -> str:
        identifier = f"{SESSION_CATALOG}.{quote(schema)}"
        if self._root:
            location = f"{self._root}/{schema}"
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {identifier} LOCATION :folder",
                {"folder": location},
            )
            return location
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {identifier}")
        return self.spark.catalog.getDatabase(identifier).locationUri

    def _versions_folder(self, table: CatalogTable) -> str:
        return f"{self._schema_folders[table.schema_name]}/{table.name}.versions"

    def _write(
        self,
        parent: str,
        df: DataFrame,
        check: Callable[[], None] | None,
        *partition_by: str,
    ) -> UniqueFolder:
        version_dir = UniqueFolder(self.spark, parent)
        try:
            df.write.parquet(version_dir.path, partitionBy=partition_by or None)
            if check:
                check()
        except Exception:
            version_dir.remove()
            raise
        return version_dir

    def _write_split(
        self, split: TableSplit
    ) -> list[tuple[CatalogTable, str, StructType]]:
        first = self._table(split.first)
        second = self._table(split.second)
        routed_df = split.rows.withColumn(
            _ROUTING_COLUMN, F.coalesce(split.to_second, F.lit(False))
        )
        version_dir = self._write(
            f"{self._versions_folder(first)}.split", routed_df, None, _ROUTING_COLUMN
        )
        return [
            (
                first,
                version_dir.subfolder(f"{_ROUTING_COLUMN}=false"),
                split.first_schema,
            ),
            (
                second,
                version_dir.subfolder(f"{_ROUTING_COLUMN}=true"),
                split.second_schema,
            ),
        ]
