"""Catalog operations for stored target tables. This module only manages metadata and never touches data files."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from stepgate.functions.columns import quote
from stepgate.sources.storage import unique_name

log = logging.getLogger(__name__)

SESSION_CATALOG = "spark_catalog"
BATCH_COLUMN = "_batch_id"
NO_BATCH = -1
BUCKET_COLUMN = "_bucket"
# Internal partition columns of stored targets, hidden from readers.
HIDDEN_COLUMNS = (BATCH_COLUMN, BUCKET_COLUMN)
PROGRESS_PROPERTY = "stepgate.progress"
BUCKETS_PROPERTY = "stepgate.buckets"
LOADS_PROPERTY = "stepgate.loads"


def describe_table(spark: SparkSession, identifier: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {identifier} AS JSON").first()[0]
    )


def get_table_property(metadata: dict, name: str) -> str | None:
    """Return the decoded value of a property set at table creation, or None if it is not set."""
    encoded = metadata.get("table_properties", {}).get(name)
    return encoded and bytes.fromhex(encoded).decode()


def get_checkpoint_location(metadata: dict) -> str | None:
    """Return the checkpoint location of the stream that writes to the table, if any."""
    return get_table_property(metadata, PROGRESS_PROPERTY)


def is_external_parquet(metadata: dict) -> bool:
    """Return whether the table is an external Parquet table with no partitioning or bucketing."""
    return (
        metadata["type"] == "EXTERNAL"
        and metadata.get("provider", "").lower() == "parquet"
        and not metadata.get("partition_columns")
        and not metadata.get("bucket_columns")
    )


def layout(schema: StructType) -> list[tuple[str, str, str | None]]:
    """Return each column's name, type and comment, which are the parts of a schema that the catalog stores."""
    return [
        (field.name, field.dataType.simpleString(), field.metadata.get("comment"))
        for field in schema
    ]


def _properties_clause(properties: Mapping[str, str]) -> str:
    # Hex-encode values because Spark redacts any property whose value contains "url" or "token",
    # which would include the path of a table such as hourly_totals.
    pairs = (
        f"'{name}' = '{value.encode().hex()}'" for name, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def _progress_property(metadata: dict) -> dict[str, str]:
    return (
        {PROGRESS_PROPERTY: location}
        if (location := get_checkpoint_location(metadata))
        else {}
    )


@dataclass(frozen=True)
class CatalogTable:
    """An external Parquet table in the session catalog, or the view over its `loads` table that replaced it."""

    spark: SparkSession
    schema_name: str
    name: str

    @property
    def identifier(self) -> str:
        return f"{SESSION_CATALOG}.{quote(self.schema_name)}.{quote(self.name)}"

    @property
    def loads(self) -> CatalogTable:
        return replace(self, name=f"{self.name}__stepgate_loads")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def create(
        self,
        path: str,
        schema: StructType,
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create the external table at `path`.

        If `properties` is passed (even empty) and the last column is hidden, partition the table by that column.
        """
        sql_args, column_defs = {"path": path}, []
        for index, field in enumerate(schema.toNullable()):
            column_defs.append(
                StructType([StructField(field.name, field.dataType)]).toDDL()
            )
            if "comment" in field.metadata:
                column_defs[-1] += f" COMMENT :comment_{index}"
                sql_args[f"comment_{index}"] = field.metadata["comment"]
        statement = f"CREATE TABLE {self.identifier} ({', '.join(column_defs)}) USING parquet LOCATION :path"
        if properties is not None and schema.names[-1] in HIDDEN_COLUMNS:
            statement += f" PARTITIONED BY ({quote(schema.names[-1])})"
        if comment:
            statement += " COMMENT :comment"
            sql_args["comment"] = comment
        if properties:
            statement += f" {_properties_clause(properties)}"
        self.spark.sql(statement, sql_args)

    def point_at(
        self, path: str, schema: StructType, comment: str | None = None
    ) -> None:
        """Set the table location to `path`. This is a single atomic command if the schema is unchanged."""
        if not self.exists():
            self.create(path, schema, comment)
            return
        metadata = describe_table(self.spark, self.identifier)
        if is_external_parquet(metadata) and layout(
            self.spark.read.table(self.identifier).schema
        ) == layout(schema):
            self.spark.sql(
                f"ALTER TABLE {self.identifier} SET LOCATION :path", {"path": path}
            )
            self.update_comment(metadata, comment)
            return
        staging = self.stand_in()
        staging.create(
            path, schema, metadata.get("comment") if comment is None else comment
        )
        self.swap_for(staging)

    def point_at_partitions(
        self,
        path: str,
        schema: StructType,
        locations: Mapping[int, str],
        properties: Mapping[str, str],
    ) -> None:
        """Recreate the table partitioned by its last column, preserving its comment and checkpoint location."""
        metadata = describe_table(self.spark, self.identifier) if self.exists() else {}
        staging = self.stand_in()
        staging.create(
            path,
            schema,
            metadata.get("comment"),
            {**_progress_property(metadata), **properties},
        )
        staging.add_partitions(schema.names[-1], locations)
        self.swap_for(staging)

    def become_view(self, query: str) -> None:
        """Replace the table with a view of `query` over `loads`, keeping its comment, checkpoint location and files."""
        metadata = describe_table(self.spark, self.identifier)
        staging = self.stand_in()
        properties = _properties_clause(
            {**_progress_property(metadata), LOADS_PROPERTY: self.loads.identifier}
        )
        self.spark.sql(f"CREATE VIEW {staging.identifier} {properties} AS {query}")
        if comment := metadata.get("comment"):
            self.spark.sql(
                f"ALTER VIEW {staging.identifier} SET TBLPROPERTIES ('comment' = :text)",
                {"text": comment},
            )
        self.swap_for(staging)

    def stand_in(self) -> CatalogTable:
        """Return a reference to a uniquely named staging table in the same schema, for building a replacement."""
        if self._kind() == "VIEW" and not get_table_property(
            describe_table(self.spark, self.identifier), LOADS_PROPERTY
        ):
            raise ValueError(
                f"{self.identifier} is a view and cannot be replaced by a table"
            )
        return replace(self, name=f"{self.name}_new_{unique_name()}")

    def swap_for(self, staging: CatalogTable) -> None:
        """Replace this table with `staging`, which must be fully built.

        The swap is not atomic: the table name briefly does not resolve. By then `staging` has been renamed
        to a fixed successor name, so `finish_swap` can resume an interrupted swap.
        """
        self._successor.forget()
        staging._rename(self._successor.name)
        if self._kind() not in (None, "EXTERNAL", "VIEW"):
            # Dropping a managed table would delete another writer's data files, so rename it instead.
            backup_name = f"{self.name}_old_{unique_name()}"
            self._rename(backup_name)
            log.warning(
                "The rows of the managed table %s are kept as %s",
                self.identifier,
                backup_name,
            )
        self.forget()
        if not self.finish_swap():
            raise RuntimeError(
                f"Another writer of {self.identifier} called this swap off"
            )

    def finish_swap(self) -> bool:
        """Rename any pending successor to replace the missing table, and return whether the table now exists."""
        if self._successor.exists():
            try:
                self._successor._rename(self.name)
            except AnalysisException:
                # Another application may have finished the same swap.
                if not self.exists():
                    raise
        return self.exists()

    def settle_swap(self) -> None:
        """Resolve an interrupted swap before a write: roll back if the old table still exists, else complete it."""
        if self._successor.exists():
            if self.exists():
                self._successor.forget()
            else:
                self.finish_swap()

    def forget(self) -> None:
        """Drop the external table or view from the catalog without deleting any files."""
        self.spark.sql(f"DROP {self._keyword()} IF EXISTS {self.identifier}")

    def add_partitions(self, column: str, locations: Mapping[int, str]) -> None:
        """Register new partitions, given a mapping from each value of `column` to its location."""
        paths = {f"path_{index}": path for index, path in enumerate(locations.values())}
        clauses = (
            f"PARTITION ({quote(column)} = {value:d}) LOCATION :{name}"
            for value, name in zip(locations, paths)
        )
        self.spark.sql(f"ALTER TABLE {self.identifier} ADD {' '.join(clauses)}", paths)

    def has_partition(self, column: str, value: int) -> bool:
        partition_spec = f"PARTITION ({quote(column)} = {value:d})"
        return bool(
            self.spark.sql(
                f"SHOW PARTITIONS {self.identifier} {partition_spec}"
            ).collect()
        )

    def add_batch(self, path: str, batch_id: int) -> None:
        """Register `path` as the partition for `batch_id`, unless that partition already exists."""
        # With IF NOT EXISTS, some catalogs relocate the partition, so downstream streams would read the batch twice.
        if not self.has_partition(BATCH_COLUMN, batch_id):
            self.add_partitions(BATCH_COLUMN, {batch_id: path})

    def move_partition(self, column: str, value: int, path: str) -> None:
        partition_spec = f"PARTITION ({quote(column)} = {value:d})"
        self.spark.sql(
            f"ALTER TABLE {self.identifier} {partition_spec} SET LOCATION :path",
            {"path": path},
        )

    def last_batch(self) -> int:
        """Return the highest batch ID in the table, or `NO_BATCH` if there is none."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return max(
            (int(partition.partition("=")[2]) for (partition,) in partitions),
            default=NO_BATCH,
        )

    def folders_in_use(self, partition_filter: str = "true") -> list[str]:
        """Return the directories of the table's current data files, for partitions matching `partition_filter`."""
        files = self.spark.table(self.identifier).filter(partition_filter).inputFiles()
        return sorted({unquote(file).rpartition("/")[0] for file in files})

    def update_comment(self, metadata: dict, comment: str | None) -> None:
        if comment is not None and comment != metadata.get("comment", ""):
            self.spark.sql(
                f"COMMENT ON TABLE {self.identifier} IS :comment", {"comment": comment}
            )

    @property
    def _successor(self) -> CatalogTable:
        return replace(self, name=f"{self.name}__stepgate_successor")

    def _kind(self) -> str | None:
        return (
            describe_table(self.spark, self.identifier)["type"]
            if self.exists()
            else None
        )

    def _keyword(self) -> str:
        return "VIEW" if self._kind() == "VIEW" else "TABLE"

    def _rename(self, name: str) -> None:
        self.spark.sql(
            f"ALTER {self._keyword()} {self.identifier} RENAME TO {quote(self.schema_name)}.{quote(name)}"
        )
