"""Change data capture (CDC) operators for feeds with late, out-of-order and duplicate records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stepgate.functions.columns import Keys, as_list, column, quote
from stepgate.operators.keys import latest_per_key
from stepgate.operators.ordered import Timeline
from stepgate.session import side_by_side
from stepgate.sources.catalog import (
    BATCH_COLUMN,
    BUCKETS_PROPERTY,
    LOADS_PROPERTY,
    get_table_property,
)
from stepgate.sources.keyed import DEFAULT_BUCKETS, KeyedTable
from stepgate.sources.storage import saved_briefly
from stepgate.sources.warehouse import Warehouse

_IS_DELETE = "_is_delete"


@dataclass(frozen=True)
class ChangeFeed:
    """Column names and operation codes of a change feed.

    An upsert contains the full new state of its `key`, and a delete contains none; rows with any other
    operation are ignored. The change with the latest `time` wins, with ties broken by the highest `change_id`.
    """

    key: str
    time: str
    change_id: str
    operation: str = "op"
    upsert: str = "upsert"
    delete: str = "delete"

    @property
    def version(self) -> list[str]:
        return [self.time, self.change_id]

    @property
    def is_delete(self) -> Column:
        return F.col(self.operation) == self.delete

    def valid(self, changes: DataFrame) -> DataFrame:
        return changes.filter(
            F.col(self.operation).isin(self.upsert, self.delete)
            & F.col(self.key).isNotNull()
        )


def tombstone_table_name(name: str) -> str:
    """Return the name of the tombstone table that records deletes merged into the table `name`."""
    return f"{name}_tombstones"


def append_changes(
    warehouse: Warehouse, name: str, changes: DataFrame, feed: ChangeFeed
) -> None:
    """Apply a batch of changes using merge-on-read, writing one row per changed key and reading no existing rows.

    Produces the same rows as `merge_changes`. The batch's latest changes, including deletes, are committed
    atomically as a new partition, and `name` becomes a view of the latest row per key. Batches may arrive late
    or be replayed. The cost moves to readers: each read aggregates the keys and versions of all batches so far.

    Publishing over `name`, even with its own rows, turns it back into a table and discards the tombstones.
    """
    if get_table_property(warehouse.describe(name), BUCKETS_PROPERTY):
        raise ValueError(
            f"{name} is kept in buckets, with its deletes in another table; go on with merge_changes"
        )
    schema = _add_version_fields(warehouse.read(name).schema, changes, feed)
    batch_df = feed.valid(changes).select(
        *map(column, schema.names), feed.is_delete.alias(_IS_DELETE)
    )
    latest_df = latest_per_key(
        batch_df.to(schema.toNullable().add(_IS_DELETE, "boolean")),
        feed.key,
        feed.version,
    )
    warehouse.append_load(
        name,
        latest_df,
        partial(_build_latest_rows_query, columns=schema.names, feed=feed),
    )


def _build_latest_rows_query(
    loads: str, columns: Sequence[str], feed: ChangeFeed
) -> str:
    """Build the query for rows not superseded by a change. Only the changes' keys and versions are aggregated."""
    key = quote(feed.key)
    version = f"struct({', '.join(map(quote, [*feed.version, BATCH_COLUMN]))})"
    # Null-safe equality lets Spark split a hot key, as in `lookup`; no change has a null key.
    return f"""
        SELECT {", ".join(map(quote, columns))} FROM {loads}
        ANTI JOIN (
            SELECT {key} AS _changed_key, max({version}) AS _latest FROM {loads} WHERE {BATCH_COLUMN} > 0 GROUP BY {key}
        ) ON {key} <=> _changed_key AND {version} < _latest
        WHERE {_IS_DELETE} IS NOT TRUE"""


def _add_version_fields(
    schema: StructType, changes: DataFrame, feed: ChangeFeed
) -> StructType:
    missing_fields = [
        StructField(name, changes.schema[name].dataType)
        for name in feed.version
        if name not in schema.names
    ]
    return StructType([*schema, *missing_fields])


def merge_changes(
    warehouse: Warehouse,
    name: str,
    changes: DataFrame,
    feed: ChangeFeed,
    n_buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge a batch of changes into a stored table using copy-on-write, so that reads remain plain scans.

    The latest change for a key replaces or deletes all rows with that key; other rows are unchanged. The
    feed's time and id columns are added to the table if missing, and are null in rows that never changed.
    Deletes are recorded in a tombstone table, so that a stale upsert in a later batch cannot restore a
    deleted key. The merge is idempotent, so replaying a batch also repairs a merge that was interrupted
    after writing only one of the two tables. To start over with another feed, drop both.

    Both are `KeyedTable`s, so a batch reads and rewrites only the buckets containing its keys. From those,
    only keys and versions are shuffled, provided the latest changes are small enough for Spark to broadcast.
    """
    if get_table_property(warehouse.describe(name), LOADS_PROPERTY):
        raise ValueError(
            f"{name} is a view of appended loads, which hold its deletes; go on with append_changes"
        )
    existing_schema = warehouse.read(name).schema
    schema = _add_version_fields(existing_schema, changes, feed)
    tombstone_cols = [feed.key, *feed.version]
    batch_df = feed.valid(changes).select(*map(column, schema.names), feed.operation)
    schemas = {
        name: schema,
        tombstone_table_name(name): StructType(
            [schema[col_name] for col_name in tombstone_cols]
        ),
    }
    table, tombstones = side_by_side(
        warehouse.spark,
        lambda table_name: KeyedTable(
            warehouse, table_name, schemas[table_name], feed.key, batch_df, n_buckets
        ),
        schemas,
    )

    versions_df = (
        table.read()
        .select(*tombstone_cols)
        .filter(F.col(feed.time).isNotNull())
        .unionByName(tombstones.read())
    )
    versions_df = versions_df.select(
        F.col(feed.key).alias("_known_key"),
        F.struct(*feed.version).alias("_known_version"),
    )
    is_outdated = (F.col(feed.key) == F.col("_known_key")) & (
        F.struct(*feed.version) < F.col("_known_version")
    )
    latest_df = latest_per_key(batch_df, feed.key, feed.version).join(
        versions_df, is_outdated, "left_anti"
    )
    with saved_briefly(latest_df, deletes=F.count_if(feed.is_delete)) as staged:
        inserts_by_table = {}
        if staged.n_rows or schema != existing_schema:
            inserts_by_table[table] = staged.rows.filter(~feed.is_delete)
        if staged.figures["deletes"]:
            inserts_by_table[tombstones] = staged.rows.filter(feed.is_delete)
        side_by_side(
            warehouse.spark,
            lambda target: target.replace(staged.rows, inserts_by_table[target]),
            inserts_by_table,
        )


def build_version_history(
    changes: DataFrame, feed: ChangeFeed, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history from a change feed, with `valid_from` and `valid_to` (null for the current version).

    An upsert that leaves the state unchanged does not create a version. A version ends at the next
    delete or the next version.
    """
    changes = feed.valid(changes).select(
        feed.key, *feed.version, feed.operation, *attributes
    )
    timeline = Timeline.of(changes, feed.key, [feed.time])
    values = [F.when(~feed.is_delete, column(name)).alias(name) for name in attributes]
    state = F.struct(
        feed.is_delete.alias("deleted"), F.struct(*values).alias("values")
    ).alias("state")
    events_df = latest_per_key(changes, [feed.key, feed.time], [feed.change_id]).select(
        feed.key, feed.time, state
    )
    transitions_df = timeline.previous(events_df, F.col("state"), "before").filter(
        "NOT state <=> before"
    )
    return (
        timeline.following(transitions_df, F.col(feed.time), "valid_to")
        .filter("NOT state.deleted")
        .select(
            feed.key, F.col(feed.time).alias("valid_from"), "valid_to", "state.values.*"
        )
    )


def compute_validity_periods(
    initial_df: DataFrame,
    changes: DataFrame,
    feed: ChangeFeed,
    attributes: Sequence[str],
) -> DataFrame:
    """Compute `valid_from` and `valid_to` for every upsert and every row of `initial_df`.

    A period ends at the key's next change, and a null bound means unbounded. Initial rows have a null
    start and change id. Changes with the same key and time are deduplicated, keeping the highest change id.
    """
    changes = (
        feed.valid(changes)
        .dropna(subset=feed.time)
        .select(feed.key, *feed.version, feed.operation, *attributes)
    )
    events_df = initial_df.select(feed.key, *attributes).unionByName(
        changes, allowMissingColumns=True
    )
    deduplicated_df = latest_per_key(events_df, [feed.key, feed.time], [feed.change_id])
    with_end_df = Timeline.of(events_df, feed.key, [feed.time]).following(
        deduplicated_df, F.col(feed.time), "valid_to"
    )
    periods_df = with_end_df.filter(~feed.is_delete.eqNullSafe(True)).withColumnRenamed(
        feed.time, "valid_from"
    )
    return periods_df.select(
        feed.key, "valid_from", "valid_to", feed.change_id, *attributes
    )


def diff_refresh(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[str],
    value: Column,
    in_previous_refresh: Column,
) -> DataFrame:
    """Return the changes a refresh makes to a target that stores the latest `value` per key.

    The previous refresh covered only rows matching `in_previous_refresh`; the new one covers all rows. A key
    whose latest value is null is absent from the target. Both snapshots are computed in one aggregation,
    which avoids joining two full tables. `change` is 'added', 'removed' or 'altered'.
    """
    sort_key = F.struct(*order_by)
    versions_df = df.groupBy(*as_list(keys)).agg(
        F.max_by(value, F.when(in_previous_refresh, sort_key)).alias("old"),
        F.max_by(value, sort_key).alias("new"),
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("altered")
    )
    return versions_df.filter("NOT old <=> new").select(
        *as_list(keys), change_type.alias("change"), "old", "new"
    )
