"""Upserts and deletes by key: rewrite hash buckets (copy-on-write) or append behind a view (merge-on-read)."""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepgate.functions.columns import Keys, as_list, column, quote
from stepgate.operators.joins import lookup
from stepgate.operators.keys import latest_per_key
from stepgate.sources.catalog import (
    BATCH_COLUMN,
    BUCKET_COLUMN,
    BUCKETS_PROPERTY,
    LOADS_PROPERTY,
    layout,
    get_table_property,
)
from stepgate.sources.warehouse import Warehouse

DEFAULT_BUCKETS = 8

_IS_REMOVED = "_is_removed"


class KeyedTable:
    """Reads and rewrites the hash buckets of table `name` that the keys in `changes_df` map to.

    The bucket count is fixed once set, so choose it well above the number of keys in a typical update.
    A table that is not yet bucketed, or whose keys or `schema` differ, gets a one-time full rewrite.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Keys,
        changes_df: DataFrame,
        n_buckets: int = DEFAULT_BUCKETS,
    ):
        self._warehouse = warehouse
        self._name = name
        self._schema = schema
        self._keys = as_list(keys)
        self._stored = (
            warehouse.read_with_hidden(name) if warehouse.exists(name) else None
        )
        bucket_spec = self._stored is not None and get_table_property(
            warehouse.describe(name), BUCKETS_PROPERTY
        )
        bucket_keys, self._n_buckets = (
            json.loads(bucket_spec) if bucket_spec else (None, n_buckets)
        )
        self._is_bucketed = bucket_keys == self._keys and layout(
            self._stored.schema[:-1]
        ) == layout(schema)
        self._buckets = list(range(self._n_buckets))
        if self._is_bucketed:
            self._buckets = sorted(
                changes_df.agg(F.collect_set(self._bucket())).first()[0]
            )

    def read(self) -> DataFrame:
        """Return the rows in the affected buckets, filling columns missing from the stored table with nulls."""
        if self._stored is None:
            return self._warehouse.spark.range(0).to(self._schema.toNullable())
        df = (
            self._stored.filter(F.col(BUCKET_COLUMN).isin(self._buckets))
            if self._is_bucketed
            else self._stored
        )
        return df.to(self._schema.toNullable())

    def replace(self, deletes_df: DataFrame, inserts_df: DataFrame) -> None:
        """Delete the keys in `deletes_df` and insert `inserts_df`. Both must contain only keys from `changes_df`.

        Buckets are committed one at a time. If the update is interrupted, rerunning it completes it.
        """
        retained_df = lookup(
            self.read(),
            deletes_df.select(*map(column, self._keys)),
            self._keys,
            "left_anti",
            match_nulls=True,
        )
        df = retained_df.unionByName(
            inserts_df.to(self._schema.toNullable())
        ).withColumn(BUCKET_COLUMN, self._bucket())
        new_bucket_spec = (
            None if self._is_bucketed else json.dumps([self._keys, self._n_buckets])
        )
        self._warehouse.publish_buckets(self._name, df, self._buckets, new_bucket_spec)

    def _bucket(self) -> Column:
        # Cast keys to the table's types first, because equal numbers of different widths hash differently.
        key_columns = (
            column(key).cast(self._schema[key].dataType) for key in self._keys
        )
        return F.pmod(F.xxhash64(*key_columns), F.lit(self._n_buckets)).cast("int")


def uses_append_mode(warehouse: Warehouse, name: str, n_buckets: int | None) -> bool:
    """Return whether `name` is updated with `append_by_key`. `n_buckets` only matters before the first update."""
    metadata = warehouse.describe(name)
    if get_table_property(metadata, BUCKETS_PROPERTY):
        return False
    return n_buckets is None or bool(get_table_property(metadata, LOADS_PROPERTY))


def append_by_key(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    keys: Keys,
    is_removed: str = "false",
) -> None:
    """Upsert `df` into a table without reading or rewriting existing data. Both must have one row per key.

    Each row replaces the row with the same key, or deletes it if the SQL condition `is_removed` is true. Null is
    a valid key. The rows are committed atomically as a new partition, and `name` becomes a view of the latest
    row per key. Replaying the last update is idempotent. Filters on the keys are still pushed down to the scan.
    """
    schema = warehouse.read(name).schema
    load_df = df.withColumn(_IS_REMOVED, F.expr(is_removed)).to(
        schema.toNullable().add(_IS_REMOVED, "boolean")
    )
    warehouse.append_load(
        name,
        load_df,
        partial(_build_latest_rows_query, columns=schema.names, keys=as_list(keys)),
    )


def read_matching(
    warehouse: Warehouse, name: str, keys: Keys, keys_df: DataFrame
) -> DataFrame:
    """Read the rows of an `append_by_key` table that match `keys_df`, whose columns must be a subset of `keys`.

    Joining against the view would shuffle every load first. This filters the loads during the scan instead,
    provided `keys_df` is small enough for Spark to broadcast.
    """
    loads = get_table_property(warehouse.describe(name), LOADS_PROPERTY)
    stored_df = warehouse.spark.table(loads) if loads else warehouse.read(name)
    matched_df = lookup(
        stored_df, keys_df, keys_df.columns, "left_semi", match_nulls=True
    )
    if not loads:
        return matched_df
    latest_df = latest_per_key(matched_df, keys, [BATCH_COLUMN])
    return latest_df.filter(f"{_IS_REMOVED} IS NOT TRUE").drop(
        _IS_REMOVED, BATCH_COLUMN
    )


def _build_latest_rows_query(loads: str, columns: list[str], keys: list[str]) -> str:
    """Return SQL for the latest row per key, excluding deletes. Keys are unique per load, so there is no skew."""
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(map(quote, keys))} ORDER BY {BATCH_COLUMN} DESC)"
    return f"""
        SELECT {", ".join(map(quote, columns))} FROM (SELECT *, {row_number_sql} AS _age FROM {loads})
        WHERE _age = 1 AND {_IS_REMOVED} IS NOT TRUE"""
