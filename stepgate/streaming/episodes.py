"""Streaming sessionization: group each key's events into gap-based sessions (episodes), with no lateness limit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepgate.functions.columns import Keys, as_list, column
from stepgate.operators.intervals import sessionize_events, merge_episodes
from stepgate.operators.joins import lookup
from stepgate.sources.keyed import (
    DEFAULT_BUCKETS,
    KeyedTable,
    append_by_key,
    uses_append_mode,
    read_matching,
)
from stepgate.sources.storage import save, scratch_scope
from stepgate.sources.warehouse import Warehouse
from stepgate.streaming.batches import process_available_now
from stepgate.streaming.targets import append_stream


def events_table_name(name: str) -> str:
    """Return the name of the deduplicated events table backing the sessions table `name`."""
    return f"{name}_events"


def maintain_episodes_table(
    warehouse: Warehouse,
    name: str,
    events_df: DataFrame,
    keys: Keys,
    time_col: str,
    gap: timedelta,
    once_per: str,
    n_buckets: int | None = DEFAULT_BUCKETS,
) -> None:
    """Incrementally maintain a table equal to `intervals.sessionize_events` over all events so far.

    Each row records the `batch_id` that last wrote it. Events are deduplicated on `once_per` across all
    batches. Spark's session windows either drop late rows or emit every session in every batch, so the
    table itself serves as state: each batch's sessions are merged with the existing ones for the same keys,
    replacing those they extend or bridge. This rewrites the buckets holding those keys. If `n_buckets`
    is None, a batch writes only the changed sessions and commits them atomically.
    """
    keys, events_table = as_list(keys), events_table_name(name)
    required_cols = map(column, dict.fromkeys([once_per, *keys, time_col]))
    append_stream(
        warehouse, events_table, events_df.select(*required_cols), once_per=once_per
    )
    schema = (
        sessionize_events(warehouse.read(events_table), keys, time_col, gap)
        .withColumn("batch_id", F.lit(0).cast("bigint"))
        .schema
    )

    def rewrite_buckets(new_df: DataFrame, batch_id: int) -> None:
        table = KeyedTable(warehouse, name, schema, keys, new_df, n_buckets)
        # An interrupted batch is replayed, so skip the keys it has already updated.
        updated_keys_df = (
            table.read()
            .filter(F.col("batch_id") == batch_id)
            .select(*map(column, keys))
        )
        pending_df = lookup(new_df, updated_keys_df, keys, "left_anti")
        existing_df = lookup(
            table.read().drop("batch_id"),
            pending_df.select(*map(column, keys)),
            keys,
            "left_semi",
        )
        merged_df = merge_episodes(existing_df.unionByName(pending_df), keys, gap)
        table.replace(pending_df, merged_df.withColumn("batch_id", F.lit(batch_id)))

    def append_changes(new_df: DataFrame, batch_id: int) -> None:
        primary_key = [*keys, "first_at"]
        affected_df = read_matching(
            warehouse, name, primary_key, new_df.select(*map(column, keys)).distinct()
        )
        existing = save(
            affected_df, from_this_batch=F.count_if(F.col("batch_id") == batch_id)
        )
        if not existing.figures["from_this_batch"]:
            changes_df = _compute_episode_changes(
                existing.rows.drop("batch_id"), new_df, keys, gap
            ).withColumn("batch_id", F.lit(batch_id))
            append_by_key(
                warehouse, name, changes_df, primary_key, is_removed="n_events IS NULL"
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            new_sessions = save(sessionize_events(batch_df, keys, time_col, gap))
            if new_sessions.n_rows:
                upsert_sessions(new_sessions.rows, batch_id)

    checkpoint_dir = warehouse.open_stream_target(name, schema, batched=False)
    upsert_sessions = (
        append_changes
        if uses_append_mode(warehouse, name, n_buckets)
        else rewrite_buckets
    )
    process_available_now(
        warehouse.read_stream(events_table, reader=name), checkpoint_dir, process_batch
    )


def _compute_episode_changes(
    existing_df: DataFrame, new_df: DataFrame, keys: list[str], gap: timedelta
) -> DataFrame:
    """Return the sessions `new_df` inserts or updates, plus tombstones (null `n_events`) for superseded start times."""
    before_df = existing_df.drop("last_at").withColumnRenamed("n_events", "_n_before")
    joined_df = merge_episodes(existing_df.unionByName(new_df), keys, gap).join(
        before_df, [*keys, "first_at"], "full"
    )
    return joined_df.filter("NOT n_events <=> _n_before").drop("_n_before")
