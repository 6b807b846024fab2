"""Streaming table sinks. Each call processes all available input and then returns."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from stepgate.functions.columns import Keys, column
from stepgate.functions.transformations import union_all_by_name
from stepgate.operators.changes import ChangeFeed, append_changes, merge_changes
from stepgate.operators.joins import lookup
from stepgate.operators.keys import latest_per_key
from stepgate.operators.rules import (
    RULE_COLUMNS,
    Rule,
    RuleCounts,
    count_rules,
    enforce_rules,
    observe_rules,
)
from stepgate.operators.targets import with_declared_schema
from stepgate.sources.files import create_local_dataframe
from stepgate.sources.keyed import (
    DEFAULT_BUCKETS,
    KeyedTable,
    append_by_key,
    uses_append_mode,
)
from stepgate.sources.storage import (
    ensure_folder,
    save,
    saved_briefly,
    scratch_scope,
    write_text_if_absent,
)
from stepgate.sources.warehouse import TableSplit, Warehouse
from stepgate.streaming.batches import (
    StateMetrics,
    process_available_now,
    get_state_store_settings,
)

_BATCH_RECORD_SCHEMA = f"batch_id BIGINT, {RULE_COLUMNS}"
_LEDGER_SCHEMA = "batch_id BIGINT, rows_seen BIGINT, rows_kept BIGINT"


def append_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    rules: Sequence[Rule] = (),
    schema: str | None = None,
    comment: str | None = None,
    once_per: str | None = None,
    full_refresh: bool = False,
) -> RuleCounts:
    """Append a stream's unprocessed rows to a table exactly once, and return this run's rule counts.

    Rules apply to each micro-batch as they do in a batch run. A batch that violates a fail rule raises
    `RuleViolation` and none of its rows become visible; the next run retries it with that run's rules.

    If `once_per` is set, rows are deduplicated on that column against the table's full history.
    Existing keys are looked up in the table itself, so there is no growing state store.

    A `full_refresh` rebuilds the table from the start of the stream. The rows and the stream progress
    are replaced together, and only if the rebuild succeeds. Downstream streams also need a full refresh,
    and raise `SourceRebuilt` until they get one.
    """
    if full_refresh:
        with warehouse.rebuilding(name) as staging_table:
            return append_stream(
                warehouse, staging_table, stream, rules, schema, comment, once_per
            )
    stream, rules = with_declared_schema(stream, rules, schema)
    progress_dir = warehouse.open_stream_target(name, stream.schema, comment)
    batch_counts: list[RuleCounts] = []

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            if once_per:
                batch_df = _deduplicate_batch(
                    batch_df, warehouse.read_before_batch(name, batch_id), once_per
                )
            valid_df, get_counts = observe_rules(batch_df, rules)
            warehouse.append_batch(
                name, valid_df, batch_id, check=lambda: get_counts().enforce(name)
            )
        batch_counts.append(get_counts())
        _write_rule_counts(warehouse, progress_dir, batch_id, batch_counts[-1])

    process_available_now(stream, progress_dir, append_batch)
    return RuleCounts.total(rules, batch_counts)


def validate_stream(
    warehouse: Warehouse,
    name: str,
    ledger_table: str,
    stream: DataFrame,
    rules: Sequence[Rule],
    full_refresh: bool = False,
) -> tuple[DataFrame, RuleCounts]:
    """Validate the unprocessed rows of stream `name` without storing them. Return the filtered stream and this run's counts.

    Validation reads only the rules' columns and tracks its own progress, so each batch is counted once
    no matter how many tables consume the result. `ledger_table` gets one row per accepted batch, and is
    the name to pass to `read_rule_totals`. A batch that violates a fail rule raises `RuleViolation` before
    any reader starts, and is validated again on the next call. If such rows arrive later, while the
    readers are running, they fail the reader's batch.
    """
    if full_refresh:
        with warehouse.rebuilding(ledger_table) as staging_table:
            return validate_stream(warehouse, name, staging_table, stream, rules)
    progress_dir = warehouse.open_stream_target(
        ledger_table, StructType.fromDDL(_LEDGER_SCHEMA)
    )
    batch_counts: list[RuleCounts] = []

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = count_rules(batch_df, rules)
        counts.enforce(name)
        ledger_df = create_local_dataframe(
            warehouse.spark,
            [(batch_id, counts.rows_seen, counts.rows_kept)],
            _LEDGER_SCHEMA,
        )
        warehouse.append_batch(ledger_table, ledger_df, batch_id)
        _write_rule_counts(warehouse, progress_dir, batch_id, counts)
        batch_counts.append(counts)

    process_available_now(stream, progress_dir, validate_batch)
    return enforce_rules(stream, rules, name), RuleCounts.total(rules, batch_counts)


def read_batch_rule_counts(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the per-rule counts for every batch appended to a table, across all runs."""
    progress_dir = warehouse.progress_folder(name)
    if progress_dir is None:
        raise ValueError(f"{name} is not fed by a stream")
    return warehouse.spark.read.schema(_BATCH_RECORD_SCHEMA).json(
        ensure_folder(warehouse.spark, _rule_counts_dir(progress_dir))
    )


def read_rule_totals(warehouse: Warehouse, name: str) -> DataFrame:
    """Sum `read_batch_rule_counts` per rule. Rules with the same name and action are distinguished by index."""
    grouped_counts = read_batch_rule_counts(warehouse, name).groupBy(
        "rule_index", "rule_name", "action"
    )
    return grouped_counts.agg(
        F.sum("passed").alias("passed"), F.sum("failed").alias("failed")
    )


def split_stream(
    warehouse: Warehouse, stream: DataFrame, split_fn: Callable[[DataFrame], TableSplit]
) -> None:
    """Route each row of a stream to exactly one of two tables using `split_fn`, reading the stream once."""
    table_split = split_fn(stream)
    progress_dir = warehouse.open_stream_target(
        table_split.first, table_split.first_schema
    )
    warehouse.open_stream_target(
        table_split.second, table_split.second_schema, companion_of=table_split.first
    )
    process_available_now(
        stream,
        progress_dir,
        lambda batch_df, batch_id: warehouse.append_split(split_fn(batch_df), batch_id),
    )


def upsert_stream_aggregates(
    warehouse: Warehouse,
    name: str,
    aggregates_df: DataFrame,
    keys: Keys,
    small_state_partitions: int | None = None,
    n_buckets: int | None = DEFAULT_BUCKETS,
) -> StateMetrics:
    """Upsert the results of a streaming aggregation into a table by `keys`.

    The aggregates are held in Spark's state store, and each batch rewrites the `KeyedTable` buckets that
    contain changes. If `n_buckets` is None, only the changed aggregates are written, using `append_by_key`.
    If the input has no watermark, rows are included however late they arrive. Set `small_state_partitions`
    if the number of keys does not grow with the input.
    """
    progress_dir = warehouse.open_stream_target(
        name, aggregates_df.schema, batched=False
    )

    def append_batch(batch_df: DataFrame, _: int) -> None:
        append_by_key(warehouse, name, batch_df, keys)

    def rewrite_buckets(batch_df: DataFrame, _: int) -> None:
        with saved_briefly(batch_df) as updates:
            if updates.n_rows:
                table = KeyedTable(
                    warehouse, name, aggregates_df.schema, keys, updates.rows, n_buckets
                )
                table.replace(updates.rows, updates.rows)

    write_batch = (
        append_batch
        if uses_append_mode(warehouse, name, n_buckets)
        else rewrite_buckets
    )
    return process_available_now(
        aggregates_df,
        progress_dir,
        write_batch,
        "update",
        get_state_store_settings(aggregates_df.sparkSession, small_state_partitions),
    )


def merge_stream(
    warehouse: Warehouse,
    name: str,
    changes_df: DataFrame,
    feed: ChangeFeed,
    attributes: Sequence[str],
    n_buckets: int | None = DEFAULT_BUCKETS,
) -> None:
    """Maintain a table of each key's current `attributes` from a change stream that may be out of order.

    Each batch is applied with `merge_changes`, or with `append_changes` if `n_buckets` is None.
    """
    apply_changes = (
        append_changes
        if n_buckets is None
        else partial(merge_changes, n_buckets=n_buckets)
    )
    projected_df = changes_df.select(feed.key, *feed.version, *map(column, attributes))
    progress_dir = warehouse.open_stream_target(
        name, projected_df.schema, batched=False
    )
    process_available_now(
        changes_df,
        progress_dir,
        lambda batch_df, _: apply_changes(warehouse, name, batch_df, feed),
    )


def _write_rule_counts(
    warehouse: Warehouse, progress_dir: str, batch_id: int, counts: RuleCounts
) -> None:
    if counts.rules:
        fields = StructType.fromDDL(_BATCH_RECORD_SCHEMA).names
        records = (
            json.dumps(dict(zip(fields, (batch_id, *rule))))
            for rule in counts.per_rule()
        )
        write_text_if_absent(
            warehouse.spark,
            f"{_rule_counts_dir(progress_dir)}/{batch_id}.json",
            "\n".join(records),
        )


def _rule_counts_dir(progress_dir: str) -> str:
    return f"{progress_dir}/rule_counts"


def _deduplicate_batch(
    batch_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return one row for each key in the batch that is not already in `existing_df`.

    The batch's keys are materialized so that Spark knows their size and, when they are few, can match
    them without shuffling the existing table. Matching keys are unioned with the batch as rows that take
    precedence during deduplication and are then dropped. For integer and string keys, only the batch's
    key range is read, which is small if keys increase over time.
    """
    candidates_df = batch_df.withColumn("_is_stored", F.lit(False))
    if not existing_df.isEmpty():
        supports_range_filter = isinstance(
            batch_df.schema[key].dataType, IntegralType | StringType
        )
        bounds = (
            {"least": F.min(column(key)), "greatest": F.max(column(key))}
            if supports_range_filter
            else {}
        )
        batch_keys = save(batch_df.select(column(key)), **bounds)
        if supports_range_filter:
            in_range = column(key).between(
                batch_keys.figures["least"], batch_keys.figures["greatest"]
            )
            existing_df = existing_df.filter(in_range | column(key).isNull())
        matched_keys_df = lookup(
            existing_df.select(column(key)),
            batch_keys.rows,
            key,
            "left_semi",
            match_nulls=True,
        )
        candidates_df = union_all_by_name(
            candidates_df, matched_keys_df.withColumn("_is_stored", F.lit(True))
        )
    return (
        latest_per_key(candidates_df, key, ["_is_stored"])
        .filter("NOT _is_stored")
        .drop("_is_stored")
    )
