"""Test that tables stay readable when an update fails at any DDL statement, and that a retry completes it."""

from contextlib import contextmanager, suppress
from itertools import count

import pytest

from stepgate import Warehouse, drop
from stepgate.operators.changes import ChangeFeed, append_changes, merge_changes
from stepgate.operators.targets import split_for_quarantine, release
from stepgate.sources.keyed import append_by_key
from stepgate.streaming.targets import append_stream
from tests.support import to_multiset, frame

TABLE, HELD = "lake.test.clean", "lake.test.held"


@pytest.fixture
def cuts(spark, monkeypatch):
    """Yield a new warehouse and a context manager that injects a failure, for each DDL statement in turn."""
    original_sql, triggered_failures = spark.sql, []

    @contextmanager
    def fail_after(n_statements):
        ddl_counter = count()

        def failing_sql(statement, *args):
            if (
                statement.startswith(("CREATE TABLE", "CREATE VIEW", "ALTER", "DROP"))
                and next(ddl_counter) >= n_statements
            ):
                triggered_failures.append(n_statements)
                raise ConnectionError
            return original_sql(statement, *args)

        with monkeypatch.context() as patch, suppress(ConnectionError):
            patch.setattr(spark, "sql", failing_sql)
            yield

    def generate_scenarios():
        for n_statements in count():
            yield Warehouse.sandbox(spark, "lake"), fail_after(n_statements)
            if n_statements not in triggered_failures:
                assert n_statements > 3
                return

    return generate_scenarios()


def test_interrupted_schema_change_leaves_old_or_new_table(spark, cuts):
    for lake, injected_failure in cuts:
        lake.publish(TABLE, spark.range(1))
        with injected_failure:
            lake.publish(TABLE, frame(spark, "word STRING", [("new",)]))
        assert to_multiset(lake.read(TABLE)) in (
            to_multiset([(0,)]),
            to_multiset([("new",)]),
        )
        lake.publish(TABLE, spark.range(2))
        assert lake.count(TABLE) == 2
        spark.sql(f"DROP TABLE {lake.resolve(TABLE)}")
        assert not lake.exists(TABLE)


def test_retried_quarantine_release_does_not_lose_or_duplicate_rows(spark, cuts):
    for lake, injected_failure in cuts:
        lake.publish_split(
            split_for_quarantine(
                spark.range(3, numPartitions=1), [drop("high", "id >= 2")], TABLE, HELD
            )
        )
        with injected_failure:
            release(lake, TABLE, HELD, [drop("high", "id >= 1")])
        release(lake, TABLE, HELD, [drop("high", "id >= 1")])
        assert (to_multiset(lake.read(TABLE)), to_multiset(lake.read(HELD))) == (
            to_multiset([(1,), (2,)]),
            to_multiset([(0, ["high"])]),
        )


@pytest.mark.parametrize("merge", [merge_changes, append_changes])
def test_retried_first_merge_preserves_unmatched_rows(spark, cuts, merge):
    feed = ChangeFeed(key="k", time="at", change_id="id")
    changes_df = frame(
        spark,
        "k INT, at INT, id INT, op STRING, v STRING",
        [(1, 1, 1, "upsert", "new")],
    )
    for lake, injected_failure in cuts:
        lake.publish(TABLE, frame(spark, "k INT, v STRING", [(1, "old"), (2, "old")]))
        with injected_failure:
            merge(lake, TABLE, changes_df, feed)
        merge(lake, TABLE, changes_df, feed)
        assert to_multiset(lake.read(TABLE).select("k", "v")) == to_multiset(
            [(1, "new"), (2, "old")]
        )


def test_first_append_by_key_is_atomic(spark, cuts):
    old_rows, new_rows = (
        [(key, value) for key in range(2)] for value in ("old", "new")
    )
    updates_df = frame(spark, "k INT, v STRING", new_rows)
    for lake, injected_failure in cuts:
        lake.publish(TABLE, frame(spark, "k INT, v STRING", old_rows))
        with injected_failure:
            append_by_key(lake, TABLE, updates_df, "k")
        assert to_multiset(lake.read(TABLE)) in (
            to_multiset(old_rows),
            to_multiset(new_rows),
        )
        append_by_key(lake, TABLE, updates_df, "k")
        assert to_multiset(lake.read(TABLE)) == to_multiset(new_rows)


def test_interrupted_full_refresh_keeps_data_and_checkpoint_consistent(land, cuts):
    stream = land([(1, 1), (2, -2)])
    for lake, injected_failure in cuts:
        append_stream(lake, TABLE, stream, [drop("positive", "v > 0")])
        with injected_failure:
            append_stream(
                lake, TABLE, stream, [drop("negative", "v < 0")], full_refresh=True
            )
        assert append_stream(lake, TABLE, stream).rows_seen == 0
        assert to_multiset(lake.read(TABLE)) in (
            to_multiset([(1, 1)]),
            to_multiset([(2, -2)]),
        )
