"""Test that updates to unbucketed tables write only the changed rows and become visible atomically."""

from datetime import datetime, timedelta

import pytest

from stepgate.sources.keyed import append_by_key, uses_append_mode, read_matching
from stepgate.streaming.episodes import maintain_episodes_table
from stepgate.streaming.targets import upsert_stream_aggregates
from tests.support import to_multiset, final_plan, delete_last_commit, frame

TABLE = "lake.test.kept"
START = datetime(2025, 3, 1)
HOUR = timedelta(hours=1)


def count_written_rows(lake, run_update) -> int:
    """Run an update, assert that it only adds files, and return the row count of the new files."""
    files_before = set(lake.read(TABLE).inputFiles())
    run_update()
    files_after = set(lake.read(TABLE).inputFiles())
    assert files_before < files_after
    return lake.spark.read.parquet(*files_after - files_before).count()


def test_keys_are_updated_deleted_and_reinserted(lake, spark):
    schema = "`the.key` INT, part INT, v STRING"
    lake.publish(
        TABLE,
        frame(
            spark,
            schema,
            [(1, 0, "old"), (2, 0, "old"), (3, 0, "old"), (None, 0, "old")],
        ),
    )
    for rows in (
        [(1, 0, None), (2, 0, None), (None, 0, "new")],
        [(2, 0, "back"), (3, 1, "new"), (4, 0, None)],
        [],
    ):
        append_by_key(
            lake,
            TABLE,
            frame(spark, schema, rows),
            ["the.key", "part"],
            is_removed="v IS NULL",
        )
    assert to_multiset(lake.read(TABLE)) == to_multiset(
        [(2, 0, "back"), (3, 0, "old"), (3, 1, "new"), (None, 0, "new")]
    )
    assert "EqualTo(part,1)" in final_plan(lake.read(TABLE).filter("part = 1"))


def test_read_matching_filters_before_any_shuffle(lake, spark):
    schema = "k INT, part INT, v STRING"
    keys = ["k", "part"]
    lookup_keys_df = spark.range(2).selectExpr("nullif(int(id), 0) AS k")
    lake.publish(
        TABLE,
        frame(
            spark,
            schema,
            [(1, 0, "old"), (1, 1, "old"), (2, 0, "old"), (None, 0, "old")],
        ),
    )
    assert read_matching(lake, TABLE, keys, lookup_keys_df).count() == 3
    append_by_key(
        lake,
        TABLE,
        frame(spark, schema, [(1, 0, None), (1, 1, "new")]),
        keys,
        is_removed="v IS NULL",
    )
    actual = read_matching(lake, TABLE, keys, lookup_keys_df)
    assert to_multiset(actual) == to_multiset([(1, 1, "new"), (None, 0, "old")])
    plan = final_plan(actual)
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_batch_writes_only_changed_aggregates(lake, land):
    def run_stream(*files):
        upsert_stream_aggregates(
            lake,
            TABLE,
            land(*files).groupBy("id").count(),
            "id",
            small_state_partitions=1,
            n_buckets=None,
        )

    run_stream([(key, 0) for key in [None, *range(1000)]])
    assert (
        count_written_rows(
            lake, lambda: run_stream([(7, 0), (7, 0), (None, 0), (1000, 0)])
        )
        == 3
    )
    delete_last_commit(lake, TABLE)
    run_stream()
    assert to_multiset(lake.read(TABLE)) == to_multiset(
        (dict.fromkeys(range(1001), 1) | {7: 3, None: 2}).items()
    )


@pytest.mark.parametrize("choices", [(2, None), (None, 2)])
def test_table_keeps_write_mode_of_first_update(lake, land, choices):
    for n_buckets in choices:
        upsert_stream_aggregates(
            lake, TABLE, land([(1, 0)]).groupBy("id").count(), "id", 1, n_buckets
        )
    assert to_multiset(lake.read(TABLE)) == to_multiset([(1, 2)])
    assert lake.progress_folder(TABLE) and uses_append_mode(
        lake, TABLE, choices[1]
    ) == (choices[0] is None)


def test_batch_writes_only_changed_episodes(lake, land):
    def run_stream(*hours):
        events = land(
            [("x", START + hour * HOUR) for hour in hours],
            columns="key STRING, at TIMESTAMP_NTZ",
        )
        maintain_episodes_table(
            lake, TABLE, events, "key", "at", 2 * HOUR, "at", n_buckets=None
        )

    run_stream(*range(0, 400, 4))
    # The first two episodes merge into one with an earlier start time.
    assert count_written_rows(lake, lambda: run_stream(-1, 2)) == 3
    unchanged_episodes = [
        ("x", START + hour * HOUR, START + hour * HOUR, 1, 0)
        for hour in range(8, 400, 4)
    ]
    assert to_multiset(lake.read(TABLE)) == to_multiset(
        [("x", START - HOUR, START + 4 * HOUR, 4, 1), *unchanged_episodes]
    )
