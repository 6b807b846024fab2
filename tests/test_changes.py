import random

import pytest

from stepgate import Warehouse
from stepgate.operators.changes import (
    ChangeFeed,
    append_changes,
    merge_changes,
    tombstone_table_name,
)
from stepgate.streaming.targets import merge_stream
from tests.support import to_multiset, delete_last_commit, frame

FEED = ChangeFeed(key="k", time="at", change_id="id")
CHANGES_SCHEMA = "k INT, at INT, id INT, op STRING, v STRING"
TABLE = "lake.test.current"


@pytest.mark.parametrize("merge", [merge_changes, append_changes])
def test_merge_is_independent_of_batch_boundaries_and_order(lake, spark, merge):
    rng = random.Random(2)
    changes = [
        (
            rng.randint(0, 14),
            rng.randint(0, 4),
            n,
            rng.choice(["upsert", "delete", "other"]),
            f"v{n}",
        )
        for n in range(45)
    ]
    initial_rows = [
        (None, "no key"),
        (None, "no key"),
        (0, "old"),
        (0, "old twice"),
        (99, "untouched"),
        (99, "untouched"),
    ]
    lake.publish(TABLE, frame(spark, "k INT, v STRING", initial_rows))
    batches = [changes[0::3], changes[1::3], changes[2::3]]
    for batch in [*batches, batches[0]]:
        merge(lake, TABLE, frame(spark, CHANGES_SCHEMA, batch), FEED)

    latest_changes = {
        change[0]: change for change in sorted(changes) if change[3] != "other"
    }
    expected = [(k, v, None, None) for k, v in initial_rows if k not in latest_changes]
    expected += [
        (k, v, at, change_id)
        for k, at, change_id, op, v in latest_changes.values()
        if op == "upsert"
    ]
    assert to_multiset(lake.read(TABLE)) == to_multiset(expected)


@pytest.mark.parametrize("unwritten", [TABLE, tombstone_table_name(TABLE)])
def test_retry_recovers_merge_interrupted_between_table_writes(
    lake, spark, monkeypatch, unwritten
):
    lake.publish(TABLE, frame(spark, "k INT, v STRING", [(1, "old")]))
    delete_df = frame(spark, CHANGES_SCHEMA, [(1, 5, 2, "delete", None)])
    original_publish_buckets = Warehouse.publish_buckets

    def failing_publish_buckets(self, name, *args, **kwargs):
        if name == unwritten:
            raise ConnectionError
        original_publish_buckets(self, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "publish_buckets", failing_publish_buckets)
        merge_changes(lake, TABLE, delete_df, FEED)
    merge_changes(lake, TABLE, delete_df, FEED)
    merge_changes(
        lake, TABLE, frame(spark, CHANGES_SCHEMA, [(1, 4, 3, "upsert", "late")]), FEED
    )
    assert lake.count(TABLE) == 0


def test_single_key_batch_rewrites_only_one_bucket(lake, spark):
    lake.publish(
        TABLE, frame(spark, "k BIGINT, v STRING", [(k, "old") for k in range(100)])
    )
    file_snapshots = []
    for version in range(4):
        merge_changes(
            lake,
            TABLE,
            frame(
                spark, CHANGES_SCHEMA, [(7, version, version, "upsert", f"v{version}")]
            ),
            FEED,
        )
        file_snapshots.append(set(lake.read(TABLE).inputFiles()))
    assert len({file.split("/")[-2] for file in file_snapshots[0]}) == 8
    assert (
        len({file.split("/")[-2] for file in file_snapshots[0] ^ file_snapshots[-1]})
        == 1
    )
    assert to_multiset(lake.read(TABLE).select("k", "v")) == to_multiset(
        (k, "v3" if k == 7 else "old") for k in range(100)
    )
    assert len(lake.superseded_folders(TABLE)) == 1


def test_append_writes_one_row_per_key_and_is_visible_to_sql(lake, spark):
    lake.publish(
        TABLE,
        spark.range(200_000).selectExpr("id AS k", "'old' AS v"),
        comment="Today's rows",
    )
    files_before = set(lake.read(TABLE).inputFiles())
    changes_df = spark.range(3000).selectExpr(
        "int(id % 1000) * 200 AS k", "id AS at", "id", "'upsert' AS op", "'new' AS v"
    )
    append_changes(lake, TABLE, changes_df, FEED)
    files_after = set(lake.read(TABLE).inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1000
    )
    counts_df = spark.sql(
        f"SELECT v, count(*), min(at) FROM {lake.resolve(TABLE)} GROUP BY v"
    )
    assert to_multiset(counts_df) == to_multiset(
        [("old", 199_000, None), ("new", 1000, 2000)]
    )
    assert lake.describe(TABLE)["comment"] == "Today's rows"


def test_switching_merge_mode_requires_republishing_table(lake, spark):
    lake.publish(TABLE, frame(spark, "k INT, v STRING", [(1, "old"), (2, "old")]))
    delete_df, upsert_df = (
        frame(spark, CHANGES_SCHEMA, [row])
        for row in [(1, 5, 1, "delete", None), (2, 5, 2, "upsert", "new")]
    )
    append_changes(lake, TABLE, delete_df, FEED)
    with pytest.raises(ValueError, match="append_changes"):
        merge_changes(lake, TABLE, upsert_df, FEED)
    lake.publish(TABLE, lake.read(TABLE))
    merge_changes(lake, TABLE, upsert_df, FEED)
    with pytest.raises(ValueError, match="merge_changes"):
        append_changes(lake, TABLE, delete_df, FEED)
    assert to_multiset(lake.read(TABLE)) == to_multiset([(2, "new", 5, 2)])


def test_managed_table_with_version_columns_applies_only_newer_changes(lake, spark):
    lake.publish("lake.test.other", spark.range(0))
    initial_df = frame(
        spark, "k INT, v STRING, at INT, id INT", [(1, "kept", 5, 1), (2, "old", 5, 2)]
    )
    initial_df.write.saveAsTable(lake.resolve(TABLE))
    append_changes(
        lake,
        TABLE,
        frame(
            spark,
            CHANGES_SCHEMA,
            [(1, 4, 3, "delete", None), (2, 6, 4, "upsert", "new")],
        ),
        FEED,
    )
    assert to_multiset(lake.read(TABLE)) == to_multiset(
        [(1, "kept", 5, 1), (2, "new", 6, 4)]
    )


def test_append_mode_stream_handles_replay_and_preserves_deletes(lake, land):
    initial_files = [(1, 1, 1, "upsert", "a"), (2, 1, 2, "upsert", "b")], [
        (1, 5, 3, "delete", None),
        (3, 5, 4, "upsert", "c"),
    ]
    merge_stream(
        lake,
        TABLE,
        land(*initial_files, columns=CHANGES_SCHEMA),
        FEED,
        ["v"],
        n_buckets=None,
    )
    delete_last_commit(lake, TABLE)
    merge_stream(
        lake,
        TABLE,
        land([(1, 2, 5, "upsert", "late")], columns=CHANGES_SCHEMA),
        FEED,
        ["v"],
        n_buckets=None,
    )
    assert to_multiset(lake.read(TABLE)) == to_multiset(
        [(2, 1, 2, "b"), (3, 5, 4, "c")]
    )
