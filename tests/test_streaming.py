import os
import time
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from stepgate import (
    Job,
    JobFailed,
    RuleViolation,
    Source,
    SourceRebuilt,
    Step,
    drop,
    fail,
    run_job,
    warn,
)
from stepgate.jobs.lake import METER_READS, METERS
from stepgate.jobs.streams import feeds
from stepgate.plans.runner import view_ledger_table_name
from stepgate.sources.origins import get_stream_origins
from stepgate.streaming.targets import (
    append_stream,
    read_batch_rule_counts,
    validate_stream,
    read_rule_totals,
)
from tests.support import to_multiset, delete_last_commit, frame

SOURCE = "lake.test.source"
TARGET = "lake.test.hourly_token"
NOON = datetime(2025, 3, 8, 12)
NEXT_DAY = datetime(2025, 3, 9, 12)
READS_SCHEMA = "meter_id BIGINT, read_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, usage_wh BIGINT, voltage DOUBLE"


def test_rows_and_counts_are_written_exactly_once_across_restarts_and_replays(
    lake, land
):
    rules = [drop("positive", "v > 0"), warn("small", "v < 5")]
    assert (
        append_stream(
            lake, TARGET, land([(1, 1), (1, 1)], [(2, None), (3, 9)]), rules
        ).rows_seen
        == 4
    )
    delete_last_commit(lake, TARGET)
    append_stream(lake, TARGET, land([(4, -1)]), rules)
    assert append_stream(lake, TARGET, land(), rules).rows_seen == 0
    assert to_multiset(lake.read(TARGET)) == to_multiset([(1, 1), (1, 1), (3, 9)])
    expected_totals = [
        (0, "positive", "expect_or_drop", 3, 2),
        (1, "small", "expect", 3, 2),
    ]
    assert to_multiset(read_rule_totals(lake, TARGET)) == to_multiset(expected_totals)
    assert read_batch_rule_counts(lake, TARGET).count() == 6


def test_failed_batch_is_not_published_until_rule_is_relaxed(lake, land):
    append_stream(lake, TARGET, land([(1, 1)]), [fail("positive", "v > 0")])
    with pytest.raises(RuleViolation, match="1 of 2 rows.*'positive'"):
        append_stream(
            lake,
            TARGET,
            land([(2, 2), (3, -3)]),
            [drop("hiding", "v > 0"), fail("positive", "v > 0")],
        )
    assert to_multiset(lake.read(TARGET)) == to_multiset([(1, 1)])
    append_stream(lake, TARGET, land(), [drop("positive", "v > 0")])
    assert to_multiset(lake.read(TARGET)) == to_multiset([(1, 1), (2, 2)])


def test_deduplicates_across_batches(lake, land):
    append_stream(
        lake, TARGET, land([(1, 1), (1, 1), (None, 0), (9, 9)], [(5, 5)]), once_per="id"
    )
    delete_last_commit(lake, TARGET)
    append_stream(
        lake, TARGET, land([(9, 9), (2, 2), (5, 5)], [(None, 0)], []), once_per="id"
    )
    assert to_multiset(lake.read(TARGET)) == to_multiset(
        [(1, 1), (None, 0), (9, 9), (5, 5), (2, 2)]
    )


def test_deduplicates_on_timestamp_key(lake, land):
    append_stream(
        lake,
        TARGET,
        land([(NOON,)], [(NOON,)], columns="at TIMESTAMP_NTZ"),
        once_per="at",
    )
    assert to_multiset(lake.read(TARGET)) == to_multiset([(NOON,)])


def test_stream_applies_declared_schema_and_rejects_schema_change(lake, land):
    append_stream(
        lake,
        TARGET,
        land([(1, 2)]),
        schema="v STRING COMMENT 'Value', id BIGINT",
        comment="Streamed",
    )
    assert to_multiset(lake.read(TARGET)) == to_multiset([("2", 1)])
    assert lake.list_columns(TARGET).first()[-2:] == ("Value", "Streamed")
    assert read_rule_totals(lake, TARGET).isEmpty()
    with pytest.raises(ValueError, match="drop it"):
        append_stream(lake, TARGET, land())


def test_dropping_table_resets_its_checkpoint(lake, land, spark):
    append_stream(lake, TARGET, land([(1, 1)]))
    assert "hourly_token" in lake.progress_folder(TARGET)
    spark.sql(f"DROP TABLE {lake.resolve(TARGET)}")
    append_stream(lake, TARGET, land([(2, 2)]))
    assert to_multiset(lake.read(TARGET)) == to_multiset([(1, 1), (2, 2)])


def test_streaming_sink_must_be_a_table(lake, land, tmp_path):
    land([(1, 1)])
    lake.attach("lake.test.source", str(tmp_path))
    with pytest.raises(JobFailed, match="only a table"):
        run_job(
            lake,
            Job("j", [Step(TARGET, [Source("lake.test.source")])]),
            streamed=["lake.test.source"],
        )
    steps = [
        Step("passing", [Source("lake.test.source")], target_type="temporary_view"),
        Step(TARGET, [Source("passing")], target_type="table"),
    ]
    for _ in range(2):
        run_job(lake, Job("j", steps), streamed=["lake.test.source"])
    assert lake.count(TARGET) == 1
    assert lake.superseded_folders(TARGET) == []


def test_key_counts_and_hourly_quality_accumulate_across_batches_and_replays(
    lake, land
):
    batches = [
        [(1, NOON, NOON, 5, 230.0), (None, None, NOON, 5, 230.0)],
        [
            (1, NOON, NEXT_DAY, None, None),
            (2, NOON, NEXT_DAY.replace(second=1), -1, 0.0),
            (None, None, NOON, 5, 230.0),
        ],
    ]
    trackers = {
        feeds.track_repeated_keys: feeds.REPEATED_KEYS,
        feeds.track_hourly_quality: feeds.HOURLY_QUALITY,
    }
    for rows in batches:
        reads_df = land(rows, columns=READS_SCHEMA)
        for track, table in trackers.items():
            track(lake, reads_df)
            if rows is batches[0]:
                delete_last_commit(lake, table)
    assert to_multiset(lake.read(feeds.REPEATED_KEYS)) == to_multiset(
        [(1, NOON, 2), (None, None, 2)]
    )
    assert to_multiset(lake.read(feeds.HOURLY_QUALITY)) == to_multiset(
        [(NOON, 2, 1, 1, 1)]
    )


def test_each_message_is_routed_to_exactly_one_table(lake, land):
    schema = "received_at TIMESTAMP_NTZ, payload STRING"
    # The truncated payload is synthetic test data.
    first_batch = [(NOON, '{"meter_id": 1, "usage_wh": -2}'), (NOON, '{"meter_id": 1')]
    feeds.ingest_messages(lake, land(first_batch, columns=schema))
    delete_last_commit(lake, feeds.TYPED_MESSAGES)
    feeds.ingest_messages(lake, land([(NEXT_DAY, None)], columns=schema))
    assert to_multiset(feeds.count_daily_messages(lake)) == to_multiset(
        [(NOON.date(), 1, 1, 1), (NEXT_DAY.date(), 0, 1, 0)]
    )
    assert to_multiset(
        lake.read(feeds.QUARANTINED_MESSAGES).select("payload")
    ) == to_multiset([('{"meter_id": 1',), (None,)])


def test_late_upsert_does_not_restore_deleted_meter(lake, land):
    schema = "meter_id INT, changed_at INT, change_id INT, op STRING, district STRING, tariff STRING, max_wh INT"
    batches = [
        [(1, 5, 1, "delete", None, None, None), (2, 1, 2, "upsert", "north", None, 9)],
        [
            (1, 4, 3, "upsert", "late", None, 1),
            (2, 1, 4, "upsert", "south", None, None),
        ],
    ]
    for rows in batches:
        feeds.upsert_register_changes(lake, land(rows, columns=schema))
    assert to_multiset(lake.read(feeds.REGISTER)) == to_multiset(
        [(2, 1, 4, "south", None, None)]
    )
    superseded = lake.superseded_folders(feeds.REGISTER)
    assert superseded
    assert not any(
        folder.split("/")[-2] in lake.progress_folder(feeds.REGISTER)
        for folder in superseded
    )


def test_view_is_refreshed_from_streaming_table(lake, land, spark, tmp_path):
    lake.publish(METERS, frame(spark, "meter_id BIGINT, tariff STRING", [(1, "flat")]))
    lake.attach(METER_READS, str(tmp_path), land(columns=READS_SCHEMA).schema)
    for usages in ([(1, 5), (7, 1)], [(1, 6), (1, -1)]):
        rows = [(meter_id, NOON, NOON, usage, None) for meter_id, usage in usages]
        land(rows, columns=READS_SCHEMA)
        assert feeds.refresh_tariff_usage(lake).steps[0].counts.rows_seen == 2
    assert to_multiset(lake.read(feeds.TARIFF_DAYS)) == to_multiset(
        [("flat", NOON.date(), 2, 11), (None, NOON.date(), 1, 1)]
    )


def test_rules_with_same_name_have_separate_totals(lake, land):
    append_stream(
        lake,
        TARGET,
        land([(1, 1), (2, 2)]),
        [warn("same", "v > 0"), warn("same", "v > 1")],
    )
    assert to_multiset(read_rule_totals(lake, TARGET)) == to_multiset(
        [(0, "same", "expect", 2, 0), (1, "same", "expect", 1, 1)]
    )


def test_downstream_streaming_table_receives_each_row_exactly_once(lake, land):
    silver_table = "lake.test.silver"

    def refresh_silver():
        append_stream(lake, silver_table, lake.read_stream(TARGET))

    append_stream(lake, TARGET, land())
    refresh_silver()
    append_stream(lake, TARGET, land([(1, 1)], [(2, 2)]))
    refresh_silver()
    for table in (TARGET, silver_table):
        delete_last_commit(lake, table)
    with pytest.raises(RuleViolation):
        append_stream(
            lake, TARGET, land([(3, 3)], [(4, -4)]), [fail("positive", "v > 0")]
        )
    refresh_silver()
    assert to_multiset(lake.read(silver_table)) == to_multiset([(1, 1), (2, 2), (3, 3)])


def test_full_refresh_replaces_rows_and_checkpoint_only_on_success(lake, land):
    append_stream(lake, TARGET, land([(1, 1), (2, -2)]), [drop("positive", "v > 0")])
    with pytest.raises(RuleViolation):
        append_stream(
            lake, TARGET, land(), [fail("positive", "v > 0")], full_refresh=True
        )
    assert to_multiset(lake.read(TARGET)) == to_multiset([(1, 1)])
    append_stream(lake, TARGET, land(), [drop("negative", "v < 0")], full_refresh=True)
    assert append_stream(lake, TARGET, land([(3, 3)])).rows_seen == 1
    append_stream(lake, "lake.test.copy", lake.read_stream(TARGET))
    assert to_multiset(lake.read("lake.test.copy")) == to_multiset([(2, -2), (3, 3)])


def test_ingests_file_with_old_modification_time(lake, land, tmp_path):
    def ingest_new_files():
        append_stream(lake, TARGET, land())
        append_stream(lake, "lake.test.by_name", lake.read_stream(SOURCE))

    lake.attach(SOURCE, str(tmp_path), land([(1, 1)]).schema)
    ingest_new_files()
    existing_files = set(tmp_path.glob("*.parquet"))
    land([(2, 2)])
    for file in set(tmp_path.glob("*.parquet")) - existing_files:
        os.utime(file, (time.time() - 9 * 86400,) * 2)
    ingest_new_files()
    assert lake.count(TARGET) == lake.count("lake.test.by_name") == 2


def test_rebuilt_source_requires_downstream_full_refresh(lake, land):
    def refresh_silver(**options):
        append_stream(
            lake,
            "lake.test.silver",
            lake.read_stream(TARGET).filter("v > 0").select("id"),
            **options,
        )

    append_stream(lake, TARGET, land([(1, 1)]))
    refresh_silver()
    append_stream(lake, TARGET, land([(2, 2)]), full_refresh=True)
    with pytest.raises(SourceRebuilt, match="hourly_token.*full refresh"):
        refresh_silver()
    assert lake.count("lake.test.silver") == 1
    refresh_silver(full_refresh=True)
    refresh_silver()
    assert to_multiset(lake.read("lake.test.silver")) == to_multiset([(1,), (2,)])


def test_reader_receives_only_unprocessed_batches(lake, land):
    silver_table = "lake.test.silver"
    append_stream(lake, TARGET, land([(1, 1)], [(2, 2)]))
    append_stream(lake, silver_table, lake.read_stream(TARGET, silver_table))
    append_stream(lake, TARGET, land([(3, 3)]))
    unprocessed_df = lake.read_stream(TARGET, silver_table)
    assert [
        (origin.after, origin.last) for origin in get_stream_origins(unprocessed_df)
    ] == [(1, 2)]
    with pytest.raises(ValueError, match="another reader"):
        append_stream(lake, "lake.test.other", unprocessed_df)
    delete_last_commit(lake, silver_table)
    append_stream(lake, silver_table, unprocessed_df)
    append_stream(lake, silver_table, lake.read_stream(TARGET, silver_table))
    assert to_multiset(lake.read(silver_table)) == to_multiset([(1, 1), (2, 2), (3, 3)])


def test_streaming_view_validates_each_batch_once_for_all_readers(lake, land, tmp_path):
    def run_with_rule(rule, **options):
        view_step = Step(
            "kept",
            [Source(SOURCE)],
            target_type="temporary_view",
            rules=[rule, warn("small", "v < 5")],
        )
        odd_step = Step(
            "lake.test.odd",
            [Source("kept")],
            target_type="table",
            rules=[drop("odd", "id % 2 = 1")],
        )
        steps = [
            view_step,
            odd_step,
            Step(TARGET, [Source("kept")], target_type="table"),
        ]
        return run_job(lake, Job("j", steps), streamed=[SOURCE], **options)

    def read_view_totals():
        return to_multiset(
            read_rule_totals(lake, view_ledger_table_name(lake, "j", "Kept")).select(
                "rule_name", "passed", "failed"
            )
        )

    lake.attach(SOURCE, str(tmp_path), land([(1, 1), (2, 9), (3, None)]).schema)
    assert run_with_rule(drop("positive", "v > 0")).steps[0].counts.failed == (1, 2)
    delete_last_commit(lake, view_ledger_table_name(lake, "j", "kept"))
    land([(4, -4), (5, 5)])
    with pytest.raises(JobFailed, match="kept was not published.*'has value'"):
        run_with_rule(fail("has value", "v IS NULL OR v > 0"))
    assert (lake.count(TARGET), lake.count("lake.test.odd")) == (2, 1)
    assert read_view_totals() == to_multiset([("positive", 2, 1), ("small", 1, 2)])
    run_with_rule(drop("positive", "v > 0"))
    assert (to_multiset(lake.read(TARGET)), lake.count("lake.test.odd")) == (
        to_multiset([(1, 1), (2, 9), (5, 5)]),
        2,
    )
    assert read_view_totals() == to_multiset([("positive", 3, 2), ("small", 2, 3)])
    run_with_rule(drop("negative", "v < 0"), full_refresh=True)
    assert (to_multiset(lake.read(TARGET)), read_view_totals()) == (
        to_multiset([(4, -4)]),
        to_multiset([("negative", 1, 4), ("small", 2, 3)]),
    )


def test_invalid_row_arriving_after_view_validation_is_not_published(lake, land):
    rules = [drop("hiding", "v > 0"), fail("positive", "v > 0")]
    validated_df, _ = validate_stream(
        lake, "kept", "lake.test.ledger", land([(1, 1)]), rules
    )
    land([(2, 2), (3, -3)])
    with pytest.raises(PySparkException, match="kept breaks the fail rule 'positive'"):
        append_stream(lake, TARGET, validated_df)
    assert to_multiset(lake.read(TARGET)) == to_multiset([(1, 1)])
