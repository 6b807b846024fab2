"""Test that stateful streams match sequential reference implementations across restarts and evict expired state."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stepgate.operators import ordered
from stepgate.session import session_settings
from stepgate.sources.catalog import CatalogTable
from stepgate.streaming import drift
from stepgate.streaming.confirmations import (
    ConfirmationSpec,
    write_unconfirmed_rows,
    read_unconfirmed_rows,
)
from stepgate.streaming.drift import ReadingColumns, write_drift_alarms
from stepgate.streaming.episodes import maintain_episodes_table
from stepgate.streaming.intake import quarantine_table_name
from stepgate.streaming.windows import (
    SlidingWindows,
    upsert_window_counts,
    read_windows,
)
from tests.support import (
    to_multiset,
    delete_last_commit,
    with_row_counter,
    count_scanned_rows,
)

TABLE = "lake.test.watched"
INBOX = "lake.test.watched_inbox"
EVENTS_SCHEMA = "id INT, key STRING, at TIMESTAMP_NTZ, v BIGINT"
# Start of the one-hour daylight saving gap in the test session's time zone.
START = datetime(2025, 3, 9, 2)
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def count_state_rows(lake, **options) -> int:
    checkpoint = f"{lake.progress_folder(TABLE)}/checkpoint"
    return (
        lake.spark.read.format("statestore").options(**options).load(checkpoint).count()
    )


def events(seed, n_events, start_hour, end_hour, start=START):
    """Generate random events within one microsecond of hour boundaries, some with a null key or timestamp."""
    rng = random.Random(seed)
    timestamps = [
        start + hour * HOUR + offset * TICK
        for hour in range(start_hour, end_hour)
        for offset in (-1, 0, 1)
    ]
    keys = ["hot", "hot", "hot", "a", "b", None]
    return [
        (1000 * seed + i, rng.choice(keys), rng.choice([*timestamps, None]), i % 3)
        for i in range(n_events)
    ]


@pytest.mark.parametrize(
    ("keys", "start", "n_buckets"),
    [((), START, 8), (("key",), datetime(1969, 12, 31), 8), (("key",), START, None)],
)
def test_closed_windows_are_final_and_every_row_is_counted_or_quarantined(
    lake, land, keys, start, n_buckets
):
    windows = SlidingWindows("at", length=3 * HOUR, slide=HOUR, delay=4 * HOUR)
    counts, expected, quarantined, max_ts, closed = (
        {"n": F.lit(True)},
        Counter(),
        [],
        datetime(1900, 1, 1),
        Counter(),
    )
    for seed in range(3):
        rows = events(seed, 120, 8 * seed - 10, 8 * seed + 10, start)
        watermark = max_ts - windows.delay
        for event_id, key, ts, value in rows:
            if ts is None or value == 2 or ts <= watermark:
                quarantined.append(
                    (event_id, "unusable" if ts is None or value == 2 else "late")
                )
                continue
            hour, max_ts = ts.replace(minute=0, second=0, microsecond=0), max(
                max_ts, ts
            )
            expected.update(
                (*[key][: len(keys)], hour - offset * HOUR) for offset in range(3)
            )
        stream = land(rows, columns=EVENTS_SCHEMA)
        assert upsert_window_counts(
            lake, TABLE, stream, windows, counts, keys, "v < 2", n_buckets
        ).removed
        delete_last_commit(lake, [INBOX, TABLE, INBOX][seed])

        actual_df = read_windows(lake, TABLE, windows).select(
            *keys, "window_start", "n", "closed"
        )
        is_closed = {
            window: window[-1] + windows.length <= max_ts - windows.delay
            for window in expected
        }
        assert to_multiset(actual_df) == to_multiset(
            (*window, n, is_closed[window]) for window, n in expected.items()
        )
        assert closed <= (closed := to_multiset(actual_df.filter("closed")))
    assert to_multiset(
        lake.read(quarantine_table_name(TABLE)).select("id", "set_aside_as")
    ) == to_multiset(quarantined)
    assert count_state_rows(lake) == len(expected) - len(closed)


def test_window_length_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindows("at", 3 * HOUR, 2 * HOUR, HOUR)


def test_unconfirmed_rows_match_nested_loop_join_and_are_evicted_from_state(lake, land):
    def run_stream(rows, confirmation_rows, final=False):
        streams = land(rows, columns=EVENTS_SCHEMA, feed="rows"), land(
            confirmation_rows, columns=EVENTS_SCHEMA, feed="witnesses"
        )
        write_unconfirmed_rows(
            lake,
            TABLE,
            *streams,
            ConfirmationSpec("key", "at", within=2 * HOUR, delay=6 * HOUR),
            final=final,
        )

    def read_findings():
        return to_multiset(read_unconfirmed_rows(lake, TABLE).select("id", "reason"))

    # Two matches span batches: row "x" arrives before its confirmation, and row "y" arrives after its confirmation.
    boundary = START + 38 * HOUR
    rows = [
        [*events(1, 90, 0, 40), (1, "x", boundary, 0)],
        [*events(2, 60, 35, 60), (2, "y", boundary - 2 * HOUR, 0)],
    ]
    confirmations = [
        [*events(3, 25, 0, 40), (3, "y", boundary, 0)] * 2,
        [*events(4, 15, 35, 60), (4, "x", boundary + 2 * HOUR, 0)],
    ]
    expected = [
        (event_id, "unmatched" if key and ts else "unusable")
        for event_id, key, ts, _ in rows[0] + rows[1]
        if not (
            key
            and ts
            and any(
                k == key and t and abs(t - ts) <= 2 * HOUR
                for _, k, t, _ in confirmations[0] + confirmations[1]
            )
        )
    ]

    run_stream(rows[0], confirmations[0])
    assert 0 < lake.count(TABLE) and read_findings() <= to_multiset(expected)
    assert 0 < count_state_rows(lake, joinSide="left") < len(rows[0]) / 2
    delete_last_commit(lake, TABLE)
    run_stream(rows[1], confirmations[1], final=True)
    assert read_findings() == to_multiset(expected)
    assert count_state_rows(lake, joinSide="left") == 1
    run_stream([(5, "z", START + 100 * HOUR, 0)], [])
    assert read_findings() == to_multiset([*expected, (5, "late")])


def test_confirmations_share_state_rows_and_match_across_time_blocks(lake, land):
    spec = ConfirmationSpec("key", "at", within=2 * HOUR, delay=40 * HOUR)

    def run_stream(rows, confirmation_rows, final=False):
        streams = land(rows, columns=EVENTS_SCHEMA, feed="rows"), land(
            confirmation_rows, columns=EVENTS_SCHEMA, feed="witnesses"
        )
        return write_unconfirmed_rows(lake, TABLE, *streams, spec, final=final)

    rows = [events(1, 400, 0, 200), events(2, 400, 165, 300)]
    hourly_confirmations = [
        (hour, "steady", START + hour * HOUR, 0) for hour in range(200)
    ]
    confirmations = [
        events(3, 90, 0, 200) + hourly_confirmations,
        events(4, 70, 165, 300),
    ]
    expected = [
        (event_id, "unmatched" if key and ts else "unusable")
        for event_id, key, ts, _ in rows[0] + rows[1]
        if not (
            key
            and ts
            and any(
                k == key and t and abs(t - ts) <= 2 * HOUR
                for _, k, t, _ in confirmations[0] + confirmations[1]
            )
        )
    ]
    run_stream(rows[0], confirmations[0])
    assert (
        0 < lake.count(TABLE) and 0 < count_state_rows(lake, joinSide="right") <= 4 * 5
    )
    run_stream(rows[1], confirmations[1], final=True)
    assert to_multiset(
        read_unconfirmed_rows(lake, TABLE).select("id", "reason")
    ) == to_multiset(expected)


def reference_alarms(rows):
    states = {}
    for ts, event_id, key, value in sorted(
        {(ts, event_id, key, value) for event_id, key, ts, value in rows if key}
    ):
        last_ts, baseline, directions = states.get(key, (None, None, []))
        if last_ts is None or ts - last_ts > 7 * DAY:
            states[key] = ts, value, [None]
            continue
        direction = (
            "high"
            if 4 * value > 5 * baseline
            else "low" if 4 * value < 3 * baseline else None
        )
        if (
            direction
            and directions[-2:] == [direction] * 2
            and directions[-3] != direction
        ):
            yield event_id, key, ts, value, direction, baseline
        states[key] = ts, (7 * baseline + value) // 8, [*directions[-2:], direction]


def test_drift_alarms_match_reference_when_hot_keys_are_sliced(
    lake, land, small_slices
):
    rng, rows = random.Random(1), []
    for event_id in range(40_000):
        ts = (
            START + event_id // 3 * timedelta(minutes=2) + (event_id > 30_000) * 8 * DAY
        )
        key = rng.choices(["hot", "stuck", "rare", None], [700, 300, 2, 1])[0]
        stuck_value = 10 if event_id // 7_000 % 2 else 900
        rows.append(
            (
                event_id,
                key,
                ts,
                (
                    stuck_value
                    if key == "stuck"
                    else rng.choice([0, 3, 100, 110, 120, 130, 400])
                ),
            )
        )
    # Add a series that spans the restart and a gap of exactly seven days, plus a key that goes permanently inactive.
    boundary = rows[21_000][2]
    rows += [
        (-i, "edge", boundary + i * TICK, value)
        for i, value in ((-3, 10), (-2, 2**40), (-1, 2**41))
    ]
    rows += [
        (-4, "edge", boundary + 7 * DAY - TICK, 2**42),
        (-5, "gone", datetime(1969, 1, 1), 1),
    ]
    rows = rng.sample(rows + rows[::50], len(rows) + len(rows[::50]))

    def run_stream(batch):
        write_drift_alarms(
            lake,
            TABLE,
            land(batch, columns=EVENTS_SCHEMA),
            ReadingColumns("id", "key", "at", "v"),
        )

    run_stream([row for row in rows if row[2] < boundary])
    assert count_state_rows(lake) == 4
    delete_last_commit(lake, TABLE)
    run_stream([row for row in rows if row[2] >= boundary] + [(-6, "hot", START, 5)])
    expected = list(reference_alarms(rows))
    assert {"hot", "stuck", "edge"} <= {alarm[1] for alarm in expected}
    assert to_multiset(lake.read(TABLE)) == to_multiset(expected)
    assert to_multiset(
        lake.read(quarantine_table_name(TABLE))
        .filter("set_aside_as = 'late'")
        .select("id")
    ) == to_multiset([(-6,)])

    stateful_input_df = lake.read(INBOX).filter("is_last OR NOT is_known")
    assert (
        stateful_input_df.filter("key = 'hot'").select("slice").distinct().count() > 10
    )
    assert stateful_input_df.count() < 0.7 * len(rows)


def test_hot_key_fluctuating_by_one_unit_is_split_across_tasks(
    lake, land, small_slices
):
    # Integer rounding leaves any baseline from -1 to 5 unchanged, and each baseline produces different alarms.
    rng = random.Random(2)
    rows = [
        (n, "hot", START + n * TICK, rng.choice([5, 6]) if n else 4)
        for n in range(100_000)
    ]
    write_drift_alarms(
        lake,
        TABLE,
        land(rows, columns=EVENTS_SCHEMA),
        ReadingColumns("id", "key", "at", "v"),
    )
    expected = list(reference_alarms(rows))
    assert len(expected) > 5000 and to_multiset(lake.read(TABLE)) == to_multiset(
        expected
    )
    slice_counts = [
        n
        for _, n in lake.read(INBOX)
        .filter("is_last OR NOT is_known")
        .groupBy("slice")
        .count()
        .collect()
    ]
    assert (
        len(slice_counts) > 10
        and max(slice_counts) < 360
        and sum(slice_counts) < len(rows) / 3
    )


def test_drift_alarms_slice_hot_key_with_only_two_scans_per_batch(
    lake, land, monkeypatch
):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 1_000)
    rng = random.Random(4)
    valid_rows = [
        (n, "hot", START + n * TICK, rng.choice([10, 100, 900])) for n in range(12_000)
    ]
    invalid_rows = [
        (None, "hot", START, 1),
        (-1, None, START, 1),
        (-2, "hot", None, 1),
        (-3, "hot", START, None),
    ] * 2
    stream, counter = with_row_counter(
        land(
            rows := valid_rows + valid_rows[::40] + invalid_rows, columns=EVENTS_SCHEMA
        )
    )
    write_drift_alarms(lake, TABLE, stream, ReadingColumns("id", "key", "at", "v"))
    assert counter.value == 2 * len(rows)
    assert 8 < lake.read(INBOX).select("slice").distinct().count() < 16

    # Neither an empty batch nor a batch of only invalid rows adds an alarm.
    write_drift_alarms(
        lake,
        TABLE,
        land([], invalid_rows, columns=EVENTS_SCHEMA),
        ReadingColumns("id", "key", "at", "v"),
    )
    assert to_multiset(lake.read(TABLE)) == to_multiset(reference_alarms(valid_rows))
    assert to_multiset(lake.read(quarantine_table_name(TABLE))) == to_multiset(
        (*row, "unusable") for row in invalid_rows * 2
    )


def test_scan_for_precomputed_alarms_skips_most_inbox_rows(lake, land):
    # Every hundredth key resets after an inactivity gap, so its alarm is computed without the state store.
    rows = [
        (n, f"k{key}", START + n * HOUR, 10) for key in range(1_000) for n in range(85)
    ]
    rows += [
        (n, f"k{key}", START + 20 * DAY + n * HOUR, 10**n)
        for key in range(0, 1_000, 100)
        for n in range(4)
    ]
    with session_settings(lake.spark, {"spark.sql.shuffle.partitions": "1"}):
        write_drift_alarms(
            lake,
            TABLE,
            land(rows, columns=EVENTS_SCHEMA),
            ReadingColumns("id", "key", "at", "v"),
        )
    assert lake.count(TABLE) == 10 and to_multiset(lake.read(TABLE)) == to_multiset(
        reference_alarms(rows)
    )
    assert count_scanned_rows(lake.read(INBOX).filter("alarm != 0")) < len(rows) / 4


def test_keys_share_state_buckets_and_are_evicted_individually(lake, land, monkeypatch):
    monkeypatch.setattr(drift, "_BUCKETS", 3)
    rng = random.Random(3)

    def make_readings(keys, day_range):
        timestamps = [
            START + hour * HOUR
            for hour in range(24 * day_range[0], 24 * day_range[1], 8)
        ]
        return [
            (n, f"k{key}", ts, rng.choice([10, 100, 900]))
            for key in keys
            for n, ts in enumerate(timestamps)
        ]

    def run_and_get_state_keys(batch):
        write_drift_alarms(
            lake,
            TABLE,
            land(batch, columns=EVENTS_SCHEMA),
            ReadingColumns("id", "key", "at", "v"),
        )
        state_df = lake.spark.read.format("statestore").load(
            f"{lake.progress_folder(TABLE)}/checkpoint"
        )
        return {
            key
            for (key,) in state_df.selectExpr(
                "explode(value.groupState.names)"
            ).collect()
        }

    batches = make_readings(range(60), (0, 4)), make_readings(range(20), (4, 13))
    assert len(run_and_get_state_keys(batches[0])) == 60 and count_state_rows(lake) == 3
    assert run_and_get_state_keys(batches[1]) == {f"k{key}" for key in range(20)}
    expected = list(reference_alarms(batches[0] + batches[1]))
    assert len(expected) > 20 and to_multiset(lake.read(TABLE)) == to_multiset(expected)


def reference_episodes(rows, max_gap):
    episodes = []
    for key, ts, _ in sorted(
        {(key, ts, event_id) for event_id, key, ts, _ in rows if key and ts}
    ):
        if episodes and episodes[-1][0] == key and ts - episodes[-1][2] <= max_gap:
            episodes[-1][2:] = ts, episodes[-1][3] + 1
        else:
            episodes.append([key, ts, ts, 1])
    return episodes


@pytest.mark.parametrize("n_buckets", [8, None])
def test_late_event_merges_two_stored_episodes(lake, land, n_buckets):
    boundary_events = [(1, "x", START, 0), (2, "x", START + 4 * HOUR, 0)]
    batches = [
        events(1, 50, 0, 90) + boundary_events,
        events(2, 30, 0, 90) + [(3, "x", START + 2 * HOUR, 0), boundary_events[0]],
    ]
    for batch_number, batch in enumerate(batches, start=1):
        maintain_episodes_table(
            lake,
            TABLE,
            land(batch, columns=EVENTS_SCHEMA),
            "key",
            "at",
            2 * HOUR,
            "id",
            n_buckets,
        )
        delete_last_commit(lake, TABLE)
        assert to_multiset(lake.read(TABLE).drop("batch_id")) == to_multiset(
            reference_episodes(sum(batches[:batch_number], []), 2 * HOUR)
        )
    assert to_multiset(
        lake.read(TABLE).filter("key = 'x'").select("n_events")
    ) == to_multiset([(3,)])


def test_episodes_do_not_double_count_events_after_partial_bucket_commit(
    lake, land, monkeypatch
):
    def run_stream(*files):
        maintain_episodes_table(
            lake,
            TABLE,
            land(*files, columns=EVENTS_SCHEMA),
            "key",
            "at",
            HOUR,
            once_per="id",
        )

    def move_partition_or_fail(table, name, bucket, path):
        if bucket > 3:
            raise ConnectionError
        original_move(table, name, bucket, path)

    original_move = CatalogTable.move_partition
    rows = [(event_id, f"k{event_id % 20}", START, 0) for event_id in range(40)]
    run_stream(rows[:20])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CatalogTable, "move_partition", move_partition_or_fail)
        run_stream(rows[20:])
    assert {row.n_events for row in lake.read(TABLE).collect()} == {1, 2}
    run_stream()
    assert to_multiset(lake.read(TABLE).drop("batch_id")) == to_multiset(
        reference_episodes(rows, HOUR)
    )
