import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stepgate.operators import intervals
from stepgate.operators.intervals import overlap_join
from stepgate.operators.rolling import add_rolling_sums
from stepgate.session import session_settings
from tests.support import to_multiset, final_plan, frame, count_shuffled_rows

TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
MANY_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_task_share(df) -> float:
    rows_per_task = to_multiset(
        df.withColumn("task", F.spark_partition_id()).toArrow().select(["task"])
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize(
    "few_periods",
    [0, 60, 1_000],
    ids=["all keys binned", "one key binned", "no key binned"],
)
@pytest.mark.parametrize(
    ("kind", "zone"), [("TIMESTAMP_NTZ", None), ("TIMESTAMP", UTC)]
)
def test_overlap_join_matches_nested_loop_for_any_interval_length(
    spark, monkeypatch, kind, zone, few_periods
):
    monkeypatch.setattr(intervals, "_FEW_PERIODS", few_periods)
    rng = random.Random(1)
    epoch = datetime(1970, 1, 1, tzinfo=zone)
    times = [
        None,
        *(epoch + sign * 7**power * TICK for power in range(20) for sign in (-1, 1)),
    ]

    def make_intervals(n):
        return [
            (rng.choice([1, 1, 2, None]), *rng.choices(times, k=2), i % (n - 5))
            for i in range(n)
        ]

    left = make_intervals(150)
    right = make_intervals(120)
    expected = []
    for left_key, a, b, left_id in left:
        for right_key, c, d, right_id in right:
            start = max(filter(None, (a, c)), default=None)
            end = min(filter(None, (b, d)), default=None)
            if (
                left_key
                and left_key == right_key
                and (start is None or end is None or start < end)
            ):
                expected.append((left_key, left_id, right_id, start, end))
    actual_df = overlap_join(
        frame(spark, f"key INT, start {kind}, end {kind}, left INT", left),
        frame(spark, f"key INT, `valid.from` {kind}, bin {kind}, right INT", right),
        "key",
        ("start", "end"),
        ("valid.from", "bin"),
    )
    assert to_multiset(
        actual_df.select("key", "left", "right", "overlap_start", "overlap_end")
    ) == to_multiset(expected)


def test_overlap_join_distributes_hot_key_across_tasks(spark):
    def make_intervals(n, seconds, names):
        bounds = (
            F.timestamp_seconds((F.col("id") + offset) * seconds).alias(name)
            for offset, name in enumerate(names)
        )
        return spark.range(n).select(F.lit(0).alias("key"), *bounds)

    with session_settings(spark, MANY_TASKS_CONF):
        joined_df = overlap_join(
            make_intervals(30_000, 2, "ab"),
            make_intervals(20_000, 3, "cd"),
            "key",
            ("a", "b"),
            ("c", "d"),
        )
        assert joined_df.count() == 40_000
        assert largest_task_share(joined_df) < 0.05
        assert "NestedLoop" not in final_plan(joined_df.limit(1))


def test_overlap_join_shuffles_non_skewed_keys_once(spark):
    def make_intervals(names):
        bounds = (
            "timestamp_seconds(id)",
            "timestamp_seconds(id + shiftleft(1, int(id % 23)))",
        )
        return spark.range(2_000).selectExpr(
            "id % 500 AS key",
            *(f"{bound} AS {name}" for bound, name in zip(bounds, names)),
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        joined_df = overlap_join(
            make_intervals("ab"), make_intervals("cd"), "key", ("a", "b"), ("c", "d")
        )
        assert count_shuffled_rows(joined_df) == 4_000


@pytest.mark.parametrize("few_periods", [0, 1_000])
def test_overlap_join_keeps_duplicates_and_skips_null_keys_and_empty_intervals(
    spark, monkeypatch, few_periods
):
    def collect_overlaps(left, right):
        left = frame(
            spark, "key INT, part STRING, a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", left
        )
        right = frame(
            spark, "key BIGINT, part STRING, c TIMESTAMP_NTZ, d TIMESTAMP_NTZ", right
        )
        return to_multiset(
            overlap_join(left, right, ["key", "part"], ("a", "b"), ("c", "d")).drop(
                *"abcd"
            )
        )

    monkeypatch.setattr(intervals, "_FEW_PERIODS", few_periods)
    start = datetime(2025, 1, 1)
    unmatched_rows = [
        (None, "x", None, None),
        (1, None, None, None),
        (1, "x", start, start),
        (1, "x", start + DAY, start),
    ]
    rows = [(1, "x", start, start + DAY)] * 2 + [(2, "x", None, None)] + unmatched_rows
    assert collect_overlaps(rows, rows) == to_multiset(
        [(1, "x", start, start + DAY)] * 4 + [(2, "x", None, None)]
    )
    assert not collect_overlaps(rows, []) and not collect_overlaps(unmatched_rows, rows)


@pytest.mark.parametrize("sliced", [False, True])
def test_rolling_sums_match_python_reference(spark, request, sliced):
    if sliced:
        request.getfixturevalue("small_slices")
    rng = random.Random(2)
    times = [
        datetime(2025, 3, 7, 2, 30) + step * DAY / 4 + ticks * TICK
        for step in range(16)
        for ticks in (0, 1)
    ]
    keys = ["hot"] * 30 + [None, *map(str, range(30))]
    rows = [
        (i, rng.choice(keys), rng.choice([*times, None]), rng.choice([None, -3, i]))
        for i in range(900)
    ]
    rows += rows[:20]
    expected = []
    for row_id, key, event_time, _ in rows:
        if key and event_time:
            window = [
                v or 0
                for _, k, t, v in rows
                if k == key and t and event_time - DAY <= t < event_time
            ]
            expected.append((row_id, len(window), sum(window)))
    df = frame(spark, "tie INT, row STRING, time TIMESTAMP_NTZ, total INT", rows)
    actual_df = add_rolling_sums(
        df, "row", "time", "tie", DAY, {"n": F.lit(1), "total": F.col("total")}
    )
    assert to_multiset(actual_df.select("tie", "n", "total")) == to_multiset(expected)


@pytest.mark.parametrize("seconds", ["id", "0"])
def test_rolling_sums_distribute_hot_key_across_tasks(spark, small_slices, seconds):
    df = spark.range(300_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", f"timestamp_seconds({seconds}) AS at"
    )
    with session_settings(spark, MANY_TASKS_CONF):
        actual_df = add_rolling_sums(df, "key", "at", "id", DAY, {"n": F.lit(1)})
        assert largest_task_share(actual_df) < 0.15
        assert actual_df.agg(F.max("n")).first()[0] == (
            28_800 if seconds == "id" else 0
        )
