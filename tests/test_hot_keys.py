"""Test operator correctness and partition balance under key skew."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stepgate.jobs import get_reference_sql, get_builtin_jobs
from stepgate.operators.joins import lookup
from stepgate.operators.keys import latest_per_key
from stepgate.operators.ordered import Timeline, as_of_join
from stepgate.session import session_settings
from tests.support import assert_matches_sql, to_multiset, final_plan, frame


def test_previous_and_following_across_slices_match_unsliced_window(
    spark, small_slices
):
    rng = random.Random(5)
    start = datetime(2025, 3, 9, 2, 30)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randint(0, 40)}"]),
            rng.choice(
                [None, start, start + timedelta(microseconds=rng.randint(0, 50))]
            ),
            i,
            i if rng.random() < 0.02 else None,
        )
        for i in range(3000)
    ]
    df = frame(spark, "key STRING, at TIMESTAMP_NTZ, id INT, value INT", rows)
    timeline = Timeline.of(df, "key", ["at", "id"])
    assert {"hot", None} <= set(timeline.hot_keys)

    window = Window.partitionBy("key").orderBy("at", "id")
    expected_df = df.select(
        "*",
        F.last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    with_previous_df = timeline.previous(df, F.col("value"), "before")
    assert to_multiset(
        timeline.following(with_previous_df, F.col("value"), "after")
    ) == to_multiset(expected_df)


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark, small_slices):
    df = spark.range(20_000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "TIMESTAMP_NTZ '2000-01-01' AS at", "id"
    )
    slice_sizes_df = (
        df.filter("key = 0")
        .groupBy(Timeline.of(df, "key", ["at", "id"]).slice_number())
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 20_000 / 10


def test_as_of_join_matches_linear_search(spark, small_slices):
    rng = random.Random(7)
    keys = [0, 0, 0, 1, 2, None]
    rows = [(rng.choice(keys), rng.choice([None, *range(40)]), i) for i in range(600)]
    versions = [
        (rng.choice(keys), rng.choice([None, *range(5, 35)]), i) for i in range(60)
    ]

    def find_version_as_of(key, time):
        candidates = [
            (-1 if since is None else since, tiebreaker)
            for k, since, tiebreaker in versions
            if k == key and key is not None
        ]
        return max(
            (
                version
                for version in candidates
                if version[0] <= (-1 if time is None else time)
            ),
            default=(0, None),
        )[1]

    inputs = frame(spark, "k INT, t INT, id INT", rows), frame(
        spark, "k INT, since INT, tie INT", versions
    )
    actual_df = as_of_join(*inputs, "k", "t", "since", "tie")
    assert to_multiset(actual_df) == to_multiset(
        [(key, time, i, find_version_as_of(key, time)) for key, time, i in rows]
    )


@pytest.mark.parametrize(
    "name",
    [
        "change_history",
        "point_in_time_rule",
        "config_edit_diff",
        "rolling_usage_rule",
        "silence_tariff_overlap",
    ],
)
def test_jobs_match_reference_sql_when_hot_keys_are_sliced(
    spark, hostile_dir, small_slices, name
):
    job = get_builtin_jobs()[name]
    assert_matches_sql(
        job(spark, hostile_dir).toArrow(), get_reference_sql(job), hostile_dir
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_lookup_uses_aqe_skew_join(spark, how):
    ids_df = spark.range(60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "IF(id % 2 = 0, 0, id % 5000) AS key", "sha2(string(id), 256) AS pad"
    )
    lookup_df = spark.range(10_000).groupBy((F.col("id") % 4000).alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in final_plan(
            lookup(skewed_df.filter("key IS NOT NULL"), lookup_df, "key", how)
        )


def test_null_join_keys_match_only_with_match_nulls(spark):
    df = frame(spark, "k INT", [(None,), (0,)])
    lookup_df = frame(spark, "k INT, v STRING", [(None, "null"), (0, "zero")])
    assert to_multiset(lookup(df, lookup_df, "k")) == to_multiset(
        [(None, None), (0, "zero")]
    )
    assert to_multiset(lookup(df, lookup_df, "k", match_nulls=True)) == to_multiset(
        [(None, "null"), (0, "zero")]
    )


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    latest_df = latest_per_key(
        spark.range(100).selectExpr("id % 3 AS key", "id"), "key", ["id"]
    )
    assert "Partial" in final_plan(latest_df).split("Exchange")[1]
    assert to_multiset(latest_df) == to_multiset([(0, 99), (1, 97), (2, 98)])
