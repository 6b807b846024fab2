"""Test that failing-slice discovery and table diffs match brute-force enumeration."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stepgate import warn
from stepgate.operators.reconcile import diff_rows, find_rows_in_mismatched_buckets
from stepgate.operators.slices import find_failing_slices
from tests.support import to_multiset, frame, with_row_counter

NAN = float("nan")


def subsets(items):
    return [
        subset
        for size in range(1, len(items) + 1)
        for subset in combinations(items, size)
    ]


@pytest.mark.parametrize(
    ("min_share", "max_fixed"), [(Fraction(1, 1000), None), (Fraction(1, 25), 2)]
)
def test_slice_search_matches_brute_force_and_scans_table_once(
    spark, min_share, max_fixed
):
    rng, rows = random.Random(3), []
    for _ in range(700):
        a, b, c, d = rng.choices([None, "", "x", "X"], k=3) + [
            rng.choice([None, 1, 2, rng.randint(3, 99)])
        ]
        rows.append(
            (
                a,
                b,
                c,
                d,
                None if (a, d) == (None, 1) or b == c == "x" else rng.randint(0, 9),
            )
        )
    failure_predicates = {
        "rare": lambda v: v is None or v == 0,
        "common": lambda v: v is None or v < 4,
        "never": lambda v: False,
    }
    expected = []
    for name, is_failure in failure_predicates.items():
        slice_sizes, failure_counts = Counter(), Counter()
        for *values, v in rows:
            slice_sizes.update(row_slices := subsets(list(zip("abcd", values))))
            failure_counts.update(row_slices if is_failure(v) else [])
        min_failures = min_share * sum(is_failure(row[-1]) for row in rows)
        failing_slices = {
            slice_key
            for slice_key, n in failure_counts.items()
            if 2 * n >= slice_sizes[slice_key] and n >= min_failures
        }
        expected += [
            (
                name,
                ",".join(dict(slice_key)),
                *map(dict(slice_key).get, "abcd"),
                slice_sizes[slice_key],
                failure_counts[slice_key],
            )
            for slice_key in failing_slices
            if len(slice_key) <= (max_fixed or 4)
            and failing_slices & set(subsets(slice_key)) == {slice_key}
        ]
    df, row_counter = with_row_counter(
        frame(spark, "a STRING, b STRING, c STRING, d INT, v INT", rows)
    )
    rules = [warn("rare", "v > 0"), warn("common", "v >= 4"), warn("never", "true")]
    actual = find_failing_slices(
        df,
        rules,
        {name: F.col(name) for name in "abcd"},
        Fraction(1, 2),
        min_share,
        max_fixed,
    )
    assert to_multiset(actual) == to_multiset(expected)
    assert max(row[1].count(",") for row in expected) == (max_fixed or 4) - 1
    assert row_counter.value == len(rows)


def test_slice_search_prunes_dimension_with_only_rare_values(spark):
    dimensions = {"id": F.col("id"), "a": F.col("id") % 3, "b": F.col("id") % 5}
    actual = find_failing_slices(
        spark.range(150),
        [warn("rule", "id % 15 != 0")],
        dimensions,
        min_share=Fraction(1, 2),
    )
    assert to_multiset(actual) == to_multiset([("rule", "a,b", None, 0, 0, 10, 10)])


@pytest.mark.parametrize(
    "tree",
    [
        {},
        {"bits_per_level": 3, "leaf_rows": 4},
        {"max_buckets": 2},
        {"max_buckets": 16, "leaf_rows": 4},
    ],
)
def test_diff_matches_multiset_comparison(spark, tree):
    rng = random.Random(5)
    array_values = [None, [], [None], [1, None], [None, 1]]
    column_values = [
        [None, "a"],
        [None, "a"],
        [NAN, 0.0, -0.0],
        array_values,
        [None, (None,), (1,)],
    ]
    shared_rows = [tuple(map(rng.choice, column_values)) for _ in range(300)]
    # Each left/right pair of added rows collides under Spark's built-in hash.
    left_rows = (
        shared_rows
        + [
            (None, "z", NAN, None, None),
            ("y", "y", NAN, None, None),
            ("x", "x", NAN, [], (None,)),
        ]
        * 2
    )
    right_rows = (
        shared_rows[3:]
        + [
            ("z", None, NAN, None, None),
            ("y", "y", NAN, [], None),
            ("x", "x", NAN, [], None),
        ]
        * 2
    )
    schema = "row STRING, is_left STRING, bucket DOUBLE, items ARRAY<INT>, nested STRUCT<n: INT>"
    reordered_df = frame(spark, schema, right_rows).select(
        "nested", "items", "bucket", "is_left", "row"
    )
    left_counts = to_multiset(left_rows)
    right_counts = to_multiset(right_rows)
    expected = [
        (*row, left_counts[row], right_counts[row])
        for row in left_counts | right_counts
    ]
    actual = diff_rows(frame(spark, schema, left_rows), reordered_df, **tree)
    assert to_multiset(actual) == to_multiset(
        row for row in expected if row[-1] != row[-2]
    )


def test_diff_compares_only_rows_in_mismatched_buckets(spark):
    left_df = spark.range(200_000).withColumn(
        "labels", F.expr("map('a', id, 'b', NULL)")
    )
    right_df = spark.range(3, 200_000).selectExpr(
        "int(id) AS id", "map('b', NULL, 'a', id) AS labels"
    )
    assert (
        find_rows_in_mismatched_buckets(
            left_df, right_df, bits_per_level=8, leaf_rows=32
        ).count()
        < 100
    )
    assert to_multiset(diff_rows(left_df, right_df).drop("labels")) == to_multiset(
        (row_id, 1, 0) for row_id in range(3)
    )
    assert find_rows_in_mismatched_buckets(left_df, left_df).isEmpty()


@pytest.mark.parametrize(("n_lost", "n_scans"), [(3, 2), (150, 2), (900, 3)])
def test_tables_with_full_buckets_are_scanned_twice_unless_many_buckets_differ(
    spark, n_lost, n_scans
):
    left_df, row_counter = with_row_counter(spark.range(50_000))
    actual = diff_rows(
        left_df, spark.range(n_lost, 50_000), leaf_rows=4, max_buckets=1024
    )
    assert to_multiset(actual) == to_multiset(
        (row_id, 1, 0) for row_id in range(n_lost)
    )
    assert row_counter.value == n_scans * 50_000


def test_diff_handles_nulls_duplicates_and_empty_tables(spark):
    def make_df(rows):
        return frame(spark, "id INT, text STRING", rows)

    rows = [(None, None)] * 3 + [(1, None), (1, ""), (1, "")]
    assert to_multiset(diff_rows(make_df(rows), make_df(rows[2:-1]))) == to_multiset(
        [(None, None, 3, 1), (1, "", 2, 1)]
    )
    assert to_multiset(diff_rows(make_df([]), make_df(rows))) == to_multiset(
        (*row, 0, n) for row, n in to_multiset(rows).items()
    )
    assert diff_rows(make_df([]), make_df([])).isEmpty()
