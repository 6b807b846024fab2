from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stepgate import (
    Action,
    Rule,
    RuleViolation,
    SchemaMismatch,
    drop,
    fail,
    store,
    warn,
)
from stepgate.functions.transformations import tagged_union
from stepgate.operators import targets
from stepgate.operators.conform import conform_to_schema
from stepgate.operators.rules import count_rules
from stepgate.operators.targets import validate_view, split_for_quarantine, release
from stepgate.sources.catalog import CatalogTable
from tests.support import to_multiset, data_dir, final_plan, frame, with_row_counter

TARGET = "lake.test.target"


@pytest.fixture
def values(spark):
    return frame(spark, "id INT, v INT", [(1, 5), (2, -1), (3, None)])


def test_warn_keeps_every_row_and_counts_null_as_failed(lake, values):
    counts = store(lake, TARGET, values, [warn("positive", "v > 0")])
    assert counts.per_rule() == [(0, "positive", "expect", 1, 2)]
    assert to_multiset(lake.read(TARGET)) == to_multiset(values)


@pytest.mark.parametrize(
    ("condition", "ids"),
    [("v > 0", [1]), ("v IS NULL OR v > 0", [1, 3]), ("1 = 0", [])],
)
@pytest.mark.parametrize("check_first", [False, True])
def test_drop_keeps_rows_whose_condition_is_true(
    lake, values, condition, ids, check_first
):
    counts = store(
        lake, TARGET, values, [drop("rule", condition)], check_first=check_first
    )
    assert sorted(row.id for row in lake.read(TARGET).collect()) == ids
    assert (counts.rows_seen, counts.rows_kept) == (3, len(ids))


@pytest.mark.parametrize(("condition", "violations"), [("v > 0", 2), ("1 = 0", 3)])
def test_drop_rule_does_not_mask_fail_rule(lake, values, condition, violations):
    for rules in permutations(
        [drop("dropping", condition), fail("failing", condition)]
    ):
        for check_first in (False, True):
            with pytest.raises(
                RuleViolation, match=f"{TARGET}.*{violations} of 3 rows.*'failing'"
            ):
                store(lake, TARGET, values, rules, check_first=check_first)
        with pytest.raises(RuleViolation):
            validate_view("view", values, rules)
    assert not lake.exists(TARGET)


def test_rule_violation_preserves_existing_table(lake, values):
    store(
        lake,
        TARGET,
        values.filter("v > 0"),
        [fail("positive", "v > 0")],
        comment="good",
    )
    with pytest.raises(RuleViolation):
        store(lake, TARGET, values, [fail("positive", "v > 0")], comment="bad")
    assert to_multiset(lake.read(TARGET)) == to_multiset([(1, 5)])
    assert lake.describe(TARGET)["comment"] == "good"


def test_empty_input_publishes_an_empty_table(lake, values):
    counts = store(lake, TARGET, values.limit(0), [fail("never", "false")])
    assert counts.per_rule() == [(0, "never", "expect_or_fail", 0, 0)]
    assert lake.read(TARGET).columns == ["id", "v"]
    assert lake.count(TARGET) == 0


def test_input_is_scanned_once_regardless_of_rule_count(lake, spark):
    df, row_counter = with_row_counter(spark.range(100))
    store(
        lake,
        TARGET,
        df,
        [
            Rule(action, f"rule {n}", f"id > {-n}")
            for n in range(1, 8)
            for action in Action
        ],
    )
    assert row_counter.value == 100


@pytest.mark.parametrize("check_first", [False, True])
def test_reported_counts_match_stored_rows(lake, spark, check_first):
    union_df = tagged_union(
        {"df1": spark.range(100_000), "df2": spark.range(1000)}, "large", "small"
    )
    nondeterministic_df = union_df.withColumn(
        "coin", F.xxhash64("id", F.current_timestamp())
    )
    rules = [drop("small side", "bar_column IS NOT NULL"), drop("heads", "coin > 0")]
    for _ in range(2):
        assert store(
            lake, TARGET, nondeterministic_df, rules, check_first=check_first
        ).rows_kept == lake.count(TARGET)


def test_source_that_becomes_invalid_after_precheck_is_not_published(
    lake, values, monkeypatch
):
    monkeypatch.setattr(
        targets, "count_rules", lambda df, rules: count_rules(df.limit(0), rules)
    )
    with pytest.raises(RuleViolation):
        store(lake, TARGET, values, [fail("positive", "v > 0")], check_first=True)
    assert not lake.exists(TARGET)


def test_task_retry_does_not_double_count_rows(lake, spark):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError
            yield batch

    df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id BIGINT"
    )
    counts = store(lake, TARGET, df, [drop("even", "id % 2 = 0")])
    assert (counts.rows_seen, counts.rows_kept, lake.count(TARGET)) == (
        100_000,
        50_000,
        50_000,
    )


def test_counts_match_stored_rows_for_nondeterministic_condition(lake, spark):
    counts = store(lake, TARGET, spark.range(1000), [drop("coin", "rand() < 0.5")])
    assert counts.rows_kept == lake.count(TARGET)


def test_sorted_input_is_counted_once(lake, spark):
    assert store(
        lake,
        TARGET,
        spark.range(1000).orderBy(F.desc("id")),
        [warn("even", "id % 2 = 0")],
    ).failed == (500,)


def test_condition_supports_subquery_on_another_table(lake, values, spark):
    lake.publish("lake.test.known", spark.range(2, 4))
    store(
        lake,
        TARGET,
        values,
        [drop("known", f"id IN (SELECT id FROM {lake.resolve('lake.test.known')})")],
    )
    assert to_multiset(lake.read(TARGET)) == to_multiset([(2, -1), (3, None)])


@pytest.mark.parametrize("condition", ["v + 1", "missing > 0", "count(*) > 0"])
def test_condition_must_be_row_level_predicate(lake, values, condition):
    with pytest.raises(AnalysisException):
        store(lake, TARGET, values, [warn("rule", condition)])


def test_view_drop_rules_are_pushed_down_to_scan(spark):
    reads_df = spark.read.parquet(f"{data_dir('sf0.001')}/meter_reads.parquet")
    view_df, _ = validate_view("view", reads_df, [drop("usage", "usage_wh >= 0")])
    assert "GreaterThanOrEqual(usage_wh,0)" in final_plan(view_df.select("usage_wh"))


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    numbers=st.lists(st.none() | st.integers(-3, 3), max_size=12),
    limits=st.lists(
        st.tuples(st.sampled_from(list(Action)), st.integers(-3, 3)), max_size=5
    ),
)
def test_counts_match_python_reference(spark, numbers, limits):
    rules = [Rule(action, "same name", f"v > {limit}") for action, limit in limits]
    counts = count_rules(
        frame(spark, "v INT", [(number,) for number in numbers]), rules
    )

    def violates_rule(number, limit):
        return number is None or number <= limit

    assert counts.rows_seen == len(numbers)
    assert counts.failed == tuple(
        sum(violates_rule(number, limit) for number in numbers) for _, limit in limits
    )
    for action in Action:
        action_limits = [
            limit for rule_action, limit in limits if rule_action is action
        ]
        assert counts.broken[action] == sum(
            any(violates_rule(number, limit) for limit in action_limits)
            for number in numbers
        )


def test_quarantine_split_preserves_all_input_rows(lake, values):
    df, row_counter = with_row_counter(values.union(values))
    rules = [
        drop("positive", "v > 0"),
        warn("ignored", "false"),
        drop("present", "v IS NOT NULL"),
    ]
    lake.publish_split(
        split_for_quarantine(df, rules, "lake.test.clean", "lake.other.bad")
    )
    assert to_multiset(lake.read("lake.test.clean")) == to_multiset([(1, 5)] * 2)
    assert to_multiset(lake.read("lake.other.bad")) == to_multiset(
        [(2, -1, ["positive"]), (3, None, ["positive", "present"])] * 2
    )
    assert row_counter.value == 6


def test_quarantine_table_is_created_even_when_empty(lake, values):
    lake.publish_split(
        split_for_quarantine(values, [], "lake.test.clean", "lake.test.bad")
    )
    assert (lake.count("lake.test.clean"), lake.count("lake.test.bad")) == (3, 0)


class TestDeclaredSchema:
    def test_conforms_column_order_case_and_types(self, values):
        conformed_df, constraints = conform_to_schema(values, "V BIGINT, id STRING")
        assert conformed_df.dtypes == [("V", "bigint"), ("id", "string")]
        assert to_multiset(conformed_df) == to_multiset(
            [(5, "1"), (-1, "2"), (None, "3")]
        )
        assert constraints == []

    @pytest.mark.parametrize(
        "declaration", ["id INT", "id INT, v INT, w INT", "id INT, v ARRAY<INT>", "INT"]
    )
    def test_rejects_mismatched_columns(self, values, declaration):
        with pytest.raises(SchemaMismatch):
            conform_to_schema(values, declaration)

    @pytest.mark.parametrize("fields", ["a: INT", "a: INT, b: INT, c: INT"])
    def test_rejects_mismatched_nested_fields(self, spark, fields):
        with pytest.raises(SchemaMismatch):
            conform_to_schema(
                frame(spark, "items ARRAY<STRUCT<a: INT, b: INT>>", []),
                f"items ARRAY<STRUCT<{fields}>>",
            )

    def test_nested_fields_match_by_name(self, spark):
        df = frame(spark, "s STRUCT<a: INT, b: INT>", [((1, 2),), (None,)])
        assert to_multiset(
            conform_to_schema(df, "s STRUCT<b: BIGINT, a: INT>")[0]
        ) == to_multiset([((2, 1),), (None,)])

    def test_enforces_not_null_constraint(self, lake, values):
        store(lake, TARGET, values, schema="id INT NOT NULL, v INT")
        with pytest.raises(RuleViolation, match="v is not null"):
            store(lake, TARGET, values, schema="id INT, v INT NOT NULL")

    def test_enforces_varchar_length(self, lake, spark):
        names_df = frame(spark, "`first name` STRING", [("abc",), (None,)])
        store(lake, TARGET, names_df, schema="`first name` VARCHAR(3)")
        with pytest.raises(RuleViolation, match="at most 2 characters"):
            store(lake, TARGET, names_df, schema="`first name` VARCHAR(2)")


def test_interrupted_release_can_be_retried_with_different_rules(
    lake, spark, monkeypatch
):
    clean_table = "lake.test.clean"
    quarantine_table = "lake.test.held"
    lake.publish_split(
        split_for_quarantine(
            spark.range(6).union(spark.range(6)),
            [drop("high", "id >= 5")],
            clean_table,
            quarantine_table,
        )
    )

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CatalogTable, "point_at", raise_connection_error)
        release(lake, clean_table, quarantine_table, [drop("high", "id >= 4")])
    for _ in range(2):
        release(
            lake,
            clean_table,
            quarantine_table,
            [drop("high", "id >= 2"), drop("odd", "id % 2 = 1")],
        )
        assert to_multiset(lake.read(clean_table)) == to_multiset([(5,), (3,)] * 2)
        assert to_multiset(lake.read(quarantine_table)) == to_multiset(
            [(0, ["high", "odd"]), (1, ["high"]), (2, ["odd"]), (4, ["odd"])] * 2
        )
