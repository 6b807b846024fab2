import pytest

from stepgate import Registry
from stepgate.functions.transformations import (
    count_keys,
    pass_through,
    union_all_by_name,
    tagged_union,
    with_constants,
)
from tests.support import to_multiset, data_dir, final_plan, frame


@pytest.fixture
def letters(spark):
    return frame(spark, "id STRING", [("a",), ("b",)])


def test_constants_keep_their_types_and_replace_columns(letters):
    result_df = with_constants(
        letters, {"ID": 7, "big": 2**40, "none": None, "list": ["x"], "empty": []}
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "int",
        "bigint",
        "string",
        "array<string>",
        "array<string>",
    ]
    assert to_multiset(result_df) == to_multiset([(7, 2**40, None, ["x"], [])] * 2)


def test_with_constants_rejects_dict_values(letters):
    with pytest.raises(TypeError, match="'x'"):
        with_constants(letters, {"x": {"a": 1}})


def test_pass_through_returns_its_input(letters):
    assert pass_through({"df": letters, "other": None}) is letters


def test_tagged_union_tags_rows_by_source(spark, letters):
    numbers_df = frame(spark, "n INT, id STRING", [(1, "c")])
    union_df = tagged_union(
        {"df1": letters, "df2": numbers_df}, foo="left", bar="right"
    )
    assert union_df.columns == ["id", "foo_column", "n", "bar_column"]
    assert to_multiset(union_df) == to_multiset(
        [("a", "left", None, None), ("b", "left", None, None), ("c", None, 1, "right")]
    )
    assert "Exchange" not in final_plan(union_df)


def test_union_all_by_name_preserves_duplicates(letters):
    assert union_all_by_name(letters, letters, letters).count() == 6


@pytest.mark.parametrize("key", ["k", ["k"], ["k", "K"]])
def test_null_keys_form_one_group(spark, key):
    df = frame(spark, "k INT", [(1,), (1,), (None,), (None,), (2,)])
    assert to_multiset(count_keys({"df": df}, key)) == to_multiset(
        [(1, 2), (None, 2), (2, 1)]
    )


@pytest.mark.parametrize("key", [[], "Count", ["id", "count"], ["id", 1], None, 3])
def test_count_keys_rejects_invalid_keys(letters, key):
    with pytest.raises(ValueError, match="key"):
        count_keys({"df": letters}, key)


def test_count_keys_reads_only_key_column_and_shuffles_once(spark):
    reads_df = spark.read.parquet(f"{data_dir('sf0.001')}/meter_reads.parquet")
    plan = final_plan(count_keys({"df": reads_df}, "meter_id"))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<meter_id:bigint>" in plan


def test_registry_rejects_duplicate_name_unless_replacing():
    registry = Registry()

    @registry.register
    def mine(sources):
        return sources["df"]

    assert registry["mine"] is mine
    assert "mine" not in Registry()
    with pytest.raises(ValueError, match="already registered"):
        registry.register(pass_through, name="mine")
    registry.register(name="mine", replace=True)(pass_through)
    assert registry["mine"] is pass_through
