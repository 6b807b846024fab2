"""Flattened listings of a config table's contents. Duplicate config rows are preserved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.functions import json_values
from stepgate.functions.column_lists import parse_column_list
from stepgate.functions.transformations import COUNT_COLUMN, KEY_COUNTS
from stepgate.operators.rules import Action
from stepgate.plans.steps import (
    CALL,
    RULES,
    SCHEMA,
    SOURCES,
    TARGET_NAME,
    TARGET_TYPE,
    explode_steps,
    is_stored,
    step_rules,
    source_names,
    step_count,
    target_name,
    sum_array_sizes,
)


def job_size_expressions() -> dict[str, Column]:
    """Return expressions that count the steps, sources and rules in a config row."""
    return {
        "n_steps": step_count(),
        "n_sources": sum_array_sizes(SOURCES),
        "n_rules": sum_array_sizes(RULES),
    }


def resolve_ids(configs: DataFrame, requests: DataFrame) -> DataFrame:
    """Check whether each distinct `pipeline_id` in `requests` matches exactly one usable config row."""
    matches = configs.groupBy("pipeline_id").agg(
        F.count("*").alias("n"), F.max(step_count()).alias("size")
    )
    outcome = (
        F.when(F.isnull("n"), "not_found")
        .when(F.col("n") > 1, "ambiguous")
        .when(F.isnull("size"), "no_steps")
        .otherwise("found")
    )
    return (
        requests.select("pipeline_id")
        .distinct()
        .join(matches, "pipeline_id", "left")
        .selectExpr(
            "*", "coalesce(n, 0) AS n_matches", "IF(n = 1, size, NULL) AS n_steps"
        )
        .select("pipeline_id", "n_matches", outcome.alias("outcome"), "n_steps")
    )


def list_steps(configs: DataFrame) -> DataFrame:
    """Return one row per step as configured, with defaults applied."""
    return explode_steps(configs).selectExpr(
        "pipeline_id",
        "step_index",
        "step.transformation.transformation_id AS transformation_id",
        "coalesce(nullif(step.transformation.kwargs, ''), '{}') AS kwargs",
        "step.target.target_type AS target_type",
        "step.target.fully_qualified_name AS target_name",
        "coalesce(step.target.comment, '') AS comment",
        "coalesce(step.target.schema != '', false) AS has_schema",
        "coalesce(array_size(step.sources), 0) AS n_sources",
        "coalesce(array_size(step.target.expectations), 0) AS n_rules",
    )


def list_arguments(configs: DataFrame) -> DataFrame:
    """Return one typed row per argument of every step whose kwargs are a strictly valid JSON object."""
    calls = (
        explode_steps(configs, CALL)
        .select("pipeline_id", "step_index", "step.transformation.*")
        .filter("kwargs != ''")
    )
    value = F.col("value")
    return calls.select(
        "*", F.inline(json_values.extract_all_members(F.col("kwargs")))
    ).select(
        "pipeline_id",
        "step_index",
        "transformation_id",
        F.col("name").alias("argument"),
        json_values.json_type(value).alias("json_type"),
        json_values.as_string(value).alias("string_value"),
        json_values.as_number(value).alias("number_value"),
        json_values.as_boolean(value).alias("boolean_value"),
        F.array_size(json_values.parse_array_elements(value)).alias("n_elements"),
    )


def list_declared_columns(configs: DataFrame) -> DataFrame:
    """Return one row per column that a stored target declares; a malformed schema gives one row of nulls."""
    schema = F.col("step.target.schema")
    steps_with_schema = explode_steps(configs, TARGET_TYPE, SCHEMA).filter(
        is_stored(F.col("step")) & (schema != "")
    )
    columns = F.posexplode_outer(parse_column_list(schema)).alias(
        "column_index", "column"
    )
    return steps_with_schema.select("pipeline_id", "step_index", columns).select(
        "pipeline_id",
        "step_index",
        "column_index",
        F.col("column.name").alias("column_name"),
        F.upper(F.regexp_replace("column.type", r"\s+", "")).alias("data_type"),
        F.col("column.not_null").alias("not_null"),
        F.col("column.comment").alias("column_comment"),
    )


def compute_rule_coverage(configs: DataFrame) -> DataFrame:
    """Count the distinct rule conditions on each stored dataset and flag whether a key uniqueness check reads it.

    Writes, rules and key checks are all mapped to per-dataset records, so this needs one scan and no join.
    """
    step = F.col("step")

    def build_record(
        dataset: Column, kind: Column, condition: Column | None = None
    ) -> Column:
        condition = F.lit("") if condition is None else condition
        return F.struct(
            dataset.alias("dataset"), kind.alias("kind"), condition.alias("condition")
        )

    def enforces_unique_keys(rule: Column) -> Column:
        normalized_condition = F.replace(F.lower(rule["condition"]), F.lit(" "))
        return (rule["expectation_type"] == str(Action.FAIL)) & (
            normalized_condition == f"{COUNT_COLUMN}<=1"
        )

    supported_rules = F.filter(
        step_rules(step), lambda rule: rule["expectation_type"].isin(*map(str, Action))
    )
    target_records = F.array_append(
        F.transform(
            supported_rules,
            lambda rule: build_record(
                F.col("target"), rule["expectation_type"], rule["condition"]
            ),
        ),
        build_record(F.col("target"), F.lit("stored")),
    )
    is_key_count_step = step["transformation"]["transformation_id"] == KEY_COUNTS
    is_key_check = is_key_count_step & F.exists(step_rules(step), enforces_unique_keys)
    source_records = F.transform(
        source_names(step), lambda source: build_record(source, F.lit("key check"))
    )
    records = F.flatten(
        F.array_compact(
            F.array(
                F.when(is_stored(step), target_records),
                F.when(is_key_check, source_records),
            )
        )
    )

    count_columns = {
        "n_warn": Action.WARN,
        "n_drop": Action.DROP,
        "n_fail": Action.FAIL,
    }
    return (
        explode_steps(configs, SOURCES, CALL, TARGET_TYPE, TARGET_NAME, RULES)
        .withColumn("target", target_name(step))
        .select(F.inline(records))
        .dropna()
        .distinct()
        .groupBy("dataset")
        .agg(
            *(
                F.count_if(F.col("kind") == str(action)).alias(name)
                for name, action in count_columns.items()
            ),
            F.bool_or(F.col("kind") == "key check").alias("has_key_gate"),
            F.bool_or(F.col("kind") == "stored").alias("is_stored"),
        )
        .filter("is_stored")
        .drop("is_stored")
    )
