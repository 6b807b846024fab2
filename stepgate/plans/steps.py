"""Spark expressions over the steps of config rows, shared by all analyses of a config table.

Rows are not assumed to be valid: ids may be null or duplicated, and any array, element or field may
be null. Dataset names are compared in lower case, and a null name matches nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.functions import json_values
from stepgate.functions.columns import let
from stepgate.functions.transformations import DEFAULT_ALIAS, KEY_ARGUMENT
from stepgate.plans.config import STORED_TYPES, TargetType

# The step fields that an analysis can select.
SOURCES, CALL = "sources", "transformation"
TARGET_TYPE = "target.target_type"
TARGET_NAME = "target.fully_qualified_name"
SCHEMA = "target.schema"
RULES = "target.expectations"

_LINKED_STEPS_SQL = f"""
    transform(array(transform(steps, step -> lower(step.target.fully_qualified_name))), targets ->
        transform(steps, (step, step_index) ->
            transform(array(
                transform(
                    transform(coalesce(step.sources, array()), source -> struct(
                        lower(source.fully_qualified_name) AS name,
                        coalesce(source.alias, '{DEFAULT_ALIAS}') AS alias)),
                    source -> struct(
                        source.name AS name,
                        source.alias AS alias,
                        array_max(transform(
                            slice(targets, 1, step_index),
                            (target, earlier) -> IF(target = source.name, earlier, NULL))) AS producer))
            ), inputs -> struct(
                step_index AS step_index,
                step AS step,
                targets[step_index] AS target_name,
                inputs AS inputs,
                array_distinct(filter(inputs.producer, producer -> producer IS NOT NULL)) AS reads)
            )[0]
        )
    )[0]
"""


def prune_step_fields(configs: DataFrame, *fields: str) -> DataFrame:
    """Project `steps` to `fields`, so that the scan reads only those fields.

    Spark prunes the nested fields of an array only when they are selected from the column itself, not
    from the elements of an `explode` or a lambda. A null step becomes a struct of null fields.
    """
    step_exprs = [
        f"picked.`{index}` AS {field}"
        for index, field in enumerate(fields)
        if "." not in field
    ]
    target_exprs = [
        f"picked.`{index}` AS {field.split('.')[1]}"
        for index, field in enumerate(fields)
        if "." in field
    ]
    if target_exprs:
        step_exprs.append(f"struct({', '.join(target_exprs)}) AS target")
    zipped = F.arrays_zip(
        *(
            F.col(f"steps.{field}").alias(str(index))
            for index, field in enumerate(fields)
        )
    )
    pruned_steps = F.expr(
        f"transform(steps, picked -> struct({', '.join(step_exprs)}))"
    )
    return configs.withColumn("steps", zipped).withColumn("steps", pruned_steps)


def explode_steps(configs: DataFrame, *fields: str) -> DataFrame:
    """Return `pipeline_id`, `step_index` and `step` for every element of `steps`, pruned to `fields` if given."""
    configs = prune_step_fields(configs, *fields) if fields else configs
    return configs.select(
        "pipeline_id", F.posexplode("steps").alias("step_index", "step")
    )


def link_steps(configs: DataFrame, *extra_fields: str) -> DataFrame:
    """Replace `steps` with `linked`, which holds each step's sources, target name, `extra_fields` and dependencies.

    Each element has `step_index`, `step`, the lower-cased `target_name`, `inputs` and `reads`. An
    input has a lower-cased `name`, an `alias` and a `producer`: the index of the nearest preceding step
    with that target, if any. `reads` holds the distinct producers. A job is one row, so traversing
    its dependencies needs no shuffle.
    """
    pruned_configs = prune_step_fields(configs, SOURCES, TARGET_NAME, *extra_fields)
    return pruned_configs.withColumn("linked", F.expr(_LINKED_STEPS_SQL)).drop("steps")


def upstream_step_indexes(
    linked_steps: Column, is_needed: Callable[[Column, Column], Column]
) -> Column:
    """Return the indexes of the steps that any needed step depends on.

    `is_needed` receives a linked step and whether a needed step reads it. Steps depend only on earlier
    steps, so a single reverse pass covers dependency chains of any length.
    """

    def add_dependencies(upstream: Column, linked_step: Column) -> Column:
        needed = is_needed(
            linked_step, F.array_contains(upstream, linked_step["step_index"])
        )
        return F.when(needed, F.array_union(upstream, linked_step["reads"])).otherwise(
            upstream
        )

    return F.aggregate(
        F.reverse(linked_steps), F.array().cast("array<int>"), add_dependencies
    )


def target_name(step: Column) -> Column:
    return F.lower(step["target"]["fully_qualified_name"])


def source_names(step: Column) -> Column:
    return F.transform(
        step["sources"], lambda source: F.lower(source["fully_qualified_name"])
    )


def source_aliases(step: Column) -> Column:
    aliases = F.transform(
        step["sources"],
        lambda source: F.coalesce(source["alias"], F.lit(DEFAULT_ALIAS)),
    )
    return F.coalesce(aliases, F.array())


def step_rules(step: Column) -> Column:
    return F.coalesce(step["target"]["expectations"], F.array())


def is_stored(step: Column) -> Column:
    return F.coalesce(
        step["target"]["target_type"].isin(*map(str, STORED_TYPES)), F.lit(False)
    )


def is_view(step: Column) -> Column:
    return step["target"]["target_type"].eqNullSafe(str(TargetType.TEMPORARY_VIEW))


def arguments(step: Column) -> Column:
    """Return the members of the step's kwargs: empty if there are none, null if kwargs is not a JSON object."""
    kwargs = step["transformation"]["kwargs"]
    is_empty = kwargs.isNull() | (kwargs == "") | json_values.is_json_null(kwargs)
    return F.when(is_empty, F.array()).otherwise(
        json_values.extract_all_members(kwargs)
    )


def key_names(members: Column) -> Column:
    """Return a key count's lower-cased key names, or null unless the key is a string or a non-empty list of strings."""
    key_json = F.get(
        F.filter(members, lambda member: member["name"] == KEY_ARGUMENT), 0
    )["value"]
    elements = let(
        key_json,
        lambda value: F.coalesce(
            json_values.parse_array_elements(value), F.array(value)
        ),
    )
    names = F.transform(
        elements, lambda element: F.lower(json_values.as_string(element))
    )
    return let(
        names,
        lambda keys: F.when((F.size(keys) > 0) & F.forall(keys, F.isnotnull), keys),
    )


def step_count() -> Column:
    """Return the size of `steps`, or null if it is null, reading only one nested field."""
    return F.array_size(f"steps.{TARGET_TYPE}")


def sum_array_sizes(field: str) -> Column:
    """Sum the sizes of an array field across a row's steps. Null arrays and null steps count as zero."""
    sizes = F.transform(
        f"steps.{field}", lambda values: F.coalesce(F.array_size(values), F.lit(0))
    )
    return F.aggregate(
        F.coalesce(sizes, F.array()),
        F.lit(0).cast("bigint"),
        lambda total, size: total + size,
    )
