"""Validate all jobs in a config table in bulk, without running them.

Every audit returns `pipeline_id`, `step_index`, `problem` and the offending `value`, one row per
finding. `Job.validate` rejects a single job for the same reasons.
"""

from __future__ import annotations

import inspect

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.functions.columns import lookup_array
from stepgate.functions.registry import Registry, Transformation
from stepgate.functions.transformations import (
    BUILT_INS,
    COUNT_COLUMN,
    KEY_ARGUMENT,
    KEY_COUNTS,
    REQUIRED_ALIASES,
    union_all_by_name,
)
from stepgate.operators.joins import lookup
from stepgate.operators.rules import Action
from stepgate.plans.steps import (
    CALL,
    RULES,
    SOURCES,
    TARGET_NAME,
    TARGET_TYPE,
    source_aliases,
    arguments,
    explode_steps,
    is_stored,
    is_view,
    key_names,
    link_steps,
    step_rules,
    step_count,
)


def audit(configs: DataFrame, registry: Registry | None = None) -> DataFrame:
    """Return the combined findings of the field, structure and call audits."""
    return union_all_by_name(
        audit_fields(configs), audit_structure(configs), audit_calls(configs, registry)
    )


def audit_fields(configs: DataFrame) -> DataFrame:
    """Find unknown target and rule types, malformed names, empty conditions and kwargs that are not a JSON object."""
    step = F.col("step")
    name = step["target"]["fully_qualified_name"]
    rules = step_rules(step)
    has_valid_name = F.when(is_view(step), name.rlike(r"\A[^.]+\z")).otherwise(
        name.rlike(r"\A[^.]+\.[^.]+\.[^.]+\z")
    )
    has_valid_type = is_view(step) | is_stored(step)
    return _explode_findings(
        explode_steps(configs, CALL, TARGET_TYPE, TARGET_NAME, RULES),
        target_type=_singleton_array_if(~has_valid_type, step["target"]["target_type"]),
        target_name=_singleton_array_if(
            has_valid_type & (name.isNull() | ~has_valid_name), name
        ),
        rule_type=F.filter(
            rules["expectation_type"],
            lambda action: action.isNull() | ~action.isin(*map(str, Action)),
        ),
        condition=F.filter(
            rules["condition"],
            lambda condition: condition.isNull() | (F.trim(condition) == ""),
        ),
        kwargs=_singleton_array_if(
            arguments(step).isNull(), step["transformation"]["kwargs"]
        ),
    )


def audit_structure(configs: DataFrame) -> DataFrame:
    """Find missing and duplicate IDs, null steps, duplicate targets and aliases, and forward references."""
    duplicate_ids_df = configs.groupBy("pipeline_id").count().filter("count > 1")
    jobs_df = lookup(
        configs.select("pipeline_id", step_count().alias("n_steps")),
        duplicate_ids_df,
        "pipeline_id",
    )
    job_findings_df = _explode_findings(
        jobs_df.withColumn("step_index", F.lit(None).cast("int")),
        no_id=_singleton_array_if(F.isnull("pipeline_id")),
        repeated_id=_singleton_array_if(F.isnotnull("count")),
        no_steps=_singleton_array_if(F.isnull("n_steps")),
    )
    steps_df = (
        link_steps(configs)
        .select("pipeline_id", "linked", F.col("linked.target_name").alias("targets"))
        .select("pipeline_id", "targets", F.inline_outer("linked"))
    )
    step_findings_df = _explode_findings(
        steps_df,
        repeated_target=_singleton_array_if(
            F.expr("array_position(targets, target_name) <= step_index"),
            F.col("target_name"),
        ),
        reads_ahead=F.expr(
            "array_intersect(filter(inputs, i -> i.producer IS NULL).name, array_compact(targets))"
        ),
        repeated_alias=F.array_distinct(
            F.expr(
                "filter(inputs.alias, (a, i) -> array_position(inputs.alias, a) <= i)"
            )
        ),
    )
    return job_findings_df.unionByName(step_findings_df)


def audit_calls(configs: DataFrame, registry: Registry | None = None) -> DataFrame:
    """Find unknown transformations, and calls with missing aliases, invalid arguments or an invalid key.

    Arguments are checked against the signatures of the registered functions; without a `registry`,
    only built-ins are recognized. Kwargs that are not a JSON object are reported by `audit_fields`.
    """
    registry = Registry() if registry is None else registry
    built_in_names = [
        name for name, function in BUILT_INS.items() if registry.get(name) is function
    ]
    params_by_function = {
        name: _keyword_parameters(function) for name, function in registry.items()
    }
    step = F.col("step")
    transformation_id = F.col("step.transformation.transformation_id")
    provided_args = F.col("members.name")

    required_args = {
        name: [p.name for p in params if _is_required(p)]
        for name, params in params_by_function.items()
    }
    accepted_args = {
        name: [p.name for p in params]
        for name, params in params_by_function.items()
        if not any(map(_is_var_keyword, params))
    }
    required_aliases = {name: REQUIRED_ALIASES[name] for name in built_in_names}
    has_key = (
        (transformation_id == KEY_COUNTS)
        & F.lit(KEY_COUNTS in built_in_names)
        & F.array_contains(provided_args, KEY_ARGUMENT)
    )
    is_invalid_key = F.coalesce(
        F.array_contains(key_names(F.col("members")), COUNT_COLUMN), F.lit(True)
    )
    return _explode_findings(
        explode_steps(configs, SOURCES, CALL).withColumn("members", arguments(step)),
        unknown_function=_singleton_array_if(
            transformation_id.isNull() | ~transformation_id.isin(*registry),
            transformation_id,
        ),
        missing_alias=F.array_except(
            lookup_array(transformation_id, required_aliases), source_aliases(step)
        ),
        missing_argument=F.array_except(
            lookup_array(transformation_id, required_args), provided_args
        ),
        extra_argument=F.array_except(
            provided_args, lookup_array(transformation_id, accepted_args)
        ),
        bad_key=_singleton_array_if(has_key & is_invalid_key),
    )


def _keyword_parameters(function: Transformation) -> list[inspect.Parameter]:
    """Return the parameters after the leading sources parameter, excluding `*args`."""
    remaining_params = list(inspect.signature(function).parameters.values())[1:]
    return [
        parameter
        for parameter in remaining_params
        if parameter.kind != parameter.VAR_POSITIONAL
    ]


def _is_var_keyword(parameter: inspect.Parameter) -> bool:
    return parameter.kind == parameter.VAR_KEYWORD


def _is_required(parameter: inspect.Parameter) -> bool:
    return parameter.default is parameter.empty and not _is_var_keyword(parameter)


def _singleton_array_if(condition: Column, value: Column | None = None) -> Column:
    return F.when(
        condition, F.array(F.lit(None).cast("string") if value is None else value)
    )


def _explode_findings(df: DataFrame, **values_by_problem: Column) -> DataFrame:
    """Explode each problem's array of values into one finding per element; null arrays produce no rows."""
    problems = [
        F.struct(F.lit(name).alias("problem"), values.alias("found"))
        for name, values in values_by_problem.items()
    ]
    return df.select("pipeline_id", "step_index", F.inline(F.array(*problems))).select(
        "pipeline_id", "step_index", "problem", F.explode("found").alias("value")
    )
