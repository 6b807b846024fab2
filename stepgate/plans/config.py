"""The config table schema and the job model for its rows."""

from __future__ import annotations

import inspect
import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import StrEnum
from graphlib import CycleError, TopologicalSorter
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepgate.functions.registry import Registry
from stepgate.functions.transformations import (
    BUILT_INS,
    DEFAULT_ALIAS,
    KEY_ARGUMENT,
    KEY_COUNTS,
    PASS_THROUGH,
    REQUIRED_ALIASES,
    normalize_key_columns,
)
from stepgate.operators.conform import conform_to_schema
from stepgate.operators.rules import Action, Rule, is_sql_expression
from stepgate.sources.files import create_local_dataframe
from stepgate.sources.warehouse import Warehouse

# Config table schema, matching that of existing tables.
CONFIG_COLUMNS = """
    pipeline_id STRING,
    pipeline_name STRING,
    pipeline_description STRING,
    steps ARRAY<STRUCT<
        sources: ARRAY<STRUCT<fully_qualified_name: STRING, alias: STRING>>,
        transformation: STRUCT<transformation_id: STRING, kwargs: STRING>,
        target: STRUCT<
            target_type: STRING,
            fully_qualified_name: STRING,
            comment: STRING,
            schema: STRING,
            expectations: ARRAY<STRUCT<expectation_type: STRING, name: STRING, condition: STRING>>
        >
    >>
"""


class TargetType(StrEnum):
    """Supported target types. The values match the strings used in config rows."""

    TABLE = "table"
    MATERIALIZED_VIEW = "materialized_view"
    TEMPORARY_VIEW = "temporary_view"


STORED_TYPES = (TargetType.TABLE, TargetType.MATERIALIZED_VIEW)


class ConfigError(ValueError):
    """Raised when a job's configuration is invalid. `problems` lists all validation errors."""

    def __init__(self, pipeline_id: str | None, problems: Sequence[str]):
        super().__init__(f"Job {pipeline_id!r} cannot run: {'; '.join(problems)}")
        self.pipeline_id = pipeline_id
        self.problems = list(problems)


@dataclass(frozen=True)
class Source:
    """An input table or another step's target, with the alias used to pass it to the transformation."""

    name: str
    alias: str | None = None

    def __post_init__(self):
        if self.alias is None:
            object.__setattr__(self, "alias", DEFAULT_ALIAS)


@dataclass(frozen=True)
class Step:
    """Reads `sources`, calls a transformation with JSON `kwargs`, checks `rules` and produces `target`."""

    target: str
    sources: Sequence[Source] = ()
    transformation: str = PASS_THROUGH
    kwargs: str | None = None
    target_type: str = TargetType.MATERIALIZED_VIEW
    rules: Sequence[Rule] = ()
    schema: str | None = None
    comment: str | None = None

    @property
    def is_stored(self) -> bool:
        return self.target_type in STORED_TYPES

    @property
    def arguments(self) -> dict[str, Any]:
        """Decode `kwargs`. Null, the empty string and JSON null all mean no arguments."""
        decoded = json.loads(
            self.kwargs or "null", parse_constant=_reject_json_constant
        )
        if not isinstance(decoded, dict | None):
            raise ValueError("it is not a JSON object")
        return decoded or {}

    @classmethod
    def from_config(cls, step: dict | None) -> Step:
        """Build a step from one element of a config row's `steps`. Validation is left to `Job.validate`."""
        step = step or {}
        transformation = step.get("transformation") or {}
        target = step.get("target") or {}
        sources = [source or {} for source in step.get("sources") or ()]
        rules = [rule or {} for rule in target.get("expectations") or ()]
        return cls(
            target=target.get("fully_qualified_name"),
            sources=[
                Source(source.get("fully_qualified_name"), source.get("alias"))
                for source in sources
            ],
            transformation=transformation.get("transformation_id"),
            kwargs=transformation.get("kwargs"),
            target_type=target.get("target_type"),
            rules=[
                Rule(r.get("expectation_type"), r.get("name"), r.get("condition"))
                for r in rules
            ],
            schema=target.get("schema"),
            comment=target.get("comment"),
        )

    def to_config(self) -> tuple:
        rules = [(str(rule.action), rule.name, rule.condition) for rule in self.rules]
        return (
            [(source.name, source.alias) for source in self.sources],
            (self.transformation, self.kwargs),
            (str(self.target_type), self.target, self.comment, self.schema, rules),
        )


@dataclass(frozen=True)
class Job:
    """A job defined by one config row. Steps run in dependency order, with ties broken by list order."""

    pipeline_id: str
    steps: Sequence[Step]
    name: str | None = None
    description: str | None = None

    @classmethod
    def from_config(cls, row: Row) -> Job:
        fields = row.asDict(recursive=True)
        if fields["steps"] is None:
            raise ConfigError(fields["pipeline_id"], ["its steps are null"])
        steps = [Step.from_config(step) for step in fields["steps"]]
        return cls(
            fields["pipeline_id"],
            steps,
            fields.get("pipeline_name"),
            fields.get("pipeline_description"),
        )

    def run_order(self) -> list[int]:
        """Return the step indices in topological order. Raise `CycleError` on a circular dependency."""
        producers: dict[str, int] = {}
        for index, step in enumerate(self.steps):
            producers.setdefault((step.target or "").lower(), index)
        sorter = TopologicalSorter()
        for index, step in enumerate(self.steps):
            source_names = (
                source.name.lower() for source in step.sources if source.name
            )
            sorter.add(
                index, *(producers[name] for name in source_names if name in producers)
            )
        sorter.prepare()
        order, ready = [], []
        while ready := sorted([*ready, *sorter.get_ready()]):
            order.append(ready.pop(0))
            sorter.done(order[-1])
        return order

    def validate(self, spark: SparkSession, registry: Registry) -> None:
        """Raise `ConfigError` listing every problem that can be detected without reading data."""
        targets = [(step.target or "").lower() for step in self.steps]
        problems = [
            f"step {index} {problem}"
            for index, step in enumerate(self.steps)
            for problem in (
                *_find_structure_problems(step, set(targets[:index])),
                *_find_call_problems(step, registry),
                *_find_target_problems(spark, step),
            )
        ]
        try:
            self.run_order()
        except CycleError as error:
            cycle = " -> ".join(
                repr(self.steps[index].target) for index in error.args[1]
            )
            problems.append(f"its steps feed one another in a circle: {cycle}")
        if problems:
            raise ConfigError(self.pipeline_id, problems)


def load_job(configs: DataFrame, pipeline_id: str) -> Job:
    """Load the job with this ID. The filter is pushed down to the scan, and two rows suffice to detect duplicates."""
    rows = configs.filter(F.col("pipeline_id") == pipeline_id).take(2)
    if len(rows) != 1:
        raise ConfigError(
            pipeline_id,
            [
                (
                    "several config rows have this id"
                    if rows
                    else "no config row has this id"
                )
            ],
        )
    return Job.from_config(rows[0])


def config_frame(spark: SparkSession, jobs: Sequence[Job]) -> DataFrame:
    """Convert `Job` objects to a DataFrame of config rows."""
    rows = [
        (
            job.pipeline_id,
            job.name,
            job.description,
            [step.to_config() for step in job.steps],
        )
        for job in jobs
    ]
    return create_local_dataframe(spark, rows, CONFIG_COLUMNS)


def publish_configs(warehouse: Warehouse, name: str, configs: DataFrame) -> None:
    """Overwrite the data and schema of a config table. Rows are not validated, merged or dropped."""
    warehouse.publish(name, conform_to_schema(configs, CONFIG_COLUMNS)[0])


def _reject_json_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _find_structure_problems(step: Step, earlier_targets: set[str]) -> Iterator[str]:
    if step.target and step.target.lower() in earlier_targets:
        yield f"makes {step.target!r} a second time"
    for source in step.sources:
        if not source.name:
            yield "has a source without a name"
    for alias, count in Counter(source.alias for source in step.sources).items():
        if count > 1:
            yield f"uses the alias {alias!r} for {count} sources"


def _find_call_problems(step: Step, registry: Registry) -> Iterator[str]:
    function = registry.get(step.transformation)
    is_built_in = function is not None and function is BUILT_INS.get(
        step.transformation
    )
    if function is None:
        yield f"calls the unknown transformation {step.transformation!r}"
    if is_built_in:
        aliases = {source.alias for source in step.sources}
        yield from (
            f"has no source aliased {a!r}"
            for a in REQUIRED_ALIASES[step.transformation]
            if a not in aliases
        )
    try:
        arguments = step.arguments
        if function is not None:
            inspect.signature(function).bind({}, **arguments)
        if is_built_in and step.transformation == KEY_COUNTS:
            normalize_key_columns(arguments[KEY_ARGUMENT])
    except (TypeError, ValueError) as error:
        yield f"has the unusable kwargs {step.kwargs!r}: {error}"


def _find_target_problems(spark: SparkSession, step: Step) -> Iterator[str]:
    if step.target_type not in list(TargetType):
        yield f"has the unknown target type {step.target_type!r}"
    else:
        parts = (step.target or "").split(".")
        if not all(parts) or len(parts) != (3 if step.is_stored else 1):
            expected_format = (
                "catalog.schema.table" if step.is_stored else "a name without dots"
            )
            yield f"names its {step.target_type} {step.target!r} instead of {expected_format}"
    if step.is_stored and step.schema and not _is_ddl_schema(step.schema):
        yield f"declares the malformed schema {step.schema!r}"
    for rule in step.rules:
        if rule.action not in list(Action):
            yield f"has the rule {rule.name!r} of the unknown type {rule.action!r}"
        if not is_sql_expression(spark, rule.condition):
            yield f"has the rule {rule.name!r} with the malformed condition {rule.condition!r}"


def _is_ddl_schema(ddl: str) -> bool:
    try:
        return isinstance(StructType.fromDDL(ddl), StructType)
    except PySparkException:
        return False
