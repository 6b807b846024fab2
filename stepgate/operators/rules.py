"""Row-level data quality rules: SQL conditions that warn, drop rows or fail a run.

A row passes a rule only if the condition is true, so null counts as a violation. Every rule is
evaluated on all rows, including those dropped by other rules, so rule order does not affect the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce
from operator import and_

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class Action(StrEnum):
    """The action to take when a row violates a rule. Values match those used in config rows."""

    WARN = "expect"
    DROP = "expect_or_drop"
    FAIL = "expect_or_fail"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition and the `Action` to take for rows that violate it."""

    action: str
    name: str
    condition: str

    @property
    def passes(self) -> Column:
        """Whether the row passes the rule, as a boolean column that is never null."""
        return F.coalesce(F.expr(self.condition), F.lit(False))


def warn(name: str, condition: str) -> Rule:
    return Rule(Action.WARN, name, condition)


def drop(name: str, condition: str) -> Rule:
    return Rule(Action.DROP, name, condition)


def fail(name: str, condition: str) -> Rule:
    return Rule(Action.FAIL, name, condition)


@dataclass(frozen=True)
class RuleCounts:
    """Violation counts for a dataset. `failed` has one count per rule, and `broken` maps each action to
    the number of rows that violate at least one rule with that action."""

    rules: tuple[Rule, ...]
    rows_seen: int
    failed: tuple[int, ...]
    broken: Mapping[Action, int]

    @classmethod
    def total(
        cls, rules: Sequence[Rule], batch_counts: Sequence[RuleCounts]
    ) -> RuleCounts:
        """Sum the counts for the same rules across batches."""
        return cls(
            rules=tuple(rules),
            rows_seen=sum(counts.rows_seen for counts in batch_counts),
            failed=tuple(
                sum(counts.failed[index] for counts in batch_counts)
                for index in range(len(rules))
            ),
            broken={
                action: sum(counts.broken[action] for counts in batch_counts)
                for action in Action
            },
        )

    @property
    def rows_kept(self) -> int:
        return self.rows_seen - self.broken[Action.DROP]

    def per_rule(self) -> list[tuple[int, str, str, int, int]]:
        """Return one tuple per rule, matching the `RULE_COLUMNS` schema."""
        return [
            (index, rule.name, str(rule.action), self.rows_seen - failed, failed)
            for index, (rule, failed) in enumerate(zip(self.rules, self.failed))
        ]

    def enforce(self, target: str) -> None:
        """Raise `RuleViolation` if any row violated a fail rule."""
        if self.broken[Action.FAIL]:
            raise RuleViolation(target, self)


RULE_COLUMNS = (
    "rule_index INT, rule_name STRING, action STRING, passed BIGINT, failed BIGINT"
)


class RuleViolation(Exception):
    """Raised when rows to be written to `target` violate a fail rule."""

    def __init__(self, target: str, counts: RuleCounts):
        violations = [
            f"{failed} of {counts.rows_seen} rows break the fail rule {rule.name!r} ({rule.condition})"
            for rule, failed in zip(counts.rules, counts.failed)
            if rule.action == Action.FAIL and failed
        ]
        super().__init__(f"{target} was not published: {'; '.join(violations)}")
        self.target = target
        self.counts = counts


def is_sql_expression(spark: SparkSession, condition: str | None) -> bool:
    """Return whether Spark can parse `condition`. Column references and types are not validated."""
    try:
        spark._jsparkSession.sessionState().sqlParser().parseExpression(condition or "")
    except ParseException:
        return False
    return True


def apply_drop_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the drop rules as plain filters to allow predicate pushdown."""
    for rule in rules:
        if rule.action == Action.DROP:
            df = df.filter(rule.condition)
    return df


def enforce_rules(df: DataFrame, rules: Sequence[Rule], dataset_name: str) -> DataFrame:
    """Apply the drop rules, and fail the query at execution time if a row violates a fail rule.

    Use this when violations cannot be counted in advance. The checks form a single expression so
    that the optimizer cannot move a drop rule ahead of a fail rule.
    """
    predicate = reduce(
        and_, (rule.passes for rule in rules if rule.action == Action.DROP), F.lit(True)
    )
    for rule in reversed(rules):
        if rule.action == Action.FAIL:
            message = f"A row of {dataset_name} breaks the fail rule {rule.name!r} ({rule.condition})"
            predicate = F.when(rule.passes, predicate).otherwise(
                F.raise_error(F.lit(message))
            )
    return df.filter(predicate)


def count_rules(df: DataFrame, rules: Sequence[Rule]) -> RuleCounts:
    """Count the violations of all rules in a single pass that reads only the referenced columns."""
    metrics = df.select(*_outcome_columns(rules)).agg(*_count_aggregates(rules)).first()
    return _to_rule_counts(rules, metrics.asDict())


def observe_rules(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, Callable[[], RuleCounts]]:
    """Apply the drop rules and count all violations while the returned DataFrame is written.

    The returned callable provides the counts once the write has finished. Write the DataFrame as is:
    in the final stage of a job Spark counts each partition once even if tasks are retried, whereas
    a downstream sort, shuffle or limit would distort the counts.
    """
    observation = Observation()
    # Filtering on the outcome columns evaluates each condition once. It also prevents the optimizer from
    # pruning the metrics along with the scan when a drop rule is always false.
    observed_df = df.select("*", *_outcome_columns(rules)).observe(
        observation, *_count_aggregates(rules)
    )
    filtered_df = observed_df.filter(_all_pass_condition(rules, Action.DROP)).drop(
        *map(_outcome_column_name, range(len(rules)))
    )
    return filtered_df, lambda: _to_rule_counts(rules, observation.get)


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return the names of the rules that a row violates, as an array in the order of `rules`."""
    names = [F.when(~rule.passes, F.lit(rule.name or "")) for rule in rules]
    return F.array_compact(F.array(*names).cast("array<string>"))


def _outcome_column_name(index: int) -> str:
    return f"_passes_rule_{index}"


def _outcome_columns(rules: Sequence[Rule]) -> list[Column]:
    return [
        rule.passes.alias(_outcome_column_name(index))
        for index, rule in enumerate(rules)
    ]


def _all_pass_condition(rules: Sequence[Rule], action: Action) -> str:
    outcome_cols = [
        _outcome_column_name(index)
        for index, rule in enumerate(rules)
        if Action(rule.action) is action
    ]
    return " AND ".join(outcome_cols) or "true"


def _count_aggregates(rules: Sequence[Rule]) -> list[Column]:
    per_rule = ", ".join(
        f"count_if(NOT {_outcome_column_name(index)})" for index in range(len(rules))
    )
    per_action = ", ".join(
        f"count_if(NOT ({_all_pass_condition(rules, action)}))" for action in Action
    )
    count_exprs = [
        "count(*) AS rows_seen",
        f"array({per_rule}) AS failed",
        f"array({per_action}) AS broken",
    ]
    return [F.expr(expr) for expr in count_exprs]


def _to_rule_counts(rules: Sequence[Rule], metrics: Mapping) -> RuleCounts:
    return RuleCounts(
        tuple(rules),
        metrics["rows_seen"],
        tuple(metrics["failed"]),
        dict(zip(Action, metrics["broken"])),
    )
