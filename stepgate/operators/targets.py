"""Checked targets: a result is stored or passed on only if it keeps its fail rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepgate.functions.columns import column
from stepgate.operators.conform import conform_to_schema
from stepgate.operators.rules import (
    Action,
    Rule,
    RuleCounts,
    broken_rules,
    count_rules,
    apply_drop_rules,
    observe_rules,
)
from stepgate.sources.warehouse import TableSplit, Warehouse

BROKEN_RULES_COLUMN = "broken_rules"


def with_declared_schema(
    df: DataFrame, rules: Sequence[Rule], schema: str | None
) -> tuple[DataFrame, list[Rule]]:
    """Conform `df` if a schema is declared; its constraints follow the given rules."""
    if not schema:
        return df, list(rules)
    conformed, constraints = conform_to_schema(df, schema)
    return conformed, [*rules, *constraints]


def store(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    rules: Sequence[Rule] = (),
    schema: str | None = None,
    comment: str | None = None,
    check_first: bool = False,
) -> RuleCounts:
    """Replace the table `name` with the rows of `df` that pass the drop rules.

    The input is read once, whatever the number of rules. A broken fail rule raises `RuleViolation`
    and leaves the table as it was.

    With `check_first`, the rules are also tried in a pass of their own over just their columns, so that
    a failure costs no write. Either way the counts, and the last word, come from the rows as written.
    """
    df, rules = with_declared_schema(df, rules, schema)
    if check_first:
        validate_view(name, df, rules)
    kept, counts = observe_rules(df, rules)
    warehouse.publish(name, kept, comment, check=lambda: counts().enforce(name))
    return counts()


def validate_view(
    name: str, df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, RuleCounts | None]:
    """Check `df` without storing it, and return the rows that pass the drop rules.

    Without rules nothing runs and there are no counts. Each reader computes the view again, so a
    result that is costly or not deterministic belongs in a stored target.
    """
    if not rules:
        return df, None
    counts = count_rules(df, rules)
    counts.enforce(name)
    return apply_drop_rules(df, rules), counts


def split_for_quarantine(
    df: DataFrame, rules: Sequence[Rule], clean: str, quarantine: str
) -> TableSplit:
    """Route the rows that break a drop rule to `quarantine`, with the names of those rules."""
    drop_rules = [rule for rule in rules if rule.action == Action.DROP]
    rows = df.withColumn(BROKEN_RULES_COLUMN, broken_rules(drop_rules))
    return TableSplit(
        rows,
        F.size(column(BROKEN_RULES_COLUMN)) > 0,
        clean,
        df.columns,
        quarantine,
        rows.columns,
    )


def release(
    warehouse: Warehouse, clean: str, quarantine: str, rules: Sequence[Rule]
) -> None:
    """Move the quarantined rows that break none of today's drop rules to the table `clean`.

    Only the quarantine is read and rewritten, and its other rows get their broken rules brought up to
    date. A release that was cut off can be repeated, also under other rules.
    """
    warehouse.move_to_first(
        split_for_quarantine(
            warehouse.read(quarantine).drop(BROKEN_RULES_COLUMN),
            rules,
            clean,
            quarantine,
        )
    )
