"""Apply saved edits to a config table and report the resulting rule changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.operators.changes import ChangeFeed, append_changes
from stepgate.operators.ordered import Timeline
from stepgate.plans.steps import RULES, TARGET_NAME, prune_step_fields, step_rules
from stepgate.sources.warehouse import Warehouse

CONFIG_EDIT_FEED = ChangeFeed(
    key="pipeline_id",
    time="edited_at",
    change_id="edit_id",
    operation="edit_kind",
    upsert="put",
)


def apply_edits(warehouse: Warehouse, config_table: str, edits: DataFrame) -> None:
    """Upsert or delete whole jobs in a stored config table, leaving other jobs unchanged.

    The latest edit per job takes precedence, including across previously applied edits. To track them,
    `edited_at` and `edit_id` are appended to the table's columns; both are null for unedited rows.
    Only the edits are written, and the table name then refers to a view of the current rows.
    """
    append_changes(warehouse, config_table, edits, CONFIG_EDIT_FEED)


def list_rule_changes(edits: DataFrame) -> DataFrame:
    """List the rules 'added' or 'removed' by each upsert, relative to the job's previous upsert.

    A rule is identified by its target, name, type and condition. Modifying a rule therefore produces
    two rows, while reordering steps or rules produces none.
    """

    def extract_rules_with_target(step: Column) -> Column:
        return F.transform(
            step_rules(step),
            lambda rule: F.struct(
                step["target"]["fully_qualified_name"].alias("target_name"),
                rule["name"].alias("rule_name"),
                rule["expectation_type"].alias("rule_type"),
                rule["condition"].alias("condition"),
            ),
        )

    upserts = prune_step_fields(
        edits.filter(F.col(CONFIG_EDIT_FEED.operation) == CONFIG_EDIT_FEED.upsert),
        TARGET_NAME,
        RULES,
    )
    rules = F.coalesce(
        F.flatten(F.transform("steps", extract_rules_with_target)), F.array()
    )
    versions = upserts.select(
        CONFIG_EDIT_FEED.key, *CONFIG_EDIT_FEED.version, rules.alias("rules")
    ).dropDuplicates([CONFIG_EDIT_FEED.change_id])
    version_pairs = Timeline.of(
        upserts, CONFIG_EDIT_FEED.key, CONFIG_EDIT_FEED.version
    ).previous(versions, F.col("rules"), "before")
    differences = version_pairs.selectExpr(
        "edit_id",
        "pipeline_id",
        "stack(2, 'added', array_except(rules, before), 'removed', array_except(before, rules)) AS (change, found)",
    )
    return differences.select("edit_id", "pipeline_id", "change", F.inline("found"))
