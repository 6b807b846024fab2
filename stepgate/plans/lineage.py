"""Data lineage across the steps of a config table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.operators.graph import contract_nodes, shortest_hops
from stepgate.operators.joins import lookup
from stepgate.operators.rules import Action
from stepgate.plans.steps import (
    RULES,
    SOURCES,
    TARGET_NAME,
    TARGET_TYPE,
    explode_steps,
    is_stored,
    is_view,
    link_steps,
    step_rules,
    source_names,
    upstream_step_indexes,
    target_name,
)


def list_edges(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per source of every step, with its origin.

    `origin` is the first match among 'step' (an earlier step in the same config row), 'stored' (a stored
    target of any row), 'external' (a `table_name` in `catalog`) and 'missing'.
    """
    step = F.col("step")
    stored_steps = explode_steps(configs, TARGET_TYPE, TARGET_NAME).filter(
        is_stored(step)
    )
    stored_tables = stored_steps.select(
        target_name(step).alias("source_name"), F.lit(True).alias("is_stored")
    )
    external_tables = catalog.select(
        F.col("table_name").alias("source_name"), F.lit(False).alias("is_stored")
    )
    known_tables = (
        stored_tables.union(external_tables)
        .groupBy("source_name")
        .agg(F.bool_or("is_stored").alias("is_stored"))
    )
    edges = (
        link_steps(configs)
        .select("pipeline_id", F.inline_outer("linked"))
        .select(
            "pipeline_id",
            "step_index",
            "target_name",
            F.posexplode("inputs").alias("source_index", "input"),
        )
        .selectExpr(
            "pipeline_id",
            "step_index",
            "source_index",
            "input.name AS source_name",
            "input.alias AS alias",
            "target_name",
            "input.producer AS producer_index",
        )
    )
    origin = (
        F.when(F.isnotnull("producer_index"), "step")
        .when(F.col("is_stored"), "stored")
        .when(F.isnotnull("is_stored"), "external")
        .otherwise("missing")
    )
    return (
        lookup(edges, known_tables, "source_name")
        .withColumn("origin", origin)
        .drop("is_stored")
    )


def compute_step_depths(configs: DataFrame) -> DataFrame:
    """Return each step's `depth` in its job's DAG and its upstream step count.

    Steps of equal depth do not depend on each other.
    """
    traversal_sql = """
        aggregate(linked.reads, CAST(array() AS ARRAY<STRUCT<depth: INT, upstream: ARRAY<INT>>>), (done, direct) ->
            array_append(done, struct(
                coalesce(array_max(transform(direct, step -> done[step].depth)) + 1, 0) AS depth,
                array_union(direct, flatten(transform(direct, step -> done[step].upstream))) AS upstream)))
    """
    return (
        link_steps(configs)
        .select(
            "pipeline_id",
            F.posexplode(F.expr(traversal_sql)).alias("step_index", "found"),
        )
        .selectExpr(
            "pipeline_id",
            "step_index",
            "found.depth AS depth",
            "size(found.upstream) AS n_upstream",
        )
    )


def find_unused_views(configs: DataFrame) -> DataFrame:
    """Find temporary views that feed neither a stored target nor a fail rule, directly or indirectly."""

    def is_live(link: Column, read_by_live_step: Column) -> Column:
        has_fail_rule = F.array_contains(
            step_rules(link["step"])["expectation_type"], str(Action.FAIL)
        )
        return (
            is_stored(link["step"])
            | F.coalesce(has_fail_rule, F.lit(False))
            | read_by_live_step
        )

    link = F.col("link")
    return (
        link_steps(configs, TARGET_TYPE, RULES)
        .withColumns(
            {
                "used": upstream_step_indexes(F.col("linked"), is_live),
                "all_reads": F.flatten("linked.reads"),
            }
        )
        .select(
            "pipeline_id", "used", "all_reads", F.explode_outer("linked").alias("link")
        )
        .filter(
            is_view(link["step"])
            & ~is_live(link, F.array_contains("used", link["step_index"]))
        )
        .selectExpr(
            "pipeline_id",
            "link.step_index AS step_index",
            "link.step.target.fully_qualified_name AS view_name",
            "size(filter(all_reads, step -> step = link.step_index)) AS n_readers",
        )
    )


def trace_impact(configs: DataFrame, tables: DataFrame) -> DataFrame:
    """List the datasets downstream of each `table_name` in `tables`, across all jobs.

    `hops` is the shortest path length in steps. Unqualified names (no dot) are local to their job: they
    count as hops but are not listed, and are contracted into weighted edges before the cross-job search.
    """

    def to_node_id(name: Column) -> Column:
        # Neither a local name nor the hex-encoded id contains a dot, so they never collide with qualified names.
        return F.when(name.contains("."), name).otherwise(
            F.concat(F.hex("pipeline_id"), F.lit(":"), name)
        )

    step = F.col("step")
    edges = (
        explode_steps(configs.filter("pipeline_id IS NOT NULL"), SOURCES, TARGET_NAME)
        .select(
            "pipeline_id",
            target_name(step).alias("target"),
            F.explode(source_names(step)).alias("source"),
        )
        .dropna()
        .select(
            to_node_id(F.col("source")).alias("src"),
            to_node_id(F.col("target")).alias("dst"),
            F.lit(1).alias("weight"),
        )
    )
    start_nodes = (
        tables.select(F.col("table_name").alias("start"))
        .filter(F.col("start").contains("."))
        .distinct()
    )
    reachable_nodes = shortest_hops(
        contract_nodes(edges, lambda name: name.contains(".")), start_nodes
    )
    return reachable_nodes.selectExpr(
        "start AS source_table", "node AS dataset", "hops"
    )
