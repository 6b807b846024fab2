"""Dependency analysis for the jobs in a config table.

A job is a distinct non-null `pipeline_id`, combining all of its config rows. It depends on every other
job that writes a stored target with the same name as one of its sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepgate.operators.graph import (
    connected_components,
    longest_paths,
    strong_components,
)
from stepgate.operators.joins import lookup
from stepgate.plans.steps import (
    SOURCES,
    TARGET_NAME,
    TARGET_TYPE,
    explode_steps,
    is_stored,
    source_names,
    target_name,
)
from stepgate.sources.storage import save

# Graph node prefixes. Jobs sort before datasets, so the minimum node of a component is a job.
_JOB, _DATASET = "job:", "table:"


def list_dataset_usage(configs: DataFrame) -> DataFrame:
    """Return one row per job and `dataset` it uses, with `reads` and `writes` flags."""
    step = F.col("step")
    stored_target = F.when(is_stored(step), target_name(step))
    dataset_names = F.array_prepend(
        F.coalesce(source_names(step), F.array()), stored_target
    )
    return (
        explode_steps(configs, SOURCES, TARGET_TYPE, TARGET_NAME)
        .select("pipeline_id", F.posexplode(dataset_names).alias("position", "dataset"))
        .filter("pipeline_id IS NOT NULL AND dataset IS NOT NULL")
        .groupBy("pipeline_id", "dataset")
        .agg(
            F.expr("bool_or(position > 0) AS reads"),
            F.expr("bool_or(position = 0) AS writes"),
        )
    )


def find_write_conflicts(configs: DataFrame) -> DataFrame:
    """Find stored datasets written by multiple jobs, which overwrite each other's output."""
    conflicts = _count_readers_and_writers(list_dataset_usage(configs)).filter(
        "n_writers > 1"
    )
    return conflicts.select(
        "dataset", "n_writers", "first_writer", "last_writer", "n_readers"
    )


def run_order(configs: DataFrame) -> DataFrame:
    """Assign each job a `turn` after its upstream jobs and after jobs with lower ids that write the same table.

    Jobs with the same `turn` can run in parallel. `turn` is null for jobs in or downstream of a cycle;
    these must run sequentially, ordered by `wave`, which is based on dependencies only.
    """
    usage = save(list_dataset_usage(configs)).rows
    dependencies = save(_build_job_graph(_filter_shared_datasets(usage))).rows
    # Sorting a table's writers in a single task is cheap compared with running them sequentially.
    job = F.concat(F.lit(_JOB), "pipeline_id")
    prev_writer = F.lag(job).over(Window.partitionBy("dataset").orderBy("pipeline_id"))
    writer_edges = (
        usage.filter("writes")
        .select(prev_writer.alias("src"), job.alias("dst"), F.lit(1).alias("weight"))
        .dropna()
    )
    schedule = _compute_waves(
        configs, dependencies.union(writer_edges)
    ).withColumnRenamed("wave", "turn")
    schedule = save(schedule, undecided=F.count_if(F.isnull("turn")))
    if schedule.figures["undecided"]:
        return schedule.rows.join(_compute_waves(configs, dependencies), "pipeline_id")
    return schedule.rows.withColumn("wave", F.col("turn"))


def assign_execution_waves(configs: DataFrame) -> DataFrame:
    """Return each job's direct upstream job count and earliest `wave` (null in or downstream of a cycle)."""
    links = save(_build_dataset_links(configs)).rows
    waves = _compute_waves(configs, _build_job_graph(links)).join(
        _count_upstream(links), "pipeline_id", "left"
    )
    return waves.selectExpr(
        "pipeline_id", "coalesce(n_upstream, 0) AS n_upstream", "wave"
    )


def find_cycles(configs: DataFrame) -> DataFrame:
    """Return jobs in dependency cycles, with the minimum id and size of their strongly connected component."""
    members = _select_job_nodes(
        strong_components(_build_job_graph(_build_dataset_links(configs)))
    )
    return _describe_groups(members, "cycle").filter("cycle_size > 1")


def find_independent_groups(configs: DataFrame) -> DataFrame:
    """Group jobs into connected components of the dependency graph, each identified by its minimum job id."""
    components = _select_job_nodes(
        connected_components(_build_job_graph(_build_dataset_links(configs)))
    )
    job_node = F.concat(F.lit(_JOB), "pipeline_id")
    members = _distinct_job_ids(configs).join(components, "pipeline_id", "left")
    members = members.withColumn("component", F.coalesce("component", job_node))
    return _describe_groups(members, "group")


def _distinct_job_ids(configs: DataFrame) -> DataFrame:
    return configs.select("pipeline_id").dropna().distinct()


def _count_readers_and_writers(usage: DataFrame) -> DataFrame:
    return usage.groupBy("dataset").agg(
        F.count_if("writes").alias("n_writers"),
        F.count_if("reads").alias("n_readers"),
        F.expr("count_if(reads AND writes) AS n_updaters"),
        F.expr("min(pipeline_id) FILTER (WHERE writes) AS first_writer"),
        F.expr("max(pipeline_id) FILTER (WHERE writes) AS last_writer"),
        F.expr("min(pipeline_id) FILTER (WHERE reads AND writes) AS first_updater"),
    )


def _build_dataset_links(configs: DataFrame) -> DataFrame:
    return _filter_shared_datasets(list_dataset_usage(configs))


def _filter_shared_datasets(usage: DataFrame) -> DataFrame:
    """Keep usage rows for datasets that are both written and read, adding reader and writer statistics."""
    shared = _count_readers_and_writers(usage).filter("n_writers > 0 AND n_readers > 0")
    return lookup(usage, shared, "dataset", "inner")


def _build_job_graph(links: DataFrame) -> DataFrame:
    """Return the edges of the dependency graph, where each job-to-job dependency has a total weight of 1.

    A dataset with multiple writers becomes an intermediate node, which avoids an edge per writer-reader
    pair. If exactly one job both reads and writes it, routing through that node would make the job
    depend on itself, so the other writers get a direct edge to that job instead.
    """

    def edge_when(condition: str, src: Column, dst: Column, weight: int) -> Column:
        return F.when(
            F.expr(condition),
            F.struct(src.alias("src"), dst.alias("dst"), F.lit(weight).alias("weight")),
        )

    job, writer, updater = (
        F.concat(F.lit(_JOB), name)
        for name in ("pipeline_id", "first_writer", "first_updater")
    )
    dataset = F.concat(F.lit(_DATASET), "dataset")
    edges = F.array(
        edge_when("n_writers = 1 AND NOT writes", writer, job, 1),
        edge_when("n_writers > 1 AND writes", job, dataset, 0),
        edge_when(
            "n_writers > 1 AND reads AND NOT (writes AND n_updaters = 1)",
            dataset,
            job,
            1,
        ),
        edge_when("n_updaters = 1 AND writes AND NOT reads", job, updater, 1),
    )
    return links.select(F.inline(F.array_compact(edges)))


def _compute_waves(configs: DataFrame, edges: DataFrame) -> DataFrame:
    paths = _select_job_nodes(longest_paths(edges)).withColumn(
        "has_upstream", F.lit(True)
    )
    jobs = _distinct_job_ids(configs).join(paths, "pipeline_id", "left")
    return jobs.selectExpr("pipeline_id", "int(IF(has_upstream, length, 0)) AS wave")


def _count_upstream(links: DataFrame) -> DataFrame:
    """Count each job's distinct upstream jobs without joining readers to writers.

    A job's sources are sorted by writer count, descending, and each contributes the writers that write
    no earlier source. That count depends only on the prefix of the sorted list, so it is computed once
    for all jobs that start with the same widely shared sources.
    """
    jobs = links.groupBy("pipeline_id").agg(
        F.expr(
            "sort_array(collect_list(struct(n_writers, dataset)) FILTER (WHERE reads), false).dataset AS sources"
        ),
        F.expr("collect_list(dataset) FILTER (WHERE writes) AS targets"),
    )
    job_prefixes = jobs.selectExpr(
        "pipeline_id",
        "int(arrays_overlap(sources, targets)) AS itself",
        "explode(transform(sources, (name, position) -> slice(sources, 1, position + 1))) AS run",
    )
    prefixes = (
        job_prefixes.select("run")
        .distinct()
        .withColumn("dataset", F.element_at("run", -1))
    )
    writers = lookup(
        prefixes,
        jobs.selectExpr("explode(targets) AS dataset", "targets"),
        "dataset",
        "inner",
    )
    new_writer_counts = (
        writers.filter("size(array_intersect(run, targets)) = 1").groupBy("run").count()
    )
    per_job = lookup(job_prefixes, new_writer_counts, "run", "inner").groupBy(
        "pipeline_id"
    )
    return per_job.agg(F.expr("sum(count) - max(itself) AS n_upstream"))


def _select_job_nodes(nodes: DataFrame) -> DataFrame:
    jobs = nodes.filter(F.col("node").startswith(_JOB))
    return jobs.withColumn("pipeline_id", F.substr("node", F.lit(len(_JOB) + 1))).drop(
        "node"
    )


def _describe_groups(members: DataFrame, kind: str) -> DataFrame:
    groups = members.groupBy("component").agg(
        F.min("pipeline_id").alias(f"{kind}_id"), F.count("*").alias(f"{kind}_size")
    )
    return lookup(members, groups, "component", "inner").drop("component")
