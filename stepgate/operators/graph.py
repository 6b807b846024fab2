"""Join-based graph algorithms for graphs of any size and depth.

Edges have `src` and `dst` columns of the same orderable type, unless a function requires strings. Each
iteration is checkpointed to shared storage, which truncates the lineage and yields the convergence metric.
No function enumerates all pairs of a node's neighbours, so a high-degree node's cost is roughly linear in its degree.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepgate.operators.joins import lookup
from stepgate.sources.storage import (
    MaterializedResult,
    read_materialized_results,
    save,
    scratch_scope,
)

# Traversing several hops between checkpoints saves more in job overhead than it costs in extra shuffles.
_LABEL_HOPS_PER_PASS = 2
_SEARCH_HOPS_PER_PASS = 4
# Bypassing a node creates in-degree * out-degree edges, so only nodes up to this in-degree are bypassed.
_MAX_SKIP_WIDTH = 8
# Weights on a cycle double with every iteration. They are never reported, but must not overflow.
_MAX_WEIGHT = 2**60
# Below this many finished nodes, reprocessing them is cheaper than the two writes needed to split them off.
_FEWEST_SET_ASIDE = 100_000


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return each `node` and the `length` of the longest path ending at it, using the edge `weight`.

    Nodes without incoming edges are omitted. The length is null for nodes on or downstream of a cycle.

    An edge whose source has a final length becomes a lower bound for its target, stored as an edge with a
    null source. An edge whose source has few pending predecessors is rewired to them, so each iteration halves
    the depth of chains and of layered graphs up to that width. Wider graphs need one iteration per level.
    Finished nodes are split off once they make up most rows, so iteration cost scales with the unresolved edges.
    """
    metrics = {
        "open": F.count("src"),
        "waiting": F.expr("approx_count_distinct(IF(src IS NULL, NULL, dst))"),
    }
    current = save(
        edges.select("src", "dst", F.col("weight").cast("bigint")), **metrics
    )
    # The rank limit is applied before the shuffle. It allows for the bound row and one extra edge to detect excess width.
    rank = F.row_number().over(
        Window.partitionBy("dst").orderBy(F.asc_nulls_first("src"))
    )
    replacement_edges = F.expr(f"""
        inline(CASE
            WHEN src IS NULL OR size(awaited) > {_MAX_SKIP_WIDTH} THEN array(struct(src, weight))
            ELSE array_append(
                transform(coalesce(awaited, array()), edge -> struct(edge.src AS src, edge.weight + weight AS weight)),
                struct(NULL AS src, coalesce(bound, 0) + weight AS weight))
        END)""")
    finished_batches, is_stalled = [], False
    while current.figures["open"] and not is_stalled:
        # An unresolved edge needs at most three rows: its own and the bounds of its two endpoints.
        if current.n_rows - 3 * current.figures["open"] >= max(
            current.n_rows / 2, _FEWEST_SET_ASIDE
        ):
            current, finished = _split_finished_nodes(current, **metrics)
            finished_batches.append(finished)
        capped_df = current.rows.withColumn("rank", rank).filter(
            F.col("rank") <= _MAX_SKIP_WIDTH + 2
        )
        predecessors_df = capped_df.groupBy("dst").agg(
            F.expr("max(weight) FILTER (WHERE src IS NULL) AS bound"),
            F.expr(
                "collect_list(struct(src, weight)) FILTER (WHERE src IS NOT NULL) AS awaited"
            ),
        )
        rewired_df = lookup(
            current.rows, predecessors_df.withColumnRenamed("dst", "src"), "src"
        ).select("dst", replacement_edges)
        max_weight = F.least(F.max("weight"), F.lit(_MAX_WEIGHT)).alias("weight")
        previous = current
        current = save(rewired_df.groupBy("src", "dst").agg(max_weight), **metrics)
        # Every iteration finishes a node unless all pending nodes are on or downstream of a cycle.
        # A change in the approximate count proves progress, so the node sets are compared only when the counts match.
        is_stalled = previous.figures["waiting"] == current.figures[
            "waiting"
        ] and _has_same_pending_nodes(previous, current)
        previous.folder.remove()
    grouped_by_node = read_materialized_results([current, *finished_batches]).groupBy(
        F.col("dst").alias("node")
    )
    return grouped_by_node.agg(
        F.when(F.count("src") == 0, F.max("weight")).alias("length")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`: the smallest node connected to it, ignoring edge direction."""
    undirected_df = edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    return _propagate_min_labels(undirected_df, symmetric=True).withColumnRenamed(
        "label", "component"
    )


def strong_components(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle with the id of its strongly connected `component`.

    Nodes must be strings. Some nodes outside cycles are also returned, as singleton components.

    Every node is labelled with its smallest ancestor and its smallest descendant. If the two match,
    the node's component is resolved. An edge whose endpoints differ in either label cannot be on
    a cycle and is removed, and the search repeats on the remaining graph. Nodes are ordered by
    hash, so that no naming scheme can skew the splits.
    """
    hash_digits = 16
    hashed_cols = [
        F.concat(F.lpad(F.hex(F.xxhash64(endpoint)), hash_digits, "0"), endpoint).alias(
            endpoint
        )
        for endpoint in ("src", "dst")
    ]
    remaining = _trim_sources_and_sinks(save(edges.select(*hashed_cols)))
    component_dfs = [
        remaining.rows.selectExpr("src AS node", "src AS component").limit(0)
    ]
    while remaining.n_rows:
        # Label both directions at once, using two disjoint copies of the graph.
        graph_copies_df = remaining.rows.selectExpr(
            "inline(array(struct('>' || src AS src, '>' || dst AS dst), struct('<' || dst AS src, '<' || src AS dst)))"
        )
        labels_df = (
            _propagate_min_labels(graph_copies_df, symmetric=False)
            .groupBy(F.expr("substr(node, 2) AS node"))
            .agg(
                F.expr(
                    "max(substr(label, 2)) FILTER (WHERE startswith(label, '>')) AS ancestor"
                ),
                F.expr(
                    "max(substr(label, 2)) FILTER (WHERE startswith(label, '<')) AS descendant"
                ),
            )
        )
        component_dfs.append(
            labels_df.filter("ancestor = descendant").selectExpr(
                "node", "ancestor AS component"
            )
        )
        unresolved_df = labels_df.filter("ancestor != descendant")
        labelled_edges_df = lookup(
            remaining.rows,
            unresolved_df.withColumnRenamed("node", "src"),
            "src",
            "inner",
        )
        join_keys = ["dst", "ancestor", "descendant"]
        same_label_edges_df = lookup(
            labelled_edges_df,
            unresolved_df.withColumnRenamed("node", "dst"),
            join_keys,
            "left_semi",
        )
        remaining = _trim_sources_and_sinks(
            save(same_label_edges_df.select("src", "dst"))
        )
    return reduce(DataFrame.union, component_dfs).select(
        F.expr(f"substr(node, {hash_digits + 1}) AS node"), "component"
    )


def shortest_hops(edges: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Return `start`, `node` and the minimum `hops` for each node reachable from a start node.

    `starts_df` has a `start` column, and each edge's positive `weight` is its hop count. The search
    runs from all start nodes at once, and only expands pairs whose distance has just improved.
    """
    with scratch_scope() as scratch:
        adjacency_df = save(
            edges.groupBy(F.col("src").alias("node"), "dst").agg(
                F.min("weight").alias("weight")
            )
        ).rows
        frontier_df = starts_df.selectExpr("start", "start AS node", "0 AS hops")
        layers: list[MaterializedResult] = []
        while not layers or layers[-1].figures["frontier"]:
            step_dfs = []
            for step in range(1, _SEARCH_HOPS_PER_PASS + 1):
                neighbours = lookup(frontier_df, adjacency_df, "node", "inner").groupBy(
                    "start", F.col("dst").alias("node")
                )
                frontier_df = neighbours.agg(F.expr("min(hops + weight) AS hops"))
                step_dfs.append(
                    frontier_df.withColumn(
                        "is_last", F.lit(step == _SEARCH_HOPS_PER_PASS)
                    )
                )
            reached = reduce(DataFrame.union, step_dfs).groupBy("start", "node")
            reached = reached.agg(
                F.min(F.struct("hops", "is_last")).alias("best")
            ).select("start", "node", "best.*")
            if layers:
                visited_df = read_materialized_results(layers).selectExpr(
                    "start AS old_start", "node AS old_node", "hops AS old_hops"
                )
                is_not_shorter = F.expr(
                    "start = old_start AND node = old_node AND hops >= old_hops"
                )
                reached = reached.join(visited_df, is_not_shorter, "left_anti")
            layers.append(save(reached, frontier=F.count_if("is_last")))
            frontier_df = layers[-1].rows.filter("is_last").drop("is_last")
        pairs = (
            read_materialized_results(layers)
            .filter("node != start")
            .groupBy("start", "node")
        )
        return scratch.keep(save(pairs.agg(F.min("hops").alias("hops")))).rows


def contract_nodes(
    edges: DataFrame, is_retained: Callable[[Column], Column]
) -> DataFrame:
    """Return edges between retained nodes, weighted by the shortest path via removed nodes. Nodes must be strings."""
    # A retained node gets a separate id as a destination, with no outgoing edges, so paths stop there.
    src, dst = F.col("src"), F.col("dst")
    prefixed_edges_df = edges.select(
        F.concat(F.lit(">"), src).alias("src"),
        F.concat(F.when(is_retained(dst), "<").otherwise(">"), dst).alias("dst"),
        "weight",
    )
    starts_df = (
        edges.filter(is_retained(src))
        .select(F.concat(F.lit(">"), src).alias("start"))
        .distinct()
    )
    distances_df = shortest_hops(prefixed_edges_df, starts_df).filter(
        F.col("node").startswith("<")
    )
    return distances_df.selectExpr(
        "substr(start, 2) AS src", "substr(node, 2) AS dst", "hops AS weight"
    )


def collect_ancestor_values(rows: DataFrame) -> MaterializedResult:
    """Collect every `value` on the path from each `node` to its root, using pointer doubling.

    Each row holds either a `value` or the `parent` of its node, with the other column null. A node has at
    most one parent, and a root has only values. Nodes with no path to a root, such as those on a cycle, are omitted.
    """
    with scratch_scope() as scratch:
        current, n_unresolved = save(rows, open=F.count("parent")), None
        while current.figures["open"] not in (0, n_unresolved):
            parents_df = current.rows.selectExpr(
                "node AS parent", "parent AS further", "value AS inherited"
            )
            propagated_df = lookup(current.rows, parents_df, "parent").selectExpr(
                "node",
                "IF(inherited IS NULL, coalesce(further, parent), NULL) AS parent",
                "coalesce(value, inherited) AS value",
            )
            n_unresolved, current = current.figures["open"], save(
                propagated_df.distinct(), open=F.count("parent")
            )
        resolved_df = lookup(
            current.rows,
            current.rows.filter("parent IS NOT NULL").select("node"),
            "node",
            "left_anti",
        )
        return scratch.keep(save(resolved_df.select("node", "value")))


def _split_finished_nodes(
    edges: MaterializedResult, **metrics: Column
) -> tuple[MaterializedResult, MaterializedResult]:
    """Split the rows into those needed by unresolved edges and the final lengths of all other nodes."""
    active_nodes_df = (
        edges.rows.filter("src IS NOT NULL")
        .selectExpr("explode(array(src, dst)) AS dst")
        .distinct()
    )
    active, finished = (
        save(lookup(edges.rows, active_nodes_df, "dst", how), **metrics)
        for how in ("left_semi", "left_anti")
    )
    edges.folder.remove()
    return active, finished


def _has_same_pending_nodes(
    previous: MaterializedResult, current: MaterializedResult
) -> bool:
    previous_pending_df, pending_df = (
        edges.rows.filter("src IS NOT NULL").select("dst")
        for edges in (previous, current)
    )
    return lookup(
        previous_pending_df, pending_df.distinct(), "dst", "left_anti"
    ).isEmpty()


def _add_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop to every node, so that a single join both retains and propagates a value."""
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(src, src AS dst), struct(dst AS src, dst)))"
    ).distinct()


def _trim_sources_and_sinks(edges: MaterializedResult) -> MaterializedResult:
    """Remove source and sink nodes, repeating while each iteration at least halves the edge count."""
    while edges.n_rows:
        internal_nodes_df = (
            edges.rows.selectExpr(
                "inline(array(struct(src AS node, 1 AS side), struct(dst AS node, 2 AS side)))"
            )
            .groupBy("node")
            .agg(F.bit_or("side").alias("sides"))
            .filter("sides = 3")
        )
        trimmed_df = edges.rows
        for endpoint in ("src", "dst"):
            trimmed_df = lookup(
                trimmed_df,
                internal_nodes_df.select(F.col("node").alias(endpoint)),
                endpoint,
                "left_semi",
            )
        previous, edges = edges, save(trimmed_df)
        previous.folder.remove()
        if edges.n_rows > 0.5 * previous.n_rows:
            break
    return edges


def _propagate_min_labels(edges: DataFrame, symmetric: bool) -> DataFrame:
    """Set the `label` of each `node` to the smallest node that has a path to it, including itself.

    Labels propagate along the edges, with pointer jumping between iterations (each node takes its label's
    label), so long paths need a logarithmic number of iterations. In a `symmetric` graph, a node also sends
    its new label to the node named by its old one, which relabels all nodes sharing that label at once.
    """
    adjacency = save(_add_self_loops(edges))
    labels_df = adjacency.rows.groupBy(F.col("dst").alias("node")).agg(
        F.min("src").alias("label")
    )
    current = None
    while True:
        labels_df = labels_df.withColumn("old_label", F.col("label"))
        for _ in range(_LABEL_HOPS_PER_PASS):
            labels_df = (
                lookup(
                    adjacency.rows,
                    labels_df.withColumnRenamed("node", "src"),
                    "src",
                    "inner",
                )
                .groupBy(F.col("dst").alias("node"))
                .agg(
                    F.expr("min(label) AS label"),
                    F.expr("min(old_label) FILTER (WHERE src = dst) AS old_label"),
                    F.expr(
                        "min(label) < min(label) FILTER (WHERE src = dst) AS changed"
                    ),
                )
            )
        previous = current
        current = save(labels_df, changed=F.count_if("changed"))
        if previous:
            previous.folder.remove()
        if not current.figures["changed"]:
            adjacency.folder.remove()
            return current.rows.select("node", "label")
        labels_df = current.rows.select("node", "label")
        if symmetric:
            candidates_df = current.rows.selectExpr(
                "inline(array(struct(node, label), struct(old_label AS node, label)))"
            )
            labels_df = candidates_df.groupBy("node").agg(F.min("label").alias("label"))
        parents_df = labels_df.selectExpr("node AS label", "label AS next_label")
        labels_df = lookup(labels_df, parents_df, "label", "inner").selectExpr(
            "node", "next_label AS label"
        )
