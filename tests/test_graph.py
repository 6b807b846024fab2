import random
from collections import defaultdict
from datetime import datetime
from functools import cache

import pytest

from stepgate import Job, Source, Step, config_frame
from stepgate.operators import graph
from stepgate.plans import dependencies, history
from stepgate.plans.dependencies import (
    find_cycles,
    find_independent_groups,
    assign_execution_waves,
)
from tests.support import to_multiset, frame


def make_edges_df(spark, edges):
    return frame(
        spark,
        "src STRING, dst STRING, weight INT",
        [(src, dst, 1) for src, dst in edges],
    )


def distances(edges, start):
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    hops_by_node, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {dst for src in frontier for dst in successors[src]} - set(
            hops_by_node
        )
        hops_by_node |= dict.fromkeys(frontier, hops)
    return hops_by_node


def component_members(components_df):
    members = defaultdict(set)
    for node, component in components_df.collect():
        members[component].add(node)
    return {frozenset(group) for group in members.values() if len(group) > 1}


@pytest.fixture(params=[1, 2])
def edges(request):
    """Generate a graph with mostly forward edges, a few back edges, and two cycles connected by a path."""
    rng = random.Random(request.param)
    names = [f"n{i}" for i in rng.sample(range(1000), 120)]
    forward = [
        (a, min(119, a + rng.randint(1, 9))) for a in rng.choices(range(119), k=130)
    ]
    backward = [(b, a) for a, b in rng.sample(forward, 4)] + [(100, 80)]
    linked_cycles = ["ab", "bc", "ca", "cd", "de", "ef", "fe"]
    return [(names[a], names[b]) for a, b in forward + backward] + [
        tuple(pair) for pair in linked_cycles
    ]


@pytest.fixture
def passes(monkeypatch):
    """Count the intermediate results that an algorithm writes."""
    save_calls, original_save = [], graph.save
    monkeypatch.setattr(
        graph,
        "save",
        lambda *args, **kwargs: save_calls.append(1) or original_save(*args, **kwargs),
    )
    return save_calls


def test_longest_paths_match_recursive_reference(spark, edges):
    cycle_nodes = {node for node, _ in edges if node in distances(edges, node)}
    blocked = {node for start in cycle_nodes for node in distances(edges, start)}

    @cache
    def longest_path_length(node):
        return max(
            (longest_path_length(src) + 1 for src, dst in edges if dst == node),
            default=0,
        )

    expected = [
        (node, None if node in blocked else longest_path_length(node))
        for node in {dst for _, dst in edges}
    ]
    assert to_multiset(graph.longest_paths(make_edges_df(spark, edges))) == to_multiset(
        expected
    )


def test_strong_components_group_mutually_reachable_nodes(spark, edges):
    reachable = {node: distances(edges, node) for edge in edges for node in edge}
    expected = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    actual_df = graph.strong_components(make_edges_df(spark, edges))
    assert component_members(actual_df) == {
        group for group in expected if len(group) > 1
    }


def test_connected_components_are_labeled_by_min_node_id(spark, edges):
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    expected = {
        (node, min(distances(undirected_edges, node))) for node, _ in undirected_edges
    }
    assert to_multiset(
        graph.connected_components(make_edges_df(spark, edges))
    ) == to_multiset(expected)


def test_shortest_hops_match_bfs_from_each_start_node(spark, edges):
    starts = ["a", "unconnected", *{src for src, _ in edges[:12]}]
    expected = [
        (s, node, hops)
        for s in starts
        for node, hops in distances(edges, s).items()
        if node != s
    ]
    actual_df = graph.shortest_hops(
        make_edges_df(spark, edges),
        frame(spark, "start STRING", [(start,) for start in starts]),
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_long_chain_converges_in_few_passes(spark, passes):
    names = [f"n{i}" for i in random.Random(1).sample(range(10_000), 1000)]
    chain = list(zip(names, names[1:]))
    assert to_multiset(graph.longest_paths(make_edges_df(spark, chain))) == to_multiset(
        (name, depth) for depth, name in enumerate(names) if depth
    )
    assert component_members(
        graph.connected_components(make_edges_df(spark, chain))
    ) == {frozenset(names)}
    assert component_members(
        graph.strong_components(make_edges_df(spark, [*chain, (names[-1], names[0])]))
    ) == {frozenset(names)}
    assert len(passes) < 45


def test_converged_nodes_are_not_rewritten_during_chain_traversal(spark, monkeypatch):
    fan_out_edges = [("root", f"leaf{i}") for i in range(3000)]
    chain = ["leaf0", *(f"link{i}" for i in range(40))]
    blocked = [("leaf1", "a"), ("a", "b"), ("b", "a"), ("b", "c")]
    saved_results, original_save = [], graph.save
    monkeypatch.setattr(
        graph,
        "save",
        lambda *args, **kwargs: saved_results.append(original_save(*args, **kwargs))
        or saved_results[-1],
    )
    monkeypatch.setattr(graph, "_FEWEST_SET_ASIDE", 1)

    expected = (
        {leaf: 1 for _, leaf in fan_out_edges}
        | {name: depth for depth, name in enumerate(chain, 1)}
        | dict.fromkeys("abc")
    )
    actual_df = graph.longest_paths(
        make_edges_df(spark, [*fan_out_edges, *zip(chain, chain[1:]), *blocked])
    )
    assert to_multiset(actual_df) == to_multiset(expected.items())
    assert len(saved_results) > 8 and sum(
        saved.n_rows for saved in saved_results
    ) < 4 * len(fan_out_edges)


def test_shared_dataset_avoids_writer_reader_join_explosion(spark, monkeypatch):
    def make_job(name, inputs, output):
        return Job(
            name,
            [
                Step(
                    f"a.b.{output}",
                    [Source(f"a.b.{dataset}", dataset) for dataset in inputs],
                )
            ],
        )

    writers = [make_job(f"w{i}", [], "shared") for i in range(200)]
    readers = [make_job(f"r{i}", ["shared", "side"], f"t{i}") for i in range(200)]
    jobs = [
        *writers,
        *readers,
        make_job("updater", ["shared"], "shared"),
        make_job("w0", [], "side"),
        make_job("other", [], "side"),
    ]
    configs_df = config_frame(spark, jobs)
    saved_results, original_save = [], graph.save
    monkeypatch.setattr(
        graph,
        "save",
        lambda *args, **kwargs: saved_results.append(original_save(*args, **kwargs))
        or saved_results[-1],
    )

    expected = [(j.pipeline_id, 0, 0) for j in writers] + [
        (j.pipeline_id, 202, 2) for j in readers
    ]
    assert to_multiset(assign_execution_waves(configs_df)) == to_multiset(
        [*expected, ("updater", 200, 1), ("other", 0, 0)]
    )
    assert find_cycles(configs_df).isEmpty()
    assert to_multiset(
        find_independent_groups(configs_df).select("group_id", "group_size").distinct()
    ) == to_multiset([("other", 402)])
    assert max(saved.n_rows for saved in saved_results) < 10 * len(jobs)


@pytest.mark.parametrize("width", [2, 5])
def test_deep_layered_dag_converges_in_few_passes(spark, passes, width):
    layer_edges = [
        (f"{level}/{a}", f"{level + 1}/{b}")
        for level in range(200)
        for a in range(width)
        for b in range(width)
    ]
    expected = [
        (f"{level}/{i}", level) for level in range(1, 201) for i in range(width)
    ]
    assert to_multiset(
        graph.longest_paths(make_edges_df(spark, layer_edges))
    ) == to_multiset(expected)
    assert len(passes) <= 10


def test_two_shared_datasets_avoid_join_explosion(spark, monkeypatch):
    def make_job(name, inputs, outputs):
        sources = [Source(f"a.b.{source}", source) for source in inputs]
        return Job(name, [Step(f"a.b.{target}", sources) for target in outputs])

    n = 2000
    jobs = [
        make_job(
            f"w{i}",
            [],
            ["left", "right"] if i < 100 else [["left", "right"][i % 2], f"own{i}"],
        )
        for i in range(n)
    ]
    jobs += [
        make_job(f"r{i}", ["left", "right", f"own{i}"], [f"t{i}"]) for i in range(n)
    ]
    joined_dfs = []
    original_lookup = dependencies.lookup
    for module in (dependencies, history):
        monkeypatch.setattr(
            module,
            "lookup",
            lambda *args: joined_dfs.append(original_lookup(*args)) or joined_dfs[-1],
        )

    configs_df = config_frame(spark, jobs)
    assert to_multiset(
        assign_execution_waves(configs_df).select("n_upstream", "wave")
    ) == to_multiset([(0, 0)] * n + [(n, 1)] * n)
    finish_day_by_job = {
        j.pipeline_id: 2 if j.pipeline_id.startswith("w") else 3 for j in jobs
    } | {"r0": 1}
    runs = [
        (name, "done", datetime(2025, 1, day))
        for name, day in finish_day_by_job.items()
    ]
    run_log_df = frame(
        spark, "pipeline_id STRING, outcome STRING, finished_at TIMESTAMP_NTZ", runs
    )
    assert history.find_stale_jobs(run_log_df, configs_df).count() == n
    assert max(df.count() for df in joined_dfs) < 10 * n
