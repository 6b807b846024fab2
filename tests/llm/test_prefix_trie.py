"""All chat turns here are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stepgate.llm.parentheses import Parentheses
from stepgate.llm.prefix_trie import build_prefix_trie, with_end_digests
from tests.support import to_multiset, frame

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def brute_force(conversations):
    """Yield the expected trie nodes for a mapping of conversation ID to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_bytes[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    for node, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        stats = (
            len(ids),
            child_counts[node],
            leaf_counts[node],
            saved_bytes[node],
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        yield ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None, *stats


def build_trie(spark, conversations, **size_options):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    ids_df = frame(spark, "conv_id BIGINT", [(conv_id,) for conv_id in conversations])
    return with_end_digests(
        build_prefix_trie(frame(spark, TURNS_SCHEMA, rows), ids_df, **size_options)
    )


@pytest.mark.parametrize(
    ("piece_turns", "shard_turns"), [(512, 1 << 17), (512, 1), (2, 20), (1, 300)]
)
def test_nodes_match_brute_force_across_chunk_and_shard_sizes(
    spark, small_slices, piece_turns, shard_turns
):
    rng = random.Random(shard_turns)
    pool = [("user", "hi")] * 5 + [
        ("user", ""),
        ("use", "rhi"),
        ("assistant", "hi"),
        ("assistant", "😀 é"),
    ]
    conversations = {
        7 * i - 900: rng.choices(pool, k=rng.randint(0, 7)) for i in range(400)
    }
    conversations |= {5000 + 31 * i: pool[:4] for i in range(300)}
    conversations |= {-1000 - i: pool[:1] * (180 + i) for i in range(2)}
    actual = build_trie(
        spark, conversations, piece_turns=piece_turns, shard_turns=shard_turns
    )
    assert to_multiset(actual) == to_multiset(brute_force(conversations))


def test_handles_edge_case_rows(spark):
    long_text = "é" * 500_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
    ]
    rows += [(None, 0, "user", "no id")]
    turns_df = frame(spark, TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys(["depth", "digest", "path"], F.lit("mine"))
    )
    expected = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text)],
    }
    assert to_multiset(with_end_digests(build_prefix_trie(turns_df))) == to_multiset(
        brute_force(expected)
    )
    assert build_trie(spark, {}).collect() == []


def test_turn_number_ties_are_broken_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 3, "user", "b"),
        (2, 3, "user", "a"),
    ]
    assert to_multiset(
        build_prefix_trie(frame(spark, TURNS_SCHEMA, rows)).ends
    ) == to_multiset([(1, 2, 1), (1, 2, 2)])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-40, 40), max_size=60))
def test_parentheses_match_stack_based_reference(depth_deltas):
    bits = [True]
    for delta in depth_deltas:
        bits += [True] * delta + [False] * min(-delta, 2 * sum(bits) - len(bits) - 1)
    bits += [False] * (2 * sum(bits) - len(bits))
    stack, close_positions, parents = [], {}, []
    for position, is_open in enumerate(bits):
        if is_open:
            parents += stack[-1:]
            stack.append(position)
        else:
            close_positions[stack.pop()] = position
    tree = Parentheses(np.array(bits))
    nodes = np.flatnonzero(bits)
    assert tree.find_close(nodes).tolist() == [close_positions[node] for node in nodes]
    assert tree.enclose(nodes[1:]).tolist() == parents
    assert tree.leaves.rank(np.array([len(bits)])) == sum(
        close == node + 1 for node, close in close_positions.items()
    )
