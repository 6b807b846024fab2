"""Build a prefix trie over conversation turns and estimate the savings from prefix caching.

Conversations are sorted by their turn digests and split into *shards* of bounded size, even within a
very common prefix. Each shard's trie is encoded as balanced parentheses: a subtree is the range up to
its root's closing parenthesis, its leaves are the "()" pairs in that range, and its other totals are
computed from prefix sums. Only nodes on a shard's *spine* (the paths of its first and last
conversations) can also appear in other shards, and those nodes are merged with an aggregation.

Long conversations are split into *chunks*. Each continuation chunk is rooted at a digest of all
preceding turns. Its subtree totals are computed first and then rolled up into the preceding chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepgate.llm.batches import expand_counts, slice_by_size, unpack_arrays
from stepgate.llm.documents import materialize, text
from stepgate.llm.parentheses import Parentheses
from stepgate.operators.joins import lookup
from stepgate.operators.ordered import Timeline
from stepgate.sources.storage import scratch_scope

_DIGEST_BYTES = 16
_IDS_PER_CHUNK_BITS = 12
_ROWS_PER_BATCH = 10_000
_NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]
_ROLLUP_COLUMNS = ["n_children", "n_leaves", "saved_tokens"]
_SHARD_SCHEMA = ", ".join(f"{name} long" for name in [*_NODE_COLUMNS, "size", "shard"])
_SHARD_SCHEMA += ", is_top boolean, is_leaf boolean, spine binary, parent_spine binary, ends array<long>"


class PrefixTrie(NamedTuple):
    """Result of `build_prefix_trie`: the trie's `nodes`, and `ends`, which maps each `member` to its terminal node."""

    nodes: DataFrame
    ends: DataFrame


def with_turn_depth(turns: DataFrame, *tie_break: str) -> DataFrame:
    """Add `depth`, the 1-based row number within each `conv_id`, ordered by `turn` with nulls first.

    Long conversations are split into ranges for ranking.
    """
    return Timeline.of(turns, "conv_id", ["turn"]).running_totals(
        turns, {"depth": F.lit(1)}, tie_break
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    piece_turns: int = 512,
    shard_turns: int = 1 << 17,
) -> PrefixTrie:
    """Build a prefix trie from a DataFrame with `conv_id`, `turn`, `role` and `text` columns.

    Pass `conversations` to include ids that have no turns. Each distinct turn prefix is a node, whose
    members are the conversations starting with that prefix. The root is the empty prefix. A node is keyed
    by its smallest member id (`conv_id`) and its `depth`. It also has `parent_conv_id`, `n_convs`,
    `n_children`, and the subtree totals `n_leaves` and `saved_tokens`. Each node contributes the UTF-8 byte
    length of its last turn's text times `n_convs - 1` to `saved_tokens`. Turns are compared by a 128-bit
    digest to avoid shuffling text. `piece_turns` and `shard_turns` do not affect the result.

    Null roles and texts are treated as empty, null turns sort first, and rows with a null `conv_id` are
    dropped. Rows are not deduplicated, and ties on turn number are broken by digest. Texts and
    conversations can be any length. Extra columns are ignored, and empty input produces no nodes.
    """
    if piece_turns < 1 or shard_turns < 1:
        raise ValueError("piece_turns and shard_turns must be at least 1")
    with scratch_scope() as scratch:
        materialized = materialize(
            _build_path_chunks(turns, conversations, piece_turns),
            deepest=F.max("above"),
        )
        chunks = materialized.rows.withColumns(
            dict.fromkeys(_ROLLUP_COLUMNS, F.lit(0).cast("long"))
        )
        if materialized.figures["deepest"]:
            subtree_nodes = _merge_shards(
                materialize(
                    _build_shard_nodes(chunks.filter("above > 0"), shard_turns)
                ).rows
            )[0]
            chunks = _with_subtree_totals(
                materialized.rows, subtree_nodes.filter("is_top")
            )
        shards = scratch.keep(materialize(_build_shard_nodes(chunks, shard_turns))).rows
    nodes, terminals = _merge_shards(shards)
    # Drop the root of each continuation chunk, since it duplicates the last node of the previous chunk.
    return PrefixTrie(
        nodes.filter("depth = 0 OR NOT is_top").select(*_NODE_COLUMNS), terminals
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add `ends_sha256`, a hash of the conversation ids that terminate at each node.

    The ids are hashed as comma-separated decimals in ascending order. They are concatenated in chunks
    across multiple tasks, and each node's chunks are then hashed incrementally.
    """
    ids = F.array_join(
        F.sort_array(F.collect_list("member")).cast("array<string>"), ","
    ).alias("ids")
    chunks = trie.ends.groupBy(
        "conv_id", "depth", F.shiftright("member", _IDS_PER_CHUNK_BITS).alias("chunk")
    ).agg(ids)
    sorted_chunks = chunks.repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", "chunk"
    )
    digests = sorted_chunks.mapInArrow(
        _digest_chunks, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _build_path_chunks(
    turns: DataFrame, conversations: DataFrame | None, piece_turns: int
) -> DataFrame:
    """Return each chunk's turn offset (`above`), digests starting at its root (`path`) and text `sizes`."""
    conv_id = F.col("conv_id").cast("long")
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    digest = F.left(
        F.sha2(F.concat(F.length(role), F.lit(":"), role, text()), 256),
        F.lit(2 * _DIGEST_BYTES),
    )
    hashed_turns = turns.select(
        conv_id, "turn", digest.alias("digest"), F.octet_length(text()).alias("size")
    )
    # Always follow a full chunk with another, even an empty one, so each chunk root has all members of its node.
    offset_expr = f"explode(sequence(depth - 1 - (depth - 1) % {piece_turns}, depth, {piece_turns})) AS above"
    steps = with_turn_depth(hashed_turns.dropna(subset="conv_id"), "digest").selectExpr(
        "*", offset_expr
    )
    steps = steps.selectExpr(
        "conv_id",
        "above",
        "IF(above < depth, struct(depth, digest, size), NULL) AS step",
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id, F.lit(0).alias("above")).dropna(), True
        )
    chunks = steps.groupBy("conv_id", "above").agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    chunks = chunks.withColumn("digests", F.array_join("steps.digest", ""))

    window = Window.partitionBy("conv_id").orderBy("above")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    hash_cols = [f"half_{seed}" for seed in range(2)]
    hashes = chunks.select(
        "conv_id",
        "above",
        *(F.xxhash64(F.lit(c), "above", "digests").alias(c) for c in hash_cols),
    )
    root_hash = F.concat(
        *(
            F.lpad(F.hex(F.coalesce(F.bit_xor(c).over(preceding), F.lit(0))), 16, "0")
            for c in hash_cols
        )
    )
    roots = hashes.select(
        "conv_id",
        "above",
        root_hash.alias("top"),
        F.lead("above").over(window).isNull().alias("is_last"),
    )
    return chunks.join(roots, ["conv_id", "above"]).selectExpr(
        "conv_id",
        "above",
        "is_last",
        "unhex(top || digests) AS path",
        "array_prepend(steps.size, 0) AS sizes",
    )


def _with_subtree_totals(chunks: DataFrame, roots: DataFrame) -> DataFrame:
    """Add descendant totals for each chunk's last node. A root's totals are attributed to its smallest member id."""
    # Subtract one leaf, since the preceding chunk already counts this root as a leaf.
    root_totals = roots.selectExpr(
        "conv_id",
        "depth AS above",
        "n_children",
        "n_leaves - 1 AS n_leaves",
        "saved_tokens",
    )
    bottom_up = Window.partitionBy("conv_id").orderBy(F.desc("above"))
    descendants = bottom_up.rowsBetween(Window.unboundedPreceding, -1)
    rollups = {c: F.sum(c).over(descendants) for c in _ROLLUP_COLUMNS} | {
        "n_children": F.lag("n_children").over(bottom_up)
    }
    totals = (
        chunks.select("conv_id", "above")
        .join(root_totals, ["conv_id", "above"], "left")
        .withColumns(rollups)
    )
    return chunks.join(totals.fillna(0), ["conv_id", "above"])


def _build_shard_nodes(chunks: DataFrame, shard_turns: int) -> DataFrame:
    sorted_chunks = chunks.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    return sorted_chunks.mapInArrow(
        partial(_encode_shards, shard_turns=shard_turns), _SHARD_SCHEMA
    )


def _merge_shards(shards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge spine nodes across shards, and return all nodes and each member's terminal node.

    To avoid double counting, a node counts as a child, and has its first member, only in the first shard
    that contains it. A leaf counts only in the last. With these corrections, per-shard totals can be summed.
    """
    spines = shards.filter("spine IS NOT NULL").drop("ends")
    shard_ranges = spines.groupBy("spine").agg(
        F.expr("min(shard) AS first"), F.expr("max(shard) AS last")
    )
    flagged = lookup(spines, shard_ranges, "spine", "inner").selectExpr(
        "*", "shard > first AS came", "shard < last AS goes"
    )
    window_clause = "OVER (PARTITION BY shard ORDER BY depth DESC)"
    corrections = {
        "n_children": f"-int(came AND count_if(came) {window_clause} > 1)",
        "n_leaves": f"-int(goes AND bool_or(goes AND is_leaf) {window_clause})",
        "saved_tokens": f"IF(came, sum(IF(came, size, 0)) {window_clause}, 0)",
    }
    corrected = flagged.withColumns(
        {name: F.col(name) + F.expr(delta) for name, delta in corrections.items()}
    )
    sums = (F.sum(name).alias(name) for name in ["n_convs", *corrections])
    merged = corrected.groupBy("spine", "parent_spine", "depth", "is_top").agg(
        F.min("conv_id").alias("conv_id"), *sums
    )

    spine_ids = spines.groupBy("spine").agg(F.min("conv_id").alias("name"))
    nodes = (
        shards.filter("spine IS NULL")
        .drop("ends")
        .unionByName(merged, allowMissingColumns=True)
    )
    spine_children = lookup(
        nodes.dropna(subset="parent_spine"),
        spine_ids.toDF("parent_spine", "name"),
        "parent_spine",
    )
    nodes = nodes.filter("parent_spine IS NULL").unionByName(
        spine_children, allowMissingColumns=True
    )
    terminals = shards.select(
        "spine", "conv_id", "depth", F.explode("ends").alias("member")
    )
    terminals = terminals.filter("spine IS NULL").unionByName(
        lookup(terminals.dropna(subset="spine"), spine_ids, "spine"), True
    )
    return (
        nodes.withColumn("parent_conv_id", F.coalesce("name", "parent_conv_id")),
        terminals.selectExpr("coalesce(name, conv_id) AS conv_id", "depth", "member"),
    )


def _encode_shards(
    batches: Iterable[pa.RecordBatch], shard_turns: int
) -> Iterator[pa.RecordBatch]:
    shards = (
        batch[part]
        for batch in batches
        for part in slice_by_size(
            batch["sizes"].value_lengths().to_numpy(), shard_turns
        )
    )
    for shard_id, chunks in enumerate(shards, TaskContext.get().partitionId() << 32):
        yield _build_shard_trie(chunks, shard_id)


def _build_shard_trie(chunks: pa.RecordBatch, shard_id: int) -> pa.RecordBatch:
    """Build a trie from sorted chunks and return its nodes in preorder with shard-local totals."""
    digests, lengths = unpack_arrays(chunks["path"], f"V{_DIGEST_BYTES}")
    offsets = np.cumsum(lengths) - lengths
    conv_ids = chunks["conv_id"].to_numpy()
    lcp = _common_prefix_lengths(digests, offsets, lengths)
    # Each chunk opens the nodes not shared with the previous chunk and closes those not shared with the next.
    run_lengths = np.column_stack([lengths - lcp, lengths - np.append(lcp[1:], 0)])
    bits = np.repeat(np.tile([True, False], len(run_lengths)), run_lengths.ravel())
    tree = Parentheses(bits)
    opens = np.flatnonzero(bits)
    closes = tree.find_close(opens)
    level = tree.excess(opens)
    nodes = np.arange(len(opens))
    subtree_ends = tree.opens.rank(closes)
    is_root = level == 0
    parents = nodes.copy()
    parents[~is_root] = tree.opens.rank(tree.enclose(opens[~is_root]))

    last_nodes = np.cumsum(run_lengths[:, 0]) - 1
    start_chunk = np.searchsorted(last_nodes, nodes)
    end_chunk = np.searchsorted(last_nodes, subtree_ends)
    min_conv_ids = np.minimum.reduceat(
        np.append(conv_ids, 0), np.column_stack([start_chunk, end_chunk]).ravel()
    )[::2]
    flat_indices = offsets[start_chunk] + level
    sizes = chunks["sizes"].flatten().to_numpy()[flat_indices].astype(np.int64)
    n_children = np.bincount(parents[~is_root], minlength=len(nodes))
    np.add.at(n_children, last_nodes, chunks["n_children"].to_numpy())

    def sum_ranges(
        values: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        cumulative = np.append(0, np.cumsum(values))
        return cumulative[end] - cumulative[start]

    def sum_rollup(column: str) -> np.ndarray:
        return sum_ranges(chunks[column].to_numpy(), start_chunk, end_chunk)

    spine = np.full(len(nodes), None)
    for path in (nodes[start_chunk == 0], nodes[end_chunk == len(run_lengths)]):
        prefix_hashes = accumulate(
            digests[flat_indices[path]].tolist(),
            lambda acc, x: hashlib.sha256(acc + x).digest(),
        )
        spine[path] = np.fromiter(prefix_hashes, object)
    is_last = chunks["is_last"].to_numpy(False)
    terminal_offsets = np.searchsorted(
        last_nodes[is_last], np.arange(len(nodes) + 1)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "conv_id": min_conv_ids,
            "depth": chunks["above"].to_numpy()[start_chunk] + level,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=is_root),
            "n_convs": end_chunk - start_chunk,
            "n_children": n_children,
            "n_leaves": tree.leaves.rank(closes)
            - tree.leaves.rank(opens)
            + sum_rollup("n_leaves"),
            "saved_tokens": sum_ranges(
                (end_chunk - start_chunk - 1) * sizes, nodes, subtree_ends
            )
            + sum_rollup("saved_tokens"),
            "size": sizes,
            "shard": np.full(len(nodes), shard_id),
            "is_top": is_root,
            "is_leaf": closes == opens + 1,
            "spine": pa.array(spine, pa.binary()),
            "parent_spine": pa.array(spine[parents], pa.binary(), mask=is_root),
            "ends": pa.ListArray.from_arrays(terminal_offsets, conv_ids[is_last]),
        }
    )


def _common_prefix_lengths(
    digests: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in digests, of each path and its predecessor."""
    lcp = np.minimum(lengths, np.append(0, lengths[:-1]))
    path_idx, position = expand_counts(lcp)
    is_mismatch = (
        digests[offsets[path_idx] + position]
        != digests[offsets[path_idx - 1] + position]
    )
    np.minimum.at(lcp, path_idx[is_mismatch], position[is_mismatch])
    return lcp


def _digest_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, depth), chunks in groupby(
            rows, lambda row: (row["conv_id"], row["depth"])
        ):
            digest, separator = hashlib.sha256(), ""
            for chunk in chunks:
                digest.update((separator + chunk["ids"]).encode())
                separator = ","
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    digest_rows = iter_digests()
    while rows := list(islice(digest_rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)
