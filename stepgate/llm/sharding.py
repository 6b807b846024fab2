"""Assign documents to balanced shards using consistent hashing with bounded loads.

Each shard owns many points (virtual nodes) on a hash ring, and a document maps to the first point
clockwise from the hash of its id. Once a shard reaches capacity, overflow moves clockwise to the next
point whose shard has room (Mirrokni, Thorup and Zadimoghaddam, 2018). This guarantees balance, and
adding a shard reassigns little more than that shard's share of the documents.

An *arc* is the hash range between two adjacent points, and a *lane* is a sub-partition of an arc.
Spark counts and ranks the documents in each arc. Rank ranges are mapped to shards from those counts
alone, so no documents or keys are collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stepgate.functions.columns import let
from stepgate.llm.documents import doc_key, materialize, unique_column_name

MAX_POINTS = 1 << 17

_RANGES = "array<struct<arc: int, lane: int, first: bigint, end: bigint, shard: int, first_slot: bigint>>"


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    slack: float = 0.0,
    points_per_shard: int = 256,
    rows_per_sort: int = 1_000_000,
) -> DataFrame:
    """Add `shard` (0 to `n_shards - 1`) and `slot`, the row's contiguous zero-based index in its shard.

    With zero `slack`, shard row counts differ by at most one. Otherwise a shard may exceed the mean by
    that fraction, and fewer rows overflow their arc. An arc with more than `rows_per_sort` rows is
    split into lanes for ranking, which does not affect the result. `docs` is evaluated more than once
    and must be deterministic.

    The arc depends only on the id, so identical texts, including null or empty ones, spread evenly.
    Rows with the same id, including null, are ordered by a hash of their text. Duplicate rows get
    consecutive positions, and heavily duplicated rows get dedicated lanes. Shards are balanced by row
    count, regardless of text length. Empty input produces empty output.
    """
    if n_shards < 1 or slack < 0 or not 0 < n_shards * points_per_shard <= MAX_POINTS:
        raise ValueError(
            f"Need a shard or more, no negative slack, and at most {MAX_POINTS} points on the ring"
        )
    ring = _build_hash_ring(n_shards, points_per_shard)
    arc, lane, key_hash, rank, plan = (
        unique_column_name(docs, name)
        for name in ("arc", "lane", "ticket", "rank", "plan")
    )
    next_point = _bisect_left([point for point, _ in ring], F.xxhash64("doc_id")) % len(
        ring
    )
    bucketed_df = docs.withColumns({arc: next_point, key_hash: F.xxhash64(doc_key())})

    arc_sizes = dict(bucketed_df.groupBy(arc).count().collect())
    n_lanes = [
        math.ceil(arc_sizes.get(arc_id, 0) / rows_per_sort)
        for arc_id in range(len(ring))
    ]
    if max(n_lanes) <= 1:
        bucketed_df = bucketed_df.withColumn(lane, F.lit(0))
        sizes = {(arc_id, 0): size for arc_id, size in arc_sizes.items()}
    else:
        # Lanes range-partition the key hash, so ranking them in sequence ranks the whole arc.
        scaled_hash = (F.shiftright(key_hash, 32) + (1 << 31)) * _array_literal(
            n_lanes
        )[F.col(arc)]
        bucketed_df = bucketed_df.withColumn(
            lane, F.shiftright(scaled_hash, 32).cast("int")
        )
        sizes = _count_rows_per_bucket(bucketed_df, arc, lane)
    if skewed_arcs := {
        arc_id for (arc_id, _), size in sizes.items() if size > 2 * rows_per_sort
    }:
        key_counts_df = (
            bucketed_df.filter(F.col(arc).isin(*skewed_arcs)).groupBy(key_hash).count()
        )
        hot_keys_df = key_counts_df.select(
            key_hash, F.ceil(F.col("count") / rows_per_sort).alias("n_lanes")
        ).filter("n_lanes > 1")
        bucketed_df = _salt_duplicates(
            bucketed_df, lane, key_hash, dict(hot_keys_df.collect())
        )
        sizes = _count_rows_per_bucket(bucketed_df, arc, lane)

    ranges = _fill(
        sizes,
        [shard for _, shard in ring],
        _compute_shard_capacities(sum(sizes.values()), n_shards, slack),
    )
    ranges_array = F.from_json(F.lit(json.dumps(list(ranges))), _RANGES)
    ranges_df = docs.sparkSession.range(1).select(F.explode(ranges_array).alias(plan))
    ranked_df = bucketed_df.withColumn(
        rank,
        F.row_number().over(Window.partitionBy(arc, lane).orderBy(key_hash, "doc_id"))
        - 1,
    )
    rank_range = F.col(plan)
    first_rank = F.col(plan)["first"]
    join_condition = [
        F.col(arc) == rank_range["arc"],
        F.col(lane) == rank_range["lane"],
        F.col(rank) >= first_rank,
        F.col(rank) < rank_range["end"],
    ]
    joined_df = ranked_df.join(F.broadcast(ranges_df), join_condition)
    sharded_df = joined_df.withColumns(
        {
            "shard": rank_range["shard"],
            "slot": rank_range["first_slot"] + F.col(rank) - first_rank,
        }
    )
    return sharded_df.drop(arc, lane, key_hash, rank, plan)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new Parquet directory, partitioned as `shard=N/block=M` and sorted by slot.

    Each block holds `rows_per_file` consecutive slots, so multiple tasks can write one large shard.
    """
    blocks_df = sharded_df.withColumn(
        "block", F.floor(F.col("slot") / rows_per_file)
    ).repartition("shard", "block")
    blocks_df.sortWithinPartitions("shard", "block", "slot").write.partitionBy(
        "shard", "block"
    ).parquet(path)


def _build_hash_ring(n_shards: int, points_per_shard: int) -> list[tuple[int, int]]:
    """Return `(point, shard)` pairs in ring order. A shard's points do not depend on the other shards."""
    virtual_nodes = (
        (f"{shard}/{replica}", shard)
        for shard in range(n_shards)
        for replica in range(points_per_shard)
    )
    return sorted(
        (xxh64_intdigest(name) - (1 << 63), shard) for name, shard in virtual_nodes
    )


def _array_literal(numbers: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(numbers)), "array<bigint>")


def _bisect_left(points: list[int], value: Column) -> Column:
    """Count the sorted `points` that are less than `value`, using binary search."""
    strides = F.lit([1 << level for level in reversed(range(len(points).bit_length()))])
    sorted_points = _array_literal(points)

    def count_points_before(target: Column) -> Column:
        def advance(acc: Column, stride: Column) -> Column:
            return F.when(
                F.get(sorted_points, acc + stride - 1) < target, acc + stride
            ).otherwise(acc)

        return F.aggregate(strides, F.lit(0), advance)

    return let(value, count_points_before)


def _count_rows_per_bucket(
    df: DataFrame, arc: str, lane: str
) -> dict[tuple[int, int], int]:
    return {
        (arc_id, lane_id): size
        for arc_id, lane_id, size in df.groupBy(arc, lane).count().collect()
    }


def _salt_duplicates(
    df: DataFrame, lane: str, key_hash: str, lanes_per_key: dict[int, int]
) -> DataFrame:
    """Salt each hot key in `lanes_per_key` across that many new lanes, preserving key hash order.

    Duplicate rows are indistinguishable, so the salt comes from their input position. The salted rows
    are materialized so that a retried task sees the same lane assignments that were counted.
    """
    if not lanes_per_key:
        return df
    hot_keys, lane_counts = zip(*sorted(lanes_per_key.items()))
    key_idx = _bisect_left(list(hot_keys), F.col(key_hash))
    is_hot_key = F.get(_array_literal(list(hot_keys)), key_idx).eqNullSafe(
        F.col(key_hash)
    )
    shifted_lane = (
        F.col(lane)
        + _array_literal([0, *accumulate(n_lanes + 1 for n_lanes in lane_counts)])[
            key_idx
        ]
    )
    salted_lane = (
        shifted_lane
        + 1
        + F.pmod(
            F.xxhash64(F.monotonically_increasing_id()),
            _array_literal(list(lane_counts))[key_idx],
        )
    )
    salted_df = materialize(
        df.filter(is_hot_key).withColumn(lane, salted_lane.cast("int"))
    ).rows
    return (
        df.filter(~is_hot_key)
        .withColumn(lane, shifted_lane.cast("int"))
        .union(salted_df)
    )


def _compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil(n_rows * (1 + slack) / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _fill(
    sizes: dict[tuple[int, int], int], owners: list[int], capacities: list[int]
) -> Iterator[dict[str, int]]:
    """Yield mappings from rank ranges in each arc and lane to shard slots.

    Every arc tries its own ring point first, then any overflow moves to the next point, and so on.
    The number of ranges is at most the number of lanes plus the number of shards.
    """
    loads = [0] * len(capacities)
    queue = deque((arc, lane, 0, arc) for arc, lane in sorted(sizes))
    while queue:
        arc, lane, start, point = queue.popleft()
        shard = owners[point]
        end = min(sizes[arc, lane], start + capacities[shard] - loads[shard])
        if end > start:
            yield {
                "arc": arc,
                "lane": lane,
                "first": start,
                "end": end,
                "shard": shard,
                "first_slot": loads[shard],
            }
            loads[shard] += end - start
        if end < sizes[arc, lane]:
            queue.append((arc, lane, end, (point + 1) % len(owners)))
