"""Near-duplicate detection using a meet-in-the-middle search over SimHash fingerprints.

Two fingerprints are within Hamming distance `d` exactly when some *variant* lies within half that
distance of both. Each distinct fingerprint emits all variants in its Hamming ball, the variants are
shuffled, and fingerprints that share one are connected. Buckets are not capped, so no match is lost.

A Hamming ball is large (2,081 variants for `d` = 4), so a fingerprint's variants in the same bucket are
shuffled as one row. A variant's bucket is its XOR-fold, which is linear, so the receiving task can
reconstruct the variants from the fingerprint and bucket. Near-duplicates have different folds, so a
very large cluster spreads over many buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stepgate.llm.batches import (
    expand_counts,
    find_run_starts,
    slice_by_size,
    rebatch_by_key,
)
from stepgate.llm.documents import KEY, doc_key, materialize, text, unique_column_name
from stepgate.operators.graph import connected_components
from stepgate.operators.joins import lookup
from stepgate.sources.storage import scratch_scope

BITS = 64
SEED = 42
MAX_DISTANCE = 6

_MIN_BUCKET_BITS = 10
_VARIANTS_PER_BUCKET = 1 << 21
_VARIANTS_PER_SORT = 1 << 16
_SHINGLES_PER_CHUNK = 1 << 15
_LINKS_PER_BATCH = 1 << 20


def fingerprint(text_col: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of a text, as a signed long.

    The text is lowercased (A-Z only) and split on ASCII whitespace. Every shingle of `shingle_words`
    words is hashed with XXH64, duplicates included, and a bit is set if over half the hashes have it.
    A shorter text is one shingle; a null text, or one without words, has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(data.as_py() or b"", shingle_words) for data in texts], pa.int64()
        )

    return simhash(text_col.cast("binary"))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints match if they differ in at most `max_distance` bits. Null and empty texts share
    fingerprint zero, which matches like any other. Duplicate rows are preserved. `component_id` is
    null only if every id in the component is null. Long texts are not truncated. Other columns are
    ignored, and empty input produces empty output.
    """
    fingerprints_df, representatives_df = _find_representatives(
        docs, shingle_words, max_distance
    )
    return lookup(fingerprints_df, representatives_df, "fingerprint", "inner").select(
        F.col(KEY)["doc_id"].alias("doc_id"),
        "fingerprint",
        F.col("leader")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each `group_near_duplicates` component, with all its columns.

    Exact duplicates are reduced to one row. Ties on id are broken by a hash of the text, and null ids sort last.
    """
    key = unique_column_name(docs, KEY)
    representative_keys_df = (
        _find_representatives(docs, shingle_words, max_distance)[1]
        .select(F.col("leader").alias(key))
        .distinct()
    )
    # Duplicates are dropped map-side before the shuffle. Identical key types let the join reuse that shuffle.
    keyed_df = docs.withColumn(
        key, doc_key().cast(representative_keys_df.schema[key].dataType)
    )
    return (
        keyed_df.dropDuplicates([key])
        .join(representative_keys_df, key, "left_semi")
        .drop(key)
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, n_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return verified `src`, `dst` edges that give the same components as all matching pairs of distinct fingerprints."""
    radius = (max_distance + 1) // 2
    n_variants = n_fingerprints * len(_hamming_ball_masks(radius))
    bucket_bits = min(
        30, max(_MIN_BUCKET_BITS, (n_variants // _VARIANTS_PER_BUCKET).bit_length())
    )
    bucket_deltas_sql = ", ".join(
        map(
            str,
            np.unique(_fold_to_bucket_ids(_hamming_ball_masks(radius), bucket_bits)),
        )
    )
    xor_fold_sql = " ^ ".join(
        f"shiftrightunsigned(fingerprint, {shift})"
        for shift in range(0, BITS, bucket_bits)
    )
    bucketed_df = fingerprints_df.selectExpr(
        "fingerprint",
        f"int(({xor_fold_sql}) & {(1 << bucket_bits) - 1}) AS fold",
        f"explode(array({bucket_deltas_sql})) AS move",
    ).selectExpr("fold ^ move AS bucket", "fingerprint")
    find_collisions = partial(
        _find_variant_collisions, max_distance=max_distance, bucket_bits=bucket_bits
    )
    # Rows are tiny compared with the variants they expand to, so AQE must not coalesce partitions by size.
    n_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = bucketed_df.repartition(
        n_partitions, "bucket"
    ).sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(find_collisions, "src long, dst long").distinct()


def _find_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc_key` and `fingerprint`, and each fingerprint's `leader`: its component's smallest key."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be at least 1, and max_distance between 0 and {MAX_DISTANCE}"
        )
    fingerprints_df = materialize(
        docs.select(
            doc_key().alias(KEY),
            fingerprint(text(), shingle_words).alias("fingerprint"),
        )
    ).rows
    sort_key = F.struct(F.col(KEY)["doc_id"].isNull().alias("no_id"), KEY)
    with scratch_scope() as scratch:
        distinct = materialize(
            fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        edges_df = materialize(
            find_near_duplicate_edges(
                distinct.rows.select("fingerprint"), distinct.n_rows, max_distance
            )
        ).rows
        components_df = connected_components(edges_df).withColumnRenamed(
            "node", "fingerprint"
        )
        matched_df = materialize(distinct.rows.join(components_df, "fingerprint")).rows
        min_keys_df = matched_df.groupBy("component").agg(
            F.min("first")[KEY].alias("leader")
        )
        assignments_df = lookup(matched_df, min_keys_df, "component", "inner").select(
            "fingerprint", "leader"
        )
        representative = F.coalesce("leader", F.col("first")[KEY]).alias("leader")
        representatives_df = distinct.rows.join(
            assignments_df, "fingerprint", "left"
        ).select("fingerprint", representative)
        return fingerprints_df, scratch.keep(materialize(representatives_df)).rows


def _simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return every mask with at most `radius` bits set."""
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(BITS), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], dtype=np.uint64
    )


def _fold_to_bucket_ids(values: np.ndarray, bucket_bits: int) -> np.ndarray:
    folded = np.zeros_like(values)
    for shift in range(0, BITS, bucket_bits):
        folded ^= values >> np.uint64(shift)
    return (folded & np.uint64((1 << bucket_bits) - 1)).astype(np.int64)


def _find_variant_collisions(
    batches: Iterable[pa.RecordBatch], max_distance: int, bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    """Enumerate the variants in each complete bucket and yield edges between fingerprints that share one."""
    masks = _hamming_ball_masks(math.ceil(max_distance / 2))
    masks = masks[np.argsort(_fold_to_bucket_ids(masks, bucket_bits), kind="stable")]
    mask_deltas = _fold_to_bucket_ids(masks, bucket_bits)
    edges = np.empty((0, 2), dtype=np.uint64)
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        bucket_deltas = buckets ^ _fold_to_bucket_ids(fingerprints, bucket_bits)
        first_mask = np.searchsorted(mask_deltas, bucket_deltas)
        n_masks = np.searchsorted(mask_deltas, bucket_deltas, side="right") - first_mask
        starts = find_run_starts(buckets)
        bucket_offsets = np.append(starts, len(buckets))
        edge_chunks = [edges]
        for bucket_slice in slice_by_size(
            np.add.reduceat(n_masks, starts), _VARIANTS_PER_SORT
        ):
            row_slice = slice(
                bucket_offsets[bucket_slice.start], bucket_offsets[bucket_slice.stop]
            )
            row_idx, mask_offset = expand_counts(n_masks[row_slice])
            source_fingerprints = fingerprints[row_slice][row_idx]
            edge_chunks.append(
                _build_verified_edges(
                    source_fingerprints
                    ^ masks[first_mask[row_slice][row_idx] + mask_offset],
                    source_fingerprints,
                    max_distance,
                )
            )
        edges = _build_spanning_forest(np.concatenate(edge_chunks))
        if len(edges) >= _LINKS_PER_BATCH:
            yield _edges_to_record_batch(edges)
            edges = edges[:0]
    yield _edges_to_record_batch(edges)


def _edges_to_record_batch(edges: np.ndarray) -> pa.RecordBatch:
    src, dst = np.ascontiguousarray(edges.T).view(np.int64)
    return pa.record_batch({"src": src, "dst": dst})


def _build_verified_edges(
    variants: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Connect fingerprints that share a variant to the one nearest that variant, instead of pairwise.

    For an even `max_distance`, all of them match. For an odd one, every matching pair shares a variant
    less than half that distance from one of the two, and the nearest fingerprint then matches all others.
    """
    order = np.argsort(variants)
    sorted_variants = variants[order]
    equals_next = sorted_variants[1:] == sorted_variants[:-1]
    collision_idx = order[
        np.append(equals_next, False) | np.insert(equals_next, 0, False)
    ]
    variants = variants[collision_idx]
    fingerprints = fingerprints[collision_idx]
    order = np.lexsort(
        (fingerprints, np.bitwise_count(variants ^ fingerprints), variants)
    )
    fingerprints = fingerprints[order]
    starts = find_run_starts(variants[order])
    hubs = np.repeat(fingerprints[starts], np.diff(starts, append=len(fingerprints)))
    is_match = (hubs != fingerprints) & (
        np.bitwise_count(hubs ^ fingerprints) <= max_distance
    )
    return np.column_stack([hubs[is_match], fingerprints[is_match]])


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Deduplicate edges and drop those whose endpoints are already connected."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    forest_edges = [edges[:0]]
    while len(endpoints := endpoints[root[endpoints[:, 0]] != root[endpoints[:, 1]]]):
        low, high = np.sort(root[endpoints], axis=1).T
        order = np.lexsort((low, high))
        selected = order[find_run_starts(high[order])]
        forest_edges.append(nodes[endpoints[selected]])
        root[high[selected]] = low[selected]
        while not np.array_equal(next_root := root[root], root):
            root = next_root
    return np.concatenate(forest_edges)
