"""Exact similarity join on sets of word shingles, using PartEnum signatures for candidate generation.

1. Identical texts are deduplicated into one set. Signatures are packed and shuffled once to find shared ones.
2. Prefix filtering selects each set's rarest signatures, enough to guarantee a match with every similar set.
   Most sets need only unshared signatures and drop out here. A common passage produces frequent signatures,
   which appear only in the prefixes of sets that consist mainly of that passage.
3. Each set is verified against one hub from its buckets. This resolves a near-duplicate cluster in linear time.
4. Buckets whose sets are not yet all connected are verified pairwise, in tiles of bounded size.

Bucket sizes are not capped, and no task enumerates a bucket's pairs: each tile returns a spanning forest.
Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepgate.llm.batches import (
    iter_groups,
    pack_arrays,
    find_run_starts,
    slice_texts,
    unpack_arrays,
)
from stepgate.llm.documents import get_shuffle_partitions, materialize, text
from stepgate.llm.shingles import (
    ShingleSets,
    Signatures,
    prefix_filter_mask,
    build_shingle_sets,
    compute_signatures,
)
from stepgate.operators.graph import connected_components
from stepgate.operators.joins import lookup
from stepgate.sources.storage import MaterializedResult, scratch_scope

_TEXT_BYTES_PER_BATCH = 2 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
# A signature is a bucket id of at most 24 bits plus 32 hash bits. A rank prepends the bit length of its count.
_SIGNATURE_BITS = 56
_BLANK_RANK = 100
_MIN_SET_WEIGHT = 1 << 10
_RARE_SHINGLE_THRESHOLD = 8
_SHINGLES_PER_MATMUL = 2048
_EDGE_SCHEMA = "src long, dst long, root long, similarity double"


class SimilarityJoin(NamedTuple):
    """The result of `jaccard_join`.

    `groups` has one row per input row, with `doc_id`, `n_shingles`, `class_id` (the minimum id with the
    same text) and `component_id` (the minimum id in the connected component). `links` has the `src` and
    `dst` class ids of verified pairs, and their `similarity`.
    """

    groups: DataFrame
    links: DataFrame


class _SignatureScheme(NamedTuple):
    shingle_words: int
    threshold: Fraction
    n_buckets: int

    def sign(self, texts: pa.Array) -> tuple[ShingleSets, Signatures]:
        sets = build_shingle_sets(texts, self.shingle_words)
        signatures = compute_signatures(sets, self.threshold)
        return sets, signatures._replace(
            value=(signatures.value % np.uint64(self.n_buckets << 32)).view(np.int64)
        )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: Fraction = Fraction(4, 5),
    every_link: bool = False,
    lane_shingles: int = 1 << 20,
) -> SimilarityJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A-Z are lowercased and words are split on ASCII whitespace. A text with fewer than `shingle_words`
    words is one shingle. By default `links` holds just enough pairs to preserve the connected components;
    `every_link` returns all pairs, which is quadratic in the size of a near-duplicate cluster. A tile compares
    two lanes (shards) of about `lane_shingles` shingles each; this setting does not affect the groups.

    Null, empty or blank texts have no shingles and match nothing, not even their duplicates. A very long
    text is processed whole by one task. Duplicate rows are preserved, and a null id represents a class or
    component only if it has no non-null id. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and the threshold above 0 and at most 1"
        )
    hashed_docs = docs.select(
        "doc_id", F.unhex(F.sha2(text(), 256)).alias("digest"), text().alias("text")
    )
    with scratch_scope() as scratch:
        distinct_texts = (
            hashed_docs.drop("doc_id")
            .distinct()
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        texts = materialize(distinct_texts, n_bytes=F.sum(F.octet_length("text")))
        n_buckets = max(
            get_shuffle_partitions(docs),
            (texts.figures["n_bytes"] or 0) // _TEXT_BYTES_PER_BUCKET,
        )
        sets = _build_sets_with_signatures(
            texts.rows,
            _SignatureScheme(shingle_words, threshold, min(n_buckets, 1 << 24)),
        ).rows
        texts.folder.remove()
        links = _find_similar_pairs(
            sets.filter("shingles IS NOT NULL"), threshold, every_link, lane_shingles
        )

        components = connected_components(
            links.selectExpr("src", "root AS dst")
        ).withColumnRenamed("node", "set_id")
        classes = sets.select("digest", "set_id", "n_shingles").join(
            components, "set_id", "left"
        )
        classes = classes.withColumn("component", F.coalesce("component", "set_id"))
        members = materialize(
            lookup(hashed_docs.drop("text"), classes, "digest", "inner").drop("digest")
        ).rows
        class_ids = members.groupBy("set_id", "component").agg(
            F.min("doc_id").alias("class_id")
        )
        component_ids = members.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        ids = materialize(
            lookup(class_ids, component_ids, "component", "inner").drop("component")
        ).rows

        id_exprs = (
            f"IF(n_shingles = 0, doc_id, {name}) AS {name}"
            for name in ("class_id", "component_id")
        )
        groups = lookup(members, ids, "set_id", "inner").selectExpr(
            "doc_id", "n_shingles", *id_exprs
        )
        groups = scratch.keep(materialize(groups)).rows
        pairs = scratch.keep(
            materialize(
                links.selectExpr(
                    "least(src, dst) AS a", "greatest(src, dst) AS b", "similarity"
                )
            )
        )
        class_lookup = scratch.keep(materialize(ids.select("set_id", "class_id"))).rows
    class_pairs = pairs.rows.distinct()
    for endpoint in "ab":
        class_pairs = lookup(
            class_pairs,
            class_lookup.toDF(endpoint, f"class_{endpoint}"),
            endpoint,
            "inner",
        )
    endpoint_exprs = (
        "least(class_a, class_b) AS src",
        "greatest(class_a, class_b) AS dst",
    )
    return SimilarityJoin(groups, class_pairs.selectExpr(*endpoint_exprs, "similarity"))


def _build_sets_with_signatures(
    texts: DataFrame, scheme: _SignatureScheme
) -> MaterializedResult:
    """Compute `n_shingles` for each text, plus `shingles` and prefix signatures (`offers`) for match candidates."""
    packed = texts.select("set_id", "text").mapInArrow(
        partial(_pack_signatures, scheme=scheme),
        "bucket long, lane long, rests binary, owners binary",
    )
    buckets = packed.repartition(
        get_shuffle_partitions(texts), "bucket", "lane"
    ).sortWithinPartitions("bucket")
    shared = materialize(
        buckets.mapInArrow(_find_shared_signatures, "set_id long, signature long")
    )
    rank = F.expr(
        f"shiftleft(bigint(length(bin(count(*)))), {_SIGNATURE_BITS}) | signature AS rank"
    )
    ranked = lookup(
        shared.rows, shared.rows.groupBy("signature").agg(rank), "signature", "inner"
    )
    ranks = materialize(
        ranked.groupBy("set_id").agg(F.collect_list("rank").alias("ranks"))
    )
    shared.folder.remove()
    schema = "digest binary, set_id long, n_shingles long, oddness double, offers array<long>, shingles binary"
    return materialize(
        texts.join(ranks.rows, "set_id", "left").mapInArrow(
            partial(_select_prefix_signatures, scheme=scheme), schema
        )
    )


def _find_similar_pairs(
    sets: DataFrame, threshold: Fraction, every_link: bool, lane_shingles: int
) -> DataFrame:
    """Return verified pairs of sets, each with the `root` of its spanning tree in the tile that found it."""

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        assigned_sets = lookup(
            assignments, sets.select("set_id", "oddness", "shingles"), "set_id", "inner"
        )
        tiles = assigned_sets.repartition(
            get_shuffle_partitions(sets), "tile"
        ).sortWithinPartitions("tile", "oddness", "set_id")
        return materialize(
            tiles.mapInArrow(
                partial(_verify_candidates, threshold=threshold, every_link=every_link),
                _EDGE_SCHEMA,
            )
        ).rows

    weight = F.least(
        (F.col("n_shingles") + _MIN_SET_WEIGHT) / lane_shingles, F.lit(1.0)
    ).alias("weight")
    prefixes = sets.select(
        "set_id", "oddness", weight, F.explode("offers").alias("signature")
    )
    # A bucket's hub is its most representative set, such as the original among its near duplicates.
    hubs = prefixes.groupBy("signature").agg(
        F.min(F.struct("oddness", "set_id")).alias("hub")
    )
    hub_assignments = (
        lookup(prefixes, hubs, "signature", "inner")
        .groupBy("set_id", "weight")
        .agg(F.min("hub").alias("hub"))
    )
    hub_assignments = materialize(hub_assignments).rows
    if every_link:
        labelled = hub_assignments.withColumn("label", F.col("set_id"))
        return verify_tiles(
            _assign_cross_label_tiles(prefixes.select("set_id", "signature"), labelled)
        )

    hub_links = verify_tiles(_assign_hub_tiles(hub_assignments))
    labels = hub_links.groupBy(F.col("src").alias("set_id")).agg(
        F.min("root").alias("label")
    )
    labelled = hub_assignments.join(labels, "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id")
    )
    return hub_links.union(
        verify_tiles(
            _assign_cross_label_tiles(prefixes.select("set_id", "signature"), labelled)
        )
    )


def _assign_hub_tiles(hub_assignments: DataFrame) -> DataFrame:
    """Distribute each hub's sets across as many tiles as needed, replicating the hub to each tile."""
    spokes = hub_assignments.selectExpr("set_id", "weight", "hub.set_id AS hub").filter(
        "set_id != hub"
    )
    lane_counts = spokes.groupBy("hub").agg(F.ceil(F.sum("weight")).alias("n_lanes"))
    tile_expr = "xxhash64(hub, pmod(xxhash64(set_id), n_lanes)) AS tile"
    return (
        lookup(spokes, lane_counts, "hub", "inner")
        .selectExpr(tile_expr, "explode(array(set_id, hub)) AS set_id")
        .distinct()
    )


def _assign_cross_label_tiles(prefixes: DataFrame, labelled: DataFrame) -> DataFrame:
    """Assign tiles so that any two sets with a common bucket but a different `label` share a tile.

    Sets that share one bucket usually share many, so buckets with the same best hub are grouped into one
    *unit*, to which each set is shuffled once. Sets already known to be connected to that hub get
    separate lanes, which are compared with the other lanes but not with each other.
    """
    entries = materialize(lookup(prefixes, labelled, "set_id", "inner"))
    has_mixed_labels = (F.min("label") < F.max("label")).alias("is_open")
    units = (
        entries.rows.groupBy("signature")
        .agg(has_mixed_labels, F.min("hub")["set_id"].alias("unit"))
        .filter("is_open")
    )
    members = lookup(entries.rows, units, "signature", "inner")
    members = materialize(
        members.selectExpr(
            "unit", "set_id", "weight", "label = unit AS is_settled"
        ).distinct()
    ).rows
    entries.folder.remove()
    lane_counts = members.groupBy("unit").agg(
        F.expr("ceil(sum(IF(is_settled, 0, weight))) AS n_open"),
        F.expr("ceil(sum(IF(is_settled, weight, 0))) AS n_settled"),
    )
    # If the hub-connected sets fit in one lane, merge them into the other lanes. This saves most units a second tile.
    in_own_lanes = "is_settled AND n_settled > 1"
    lane_expr = f"IF({in_own_lanes}, n_open + pmod(xxhash64(set_id), n_settled), pmod(xxhash64(set_id), n_open)) AS lane"
    partner_expr = f"explode(sequence(0, n_open - 1 + IF({in_own_lanes} OR n_settled <= 1, 0, n_settled))) AS partner"
    assignments = lookup(members, lane_counts, "unit", "inner").selectExpr(
        "unit", "set_id", lane_expr, partner_expr
    )
    return assignments.selectExpr(
        "xxhash64(unit, least(lane, partner), greatest(lane, partner)) AS tile",
        "set_id",
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], _TEXT_BYTES_PER_BATCH)
    )


def _pack_signatures(
    batches: Iterable[pa.RecordBatch], scheme: _SignatureScheme
) -> Iterator[pa.RecordBatch]:
    """Pack the signatures of each bucket into one row.

    Two occurrences are enough to detect that a signature is shared. Further occurrences are salted with a
    per-task lane, in which everything counts as shared, so very frequent signatures do not cause bucket skew.
    """
    task_lane = TaskContext.get().partitionId() + 1
    for batch in _split_batches(batches):
        signatures = scheme.sign(batch["text"])[1]
        non_blank = np.flatnonzero(~signatures.is_blank)
        order = non_blank[np.argsort(signatures.value[non_blank])]
        is_salted = np.zeros(len(signatures.value), bool)
        is_salted[order[2:]] = (
            signatures.value[order[2:]] == signatures.value[order[:-2]]
        )
        # Keep set ids in order within each row so that they compress well.
        keys = np.sort(
            (signatures.value[non_blank] >> 32 << 1 | is_salted[non_blank]) << 32
            | non_blank
        )
        indices = keys & 0xFFFFFFFF
        starts = find_run_starts(keys >> 32)
        low_bits = signatures.value[indices].astype(np.uint32)
        set_ids = batch["set_id"].to_numpy()[signatures.owner[indices]]
        partition_keys = {
            "bucket": keys[starts] >> 33,
            "lane": (keys[starts] >> 32 & 1) * task_lane,
        }
        yield pa.record_batch(
            partition_keys
            | {
                "rests": pack_arrays(low_bits, starts),
                "owners": pack_arrays(set_ids, starts),
            }
        )


def _find_shared_signatures(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for bucket in iter_groups(batches, "bucket"):
        (low_bits, sizes), (set_ids, _) = unpack_arrays(
            bucket["rests"], np.uint32
        ), unpack_arrays(bucket["owners"], np.int64)
        is_shared = np.repeat(bucket["lane"].to_numpy() > 0, sizes)
        order = np.argsort(low_bits)
        duplicates = np.flatnonzero(low_bits[order[1:]] == low_bits[order[:-1]])
        is_shared[order[duplicates]] = is_shared[order[duplicates + 1]] = True
        signatures = bucket["bucket"][0].as_py() << 32 | low_bits[is_shared].astype(
            np.int64
        )
        yield pa.record_batch({"set_id": set_ids[is_shared], "signature": signatures})


def _select_prefix_signatures(
    batches: Iterable[pa.RecordBatch], scheme: _SignatureScheme
) -> Iterator[pa.RecordBatch]:
    """Rank each set's signatures by frequency (unshared first, blank last) and keep the shared ones in its prefix."""
    for batch in _split_batches(batches):
        sets, signatures = scheme.sign(batch["text"])
        ranks = batch["ranks"].flatten().to_numpy()
        rank_idx = (
            pc.index_in(signatures.value, pa.array(ranks & (1 << _SIGNATURE_BITS) - 1))
            .fill_null(-1)
            .to_numpy()
        )
        frequency_rank = np.where(
            signatures.is_blank,
            _BLANK_RANK,
            np.append(ranks >> _SIGNATURE_BITS, 0)[rank_idx],
        )
        is_selected = prefix_filter_mask(
            signatures, frequency_rank << _SIGNATURE_BITS | signatures.value
        ) & (frequency_rank > 0)

        n_selected, n_unshared, n_non_blank = (
            np.bincount(signatures.owner, mask, batch.num_rows)
            for mask in (is_selected, frequency_rank == 0, ~signatures.is_blank)
        )
        prefixes = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(n_selected)).astype(np.int32),
            signatures.value[is_selected],
        )
        shingles = pc.if_else(
            n_selected > 0,
            pack_arrays(sets.hashes, np.cumsum(sets.sizes) - sets.sizes),
            None,
        )
        columns = {
            "n_shingles": sets.sizes,
            "oddness": n_unshared / np.maximum(n_non_blank, 1),
            "offers": prefixes,
        }
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "set_id": batch["set_id"],
                **columns,
                "shingles": shingles,
            }
        )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], threshold: Fraction, every_link: bool
) -> Iterator[pa.RecordBatch]:
    for tile in iter_groups(batches, "tile"):
        sets = ShingleSets(*unpack_arrays(tile["shingles"], np.uint64))
        set_ids = tile["set_id"].to_numpy()
        intersections = _count_intersections(sets)
        unions = sets.sizes[:, None] + sets.sizes - intersections
        is_similar = (
            intersections * threshold.denominator >= unions * threshold.numerator
        )
        parents, roots = _build_spanning_forest(is_similar)
        src = np.flatnonzero(parents >= 0)
        src, dst = (
            np.nonzero(np.tril(is_similar, -1)) if every_link else (src, parents[src])
        )
        if len(src):
            id_columns = {
                "src": set_ids[src],
                "dst": set_ids[dst],
                "root": set_ids[roots[src]],
            }
            yield pa.record_batch(
                id_columns | {"similarity": intersections[src, dst] / unions[src, dst]}
            )


def _count_intersections(sets: ShingleSets) -> np.ndarray:
    """Return intersection sizes between distinct sets, counting rare shingles directly and the rest by matrix product."""
    n_sets = len(sets.sizes)
    order = np.argsort(sets.hashes)
    hashes = sets.hashes[order]
    all_set_idx = np.repeat(np.arange(n_sets), sets.sizes)[order]
    frequencies = np.diff(find_run_starts(hashes), append=len(hashes))
    is_rare = np.repeat(frequencies <= _RARE_SHINGLE_THRESHOLD, frequencies)

    intersections = np.zeros((n_sets, n_sets), np.int64)
    rare_hashes = hashes[is_rare]
    set_idx = all_set_idx[is_rare]
    for distance in range(1, min(_RARE_SHINGLE_THRESHOLD, n_sets)):
        matches = np.flatnonzero(rare_hashes[distance:] == rare_hashes[:-distance])
        np.add.at(
            intersections.reshape(-1),
            set_idx[matches] * n_sets + set_idx[matches + distance],
            1,
        )
    intersections += intersections.T

    set_idx = all_set_idx[~is_rare]
    frequencies = frequencies[frequencies > _RARE_SHINGLE_THRESHOLD]
    for start in range(0, len(frequencies), _SHINGLES_PER_MATMUL):
        counts = frequencies[start : start + _SHINGLES_PER_MATMUL]
        rows, set_idx = np.split(set_idx, [counts.sum()])
        incidence = np.zeros((n_sets, len(counts)), np.float32)
        incidence[rows, np.repeat(np.arange(len(counts)), counts)] = 1
        np.add(
            intersections, incidence @ incidence.T, out=intersections, casting="unsafe"
        )
    return intersections


def _build_spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run BFS from the lowest-index node of each component and return each node's parent (-1 if none) and root."""
    parents, roots = np.full((2, len(adjacency)), -1)
    for root in np.flatnonzero(adjacency.any(axis=1)).tolist():
        frontier = np.array([root] if roots[root] < 0 else [], np.int64)
        while len(frontier):
            roots[frontier], neighbors = root, adjacency[frontier]
            next_frontier = np.flatnonzero(neighbors.any(axis=0) & (roots < 0))
            parents[next_frontier], frontier = (
                frontier[neighbors[:, next_frontier].argmax(axis=0)],
                next_frontier,
            )
    return parents, roots
