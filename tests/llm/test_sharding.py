import zlib
from bisect import bisect_left
from collections import Counter, deque
from ctypes import c_int64
from functools import reduce

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stepgate.llm import jobs, sharding
from stepgate.llm.sharding import _build_hash_ring, assign_shards, write_shards
from tests.llm.corpus import documents, edge_case_rows, read_table_rows
from tests.support import to_multiset, data_dir


def make_corpus(spark, n_rows):
    return spark.range(n_rows).select(
        F.col("id").alias("doc_id"), F.lit("all the same").alias("text")
    )


def shards(assigned_df):
    return dict(assigned_df.select("doc_id", "shard").collect())


def assert_balanced_and_contiguous(rows, n_shards):
    shard_sizes = Counter(dict.fromkeys(range(n_shards), 0))
    shard_sizes.update(row.shard for row in rows)
    assert len(shard_sizes) == n_shards
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        (s, i) for s, n in shard_sizes.items() for i in range(n)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        edge_case_rows()[:3],
        edge_case_rows() + [(7, f"hot {i % 50}") for i in range(300)],
    ],
)
def test_shards_stay_balanced_with_edge_cases_and_hot_key(spark, rows):
    actual = assign_shards(documents(spark, rows), 8, rows_per_sort=20).collect()
    assert to_multiset(
        (row.doc_id, row.text, row["rank"]) for row in actual
    ) == to_multiset((*row, "mine") for row in rows)
    assert_balanced_and_contiguous(actual, 8)


def test_assignment_skips_only_full_shards(spark):
    ring = _build_hash_ring(5, 3)
    vnode_hashes = [vnode_hash for vnode_hash, _ in ring]
    rows = (
        assign_shards(make_corpus(spark, 2000), 5, 0.125, 3)
        .withColumn("position", F.xxhash64("doc_id"))
        .collect()
    )
    shard_sizes = Counter(row.shard for row in rows)
    n_skips = 0
    for row in rows:
        ring_index = bisect_left(vnode_hashes, row.position)
        while (candidate_shard := ring[ring_index % len(ring)][1]) != row.shard:
            assert shard_sizes[candidate_shard] == 450
            ring_index, n_skips = ring_index + 1, n_skips + 1
    assert n_skips
    assert max(shard_sizes.values()) <= 450


def test_adding_shard_reassigns_few_rows(spark):
    before, after = (
        shards(assign_shards(make_corpus(spark, 20_000), n)) for n in (8, 9)
    )
    assert sum(before[i] != after[i] for i in before) < 0.2 * len(before)


def test_assignment_is_independent_of_sort_buckets_and_partitioning(spark):
    docs = make_corpus(spark, 3000)
    assert to_multiset(assign_shards(docs, 4, 0, 4)) == to_multiset(
        assign_shards(docs.repartition(5), 4, 0, 4, rows_per_sort=30)
    )


def test_duplicate_rows_are_ranked_across_multiple_sort_buckets(spark, monkeypatch):
    rows = (
        [(None, None)] * 700
        + [(7, "same")] * 500
        + [(7, f"other {i}") for i in range(200)]
    )
    docs = documents(spark, rows + [(i, "text") for i in range(300)])
    expected = to_multiset(assign_shards(docs, 4, 0, 2))
    recorded_sizes, original_fill = [], sharding._fill
    monkeypatch.setattr(
        sharding,
        "_fill",
        lambda bucket_sizes, *args: recorded_sizes.extend(bucket_sizes.values())
        or original_fill(bucket_sizes, *args),
    )
    assert to_multiset(assign_shards(docs, 4, 0, 2, rows_per_sort=50)) == expected
    assert max(recorded_sizes) <= 100


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_corpus(spark, 100), 2),
        str(tmp_path / "shards"),
        rows_per_file=20,
    )
    block_df = spark.read.parquet(str(tmp_path / "shards/shard=1/block=1"))
    assert [row.slot for row in block_df.collect()] == [*range(20, 40)]


def test_manifest_lists_every_document(spark):
    rows = jobs.shard_manifest(spark, data_dir("sf0.01")).collect()
    expected = [
        (doc_id, len(text.encode()) + 1)
        for doc_id, text in read_table_rows("documents", "doc_id", "text")
    ]
    assert to_multiset((row.doc_id, row["size"]) for row in rows) == to_multiset(
        expected
    )
    assert_balanced_and_contiguous(rows, 8)


def test_manifest_matches_consistent_hashing_reference(spark):
    def spark_xxhash64(*longs):
        return c_int64(
            reduce(lambda seed, n: xxh64_intdigest(bytes(c_int64(n)), seed), longs, 42)
        ).value

    ring = sorted(
        (xxh64_intdigest(f"{shard}/{n}") - 2**63, shard)
        for shard in range(8)
        for n in range(256)
    )
    docs = read_table_rows("documents", "doc_id", "text")
    shard_sizes = [0] * 8
    expected = []
    start_indices = {
        doc_id: bisect_left(ring, (spark_xxhash64(doc_id),)) % len(ring)
        for doc_id, _ in docs
    }
    pending_rows = deque(
        sorted(
            (
                start_indices[i],
                spark_xxhash64(i, xxh64_intdigest(text, 42)),
                i,
                text.encode(),
            )
            for i, text in docs
        )
    )
    while pending_rows:
        ring_index, sort_key, doc_id, data = pending_rows.popleft()
        shard = ring[ring_index % len(ring)][1]
        if shard_sizes[shard] == len(docs) // 8 + (shard < len(docs) % 8):
            pending_rows.append((ring_index + 1, sort_key, doc_id, data))
        else:
            expected.append(
                (
                    doc_id,
                    len(data) + 1,
                    zlib.crc32(data),
                    "rows",
                    shard,
                    shard_sizes[shard],
                    None,
                )
            )
            shard_sizes[shard] += 1
    assert to_multiset(jobs.shard_manifest(spark, data_dir("sf0.01"))) == to_multiset(
        expected
    )
