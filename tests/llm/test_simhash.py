import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stepgate.llm import jobs
from stepgate.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from stepgate.session import session_settings
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    count_shuffles,
    read_table_rows,
    make_skewed_df,
)
from tests.support import to_multiset, data_dir, final_plan, frame


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(shingles))) for bits in bit_columns
        ),
        2,
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {simhash for _, simhash in doc_fingerprints}
    components = reference_components(
        fingerprints, pairs_within_distance(fingerprints, 4)
    )
    for doc_id, simhash in doc_fingerprints:
        yield doc_id, simhash, min(
            (
                i
                for i, v in doc_fingerprints
                if v in components[simhash] and i is not None
            ),
            default=None,
        )


def make_near_duplicates():
    rng = random.Random(3)
    words = random_text(3, 400).split()
    variants = [
        " ".join("X" if rng.random() < 0.006 else word for word in words)
        for _ in range(60)
    ]
    return list(enumerate(variants)) + [
        (70, "One two"),
        (71, "one\tTWO "),
        (72, "É one"),
        (73, "é one"),
    ]


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_connected_components_match_all_pairs_comparison(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(12):
        simhash = rng.getrandbits(64)
        for _ in range(40):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                simhash ^= 1 << bit
            fingerprints.add(simhash - 2**63)
    edges = find_near_duplicate_edges(
        frame(spark, "fingerprint BIGINT", [(v,) for v in fingerprints]),
        len(fingerprints),
        distance,
    ).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


def test_groups_match_brute_force(spark):
    rows = make_near_duplicates() + edge_case_rows()
    actual = group_near_duplicates(documents(spark, rows)).collect()
    assert to_multiset(
        (doc_id, simhash % 2**64, component) for doc_id, simhash, component in actual
    ) == to_multiset(brute_force(rows))


def test_keeps_one_row_per_group(spark):
    rows = make_near_duplicates() + edge_case_rows()
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    # After partial deduplication, the text is shuffled in an aggregation buffer named `first`.
    assert count_shuffles(deduplicated_df, "(?:text|first)") == 1 + count_shuffles(
        docs, "text"
    )
    representatives = {
        (doc_id, simhash)
        for doc_id, simhash, component in brute_force(rows)
        if doc_id == component
    }
    expected = {
        (doc_id, simhash)
        for doc_id, simhash in representatives
        if (doc_id, simhash) != (None, 0)
    }
    assert to_multiset(
        (row.doc_id, reference_fingerprint(row.text))
        for row in deduplicated_df.collect()
    ) == to_multiset(expected)


def test_deduplicates_rows_before_shuffling_text(spark):
    deduplicated_df = drop_near_duplicates(make_skewed_df(spark, random_text(1, 50)))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert re.search(
            r"(?s)Exchange hashpartitioning\(doc_key.*partial_first\(text",
            final_plan(deduplicated_df),
        )
    assert deduplicated_df.count() == 2001


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    row = (
        spark.range(1)
        .select(fingerprint(F.lit("A  b c")), F.xxhash64(F.lit("a b c")))
        .first()
    )
    assert row[0] == row[1]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark):
    expected = [
        (i, f"{simhash:016x}", c)
        for i, simhash, c in brute_force(read_table_rows("documents", "doc_id", "text"))
    ]
    assert to_multiset(
        jobs.near_duplicate_report(spark, data_dir("sf0.01"))
    ) == to_multiset(expected)
