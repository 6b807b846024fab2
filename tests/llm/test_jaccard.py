import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stepgate.llm import jobs
from stepgate.llm.jaccard import jaccard_join
from stepgate.llm.shingles import ShingleSets, prefix_filter_mask, compute_signatures
from tests.llm.corpus import documents, edge_case_rows, random_text, read_table_rows
from tests.support import to_multiset, data_dir


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def similar_pairs(rows, width=5, threshold=Fraction(4, 5)):
    """Yield the row indices and Jaccard similarity of each pair at or above the threshold."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for position, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(position)
    for (a, b), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if overlap >= threshold * (
            union_size := len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            yield a, b, overlap / union_size


def brute_force(rows, width=5, threshold=Fraction(4, 5)):
    components = [{position} for position in range(len(rows))]
    for a, b, _ in similar_pairs(rows, width, threshold):
        merged = components[a] | components[b]
        for position in merged:
            components[position] = merged
    for (doc_id, text), component in zip(rows, components):
        yield doc_id, len(shingles(text, width)), min(
            {rows[position][0] for position in component} - {None}, default=None
        )


def make_near_duplicates():
    """Return edited copies above and below the threshold, a chain of overlapping texts, and boilerplate-heavy texts."""
    rng, texts = random.Random(1), []
    for seed, n_words in enumerate([5, 9, 20, 36, 70, 130, 135, 260]):
        for _ in range(12):
            words = random_text(seed, n_words).split()[rng.randint(0, n_words // 5) :]
            for _ in range(rng.randint(0, 1 + n_words // 50)):
                words[rng.randrange(len(words))] = rng.choice("xyz")
            texts.append(" ".join(words))
    texts += [
        " ".join(random_text(50, 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [
        f"{random_text(60, 80)} {random_text(100 + i, 4 + i % 25)}" for i in range(90)
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize(
    ("width", "threshold", "lane_shingles"),
    [
        (5, Fraction(4, 5), 1 << 20),
        (5, Fraction(4, 5), 5000),
        (2, Fraction(1, 3), 9000),
    ],
)
def test_groups_match_brute_force_across_tile_sizes(
    spark, width, threshold, lane_shingles
):
    rows = [
        *make_near_duplicates(),
        *edge_case_rows(),
        (800, "One\ttwo"),
        (801, " one TWO\n"),
        (802, "É"),
        (803, "é"),
        (804, ""),
    ]
    actual = jaccard_join(
        documents(spark, rows), width, threshold, lane_shingles=lane_shingles
    ).groups
    assert to_multiset(actual.drop("class_id")) == to_multiset(
        brute_force(rows, width, threshold)
    )


def test_every_link_option_returns_all_similar_pairs(spark):
    rows = [
        (doc_id, text)
        for text, doc_id in {
            text: doc_id for doc_id, text in reversed(make_near_duplicates())
        }.items()
    ]
    expected = [
        (*sorted([rows[a][0], rows[b][0]]), similarity)
        for a, b, similarity in similar_pairs(rows)
    ]
    actual = jaccard_join(
        documents(spark, make_near_duplicates()), every_link=True, lane_shingles=20_000
    )
    assert to_multiset(actual.links) == to_multiset(expected)


def test_link_count_is_linear_for_large_near_duplicate_group(spark):
    words = random_text(1, 200).split()
    rows = [
        (i, " ".join([*words[: i % 200], str(i), *words[i % 200 + 1 :]]))
        for i in range(3000)
    ]
    actual = jaccard_join(documents(spark, rows), lane_shingles=100_000)
    assert to_multiset(actual.groups.select("component_id")) == to_multiset(
        [(0,)] * 3000
    )
    assert actual.links.count() < 2 * 3000


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([Fraction(n, 5) for n in (1, 4, 5)]),
    st.randoms(),
)
def test_sets_at_threshold_share_prefix_signature_under_any_ranking(
    n_shared, split, threshold, seed_rng
):
    rng = np.random.default_rng(seed_rng.getrandbits(32))
    union = rng.integers(0, 2**64, int(n_shared / threshold), np.uint64)
    n_first_only = round(split * (len(union) - n_shared))
    pair = np.sort(union[: n_first_only + n_shared]), np.sort(union[n_first_only:])
    signatures = compute_signatures(
        ShingleSets(np.concatenate(pair), np.array([len(hashes) for hashes in pair])),
        threshold,
    )
    is_shared = np.isin(
        signatures.value,
        np.intersect1d(
            *(signatures.value[signatures.owner == owner] for owner in (0, 1))
        ),
    )
    for ranks in (
        signatures.value,
        signatures.value // 2 + is_shared * np.uint64(2**63),
    ):
        in_prefix = prefix_filter_mask(signatures, ranks)
        assert set(signatures.value[in_prefix & (signatures.owner == 0)]) & set(
            signatures.value[in_prefix & (signatures.owner == 1)]
        )


def test_empty_input_returns_no_rows(spark):
    assert [df.collect() for df in jaccard_join(documents(spark, []))] == [[], []]


def test_report_matches_brute_force(spark):
    expected = brute_force(read_table_rows("documents", "doc_id", "text"))
    assert to_multiset(
        jobs.similarity_report(spark, data_dir("sf0.01"))
    ) == to_multiset(expected)
