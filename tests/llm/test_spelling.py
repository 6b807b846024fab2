"""All words in these tests are synthetic, including the misspellings."""

import random

import pytest

from stepgate.llm.spelling import count_words, tokenize_documents, group_spellings
from tests.llm.corpus import documents, edge_case_rows
from tests.support import to_multiset, frame

VOCABULARY_SCHEMA = "word STRING, n BIGINT"


def brute_force(counts):
    """Group spellings by trying every single-character insertion, deletion and substitution."""
    alphabet, neighbors = {"", *"".join(counts)}, {}
    for word in counts:
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        neighbors[word] = {
            candidate
            for prefix, suffix in splits
            for c in alphabet
            if (candidate := prefix + c + suffix) in counts
        } - {word}
    best_candidates = {
        word: min(
            neighbors[word], key=lambda candidate: (-counts[candidate], candidate)
        )
        for word in counts
        if neighbors[word]
    }
    corrections = {
        word: candidate
        for word, candidate in best_candidates.items()
        if counts[candidate] >= 10 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )


@pytest.mark.parametrize("n_symbols", [1, 4])
def test_groups_match_brute_force_with_any_alphabet(spark, n_symbols):
    rng = random.Random(n_symbols)
    words = {
        "".join(rng.choices("aaabé😀\uffff", k=rng.randint(1, 8))) for _ in range(3000)
    }
    words |= {
        "a" * prefix_length + middle + "a" * (50 - prefix_length)
        for prefix_length in range(51)
        for middle in ("", "b", "c")
    }
    words |= {"a" * length for length in range(40, 70)}
    counts = {word: rng.choice([1, 9, 10, 10, 100, 1000]) for word in sorted(words)}
    counts |= {"z" * length: 10**length for length in range(1, 19)}
    actual = group_spellings(
        frame(spark, VOCABULARY_SCHEMA, counts.items()), n_symbols=n_symbols
    )
    assert to_multiset(actual) == to_multiset(brute_force(counts))


def test_handles_edge_cases_and_very_long_words(spark):
    long_word = "ab" * 100_000
    rows = [
        (long_word, 5),
        (long_word, 5),
        (long_word[1:], 1),
        (long_word + "cc", 1),
        (None, 3),
        ("", 3),
        ("zero", 0),
        ("none", None),
    ]
    actual = group_spellings(
        frame(spark, VOCABULARY_SCHEMA, rows).selectExpr(
            "*", "'mine' AS form", "0 AS block"
        )
    )
    lengths_df = actual.selectExpr("length(word)", "length(root)", "n", "n_near")
    assert to_multiset(lengths_df) == to_multiset(
        [(200_000, 200_000, 10, 1), (199_999, 200_000, 1, 1), (200_002, 200_002, 1, 0)]
    )
    assert group_spellings(frame(spark, VOCABULARY_SCHEMA, [])).collect() == []


def test_tokenizer_extracts_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉtudeSS, ÉTUDEss1short"),
        (2, "Seventy×two"),
        (2, "Seventy×two"),
        (3, "onlyonce"),
        *edge_case_rows()[:3],
    ]
    assert to_multiset(
        count_words(tokenize_documents(documents(spark, rows)))
    ) == to_multiset([("Étudess", 2), ("seventy×two", 2)])
