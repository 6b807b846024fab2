"""Filter documents by quality using two fixed base rules and a decision list trained on labelled documents.

All document metrics are computed per row with built-in Spark functions, so no shuffle is needed.
Words are split on ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.functions.columns import let
from stepgate.llm.decision_lists import DecisionList, learn_decision_list
from stepgate.llm.documents import text, with_struct_fields
from stepgate.llm.expressions import positions

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SPACE = r"\x20\x09-\x0D"
_WINDOW_WORDS = 3


def _make_char_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda body, words: F.length(
        F.array_join(F.regexp_extract_all(body, F.lit(f"{pattern}+"), 0), "")
    )


def _non_blank_lines(body: Column) -> Column:
    return F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams. Trigrams are sorted so that duplicates are adjacent."""

    def count_covered_words(ngrams: Column) -> Column:
        def equals_next(i: Column) -> Column:
            matches = [
                ngrams[i][str(offset)] == ngrams[i + 1][str(offset)]
                for offset in range(_WINDOW_WORDS)
            ]
            return matches[0] & matches[1] & matches[2]

        duplicate_indices = F.filter(positions(0, F.size(ngrams) - 1), equals_next)
        starts = F.flatten(
            F.transform(
                duplicate_indices, lambda i: F.array(ngrams[i]["3"], ngrams[i + 1]["3"])
            )
        )
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(starts, lambda i: F.sequence(i, i + _WINDOW_WORDS - 1))
                )
            )
        )

    n_ngrams = F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    shifted = [F.slice(words, offset + 1, n_ngrams) for offset in range(_WINDOW_WORDS)]
    return let(
        F.sort_array(F.arrays_zip(*shifted, positions(0, n_ngrams))),
        count_covered_words,
    )


COUNTS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda body, words: F.size(words),
    "word_chars": lambda body, words: F.length(F.array_join(words, "")),
    "n_symbols": _make_char_counter("[#*$%&|<>]"),
    "n_dup_lines": lambda body, words: let(
        _non_blank_lines(body),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    ),
    "n_repeat_words": lambda body, words: _count_repeated_words(words),
    "n_lines": lambda body, words: F.size(_non_blank_lines(body)),
    "n_distinct_words": lambda body, words: F.size(F.array_distinct(words)),
    "n_capitals": _make_char_counter(r"\p{Lu}"),
    "n_digits": _make_char_counter("[0-9]"),
    "n_punctuation": _make_char_counter(r"\p{P}"),
}
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features available to rules, each defined as a (numerator, denominator) pair of counts.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labels: int = 10_000
) -> DecisionList:
    """Learn rejection rules from up to `max_labels` rows of `doc_id` and `quality` (0 = bad, 1 = good).

    Labels are sampled by a hash of the id. Training only uses documents that pass the base rules, since
    the rest are rejected regardless. Null ids and labels are ignored, an id with conflicting labels is
    treated as bad, and an id with multiple texts contributes one example. Returns an empty decision list
    if there are no bad examples.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled = (
        labels_by_doc.agg((F.min("quality") == 0).alias("bad"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    doc_counts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .withColumn("counts", _counts(COUNTS))
    )
    examples = doc_counts.groupBy("doc_id", "bad").agg(F.min("counts").alias("counts"))
    counts = F.col("counts")
    features = _compute_features(counts, FEATURES).values()
    train_df = examples.filter(~_fails_base_rules(counts)).select(
        F.xxhash64("doc_id"), "bad", *features
    )
    train_matrix = np.array(
        [row[1:] for row in sorted(train_df.collect())], dtype=np.float64
    ).reshape(-1, 1 + len(FEATURES))
    return learn_decision_list(
        dict(zip(FEATURES, train_matrix.T[1:])), train_matrix[:, 0] > 0
    )


def judge_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Evaluate the quality rules and add the `BASE_COUNTS`, `base_failed`, `rejected_by` and `kept` columns.

    A document fails the base rules if it has fewer than 50 words or more than half of its words are in
    duplicate trigrams. `rejected_by` is the first matching learned rule. `kept` is true if the document
    passes the base rules and no learned rule matches. Null or empty text has no words and fails. Each row
    is evaluated independently on its full, untruncated text, so duplicate rows get the same result.
    Empty input produces empty output.
    """
    return with_struct_fields(docs, _evaluate_rules(rules, BASE_COUNTS))


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass `judge_quality`, with their original columns. Only required counts are computed."""
    return docs.filter(_evaluate_rules(rules, ())["kept"])


def _counts(names: Iterable[str]) -> Column:
    def compute_counts(body: Column) -> Column:
        words = F.array_remove(F.split(body, f"[{_SPACE}]"), "")
        return let(
            words,
            lambda w: F.struct(
                *(COUNTS[name](body, w).cast("bigint").alias(name) for name in names)
            ),
        )

    return let(text(), compute_counts)


def _compute_features(counts: Column, names: Iterable[str]) -> dict[str, Column]:
    return {
        name: counts[FEATURES[name][0]]
        / F.greatest(counts[FEATURES[name][1]], F.lit(1))
        for name in names
    }


def _fails_base_rules(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _evaluate_rules(rules: DecisionList, output_counts: tuple[str, ...]) -> Column:
    def apply_rules(counts: Column) -> Column:
        rejected_by = rules.first_match(_compute_features(counts, rules.features))
        return F.struct(
            *(counts[name].alias(name) for name in output_counts),
            _fails_base_rules(counts).alias("base_failed"),
            rejected_by.alias("rejected_by"),
            (~_fails_base_rules(counts) & rejected_by.isNull()).alias("kept"),
        )

    feature_inputs = (name for feature in rules.features for name in FEATURES[feature])
    required_counts = {"n_words", "n_repeat_words", *output_counts, *feature_inputs}
    return let(_counts(sorted(required_counts)), apply_rules)
