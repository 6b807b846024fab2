import random
import re
from collections import Counter

import numpy as np

from stepgate.llm import jobs
from stepgate.llm.decision_lists import Condition, DecisionList, learn_decision_list
from stepgate.llm.quality import (
    BASE_COUNTS,
    drop_low_quality,
    judge_quality,
    learn_quality_rules,
)
from stepgate.sources.files import read_table
from tests.llm.corpus import documents, edge_case_rows, random_text, read_table_rows
from tests.support import to_multiset, data_dir, final_plan, frame

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def reference_counts(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return *counts, len(words) < 50 or 100 * n_repeated_words > 50 * len(words)


def test_counts_match_python_reference(spark):
    rng = random.Random(9)
    fragments = ["a ", "b ", "A ", "ab ", "#", "<", "\n", "\n", "\r", "\x0b", " ", "😀"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 200)))) for i in range(200)
    ] + edge_case_rows()
    rows += [
        (300, random_text(1, 49)),
        (301, random_text(1, 50)),
        (302, "x " * 50 + random_text(2, 50)),
        (303, "x " * 51 + random_text(2, 50)),
    ]
    actual = judge_quality(documents(spark, rows), DecisionList()).select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept"
    )
    assert to_multiset(actual) == to_multiset(
        (i, *reference_counts(text), not reference_counts(text)[-1]) for i, text in rows
    )


def test_sequential_covering_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    model = learn_decision_list(features, true_labels ^ (rng.random(6000) < 0.02))
    predicted = np.any(
        [np.all([c.holds(features) for c in rule], axis=0) for rule in model.rules],
        axis=0,
    )
    assert (predicted == true_labels).mean() > 0.99
    assert len(model.rules) <= 6


def test_random_labels_yield_no_rules():
    rng = np.random.default_rng(1)
    assert (
        learn_decision_list(
            {name: rng.random(3000) for name in "ab"}, rng.random(3000) < 0.1
        ).rules
        == ()
    )


def test_rules_apply_in_order_without_shuffle(spark):
    rules = DecisionList(
        (
            (Condition("digit_share", True, 0.5),),
            (Condition("mean_word_length", False, 9.0),),
        )
    )
    rows = [
        (1, random_text(1, 60, "0123456789")),
        (2, random_text(2, 60)),
        (3, random_text(3, 120).replace(" ", "abcdefgh", 60)),
    ]
    docs = frame(spark, "doc_id BIGINT, text STRING", rows)
    assert to_multiset(
        judge_quality(docs, rules).select("doc_id", "rejected_by", "kept")
    ) == to_multiset(
        [
            (1, "digit_share > 0.5", False),
            (2, "mean_word_length <= 9", False),
            (3, None, True),
        ]
    )
    assert [row.doc_id for row in drop_low_quality(docs, rules).collect()] == [3]
    assert not re.search(
        "Exchange|Python|Arrow", final_plan(drop_low_quality(docs, rules))
    )


def test_handles_edge_case_and_missing_labels(spark):
    labels = frame(
        spark,
        LABEL_SCHEMA,
        [(903, 1), (903, 1), (904, None), (None, 0), (900, 0), (5, 0)],
    )
    assert learn_quality_rules(documents(spark, edge_case_rows()), labels).rules == ()
    rules = learn_quality_rules(documents(spark, []), frame(spark, LABEL_SCHEMA, []))
    assert drop_low_quality(documents(spark, []), rules).collect() == []


def test_learned_rules_generalize_to_holdout_set(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    predictions_df = judge_quality(
        docs, learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    )
    holdout_df = (
        predictions_df.filter("NOT base_failed")
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .select("kept", "quality")
    )
    confusion_matrix = to_multiset(holdout_df)
    assert confusion_matrix[False, 0] > 5
    assert (
        confusion_matrix[True, 0] + confusion_matrix[False, 1]
        <= 0.01 * confusion_matrix.total()
    )


def test_report_matches_python_reference(spark):
    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text in read_table_rows("documents", "doc_id", "text")
    ]
    assert to_multiset(
        jobs.quality_report(spark, data_dir("sf0.01")).drop("kept", "rejected_by")
    ) == to_multiset(expected)
