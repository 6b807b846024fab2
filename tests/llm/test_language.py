import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest

from stepgate.llm import jobs
from stepgate.llm.language import identify_language, train_language_model
from tests.llm.corpus import documents, edge_case_rows, random_text, read_table_rows
from tests.support import to_multiset, data_dir, frame

LABELLED_SCHEMA = "text STRING, lang STRING"


def training_rows():
    rows = [(random_text(i, 80, "abcdefg") + " zzz", "first") for i in range(6)]
    return rows + [(random_text(i, 80, "efghzzé"), "second") for i in range(4)]


@pytest.fixture(scope="module")
def model(spark):
    rows = training_rows()
    return train_language_model(
        frame(spark, LABELLED_SCHEMA, [*rows, rows[0], (None, "first"), ("qqq", None)])
    )


@cache
def plain_table(n):
    """Return per-language log probabilities for each character n-gram, or for each word if n is 0."""
    counts = {"first": Counter(), "second": Counter()}
    for text, lang in training_rows():
        for word in text.split():
            features = (
                [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)]
                if n
                else [word]
            )
            counts[lang].update(feature for feature in features if feature != " ")
    totals = [lang_counts.total() for lang_counts in counts.values()]
    return {
        feature: np.log(
            [
                lang_counts[feature] / total or 0.1 / max(totals)
                for lang_counts, total in zip(counts.values(), totals)
            ]
        )
        for feature in counts["first"] | counts["second"]
    }


def reference_scores(text, model):
    tables = [plain_table(n) for n in range(5)]
    words = re.findall(r"[^\W\d_]+", text.lower())
    log_scores = np.zeros(len(model.languages))
    for word in words:
        backoff_levels = [[tables[0].get(word)]]
        backoff_levels += [
            [tables[n].get(f" {word} "[i : i + n]) for i in range(len(word) + 3 - n)]
            for n in (4, 3, 2, 1)
        ]
        log_probs = next(
            (
                log_probs
                for level in backoff_levels
                if (log_probs := [value for value in level if value is not None])
            ),
            [0],
        )
        log_scores += np.mean(log_probs, axis=0)
    odds = np.exp((log_scores - log_scores.max()) / math.sqrt(len(words)))
    return odds / odds.sum()


def test_scores_match_reference_backoff_model(spark, model):
    rows = [
        (i, random_text(50 + i, 1 + i % 3, "abefghzéq").title() + ", 7")
        for i in range(80)
    ]
    for row in identify_language(documents(spark, rows), model).collect():
        expected = reference_scores(row.text, model)
        assert row.score == pytest.approx(expected.max(), abs=1e-4)
        assert expected[model.languages.index(row.lang_pred)] == pytest.approx(
            expected.max(), abs=1e-4
        )


def test_known_word_takes_precedence_over_character_ngrams(spark, model):
    predictions = identify_language(
        documents(spark, [(1, "zzz"), (2, "zzzzzzzzzz")]), model
    )
    assert to_multiset(predictions.select("doc_id", "lang_pred")) == to_multiset(
        [(1, "first"), (2, "second")]
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*edge_case_rows(), (1, "123 !? 😀"), (2, "漢字"), (3, "h" * 300_000)]
    predictions = identify_language(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    assert to_multiset(
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ) == to_multiset((doc_id, 0.0) for doc_id in (900, 901, 902, None, 1))
    assert [(row.lang_pred, row.score) for row in predictions if row.doc_id == 2] == [
        ("first", 0.5)
    ]
    assert identify_language(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(None, "only")], "only")]
)
def test_handles_empty_or_null_training_data(spark, rows, expected):
    model = train_language_model(frame(spark, LABELLED_SCHEMA, rows))
    assert (
        identify_language(documents(spark, [(1, "words")]), model).first().lang_pred
        == expected
    )


def test_duplicate_training_texts_do_not_change_model(spark):
    training_df = frame(spark, LABELLED_SCHEMA, training_rows())
    duplicates_df = spark.range(2_000_000).selectExpr(
        "'abc' AS text", "'second' AS lang"
    )
    expected, actual = (
        train_language_model(training_df.union(extra_df), 5).words
        for extra_df in (duplicates_df.limit(1), duplicates_df)
    )
    assert (actual.features, actual.gains.sum()) == (
        expected.features,
        pytest.approx(expected.gains.sum()),
    )


def test_rare_words_are_retained_with_100_languages(spark):
    rare_words = {f"lang {i}": f"rare{chr(0x4E00 + i)}" for i in range(100)}
    rows = [
        (f"{random_text(i, 300)} {word}", lang)
        for i, (lang, word) in enumerate(rare_words.items())
    ]
    model = train_language_model(
        frame(spark, LABELLED_SCHEMA, [*rows, ("the " * 200_000, "lang 0")])
    )
    predictions = identify_language(
        documents(spark, list(enumerate(rare_words.values()))), model
    )
    assert to_multiset(predictions.select("lang_pred", "text")) == to_multiset(
        rare_words.items()
    )
    assert set(rare_words.values()) <= set(model.words.features.to_pylist())


def test_held_out_accuracy(spark):
    labels = dict(read_table_rows("documents", "doc_id", "lang"))
    predictions = jobs.document_languages(spark, data_dir("sf0.01")).collect()
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
