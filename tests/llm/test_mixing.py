from collections import Counter

import numpy as np
import pytest

from stepgate.llm import jobs
from stepgate.llm.mixing import fit_mixture, resample, train_domain_model
from tests.llm.corpus import documents, edge_case_rows, random_text, read_table_rows
from tests.support import to_multiset, data_dir, frame

LABELLED_SCHEMA = "text STRING, domain STRING"
DOMAIN_ALPHABETS = {"code": "ab", "news": "cd", "talk": "ef"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(i, 300, alphabet), domain)
        for domain, alphabet in DOMAIN_ALPHABETS.items()
        for i in range(3)
    ]
    return train_domain_model(
        frame(spark, LABELLED_SCHEMA, [*rows, (None, "code"), ("ab", None)])
    )


def make_corpus():
    rows = [
        (
            i,
            random_text(
                i, 10 + i % 30, "ab" if i % 10 < 6 else "cd" if i % 10 < 9 else "ef"
            ),
        )
        for i in range(600)
    ]
    return rows + [
        (1000 + i, f"{random_text(i, 3, 'ab')} {random_text(i, 3, 'ef')}")
        for i in range(200)
    ]


def weighted_token_totals(rows, weight_col):
    return sum(row[weight_col] * row.n_tokens * np.array(row.posterior) for row in rows)


def test_expected_token_totals_match_targets(spark, model):
    mixture = fit_mixture(
        documents(spark, make_corpus()),
        model,
        {"code": 2, "news": 1, "talk": 1},
        max_rate=4,
    )
    rows = mixture.rates.collect()
    total_tokens = sum(row.n_tokens for row in rows)
    assert any(0.1 < max(row.posterior) < 0.9 for row in rows)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert weighted_token_totals(rows, "rate") == pytest.approx(
        total_tokens * np.array([0.5, 0.25, 0.25]), abs=0.001 * total_tokens
    )
    assert weighted_token_totals(rows, "copies") == pytest.approx(
        weighted_token_totals(rows, "rate"), rel=0.12
    )


def test_rates_are_clipped_to_valid_range(spark, model):
    # The "talk" domain is about an eighth of the corpus, so this budget pushes its sampling rates to the maximum.
    mixture = fit_mixture(
        documents(spark, make_corpus()),
        model,
        {"code": 1, "talk": 1, "unheard of": 5},
        budget=0.28,
    )
    rows = mixture.rates.collect()
    assert mixture.n_steps > 1
    assert all(0 <= row.rate <= 1 for row in rows)
    assert all(row.rate < 0.01 for row in rows if row.posterior[1] > 0.99)
    assert weighted_token_totals(rows, "rate") == pytest.approx(
        list(mixture.expected.values())
    )
    assert mixture.expected == pytest.approx(
        mixture.targets, abs=0.01 * sum(mixture.targets.values())
    )


def reference_posterior(text):
    counts = [
        Counter(" ".join(random_text(i, 300, alphabet) for i in range(3)).split())
        for alphabet in DOMAIN_ALPHABETS.values()
    ]
    known_words = [
        word
        for word in text.split()
        if any(word in domain_counts for domain_counts in counts)
    ]
    scores = np.array(
        [
            sum(np.log(domain_counts[word] or 0.1) for word in known_words)
            for domain_counts in counts
        ]
    )
    odds = np.exp((scores - scores.max()) / np.sqrt(len(known_words) or 1)) * [4, 3, 3]
    return odds / odds.sum()


def test_rates_match_reference_classifier_and_solver_for_infeasible_target(
    spark, model
):
    rows = make_corpus()[::3]
    mixture = fit_mixture(
        documents(spark, rows), model, {"code": 1, "news": 1, "talk": 2}, max_rate=2
    )
    posteriors = np.array([reference_posterior(text) for _, text in rows])
    token_counts = np.array([len(text.split()) for _, text in rows])
    targets = token_counts.sum() * np.array([0.25, 0.25, 0.5])
    rate_history = [np.ones(len(rows))]
    for _ in range(2000):
        errors = (rate_history[-1] * token_counts @ posteriors - targets) / np.maximum(
            targets, token_counts @ posteriors
        )
        rate_history.append(np.clip(rate_history[-1] - posteriors @ errors, 0, 2))
    actual_rates = [row.rate for row in mixture.rates.orderBy("doc_id").collect()]
    assert actual_rates == pytest.approx(rate_history[mixture.n_steps], abs=1e-4)
    expected_shortfalls = targets - rate_history[-1] * token_counts @ posteriors
    assert list(mixture.shortfalls.values()) == pytest.approx(
        expected_shortfalls, abs=0.002 * token_counts.sum()
    )
    assert mixture.converged and expected_shortfalls[2] > 0.1 * token_counts.sum()
    assert not fit_mixture(
        documents(spark, rows), model, {"talk": 1}, max_rate=9, max_steps=1
    ).converged


def test_sample_size_is_stable_after_adding_one_document_from_missing_domain(
    spark, model
):
    rows = [(i, random_text(i, 40, "ab" if i % 3 else "cd")) for i in range(300)]
    baseline_count, augmented_count = (
        fit_mixture(documents(spark, corpus), model, {"code": 5, "news": 4, "talk": 1})
        .rates.filter("copies > 0")
        .count()
        for corpus in (rows, [*rows, (999, random_text(1, 40, "ef"))])
    )
    assert baseline_count > 200
    assert abs(augmented_count - baseline_count) <= 3


def test_resample_handles_edge_case_rows_and_preserves_columns(spark, model):
    docs = documents(spark, make_corpus()[:50] + edge_case_rows())
    mixture = fit_mixture(docs, model, dict.fromkeys(DOMAIN_ALPHABETS, 1), max_rate=3)
    resampled_df = resample(docs, mixture)
    assert resampled_df.columns == docs.columns
    expected = [
        (row.doc_id,) for row in mixture.rates.collect() for _ in range(row.copies)
    ]
    assert to_multiset(resampled_df.select("doc_id")) == to_multiset(expected)


def test_resample_is_noop_for_empty_model_or_input(spark, model):
    docs = documents(spark, edge_case_rows())
    empty_df = documents(spark, [])
    empty_model = train_domain_model(frame(spark, LABELLED_SCHEMA, []))
    assert to_multiset(
        resample(docs, fit_mixture(docs, empty_model, {"code": 1}))
    ) == to_multiset(docs)
    assert resample(empty_df, fit_mixture(empty_df, model, {"code": 1})).collect() == []


def test_job_matches_target_weights_on_true_language_labels(spark):
    labels = dict(read_table_rows("documents", "doc_id", "lang"))
    rows = jobs.mixing_rates(spark, data_dir("sf0.01")).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    actual_weights = dict.fromkeys(labels.values(), 0.0)
    for row in rows:
        actual_weights[labels[row.doc_id]] += row.rate * row.n_tokens / total_tokens
    assert len(rows) == len(labels)
    assert actual_weights == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=0.01)
    assert all(row.converged for row in rows)
    assert np.mean([row[f"p_{row.domain}"] < 0.99 for row in rows]) > 0.03
