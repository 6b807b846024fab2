"""Corpus resampling to target domain weights, with probabilistic domain membership.

A classifier assigns document `i` a posterior `p[i]` over the domains. Sampling it at rate `r[i]` adds
`r[i] * tokens[i] * p[i]` to the domains' expected token totals. Projected gradient descent finds
rates between zero and an upper bound that minimize the squared error between totals and targets.
Each domain's squared error is divided by the larger of its target and its size, so a nearly empty
domain misses its target without distorting the others.

Each step is one aggregation over all documents and updates every rate by `-dot(p[i], step)`, where
`step` has one value per domain. The list of step vectors is the only state: no rates are stored
between steps, and losing an executor only requires rerunning its tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial, reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.llm import word_models
from stepgate.llm.documents import (
    KEY,
    attach,
    doc_key,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from stepgate.llm.expressions import positions
from stepgate.llm.word_models import (
    FrequencyTable,
    lookup_indices,
    compute_posteriors,
    split_words,
    hash_to_uniform,
)

log = logging.getLogger(__name__)

# The fit counts as converged once a step changes no total by more than this fraction of the tolerance.
_STALL_THRESHOLD = 0.05


class DomainModel(NamedTuple):
    """A word-level naive Bayes classifier. `domains` is sorted most common first."""

    domains: list[str]
    log_priors: np.ndarray
    words: FrequencyTable | None


class Mixture(NamedTuple):
    """The fitted per-row sampling `rates`, with the target and expected token totals per domain."""

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    n_steps: int
    converged: bool

    @property
    def shortfalls(self) -> dict[str, float]:
        """Each domain's token deficit relative to its target; negative for a surplus."""
        return {
            domain: target - self.expected[domain]
            for domain, target in self.targets.items()
        }


def train_domain_model(labelled: DataFrame, docs_per_domain: int = 2500) -> DomainModel:
    """Train on the `text` and `domain` columns, sampling about `docs_per_domain` distinct texts per domain.

    The model keeps every word in the sample. Duplicate texts count once, and rows with a null domain are ignored.
    """
    examples = labelled.select("text", F.col("domain").cast("string").alias("label"))
    label_counts = word_models.count_texts_per_label(examples)
    if not label_counts:
        return DomainModel([], np.zeros(0), None)
    word_counts = word_models.count_words_per_label(
        examples, label_counts, docs_per_domain
    ).withColumn("kind", F.lit(0))
    [word_table] = word_models.build_frequency_tables(
        word_counts, list(label_counts), 1
    )
    return DomainModel(
        list(label_counts), np.log(list(label_counts.values())), word_table
    )


def with_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add `n_tokens`, the word count, and `posterior`, the probability of each of the model's domains."""
    classify = partial(_classify, model=model)
    return with_struct_fields(
        docs,
        word_models.apply_classifier(
            classify, "n_tokens long, posterior array<double>"
        ),
    )


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 1.0,
    tolerance: float = 0.001,
    max_steps: int = 200,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling `rate` between 0 and `max_rate` for each row, and stochastically round it to `copies`.

    The token budget, `budget` times the corpus's token count, is split into domain targets by `weights`.
    A domain without a weight has a target of zero, and a weight is ignored only if the model lacks its domain.
    The fit has `converged` when every total is within `tolerance` times the token budget of its target, or
    the totals stop changing. Infeasible targets yield the closest achievable totals and are reported in
    `shortfalls`. A warning is logged if targets are missed, whether from infeasibility or reaching `max_steps`.

    `rates` has `doc_key`, `doc_id`, `n_tokens`, `posterior`, `rate` and `copies`. A null or empty text
    has no tokens and its posterior equals the prior. Long texts are not truncated. Duplicate rows are each
    counted and share one random draw. If there are no tokens or no applicable weights, every rate is
    `min(budget, max_rate)`.
    """
    if max_rate <= 0 or budget <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "max_rate and budget must be positive, and weights cannot be negative"
        )
    classified = with_domain_posteriors(
        docs.select(doc_key().alias(KEY), "text"), model
    )
    materialized = materialize(
        classified.select(KEY, "n_tokens", "posterior"), n_tokens=F.sum("n_tokens")
    )
    df = materialized.rows
    initial_rate = min(budget, max_rate)
    steps = []
    converged = True
    available = _expected_totals(df, F.lit(1.0), len(model.domains))
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in model.domains], dtype=np.float64
    )

    targets = expected = initial_rate * available
    if domain_weights.any() and materialized.figures["n_tokens"]:
        targets = (
            domain_weights
            / domain_weights.sum()
            * budget
            * materialized.figures["n_tokens"]
        )
        # Scale the errors so that a step size of 1 never overshoots, regardless of corpus size.
        scale = np.maximum(np.maximum(targets, available), 1.0)
        abs_tol = tolerance * targets.sum()
        converged = bool(np.abs(expected - targets).max() <= abs_tol)
        while not converged and len(steps) < max_steps:
            steps.append((expected - targets) / scale)
            previous, expected = expected, _expected_totals(
                df, _compute_rate(initial_rate, steps, max_rate), len(targets)
            )
            max_error = np.abs(expected - targets).max()
            max_change = np.abs(expected - previous).max()
            converged = bool(
                max_error <= abs_tol or max_change <= _STALL_THRESHOLD * abs_tol
            )
        if missed := {
            domain: round(gap)
            for domain, gap in zip(model.domains, targets - expected)
            if abs(gap) > abs_tol
        }:
            log.warning(
                "After %d of at most %d steps, domains lack these tokens: %s",
                len(steps),
                max_steps,
                missed,
            )

    rates = df.select(
        KEY, F.col(KEY)["doc_id"].alias("doc_id"), "n_tokens", "posterior"
    )
    rates = rates.withColumn("rate", _compute_rate(initial_rate, steps, max_rate))
    rates = rates.withColumn(
        "copies",
        F.floor(F.col("rate") + hash_to_uniform(F.col(KEY), F.lit(seed))).cast("int"),
    )
    return Mixture(
        rates,
        *(dict(zip(model.domains, x.tolist())) for x in (targets, expected)),
        len(steps),
        converged,
    )


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of `docs` according to its `copies` count in `mixture`, preserving all columns."""
    copies_col = unique_column_name(docs, "copies")
    with_copies = attach(
        docs, mixture.rates.select(KEY, F.col("copies").alias(copies_col)).distinct()
    )
    return with_copies.withColumn(
        copies_col, F.explode(positions(0, F.col(copies_col)))
    ).drop(copies_col)


def _classify(texts: pa.Array, model: DomainModel) -> pa.Array:
    words, row_indices = split_words(texts)
    posteriors = np.zeros((0, len(texts)))
    if model.domains:
        feature_indices = lookup_indices(words, model.words.features)
        feature_indices, known_rows = (
            feature_indices[feature_indices >= 0],
            row_indices[feature_indices >= 0],
        )
        totals = model.words.sum_by_row(feature_indices, known_rows, len(texts))
        posteriors = compute_posteriors(
            totals,
            np.bincount(known_rows, minlength=len(texts)),
            model.log_priors[:, None],
        )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(model.domains)
    fields = [
        np.bincount(row_indices, minlength=len(texts)),
        pa.ListArray.from_arrays(offsets, posteriors.T.ravel()),
    ]
    return pa.StructArray.from_arrays(fields, ["n_tokens", "posterior"])


def _compute_rate(
    initial_rate: float, steps: list[np.ndarray], max_rate: float
) -> Column:
    """Compute a row's rate by replaying the gradient steps, clipping to `[0, max_rate]` after each."""
    if not steps:
        return F.lit(float(initial_rate))

    def apply_step(rate: Column, step: Column) -> Column:
        gradient = reduce(
            add,
            (
                F.col("posterior")[domain] * step[domain]
                for domain in range(len(steps[0]))
            ),
        )
        return F.greatest(F.lit(0.0), F.least(F.lit(float(max_rate)), rate - gradient))

    steps_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in step.tolist())})"
        for step in steps
    )
    return F.aggregate(
        F.expr(f"array({steps_sql})"), F.lit(float(initial_rate)), apply_step
    )


def _expected_totals(df: DataFrame, rate: Column, n_domains: int) -> np.ndarray:
    weighted = df.select((rate * F.col("n_tokens")).alias("tokens"), "posterior")
    totals = (
        F.coalesce(F.sum(F.col("tokens") * F.col("posterior")[k]), F.lit(0.0))
        for k in range(n_domains)
    )
    return np.array(weighted.agg(F.array(*totals)).first()[0], dtype=np.float64)
