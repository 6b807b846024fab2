"""Per-label frequency tables computed from a sample with Spark, and helpers for classifying texts with them.

Words are lowercased runs of Unicode letters and combining marks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.llm.batches import expand_counts, find_run_starts, slice_texts
from stepgate.llm.documents import text

MAX_LABELS = 1000
# Smoothing: a feature seen only under other labels is scored as if it had this count in the largest label.
UNSEEN_PSEUDOCOUNT = 0.1

_TEXT_BYTES_PER_CHUNK = 2 << 20


class FrequencyTable(NamedTuple):
    """A sparse feature-by-label matrix in CSR layout: `labels[borders[i]:borders[i + 1]]` have feature `i`.

    Each gain is the feature's log relative frequency in that label, minus that of an unseen feature.
    """

    features: pa.Array
    borders: np.ndarray
    labels: np.ndarray
    gains: np.ndarray
    n_labels: int

    def sum_by_row(
        self, feature_idx: np.ndarray, row_idx: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Sum gains per label and row, where feature `feature_idx[i]` occurs in row `row_idx[i]`."""
        occurrence_idx, offset = expand_counts(
            self.borders[feature_idx + 1] - self.borders[feature_idx]
        )
        entry_idx = self.borders[feature_idx][occurrence_idx] + offset
        flat_idx = (
            self.labels[entry_idx].astype(np.int64) * n_rows + row_idx[occurrence_idx]
        )
        sums = np.bincount(flat_idx, self.gains[entry_idx], self.n_labels * n_rows)
        return sums.astype(np.float64).reshape(self.n_labels, n_rows)


def count_texts_per_label(labelled_df: DataFrame) -> dict[str, int]:
    """Return the number of distinct texts per non-null `label`, in descending order of count."""
    grouped = labelled_df.filter(F.col("label").isNotNull()).groupBy("label")
    counts = grouped.agg(F.count_distinct(F.xxhash64(text()))).take(MAX_LABELS + 1)
    if len(counts) > MAX_LABELS:
        raise ValueError(f"A classifier can have at most {MAX_LABELS} labels")
    return dict(sorted(map(tuple, counts), key=lambda entry: (-entry[1], entry[0])))


def count_words_per_label(
    labelled_df: DataFrame, label_counts: dict[str, int], docs_per_label: int
) -> DataFrame:
    """Count words (as `feature`) per `label`, sampling about `docs_per_label` distinct texts from each label.

    Sampling is based on the text hash, so it does not depend on row order.
    """
    sample_rates = F.create_map(
        *(
            F.lit(item)
            for label, n_texts in label_counts.items()
            for item in (label, docs_per_label / n_texts)
        )
    )
    sampled_df = labelled_df.filter(
        hash_to_uniform(text()) < F.try_element_at(sample_rates, F.col("label"))
    )

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words, row_idx = split_words(texts)
        return pa.ListArray.from_arrays(
            np.searchsorted(row_idx, np.arange(len(texts) + 1)).astype(np.int32), words
        )

    distinct_df = sampled_df.select(
        "label", F.make_valid_utf8(text()).alias("text")
    ).distinct()
    return (
        distinct_df.select("label", F.explode(tokenize("text")).alias("feature"))
        .groupBy("label", "feature")
        .count()
    )


def build_frequency_tables(
    counts_df: DataFrame, labels: list[str], n_kinds: int
) -> list[FrequencyTable]:
    """Build one frequency table per kind from rows of `kind`, `label`, `feature` and `count`.

    Features are not pruned, so table size is bounded only by the text sample.
    """
    entries = counts_df.select("kind", "label", "feature", "count").toArrow()
    tables = []
    for kind in range(n_kinds):
        kind_entries = entries.filter(pc.equal(entries["kind"], kind)).sort_by(
            "feature"
        )
        encoded = kind_entries["feature"].combine_chunks().dictionary_encode()
        offsets = np.append(
            find_run_starts(encoded.indices.to_numpy()), kind_entries.num_rows
        ).astype(np.int32)
        label_idx = pc.index_in(kind_entries["label"], pa.array(labels)).to_numpy()
        counts = kind_entries["count"].to_numpy()
        totals = np.bincount(label_idx, counts, len(labels))
        gains = np.log(
            counts / totals[label_idx] * totals.max() / UNSEEN_PSEUDOCOUNT
        ).astype(np.float32)
        tables.append(
            FrequencyTable(
                encoded.dictionary,
                offsets,
                label_idx.astype(np.int16),
                gains,
                len(labels),
            )
        )
    return tables


def hash_to_uniform(*keys: Column) -> Column:
    """Hash `keys` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def apply_classifier(
    classify: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `classify` to the full `text` of every row, in batches of a few megabytes."""

    @F.arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        chunks = list(slice_texts(texts, _TEXT_BYTES_PER_CHUNK)) or [slice(0, 0)]
        return pa.concat_arrays([classify(texts[chunk]) for chunk in chunks])

    return apply(F.make_valid_utf8(text()))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in `texts` in order, and the index of each word's source text."""
    token_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )
    words = token_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy(),
    )


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each value's index in `vocabulary`, or -1. The hash table is built on `values`, the smaller side."""
    encoded = values.dictionary_encode()
    indices = np.full(len(encoded.dictionary) + 1, -1)
    indices[pc.index_in(vocabulary, encoded.dictionary).fill_null(-1).to_numpy()] = (
        np.arange(len(vocabulary))
    )
    return indices[encoded.indices.to_numpy()]


def compute_posteriors(
    log_likelihoods: np.ndarray,
    n_words: np.ndarray,
    log_priors: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return posterior probabilities with one row per label and one column per text.

    Words in a text are far from independent, so log-likelihoods are divided by the square root of the word count.
    """
    scores = log_likelihoods / np.sqrt(np.maximum(n_words, 1)) + log_priors
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
