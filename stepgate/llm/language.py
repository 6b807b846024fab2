"""Word-based language identification with backoff to character n-grams.

Implements Jauhiainen et al., "HeLI, a word-based backoff method for language identification"
(2016). A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word gets the mean score of its longest n-grams seen in any language.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepgate.llm import word_models
from stepgate.llm.batches import expand_counts
from stepgate.llm.documents import with_struct_fields
from stepgate.llm.word_models import (
    FrequencyTable,
    lookup_indices,
    compute_posteriors,
    split_words,
)

UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Word and n-gram frequencies. `languages` is sorted most common first, and `grams[n - 1]` is the n-gram table."""

    languages: list[str]
    words: FrequencyTable | None
    grams: list[FrequencyTable]


def train_language_model(
    labelled: DataFrame, docs_per_language: int = 2500, max_ngram: int = 4
) -> LanguageModel:
    """Train on the `text` and `lang` columns, sampling about `docs_per_language` distinct texts per language.

    The model keeps every word and n-gram in the sample, so only the sample size bounds the model sent to each task.
    Rows with a null `lang` are ignored, a null text has no words, and duplicate texts count once.
    """
    examples = labelled.select("text", F.col("lang").cast("string").alias("label"))
    label_counts = word_models.count_texts_per_label(examples)
    if not label_counts:
        return LanguageModel([], None, [])
    padded = F.concat(F.lit(" "), "feature", F.lit(" "))
    ngrams = [
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{n}}}))"))
        for n in range(1, max_ngram + 1)
    ]
    feature_counts = (
        word_models.count_words_per_label(examples, label_counts, docs_per_language)
        .select(
            "label",
            "count",
            F.posexplode(F.array(F.array("feature"), *ngrams)).alias(
                "kind", "features"
            ),
        )
        .select("kind", "label", "count", F.explode("features").alias("feature"))
        .filter(F.col("feature") != " ")
        .groupBy("kind", "label", "feature")
        .agg(F.sum("count").alias("count"))
    )
    word_table, *ngram_tables = word_models.build_frequency_tables(
        feature_counts, list(label_counts), max_ngram + 1
    )
    return LanguageModel(list(label_counts), word_table, ngram_tables)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most probable language of the whole text, and `score`, its probability from 0 to 1.

    Null texts and texts without letters get `und` and 0, as do all rows if the model has no languages.
    Ties, e.g. for an unseen script, go to the most common language. Each text is classified independently
    and without truncation, so duplicate rows get the same result. Empty input returns an empty DataFrame.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    ngram_tables = [
        _encode_ngrams_utf32(table, n) for n, table in enumerate(model.grams, 1)
    ]
    predict = partial(_predict, model=model._replace(grams=ngram_tables))
    return with_struct_fields(
        docs, word_models.apply_classifier(predict, "lang_pred string, score double")
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    words, row_indices = split_words(texts)
    feature_indices = lookup_indices(words, model.words.features)
    in_vocab = feature_indices >= 0
    totals = model.words.sum_by_row(
        feature_indices[in_vocab], row_indices[in_vocab], len(texts)
    )
    oov_words = words.filter(~in_vocab).dictionary_encode()
    for total, scores in zip(totals, _score_with_backoff(oov_words.dictionary, model)):
        total += np.bincount(
            row_indices[~in_vocab], scores[oov_words.indices.to_numpy()], len(texts)
        )

    posteriors = compute_posteriors(
        totals, np.bincount(row_indices, minlength=len(texts))
    )
    has_letter = pc.match_substring_regex(texts, r"\pL")
    language = pc.if_else(
        has_letter,
        pa.array(model.languages).take(posteriors.argmax(axis=0)),
        UNDETERMINED,
    )
    score = pc.if_else(has_letter, posteriors.max(axis=0), 0.0)
    return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])


def _score_with_backoff(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Score each word by its longest known n-grams. A word with no known n-grams scores zero in all languages."""
    lengths = pc.utf8_length(words).to_numpy() + 2
    starts = np.cumsum(lengths) - lengths
    code_points = _to_code_points(" " + "  ".join(words.to_pylist()) + " ")
    scores = np.zeros((len(model.languages), len(words)))
    unscored = np.arange(len(words))
    for n, table in reversed(list(enumerate(model.grams, 1))):
        word_indices, offsets = expand_counts(np.maximum(lengths[unscored] - n + 1, 0))
        ngrams = code_points[
            (starts[unscored][word_indices] + offsets)[:, None] + np.arange(n)
        ]
        feature_indices = lookup_indices(
            _to_fixed_width_binary(ngrams, n), table.features
        )
        word_indices = word_indices[feature_indices >= 0]
        feature_indices = feature_indices[feature_indices >= 0]
        n_matches = np.bincount(word_indices, minlength=len(unscored))
        scores[:, unscored] = table.sum_by_row(
            feature_indices, word_indices, len(unscored)
        ) / np.maximum(n_matches, 1)
        unscored = unscored[n_matches == 0]
    return scores


def _encode_ngrams_utf32(table: FrequencyTable, n: int) -> FrequencyTable:
    """Encode the n-grams as fixed-width UTF-32, the format used for vectorized n-gram extraction."""
    return table._replace(
        features=_to_fixed_width_binary(
            _to_code_points("".join(table.features.to_pylist())), n
        )
    )


def _to_code_points(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode("utf-32-le"), np.uint32)


def _to_fixed_width_binary(code_points: np.ndarray, n: int) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(4 * n),
        code_points.size // n,
        [None, pa.py_buffer(code_points.ravel())],
    )
