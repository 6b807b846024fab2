"""Group rare spellings under frequent words at edit distance one.

The cost of enumerating a word's single-edit neighbourhood grows with the alphabet size. Letters are
therefore hashed to a reduced alphabet, each reduced word's full neighbourhood is joined to the reduced
vocabulary, and candidate pairs are verified against the original words. The method is surveyed in
Boytsov, "Indexing methods for approximate dictionary searching" (2011).

Variants are not shuffled. Each word is split into short segments, and an edit in one segment leaves the
other letters unchanged. The word is shuffled once per segment, using those other letters as the
*blocking key*, and the task generates that segment's variants. Blocks stay small as the vocabulary grows.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepgate.llm.batches import (
    expand_counts,
    mix64,
    find_run_starts,
    slice_by_size,
    rebatch_by_key,
)
from stepgate.llm.documents import get_shuffle_partitions, materialize, text
from stepgate.operators.joins import lookup
from stepgate.sources.storage import MaterializedResult, scratch_scope

LATIN_LETTERS = "A-Za-z\u00c0-\u00ff"

_SEGMENT_LETTERS = 3
_MAX_SEGMENTS = 16
_LETTERS_PER_CHUNK = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


class _WordSegments(NamedTuple):
    """One entry per (word, segment) pair. Code points are concatenated in `letters`; each word starts at `first`."""

    letters: np.ndarray
    first: np.ndarray
    length: np.ndarray
    block: np.ndarray
    start: np.ndarray
    width: np.ndarray
    """The segment length in the block's longer words."""
    is_shorter: np.ndarray


def tokenize_documents(
    docs: DataFrame, min_length: int = 7, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` `letters`, with A-Z lowercased.

    Null and empty texts yield no words, long texts are not truncated, and duplicate rows are each tokenized.
    """
    tokens = F.explode(
        F.regexp_extract_all(text(), F.lit(f"[{letters}]{{{min_length},}}"), 0)
    ).alias("word")
    is_ascii = F.octet_length("word") == F.length("word")
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", tokens).withColumn(
        "word", F.when(is_ascii, F.lower("word")).otherwise(lowercased)
    )


def count_words(
    words_df: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each `word` that meets `min_length` and `min_count`, with its row count as `n`."""
    counts_df = (
        words_df.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts_df.filter(F.col("n") >= min_count)


def group_spellings(
    vocabulary: DataFrame, min_ratio: int = 10, n_symbols: int = 4
) -> DataFrame:
    """Return each `word` with its `form`, `root`, count `n`, neighbour count `n_near` and form count `form_n`.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution. A
    word's `form` is its most frequent neighbour, with ties broken by code point order, provided it is at
    least `min_ratio` times as frequent; otherwise `form` and `form_n` are null. `root` is the end of the
    chain of forms. `n_symbols`, the size of the reduced alphabet, does not affect the result.

    Counts for the same word are summed. Null and empty words, and those without a positive count, are
    dropped. Cost is linear in word length. Other columns are ignored, and empty input produces empty output.
    """
    if min_ratio < 2 or n_symbols < 1:
        raise ValueError("min_ratio must be at least 2, and n_symbols at least 1")
    with scratch_scope() as scratch:
        counts_df = vocabulary.groupBy(F.make_valid_utf8("word").alias("word")).agg(
            F.sum("n").alias("n")
        )
        words_df = materialize(counts_df.filter("word != '' AND n > 0")).rows
        # Sort so that the best candidate form comes first in each block.
        blocks_df = _assign_blocking_keys(words_df).repartition(
            get_shuffle_partitions(words_df), "block"
        )
        blocks_df = blocks_df.sortWithinPartitions("block", F.desc("n"), "word")
        schema = "word string, n_near long, form string, form_n long"
        neighbours = blocks_df.mapInArrow(
            partial(_search_blocks, n_symbols=n_symbols), schema
        ).groupBy("word")
        neighbours = neighbours.agg(
            F.expr("sum(n_near) AS n_near"),
            F.expr("min(struct(-form_n AS rarity, form)) AS best"),
        )
        meets_min_ratio = f"-best.rarity div {min_ratio} >= n"
        forms_df = words_df.join(neighbours, "word", "left").selectExpr(
            "word",
            f"IF({meets_min_ratio}, best.form, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"IF({meets_min_ratio}, -best.rarity, NULL) AS form_n",
        )
        forms_df = scratch.keep(materialize(forms_df)).rows
        roots_df = scratch.keep(_resolve_roots(forms_df)).rows
    root = F.coalesce("root", "word").alias("root")
    return forms_df.join(roots_df, "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def _assign_blocking_keys(words_df: DataFrame) -> DataFrame:
    """Emit one row and blocking key per word segment, for both the word's length and that length plus one."""
    sized_df = words_df.selectExpr(
        "*", "explode(array(0, 1)) AS is_shorter"
    ).selectExpr(
        "*",
        "length(word) + is_shorter AS size",
        f"int(greatest({_SEGMENT_LETTERS}, ceil(size / {_MAX_SEGMENTS}))) AS step",
    )
    segments_df = sized_df.selectExpr(
        "*", "explode(sequence(0, size - 1, step)) AS start"
    )
    prefix_suffix_sql = "left(word, start), right(word, size - start - width)"
    return segments_df.selectExpr(
        "word",
        "n",
        "is_shorter",
        "start",
        "least(step, size - start) AS width",
        f"xxhash64(size, {prefix_suffix_sql}) AS block",
    )


def _resolve_roots(forms_df: DataFrame) -> MaterializedResult:
    """Resolve roots by pointer doubling. Counts grow geometrically along a chain, so chains are short and acyclic."""
    roots_df = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined_df = lookup(
            roots_df, roots_df.selectExpr("word AS root", "root AS further"), "root"
        )
        updated_df = joined_df.selectExpr(
            "word",
            "coalesce(further, root) AS root",
            "further IS NOT NULL AS has_moved",
        )
        result = materialize(updated_df, n_moved=F.count_if("has_moved"))
        if not result.figures["n_moved"]:
            return result
        roots_df = result.rows.drop("has_moved")


def _search_blocks(
    batches: Iterable[pa.RecordBatch], n_symbols: int
) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and best neighbour of each entry that has neighbours in its block."""
    for batch in rebatch_by_key(batches, "block"):
        block_sizes = np.diff(
            find_run_starts(batch["block"].to_numpy()), append=batch.num_rows
        )
        batch = batch.filter(np.repeat(block_sizes > 1, block_sizes))
        if not batch.num_rows:
            continue
        code_points = np.frombuffer(
            "".join(batch["word"].to_numpy(False)).encode("utf-32-le"), np.uint32
        )
        length = pc.utf8_length(batch["word"]).to_numpy().astype(np.int64)
        segment_fields = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("block", "start", "width", "is_shorter")
        )
        segments = _WordSegments(
            code_points, np.cumsum(length) - length, length, *segment_fields
        )

        n_neighbours = np.zeros(batch.num_rows, np.int64)
        best_idx = np.full(batch.num_rows, batch.num_rows)
        for query_idx, candidate_idx in _generate_candidate_pairs(segments, n_symbols):
            is_neighbour = _has_single_edit_in_segment(
                segments, query_idx, candidate_idx
            )
            np.add.at(n_neighbours, query_idx[is_neighbour], 1)
            np.minimum.at(
                best_idx, query_idx[is_neighbour], candidate_idx[is_neighbour]
            )
        matched_idx = np.flatnonzero(n_neighbours)
        form_columns = {
            "form": batch["word"].take(best_idx[matched_idx]),
            "form_n": batch["n"].take(best_idx[matched_idx]),
        }
        yield pa.record_batch(
            {
                "word": batch["word"].take(matched_idx),
                "n_near": n_neighbours[matched_idx],
                **form_columns,
            }
        )


def _generate_candidate_pairs(
    segments: _WordSegments, n_symbols: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs where a variant of one segment equals the other in the reduced alphabet.

    Reduced segments use a polynomial hash, so each variant's hash can be derived in constant time.
    """
    n_letters = segments.width - segments.is_shorter
    segment_idx, offset = expand_counts(n_letters)
    code_points = segments.letters[
        (segments.first + segments.start)[segment_idx] + offset
    ].astype(np.uint64)
    symbols = np.append(
        mix64(code_points) % np.uint64(n_symbols) + np.uint64(1), np.uint64(0)
    )
    base = np.uint64(_HASH_BASE)
    inverse = np.uint64(pow(_HASH_BASE, -1, 1 << 64))
    powers = np.cumprod(np.full(segments.width.max(), base))
    prefix_sums = np.insert(np.cumsum(symbols[:-1] * powers[offset]), 0, 0)
    starts = np.cumsum(n_letters) - n_letters
    segment_hashes = prefix_sums[starts + n_letters] - prefix_sums[starts]
    salt = segments.block.view(np.uint64)

    order = np.argsort(segment_hashes + salt)
    group_starts = find_run_starts((segment_hashes + salt)[order])
    vocabulary = pa.array((segment_hashes + salt)[order[group_starts]])
    group_sizes = np.diff(group_starts, append=len(salt))

    alphabet = np.arange(1, n_symbols + 1, dtype=np.uint64)
    for chunk in slice_by_size(segments.width, _LETTERS_PER_CHUNK):
        query_idx, edit_pos = expand_counts(segments.width[chunk])
        query_idx += chunk.start
        is_shorter = segments.is_shorter[query_idx] == 1
        prefix_hash = (
            prefix_sums[starts[query_idx] + edit_pos] - prefix_sums[starts[query_idx]]
        )
        suffix_hash = segment_hashes[query_idx] - prefix_hash
        # Shorter words shift the suffix for an insertion; the others drop a symbol for a deletion or substitution.
        suffix_hash = np.where(
            is_shorter,
            suffix_hash * base,
            suffix_hash - symbols[starts[query_idx] + edit_pos] * powers[edit_pos],
        )
        edited_hashes = (salt[query_idx] + prefix_hash + suffix_hash)[:, None] + powers[
            edit_pos
        ][:, None] * alphabet
        variants = np.concatenate(
            [
                edited_hashes.ravel(),
                (salt[query_idx] + prefix_hash + suffix_hash * inverse)[~is_shorter],
            ]
        )
        source_idx = np.concatenate(
            [np.repeat(query_idx, n_symbols), query_idx[~is_shorter]]
        )

        hits = pc.index_in(variants, vocabulary).fill_null(-1).to_numpy()
        packed_pairs = np.sort((source_idx << 32 | hits)[hits >= 0])
        source_idx, hits = np.divmod(
            packed_pairs[find_run_starts(packed_pairs)], 1 << 32
        )
        for pair_slice in slice_by_size(
            group_sizes[hits] * segments.length[source_idx], 16 * _LETTERS_PER_CHUNK
        ):
            match_idx, offset = expand_counts(group_sizes[hits[pair_slice]])
            yield source_idx[pair_slice][match_idx], order[
                group_starts[hits[pair_slice]][match_idx] + offset
            ]


def _has_single_edit_in_segment(
    segments: _WordSegments, query_idx: np.ndarray, candidate_idx: np.ndarray
) -> np.ndarray:
    """Return a mask of the original word pairs at edit distance one whose first mismatch is in this segment.

    An edit in a run of identical letters could be attributed to several segments; this counts it only once.
    """
    swap = segments.length[query_idx] < segments.length[candidate_idx]
    longer = np.where(swap, candidate_idx, query_idx)
    shorter = np.where(swap, query_idx, candidate_idx)
    n_letters = segments.length[shorter]
    length_diff = segments.length[longer] - segments.length[shorter]
    pair_idx, pos = expand_counts(n_letters)
    longer_offsets = segments.first[longer][pair_idx] + pos
    shorter_letters = segments.letters[segments.first[shorter][pair_idx] + pos]
    starts = np.cumsum(n_letters) - n_letters
    first_mismatch = np.minimum.reduceat(
        np.where(
            segments.letters[longer_offsets] != shorter_letters,
            pos,
            n_letters[pair_idx],
        ),
        starts,
    )
    last_mismatch = np.maximum.reduceat(
        np.where(
            segments.letters[longer_offsets + length_diff[pair_idx]] != shorter_letters,
            pos,
            -1,
        ),
        starts,
    )
    in_segment = (segments.start[query_idx] <= first_mismatch) & (
        first_mismatch < segments.start[query_idx] + segments.width[query_idx]
    )
    return in_segment & np.where(
        length_diff == 0,
        first_mismatch == last_mismatch,
        (length_diff == 1) & (last_mismatch < first_mismatch),
    )
