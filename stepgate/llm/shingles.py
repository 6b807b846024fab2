"""Convert texts to sets of hashed word shingles and compute their PartEnum signatures.

The signatures follow Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins" (2006).
Sets are bucketed into *bands* by size, and within a band the Hamming distance between similar sets is
bounded. The shingle domain is partitioned into more *groups* than half that bound, so two similar sets
differ by at most one shingle in some group. Each group is split into three *cells*, and each pair of
cells yields a signature: a hash of the set's shingles in those cells. Similar sets therefore share at
least one signature.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from stepgate.llm.batches import expand_counts, mix64

CELLS = 3

# Extra groups allow a set's most frequent signatures to be pruned.
_GROUP_REDUNDANCY_FACTOR = Fraction(5, 4)
_HALF_HASH_BITS = np.uint64(32)


class ShingleSets(NamedTuple):
    """Flattened shingle sets: set `i` is the next `sizes[i]` entries of `hashes`, in ascending order."""

    hashes: np.ndarray
    sizes: np.ndarray


class Signatures(NamedTuple):
    """One entry per signature, stored contiguously per group and per (set, band) pair."""

    owner: np.ndarray
    value: np.ndarray
    is_blank: np.ndarray
    """Whether the set has no shingle in the signature's cells."""
    signing: np.ndarray
    """The index of the (set, band) pair, which also indexes `budgets`."""
    budgets: np.ndarray
    """The maximum Hamming distance, in shingles, between the set and a similar set in the band."""


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Lowercase A-Z, split on ASCII whitespace and hash each word n-gram; a shorter text is one shingle."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(token_lists.flatten()), 0)
    words = (
        token_lists.flatten()
        .filter(is_word)
        .cast(pa.large_binary())
        .dictionary_encode()
    )
    n_words = np.bincount(
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
        minlength=len(texts),
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )

    lengths = np.where(n_words > 0, np.maximum(n_words, shingle_words), 0)
    starts = np.cumsum(lengths) - lengths
    text_idx, word_pos = expand_counts(n_words)
    padded = np.zeros(lengths.sum() + shingle_words, np.uint64)
    padded[starts[text_idx] + word_pos] = word_hashes[words.indices.to_numpy()]
    hashes = np.zeros(lengths.sum(), np.uint64)
    for offset in range(shingle_words):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])

    sets = []
    for start, n_shingles in zip(
        starts.tolist(), np.maximum(lengths - shingle_words + 1, 0).tolist()
    ):
        shingles = np.sort(hashes[start : start + n_shingles])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return ShingleSets(
        np.concatenate([hashes[:0], *sets]),
        np.array([len(shingles) for shingles in sets], np.int64),
    )


def compute_signatures(sets: ShingleSets, threshold: Fraction) -> Signatures:
    """Compute each set's signatures for its own band and the bands of all larger sets that could be similar.

    Band `b` covers `2 ** (b - 1) < size <= 2 ** b`. An empty set has no signatures.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator

    def max_hamming_distance(size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    max_match_size = sets.sizes * denominator // numerator
    first_band, last_band = (
        np.frexp(np.maximum(size - 1, 0))[1] for size in (sets.sizes, max_match_size)
    )
    set_idx, offset = expand_counts(
        np.where(sets.sizes > 0, last_band - first_band + 1, 0)
    )
    band = first_band[set_idx] + offset
    size, band_max = sets.sizes[set_idx], 1 << band
    max_distances = max_hamming_distance(
        size, np.minimum(band_max, max_match_size[set_idx])
    )
    n_cells = CELLS * (
        max_hamming_distance(band_max, band_max)
        * _GROUP_REDUNDANCY_FACTOR.numerator
        // (2 * _GROUP_REDUNDANCY_FACTOR.denominator)
        + 3
    )

    set_band_idx, offset = expand_counts(size)
    hashes = sets.hashes[
        (np.cumsum(sets.sizes) - sets.sizes)[set_idx][set_band_idx] + offset
    ]
    cells = (np.cumsum(n_cells) - n_cells)[set_band_idx] + (
        (hashes >> _HALF_HASH_BITS).view(np.int64) * n_cells[set_band_idx] >> 32
    )
    # Cells are hash ranges, so each cell's shingles are contiguous.
    counts = np.bincount(cells, minlength=n_cells.sum())
    sums = np.diff(
        np.insert(np.cumsum(mix64(hashes)), 0, 0)[np.insert(np.cumsum(counts), 0, 0)]
    )

    def sum_other_cells(per_cell: np.ndarray) -> np.ndarray:
        groups = per_cell.reshape(-1, CELLS)
        return (sum(groups.T)[:, None] - groups).ravel()

    set_band_idx, cell = expand_counts(n_cells)
    values = mix64(
        sum_other_cells(sums) + mix64((band[set_band_idx] << 40 | cell).view(np.uint64))
    )
    return Signatures(
        set_idx[set_band_idx],
        values,
        sum_other_cells(counts) == 0,
        set_band_idx,
        max_distances,
    )


def prefix_filter_mask(signatures: Signatures, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the signatures in each set's prefix, with all sets ordered by ascending `ranks`.

    It takes one differing shingle to change any signature in a group, and two to change them all. The
    lowest-ranked signature shared by two similar sets therefore occurs before either set's distance
    budget is exceeded.
    """
    order = np.lexsort((ranks, signatures.signing))
    sorted_pos = np.empty_like(order)
    sorted_pos[order] = np.arange(len(order))
    costs = np.zeros(len(order), np.int64)
    costs[sorted_pos.reshape(-1, CELLS).min(axis=1)] = costs[
        sorted_pos.reshape(-1, CELLS).max(axis=1)
    ] = 1
    prefix_costs = np.cumsum(costs) - costs
    prefix_costs -= prefix_costs[
        np.searchsorted(signatures.signing, np.arange(len(signatures.budgets)))
    ][signatures.signing]
    return (prefix_costs <= signatures.budgets[signatures.signing])[sorted_pos]
