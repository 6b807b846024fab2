"""Build an enhanced suffix array for one bucket of text chunks and traverse its LCP interval tree.

The method follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix
arrays" (2004). Suffixes shorter than the minimum repeat length are omitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stepgate.llm.batches import expand_counts

_SENTINEL_BYTE = -1


class SuffixArray(NamedTuple):
    """Suffixes in lexicographic order; every field has one entry per suffix."""

    piece: np.ndarray
    offset: np.ndarray
    common_prefix: np.ndarray
    """The length in bytes of the longest common prefix (LCP) with the previous suffix."""
    byte_before: np.ndarray


def build_suffix_array(chunks: list[bytes], min_length: int) -> SuffixArray:
    """Sort the suffixes of `chunks` that have at least `min_length` bytes; every chunk must be at least that long."""
    lengths = np.array([len(chunk) for chunk in chunks])
    max_length = int(lengths.max())
    # Store the length in four bytes after the padding, so a suffix sorts before its zero-byte extensions.
    width = max_length + 4
    padded = (
        np.array(chunks, dtype=f"S{width + max_length - min_length}")
        .view(np.uint8)
        .reshape(len(chunks), -1)
    )
    chunk_idx, offset = expand_counts(lengths - min_length + 1)
    suffix_lengths = lengths[chunk_idx] - offset
    suffixes = np.ascontiguousarray(
        sliding_window_view(padded, width, axis=1)[chunk_idx, offset]
    )
    suffixes[:, max_length:] = (
        suffix_lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    )
    order = np.argsort(suffixes.view(f"V{width}").ravel(), kind="stable")
    chunk_idx = chunk_idx[order]
    offset = offset[order]
    suffix_lengths = suffix_lengths[order]
    suffixes = suffixes[order]

    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, max_length] = True
    lcp = np.minimum(
        mismatches.argmax(axis=1), np.minimum(suffix_lengths[1:], suffix_lengths[:-1])
    )
    preceding_bytes = np.where(
        offset > 0, padded[chunk_idx, offset - 1].astype(np.int16), _SENTINEL_BYTE
    )
    return SuffixArray(chunk_idx, offset, np.concatenate([[0], lcp]), preceding_bytes)


def maximal_intervals(
    suffix_array: SuffixArray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(length, start, end)` for each maximal repeat, the common prefix of suffixes `start` to `end - 1`.

    The LCP interval tree is traversed bottom-up with a stack. Each interval's prefix is right-maximal.
    It is reported if it is also left-maximal, meaning its suffixes are not all preceded by the same
    byte. The start of a chunk always counts as a mismatch.
    """
    preceding_bytes = suffix_array.byte_before
    meets_min_length = suffix_array.common_prefix >= min_length
    left_mismatches = meets_min_length & np.concatenate(
        [
            [False],
            (preceding_bytes[1:] != preceding_bytes[:-1])
            | (preceding_bytes[1:] == _SENTINEL_BYTE),
        ]
    )
    # Skip subtrees whose suffixes are all preceded by the same byte, as they contain no maximal repeat.
    subtree_ids = np.cumsum(~meets_min_length)
    ranks = np.flatnonzero(
        np.bincount(subtree_ids, weights=left_mismatches)[subtree_ids]
    )
    lcp_values = np.where(meets_min_length, suffix_array.common_prefix, 0)[
        ranks
    ].tolist()
    cumulative_mismatches = np.cumsum(left_mismatches[ranks]).tolist()
    ranks = ranks.tolist()

    stack = [(0, 0)]
    for position, lcp in enumerate([*lcp_values, 0]):
        start = position - 1
        while lcp < stack[-1][0]:
            length, start = stack.pop()
            if cumulative_mismatches[position - 1] > cumulative_mismatches[start]:
                yield length, ranks[start], ranks[position - 1] + 1
        if lcp > stack[-1][0]:
            stack.append((lcp, start))
