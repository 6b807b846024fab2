"""Exact substring deduplication across a corpus using a partitioned suffix array.

Two suffixes can only start the same repeat if they share their first `min_length` bytes, called a
*window*. The suffix array is therefore bucketed by each window's *anchor*, or minimizer: the minimum hash
of its shorter substrings. Adjacent windows usually share an anchor and are shuffled together as one
*chunk* of text (the `piece` column).

1. Split each text into chunks, one block at a time. Consecutive identical chunks, as in periodic text,
   are run-length encoded. Chunks whose anchor occurs only once cannot repeat and are pruned.
2. Deduplicate and count the chunks, so all copies of a passage take one row in a bucket. Buckets that
   are still oversized are split on progressively longer substrings of their windows.
3. Build an enhanced suffix array for each bucket and read the maximal repeats from its LCP interval tree.

Hashes are only used to assign windows to buckets. Window equality is checked on the raw bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepgate.functions.columns import let
from stepgate.llm.batches import (
    find_run_starts,
    slice_by_size,
    slice_texts,
    rebatch_by_key,
)
from stepgate.llm.documents import KEY, attach, doc_key, materialize, text
from stepgate.llm.expressions import total_span_length, span_gaps, merge_spans, span
from stepgate.llm.suffix_arrays import (
    SuffixArray,
    maximal_intervals,
    build_suffix_array,
)
from stepgate.operators.joins import lookup
from stepgate.sources.storage import scratch_scope

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_PER_BLOCK = 1 << 16
_TEXT_BYTES_PER_BATCH = 4 << 20
_SUFFIXES_PER_ARRAY = 4096
# A chunk occurs `times` times consecutively, with start offsets `stride` bytes apart.
_CHUNK_FIELDS = ["start", "length", "lead", "times", "stride"]


def remove_repeats(
    docs: DataFrame, min_length: int = 200, max_bucket: int = 1024
) -> DataFrame:
    """Remove every byte covered by a duplicate substring of at least `min_length` bytes.

    All occurrences are removed, including the first. Occurrences may overlap or be in the same document,
    but never cross a document boundary. Adds `removed_spans` (merged spans, as UTF-8 byte offsets),
    `n_removed` and `kept_bytes`, which may contain partial characters at span boundaries. `text` is
    unchanged. `max_bucket` limits the distinct chunks per suffix array and does not affect the result.

    Null text is treated as empty, and nothing is removed from empty or short texts. Duplicate rows count
    as repeats of each other. Rows with null or duplicate ids are processed like any other document. Text
    is processed in blocks of bounded size regardless of its length or content. Empty input produces
    empty output.
    """
    with scratch_scope() as scratch:
        chunks = _find_candidate_chunks(docs, min_length, max_bucket)
        chunk_spans = _scan(
            chunks,
            partial(_repeat_span_per_chunk, min_length=min_length),
            "digest binary, first int, end int",
        )
        by_block = lookup(chunks, chunk_spans, "digest", "inner").groupBy(
            KEY, F.expr(f"start div {_WINDOWS_PER_BLOCK}")
        )
        block_spans = F.collect_set(
            span(F.expr("start + first"), F.expr("start + (times - 1) * stride + end"))
        )
        by_doc = by_block.agg(merge_spans(block_spans).alias("spans")).groupBy(KEY)
        doc_spans = scratch.keep(
            materialize(
                by_doc.agg(F.flatten(F.collect_list("spans")).alias("removed_spans"))
            )
        ).rows

    def remove_spans(data: Column) -> Column:
        gaps = span_gaps(F.col("removed_spans"), F.length(data))
        parts = F.transform(
            gaps,
            lambda gap: F.substr(data, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return F.array_join(parts.cast("array<string>"), "").cast("binary")

    docs_with_spans = attach(docs, doc_spans).withColumn(
        "removed_spans", merge_spans(F.col("removed_spans"))
    )
    return docs_with_spans.withColumns(
        {
            "n_removed": total_span_length(F.col("removed_spans")),
            "kept_bytes": let(text().cast("binary"), remove_spans),
        }
    )


def find_maximal_repeats(
    docs: DataFrame, min_length: int = 200, max_bucket: int = 1024
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat, with `repeat` (its bytes), `doc_id` and `start`.

    The scan finds repeats that are maximal within their chunks. Overlapping repeats whose occurrences
    have the same relative offsets are then merged, so a repeat of any length forms one group. A repeat
    may only be split where it overlaps a passage with additional occurrences, which forms its own group.
    This keeps the output size linear in the number of near-duplicates. Nulls, duplicates and other edge
    cases are handled as in `remove_repeats`.
    """
    chunks = _find_candidate_chunks(docs, min_length, max_bucket)
    matches = _scan(
        chunks,
        partial(_iter_repeat_occurrences, min_length=min_length),
        "digest binary, first int, repeat binary",
    )
    starts = "explode(sequence(start + first, start + first + (times - 1) * stride, stride)) AS start"
    occurrences = materialize(
        lookup(chunks.drop("piece"), matches, "digest", "inner").selectExpr(
            "repeat", KEY, starts
        )
    ).rows
    base_offsets = occurrences.groupBy("repeat").agg(
        F.min(F.struct(KEY, "start"))["start"].alias("base")
    )
    # Hash the offsets relative to the first occurrence. All parts of the same repeat share this fingerprint.
    fingerprint = F.sum(
        F.xxhash64(KEY, F.expr("start - base")).cast("decimal(28, 0)")
    ).alias("pattern")
    parts = (
        lookup(occurrences, base_offsets, "repeat", "inner")
        .groupBy("repeat", "base")
        .agg(fingerprint)
    )
    return lookup(
        occurrences, _merge_overlapping_parts(parts), "repeat", "inner"
    ).select(
        F.col("whole").alias("repeat"), F.col(KEY)["doc_id"].alias("doc_id"), "start"
    )


def _merge_overlapping_parts(parts: DataFrame) -> DataFrame:
    """Merge each chain of overlapping parts, returning its first part (`repeat`) and the merged bytes (`whole`)."""
    window = Window.partitionBy("pattern").orderBy("base", F.length("repeat"))
    max_prev_end = F.max(F.col("base") + F.length("repeat")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_overlap = parts.withColumn(
        "overlap", F.greatest(max_prev_end - F.col("base"), F.lit(0))
    )
    chains = with_overlap.withColumn(
        "chain", F.count_if(F.col("overlap") == 0).over(window)
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("base", F.length("repeat"), "overlap", "repeat"))
    )
    trimmed_parts = F.transform(
        sorted_parts,
        lambda part: F.substr(part["repeat"], part["overlap"] + 1).cast("string"),
    )
    merged = F.array_join(trimmed_parts, "").cast("binary").alias("whole")
    return (
        chains.groupBy("pattern", "chain")
        .agg(sorted_parts[0]["repeat"].alias("repeat"), merged)
        .select("repeat", "whole")
    )


def _find_candidate_chunks(
    docs: DataFrame, min_length: int, max_bucket: int
) -> DataFrame:
    """Return the chunks that may contain a repeat, with their `doc_key`, `start`, `bucket`, `piece` and `digest`."""
    if min_length < 1 or max_bucket < 1:
        raise ValueError("min_length and max_bucket must be at least 1")
    anchor_length = 1 << (max(min_length // 3, 1).bit_length() - 1)
    blocks = let(text().cast("binary"), partial(_blocks, min_length))
    texts = docs.select(doc_key().alias(KEY), "text").select(KEY, F.inline(blocks))
    int_fields_ddl = ", ".join(f"{name} int" for name in ["offset", *_CHUNK_FIELDS])
    schema = StructType(
        [texts.schema[KEY], *StructType.fromDDL(f"{int_fields_ddl}, bucket long")]
    )
    index = materialize(
        texts.mapInArrow(
            partial(
                _chunk_documents, min_length=min_length, anchor_length=anchor_length
            ),
            schema,
        )
    )

    def extract_chunks(data: Column) -> Column:
        return F.transform(
            "cuts",
            lambda chunk: chunk.withField(
                "piece", F.substr(data, chunk["start"] + 1, chunk["length"])
            ),
        )

    candidate_buckets = (
        index.rows.groupBy("bucket")
        .agg(F.sum("times").alias("count"))
        .filter("count > 1")
        .select("bucket")
    )
    candidates = lookup(index.rows, candidate_buckets, "bucket", "left_semi").groupBy(
        KEY, "offset"
    )
    candidates = materialize(
        candidates.agg(
            F.sort_array(F.collect_set(F.struct(*_CHUNK_FIELDS, "bucket"))).alias(
                "cuts"
            )
        )
    )
    index.folder.remove()
    chunks = texts.join(candidates.rows, [KEY, "offset"]).select(
        KEY, "offset", F.inline(let(F.col("data"), extract_chunks))
    )
    chunks = _with_digest(chunks.withColumn("start", F.col("offset") + F.col("start")))
    candidates.folder.remove()

    finalized_dfs = []
    for block_size in (math.isqrt(min_length - anchor_length + 1), 1):
        bucket_sizes = chunks.groupBy("bucket").agg(
            F.count_distinct("digest").alias("size")
        )
        oversized = materialize(
            bucket_sizes.filter(F.col("size") > max_bucket).select("bucket")
        )
        if not oversized.n_rows:
            break
        finalized_dfs.append(lookup(chunks, oversized.rows, "bucket", "left_anti"))
        chunks = _with_digest(
            _split_into_blocks(
                lookup(chunks, oversized.rows, "bucket", "left_semi"),
                block_size,
                min_length,
            )
        )
    return reduce(DataFrame.union, finalized_dfs, chunks)


def _blocks(min_length: int, data: Column) -> Column:
    """Split text into overlapping blocks, each with its `offset`, so that every window is in exactly one block."""
    offsets = F.sequence(
        F.lit(0),
        F.greatest(F.length(data) - min_length, F.lit(0)),
        F.lit(_WINDOWS_PER_BLOCK),
    )
    size = F.lit(_WINDOWS_PER_BLOCK + min_length - 1)
    return F.transform(
        offsets,
        lambda offset: F.struct(
            offset.alias("offset"), F.substr(data, offset + 1, size).alias("data")
        ),
    )


def _with_digest(chunks: DataFrame) -> DataFrame:
    digest = F.unhex(F.sha2("piece", 256)).alias("digest")
    return materialize(
        chunks.select(
            KEY, "start", "lead", "times", "stride", "bucket", "piece", digest
        )
    ).rows


def _split_into_blocks(
    chunks: DataFrame, block_size: int, min_length: int
) -> DataFrame:
    """Split chunks into blocks of windows and rebucket each block by the bytes common to all its windows.

    A window's `lead` is the offset of its anchor from its start. Identical windows have the same lead, so
    grouping by lead keeps them in one bucket. With a `block_size` of 1, each bucket has one distinct window.
    """
    anchor_offset = F.col("lead")
    n_windows = F.length("piece") - min_length + 1
    block_ids = F.sequence(
        F.floor((anchor_offset - n_windows + 1) / block_size).cast("int"),
        F.floor(anchor_offset / block_size).cast("int"),
    )
    # Chunk-relative offsets of the block's first and last windows, which may fall outside the chunk.
    last_offset = anchor_offset - F.col("number") * block_size
    first_offset = last_offset - (block_size - 1)
    block_start = F.greatest(first_offset, F.lit(0))
    return chunks.withColumn("number", F.explode(block_ids)).select(
        KEY,
        (F.col("start") + block_start).alias("start"),
        (anchor_offset - block_start).alias("lead"),
        "times",
        "stride",
        F.xxhash64(
            "number",
            F.substr("piece", last_offset + 1, F.lit(min_length - block_size + 1)),
        ).alias("bucket"),
        F.substr(
            "piece", block_start + 1, last_offset - block_start + min_length
        ).alias("piece"),
    )


def _scan(chunks: DataFrame, scan_batches, schema: str) -> DataFrame:
    distinct_chunks = chunks.groupBy("bucket", "digest", "piece").agg(
        (F.sum("times") > 1).alias("repeated")
    )
    return (
        distinct_chunks.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(scan_batches, schema)
    )


def _chunk_documents(
    batches: Iterable[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_texts(batch["data"], _TEXT_BYTES_PER_BATCH):
            row_indices, chunk_arrays = [], []
            for row_idx, data in enumerate(
                batch["data"][row_slice].to_pylist(), row_slice.start
            ):
                if len(data) >= min_length:
                    chunk_arrays.append(
                        _collapse_repeated_chunks(
                            data, *_find_anchored_runs(data, min_length, anchor_length)
                        )
                    )
                    row_indices.append(np.full(len(chunk_arrays[-1][0]), row_idx))
            if chunk_arrays:
                *int_columns, buckets = map(np.concatenate, zip(*chunk_arrays))
                key_columns = (
                    batch.select([KEY, "offset"])
                    .take(np.concatenate(row_indices))
                    .columns
                )
                columns = [
                    *key_columns,
                    *(x.astype(np.int32) for x in int_columns),
                    buckets,
                ]
                yield pa.record_batch(
                    columns, names=[KEY, "offset", *_CHUNK_FIELDS, "bucket"]
                )


def _collapse_repeated_chunks(data: bytes, *runs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Run-length encode consecutive identical chunks, returning the `_CHUNK_FIELDS` and anchor of each run."""
    starts, lengths, anchor_offsets, anchors = runs
    strides = np.ones_like(starts)
    is_duplicate = np.zeros(len(starts), bool)
    candidates = np.flatnonzero(
        (anchors[1:] == anchors[:-1]) & (lengths[1:] == lengths[:-1])
    )
    if not len(candidates):
        return starts, lengths, anchor_offsets, strides, strides, anchors
    strides[candidates], values = starts[candidates + 1] - starts[
        candidates
    ], np.frombuffer(data, np.uint8)
    for stride in np.unique(strides[candidates]).tolist():
        mismatches = np.append(0, np.cumsum(values[stride:] != values[:-stride]))
        idx = candidates[strides[candidates] == stride]
        is_duplicate[idx + 1] = (
            mismatches[starts[idx] + lengths[idx]] == mismatches[starts[idx]]
        )
    keep = np.flatnonzero(~is_duplicate)
    return (
        starts[keep],
        lengths[keep],
        anchor_offsets[keep],
        np.diff(keep, append=len(starts)),
        strides[keep],
        anchors[keep],
    )


def _find_anchored_runs(
    data: bytes, min_length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the start, byte length, anchor offset and anchor hash of each run of windows that share an anchor."""
    hashes = np.frombuffer(data, np.uint8) * np.uint64(_HASH_MULTIPLIER)
    width = 1
    while width < anchor_length:
        hashes = (
            hashes[:-width] * np.uint64(pow(_HASH_MULTIPLIER, width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
    # Pack the position into the low 32 bits so ties go to the leftmost anchor, which depends only on the window.
    minimizers = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_anchors = min_length - anchor_length + 1
    while n_covered < n_anchors:
        step = min(n_covered, n_anchors - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    starts = find_run_starts(minimizers)
    anchor_positions = (minimizers[starts] & _LOW_32_MASK).astype(np.int64)
    lengths = np.append(starts[1:], len(minimizers)) - starts + min_length - 1
    return (
        starts,
        lengths,
        anchor_positions - starts,
        hashes[anchor_positions].view(np.int64),
    )


def _build_suffix_arrays(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[tuple[pa.RecordBatch, SuffixArray]]:
    """Yield batches of complete buckets with their suffix arrays. Repeated chunks are inserted twice."""
    for batch in rebatch_by_key(batches, "bucket"):
        starts = find_run_starts(batch["bucket"].to_numpy())
        sizes = np.diff(starts, append=batch.num_rows)
        n_copies = 1 + batch["repeated"].to_numpy(zero_copy_only=False)
        is_singleton = np.repeat(sizes == 1, sizes)
        # Windows within a chunk are distinct, so a repeated chunk in a singleton bucket needs no sorting.
        if (duplicates := batch.filter(is_singleton & (n_copies == 2))).num_rows:
            yield duplicates, _build_duplicate_suffix_array(duplicates)
        entries = batch.take(
            np.repeat(np.flatnonzero(~is_singleton), n_copies[~is_singleton])
        )
        chunks = entries["piece"].to_pylist()
        starts = find_run_starts(entries["bucket"].to_numpy())
        boundaries = np.append(starts, len(chunks))
        suffix_offsets = np.cumsum(
            [0, *(len(chunk) - min_length + 1 for chunk in chunks)]
        )
        for bucket_slice in slice_by_size(
            np.diff(suffix_offsets[boundaries]), _SUFFIXES_PER_ARRAY
        ):
            row_slice = slice(
                int(boundaries[bucket_slice.start]), int(boundaries[bucket_slice.stop])
            )
            yield entries[row_slice], build_suffix_array(chunks[row_slice], min_length)


def _build_duplicate_suffix_array(duplicates: pa.RecordBatch) -> SuffixArray:
    """Build a minimal suffix array for duplicate chunks that match no other chunk."""
    chunk_indices = np.repeat(np.arange(duplicates.num_rows), 2)
    lcp = np.zeros_like(chunk_indices)
    lcp[1::2] = [len(data) for data in duplicates["piece"].to_pylist()]
    return SuffixArray(
        chunk_indices,
        np.zeros_like(chunk_indices),
        lcp,
        np.full_like(chunk_indices, -1),
    )


def _repeat_span_per_chunk(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Merge repeats into one span per chunk. A chunk is too short to contain two non-overlapping repeats."""
    spans: dict[bytes, tuple[int, int]] = {}
    for entries, array in _build_suffix_arrays(batches, min_length):
        max_lengths = np.zeros_like(array.offset)
        for length, start, end in maximal_intervals(array, min_length):
            np.maximum(max_lengths[start:end], length, out=max_lengths[start:end])
        digests = entries["digest"].to_pylist()
        mask = max_lengths > 0
        for chunk_idx, offset, length in zip(
            array.piece[mask].tolist(),
            array.offset[mask].tolist(),
            max_lengths[mask].tolist(),
        ):
            start, end = spans.get(digests[chunk_idx], (offset, 0))
            spans[digests[chunk_idx]] = min(start, offset), max(end, offset + length)
        if len(spans) >= _SUFFIXES_PER_ARRAY:
            yield _spans_to_batch(spans)
            spans = {}
    if spans:
        yield _spans_to_batch(spans)


def _spans_to_batch(spans: dict[bytes, tuple[int, int]]) -> pa.RecordBatch:
    starts, ends = np.array(list(spans.values()), dtype=np.int32).T
    return pa.record_batch(
        {"digest": pa.array(list(spans), pa.binary()), "first": starts, "end": ends}
    )


def _iter_repeat_occurrences(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for entries, array in _build_suffix_arrays(batches, min_length):
        chunks, digests = entries["piece"].to_pylist(), entries["digest"].to_pylist()
        for length, start, end in maximal_intervals(array, min_length):
            occurrences = list(
                zip(array.piece[start:end].tolist(), array.offset[start:end].tolist())
            )
            chunk_idx, offset = occurrences[0]
            match_digests, offsets = zip(
                *{(digests[chunk_idx], offset) for chunk_idx, offset in occurrences}
            )
            repeat = [chunks[chunk_idx][offset : offset + length]] * len(match_digests)
            yield pa.record_batch(
                {
                    "digest": list(match_digests),
                    "first": pa.array(offsets, pa.int32()),
                    "repeat": repeat,
                }
            )
