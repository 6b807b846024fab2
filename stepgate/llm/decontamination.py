"""Detect benchmark passages in training documents using a positional inverted index.

The index is a document-partitioned Parquet table: each *segment* holds a few megabytes of whole
documents, with one posting list row per term. A frequent word is therefore spread across all segments.
Tasks split the benchmark into *phrases*, runs of windows with the same rarest word. A single index scan
gives each segment its posting lists for the benchmark's terms and the phrases whose rarest word it
contains. A window's candidates come from its shortest posting list and are intersected with the others.

Words are runs of digits, letters a-z and non-ASCII characters, after lowercasing A-Z.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepgate.llm.batches import (
    expand_counts,
    find_run_starts,
    slice_by_size,
    slice_texts,
    unpack_arrays,
)
from stepgate.llm.documents import (
    KEY,
    attach,
    doc_key,
    materialize,
    text,
    unique_column_name,
)
from stepgate.llm.expressions import total_span_length, merge_spans, span
from stepgate.operators.joins import lookup
from stepgate.sources.storage import MaterializedResult, scratch_scope

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_POSITION_BITS = 32
_CANDIDATES_PER_BATCH = 1 << 20
_WINDOWS_PER_CHUNK = 128
# Spark's memory overhead per row and per phrase word, excluding the payload.
_ROW_BYTES, _WORD_OVERHEAD_BYTES = 64, 16
_NO_TERM = -1


def build_index(docs: DataFrame, segment_bytes: int = 8 << 20) -> DataFrame:
    """Build the inverted index of `docs`, to be stored once and searched for any number of benchmarks.

    Rows with a `term` hold its `positions` in the `segment` as 32-bit integers. Rows with a null term
    hold document metadata: `doc_key`, the position of the `first` word and `n_words`. Segment ids are
    assigned per task, so only search a materialized copy, and do not mix rows from different builds.
    """
    texts = docs.select(doc_key().alias(KEY), text().cast("binary").alias("data"))
    postings_schema = StructType.fromDDL(
        "segment long, term binary, positions binary, first long, n_words long"
    )
    schema = postings_schema.add(KEY, texts.schema[KEY].dataType)
    return texts.mapInArrow(
        partial(_index_segments, segment_bytes=segment_bytes), schema
    )


def search(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Return the passages that match a benchmark item: `doc_key`, `item_id`, `start`, `end` and `exact`.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches
    where its words appear in order in a document with at most `slop` intervening words; `exact` means
    there are none. Overlapping matches of the same item are merged; `start` and `end` are word offsets.

    `benchmark` has `item_id` and `text`; items without words match nothing. The index is scanned once
    regardless of benchmark size. Phrases are broadcast if their estimated size is at most `broadcast_bytes`.
    Otherwise they are shuffled to each segment that contains their rarest word, with the same result.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be at least 1, and slop cannot be negative")
    schema = StructType(
        [
            index.schema[KEY],
            *StructType.fromDDL("item_id string, start int, end int, exact boolean"),
        ]
    )
    with scratch_scope() as scratch:
        queries = _build_term_queries(benchmark, window_words)
        is_phrase = F.col("phrase").isNotNull()
        search_columns = {
            "is_phrase": is_phrase,
            "positions": F.when(~is_phrase, F.col("positions")),
        }
        if queries.figures["n_bytes"] <= broadcast_bytes:
            terms = F.broadcast(queries.rows.filter(~is_phrase).select("term"))
            postings = lookup(
                index, terms, "term", "left_semi", match_nulls=True
            ).repartition("segment")
            joined = lookup(
                postings, F.broadcast(queries.rows), "term", "inner", match_nulls=True
            ).withColumns(search_columns)
        else:
            joined = lookup(
                index, queries.rows.hint("merge"), "term", "inner", match_nulls=True
            )
            joined = joined.withColumns(search_columns).repartition("segment")
        segments = joined.sortWithinPartitions("segment", "is_phrase")
        matches = segments.mapInArrow(
            partial(_search_segments, window_words=window_words, slop=slop), schema
        )
        return scratch.keep(materialize(matches)).rows


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return `doc_key`, `doc_id`, `n_words`, `hit_spans`, `n_hit`, `item_ids` and `contaminated` for each row.

    A word counts as a hit if it falls within a `search` match. `item_ids` are distinct and sorted as
    strings; items with a null id produce hits but are not listed. Null or empty texts have no words.
    Duplicate rows are preserved, and null or non-unique ids get no special handling. An empty benchmark
    leaves all documents clean, empty input returns no rows, and other columns are ignored. A text larger
    than a segment is indexed whole in its own segment.
    """
    with scratch_scope() as scratch:
        index = materialize(build_index(docs)).rows
        hits = (
            search(index, benchmark, window_words, slop)
            .groupBy(KEY)
            .agg(
                F.collect_set(span(F.col("start"), F.col("end"))).alias("spans"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
        )
        report = lookup(_get_doc_offsets(index), hits, KEY).select(
            KEY,
            F.col(KEY)["doc_id"].alias("doc_id"),
            "n_words",
            merge_spans(F.col("spans")).alias("hit_spans"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
        report = scratch.keep(materialize(report)).rows
    return report.withColumns(
        {
            "n_hit": total_span_length(F.col("hit_spans")),
            "contaminated": F.size("hit_spans") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows of `docs` that `detect_contamination` does not flag, keeping all columns."""
    flag_col = unique_column_name(docs, "contaminated")
    with scratch_scope() as scratch:
        contaminated = detect_contamination(docs, benchmark, window_words, slop).filter(
            "contaminated"
        )
        flagged = scratch.keep(
            materialize(
                contaminated.select(
                    KEY, F.col("contaminated").alias(flag_col)
                ).distinct()
            )
        ).rows
    return attach(docs, flagged).filter(F.col(flag_col).isNull()).drop(flag_col)


def _get_doc_offsets(index: DataFrame) -> DataFrame:
    return index.filter(F.col("first").isNotNull()).select(
        "segment", KEY, "first", "n_words"
    )


def _tokenize(data: bytes) -> list[bytes]:
    return data.translate(_NORMALIZATION_TABLE).split()


def _index_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    segment_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        types = {"segment": pa.int64(), "term": pa.binary(), "positions": pa.binary()}
        types |= {"first": pa.int64(), "n_words": pa.int64(), KEY: batch[KEY].type}
        for row_slice in slice_texts(batch["data"], segment_bytes):
            words = pa.array(
                (_tokenize(data.as_py()) for data in batch["data"][row_slice]),
                pa.list_(pa.binary()),
            )
            offsets = words.offsets.to_numpy()
            doc_metadata = {
                "first": offsets[:-1],
                "n_words": np.diff(offsets),
                KEY: batch[KEY][row_slice],
            }
            for columns in (doc_metadata, _postings(words.flatten())):
                n_rows = len(next(iter(columns.values())))
                columns["segment"] = np.full(n_rows, segment_id)
                arrays = [
                    pa.array(columns.get(name, pa.nulls(n_rows, dtype)), dtype)
                    for name, dtype in types.items()
                ]
                yield pa.record_batch(arrays, names=list(types))
            segment_id += 1


def _postings(words: pa.Array) -> dict[str, pa.Array]:
    encoded = words.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))).astype(
        "<u4"
    )
    offsets = np.append(
        0, positions.itemsize * np.cumsum(np.bincount(term_ids))
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(positions)]
    return {
        "term": encoded.dictionary,
        "positions": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
    }


def _build_term_queries(benchmark: DataFrame, window_words: int) -> MaterializedResult:
    """Build the benchmark's index queries, keyed by `term`, and estimate their size as `n_bytes`.

    Rows with a `phrase` search for that phrase wherever the term occurs. Rows without one fetch the
    term's posting lists or, if the term is null, the document metadata rows.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text().cast("binary").alias("data")
    )
    chunks = items.mapInArrow(
        partial(_chunk_items, window_words=window_words),
        "item_id string, words array<binary>",
    )
    chunks = materialize(
        chunks.distinct().withColumn("piece", F.monotonically_increasing_id())
    ).rows
    term_positions = chunks.select(
        "piece", F.posexplode("words").alias("place", "term")
    )
    term_counts = term_positions.groupBy("term").agg(F.count("*").alias("n"))
    counts_by_chunk = lookup(term_positions, term_counts, "term", "inner").groupBy(
        "piece"
    )
    counts_by_chunk = counts_by_chunk.agg(
        F.expr("sort_array(collect_list(struct(place, n))).n AS counts")
    )

    # Position of each window's rarest word (first on ties). Positions never decrease, so equal ones are adjacent.
    window_expr = f"slice(counts, first + 1, {window_words})"
    rarest_expr = f"""transform(sequence(0, greatest(size(counts) - {window_words}, 0)),
        first -> first + int(array_position({window_expr}, array_min({window_expr}))) - 1) AS rarest"""
    anchored = chunks.join(counts_by_chunk, "piece").selectExpr(
        "item_id", "words", rarest_expr
    )
    length_expr = (
        f"size(rarest) - size(array_remove(rarest, place)) + {window_words - 1}"
    )
    phrases = anchored.selectExpr(
        "*", "explode_outer(array_distinct(rarest)) AS place"
    ).selectExpr(
        "words[place] AS term",
        "item_id",
        f"slice(words, int(array_position(rarest, place)), {length_expr}) AS phrase",
    )
    posting_queries = term_counts.select("term").union(
        benchmark.sparkSession.range(1).select(F.lit(None).cast("binary"))
    )
    size_expr = f"""{_ROW_BYTES} + coalesce(length(term), 0) + coalesce(octet_length(item_id), 0)
        + coalesce(aggregate(phrase, 0L, (total, word) -> total + {_WORD_OVERHEAD_BYTES} + length(word)), 0)"""
    return materialize(
        phrases.unionByName(posting_queries, allowMissingColumns=True),
        n_bytes=F.sum(F.expr(size_expr)),
    )


def _chunk_items(
    batches: Iterable[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Split each item into chunks of bounded word count, overlapping so that every window fits in one chunk."""
    for batch in batches:
        item_indices, chunks = [], []
        for item_idx, data in enumerate(batch["data"]):
            words = _tokenize(data.as_py())
            for start in range(
                0,
                max(len(words) - window_words + 1, 1 if words else 0),
                _WINDOWS_PER_CHUNK,
            ):
                item_indices.append(item_idx)
                chunks.append(
                    words[start : start + _WINDOWS_PER_CHUNK + window_words - 1]
                )
        if item_indices:
            words = pa.array(chunks, pa.list_(pa.binary()))
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(item_indices), "words": words}
            )


def _search_segments(
    batches: Iterable[pa.RecordBatch], window_words: int, slop: int
) -> Iterator[pa.RecordBatch]:
    """Load one segment's posting lists at a time and stream the phrase rows that follow against them."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            run_keys = batch["segment"].to_numpy() * 2 + batch["is_phrase"].to_numpy(
                False
            )
            starts = find_run_starts(run_keys).tolist()
            yield from (
                (run_keys[start], batch[start:end])
                for start, end in zip(starts, [*starts[1:], len(run_keys)])
            )

    for run_key, run in groupby(iter_runs(), itemgetter(0)):
        run_batches = map(itemgetter(1), run)
        if run_key % 2 == 0:
            segment = _Segment(pa.concat_batches(list(run_batches)))
        else:
            yield segment.search(run_batches, window_words, slop)


class _Segment:
    """One segment's document metadata and posting lists for a benchmark's terms. Term ids follow row order."""

    def __init__(self, rows: pa.RecordBatch):
        posting_lists = rows.filter(rows["term"].is_valid())
        doc_metadata = rows.filter(rows["term"].is_null()).sort_by(
            [("first", "ascending"), ("n_words", "ascending")]
        )
        self._terms = posting_lists["term"]
        self._keys = doc_metadata[KEY]
        self._firsts = doc_metadata["first"].to_numpy()
        self._n_words = doc_metadata["n_words"].to_numpy()
        positions, counts = unpack_arrays(posting_lists["positions"], "<u4")
        postings = (
            np.repeat(np.arange(len(counts)), counts) << _POSITION_BITS | positions
        )
        self._postings = np.append(postings, np.iinfo(np.int64).max)
        # Two sentinels: one for words missing from the segment, and one for padding, which is never the rarest.
        self._counts = np.append(counts, [0, np.iinfo(np.int64).max])

    def search(
        self, batches: Iterable[pa.RecordBatch], window_words: int, slop: int
    ) -> pa.RecordBatch:
        """Return the merged matches of all windows of the phrases in `batches`."""
        item_codes: dict[str | None, int] = {}
        passages = [np.empty((3, 0), dtype=np.int64)]
        for batch in batches:
            for phrase_idx, exact, start, end in self._phrase_matches(
                batch["phrase"], window_words, slop
            ):
                matched, inverse = np.unique(phrase_idx, return_inverse=True)
                codes = [
                    item_codes.setdefault(item_id, len(item_codes))
                    for item_id in batch["item_id"].take(matched).to_pylist()
                ]
                passages.append(
                    _merge_passages(
                        np.stack(
                            [np.array(codes, np.int64)[inverse] * 2 + exact, start, end]
                        )
                    )
                )
        group, start, end = _merge_passages(np.concatenate(passages, axis=1))
        doc_idx = self._document_at(start)
        id_columns = {
            KEY: self._keys.take(doc_idx),
            "item_id": pa.array(list(item_codes), pa.string()).take(group // 2),
        }
        start, end = (np.stack([start, end]) - self._firsts[doc_idx]).astype(np.int32)
        return pa.record_batch(
            id_columns | {"start": start, "end": end, "exact": group % 2 == 1}
        )

    def _phrase_matches(
        self, phrases: pa.Array, window_words: int, slop: int
    ) -> Iterator[np.ndarray]:
        """Yield batches of (phrase index, exact, start, end) for matches contained in a single document."""
        term_ids = (
            pc.index_in(phrases.flatten(), self._terms)
            .fill_null(len(self._terms))
            .to_numpy()
        )
        lengths = phrases.value_lengths().to_numpy()
        offsets = np.arange(window_words)
        phrase_idx, window_start = expand_counts(
            np.maximum(lengths - window_words + 1, 1)
        )
        positions = ((np.cumsum(lengths) - lengths)[phrase_idx] + window_start)[
            :, None
        ] + offsets
        windows = np.where(
            offsets < lengths[phrase_idx, None],
            term_ids.take(positions, mode="clip"),
            _NO_TERM,
        )

        n_candidates = self._counts[windows].min(axis=1)
        candidate_windows = np.flatnonzero(n_candidates)
        for batch_slice in slice_by_size(
            n_candidates[candidate_windows] * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            window_idx, start, end = _find_matches(
                windows[candidate_windows[batch_slice]],
                self._postings,
                self._counts,
                slop,
            )
            matched_phrase = phrase_idx[candidate_windows[batch_slice][window_idx]]
            doc_idx = self._document_at(start)
            exact = end - start == np.minimum(lengths[matched_phrase], window_words)
            yield np.stack([matched_phrase, exact, start, end])[
                :, end <= self._firsts[doc_idx] + self._n_words[doc_idx]
            ]

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._firsts, positions, side="right") - 1


def _find_matches(
    windows: np.ndarray, postings: np.ndarray, counts: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the window index, start and end of each match. `postings` are sorted, packed (term, position) pairs."""

    def find_next_position(
        term_ids: np.ndarray, min_position: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after `min_position`, or a value above all positions if none."""
        base = term_ids.astype(np.int64) << _POSITION_BITS
        return postings[np.searchsorted(postings, base | min_position)] - base

    by_rarity = np.argsort(counts[windows], axis=1, kind="stable")
    rarest = windows[np.arange(len(windows)), by_rarity[:, 0]].astype(np.int64)
    window_idx, candidate_idx = expand_counts(counts[rarest] * (slop + 1))
    anchor_postings = postings[
        np.searchsorted(postings, rarest << _POSITION_BITS)[window_idx]
        + candidate_idx // (slop + 1)
    ]
    start = (
        anchor_postings
        - (rarest[window_idx] << _POSITION_BITS)
        - by_rarity[window_idx, 0]
        - candidate_idx % (slop + 1)
    )
    window_idx = window_idx[start >= 0]
    start = start[start >= 0]
    for offsets in by_rarity.T[1:]:
        term_ids, expected = (
            windows[window_idx, offsets[window_idx]],
            start + offsets[window_idx],
        )
        within_slop = (term_ids == _NO_TERM) | (
            find_next_position(np.maximum(term_ids, 0), expected) - expected <= slop
        )
        window_idx = window_idx[within_slop]
        start = start[within_slop]

    # Each word is within `slop` of its expected position. That does not guarantee order, so verify left to right.
    end = start
    for offset in range(windows.shape[1]):
        term_ids = windows[window_idx, offset]
        position = find_next_position(np.maximum(term_ids, 0), end)
        is_match = (term_ids == _NO_TERM) | (
            position - start - offset <= (slop if offset else 0)
        )
        window_idx = window_idx[is_match]
        start = start[is_match]
        end = np.where(term_ids == _NO_TERM, end, position + 1)[is_match]
    return window_idx, start, end


def _merge_passages(passages: np.ndarray) -> np.ndarray:
    """Merge the overlapping passages of each group; the rows of `passages` are group, start and end."""
    group, start, end = passages[:, np.lexsort((passages[1], passages[0]))]
    running_max_end = np.maximum.accumulate(group << _POSITION_BITS | end)
    run_starts = np.flatnonzero(
        (group << _POSITION_BITS | start) >= np.append(0, running_max_end)[:-1]
    )
    return np.stack(
        [group[run_starts], start[run_starts], np.maximum.reduceat(end, run_starts)]
    )
