"""Corpus-wide deduplication of multi-line blocks using content-defined chunking.

A rolling hash is computed over a document's line hashes, and a chunk ends at each local minimum.
Boundaries therefore depend only on nearby lines: a block is split the same way wherever it appears, and
an inserted line affects only nearby chunks. Every chunk has multiple lines, so a common single line,
such as a closing brace, is never removed on its own. Where identical lines keep the hash constant,
the run is split into minimum-size chunks, counted from its start.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.functions.columns import column, let
from stepgate.llm.documents import (
    KEY,
    doc_key,
    materialize,
    text,
    unique_column_name,
    with_struct_fields,
)
from stepgate.llm.expressions import positions, prefix_scan
from stepgate.operators.joins import lookup
from stepgate.sources.storage import scratch_scope


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window_lines: int = 2
) -> DataFrame:
    """Remove chunks from `text` that already occur in a document with a lower id or earlier in the same document.

    A chunk has at least `min_lines` non-blank lines, and about twice as many on average.
    The rolling hash spans `window_lines` lines. Hash matches only identify candidates, which are then
    compared byte by byte. The texts are shuffled once. Adds `n_lines`, `n_removed_lines` and
    `removed_chunks`, the indices of the removed chunks within the document.

    A null text stays null; null and empty texts have zero lines. Ties on id are broken by a hash of the
    text, and null ids sort first. Duplicate rows count as one document and get the same result. Long texts
    are chunked in full, in roughly linear time. Empty input returns an empty DataFrame.
    """
    if min_lines < 2 or window_lines < 1:
        raise ValueError("min_lines must be at least 2, and window_lines at least 1")

    def apply_to_chunks(func: Callable[[Column], Column]) -> Column:
        return let(_split_into_chunks(min_lines, window_lines), func)

    def hash_chunks(chunks: Column) -> Column:
        return F.transform(
            chunks,
            lambda lines: F.when(
                _count_non_blank(lines) >= min_lines, F.xxhash64(_join_lines(lines))
            ),
        )

    def extract_candidates(chunks: Column) -> Column:
        return F.transform(
            "numbers",
            lambda i: F.struct(
                i.alias("number"), _join_lines(chunks[i]).alias("chunk")
            ),
        )

    with scratch_scope() as scratch:
        hashes = docs.select(
            doc_key().alias(KEY),
            F.posexplode(apply_to_chunks(hash_chunks)).alias("number", "hash"),
        )
        hashes = materialize(hashes.filter(F.col("hash").isNotNull())).rows
        duplicate_hashes = (
            hashes.groupBy("hash").count().filter("count > 1").select("hash")
        )
        candidates = lookup(hashes, duplicate_hashes, "hash", "left_semi").groupBy(KEY)
        candidates = scratch.keep(
            materialize(
                candidates.agg(F.sort_array(F.collect_set("number")).alias("numbers"))
            )
        ).rows

    # Both joins take each row as one struct, with a join key that needs no cast, so they share one shuffle.
    # Each reads directly from that shuffle, which lets Spark split a partition skewed by a heavily duplicated row.
    keyed_docs = docs.select(
        doc_key().cast(candidates.schema[KEY].dataType).alias(KEY),
        F.struct("*").alias("row"),
    )
    row = let(F.col("row"), lambda x: x)
    candidate_docs = keyed_docs.join(candidates, KEY).select(
        KEY, "numbers", row["text"].alias("text")
    )
    chunk_groups = candidate_docs.select(
        KEY, F.inline(apply_to_chunks(extract_candidates))
    ).groupBy("chunk")
    first_occurrences = chunk_groups.agg(F.min(F.struct(KEY, "number")).alias("first"))
    retained = (
        first_occurrences.select("first.*")
        .groupBy(KEY)
        .agg(F.collect_set("number").alias("staying"))
    )
    duplicate_indices = F.array_except(
        "numbers", F.coalesce("staying", F.array())
    ).alias("going")
    removals = lookup(candidates, retained, KEY).select(KEY, duplicate_indices)
    row_col = unique_column_name(docs, "row")
    removed = F.coalesce("going", F.array()).alias("removed_chunks")
    annotated = keyed_docs.join(removals, KEY, "left").select(
        row.alias(row_col), removed
    )
    input_columns = [
        column(row_col)[name].alias(name)
        for name in docs.columns
        if name.lower() != "removed_chunks"
    ]

    def build_result(remaining_text: Column, n_removed: Column) -> Column:
        n_lines = F.when(text() == "", 0).otherwise(F.size(F.split(text(), "\n")))
        return F.struct(
            remaining_text.alias("text"),
            n_lines.alias("n_lines"),
            n_removed.alias("n_removed_lines"),
        )

    def rebuild(chunks: Column) -> Column:
        retained_indices = F.array_except(
            positions(0, F.size(chunks)), "removed_chunks"
        )
        n_removed = F.aggregate(
            "removed_chunks", F.lit(0), lambda acc, i: acc + F.size(chunks[i])
        )
        return build_result(
            _join_lines(F.flatten(F.transform(retained_indices, lambda i: chunks[i]))),
            n_removed,
        )

    result = F.when(F.size("removed_chunks") > 0, apply_to_chunks(rebuild)).otherwise(
        build_result(F.col("text"), F.lit(0))
    )
    return with_struct_fields(
        annotated.select(*input_columns, "removed_chunks"), result
    )


def _join_lines(lines: Column) -> Column:
    return F.array_join(lines, "\n")


def _count_non_blank(lines: Column) -> Column:
    return F.size(F.filter(lines, lambda line: line.rlike(r"\S")))


def _split_into_chunks(min_lines: int, window_lines: int) -> Column:
    """Return the text as an array of chunks, each an array of lines. Blank lines do not affect chunk boundaries."""

    def build_chunks(lines: Column, non_blank_indices: Column) -> Column:
        def find_chunk_ends(hashes: Column) -> Column:
            def is_minimum(i: Column) -> Column:
                return reduce(
                    and_,
                    (
                        hashes[i] < hashes[i + d]
                        for d in range(1 - min_lines, min_lines)
                        if d
                    ),
                )

            def find_ends_with_runs(run_starts: Column) -> Column:
                def is_run_split(i: Column) -> Column:
                    return ((i - run_starts[i] + 1) % min_lines == 0) & (
                        run_starts[i + min_lines - 1] == run_starts[i]
                    )

                return F.filter(candidates, lambda i: is_minimum(i) | is_run_split(i))

            candidates = positions(min_lines - 1, F.size(hashes) - min_lines)
            change_indices = F.transform(
                hashes, lambda x, i: F.when(x == F.get(hashes, i - 1), 0).otherwise(i)
            )
            has_run = F.exists(candidates, lambda i: hashes[i] == hashes[i + 1])
            with_runs = F.when(
                has_run,
                let(prefix_scan(change_indices, F.greatest), find_ends_with_runs),
            )
            return F.transform(
                with_runs.otherwise(F.filter(candidates, is_minimum)),
                lambda i: non_blank_indices[i] + 1,
            )

        def split_at(ends: Column) -> Column:
            starts = F.array_prepend(ends, 0)
            stops = F.array_append(ends, F.size(lines))
            return F.zip_with(
                starts,
                stops,
                lambda a, b: F.transform(positions(a, b), lambda i: lines[i]),
            )

        line_hashes = F.transform(non_blank_indices, lambda i: F.xxhash64(lines[i]))
        window_hashes = let(
            line_hashes, lambda hashes: _rolling_hashes(hashes, window_lines)
        )
        return let(let(window_hashes, find_chunk_ends), split_at)

    def chunk_lines(lines: Column) -> Column:
        non_blank_indices = F.filter(
            positions(0, F.size(lines)), lambda i: lines[i].rlike(r"\S")
        )
        return let(non_blank_indices, lambda indices: build_chunks(lines, indices))

    return let(F.split(text(), "\n"), chunk_lines)


def _rolling_hashes(hashes: Column, window_lines: int) -> Column:
    """Return each window's cyclic polynomial hash (Buzhash): the XOR of its hashes, each rotated by its lag."""

    def rotate_left(i: Column, lag: int) -> Column:
        value = F.coalesce(F.get(hashes, i - lag), F.lit(0))
        return F.shiftleft(value, lag).bitwiseOR(F.shiftrightunsigned(value, 64 - lag))

    def hash_window(current_hash: Column, i: Column) -> Column:
        return reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_left(i, lag)),
            range(1, window_lines),
            current_hash,
        )

    return F.transform(hashes, hash_window)
