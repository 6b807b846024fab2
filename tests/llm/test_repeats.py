import hashlib
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stepgate.llm import jobs
from stepgate.llm.repeats import find_maximal_repeats, remove_repeats
from stepgate.llm.suffix_arrays import maximal_intervals, build_suffix_array
from tests.llm.corpus import documents, edge_case_rows, random_text, read_table_rows
from tests.support import to_multiset, data_dir


def brute_force(rows, min_length):
    """Yield each document's ID, original bytes, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        data[i : i + min_length]
        for data in texts
        for i in range(len(data) - min_length + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if ngram_counts[data[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        yield doc_id, data, [(run[0], run[-1] + 1) for run in runs], bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def make_shared_passage_rows():
    rng = random.Random(1)
    passage = random_text(1, 40)
    prefixes = [random_text(100 + i, rng.randint(0, 12)) for i in range(60)]
    rows = [
        (i, prefix + passage[rng.randint(0, 30) :] + random_text(200 + i, 9))
        for i, prefix in enumerate(prefixes)
    ]
    rows += [
        (100 + i, "".join(rng.choices("ab\0", [8, 8, 1], k=150))) for i in range(20)
    ]
    periodic_texts = [
        "a" * 500,
        "xyz" * 90 + "!",
        random_text(2, 20) * 2,
        "é" * 40,
        "ũ" + "é" * 30,
    ]
    return [*rows, *enumerate(periodic_texts, 200)]


@pytest.mark.parametrize(
    ("min_length", "max_bucket"), [(40, 1024), (40, 3), (13, 1), (1, 1024)]
)
def test_removal_matches_brute_force_across_bucket_sizes(spark, min_length, max_bucket):
    rows = make_shared_passage_rows() + (
        edge_case_rows() if min_length == 40 else edge_case_rows()[:-1]
    )
    actual = remove_repeats(documents(spark, rows), min_length, max_bucket)
    expected = [
        (doc_id, spans, kept_bytes, "mine")
        for doc_id, _, spans, kept_bytes in brute_force(rows, min_length)
    ]
    assert to_multiset(
        actual.select("doc_id", "removed_spans", "kept_bytes", "data")
    ) == to_multiset(expected)


def test_preserves_repeat_one_byte_below_min_length(spark):
    long_text = random_text(1, 60, "abcdefgh")[:200]
    short_text = random_text(2, 60, "abcdefgh")[:199]
    rows = [
        (1, f"1{long_text}1"),
        (2, f"2{long_text}2"),
        (3, f"3{short_text}3"),
        (4, f"4{short_text}4"),
    ]
    actual = remove_repeats(documents(spark, rows)).select("doc_id", "n_removed")
    assert to_multiset(actual) == to_multiset([(1, 200), (2, 200), (3, 0), (4, 0)])


def test_removes_long_periodic_run_as_single_span(spark):
    text_expr = (
        "concat('<', repeat(left('=ab', int(id)), int(20000000 div id)), '>') AS text"
    )
    docs = spark.range(1, 4, numPartitions=3).selectExpr("id AS doc_id", text_expr)
    actual = remove_repeats(docs).select("doc_id", "removed_spans", "kept_bytes")
    assert to_multiset(actual) == to_multiset(
        (period, [(1, 20_000_000 // period * period + 1)], b"<>")
        for period in (1, 2, 3)
    )


def test_long_repeat_forms_single_group(spark):
    passage = random_text(1, 600)
    rows = [(1, f"1{passage}1"), (2, f"{random_text(2, 50)}2{passage}2"), (3, passage)]
    occurrences = [(1, 1), (2, len(random_text(2, 50).encode()) + 1), (3, 0)]
    assert to_multiset(find_maximal_repeats(documents(spark, rows))) == to_multiset(
        (passage.encode(), *occurrence) for occurrence in occurrences
    )


def test_groups_contain_all_occurrences(spark):
    rows = make_shared_passage_rows()[:40]
    groups = defaultdict(set)
    for repeat, doc_id, start in find_maximal_repeats(
        documents(spark, rows), 40
    ).collect():
        groups[bytes(repeat)].add((doc_id, start))
    texts = {doc_id: text.encode() for doc_id, text in rows}
    covered_offsets = defaultdict(set)
    for repeat, occurrences in groups.items():
        assert len(repeat) >= 40
        assert occurrences == {
            (d, i)
            for d, data in texts.items()
            for i in range(len(data))
            if data.startswith(repeat, i)
        }
        assert len(occurrences) > 1
        for doc_id, start in occurrences:
            covered_offsets[doc_id].update(range(start, start + len(repeat)))
    for doc_id, _, spans, _ in brute_force(rows, 40):
        assert covered_offsets[doc_id] == {i for span in spans for i in range(*span)}


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("ab\0", min_size=2, max_size=12).map(str.encode), min_size=1, max_size=5
    )
)
def test_suffix_array_scan_finds_exactly_the_maximal_repeats(chunks):
    occurrences = defaultdict(set)
    for chunk_index, chunk in enumerate(chunks):
        for start in range(len(chunk)):
            for end in range(start + 2, len(chunk) + 1):
                occurrences[chunk[start:end]].add((chunk_index, start))

    def is_diverse(repeat, offset):
        adjacent_bytes = [
            chunks[n][i + offset : i + offset + 1] if i + offset >= 0 else b""
            for n, i in occurrences[repeat]
        ]
        return b"" in adjacent_bytes or len(set(adjacent_bytes)) > 1

    expected = {
        r: p
        for r, p in occurrences.items()
        if len(p) > 1 and is_diverse(r, -1) and is_diverse(r, len(r))
    }
    suffix_array = build_suffix_array(chunks, 2)
    actual = {}
    for length, first, end in maximal_intervals(suffix_array, 2):
        positions = list(
            zip(
                suffix_array.piece[first:end].tolist(),
                suffix_array.offset[first:end].tolist(),
            )
        )
        actual[chunks[positions[0][0]][positions[0][1] :][:length]] = set(positions)
    assert actual == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, data, spans, kept_bytes in brute_force(
            read_table_rows("documents", "doc_id", "text"), 200
        )
    ]
    assert to_multiset(
        jobs.repeated_bytes_report(spark, data_dir("sf0.01"))
    ) == to_multiset(expected)
