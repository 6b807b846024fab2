import random
import re

import pytest

from stepgate.jobs import get_reference_sql
from stepgate.llm import jobs
from stepgate.llm.decontamination import (
    build_index,
    detect_contamination,
    drop_contaminated,
    search,
)
from stepgate.session import session_settings
from stepgate.sources.storage import save
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import assert_matches_sql, to_multiset, data_dir, frame

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )


def matches(text, item, width, slop):
    words, terms = tokenize(text), tokenize(item)
    for window in (
        [terms[i : i + width] for i in range(max(len(terms) - width + 1, 1))]
        if terms
        else []
    ):
        for start in (i for i, word in enumerate(words) if word == window[0]):
            remaining = iter(
                enumerate(words[start : start + len(window) + slop], start)
            )
            positions = [
                next((i for i, word in remaining if word == term), None)
                for term in window
            ]
            if None not in positions:
                yield start, positions[-1] + 1, positions[-1] + 1 - start == len(window)


@pytest.mark.parametrize("broadcast_bytes", [70, 1 << 20])
@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_batches(
    spark, slop, broadcast_bytes
):
    rng = random.Random(slop)
    rows = [
        (i, " ".join(rng.choices("aabbcde", k=rng.randint(0, 25)))) for i in range(60)
    ]
    items = [
        (i, " ".join(rng.choices("abcdef", k=rng.randint(2, 8)))) for i in range(14)
    ]
    index = save(build_index(documents(spark, rows), segment_bytes=300)).rows
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = search(
            index, frame(spark, ITEM_SCHEMA, items), 4, slop, broadcast_bytes
        ).collect()
    expected = {
        (doc_id, str(item_id), position, exact)
        for doc_id, text in rows
        for item_id, item in items
        for start, end, exact in matches(text, item, 4, slop)
        for position in range(start, end)
    }
    assert {
        (r.doc_key.doc_id, r.item_id, i, r.exact)
        for r in actual
        for i in range(r.start, r.end)
    } == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 64 << 20])
def test_large_benchmark_scans_index_once_and_long_item_yields_one_span(
    spark, broadcast_bytes
):
    long_item = " ".join(f"w{number * number % 997}" for number in range(1000))
    items = [
        (0, long_item),
        *(
            (i, " ".join(f"item{i}x{word}" for word in range(30)))
            for i in range(1, 2000)
        ),
    ]
    saved_index = save(
        build_index(
            documents(
                spark, [(1, f"two more {long_item}"), (2, items[7][1]), (3, "clean")]
            )
        )
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    index = saved_index.rows.mapInArrow(count_rows, saved_index.rows.schema)
    actual = search(
        index, frame(spark, ITEM_SCHEMA, items), broadcast_bytes=broadcast_bytes
    )
    assert to_multiset(
        actual.select("doc_key.doc_id", "item_id", "start", "end")
    ) == to_multiset([(1, "0", 2, 1002), (2, "7", 0, 30)])
    assert rows_read.value == saved_index.n_rows


def test_handles_edge_case_rows_and_items(spark):
    item = random_text(1, 14)
    rows = [
        (1, f"{random_text(2, 5)} {item.upper().replace('É', 'é').replace(' ', ', ')}"),
        (2, " ".join(item.split()[:9])),
    ]
    rows += [(3, "a Short-item here"), (4, "short"), (5, "item"), *edge_case_rows()]
    items = [
        (10, item),
        (9, item),
        (9, item),
        (2, "short item"),
        (3, ""),
        (4, None),
        (None, random_text(903, 70)[:90]),
    ]
    expected = []
    for doc_id, text in rows:
        spans = {
            (i, start, end)
            for i, item in items
            for start, end, _ in matches(text, item, 10, 0)
        }
        hit_positions = {
            position for _, start, end in spans for position in range(start, end)
        }
        expected.append(
            (
                doc_id,
                len(tokenize(text)),
                len(hit_positions),
                sorted({str(i) for i, _, _ in spans if i is not None}),
            )
        )
    docs = documents(spark, rows)
    benchmark = frame(spark, ITEM_SCHEMA, items)
    assert to_multiset(
        detect_contamination(docs, benchmark).select(
            "doc_id", "n_words", "n_hit", "item_ids"
        )
    ) == to_multiset(expected)
    assert expected[0] == (1, 19, 14, ["10", "9"])

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        row for row, report in zip(rows, expected) if not report[2]
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, []), frame(spark, ITEM_SCHEMA, [(1, "a b")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, edge_case_rows()[:4]), frame(spark, ITEM_SCHEMA, [])
        ).count()
        == 4
    )


def test_report_matches_reference_sql(spark):
    actual = jobs.contamination_report(spark, data_dir("sf0.01")).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_matches_sql(
        actual, get_reference_sql(jobs.contamination_report), data_dir("sf0.01")
    )
