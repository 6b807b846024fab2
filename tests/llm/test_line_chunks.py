import random
from ctypes import c_int64
from itertools import pairwise

from xxhash import xxh64_intdigest

from stepgate.llm import jobs
from stepgate.llm.line_chunks import _split_into_chunks, remove_repeated_chunks
from stepgate.sources.files import read_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    rows_per_task,
    count_shuffles,
    read_table_rows,
    make_skewed_df,
)
from tests.support import to_multiset, data_dir


def random_lines(seed, n):
    return [random_text(1000 * seed + i, 4) for i in range(n)]


def compute_chunks(spark, rows):
    chunk_rows = (
        documents(spark, rows, clashing=False)
        .select("doc_id", _split_into_chunks(2, 2).alias("chunks"))
        .collect()
    )
    return dict(chunk_rows)


def reference_chunks(text):
    lines = text.split("\n")
    nonblank_indices = [
        index for index, line in enumerate(lines) if line.encode().strip()
    ]
    hashes = [0, *(xxh64_intdigest(lines[index], 42) for index in nonblank_indices)]
    rolling_hashes = [
        c_int64(curr ^ (prev << 1 | prev >> 63)).value
        for prev, curr in pairwise(hashes)
    ]
    boundaries, run_length = [0], 1
    for i in range(1, len(rolling_hashes) - 2):
        run_length = run_length + 1 if rolling_hashes[i] == rolling_hashes[i - 1] else 1
        if rolling_hashes[i - 1] > rolling_hashes[i] < rolling_hashes[i + 1] or (
            run_length % 2 == 0 and rolling_hashes[i] == rolling_hashes[i + 1]
        ):
            boundaries.append(nonblank_indices[i] + 1)
    return [lines[start:end] for start, end in pairwise([*boundaries, len(lines)])]


def brute_force(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        retained_lines = []
        for chunk in reference_chunks(text):
            if (
                tuple(chunk) not in seen
                or sum(bool(line.strip()) for line in chunk) < 2
            ):
                retained_lines += chunk
            seen.add(tuple(chunk))
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


def test_removal_matches_brute_force(spark):
    rng = random.Random(3)
    pool = [*random_lines(1, 4), ""]
    rows = [
        (i, "\n".join(rng.choices(pool, k=rng.randint(1, 30))) + "x") for i in range(80)
    ]
    actual = remove_repeated_chunks(documents(spark, rows)).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert to_multiset(actual) == to_multiset(brute_force(rows))


def test_removes_shifted_duplicate_block_but_keeps_single_common_line(spark):
    block = random_lines(1, 60)
    rows = [
        (
            i,
            "\n".join(
                [
                    *random_lines(10 + i, 3 + i),
                    *block,
                    *random_lines(20 + i, 5),
                    "The end",
                ]
            ),
        )
        for i in range(5)
    ]
    actual = dict(
        remove_repeated_chunks(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert actual[0] == rows[0][1]
    for doc_id, text in rows[1:]:
        retained_lines = actual[doc_id].split("\n")
        assert [line for line in retained_lines if line not in block] == [
            line for line in text.split("\n") if line not in block
        ]
        assert sum(line in block for line in retained_lines) <= 10


def test_every_chunk_has_at_least_two_lines(spark):
    [chunks] = compute_chunks(spark, [(1, "\n".join(random_lines(1, 20_000)))]).values()
    assert min(map(len, chunks)) == 2
    assert 2.8 < 20_000 / len(chunks) < 3.2


def test_run_of_identical_lines_is_chunked_and_deduplicated(spark):
    rows = [
        (
            i,
            "\n".join(
                [
                    *random_lines(i, i + 1),
                    *["the same line"] * 500,
                    *random_lines(10 + i, 2),
                ]
            ),
        )
        for i in range(5)
    ]
    actual = (
        remove_repeated_chunks(documents(spark, rows))
        .select("doc_id", "text", "n_removed_lines")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(brute_force(rows))
    assert min(row.n_removed_lines for row in actual) > 490


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "a\nb"),
        (3, "\n\n\n"),
        (4, "\n\n\n"),
    ]
    actual = remove_repeated_chunks(documents(spark, rows)).select(
        "doc_id", "text", "numbers"
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, "" if doc_id == 2 else text, "mine") for doc_id, text in rows
    )
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark):
    actual = jobs.documents_without_repeated_lines(spark, data_dir("sf0.01")).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert to_multiset(actual) == to_multiset(
        brute_force(read_table_rows("documents", "doc_id", "text"))
    )


def test_skewed_input_is_distributed_across_tasks(spark):
    task_row_counts = rows_per_task(
        remove_repeated_chunks(make_skewed_df(spark, "\n".join(random_lines(1, 100))))
    )
    assert sum(task_row_counts) == 4000
    assert max(task_row_counts) < 1000


def test_texts_are_shuffled_once(spark):
    deduped_df = remove_repeated_chunks(
        read_table(spark, data_dir("sf0.001"), "documents")
    )
    assert count_shuffles(deduped_df, "row") == 1
