from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stepgate.llm import jobs
from stepgate.sources.files import read_table
from stepgate.sources.storage import save, scratch_scope
from tests.llm.corpus import documents, edge_case_rows
from tests.support import to_multiset, data_dir


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_processes_previous_stage_output(spark):
    input_dir = data_dir("sf0.01")
    docs = read_table(spark, input_dir, "documents")
    results = [docs]
    for _, apply in corpus_pipeline.STAGES:
        results.append(save(apply(spark, results[-1], input_dir)).rows)
    assert all(result.columns == docs.columns for result in results[:-1])
    input_ids, filtered_ids, deduped_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        map(ids, results)
    )
    assert (
        input_ids
        > filtered_ids
        > deduped_ids
        > decontaminated_ids
        > mixed_ids
        == sharded_ids
    )
    assert filtered_ids == ids(jobs.quality_report(spark, input_dir).filter("kept"))
    assert decontaminated_ids == deduped_ids - ids(
        jobs.contamination_report(spark, input_dir).filter("contaminated")
    )
    assert results[2].select("text").distinct().count() == len(deduped_ids)

    word_counts = Counter(
        dict(
            results[4]
            .groupBy("lang")
            .agg(F.sum(F.size(F.split("text", r"\s+"))))
            .collect()
        )
    )
    assert {
        lang: n / word_counts.total() for lang, n in word_counts.items()
    } == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=0.05)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("apply", [apply for _, apply in corpus_pipeline.STAGES])
def test_every_stage_handles_edge_case_rows(spark, apply, rows):
    docs = documents(spark, rows)
    result = apply(spark, docs, data_dir("sf0.001"))
    assert set(docs.columns) <= set(result.columns)
    assert set(map(tuple, result.select("doc_id", "text").collect())) <= set(rows)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [0, 1, 2, 8, 9]),
        ("simhash_near_dedup", [1, 2, 4, 8]),
        ("benchmark_decontamination", [6]),
        ("mixing", []),
        ("sharding", []),
    ],
)
def test_each_stage_drops_expected_edge_case_rows_without_labels(
    spark, tmp_path, name, dropped
):
    for table in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{data_dir('sf0.001')}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    pq.write_table(
        pa.table({"item_id": [1], "text": [edge_case_rows()[6][1]]}),
        tmp_path / "benchmark.parquet",
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, edge_case_rows()), str(tmp_path)
    )
    expected = [
        (*row, "mine")
        for position, row in enumerate(edge_case_rows())
        if position not in dropped
    ]
    assert to_multiset(result.select("doc_id", "text", "copies")) == to_multiset(
        expected
    )


def test_run_cleans_up_intermediate_checkpoints(spark, tmp_path, checkpoints_in):
    session = checkpoints_in(tmp_path)
    with scratch_scope():
        assert (
            corpus_pipeline.run(session, data_dir("sf0.001")).filter("slot = 0").count()
            == 8
        )
        assert len(list((tmp_path / "stepgate").iterdir())) == 1
    assert not list((tmp_path / "stepgate").iterdir())
