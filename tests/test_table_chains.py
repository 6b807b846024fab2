"""Test that stored table schemas propagate through deep job chains in a small number of passes."""

import json

import pytest

from stepgate import Job, Source, Step, config_frame, warn
from stepgate.jobs.configs.flow import draft_condition_check
from stepgate.operators import graph
from stepgate.plans import outputs
from stepgate.sources.files import read_table
from tests.support import to_multiset, data_dir, frame

CATALOG_SCHEMA = "table_name STRING, column_name STRING, data_type STRING"
TAG_COLUMNS = [("foo_column", "STRING"), ("bar_column", "STRING")]


@pytest.fixture
def writes(monkeypatch):
    """Count the intermediate results that are written."""
    save_calls, original_save = [], graph.save
    for module in (graph, outputs):
        monkeypatch.setattr(
            module,
            "save",
            lambda *args, **kwargs: save_calls.append(1)
            or original_save(*args, **kwargs),
        )
    return save_calls


def copy(target, source, *rules):
    return Job(
        target, [Step(f"a.b.{target}", [Source(f"a.b.{source}")], rules=list(rules))]
    )


def union(target, left, right):
    sources = [Source(f"a.b.{left}", "df1"), Source(f"a.b.{right}", "df2")]
    return Job(
        target,
        [
            Step(
                f"a.b.{target}",
                sources,
                "dummy_transformation",
                '{"foo": "x", "bar": "y"}',
            )
        ],
    )


def make_key_counts_job(target, source, key):
    arguments = json.dumps({"primary_key_column": key})
    return Job(
        target,
        [
            Step(
                f"a.b.{target}",
                [Source(f"a.b.{source}")],
                "with_primary_key_counts",
                arguments,
            )
        ],
    )


def test_values_are_inherited_only_by_nodes_that_reach_a_root(spark):
    parents = {2: 1, 3: 2, 4: 3, 5: 2, 6: 7, 7: 8, 8: 6, 9: 6, 10: 99, 11: 10, 12: 12}
    rows = [(node, parent, None) for node, parent in parents.items()] + [
        (n, None, f"v{n}") for n in (1, 3, 7, 10)
    ]
    result_df = graph.collect_ancestor_values(
        frame(spark, "node INT, parent INT, value STRING", rows)
    ).rows
    assert to_multiset(result_df) == to_multiset(
        [*((node, "v1") for node in range(1, 6)), (3, "v3"), (4, "v3")]
    )


def test_chain_of_300_jobs_needs_few_intermediate_writes(spark, writes):
    catalog_rows = [("a.b.t0", "Id", "INT"), ("a.b.side", "extra", "DATE")]
    jobs = [
        union("t100", "t99", "side") if n == 100 else copy(f"t{n}", f"t{n - 1}")
        for n in range(1, 301)
    ]
    jobs += [
        make_key_counts_job("counted", "t300", "extra"),
        copy("report", "counted"),
        make_key_counts_job("keyless", "t99", "extra"),
    ]
    jobs += [
        copy("after", "keyless"),
        copy("ping", "pong"),
        union("pong", "ping", "t9"),
        union("half", "t9", "gone"),
    ]
    result_df = outputs.with_stored_tables(
        frame(spark, CATALOG_SCHEMA, catalog_rows), config_frame(spark, jobs)
    )

    expected = [(f"a.b.t{n}", "id", "INT") for n in range(1, 301)]
    expected += [
        (f"a.b.t{n}", *column)
        for n in range(100, 301)
        for column in [("extra", "DATE"), *TAG_COLUMNS]
    ]
    for table in ("a.b.counted", "a.b.report"):
        expected += [(table, "extra", "DATE"), (table, "count", "BIGINT")]
    assert to_multiset(result_df) == to_multiset(catalog_rows + expected)
    assert len(writes) <= 30


def test_deep_chain_in_draft_configs_is_fully_resolved(spark, writes):
    tables = ("catalog_columns", "fleet_configs", "draft_configs")
    catalog_df, fleet_df, drafts_df = (
        read_table(spark, data_dir("sf0.1"), table) for table in tables
    )
    result_df = outputs.with_stored_tables(
        outputs.with_declared_tables(catalog_df, fleet_df), drafts_df
    )
    resolved_tables = {
        name for (name,) in result_df.select("table_name").distinct().collect()
    }
    targets = drafts_df.selectExpr(
        "explode(steps.target.fully_qualified_name)"
    ).collect()
    relay_tables = {name.lower() for (name,) in targets if ".relay_" in name}
    assert len(relay_tables) > 100 and relay_tables <= resolved_tables
    assert len(writes) <= 30


def test_readers_of_multi_writer_table_get_only_requested_columns(spark):
    catalog_rows = [
        (f"a.b.raw{n}", name, "INT") for n in range(40) for name in (f"own{n}", "Id")
    ]
    catalog_rows += [("a.b.unasked", "other", "INT")]
    jobs = [copy("inbox", f"raw{n}") for n in range(40)] + [
        copy(f"reader{n}", "inbox") for n in range(40)
    ]
    jobs += [
        make_key_counts_job("counted", "reader0", "own3"),
        copy("plain", "unasked"),
    ]
    requested_columns_df = frame(spark, "name STRING", [("id",)])
    result_df = outputs.with_stored_tables(
        frame(spark, CATALOG_SCHEMA, catalog_rows),
        config_frame(spark, jobs),
        requested_columns_df,
    )

    def get_column_names(table):
        return sorted(
            row.column_name
            for row in result_df.filter(
                result_df.table_name == f"a.b.{table}"
            ).collect()
        )

    assert get_column_names("reader7") == [
        outputs._OTHER_COLUMNS_PLACEHOLDER,
        "id",
        "own3",
    ]
    assert get_column_names("counted") == ["count", "own3"]
    assert get_column_names("plain") == [outputs._OTHER_COLUMNS_PLACEHOLDER]


def test_drafts_are_validated_against_tables_of_running_jobs(spark, tmp_path):
    rules = warn("sound", "id > 0"), warn("typo", "idd > 0"), warn("number", "id + 1")
    tables = {
        "catalog_columns": frame(spark, CATALOG_SCHEMA, [("a.b.raw", "id", "INT")]),
        "fleet_configs": config_frame(
            spark, [copy("clean", "raw", warn("not a draft", "nothing > 0"))]
        ),
        "draft_configs": config_frame(
            spark, [copy("trial", "clean"), copy("report", "trial", *rules)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = draft_condition_check(spark, str(tmp_path)).select(
        "rule_name", "problem"
    )
    assert to_multiset(result_df) == to_multiset(
        [("typo", "unknown_column"), ("number", "not_boolean")]
    )


@pytest.mark.parametrize(
    "most_tables, sizes", [(1_000_000, [501, 1, 1, 0]), (1, [501, 502, 503, 0])]
)
def test_later_passes_prune_unreferenced_tables(spark, monkeypatch, most_tables, sizes):
    row_counts = []
    original_new_columns = outputs._new_columns
    monkeypatch.setattr(
        outputs,
        "_new_columns",
        lambda *args: row_counts.append(args[1].count()) or original_new_columns(*args),
    )
    monkeypatch.setattr(outputs, "_MOST_BROADCAST_TABLES", most_tables)
    catalog_rows = [
        ("a.b.t0", "id", "INT"),
        *((f"a.b.idle{n}", "id", "INT") for n in range(500)),
    ]
    configs_df = config_frame(spark, [copy(f"t{n + 1}", f"t{n}") for n in range(3)])
    result_df = outputs.with_stored_tables(
        frame(spark, CATALOG_SCHEMA, catalog_rows), configs_df
    )
    assert to_multiset(result_df) == to_multiset(
        catalog_rows + [(f"a.b.t{n}", "id", "INT") for n in (1, 2, 3)]
    )
    assert row_counts == sizes
