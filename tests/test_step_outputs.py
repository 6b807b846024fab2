import json
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stepgate import Job, Source, Step, TargetType, config_frame, warn
from stepgate.functions.column_lists import parse_column_list
from stepgate.jobs.configs.flow import (
    column_propagation,
    config_condition_check,
    config_schema_check,
)
from stepgate.operators.rules import is_sql_expression
from stepgate.plans import conditions
from stepgate.plans.conditions import check_conditions
from stepgate.plans.outputs import check_declared_schemas
from tests.support import to_multiset, frame

CATALOG_SCHEMA = "table_name STRING, column_name STRING, data_type STRING"


def infer_output_columns(step: Step, get_columns) -> set | None:
    inputs = {source.alias: get_columns(source.name) for source in step.sources}
    if step.transformation == "donothing_transformation":
        return inputs.get("df")
    if (
        step.transformation == "dummy_transformation"
        and inputs.get("df1")
        and inputs.get("df2")
    ):
        return inputs["df1"] | inputs["df2"] | {"foo_column", "bar_column"}
    if step.transformation == "with_primary_key_counts" and inputs.get("df"):
        try:
            key = step.arguments.get("primary_key_column")
        except ValueError:
            return None
        keys = key if isinstance(key, list) else [key]
        if keys and all(
            isinstance(key, str) and key.lower() in inputs["df"] for key in keys
        ):
            return {key.lower() for key in keys} | {"count"}
    return None


def read_jobs(input_dir: str) -> list[Job]:
    rows = pq.read_table(f"{input_dir}/fleet_configs.parquet").to_pylist()
    return [
        Job(row["pipeline_id"], [Step.from_config(step) for step in row["steps"] or []])
        for row in rows
    ]


def read_catalog(input_dir: str) -> dict[str, set]:
    catalog = defaultdict(set)
    for entry in pq.read_table(f"{input_dir}/catalog_columns.parquet").to_pylist():
        catalog[entry["table_name"]].add(entry["column_name"].lower())
    return catalog


def iter_step_outputs(
    jobs: list[Job], catalog: dict[str, set], fallback=lambda step: None
):
    """Yield (pipeline ID, index, step, output columns), propagating columns through each job's steps in order."""
    for job in jobs:
        columns_by_table = dict(catalog)
        for index, step in enumerate(job.steps):
            columns = infer_output_columns(
                step,
                lambda name: (
                    None if name is None else columns_by_table.get(name.lower())
                ),
            ) or fallback(step)
            yield job.pipeline_id, index, step, columns
            if step.target is not None:
                columns_by_table[step.target.lower()] = columns


def test_column_propagation_matches_reference(spark, tables):
    outputs = iter_step_outputs(read_jobs(tables), read_catalog(tables))
    expected = [
        (pipeline_id, index, name)
        for pipeline_id, index, _, columns in outputs
        for name in columns or ()
    ]
    assert to_multiset(column_propagation(spark, tables)) == to_multiset(expected)


def test_conditions_are_validated_against_step_output_columns(spark):
    catalog_rows = [
        ("a.b.t", "Id", "BIGINT"),
        ("a.b.t", "unit price", "DECIMAL(9,2)"),
        ("a.b.t", "geo", "STRUCT<lat: DOUBLE>"),
        ("a.b.t", "tags", "ARRAY<STRING>"),
        ("a.b.t", "day", "DATE"),
        ("a.b.t", "odd", "NOSUCHTYPE"),
        ("a.b.u", "state", "STRING"),
        ("a.b.u", "day", "TIMESTAMP"),
    ]
    table_cases = {
        "ID > 0 AND `unit price` BETWEEN -1 AND 2.5": None,
        "geo.lat < 90 AND exists(tags, tag -> tag = 'it''s gone')": None,
        "day >= DATE '2025-01-01' - INTERVAL 1 DAY": None,
        "id IN (1, 2, 3) -- it's a comment": None,
        "odd > 0": "unchecked",
        "": "empty",
        None: "empty",
        "id >": "syntax",
        "id IN (1, 2": "syntax",
        "day = DATE '2025-13-45'": "syntax",
        "state = 'id'": "unknown_column",
        "geo.lon > 0": "unknown_column",
        "nosuch(id)": "unknown_function",
        "id + 1": "not_boolean",
        "tags > 5": "wrong_types",
        "max(id) > 0": "invalid",
    }
    union_cases = {
        "state IN ('x', 'y') AND foo_column <> '' AND year(day) > 2000": None,
        "count <= 1": "unknown_column",
    }
    key_count_cases = {
        "count <= 1 AND state IS NOT NULL": None,
        "id > 0": "unknown_column",
    }
    unknown_schema_cases = {
        "anything > 0": "unchecked",
        "anything >": "syntax",
        "1 + 1": "not_boolean",
        "1 < 2": None,
    }
    declared_schema_cases = {"n > 0": None, "id > 0": "unknown_column"}
    cases_by_step = [
        table_cases,
        union_cases,
        key_count_cases,
        unknown_schema_cases,
        declared_schema_cases,
    ]
    rules = [
        [warn("rule", condition) for condition in cases] for cases in cases_by_step
    ]
    view = TargetType.TEMPORARY_VIEW
    key_kwargs = json.dumps({"primary_key_column": "State"})
    steps = [
        Step("first", [Source("A.B.T")], target_type=view, rules=rules[0]),
        Step(
            "both",
            [Source("first", "df1"), Source("a.b.u", "df2")],
            "dummy_transformation",
            None,
            view,
            rules[1],
        ),
        Step(
            "x.y.keys",
            [Source("both")],
            "with_primary_key_counts",
            key_kwargs,
            rules=rules[2],
        ),
        Step("x.y.mine", [Source("both")], "mine", rules=rules[3]),
        Step("x.y.typed", [Source("both")], "mine", rules=rules[4], schema="N INT"),
    ]
    catalog_df = frame(spark, CATALOG_SCHEMA, catalog_rows)
    findings_df = check_conditions(
        config_frame(spark, [Job("job", steps)] * 2), catalog_df
    )
    expected = [
        (index, condition, problem)
        for index, cases in enumerate(cases_by_step)
        for condition, problem in cases.items()
        if problem
    ]
    assert to_multiset(
        findings_df.select("step_index", "condition", "problem")
    ) == to_multiset(expected * 2)


def test_conditions_are_validated_across_jobs_once_per_pattern(spark, monkeypatch):
    calls = []
    original = conditions._CaseChecker.__call__
    monkeypatch.setattr(
        conditions._CaseChecker,
        "__call__",
        lambda *args: calls.append(args) or original(*args),
    )
    rules = [
        warn("rule", f"{name}{i} > {i}") for name in ("c", "typo") for i in range(50)
    ] + [warn("sum", "c1 + c2")]
    jobs = [
        Job(
            f"job{i}",
            [Step(f"x.y.t{i + 1}", [Source(f"x.y.t{i}")], rules=rules * (i == 2))],
        )
        for i in range(3)
    ]
    catalog_df = frame(
        spark, CATALOG_SCHEMA, [("x.y.t0", f"c{i}", "INT") for i in range(50)]
    )
    findings = check_conditions(config_frame(spark, jobs), catalog_df).collect()
    assert to_multiset((row.problem,) for row in findings) == to_multiset(
        [("unknown_column",)] * 50 + [("not_boolean",)]
    )
    assert all(row.condition.split()[0] in row.detail for row in findings)
    assert len(calls) == 3


def test_conditions_differing_only_in_literals_or_unknown_identifiers_are_validated_once(
    spark, monkeypatch
):
    calls = []
    original = conditions._CaseChecker.__call__
    monkeypatch.setattr(
        conditions._CaseChecker,
        "__call__",
        lambda *args: calls.append(args) or original(*args),
    )
    templates = {
        "state = {}": "unknown_column",
        "state = '{}": "syntax",
        "'{}' <> ''": None,
        "array_contains(tags, '{}')": None,
        "array_contains(state, '{}')": "wrong_types",
        "props['{}'] IS NOT NULL": None,
    }
    templated_cases = {
        template.format(f"word{n}"): problem
        for template, problem in templates.items()
        for n in range(30)
    }
    distinct_cases = {
        "geo['lat'] > 0": None,
        "geo['lon'] > 0": "unknown_column",
        "state = current_user": None,
    }
    column_types = {
        "state": "STRING",
        "tags": "ARRAY<STRING>",
        "props": "MAP<STRING, INT>",
        "geo": "STRUCT<lat: INT>",
    }
    step = Step(
        "x.y.t",
        [Source("a.b.t")],
        rules=[
            warn("rule", condition) for condition in templated_cases | distinct_cases
        ],
    )
    catalog_df = frame(
        spark, CATALOG_SCHEMA, [("a.b.t", *column) for column in column_types.items()]
    )
    findings_df = check_conditions(
        config_frame(spark, [Job("job", [step])]), catalog_df
    )
    expected = [
        (condition, problem)
        for condition, problem in (templated_cases | distinct_cases).items()
        if problem
    ]
    assert to_multiset(findings_df.select("condition", "problem")) == to_multiset(
        expected
    )
    details = dict(findings_df.select("condition", "detail").collect())
    assert "`word7`" in details["state = word7"]
    assert "array_contains(state, word7)" in details["array_contains(state, 'word7')"]
    assert len(calls) == len(templates) + len(distinct_cases)


def test_declared_schemas_are_compared_with_outputs_within_and_across_jobs(spark):
    catalog_df = frame(
        spark, CATALOG_SCHEMA, [("a.b.t", "Id", "INT"), ("a.b.t", "v", "INT")]
    )
    external_sources = [Source("a.b.t")]
    steps = [
        Step("x.y.fits", external_sources, schema="V BIGINT, id BIGINT"),
        Step("x.y.differs", external_sources, schema="id INT, gone STRING"),
        Step(
            "view",
            external_sources,
            target_type=TargetType.TEMPORARY_VIEW,
            schema="ignored INT",
        ),
        Step("x.y.malformed", external_sources, schema="id"),
        Step("x.y.own", external_sources, "mine", schema="n INT, m INT"),
    ]
    downstream_job = Job(
        "reader", [Step("x.y.copy", [Source("X.Y.own")], schema="n INT")]
    )
    assert to_multiset(
        check_declared_schemas(
            config_frame(spark, [Job("job", steps), downstream_job]), catalog_df
        )
    ) == to_multiset(
        [
            ("job", 1, "gone", "not_produced"),
            ("job", 1, "v", "not_declared"),
            ("reader", 0, "m", "not_declared"),
        ]
    )


def test_reports_all_blank_or_unparsable_conditions_in_config_table(spark, tables):
    all_conditions = [
        rule.condition
        for job in read_jobs(tables)
        for step in job.steps
        for rule in step.rules
    ]
    unparsable = {
        condition
        for condition in set(all_conditions)
        if not is_sql_expression(spark, condition)
    }
    findings_df = (
        config_condition_check(spark, tables)
        .filter("problem IN ('empty', 'syntax')")
        .select("condition")
    )
    assert to_multiset(findings_df) == to_multiset(
        (condition,) for condition in all_conditions if condition in unparsable
    )


def test_schema_findings_match_reference(spark, tables):
    jobs = read_jobs(tables)
    catalog = read_catalog(tables)
    stored_steps = [step for job in jobs for step in job.steps if step.is_stored]
    schemas_df = frame(spark, "text STRING", {(step.schema,) for step in stored_steps})
    columns_by_schema = dict(
        schemas_df.select("text", parse_column_list(F.col("text"))["name"]).collect()
    )

    def get_declared_columns(step):
        return (
            {name.lower() for name in columns_by_schema[step.schema]}
            if step.is_stored and columns_by_schema[step.schema]
            else None
        )

    for step in stored_steps:
        if step.target is not None and get_declared_columns(step):
            catalog[step.target.lower()] |= get_declared_columns(step)
    expected = [
        (
            pipeline_id,
            index,
            name,
            "not_declared" if name in columns else "not_produced",
        )
        for pipeline_id, index, step, columns in iter_step_outputs(
            jobs, catalog, get_declared_columns
        )
        if get_declared_columns(step)
        for name in columns ^ get_declared_columns(step)
    ]
    assert to_multiset(config_schema_check(spark, tables)) == to_multiset(expected)
