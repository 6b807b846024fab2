from collections import defaultdict
from dataclasses import replace
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from stepgate import (
    ConfigError,
    Job,
    JobFailed,
    Registry,
    Rule,
    RuleViolation,
    Source,
    Step,
    TargetType,
    config_frame,
    drop,
    fail,
    load_job,
    publish_configs,
    run_all,
    run_job,
    run_pipeline,
)
from stepgate.cli import main
from stepgate.jobs import get_reference_sql
from stepgate.jobs.configs import contents
from stepgate.plans import fleet
from stepgate.plans.audit import audit
from stepgate.plans.history import build_resume_plan
from stepgate.plans.refresh import build_refresh_plan
from stepgate.plans.runner import read_run_log
from stepgate.session import session_settings
from tests.support import to_multiset, data_dir, run_duckdb_query, frame

VIEW = TargetType.TEMPORARY_VIEW
CONFIG_TABLE = "lake.meta.configs"
NORTH_SOURCES = [Source("lake.raw.north")]


def make_stock_job(key: str = "item") -> Job:
    """Build a job that unions two depots, writes two tables, and checks that `key` is unique in the second."""
    return Job(
        "stock",
        [
            Step(
                "depots",
                [Source("lake.raw.north", "df1"), Source("lake.raw.south", "df2")],
                "dummy_transformation",
                '{"foo": "north", "bar": "south"}',
                VIEW,
                [fail("has item", "item >= 1")],
                schema="ignored STRING",
            ),
            Step(
                "lake.out.southern",
                [Source("Depots")],
                rules=[drop("southern", "bar_column IS NOT NULL")],
                schema="shelf BIGINT COMMENT 'Where it lies', item BIGINT, foo_column STRING, bar_column STRING",
                comment="Southern stock",
            ),
            Step(
                "lake.out.everything", [Source("depots")], target_type=TargetType.TABLE
            ),
            Step(
                "lake.out.keys",
                [Source("lake.out.everything")],
                "with_primary_key_counts",
                f'{{"primary_key_column": ["{key}"]}}',
                rules=[fail("unique", "count <= 1")],
            ),
            Step("lake.out.last", [Source("depots")]),
        ],
    )


@pytest.fixture
def depots(lake, spark):
    lake.publish(
        "lake.raw.north", frame(spark, "item INT, shelf INT", [(1, 10), (2, 20)])
    )
    lake.publish(
        "lake.raw.south", frame(spark, "shelf INT, item INT", [(20, 3), (30, 4)])
    )
    return lake


def test_pipeline_runs_end_to_end_from_config_and_is_idempotent(depots, spark):
    publish_configs(
        depots, CONFIG_TABLE, config_frame(spark, [make_stock_job(), Job("other", [])])
    )
    run_pipeline(spark, "stock", CONFIG_TABLE, depots)
    with session_settings(
        spark, {"pipeline_id": "stock", "spark.stepgate.config_table": CONFIG_TABLE}
    ):
        run = run_pipeline(spark, warehouse=depots)
    assert to_multiset(depots.read("lake.out.southern")) == to_multiset(
        [(20, 3, None, "south"), (30, 4, None, "south")]
    )
    assert to_multiset(depots.read("lake.out.keys")) == to_multiset(
        [(item, 1) for item in range(1, 5)]
    )
    assert depots.list_columns("lake.out.southern").first()[-2:] == (
        "Where it lies",
        "Southern stock",
    )
    assert to_multiset(
        run.rule_report().select("step_index", "passed", "failed", "rows_published")
    ) == to_multiset([(0, 4, 0, 4), (1, 2, 2, 2), (3, 4, 0, 4)])
    assert run.read("depots").count() == 4


def test_duplicate_key_fails_run_and_resume_plan_completes_it(depots, spark, tmp_path):
    log_path = str(tmp_path)
    run_job(
        depots, Job("other", [Step("lake.out.other", NORTH_SOURCES)]), run_log=log_path
    )
    with pytest.raises(JobFailed, match="lake.out.keys.*'unique'") as exc_info:
        run_job(depots, make_stock_job(key="shelf"), run_log=log_path)
    assert isinstance(exc_info.value.__cause__, RuleViolation)
    failed_run = exc_info.value.run
    assert to_multiset(failed_run.step_report().drop("target_name")) == to_multiset(
        [
            (0, "published", 0),
            (1, "published", 0),
            (2, "published", 0),
            (3, "failed", 1),
            (4, "skipped", None),
        ]
    )
    assert [depots.exists(step.target) for step in failed_run.job.steps[1:]] == [
        True,
        True,
        False,
        False,
    ]

    failed_df = (
        read_run_log(spark, log_path)
        .filter("outcome = 'failed'")
        .select("step_index", "rows_seen", "checks")
    )
    assert to_multiset(failed_df) == to_multiset([(3, 3, [("unique", 1)])])
    plan_df = build_resume_plan(
        read_run_log(spark, log_path), config_frame(spark, [make_stock_job()])
    )
    assert to_multiset(plan_df.select("step_index", "reason")) == to_multiset(
        [(0, "view_needed"), (3, "unfinished"), (4, "unfinished")]
    )
    original_location = depots.describe("lake.out.southern")["location"]
    with pytest.raises(ConfigError, match="'depots' must run too"):
        run_job(depots, make_stock_job(), only_steps=[3, 4])
    run_job(
        depots,
        make_stock_job(),
        only_steps=[row.step_index for row in plan_df.collect()],
    )
    assert depots.count("lake.out.last") == 4
    assert depots.describe("lake.out.southern")["location"] == original_location


def test_dry_run_matches_real_run_without_writing_tables(depots):
    with pytest.raises(JobFailed, match="'unique'"):
        run_job(depots, make_stock_job(key="shelf"), dry_run=True)
    dry_run = run_job(depots, make_stock_job(), dry_run=True)
    assert not any(depots.exists(step.target) for step in dry_run.job.steps)
    assert to_multiset(dry_run.rule_report()) == to_multiset(
        run_job(depots, make_stock_job()).rule_report()
    )
    assert to_multiset(dry_run.read("lake.out.southern")) == to_multiset(
        depots.read("lake.out.southern")
    )


def test_job_rules_round_trip_through_config_row(spark):
    assert (
        load_job(config_frame(spark, [make_stock_job()]), "stock").steps[1].rules
        == make_stock_job().steps[1].rules
    )


def test_temp_views_are_visible_to_sql_only_during_run(depots, spark):
    def through_sql(sources):
        return spark.sql("SELECT item FROM mine")

    spark.range(1).createOrReplaceTempView("mine")
    steps = [
        Step(name, NORTH_SOURCES, target_type=VIEW) for name in ("mine", "odd name")
    ]
    run_job(
        depots,
        Job("j", [*steps, Step("lake.out.t", [], "through_sql")]),
        Registry(through_sql),
    )
    assert depots.count("lake.out.t") == 2
    assert spark.table("mine").columns == ["id"]
    assert not spark.catalog.tableExists("`odd name`")
    spark.catalog.dropTempView("mine")


@pytest.mark.parametrize(
    ("kwargs", "expected"),
    [
        (None, {}),
        ("", {}),
        (" null", {}),
        ('{"a": 1, "b": ["x"]}', {"a": 1, "b": ["x"]}),
    ],
)
def test_arguments_preserve_json_types(kwargs, expected):
    assert Step("t", kwargs=kwargs).arguments == expected


def test_null_config_fields_use_defaults():
    sources = [{"fully_qualified_name": "t", "alias": None}]
    step = Step.from_config({"sources": sources, "target": {"expectations": None}})
    assert (step.sources, step.rules) == ([Source("t", "df")], [])


VALID_STEP = Step("lake.out.second", NORTH_SOURCES)
INVALID_STEPS = {
    "unknown target type 'view'": replace(VALID_STEP, target_type="view"),
    "unknown target type 'TABLE'": replace(VALID_STEP, target_type="TABLE"),
    "instead of a name without dots": replace(
        VALID_STEP, target="a.b", target_type=VIEW
    ),
    "'a.b' instead of catalog": replace(VALID_STEP, target="a.b"),
    "'a..b' instead of catalog": replace(VALID_STEP, target="a..b"),
    "a second time": replace(VALID_STEP, target="LAKE.out.first"),
    "in a circle": replace(VALID_STEP, sources=[Source("lake.out.second")]),
    "for 2 sources": replace(VALID_STEP, sources=NORTH_SOURCES * 2),
    "no source aliased 'df'": replace(
        VALID_STEP, sources=[Source("lake.raw.north", "other")]
    ),
    "unknown transformation 'nope'": replace(VALID_STEP, transformation="nope"),
    "unusable kwargs '{bad'": replace(VALID_STEP, kwargs="{bad"),
    "not a JSON object": replace(VALID_STEP, kwargs="[]"),
    "NaN is not JSON": replace(VALID_STEP, kwargs='{"a": NaN}'),
    "unexpected keyword": replace(VALID_STEP, kwargs='{"a": 1}'),
    "missing a required": replace(VALID_STEP, transformation="with_primary_key_counts"),
    "cannot be named": replace(
        VALID_STEP,
        transformation="with_primary_key_counts",
        kwargs='{"primary_key_column": "count"}',
    ),
    "unknown type 'expect_all'": replace(
        VALID_STEP, rules=[Rule("expect_all", "r", "true")]
    ),
    "malformed condition ' '": replace(VALID_STEP, rules=[fail("r", " ")]),
}
UNPARSABLE_STEPS = {
    "malformed condition 'item >'": replace(VALID_STEP, rules=[fail("r", "item >")]),
    "malformed schema": replace(VALID_STEP, schema="item INT,"),
}


def test_invalid_job_is_rejected_before_any_write(depots):
    for message, step in (INVALID_STEPS | UNPARSABLE_STEPS).items():
        with pytest.raises(ConfigError) as exc_info:
            run_job(depots, Job("j", [Step("lake.out.first", NORTH_SOURCES), step]))
        assert [message in problem for problem in exc_info.value.problems] == [True]
    assert not depots.exists("lake.out.first")


def test_missing_source_is_rejected_before_any_write(depots):
    for name in ("lake.raw.gone", "no_catalog.raw.north", "no_view", "not a name"):
        with pytest.raises(ConfigError, match=f"'{name}' does not exist"):
            run_job(
                depots,
                Job(
                    "j",
                    [
                        Step("lake.out.first", NORTH_SOURCES),
                        Step("lake.out.second", [Source(name)]),
                    ],
                ),
            )
    assert not depots.exists("lake.out.first")


def test_invalid_target_name_is_rejected_before_any_write(depots):
    for name in ("unmapped.out.t", "lake.out.no-dashes"):
        with pytest.raises(ConfigError, match=f"'{name}' is no valid name"):
            run_job(
                depots,
                Job(
                    "j",
                    [Step("lake.out.first", NORTH_SOURCES), Step(name, NORTH_SOURCES)],
                ),
            )
    assert not depots.exists("lake.out.first")


def test_source_can_be_a_file_path(depots, spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "some.files"))
    run_job(
        depots,
        Job("j", [Step("lake.out.copy", [Source(f"parquet.`{tmp_path}/some.files`")])]),
    )
    assert depots.count("lake.out.copy") == 3


def test_audit_reports_each_invalid_step(spark):
    jobs = [
        Job(message, [Step("lake.out.first", NORTH_SOURCES), step])
        for message, step in INVALID_STEPS.items()
    ]
    findings_df = audit(config_frame(spark, [*jobs, make_stock_job()]))
    assert to_multiset(findings_df.select("pipeline_id", "step_index")) == to_multiset(
        [(message, 1) for message in INVALID_STEPS]
    )


def test_audit_summary_aggregates_all_three_audits(spark, tables):
    audits = [
        contents.config_audit_fields,
        contents.config_audit_wiring,
        contents.config_audit_calls,
    ]
    ids_by_problem = defaultdict(list)
    for audit_job in audits:
        for finding in run_duckdb_query(
            get_reference_sql(audit_job), tables
        ).to_pylist():
            ids_by_problem[finding["problem"]].append(finding["pipeline_id"])
    expected = [
        (problem, len(ids), len(set(ids) - {None}))
        for problem, ids in ids_by_problem.items()
    ]
    assert to_multiset(contents.config_audit(spark, tables)) == to_multiset(expected)


def test_audit_validates_kwargs_against_registered_signatures(spark):
    def scale(sources, factor, digits=2):
        return sources["df"]

    def anything(sources, **options):
        return sources["df"]

    calls = [
        ("scale", '{"digits": 1, "other": 2}'),
        ("scale", '{"factor": 2}'),
        ("anything", '{"x": 1}'),
    ]
    job = Job(
        "j",
        [
            Step(f"a.b.t{index}", NORTH_SOURCES, *call)
            for index, call in enumerate(calls)
        ],
    )
    assert to_multiset(
        audit(config_frame(spark, [job]), Registry(scale, anything)).drop("pipeline_id")
    ) == to_multiset(
        [(0, "missing_argument", "factor"), (0, "extra_argument", "other")]
    )


def test_pipeline_id_must_match_exactly_one_row_with_non_null_steps(spark):
    configs_df = config_frame(
        spark, [Job("twice", []), Job("twice", []), Job("null", [])]
    )
    configs_df = configs_df.withColumn(
        "steps", F.when(F.col("pipeline_id") != "null", F.col("steps"))
    )
    for pipeline_id, message in {
        "unknown": "no config row",
        "twice": "several",
        "null": "steps are null",
    }.items():
        with pytest.raises(ConfigError, match=f"'{pipeline_id}'.*{message}"):
            load_job(configs_df, pipeline_id)


def test_run_all_follows_dependency_order_and_continues_after_failures(depots, spark):
    def make_copy_job(name, source, **step_kwargs):
        return Job(name, [Step(f"lake.out.{name}", [Source(source)], **step_kwargs)])

    jobs = [
        make_copy_job("a", "lake.out.b"),
        make_copy_job("b", "lake.out.c"),
        make_copy_job("c", "lake.raw.north"),
        make_copy_job("broken", "lake.raw.north", rules=[fail("never", "false")]),
        make_copy_job(
            "crashing", "lake.raw.north", rules=[drop("undefined", "item / 0 > 1")]
        ),
        make_copy_job("lost", "lake.raw.missing"),
        make_copy_job("x", "lake.out.y"),
        make_copy_job("y", "lake.out.x"),
        *[make_copy_job("twice", "lake.raw.north")] * 2,
        Job(None, []),
    ]
    report_df = run_all(depots, config_frame(spark, jobs)).select(
        "pipeline_id", "outcome", "stored_rows"
    )
    assert to_multiset(report_df) == to_multiset(
        [(name, "done", 2) for name in "abc"]
        + [(name, "failed", 0) for name in ("broken", "crashing")]
        + [(name, "rejected", 0) for name in ("lost", "x", "y", "twice", "twice", None)]
    )


def test_cli_runs_jobs_audits_configs_and_reports_failures(
    depots, spark, tmp_path, capsys
):
    publish_configs(
        depots,
        CONFIG_TABLE,
        config_frame(
            spark,
            [make_stock_job(), replace(make_stock_job("shelf"), pipeline_id="bad")],
        ),
    )
    prefix = depots.describe(CONFIG_TABLE)["schema_name"].removesuffix("meta")
    common_args = [
        "--config-table",
        CONFIG_TABLE,
        "--catalog",
        "lake=spark_catalog",
        "--schema-prefix",
        prefix,
    ]
    assert main(["audit", *common_args]) == 0
    assert main(["run", "--pipeline-id", "stock", *common_args]) == 0
    assert "southern" in capsys.readouterr().out
    assert main(["run", "--pipeline-id", "bad", *common_args]) == 1
    assert main(["run", "--pipeline-id", "unknown", *common_args]) == 1
    assert main(["run", *common_args]) == 1
    assert main(["audit", "--config-table", "no.such.table"]) == 1
    assert "stepgate: Pass pipeline_id" in capsys.readouterr().err
    assert (
        main(
            [
                "job",
                "key_counts_single",
                data_dir("sf0.001"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["meter_id", "count"]


def test_run_all_serializes_writes_to_same_table_and_limits_concurrency(
    depots, spark, monkeypatch
):
    def make_writer_job(name, source):
        return Job(
            name,
            [
                Step(
                    "lake.out.shared",
                    [Source(source)],
                    "signed",
                    f'{{"name": "{name}"}}',
                )
            ],
        )

    def signed(sources, name):
        write_order.append(name)
        return sources["df"].select(F.lit(name).alias("writer"))

    write_order = []
    batch_sizes = []
    original = fleet.side_by_side
    monkeypatch.setattr(fleet, "_JOBS_IN_FLIGHT", 2)
    monkeypatch.setattr(
        fleet,
        "side_by_side",
        lambda *args, threads: batch_sizes.append(len(args[2]))
        or original(*args, threads),
    )
    jobs = [
        make_writer_job("c", "lake.raw.north"),
        make_writer_job("a", "lake.out.z"),
        make_writer_job("b", "lake.raw.north"),
    ]
    jobs += [
        Job(name, [Step(f"lake.out.{name}", [Source("lake.raw.north")])])
        for name in "wxyz"
    ]
    assert (
        run_all(depots, config_frame(spark, jobs), Registry(signed))
        .filter("outcome = 'done'")
        .count()
        == 7
    )
    assert write_order == ["a", "b", "c"]
    assert to_multiset(depots.read("lake.out.shared").distinct()) == to_multiset(
        [("c",)]
    )
    assert max(batch_sizes) == 2


def test_dependency_order_takes_precedence_over_writer_order(depots, spark):
    shared_table = "lake.out.shared"
    jobs = [
        Job(
            "a",
            [Step(shared_table, [Source("lake.out.b")], rules=[drop("all", "false")])],
        ),
        Job(
            "b",
            [
                Step("lake.out.b", [Source("lake.raw.north")]),
                Step(shared_table, [Source("lake.raw.north")]),
            ],
        ),
    ]
    assert (
        run_all(depots, config_frame(spark, jobs), hold_back=True)
        .filter("outcome = 'done'")
        .count()
        == 2
    )
    assert depots.count(shared_table) == 0


def test_refresh_plan_includes_upstream_and_downstream_views():
    def make_step(target, *sources):
        target_type = "table" if "." in target else "temporary_view"
        return Step(
            target, [Source(name, name) for name in sources], target_type=target_type
        )

    steps = [
        make_step("v1"),
        make_step("v2", "v1"),
        make_step("a.b.c", "v2"),
        make_step("a.b.other", "v1"),
        make_step("v3", "A.B.C"),
    ]
    job = Job(
        "job",
        [
            *steps,
            make_step("v4", "a.b.other"),
            make_step("a.b.end", "v3", "v4"),
            make_step("unused", "v1"),
        ],
    )
    expected_reasons = "view_needed view_needed selected untouched downstream view_needed downstream untouched"
    assert build_refresh_plan(job, ["a.B.c"]) == expected_reasons.split()
    with pytest.raises(ConfigError, match="no step makes"):
        build_refresh_plan(job, ["a.b.missing"])


def test_every_step_permutation_has_topological_run_order_and_same_refresh_plan():
    job = make_stock_job()
    selected = [job.steps[2].target]
    expected_reasons = dict(
        zip((step.target for step in job.steps), build_refresh_plan(job, selected))
    )
    assert job.run_order() == list(range(len(job.steps)))
    for steps in permutations(job.steps):
        permuted_job = replace(job, steps=steps)
        pending = {step.target.lower() for step in steps}
        for index in permuted_job.run_order():
            assert not pending & {
                source.name.lower() for source in steps[index].sources
            }
            pending.remove(steps[index].target.lower())
        assert not pending
        assert (
            dict(
                zip(
                    (step.target for step in steps),
                    build_refresh_plan(permuted_job, selected),
                )
            )
            == expected_reasons
        )


def test_step_listed_before_its_dependency_does_not_read_stale_rows(lake, spark):
    job = Job(
        "j",
        [
            Step("lake.out.end", [Source("lake.OUT.middle")]),
            Step("lake.out.middle", [Source("lake.raw.t")]),
        ],
    )
    for row_count, run in (
        (2, lambda: run_job(lake, job)),
        (5, lambda: run_all(lake, config_frame(spark, [job]))),
    ):
        lake.publish("lake.raw.t", spark.range(row_count))
        run()
        assert lake.count("lake.out.end") == row_count


def test_dependency_cycle_is_reported_with_its_targets_before_any_write(depots):
    cyclic_steps = [
        Step("lake.out.a", [Source("b")]),
        Step("b", [Source("lake.out.a")], target_type=VIEW),
    ]
    with pytest.raises(
        ConfigError, match="circle: 'lake.out.a' -> 'b' -> 'lake.out.a'"
    ):
        run_job(
            depots, Job("j", [Step("lake.out.first", NORTH_SOURCES), *cyclic_steps])
        )
    assert not depots.exists("lake.out.first")
