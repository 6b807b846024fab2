"""Validate approximate jobs against exact results and holdout data."""

import math
import uuid
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stepgate import Rule, RuleViolation, store
from stepgate.jobs import get_reference_sql
from stepgate.jobs.history.past_runs import learned_volume_forecast
from stepgate.jobs.quality import keys, profiling, rules
from stepgate.jobs.runs.configured import rule_metrics
from stepgate.operators.baselines import fit_expected_ranges
from stepgate.operators.profile import profile_columns
from stepgate.operators.rules import count_rules
from stepgate.operators.suggestions import _count_values, propose_rules
from stepgate.plans.history import forecast_volumes
from tests.support import to_multiset, data_dir, run_duckdb_query, frame


def exact(sql, input_dir):
    return [tuple(row.values()) for row in run_duckdb_query(sql, input_dir).to_pylist()]


def test_approx_distinct_key_counts_are_within_five_percent(spark, tables):
    estimates = keys.approx_key_uniqueness(spark, tables).collect()
    assert len(estimates) == 4
    for candidate, n_rows, approx_keys in estimates:
        ((total, distinct),) = exact(
            f"SELECT count(*), count(DISTINCT (0, {candidate})) FROM meter_reads",
            tables,
        )
        assert n_rows == total
        assert abs(approx_keys - distinct) <= max(2, 0.05 * distinct)


def assert_hot_keys(actual, counts):
    total = sum(counts.values())
    assert {key for key, count in counts.items() if count >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for key, approx_rows, n_rows in actual:
        assert n_rows == total
        assert counts[key] >= 0.0025 * total >= abs(approx_rows - counts[key])


def test_detects_all_hot_keys(spark, tables):
    counts = dict(
        exact("SELECT meter_id, count(*) FROM meter_reads GROUP BY 1", tables)
    )
    assert_hot_keys(keys.approx_hot_keys(spark, tables).collect(), counts)


def assert_quantile(values, quantile, estimate):
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = 0.002 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank <= quantile * len(values) + tolerance
        and max_rank >= quantile * len(values) - tolerance
    )


def test_approx_thresholds_are_within_rank_tolerance(spark, tables):
    sql = """SELECT tariff, list_sort(list(usage_wh)) FROM meter_reads JOIN meters USING (meter_id)
             WHERE usage_wh >= 0 GROUP BY 1"""
    usage = dict(exact(sql, tables))
    actual = profiling.approx_rule_thresholds(spark, tables).collect()
    assert {row.tariff: row.n_rows for row in actual} == {
        tariff: len(values) for tariff, values in usage.items()
    }
    for tariff, _, *estimates in actual:
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            assert_quantile(usage[tariff], quantile, estimate)


def test_sampled_failure_rates_approximate_exact_rates(spark, tables):
    expected = {
        row["rule_index"]: row
        for row in run_duckdb_query(get_reference_sql(rule_metrics), tables).to_pylist()
    }
    actual = rules.sampled_rule_rates(spark, tables).collect()
    assert [row.rule_name for row in actual] == [
        expected[index]["rule_name"] for index in range(20)
    ]
    for index, _, n_rows, sample_rows, rate in actual:
        assert n_rows == expected[index]["passed"] + expected[index]["failed"]
        assert abs(sample_rows - n_rows / 10) <= 1.5 * math.sqrt(n_rows) + 1
        if sample_rows:
            exact_rate = expected[index]["failed"] / n_rows
            assert (
                abs(rate - exact_rate)
                <= 5 * math.sqrt(exact_rate * (1 - exact_rate) / sample_rows)
                + 3 / sample_rows
            )
        else:
            assert rate is None


def test_learned_bounds_are_tight_and_cover_holdout_reads(spark):
    input_dir = data_dir("sf0.01")
    reads = exact(
        """SELECT meter_id, count(*) FILTER (early), median(usage_wh) FILTER (early), list(usage_wh) FILTER (NOT early)
           FROM (SELECT DISTINCT read_id, meter_id, usage_wh, received_at < '2025-02-01' AS early
                 FROM meter_reads WHERE meter_id IS NOT NULL AND usage_wh >= 0)
           GROUP BY 1 HAVING count(*) FILTER (early) >= 10""",
        input_dir,
    )
    bounds = {
        row.meter_id: row
        for row in profiling.learned_usage_bounds(spark, input_dir).collect()
    }
    assert {meter: row.n_train for meter, row in bounds.items()} == {
        meter: n for meter, n, _, _ in reads
    }
    for meter, _, median, _ in reads:
        assert (
            0
            <= bounds[meter].low_wh
            <= bounds[meter].high_wh
            <= bounds[meter].low_wh + 2.5 * median
        )
    in_bounds = [
        bounds[m].low_wh <= usage <= bounds[m].high_wh
        for m, _, _, holdout in reads
        for usage in holdout or ()
    ]
    assert sum(in_bounds) >= 0.95 * len(in_bounds)


def test_outliers_do_not_widen_expected_range(spark):
    rows = [
        ("spiky", value)
        for value in [90, 95, 100, 100, 100, 105, 110, 10**9, 10**9, None]
    ]
    rows += [("idle", 0)] * 5 + [("new", 1)]
    ranges_df = fit_expected_ranges(
        frame(spark, "k STRING, v BIGINT", rows), "k", "v", min_rows=5
    )
    assert to_multiset(ranges_df) == to_multiset(
        [("spiky", 9, 60.0, 250.0), ("idle", 5, 0.0, 0.0)]
    )


def test_expected_range_is_robust_to_outliers_across_sample_sizes(spark):
    cases = [(n, percent) for n in (199, 200, 5000) for percent in (4, 8)]
    rows = [
        (n, percent, 10**6 if i < n * percent // 100 else 90 + i % 21)
        for n, percent in cases
        for i in range(n)
    ]
    history_df = frame(spark, "n INT, percent INT, v BIGINT", rows)
    ranges = fit_expected_ranges(
        history_df, ["n", "percent"], "v", min_rows=5
    ).collect()
    assert len(ranges) == len(cases)
    assert all(
        row.low <= 90 and 110 <= row.high <= row.low + 2.5 * 100 for row in ranges
    )


def test_forecasts_are_close_to_holdout_volumes(spark):
    input_dir = data_dir("sf0.01")
    holdout = exact(
        """SELECT run_id, step_index, pipeline_id, rows_seen
           FROM (SELECT DISTINCT ON (run_id, step_index) * FROM run_log WHERE outcome = 'done' AND rows_seen >= 0)
           QUALIFY started_at >= '2025-02-01'
               AND count(*) FILTER (started_at < '2025-02-01') OVER (PARTITION BY pipeline_id, step_index) >= 4""",
        input_dir,
    )
    actual = learned_volume_forecast(spark, input_dir).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(holdout)
    within_tolerance = [
        abs(row.expected_rows - row.rows_seen) <= 0.25 * row.rows_seen
        for row in actual
        if row.rows_seen
    ]
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)


def test_forecast_captures_weekly_seasonality_without_holdout_leakage(spark):
    monday = datetime(2025, 1, 6)
    volumes = [0 if day == 2 else 10 if day % 7 >= 5 else 100 for day in range(28)] + [
        201,
        200,
        50,
        49,
        10**9,
        10,
        100,
    ]
    rows = [
        (day, "job", 0, monday + timedelta(days=day), "done", volume)
        for day, volume in enumerate(volumes)
    ]
    step_schema = "run_id INT, pipeline_id STRING, step_index INT"
    run_log_df = frame(
        spark,
        f"{step_schema}, started_at TIMESTAMP_NTZ, outcome STRING, rows_seen BIGINT",
        rows * 2,
    )
    actual = (
        forecast_volumes(run_log_df, F.col("run_id") < 28).orderBy("run_id").collect()
    )
    assert [row.expected_rows for row in actual] == [100] * 5 + [10] * 2
    assert [row.unusual for row in actual] == [
        True,
        False,
        False,
        True,
        True,
        False,
        True,
    ]


def test_proposed_rules_report_exact_failure_counts(spark, tables):
    proposed = profiling.suggest_rules(spark, tables).collect()
    for table in ("meter_reads", "manual_reads"):
        table_proposals = [row for row in proposed if row.table_name == table]
        counts = count_rules(
            spark.read.parquet(f"{tables}/{table}.parquet"),
            [as_rule(row) for row in table_proposals],
        )
        assert counts.failed == tuple(row.failed_rows for row in table_proposals)
        counts.enforce(table)


def as_rule(row) -> Rule:
    return Rule(row.expectation_type, row.name, row.condition)


def test_proposed_rules_generalize_to_holdout_and_detect_injected_faults(lake, spark):
    reads_df = spark.read.parquet(f"{data_dir('sf0.01')}/meter_reads.parquet")
    proposed = [
        as_rule(row)
        for row in propose_rules(
            reads_df.filter("received_at < '2025-02-01'")
        ).collect()
    ]
    holdout_df = reads_df.filter("received_at >= '2025-02-01'")
    counts = count_rules(holdout_df, proposed)
    assert max(counts.failed) <= 0.08 * counts.rows_seen

    faults = {
        "usage_wh": "-usage_wh - 1",
        "voltage": "voltage / 2",
        "status": "'new'",
        "read_at": "received_at + INTERVAL 1 DAY",
    }
    for name, expression in faults.items():
        assert (
            max(
                count_rules(
                    holdout_df.withColumn(name, F.expr(expression)), proposed
                ).failed
            )
            > 0.9 * counts.rows_seen
        )
    with pytest.raises(RuleViolation, match="read_id is present"):
        store(
            lake,
            "lake.test.reads",
            holdout_df.withColumn("read_id", F.lit(None).cast("bigint")),
            proposed,
        )


def test_profiling_and_rule_proposals_handle_special_column_names(spark):
    rows = [("it's", (1.5,), [1], None, "x")] * 40 + [(" ", None, None, None, "y")]
    schema = "`a.b` STRING, `s t` STRUCT<`order`: DOUBLE>, list ARRAY<INT>, nothing INT, `current_date` STRING"
    df = frame(spark, schema, rows)
    assert to_multiset(profile_columns(df)) == to_multiset(
        [
            ("a.b", 41, 0, 2, 1, 4),
            ("s t.order", 41, 1, 1, None, None),
            ("nothing", 41, 41, 0, None, None),
            ("current_date", 41, 0, 2, 0, 1),
        ]
    )
    assert r"`a.b` IN ('it\'s')" in [
        row.condition for row in propose_rules(df).collect()
    ]


def test_proposes_allowed_values_or_pattern_rules_for_long_strings(spark):
    states = ["a state with a name of some length", "s" * 100]
    tokens = [str(uuid.uuid5(uuid.NAMESPACE_OID, str(i))) for i in range(400)]
    rows = [
        (token, states[i % 2], f"a-very-long-prefix-of-a-code-{i}")
        for i, token in enumerate(tokens)
    ]
    df = frame(spark, "token STRING, state STRING, code STRING", rows)
    proposed = {
        row.name: as_rule(row)
        for row in propose_rules(df).collect()
        if not row.failed_rows
    }
    rule_names = (
        "token has its usual form",
        "state is a known value",
        "code has its usual form",
    )
    invalid_df = frame(
        spark, "token STRING, state STRING, code STRING", [("1-2", "s", "A")]
    )
    assert count_rules(
        invalid_df, [proposed[rule_name] for rule_name in rule_names]
    ).failed == (1, 1, 1)


def test_duplicate_values_are_aggregated_before_pattern_inference(spark):
    df = spark.range(3000).selectExpr(
        "concat('AB-', id % 3) AS code", "IF(id < 2, repeat('x', 70), NULL) AS note"
    )
    counts_df = _count_values(
        df, {field.name: field.dataType for field in df.schema}
    ).filter("text IS NOT NULL")
    expected = [(0, f"AB-{n}", 1000) for n in range(3)] + [(1, "x" * 70, 1)] * 2
    assert (
        sorted(map(tuple, counts_df.select("index", "text", "n").collect())) == expected
    )
    assert "code IN ('AB-0', 'AB-1', 'AB-2')" in [
        row.condition for row in propose_rules(df).collect()
    ]
