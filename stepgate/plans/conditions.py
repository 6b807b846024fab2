"""Validate every rule condition in a config table against its step's output schema.

Spark resolves each condition's column names and deduplicates the rules into normalized cases. A case holds
the column types and the condition, with compared literals masked and with column names and free-text
literals replaced by numbered placeholders. The number of cases therefore depends on the distinct condition
structures, not on how many rules, tables or names use them.
Only Spark's analyzer can validate a case, and it cannot run on executors. Each case is analyzed once without
reading data; the results are spilled to shared storage in batches and joined back to the rules.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from itertools import islice

from pyspark.errors import AnalysisException, ParseException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.column_lists import (
    DOUBLE_QUOTED,
    QUOTED_NAME,
    STRING_LITERAL,
    WORD,
    unquote_name,
)
from stepgate.functions.columns import let, quote
from stepgate.operators.joins import lookup
from stepgate.plans.outputs import infer_step_outputs, with_stored_tables
from stepgate.plans.steps import RULES, explode_steps, step_rules
from stepgate.sources.storage import SpillableRowBuffer, save, scratch_scope

_LITERAL_VALUE = rf"(?:{STRING_LITERAL}|-?[0-9]++(?![\w.]))"
_VALUE_PREFIX = r"(?:IN\s*\(|[<>=]|BETWEEN\s|AND\s)"
_COMPARED_VALUES = rf"IN\s*\(\s*{_LITERAL_VALUE}(?:\s*,\s*{_LITERAL_VALUE})*+|{_VALUE_PREFIX}\s*{_LITERAL_VALUE}"
_TOKEN = (
    rf"(?is){_COMPARED_VALUES}|{STRING_LITERAL}|{DOUBLE_QUOTED}|{QUOTED_NAME}|{WORD}|."
)
_NAME = rf"(?s){STRING_LITERAL}|{DOUBLE_QUOTED}|({QUOTED_NAME}|{WORD})"
# Match fields, function names and prefixed literals with their dot, parenthesis or quotes to tell them from columns.
_PART = rf"(?is)[rx]?{STRING_LITERAL}|{DOUBLE_QUOTED}|\.\s*(?:{QUOTED_NAME}|{WORD})|{WORD}\s*\(|{QUOTED_NAME}|{WORD}|."
_ANY_NAME = rf"(?:{QUOTED_NAME}|{WORD})"
_LEFT_NAME = rf"{_ANY_NAME}(?=\s*(?:[<>=!]|(?:IS|IN|NOT|BETWEEN|R?LIKE)\b))"
_RIGHT_NAME = (
    r"(?<=[<>=]\s?)(?-i:[a-z][a-z0-9_]*+)(?=\s*(?:\z|\))|\s+(?:AND|OR|THEN)\b)"
)
_COMPARED_NAME = (
    rf"(?is){STRING_LITERAL}|{DOUBLE_QUOTED}|({_LEFT_NAME}|{_RIGHT_NAME})|{WORD}"
)
# A string literal's content cannot affect validity if it is an array search value, a comparison operand or unterminated.
_FREE_TEXT_PREFIX = rf"array_contains\s*\(\s*{_ANY_NAME}\s*,\s*|(?:\A|\(|OR\s|NOT\s)\s*(?='\w++'\s*[<>=!])|(?='\w++\z)"
_MAP_KEY_PREFIX = rf"{_ANY_NAME}\s*\[\s*"
_PLACEHOLDER_FORMAT = "column__%d__"

_PROBLEM_BY_ERROR_CLASS = {
    "UNRESOLVED_COLUMN": "unknown_column",
    "FIELD_NOT_FOUND": "unknown_column",
    "UNRESOLVED_ROUTINE": "unknown_function",
    "DATATYPE_MISMATCH.FILTER_NOT_BOOLEAN": "not_boolean",
    "DATATYPE_MISMATCH": "wrong_types",
}
_SYNTAX_ERROR = "syntax", "The condition is not a SQL expression."
_UNCHECKED = (
    "unchecked",
    "The columns that the condition uses cannot be told from the config.",
)
_MAX_WORKERS = 8
_CASES_PER_BATCH = 10_000


def check_conditions(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per invalid or unverifiable rule, with its `problem` and Spark's error `detail`.

    The problem is 'empty', 'syntax', 'unknown_column', 'unknown_function', 'not_boolean', 'wrong_types'
    or 'invalid' (e.g. for an aggregate). Table schemas are propagated across jobs. If a step's schema
    is still unknown, such as after a custom transformation, the rule is analyzed as far as possible
    without it and reported as 'unchecked' if no error is found.
    """
    spark = configs.sparkSession
    keywords = [
        row.keyword.lower()
        for row in spark.sql("SELECT keyword FROM sql_keywords()").collect()
    ]
    with scratch_scope() as scratch:
        steps_df = infer_step_outputs(
            configs,
            with_stored_tables(catalog, configs, _list_rule_identifiers(configs)),
            trust_declared=True,
            subject=lambda step: F.transform(
                step_rules(step), lambda rule: rule.dropFields("expectation_type")
            ),
            names_in=lambda rules: F.flatten(
                F.transform(F.array_compact(rules["condition"]), _extract_identifiers)
            ),
        )
        rules_df = save(
            steps_df.select(
                "*",
                "output.columns",
                F.posexplode("subject").alias("rule_index", "rule"),
            )
            .selectExpr("*", "rule.name AS rule_name", "rule.condition")
            .withColumn(
                "case",
                let(
                    _mask_literals(F.coalesce("condition", F.lit(""))),
                    lambda s: _build_normalized_case(s, keywords),
                ),
            )
            .select(
                "pipeline_id",
                "step_index",
                "rule_index",
                "rule_name",
                "condition",
                "case.*",
            )
            .withColumn("case", F.sha2(F.to_json(F.struct("shape", "columns")), 256))
        ).rows
        cases = (
            rules_df.select("case", "shape", "columns")
            .distinct()
            .toLocalIterator(prefetchPartitions=True)
        )
        checker = _CaseChecker(spark)
        results = SpillableRowBuffer(
            spark, "case STRING, problem STRING, detail STRING"
        )
        with _quiet_thread_pool() as pool:
            while batch := list(islice(cases, _CASES_PER_BATCH)):
                for case, finding in zip(batch, pool.map(checker, batch)):
                    if finding:
                        results.append((case["case"], *finding))

        def restore_name(detail: Column, name: Column) -> Column:
            return F.replace(detail, _to_placeholder(name, F.col("names")), name)

        findings_df = lookup(rules_df, results.frame(), "case", "inner")
        findings_df = findings_df.withColumn(
            "detail", F.aggregate("names", "detail", restore_name)
        )
        return scratch.keep(
            save(findings_df.drop("case", "shape", "columns", "names"))
        ).rows


@contextmanager
def _quiet_thread_pool() -> Iterator[ThreadPoolExecutor]:
    """Yield a thread pool with PySpark's analysis error logging suppressed, since those errors are expected results."""

    def is_from_other_thread(record: logging.LogRecord) -> bool:
        return not record.threadName.startswith(__name__)

    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    logger.addFilter(is_from_other_thread)
    try:
        with ThreadPoolExecutor(_MAX_WORKERS, thread_name_prefix=__name__) as pool:
            yield pool
    finally:
        logger.removeFilter(is_from_other_thread)


def _list_rule_identifiers(configs: DataFrame) -> DataFrame:
    """Return the identifiers referenced by any rule condition, in a `name` column."""
    conditions_df = explode_steps(configs, RULES).select(
        F.explode(step_rules(F.col("step"))["condition"]).alias("condition")
    )
    return conditions_df.distinct().select(
        F.explode(_extract_identifiers(F.col("condition"))).alias("name")
    )


def _extract_identifiers(condition: Column) -> Column:
    """Return a condition's lowercased words and quoted identifiers, a superset of its column names."""
    return _extract_matching_identifiers(condition, _NAME)


def _extract_matching_identifiers(condition: Column, pattern: str) -> Column:
    names = F.array_distinct(F.regexp_extract_all(condition, F.lit(pattern), 1))
    non_numeric_names = F.filter(names, lambda name: ~name.rlike(r"\A[0-9]*\z"))
    return F.transform(non_numeric_names, lambda name: F.lower(unquote_name(name)))


def _to_placeholder(name: Column, names: Column) -> Column:
    position = F.array_position(names, name)
    return F.when(position > 0, F.format_string(_PLACEHOLDER_FORMAT, position))


def _build_normalized_case(condition: Column, keywords: list[str]) -> Column:
    """Return a condition's column `names`, plus its `shape` and `columns` with those names replaced by placeholders.

    An identifier is treated as a column if it is in the step's schema or is a comparison operand.
    SQL keywords are left unchanged.
    """

    def parameterize_columns(identifiers: Column, names: Column) -> Column:
        def substitute_name(name: Column, original: Column) -> Column:
            return F.coalesce(_to_placeholder(name, names), original)

        tokens = F.regexp_extract_all(condition, F.lit(_PART), 0)
        normalized_sql = F.array_join(
            F.transform(
                tokens,
                lambda token: substitute_name(F.lower(unquote_name(token)), token),
            ),
            "",
        )
        referenced_columns = F.filter(
            "columns", lambda column: F.array_contains(identifiers, column["name"])
        )
        columns = F.transform(
            referenced_columns,
            lambda column: column.withField(
                "name", substitute_name(column["name"], column["name"])
            ),
        )
        case = F.struct(
            names.alias("names"),
            normalized_sql.alias("shape"),
            F.array_sort(columns).alias("columns"),
        )
        return let(case, _parameterize_free_text)

    def build_case(identifiers: Column) -> Column:
        candidates = F.concat(
            F.coalesce(F.col("columns")["name"], F.array()),
            _extract_matching_identifiers(condition, _COMPARED_NAME),
        )
        column_names = F.filter(
            F.array_intersect(identifiers, candidates),
            lambda name: name.rlike(r"\A[\p{L}_]") & ~name.isin(keywords),
        )
        return let(column_names, lambda names: parameterize_columns(identifiers, names))

    return let(_extract_identifiers(condition), build_case)


def _parameterize_free_text(case: Column) -> Column:
    """Replace free-text literals with placeholders, adding them to `names` so they are restored in the error detail."""
    condition = case["shape"]

    def build_token_pattern(prefix: str) -> Column:
        return F.lit(
            rf"(?is)(?:{prefix})'(\w++)'?|{STRING_LITERAL}|{DOUBLE_QUOTED}|(?:\.\s*)?{_ANY_NAME}|."
        )

    def parameterize_literals(pattern: Column) -> Column:
        literals = F.regexp_extract_all(condition, pattern, 1)
        return let(
            F.concat(case["names"], F.array_remove(literals, "")),
            lambda names: rebuild_case(pattern, literals, names),
        )

    def rebuild_case(pattern: Column, literals: Column, names: Column) -> Column:
        def substitute_literal(token: Column, literal: Column) -> Column:
            placeholder = F.concat(F.lit("'"), _to_placeholder(literal, names))
            return F.when(literal == "", token).otherwise(
                F.regexp_replace(token, F.lit(r"'\w++(?='?\z)"), placeholder)
            )

        tokens = F.zip_with(
            F.regexp_extract_all(condition, pattern, 0), literals, substitute_literal
        )
        return F.struct(
            names.alias("names"),
            F.array_join(tokens, "").alias("shape"),
            case["columns"].alias("columns"),
        )

    # Brackets can also access a struct field, in which case the literal's content affects validity.
    may_have_structs = condition.rlike(r"(?i)->|\bSELECT\b") | F.exists(
        case["columns"]["type"], lambda t: t.ilike("%struct%")
    )
    pattern = F.when(
        may_have_structs, build_token_pattern(_FREE_TEXT_PREFIX)
    ).otherwise(build_token_pattern(f"{_FREE_TEXT_PREFIX}|{_MAP_KEY_PREFIX}"))
    # Skip conditions with SQL comments or backslashes, where a quote may not delimit a string literal.
    return F.when(
        condition.rlike(r"'\w") & ~condition.rlike(r"--|/\*|\\"),
        parameterize_literals(pattern),
    ).otherwise(case)


def _mask_literals(condition: Column) -> Column:
    """Mask string and integer literals in comparisons, since their values cannot make a condition invalid."""

    def mask_token(token: Column) -> Column:
        strings_masked = F.regexp_replace(
            token, rf"(?s){STRING_LITERAL}(?:\s*,\s*{STRING_LITERAL})*+", "''"
        )
        fully_masked = F.regexp_replace(
            strings_masked, r"-?[0-9]++(?:\s*,\s*-?[0-9]++)*+", "0"
        )
        return F.when(token.rlike(rf"(?i)\A{_VALUE_PREFIX}"), fully_masked).otherwise(
            token
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(condition, F.lit(_TOKEN), 0), mask_token), ""
    )


class _CaseChecker:
    """Callable that returns the problem and detail for a normalized case, or None if it is valid."""

    def __init__(self, spark: SparkSession):
        self._no_columns = spark.sql("SELECT 0").select()
        self._empty_frame = lru_cache(_CASES_PER_BATCH)(self._make_empty_frame)

    def __call__(self, case: Row) -> tuple[str, str] | None:
        if not case.shape.strip():
            return "empty", "The rule has no condition."
        df = None if case.columns is None else self._empty_frame(tuple(case.columns))
        try:
            (self._no_columns if df is None else df).filter(case.shape)
        except ParseException:
            return _SYNTAX_ERROR
        except AnalysisException as error:
            error_class = error.getCondition() or ""
            problem = next(
                (
                    name
                    for prefix, name in _PROBLEM_BY_ERROR_CLASS.items()
                    if error_class.startswith(prefix)
                ),
                "invalid",
            )
            if df is None and problem == "unknown_column":
                return _UNCHECKED
            return problem, error.getMessage().split(" SQLSTATE")[0]
        return None

    def _make_empty_frame(self, columns: tuple[Row, ...]) -> DataFrame | None:
        """Return a DataFrame with these columns, using the widest type where a union gives a column several."""
        null_casts = defaultdict(list)
        for name, data_type in columns:
            null_casts[name].append(f"CAST(NULL AS {data_type})")
        select_exprs = [
            f"coalesce({', '.join(casts)}) AS {quote(name)}"
            for name, casts in null_casts.items()
        ]
        try:
            return self._no_columns.selectExpr(*select_exprs)
        except AnalysisException:
            return None
