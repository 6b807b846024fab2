"""Suggest data quality rules by profiling a table.

The first pass builds a coarse histogram of each column, from which candidate rules are generated.
A second pass counts the exact number of rows that violate each rule. The amount of data collected
to the driver is bounded by the column count, regardless of the row count.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import accumulate, permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from stepgate.functions.columns import iter_leaf_fields, quote
from stepgate.operators.rules import Action, Rule, count_rules, warn
from stepgate.sources.files import create_local_dataframe
from stepgate.sources.storage import saved_briefly

_TEMPORAL_TYPES = (DateType, TimestampNTZType, TimestampType)
# Bins are logarithmic, each about 0.5% wide.
_BINS_PER_LOG_UNIT = 200
# Fraction trimmed from each tail when estimating a column's typical range.
_TAIL_FRACTION = 0.025
# Values and patterns below this relative frequency are treated as data errors.
_RARE_FRACTION = 0.005
_MAX_LISTED_VALUES = 12
# Strings longer than a SHA-256 hex digest are counted by their digest.
_DIGEST_LENGTH = 64
_JSON_OBJECT = "{"
# In a `form` pattern, each symbol represents a run of characters from one character class.
_FORM_SYMBOL_PATTERNS = {"a": "[a-z]+", "A": "[A-Z]+", "0": "[0-9]+"}
# In a `layout` pattern, this symbol represents one alphanumeric character. Random IDs have many forms but one layout.
_LAYOUT_SIGN = "x"
_LAYOUT_CHARACTER = "[0-9A-Za-z]"
_BIN_KINDS = ("size", "code", "digest", "form", "layout")
_PROPOSAL_SCHEMA = (
    "column_name STRING, expectation_type STRING, name STRING, condition STRING, "
    "n_rows BIGINT, failed_rows BIGINT, failure_rate DOUBLE"
)


@dataclass
class _Histogram:
    """Counts of a column's non-null values by `size` (numeric value, year or length). String columns
    also track the most frequent `code` (raw value), `digest`, `form` and `layout` bins.
    """

    size: dict[str, int] = field(default_factory=dict)
    code: dict[str, int] = field(default_factory=dict)
    digest: dict[str, int] = field(default_factory=dict)
    form: dict[str, int] = field(default_factory=dict)
    layout: dict[str, int] = field(default_factory=dict)

    @property
    def filled(self) -> int:
        return sum(self.size.values())

    def usual_range(self) -> tuple[float, float] | None:
        bins = sorted(
            (float(size), count)
            for size, count in self.size.items()
            if math.isfinite(float(size))
        )
        if not bins:
            return None
        ranks = list(accumulate(count for _, count in bins))
        low, high = (
            bins[bisect_left(ranks, quantile * ranks[-1])][0]
            for quantile in (_TAIL_FRACTION, 1 - _TAIL_FRACTION)
        )
        return low, high

    def explained_by(self, counts: Mapping[str, int]) -> dict[str, int]:
        """Return the frequent entries of `counts` if together they cover nearly all non-null values."""
        frequent = {
            text: count
            for text, count in counts.items()
            if text.strip() and count >= _RARE_FRACTION * self.filled
        }
        return (
            frequent
            if sum(frequent.values()) >= (1 - 2 * _TAIL_FRACTION) * self.filled
            else {}
        )


def propose_rules(df: DataFrame, max_failure_rate: float = 0.05) -> DataFrame:
    """Return rules that nearly all rows satisfy, using the field names of the config's `expectations`.

    Columns with no nulls get a not-null fail rule. All other rules only warn, because dropping rows
    is a business decision. Rules that would become stale, such as upper bounds on IDs and
    timestamps, are not proposed.
    """
    columns = {
        ".".join(map(_sql_identifier, path)): dtype
        for path, dtype in iter_leaf_fields(df.schema)
    }
    n_rows = df.count()
    histograms = _build_histograms(df, columns)
    populated_columns = [name for name in columns if name in histograms]
    candidates = [
        (name, rule)
        for name in populated_columns
        for rule in _generate_candidate_rules(
            name, columns[name], histograms[name], n_rows
        )
    ]
    for start_col, end_col in permutations(
        [
            name
            for name in populated_columns
            if isinstance(columns[name], _TEMPORAL_TYPES)
        ],
        2,
    ):
        condition = (
            f"{start_col} IS NULL OR {end_col} IS NULL OR {start_col} <= {end_col}"
        )
        candidates.append(
            (start_col, warn(f"{start_col} is not after {end_col}", condition))
        )

    counts = count_rules(df, [rule for _, rule in candidates])
    rows = [
        (
            name,
            str(rule.action),
            rule.name,
            rule.condition,
            n_rows,
            n_failed,
            n_failed / n_rows,
        )
        for (name, rule), n_failed in zip(candidates, counts.failed)
        if n_failed <= max_failure_rate * n_rows
    ]
    return create_local_dataframe(df.sparkSession, rows, _PROPOSAL_SCHEMA)


def _build_histograms(
    df: DataFrame, columns: Mapping[str, DataType]
) -> dict[str, _Histogram]:
    names = list(columns)
    stack_args = ", ".join(
        f"'{kind}', string({expr})" for kind, expr in _bin_expressions().items()
    )
    bins_df = (
        _count_values(df, columns)
        .selectExpr(
            "index", f"stack({len(_BIN_KINDS)}, {stack_args}) AS (kind, bin)", "n"
        )
        .filter("bin IS NOT NULL")
        .groupBy("index", "kind", "bin")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(
        Window.partitionBy("index", "kind").orderBy(F.desc("n"), "bin")
    )
    histograms = defaultdict(_Histogram)
    with saved_briefly(bins_df) as saved:
        frequent_df = (
            saved.rows.filter("kind != 'size'")
            .withColumn("rank", rank)
            .filter(F.col("rank") <= int(1 / _RARE_FRACTION))
        )
        for index, kind, value, count in (
            saved.rows.filter("kind = 'size'").union(frequent_df.drop("rank")).collect()
        ):
            getattr(histograms[names[index]], kind)[value] = count
    for name, histogram in histograms.items():
        _resolve_digests(df, name, histogram)
    return dict(histograms)


def _count_values(df: DataFrame, columns: Mapping[str, DataType]) -> DataFrame:
    """Return each value (`text` for strings, otherwise `size`) with its column `index` and row count `n`.

    Equal values are aggregated so that the regexes run once per distinct value. Long strings are
    left as one row each to avoid shuffling them.
    """

    def unpivot_values(value_exprs: Mapping[int, tuple[str, str]]) -> DataFrame:
        cell_template = (
            "struct({0} AS index, double({1}) AS size, string({2}) AS text) AS cell_{0}"
        )
        wide_df = df.selectExpr(
            *(
                cell_template.format(index, *exprs)
                for index, exprs in value_exprs.items()
            )
        )
        return wide_df.unpivot([], wide_df.columns, "name", "cell").select("cell.*")

    value_exprs = {
        index: (
            ("NULL", name)
            if isinstance(dtype, StringType)
            else (_size(name, dtype), "NULL")
        )
        for index, (name, dtype) in enumerate(columns.items())
    }
    is_long = F.expr(f"(octet_length(text) > {_DIGEST_LENGTH}) IS TRUE")
    counts_df = (
        unpivot_values(value_exprs)
        .filter(~is_long)
        .groupBy("index", "size", "text")
        .agg(F.count("*").alias("n"))
    )
    string_exprs = {
        index: value_exprs[index]
        for index, dtype in enumerate(columns.values())
        if isinstance(dtype, StringType)
    }
    return (
        counts_df.union(
            unpivot_values(string_exprs).filter(is_long).withColumn("n", F.lit(1))
        )
        if string_exprs
        else counts_df
    )


def _resolve_digests(df: DataFrame, name: str, histogram: _Histogram) -> None:
    """Look up the original strings for frequent digests that could belong in an allowed-values list."""
    frequent = histogram.explained_by(histogram.code | histogram.digest)
    if frequent_digests := [
        digest for digest in histogram.digest if digest in frequent
    ]:
        values_df = df.selectExpr(
            f"{name} AS code", f"sha2({name}, 256) AS digest"
        ).filter(F.col("digest").isin(frequent_digests))
        histogram.code |= {
            value: histogram.digest[digest]
            for value, digest in values_df.distinct().collect()
        }


def _size(name: str, dtype: DataType) -> str:
    """Return the SQL expression that maps a value to its `size` bin."""

    def log_bin_expr(value_expr: str) -> str:
        bin_index = f"floor(ln(abs(double({value_expr}))) * {_BINS_PER_LOG_UNIT})"
        return f"signum({value_expr}) * coalesce(exp({bin_index} / {_BINS_PER_LOG_UNIT}), 0)"

    if isinstance(dtype, NumericType):
        return log_bin_expr(name)
    if isinstance(dtype, _TEMPORAL_TYPES):
        return f"year({name})"
    if isinstance(dtype, ArrayType):
        return f"array_size({name})"
    if isinstance(dtype, StringType):
        return log_bin_expr(f"length({name})")
    return f"IF({name} IS NULL, NULL, 0)"


def _bin_expressions() -> dict[str, str]:
    """Return one SQL binning expression per bin kind, to apply to the output of `_count_values`."""
    is_json = f"startswith(ltrim(text), '{_JSON_OBJECT}')"
    is_short = f"length(text) <= {_DIGEST_LENGTH}"
    # Strings containing spaces get no format rule, so they all share one bin.
    form_expr = token_expr = f"IF({is_json} OR contains(text, ' '), ' ', text)"
    for symbol, pattern in _FORM_SYMBOL_PATTERNS.items():
        form_expr = f"regexp_replace({form_expr}, '{pattern}', '{symbol}')"
    return {
        "size": f"coalesce(size, {_size('text', StringType())})",
        "code": f"CASE WHEN {is_json} THEN '{_JSON_OBJECT}' WHEN {is_short} THEN text END",
        "digest": f"IF({is_json} OR {is_short}, NULL, sha2(text, 256))",
        "form": form_expr,
        "layout": f"regexp_replace({token_expr}, '{_LAYOUT_CHARACTER}', '{_LAYOUT_SIGN}')",
    }


def _generate_candidate_rules(
    name: str, dtype: DataType, histogram: _Histogram, n_rows: int
) -> Iterator[Rule]:
    has_no_nulls = histogram.filled == n_rows
    yield Rule(
        Action.FAIL if has_no_nulls else Action.WARN,
        f"{name} is present",
        f"{name} IS NOT NULL",
    )
    for description, condition in _value_conditions(name, dtype, histogram):
        yield warn(
            f"{name} {description}",
            condition if has_no_nulls else f"{name} IS NULL OR {condition}",
        )


def _value_conditions(
    name: str, dtype: DataType, histogram: _Histogram
) -> Iterator[tuple[str, str]]:
    if histogram.usual_range() is None:
        return
    low, high = histogram.usual_range()
    if isinstance(dtype, NumericType) and re.search(r"(?i)(\bid|_id|key)`?$", name):
        if low >= 0:
            yield "is not negative", f"{name} >= 0"
    elif isinstance(dtype, NumericType):
        margin = high - low or abs(high) or 1
        lower_bound = _round_bound(
            max(low - margin, 0) if low >= 0 else low - margin, margin, math.floor
        )
        yield "is in its usual range", f"{name} BETWEEN {lower_bound} AND {_round_bound(high + margin, margin, math.ceil)}"
    elif isinstance(dtype, _TEMPORAL_TYPES):
        yield "is not implausibly old", f"year({name}) >= {int(low) - 1}"
    elif isinstance(dtype, ArrayType):
        yield "has few elements", f"array_size({name}) <= {2 * int(high) + 1}"
        yield "has no null element", f"forall({name}, element -> element IS NOT NULL)"
    elif isinstance(dtype, StringType):
        yield from _text_conditions(name, histogram, high)


def _text_conditions(
    name: str, histogram: _Histogram, typical_max_length: float
) -> Iterator[tuple[str, str]]:
    is_json = histogram.code.get(_JSON_OBJECT, 0) >= histogram.filled / 2
    value_counts = histogram.explained_by(histogram.code)
    patterns = _infer_patterns(histogram)
    # Among values that differ only in case or surrounding whitespace, treat the most frequent as canonical.
    canonical_values = {
        value.strip().lower(): value
        for value in sorted(value_counts, key=value_counts.get)
    }
    if is_json:
        yield "is a JSON object", f"json_object_keys({name}) IS NOT NULL"
    elif 0 < len(canonical_values) <= min(_MAX_LISTED_VALUES, histogram.filled / 10):
        yield "is a known value", f"{name} IN ({', '.join(map(_sql_string_literal, sorted(canonical_values.values())))})"
        return
    elif patterns:
        yield "has its usual form", f"{name} RLIKE {_sql_string_literal('^(' + '|'.join(patterns) + ')$')}"
        return
    else:
        yield "is not blank", f"trim({name}) <> ''"
    yield "is not overlong", f"length({name}) <= {_round_bound(2 * typical_max_length + 1, typical_max_length + 1, math.ceil)}"


def _infer_patterns(histogram: _Histogram) -> list[str]:
    """Return regexes for a small set of `form` patterns covering a column, falling back to `layout` patterns."""
    forms = histogram.explained_by(histogram.form)
    layouts = histogram.explained_by(histogram.layout)
    if 0 < len(forms) <= _MAX_LISTED_VALUES:
        return [
            "".join(
                _FORM_SYMBOL_PATTERNS.get(symbol, re.escape(symbol)) for symbol in form
            )
            for form in sorted(forms)
        ]
    if len(layouts) > _MAX_LISTED_VALUES:
        return []
    run_pattern = f"{_LAYOUT_SIGN}+"
    escaped = map(re.escape, sorted(layouts))
    return [
        re.sub(
            run_pattern, lambda match: f"{_LAYOUT_CHARACTER}{{{len(match[0])}}}", layout
        )
        for layout in escaped
    ]


def _round_bound(
    value: float, scale: float, round_fn: Callable[[float], int]
) -> int | float:
    """Round `value` to the order of magnitude of `scale` using `round_fn`, to give a human-readable bound."""
    exponent = math.floor(math.log10(scale))
    rounded = round_fn(value / 10**exponent) * 10**exponent
    return rounded if exponent >= 0 else round(rounded, -exponent)


def _sql_identifier(name: str) -> str:
    return name if re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII) else quote(name)


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
