"""Exact column statistics for writing data quality rules and choosing keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from stepgate.functions.columns import iter_leaf_fields, quote
from stepgate.functions.transformations import union_all_by_name
from stepgate.sources.files import create_local_dataframe


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute row, null and distinct counts per column, plus blank count and maximum length for strings.

    Struct fields use dot notation, such as `device.model`. By default, everything except arrays and
    maps is profiled. Columns of the same type are unpivoted and counted by value, which reads each
    column once, preserves data types and pre-aggregates frequent values before the shuffle.
    """
    if columns is None:
        leaf_paths = [
            path
            for path, leaf_type in iter_leaf_fields(df.schema)
            if not isinstance(leaf_type, ArrayType | MapType)
        ]
        columns, expressions = [".".join(path) for path in leaf_paths], [
            ".".join(map(quote, path)) for path in leaf_paths
        ]
    else:
        expressions = columns
    indexed_df = df.select(
        *(
            F.col(expression).alias(str(index))
            for index, expression in enumerate(expressions)
        )
    )
    indexes_by_type = defaultdict(list)
    for field in indexed_df.schema:
        indexes_by_type[field.dataType].append(field.name)

    stats_dfs = []
    for data_type, indexes in indexes_by_type.items():
        value_counts_df = (
            indexed_df.unpivot([], indexes, "index", "value")
            .groupBy("index", "value")
            .count()
        )
        stat_exprs = ["index", "count", "value IS NULL AS is_null"]
        if data_type == StringType():
            stat_exprs += [
                "IF(btrim(value, ' ') = '', count, 0) AS blanks",
                "length(value) AS length",
            ]
        stats_dfs.append(value_counts_df.selectExpr(*stat_exprs))
    # Add a zero-count placeholder row per column so that an empty table still gets a profile.
    placeholder_rows = [
        (field.name, 0, True, 0 if field.dataType == StringType() else None, None)
        for field in indexed_df.schema
    ]
    stats_schema = (
        "index STRING, count BIGINT, is_null BOOLEAN, blanks BIGINT, length INT"
    )
    stats_dfs.append(
        create_local_dataframe(df.sparkSession, placeholder_rows, stats_schema)
    )
    return (
        union_all_by_name(*stats_dfs)
        .groupBy("index")
        .agg(
            F.sum("count").alias("n_rows"),
            F.expr("sum(count) FILTER (WHERE is_null) AS n_null"),
            F.count_if(~F.col("is_null")).alias("n_distinct"),
            F.sum("blanks").alias("n_blank"),
            F.max("length").alias("max_length"),
        )
        .select(
            F.lit(list(columns))[F.col("index").cast("int")].alias("column_name"), "*"
        )
        .drop("index")
    )


def detect_null_rate_drift(
    df: DataFrame, period: Column, factor: float = 2.0, sigmas: float = 5.0
) -> DataFrame:
    """Find periods in which a column's null rate is far above its baseline across all other periods.

    The rate must exceed `factor` times the baseline (`usual_rate`), and the null count must exceed the
    expected count by `sigmas` standard deviations, to avoid false positives in small periods. All columns,
    including nested fields, are counted in a single pass; later steps use only those counts.
    """
    leaf_paths = [path for path, _ in iter_leaf_fields(df.schema)]
    null_counts = F.array(
        *(F.count_if(F.isnull(".".join(map(quote, path)))) for path in leaf_paths)
    )
    counts_df = (
        df.groupBy(period.alias("period"))
        .agg(F.count("*").alias("n_rows"), null_counts.alias("nulls"))
        .select("period", "n_rows", F.posexplode("nulls").alias("position", "n_null"))
    )
    column_window = Window.partitionBy("position")
    baseline_rows, baseline_nulls = (
        F.sum(name).over(column_window) - F.col(name) for name in ("n_rows", "n_null")
    )
    expected_nulls = F.col("n_rows") * F.col("usual_rate")
    return (
        counts_df.withColumn("usual_rate", F.try_divide(baseline_nulls, baseline_rows))
        .filter(
            F.col("n_null")
            > F.greatest(
                factor * expected_nulls,
                expected_nulls + sigmas * F.sqrt(expected_nulls + 1),
            )
        )
        .select(
            F.lit([".".join(path) for path in leaf_paths])[F.col("position")].alias(
                "column_name"
            ),
            "period",
            "n_rows",
            "n_null",
            (F.col("n_null") / F.col("n_rows")).alias("null_rate"),
            "usual_rate",
        )
    )
