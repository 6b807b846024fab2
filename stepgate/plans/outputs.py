"""Infer the output columns of steps from a catalog listing, without reading any data.

The listing has one row per column, with a lower-cased `table_name`, `column_name` and `data_type`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.functions.column_lists import parse_column_list
from stepgate.functions.columns import let, lookup_array
from stepgate.functions.transformations import (
    COUNT_COLUMN,
    KEY_COUNTS,
    LEFT_ALIAS,
    LEFT_TAG,
    PASS_THROUGH,
    REQUIRED_ALIASES,
    RIGHT_ALIAS,
    RIGHT_TAG,
    TAGGED_UNION,
)
from stepgate.operators.graph import collect_ancestor_values
from stepgate.operators.joins import lookup
from stepgate.plans.steps import (
    CALL,
    RULES,
    SCHEMA,
    SOURCES,
    TARGET_NAME,
    TARGET_TYPE,
    arguments,
    explode_steps,
    is_stored,
    key_names,
    link_steps,
    target_name,
)
from stepgate.sources.storage import read_materialized_results, save, scratch_scope

_COLUMN_TYPE = "STRUCT<name: STRING, type: STRING>"
_COLUMN_ARRAY_TYPE = f"ARRAY<{_COLUMN_TYPE}>"
_OUTPUT_TYPE = f"STRUCT<tables: ARRAY<STRING>, columns: {_COLUMN_ARRAY_TYPE}>"

# A single pass over a job's `calls`. `done` accumulates the outputs of earlier steps, and `found`
# holds the catalog entries that match the tables and columns the job references.
_INPUTS_SQL = """
    transform(call.inputs, input -> CASE
        WHEN input.producer IS NOT NULL THEN done[input.producer]
        WHEN array_contains(found.table_name, input.name) THEN struct(
            array(input.name) AS tables,
            filter(found, entry -> entry.table_name = input.name AND entry.column.name IS NOT NULL).column AS columns)
    END)
"""
_RESULT_SQL = f"""
    CASE
        WHEN exists(inputs, input -> input IS NULL) THEN NULL
        WHEN call.function = '{PASS_THROUGH}' THEN inputs[0]
        WHEN call.function = '{TAGGED_UNION}' THEN struct(
            array_sort(array_distinct(flatten(inputs.tables))) AS tables,
            array_union(flatten(inputs.columns), array(
                struct('{LEFT_TAG}' AS name, 'STRING' AS type),
                struct('{RIGHT_TAG}' AS name, 'STRING' AS type))) AS columns)
        WHEN forall(call.keys, key -> array_contains(inputs[0].columns.name, key)) THEN struct(
            array() AS tables,
            array_append(
                filter(inputs[0].columns, column -> array_contains(call.keys, column.name)),
                struct('{COUNT_COLUMN}' AS name, 'BIGINT' AS type)) AS columns)
    END
"""
_INFER_OUTPUTS_SQL = f"""
    aggregate(job.calls, CAST(array() AS ARRAY<{_OUTPUT_TYPE}>), (done, call) -> array_append(done, CAST(coalesce(
        transform(array({_INPUTS_SQL}), inputs -> {_RESULT_SQL})[0],
        IF(call.declared IS NULL, NULL, struct(array() AS tables, call.declared AS columns))
    ) AS {_OUTPUT_TYPE})))
"""
_EXTERNAL_INPUTS_SQL = "array_distinct(filter(flatten(array_compact(job.calls.inputs)), i -> i.producer IS NULL).name)"
# A step's output consists of every column of `output.tables`, plus its own `output.columns`.
_OUTPUT_PARTS_SQL = """inline(concat(
    transform(output.tables, name -> struct(name AS table_name, NULL AS own)),
    transform(output.columns, column -> struct(NULL AS table_name, column AS own))))"""
# Most job chains resolve within this many passes, which is cheaper than pointer doubling.
_PASSES_PER_DOUBLING = 6
# Placeholder column that represents all unreferenced columns of a table.
_OTHER_COLUMNS_PLACEHOLDER = "\0"
# Maximum number of table name hashes (eight bytes each) to broadcast.
_MOST_BROADCAST_TABLES = 1_000_000


def infer_step_outputs(
    configs: DataFrame,
    catalog: DataFrame,
    trust_declared: bool = False,
    subject: Callable[[Column], Column] = lambda step: F.array().cast("array<string>"),
    names_in: Callable[[Column], Column] = lambda names: names,
) -> DataFrame:
    """Infer each step's `output`, which is null if it cannot be derived from the built-in transformations.

    An output has all columns of its `tables`, plus its typed `columns`. The latter include only the
    table columns that the job references, so a very wide table is never collected into one row. A job
    references its keys and the names that `names_in` extracts from each step's `subject`, which is
    also returned. With `trust_declared`, an unknown output falls back to the declared schema, and
    the subject may use the step's schema and rules.
    """
    return _resolve_job_outputs(
        _build_job_structs(configs, trust_declared, subject), catalog, names_in
    )


def _build_job_structs(
    configs: DataFrame, trust_declared: bool, subject: Callable[[Column], Column]
) -> DataFrame:
    linked = link_steps(
        configs, CALL, *([TARGET_TYPE, SCHEMA, RULES] if trust_declared else [])
    )
    calls = F.transform(
        "linked",
        lambda linked_step: _build_call_struct(linked_step, trust_declared, subject),
    )
    return linked.select(F.struct("pipeline_id", calls.alias("calls")).alias("job"))


def _resolve_job_outputs(
    jobs: DataFrame,
    catalog: DataFrame,
    names_in: Callable[[Column], Column],
    column_filter: DataFrame | None = None,
) -> DataFrame:
    referenced_names = F.flatten(
        F.array_compact(
            F.concat("job.calls.keys", F.transform("job.calls.subject", names_in))
        )
    )

    def build_lookup_keys(names: Column) -> Column:
        def build_table_keys(table: Column) -> Column:
            return F.transform(
                names,
                lambda name: F.struct(table.alias("table_name"), name.alias("name")),
            )

        return F.flatten(F.transform(F.expr(_EXTERNAL_INPUTS_SQL), build_table_keys))

    # A lookup key with a null column name checks whether the table exists.
    lookup_keys = let(
        F.array_prepend(F.array_distinct(referenced_names), F.lit(None)),
        build_lookup_keys,
    )
    # Config rows have no unique id, so use a content hash, which is stable across task retries.
    # Salting it with the input partition id avoids skew when a row has many duplicates.
    job_lookups = (
        jobs.withColumns(
            {
                "content": F.unhex(F.sha2(F.to_json("job"), 256)),
                "partition": F.spark_partition_id(),
            }
        )
        .select("*", F.posexplode_outer(lookup_keys).alias("position", "question"))
        .selectExpr(
            "content", "partition", "IF(position > 0, NULL, job) AS job", "question.*"
        )
    )
    columns = _typed_columns(catalog)
    if column_filter is not None:
        columns = lookup(columns, column_filter, "name", "left_semi").union(
            columns.filter("name IS NULL")
        )
    catalog_entries = columns.unionByName(
        catalog.select("table_name").distinct(), allowMissingColumns=True
    )
    resolved_jobs = (
        lookup(
            job_lookups,
            catalog_entries.withColumn("is_listed", F.lit(True)),
            ["table_name", "name"],
            match_nulls=True,
        )
        .groupBy("content", "partition")
        .agg(
            F.first("job", ignorenulls=True).alias("job"),
            F.count("job").alias("copies"),
            F.expr(
                "collect_set(IF(is_listed, struct(table_name, struct(name, type) AS column), NULL)) AS found"
            ),
        )
    )
    steps = F.arrays_zip(
        F.expr(_INFER_OUTPUTS_SQL).alias("output"),
        F.col("job.calls.subject").alias("subject"),
    )
    return (
        resolved_jobs.select(
            "job.pipeline_id", "copies", F.posexplode(steps).alias("step_index", "step")
        )
        .select("*", F.explode(F.sequence(F.lit(1), "copies")))
        .select("pipeline_id", "step_index", "step.*")
    )


def with_declared_tables(catalog: DataFrame, configs: DataFrame) -> DataFrame:
    """Add stored targets with a declared schema to the listing, so that their readers can be checked too."""
    step = F.col("step")
    steps = explode_steps(configs, TARGET_TYPE, TARGET_NAME, SCHEMA)
    declared = steps.select(
        target_name(step).alias("table_name"), F.inline(_declared_columns(step))
    )
    catalog_columns = catalog.select("table_name", "column_name", "data_type")
    return catalog_columns.union(declared.filter("table_name IS NOT NULL").distinct())


def with_stored_tables(
    catalog: DataFrame, configs: DataFrame, names: DataFrame | None = None
) -> DataFrame:
    """Like `with_declared_tables`, but also add stored targets whose columns can be inferred from their steps.

    Each pass revisits only the jobs that read a table updated by the previous pass, and
    shuffles only the columns of the tables that those jobs read or write.
    Every few passes, chains of pass-through and union jobs are fully resolved by pointer
    doubling. One pass per job is still needed for key counts, unions of two unresolved tables, and
    columns that another writer adds to an already resolved table.

    If `names` is given, only the columns matching its lower-cased `name` values and the jobs' keys are
    propagated, and a single placeholder replaces the rest. This prevents a table with many writers from
    propagating all their columns to each of its readers.
    """

    def get_undeclared_target(step: Column) -> Column:
        return F.array_compact(
            F.array(
                F.when(
                    is_stored(step) & _declared_columns(step).isNull(),
                    target_name(step),
                )
            )
        )

    with scratch_scope() as scratch:
        results, keys = [save(with_declared_tables(catalog, configs))], save(
            _list_key_names(configs)
        ).rows
        if names is not None:
            results = [
                save(_prune_columns(results[0].rows, names.select("name").union(keys)))
            ]
        jobs = _build_job_structs(configs, True, get_undeclared_target).filter(
            "size(flatten(job.calls.subject)) > 0"
        )
        jobs = save(
            jobs.selectExpr(
                "job",
                f"{_EXTERNAL_INPUTS_SQL} AS reads",
                "flatten(job.calls.subject) AS writes",
            )
        ).rows
        hashes_sql = (
            "transform(array_union(reads, writes), name -> xxhash64(name)) AS hashes"
        )
        job_inputs = jobs.selectExpr("job", hashes_sql, "reads").selectExpr(
            "job", "hashes", "explode(reads) AS table_name"
        )
        pending_jobs, listing, passthrough_steps, n_passes = (
            jobs,
            read_materialized_results(results),
            None,
            0,
        )
        while (
            inferred := save(_new_columns(pending_jobs.select("job"), listing, keys))
        ).n_rows:
            updates, n_passes = [inferred], n_passes + 1
            if n_passes % _PASSES_PER_DOUBLING == 0:
                passthrough_steps = passthrough_steps or save(
                    _find_passthrough_steps(jobs)
                )
                updates.append(
                    save(
                        _resolve_chained_columns(
                            passthrough_steps.rows,
                            read_materialized_results([*results, inferred]),
                        )
                    )
                )
            results += updates
            updated_tables = (
                read_materialized_results(updates).select("table_name").distinct()
            )
            pending_jobs = lookup(job_inputs, updated_tables, "table_name", "left_semi")
            listing = _prune_tables(
                read_materialized_results(results),
                pending_jobs.selectExpr("explode(hashes) AS hash").distinct(),
            )
        return scratch.keep(save(read_materialized_results(results))).rows


def _list_key_names(configs: DataFrame) -> DataFrame:
    """Return the distinct `name` of every grouping key used by a key count step."""
    step = F.col("step")
    key_count_steps = explode_steps(configs, CALL).filter(
        step["transformation"]["transformation_id"] == KEY_COUNTS
    )
    return (
        key_count_steps.select(step)
        .distinct()
        .select(F.explode(key_names(arguments(step))).alias("name"))
        .distinct()
    )


def _prune_columns(listing: DataFrame, names: DataFrame) -> DataFrame:
    """Replace the columns that are not in `names` with a single placeholder per table."""
    columns = _typed_columns(listing)
    referenced_names = save(
        lookup(columns.select("name").distinct(), names.distinct(), "name", "left_semi")
    ).rows
    is_unreferenced = F.expr(
        "is_asked IS NULL AND name IS NOT NULL AND type IS NOT NULL"
    )
    flagged_columns = lookup(
        columns, referenced_names.withColumn("is_asked", F.lit(True)), "name"
    )
    return flagged_columns.select(
        "table_name",
        F.when(is_unreferenced, _OTHER_COLUMNS_PLACEHOLDER)
        .otherwise(F.col("name"))
        .alias("column_name"),
        F.when(is_unreferenced, "VOID").otherwise(F.col("type")).alias("data_type"),
    ).distinct()


def _prune_tables(listing: DataFrame, hashes: DataFrame) -> DataFrame:
    """Filter tables by name `hash` without a shuffle. Skip the filter if there are too many hashes to broadcast."""
    if hashes.count() > _MOST_BROADCAST_TABLES:
        return listing
    return listing.join(
        F.broadcast(hashes), F.xxhash64("table_name") == F.col("hash"), "left_semi"
    )


def _new_columns(jobs: DataFrame, listing: DataFrame, keys: DataFrame) -> DataFrame:
    """Infer the columns of the targets in each step's `subject`, and return those not yet in `listing`."""
    steps = _resolve_job_outputs(
        jobs, listing, lambda names: F.slice(names, 1, 0), keys
    )
    output_parts = steps.selectExpr("explode(subject) AS target", "output").selectExpr(
        "target", _OUTPUT_PARTS_SQL
    )
    columns = lookup(output_parts, _typed_columns(listing), "table_name").selectExpr(
        "target AS table_name",
        "coalesce(name, own.name) AS column_name",
        "coalesce(type, own.type) AS data_type",
    )
    return columns.dropna().subtract(_typed_columns(listing))


def _find_passthrough_steps(jobs: DataFrame) -> DataFrame:
    """Return the `target` and `output` of each step that passes through all columns of its source tables."""

    def clear_keys_and_schema(call: Column) -> Column:
        call_without_keys = call.withField("keys", F.lit(None).cast("array<string>"))
        return call_without_keys.withField(
            "declared", F.lit(None).cast(_COLUMN_ARRAY_TYPE)
        )

    jobs_with_stub_catalog = jobs.select(
        F.col("job")
        .withField("calls", F.transform("job.calls", clear_keys_and_schema))
        .alias("job"),
        F.expr(
            f"transform({_EXTERNAL_INPUTS_SQL}, name -> struct(name AS table_name, NULL::{_COLUMN_TYPE} AS column)) AS found"
        ),
    )
    steps = F.arrays_zip(
        F.expr(_INFER_OUTPUTS_SQL).alias("output"),
        F.col("job.calls.subject").alias("subject"),
    )
    return (
        jobs_with_stub_catalog.select(F.inline(steps))
        .selectExpr("explode(subject) AS target", "output")
        .dropna()
        .distinct()
    )


def _resolve_chained_columns(
    passthrough_steps: DataFrame, listing: DataFrame
) -> DataFrame:
    """Propagate columns from known tables to unresolved targets, through steps with at most one unresolved source."""
    columns = _typed_columns(listing).dropna()
    known_tables = columns.selectExpr("table_name", "true AS is_known").distinct()
    unresolved_steps = lookup(
        passthrough_steps,
        known_tables.selectExpr("table_name AS target"),
        "target",
        "left_anti",
    )
    sources = lookup(
        unresolved_steps.selectExpr("*", "explode(output.tables) AS table_name"),
        known_tables,
        "table_name",
    )
    steps = sources.groupBy("target", "output").agg(
        F.expr("count_if(is_known IS NULL) AS n_awaited")
    )
    target_outputs = (
        steps.filter("n_awaited <= 1")
        .groupBy("target")
        .agg(F.expr("min((n_awaited, output)).output AS output"))
    )
    graph_rows = lookup(
        target_outputs.selectExpr("target", _OUTPUT_PARTS_SQL), columns, "table_name"
    ).selectExpr(
        "target AS node",
        "IF(name IS NULL, table_name, NULL) AS parent",
        "IF(name IS NULL, own, (name, type)) AS value",
    )
    inherited = collect_ancestor_values(graph_rows.distinct()).rows
    return inherited.selectExpr(
        "node AS table_name", "value.name AS column_name", "value.type AS data_type"
    )


def propagate_columns(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per lower-cased output column of every step whose output can be inferred."""
    outputs = save(
        infer_step_outputs(configs, catalog)
        .drop("subject")
        .filter("output IS NOT NULL")
    ).rows
    return _explode_output_columns(outputs, catalog).select(
        "pipeline_id", "step_index", "column_name"
    )


def check_declared_schemas(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the columns that would fail validation against a stored target's declared schema at run time.

    `problem` is 'not_produced' for a declared column missing from the step's output, and 'not_declared' for
    an output column missing from the schema. Steps whose output is unknown are omitted.
    """
    catalog = save(with_declared_tables(catalog, configs)).rows
    steps = infer_step_outputs(
        configs,
        catalog,
        trust_declared=True,
        subject=lambda step: _declared_columns(step)["name"],
    )
    outputs = save(steps.filter("output IS NOT NULL AND subject IS NOT NULL")).rows
    missing = outputs.selectExpr(
        "*", "explode(array_except(subject, output.columns.name)) AS column_name"
    )
    undeclared = _explode_output_columns(outputs, catalog).filter(
        "NOT array_contains(subject, column_name)"
    )
    report_columns = ["pipeline_id", "step_index", "column_name"]
    return missing.select(
        *report_columns, F.lit("not_produced").alias("problem")
    ).union(undeclared.select(*report_columns, F.lit("not_declared")))


def find_union_drift(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the columns that a configured union of two catalog tables would fill with nulls or implicitly cast."""

    def get_unique_source(alias: str) -> Column:
        matches = F.filter("step.sources", lambda source: source["alias"] == alias)
        return F.when(
            F.size(matches) == 1, F.lower(F.get(matches, 0)["fully_qualified_name"])
        )

    pair_columns = ["left_table", "right_table"]
    pairs = (
        explode_steps(configs, SOURCES, CALL)
        .filter(F.col("step.transformation.transformation_id") == TAGGED_UNION)
        .select(
            get_unique_source(LEFT_ALIAS).alias("left_table"),
            get_unique_source(RIGHT_ALIAS).alias("right_table"),
        )
        .filter("left_table != right_table")
        .distinct()
    )
    for side in pair_columns:
        pairs = lookup(
            pairs,
            catalog.select(F.col("table_name").alias(side)).distinct(),
            side,
            "left_semi",
        )
    union_inputs = pairs.select(
        *pair_columns, F.explode(F.array(*pair_columns)).alias("table_name")
    )
    return (
        lookup(union_inputs, _typed_columns(catalog), "table_name", "inner")
        .groupBy(*pair_columns, F.col("name").alias("column_name"))
        .agg(
            F.expr(
                "max(upper(replace(type, ' '))) FILTER (WHERE table_name = left_table) AS left_type"
            ),
            F.expr(
                "max(upper(replace(type, ' '))) FILTER (WHERE table_name = right_table) AS right_type"
            ),
        )
        .filter("NOT left_type <=> right_type")
        .selectExpr(
            *pair_columns,
            "column_name",
            "CASE WHEN right_type IS NULL THEN 'left_only' WHEN left_type IS NULL THEN 'right_only' "
            "ELSE 'type_differs' END AS problem",
            "left_type",
            "right_type",
        )
    )


def _typed_columns(catalog: DataFrame) -> DataFrame:
    return catalog.selectExpr(
        "table_name", "lower(column_name) AS name", "data_type AS type"
    )


def _declared_columns(step: Column) -> Column:
    declared = F.when(is_stored(step), parse_column_list(step["target"]["schema"]))
    return F.transform(
        declared, lambda column: F.struct(F.lower(column["name"]), column["type"])
    ).cast(_COLUMN_ARRAY_TYPE)


def _build_call_struct(
    linked_step: Column, trust_declared: bool, subject: Callable[[Column], Column]
) -> Column:
    """Reduce a linked step to the fields that determine its output. A missing alias yields a null input."""
    step = linked_step["step"]
    transformation_id = step["transformation"]["transformation_id"]

    def get_last_input(alias: Column) -> Column:
        return F.try_element_at(
            F.filter(linked_step["inputs"], lambda source: source["alias"] == alias),
            F.lit(-1),
        )

    return F.struct(
        transformation_id.alias("function"),
        F.transform(
            lookup_array(transformation_id, REQUIRED_ALIASES), get_last_input
        ).alias("inputs"),
        F.when(transformation_id == KEY_COUNTS, key_names(arguments(step))).alias(
            "keys"
        ),
        (
            _declared_columns(step)
            if trust_declared
            else F.lit(None).cast(_COLUMN_ARRAY_TYPE)
        ).alias("declared"),
        subject(step).alias("subject"),
    )


def _explode_output_columns(outputs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct `column_name` of its output."""
    outputs = outputs.selectExpr(
        "*", "output.tables", "array_distinct(output.columns.name) AS named"
    ).drop("output")
    # Many steps share the same set of tables, so deduplicate columns once per set.
    table_sets = (
        outputs.select("tables")
        .distinct()
        .select("tables", F.explode("tables").alias("table_name"))
    )
    table_columns = lookup(table_sets, _typed_columns(catalog), "table_name", "inner")
    distinct_columns = table_columns.selectExpr(
        "tables", "name AS column_name"
    ).distinct()
    inherited = lookup(outputs, distinct_columns, "tables", "inner").filter(
        "NOT array_contains(named, column_name)"
    )
    return inherited.unionByName(outputs.withColumn("column_name", F.explode("named")))
