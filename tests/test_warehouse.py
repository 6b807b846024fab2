from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriterV2

from stepgate import (
    ConfigError,
    Job,
    RuleViolation,
    Source,
    Step,
    Warehouse,
    fail,
    run_job,
    scratch_scope,
    store,
)
from stepgate.operators import graph
from stepgate.session import session_settings
from stepgate.sources.storage import (
    SpillableRowBuffer,
    save,
    shared_folder,
    unique_name,
)
from tests.support import to_multiset, final_plan, frame

TABLE = "lake.test.numbers"


def table_location(lake, name) -> Path:
    return Path(urlparse(lake.describe(name)["location"]).path)


def test_publish_overwrites_rows(lake, spark):
    lake.publish(TABLE, spark.range(5))
    lake.publish(TABLE, spark.range(2))
    assert to_multiset(spark.table(lake.resolve(TABLE))) == to_multiset([(0,), (1,)])


def test_publish_overwrites_schema_and_preserves_comment(lake, spark):
    lake.publish(TABLE, spark.range(5), "kept")
    lake.publish(TABLE, frame(spark, "word STRING", [("new",)]))
    assert to_multiset(lake.list_columns(TABLE)) == to_multiset(
        [(TABLE, 0, "word", "string", None, "kept")]
    )
    assert to_multiset(lake.read(TABLE)) == to_multiset([("new",)])
    tables = spark.catalog.listTables(lake.describe(TABLE)["schema_name"])
    assert [table.name for table in tables if not table.isTemporary] == ["numbers"]


def test_failed_write_preserves_table_and_leaves_no_orphan_files(lake, spark):
    lake.publish(TABLE, spark.range(3))
    with pytest.raises(PySparkException, match="disk full"):
        lake.publish(
            TABLE,
            spark.range(100, numPartitions=1).filter(
                "IF(id < 99, true, raise_error('disk full'))"
            ),
        )
    assert lake.count(TABLE) == 3
    assert list(table_location(lake, TABLE).parent.iterdir()) == [
        table_location(lake, TABLE)
    ]


def test_table_can_be_rebuilt_from_itself(lake, spark):
    lake.publish(TABLE, spark.range(3))
    original_df = lake.read(TABLE)
    lake.publish(TABLE, original_df.selectExpr("id + 10 AS id"))
    assert to_multiset(original_df) == to_multiset([(0,), (1,), (2,)])
    assert to_multiset(lake.read(TABLE)) == to_multiset([(10,), (11,), (12,)])


def test_cleanup_removes_only_versions_from_current_run(spark, tmp_path):
    prefix = f"t{unique_name()}_"
    previous_lake, current_lake = (
        Warehouse(spark, {"lake": "spark_catalog"}, prefix, str(tmp_path))
        for _ in range(2)
    )
    previous_lake.publish(TABLE, spark.range(1))
    previous_run_path = table_location(previous_lake, TABLE)
    for row_count in range(2, 6):
        current_lake.publish(TABLE, spark.range(row_count))
    assert previous_run_path.exists()
    assert len(list(previous_run_path.parent.iterdir())) == 3
    assert previous_lake.count(TABLE) == 5
    superseded = [
        Path(urlparse(folder).path) for folder in current_lake.superseded_folders(TABLE)
    ]
    assert superseded == sorted(
        set(previous_run_path.parent.iterdir()) - {table_location(current_lake, TABLE)}
    )


def test_replacing_table_preserves_attached_files(lake, spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "with space"))
    lake.attach(TABLE, str(tmp_path / "with space"))
    assert lake.count(TABLE) == 3
    assert lake.superseded_folders(TABLE) == []
    lake.publish(TABLE, frame(spark, "word STRING", []))
    assert spark.read.parquet(str(tmp_path / "with space")).count() == 3


def test_attached_folder_supports_partition_pruning(lake, spark, tmp_path):
    spark.range(6).selectExpr("id", "int(id % 3) AS part").write.partitionBy(
        "part"
    ).parquet(str(tmp_path / "t"))
    lake.attach(TABLE, str(tmp_path / "t"))
    assert to_multiset(lake.read(TABLE).filter("part = 1")) == to_multiset(
        [(1, 1), (4, 1)]
    )
    assert (
        "(part#"
        in final_plan(lake.read(TABLE).filter("part = 1")).split("PartitionFilters")[1]
    )


def test_publish_keeps_existing_managed_table_as_backup(spark):
    schema = f"t{unique_name()}"
    spark.sql(f"CREATE SCHEMA {schema}")
    spark.range(7).write.saveAsTable(f"{schema}.numbers")
    Warehouse(spark).publish(f"spark_catalog.{schema}.numbers", spark.range(2))
    tables = [
        table.name
        for table in spark.catalog.listTables(schema)
        if not table.isTemporary
    ]
    assert sorted(spark.table(f"{schema}.{name}").count() for name in tables) == [2, 7]
    assert spark.table(f"{schema}.numbers").count() == 2


def test_comments_are_stored_verbatim(lake, spark):
    special_chars_comment = "Owner's \\ café ${env:HOME} {x} :path"
    for comment in ("first", special_chars_comment):
        store(
            lake,
            TABLE,
            spark.range(1),
            schema=r"id BIGINT COMMENT 'it\'s \\ é'",
            comment=comment,
        )
    assert to_multiset(lake.list_columns(TABLE)) == to_multiset(
        [(TABLE, 0, "id", "bigint", "it's \\ é", special_chars_comment)]
    )


def test_names_ignore_case_and_quoting(lake, spark):
    lake.publish("Lake.Test.Select", spark.range(2))
    assert lake.count("`lake`.test.`SELECT`") == 2


def test_names_in_external_catalogs_preserve_case(spark):
    warehouse = Warehouse(spark, {"crm": "postgres"})
    assert warehouse.resolve("CRM.Sales.Orders") == "`postgres`.`Sales`.`Orders`"
    assert not warehouse.is_storable("CRM.Sales.Orders")


@pytest.mark.parametrize(
    "name",
    ["plain", "a.b", "lake..t", "lake.test.x/y", "lake.test.t` USING csv", "other.a.b"],
)
def test_publish_rejects_invalid_table_names(lake, spark, name):
    with pytest.raises(ValueError, match="catalog.schema.table"):
        lake.publish(name, spark.range(1))


def test_read_stream_rejects_batch_table(lake, spark):
    lake.publish(TABLE, spark.range(1))
    with pytest.raises(ValueError, match="only be read as a batch"):
        lake.read_stream(TABLE)


def test_sandboxes_are_isolated(lake, spark):
    lake.publish(TABLE, spark.range(1))
    assert Warehouse.sandbox(spark, "lake").count(TABLE) is None


def test_intermediate_results_are_saved_to_shared_folder(spark):
    saved = save(spark.range(4))
    assert saved.folder.path.startswith(shared_folder(spark))
    assert saved.n_rows == saved.rows.count() == 4


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs://name/warehouse/"}, sparkContext=context
    )
    assert shared_folder(session) == "hdfs://name/warehouse/checkpoints"


def test_scratch_scope_cleans_up_intermediate_files(tmp_path, checkpoints_in):
    spark = checkpoints_in(tmp_path)
    edges_df = frame(
        spark, "src STRING, dst STRING, weight INT", [("a", "b", 1), ("b", "c", 1)]
    )
    with scratch_scope():
        assert graph.longest_paths(edges_df).count() == 2
        assert (
            graph.shortest_hops(edges_df, edges_df.selectExpr("src AS start")).count()
            == 3
        )
        row_buffer = SpillableRowBuffer(spark, "n INT", chunk_rows=2)
        for number in range(5):
            row_buffer.append((number,))
        assert to_multiset(row_buffer.frame()) == to_multiset(
            (number,) for number in range(5)
        )
        assert len(list((tmp_path / "stepgate").iterdir())) == 3
    assert not list((tmp_path / "stepgate").iterdir())


def test_logical_catalogs_sharing_physical_catalog_are_isolated(spark):
    warehouse = Warehouse.sandbox(spark, "dev", "prod")
    warehouse.publish("prod.silver.t", spark.range(5))
    warehouse.publish("dev.silver.t", spark.range(2))
    assert (warehouse.count("prod.silver.t"), warehouse.count("dev.silver.t")) == (5, 2)


def test_targets_resolving_to_same_table_are_rejected_before_any_write(lake, spark):
    lake.publish(TABLE, spark.range(1))
    names = ["lake.test.copy", lake.resolve("lake.test.copy").replace("`", "")]
    with pytest.raises(ConfigError, match="2 of its targets are the one table"):
        run_job(lake, Job("job", [Step(name, [Source(TABLE)]) for name in names]))
    assert not lake.exists(names[0])


def test_external_catalog_receives_only_validated_rows(spark, monkeypatch):
    # Spark ships no second catalog that works without a database, so mock and record the catalog calls.
    calls = []
    monkeypatch.setattr(spark, "sql", lambda statement, *_: calls.append(statement))
    monkeypatch.setattr(
        DataFrameWriterV2,
        "createOrReplace",
        lambda writer: calls.append(writer._df.count()),
    )
    with session_settings(spark, {"spark.sql.catalog.other": "a.Catalog"}):
        with pytest.raises(RuleViolation):
            store(
                Warehouse(spark),
                "other.Sales.T",
                spark.range(3),
                [fail("positive", "id > 0")],
            )
        assert calls == []
        store(Warehouse(spark), "other.Sales.T", spark.range(3))
    assert calls == ["CREATE NAMESPACE IF NOT EXISTS `other`.`Sales`", 3]
