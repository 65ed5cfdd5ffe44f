"""Tests that table writes are atomic and never delete files."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit

from larder.settings import WAREHOUSE_NAME
from larder.storage.scratch import materialize, get_checkpoint_dir
from larder.storage.warehouse import LAYERS, Warehouse
from tests.support import collect_rows


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "numbers")


def _ids(warehouse):
    """Return the table's sorted IDs, asserting that catalog and direct file reads match."""
    catalog_rows = sorted(collect_rows(warehouse.read("silver", "numbers"), "id"))
    assert catalog_rows == sorted(
        collect_rows(warehouse.table("silver", "numbers").read(), "id")
    )
    return [row_id for (row_id,) in catalog_rows]


def test_namespaces_have_comments(spark, warehouse):
    for layer, comment in LAYERS.items():
        assert (
            spark.catalog.getDatabase(warehouse.namespace(layer)).description == comment
        )


def test_table_can_be_replaced_by_query_on_itself(spark, warehouse, table):
    table.replace(spark.range(2))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 AS id"))
    assert _ids(warehouse) == [10, 11]
    table.replace(table.read().withColumn("extra", lit("x")))
    assert warehouse.read("silver", "numbers").columns == ["id", "extra"]
    assert sorted(collect_rows(original_df)) == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged(spark, warehouse, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(8).selectExpr("IF(id < 7, id, raise_error('disk full')) AS id")
        )
    assert _ids(warehouse) == [0, 1]


def test_only_specified_partitions_are_replaced(spark, warehouse, table):
    partition_expr = floor(col("id") / 10)
    table.replace(spark.range(0, 30, 10), partition_expr)
    unchanged_path = table.folders()["0"]
    table.replace_partitions({"1", "2", "3"}, spark.range(15, 36, 20), partition_expr)
    assert _ids(warehouse) == [0, 15, 35]
    assert table.folders()["0"] == unchanged_path
    assert collect_rows(table.read({"3"})) == [(35,)]


def test_table_can_be_republished_from_files(spark, warehouse, table):
    table.replace(spark.range(3), col("id"))
    warehouse.reset()
    assert not spark.catalog.tableExists(table.name)
    (stored_table,) = warehouse.stored_tables()
    stored_table.publish()
    assert _ids(warehouse) == [0, 1, 2]


def test_superseded_paths_are_listed_but_not_deleted(spark, table):
    table.replace(spark.range(1))
    (old_path,) = table.folders().values()
    table.replace(spark.range(2), col("id"))
    assert table.superseded_paths() == [
        old_path,
        f"{table.root}/_versions/000000000001.json",
    ]
    assert spark.read.parquet(old_path).count() == 1


def test_copied_warehouse_is_self_contained(spark, tmp_path, own_namespaces):
    Warehouse(spark, str(tmp_path / "first")).table("silver", "numbers").replace(
        spark.range(2)
    )
    shutil.copytree(tmp_path / "first", tmp_path / "copy")
    copied_table = Warehouse(spark, str(tmp_path / "copy")).table("silver", "numbers")
    assert all("/copy/" in file for file in copied_table.read().inputFiles())
    assert copied_table.superseded_paths() == []


def test_reading_unwritten_table_raises(table):
    with pytest.raises(FileNotFoundError, match="numbers"):
        table.read()


def test_reset_preserves_temp_views(spark, warehouse, table):
    table.replace(spark.range(1))
    for name in ("numbers", "others"):
        spark.range(5).createTempView(name)
    warehouse.reset()
    assert not warehouse.has("silver", "numbers")
    assert spark.catalog.dropTempView("numbers") and spark.catalog.dropTempView(
        "others"
    )


def test_reset_refuses_to_drop_managed_table(spark, warehouse):
    spark.range(1).write.saveAsTable(f"{warehouse.namespace('gold')}.notes")
    with pytest.raises(ValueError, match="would lose data"):
        warehouse.reset()
    assert warehouse.read("gold", "notes").count() == 1


def test_target_path_supports_special_characters(spark, tmp_path, own_namespaces):
    warehouse = Warehouse(spark, str(tmp_path / "chef's 100% café"))
    table = warehouse.table("silver", "numbers")
    table.replace(spark.range(2))
    assert _ids(warehouse) == [0, 1]
    table.replace(spark.range(3), col("id"))
    assert _ids(warehouse) == [0, 1, 2]


def test_warehouse_name_must_be_valid_identifier(spark, configure):
    configure({WAREHOUSE_NAME.key: "two words"})
    with pytest.raises(ValueError, match="two words"):
        Warehouse(spark)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
