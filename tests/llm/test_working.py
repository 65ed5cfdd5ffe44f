"""Test that working tables use shared storage and skewed join keys are spread across tasks."""

from pathlib import Path

from pyspark.sql.functions import spark_partition_id

from larder.llm.documents import prefilter_by_keys
from larder.llm.working import KeyCounts, n_rows, store
from tests.support import collect_rows

ROW_COUNT = 60_000


def test_store_uses_checkpoint_dir_and_preserves_spark_conf(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    original_conf = spark.conf.getAll
    files = store(spark.range(3).repartition(2)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)
    assert original_conf.items() <= spark.conf.getAll.items()


def test_join_distributes_skewed_key_and_preserves_row_count(
    spark, configure, as_if_large
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    df = spark.range(ROW_COUNT).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id AS payload"
    )
    joined_df = KeyCounts(df.groupBy("key").agg(n_rows()), ["key"]).join(df)
    partition_sizes = collect_rows(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert (
        sum(size for (size,) in partition_sizes) == ROW_COUNT
        and max(partition_sizes)[0] < ROW_COUNT / 8
    )


def test_prefilter_has_no_false_negatives_and_anti_join_is_its_complement(
    spark, monkeypatch
):
    monkeypatch.setattr("larder.llm.documents._SIEVE_WORDS", 16)
    df = spark.range(2000).selectExpr("id", "-id AS tag")
    keys_df = df.where("id < 100")
    candidates, excluded = (
        set(collect_rows(prefilter_by_keys(df, keys_df, how)))
        for how in ("left_semi", "left_anti")
    )
    assert set(collect_rows(keys_df)) < candidates and len(candidates) < 400
    assert not candidates & excluded and len(candidates | excluded) == 2000
