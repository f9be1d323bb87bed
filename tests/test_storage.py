"""Tests for lakehouse tables and scratch storage."""

import os
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support import create_df, local_path, collect_tuples
from trunkline.storage.lakehouse import Lakehouse, MissingTableError, Table
from trunkline.storage.leases import lease
from trunkline.storage.scratch import IterationState, materialize, get_shared_root

UNPARTITIONED_TABLE = Table("silver", "plain")
PARTITIONED_TABLE = Table("silver", "daily", ("day",))


def test_reading_missing_table_raises(lake):
    assert not lake.exists(UNPARTITIONED_TABLE)
    with pytest.raises(MissingTableError):
        lake.read(UNPARTITIONED_TABLE)


def test_overwrite_replaces_rows_and_schema_and_updates_catalog(spark, lake):
    for schema in ("a long, day int", "b long, day int", "c long, day int"):
        stored_df = lake.overwrite(
            PARTITIONED_TABLE, create_df(spark, schema, [(1, len(schema)), (2, None)])
        )
    assert (
        stored_df.columns
        == spark.table(lake.name(PARTITIONED_TABLE)).columns
        == ["c", "day"]
    )
    assert (
        collect_tuples(spark.table(lake.name(PARTITIONED_TABLE)))
        == collect_tuples(stored_df)
        == [(1, 15), (2, None)]
    )


def test_overwrite_can_read_from_target_table(spark, lake):
    lake.overwrite(UNPARTITIONED_TABLE, spark.range(2))
    for _ in range(3):
        lake.overwrite(
            UNPARTITIONED_TABLE,
            lake.read(UNPARTITIONED_TABLE).selectExpr("id + 10 AS id"),
        )
    assert collect_tuples(lake.read(UNPARTITIONED_TABLE)) == [(30,), (31,)]


def test_failed_overwrite_preserves_rows_and_properties(spark, lake):
    lake.overwrite(UNPARTITIONED_TABLE, spark.range(1), mark=1)
    lake.overwrite(UNPARTITIONED_TABLE, spark.range(2), mark=2)
    with pytest.raises(PySparkException):
        lake.overwrite(
            UNPARTITIONED_TABLE,
            spark.range(9).filter(assert_true(col("id") < 5).isNull()),
            mark=3,
        )
    assert (
        collect_tuples(lake.read(UNPARTITIONED_TABLE))
        == collect_tuples(spark.table(lake.name(UNPARTITIONED_TABLE)))
        == [(0,), (1,)]
    )
    assert lake.properties(UNPARTITIONED_TABLE) == {"mark": 2}


def test_existing_table_is_discovered_without_catalog_entry(spark, lake):
    lake.overwrite(UNPARTITIONED_TABLE, spark.range(2))
    restarted_lake = Lakehouse(spark, lake.root, prefix=f"{lake.prefix}again_")
    restarted_lake.append(UNPARTITIONED_TABLE, spark.range(1))
    assert spark.table(restarted_lake.name(UNPARTITIONED_TABLE)).count() == 3


def test_append_rejects_schema_mismatch(spark, lake):
    lake.append(UNPARTITIONED_TABLE, spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        lake.append(UNPARTITIONED_TABLE, spark.range(1).selectExpr("string(id) AS id"))


def test_retry_completes_partial_batch_and_preserves_source_duplicates(spark, lake):
    lake.append_batch(
        UNPARTITIONED_TABLE, create_df(spark, "value string", [("a",)]), 0
    )
    lake.append_batch(
        UNPARTITIONED_TABLE, create_df(spark, "value string", [("a",)]), 1
    )
    for _ in range(2):
        lake.append_batch(
            UNPARTITIONED_TABLE,
            create_df(spark, "value string", [("a",), ("a",), (None,)]),
            1,
        )
    assert collect_tuples(lake.read(UNPARTITIONED_TABLE)) == [
        ("a", 0),
        ("a", 1),
        ("a", 1),
        (None, 1),
    ]


def test_append_retry_does_not_commit_orphaned_task_files(spark, lake):
    lake.append_batch(UNPARTITIONED_TABLE, spark.range(1), 0)
    # A completed task's files remain here if the application crashes before the job commit.
    orphaned_task_dir = f"{lake.location(UNPARTITIONED_TABLE)}/_temporary/0/task_202401100000_0001_m_000000"
    spark.sql("SELECT 5L AS id, 1L AS batch_id").write.parquet(orphaned_task_dir)
    lake.append_batch(UNPARTITIONED_TABLE, spark.range(5, 7), 1)
    assert collect_tuples(lake.read(UNPARTITIONED_TABLE)) == [(0, 0), (5, 1), (6, 1)]


def test_batch_retry_deduplicates_by_key_when_values_change(spark, lake):
    lake.append_batch(
        UNPARTITIONED_TABLE,
        create_df(spark, "id long, value string", [(1, "first")]),
        0,
        key=["id"],
    )
    lake.append_batch(
        UNPARTITIONED_TABLE,
        create_df(spark, "id long, value string", [(1, "retry"), (2, "retry")]),
        0,
        key=["id"],
    )
    assert collect_tuples(lake.read(UNPARTITIONED_TABLE), "id", "value") == [
        (1, "first"),
        (2, "retry"),
    ]


def test_replace_partitions_preserves_files_in_other_partitions(spark, lake):
    original_files = lake.overwrite(
        PARTITIONED_TABLE,
        create_df(spark, "value string, day int", [("a", 1), ("b", 2)]),
    ).inputFiles()
    lake.replace_partitions(
        PARTITIONED_TABLE,
        create_df(spark, "value string, day int", [("c", 2), ("d", 3)]),
    )
    assert collect_tuples(spark.table(lake.name(PARTITIONED_TABLE))) == [
        ("a", 1),
        ("c", 2),
        ("d", 3),
    ]
    assert set(original_files) & set(lake.read(PARTITIONED_TABLE).inputFiles()) == {
        path for path in original_files if "day=1" in path
    }


def test_view_reflects_source_table_overwrite(spark, lake):
    view = Table("gold", "total")
    lake.overwrite(UNPARTITIONED_TABLE, spark.range(2))
    lake.create_view(
        view, "SELECT count(*) AS total FROM {source}", source=UNPARTITIONED_TABLE
    )
    lake.overwrite(UNPARTITIONED_TABLE, spark.range(5))
    assert collect_tuples(spark.table(lake.name(view))) == [(5,)]


def test_concurrent_readers_see_all_partitions_during_overwrites(spark, lake):
    table = Table("gold", "busy", ("day",), folders=7)
    daily_df = spark.range(6).selectExpr("id", "int(id % 3) AS day")
    lake.overwrite(table, daily_df)
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            lambda: [lake.overwrite(table, daily_df) for _ in range(5)]
        )
        while not write_future.done():
            files = spark.table(lake.name(table)).inputFiles()
            assert {path.split("/")[-2] for path in files} == {
                "day=0",
                "day=1",
                "day=2",
            }
    assert set(spark.table(lake.name(table)).inputFiles()) == set(
        write_future.result()[-1].inputFiles()
    )


def test_lease_is_exclusive_and_expires_after_crash(spark, tmp_path):
    (tmp_path / "0").touch()
    with lease(spark, str(tmp_path), wait=False) as acquired:
        assert not acquired
    os.utime(tmp_path / "0", (0, 0))
    for _ in range(2):
        with lease(spark, str(tmp_path)) as first_acquired, lease(
            spark, str(tmp_path), wait=False
        ) as second_acquired:
            assert (first_acquired, second_acquired) == (True, False)


def test_materialize_writes_to_shared_directory(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        local_path(file).is_relative_to(local_path(get_shared_root(spark)))
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_iteration_state_deletes_previous_checkpoint(spark):
    state = IterationState()
    first_df = state.advance(spark.range(3))
    second_df = state.advance(first_df.filter("id > 0"))
    assert second_df.count() == 2
    assert not any(local_path(file).exists() for file in first_df.inputFiles())


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
