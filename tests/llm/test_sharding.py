"""Tests for sharding with jump consistent hashing."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.corpora import documents, random_text
from tests.support import create_df, records, collect_tuples
from trunkline.llm.queries import shard_layout
from trunkline.llm.sharding import assign_shards, jump_hash, write_shards


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    shard_counts = [1, 2, 16, 17, 1_000, 2**31 - 1]
    keys_df = create_df(spark, "key long", [(key,) for key in keys])
    result_df = keys_df.select(
        "key",
        *(jump_hash(col("key"), count).alias(f"of_{count}") for count in shard_counts),
    )
    assert collect_tuples(result_df) == sorted(
        (key, *(reference_jump_hash(key, count) for count in shard_counts))
        for key in keys
    )


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark, data_dir):
    layout_df = shard_layout(spark, data_dir)
    assert layout_df.columns == [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    rows = records(layout_df)
    destinations = [
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    ]
    assert set(destinations) == {16}
    assert len(destinations) == pytest.approx(len(rows) / 17, rel=0.4)
    assert {row["shard"] for row in rows} == set(range(16))
    assert_contiguous_slots([(row["shard"], row["slot"]) for row in rows])


def test_slot_assignment_handles_edge_cases_regardless_of_partitioning(
    spark, as_if_large
):
    docs_df = documents(
        spark,
        {
            0: "twice",
            1: None,
            2: "",
            3: random_text(1, 50_000),
            **dict.fromkeys(range(4, 90), "same"),
        },
    )
    sharded_df = assign_shards(docs_df, 3)
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    rows = collect_tuples(sharded_df, "shard", "slot", "doc_id", "text")
    assert len(rows) == docs_df.count()
    assert_contiguous_slots([row[:2] for row in rows])
    assert rows == collect_tuples(
        assign_shards(docs_df.repartition(5), 3), "shard", "slot", "doc_id", "text"
    )


def test_hot_key_slot_assignment_is_spread_across_partitions(spark, as_if_large):
    sharded_df = assign_shards(spark.range(3_000).select(lit(7).alias("doc_id")), 4)
    assert_contiguous_slots(collect_tuples(sharded_df, "shard", "slot"))
    assert (
        max(
            Counter(
                partition
                for partition, _ in collect_tuples(
                    sharded_df.select(spark_partition_id(), "slot")
                )
            ).values()
        )
        < 1_500
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = assign_shards(
        create_df(spark, "url string", [(f"page{i}",) for i in range(40)]), 4, key="url"
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == collect_tuples(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, {}), 4).count() == 0
