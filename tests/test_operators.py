"""Tests comparing relational operators with brute-force results, with and without hot keys."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    levenshtein,
    lit,
    spark_partition_id,
)

from tests.support import (
    assert_same_rows,
    at,
    by_key,
    create_df,
    session_settings,
    collect_tuples,
)
from trunkline.operators import similar_texts
from trunkline.operators.intervals import count_events_in_intervals, merge_intervals
from trunkline.operators.ordered import RunningAggregate, as_of_join, previous, running
from trunkline.operators.percentiles import exact_percentiles, value_counts
from trunkline.operators.rows import replicate_rows, upsert
from trunkline.operators.similar_texts import choose_segment_counts, find_similar_pairs
from trunkline.operators.skew import find_hot_keys, skew_join

ROW_COUNT = 300_000


def skewed_keys(rng, count):
    """Generate skewed keys: one hot key, a hot null key and a long tail of rare keys."""
    return [rng.choice(["hub", None, f"k{rng.randrange(40)}"]) for _ in range(count)]


def largest_task_share(df):
    """Return the fraction of rows in the largest output partition."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


@pytest.fixture
def hub_rows(spark):
    """Yield a DataFrame with half its rows on one key, with auto-broadcast and AQE coalescing and skew joins off."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with session_settings(spark, settings):
        yield spark.range(ROW_COUNT, numPartitions=8).withColumn(
            "key", col("id") % 2 * col("id")
        )


def test_hot_keys_are_detected_by_sampling(hub_rows):
    hot_keys = find_hot_keys(hub_rows, ["key"])
    assert hub_rows.filter(hot_keys.matches()).count() == ROW_COUNT / 2
    assert hot_keys.estimated_rows == pytest.approx(ROW_COUNT / 2, rel=0.3)


def test_hot_key_threshold_depends_on_partition_count(spark):
    df = spark.range(10 * ROW_COUNT).withColumn("key", col("id") % 20)
    assert not find_hot_keys(df, ["key"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "100"}
    ):
        assert len(find_hot_keys(df, ["key"]).hashes) == 20


def test_skew_join_distributes_hot_key_across_partitions(spark, hub_rows):
    dimension = spark.range(ROW_COUNT).selectExpr("id AS key", "id + 1 AS value")
    assert largest_task_share(hub_rows.join(dimension, "key")) > 0.5
    assert (
        largest_task_share(skew_join(hub_rows, dimension, "key", spread_by="id")) < 0.25
    )


def test_skew_join_distributes_duplicate_rows_across_partitions(spark, hub_rows):
    duplicates = hub_rows.repartition(64, "id").select("key")
    dimension = spark.range(ROW_COUNT).selectExpr("id AS key", "id + 1 AS value")
    assert (
        largest_task_share(skew_join(duplicates, dimension, "key", spread_by="key"))
        < 0.25
    )


@pytest.mark.parametrize(
    "time", ["id", "id * id * id", "0L"], ids=["even", "bunched", "stuck"]
)
def test_running_aggregates_distribute_hot_key_across_partitions(hub_rows, time):
    df = hub_rows.withColumn("time", expr(time))
    assert (
        largest_task_share(
            running(df, ["key"], ["time"], seen=RunningAggregate(F.sum, lit(1)))
        )
        < 0.25
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, as_if_large, how):
    facts = create_df(
        spark, "id long, key string", enumerate(skewed_keys(random.Random(1), 300))
    )
    dimension = create_df(
        spark,
        "key string, value int",
        [("hub", 1), ("hub", 2), ("k1", 3), (None, 4), ("x", 5)],
    )
    assert_same_rows(
        skew_join(facts, dimension, "key", "id", how), facts.join(dimension, "key", how)
    )


def test_skew_join_rejects_joins_unsafe_for_salting(spark):
    facts = create_df(spark, "id long, key long", [])
    with pytest.raises(ValueError, match="full"):
        skew_join(facts, facts.select("key"), "key", "id", how="full")
    with pytest.raises(TypeError):
        skew_join(facts, create_df(spark, "key int", []), "key", "id")


@pytest.mark.parametrize("distinct_times", [1, 5, 10_000])
def test_running_aggregates_include_ties_in_both_directions(
    spark, at_any_size, distinct_times
):
    rng = random.Random(distinct_times)
    rows = [
        (
            row_id,
            key,
            at(microseconds=rng.randrange(distinct_times)),
            rng.randrange(-9, 9),
        )
        for row_id, key in enumerate(skewed_keys(rng, 500))
    ]
    result = running(
        create_df(spark, "id long, key string, time timestamp, value long", rows),
        ["key"],
        ["time"],
        total=RunningAggregate(F.sum, col("value")),
        least_ahead=RunningAggregate(F.min, col("value"), backward=True),
    )
    expected = [
        (
            row_id,
            sum(row[3] for row in rows if row[1] == key and row[2] <= time),
            min(row[3] for row in rows if row[1] == key and row[2] >= time),
        )
        for row_id, key, time, _ in rows
    ]
    assert collect_tuples(result, "id", "total", "least_ahead") == expected


def test_previous_row_is_found_across_slice_boundaries(spark, at_any_size):
    rows = list(enumerate(skewed_keys(random.Random(2), 500)))
    result = running(
        create_df(spark, "id long, key string", rows),
        ["key"],
        ["id"],
        before=previous("id"),
    )
    expected = {
        row_id: max(
            (other_id for other_id, other_key in rows[:row_id] if other_key == key),
            default=None,
        )
        for row_id, key in rows
    }
    assert (
        by_key(result.selectExpr("id", "before.id AS before"), "id", "before")
        == expected
    )


def test_as_of_join_selects_latest_record_and_breaks_ties_by_min_value(
    spark, at_any_size
):
    rng = random.Random(3)
    left_rows = [
        (row_id, key, rng.randrange(60))
        for row_id, key in enumerate(skewed_keys(rng, 200))
    ]
    right_rows = [
        (key, rng.randrange(60), rng.randrange(99))
        for key in skewed_keys(rng, 300)
        if key
    ]
    result = as_of_join(
        create_df(
            spark, "id long, key string, time long", [*left_rows, (-1, "hub", None)]
        ),
        create_df(spark, "key string, time long, value long", right_rows),
        ["key"],
        "value",
    )
    expected = {
        row_id: min(
            ((-t, value) for k, t, value in right_rows if k == key and t <= time),
            default=(0, None),
        )[1]
        for row_id, key, time in left_rows
    }
    assert by_key(result, "id", "value") == {-1: None, **expected}


@pytest.mark.parametrize("gap", [0, 3])
def test_merge_intervals(spark, at_any_size, gap):
    rng = random.Random(gap)
    starts = [(key, rng.randrange(900)) for key in skewed_keys(rng, 400)]
    rows = [
        (key, start, start + rng.choice([0, 0, 1, 4, 9])) for key, start in starts
    ] + [("hub", 300, 600)]
    merged = defaultdict(list)
    for key, start, end in sorted(rows, key=lambda row: row[1]):
        if merged[key] and start <= merged[key][-1]["end"] + gap:
            merged[key][-1]["end"] = max(end, merged[key][-1]["end"])
            merged[key][-1]["parts"] += 1
        else:
            merged[key].append({"key": key, "start": start, "end": end, "parts": 1})
    intervals = create_df(spark, "key string, start long, end long", rows)
    result = merge_intervals(intervals, ["key"], F.count("*").alias("parts"), gap=gap)
    assert_same_rows(
        result,
        [interval for key_intervals in merged.values() for interval in key_intervals],
    )


def test_count_events_in_intervals_uses_inclusive_bounds(spark, at_any_size):
    rng = random.Random(4)
    events = [
        (key, rng.randrange(200), rng.randrange(1, 4))
        for key in skewed_keys(rng, 300)
        if key
    ]
    starts = [(key, rng.randrange(200)) for key in skewed_keys(rng, 150)]
    intervals = [
        (interval_id, key, start, start + rng.randrange(6))
        for interval_id, (key, start) in enumerate(starts)
    ]
    expected = []
    for interval_id, key, start, end in intervals:
        if matches := [
            (time, weight)
            for k, time, weight in events
            if k == key and start <= time <= end
        ]:
            expected.append(
                (
                    interval_id,
                    key,
                    sum(weight for _, weight in matches),
                    min(matches)[0],
                    max(matches)[0],
                )
            )
    result = count_events_in_intervals(
        create_df(spark, "id long, key string, start long, end long", intervals),
        create_df(spark, "key string, time long, weight long", events),
        "key",
        "id",
    )
    assert collect_tuples(result) == expected


def test_exact_percentiles(spark, at_any_size):
    rng = random.Random(5)
    rows = [(key, rng.randrange(-50, 150)) for key in skewed_keys(rng, 500)] + [
        ("single", 7)
    ]
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    expected = []
    for key in {key for key, _ in rows}:
        values = [value for k, value in rows if k == key]
        percentiles = {
            name: float(np.quantile(values, quantile))
            for name, quantile in quantiles.items()
        }
        expected.append({"key": key, "value_count": len(values), **percentiles})
    counts = value_counts(
        create_df(spark, "key string, reading long", rows), ["key"], col("reading")
    )
    assert_same_rows(exact_percentiles(counts, ["key"], quantiles), expected)


def test_replicate_rows_across_block_boundaries(spark):
    counts = {"none": 0, "one": 1, "block": 10_000, "more": 25_001}
    replicated = replicate_rows(
        create_df(spark, "name string, times long", counts.items()), col("times")
    )
    assert by_key(replicated.groupBy("name").count(), "name", "count") == {
        k: n for k, n in counts.items() if n
    }


def test_upsert_replaces_all_matching_rows_and_preserves_null_keys(spark):
    target = create_df(
        spark,
        "key long, value string",
        [(1, "old"), (1, "older"), (2, "kept"), (None, "no key")],
    )
    updates = create_df(spark, "key long, value string", [(1, "new"), (3, "added")])
    assert collect_tuples(upsert(target, updates, ["key"])) == [
        (1, "new"),
        (2, "kept"),
        (3, "added"),
        (None, "no key"),
    ]


def test_segment_count_is_high_only_for_large_blocks_of_similar_texts(spark):
    stack_args = "'varied', md5(string(id)), 'alike', concat('WHOLESALE ACCOUNT ', left(md5(string(id)), 9))"
    texts = spark.range(20_000).selectExpr(f"stack(2, {stack_args}) AS (block, text)")
    small_block = create_df(spark, "block string, text string", [("small", "a")])
    segment_counts = by_key(
        choose_segment_counts(texts.union(small_block), "block", "text"),
        "block",
        "segments",
    )
    assert segment_counts.keys() == {"varied", "alike"}
    assert segment_counts["varied"] == 3 and segment_counts["alike"] >= 8


@pytest.mark.parametrize("segments", [3, 5, 12])
def test_similar_pairs_are_independent_of_segment_count(spark, monkeypatch, segments):
    monkeypatch.setattr(similar_texts, "SEGMENT_CHOICES", (segments,))
    rng = random.Random(segments)
    words = {"".join(rng.choices("ab", k=rng.randrange(1, 15))) for _ in range(240)}
    all_pairs = create_df(
        spark, "one string, other string", itertools.combinations(sorted(words), 2)
    )
    expected = all_pairs.withColumn("distance", levenshtein("one", "other")).filter(
        "distance <= 2"
    )
    result = find_similar_pairs(
        create_df(spark, "block int, text string", [(1, word) for word in words]),
        "block",
        "text",
    )
    ordered_pair = (func("left.text", "right.text") for func in (least, greatest))
    assert collect_tuples(result.select(*ordered_pair, "distance")) == collect_tuples(
        expected
    )


def test_signatures_are_never_broadcast(spark, capsys):
    find_similar_pairs(
        create_df(spark, "block int, text string", [(1, "a")]), "block", "text"
    ).explain()
    (join,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join" in line and "signature" in line
    )
    assert "SortMergeJoin" in join
