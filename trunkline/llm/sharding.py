"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions.

A key's shard depends only on the key and the number of shards, so there is no hash ring to store or look up.
Appending a shard moves an even share of the rows from the existing shards to it, and no other rows move.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from trunkline.llm.corpus import stored
from trunkline.operators.ordered import RunningAggregate, running

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
# A key jumps about ln(num_shards) times. The probability of reaching this limit is below 10^-50 for any shard count.
_MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the 0-based shard for a long key, interpreted as an unsigned 64-bit integer."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be positive and fit an int")

    # Use decimals because the 126-bit product would overflow a long.
    def decimal_lit(value: int) -> Column:
        return lit(str(value)).cast("decimal(20,0)")

    def build_state(seed: Column, shard: Column, target: Column) -> Column:
        return struct(
            seed.alias("seed"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def to_unsigned(value: Column) -> Column:
        return pmod(value, decimal_lit(2**64)).cast("decimal(20,0)")

    def jump(state: Column, _: Column) -> Column:
        seed = to_unsigned(state["seed"] * lit(_MULTIPLIER) + 1)
        high_bits = call_function("div", seed, lit(2**33))
        target = (state["target"] + 1) * (lit(float(2**31)) / (high_bits + 1))
        return when(
            state["target"] < num_shards, build_state(seed, state["target"], target)
        ).otherwise(state)

    initial_state = build_state(to_unsigned(key.cast("decimal(20,0)")), lit(0), lit(0))
    iterations = array_repeat(lit(0), min(num_shards, _MAX_JUMPS))
    return aggregate(
        iterations, initial_state, jump, lambda state: state["shard"].cast("int")
    )


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Null is treated as a regular key."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, a contiguous 0-based row number within the shard, ordered by key hash.

    All rows are kept, regardless of their text. Rows with duplicate or null keys share a shard and get distinct
    slots, ordered by a hash of their values. Existing `shard` and `slot` columns are replaced. Empty input returns
    no rows.

    Large shards are numbered in parallel slices, even if all their rows are identical.
    """
    row_struct = struct("*")
    sharded_df = df.drop(*({"shard", "slot"} - {key})).select(
        row_struct.alias("row"),
        shard_for_key(key, num_shards).alias("shard"),
        xxhash64(lit("slot"), key).alias("by_key"),
        xxhash64(to_json(row_struct)).alias("by_values"),
        monotonically_increasing_id().alias("copy"),
    )
    numbered_df = running(
        stored(sharded_df),
        ["shard"],
        ["by_key", "by_values", "copy"],
        slot=RunningAggregate(F.sum, lit(1)),
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot") - 1)
    )
    return numbered_df.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` to a new folder as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
