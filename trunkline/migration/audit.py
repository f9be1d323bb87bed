"""Reproducible stratified sampling of services for manual audits of the migrated copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64

from trunkline.functions.numbers import floor_div
from trunkline.migration.reconciliation import compare_rows
from trunkline.operators.ordered import RunningAggregate, running
from trunkline.operators.skew import skew_join
from trunkline.sources.exports import read_tables
from trunkline.storage.scratch import materialize

SAMPLE_ONE_IN = 50
DEFAULT_SEED = 42


def draw_stratified_sample(
    df: DataFrame, key: str, stratum: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly one in `one_in` keys per stratum (rounded up), and include the stratum and sample sizes.

    Rows are selected by the lowest seeded hashes of their unique key, so the sample is independent of row order.
    """
    hashed = df.select(key, stratum, xxhash64(lit(seed), key).alias("lot"))
    ranked = running(
        hashed,
        [stratum],
        ["lot", key],
        from_first=RunningAggregate(F.sum, lit(1)),
        from_last=RunningAggregate(F.sum, lit(1), backward=True),
    )
    stratum_rows = col("from_first") + col("from_last") - 1
    sample_rows = floor_div(stratum_rows + one_in - 1, one_in)
    sample = ranked.filter(col("from_first") <= sample_rows)
    return sample.select(
        key,
        stratum,
        stratum_rows.alias("stratum_rows"),
        sample_rows.alias("sample_rows"),
    )


def audit_copy(
    source: DataFrame, target: DataFrame, sample: DataFrame, key: str
) -> DataFrame:
    """Add a `copied_intact` flag to the sample, true if the row appears in the target exactly once and unchanged."""
    sample_keys = sample.select(key)
    target_sample = skew_join(
        target, sample_keys, key, spread_by=target.columns, how="left_semi"
    )
    mismatches = compare_rows(
        source.join(sample_keys, key, "left_semi"), target_sample, key
    )
    return sample.join(mismatches, key, "left").select(
        *sample.columns, isnull("finding").alias("copied_intact")
    )


def migration_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one in fifty services per status and report whether each was copied intact."""
    source, target = read_tables(spark, data_dir, "services", "migrated_services")
    sample = materialize(
        draw_stratified_sample(
            source, "service_id", "service_status", SAMPLE_ONE_IN, seed
        )
    )
    return audit_copy(source, target, sample, "service_id")
