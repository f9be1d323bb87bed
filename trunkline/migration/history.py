"""Service status and price history as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from trunkline.functions.services import is_deletion
from trunkline.operators.ordered import SkewAwareWindow, RunningAggregate, previous
from trunkline.operators.rows import union_all
from trunkline.sources.exports import read_tables
from trunkline.storage.lakehouse import Lakehouse, Table

SERVICE_HISTORY = Table("silver", "service_history")
TRACKED_COLUMNS = ("service_status", "service_price")


def build_versions(services: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per change log interval in which a service existed with the same tracked values.

    `state` holds the tracked values, or null after a deletion. Each state change closes the current version and,
    unless the new state is null, opens another. Snapshot rows have a null `change_id`, so they sort first.
    """
    values = struct(*TRACKED_COLUMNS)
    snapshot = services.select("service_id", values.alias("state"))
    change_log = changes.select(
        "service_id",
        "change_id",
        "changed_at",
        when(~is_deletion(), values).alias("state"),
    )
    window = SkewAwareWindow(change_log, ["service_id"], ["change_id"])

    states = window.running(
        union_all([snapshot, change_log.distinct()]),
        before=previous("change_id", "state"),
    )
    transitions = states.filter(~col("state").eqNullSafe(col("before.state"))).drop(
        "before"
    )
    versions = window.running(
        transitions,
        version_no=RunningAggregate(F.sum, isnotnull("state").cast("int")),
        following=RunningAggregate(
            F.min, struct("change_id", "changed_at"), backward=True, exclusive=True
        ),
    )
    return versions.filter(isnotnull("state")).select(
        "service_id",
        col("version_no").cast("int"),
        "state.*",
        col("changed_at").alias("valid_from"),
        col("following.changed_at").alias("valid_to"),
        isnull("following").alias("is_current"),
    )


def service_version_history(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Build and store the version history of every service from the snapshot and its change log."""
    versions = build_versions(
        *read_tables(spark, data_dir, "services", "service_changes")
    )
    return (lake or Lakehouse.sandbox(spark)).overwrite(SERVICE_HISTORY, versions)
