"""Incremental loads and change data capture (CDC) merges that sync the services copy with the live source."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, unix_micros

from trunkline.defaults import CUTOVER_TIME, FIRST_HIGH_WATER_MARK
from trunkline.functions.services import SERVICE_VALUE_COLUMNS, is_deletion
from trunkline.functions.time import from_micros
from trunkline.operators.rows import first_per_key, upsert
from trunkline.operators.skew import skew_join
from trunkline.sources.exports import read_tables
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.storage.scratch import materialize

MIGRATED_SERVICES = Table("silver", "migrated_services")
MERGED_SERVICES = Table("silver", "services")


def initialize_incremental_load(
    lake: Lakehouse, table: Table, df: DataFrame, watermark: datetime
) -> None:
    """Overwrite the table with a snapshot that is current as of `watermark`, and record that high-water mark."""
    lake.overwrite(table, df, high_water_mark=watermark.isoformat())


def high_water_mark(lake: Lakehouse, table: Table) -> datetime:
    """Return the latest `updated_at` loaded into the table."""
    return datetime.fromisoformat(lake.properties(table)["high_water_mark"])


def pull_updates(
    source: DataFrame, lake: Lakehouse, table: Table, key: str
) -> DataFrame:
    """Upsert and return the source rows updated after the stored high-water mark.

    The filter is pushed down to the source, which is read only once because it keeps changing. The new high-water
    mark is committed after the rows are written, so an interruption cannot cause the next load to skip rows.
    """
    updates = materialize(
        source.filter(col("updated_at") > lit(high_water_mark(lake, table)))
    )
    latest_micros = updates.agg(F.max(unix_micros("updated_at"))).first()[0]
    if latest_micros is not None:
        initialize_incremental_load(
            lake,
            table,
            upsert(lake.read(table), updates, [key]),
            from_micros(latest_micros),
        )
    return updates


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest log position for each service."""
    return first_per_key(changes, ["service_id"], [desc("change_id")])


def merge_changes(
    services: DataFrame, changes: DataFrame, cutover: datetime
) -> DataFrame:
    """Apply the changes made before `cutover` to the services. The merge is idempotent."""
    latest = get_latest_changes(changes.filter(col("changed_at") < lit(cutover)))
    upserts = latest.filter(~is_deletion()).selectExpr(
        "service_id", *SERVICE_VALUE_COLUMNS, "changed_at AS updated_at"
    )
    return services.join(latest, "service_id", "left_anti").unionByName(upserts)


def incremental_service_pull(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    first_mark: datetime = FIRST_HIGH_WATER_MARK,
) -> DataFrame:
    """Upsert recently updated services into the migrated copy and return it with the upserted rows flagged."""
    lake = lake or Lakehouse.sandbox(spark)
    source, migrated = read_tables(spark, data_dir, "services", "migrated_services")
    if not lake.exists(MIGRATED_SERVICES):
        initialize_incremental_load(lake, MIGRATED_SERVICES, migrated, first_mark)
    updates = pull_updates(source, lake, MIGRATED_SERVICES, "service_id")
    flags = updates.select("service_id", lit(True).alias("pulled"))
    flagged = skew_join(
        lake.read(MIGRATED_SERVICES), flags, "service_id", spread_by=source.columns
    )
    return flagged.fillna(False, ["pulled"])


def apply_service_changes(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    cutover: datetime = CUTOVER_TIME,
) -> DataFrame:
    """Merge the change log into the stored services and return the table as of the cutover."""
    lake = lake or Lakehouse.sandbox(spark)
    snapshot, changes = read_tables(spark, data_dir, "services", "service_changes")
    if not lake.exists(MERGED_SERVICES):
        lake.overwrite(MERGED_SERVICES, snapshot)
    return lake.overwrite(
        MERGED_SERVICES, merge_changes(lake.read(MERGED_SERVICES), changes, cutover)
    )
