"""Daily operational metrics and their restatement for late-arriving alarms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull

from trunkline.functions.alarms import is_critical
from trunkline.functions.time import utc_day
from trunkline.operators.skew import get_shuffle_partitions
from trunkline.silver.alarms import read_enriched_alarms
from trunkline.sources.exports import read_table
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.storage.scratch import materialize

REGION_DAY = Table("gold", "operational_region_day")
TICKET_DAY = Table("gold", "operational_ticket_day")
PUBLISHED_DAYS = Table("gold", "published_region_day", ("event_date",))


def aggregate_region_days(alarms: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate enriched alarms by region and event date (device time). Null keys form their own groups."""
    return alarms.groupBy("region_id", utc_day("event_time").alias("event_date")).agg(
        count("*").alias("alarm_rows"),
        count_if(is_critical()).alias("critical_alarms"),
        *extra_aggs
    )


def aggregate_ticket_days(tickets: DataFrame) -> DataFrame:
    """Count tickets and distinct customers per day and severity."""
    return tickets.groupBy(
        utc_day("created_date").alias("ticket_date"), "severity"
    ).agg(
        count("*").alias("ticket_count"),
        count_distinct("customer_id").alias("customer_count"),
    )


def count_late_alarms(alarms: DataFrame) -> DataFrame:
    """Compute daily metrics for alarms with an event time, including counts of those ingested on a later day."""
    is_late = utc_day("ingestion_time") > utc_day("event_time")
    return aggregate_region_days(
        alarms.filter(isnotnull("event_time")),
        count_if(is_late).alias("late_rows"),
        count_if(is_late & is_critical()).alias("late_critical"),
        F.max("ingestion_time").alias("last_arrival"),
    )


def publish_days(lake: Lakehouse, daily_metrics: DataFrame) -> None:
    """Write the metrics from `count_late_alarms` as of the end of each day, excluding late arrivals."""
    on_time = daily_metrics.select(
        "region_id",
        "event_date",
        (col("alarm_rows") - col("late_rows")).alias("alarm_rows"),
        (col("critical_alarms") - col("late_critical")).alias("critical_alarms"),
    )
    lake.overwrite(
        PUBLISHED_DAYS, _repartition_by_day(on_time.filter(col("alarm_rows") > 0))
    )


def restate_days(lake: Lakehouse, daily_metrics: DataFrame) -> DataFrame:
    """Overwrite the date partitions that received late alarms, and return the corrections.

    Other partitions are untouched. Each affected partition is replaced with its full totals, so this is idempotent.
    """
    corrected = daily_metrics.filter(col("late_rows") > 0)
    affected = daily_metrics.join(
        corrected.select("event_date"), "event_date", "left_semi"
    )
    restated = affected.select(
        "region_id", "event_date", "alarm_rows", "critical_alarms"
    )
    lake.replace_partitions(PUBLISHED_DAYS, _repartition_by_day(restated))
    return corrected.select(
        "region_id",
        "event_date",
        (col("alarm_rows") - col("late_rows")).alias("published_rows"),
        "late_rows",
        col("alarm_rows").alias("restated_rows"),
        col("critical_alarms").alias("restated_critical"),
        "last_arrival",
    )


def _repartition_by_day(df: DataFrame) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df.sparkSession), "event_date")


def operational_region_day(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Compute and write total and critical alarm counts per region and day."""
    lake = lake or Lakehouse.sandbox(spark)
    return lake.overwrite(
        REGION_DAY, aggregate_region_days(read_enriched_alarms(spark, data_dir))
    )


def operational_ticket_day(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Compute and write ticket counts per day and severity."""
    lake = lake or Lakehouse.sandbox(spark)
    return lake.overwrite(
        TICKET_DAY,
        aggregate_ticket_days(read_table(spark, data_dir, "trouble_tickets")),
    )


def late_alarm_restatement(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish daily alarm metrics, restate them for late arrivals, and list the corrections."""
    lake = lake or Lakehouse.sandbox(spark)
    daily_metrics = materialize(
        count_late_alarms(read_enriched_alarms(spark, data_dir))
    )
    publish_days(lake, daily_metrics)
    return restate_days(lake, daily_metrics)
