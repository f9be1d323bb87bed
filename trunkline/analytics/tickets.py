"""Trouble ticket analytics: alarm correlation, daily backlog and resolution times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    trunc,
    unix_micros,
    when,
)

from trunkline.defaults import TICKET_PERIOD, Period
from trunkline.functions.alarms import is_clear, named_element
from trunkline.functions.time import HOUR, date_sequence, micros_between, utc_day
from trunkline.operators.ordered import as_of_join
from trunkline.operators.percentiles import exact_percentiles, value_counts
from trunkline.operators.periods import period_totals
from trunkline.operators.skew import skew_join
from trunkline.silver.services import with_ticket_element
from trunkline.sources.exports import read_table, read_tables
from trunkline.storage.scratch import materialize

ALARM_LOOKBACK = 2 * HOUR


def attach_latest_alarms(
    tickets: DataFrame, alarms: DataFrame, lookback: int = ALARM_LOOKBACK
) -> DataFrame:
    """Join each ticket to the latest alarm raised on its `element_id` within `lookback` before ticket creation.

    Ties are broken by `alarm_id`, then `alarm_type`, ascending with nulls last. Returns one row per ticket.
    """
    ticket_times = materialize(
        tickets.select(
            "ticket_id", "element_id", unix_micros("created_date").alias("time")
        )
    )
    sortable_alarm = struct(
        isnull("alarm_id"), "alarm_id", isnull("alarm_type"), "alarm_type", "event_time"
    )
    raised_alarms = (
        alarms.filter(~is_clear() & isnotnull("event_time"))
        .withColumns(
            {
                "element_id": named_element(),
                "time": unix_micros("event_time"),
                "alarm": sortable_alarm,
            }
        )
        .filter(isnotnull("element_id"))
    )
    recent_alarm = when(
        unix_micros("alarm.event_time") >= col("time") - lookback, col("alarm")
    )
    return as_of_join(ticket_times, raised_alarms, ["element_id"], "alarm").select(
        "ticket_id",
        "element_id",
        recent_alarm["alarm_id"].alias("alarm_id"),
        recent_alarm["alarm_type"].alias("alarm_type"),
        recent_alarm["event_time"].alias("alarm_time"),
    )


def daily_backlog(tickets: DataFrame, period: Period) -> DataFrame:
    """Count tickets opened, resolved and still open per severity and day, excluding those with invalid dates."""
    created = col("created_date")
    resolved = col("resolved_date")
    valid_tickets = tickets.filter(
        created.isNotNull() & (resolved.isNull() | (resolved >= created))
    )
    changes = valid_tickets.select(
        "severity",
        stack(
            lit(2), utc_day(created), lit(1), lit(0), utc_day(resolved), lit(0), lit(1)
        ).alias("report_date", "opened", "resolved"),
    )
    totals = period_totals(
        changes,
        "severity",
        "report_date",
        date_sequence(period),
        ["opened", "resolved"],
    )
    open_count = col("opened_to_date") - col("resolved_to_date")
    return totals.select(
        "severity", "report_date", "opened", "resolved", open_count.alias("open_at_end")
    )


def resolution_times(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute mean, median and p90 resolution time in hours per month, account type and severity."""
    duration = micros_between("created_date", "resolved_date")
    accounts = customers.select("customer_id", "account_type")
    resolved = skew_join(
        tickets.filter(duration >= 0), accounts, "customer_id", spread_by="ticket_id"
    )
    group_keys = ["ticket_month", "account_type", "severity"]
    with_month = resolved.withColumn(
        "ticket_month", trunc(utc_day("created_date"), "month")
    )
    mean = F.sum(col("value").cast("double") * col("frequency")) / col("value_count")
    stats = exact_percentiles(
        materialize(value_counts(with_month, group_keys, duration)),
        group_keys,
        {"median": 0.5, "p90": 0.9},
        mean.alias("mean"),
    )
    hour_columns = (
        (col(name) / HOUR).alias(f"{name}_hours") for name in ("mean", "median", "p90")
    )
    return stats.select(
        *group_keys, col("value_count").alias("ticket_count"), *hour_columns
    )


def ticket_alarm_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each ticket with the latest alarm on its service's network element within the lookback window."""
    tickets, services, circuits, alarms = read_tables(
        spark, data_dir, "trouble_tickets", "services", "circuits", "network_events"
    )
    return attach_latest_alarms(
        with_ticket_element(tickets, services, circuits), alarms
    )


def ticket_backlog_daily(
    spark: SparkSession, data_dir: str, period: Period = TICKET_PERIOD
) -> DataFrame:
    """Track tickets opened, resolved and still open per day and severity."""
    return daily_backlog(read_table(spark, data_dir, "trouble_tickets"), period)


def ticket_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resolution times per month, account type and severity."""
    return resolution_times(
        *read_tables(spark, data_dir, "trouble_tickets", "customers")
    )
