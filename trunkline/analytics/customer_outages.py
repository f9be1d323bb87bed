"""Customer downtime per billing month, for SLA credits.

Joining every outage interval of a flapping hub to its million customers would explode the row count. Instead, each
customer starts from the precomputed totals of a base set: their primary element (the one with the most outages that
month), plus any of their other elements that enough customers share with it. Intervals are merged once per distinct
base set. Only the remaining elements' intervals are processed per customer, as increments to the base totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from trunkline.analytics.outages import downtime_intervals
from trunkline.defaults import ALARM_PERIOD, Period
from trunkline.functions.checksums import set_fingerprint
from trunkline.functions.services import is_active
from trunkline.functions.time import SECOND
from trunkline.operators.intervals import merge_intervals, split_by_month
from trunkline.operators.ordered import RunningAggregate, as_of_join, running
from trunkline.operators.rows import union_all
from trunkline.operators.skew import skew_join
from trunkline.silver.services import with_serving_element
from trunkline.sources.exports import read_tables
from trunkline.storage.scratch import materialize

_BILL_KEY = ["customer_id", "billing_month"]
_ELEMENT_MONTH_KEY = ["element_id", "billing_month"]
_BASE_MONTH_KEY = ["base", "billing_month"]


def customer_elements(
    customers: DataFrame, services: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Return the distinct (customer, serving element) pairs for the active services of known customers."""
    pairs = with_serving_element(services.filter(is_active()), circuits).select(
        "customer_id", "element_id"
    )
    known_ids = customers.select("customer_id")
    return skew_join(
        materialize(pairs.distinct()),
        known_ids,
        "customer_id",
        spread_by="element_id",
        how="left_semi",
    )


def compute_monthly_downtime(pairs: DataFrame, spells: DataFrame) -> DataFrame:
    """Aggregate outage counts and durations per customer and month. Overlaps across elements count once."""
    duration = col("end") - col("start")
    intervals = materialize(split_by_month(spells, "billing_month"))
    outage_counts = materialize(
        intervals.groupBy(*_ELEMENT_MONTH_KEY).agg(count("*").alias("spells"))
    )
    exposures = _choose_bases(
        materialize(
            skew_join(
                pairs, outage_counts, "element_id", spread_by="customer_id", how="inner"
            )
        )
    )

    members = (
        exposures.filter("in_base").select(*_BASE_MONTH_KEY, "element_id").distinct()
    )
    member_intervals = materialize(
        skew_join(members, intervals, _ELEMENT_MONTH_KEY, spread_by="base", how="inner")
    )
    base_intervals = materialize(merge_intervals(member_intervals, _BASE_MONTH_KEY))
    base_totals = base_intervals.groupBy(*_BASE_MONTH_KEY).agg(
        count("*").alias("spells"),
        F.sum(duration).alias("down"),
        F.max(duration).alias("longest"),
    )
    customer_bases = exposures.filter("element_id = main_id").select(*_BILL_KEY, "base")
    non_base = skew_join(
        exposures.filter("NOT in_base"),
        intervals,
        _ELEMENT_MONTH_KEY,
        spread_by="customer_id",
        how="inner",
    )
    increments = _incremental_downtime(
        materialize(non_base.select(*_BILL_KEY, "base", "start", "end")), base_intervals
    )
    return (
        union_all(
            [
                skew_join(
                    customer_bases,
                    base_totals,
                    _BASE_MONTH_KEY,
                    spread_by="customer_id",
                ),
                increments,
            ]
        )
        .groupBy(*_BILL_KEY)
        .agg(
            F.sum("spells").alias("spell_count"),
            (F.sum("down") / SECOND).alias("down_seconds"),
            (F.max("longest") / SECOND).alias("longest_seconds"),
        )
    )


def _choose_bases(exposures: DataFrame) -> DataFrame:
    """Tag each element of a customer-month with the primary element (`main_id`), the `base` set and an `in_base` flag.

    Merging a base set also copies the primary element's intervals. So an element is added, and a multi-element
    base set is built, only if that is cheaper than replicating the other intervals to each customer sharing them.
    """

    def with_aggregates(
        df: DataFrame, keys: list[str], *aggregates: Column
    ) -> DataFrame:
        return materialize(
            skew_join(
                df,
                df.groupBy(keys).agg(*aggregates),
                keys,
                ["customer_id", "element_id"],
            )
        )

    def is_merge_cheaper(
        other_interval_count: Column, customer_count_column: str
    ) -> Column:
        return (col(customer_count_column) - 1) * other_interval_count.cast(
            "double"
        ) > col("main_spells")

    primary = F.max(struct("spells", "element_id"))
    is_primary = col("element_id") == col("main_id")
    df = with_aggregates(
        exposures,
        _BILL_KEY,
        primary["element_id"].alias("main_id"),
        F.max("spells").alias("main_spells"),
    )
    df = with_aggregates(
        df, ["main_id", *_ELEMENT_MONTH_KEY], count("*").alias("pair_sharers")
    )

    is_candidate = is_primary | is_merge_cheaper(col("spells"), "pair_sharers")
    candidates = df.filter(is_candidate).groupBy(_BILL_KEY)
    candidates = materialize(
        candidates.agg(
            set_fingerprint("element_id").alias("base"), F.sum("spells").alias("size")
        )
    )
    customer_counts = candidates.groupBy(_BASE_MONTH_KEY).agg(
        count("*").alias("sharers")
    )
    df = skew_join(
        df,
        skew_join(candidates, customer_counts, _BASE_MONTH_KEY, "customer_id"),
        _BILL_KEY,
        spread_by="element_id",
    )
    should_merge = is_merge_cheaper(col("size") - col("main_spells"), "sharers")
    base_id = when(should_merge, col("base")).otherwise(col("main_id").cast("string"))
    in_base = is_primary | (should_merge & is_candidate)
    return materialize(
        df.select(
            *_BILL_KEY,
            "element_id",
            "main_id",
            base_id.alias("base"),
            in_base.alias("in_base"),
        )
    )


def _incremental_downtime(
    non_base_intervals: DataFrame, base_intervals: DataFrame
) -> DataFrame:
    """Compute the increments that non-base intervals contribute to the totals of their `base`.

    Each interval is extended to cover the base intervals containing its endpoints, and the results are merged.
    A merged interval replaces the base intervals it covers, whose count and duration are the differences between
    the running totals at its endpoints.
    """
    duration = col("end") - col("start")
    totals = running(
        base_intervals,
        _BASE_MONTH_KEY,
        ["start"],
        spells=RunningAggregate(F.sum, lit(1)),
        down=RunningAggregate(F.sum, duration),
    )
    base_lookup = totals.selectExpr(
        *_BASE_MONTH_KEY, "start AS time", "struct(start, end, spells, down) AS main"
    )
    endpoints = non_base_intervals.withColumn("time", explode(array("start", "end")))

    matched = col("main")
    overlaps = matched["end"] >= col("time")
    running_count, running_downtime = (
        coalesce(matched[field], lit(0)) for field in ("spells", "down")
    )
    extended = as_of_join(
        endpoints, materialize(base_lookup), _BASE_MONTH_KEY, "main"
    ).select(
        *_BILL_KEY,
        least("start", when(overlaps, matched["start"])).alias("start"),
        greatest("end", when(overlaps, matched["end"])).alias("end"),
        (running_count - when(overlaps, 1).otherwise(0)).alias("spells_before"),
        (
            running_downtime
            - when(overlaps, matched["end"] - matched["start"]).otherwise(0)
        ).alias("down_before"),
        running_count.alias("spells_through"),
        running_downtime.alias("down_through"),
    )
    merged = merge_intervals(
        materialize(extended),
        _BILL_KEY,
        (F.max("spells_through") - F.min("spells_before")).alias("spells_replaced"),
        (F.max("down_through") - F.min("down_before")).alias("down_replaced"),
    )
    return merged.select(
        *_BILL_KEY,
        (1 - col("spells_replaced")).alias("spells"),
        (duration - col("down_replaced")).alias("down"),
        duration.alias("longest"),
    )


def customer_outage_time(
    spark: SparkSession, data_dir: str, period: Period = ALARM_PERIOD
) -> DataFrame:
    """Compute each customer's total network downtime per billing month."""
    customers, services, circuits, alarms = read_tables(
        spark, data_dir, "customers", "services", "circuits", "network_events"
    )
    return compute_monthly_downtime(
        customer_elements(customers, services, circuits),
        downtime_intervals(alarms, period),
    )
