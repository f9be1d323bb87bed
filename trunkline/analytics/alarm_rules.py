"""Association rules between alarm types, as candidates for correlation rules.

A basket is the set of alarm types raised by one device in one clock hour.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    isnotnull,
    size,
    sort_array,
    struct,
    transform,
)

from trunkline.analytics.alarm_sequences import filter_sequenceable_alarms
from trunkline.functions.alarms import is_clear
from trunkline.functions.time import utc_hour
from trunkline.operators.skew import skew_join
from trunkline.sources.exports import read_table
from trunkline.storage.scratch import materialize

MIN_SUPPORT = Fraction(1, 1000)
MIN_CONFIDENCE = Fraction(1, 5)
MAX_ANTECEDENT_SIZE = 2
_BASKET_KEY = ("equipment_id", "hour_start")


def mine_rules(
    alarms: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules with one or two antecedent alarm types and one consequent, with their confidence and lift.

    The thresholds are fractions to avoid rounding errors for rules exactly on a threshold.
    """
    raised_alarms = filter_sequenceable_alarms(alarms).filter(
        isnotnull("alarm_type") & ~is_clear()
    )
    hourly_alarms = raised_alarms.withColumn("hour_start", utc_hour("event_time"))
    items = materialize(hourly_alarms.select(*_BASKET_KEY, "alarm_type").distinct())
    total_baskets = items.select(*_BASKET_KEY).distinct().count()
    itemsets = materialize(
        _find_frequent_itemsets(items, math.ceil(min_support * total_baskets))
    )

    types = col("types")
    basket_count = col("basket_count")
    antecedent_count = col("premise_count")
    antecedents = itemsets.selectExpr(
        "types AS premises", "basket_count AS premise_count"
    )
    consequents = itemsets.filter(size(types) == 1).selectExpr(
        "types[0] AS then_type", "basket_count AS then_count"
    )
    return (
        itemsets.filter(size(types) > 1)
        .withColumn("then_type", explode(types))
        .withColumn("premises", array_remove(types, col("then_type")))
        .join(antecedents, "premises")
        .join(consequents, "then_type")
        .filter(
            basket_count * min_confidence.denominator
            >= antecedent_count * min_confidence.numerator
        )
        .select(
            get("premises", 0).alias("first_type"),
            get("premises", 1).alias("second_type"),
            "then_type",
            basket_count,
            (basket_count / antecedent_count).alias("confidence"),
            (
                basket_count / antecedent_count / (col("then_count") / total_baskets)
            ).alias("lift"),
        )
    )


def _find_frequent_itemsets(items: DataFrame, min_baskets: int) -> DataFrame:
    """Count the sorted itemsets of up to three alarm types that occur in at least `min_baskets` baskets.

    An itemset is no more frequent than any of its items, so infrequent types are pruned before building baskets.
    This bounds basket size by the number of frequent types. Identical baskets are then expanded only once.
    """
    frequent_types = (
        items.groupBy("alarm_type")
        .count()
        .filter(col("count") >= min_baskets)
        .select("alarm_type")
    )
    baskets = (
        skew_join(
            items,
            materialize(frequent_types),
            "alarm_type",
            spread_by=_BASKET_KEY,
            how="left_semi",
        )
        .groupBy(*_BASKET_KEY)
        .agg(sort_array(collect_set("alarm_type")).alias("basket"))
    )
    subsets = (
        baskets.groupBy("basket")
        .count()
        .withColumns({"types": array(), "rest": col("basket")})
    )
    for _ in range(MAX_ANTECEDENT_SIZE + 1):
        subsets = subsets.select(
            "count", inline(_extend_itemset(col("types"), col("rest")))
        )
    itemset_counts = subsets.groupBy("types").agg(F.sum("count").alias("basket_count"))
    return itemset_counts.filter(col("basket_count") >= min_baskets)


def _extend_itemset(itemset: Column, remaining: Column) -> Column:
    """Return the itemset extended by each remaining item, plus the unchanged itemset with no items remaining."""

    def build_candidate(items: Column, offset: Column) -> Column:
        return struct(
            items.alias("types"),
            F.slice(remaining, offset + 1, size(remaining)).alias("rest"),
        )

    extended = transform(
        remaining,
        lambda item, index: build_candidate(concat(itemset, array(item)), index + 1),
    )
    return concat(extended, array(build_candidate(itemset, size(remaining))))


def alarm_type_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for alarm types that co-occur on the same device in the same hour."""
    return mine_rules(read_table(spark, data_dir, "network_events"))
