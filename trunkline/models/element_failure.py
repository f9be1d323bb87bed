"""Predict which elements will raise a critical alarm in the coming week."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from trunkline.defaults import FORECAST_DATE
from trunkline.functions.alarms import in_category, is_clear, is_critical, named_element
from trunkline.functions.time import utc_day
from trunkline.models.logistic import fit_logistic_regression
from trunkline.silver.inventory import get_inventory_elements
from trunkline.sources.exports import read_tables
from trunkline.storage.scratch import materialize

HORIZON_DAYS = 7
# These span the full history, which is a week longer at inference than in training, so they are converted to rates.
_TOTAL_COUNTS = ("raised", "critical", "connectivity", "alarming_days")
_RECENT_COUNTS = ("raised_lately", "critical_lately")


def predict_failures(
    inventory: DataFrame, alarms: DataFrame, forecast_date: date
) -> DataFrame:
    """Return each element's `failure_probability` and actual `failed` label for the week from `forecast_date`.

    The model is trained on a snapshot from one week earlier, whose labels are already known. Alarms are dated
    by ingestion time, so data arriving after the forecast date cannot leak into the predictions.
    """
    day_offset = datediff(utc_day("ingestion_time"), lit(forecast_date))
    daily_counts = alarms.filter(~is_clear()).groupBy(
        named_element().alias("element_id"), day_offset.alias("day")
    )
    daily_counts = daily_counts.agg(
        count("*").alias("raised"),
        count_if(is_critical()).alias("critical"),
        count_if(in_category("CONNECTIVITY")).alias("connectivity"),
    )
    snapshots = daily_counts.groupBy("element_id").agg(
        _aggregate_features_and_label(col("day") + HORIZON_DAYS).alias("last_week"),
        _aggregate_features_and_label(col("day")).alias("now"),
        F.min("day").alias("first_day"),
    )
    elements = materialize(
        inventory.select("element_id", "element_type", "network_status").join(
            snapshots, "element_id", "left"
        )
    )
    first_day = elements.agg(F.min("first_day")).first()[0] or 0

    def get_snapshot(column: str, cutoff_day: int) -> DataFrame:
        snapshot = elements.select(
            "*",
            f"{column}.*",
            lit(max(cutoff_day - first_day, 1)).alias("observed_days"),
        )
        return snapshot.fillna(
            {"failed": False, **dict.fromkeys((*_TOTAL_COUNTS, *_RECENT_COUNTS), 0)}
        )

    features = [
        *(sqrt(col(name) / col("observed_days")) for name in _TOTAL_COUNTS),
        *map(log1p, _RECENT_COUNTS),
        *(col("element_type").eqNullSafe(name) for name in ("CORE", "AGGREGATION")),
        col("network_status") == "AVAILABLE",
    ]
    probability = fit_logistic_regression(
        get_snapshot("last_week", -HORIZON_DAYS), features, "failed"
    )
    return get_snapshot("now", 0).select(
        "element_id", "failed", probability.alias("failure_probability")
    )


def _aggregate_features_and_label(day_offset: Column) -> Column:
    """Aggregate alarm counts before day 0 and a `failed` label for any critical alarm in the week from day 0."""
    is_past = day_offset < 0
    is_recent = day_offset.between(-HORIZON_DAYS, -1)
    return struct(
        *(
            F.sum(when(is_past, col(name))).alias(name)
            for name in ("raised", "critical", "connectivity")
        ),
        *(
            F.sum(when(is_recent, col(name))).alias(f"{name}_lately")
            for name in ("raised", "critical")
        ),
        count_if(is_past).alias("alarming_days"),
        bool_or(day_offset.between(0, HORIZON_DAYS - 1) & (col("critical") > 0)).alias(
            "failed"
        ),
    )


def element_failure_model(
    spark: SparkSession, data_dir: str, forecast_date: date = FORECAST_DATE
) -> DataFrame:
    """Predict which elements will raise a critical alarm in the coming week, for preventive maintenance."""
    register, alarms = read_tables(
        spark, data_dir, "network_elements", "network_events"
    )
    return predict_failures(get_inventory_elements(register), alarms, forecast_date)
