"""Forecast next week's daily alarm volume per region."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from trunkline.defaults import FORECAST_DATE
from trunkline.functions.time import utc_day
from trunkline.silver.alarms import read_enriched_alarms
from trunkline.storage.scratch import materialize

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 8 * DAYS_PER_WEEK


def forecast_volume(
    alarms: DataFrame, forecast_date: date, half_life: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return forecast and actual counts of ingested alarms per region for the seven days from `forecast_date`.

    Each forecast is the network-wide weekday baseline multiplied by the region's share of alarms, because small
    regions have too few alarms to estimate their own weekly seasonality. The full history is used, with
    exponentially decaying weights that halve every `half_life` days.
    """
    daily_counts = materialize(
        alarms.filter(isnotnull("region_id"))
        .groupBy(
            "region_id",
            datediff(utc_day("ingestion_time"), lit(forecast_date)).alias("day"),
        )
        .count()
    )
    history = daily_counts.filter("day < 0")
    weighted_volume = F.sum(col("count") * _decay_weight(half_life))
    region_volumes = history.groupBy("region_id").agg(weighted_volume.alias("load"))
    share = try_divide("load", history.agg(weighted_volume).scalar())
    return (
        region_volumes.select(
            "region_id", share.alias("share"), _explode_forecast_days().alias("day")
        )
        .join(compute_weekday_baseline(history, half_life), "day")
        .join(daily_counts, ["region_id", "day"], "left")
        .select(
            "region_id",
            date_add(lit(forecast_date), "day").alias("forecast_date"),
            coalesce("count", lit(0)).alias("actual_rows"),
            coalesce(col("share") * col("usual_load"), lit(0.0)).alias("forecast_rows"),
        )
    )


def compute_weekday_baseline(history: DataFrame, half_life: float) -> DataFrame:
    """Return `usual_load` for each `day` from 0 to 6: the weighted mean volume on the same weekday before day 0.

    Missing days since the first alarm are zero-filled. Unseen weekdays fall back to the weighted mean of all days.
    """
    calendar = history.agg(
        sequence(coalesce(F.min("day"), lit(-1)), lit(-1)).alias("days")
    )
    volumes = calendar.select(
        explode("days").alias("day"), lit(0).alias("count")
    ).union(history.select("day", "count"))
    volumes = volumes.groupBy("day").agg(F.sum("count").alias("load"))

    def weighted_mean(weight: Column) -> Column:
        return F.sum(weight * col("load")) / F.sum(weight)

    weekday_weight = when(
        pmod("day", lit(DAYS_PER_WEEK)) == col("ahead"), _decay_weight(half_life)
    )
    by_forecast_day = volumes.withColumn("ahead", _explode_forecast_days()).groupBy(
        "ahead"
    )
    return by_forecast_day.agg(
        coalesce(weighted_mean(weekday_weight), weighted_mean(_decay_weight(half_life)))
    ).toDF("day", "usual_load")


def _decay_weight(half_life: float) -> Column:
    return F.pow(2.0, col("day") / half_life)


def _explode_forecast_days() -> Column:
    return explode(lit(list(range(DAYS_PER_WEEK))))


def alarm_volume_forecast(
    spark: SparkSession, data_dir: str, forecast_date: date = FORECAST_DATE
) -> DataFrame:
    """Forecast next week's daily alarm volume per region to plan operations centre staffing."""
    return forecast_volume(read_enriched_alarms(spark, data_dir), forecast_date)
