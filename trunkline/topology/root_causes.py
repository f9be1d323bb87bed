"""Root cause ranking for network incidents.

No labelled root causes are available for training, so the score is a weighted sum of four heuristic signals
that an engineer would check. Each signal ranges from 0 to 1, and its input features are returned with the score.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    unix_micros,
    when,
)

from trunkline.analytics.configurations import diff_backups
from trunkline.functions.alarms import is_clear, named_element
from trunkline.functions.time import HOUR, SECOND
from trunkline.operators.ordered import as_of_join
from trunkline.operators.rows import top_per_key, union_all
from trunkline.operators.skew import skew_join
from trunkline.sources.exports import read_tables
from trunkline.storage.scratch import materialize
from trunkline.topology.incidents import Incidents, find_incidents, incident_aggregates
from trunkline.topology.network import read_network

WEIGHTS = {
    "failed_first": 0.4,
    "dragged_neighbours": 0.3,
    "lies_upstream": 0.1,
    "was_reconfigured": 0.2,
}
TIERS = {"CORE": 1.0, "AGGREGATION": 0.5}
# Half-lives for the exponential decay of the time-based signals.
DELAY_HALF_LIFE_SECONDS = 30
CHANGE_HALF_LIFE_HOURS = 24


def find_configuration_changes(alarms: DataFrame, device_files: DataFrame) -> DataFrame:
    """Return the `element_id` and `time` of changes reported by alarms or detected between consecutive backups."""
    change_alarms = alarms.filter((col("alarm_type") == "CONFIG_CHANGE") & ~is_clear())
    changed_backups = diff_backups(device_files).filter(
        col("lines_added") + col("lines_removed") > 0
    )
    return union_all(
        df.select(
            named_element().alias("element_id"), unix_micros(time_col).alias("time")
        )
        for df, time_col in (
            (change_alarms, "event_time"),
            (changed_backups, "modified_at"),
        )
    ).dropna()


def rank_root_cause_candidates(
    incidents: Incidents, elements: DataFrame, changes: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` elements by score for each incident, keyed by `first_element_id` and `started_at`."""
    candidates = materialize(_build_candidates(incidents))
    change_events = materialize(changes).withColumn("changed_at", col("time"))
    features = as_of_join(
        skew_join(
            candidates,
            elements.select("element_id", "element_type"),
            "element_id",
            spread_by="component",
        ),
        change_events,
        ["element_id"],
        "changed_at",
    ).withColumns(
        {
            "delay_seconds": (col("time") - unix_micros("started_at")) / SECOND,
            "hours_since_change": (col("time") - col("changed_at")) / HOUR,
        }
    )
    other_element_count = greatest(col("element_count") - 1, lit(1))
    signals = {
        "failed_first": F.pow(0.5, col("delay_seconds") / DELAY_HALF_LIFE_SECONDS),
        "dragged_neighbours": least(col("followers") / other_element_count, lit(1.0)),
        "lies_upstream": coalesce(
            *(
                when(col("element_type") == name, tier_score)
                for name, tier_score in TIERS.items()
            )
        ),
        "was_reconfigured": F.pow(
            0.5, col("hours_since_change") / CHANGE_HALF_LIFE_HOURS
        ),
    }
    score = sum(
        weight * coalesce(signals[name], lit(0.0)) for name, weight in WEIGHTS.items()
    )
    scored = features.withColumn("score", score)
    return top_per_key(
        scored, ["component"], [desc("score"), asc("element_id")], top_n
    ).select(
        "first_element_id",
        "started_at",
        "element_count",
        "place",
        "element_id",
        "score",
        "element_type",
        "delay_seconds",
        "followers",
        "hours_since_change",
    )


def _build_candidates(incidents: Incidents) -> DataFrame:
    """Return each incident's elements with their first failure `time` and count of linked runs that started later."""
    a_starts_first = col("a_start") < col("b_start")
    b_starts_first = col("a_start") > col("b_start")
    earlier_run_id = when(a_starts_first, col("a")).when(b_starts_first, col("b"))
    later_run_counts = incidents.contacts.groupBy(earlier_run_id.alias("run_id")).agg(
        F.count("*").alias("followers")
    )
    element_stats = (
        incidents.runs.join(later_run_counts, "run_id", "left")
        .groupBy("component", "element_id")
        .agg(
            F.min("start").alias("time"),
            coalesce(F.sum("followers"), lit(0)).alias("followers"),
        )
    )
    incident_stats = incidents.runs.groupBy("component").agg(*incident_aggregates())
    return skew_join(
        element_stats, incident_stats, "component", spread_by="element_id", how="inner"
    )


def alarm_root_cause_ranking(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Rank each incident's likely root causes by timing, topology and recent configuration changes."""
    alarms, device_files = read_tables(
        spark, data_dir, "network_events", "device_files"
    )
    network = read_network(spark, data_dir)
    changes = find_configuration_changes(alarms, device_files)
    return rank_root_cause_candidates(
        find_incidents(network, alarms), network.elements, changes, count
    )
