"""Group outages that start at about the same time on the same or linked elements into incidents.

To avoid a pairwise join of outages, each element's outages are first merged into runs whose consecutive starts
are within the tolerance. Two runs contain related outages if and only if their intervals are within the tolerance.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    sequence,
    struct,
    timestamp_micros,
)

from trunkline.analytics.outages import element_outages
from trunkline.functions.numbers import floor_div
from trunkline.functions.time import MINUTE
from trunkline.operators.graph.components import with_components
from trunkline.operators.intervals import merge_intervals
from trunkline.operators.skew import skew_join
from trunkline.sources.exports import read_table
from trunkline.storage.scratch import materialize
from trunkline.topology.network import Network, read_network

START_TOLERANCE = 2 * MINUTE
# Time bucket width for the range join, in tolerances. A bucket holds at most about this many runs per element.
_TOLERANCES_PER_BUCKET = 30


class Incidents(NamedTuple):
    """Outage `runs` with their incident ID in `component`, and the edges (`contacts`) between related runs `a` and `b`."""

    runs: DataFrame
    contacts: DataFrame


def find_incidents(
    network: Network, alarms: DataFrame, tolerance: int = START_TOLERANCE
) -> Incidents:
    """Group the network's outages into incidents by finding connected components of related outages."""
    outage_starts = element_outages(alarms).withColumn("end", col("start"))
    element_ids = network.elements.select("element_id")
    network_outages = skew_join(
        outage_starts, element_ids, "element_id", spread_by="start", how="left_semi"
    )
    merged_outages = merge_intervals(
        network_outages, ["element_id"], count("*").alias("outage_count"), gap=tolerance
    )
    runs = materialize(
        merged_outages.withColumn("run_id", monotonically_increasing_id())
    )
    edges = materialize(_find_related_outages(runs, network.links, tolerance))
    return Incidents(with_components(runs, "run_id", edges), edges)


def incident_aggregates() -> list[Column]:
    """Return the aggregates that summarize an incident's runs. The first two form the incident key."""
    return [
        F.min(struct("start", "element_id"))["element_id"].alias("first_element_id"),
        timestamp_micros(F.min("start")).alias("started_at"),
        timestamp_micros(F.max("end")).alias("last_start"),
        F.sum("outage_count").alias("outage_count"),
        count_distinct("element_id").alias("element_count"),
    ]


def _find_related_outages(
    runs: DataFrame, links: DataFrame, tolerance: int
) -> DataFrame:
    """Return pairs of runs on linked elements that are within `tolerance` of each other."""

    def explode_buckets(margin: int) -> Column:
        start = col("start") - margin
        end = col("end") + margin
        bucket_width = _TOLERANCES_PER_BUCKET * tolerance
        return explode(
            sequence(floor_div(start, bucket_width), floor_div(end, bucket_width))
        ).alias("slot")

    run = struct("run_id", "start", "end")
    run_links = skew_join(
        runs,
        materialize(_orient_links_by_outage_count(runs, links)),
        "element_id",
        spread_by="run_id",
        how="inner",
    )
    source_runs = materialize(
        run_links.select(
            col("host_id").alias("element_id"),
            explode_buckets(tolerance),
            run.alias("visitor"),
        )
    )
    target_runs = materialize(
        runs.select("element_id", explode_buckets(0), run.alias("host"))
    )
    gap = greatest("visitor.start", "host.start") - least("visitor.end", "host.end")
    candidate_pairs = skew_join(
        source_runs,
        target_runs,
        ["element_id", "slot"],
        spread_by="visitor",
        how="inner",
    )
    return candidate_pairs.filter(gap <= tolerance).selectExpr(
        "visitor.run_id AS a",
        "host.run_id AS b",
        "visitor.start AS a_start",
        "host.start AS b_start",
    )


def _orient_links_by_outage_count(runs: DataFrame, links: DataFrame) -> DataFrame:
    """Orient each link from the endpoint with fewer runs, to avoid replicating a hub's runs to every neighbour."""
    run_counts = runs.groupBy("element_id").agg(
        struct(count("*"), "element_id").alias("activity")
    )
    for endpoint in "ab":
        endpoint_counts = run_counts.selectExpr(
            f"element_id AS {endpoint}", f"activity AS activity_{endpoint}"
        )
        links = skew_join(
            links, endpoint_counts, endpoint, spread_by="circuit_id", how="inner"
        )
    source_id, target_id = (
        func("activity_a", "activity_b")["element_id"] for func in (least, greatest)
    )
    return links.select(
        source_id.alias("element_id"), target_id.alias("host_id")
    ).distinct()


def alarm_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group outages that start within two minutes on linked elements into incidents."""
    incidents = find_incidents(
        read_network(spark, data_dir), read_table(spark, data_dir, "network_events")
    )
    return (
        incidents.runs.groupBy("component")
        .agg(*incident_aggregates())
        .drop("component")
    )
