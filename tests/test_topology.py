"""Tests that compare topology jobs with single-machine reference graph algorithms on the same tables."""

import itertools
from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta

import pytest

from tests.graphs import (
    bridges_by_removal,
    dijkstra,
    reference_components,
    reference_pagerank,
)
from tests.support import (
    Record,
    assert_same_rows,
    at,
    create_df,
    to_records,
    records,
    run_duckdb_query,
    collect_tuples,
    spy_on_materialize,
    write_exports,
)
from trunkline.definitions import load_definition
from trunkline.topology import incidents as incident_search
from trunkline.topology.incidents import alarm_incident_groups
from trunkline.topology.reachability import (
    elements_cut_off,
    latency_to_core,
    network_islands,
)
from trunkline.topology.root_causes import alarm_root_cause_ranking
from trunkline.topology.weak_points import (
    element_criticality_rank,
    single_point_circuits,
)


@dataclass
class ReferenceNetwork:
    folder: str
    elements: dict[int, Record]
    links: dict[int, tuple[int, int]]
    latencies: dict[int, int | None]

    @property
    def cores(self):
        return {
            element_id
            for element_id, element in self.elements.items()
            if element["element_type"] == "CORE"
        }


@pytest.fixture(params=["data_dir", "skewed_dir"])
def network(request):
    if request.param == "skewed_dir":
        request.getfixturevalue("as_if_large")
    exports_dir = request.getfixturevalue(request.param)
    elements = {
        row["element_id"]: row
        for row in records(
            run_duckdb_query(load_definition("network_inventory"), exports_dir)
        )
    }
    circuits = [
        tuple(row.values())
        for row in records(run_duckdb_query("FROM circuits", exports_dir))
    ]
    links = {
        circuit_id: (src, dst)
        for circuit_id, src, dst, status, _ in circuits
        if status == "ACTIVE" and src != dst and src in elements and dst in elements
    }
    return ReferenceNetwork(
        exports_dir,
        elements,
        links,
        {circuit_id: latency for circuit_id, *_, latency in circuits},
    )


def test_network_islands_match_connected_components(spark, network):
    cores = network.cores
    components = reference_components(network.elements, network.links.values())
    expected = [
        (element_id, min(component), len(component), bool(component & cores))
        for element_id, component in components.items()
    ]
    assert collect_tuples(network_islands(spark, network.folder)) == sorted(expected)


def test_latency_to_core(spark, network):
    weighted_edges = [
        (*endpoints, network.latencies[circuit_id])
        for circuit_id, endpoints in network.links.items()
    ]
    nearest_cores = dijkstra(
        [edge for edge in weighted_edges if edge[2] is not None and edge[2] >= 0],
        network.cores,
    )
    expected = [
        (element_id, *nearest_cores.get(element_id, (None, None)))
        for element_id in sorted(network.elements)
    ]
    assert collect_tuples(latency_to_core(spark, network.folder)) == expected


def test_elements_cut_off(spark, network):
    available_ids = {
        element_id
        for element_id, row in network.elements.items()
        if row["network_status"] != "UNAVAILABLE"
    }
    cores = network.cores
    all_components = reference_components(network.elements, network.links.values())
    available_components = reference_components(
        available_ids, filter(available_ids.issuperset, network.links.values())
    )
    prices = defaultdict(list)
    active_services_sql = (
        "FROM services JOIN circuits USING (circuit_id) WHERE service_status = 'ACTIVE'"
    )
    for service in records(
        run_duckdb_query(
            f"SELECT source_element_id, service_price {active_services_sql}",
            network.folder,
        )
    ):
        prices[service["source_element_id"]].append(service["service_price"] or 0)
    expected = [
        (
            element_id,
            network.elements[element_id]["region_id"],
            len(prices[element_id]),
            sum(prices[element_id]),
        )
        for element_id in sorted(available_ids)
        if all_components[element_id] & cores
        and not available_components[element_id] & cores
    ]
    assert collect_tuples(elements_cut_off(spark, network.folder)) == expected


def test_single_point_circuits(spark, network):
    expected = bridges_by_removal(network.links, network.cores)
    assert expected
    assert collect_tuples(single_point_circuits(spark, network.folder)) == expected


def test_criticality_matches_pagerank(spark, network):
    ranks_df = element_criticality_rank(spark, network.folder)
    assert_same_rows(
        ranks_df,
        to_records(
            reference_pagerank(network.elements, network.links.values(), 20), ranks_df
        ),
    )


def test_incidents(spark, network):
    element_ids = {str(element_id): element_id for element_id in network.elements}
    outages = sorted(
        (row["outage_start"], element_ids[row["equipment_id"]], row["alarm_type"])
        for row in records(
            run_duckdb_query(load_definition("outage_intervals"), network.folder)
        )
        if row["equipment_id"] in element_ids
    )
    same_or_adjacent = {
        frozenset(endpoints) for endpoints in network.links.values()
    } | {frozenset([element_id]) for element_id in element_ids.values()}
    related_pairs = []
    for index, outage in enumerate(outages):
        for later_outage in itertools.islice(outages, index + 1, None):
            if later_outage[0] - outage[0] > timedelta(seconds=120):
                break
            if {outage[1], later_outage[1]} in same_or_adjacent:
                related_pairs.append((outage, later_outage))
    expected = [
        (
            first_outage[1],
            first_outage[0],
            max(incident)[0],
            len(incident),
            len({element_id for _, element_id, _ in incident}),
        )
        for first_outage, incident in reference_components(
            outages, related_pairs
        ).items()
        if first_outage == min(incident)
    ]
    assert collect_tuples(alarm_incident_groups(spark, network.folder)) == sorted(
        expected
    )


@pytest.fixture
def spreading_outages(spark, tmp_path):
    """Write exports for cascading outages in a network where element 2 is upstream of 3, 4 and 5.

    On day 0, element 2 fails first. On day 5, it fails at the same time as element 3,
    which had a recent config change.
    """
    failure_offsets_by_day = {0: {2: 0, 3: 10, 4: 120, 5: 120.000001}, 5: {2: 0, 3: 0}}
    return write_exports(
        tmp_path / "exports",
        network_elements=[
            {"element_id": element_id, "region_id": 1, "element_type": "ACCESS"}
            for element_id in range(2, 6)
        ],
        circuits=[(element_id, 2, element_id, "ACTIVE") for element_id in (3, 4, 5)],
        network_events=[
            (
                None,
                severity,
                "LINK_DOWN",
                str(element_id),
                at(days=day, hours=hour, seconds=offset),
                None,
                at(days=day),
            )
            for day, offsets in failure_offsets_by_day.items()
            for element_id, offset in offsets.items()
            for hour, severity in enumerate(["MAJOR", "CLEARED"])
        ],
        device_files=[
            ("config/3/a", at(days=3), b"mtu 1500"),
            ("config/3/b", at(days=4), b"mtu 9000"),
        ],
    )


def test_incident_time_tolerance_is_inclusive(spark, spreading_outages):
    incidents_df = alarm_incident_groups(spark, spreading_outages)
    assert collect_tuples(incidents_df, "first_element_id", "element_count") == [
        (2, 2),
        (2, 3),
        (5, 1),
    ]


def test_second_busiest_hub_does_not_cause_task_skew(spark, as_if_large, monkeypatch):
    schema = "run_id long, element_id long, start long, end long"
    runs_df = create_df(
        spark,
        schema,
        [(run_id, int(run_id < 500), 9 * run_id, 9 * run_id) for run_id in range(900)],
    )
    materialized_dfs = spy_on_materialize(monkeypatch, incident_search)
    incident_search._find_related_outages(
        runs_df,
        create_df(spark, "circuit_id long, a long, b long", [(1, 0, 1)]),
        tolerance=1,
    )
    (candidates_df,) = (df for df in materialized_dfs if "visitor" in df.columns)
    rows_per_task = [
        count
        for (count,) in collect_tuples(
            candidates_df.groupBy("_metadata.file_name").count(), "count"
        )
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 2


def test_root_cause_ranking_prefers_earliest_failure_or_recent_config_change(
    spark, spreading_outages
):
    ranking_df = alarm_root_cause_ranking(spark, spreading_outages)
    assert collect_tuples(
        ranking_df,
        "started_at",
        "place",
        "element_id",
        "followers",
        "hours_since_change",
    ) == [
        (at(), 1, 2, 2, None),
        (at(), 2, 3, 0, None),
        (at(), 3, 4, 0, None),
        (at(seconds=120.000001), 1, 5, 0, None),
        (at(days=5), 1, 3, 0, 24.0),
        (at(days=5), 2, 2, 0, None),
    ]
