"""Tests for analytics boundary conditions and the accuracy of approximate aggregations."""

import random
from datetime import date

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    at,
    by_key,
    create_df,
    records,
    run_duckdb_query,
    collect_tuples,
    spy_on_materialize,
    write_exports,
)
from trunkline.analytics import customer_outages
from trunkline.analytics.alarm_sequences import (
    compute_gaps,
    rolling_counts,
    detect_storms,
)
from trunkline.analytics.alarm_sources import (
    estimate_distinct_equipment,
    approx_alarming_equipment,
    daily_sketches,
)
from trunkline.analytics.alarm_summaries import arrival_delays
from trunkline.analytics.configurations import diff_backups
from trunkline.analytics.customer_outages import customer_outage_time
from trunkline.analytics.orders import billing_mismatches, provisioned_statuses
from trunkline.analytics.outages import (
    downtime_intervals,
    find_outages,
    compute_reliability,
)
from trunkline.analytics.utilization import (
    QUANTILES,
    approx_performance_quantiles,
    find_outliers,
)
from trunkline.defaults import Period
from trunkline.definitions import load_definition, with_dependencies
from trunkline.sources.exports import read_table


def make_connectivity_alarms(spark, *alarms):
    """Create LINK_DOWN alarms for a single equipment ID from (alarm_id, severity, event_time) tuples."""
    return create_df(
        spark,
        "network_events",
        [
            (alarm_id, severity, "LINK_DOWN", "7", time)
            for alarm_id, severity, time in alarms
        ],
    )


def test_rolling_24h_window_is_inclusive_at_microsecond_precision(spark):
    times = [at(), at(), at(days=1), at(days=1, microseconds=1), None]
    counts_df = rolling_counts(
        make_connectivity_alarms(
            spark,
            *((None, "CRITICAL" if time == at() else None, time) for time in times),
        )
    )
    assert collect_tuples(counts_df, "event_time", "alarms_24h", "critical_24h") == [
        (at(), 2, 2),
        (at(), 2, 2),
        (at(days=1), 3, 2),
        (at(days=1, microseconds=1), 2, 0),
    ]


def test_gaps_break_ties_by_id_with_nulls_last(spark):
    alarms_df = make_connectivity_alarms(
        spark,
        *((alarm_id, None, at()) for alarm_id in (None, "b", "b", "B")),
        ("a", None, at(seconds=0.5)),
    )
    assert collect_tuples(
        compute_gaps(alarms_df), "alarm_id", "previous_alarm_id", "gap_seconds"
    ) == [
        ("B", None, None),
        ("a", None, 0.5),
        ("b", "B", 0.0),
        ("b", "b", 0.0),
        (None, "b", 0.0),
    ]


def test_storm_spans_midnight_and_gaps_of_exactly_five_minutes(spark):
    storm_times = [at(minutes=5 * step) for step in range(-5, 5)]
    below_threshold_times = [at(minutes=25, microseconds=1)] * 9
    storms_df = detect_storms(
        make_connectivity_alarms(
            spark, *((None, None, time) for time in storm_times + below_threshold_times)
        )
    )
    assert collect_tuples(storms_df) == [
        ("7", storm_times[0], storm_times[-1], 10, 0, 1)
    ]


def test_storm_detection_does_not_rescan_source_table(spark, as_if_large, skewed_dir):
    storms_df = detect_storms(read_table(spark, skewed_dir, "network_events"))
    assert not any("network_events" in path for path in storms_df.inputFiles())


def test_outages_pair_raises_with_next_clear(spark):
    severities_by_hour = {
        0: ["CLEARED"],
        1: [None],
        2: ["cleared", "CLEARED", "CLEARED"],
        3: ["CLEARED", "MAJOR"],
        4: ["MINOR"],
    }
    alarms_df = make_connectivity_alarms(
        spark,
        *(
            (None, severity, at(hours=hour))
            for hour, severities in severities_by_hour.items()
            for severity in severities
        ),
    )
    assert collect_tuples(
        find_outages(alarms_df), "outage_start", "outage_end", "raise_count"
    ) == [
        (at(hours=1), at(hours=2), 2),
        (at(hours=3), at(hours=3), 1),
        (at(hours=4), None, 1),
    ]


def test_reliability_clips_downtime_to_period(spark):
    severity_by_hour = {
        -5: "MAJOR",
        2: "CLEARED",
        10: "MAJOR",
        11: "CLEARED",
        21: "MAJOR",
    }
    alarms_df = make_connectivity_alarms(
        spark,
        *(
            (None, severity, at(hours=hour))
            for hour, severity in severity_by_hour.items()
        ),
    )
    period = Period(at().date(), at().date())
    metrics_df = compute_reliability(
        create_df(spark, "network_elements", [(7,), (8,)]),
        downtime_intervals(alarms_df, period),
        period,
    )
    assert collect_tuples(metrics_df.drop("region_id", "element_type")) == [
        (7, 3, 6 * 3600.0, 0.75, 2 * 3600.0, 6 * 3600.0),
        (8, 0, 0.0, 1.0, None, None),
    ]


def test_delay_band_upper_bounds_are_inclusive(spark):
    times = [
        at(microseconds=1),
        at(),
        at(minutes=-1),
        at(minutes=-1, microseconds=-1),
        at(days=-8),
        None,
    ]
    delays_df = arrival_delays(
        create_df(
            spark,
            "event_time timestamp, ingestion_time timestamp",
            [(t, at()) for t in times],
        )
    )
    expected = {
        "CLOCK_AHEAD": 1,
        "WITHIN_MINUTE": 2,
        "WITHIN_HOUR": 1,
        "LATER": 1,
        "UNDATED": 1,
    }
    assert by_key(delays_df, "delay_band", "alarm_rows") == expected


def test_billing_is_reconciled_with_latest_completed_status_change(spark):
    orders_by_service = {
        1: [("DISCONNECT", "COMPLETED"), ("ACTIVATE", "COMPLETED")],
        2: [
            ("DISCONNECT", "COMPLETED"),
            ("ACTIVATE", "FAILED"),
            ("MODIFY", "COMPLETED"),
        ],
        3: [("ACTIVATE", "COMPLETED")],
        4: [("SUSPEND", "COMPLETED")],
        5: [("ACTIVATE", "COMPLETED")],
    }
    events_df = create_df(
        spark,
        "service_id long, order_id long, event_time timestamp, order_type string, stage string",
        [
            (service_id, day, at(days=day), *order)
            for service_id, orders in orders_by_service.items()
            for day, order in enumerate(orders)
        ],
    )
    billing_statuses = {1: "ACTIVE", 2: "ACTIVE", 3: None, 4: "TERMINATED", 6: "ACTIVE"}
    services_df = create_df(
        spark,
        "services",
        [
            (service_id, None, None, None, status)
            for service_id, status in billing_statuses.items()
        ],
    )
    findings = by_key(
        billing_mismatches(provisioned_statuses(events_df), services_df),
        "service_id",
        "finding",
    )
    assert findings == {
        2: "BILLED_WHILE_OFF",
        3: "NOT_BILLED",
        4: "WRONG_STATUS",
        5: "UNKNOWN_SERVICE",
    }


def test_outlier_must_exceed_five_median_absolute_deviations(spark):
    values = [0.29] * 4 + [0.30] * 2 + [0.31] * 4 + [0.35, 0.24]
    readings = [
        (None, None, "CPU_UTILIZATION", "7", None, f'{{"alarm_value": {value}}}')
        for value in values
    ]
    (outlier,) = records(find_outliers(create_df(spark, "network_events", readings)))
    assert (
        str(outlier["alarm_value"]),
        outlier["median_value"],
        outlier["median_deviation"],
    ) == ("0.24", 0.3, 0.01)


def test_backups_are_compared_as_sets_of_settings(spark):
    contents = [b"a\nb\n! note\n", b"\tb \r\n\na\na\n ! other note", b"A\nb\n\xff", b""]
    files_df = create_df(
        spark,
        "device_files",
        [(f"config/7/{i}", at(), content) for i, content in enumerate(contents)],
    )
    assert collect_tuples(
        diff_backups(files_df), "previous_path", "lines_added", "lines_removed"
    ) == [
        ("config/7/0", 0, 0),
        ("config/7/1", 2, 1),
        ("config/7/2", 0, 3),
    ]


def test_customer_outages_handle_adjacent_overlapping_and_cross_month_intervals(
    spark, tmp_path
):
    rng = random.Random(8)
    alarms = [
        (rng.choice(["MAJOR", "CLEARED"]), rng.randrange(6), rng.randrange(480, 580))
        for _ in range(200)
    ]
    export_dir = write_exports(
        tmp_path,
        customers=[(i,) for i in range(40)],
        circuits=[(i, i) for i in range(6)],
        services=[
            (i, rng.randrange(42), rng.randrange(6), None, "ACTIVE") for i in range(110)
        ],
        network_events=[
            (None, severity, "LINK_DOWN", str(element_id), at(hours=hour))
            for severity, element_id, hour in alarms
        ],
    )
    assert_same_rows(
        customer_outage_time(spark, export_dir),
        run_duckdb_query(load_definition("customer_outage_time"), export_dir),
    )


def test_flapping_hub_outages_do_not_fan_out_per_customer(spark, tmp_path, monkeypatch):
    customer_ids = range(10, 210)
    outages_per_hub = 100
    outages = [
        (hub_id, 60 * i + 7 * hub_id)
        for hub_id in range(3)
        for i in range(outages_per_hub)
    ]
    outages += [
        (dedicated_element_id, 23 * dedicated_element_id)
        for dedicated_element_id in customer_ids
    ]
    customer_elements = [
        (customer_id, element_id)
        for customer_id in customer_ids
        for element_id in (0, 1, 2, customer_id)
    ]
    export_dir = write_exports(
        tmp_path,
        customers=[(customer_id,) for customer_id in customer_ids],
        circuits=[(i, i) for i in range(customer_ids.stop)],
        services=[
            (i, *pair, None, "ACTIVE") for i, pair in enumerate(customer_elements)
        ],
        network_events=[
            (
                None,
                severity,
                "LINK_DOWN",
                str(element_id),
                at(minutes=start_minute + offset),
            )
            for element_id, start_minute in outages
            for severity, offset in (("MAJOR", 0), ("CLEARED", 6 + element_id % 3))
        ],
    )
    materialized_dfs = spy_on_materialize(monkeypatch, customer_outages)
    assert_same_rows(
        customer_outage_time(spark, export_dir),
        run_duckdb_query(load_definition("customer_outage_time"), export_dir),
    )
    assert max(df.count() for df in materialized_dfs) <= len(customer_elements) + len(
        outages
    )


def test_equipment_estimates_ignore_duplicates_and_row_order(spark, large_dir):
    alarms_df = read_table(spark, large_dir, "network_events")
    baseline_df, duplicated_df = (
        estimate_distinct_equipment(daily_sketches(df))
        for df in (alarms_df, alarms_df.union(alarms_df).repartition(4))
    )
    assert collect_tuples(baseline_df.drop("alarm_rows")) == collect_tuples(
        duplicated_df.drop("alarm_rows")
    )


def test_estimates_stay_accurate_when_cardinality_far_exceeds_register_count(spark):
    cardinalities = [40_000, 60_000, 500_000]
    alarms_df = spark.range(sum(cardinalities)).selectExpr(
        "string(id) AS equipment_id",
        "'' AS alarm_type",
        "timestamp_seconds(86400 * (int(id >= 40000) + int(id >= 100000))) AS ingestion_time",
    )
    estimates = collect_tuples(
        estimate_distinct_equipment(daily_sketches(alarms_df)),
        "equipment_day",
        "equipment_week",
    )
    assert np.array(estimates) == pytest.approx(
        np.column_stack([cardinalities, np.cumsum(cardinalities)]), rel=0.04
    )


def test_distinct_equipment_estimates_are_within_tolerance(spark, large_dir):
    query = """-- uses: network_events_enriched
        SELECT ingestion_time::DATE + age::INT AS ingestion_date, event_category,
               count(*) FILTER (age = 0) AS alarm_rows,
               count(DISTINCT equipment_id) FILTER (age = 0) AS equipment_day,
               count(DISTINCT equipment_id) AS equipment_week
        FROM (SELECT *, unnest(range(7)) AS age FROM network_events_enriched)
        GROUP BY ALL HAVING alarm_rows > 0 ORDER BY ALL"""
    exact_rows = [
        tuple(row.values())
        for row in records(run_duckdb_query(with_dependencies(query), large_dir))
    ]
    for approx_row, exact_row in zip(
        collect_tuples(approx_alarming_equipment(spark, large_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_trailing_week_counts_empty_string_id_but_not_null(spark):
    arrivals = [("", 0), ("", 0), ("a", 6), (None, 7)]
    alarms_df = create_df(
        spark,
        "network_events",
        [
            (None, None, None, equipment_id, None, None, at(days=day))
            for equipment_id, day in arrivals
        ],
    )
    assert collect_tuples(
        estimate_distinct_equipment(daily_sketches(alarms_df)).drop("event_category")
    ) == [
        (date(2024, 1, 10), 2, 1, 1),
        (date(2024, 1, 16), 1, 1, 2),
        (date(2024, 1, 17), 1, 0, 1),
    ]


def test_quantile_estimates_are_within_rank_error_bound(spark, large_dir):
    query = """-- uses: network_events_enriched
        SELECT region_id, alarm_type, list(alarm_value::DOUBLE) AS readings FROM network_events_enriched
        WHERE event_category = 'PERFORMANCE' AND alarm_value IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    groups = records(run_duckdb_query(with_dependencies(query), large_dir))
    for approx_row, group in zip(
        collect_tuples(approx_performance_quantiles(spark, large_dir)),
        groups,
        strict=True,
    ):
        readings = np.array(group["readings"])
        assert approx_row[:3] == (
            group["region_id"],
            group["alarm_type"],
            len(readings),
        )
        for quantile, estimate in zip(QUANTILES.values(), approx_row[3:], strict=True):
            assert (
                (readings < estimate).mean() - 0.005
                <= quantile
                <= (readings <= estimate).mean() + 0.005
            )
