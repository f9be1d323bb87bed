"""Report tests with hand-computed expected results and rows on both sides of each boundary."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import at, collect_tuples, write_exports
from trunkline.analytics.alarm_rules import alarm_type_associations
from trunkline.analytics.alarm_summaries import alarm_summary_cube
from trunkline.analytics.churn_history import churn_risk_history
from trunkline.analytics.revenue import monthly_recurring_revenue, revenue_at_risk
from trunkline.analytics.survival import service_survival_curves
from trunkline.analytics.tickets import ticket_backlog_daily
from trunkline.defaults import Period
from trunkline.migration.history import service_version_history
from trunkline.migration.reconciliation import reconcile_row_differences

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def rows(id_column, columns, *values):
    """Build row dicts from space-separated column names, with sequential IDs from 1 in `id_column`."""
    return [
        {id_column: row_id, **dict(zip(columns.split(), row, strict=True))}
        for row_id, row in enumerate(values, 1)
    ]


def alarm(equipment_id, alarm_type="LINK_DOWN", severity="MAJOR", time=at()):
    return ("a", severity, alarm_type, equipment_id, time, None, at())


def test_churn_risk_history(spark, tmp_path):
    month_start = datetime(2024, 2, 1, tzinfo=UTC)
    epsilon = timedelta(microseconds=1)
    recency_cutoff = month_start - timedelta(days=29)
    tickets = [(1, "CRITICAL", recency_cutoff)] * 4 + [
        (2, "CRITICAL", recency_cutoff - epsilon)
    ] * 4
    tickets += [(3, "CRITICAL", recency_cutoff)] * 3 + [
        (3, "CRITICAL", month_start),
        (3, "CRITICAL", None),
    ]
    tickets += [(4, "CRITICAL", at(days=-99))] * 4 + [
        (4, "critical", month_start - epsilon)
    ]
    past = date(2020, 1, 1)
    next_day = date(2024, 2, 2)
    services = [
        (2, FEBRUARY, None),
        (2, past, next_day),
        (3, past, FEBRUARY),
        (3, past, None),
        (3, next_day, None),
    ]
    data_dir = write_exports(
        tmp_path,
        customers=[(1,), (2,), (3,), (4,)],
        trouble_tickets=rows(
            "ticket_id", "customer_id severity created_date", *tickets
        ),
        services=rows("service_id", "customer_id start_date end_date", *services),
    )
    assert collect_tuples(
        churn_risk_history(spark, data_dir, Period(JANUARY, FEBRUARY))
    ) == [
        (1, JANUARY, 0, 0, "MEDIUM", None),
        (1, FEBRUARY, 4, 0, "HIGH", "MEDIUM"),
        (2, JANUARY, 0, 1, "MEDIUM", None),
        (2, FEBRUARY, 4, 2, "LOW", "MEDIUM"),
        (3, JANUARY, 0, 2, "LOW", None),
        (3, FEBRUARY, 3, 1, "MEDIUM", "LOW"),
        (4, JANUARY, 4, 0, "MEDIUM", None),
        (4, FEBRUARY, 4, 0, "HIGH", "MEDIUM"),
    ]


@pytest.mark.parametrize("baskets", [1_000, 1_001])
def test_alarm_type_associations(spark, tmp_path, baskets):
    """One basket has A, B and C. A is in five baskets and B in six, so A meets the 0.2 confidence threshold, not B."""
    alarms = [alarm("both", name) for name in "AAB"] + [
        alarm("both", "C", time=at(hours=1, microseconds=-1))
    ]
    alarms += [alarm("both", "A", time=at(hours=hour)) for hour in range(1, 5)]
    alarms += [alarm(f"b{i}", "B") for i in range(5)] + [
        alarm("b0", "A", "CLEARED"),
        alarm(None, "A"),
    ]
    alarms += [alarm(str(i), "other") for i in range(baskets - 10)]
    expected_rules = [
        ("A", "B", "C", 1, 1, 1000),
        ("A", "C", "B", 1, 1, 1000 / 6),
        ("A", None, "B", 1, 0.2, 200 / 6),
        ("A", None, "C", 1, 0.2, 200),
        ("B", "C", "A", 1, 1, 200),
        ("C", None, "A", 1, 1, 200),
        ("C", None, "B", 1, 1, 1000 / 6),
    ]
    actual_rules = collect_tuples(
        alarm_type_associations(spark, write_exports(tmp_path, network_events=alarms))
    )
    assert actual_rules == (
        [*map(pytest.approx, expected_rules)] if baskets == 1_000 else []
    )


def test_alarm_summary_cube(spark, tmp_path):
    alarms = [alarm("1"), alarm("1"), alarm("01", severity=None), alarm(None)]
    data_dir = write_exports(tmp_path, network_elements=[(1, 7)], network_events=alarms)
    detail = [(7, "MAJOR", 2, 1), (None, "MAJOR", 1, 0), (None, None, 1, 1)]
    by_region = [(7, None, 2, 1), (None, None, 2, 1)]
    by_severity = [(None, "MAJOR", 3, 1), (None, None, 1, 1)]
    expected_by_level = {
        0: detail,
        1: by_region,
        4: by_severity,
        5: [(None, None, 4, 2)],
    }
    assert collect_tuples(alarm_summary_cube(spark, data_dir)) == [
        (grouping_id, region, None if grouping_id & 2 else "CONNECTIVITY", *rest)
        for grouping_id in range(8)
        for region, *rest in expected_by_level[grouping_id & 5]
    ]


def test_monthly_recurring_revenue(spark, tmp_path):
    month_end = date(2024, 1, 31)
    services = rows(
        "service_id",
        "product_code service_price start_date end_date",
        ("tv", Decimal(1), date(2020, 1, 1), month_end),
        ("tv", Decimal(20), month_end, FEBRUARY),
        ("tv", Decimal(-300), FEBRUARY, None),
        ("tv", None, date(2023, 12, 31), date(2024, 3, 1)),
        ("tv", Decimal(4_000), JANUARY, JANUARY),
        ("backwards", Decimal(5), FEBRUARY, month_end),
        ("unstarted", Decimal(5), None, None),
        (None, Decimal(5), date(2030, 1, 1), None),
    )
    report = monthly_recurring_revenue(
        spark, write_exports(tmp_path, services=services), Period(JANUARY, FEBRUARY)
    )
    assert collect_tuples(report) == [
        ("tv", JANUARY, 2, 20, 4_020, 4_001),
        ("tv", FEBRUARY, 2, -300, -300, 20),
        (None, JANUARY, 0, 0, 0, 0),
        (None, FEBRUARY, 0, 0, 0, 0),
    ]


def test_ticket_backlog_daily(spark, tmp_path):
    tickets = rows(
        "ticket_id",
        "severity created_date resolved_date",
        ("MAJOR", at(days=-9), at(microseconds=-1)),
        ("MAJOR", at(microseconds=-1), at(days=1)),
        ("MAJOR", at(), at()),
        ("MAJOR", at(days=2, microseconds=-1), at(days=2)),
        ("backwards", at(), at(microseconds=-1)),
        ("undated", None, at()),
        (None, at(days=-9), None),
    )
    day_1 = date(2024, 1, 10)
    day_2 = date(2024, 1, 11)
    report = ticket_backlog_daily(
        spark, write_exports(tmp_path, trouble_tickets=tickets), Period(day_1, day_2)
    )
    assert collect_tuples(report) == [
        ("MAJOR", day_1, 1, 1, 1),
        ("MAJOR", day_2, 1, 1, 1),
        (None, day_1, 0, 0, 1),
        (None, day_2, 0, 0, 1),
    ]


def test_revenue_at_risk(spark, tmp_path):
    """Elements 1, 2 and 3 have health scores of 0, 25 and 50."""
    services = rows(
        "service_id",
        "customer_id circuit_id service_status service_price",
        (1, 12, "ACTIVE", Decimal(10)),
        (1, 32, "ACTIVE", Decimal(-3)),
        (1, 12, "active", Decimal(100)),
        (2, 32, "ACTIVE", None),
        *((3, circuit_id, "ACTIVE", Decimal(1)) for circuit_id in (39, 99, None)),
        (9, 12, "ACTIVE", Decimal(1)),
    )
    data_dir = write_exports(
        tmp_path,
        customers=[(1,), (2,), (3,)],
        services=services,
        circuits=[(12, 1, 2, "RETIRED"), (32, 3, 2), (39, 3, 9)],
        network_elements=[(1, 1), (2, 1), (3, 1)],
        network_events=[alarm("1", severity="CRITICAL")] * 6
        + [alarm("2"), alarm("9")] * 21
        + [alarm("3")] * 20,
    )
    assert collect_tuples(revenue_at_risk(spark, data_dir)) == [
        (1, "LOW", 2, 7, 0),
        (2, "MEDIUM", 1, 0, 25),
    ]


def test_service_version_history(spark, tmp_path):
    changes = rows(
        "change_id",
        "service_id change_type changed_at service_status service_price",
        (1, "UPDATE", at(days=1), "ACTIVE", None),
        (1, "UPDATE", at(days=2), "active", None),
        (1, "UPDATE", at(days=2), "active", Decimal(0)),
        (1, "DELETE", at(days=3), None, None),
        (1, "INSERT", at(days=4), "active", Decimal(0)),
        (2, "DELETE", at(days=1), None, None),
        (2, "delete", at(days=2), None, None),
    )
    snapshot = [{"service_id": 1, "service_status": "ACTIVE"}]
    data_dir = write_exports(
        tmp_path, services=snapshot, service_changes=changes[::-1] * 2
    )
    assert collect_tuples(service_version_history(spark, data_dir)) == [
        (1, 1, "ACTIVE", None, None, at(days=2), False),
        (1, 2, "active", None, at(days=2), at(days=2), False),
        (1, 3, "active", 0, at(days=2), at(days=3), False),
        (1, 4, "active", 0, at(days=4), None, True),
        (2, 1, None, None, at(days=2), None, True),
    ]


def test_reconcile_row_differences(spark, tmp_path):
    source = [(service_id, 7, None, "tv") for service_id in range(1, 7)]
    target = [
        source[0],
        source[2],
        source[2],
        source[3],
        (4, None, None, "tv"),
        (5, 7, 0, "TV"),
        (6, 7, None, "tv "),
    ]
    data_dir = write_exports(
        tmp_path,
        services=source,
        migrated_services=[*target, (9,), (9,), (None, 1), (None, 2)],
    )
    assert collect_tuples(reconcile_row_differences(spark, data_dir)) == [
        (2, "MISSING", 0, None),
        (3, "DOUBLED", 2, None),
        (4, "DOUBLED", 2, "customer_id"),
        (5, "CHANGED", 1, "circuit_id,product_code"),
        (6, "CHANGED", 1, "product_code"),
        (9, "EXTRA", 2, None),
        (None, "EXTRA", 2, None),
    ]


def test_service_survival_curves(spark, tmp_path):
    def days_ago(days):
        return None if days is None else FEBRUARY - timedelta(days)

    lifespans = [(99, 70), (29, 0), (61, 1), (60, None), (0, None), (5, 6), (None, 1)]
    services = rows(
        "service_id",
        "start_date end_date",
        *(map(days_ago, lifespan) for lifespan in lifespans),
    )
    assert collect_tuples(
        service_survival_curves(
            spark, write_exports(tmp_path, services=services), FEBRUARY
        )
    ) == [
        (None, 0, 4, 1, 1, 0.75, 0.75),
        (None, 1, 2, 0, 0, 0.75, 1.5),
        (None, 2, 2, 1, 1, 0.375, 1.875),
    ]
