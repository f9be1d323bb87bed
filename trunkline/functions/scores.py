"""Business rules that derive labels and scores from counts.

All thresholds are defined here to keep batch, incremental and streaming jobs consistent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, least, lit, when

# Availability by operational status. Any other status is UNAVAILABLE.
NETWORK_STATUS = {"ACTIVE": "AVAILABLE", "MAINTENANCE": "LIMITED"}
UNAVAILABLE = "UNAVAILABLE"

# Data quality score when neither, one or both of an element's hostname and IP address are present.
QUALITY_SCORES = (50, 80, 100)

# Element health: 0 above the critical alarm threshold, otherwise the score for the highest threshold exceeded.
CRITICAL_ALARM_LIMIT = 5
HEALTH_BY_ALARM_LIMIT = {5: 75, 10: 50, 20: 25}
FULL_HEALTH = 100

# Customer health: thresholds above which a customer is AT_RISK or NEEDS_ATTENTION.
CRITICAL_TICKET_LIMIT = 5
TICKET_LIMIT = 10

# Churn risk: HIGH for many critical tickets plus a recent ticket, MEDIUM for few services.
CHURN_CRITICAL_TICKET_LIMIT = 3
CHURN_RECENT_DAYS = 30
LOYAL_SERVICE_COUNT = 2

# Upsell opportunity: HIGH for customers in good health with fewer than this many active services.
SATURATED_SERVICE_COUNT = 3


def network_status(operational_status: Column) -> Column:
    """Map an operational status to AVAILABLE, LIMITED or UNAVAILABLE."""
    cases = (
        when(operational_status == status, label)
        for status, label in NETWORK_STATUS.items()
    )
    return coalesce(*cases, lit(UNAVAILABLE))


def data_quality_score(hostname: Column, ip_address: Column) -> Column:
    """Score the completeness of an element's hostname and IP address. An empty string counts as present."""
    non_null_count = hostname.isNotNull().cast("int") + ip_address.isNotNull().cast(
        "int"
    )
    return lit(list(QUALITY_SCORES))[non_null_count]


def network_health_score(alarm_count: Column, critical_alarms: Column) -> Column:
    """Score an element's health from 0 to 100, taking the lowest score among the thresholds it exceeds."""
    volume_scores = (
        when(alarm_count > limit, score)
        for limit, score in HEALTH_BY_ALARM_LIMIT.items()
    )
    return least(
        when(critical_alarms > CRITICAL_ALARM_LIMIT, 0),
        *volume_scores,
        lit(FULL_HEALTH)
    )


def customer_health(ticket_count: Column, critical_tickets: Column) -> Column:
    """Classify customer health as AT_RISK, NEEDS_ATTENTION or GOOD based on ticket counts."""
    return (
        when(critical_tickets > CRITICAL_TICKET_LIMIT, "AT_RISK")
        .when(ticket_count > TICKET_LIMIT, "NEEDS_ATTENTION")
        .otherwise("GOOD")
    )


def churn_risk(
    critical_tickets: Column, days_since_ticket: Column, service_count: Column
) -> Column:
    """Classify churn risk as HIGH, MEDIUM or LOW. Never returns HIGH when `days_since_ticket` is null."""
    is_high_risk = (critical_tickets > CHURN_CRITICAL_TICKET_LIMIT) & (
        days_since_ticket < CHURN_RECENT_DAYS
    )
    return (
        when(is_high_risk, "HIGH")
        .when(service_count < LOYAL_SERVICE_COUNT, "MEDIUM")
        .otherwise("LOW")
    )


def upsell_opportunity(health: Column, active_services: Column) -> Column:
    """Rate upsell potential: HIGH or MEDIUM by active service count for customers in good health, otherwise LOW."""
    rating = when(active_services < SATURATED_SERVICE_COUNT, "HIGH").otherwise("MEDIUM")
    return when(health == "GOOD", rating).otherwise("LOW")
