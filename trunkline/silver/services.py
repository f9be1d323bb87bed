"""Joins that map services and tickets to network elements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from trunkline.operators.skew import skew_join


def with_serving_element(services: DataFrame, circuits: DataFrame) -> DataFrame:
    """Add the source element of each service's circuit as `element_id`. Services without one are dropped."""
    source_elements = circuits.selectExpr(
        "circuit_id", "source_element_id AS element_id"
    ).filter(isnotnull("element_id"))
    return skew_join(
        services, source_elements, "circuit_id", spread_by="service_id", how="inner"
    )


def with_ticket_element(
    tickets: DataFrame, services: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Add the `element_id` of each ticket's service, or null if the service, circuit or source element is missing."""
    service_elements = with_serving_element(services, circuits).select(
        "service_id", "element_id"
    )
    return skew_join(tickets, service_elements, "service_id", spread_by="ticket_id")
