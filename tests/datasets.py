"""Skewed and empty variants of the sample tables."""

from pathlib import Path

import duckdb

from tests.support import SCHEMAS

# Non-nullable columns. Those that come first in their table also serve as its key.
NON_NULL_COLUMNS = {
    "circuits": ["circuit_id"],
    "customers": ["customer_id"],
    "services": ["service_id"],
    "trouble_tickets": ["ticket_id"],
    "network_events": ["ingestion_time"],
    "alarm_messages": ["sequence_number", "enqueued_time"],
    "alarm_corrections": ["correction_id"],
    "broker_deliveries": [
        "delivery_id",
        "partition_id",
        "sequence_number",
        "enqueued_time",
    ],
    "provisioning_files": ["file_path", "arrived_at", "file_text"],
    "device_files": ["file_path", "modified_at", "file_bytes"],
    "service_changes": ["change_id", "service_id", "change_type", "changed_at"],
    "crm_accounts": ["crm_id"],
    "documents": ["doc_id"],
}

_HOT_ELEMENT_ID = "(SELECT min(element_id) FROM network_elements)"
_HOT_CUSTOMER_ID = "(SELECT min(customer_id) FROM customers)"
_HOT_CIRCUIT_ID = "(SELECT min(circuit_id) FROM circuits)"
_HOT_SERVICE_ID = "(SELECT min(service_id) FROM services)"
_HOT_TIMESTAMP = "TIMESTAMPTZ '2024-01-20 12:00:00.000001+00'"

# The hot value assigned to a third of the rows in each of these columns.
HOT_VALUES = {
    "network_elements": {"region_id": "1"},
    "circuits": {"source_element_id": _HOT_ELEMENT_ID},
    "customers": {"postal_code": "'Z1'", "contact_phone": "'+999 0000'"},
    "services": {
        "customer_id": _HOT_CUSTOMER_ID,
        "circuit_id": _HOT_CIRCUIT_ID,
        "revenue": "100",
    },
    "migrated_services": {"service_id": _HOT_SERVICE_ID},
    "service_changes": {"service_id": _HOT_SERVICE_ID},
    "trouble_tickets": {
        "customer_id": _HOT_CUSTOMER_ID,
        "service_id": _HOT_SERVICE_ID,
        "created_date": _HOT_TIMESTAMP,
    },
    "network_events": {
        "equipment_id": f"{_HOT_ELEMENT_ID}::VARCHAR",
        "event_time": _HOT_TIMESTAMP,
        "alarm_id": "'AL-1'",
    },
    "broker_deliveries": {"partition_id": "3"},
    "device_files": {"modified_at": _HOT_TIMESTAMP},
    "crm_accounts": {"oss_customer_id__c": _HOT_CUSTOMER_ID},
    "documents": {"text": "'the same text'"},
}


def write_skewed(source_dir: str, target_dir: Path) -> None:
    """Copy the tables, injecting hot values and setting 5% of each nullable column to null."""
    with _connect(source_dir) as connection:
        for table in SCHEMAS:
            column_exprs = [
                _skewed_column_sql(table, column)
                for column in connection.table(table).columns
            ]
            connection.sql(
                f"SELECT {', '.join(column_exprs)} FROM {table} row"
            ).to_parquet(f"{target_dir}/{table}.parquet")


def write_empty(source_dir: str, target_dir: Path) -> None:
    """Write an empty copy of each table, preserving its schema."""
    with _connect(source_dir) as connection:
        for table in SCHEMAS:
            connection.table(table).limit(0).to_parquet(f"{target_dir}/{table}.parquet")


def _connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE TABLE {table} AS FROM '{source_dir}/{table}.parquet'"
        )
    return connection


def _skewed_column_sql(table: str, column: str) -> str:
    """Build the SQL expression that skews a column. It hashes the whole row so duplicate rows stay identical."""
    bucket_expr = f"md5_number_lower('{column}' || row::VARCHAR) % 60"
    cases = []
    if hot_value := HOT_VALUES.get(table, {}).get(column):
        cases.append(f"WHEN {bucket_expr} < 20 THEN {hot_value}")
    if column not in NON_NULL_COLUMNS.get(table, []):
        cases.append(f"WHEN {bucket_expr} >= 57 THEN NULL")
    return (
        f"CASE {' '.join(cases)} ELSE row.{column} END AS {column}"
        if cases
        else f"row.{column}"
    )
