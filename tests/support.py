"""Shared helpers for building test data and comparing results."""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import ModuleType
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trunkline.operators.skew import HOT_KEY_ROWS_SETTING
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.storage.scratch import materialize

_SERVICE_VALUE_SCHEMA = (
    "customer_id long, circuit_id long, product_code string, service_status string,"
    " service_price decimal(12,2), revenue decimal(12,2), start_date date, end_date date"
)
SCHEMAS = {
    "network_elements": (
        "element_id long, region_id int, hostname string, ip_address string, operational_status string,"
        " element_type string, updated_at timestamp"
    ),
    "circuits": (
        "circuit_id long, source_element_id long, target_element_id long, circuit_status string,"
        " latency_us int"
    ),
    "customers": (
        "customer_id long, customer_name string, account_type string, contact_email string,"
        " contact_phone string, postal_code string, source_system string, churned boolean"
    ),
    "services": f"service_id long, {_SERVICE_VALUE_SCHEMA}, updated_at timestamp",
    "migrated_services": f"service_id long, {_SERVICE_VALUE_SCHEMA}, updated_at timestamp",
    "service_changes": (
        f"change_id long, service_id long, change_type string, changed_at timestamp, {_SERVICE_VALUE_SCHEMA}"
    ),
    "trouble_tickets": (
        "ticket_id long, customer_id long, service_id long, severity string, created_date timestamp,"
        " resolved_date timestamp, ticket_text string"
    ),
    "network_events": (
        "alarm_id string, severity string, alarm_type string, equipment_id string, event_time timestamp,"
        " details string, ingestion_time timestamp"
    ),
    "alarm_messages": "sequence_number long, enqueued_time timestamp, body binary",
    "alarm_corrections": "correction_id long, sequence_number long, submitted_at timestamp, body binary",
    "broker_deliveries": (
        "delivery_id long, partition_id int, sequence_number long, enqueued_time timestamp, body binary"
    ),
    "provisioning_files": "file_path string, arrived_at timestamp, file_text string",
    "device_files": "file_path string, modified_at timestamp, file_bytes binary",
    "crm_accounts": (
        "crm_id string, oss_customer_id__c long, name string, account_type__c string,"
        " customer_health__c string, churn_risk__c string, upsell_opportunity__c string,"
        " monthly_revenue__c decimal(12,2), active_services__c long,"
        " customer_lifetime_value__c decimal(12,2), last_sync_date__c timestamp, owner_team string"
    ),
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
}

# Exercise large-table code paths on small inputs by disabling auto-broadcast joins and lowering the hot key threshold.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_MAX_RESTARTS = 10

Record = dict[str, Any]


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-10 00:00 UTC."""
    return datetime(2024, 1, 10, tzinfo=UTC) + timedelta(**offset)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark config values. Keys are unset on exit, so only use keys the session has not already set."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


class CrashingLakehouse(Lakehouse):
    """Lakehouse that simulates a cluster failure by raising once after each distinct write completes."""

    def __init__(self, lake: Lakehouse):
        super().__init__(lake.spark, lake.root, lake.prefix)
        self.crashes: set[tuple] = set()

    def overwrite(self, table: Table, df: DataFrame, **properties: Any) -> DataFrame:
        written_df = super().overwrite(table, df, **properties)
        if properties:
            self._crash_once(table, str(properties))
        return written_df

    def append_batch(
        self, table: Table, df: DataFrame, batch_id: int, key: Iterable[str] = ()
    ) -> None:
        super().append_batch(table, df, batch_id, key)
        self._crash_once(table, batch_id)

    def until_done(self, operation: Callable[[], Any]) -> Any:
        """Run `operation`, retrying after each simulated crash, for at most `_MAX_RESTARTS` attempts."""
        for _ in range(_MAX_RESTARTS):
            crash_count = len(self.crashes)
            try:
                return operation()
            except Exception as error:
                if len(self.crashes) == crash_count or "simulated crash" not in str(
                    error
                ):
                    raise
        raise AssertionError("every restart finds new work to do")

    def _crash_once(self, *write_key: Hashable) -> None:
        if write_key not in self.crashes:
            self.crashes.add(write_key)
            raise RuntimeError("simulated crash")


def spy_on_materialize(
    monkeypatch: pytest.MonkeyPatch, *modules: ModuleType
) -> list[DataFrame]:
    """Patch `materialize` in the given modules and return a list that captures each materialized DataFrame."""
    materialized_dfs = []

    def materialize_spy(df: DataFrame, *partition_by: str) -> DataFrame:
        materialized_dfs.append(materialize(df, *partition_by))
        return materialized_dfs[-1]

    for module in modules:
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return materialized_dfs


def local_path(uri: str) -> Path:
    """Convert a Spark `file:` URI to a local path."""
    return Path("/" + uri.removeprefix("file:").lstrip("/"))


def write_files(folder: Path, contents: Mapping[str, str | bytes]) -> str:
    """Write `contents`, keyed by relative path, under `folder` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for relative_path, content in contents.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any] | tuple]
) -> DataFrame:
    """Create a DataFrame. `schema` is a DDL string or a source table name, and omitted values default to null."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(_to_arrow_table(spark_schema, rows), spark_schema)


def write_exports(folder: Path, **tables: Iterable[Mapping[str, Any] | tuple]) -> str:
    """Write a Parquet export of every source table to `folder`. Tables that are not supplied are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(StructType.fromDDL(schema), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _to_arrow_table(
    schema: StructType, rows: Iterable[Mapping[str, Any] | tuple]
) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    assert all(row.keys() <= set(schema.names) for row in row_dicts)
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def records(data: DataFrame | pa.Table | Iterable[Record]) -> list[Record]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    if isinstance(data, DataFrame):
        data = data.toArrow()
    return data.to_pylist() if isinstance(data, pa.Table) else list(data)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def to_records(rows: Iterable[tuple], template_df: DataFrame) -> list[Record]:
    """Convert tuples to dictionaries keyed by the column names of `template_df`."""
    columns = template_df.columns
    return [dict(zip(columns, row, strict=True)) for row in rows]


def by_key(df: DataFrame, key: str, column: str) -> dict:
    """Collect a dictionary mapping `key` to `column`, asserting that the key is unique."""
    pairs = collect_tuples(df, key, column)
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the exported tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Record]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats match within a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    if isinstance(expected, pa.Table) and _tables_equal(actual, expected):
        return
    actual_rows = records(actual)
    expected_rows = records(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    if not actual_rows:
        return
    assert list(actual_rows[0]) == list(
        expected_rows[0]
    ), f"columns {list(actual_rows[0])}"
    sorted_inputs = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual_rows, expected_rows)
    )
    for actual_row, expected_row in zip(*sorted_inputs, strict=True):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def _tables_equal(actual: pa.Table, expected: pa.Table) -> bool:
    """Compare flat tables column by column, as a fast path that avoids converting large tables to Python rows."""
    if actual.shape != expected.shape or actual.column_names != expected.column_names:
        return False
    if any(pa.types.is_nested(field.type) for field in actual.schema):
        return False
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    return all(
        actual_col.equals(expected_col)
        or all(map(_values_match, actual_col.to_pylist(), expected_col.to_pylist()))
        for actual_col, expected_col in zip(
            actual.sort_by(sort_keys).columns,
            expected.sort_by(sort_keys).columns,
            strict=True,
        )
    )


def _sort_key(values: Iterable) -> list:
    """Build a sort key that compares non-float values first, so floating-point error does not reorder rows."""
    values = list(values)
    exact_key = [
        (value is None, 0 if isinstance(value, float) else value) for value in values
    ]
    return [exact_key, [value for value in values if isinstance(value, float)]]


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
