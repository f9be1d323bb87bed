"""Parquet tables in the bronze, silver, gold and metrics schemas.

Spark cannot overwrite a Parquet table that it is reading, and a failed overwrite loses the existing data.
Each table therefore rotates through several folders: a new version is written to the oldest one and becomes
current once its commit file is written. A failure at any point leaves the previous version intact.
Concurrent writers to the same table are not supported.
"""

import secrets
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from trunkline.storage import control_files
from trunkline.storage.scratch import create_scratch_folder

LAYERS = ("bronze", "silver", "gold", "metrics")
BATCH_ID = "batch_id"
# Streaming batch IDs start at 0, so this ID for historical rows cannot collide with them.
HISTORY_BATCH = -1
_FOLDER_NAMES = {0: "blue", 1: "green"}
_COMMIT_FILE = "_commit.json"


@dataclass(frozen=True)
class Table:
    """The name and storage layout of a table or view. Readers stay valid for `folders - 1` overwrites."""

    layer: str
    name: str
    partition_by: tuple[str, ...] = ()
    folders: int = 2
    compression: str | None = None

    def sibling(self, suffix: str) -> Self:
        """Return a table with the same layout and `suffix` appended to its name."""
        return replace(self, name=f"{self.name}_{suffix}")


@dataclass(frozen=True)
class _Commit:
    version: int
    schema: dict[str, Any]
    properties: dict[str, Any]

    def columns(self) -> StructType:
        return StructType.fromJson(self.schema).toNullable()


class MissingTableError(LookupError):
    """Raised when a table has never been written."""


class Lakehouse:
    """Manages the tables under a root folder and registers them in the catalog as `<prefix><layer>.<name>`."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = control_files.qualify_path(spark, root)
        self.prefix = prefix

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Self:
        """Create an empty lakehouse in scratch space with its own schemas, isolated from production tables."""
        return cls(
            spark,
            create_scratch_folder(spark, "sandbox"),
            prefix=f"sandbox_{uuid.uuid4().hex[:12]}_",
        )

    def create_schema(self, layer: str) -> None:
        """Create a layer's schema if it does not exist."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{layer} {_location_clause(f'{self.root}/{layer}')}"
        )

    def name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.prefix}{table.layer}.{table.name}"

    def location(self, table: Table) -> str:
        """Return the folder containing the table's current version."""
        return self._folder(table, self._require(table).version)

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this lakehouse."""
        return f"{self.root}/checkpoints/{stream_name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed version."""
        return self._current(table) is not None

    def schema(self, table: Table) -> StructType:
        """Return the table's schema, with columns in the order they were written."""
        return StructType.fromJson(self._require(table).schema)

    def properties(self, table: Table) -> dict[str, Any]:
        """Return the properties of the current commit, or an empty dict if the table does not exist."""
        commit = self._current(table)
        return commit.properties if commit else {}

    def has_batch(self, table: Table, batch_id: int) -> bool:
        """Return whether the latest overwrite committed a `last_batch` property of at least `batch_id`."""
        last_batch = self.properties(table).get("last_batch")
        return last_batch is not None and last_batch >= batch_id

    def read(self, table: Table) -> DataFrame:
        """Read the table's current version, with columns in the order they were written."""
        commit = self._require(table)
        schema = StructType.fromJson(commit.schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self._folder(table, commit.version))
            .select(schema.names)
        )

    def overwrite(self, table: Table, df: DataFrame, **properties: Any) -> DataFrame:
        """Atomically replace the table's data, schema and properties, and return the new version.

        `df` may be derived from the table itself.
        """
        previous = self._current(table)
        commit = _Commit(
            previous.version + 1 if previous else 0, df.schema.jsonValue(), properties
        )
        folder = self._folder(table, commit.version)
        _build_writer(table, df, "overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(folder)
        control_files.write_json(self.spark, f"{folder}/{_COMMIT_FILE}", asdict(commit))
        self._move(table, previous, commit)
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self._write_in_place(table, df, "append")

    @contextmanager
    def appending(self, table: Table) -> Iterator[Callable[[DataFrame], None]]:
        """Yield an append function that writes immediately but defers the catalog refresh until exit.

        A refresh lists every file in the table, so refreshing after each append would take quadratic time.
        """
        try:
            yield partial(self._write_in_place, table, mode="append", publish=False)
        finally:
            if commit := self._current(table):
                self._publish(table, commit)

    def append_batch(
        self, table: Table, df: DataFrame, batch_id: int, key: Sequence[str] = ()
    ) -> None:
        """Append a batch idempotently, so retries do not create duplicates.

        Rows are tagged with their `batch_id`. If an earlier attempt started this batch, only the missing rows
        are appended. Rows are matched on `key`, or on all columns if no key is given.
        """
        df = df.withColumn(BATCH_ID, lit(batch_id).cast("long"))
        marker_path = f"{self.root}/{table.layer}/{table.name}/batches/{batch_id}"
        if not control_files.create_marker(self.spark, marker_path) and self.exists(
            table
        ):
            existing_df = (
                self.read(table).filter(col(BATCH_ID) == batch_id).select(df.columns)
            )
            df = (
                df.join(existing_df, list(key), "left_anti")
                if key
                else df.exceptAll(existing_df)
            )
        self.append(table, df)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all other partitions untouched."""
        if not table.partition_by:
            raise ValueError(f"{self.name(table)} has no partitions to replace")
        self._write_in_place(table, df, "overwrite")

    def create_view(self, view: Table, query: str, **tables: Table) -> DataFrame:
        """Create or replace a catalog view. `query` references each of `tables` as `{placeholder}`."""
        for table in tables.values():
            self._publish(table, self._require(table))
        self.create_schema(view.layer)
        table_names = {
            placeholder: self.name(table) for placeholder, table in tables.items()
        }
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(view)} AS {query.format(**table_names)}"
        )
        return self.spark.table(self.name(view))

    def _write_in_place(
        self, table: Table, df: DataFrame, mode: str, publish: bool = True
    ) -> None:
        commit = self._current(table)
        if commit is None:
            self.overwrite(table, df)
            return
        table_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(commit.schema)
        }
        if dict(df.dtypes) != table_dtypes:
            raise ValueError(
                f"{self.name(table)} has the columns {table_dtypes}, not {dict(df.dtypes)}"
            )
        writer = _build_writer(table, df.select(*table_dtypes), mode).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._folder(table, commit.version))
        if publish:
            self._publish(table, commit)

    def _move(self, table: Table, previous: _Commit | None, commit: _Commit) -> None:
        """Point the catalog entry at the new version. The switch is atomic unless the schema has changed.

        The table is external, so dropping it does not delete any data.
        """
        name = self.name(table)
        if self.spark.catalog.tableExists(name):
            if (
                previous
                and previous.columns().simpleString() == commit.columns().simpleString()
            ):
                self.spark.sql(
                    f"ALTER TABLE {name} SET {_location_clause(self._folder(table, commit.version))}"
                )
                return
            self.spark.sql(f"DROP TABLE {name}")
        self._create(table, commit)

    def _publish(self, table: Table, commit: _Commit) -> None:
        """Refresh the table's file listing in the catalog, or register the table if it is missing."""
        if self.spark.catalog.tableExists(self.name(table)):
            self.spark.catalog.refreshTable(self.name(table))
        else:
            self._create(table, commit)

    def _create(self, table: Table, commit: _Commit) -> None:
        self.create_schema(table.layer)
        session, layout = self.spark._jsparkSession, ""
        if table.partition_by:
            # Use partition discovery, since catalog-managed partitions would have to be relocated one by one.
            session = session.newSession()
            layout = f"PARTITIONED BY ({', '.join(table.partition_by)})"
            session.conf().set("spark.sql.hive.manageFilesourcePartitions", "false")
        location = _location_clause(self._folder(table, commit.version))
        session.sql(
            f"CREATE TABLE {self.name(table)} ({commit.columns().toDDL()}) USING parquet {layout} {location}"
        )

    def _folder(self, table: Table, version: int) -> str:
        slot = version % table.folders
        return f"{self.root}/{table.layer}/{table.name}/{_FOLDER_NAMES.get(slot, f'spare-{slot}')}"

    def _current(self, table: Table) -> _Commit | None:
        paths = (
            f"{self._folder(table, slot)}/{_COMMIT_FILE}"
            for slot in range(table.folders)
        )
        commits = [
            _Commit(**metadata)
            for path in paths
            if (metadata := control_files.read_json(self.spark, path))
        ]
        return max(commits, key=lambda commit: commit.version, default=None)

    def _require(self, table: Table) -> _Commit:
        commit = self._current(table)
        if commit is None:
            raise MissingTableError(
                f"{self.name(table)} has not been written under {self.root}"
            )
        return commit


def _location_clause(folder: str) -> str:
    return "LOCATION '" + folder.replace("'", "\\'") + "'"


def _build_writer(table: Table, df: DataFrame, mode: str) -> DataFrameWriter:
    # Use a random attempt ID: Hadoop commits all finished tasks under an ID, even those of a killed earlier write.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    codec_options = {"compression": table.compression} if table.compression else {}
    return (
        df.write.mode(mode)
        .options(**attempt_options, **codec_options)
        .partitionBy(*table.partition_by)
    )
