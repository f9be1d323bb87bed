"""Online migration of the five live source tables: normalize, encrypt, copy, apply changes and validate."""

import logging
import secrets
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    current_timestamp,
    greatest,
    isnull,
    lit,
)

from trunkline.defaults import CUTOVER_TIME
from trunkline.migration.catch_up import merge_changes
from trunkline.migration.cleansing import normalize_customer_fields
from trunkline.migration.protection import Secrets, decrypt_columns, encrypt_columns
from trunkline.operators.rows import create_literal_df, union_all
from trunkline.session import run_concurrently
from trunkline.sources.database import SOURCE_TABLES, TableSource
from trunkline.sources.exports import Exports
from trunkline.storage.lakehouse import Lakehouse, Table

log = logging.getLogger(__name__)

TARGET_TABLES = {
    name: Table("silver", f"target_{name}", compression="zstd")
    for name in SOURCE_TABLES
}
VALIDATIONS = Table("metrics", "migration_validations")
PII_COLUMNS = ("customer_name", "contact_email", "contact_phone")
_VALIDATION_SCHEMA = (
    "table_name string, source_rows long, target_rows long, rows_added long, rows_removed long, null_cells long,"
    " stored_bytes long, verified boolean"
)


class MigrationError(RuntimeError):
    """Raised when tables still differ from their source after being recopied."""


@dataclass(frozen=True)
class Migration:
    """Migrates the source tables and applies the service change log. The encryption key is never persisted."""

    source: TableSource
    changes: DataFrame
    target: Lakehouse
    keys: Secrets
    cutover: datetime

    def run(self) -> DataFrame:
        """Migrate all tables, then store and return the validation results. Raises if any table fails validation.

        Completed tables are identified by reading the target back, so a restart also repairs corrupt tables.
        """
        results = run_concurrently(self.target.spark, self._migrate, TARGET_TABLES)
        report = create_literal_df(self.target.spark, results, _VALIDATION_SCHEMA)
        self.target.append(
            VALIDATIONS, report.withColumn("validated_at", current_timestamp())
        )
        if failed_tables := [
            result.table_name for result in results if not result.verified
        ]:
            raise MigrationError(
                f"the target differs from the source in {', '.join(failed_tables)}"
            )
        return report

    def _migrate(self, name: str) -> Row:
        if self.target.exists(TARGET_TABLES[name]):
            try:
                if (result := self._validate(name)).verified:
                    return result
            except (Py4JJavaError, PySparkException) as error:
                log.warning(
                    "%s cannot be read back (%s) and is copied again",
                    name,
                    type(error).__name__,
                )
        self._copy(name)
        return self._validate(name)

    def _copy(self, name: str) -> None:
        df = self.source.read(name)
        if name == "customers":
            df = encrypt_columns(normalize_customer_fields(df), PII_COLUMNS, self.keys)
        snapshot = self.target.overwrite(TARGET_TABLES[name], df)
        if name == "services":
            self.target.overwrite(
                TARGET_TABLES[name], merge_changes(snapshot, self.changes, self.cutover)
            )

    def _validate(self, name: str) -> Row:
        """Reconcile full rows across the source, the expected output and the target, counting duplicates."""
        source, target = self.source.read(name), self.target.read(TARGET_TABLES[name])
        inputs = [(source, 1, 1, 0)]
        if name == "customers":
            target = decrypt_columns(target, PII_COLUMNS, self.keys)
            inputs = [(source, 1, 0, 0), (normalize_customer_fields(source), 0, 1, 0)]
        elif name == "services":
            inputs = [
                (source, 1, 0, 0),
                (merge_changes(source, self.changes, self.cutover), 0, 1, 0),
            ]

        flag_cols = ("_in_source", "_expected", "_in_target")
        flagged = (
            df.withColumns(dict(zip(flag_cols, map(lit, flags))))
            for df, *flags in [*inputs, (target, 0, 0, 1)]
        )
        row_counts = (
            union_all(flagged)
            .groupBy(source.columns)
            .agg(*(F.sum(col).alias(col) for col in flag_cols))
        )
        source_count, expected_count, target_count = map(F.col, flag_cols)
        metrics = {
            "source_rows": source_count,
            "target_rows": target_count,
            "rows_added": greatest(target_count - source_count, lit(0)),
            "rows_removed": greatest(source_count - target_count, lit(0)),
            "null_cells": target_count
            * sum(isnull(column).cast("int") for column in source.columns),
        }
        files = self.target.spark.read.format("binaryFile").load(
            self.target.location(TARGET_TABLES[name])
        )
        return row_counts.agg(
            lit(name).alias("table_name"),
            *(
                coalesce(F.sum(value), lit(0)).alias(metric)
                for metric, value in metrics.items()
            ),
            lit(files.agg(F.sum("length")).first()[0] or 0).alias("stored_bytes"),
            (count_if(expected_count != target_count) == 0).alias("verified"),
        ).first()


def online_migration_run(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    keys: Secrets | None = None,
    cutover: datetime = CUTOVER_TIME,
) -> DataFrame:
    """Migrate the five source tables up to the cutover, and report how each differs from its source.

    Without `keys`, this performs a dry run in a sandbox using a random key that is then discarded.
    """
    if lake and not keys:
        raise ValueError(
            "pass your own keys: a table written with a random key could never be decrypted"
        )
    source = Exports(spark, data_dir)
    keys = keys or Secrets(secrets.token_bytes(32), "")
    return Migration(
        source,
        source.read("service_changes"),
        lake or Lakehouse.sandbox(spark),
        keys,
        cutover,
    ).run()
