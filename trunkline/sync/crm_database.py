"""CRM account store backed by a database that supports SQL `MERGE`."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

import pandas as pd
from py4j.java_gateway import JavaObject
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from trunkline.sources.database import Database, ModuloPartitioning
from trunkline.sync.crm import ACCOUNT_KEY

ATTEMPT = "task_attempt"


@dataclass(frozen=True)
class DatabaseAccounts:
    """Account store accessed over JDBC. `options` are Spark's JDBC options, including credentials.

    Spark's JDBC writer can only append to or overwrite a table, so the executors write to a staging table in
    parallel, and a single `MERGE` in the database applies it atomically.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self) -> DataFrame:
        """Return all accounts, with lowercase column names."""
        partitioning = {self.table: ModuloPartitioning(ACCOUNT_KEY, self.connections)}
        accounts = Database(self.spark, self.url, self.options, partitioning).read(
            self.table
        )
        return accounts.toDF(*(name.lower() for name in accounts.columns))

    def upsert(self, updates: DataFrame) -> None:
        """Stage the updates and merge them into the accounts table. Safe to retry after a failure."""
        staging_table = f"{self.table}_stage_{uuid.uuid4().hex[:8]}"
        properties = dict(self.options)
        staging_df = updates.repartition(self.connections, ACCOUNT_KEY).withColumn(
            ATTEMPT, task_attempt()
        )
        staging_df.limit(0).write.jdbc(
            self.url, staging_table, "errorifexists", properties
        )
        try:
            staging_df.write.jdbc(self.url, staging_table, "append", properties)
            with closing(self._connect()) as connection:
                _deduplicate_task_attempts(connection, staging_table)
                _merge_from_staging(
                    connection, staging_table, self.table, updates.columns
                )
        finally:
            with closing(self._connect()) as connection:
                connection.createStatement().executeUpdate(
                    f"DROP TABLE {staging_table}"
                )

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


def task_attempt() -> Column:
    """Return the ID of the task attempt that computes each row. Retries have higher IDs."""

    def get_attempt_id(keys: pd.Series) -> pd.Series:
        return pd.Series(TaskContext.get().taskAttemptId(), keys.index)

    return pandas_udf(get_attempt_id, "long").asNondeterministic()(ACCOUNT_KEY)


def _deduplicate_task_attempts(connection: JavaObject, staging_table: str) -> None:
    """Keep the latest attempt per key. A task whose executor is lost just after commit is retried and stages duplicates."""
    key = _quote_identifier(connection, ACCOUNT_KEY)
    attempt = _quote_identifier(connection, ATTEMPT)
    statement = connection.createStatement()

    def has_duplicate_keys() -> bool:
        return statement.executeQuery(
            f"SELECT {key} FROM {staging_table} GROUP BY {key} HAVING COUNT(*) > 1"
        ).next()

    if has_duplicate_keys():
        statement.executeUpdate(
            f"DELETE FROM {staging_table} WHERE EXISTS (SELECT 1 FROM {staging_table} retried"
            f" WHERE retried.{key} = {staging_table}.{key} AND retried.{attempt} > {staging_table}.{attempt})"
        )
        if has_duplicate_keys():
            raise RuntimeError(
                "A key was staged twice because the updates repeat it. Nothing was merged."
            )


def _merge_from_staging(
    connection: JavaObject,
    staging_table: str,
    target_table: str,
    columns: Sequence[str],
) -> None:
    source_columns = {
        name: f"staged.{_quote_identifier(connection, name)}" for name in columns
    }
    set_clause = ", ".join(
        f"{name} = {value}"
        for name, value in source_columns.items()
        if name != ACCOUNT_KEY
    )
    connection.createStatement().executeUpdate(
        f"MERGE INTO {target_table} stored USING {staging_table} staged ON (stored.{ACCOUNT_KEY} = {source_columns[ACCOUNT_KEY]})"
        f" WHEN MATCHED THEN UPDATE SET {set_clause}"
        f" WHEN NOT MATCHED THEN INSERT ({', '.join(source_columns)}) VALUES ({', '.join(source_columns.values())})"
    )


def _quote_identifier(connection: JavaObject, column: str) -> str:
    """Quote a column name. Spark creates columns with quoted names, so SQL that references them must quote them too."""
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{column}{quote}"
