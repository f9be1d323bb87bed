"""Parallel JDBC reads from the operational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod


class TableSource(Protocol):
    """Interface for reading operational tables by name."""

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""


@dataclass(frozen=True)
class ModuloPartitioning:
    """Partitions a table by an integer column modulo the partition count. Nulls go to partition 0.

    This requires no key bounds and keeps partitions balanced when IDs are sparse or clustered.
    """

    column: str
    slices: int

    def slice_number(self) -> Column:
        """Return an expression for the expected partition index of each row."""
        return coalesce(pmod(self.column, lit(self.slices)), lit(0)).cast("int")

    def predicates(self) -> list[str]:
        """Return one SQL predicate per partition, also matching the negative remainders of negative keys."""
        mod_expr = f"MOD({self.column}, {self.slices})"
        nonzero_predicates = [
            f"{mod_expr} IN ({index}, {index - self.slices})"
            for index in range(1, self.slices)
        ]
        return [f"({mod_expr} = 0 OR {self.column} IS NULL)", *nonzero_predicates]


# JDBC read partitioning for each operational table.
SOURCE_TABLES = {
    "network_elements": ModuloPartitioning("region_id", 100),
    "circuits": ModuloPartitioning("circuit_id", 100),
    "services": ModuloPartitioning("service_id", 50),
    "customers": ModuloPartitioning("customer_id", 50),
    "trouble_tickets": ModuloPartitioning("ticket_id", 50),
}

# Without a fetch size, some JDBC drivers fetch an entire partition at once.
_FETCH_SIZE = {"fetchsize": "10000"}


@dataclass(frozen=True)
class Database:
    """A relational database accessed over JDBC.

    `options` holds Spark's JDBC options, including credentials. They are never persisted or shown in the repr.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    slicing: Mapping[str, ModuloPartitioning] = field(
        default_factory=SOURCE_TABLES.copy
    )

    def read(self, table: str) -> DataFrame:
        """Read a table with one task and connection per partition. Filters are pushed down to the database."""
        predicates = self.slicing[table].predicates()
        properties = {**_FETCH_SIZE, **self.options}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )
