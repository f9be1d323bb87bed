"""Tables maintained by streaming upserts and deletes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from trunkline.operators.rows import first_per_key
from trunkline.storage.lakehouse import BATCH_ID, Lakehouse, Table

DELETED = "deleted"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read view of the latest version of each key in a versions table.

    Rewriting a large table every few minutes would cost far more than the batch itself. Instead, upserts and
    tombstones (rows flagged `deleted`) are appended, and compaction removes superseded versions every
    `batches_per_cleanup` batches. Tombstones are retained so a late, older version cannot restore a deleted key.
    """

    view: Table
    key: tuple[str, ...]
    version: str = BATCH_ID
    batches_per_cleanup: int = 100

    @property
    def versions(self) -> Table:
        """The versions table that backs the view."""
        return self.view.sibling("versions")

    def apply(self, lake: Lakehouse, changes: DataFrame, batch_id: int) -> None:
        """Idempotently apply a batch containing at most one change per key."""
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, lit(False))
        lake.append_batch(self.versions, changes, batch_id, self.key)
        if batch_id > 0 and batch_id % self.batches_per_cleanup == 0:
            lake.overwrite(
                self.versions,
                first_per_key(lake.read(self.versions), self.key, [desc(self.version)]),
            )
        if not lake.spark.catalog.tableExists(lake.name(self.view)):
            self.read(lake)

    def read(self, lake: Lakehouse) -> DataFrame:
        """Create or replace the view and return its current rows."""
        query = f"""
            SELECT * EXCEPT (age, {DELETED}, {BATCH_ID})
            FROM (
                SELECT *, row_number() OVER (PARTITION BY {", ".join(self.key)} ORDER BY {self.version} DESC) AS age
                FROM {{versions}}
            )
            WHERE age = 1 AND NOT {DELETED}
        """
        return lake.create_view(self.view, query, versions=self.versions)
