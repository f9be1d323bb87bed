"""Ingestion of unstructured device files: logs, configuration backups, notes and dumps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, length, sha2, size, split

from trunkline.bronze.file_drop import load_new_files
from trunkline.storage.lakehouse import Lakehouse, Table

DEVICE_FILES = Table("bronze", "device_files")
METADATA_COLUMNS = (
    "file_path",
    "file_kind",
    "equipment_id",
    "modified_at",
    "size_bytes",
    "sha256",
)


def add_file_metadata(files: DataFrame) -> DataFrame:
    """Add the size, content hash, and the file kind and equipment ID parsed from a `KIND/EQUIPMENT/NAME` path."""
    segments = split("file_path", "/")
    folders = F.slice(segments, 1, size(segments) - 1)
    return files.withColumns(
        {
            "file_kind": get(folders, 0),
            "equipment_id": get(folders, 1),
            "size_bytes": length("file_bytes").cast("long"),
            "sha256": sha2("file_bytes", 256),
        }
    ).select(*METADATA_COLUMNS, "file_bytes")


def load_device_files(folder: str, lake: Lakehouse) -> DataFrame:
    """Load new files under `folder` as raw bytes and return the metadata of all files loaded so far."""

    def write_batch(files: DataFrame, batch_id: int) -> None:
        lake.append_batch(
            DEVICE_FILES, add_file_metadata(files), batch_id, key=["file_path"]
        )

    load_new_files(lake, "device_files", folder, write_batch)
    return lake.read(DEVICE_FILES).select(*METADATA_COLUMNS)
