"""File-based leases for mutual exclusion between jobs that may run in different applications.

The holder renews its lease file periodically and deletes it on release. A file left by a crashed application goes
stale, after which all jobs skip it and use the next file number. The file system must support atomic file creation.
"""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from trunkline.storage import control_files

STALE_SECONDS = 300
_RENEWAL_SECONDS = 30
_POLL_SECONDS = 0.2
# File creation is not atomic on Hadoop's local file system, so threads within an application also need a lock.
_CREATION_LOCK = threading.Lock()


@contextmanager
def lease(spark: SparkSession, folder: str, wait: bool = True) -> Iterator[bool]:
    """Acquire and hold the lease in `folder`. With `wait=False`, yield False immediately if it is already held."""
    while (path := _try_acquire_lease(spark, folder)) is None:
        if not wait:
            yield False
            return
        time.sleep(_POLL_SECONDS)

    def renew() -> None:
        while not released.wait(_RENEWAL_SECONDS):
            control_files.write_json(spark, path, {})

    released = threading.Event()
    renewal_thread = threading.Thread(target=renew, daemon=True)
    renewal_thread.start()
    try:
        yield True
    finally:
        released.set()
        renewal_thread.join()
        file_system, lease_file = control_files.resolve_hadoop_path(spark, path)
        file_system.delete(lease_file, False)


def _try_acquire_lease(spark: SparkSession, folder: str) -> str | None:
    file_system, location = control_files.resolve_hadoop_path(spark, folder)
    with _CREATION_LOCK:
        file_system.mkdirs(location)
        ages = (
            time.time() - status.getModificationTime() / 1000
            for status in file_system.listStatus(location)
        )
        path = f"{folder}/{sum(age > STALE_SECONDS for age in ages)}"
        return path if control_files.create_marker(spark, path) else None
