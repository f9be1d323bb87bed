"""Send network elements from the executors to the configuration management database (CMDB).

Every attempt is logged with its receiver. DELIVERED and REFUSED are terminal states; an item stays PENDING
after a timeout or a server error. Pending items in the delivery log form the retry backlog.
"""

import logging
import math
import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from trunkline.defaults import RUN_TIME
from trunkline.functions.time import utc_day
from trunkline.gold.network import NETWORK_METRICS, read_metrics
from trunkline.operators.rows import first_per_key
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.storage.scratch import materialize
from trunkline.sync.receivers import Receiver, dry_run_receiver, identity

log = logging.getLogger(__name__)

DELIVERY_LOG = Table("metrics", "cmdb_deliveries", ("run_date",))
DELIVERED = "DELIVERED"
PENDING = "PENDING"
REFUSED = "REFUSED"
ITEM_CLASS = "Network Device"
ACCEPTED_STATUSES = (200, 201)
ITEM_COLUMNS = (
    "cmdb_id",
    "name",
    "class",
    "operational_status",
    "location",
    "health_score",
    "last_updated",
)


@dataclass(frozen=True)
class DeliveryPolicy:
    """Concurrency, batching and exponential backoff settings. A restart resends at most one chunk (`items_per_wave`)."""

    connections: int = 8
    items_per_call: int = 500
    items_per_wave: int = 20_000
    attempts_per_run: int = 3
    first_pause_seconds: float = 1.0


def build_items(metrics: DataFrame, run_time: datetime) -> DataFrame:
    """Map network element metrics to the CMDB item schema."""
    renamed_df = metrics.withColumnsRenamed(
        {
            "element_id": "cmdb_id",
            "hostname": "name",
            "network_status": "operational_status",
            "region_id": "location",
            "network_health_score": "health_score",
        }
    )
    items = renamed_df.withColumns(
        {"class": lit(ITEM_CLASS), "last_updated": lit(run_time)}
    )
    return items.select(*ITEM_COLUMNS)


@dataclass(frozen=True)
class Delivery:
    """Delivers the items for one run time to one receiver. Delivery state is tracked separately per receiver."""

    lake: Lakehouse
    receiver: Receiver
    run_time: datetime
    pacing: DeliveryPolicy = DeliveryPolicy()

    def send(self, metrics: DataFrame) -> DataFrame:
        """Send new, changed and pending elements, and return every element with its latest response."""
        items = materialize(build_items(metrics, self.run_time))
        if self.lake.exists(DELIVERY_LOG):
            prior_responses = materialize(self.latest_answers())
            items_to_send = items.subtract(
                prior_responses.filter(col("state") != PENDING).select(*ITEM_COLUMNS)
            )
            self._run(
                materialize(
                    items_to_send.join(
                        prior_responses.select("cmdb_id", "attempt"), "cmdb_id", "left"
                    )
                )
            )
            responses = self.latest_answers().join(items, "cmdb_id", "left_semi")
        else:
            self._run(items.withColumn("attempt", lit(0)))
            responses = self.latest_answers()
        return responses.select(
            *ITEM_COLUMNS,
            "response_status",
            (col("state") == DELIVERED).alias("delivered"),
        )

    def drain_backlog(self) -> None:
        """Retry pending items using the values stored in the delivery log."""
        self._run(
            materialize(
                self.latest_answers()
                .filter(col("state") == PENDING)
                .select(*ITEM_COLUMNS, "attempt")
            )
        )

    def answers(self) -> DataFrame:
        """Return every logged `attempt` for this run time and receiver, with its `run_no` and resulting `state`."""
        run_time = lit(self.run_time)
        matches_run_time = (col("run_date") == utc_day(run_time)) & (
            col("last_updated") == run_time
        )
        return self.lake.read(DELIVERY_LOG).filter(
            matches_run_time & (col("receiver") == identity(self.receiver))
        )

    def latest_answers(self) -> DataFrame:
        """Return the latest logged response for each item."""
        return first_per_key(self.answers(), ["cmdb_id"], [desc("attempt")])

    def _run(self, items: DataFrame) -> None:
        """Send items in chunks, logging each chunk's responses before starting the next."""
        last_run_no = (
            self.lake.exists(DELIVERY_LOG)
            and self.answers().agg(F.max("run_no")).first()[0]
            or 0
        )
        audit_columns = {
            "receiver": lit(identity(self.receiver)),
            "run_no": lit(last_run_no + 1),
            "run_date": utc_day("last_updated"),
        }
        payload = to_json(
            struct(*ITEM_COLUMNS), {"ignoreNullFields": "false", "timeZone": "UTC"}
        )
        send = partial(_send_with_retries, receiver=self.receiver, pacing=self.pacing)
        schema = f"{items.schema.toNullable().toDDL()}, response_status int, response_text string, state string"
        failure_metric = count_if(col("state") != DELIVERED).alias("failures")
        with self.lake.appending(DELIVERY_LOG) as append:
            for chunk in _split_into_chunks(
                items.fillna(0, ["attempt"]), self.pacing.items_per_wave
            ):
                requests, observation = (
                    chunk.repartition(self.pacing.connections, "cmdb_id"),
                    Observation(),
                )
                responses = (
                    requests.withColumn("payload", payload)
                    .mapInArrow(send, schema)
                    .withColumns(audit_columns)
                )
                append(responses.observe(observation, failure_metric))
                if failure_count := observation.get["failures"]:
                    log.warning(
                        "%d attempts failed or were refused; see %s",
                        failure_count,
                        self.lake.name(DELIVERY_LOG),
                    )


def sync_items(
    lake: Lakehouse,
    receiver: Receiver,
    run_time: datetime,
    pacing: DeliveryPolicy | None = None,
) -> DataFrame:
    """Send the elements in the gold network metrics table to the receiver. See `Delivery.send`."""
    return Delivery(lake, receiver, run_time, pacing or DeliveryPolicy()).send(
        lake.read(NETWORK_METRICS)
    )


def _split_into_chunks(items: DataFrame, chunk_size: int) -> list[DataFrame]:
    """Split items into chunks of about `chunk_size` rows, partitioned so that each chunk scans only its own data."""
    num_chunks = math.ceil(items.count() / chunk_size)
    if num_chunks <= 1:
        return [items]
    chunked_df = items.withColumn("wave", pmod(xxhash64("cmdb_id"), lit(num_chunks)))
    partitioned_df = materialize(chunked_df.hint("rebalance", "wave"), "wave")
    return [
        partitioned_df.filter(col("wave") == chunk_id).drop("wave")
        for chunk_id in range(num_chunks)
    ]


def _to_delivery_state(status: int | None) -> str:
    if status is None or status >= 500:
        return PENDING
    return DELIVERED if status in ACCEPTED_STATUSES else REFUSED


def _send_with_retries(
    batches: Iterator[pa.RecordBatch], receiver: Receiver, pacing: DeliveryPolicy
) -> Iterator[pa.RecordBatch]:
    """Send items and yield one row per attempt. Only pending items are retried, with exponential backoff."""
    size = pacing.items_per_call
    for request in (
        batch.slice(offset, size)
        for batch in batches
        for offset in range(0, len(batch), size)
    ):
        for run_attempt in range(1, pacing.attempts_per_run + 1):
            attempts = pc.add(request["attempt"], pa.scalar(1, pa.int32()))
            request = request.set_column(
                request.schema.get_field_index("attempt"), "attempt", attempts
            )
            statuses, messages = zip(
                *receiver(request["payload"].to_pylist(), attempts.to_pylist()),
                strict=True,
            )
            states = pa.array(map(_to_delivery_state, statuses))
            yield (
                request.drop_columns("payload")
                .append_column("response_status", pa.array(statuses, pa.int32()))
                .append_column("response_text", pa.array(messages, pa.string()))
                .append_column("state", states)
            )
            request = request.filter(pc.equal(states, PENDING))
            if not len(request) or run_attempt == pacing.attempts_per_run:
                break
            time.sleep(pacing.first_pause_seconds * 2 ** (run_attempt - 1))


def cmdb_item_sync(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    receiver: Receiver = dry_run_receiver,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Send every element and its health score to a receiver. Defaults to a dry run."""
    return Delivery(lake or Lakehouse.sandbox(spark), receiver, run_time).send(
        read_metrics(spark, data_dir)
    )
