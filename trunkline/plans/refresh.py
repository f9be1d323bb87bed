"""Full refresh pipeline: twelve steps from the source systems through bronze, silver and gold to downstream systems.

Each step reads the persisted output of earlier steps and is idempotent, so a rerun neither drops nor duplicates rows.
The streaming ingestion job can keep running during a refresh.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from trunkline.bronze.alarms import (
    ALARMS,
    INGESTION,
    feed_lease,
    landed_batches,
    last_landed_batch,
    start_alarm_ingestion,
)
from trunkline.bronze.device_files import load_device_files
from trunkline.bronze.provisioning_json import load_provisioning_json
from trunkline.bronze.provisioning_xml import load_provisioning_xml
from trunkline.bronze.snapshots import (
    StoredSnapshots,
    profile_snapshots,
    load_snapshots,
)
from trunkline.gold.customers import CUSTOMER_INSIGHTS, build_insights
from trunkline.gold.incremental import rebuild_metrics
from trunkline.gold.network import publish_dashboard
from trunkline.gold.operations import (
    REGION_DAY,
    TICKET_DAY,
    aggregate_region_days,
    aggregate_ticket_days,
)
from trunkline.plans.ledger import (
    FAILURE,
    SUCCESS,
    RunResult,
    StepResult,
    get_failed_step,
    record_run,
)
from trunkline.session import run_concurrently
from trunkline.silver.alarms import (
    ENRICHED_ALARMS,
    enrich_alarms,
    store_enriched_alarms,
)
from trunkline.silver.customers import CUSTOMER_360, CUSTOMER_TABLES, build_customer_360
from trunkline.silver.inventory import INVENTORY, build_inventory, store_inventory
from trunkline.sources.database import TableSource
from trunkline.storage.lakehouse import HISTORY_BATCH, LAYERS, Lakehouse
from trunkline.sync.cmdb import DeliveryPolicy, sync_items
from trunkline.sync.crm import AccountStore, sync_accounts
from trunkline.sync.extracts import export_gold_tables
from trunkline.sync.receivers import Receiver

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshContext:
    """Sources and sinks for a refresh run. `alarm_feed` is a streaming DataFrame of raw messages."""

    lake: Lakehouse
    run_time: datetime
    database: TableSource
    alarm_feed: DataFrame
    provisioning_folder: str
    device_folder: str
    crm: AccountStore
    cmdb: Receiver
    extract_folder: str
    cmdb_pacing: DeliveryPolicy | None = None

    @property
    def run_date(self) -> date:
        """The UTC date of `run_time`."""
        return self.run_time.astimezone(UTC).date()

    def snapshot(self, table: str) -> DataFrame:
        """Read the source table snapshot written by the first step."""
        return StoredSnapshots(self.lake).read(table)


class Step(NamedTuple):
    """A named pipeline step. `run` returns its main output, whose row count is recorded in the audit log."""

    name: str
    run: Callable[[RefreshContext], DataFrame]


class RefreshError(RuntimeError):
    """Raised when a step fails. The attempt is recorded in the audit log and available as `result`."""

    def __init__(self, result: RunResult):
        super().__init__(result.message)
        self.result = result


def _snapshot_tables(refresh: RefreshContext) -> DataFrame:
    load_snapshots(refresh.database, refresh.lake, refresh.run_date)
    return profile_snapshots(refresh.lake, refresh.run_date)


def _ingest_feeds(refresh: RefreshContext) -> DataFrame:
    lake = refresh.lake
    loaders = (
        lambda: _ingest_alarms(refresh.alarm_feed, lake),
        lambda: load_provisioning_json(refresh.provisioning_folder, lake),
        lambda: load_provisioning_xml(refresh.provisioning_folder, lake),
    )
    run_concurrently(lake.spark, lambda loader: loader(), loaders)
    return lake.read(ALARMS).filter(isnotnull("sequence_number"))


def _ingest_alarms(feed: DataFrame, lake: Lakehouse) -> None:
    is_active_in_session = any(
        query.name == lake.prefix + INGESTION for query in lake.spark.streams.active
    )
    with feed_lease(lake, wait=False) as lease_acquired:
        if lease_acquired and not is_active_in_session:
            start_alarm_ingestion(feed, lake).awaitTermination()
        else:
            log.info("The alarm feed is left to the live job")


def _load_device_files(refresh: RefreshContext) -> DataFrame:
    return load_device_files(refresh.device_folder, refresh.lake)


def _build_inventory(refresh: RefreshContext) -> DataFrame:
    raw_elements = refresh.snapshot("network_elements")
    circuits = refresh.snapshot("circuits")
    return store_inventory(
        refresh.lake, build_inventory(raw_elements, circuits, refresh.run_time)
    )


def _build_customers(refresh: RefreshContext) -> DataFrame:
    return refresh.lake.overwrite(
        CUSTOMER_360, build_customer_360(*map(refresh.snapshot, CUSTOMER_TABLES))
    )


def _enrich_alarms(refresh: RefreshContext) -> DataFrame:
    last_batch = last_landed_batch(refresh.lake)
    alarms = landed_batches(refresh.lake, HISTORY_BATCH, last_batch)
    enriched_alarms = enrich_alarms(alarms, refresh.snapshot("network_elements"))
    return store_enriched_alarms(refresh.lake, enriched_alarms, last_batch=last_batch)


def _score_network(refresh: RefreshContext) -> DataFrame:
    lake = refresh.lake
    last_batch = lake.properties(ENRICHED_ALARMS).get("last_batch", HISTORY_BATCH)
    metrics = rebuild_metrics(
        lake, lake.read(INVENTORY), lake.read(ENRICHED_ALARMS), last_batch
    )
    publish_dashboard(lake)
    return metrics


def _score_customers(refresh: RefreshContext) -> DataFrame:
    insights = build_insights(
        refresh.lake.read(CUSTOMER_360), refresh.snapshot("services"), refresh.run_date
    )
    # Add the CRM sync columns as nulls so the schema stays stable and the table is never dropped from the catalog.
    unsynced_insights = insights.selectExpr(
        "*", "string(NULL) AS sync_status", "timestamp(NULL) AS sync_date"
    )
    return refresh.lake.overwrite(CUSTOMER_INSIGHTS, unsynced_insights)


def _aggregate_daily_counts(refresh: RefreshContext) -> DataFrame:
    lake = refresh.lake
    lake.overwrite(
        TICKET_DAY, aggregate_ticket_days(refresh.snapshot("trouble_tickets"))
    )
    return lake.overwrite(REGION_DAY, aggregate_region_days(lake.read(ENRICHED_ALARMS)))


def _sync_crm(refresh: RefreshContext) -> DataFrame:
    sync_accounts(refresh.lake, refresh.crm, refresh.run_time)
    return refresh.crm.read()


def _sync_cmdb(refresh: RefreshContext) -> DataFrame:
    return sync_items(refresh.lake, refresh.cmdb, refresh.run_time, refresh.cmdb_pacing)


def _export_extracts(refresh: RefreshContext) -> DataFrame:
    return export_gold_tables(refresh.lake, refresh.extract_folder)


STEPS = (
    Step("ingest_structured_tables", _snapshot_tables),
    Step("ingest_alarm_stream", _ingest_feeds),
    Step("ingest_unstructured_files", _load_device_files),
    Step("network_inventory", _build_inventory),
    Step("customer_360", _build_customers),
    Step("network_events_enriched", _enrich_alarms),
    Step("network_performance_metrics", _score_network),
    Step("customer_insights", _score_customers),
    Step("operational_region_day", _aggregate_daily_counts),
    Step("crm_account_sync", _sync_crm),
    Step("cmdb_item_sync", _sync_cmdb),
    Step("bi_extracts", _export_extracts),
)


def run_refresh(
    refresh: RefreshContext, steps: Sequence[Step] = STEPS, resume: bool = True
) -> RunResult:
    """Run the steps in order and record the attempt in the audit log.

    If a step fails, the remaining steps are skipped, the failure is recorded and `RefreshError` is raised. With
    `resume`, a retry for the same run time starts from the failed step.
    """
    lake = refresh.lake
    job_start = datetime.now(UTC)
    for layer in LAYERS:
        lake.create_schema(layer)
    first_step = (get_failed_step(lake, refresh.run_time) if resume else None) or 1
    step_results: list[StepResult] = []

    def finalize_run(error_message: str | None) -> RunResult:
        result = RunResult(
            refresh.run_time,
            job_start,
            datetime.now(UTC),
            tuple(step_results),
            error_message,
        )
        record_run(lake, result)
        return result

    for step_no, step in enumerate(steps[first_step - 1 :], start=first_step):
        log.info("Step %d of %d: %s", step_no, len(steps), step.name)
        step_start = time.monotonic()
        try:
            row_count = step.run(refresh).count()
        except Exception as error:
            step_results.append(
                StepResult(
                    step_no, step.name, None, FAILURE, time.monotonic() - step_start
                )
            )
            failed_run = finalize_run(
                f"Step {step_no} ({step.name}) failed with {type(error).__name__}: {error}"
            )
            raise RefreshError(failed_run) from error
        step_results.append(
            StepResult(
                step_no, step.name, row_count, SUCCESS, time.monotonic() - step_start
            )
        )
    return finalize_run(None)
