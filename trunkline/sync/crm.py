"""Upsert customer insights into CRM accounts and write the sync status back to the gold table."""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from trunkline.defaults import RUN_TIME
from trunkline.functions.numbers import MONEY_TOTAL_TYPE
from trunkline.gold.customers import CUSTOMER_INSIGHTS, customer_insights, read_insights
from trunkline.operators.rows import aggregate_to_rows, union_all
from trunkline.operators.skew import skew_join
from trunkline.sources.exports import read_table
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.storage.scratch import materialize

log = logging.getLogger(__name__)

ACCOUNTS = Table("gold", "crm_accounts")
ACCOUNT_KEY = "oss_customer_id__c"

# Maps each CRM account field to its source column in customer insights.
ACCOUNT_FIELDS = {
    ACCOUNT_KEY: "customer_id",
    "name": "customer_name",
    "account_type__c": "account_type",
    "customer_health__c": "customer_health",
    "churn_risk__c": "churn_risk_score",
    "upsell_opportunity__c": "upsell_opportunity",
    "monthly_revenue__c": "total_monthly_revenue",
    "active_services__c": "total_active_services",
    "customer_lifetime_value__c": "customer_lifetime_value",
}
SYNC_TIME_FIELD = "last_sync_date__c"
MONEY_FIELDS = ("monthly_revenue__c", "customer_lifetime_value__c")


class AccountStore(Protocol):
    """Storage interface for CRM accounts."""

    def read(self) -> DataFrame:
        """Return all accounts."""

    def upsert(self, updates: DataFrame) -> None:
        """Update the given fields on all accounts matching each key, and insert unmatched keys. Never deletes."""


@dataclass(frozen=True)
class LakehouseAccounts:
    """Account store backed by a lakehouse table, for a CRM that loads its data from there."""

    lake: Lakehouse
    table: Table = ACCOUNTS
    export: DataFrame | None = None

    @classmethod
    def copy_of(cls, accounts: DataFrame, lake: Lakehouse) -> Self:
        """Create a store from an export, widening money fields to fit any total. The first upsert persists it."""
        return cls(
            lake,
            export=accounts.withColumns(
                {name: col(name).cast(MONEY_TOTAL_TYPE) for name in MONEY_FIELDS}
            ),
        )

    def read(self) -> DataFrame:
        """Return all accounts."""
        return (
            self.lake.read(self.table)
            if self.export is None or self.lake.exists(self.table)
            else self.export
        )

    def upsert(self, updates: DataFrame) -> None:
        """Merge the updates into the table in a single write."""
        is_new = self.export is None and not self.lake.exists(self.table)
        self.lake.overwrite(
            self.table, updates if is_new else merge_accounts(self.read(), updates)
        )


def build_account_updates(insights: DataFrame, sync_time: datetime) -> DataFrame:
    """Map customer insights to the CRM account schema."""
    fields = (col(column).alias(field) for field, column in ACCOUNT_FIELDS.items())
    return insights.select(*fields, lit(sync_time).alias(SYNC_TIME_FIELD))


def merge_accounts(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the accounts with `updates` upserted. Nulls overwrite existing values; CRM-only fields are preserved."""
    update = col("update")
    existing_accounts = _join_updates(accounts, updates, "left").withColumns(
        {
            name: when(update.isNull(), col(name)).otherwise(update[name])
            for name in _get_update_fields(updates)
        }
    )
    return union_all(
        [
            existing_accounts.select(accounts.columns),
            _get_unmatched_updates(updates, accounts),
        ]
    )


def preview_merge(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Count, per field, the values an upsert would keep, change, fill or set to null, and the accounts it would insert."""

    def count_changes(name: str) -> Column:
        old, new = col(name), col("update")[name]
        return struct(
            lit(name).alias("field_name"),
            count_if(old.eqNullSafe(new)).alias("unchanged"),
            count_if(old != new).alias("changed"),
            count_if(old.isNull() & new.isNotNull()).alias("filled"),
            count_if(old.isNotNull() & new.isNull()).alias("erased"),
        )

    counts = aggregate_to_rows(
        _join_updates(accounts, updates, "inner"),
        map(count_changes, _get_update_fields(updates)),
    )
    return counts.withColumn(
        "new_accounts",
        _get_unmatched_updates(updates, accounts).agg(count("*")).scalar(),
    )


def _get_update_fields(updates: DataFrame) -> list[str]:
    return [name for name in updates.columns if name != ACCOUNT_KEY]


def _join_updates(accounts: DataFrame, updates: DataFrame, how: str) -> DataFrame:
    update_structs = updates.select(
        ACCOUNT_KEY, struct(*_get_update_fields(updates)).alias("update")
    )
    return skew_join(
        accounts, update_structs, ACCOUNT_KEY, spread_by=accounts.columns, how=how
    )


def _get_unmatched_updates(updates: DataFrame, accounts: DataFrame) -> DataFrame:
    return updates.join(
        accounts.select(ACCOUNT_KEY).distinct(), ACCOUNT_KEY, "left_anti"
    )


def mark_synced(
    lake: Lakehouse, acknowledged: DataFrame, sync_time: datetime
) -> DataFrame:
    """Set the sync status and date on gold customers whose key is in `acknowledged`. Others keep their values."""
    insights = lake.read(CUSTOMER_INSIGHTS)
    synced_keys = acknowledged.select(
        col(ACCOUNT_KEY).alias("customer_id"), lit(True).alias("held")
    ).distinct()
    sync_columns = {
        name: when(col("held"), lit(value)).otherwise(
            col(name) if name in insights.columns else None
        )
        for name, value in {"sync_status": "SYNCED", "sync_date": sync_time}.items()
    }
    updated_insights = (
        insights.join(synced_keys, "customer_id", "left")
        .withColumns(sync_columns)
        .drop("held")
    )
    return lake.overwrite(CUSTOMER_INSIGHTS, updated_insights)


def sync_accounts(lake: Lakehouse, store: AccountStore, sync_time: datetime) -> int:
    """Upsert the gold customers into the CRM, mark them as synced, and return the customer count."""
    updates = build_account_updates(lake.read(CUSTOMER_INSIGHTS), sync_time)
    store.upsert(updates)
    synced_count = mark_synced(lake, updates, sync_time).count()
    log.info("Synced %d customers to the CRM", synced_count)
    return synced_count


def crm_account_sync(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert customer insights into a copy of the CRM accounts and return the updated accounts."""
    lake = lake or Lakehouse.sandbox(spark)
    customer_insights(spark, data_dir, lake, run_time.date())
    store = LakehouseAccounts.copy_of(read_table(spark, data_dir, "crm_accounts"), lake)
    sync_accounts(lake, store, run_time)
    return store.read()


def crm_sync_status(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Record in the gold customer table which customers the CRM has acknowledged."""
    lake = lake or Lakehouse.sandbox(spark)
    customer_insights(spark, data_dir, lake, run_time.date())
    updated_insights = mark_synced(
        lake, read_table(spark, data_dir, "crm_accounts"), run_time
    )
    return updated_insights.select(
        "customer_id",
        "churn_risk_score",
        "total_monthly_revenue",
        "sync_status",
        "sync_date",
    )


def crm_sync_preview(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report, per field, what a sync would overwrite or set to null, without modifying the CRM."""
    updates = build_account_updates(
        read_insights(spark, data_dir, run_time.date()), run_time
    ).drop(SYNC_TIME_FIELD)
    return preview_merge(
        read_table(spark, data_dir, "crm_accounts"), materialize(updates)
    )
