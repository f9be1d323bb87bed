"""Deployment configuration: the lakehouse location and connection settings for external systems.

See `deployment.example.toml`. To keep secrets out of the file, `${NAME}` in a string setting is replaced
with the environment variable of that name.
"""

import os
import re
import tomllib
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from trunkline.migration.protection import Secrets
from trunkline.plans.refresh import RefreshContext
from trunkline.session import build_session
from trunkline.sources.database import Database, TableSource
from trunkline.sources.exports import Exports
from trunkline.sources.feeds import (
    CHANGE_SCHEMA,
    TICKET_SCHEMA,
    open_feed,
    open_row_feed,
)
from trunkline.storage.lakehouse import Lakehouse
from trunkline.sync.cmdb import DeliveryPolicy
from trunkline.sync.crm import AccountStore, LakehouseAccounts
from trunkline.sync.crm_database import DatabaseAccounts
from trunkline.sync.receivers import HttpReceiver, Receiver, dry_run_receiver


class DeploymentError(ValueError):
    """Raised when deployment configuration required by a command is missing or invalid."""


@dataclass(frozen=True)
class Deployment:
    """The parsed sections of a deployment file."""

    sections: dict[str, Any] = field(repr=False)

    @classmethod
    def load(cls, path: Path) -> Self:
        """Load a TOML file and expand its environment variable references."""
        try:
            return cls(
                _expand_env_vars(tomllib.loads(path.read_text(encoding="utf-8")))
            )
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise DeploymentError(f"cannot read {path}: {error}") from error

    def session(self) -> SparkSession:
        """Build a Spark session with the deployment's settings."""
        return build_session(
            settings={
                name: str(value)
                for name, value in self.sections.get("spark", {}).items()
            }
        )

    def lakehouse(self, spark: SparkSession) -> Lakehouse:
        """Return the lakehouse that holds the live tables."""
        return Lakehouse(spark, **self._section("lakehouse", "root"))

    def database(self, spark: SparkSession) -> TableSource:
        """Return a source for the operational database, or for its exports folder if one is configured."""
        if folder := self._section("database").get("exports"):
            return Exports(spark, folder)
        return Database(spark, **self._section("database", "url"))

    def alarm_feed(self, spark: SparkSession) -> DataFrame:
        """Open the stream of alarm messages."""
        return open_feed(spark, *self._feed("alarm_feed"))

    def ticket_feed(self, spark: SparkSession) -> DataFrame:
        """Open the stream of new trouble tickets."""
        return open_row_feed(spark, *self._feed("ticket_feed"), TICKET_SCHEMA)

    def change_feed(self, spark: SparkSession) -> DataFrame:
        """Open the stream of service change events."""
        return open_row_feed(spark, *self._feed("change_feed"), CHANGE_SCHEMA)

    def secrets(self) -> Secrets:
        """Return the key and salt used to protect PII columns."""
        section = self._section("protection", "hex_key", "salt")
        try:
            return Secrets(bytes.fromhex(section["hex_key"]), section["salt"])
        except ValueError as error:
            raise DeploymentError(
                f"hex_key in [protection] is unusable: {error}"
            ) from error

    def crm(self, lake: Lakehouse) -> AccountStore:
        """Return the account store: the CRM database if `[crm]` is configured, otherwise a lakehouse table."""
        section = self.sections.get("crm")
        return (
            DatabaseAccounts(lake.spark, **section)
            if section
            else LakehouseAccounts(lake)
        )

    def cmdb(self) -> Receiver:
        """Return the CMDB's HTTP receiver, or a dry-run receiver if `[cmdb]` is not configured."""
        section = self.sections.get("cmdb")
        return HttpReceiver(**section) if section else dry_run_receiver

    def refresh(self, spark: SparkSession, run_time: datetime) -> RefreshContext:
        """Build the context for a full refresh of this deployment."""
        lake = self.lakehouse(spark)
        folders = self._section("folders", "provisioning", "devices", "extracts")
        return RefreshContext(
            lake=lake,
            run_time=run_time,
            database=self.database(spark),
            alarm_feed=self.alarm_feed(spark),
            provisioning_folder=folders["provisioning"],
            device_folder=folders["devices"],
            crm=self.crm(lake),
            cmdb=self.cmdb(),
            extract_folder=folders["extracts"],
            cmdb_pacing=DeliveryPolicy(**self.sections.get("cmdb_pacing", {})),
        )

    def _feed(self, name: str) -> tuple[str, dict[str, str]]:
        section = self._section(name, "format")
        return section["format"], section.get("options", {})

    def _section(self, name: str, *required_keys: str) -> dict[str, Any]:
        if name not in self.sections:
            raise DeploymentError(f"the deployment file has no [{name}] section")
        if missing_keys := [
            key for key in required_keys if key not in self.sections[name]
        ]:
            raise DeploymentError(
                f"the [{name}] section lacks {', '.join(missing_keys)}"
            )
        return self.sections[name]


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(mention: re.Match) -> str:
    if mention[1] not in os.environ:
        raise DeploymentError(f"the environment variable {mention[1]} is not set")
    return os.environ[mention[1]]
