"""End-to-end CLI tests for a deployment and its job execution history."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    at,
    by_key,
    records,
    run_duckdb_query,
    collect_tuples,
    write_files,
)
from trunkline.bronze.alarms import ALARMS, feed_lease
from trunkline.cli import main
from trunkline.definitions import load_definition
from trunkline.gold.customers import CUSTOMER_INSIGHTS
from trunkline.gold.incremental import start_metric_updates
from trunkline.gold.network import NETWORK_METRICS
from trunkline.jobs import find_jobs
from trunkline.migration.protection import (
    PROTECTED_CUSTOMERS,
    Secrets,
    decrypt_contacts,
)
from trunkline.plans.deployment import Deployment, DeploymentError
from trunkline.plans.ledger import JOB_EXECUTIONS, read_latest_steps
from trunkline.plans.live import LIVE_JOBS
from trunkline.plans.refresh import STEPS, RefreshError, Step, run_refresh
from trunkline.silver.alarms import ENRICHED_ALARMS
from trunkline.sources.exports import read_table
from trunkline.streaming.enrichment import LIVE_ALARMS
from trunkline.streaming.replay import ReplaySource, Replay
from trunkline.streaming.replica import REPLICA

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "deployment.example.toml"


@pytest.fixture
def deployment(spark, lake, tiny_dir, tmp_path):
    """Return the path to a deployment config that replaces all external systems with sample tables."""
    provisioning_dir, devices_dir = (
        write_files(
            tmp_path / table,
            by_key(read_table(spark, tiny_dir, table), "file_path", content_column),
        )
        for table, content_column in (
            ("provisioning_files", "file_text"),
            ("device_files", "file_bytes"),
        )
    )
    alarms_dir, tickets_dir, changes_dir = (
        write_files(
            tmp_path / table,
            {"0.parquet": Path(tiny_dir, f"{table}.parquet").read_bytes()},
        )
        for table in ("alarm_messages", "trouble_tickets", "service_changes")
    )
    config_path = tmp_path / "deployment.toml"
    # The key and salt are dummy test values.
    config_path.write_text(f"""
        lakehouse = {{ root = "{lake.root}", prefix = "{lake.prefix}" }}
        database = {{ exports = "{tiny_dir}" }}
        alarm_feed = {{ format = "parquet", options = {{ path = "{alarms_dir}" }} }}
        ticket_feed = {{ format = "parquet", options = {{ path = "{tickets_dir}" }} }}
        change_feed = {{ format = "parquet", options = {{ path = "{changes_dir}" }} }}
        protection = {{ hex_key = "{bytes(16).hex()}", salt = "pepper" }}
        folders = {{ provisioning = "{provisioning_dir}", devices = "{devices_dir}", extracts = "{tmp_path}/extracts" }}
    """)
    return str(config_path)


def test_refresh_is_idempotent_for_business_data(
    spark, lake, deployment, tiny_dir, tmp_path
):
    assert main(["load-history", deployment, f"{tiny_dir}/network_events.parquet"]) == 0
    for _ in range(2):
        assert main(["refresh", deployment, "--run-time", "2024-02-15"]) == 0

    expected_metrics = run_duckdb_query(
        load_definition("incremental_network_metrics"), tiny_dir
    ).drop_columns("previous_health_score")
    assert_same_rows(spark.table(lake.name(NETWORK_METRICS)), expected_metrics)
    insights_df = spark.table(lake.name(CUSTOMER_INSIGHTS)).filter(
        "sync_status = 'SYNCED'"
    )
    assert_same_rows(
        insights_df.drop("sync_status", "sync_date"),
        run_duckdb_query(load_definition("customer_insights"), tiny_dir),
    )
    history_count, message_count = (
        read_table(spark, tiny_dir, name).count()
        for name in ("network_events", "alarm_messages")
    )
    assert lake.read(ENRICHED_ALARMS).count() == history_count + message_count
    assert len(list(tmp_path.glob("extracts/*/*/_SUCCESS"))) == 8
    assert by_key(lake.read(JOB_EXECUTIONS), "attempt", "status") == {
        1: "SUCCESS",
        2: "SUCCESS",
    }
    assert list(by_key(read_latest_steps(lake), "step_no", "job_name").values()) == [
        step.name for step in STEPS
    ]

    assert main(["serve", deployment, *LIVE_JOBS, "--drain"]) == 0
    assert_same_rows(
        spark.table(lake.name(REPLICA.view)),
        run_duckdb_query(load_definition("stream_service_replica"), tiny_dir),
    )
    assert main(["compact", deployment]) == 0
    assert (lake.read(ALARMS).count(), lake.read(LIVE_ALARMS).count()) == (
        history_count + message_count,
        message_count,
    )


def test_messages_arriving_during_and_after_refresh_are_counted_once(
    spark, lake, deployment, tiny_dir
):
    assert main(["load-history", deployment, f"{tiny_dir}/network_events.parquet"]) == 0
    replay = Replay(
        [
            ReplaySource(
                read_table(spark, tiny_dir, "alarm_messages"), "sequence_number"
            )
        ],
        batches=3,
    )

    def ingest_batch(batch):
        replay.release(batch)
        start_metric_updates(*replay.streams, lake).awaitTermination()
        return lake.read(ALARMS)

    snapshots, feeds, _, inventory, _, enrichment, scoring = STEPS[:7]
    with feed_lease(lake):
        ingest_batch(0)
        steps = [
            snapshots,
            feeds,
            inventory,
            enrichment,
            Step("meanwhile", lambda _: ingest_batch(1)),
            scoring,
        ]
        run_refresh(Deployment.load(Path(deployment)).refresh(spark, at()), steps)
        ingest_batch(2)
        assert main(["compact", deployment]) == 1
    expected_metrics = run_duckdb_query(
        load_definition("incremental_network_metrics"), tiny_dir
    ).drop_columns("previous_health_score")
    assert_same_rows(spark.table(lake.name(NETWORK_METRICS)), expected_metrics)


def test_failed_refresh_is_logged_raises_and_resumes_only_for_same_run_time(
    spark, lake, deployment
):
    calls = []
    outcomes = iter([False, True, False, True])

    def make_step(name, flaky=False):
        def run(_):
            calls.append(name)
            if flaky and not next(outcomes):
                raise ConnectionError("source is away")
            return spark.range(3)

        return Step(name, run)

    steps = [make_step("a"), make_step("b", flaky=True), make_step("c")]
    refresh = Deployment.load(Path(deployment)).refresh(spark, at())
    for second_attempt in (refresh, replace(refresh, run_time=at(days=1))):
        with pytest.raises(
            RefreshError,
            match=r"Step 2 \(b\) failed with ConnectionError: source is away",
        ):
            run_refresh(refresh, steps)
        assert run_refresh(second_attempt, steps).status == "SUCCESS"

    assert "".join(calls) == "ab" + "bc" + "ab" + "abc"
    executions = records(lake.read(JOB_EXECUTIONS).orderBy("attempt"))
    assert [(row["status"], bool(row["error_message"])) for row in executions] == [
        ("FAILURE", 1),
        ("SUCCESS", 0),
    ] * 2
    assert all(
        (row["job_end"] - row["job_start"]).total_seconds() == row["duration_seconds"]
        for row in executions
    )


def test_example_deployment_reads_secrets_from_environment(spark, lake, monkeypatch):
    monkeypatch.delenv("SOURCE_USER", raising=False)
    with pytest.raises(DeploymentError, match="SOURCE_USER"):
        Deployment.load(EXAMPLE_CONFIG_PATH)
    # The credentials are dummy test values.
    for env_var in (
        "SOURCE_USER",
        "SOURCE_PASSWORD",
        "CRM_USER",
        "CRM_PASSWORD",
        "CMDB_TOKEN",
    ):
        monkeypatch.setenv(env_var, "made-up")
    monkeypatch.setenv("CONTACT_KEY", bytes(32).hex())
    monkeypatch.setenv("CONTACT_SALT", "made-up")
    config = Deployment.load(EXAMPLE_CONFIG_PATH)
    database = config.database(spark)
    crm = config.crm(lake)
    cmdb = config.cmdb()
    assert database.options == crm.options == {"user": "made-up", "password": "made-up"}
    assert cmdb.headers == {"Authorization": "Bearer made-up"}
    assert "made-up" not in repr([config, database, crm, cmdb, config.secrets()])


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[lakehouse", "cannot read"),
        ("", "no [lakehouse] section"),
        ("[lakehouse]", "lacks root"),
    ],
)
def test_invalid_deployment_config_reports_error(
    spark, tmp_path, capsys, text, complaint
):
    (tmp_path / "faulty.toml").write_text(text)
    assert main(["compact", str(tmp_path / "faulty.toml")]) == 1
    assert complaint in capsys.readouterr().err


def test_contacts_are_encrypted_with_deployment_key(spark, lake, deployment, tiny_dir):
    assert (
        main(["run", "encrypt_customer_contacts", tiny_dir, "--deployment", deployment])
        == 0
    )
    decrypted_df = decrypt_contacts(
        lake.read(PROTECTED_CUSTOMERS), Secrets(bytes(16), "")
    )
    assert collect_tuples(decrypted_df, "restored_name") == collect_tuples(
        read_table(spark, tiny_dir, "customers"), "customer_name"
    )


def test_run_command_applies_job_settings(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "backlog")
    period_setting = "period=2024-01-01..2024-01-03"
    assert (
        main(
            [
                "run",
                "ticket_backlog_daily",
                tiny_dir,
                "--set",
                period_setting,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).select("report_date").distinct().count() == 3


def test_run_command_writes_tables_to_deployment_lakehouse(lake, deployment, tiny_dir):
    assert (
        main(
            [
                "run",
                "customer_insights",
                tiny_dir,
                "--deployment",
                deployment,
                "--set",
                "run_date=2030-01-01",
            ]
        )
        == 0
    )
    assert collect_tuples(
        lake.read(CUSTOMER_INSIGHTS).select("churn_risk_score").distinct()
    ) == [("LOW",), ("MEDIUM",)]


@pytest.mark.parametrize(
    "option",
    [["--set", "colour=red"], ["--set", "period=soon"], ["--deployment", "any.toml"]],
)
def test_invalid_option_reports_error(tiny_dir, capsys, option):
    assert main(["run", "ticket_backlog_daily", tiny_dir, *option]) == 1
    assert capsys.readouterr().err.startswith("FAILURE: ")


def test_every_job_is_listed_with_a_summary(capsys):
    assert main(["list"]) == 0
    job_summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert job_summaries.keys() == find_jobs().keys()
    assert job_summaries["customer_insights"].endswith("[run_date]")
