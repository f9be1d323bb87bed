"""Command-line interface. See `python -m trunkline --help`."""

import argparse
import logging
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, time
from pathlib import Path

from trunkline import jobs
from trunkline.bronze.alarms import ALARMS, feed_lease, load_alarm_history
from trunkline.migration.compaction import TARGET_FILE_BYTES, compact_table
from trunkline.plans.deployment import Deployment, DeploymentError
from trunkline.plans.live import LIVE_JOBS, serve
from trunkline.plans.refresh import RefreshError, run_refresh
from trunkline.session import build_session
from trunkline.storage.lakehouse import Lakehouse, MissingTableError
from trunkline.streaming.runner import DEFAULT_TRIGGER_INTERVAL


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trunkline").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (
        DeploymentError,
        MissingTableError,
        RefreshError,
        jobs.SettingError,
    ) as error:
        print(f"FAILURE: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(arguments: argparse.Namespace) -> None:
    deployment = Deployment.load(arguments.deployment)
    refresh = deployment.refresh(deployment.session(), arguments.run_time)
    result = run_refresh(refresh, resume=not arguments.from_start)
    print(f"{result.status}: {result.message}")


def _serve(arguments: argparse.Namespace) -> None:
    deployment = Deployment.load(arguments.deployment)
    serve(
        deployment.session(),
        deployment,
        arguments.jobs,
        None if arguments.drain else arguments.interval,
    )


def _load_history(arguments: argparse.Namespace) -> None:
    lake = _open_lakehouse(arguments)
    with _exclusive_alarm_lease(lake):
        load_alarm_history(lake, lake.spark.read.parquet(arguments.alarms))
    print(f"{lake.name(ALARMS)}: {lake.read(ALARMS).count()} alarms")


def _compact(arguments: argparse.Namespace) -> None:
    lake = _open_lakehouse(arguments)
    with _exclusive_alarm_lease(lake):
        file_counts = compact_table(lake, ALARMS, arguments.target_bytes)
    files_before, files_after = (
        file_counts.groupBy().sum("files_before", "files_after").first()
    )
    print(
        f"{lake.name(ALARMS)}: {files_before or 0} files before, {files_after or 0} after"
    )


def _run(arguments: argparse.Namespace) -> None:
    job = jobs.find_jobs()[arguments.job]
    settings = jobs.parse_settings(job, arguments.set)
    if arguments.deployment:
        if not jobs.has_parameter(job, "lake"):
            raise jobs.SettingError(
                f"{arguments.job} keeps no tables; use --output to store its result"
            )
        settings["lake"] = _open_lakehouse(arguments)
        if jobs.has_parameter(job, "keys"):
            settings["keys"] = Deployment.load(arguments.deployment).secrets()
    result = job(build_session(), arguments.data_dir, **settings)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    for name, job in jobs.find_jobs().items():
        settings = "".join(f" [{setting}]" for setting in jobs.setting_parsers(job))
        print(f"{name:32} {jobs.summary(job)}{settings}")


def _open_lakehouse(arguments: argparse.Namespace) -> Lakehouse:
    deployment = Deployment.load(arguments.deployment)
    return deployment.lakehouse(deployment.session())


@contextmanager
def _exclusive_alarm_lease(lake: Lakehouse) -> Iterator[None]:
    with feed_lease(lake, wait=False) as acquired:
        if not acquired:
            raise DeploymentError(
                f"{lake.name(ALARMS)} is being written; pause the ingestion job first"
            )
        yield


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trunkline", description="A telecom operations lakehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("deployment", type=Path, help="the deployment file")

    refresh = commands.add_parser(
        "refresh",
        parents=[common],
        help="run all steps from sources to outside systems",
    )
    midnight = datetime.combine(datetime.now(UTC).date(), time(), UTC)
    refresh.add_argument(
        "--run-time",
        type=jobs.parse_time,
        default=midnight,
        help="default: today, 00:00 UTC",
    )
    refresh.add_argument(
        "--from-start", action="store_true", help="do not resume a failed attempt"
    )
    refresh.set_defaults(command=_refresh)

    streaming = commands.add_parser(
        "serve", parents=[common], help="run live jobs on the feeds"
    )
    streaming.add_argument("jobs", nargs="+", choices=LIVE_JOBS)
    streaming.add_argument(
        "--interval", default=DEFAULT_TRIGGER_INTERVAL, help="default: %(default)s"
    )
    streaming.add_argument(
        "--drain", action="store_true", help="work off the backlog and stop"
    )
    streaming.set_defaults(command=_serve)

    history = commands.add_parser(
        "load-history", parents=[common], help="land the alarms from before the feed"
    )
    history.add_argument(
        "alarms", help="a Parquet file or folder with the columns of network_events"
    )
    history.set_defaults(command=_load_history)

    compact = commands.add_parser(
        "compact", parents=[common], help="merge the small files of the bronze alarms"
    )
    compact.add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES, help="default: 1 GiB"
    )
    compact.set_defaults(command=_compact)

    run = commands.add_parser("run", help="run one job on a folder of Parquet exports")
    run.add_argument(
        "job",
        choices=list(jobs.find_jobs()),
        metavar="JOB",
        help="see the list command",
    )
    run.add_argument("data_dir", help="the folder that holds <table>.parquet")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    run.add_argument(
        "--deployment",
        type=Path,
        help="keep the job's tables in this lakehouse; default: a sandbox",
    )
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; default: show the first rows",
    )
    run.set_defaults(command=_run)

    commands.add_parser(
        "list", help="list the jobs of the run command and their settings"
    ).set_defaults(command=_list)
    return parser
