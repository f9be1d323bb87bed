"""Run audit log with one row per refresh attempt, whether it succeeded or failed."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from trunkline.operators.rows import create_literal_df
from trunkline.storage.lakehouse import Lakehouse, Table

JOB_EXECUTIONS = Table("metrics", "job_executions")
STEP_EXECUTIONS = Table("metrics", "step_executions")
SUCCESS, FAILURE = "SUCCESS", "FAILURE"

_JOB_SCHEMA = (
    "attempt int, status string, job_start timestamp, job_end timestamp, duration_seconds double,"
    " error_message string, run_time timestamp"
)
_STEP_SCHEMA = "attempt int, step_no int, job_name string, row_count long, status string, duration_seconds double"


class StepResult(NamedTuple):
    """Result of a single step. `row_count` is None if the step failed."""

    step_no: int
    job_name: str
    row_count: int | None
    status: str
    duration_seconds: float


@dataclass(frozen=True)
class RunResult:
    """Result of a refresh attempt. `run_time` is the logical run time; `job_start` and `job_end` are wall-clock."""

    run_time: datetime
    job_start: datetime
    job_end: datetime
    steps: Sequence[StepResult]
    error_message: str | None = None

    @property
    def status(self) -> str:
        """The run status, either SUCCESS or FAILURE."""
        return SUCCESS if self.error_message is None else FAILURE

    @property
    def duration_seconds(self) -> float:
        """The elapsed wall-clock time in seconds."""
        return (self.job_end - self.job_start).total_seconds()

    @property
    def message(self) -> str:
        """A one-line run summary for operators."""
        return (
            self.error_message
            or f"Completed {len(self.steps)} steps in {self.duration_seconds:.1f} seconds"
        )


def record_run(lake: Lakehouse, run: RunResult) -> None:
    """Append the run and then its steps to the audit tables, using the next attempt number."""
    attempt = 1 + (
        lake.read(JOB_EXECUTIONS).count() if lake.exists(JOB_EXECUTIONS) else 0
    )
    timing = (run.job_start, run.job_end, run.duration_seconds)
    job_row = (attempt, run.status, *timing, run.error_message, run.run_time)
    lake.append(JOB_EXECUTIONS, create_literal_df(lake.spark, [job_row], _JOB_SCHEMA))
    step_rows = [(attempt, *step) for step in run.steps]
    lake.append(STEP_EXECUTIONS, create_literal_df(lake.spark, step_rows, _STEP_SCHEMA))


def read_latest_steps(lake: Lakehouse) -> DataFrame:
    """Return the step records of the latest attempt."""
    latest_attempt = lake.read(JOB_EXECUTIONS).agg(F.max("attempt")).scalar()
    return (
        lake.read(STEP_EXECUTIONS)
        .filter(col("attempt") == latest_attempt)
        .drop("attempt")
    )


def get_failed_step(lake: Lakehouse, run_time: datetime) -> int | None:
    """Return the latest attempt's failed step number, or None if it succeeded or ran for a different `run_time`."""
    if not lake.exists(STEP_EXECUTIONS):
        return None
    is_same_run = max_by(col("run_time") == lit(run_time), "attempt")
    if not lake.read(JOB_EXECUTIONS).agg(is_same_run).first()[0]:
        return None
    return (
        read_latest_steps(lake)
        .filter(col("status") == FAILURE)
        .agg(F.min("step_no"))
        .first()[0]
    )
