"""Discovery of standalone jobs: public functions in the job packages whose first parameters are `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, date, datetime
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from trunkline.defaults import Period

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "analytics",
    "bronze",
    "gold",
    "migration",
    "models",
    "silver",
    "streaming",
    "sync",
    "topology",
)


class SettingError(ValueError):
    """Raised when a job setting is unknown or its value cannot be parsed."""


def find_jobs() -> dict[str, Job]:
    """Return the jobs by name, grouped by module. `read_*` functions are helpers and are excluded."""
    jobs = {}
    for module in _job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_job_signature
                and function.__module__ == module.__name__
                and not name.startswith(("_", "read_"))
            ):
                jobs[name] = function
    return jobs


def _job_modules() -> Iterator[ModuleType]:
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def has_parameter(job: Job, parameter: str) -> bool:
    """Return whether the job has a parameter with the given name."""
    return parameter in inspect.signature(job).parameters


def parse_time(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp into a UTC datetime. Input without an offset is assumed to be UTC."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def parse_period(text: str) -> Period:
    """Parse a date range in the format `FIRST..LAST`."""
    first, _, last = text.partition("..")
    return Period(date.fromisoformat(first), date.fromisoformat(last))


_PARSERS = {
    int: int,
    str | None: str,
    date: date.fromisoformat,
    datetime: parse_time,
    Period: parse_period,
}


def setting_parsers(job: Job) -> dict[str, Callable[[str], Any]]:
    """Map each job parameter that can be set from a string to its parser."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: _PARSERS[param.annotation]
        for param in parameters
        if param.annotation in _PARSERS
    }


def parse_settings(job: Job, assignments: Iterable[str]) -> dict[str, Any]:
    """Parse `NAME=VALUE` strings into keyword arguments for the job."""
    parsers, settings = setting_parsers(job), {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in parsers:
            raise SettingError(
                f"{job.__name__} has no setting {name!r}; it has: {', '.join(parsers) or 'none'}"
            )
        try:
            settings[name] = parsers[name](text)
        except ValueError as error:
            raise SettingError(f"cannot read {assignment!r}: {error}") from error
    return settings
