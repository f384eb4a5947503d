"""Registry of built-in jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    consuming,
    feed_monitoring,
    feeds,
    learning,
    live,
    markets,
    parsing,
    pricing,
    serving,
    storing,
    tick_monitoring,
    topic_monitoring,
)

_JOB_MODULES = (
    feeds,
    consuming,
    parsing,
    storing,
    serving,
    feed_monitoring,
    topic_monitoring,
    tick_monitoring,
    pricing,
    markets,
    live,
    learning,
)


@dataclass(frozen=True)
class Job:
    """A job function and its optional DuckDB reference query."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The first line of the job's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def discover_jobs() -> dict[str, Job]:
    """Return a ``Job`` for each public function in the job modules, in pipeline order."""
    return {
        name: Job(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
