"""Registry of jobs that can be run by name, and their definitions in portable SQL."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}

_SQL_PACKAGES = ("tonewire.plans", "tonewire.streaming", "tonewire.models")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` as a job under its own name."""
    JOBS[function.__name__] = function
    return function


def sql_definitions() -> dict[str, str]:
    """Return the DuckDB reference queries over the archive's tables, keyed by job name.

    Each query is stored in the ``sql`` directory of its job's package.
    """
    shared_ctes = read_sql("tonewire")
    return {
        name: compose_sql(sql, shared_ctes)
        for package in _SQL_PACKAGES
        for name, sql in read_sql(package).items()
    }


def read_sql(package: str, folder: str = "sql") -> dict[str, str]:
    """Read the SQL files in a package directory, keyed by file name without the extension."""
    files = (
        file
        for file in (resources.files(package) / folder).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def compose_sql(statement: str, shared_ctes: Mapping[str, str]) -> str:
    """Prepend the shared CTEs named in a statement's ``-- uses:`` line, resolving dependencies recursively."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency, shared_ctes[dependency])
        ctes.setdefault(name, f"{name} AS (\n{sql})")

    add_cte("result", statement)
    return "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM result"
