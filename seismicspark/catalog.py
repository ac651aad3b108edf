"""The named queries, and the plain SQL that states what most of them return.

Every public function of a package's `queries` module is a query that takes a session and a data folder. A file
`sql/<query>.sql` beside that module says the same in DuckDB's SQL, in the most direct way and with no regard
for scale, so that tests can compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = "sources models plans quality history analytics sites seismology learning streaming".split()


def queries() -> dict[str, Query]:
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_shared_tables(sql: str) -> str:
    """Let a DuckDB query over the five input tables use the derived tables of `sql/shared_tables.sql`."""
    shared = (resources.files(__package__) / "sql" / "shared_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared}SELECT * FROM (\n{sql}\n)"


def get_reference_sql(query: Query) -> str | None:
    """The SQL for `query`, or None if its result is an estimate or a model's output."""
    source = resources.files(query.__module__) / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_tables(source.read_text(encoding="utf-8"))
        if source.is_file()
        else None
    )
