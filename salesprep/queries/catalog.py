"""Look up the queries by name, for the command line and for tests that run them all."""

import importlib
import importlib.util
import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "loading",
    "profiling",
    "inspection",
    "duplicates",
    "prices",
    "cleaning",
    "repairs",
    "gaps",
    "upkeep",
    "reports",
    "dashboard",
    "estimates",
    "streams",
)


@dataclass(frozen=True)
class Query:
    """A query, with its DuckDB statement if SQL can state the result."""

    topic: str
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def all_queries() -> dict[str, Query]:
    """The public functions of every topic module, each with the constant of the same name."""
    queries = {}
    for topic in TOPICS:
        module = importlib.import_module(f"{__package__}.{topic}")
        twin = f"{module.__name__}_sql"
        statements = (
            vars(importlib.import_module(twin))
            if importlib.util.find_spec(twin)
            else {}
        )
        for name, member in vars(module).items():
            is_own = inspect.isfunction(member) and member.__module__ == module.__name__
            if is_own and not name.startswith("_"):
                queries[name] = Query(topic, member, statements.get(name.upper()))
    return queries
