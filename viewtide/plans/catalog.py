"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from viewtide.plans import (
    anomalies,
    assistant,
    audience,
    ingest,
    latency,
    live,
    models,
    privacy,
    trending,
)

_PLAN_MODULES = (
    ingest,
    trending,
    anomalies,
    audience,
    privacy,
    latency,
    assistant,
    live,
    models,
)


@dataclass(frozen=True)
class Query:
    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def writes_tables(self) -> bool:
        return "output_dir" in inspect.signature(self.run).parameters


QUERIES = {
    name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
    for module in _PLAN_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
