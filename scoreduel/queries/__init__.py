"""Predefined portfolio queries. Each takes a Spark session and the folder containing the portfolio's tables.

Queries that write output use a new folder under ``spark.checkpoint.dir``. To choose the output locations, call
the job in ``scoreduel.plans`` or ``scoreduel.streaming`` instead.

Queries expressible in plain SQL have a DuckDB equivalent in ``sql/<name>.sql``, and the tests compare the two.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from scoreduel.queries import (
    agreement,
    followup,
    ingestion,
    merging,
    modelling,
    ranking,
    streams,
)

_SQL_FOLDER = files(__name__) / "sql"

# The CTEs in sql/shared, in dependency order: each may reference those before it.
_SHARED_CTES = (
    "merged",
    "cohort",
    "by_score",
    "cutoff_counts",
    "rule_breaks",
    "valid_loans",
    "newest_updates",
    "rescored_loans",
    "standing_reports",
    "split_lines",
    "named_fields",
    "tape_records",
    "score_records",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            merging,
            agreement,
            ranking,
            modelling,
            followup,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }


def definition_sql(name: str) -> str:
    """Return a query's self-contained DuckDB SQL, which reads from views named after the input tables."""
    return with_shared_ctes((_SQL_FOLDER / f"{name}.sql").read_text("utf-8"))


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b{name}\b", " ".join([statement, *ctes])):
            body = (_SQL_FOLDER / "shared" / f"{name}.sql").read_text("utf-8")
            ctes.insert(0, f"{name} AS (\n{body})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
