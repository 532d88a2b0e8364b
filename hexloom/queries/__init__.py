"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

They run the library's jobs on the raw tables in that directory with default parameters. Queries
that write output use a new directory under ``spark.checkpoint.dir`` and return the rows read
back from it.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from hexloom.queries import (
    catalog,
    coverage,
    estimates,
    markets,
    producer,
    publishing,
    raw_tables,
    selection,
    streams,
    typed,
)

_MODULES = (
    raw_tables,
    selection,
    catalog,
    producer,
    typed,
    publishing,
    streams,
    coverage,
    markets,
    estimates,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def duckdb_statements() -> dict[str, str]:
    """Return equivalent DuckDB SQL, keyed by query name, for the queries expressible in plain SQL."""
    sql_files = files(__name__).joinpath("sql").iterdir()
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in sql_files
    }
