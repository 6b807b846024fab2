"""Built-in jobs for a utility's meter data and config tables.

Each job takes a SparkSession and a directory of Parquet tables, and returns a DataFrame. Jobs that
write data use an isolated warehouse and read their result back from it. A `<job>.sql` file next to a
job's module defines the equivalent DuckDB query, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path


def get_builtin_jobs() -> dict[str, Callable]:
    """Return this package's jobs by name: all public functions with the signature `(spark, data_dir)`."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.walk_packages(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference SQL query, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
