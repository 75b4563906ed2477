"""Job definitions, grouped by domain.

A streaming job is a function that takes a :class:`~tallybrook.streaming.job.Job` and its inputs, starts its
queries and returns its output sink. A companion function taking ``(spark, data_dir)`` runs the job
over the recorded tables in a data directory and returns the final result as a DataFrame.

Each package's ``duckdb_sql`` module provides independent reference queries for the tests to compare against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator


def discover_queries() -> dict[str, Callable]:
    """Return this package's public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        query_fn.__name__: query_fn
        for query_fn, parameters in _iter_public_functions()
        if parameters == ["spark", "data_dir"]
    }


def discover_jobs() -> dict[str, Callable]:
    """Return this package's public functions whose first parameter is ``job``, keyed by name."""
    return {
        job_fn.__name__: job_fn
        for job_fn, parameters in _iter_public_functions()
        if parameters[:1] == ["job"]
    }


def _iter_public_functions() -> Iterator[tuple[Callable, list[str]]]:
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if function.__module__ == module.name and not name.startswith("_"):
                yield function, list(inspect.signature(function).parameters)
