"""Registry of all ready-to-run jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.plans import (
    consumer,
    customers,
    dashboards,
    documents,
    live,
    messages,
    models,
    producer,
    records,
    revenue,
    serving,
)

_INGESTION = (consumer, producer, messages, records, revenue, serving, live)
_ANALYSIS = (documents, dashboards, customers, models)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_INGESTION, *_ANALYSIS)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def writes_tables(name: str) -> bool:
    """Check whether the job accepts an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(JOBS[name]).parameters
