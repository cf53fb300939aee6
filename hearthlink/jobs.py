"""Job registry for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthlink.plans import (
    archives,
    catalog,
    codebooks,
    data_files,
    gaps,
    imports,
    ingest,
    literacy,
    persons,
    progress,
    quality,
    reconciliation,
    steps,
    submission,
    weights,
)
from hearthlink.streaming import backfills

JOB_MODULES = (
    imports,
    catalog,
    submission,
    reconciliation,
    gaps,
    archives,
    data_files,
    ingest,
    progress,
    persons,
    quality,
    codebooks,
    literacy,
    weights,
    backfills,
    steps,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' functions whose signature starts with ``spark, data_dir``, by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
