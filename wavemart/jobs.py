"""Registry of the jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wavemart.plans import (
    breakdowns,
    compaction,
    corrections,
    deliveries,
    dictionary,
    earnings,
    estimates,
    households,
    income,
    integrity,
    layers,
    linkage,
    loading,
    marts,
    models,
    profiles,
    publishing,
    quality,
    questions,
    releasing,
    reloads,
    reports,
    screening,
    suite,
    vintages,
)
from wavemart.streaming import indicators, ingest, updates

_JOB_MODULES = (
    layers,
    loading,
    questions,
    reloads,
    profiles,
    dictionary,
    integrity,
    compaction,
    marts,
    releasing,
    publishing,
    suite,
    reports,
    breakdowns,
    quality,
    deliveries,
    screening,
    corrections,
    vintages,
    households,
    income,
    linkage,
    earnings,
    estimates,
    models,
    ingest,
    indicators,
    updates,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that require only a SparkSession and a data directory."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_params(function)
        in (["spark", "data_dir"], ["spark", "source"])
    }


def _get_required_params(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        param.name for param in parameters if param.default is inspect.Parameter.empty
    ]
