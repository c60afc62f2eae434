"""Job discovery and lookup by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from wardlens.plans import (
    cleaning,
    cohorts,
    correlations,
    dashboard,
    evaluation,
    feature_selection,
    filtered,
    flows,
    ingest,
    matrices,
    quality,
    sampling,
    scoring,
    training,
)
from wardlens.streaming import jobs as streams

JOB_MODULES = (
    ingest,
    quality,
    cleaning,
    cohorts,
    dashboard,
    filtered,
    correlations,
    matrices,
    feature_selection,
    sampling,
    training,
    evaluation,
    scoring,
    flows,
    streams,
)


def discover_jobs(
    modules: Iterable[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the modules' public functions that take ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    jobs_by_name = {}
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                signature = inspect.signature(function)
                if (
                    list(signature.parameters)[:2] == ["spark", "data_dir"]
                    and signature.return_annotation is DataFrame
                ):
                    jobs_by_name[name] = function
    return jobs_by_name
