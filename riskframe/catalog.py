"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskframe.plans import (
    champion,
    evaluation,
    explanations,
    features,
    governance,
    ingestion,
    queues,
    scoring,
    training,
    workflows,
)
from riskframe.streaming import jobs as streaming

_MODULES = (
    ingestion,
    features,
    training,
    scoring,
    explanations,
    evaluation,
    governance,
    champion,
    queues,
    workflows,
    streaming,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose first two parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
