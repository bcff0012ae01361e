"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from yardcast.plans import (
    ablations,
    cleaning,
    ensembles,
    evaluation,
    features,
    ingestion,
    insights,
    quality,
    scoring,
    streams,
    tiles,
    training,
    training_sets,
)

Job = Callable[..., DataFrame]

# Listed in pipeline order.
_JOB_MODULES = (
    ingestion,
    cleaning,
    quality,
    features,
    tiles,
    training_sets,
    training,
    ablations,
    ensembles,
    scoring,
    streams,
    evaluation,
    insights,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
