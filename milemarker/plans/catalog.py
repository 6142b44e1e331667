"""Registry for looking up plans by name at runtime."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from milemarker.plans import (
    commerce,
    credit,
    data_quality,
    experimentation,
    lifecycle,
    marketing,
    modeling,
    outreach,
    owners,
    reports,
    service_levels,
)

PLAN_MODULES = (
    lifecycle,
    commerce,
    marketing,
    credit,
    experimentation,
    service_levels,
    data_quality,
    owners,
    modeling,
    outreach,
    reports,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public plans that require only ``spark`` and ``warehouse``, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _required_parameters(function) == ["spark", "warehouse"]
    }


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
