"""Registry of all plans by name, used by the CLI."""

import inspect

from squallmark.plans import (
    campaigns,
    channels,
    digests,
    metrics,
    models,
    streams,
    weather_loads,
    weather_reports,
)

_MODULES = (
    weather_loads,
    weather_reports,
    channels,
    metrics,
    digests,
    campaigns,
    models,
    streams,
)

PLANS = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
