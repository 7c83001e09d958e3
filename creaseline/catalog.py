"""Registry of all queries that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

PACKAGES = [
    "plans",
    "models",
    "sources",
    "quality",
    "analytics",
    "streaming",
    "networks",
    "learning",
]


def _discover_queries(module_name: str) -> dict[str, Callable]:
    return {
        name: function
        for name, function in inspect.getmembers(
            import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name and not name.startswith("_")
    }


STEPS = _discover_queries("creaseline.models.steps")
JOBS = {
    name: query
    for package in PACKAGES
    for name, query in _discover_queries(f"creaseline.{package}.queries").items()
}
