"""The queries by name, for the command line."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "sources",
    "history",
    "screening",
    "reports",
    "identity",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of a package's ``queries`` module. Each takes a session and a folder."""
    modules = [
        importlib.import_module(f"tellerhouse.{package}.queries")
        for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
