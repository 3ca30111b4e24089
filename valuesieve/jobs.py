"""Job discovery for the command line and schedulers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from valuesieve import plans, streaming


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``plans`` and ``streaming``, keyed by name.

    A job is a public function whose only required parameters are ``spark`` and ``data_dir``.
    """
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        if "._" not in module.name
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }
