"""Discovery of named queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from newstide import plans

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("catalog", "inputs", "sql")


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name in _HELPER_MODULES:
            continue
        module = import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))
