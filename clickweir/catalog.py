"""Discover the library's queries and look them up by name.

A query is a public function whose first two parameters are `spark` and `data_dir` and whose other
parameters all have defaults. Its DuckDB equivalent, if any, is defined in the same module as `<NAME>_SQL`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("sources", "streaming", "plans", "serving", "reports", "models")


def queries() -> dict[str, Query]:
    """Return all queries keyed by name, ordered by package and module."""
    queries_by_name = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"clickweir.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    func.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_query(func)
                ):
                    queries_by_name[name] = func
    return queries_by_name


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent to the query with its default parameters, or None if undefined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def _is_query(func: Callable) -> bool:
    signature = inspect.signature(func)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
