"""Predefined queries over the shop dataset, each a function of ``(spark, data_dir)``.

``data_dir`` contains one ``<table>.parquet`` per table. Queries write intermediate output to a new directory
under the shared checkpoint directory; call the job in ``plans`` or ``streaming`` to choose the output path.

Where possible, a ``<query>.sql`` file next to the query's code contains the equivalent DuckDB SQL.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import read_parquet

Query = Callable[[SparkSession, str], DataFrame]


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, converting NaN to null."""
    return read_parquet(spark, table_path(data_dir, name))


def all_queries() -> dict[str, Query]:
    """Return all queries by name, discovered from the public functions of each subpackage."""
    queries = {}
    for package in pkgutil.iter_modules(__path__, f"{__name__}."):
        functions = inspect.getmembers(import_module(package.name), inspect.isfunction)
        queries |= {
            name: f
            for name, f in functions
            if f.__module__ == package.name and not name.startswith("_")
        }
    return queries


def load_equivalent_sql(query: Query) -> str | None:
    """Load the query's SQL, if any, replacing each ``{name}`` with the contents of ``shared/<name>.sql``."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_files = {
        f"{{{f.name.removesuffix('.sql')}}}": f
        for f in (resources.files(__name__) / "shared").iterdir()
    }
    sql_text = sql_file.read_text(encoding="utf-8")
    while placeholders := [name for name in shared_files if name in sql_text]:
        sql_text = sql_text.replace(
            placeholders[0],
            f"(\n{shared_files[placeholders[0]].read_text(encoding='utf-8')})",
        )
    return sql_text
