"""Helpers for building small test inputs and comparing results."""

import math
import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast import queries

NAN = float("nan")


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance, but null and NaN are distinct.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-11,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def column(df: DataFrame, name: str, order_by: str = "id") -> list:
    """Collect one column's values, sorted by the ``order_by`` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=repr)


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas without using Spark."""
    return pd.read_parquet(queries.table_path(data_dir, name))


def pairwise_auc(labels: Sequence, scores: Sequence) -> float:
    """Compute ROC-AUC by comparing every positive with every negative."""
    labels = np.asarray(labels, dtype=float)
    scores = np.asarray(scores, dtype=float)
    return float(
        (np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1) / 2
    )


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


SYNTHETIC_COLUMNS = {
    "id": "bigint",
    "y": "int",
    "x": "double",
    "visits": "int",
    "noise": "double",
    "plan": "string",
}
SYNTHETIC_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in SYNTHETIC_COLUMNS.items()
)


def make_synthetic_rows(count: int, seed: int) -> list[tuple]:
    """Generate customer rows, some with nulls, whose label depends on ``x``, ``visits`` and ``plan``."""
    rng = random.Random(seed)
    records = []
    for i in range(count):
        x = rng.gauss(0, 1)
        visits = rng.randrange(6)
        plan = rng.choice(["basic", "Basic", "a, b"])
        margin = 2 * x - 0.4 * visits + 1.5 * (plan == "basic")
        label = int(rng.random() < 1 / (1 + math.exp(-margin)))
        x = None if i % 23 == 0 else round(x, 3)
        plan = None if i % 31 == 0 else plan
        records.append(
            (seed * 10_000 + i, label, x, visits, round(rng.random(), 3), plan)
        )
    return records
