"""Column roles, table validation and projection helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from holdfast.functions import numeric, sql

# Above this many columns, unpivot before aggregating, since Spark would take longer to compile the
# per-column aggregates than to run them.
SIDE_BY_SIDE_COLUMNS = 20
# SQL expressions totalling about this many characters use half the size limit of a generated method.
MAX_SQL_LENGTH_PER_METHOD = 2_000


@dataclass(frozen=True)
class ColumnRoles:
    """The non-feature columns of a labelled table: a unique id and the 0/1 label."""

    id: str
    label: str

    @property
    def columns(self) -> list[str]:
        return [self.id, self.label]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def categorical_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the non-numeric column names in schema order."""
    return [
        f.name
        for f in df.schema
        if not isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing the missing required columns."""
    missing = [column for column in required if column not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")
    return df


def validate_table(df: DataFrame, required: Iterable[str] = ()) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` if it is missing a required column or is empty."""
    if require_columns(df, required).isEmpty():
        raise ValueError("The table is empty.")
    return df


def with_exprs(
    df: DataFrame, exprs: Mapping[str, str], drop: Iterable[str] = ()
) -> DataFrame:
    """Add or replace columns from SQL expressions and remove the ``drop`` columns in a single projection."""
    drop_columns = set(drop)
    retained_columns = [column for column in df.columns if column not in drop_columns]
    return df.selectExpr(
        *(
            (
                f"{exprs[column]} AS {sql.name(column)}"
                if column in exprs
                else sql.name(column)
            )
            for column in dict.fromkeys([*retained_columns, *exprs])
        )
    )


def with_many_exprs(
    df: DataFrame, exprs: Mapping[str, str], drop: Iterable[str] = ()
) -> DataFrame:
    """Like ``with_exprs``, but disable whole-stage codegen for row-wise expressions too large for one method."""
    if sum(map(len, exprs.values())) > MAX_SQL_LENGTH_PER_METHOD:
        *_, last_column = exprs
        exprs = {
            **exprs,
            last_column: sql.without_whole_stage_codegen(exprs[last_column]),
        }
    return with_exprs(df, exprs, drop)


def with_expensive_expr(df: DataFrame, column: str, expr: str) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters and columns use it.

    Predicate pushdown inlines a regular column's expression into each filter on it; a generator prevents that.
    """
    wrapped_df = df.withColumn(column, F.expr(f"array({expr})"))
    return wrapped_df.withColumn(column, F.explode_outer(sql.name(column)))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)
    ]
    return with_exprs(
        df, {column: f"nanvl({sql.name(column)}, NULL)" for column in float_columns}
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: ``position`` in ``features``, and a numeric ``value`` or categorical ``level``."""
    numeric_names = numeric_columns(df)
    values = sql.array(
        numeric.number(feature) if feature in numeric_names else "double(NULL)"
        for feature in features
    )
    branches = [
        (f"position = {i}", f"_text{i}")
        for i, feature in enumerate(features)
        if feature not in numeric_names
    ]
    casts = {
        f"_text{i}": f"string({sql.name(f)})"
        for i, f in enumerate(features)
        if f not in numeric_names
    }
    long_df = df.selectExpr(
        *sql.names(id_columns),
        *sql.aliased(casts),
        f"posexplode({values}) AS (position, value)",
    )
    return long_df.selectExpr(
        *sql.names(id_columns),
        "position",
        "value",
        f"{sql.case_when(branches, 'string(NULL)')} AS level",
    )


def aggregate(
    df: DataFrame, by: Iterable[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by columns and compute named SQL aggregates."""
    return df.groupBy(*sql.names(by)).agg(*sql.columns(agg_exprs))


def summarise[Key](
    df: DataFrame, agg_exprs: Mapping[Key, Iterable[str]]
) -> dict[Key, tuple]:
    """Compute a few global aggregates for each key in a single pass and collect them to the driver."""
    if not agg_exprs:
        return {}
    [row] = df.selectExpr(
        *(f"struct({', '.join(exprs)})" for exprs in agg_exprs.values())
    ).collect()
    return {key: tuple(values) for key, values in zip(agg_exprs, row, strict=True)}


def column_statistics(
    df: DataFrame, columns: Sequence[str], agg_templates: Sequence[str]
) -> dict[str, tuple]:
    """Compute the same aggregates for each numeric column in one pass. ``{0}`` is the column placeholder."""
    if len(columns) > SIDE_BY_SIDE_COLUMNS:
        packed_df = df.selectExpr(
            f"{sql.without_whole_stage_codegen(numeric.double_array(columns))} AS cells"
        )
        long_df = packed_df.selectExpr("posexplode_outer(cells) AS (position, value)")
        stats_expr = f"struct({', '.join(template.format('value') for template in agg_templates)})"
        if stats_by_position := dict(
            aggregate(long_df, ["position"], {"figures": stats_expr}).collect()
        ):
            return {
                column: tuple(stats_by_position[position])
                for position, column in enumerate(columns)
            }
    return summarise(
        df,
        {
            c: [template.format(numeric.number(c)) for template in agg_templates]
            for c in columns
        },
    )


def over(by: Iterable[str], order_by: Iterable[str] = (), frame: str = "") -> str:
    """Build a window clause that partitions by columns and orders by SQL expressions."""
    partition_sql = ", ".join(sql.names(by))
    order_sql = ", ".join(order_by)
    return f"OVER ({partition_sql and 'PARTITION BY ' + partition_sql} {order_sql and 'ORDER BY ' + order_sql} {frame})"
