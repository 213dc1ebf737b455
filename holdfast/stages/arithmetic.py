"""Row-wise arithmetic features. Non-finite results become null."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from holdfast.functions import numeric, sql
from holdfast.operators.columns import with_many_exprs
from holdfast.stages.base import Projection, TransformerStage

_BINARY_OPERATIONS = {
    "ratio": f"coalesce({numeric.finite_or_null('try_divide({0}, {1})')}, 0D)",
    "product": numeric.finite_or_null("{0} * {1}"),
    "difference": numeric.finite_or_null("{0} - {1}"),
    "sum": numeric.finite_or_null("{0} + {1}"),
}
_UNARY_OPERATIONS = {
    "power": numeric.finite_or_null("pow({0}, {power})"),
    "log": "log1p({0})",
    "sqrt": "sqrt(IF({0} < 0, 0D, {0}))",
}


@dataclass(frozen=True)
class Operation:
    """An arithmetic feature definition. ``log`` is ln(1 + x), and ``sqrt`` treats negative values as 0.

    Nulls propagate, except in ``ratio``, which returns 0 for a null operand or a zero divisor.
    """

    name: str
    operation: str
    operands: Sequence[str]
    power: float = 2

    def __post_init__(self) -> None:
        if self.operation not in _BINARY_OPERATIONS | _UNARY_OPERATIONS:
            raise ValueError(
                f"Unknown operation {self.operation!r}; choose from {list(_BINARY_OPERATIONS | _UNARY_OPERATIONS)}."
            )
        if len(self.operands) != (2 if self.operation in _BINARY_OPERATIONS else 1):
            raise ValueError(
                f"Wrong number of operands for the {self.operation} in {self.name}."
            )

    def formula(self) -> str:
        template = (_BINARY_OPERATIONS | _UNARY_OPERATIONS)[self.operation]
        return template.format(
            *map(numeric.number, self.operands), power=sql.literal(float(self.power))
        )


@dataclass(eq=False)
class Arithmetic(TransformerStage):
    """Add features defined by dicts of ``Operation`` fields. A feature may reference earlier ones."""

    features: Sequence[dict]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pending_exprs: dict[str, str] = {}
        for feature in (Operation(**spec) for spec in self.features):
            if pending_exprs.keys() & set(feature.operands):
                dataset = with_many_exprs(dataset, pending_exprs)
                pending_exprs = {}
            if self.has_columns(dataset, feature.operands):
                pending_exprs[feature.name] = feature.formula()
        return with_many_exprs(dataset, pending_exprs)


@dataclass(eq=False)
class Interactions(Projection):
    """For each ``name: columns`` entry, add the product of the non-null values, or 1 if all are null."""

    features: dict[str, Sequence[str]]

    def formulas(self, df: DataFrame) -> dict[str, str]:
        return {
            name: numeric.finite_or_null(
                " * ".join(
                    f"coalesce({numeric.number(column)}, 1D)" for column in columns
                )
            )
            for name, columns in self.features.items()
            if self.has_columns(df, columns)
        }


@dataclass(eq=False)
class Powers(Projection):
    """For each ``column: degrees`` entry, add ``<column>_power_<degree>`` columns."""

    degrees: dict[str, Sequence[int]]

    def formulas(self, df: DataFrame) -> dict[str, str]:
        return {
            f"{column}_power_{degree}": numeric.finite_or_null(
                f"pow({numeric.number(column)}, {sql.literal(degree)})"
            )
            for column in self.present(df, self.degrees)
            for degree in self.degrees[column]
        }


@dataclass(eq=False)
class Polynomial(Projection):
    """Add all polynomial features of degree 2 through ``degree``, named like ``a^2`` and ``a*b``."""

    columns: Sequence[str]
    degree: int = 2

    def formulas(self, df: DataFrame) -> dict[str, str]:
        columns = self.present(df, self.columns)
        monomials = {}
        for degree in range(2, self.degree + 1):
            for factors in combinations_with_replacement(columns, degree):
                name = "*".join(
                    c if power == 1 else f"{c}^{power}"
                    for c, power in Counter(factors).items()
                )
                monomials[name] = numeric.finite_or_null(
                    " * ".join(f"double({sql.name(c)})" for c in factors)
                )
        return monomials
