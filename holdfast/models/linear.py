"""A logistic regression model over named columns, scored as a single SQL expression."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions import numeric, sql
from holdfast.operators.columns import with_exprs
from holdfast.stages.base import TransformerStage


@dataclass(frozen=True)
class Term:
    """A model term: ``weight * (x - center) / spread`` if numeric (0 if missing), or ``weight`` if x is ``category``."""

    name: str
    feature: str
    weight: float
    center: float = 0.0
    spread: float = 1.0
    category: str | None = None

    def effect(self) -> str:
        weight = sql.literal(self.weight)
        if self.category is not None:
            return f"IF({sql.name(self.feature)} = {sql.literal(self.category)}, {weight}, 0D)"
        centered = f"({numeric.number(self.feature)} - {sql.literal(self.center)})"
        return f"coalesce({weight} * {centered} / {sql.literal(self.spread)}, 0D)"


@dataclass(eq=False)
class LinearModel(TransformerStage):
    """Add ``margin`` (the intercept plus the sum of all terms) and the corresponding ``probability``."""

    intercept: float
    terms: list[Term]

    @property
    def features(self) -> list[str]:
        return list(dict.fromkeys(term.feature for term in self.terms))

    def effect(self, feature: str) -> str:
        """Return the SQL expression for one feature's contribution to the margin."""
        return f"({' + '.join(['0D', *(term.effect() for term in self.terms if term.feature == feature)])})"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = " + ".join(
            [sql.literal(self.intercept), *map(self.effect, self.features)]
        )
        return with_exprs(
            with_exprs(dataset, {"margin": margin}),
            {"probability": numeric.sigmoid("margin")},
        )
