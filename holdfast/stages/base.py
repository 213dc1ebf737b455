"""Base classes for pipeline stages. A stage is a dataclass whose fields hold its configuration or fitted state.

An ``EstimatorStage`` computes statistics for all its columns together and returns a ``TransformerStage``.
Transformers never aggregate their input, which prevents test data leakage and lets them run on streams.
"""

import logging
from abc import abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Params
from pyspark.sql import DataFrame

from holdfast.functions import sql
from holdfast.operators.columns import with_many_exprs
from holdfast.stages.persistence import Saved

logger = logging.getLogger(__name__)


@dataclass(eq=False)
class Stage(Params, Saved):
    """Base stage. Skips configured features with missing input columns and warns, or raises if ``strict``.

    Columns that a stage was fitted on are always required.
    """

    strict: bool = field(default=False, kw_only=True, repr=False)

    def __post_init__(self) -> None:
        Params.__init__(self)

    def has_columns(self, df: DataFrame, columns: Iterable[str]) -> bool:
        """Return whether ``df`` contains all the given columns."""
        missing = [column for column in columns if column not in df.columns]
        if missing:
            self._skip(f"no column {', '.join(missing)}")
        return not missing

    def present(self, df: DataFrame, columns: Iterable[str]) -> list[str]:
        """Return the subset of ``columns`` that exist in ``df``."""
        return [column for column in columns if self.has_columns(df, [column])]

    def computable(self, df: DataFrame, exprs: dict[str, str]) -> dict[str, str]:
        """Return the SQL expressions whose column references all resolve against ``df``."""
        try:
            df.selectExpr(*exprs.values())
        except AnalysisException as error:
            if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
                raise
            if len(exprs) > 1:
                return {
                    name: expr
                    for name, expr in exprs.items()
                    if self.computable(df, {name: expr})
                }
            self._skip(
                f"no column {error.getMessageParameters()['objectName']} for {', '.join(exprs)}"
            )
            return {}
        return exprs

    def _skip(self, reason: str) -> None:
        if self.strict:
            raise ValueError(f"{type(self).__name__}: {reason}")
        logger.warning("%s: skipped, %s", type(self).__name__, reason)


class EstimatorStage(Stage, Estimator):
    """A stage that is fitted to data to produce a transformer."""


class TransformerStage(Stage, Transformer):
    """A stage that transforms a DataFrame without further fitting."""

    @property
    def drops_rows(self) -> bool:
        """Whether this transformer may filter out rows."""
        return False

    def repaired_cells(self, df: DataFrame) -> str:
        """Return a SQL expression counting the values per row that this transformer imputes or corrects."""
        return "0"


class Projection(TransformerStage):
    """A transformer that adds or replaces columns using row-wise SQL expressions."""

    @abstractmethod
    def formulas(self, df: DataFrame) -> dict[str, str]:
        """Return the SQL expression for each output column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_many_exprs(dataset, self.formulas(dataset))


def count_changed_cells(
    new_exprs: dict[str, str], original_exprs: dict[str, str]
) -> str:
    """Return a SQL expression counting the columns whose new value differs from the original."""
    return " + ".join(
        [
            "0",
            *(
                sql.flag(f"NOT ({new_exprs[c]} <=> {original_exprs[c]})")
                for c in new_exprs
            ),
        ]
    )
