"""An additive ensemble of decision trees over named columns."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import numeric, sql
from holdfast.models.leaf_paths import NodeArrays, to_list_array
from holdfast.operators.columns import nan_to_null, with_expensive_expr, with_exprs
from holdfast.stages.base import TransformerStage

# Models above these limits are scored on Arrow batches, since their SQL would take too long to compile.
MAX_SQL_NODES = 10_000
MAX_SQL_NODES_PER_TREE = 255


@dataclass(frozen=True)
class Node:
    """A leaf with a ``value``, or a split with two children. ``cover`` measures the training rows that reach it.

    A row goes left if its ``feature`` equals ``category`` or, for a numeric split, is below ``threshold``.
    Missing values go left only if ``missing_left`` is set.
    """

    cover: float
    value: float = 0.0
    feature: str | None = None
    threshold: float = 0.0
    category: str | None = None
    missing_left: bool = False
    gain: float = 0.0
    left: "Node | None" = None
    right: "Node | None" = None

    @property
    def is_leaf(self) -> bool:
        return self.left is None

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        if not self.is_leaf:
            yield from self.left.walk()
            yield from self.right.walk()

    def output(self) -> str:
        """Return the SQL expression for the leaf value that a row reaches in this subtree."""
        if self.is_leaf:
            return sql.literal(self.value)
        left_op, right_op = ("<", ">=") if self.category is None else ("=", "!=")
        operand = sql.literal(
            self.threshold if self.category is None else self.category
        )
        # A comparison with null is never true, so the child for missing values must be the else branch.
        op, then, otherwise = (
            (right_op, self.right, self.left)
            if self.missing_left
            else (left_op, self.left, self.right)
        )
        return f"IF({sql.name(self.feature)} {op} {operand}, {then.output()}, {otherwise.output()})"


@dataclass(eq=False)
class TreeEnsemble(TransformerStage):
    """Add ``margin`` (the sum of the tree outputs) and the corresponding ``probability``.

    The margin is in log-odds for boosted trees. Otherwise, as in a forest, it is the probability itself.
    """

    trees: list[Node]
    log_odds: bool = True

    @property
    def splits(self) -> list[Node]:
        return [node for tree in self.trees for node in tree.walk() if not node.is_leaf]

    @property
    def features(self) -> list[str]:
        return list(dict.fromkeys(split.feature for split in self.splits))

    def inputs(self) -> str:
        """Return the SQL expression for the feature struct that ``LeafPaths`` reads. It always has at least one field."""
        categoricals = {
            split.feature for split in self.splits if split.category is not None
        }
        fields = {
            f: (
                f"string({sql.name(f)})"
                if f in categoricals
                else f"double({sql.name(f)})"
            )
            for f in self.features
        }
        return sql.struct(fields or {"unused": "0"})

    def with_staged_margins(self, df: DataFrame, skip: int = 0) -> DataFrame:
        """Add ``margins``, the cumulative margin after each tree, omitting the first ``skip`` entries."""
        nodes = NodeArrays(self.trees)
        staged_udf = F.arrow_udf(
            lambda batch: to_list_array(
                nodes.tree_outputs(batch).cumsum(axis=0)[skip:]
            ),
            "array<double>",
        )
        return df.withColumn("margins", staged_udf(F.expr(self.inputs())))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        node_counts = [sum(1 for _ in tree.walk()) for tree in self.trees]
        if (
            sum(node_counts) <= MAX_SQL_NODES
            and max(node_counts, default=0) <= MAX_SQL_NODES_PER_TREE
        ):
            margin = sql.without_whole_stage_codegen(
                " + ".join(["0D", *(tree.output() for tree in self.trees)])
            )
            scored_df = with_expensive_expr(nan_to_null(dataset), "margin", margin)
        else:
            nodes = NodeArrays(self.trees)
            margin_udf = F.arrow_udf(
                lambda batch: pa.array(nodes.tree_outputs(batch).sum(axis=0)), "double"
            )
            scored_df = dataset.withColumn("margin", margin_udf(F.expr(self.inputs())))
        return self.with_probability(scored_df)

    def with_probability(self, scored_df: DataFrame) -> DataFrame:
        """Add a ``probability`` column derived from ``margin``."""
        return with_exprs(
            scored_df,
            {"probability": numeric.sigmoid("margin") if self.log_odds else "margin"},
        )
