"""Model loading, and the two table schemas used to exchange models with other tools."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from holdfast.models.linear import LinearModel, Term
from holdfast.models.trees import Node, TreeEnsemble
from holdfast.operators.columns import require_columns
from holdfast.runtime import collect_bounded, create_small_dataframe
from holdfast.sources.files import list_matching_paths, require_path
from holdfast.stages.base import TransformerStage

MAX_MODEL_ROWS = 1_000_000

# A node's kind is numeric, category or leaf. The root is node 1, and node n has the children 2n (left)
# and 2n + 1 (right). See ``Node`` for the other columns.
NODE_SCHEMA = (
    "tree_no int, node_no bigint, kind string, feature string, threshold double, category string, "
    "missing_left boolean, leaf_value double, cover double, gain double"
)
# A term's kind is intercept, numeric or category. See ``Term`` for the other columns.
TERM_SCHEMA = "term string, kind string, feature string, category string, center double, spread double, weight double"


def load_model(spark: SparkSession, path: str) -> TransformerStage:
    """Load the model at ``path``, detecting whether it is a saved stage, a node table or a term table."""
    if list_matching_paths(spark, f"{require_path(spark, path)}/metadata"):
        return TransformerStage.load(path)
    return (
        load_trees(spark, path)
        if "tree_no" in spark.read.parquet(path).columns
        else load_linear(spark, path)
    )


def load_trees(spark: SparkSession, path: str) -> TreeEnsemble:
    """Load a boosted tree ensemble from a Parquet table with ``NODE_SCHEMA``."""
    nodes = {
        (row.tree_no, row.node_no): row
        for row in _read_model_rows(spark, path, NODE_SCHEMA)
    }

    def build_node(tree_no: int, node_no: int) -> Node:
        row = nodes.get((tree_no, node_no))
        if row is None:
            raise ValueError(f"Tree {tree_no} at {path} lacks node {node_no}.")
        if row.kind == "leaf":
            return Node(row.cover, row.leaf_value)
        return Node(
            row.cover,
            feature=row.feature,
            threshold=row.threshold,
            category=_get_category(row),
            missing_left=row.missing_left,
            gain=row.gain,
            left=build_node(tree_no, 2 * node_no),
            right=build_node(tree_no, 2 * node_no + 1),
        )

    return TreeEnsemble(
        [
            build_node(tree_no, 1)
            for tree_no in sorted({tree_no for tree_no, _ in nodes})
        ]
    )


def load_linear(spark: SparkSession, path: str) -> LinearModel:
    """Load a logistic regression model from a Parquet table with ``TERM_SCHEMA``."""
    rows = sorted(_read_model_rows(spark, path, TERM_SCHEMA))
    terms = [
        Term(r.term, r.feature, r.weight, r.center, r.spread, _get_category(r))
        for r in rows
        if r.kind != "intercept"
    ]
    return LinearModel(
        float(sum(row.weight for row in rows if row.kind == "intercept")), terms
    )


def node_table(spark: SparkSession, model: TreeEnsemble) -> DataFrame:
    """Convert a tree ensemble to a DataFrame with ``NODE_SCHEMA``."""

    def flatten_tree(node: Node, tree_no: int, node_no: int) -> Iterator[tuple]:
        kind = "leaf" if node.is_leaf else _get_feature_kind(node.category)
        split_fields = (
            node.feature or "",
            node.threshold,
            node.category or "",
            node.missing_left,
        )
        yield tree_no, node_no, kind, *split_fields, node.value, node.cover, node.gain
        if not node.is_leaf:
            yield from flatten_tree(node.left, tree_no, 2 * node_no)
            yield from flatten_tree(node.right, tree_no, 2 * node_no + 1)

    return create_small_dataframe(
        spark,
        [row for i, tree in enumerate(model.trees) for row in flatten_tree(tree, i, 1)],
        NODE_SCHEMA,
    )


def term_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Convert a linear model to a DataFrame with ``TERM_SCHEMA``."""
    term_rows = [
        (
            term.name,
            _get_feature_kind(term.category),
            term.feature,
            term.category or "",
            term.center,
            term.spread,
            term.weight,
        )
        for term in model.terms
    ]
    return create_small_dataframe(
        spark,
        [("intercept", "intercept", "", "", 0.0, 1.0, model.intercept), *term_rows],
        TERM_SCHEMA,
    )


def _get_feature_kind(category: str | None) -> str:
    return "numeric" if category is None else "category"


def _get_category(row: Row) -> str | None:
    return row.category if row.kind == "category" else None


def _read_model_rows(spark: SparkSession, path: str, schema: str) -> list[Row]:
    columns = StructType.fromDDL(schema).names
    model_df = require_columns(spark.read.parquet(require_path(spark, path)), columns)
    rows = collect_bounded(
        model_df.select(*columns), MAX_MODEL_ROWS, f"rows in the model at {path}"
    )
    if not rows:
        raise ValueError(f"The model at {path} is empty.")
    return rows
