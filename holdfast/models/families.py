"""Model families and their hyperparameters, each backed by an MLlib classifier.

To train any other ``pyspark.ml`` classifier, subclass ``Family``. Hyperparameters that MLlib does not support have
no field here, so passing one raises an error naming it instead of being silently ignored.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from holdfast.operators.splitting import DEFAULT_SEED

_L1_RATIO = {"l1": 1.0, "l2": 0.0}


@dataclass(frozen=True, kw_only=True)
class Family(ABC):
    """Base class for model families. ``balanced`` gives both classes the same total weight."""

    balanced: bool = True
    seed: int = DEFAULT_SEED

    @abstractmethod
    def estimator(self, row_count: int) -> Estimator:
        """Build a classifier that predicts ``label`` from ``features``, with sample weights in ``weight``."""

    def without_limit(self) -> "Family":
        """Return the hyperparameters with no iteration limit, which give the same model if the fit converges first."""
        return self


@dataclass(frozen=True, kw_only=True)
class Logistic(Family):
    """Logistic regression minimising ``c`` times the total weighted loss, plus the L1 or half the squared L2 norm."""

    c: float = 1.0
    penalty: str = "l2"
    iteration_limit: int = 1000
    tolerance: float = 1e-4

    def __post_init__(self) -> None:
        if self.penalty not in _L1_RATIO or self.c <= 0:
            raise ValueError(
                "A logistic model needs the penalty 'l1' or 'l2' and a positive c."
            )

    def without_limit(self) -> Family:
        return replace(self, iteration_limit=2**31 - 1)

    def estimator(self, row_count: int) -> Estimator:
        return LogisticRegression(
            family="binomial",
            weightCol="weight",
            # MLlib divides the loss by the sum of the sample weights, which equals the row count.
            regParam=1 / (self.c * row_count),
            elasticNetParam=_L1_RATIO[self.penalty],
            standardization=False,
            maxIter=self.iteration_limit,
            tol=self.tolerance,
        )


@dataclass(frozen=True, kw_only=True)
class DecisionTree(Family):
    """A single decision tree classifier."""

    max_depth: int = 7
    min_leaf_rows: int = 1

    def estimator(self, row_count: int) -> Estimator:
        return DecisionTreeClassifier(
            weightCol="weight",
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


@dataclass(frozen=True, kw_only=True)
class RandomForest(Family):
    """A random forest that averages the predicted probabilities of trees fitted on bootstrap samples."""

    trees: int = 100
    max_depth: int = 6
    min_leaf_rows: int = 1

    def estimator(self, row_count: int) -> Estimator:
        return RandomForestClassifier(
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


@dataclass(frozen=True, kw_only=True)
class BoostedTrees(Family):
    """Gradient boosting with logistic loss, subsampling ``row_share`` per tree and ``feature_share`` per node."""

    trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1

    def estimator(self, row_count: int) -> Estimator:
        return GBTClassifier(
            weightCol="weight",
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                "all" if self.feature_share == 1 else str(self.feature_share)
            ),
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


FAMILIES: dict[str, type[Family]] = {
    "logistic": Logistic,
    "tree": DecisionTree,
    "forest": RandomForest,
    "boosted": BoostedTrees,
}
