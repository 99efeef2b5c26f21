"""Built-in classifier configurations. Keyword arguments override the default hyperparameters.

Any probabilistic MLlib classifier can be used in place of these.
"""

from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassifier,
    RandomForestClassifier,
)

from attrition.functions.draws import DEFAULT_SEED


@dataclass(frozen=True)
class Logistic:
    """Logistic regression. Minimises total log loss plus `penalty` times half the coefficients' squared L2 norm."""

    penalty: float = 1.0

    def estimator(self, num_rows: int) -> LogisticRegression:
        return LogisticRegression(
            family="binomial",
            regParam=self.penalty / num_rows,
            standardization=False,
            maxIter=500,
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees. `feature_share` is the fraction of features randomly sampled at each split."""

    n_estimators: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 0.5
    min_leaf_rows: int = 3
    seed: int = DEFAULT_SEED

    def estimator(self, num_rows: int) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.n_estimators,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


@dataclass(frozen=True)
class RandomForest:
    """Random forest trained on bootstrap samples. `max_depth` bounds the model size regardless of data volume."""

    n_estimators: int = 100
    max_depth: int = 10
    seed: int = DEFAULT_SEED

    def estimator(self, num_rows: int) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.n_estimators,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=self.seed,
        )


Classifier = Logistic | BoostedTrees | RandomForest | ProbabilisticClassifier
