"""Standard classifiers and regressors with their hyperparameter grids."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)

from tablewright.ml.boosting import BoostedLearner
from tablewright.ml.one_vs_rest import OneVsRestLearner
from tablewright.ml.stages import FloorAtZero
from tablewright.ml.tuning import Learner, UnsupportedLearner, grid

SEED = 1234
REG_PARAMS = (0.1, 0.01)
LOGISTIC_ITERATIONS = (10, 15, 20)


def build_classifiers(
    num_features: int, num_classes: int, has_negative: bool = False
) -> dict[str, Learner]:
    """Build the eight classifiers, slowest first. Any that cannot handle the data is an `UnsupportedLearner`."""
    layers = [num_features, num_features + 1, num_features, num_classes]
    learners = {
        "boosted_trees": BoostedLearner(
            partial(GBTClassifier, seed=SEED), grid(maxIter=(10, 15, 50, 100))
        ),
        "logistic": Learner(LogisticRegression, grid(maxIter=LOGISTIC_ITERATIONS)),
        "one_vs_rest": OneVsRestLearner(grid=grid(regParam=REG_PARAMS)),
        "linear_svm": Learner(LinearSVC, grid(maxIter=(10, 15), regParam=REG_PARAMS)),
        "naive_bayes": Learner(
            _build_naive_bayes, grid(smoothing=(0.0, 0.2, 0.4, 0.6))
        ),
        "random_forest": Learner(
            partial(RandomForestClassifier, seed=SEED), grid(maxDepth=(2, 5, 10))
        ),
        "decision_tree": Learner(
            partial(DecisionTreeClassifier, seed=SEED),
            grid(maxBins=(10, 20, 40, 80, 100)),
        ),
        "neural_network": Learner(
            partial(
                MultilayerPerceptronClassifier,
                layers=layers,
                maxIter=100,
                blockSize=128,
                seed=SEED,
            )
        ),
    }
    if num_classes != 2:
        learners |= dict.fromkeys(
            ("linear_svm", "boosted_trees"), UnsupportedLearner(reason="binary_only")
        )
    if has_negative:
        learners["naive_bayes"] = UnsupportedLearner(reason="negative_values")
    return learners


def build_regressors(extended_grid: bool = False) -> dict[str, Learner]:
    """Build the four regressors, slowest first. `extended_grid` also tunes tree depth, at four times as many fits."""
    gbt, tree, forest = (
        partial(regressor, seed=SEED)
        for regressor in (GBTRegressor, DecisionTreeRegressor, RandomForestRegressor)
    )
    if extended_grid:
        return {
            "boosted_trees": Learner(
                gbt, grid(maxDepth=(2, 5, 10), maxBins=(5, 10, 20))
            ),
            "linear": Learner(
                LinearRegression, grid(maxIter=(10, 15), regParam=REG_PARAMS)
            ),
            "decision_tree": Learner(
                tree, grid(maxDepth=(2, 5, 10, 20, 30), maxBins=(10, 20, 40))
            ),
            "random_forest": Learner(
                forest, grid(maxDepth=(2, 5, 10), maxBins=(5, 10, 20), numTrees=(5, 20))
            ),
        }
    return {
        "boosted_trees": BoostedLearner(gbt, grid(maxBins=(10, 20), maxIter=(10, 15))),
        "linear": Learner(LinearRegression, grid(regParam=REG_PARAMS)),
        "decision_tree": Learner(tree, grid(maxBins=(10, 20, 40))),
        "random_forest": Learner(forest, grid(numTrees=(5, 20))),
    }


def select_learners(
    learners: Mapping[str, Learner], names: Sequence[str]
) -> dict[str, Learner]:
    """Return the learners in `names`, or all of them if `names` is empty."""
    unknown = sorted(set(names) - set(learners))
    if unknown:
        raise ValueError(f"unknown models {unknown}; choose among {sorted(learners)}")
    return {
        name: learner
        for name, learner in learners.items()
        if name in names or not names
    }


def _build_naive_bayes(**settings) -> Pipeline:
    """Build a naive Bayes pipeline that clips features at 0.

    Unseen rows may scale to just below the training minimum of 0, and naive Bayes rejects negative values.
    """
    clipper = FloorAtZero(inputCol="features", outputCol="floored_features")
    return Pipeline(
        stages=[clipper, NaiveBayes(featuresCol=clipper.getOutputCol(), **settings)]
    )
