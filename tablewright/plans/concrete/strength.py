"""Feature analysis and regression model comparison for concrete strength."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.inspection import rank_feature_importances
from tablewright.ml.linear import coefficient_tests
from tablewright.ml.preparation import fit_preparation
from tablewright.ml.supervised import TrainedModels, train_regressors
from tablewright.ml.tasks import build_regression_task
from tablewright.operators.correlation import compute_pearson_correlations
from tablewright.operators.missing import (
    filter_complete_rows,
    compute_drop_impact,
    is_complete,
)
from tablewright.plans.concrete.fields import INPUTS, KEY, STRENGTH, TABLE
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.sources.tables import create_literal_table, load_table

_TREE_MODELS = ("boosted_trees", "decision_tree", "random_forest")


def collinearity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature covariance and correlation. Collinear features make linear coefficients unreliable."""
    return compute_pearson_correlations(
        load_table(spark, data_dir, TABLE), INPUTS
    ).drop("used_rows")


def linear_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress strength on the features and return each OLS coefficient with its standard error and significance."""
    return coefficient_tests(load_table(spark, data_dir, TABLE), INPUTS, STRENGTH)


def concrete_leaderboard(
    spark: SparkSession, data_dir: str, *, report: Reporter = store_report
) -> DataFrame:
    """Compare the training and test error of four tuned strength regressors."""
    mixes = load_table(spark, data_dir, TABLE)
    report(
        "dropped",
        lambda: compute_drop_impact(
            mixes, {"incomplete": is_complete(mixes, [*INPUTS, STRENGTH])}
        ),
    )
    trained = _train(mixes)
    report(
        "input_correlations",
        lambda: trained.preparation.correlations(trained.task.training),
    )
    report("weights", trained.weights)
    return trained.errors()


def concrete_top_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 4,
    report: Reporter = store_report,
) -> DataFrame:
    """Rank features by importance for each of three tree models and mark the top `count` as selected.

    Each model's report contains the preprocessed mixes restricted to its selected features.
    """
    trained = _train(load_table(spark, data_dir, TABLE), _TREE_MODELS)
    rows = []
    for model in _TREE_MODELS:
        ranked = rank_feature_importances(
            trained.model(model), trained.preparation.features
        )
        rows += [
            (model, *pair, rank, rank <= count)
            for rank, pair in enumerate(ranked, start=1)
        ]
        report(
            f"{model}_selection",
            partial(
                _select_features, trained, [feature for feature, _ in ranked[:count]]
            ),
        )
    return create_literal_table(
        spark,
        rows,
        "model string, feature string, importance double, place int, selected boolean",
    )


def _train(mixes: DataFrame, model_names: Sequence[str] = ()) -> TrainedModels:
    task = build_regression_task(
        filter_complete_rows(mixes, [*INPUTS, STRENGTH]), KEY, STRENGTH
    )
    return train_regressors(task, fit_preparation(task.training, INPUTS), model_names)


def _select_features(trained: TrainedModels, features: Sequence[str]) -> DataFrame:
    return trained.preparation.keeping(features).as_columns(
        trained.task.rows, keep=[KEY, STRENGTH]
    )
