"""Tests for hyperparameter tuning, learners that reuse computation, and fitted model reports."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    OneVsRest,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorSlicer
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql.functions import col, expr, sign

from tablewright.ml import metrics
from tablewright.ml.boosting import BoostedLearner
from tablewright.ml.linear import LinearFormula, coefficient_tests
from tablewright.ml.one_vs_rest import OneVsRestLogistic
from tablewright.ml.preparation import fit_preparation
from tablewright.ml.storage import load_model, save_model
from tablewright.ml.supervised import train_classifiers, train_regressors
from tablewright.ml.tasks import Split, build_classification_task, build_regression_task
from tablewright.ml.tuning import Learner, grid, tune
from tablewright.ml.what_if import find_best_scenarios
from tests.support import assert_same_rows, get_physical_plan, collect_rows

INPUT_COLUMNS = ["town", "noise", "up", "down", "flat"]


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic data where `flag` and `grade` increase with `up` and decrease with `down`; other features have no effect."""
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(
        rng.normal(size=(600, 3)), columns=["noise", "up", "down"]
    ).reset_index(names="id")
    score = 3 * pdf.up - pdf.down + rng.normal(size=600)
    pdf = pdf.assign(flat=1.0, town=rng.choice(["x", "y"], 600))
    return spark.createDataFrame(
        pdf.assign(flag=score > 0, grade=np.digitize(score, [-1, 3]))
    )


@pytest.fixture(scope="module")
def examples(planted):
    task = build_classification_task(planted, "id", "grade")
    with task.examples(fit_preparation(task.training, INPUT_COLUMNS)) as cached:
        yield cached


def test_cross_validation_matches_spark(examples):
    tuned = tune(
        Learner(DecisionTreeClassifier, grid(maxDepth=(1, 3))),
        examples,
        metrics.MAXIMIZE_ACCURACY,
    )
    tree = DecisionTreeClassifier()
    spark_cv_model = CrossValidator(
        estimator=tree,
        estimatorParamMaps=[{tree.maxDepth: depth} for depth in (1, 3)],
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=2,
        foldCol="fold",
    ).fit(examples.rows)
    assert [trial.mean / 100 for trial in tuned.trials] == pytest.approx(
        spark_cv_model.avgMetrics
    )
    assert tuned.settings == {"maxDepth": 3}
    assert tuned.model.featureImportances == spark_cv_model.bestModel.featureImportances


@pytest.mark.parametrize("booster", [GBTClassifier, GBTRegressor])
def test_truncated_ensemble_matches_separate_fit(examples, booster):
    def collect_predictions(learner_cls):
        learner = learner_cls(
            partial(booster, maxDepth=2, stepSize=0.5),
            grid(maxBins=(4, 16), maxIter=(1, 3)),
        )
        split_dfs = (
            df.withColumn("label", sign("label")) for df in examples.splits()[0]
        )
        predictions_df, prediction_cols = learner.try_grid(*split_dfs, at_once=4)
        return np.array(predictions_df.select(*prediction_cols).collect())

    predictions = collect_predictions(BoostedLearner)
    np.testing.assert_allclose(predictions, collect_predictions(Learner), atol=1e-12)
    assert (predictions[:, ::2] != predictions[:, 1::2]).any()


def test_scoring_uses_one_udf_per_ensemble_size_not_per_tree(examples):
    learner = BoostedLearner(partial(GBTRegressor, maxDepth=1), grid(maxIter=(2, 6)))
    predictions_df, prediction_cols = learner.try_grid(*examples.splits()[0], at_once=1)
    assert get_physical_plan(predictions_df.select(*prediction_cols)).count(
        "UDF(features"
    ) == len(learner.grid)


@pytest.mark.parametrize("classes", [[0, 1, 2], [0, 2]])
def test_one_vs_rest_predictions_match_spark(examples, classes):
    df = examples.rows.where(col("label").isin(classes))
    sliced_df = VectorSlicer(
        inputCol="features", outputCol="some", indices=[2, 1]
    ).transform(df)
    expected_df = (
        OneVsRest(classifier=LogisticRegression(regParam=0.1), featuresCol="some")
        .fit(sliced_df)
        .transform(sliced_df)
    )
    actual_df = OneVsRestLogistic([2, 1], regParam=0.1).fit(df).transform(df)
    assert collect_rows(actual_df.select("prediction")) == collect_rows(
        expected_df.select("prediction")
    )


def test_classifiers_learn_signal_and_report_informative_features(
    spark, planted, tmp_path
):
    task = build_classification_task(planted, "id", "flag")
    model_names = ["logistic", "one_vs_rest", "decision_tree", "naive_bayes"]
    trained = train_classifiers(
        task, fit_preparation(task.training, INPUT_COLUMNS), model_names
    )
    scores = dict(
        collect_rows(
            trained.held_out_scores(accuracy=metrics.accuracy).select(
                "model", "accuracy"
            )
        )
    )
    assert all(scores[name] > 80 for name in model_names[:3])

    weights = trained.weights().toPandas().set_index("feature")
    coefficients = weights[
        (weights.model == "one_vs_rest") & (weights.class_name == "true")
    ].value
    assert (
        coefficients["up"] > -coefficients["down"] > abs(coefficients["noise"])
        and coefficients["flat"] == 0
    )
    importances = weights[weights.kind == "importance"].value
    assert importances.idxmax() == "up" and importances.sum() == pytest.approx(1)

    out_of_range_df = planted.withColumn("up", col("up") - 10 * (col("id") % 2))
    for name in ("one_vs_rest", "naive_bayes"):
        models = trained.pipeline(name), load_model(
            spark, save_model(spark, trained.pipeline(name), str(tmp_path))
        )
        assert_same_rows(
            *(
                model.transform(out_of_range_df).select("id", "prediction")
                for model in models
            )
        )


def test_model_is_independent_of_holdout_rows_and_partitioning(planted):
    def fit_weights(df):
        task = build_classification_task(df, "id", "grade")
        return train_classifiers(
            task, fit_preparation(task.training, INPUT_COLUMNS), ["random_forest"]
        ).weights()

    split_df = build_classification_task(planted, "id", "grade").rows
    corrupted_df = split_df.withColumns(
        {"up": expr("if(held_out, 1e6, up)"), "grade": expr("if(held_out, 9, grade)")}
    )
    assert_same_rows(
        fit_weights(corrupted_df.select(planted.columns).repartition(5)),
        fit_weights(planted),
    )


def test_binary_classifier_has_null_score_on_multiclass_task(planted):
    task = build_classification_task(planted, "id", "grade")
    preparation = fit_preparation(task.training, INPUT_COLUMNS)
    scores_df = train_classifiers(task, preparation, ["linear_svm"]).held_out_scores(
        accuracy=metrics.accuracy
    )
    assert collect_rows(scores_df) == [("linear_svm", 600, None)]
    with pytest.raises(ValueError, match="unknown models"):
        train_classifiers(task, preparation, ["svm"])


@pytest.mark.slow
def test_thorough_grid_search_minimizes_error_across_three_folds(planted):
    task = build_regression_task(planted, "id", "grade", Split(folds=3))
    trained = train_regressors(
        task,
        fit_preparation(task.training, INPUT_COLUMNS),
        ["decision_tree"],
        thorough=True,
    )
    tuned = trained.tuned["decision_tree"]
    assert [len(trial.scores) for trial in tuned.trials] == [3] * 15
    assert tuned.settings == min(tuned.trials, key=lambda trial: trial.mean).settings
    assert trained.errors().first().test_r2 > 0.5


def test_collinear_features_have_null_standard_errors(planted):
    results = coefficient_tests(planted, ["up", "flat"], "grade").collect()
    assert [(row.std_error, row.p_value) for row in results] == [(None, None)] * 3
    assert results[0].coefficient > 0


@pytest.mark.parametrize("slope", [2.0, 0.0, -2.0])
def test_what_if_ranking_matches_for_formula_and_model(table, slope):
    df = table("id int, x double, z double", [(1, 20.0, 1.0), (2, 25.0, 2.0)])
    expected = [
        (key, rank, x, slope * x + z)
        for key, current_x, z in collect_rows(df)
        for rank, x in enumerate(
            sorted({10.0, 20.0, 30.0, current_x}, key=lambda x: (-slope * x, x))[:3],
            start=1,
        )
    ]
    model = PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {slope} * x + z AS prediction FROM __THIS__"
            )
        ]
    )
    for scorer in (LinearFormula({"x": slope, "z": 1.0}, 0.0), model):
        assert_same_rows(
            find_best_scenarios(df, "id", scorer, "x", [10, 20, 30], keep=3), expected
        )
