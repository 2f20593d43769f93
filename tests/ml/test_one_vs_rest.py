"""Tests that one-vs-rest trains all classes in shared passes over the data and matches Spark ML's coefficients."""

import uuid
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from tablewright.ml import metrics, one_vs_rest
from tablewright.ml.learners import REG_PARAMS
from tablewright.ml.one_vs_rest import LinearOneVsRestModel, OneVsRestLogistic
from tablewright.ml.preparation import passthrough_preparation
from tablewright.ml.supervised import train_on_subsets
from tablewright.ml.tasks import build_classification_task
from tablewright.ml.tuning import Learner, grid, tune, with_predictions
from tests.support import get_physical_plan, collect_rows

NUM_CLASSES = 40


@pytest.fixture
def labelled(table):
    def build_labelled_df(labels, features):
        df = table(
            "label double, features array<double>",
            list(zip(map(float, labels), features, strict=True)),
        )
        return df.withColumn("features", array_to_vector(col("features")))

    return build_labelled_df


@pytest.fixture
def rows(labelled):
    rng = np.random.default_rng(3)
    labels = rng.integers(NUM_CLASSES, size=1_200)
    features = rng.normal(size=(NUM_CLASSES, 4))[labels] + rng.normal(size=(1_200, 4))
    return labelled(labels, (features * [1, 1_000, 0.01, 0] + [0, 5e4, -3, 7]).tolist())


def test_fit_shares_spark_jobs_across_classes(spark, rows):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        OneVsRestLogistic(regParam=0.01).fit(rows)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) < 2 * NUM_CLASSES


@pytest.mark.parametrize("penalty", [0.1, 0.01])
def test_coefficients_match_spark_ml_on_unscaled_features(rows, penalty):
    model = OneVsRestLogistic(regParam=penalty).fit(rows)
    for label in (0, NUM_CLASSES - 1):
        binary_df = rows.withColumn("label", (col("label") == label).cast("double"))
        spark_model = LogisticRegression(regParam=penalty, tol=1e-12).fit(binary_df)
        assert model.getOrDefault("coefficients")[label] == pytest.approx(
            spark_model.coefficients.toArray(), rel=1e-3
        )
        assert model.getOrDefault("intercepts")[label] == pytest.approx(
            spark_model.intercept, rel=1e-3
        )


def test_single_class_model_predicts_that_class(labelled):
    df = labelled([2], [[1.0, 2.0]])
    assert collect_rows(
        OneVsRestLogistic(regParam=0.1).fit(df).transform(df).select("prediction")
    ) == [(2.0,)]


def test_multiple_models_are_scored_in_one_arrow_eval_node(labelled):
    df = labelled([0] * 4, [[2.0, 1.0], [1.0, 2.0], [1.0, 1.0], [np.nan, 1.0]])
    col_params = {"inputCol": "features", "outputCol": "prediction"}
    models = [
        LinearOneVsRestModel(
            coefficients=(sign * np.eye(2)).tolist(),
            intercepts=[0.0, 0.0],
            **col_params,
        )
        for sign in (1, -1)
    ]
    scored_df, prediction_cols = with_predictions(df, models)
    assert collect_rows(scored_df.select(*prediction_cols)) == [
        (0, 1),
        (1, 0),
        (0, 0),
        (None, None),
    ]
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1


def test_feature_subsets_reuse_blocks_and_match_separate_fits(table, monkeypatch):
    rng = np.random.default_rng(4)
    labels = rng.integers(5, size=600)
    features = (rng.normal(size=(5, 3))[labels] + rng.normal(size=(600, 3))).tolist()
    rows = [(i, int(label), *features[i], 7.0) for i, label in enumerate(labels)]
    task = build_classification_task(
        table("id int, kind int, a double, b double, c double, flat double", rows),
        "id",
        "kind",
    )
    preparation = passthrough_preparation(["a", "b", "c", "flat"])
    subsets = {"one": ["b"], "two": ["c", "flat", "a"], "all": ["a", "b", "c"]}
    monkeypatch.setattr(one_vs_rest, "blocks_of", Mock(wraps=one_vs_rest.blocks_of))
    results = train_on_subsets(task, preparation, subsets).tuned
    assert one_vs_rest.blocks_of.call_count == task.split.folds + 1

    with task.examples(preparation) as examples:
        learner = Learner(
            OneVsRestLogistic, grid(indices=[[2, 3, 0]], regParam=REG_PARAMS)
        )
        expected = tune(learner, examples, metrics.MAXIMIZE_ACCURACY)
    assert (results["two"].settings, results["two"].trials) == (
        expected.settings,
        expected.trials,
    )
    for param in ("coefficients", "intercepts"):
        np.testing.assert_allclose(
            results["two"].model.getOrDefault(param), expected.model.getOrDefault(param)
        )
    nonzero_indices = [
        np.any(tuned.model.getOrDefault("coefficients"), axis=0).nonzero()[0].tolist()
        for tuned in results.values()
    ]
    assert nonzero_indices == [[1], [0, 2], [0, 1, 2]]
