"""Tests that evaluation metrics match Spark's evaluators and a brute-force pairwise reference."""

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql.functions import col

from tablewright.ml import metrics
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

LABEL_PAIRS = (
    [(0.0, 0.0)] * 5 + [(0.0, 1.0)] * 2 + [(1.0, 1.0)] * 3 + [(1.0, 3.0), (2.0, 0.0)]
)


@pytest.fixture
def scored(table):
    return table("label double, prediction double", LABEL_PAIRS)


def test_classification_report(scored):
    report = {
        row.label: row
        for row in metrics.classification_report(
            scored, "label", "prediction"
        ).collect()
    }
    assert set(report) == {"0.0", "1.0", "2.0", "weighted"}
    assert report["1.0"][1:] == pytest.approx((4, 3 / 5, 3 / 4, 2 / 8, 6 / 9, 8 / 12))
    assert report["2.0"][1:6] == (1, 0, 0, 0, 0)
    metric_names = (
        "weightedPrecision",
        "weightedRecall",
        "weightedFalsePositiveRate",
        "f1",
        "accuracy",
    )
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(scored)
        for name in metric_names
    ]
    assert report["weighted"][1:] == pytest.approx((12, *expected))


def test_aggregate_metrics(scored):
    metric_fns = (
        metrics.rmse,
        metrics.r_squared,
        metrics.accuracy,
        metrics.positive_f1,
    )
    actual = scored.agg(
        *(metric_fn(col("label"), col("prediction")) for metric_fn in metric_fns)
    ).first()
    regression_metrics = [
        RegressionEvaluator(metricName=name).evaluate(scored) for name in ("rmse", "r2")
    ]
    assert tuple(actual) == pytest.approx((*regression_metrics, 800 / 12, 6 / 9))


def test_residual_percentage_is_null_for_zero_label(table):
    df = table("y double, guess double", [(200.0, 150.0), (0.0, 1.0)])
    assert collect_rows(df.select(*metrics.residuals("y", "guess"))) == [
        (-50.0, -25.0),
        (1.0, None),
    ]


def test_auc_gives_ties_half_weight(table, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(5)
    labels = [rng.random() < 0.3 for _ in range(500)]
    scores = [float(rng.randint(0, 30) + 5 * label) for label in labels]
    invalid_rows = [(None, 1.0), (True, None), (True, float("nan"))]
    df = table(
        "flag boolean, score double", [*zip(labels, scores, strict=True), *invalid_rows]
    )
    expected = (sum(labels), 500 - sum(labels), float(brute_force.auc(labels, scores)))
    assert_same_rows(metrics.area_under_roc(df, col("flag"), "score"), [expected])
    assert_same_rows(
        metrics.area_under_roc(df.filter("flag"), col("flag"), "score"),
        [(sum(labels), 0, None)],
    )
