"""Tests that the standard classifiers reuse work across their hyperparameter grids."""

from unittest.mock import Mock

from tablewright.ml import one_vs_rest
from tablewright.ml.learners import REG_PARAMS
from tablewright.ml.preparation import passthrough_preparation
from tablewright.ml.supervised import train_classifiers
from tablewright.ml.tasks import build_classification_task


def test_one_vs_rest_reuses_fold_blocks_across_reg_params(spark, monkeypatch):
    df = spark.range(300).selectExpr("id", "id % 3 AS kind", "id % 3 + sin(id) AS x")
    task = build_classification_task(df, "id", "kind")
    monkeypatch.setattr(one_vs_rest, "blocks_of", Mock(wraps=one_vs_rest.blocks_of))
    tuned = train_classifiers(
        task, passthrough_preparation(["x"]), ["one_vs_rest"]
    ).tuned["one_vs_rest"]
    assert [trial.settings for trial in tuned.trials] == [
        {"regParam": reg_param} for reg_param in REG_PARAMS
    ]
    assert one_vs_rest.blocks_of.call_count == task.split.folds + 1
