"""Tests for jobs that persist models on a cluster whose warehouse is on the local file system."""

from pathlib import Path

import pytest

from tablewright.ml.storage import load_model
from tablewright.ml.tracking import RunStore
from tablewright.plans.postings.fraud import fraud_model_release
from tablewright.plans.recipes.topics import recipe_upload_tagging
from tablewright.plans.rentals.prices import (
    home_price_leaderboard,
    home_price_residuals,
)
from tablewright.plans.screenings.bayes import naive_bayes_parameters
from tablewright.plans.screenings.comparison import screening_tracked_runs
from tablewright.plans.screenings.logistic import logistic_grid_search
from tablewright.runtime.workspace import SHARED_DIR_CONF_KEY
from tests.support import data_dir


@pytest.fixture
def saved_by(spark, monkeypatch):
    """Run a job on a simulated cluster and load the models it saved to the shared directory."""
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    output_dir = Path(spark.conf.get(SHARED_DIR_CONF_KEY), "tablewright")

    def run_job(job, **options):
        existing_paths = set(output_dir.glob("**/models/*"))
        assert job(spark, data_dir("sf0.001"), **options).collect()
        return [
            load_model(spark, str(path))
            for path in set(output_dir.glob("**/models/*")) - existing_paths
        ]

    return run_job


def get_last_stage_names(models):
    return [type(model.stages[-1]).__name__ for model in models]


def test_saves_fraud_model(saved_by):
    assert get_last_stage_names(saved_by(fraud_model_release)) == [
        "RandomForestClassificationModel"
    ]


def test_saves_linear_price_model(saved_by):
    assert get_last_stage_names(saved_by(home_price_leaderboard)) == [
        "LinearRegressionModel"
    ]


def test_saves_best_logistic_model(saved_by):
    assert get_last_stage_names(saved_by(logistic_grid_search)) == [
        "LogisticRegressionModel"
    ]


def test_saves_gbt_price_model(saved_by):
    assert get_last_stage_names(saved_by(home_price_residuals)) == [
        "GBTRegressionModel"
    ]


def test_saves_naive_bayes_model(saved_by):
    assert get_last_stage_names(saved_by(naive_bayes_parameters)) == ["IndexToString"]


def test_upload_tagging_saves_topic_model(saved_by):
    assert get_last_stage_names(saved_by(recipe_upload_tagging)) == ["LocalLDAModel"]


def test_tracked_runs_persist_across_executions(spark, saved_by):
    assert [
        len(saved_by(screening_tracked_runs, models=["logistic_plain"]))
        for _ in range(2)
    ] == [1, 1]
    store = RunStore(spark)
    runs = store.runs("Experiment-1").collect()
    assert [run.status for run in runs] == ["FINISHED"] * 2
    assert (
        get_last_stage_names(store.model(run.run_id) for run in runs)
        == ["ListedValue"] * 2
    )
