"""Tests for the screening questionnaire classification jobs."""

import json

import numpy as np
import pandas as pd
import pytest

from tablewright.ml.storage import load_model
from tablewright.ml.tracking import RunStore
from tablewright.plans.screenings import bayes, comparison, features, logistic
from tablewright.plans.screenings.fields import INPUTS
from tablewright.sources.tables import load_table
from tests import brute_force
from tests.support import read_pandas


@pytest.fixture(scope="module")
def complete(data):
    return read_pandas(data, "screenings").dropna()


@pytest.mark.slow
def test_classifiers_beat_majority_class_baseline(spark, data, complete, reports):
    result = (
        comparison.screening_leaderboard(spark, data, report=reports)
        .toPandas()
        .set_index("model")
    )
    assert (
        len(result) == 8
        and set(result.used_rows) == {len(complete)}
        and result.test_rows.nunique() == 1
    )
    np.testing.assert_allclose(result.accuracy, 100 * result.correct / result.test_rows)
    assert (
        result.accuracy.drop("naive_bayes")
        > 100 * complete.asd_traits.value_counts(normalize=True).max()
    ).all()
    assert reports["classes"].row_count.sum() == len(complete)
    assert len(reports["trials"]) == 25 and reports["trials"].is_best.sum() == 7
    assert set(reports["weights"].model) == set(result.index) - {"naive_bayes"}


def test_tracked_runs_are_read_from_run_store(spark, data, tmp_path):
    store = RunStore(spark, str(tmp_path))
    with store.record("Experiment-1", ["earlier"], {}):
        pass
    models = ["logistic_plain", "naive_bayes"]
    runs = comparison.screening_tracked_runs(
        spark, data, store_dir=str(tmp_path), models=models
    ).toPandas()
    runs = runs.set_index("model").loc[models]
    assert runs[
        ["seed", "train_share", "status"]
    ].drop_duplicates().to_numpy().tolist() == [[40, 0.7, "FINISHED"]]
    assert runs.is_best.tolist() == [True, False] and runs.accuracy.max() >= 80
    assert json.loads(runs.params["naive_bayes"])["smoothing"] in (0, 0.2, 0.4, 0.6)
    assert store.runs("Experiment-1").count() == 3


@pytest.mark.slow
def test_best_stored_model_scores_all_questionnaires(spark, data, tmp_path):
    store = RunStore(spark, str(tmp_path))
    with store.record("Experiment-10", ["other"], {}) as runs:
        runs["other"].metrics["accuracy"] = 101.0
    with pytest.raises(KeyError), store.record("Experiment-1", ["failed"], {}) as runs:
        runs["failed"].metrics["accuracy"] = 101.0
        raise KeyError
    scores = comparison.screening_best_run_scores(
        spark, data, store_dir=str(tmp_path)
    ).toPandas()
    assert sorted(scores.case_no) == sorted(
        read_pandas(data, "screenings").dropna(subset=list(INPUTS)).case_no
    )
    assert (scores.side == "new").equals(
        scores.actual.isna()
    ) and scores.predicted.notna().all()

    finished_runs = store.runs("Experiment-1").where("status = 'FINISHED'").collect()
    test_df = load_table(spark, data, "screenings").where(
        f"case_no IN {tuple(scores.case_no[scores.side == 'test'])}"
    )
    for run in finished_runs:
        accuracy = (
            store.model(run.run_id)
            .transform(test_df)
            .selectExpr("avg(int(predicted = asd_traits))")
            .first()[0]
        )
        assert 100 * accuracy == pytest.approx(run.metrics["accuracy"]) and json.loads(
            run.params
        )
    best_run = min(finished_runs, key=lambda run: (-run.metrics["accuracy"], run.name))
    assert (
        len(finished_runs) == 9
        and set(scores.model) == {best_run.name}
        and scores.accuracy.min() >= 80
    )


def test_logistic_scores_match_reported_metrics(spark, data, complete, reports):
    scores = logistic.screening_logistic_scores(spark, data, report=reports).toPandas()
    assert sorted(scores.case_no) == sorted(complete.case_no)
    held_out = scores[scores.held_out]
    accuracy = (held_out.actual == held_out.predicted).mean()
    auc = brute_force.auc(held_out.actual == "Yes", held_out.p_yes)
    assert accuracy >= 0.8 and auc >= 0.88
    assert reports["held_out_auc"].auc[0] == pytest.approx(auc)
    assert reports["held_out_classes"].accuracy[0] == pytest.approx(accuracy)
    assert reports["coefficients"].feature.tolist() == [*INPUTS, "intercept"]


def test_training_loss_converges_to_minimum(spark, data):
    history = logistic.logistic_training_history(spark, data).toPandas()
    assert (
        history.iteration.tolist() == list(range(len(history)))
        and history.loss.is_monotonic_decreasing
    )
    assert history.is_last.tolist() == [False] * (len(history) - 1) + [True]

    prepared = features.screening_features(spark, data).toPandas()
    x = brute_force.add_intercept_column(prepared[list(INPUTS)])
    y = prepared.label
    weights = np.zeros(len(INPUTS) + 1)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.pinv(x.T * (p * (1 - p)) @ x) @ x.T @ (p - y)
    assert history.loss.iloc[-1] == pytest.approx(
        -np.log(np.where(y, p, 1 - p)).mean(), rel=1e-4
    )


def test_grid_search_selects_and_saves_best_model(spark, data, complete, tmp_path):
    trials = logistic.logistic_grid_search(
        spark, data, model_dir=str(tmp_path)
    ).toPandas()
    np.testing.assert_allclose(
        trials.mean_accuracy, (trials.fold1_accuracy + trials.fold2_accuracy) / 2
    )
    ranked = trials.sort_values(
        ["mean_accuracy", "penalty", "max_iterations"], ascending=[False, False, True]
    )
    assert (
        ranked.is_best.tolist() == [True] + [False] * 5
        and trials.mean_accuracy.min() >= 80
    )
    scored = load_model(spark, str(tmp_path)).transform(
        load_table(spark, data, "screenings").dropna()
    )
    assert scored.where("(prediction = 1) = (asd_traits = 'Yes')").count() >= 0.8 * len(
        complete
    )


def test_saved_naive_bayes_model_matches_reported_parameters(spark, rough, tmp_path):
    parameters = bayes.naive_bayes_parameters(
        spark, rough, model_dir=str(tmp_path)
    ).toPandas()
    unlabelled = load_table(spark, rough, "screenings").dropna().drop("asd_traits")
    scored = load_model(spark, str(tmp_path)).transform(unlabelled).toPandas()
    log_weights = parameters.pivot(
        index="feature", columns="label", values="log_weight"
    )
    class_scores = (
        scored[log_weights.index] @ log_weights
        + parameters.groupby("label").log_prior.first()
    )
    assert scored.predicted.tolist() == class_scores.idxmax(axis=1).tolist()


def test_chi_square_selection(spark, rough):
    screenings = read_pandas(rough, "screenings").dropna()
    result = features.chi_square_selection(spark, rough).toPandas()
    for row in result.itertuples():
        expected = brute_force.chi_square(
            pd.crosstab(screenings[row.feature], screenings.asd_traits)
        )
        assert (row.statistic, row.degrees) == pytest.approx(expected)
    assert (
        result.p_value.is_monotonic_increasing
        and result.selected.tolist() == [True] * 10 + [False] * 7
    )


def test_train_test_split_preserves_label_proportions(spark, data):
    result = features.train_test_split(spark, data).toPandas()
    assert sorted(result.case_no) == sorted(read_pandas(data, "screenings").case_no)
    for _, splits in result.groupby("asd_traits").side:
        assert (
            abs((splits == "test").sum() - 0.3 * len(splits))
            <= 2 * len(splits) ** 0.5 + 1
        )
