"""Tests for word vector jobs on documents whose vocabulary exceeds the per-machine memory limit."""

import pytest

from tablewright.ml import word_vectors
from tablewright.plans.documents import language
from tablewright.runtime.bounds import MODEL_MEMORY_CONF_KEY


@pytest.fixture(autouse=True)
def small_machines(setting, monkeypatch):
    monkeypatch.setattr(word_vectors, "TOKENS_PER_SHARD", 40_000)
    monkeypatch.setattr(word_vectors, "COMMON_BYTES", 500_000)
    setting(MODEL_MEMORY_CONF_KEY, "8")


def test_detects_english_documents(spark, data):
    result_pdf = language.text_outcome_predictions(spark, data).toPandas()
    assert (
        result_pdf.doc_id.is_unique
        and (result_pdf.predicted == result_pdf.actual)[result_pdf.held_out].mean()
        > 0.9
    )


def test_model_grid_compares_all_representations(spark, data, reports):
    leaderboard_pdf = language.text_model_grid(
        spark, data, models=["logistic"], report=reports
    ).toPandas()
    accuracy = leaderboard_pdf.set_index("representation").accuracy
    assert accuracy.count() == 3 and accuracy["word_vectors"] > 90
